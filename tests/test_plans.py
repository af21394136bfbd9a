"""Test the physical plan properties that determine how queries scale."""

import re

import pytest

from logloom.functions.strict_json import parse_object
from logloom.operators.avro_logs import decode_avro_log, encode_avro_log
from logloom.operators.counts import count_by_key
from logloom.operators.formats import decode_string_log
from logloom.operators.joins import prefilter_by_batch_keys
from logloom.operators.messages import first_conflicts
from logloom.operators.records import key_by_anagram, upper_fields
from logloom.operators.search import lookup_message
from logloom.plans.listing import all_queries
from logloom.schemas import MESSAGE, PERSON, PRIORITY_MESSAGE, SUBSCRIBER
from logloom.session import default_settings
from logloom.sinks.tables import empty_dataframe
from logloom.sources.catalog import Catalog
from tests.support.tables import collect_sorted_rows

# Methods with more bytecode than this are interpreted by the JVM and never JIT-compiled.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def tables(spark, data_root):
    return Catalog(spark, f"{data_root}/sf0.001")


@pytest.fixture
def plan_of(capsys, tables):
    def explain_query(query, mode="simple"):
        if isinstance(query, str):
            query = all_queries()[query](tables.spark, tables.folder)
        query.explain(mode)
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "name",
    [
        "decode_text_log",
        "decode_count_log",
        "read_json_messages",
        "messages_to_compact_json",
    ],
)
def test_text_count_and_json_formats_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python", plan_of(name))


@pytest.mark.parametrize(
    "name", ["decode_mixed_schema_log", "people_directory", "count_by_name"]
)
def test_filters_do_not_duplicate_avro_parsing(plan_of, name):
    assert plan_of(name).count("locate_avro_fields") == 1


def test_filters_do_not_duplicate_json_parsing_or_anagram_sorting(plan_of, tables):
    single_parse_plan = plan_of(
        tables.table("message_requests").withColumn("parsed", parse_object("body"))
    )
    assert plan_of("read_json_messages").count("from_json") == single_parse_plan.count(
        "from_json"
    )
    anagram_counts_df = count_by_key(
        key_by_anagram(decode_string_log(tables.table("text_log")))
    )
    assert plan_of(anagram_counts_df).count("sort_array") == 1


def test_duplicate_keys_are_reduced_before_shuffle(spark, plan_of, tables):
    existing_ids_df = empty_dataframe(spark, "msg_id STRING, cause STRING")
    assert "row_number(), 2, Partial" in plan_of(
        first_conflicts(tables.decoded("message_log"), existing_ids_df)
    )
    assert "partial_min" in plan_of("people_directory")


def test_small_and_large_batches_prefilter_large_table_at_scan(spark, plan_of):
    table_df = spark.range(5_000_000)
    batch_df = spark.range(3)
    assert collect_sorted_rows(prefilter_by_batch_keys(table_df, batch_df, ["id"])) == [
        (0,),
        (1,),
        (2,),
    ]
    assert "BroadcastHashJoin" in plan_of(
        prefilter_by_batch_keys(table_df, batch_df, ["id"])
    )
    filtered_df = prefilter_by_batch_keys(table_df, spark.range(2_000_000), ["id"])
    matches, false_positives = filtered_df.selectExpr(
        "count_if(id < 2000000)", "count_if(id >= 2000000)"
    ).first()
    assert matches == 2_000_000 and false_positives < 3000


def test_scans_prune_columns_and_push_down_filters(plan_of, tables):
    assert "ReadSchema: struct<rec_value:binary>" in plan_of("count_by_name")
    assert "rec_value" not in plan_of("offset_gaps") + plan_of("late_records")
    assert "EqualTo(partition_no,3)" in plan_of(
        tables.records("person_log").filter("partition_no = 3")
    )
    assert "EqualTo(msg_id,m1)" in plan_of(
        lookup_message(tables.table("message_store"), "m1")
    )


@pytest.mark.parametrize(
    "name",
    [
        "dedup_drop_audit",
        "enrich_messages",
        "lost_messages",
        "consumer_lag",
        "daily_replay_offsets",
    ],
)
def test_large_joins_are_equi_joins(plan_of, as_if_large, name):
    assert not re.search("Cartesian|NestedLoop", plan_of(name))


@pytest.mark.parametrize("record", [PERSON, SUBSCRIBER, MESSAGE, PRIORITY_MESSAGE])
def test_log_rewrite_codegen_stays_within_jit_method_limit(
    spark, plan_of, tables, record
):
    decoded_df = decode_avro_log(tables.table("message_log"), record, tables.registry)
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = plan_of(
            encode_avro_log(upper_fields(decoded_df, record), record), "codegen"
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < MAX_COMPILED_METHOD_BYTES
    )
