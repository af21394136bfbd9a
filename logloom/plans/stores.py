"""Queries over the three state stores without a TTL: ``anagrams``, ``names`` and ``people``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.text import anagram_key
from logloom.operators.formats import decode_string_log
from logloom.operators.models import fit_key_growth
from logloom.operators.records import KEY_MATCHES_ID, key_by_anagram
from logloom.operators.search import join_lookups
from logloom.operators.sketches import approx_distinct_keys, find_frequent_keys
from logloom.plans.run import RunContext
from logloom.schemas import PERSON
from logloom.sources.catalog import Catalog, union_with_label
from logloom.streaming import state
from logloom.streaming.counting import count_anagrams, count_names
from logloom.streaming.deduplicating import dedup_people
from logloom.streaming.runner import await_queries

STORES = ("anagrams", "names", "people")

# Minimum share of a store's records for a key to be reported as hot. Given the sketch's error
# bound, this includes every key with at least 1% and excludes every key below 0.5%.
HOT_KEY_MIN_SHARE = 0.0075


def state_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the jobs and return the exact number of keys in each job's checkpointed state."""
    run = _run_jobs(spark, data_dir, *STORES)
    return union_with_label(
        {name: state.state_size(spark, run.checkpoint, name) for name in STORES},
        "store_name",
    )


def lookup_count_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current count for each name or phrase lookup found in a count job's state."""
    run = _run_jobs(spark, data_dir, "anagrams", "names")
    names = run.tables.lookups("name")
    phrases = run.tables.lookups("phrase").withColumn("wanted", anagram_key("wanted"))
    results = {
        kind: join_lookups(
            lookups, state.read_stored_counts(spark, run.checkpoint, store), "key_text"
        )
        for kind, lookups, store in (
            ("name", names, "names"),
            ("phrase", phrases, "anagrams"),
        )
    }
    return union_with_label(results, "lookup_kind").selectExpr(
        "lookup_id", "lookup_kind", "key_text AS state_key", "total AS current_count"
    )


def lookup_dedup_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained record for each person lookup found in the deduplication state."""
    run = _run_jobs(spark, data_dir, "people")
    people = state.read_stored_people(spark, run.checkpoint, "people")
    matched = join_lookups(run.tables.lookups("person"), people, "person_id")
    return matched.select("lookup_id", *PERSON.columns)


def approx_state_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input records and estimate distinct keys per state store without running its job."""
    sizes = approx_distinct_keys(
        _store_keys(spark, data_dir), ["store_name"], "state_key"
    )
    return _left_join_from_stores(sizes).fillna(0)


def hot_state_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with roughly 1% or more of a store's records and estimate their record counts."""
    hot_keys = find_frequent_keys(
        _store_keys(spark, data_dir), ["store_name"], "state_key", HOT_KEY_MIN_SHARE
    )
    return hot_keys.selectExpr(
        "store_name", "state_key", "records AS store_records", "approx_records"
    )


def state_growth_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each store's key growth against record count and project its size at 10x the records."""
    fits = fit_key_growth(_store_keys(spark, data_dir), "store_name", "state_key")
    return _left_join_from_stores(fits).fillna(0, ["day_count"])


def _run_jobs(spark: SparkSession, data_dir: str, *stores: str) -> RunContext:
    """Populate the named state stores by running their jobs concurrently."""
    run = RunContext(spark, data_dir, "stores")

    def start_query(store: str) -> StreamingQuery:
        sink = run.new_log(store)
        if store == "anagrams":
            texts = run.tables.log("text_log")
            return count_anagrams(
                spark, texts, sink, run.checkpoint, store, emit="latest"
            )
        people = run.avro_source("person_log", quarantine=f"{store}-quarantine")
        if store == "names":
            return count_names(
                spark, people, sink, run.checkpoint, store, emit="latest"
            )
        return dedup_people(spark, people, sink, run.checkpoint, store)

    await_queries(*map(start_query, stores))
    return run


def _store_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``store_name`` and ``state_key`` for each store input record, scanning each log once."""
    catalog = Catalog(spark, data_dir)
    anagram_keys = key_by_anagram(
        decode_string_log(catalog.table("text_log"))
    ).selectExpr("'anagrams' AS store_name", "key_text AS state_key", "created_at")
    stack_expr = f"stack(2, 'names', person_name, 'people', if({KEY_MATCHES_ID}, person_id, NULL))"
    person_keys = catalog.records("person_log").selectExpr(
        f"{stack_expr} AS (store_name, state_key)", "created_at"
    )
    return anagram_keys.unionByName(person_keys.filter("state_key IS NOT NULL"))


def _left_join_from_stores(df: DataFrame) -> DataFrame:
    store_names = df.sparkSession.tvf.explode(F.lit(list(STORES))).toDF("store_name")
    return store_names.join(df, "store_name", "left")
