"""Log maintenance queries: replays, repairs and health reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from logloom.batch import retention, rewriting
from logloom.operators import log_upkeep, offsets
from logloom.operators.formats import with_hex
from logloom.plans.run import RunContext
from logloom.schemas import MESSAGE_TOPIC, POSITION_COLUMNS, PRIORITY_MESSAGE
from logloom.session import run_concurrently
from logloom.sources.catalog import AVRO_LOGS, LOGS, Catalog, union_with_label
from logloom.sources.logs import ParquetLog
from logloom.streaming import replay
from logloom.streaming.runner import await_queries
from logloom.streaming.transforms import relay_log

_PARTITION_KEY = ("log_name", "partition_no")


def replay_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message records replayed to each consumer group from its committed offsets."""
    run = RunContext(spark, data_dir, "replay")
    source = run.tables.log("message_log")
    commits = run.tables.table("consumer_commits")
    await_queries(
        replay.replay_log(
            spark, source, commits, run.path("deliveries"), run.checkpoint
        )
    )
    delivered = replay.deliveries_table(run.path("deliveries")).read(spark)
    return with_hex(delivered).select(
        "group_name", *POSITION_COLUMNS, "key_hex", "value_hex"
    )


def relay_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay messages to a log partitioned by key and return them with their source positions."""
    run = RunContext(spark, data_dir, "relay")
    sink = run.new_log(
        MESSAGE_TOPIC, extra_columns=("source_partition BIGINT", "source_offset BIGINT")
    )
    await_queries(relay_log(spark, run.tables.log("message_log"), sink, run.checkpoint))
    relayed = with_hex(sink.read(spark))
    return relayed.select(
        "source_partition", "source_offset", *POSITION_COLUMNS, "key_hex", "value_hex"
    )


def dead_letter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that would fail an Avro consumer, with errors. Write the rest to clean logs."""
    run = RunContext(spark, data_dir, "dead-letters")
    sources = {
        name: run.avro_source(name, quarantine=f"dead/{name}") for name in AVRO_LOGS
    }
    jobs = (
        partial(
            rewriting.clean_log,
            spark,
            sources[name],
            schema,
            ParquetLog(run.path(name)),
        )
        for name, schema in AVRO_LOGS.items()
    )
    run_concurrently(spark, *jobs)
    quarantined = union_with_label(
        {name: source.quarantined(spark) for name, source in sources.items()},
        "log_name",
    )
    return with_hex(quarantined).select(
        "log_name", *POSITION_COLUMNS, "fault", "key_hex", "value_hex"
    )


def migrate_message_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the message log to the latest schema. Undecodable records are quarantined."""
    run = RunContext(spark, data_dir, "migration")
    log = run.new_log(MESSAGE_TOPIC)
    rewriting.migrate_log(spark, run.avro_source("message_log"), PRIORITY_MESSAGE, log)
    return with_hex(log.read(spark)).select(
        *POSITION_COLUMNS, "created_at", "key_hex", "value_hex"
    )


def trim_consumed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim expired, consumed records from copies of the logs and report retention per partition."""
    run = RunContext(spark, data_dir, "retention")
    commits = run.tables.table("consumer_commits")

    def apply_retention(name: str) -> None:
        sink = ParquetLog(run.path(name)).create(spark)
        retention.trim_log(
            spark, run.tables.log(name), commits, sink, run.path(f"reports/{name}")
        )

    run_concurrently(spark, *(partial(apply_retention, name) for name in LOGS))
    reports = {
        name: retention.trim_report_table(run.path(f"reports/{name}")) for name in LOGS
    }
    return union_with_label(
        {name: report.read(spark) for name, report in reports.items()}, "log_name"
    )


def schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the writer schemas used in each Avro log and their decodable record counts."""
    catalog = Catalog(spark, data_dir)
    decode_results = {
        name: catalog.decoded(name).select("schema_id", "verdict", "created_at")
        for name in AVRO_LOGS
    }
    return log_upkeep.schema_usage(
        union_with_label(decode_results, "log_name"), catalog.table("schema_registry")
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag, in unread records, per consumer group and partition."""
    catalog = Catalog(spark, data_dir)
    return offsets.consumer_lag(catalog.all_logs(), catalog.table("consumer_commits"))


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and key skew of each partition of every log."""
    return log_upkeep.partition_profile(
        Catalog(spark, data_dir).all_logs(), _PARTITION_KEY
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in each log to verify that a copy is complete."""
    return offsets.offset_gaps(Catalog(spark, data_dir).all_logs(), _PARTITION_KEY)


def record_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and upper quantiles of each log's value sizes, for setting size limits."""
    return log_upkeep.value_size_quantiles(Catalog(spark, data_dir).all_logs())


def keys_across_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person keys that span multiple partitions and therefore have no ordering guarantee."""
    return log_upkeep.keys_across_partitions(
        Catalog(spark, data_dir).table("person_log")
    )


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person records more than ten minutes behind their partition's stream time."""
    return offsets.late_records(Catalog(spark, data_dir).table("person_log"))


def daily_replay_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the starting offset per message log partition for replaying from each day onward."""
    return offsets.daily_replay_offsets(Catalog(spark, data_dir).table("message_log"))
