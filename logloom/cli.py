"""Command-line interface for running jobs and predefined queries.

Job options are derived from the job function's parameters. Specify a log as a directory or
``kafka://servers/topic``, a registry or other table as a Parquet path, and a duration in seconds.
The process exits with a non-zero status if a job fails.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import Any, Literal, get_args, get_origin
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logloom.batch import exchanging, intake, retention, rewriting
from logloom.plans.listing import all_queries
from logloom.schemas import RECORD_TYPES, REQUEST_SCHEMA, RecordType
from logloom.session import build_session
from logloom.sinks.endpoints import Endpoint, http_endpoint
from logloom.sources.avro_source import AvroSource
from logloom.sources.kafka import KafkaTopic
from logloom.sources.landing import LandedLines, LandedTable
from logloom.sources.logs import Log, ParquetLog
from logloom.sources.registry import Registry
from logloom.streaming import (
    correlating,
    counting,
    deduplicating,
    delivery,
    ingest,
    loading,
    replay,
    transforms,
)
from logloom.streaming.runner import await_queries

JOBS = (
    transforms.uppercase_text,
    transforms.uppercase_people,
    transforms.tap_people,
    transforms.relay_log,
    counting.count_anagrams,
    counting.count_names,
    counting.total_anagrams,
    counting.count_names_hourly,
    counting.sketch_names,
    counting.resume_name_counts,
    deduplicating.dedup_people,
    deduplicating.count_distinct_people,
    deduplicating.throttle_people,
    ingest.ingest_messages,
    ingest.ingest_json_lines,
    ingest.ingest_and_store,
    loading.append_messages,
    loading.recover_messages,
    loading.insert_new_messages,
    loading.insert_until_conflict,
    loading.upsert_messages,
    delivery.post_messages,
    replay.replay_log,
    correlating.track_conversations,
    correlating.match_requests,
    retention.trim_log,
    rewriting.compact_log,
    rewriting.clean_log,
    rewriting.migrate_log,
    rewriting.rekey_by_name,
    rewriting.restore_counts,
    rewriting.build_history,
    exchanging.publish_table,
    exchanging.export_messages,
    exchanging.load_dumps,
    intake.validate_requests,
    intake.publish_requests,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"logloom {options.name}")
    options.run(spark, options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logloom", description=__doc__)
    commands = parser.add_subparsers(required=True)

    job_parser = commands.add_parser("job", help="run a streaming or batch job")
    subparsers = job_parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for job in JOBS:
        _add_job_options(_add_command(subparsers, job, _run_job), job)

    query_parser = commands.add_parser(
        "query", help="run a query over a folder of landed tables"
    )
    subparsers = query_parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for query in all_queries().values():
        command = _add_command(subparsers, query, _run_query)
        command.add_argument(
            "--data", required=True, help="the folder of landed tables"
        )
        command.add_argument(
            "--output", help="a new folder for the result; without it, show some rows"
        )
    return parser


def _add_command(
    subparsers: Any, function: Callable, handler: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    summary = description.splitlines()[0].replace("%", "%%")
    command = subparsers.add_parser(
        function.__name__, help=summary, description=description
    )
    command.set_defaults(function=function, run=handler)
    return command


def _add_job_options(command: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in _get_job_parameters(job):
        command.add_argument(
            f"--{parameter.name.replace('_', '-')}", **_option_settings(parameter)
        )
        if parameter.annotation is AvroSource:
            command.add_argument("--registry", required=True)
            on_error = command.add_mutually_exclusive_group(required=True)
            on_error.add_argument(
                "--quarantine", help="where to put undecodable records"
            )
            on_error.add_argument(
                "--strict", action="store_true", help="fail on the first instead"
            )
        if parameter.name == "sink":
            command.add_argument(
                "--partitions", type=int, default=8, help="the sink's partitions"
            )
    command.add_argument(
        "--read-option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="for the stream reader, such as maxBytesPerTrigger=50g; may be repeated",
    )


def _option_settings(parameter: inspect.Parameter) -> dict[str, Any]:
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    settings = {"type": {int: int, timedelta: _seconds}.get(annotation, str)}
    if annotation is RecordType or get_origin(annotation) is Literal:
        settings["choices"] = get_args(annotation) or list(RECORD_TYPES)
    if parameter.default is inspect.Parameter.empty:
        return {**settings, "required": True}
    return {**settings, "default": parameter.default, "help": "default: %(default)s"}


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    parameters = _get_job_parameters(options.function)
    result = options.function(
        spark, *(_resolve_argument(spark, param, options) for param in parameters)
    )
    if isinstance(result, StreamingQuery):
        await_queries(result)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = options.function(spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, options: argparse.Namespace
) -> Any:
    annotation = parameter.annotation
    value = getattr(options, parameter.name)
    read_options = dict(option.split("=", 1) for option in options.read_option)
    if parameter.name == "sink":
        sink = _open_log(value, partitions=options.partitions)
        return sink.create(spark) if isinstance(sink, ParquetLog) else sink
    if annotation is Log:
        return _open_log(value, options=read_options)
    if annotation is AvroSource:
        registry = Registry.following(spark, options.registry)
        log = _open_log(value, options=read_options)
        return AvroSource(log, registry, options.quarantine, options.strict)
    if annotation is Registry:
        return Registry.following(spark, value)
    if annotation is LandedTable:
        return LandedTable(value, REQUEST_SCHEMA, read_options)
    if annotation is LandedLines:
        return LandedLines(value, read_options)
    if annotation is DataFrame:
        return spark.read.parquet(value)
    if annotation is RecordType:
        return RECORD_TYPES[value]
    return http_endpoint(value) if annotation is Endpoint else value


def _open_log(location: str, **settings: Any) -> Log:
    """Open a Kafka topic or Parquet log. A Parquet log uses its directory name as the topic."""
    topic = location.rstrip("/").rpartition("/")[2]
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, topic, **settings)
    return ParquetLog(location, topic, **settings)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))
