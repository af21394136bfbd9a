"""Start streaming jobs on an Avro source, handling undecodable records in each batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logloom.operators.avro_logs import decode_avro_log
from logloom.schemas import POSITION_COLUMNS, RecordType
from logloom.sinks.outputs import Output, write_outputs
from logloom.sources import files
from logloom.sources.avro_source import AvroSource
from logloom.streaming.in_order import start_ordered_stream
from logloom.streaming.runner import repartition_small_batch, start_job


def start_decoding(
    spark: SparkSession,
    source: AvroSource,
    record_type: RecordType,
    outputs: Sequence[Output],
    checkpoint: str,
    interval: str | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda decoded: decoded,
    in_order: bool = True,
    widened: bool = False,
) -> StreamingQuery:
    """Read and decode each batch once, then write to the dead-letter output and all ``outputs``.

    Each batch uses the schemas registered when it is first processed. A replay uses the same
    schemas, so it cannot deliver a record that the first attempt quarantined. Set ``widened`` to
    repartition small batches when per-record processing is expensive.
    """

    def write_batch(batch: DataFrame, token: str) -> None:
        registry = source.registry.current(spark)
        if not source.strict:
            snapshot_path = f"{checkpoint}/schemas/{token}"
            schema_ids = list(registry.layouts)
            registry = registry.restricted_to(
                files.load_or_compute_list(spark, snapshot_path, lambda: schema_ids)
            )
        records = repartition_small_batch(batch, POSITION_COLUMNS) if widened else batch
        decoded = transform(decode_avro_log(records, record_type, registry))
        write_outputs(decoded, [source.dead_letter_output, *outputs], token)

    if in_order:
        return start_ordered_stream(
            spark, source.log, write_batch, checkpoint, interval
        )
    return start_job(source.log.stream(spark), write_batch, checkpoint, interval)
