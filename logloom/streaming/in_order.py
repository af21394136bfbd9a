"""Start streaming jobs that require ordered input.

Spark splits files into batches by modification time, which is unrelated to record order, so these
jobs always read all available files. If the input exceeds the source's per-trigger limit, it is
sorted once and split by position into as many sub-batches as the limit requires. Range boundaries
and completed sub-batches are checkpointed, so a restart resumes at the next sub-batch even if the
limit has changed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.operators.ordered import compute_range_boundaries
from logloom.schemas import POSITION_COLUMNS
from logloom.sources import files
from logloom.sources.landing import LandedTable
from logloom.sources.logs import Log, ParquetLog
from logloom.streaming.runner import BatchWriter, start_job
from logloom.workspace import Scratch


def start_ordered_stream(
    spark: SparkSession,
    source: Log | LandedTable,
    write_batch: BatchWriter,
    checkpoint: str,
    interval: str | None = None,
    order_columns: Sequence[str] = POSITION_COLUMNS,
) -> StreamingQuery:
    """Pass the available records to ``write_batch`` in consecutive ranges of ``order_columns``.

    ``order_columns`` must be non-null integer columns. Broker sources already batch by offset.
    """
    raw_source = source.landed if isinstance(source, ParquetLog) else source

    def write_sub_batches(batch: DataFrame, token: str, n_sub_batches: int = 1) -> None:
        progress_path = f"{checkpoint}/parts/{token}"
        boundaries = files.load_or_compute_list(
            spark,
            f"{progress_path}.cuts",
            lambda: compute_range_boundaries(batch, order_columns, n_sub_batches),
        )
        if not boundaries:
            write_batch(batch, token)
            return
        start_conditions = [
            F.lit(True),
            *(_at_or_after(boundary, order_columns) for boundary in boundaries),
            F.lit(False),
        ]
        n_completed = len(files.children(spark, progress_path))
        with Scratch(spark) as scratch:
            batch = scratch.keep(
                batch.filter(start_conditions[n_completed]).orderBy(*order_columns)
            )
            for index in range(n_completed, len(boundaries) + 1):
                write_batch(
                    batch.filter(
                        start_conditions[index] & ~start_conditions[index + 1]
                    ),
                    f"{token}.{index}",
                )
                files.make_directory(spark, f"{progress_path}/{index}")

    def process_new_files(file_listing: DataFrame, token: str) -> None:
        # Safe to collect: one row per new file, a list the stream has already held on the driver.
        if file_sizes := dict(file_listing.collect()):
            batch = raw_source.read_files(file_listing.sparkSession, list(file_sizes))
            write_sub_batches(
                batch, token, raw_source.batches_for(list(file_sizes.values()))
            )

    if isinstance(raw_source, LandedTable) and raw_source.is_bounded:
        return start_job(
            raw_source.stream_of_files(spark), process_new_files, checkpoint, interval
        )
    return start_job(source.stream(spark), write_sub_batches, checkpoint, interval)


def _at_or_after(boundary: Sequence[int], order_columns: Sequence[str]) -> Column:
    """Build a filter for rows at or after ``boundary`` that supports Parquet predicate pushdown."""
    column = F.col(order_columns[0])
    if len(order_columns) == 1:
        return column >= boundary[0]
    return (column > boundary[0]) | (
        (column == boundary[0]) & _at_or_after(boundary[1:], order_columns[1:])
    )
