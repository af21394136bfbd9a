"""Small summaries of append-only tables, updated incrementally to avoid full scans."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logloom.sinks.tables import AppendTable


def update_incremental_summary(
    spark: SparkSession,
    table: AppendTable,
    name: str,
    schema: str,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Merge any new commits into a table's summary and return the result.

    ``merge_fn`` receives the previous summary and the new rows, including their ``commit`` column.
    The result is saved alongside the table, with the number of commits it covers as its token.
    """
    summary = AppendTable(f"{table.path}/_{name}", schema)
    if new_commits := range(
        int(summary.last_token(spark) or 0), table.commit_count(spark)
    ):
        merged_df = merge_fn(
            summary.read_last(spark), table.read_with_commit(spark, new_commits)
        )
        summary.append(merged_df, str(new_commits.stop))
    return summary.read_last(spark)
