"""Fan-out writes to multiple outputs in a single pass over the input.

All rows are staged in one write, partitioned by output. A table then commits its directory with a
rename, so its files also contain the other outputs' columns, all null.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logloom.schemas import LOG_COLUMNS
from logloom.sinks.tables import AppendTable
from logloom.sources import files
from logloom.sources.logs import Log, ParquetLog
from logloom.workspace import Scratch


@dataclass(frozen=True)
class WrittenOutput:
    """The staging directory for one output's rows. Its files are only listed on read."""

    spark: SparkSession
    folder: str
    schema: StructType

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.folder)


@dataclass(frozen=True)
class Output:
    """An output defined by a SQL filter condition and a SQL expression for each column.

    ``deliver`` is called with the staged rows and the write's idempotency token.
    """

    condition: str
    columns: Mapping[str, str]
    deliver: Callable[[WrittenOutput, str | None], object]


def to_table(table: AppendTable, condition: str = "true", **overrides: str) -> Output:
    """Build an output that appends to ``table``, selecting columns by name unless overridden."""

    def deliver(staged: WrittenOutput, token: str | None) -> None:
        def stage_files(staging_dir: str) -> None:
            if table.partition_by or not files.try_move(
                staged.spark, staged.folder, staging_dir
            ):
                table.write(staged.read(), staging_dir)

        table.commit(staged.spark, stage_files, token)

    fields = StructType.fromDDL(table.schema)
    dtypes = {field.name: field.dataType.simpleString() for field in fields}
    columns = {
        col: f"CAST({overrides.get(col, col)} AS {dtype})"
        for col, dtype in dtypes.items()
    }
    return Output(condition, columns, deliver)


def to_log(log: Log, condition: str = "true", **overrides: str) -> Output:
    """Build an output that appends to ``log``, preserving positions and applying ``overrides``."""
    if isinstance(log, ParquetLog):
        topic_expr = f"X'{log.topic.encode().hex()}'" if log.topic else "topic"
        return to_table(log.table, condition, topic=topic_expr, **overrides)
    return to_writer(log.append, LOG_COLUMNS, condition, **overrides)


def to_writer(
    write: Callable[[DataFrame, str | None], object],
    names: Sequence[str],
    condition: str = "true",
    **overrides: str,
) -> Output:
    """Build an output that passes the named columns to ``write``, which can safely reread them."""
    columns = {name: overrides.get(name, name) for name in names}
    return Output(condition, columns, lambda staged, token: write(staged.read(), token))


def write_outputs(df: DataFrame, outputs: Sequence[Output], token: str | None) -> None:
    """Stage all outputs in one pass, then deliver the non-empty ones in order."""
    spark = df.sparkSession
    routes = ", ".join(
        f"if({output.condition}, {i}, NULL)" for i, output in enumerate(outputs)
    )
    cases: dict[str, str] = {}
    for i, output in enumerate(outputs):
        for name, expr in output.columns.items():
            cases[name] = f"{cases.get(name, 'CASE output_no')} WHEN {i} THEN {expr}"
    routed_df = (
        df.selectExpr("*", f"explode(array({routes})) AS output_no")
        .filter("output_no IS NOT NULL")
        .selectExpr(
            *(f"{case} END AS {name}" for name, case in cases.items()), "output_no"
        )
    )
    with Scratch(spark) as scratch:
        staging_dir = scratch.write(routed_df, "output_no")
        for i, output in enumerate(outputs):
            if files.exists(spark, output_dir := f"{staging_dir}/output_no={i}"):
                schema = StructType([routed_df.schema[name] for name in output.columns])
                output.deliver(WrittenOutput(spark, output_dir, schema), token)
