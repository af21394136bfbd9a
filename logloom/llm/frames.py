"""DataFrame helpers shared by the corpus operators."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.session import default_settings


def wrap_rows(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input in a ``row`` struct and add temporary columns without name collisions."""
    aliased_cols = (column.alias(name) for name, column in temp_cols.items())
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def unwrap_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Undo :func:`wrap_rows` and append ``result_cols``, replacing same-named input columns."""
    result_names = {name.lower() for name in result_cols}
    input_cols = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_names
    )
    return df.select(
        *(F.col("row")[name].alias(name) for name in input_cols), *result_cols
    )


def join_pair_nodes(pairs_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Join node columns onto both sides of each pair, prefixed with ``node_`` and ``other_``.

    Every column is renamed on both sides so that Spark sees identical plans and shuffles the nodes
    only once.
    """
    for side in ("node", "other"):
        prefixed_df = nodes_df.toDF(*(f"{side}_{name}" for name in nodes_df.columns))
        pairs_df = pairs_df.join(
            prefixed_df, F.col(side) == F.col(f"{side}_node")
        ).drop(f"{side}_node")
    return pairs_df


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes a write's shuffle files as soon as it completes."""
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context that caps Arrow batches at 8 MiB, as both the JVM and Python hold copies."""
    return default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}
    )
