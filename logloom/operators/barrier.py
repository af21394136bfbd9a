"""Optimizer barrier that prevents repeated evaluation of an expensive expression."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expands a struct into columns that downstream filters can use without recomputing it.

    Predicate pushdown inlines a projection's expressions into the filter, which would repeat the
    parsing for every reference. Spark does not push a filter on generated columns below the generator.
    """
    return df.select("*", F.inline(F.array(struct)))
