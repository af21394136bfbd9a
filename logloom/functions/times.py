"""Duration and UTC time-bucketing helpers, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def period_index(column: str, period: timedelta) -> Column:
    """Return the number of periods from the epoch to a timestamp, floored even before 1970."""
    epoch_micros = f"unix_micros(`{column}`)"
    period_micros = f"{to_micros(period)}L"
    return F.expr(
        f"({epoch_micros} - pmod({epoch_micros}, {period_micros})) div {period_micros}"
    )


def utc_hour(column: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(period_index(column, HOUR) * to_micros(HOUR))


def utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(column, DAY))


def filter_to_batch_time_range(
    table_df: DataFrame,
    batch_df: DataFrame,
    time_column: str,
    margin: timedelta = timedelta(),
) -> DataFrame:
    """Filter to the batch's time range padded by ``margin``. Literal bounds allow file skipping."""
    epoch_micros = F.unix_micros(time_column)
    start, end = batch_df.agg(
        F.min(epoch_micros) - to_micros(margin), F.max(epoch_micros) + to_micros(margin)
    ).first()
    bounds = (F.timestamp_micros(F.lit(bound).cast("long")) for bound in (start, end))
    return table_df.filter(F.col(time_column).between(*bounds))
