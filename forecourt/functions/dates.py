"""Date and audit timestamp expressions, independent of the session time zone for TIMESTAMP_NTZ."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, month, trunc, year

from forecourt.catalog import CREATED_AT, UPDATED_AT


def wall_clock(moment: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal; `F.lit` would create a timezone-aware one."""
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def latest_wall_clock(moment: Column | str) -> Column:
    """Return the maximum timestamp as TIMESTAMP_NTZ, so it round-trips through `wall_clock`.

    A timezone-aware value would be collected in the system time zone but parsed in the session's.
    """
    return F.max(moment).cast("timestamp_ntz")


def change_time() -> Column:
    """Return a row's update time, even if it predates creation, or its creation time if null."""
    return coalesce(UPDATED_AT, CREATED_AT)


def changed_since(lower_bound: Column) -> Column:
    """Express `change_time() >= lower_bound` as a predicate Spark can push down to a database."""
    updated_at = col(UPDATED_AT)
    return (updated_at >= lower_bound) | (
        updated_at.isNull() & (col(CREATED_AT) >= lower_bound)
    )


def month_start(moment: Column | str) -> Column:
    """Truncate to the start of the calendar month, as TIMESTAMP_NTZ."""
    return trunc(moment, "month").cast("timestamp_ntz")


def month_number(moment: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return year(moment) * 12 + month(moment)


def epoch_micros(moment: str) -> Column:
    """Convert a TIMESTAMP_NTZ SQL expression to wall-clock microseconds since 1970-01-01."""
    interval_sql = f"{moment} - TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    return expr(f"CAST(CAST({interval_sql} AS DECIMAL(19,6)) * 1000000 AS BIGINT)")
