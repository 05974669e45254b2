"""Date and timestamp expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Manually entered years outside this range are treated as data entry errors.
FIRST_YEAR = 2000
LAST_YEAR = 2099

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def make_valid_date(year: str, month: str, day: str) -> Column:
    """Build a date from three integer columns; null if invalid or the year is out of range."""
    zero = F.lit(0)
    midnight = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return F.when(F.col(year).between(FIRST_YEAR, LAST_YEAR), midnight.cast("date"))


def month_start(date_col: Column) -> Column:
    """Truncate a date or TIMESTAMP_NTZ to the first day of its month."""
    return F.trunc(date_col.cast("date"), "month")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def epoch_seconds(utc_timestamp: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to Unix epoch seconds with microsecond precision."""
    return (utc_timestamp - F.expr(_EPOCH)).cast("decimal(18, 6)")


def to_instant(utc_timestamp: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to the TIMESTAMP type required by watermarks."""
    return F.timestamp_seconds(epoch_seconds(utc_timestamp))


def from_instant(instant: Column) -> Column:
    """Convert a TIMESTAMP to a UTC TIMESTAMP_NTZ. The inverse of `to_instant`."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(
        instant
    )
