"""Date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted date and time formats. Year 0000 is invalid.
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def parse_iso_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, returning null for other formats and invalid dates."""
    return F.when(text.rlike(rf"\A{ISO_DATE}\z"), text.try_cast("date"))


def strict_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.ffffff]`` as ``timestamp_ntz``; return null for other input."""
    return F.when(
        text.rlike(rf"\A{ISO_DATE} {ISO_TIME}\z"), text.try_cast("timestamp_ntz")
    )


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds, with no daylight saving adjustment."""
    since_epoch = timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (since_epoch.cast("decimal(19,6)") * 1_000_000).cast("long")


def utc_midnight(day: Column) -> Column:
    """Return midnight UTC on ``day`` as a timestamp, the type that watermarks require."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400)
