"""Helpers for UTC ``timestamp_ntz`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring, translate

from sparkmart.functions.columns import ColumnOrName, as_column


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp like ``20250131T020005Z``, truncated to whole seconds.

    ``date_format`` would convert through the session time zone and shift timestamps that fall in a DST gap.
    """
    truncated = substring(as_column(timestamp).cast("string"), 1, 19)
    return concat(translate(truncated, " -:", "T"), lit("Z"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(20, 6)")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return the microseconds since the Unix epoch."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return (seconds_between(epoch, timestamp) * 1_000_000).cast("bigint")
