"""Parse numeric ranges such as ``23 - 29`` or ``10 - 12 years`` from trimmed text."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, pmod

from sparkmart.functions.columns import ColumnOrName, as_column
from sparkmart.functions.text import first_match

# A complete run of digits. A match never starts or ends mid-run, so long runs match in linear time.
_DIGIT_RUN = r"(?<![0-9])([0-9]++)"
_DECIMAL = r"([0-9]++(?:\.[0-9]++)?)"
_DECIMAL_RANGE = rf"\A{_DECIMAL}(?: *+[-–] *+{_DECIMAL})?\z"


def range_min(text: ColumnOrName) -> Column:
    """Extract the leading integer, or null if there is none or it overflows a bigint."""
    return first_match(text, r"\A([0-9]+)").try_cast("bigint")


def range_max(text: ColumnOrName, unit: str | None = None) -> Column:
    """Extract the trailing integer or, given a ``unit`` pattern, the first integer followed by that unit.

    Only integers are parsed, so ``2.7 - 4.5`` yields 5. Use ``decimal_midpoint`` for fractional values.
    """
    suffix_pattern = r"\z" if unit is None else rf"\s*+(?:{unit})"
    return first_match(text, _DIGIT_RUN + suffix_pattern).try_cast("bigint")


def midpoint(low: ColumnOrName, high: ColumnOrName) -> Column:
    """Return the mean of two bounds, or null if either is null. They are added as doubles to avoid integer overflow."""
    return (as_column(low).cast("double") + as_column(high).cast("double")) / 2


def decimal_midpoint(text: ColumnOrName) -> Column:
    """Parse the entire text as a decimal number or range and return its midpoint, or null if it doesn't match."""
    low, high = (
        first_match(text, _DECIMAL_RANGE, group).cast("double") for group in (1, 2)
    )
    return coalesce(midpoint(high, low), low)


def bucket_start(value: ColumnOrName, width: Column | float) -> Column:
    """Round the value down to a multiple of ``width``. Unlike ``floor``, this is not limited to the bigint range."""
    return as_column(value) - pmod(value, width)


def in_halves(value: ColumnOrName) -> Column:
    """Double the midpoint of two integers and cast it to bigint, so that sums are exact."""
    return (as_column(value) * 2).cast("bigint")
