"""Bucket numeric values into labelled ranges."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from sparkmart.functions.columns import ColumnOrName, as_column


def case_when(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value for the first true condition."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def bucket_by_lower_bound(
    value: ColumnOrName, lower_bounds: Mapping[Any, float], otherwise: Any
) -> Column:
    """Return the label with the highest lower bound <= ``value``. Smaller and null values get ``otherwise``."""
    value = as_column(value)
    sorted_labels = sorted(lower_bounds, key=lower_bounds.get, reverse=True)
    return case_when(
        ((value >= lower_bounds[label], label) for label in sorted_labels), otherwise
    )


def bucket_by_upper_bound(
    value: ColumnOrName, upper_bounds: Mapping[Any, float], otherwise: Any
) -> Column:
    """Return the label with the lowest upper bound > ``value``. Other values, including null, get ``otherwise``."""
    value = as_column(value)
    sorted_labels = sorted(upper_bounds, key=upper_bounds.get)
    return case_when(
        ((value < upper_bounds[label], label) for label in sorted_labels), otherwise
    )


def meets_threshold(value: ColumnOrName, threshold: float) -> Column:
    """Return whether the value is at least the threshold. A null value yields false rather than null."""
    return coalesce(as_column(value) >= threshold, lit(False))


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and +/-infinity. One comparison is enough because Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")
