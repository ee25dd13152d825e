"""Linear regression and correlation computed from sums of products.

The inputs are integers, so their sums are exact and independent of summation order.
Zero variance and singular systems can therefore be detected without a floating-point tolerance.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, sqrt, try_divide


def fit_linear_regression(
    df: DataFrame, features: Sequence[Column], target: Column
) -> list[float] | None:
    """Return the least-squares intercept and one coefficient per feature, or None if there is no unique solution."""
    terms = [lit(1).cast("bigint"), *features]
    sums = df.agg(
        *(F.sum(left * right) for left in terms for right in (*terms, target))
    ).first()
    exact_sums = [Fraction(value or 0) for value in sums]
    num_cols = len(terms) + 1
    equations = [
        exact_sums[start : start + num_cols]
        for start in range(0, len(exact_sums), num_cols)
    ]
    # Gauss-Jordan elimination. A zero pivot in the normal equations means that a feature is linearly dependent.
    for column in range(len(terms)):
        pivot_row = equations[column]
        if pivot_row[column] == 0:
            return None
        scaled_row = [value / pivot_row[column] for value in pivot_row]
        equations = [
            (
                scaled_row
                if row is pivot_row
                else [
                    value - row[column] * scaled
                    for value, scaled in zip(row, scaled_row)
                ]
            )
            for row in equations
        ]
    return [float(row[-1]) for row in equations]


def correlation_aggregates(x: Column, y: Column) -> dict[str, Column]:
    """Return the aggregate expressions that ``with_correlation`` needs. They are additive across groups."""
    terms = {"n": lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    return {name: F.sum(term).alias(name) for name, term in terms.items()}


def with_correlation(sums_df: DataFrame) -> DataFrame:
    """Add the Pearson ``correlation`` and the ``slope`` of y on x; each is null if it divides by a zero variance."""

    def scaled_cov(a: str, b: str) -> Column:
        return expr(
            f"double(cast(n as decimal(18)) * {a}{b} - cast({a} as decimal(18)) * {b})"
        )

    correlation = try_divide(
        scaled_cov("x", "y"), sqrt(scaled_cov("x", "x") * scaled_cov("y", "y"))
    )
    return sums_df.withColumns(
        {
            "correlation": correlation,
            "slope": try_divide(scaled_cov("x", "y"), scaled_cov("x", "x")),
        }
    )
