"""The kinds of data test. A test passes if it finds no failing rows, and a null verdict passes.

Rules are plain values that need no session, unless they compare with a second table::

    between("weight", 0.5, 120).only_where("unit = 'kg'").warning()
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field, replace
from decimal import Decimal
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from sparkmart.functions.columns import quoted, sql_literal
from sparkmart.operators.joins import skew_aware_join
from sparkmart.scratch import materialize_to_parquet

Bound = int | float | None


@dataclass(frozen=True)
class Rule:
    """What all tests have: a name, a ``severity`` of ``error`` or ``warn``, and the rows that they cover."""

    test_id: str
    severity: str = field(default="error", kw_only=True)
    where: str = field(default="true", kw_only=True)

    def named(self, test_id: str) -> Self:
        return replace(self, test_id=test_id)

    def warning(self) -> Self:
        """The same test, but one that never blocks a release."""
        return replace(self, severity="warn")

    def only_where(self, condition: str) -> Self:
        return replace(self, where=condition)


@dataclass(frozen=True)
class RowRule(Rule):
    """A SQL condition that ``holds`` for every row."""

    holds: str

    @property
    def broken(self) -> str:
        """A SQL condition that is true for the failing rows, and false or null for the others."""
        return f"(({self.where}) and not ({self.holds}))"


@dataclass(frozen=True)
class TableRule(Rule):
    """A SQL condition on aggregates that ``holds`` for the table. If not, ``observed`` is reported."""

    holds: str
    observed: str


@dataclass(frozen=True)
class QueryRule(Rule):
    """A test that needs a query of its own to find the failing rows."""

    failing_rows: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class KeyRule(QueryRule):
    """A test that only rows can break which agree with another in all columns of the ``key``."""

    key: frozenset[str]


@dataclass(frozen=True)
class SchemaRule(Rule):
    """A test of the columns' names and types. ``fault`` says what is wrong with them, if anything."""

    fault: Callable[[dict[str, str]], str | None]


def expression(test_id: str, holds: str) -> RowRule:
    """Any SQL condition on a row."""
    return RowRule(test_id, holds)


def not_null(column: str) -> RowRule:
    return RowRule(f"{column}.not_null", f"{quoted(column)} is not null")


def accepted_values(column: str, values: Iterable[str | None]) -> RowRule:
    """The value, as text, is one of ``values``. A null among them is ignored, as it would hide all failures."""
    listed = ", ".join(sql_literal(value) for value in values if value is not None)
    holds = (
        f"string({quoted(column)}) in ({listed})"
        if listed
        else f"{quoted(column)} is null"
    )
    return RowRule(f"{column}.accepted_values", holds)


def between(column: str, low: Bound, high: Bound, strictly: bool = False) -> RowRule:
    """The value lies within the bounds. A missing bound is open; ``strictly`` excludes the bounds themselves."""
    return RowRule(f"{column}.between", _within(quoted(column), low, high, strictly))


def length_between(
    column: str, low: Bound, high: Bound, strictly: bool = False
) -> RowRule:
    """Like ``between``, for the text's length in code points."""
    return RowRule(
        f"{column}.length",
        _within(f"char_length({quoted(column)})", low, high, strictly),
    )


def not_below(column: str, other: str, strictly: bool = False) -> RowRule:
    """The value is at least that of another column or, ``strictly``, above it."""
    return RowRule(
        f"{column}.not_below_{other}",
        f"{quoted(column)} {'>' if strictly else '>='} {quoted(other)}",
    )


def unique(*columns: str) -> KeyRule:
    """No value or combination occurs twice; each one that does is one failure. All-null ones are ignored."""
    test_id = f"{columns[0]}.unique" if len(columns) == 1 else "table.compound_unique"
    filled = " or ".join(f"{quoted(column)} is not null" for column in columns)
    return KeyRule(
        test_id,
        lambda rows: _find_duplicate_keys(rows.filter(filled), columns),
        frozenset(columns),
    )


def unique_combination(*columns: str) -> KeyRule:
    """Like ``unique``, but null is a value like any other."""
    return KeyRule(
        "table.unique_combination",
        lambda rows: _find_duplicate_keys(rows, columns),
        frozenset(columns),
    )


def relationships(column: str, parent: DataFrame, parent_column: str) -> QueryRule:
    """Every non-null value occurs in the parent table. Only the different values are compared with it."""

    def orphans(rows: DataFrame) -> DataFrame:
        keys = parent.select(col(quoted(parent_column)).alias(column))
        values = (
            rows.select(quoted(column))
            .filter(f"{quoted(column)} is not null")
            .distinct()
        )
        unknown = values.join(keys, column, "left_anti")
        return skew_aware_join(
            rows, materialize_to_parquet(unknown, "orphans"), [column], "left_semi"
        )

    return QueryRule(f"{column}.relationships", orphans)


def coverage(column: str, parent: DataFrame, share: float) -> QueryRule:
    """The column has at least ``share`` as many different values as the parent has rows; else every row fails."""

    def all_or_none(rows: DataFrame) -> DataFrame:
        found = rows.agg(count_distinct(quoted(column))).scalar()
        needed = parent.agg(count("*") * lit(Decimal(str(share)))).scalar()
        return rows.filter(found < needed)

    return QueryRule("table.coverage", all_or_none)


def equal_row_count(other: DataFrame) -> QueryRule:
    """The table has as many rows as another."""

    def mismatch(rows: DataFrame) -> DataFrame:
        sides = rows.selectExpr("true as own").union(other.selectExpr("false as own"))
        counts = sides.selectExpr(
            "count_if(own) as row_count", "count_if(not own) as expected"
        )
        return counts.filter("row_count != expected").selectExpr(
            "to_json(struct(*)) as observed"
        )

    return QueryRule("table.equal_rowcount", mismatch)


def row_count_between(low: Bound, high: Bound) -> TableRule:
    return TableRule(
        "table.row_count", _within("count(*)", low, high), "count(*) as row_count"
    )


def mean_between(column: str, low: Bound, high: Bound) -> TableRule:
    """The mean of the non-null values lies within the bounds; it passes if there are none."""
    mean = f"avg({quoted(column)})"
    return TableRule(f"{column}.mean", _within(mean, low, high), f"{mean} as mean")


def median_between(column: str, low: float, high: float) -> TableRule:
    """The exact median lies within the bounds, decided in one pass without sorting.

    The median is beyond a bound if most values are. If exactly half are, it is the mean of the two
    values on either side of that bound.
    """
    value = f"double({quoted(column)})"

    def median_is(beyond: str, nearest_beyond: str, nearest_within: str) -> str:
        outside = f"{value} {beyond}"
        surplus = f"2 * count_if({outside}) - count({value})"
        neighbours = f"{nearest_beyond}(if({outside}, {value}, null)) + {nearest_within}(if({outside}, null, {value}))"
        return f"{surplus} > 0 or ({surplus} = 0 and ({neighbours}) / 2 {beyond})"

    below = f"< {sql_literal(low)}"
    above = f"> {sql_literal(high)}"
    holds = (
        f"not ({median_is(below, 'max', 'min')} or {median_is(above, 'min', 'max')})"
    )
    observed = f"count({value}) as counted, count_if({value} {below}) as below, count_if({value} {above}) as above"
    return TableRule(f"{column}.median", holds, observed)


def of_type(column: str, *types: str) -> SchemaRule:
    """The column has one of these types, named as in ``DataFrame.dtypes``."""

    def fault(columns: dict[str, str]) -> str | None:
        return (
            None
            if columns.get(column) in types
            else f"{column} is {columns.get(column, 'missing')}"
        )

    return SchemaRule(
        f"{column}.type" if len(types) == 1 else f"{column}.type_list", fault
    )


def columns_in_order(expected: Sequence[str]) -> SchemaRule:
    """The table has exactly these columns, in this order."""

    def fault(columns: dict[str, str]) -> str | None:
        return (
            None
            if list(columns) == list(expected)
            else f"the columns are {', '.join(columns)}"
        )

    return SchemaRule("table.column_order", fault)


def _within(value: str, low: Bound, high: Bound, strictly: bool = False) -> str:
    or_equal = "" if strictly else "="
    limits = {">": low, "<": high}
    terms = [
        f"{value} {sign}{or_equal} {sql_literal(bound)}"
        for sign, bound in limits.items()
        if bound is not None
    ]
    return " and ".join(terms) or "true"


def _find_duplicate_keys(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    key = [quoted(column) for column in columns]
    repeated = rows.groupBy(*key).agg(count("*").alias("_rows")).filter("_rows > 1")
    return repeated.selectExpr(*key, "to_json(struct(_rows as row_count)) as observed")
