"""Run a list of rules against a table in as few scans as possible, and store the failing rows.

All row rules share one scan and all table rules share one aggregation, regardless of their number. A unique
key and its supersets share one shuffle. Failures are counted during the write, so a test's failure count
always matches its stored rows.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, lit

from sparkmart.functions.columns import quoted, sql_literal
from sparkmart.operators.joins import can_broadcast, null_safe_join, union_all
from sparkmart.quality.rules import (
    KeyRule,
    QueryRule,
    RowRule,
    Rule,
    SchemaRule,
    TableRule,
)
from sparkmart.scratch import materialize_to_parquet
from sparkmart.sources.tables import literal_table
from sparkmart.sources.warehouse import Draft


def run_suite(
    audit: Draft, name: str, df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Run the rules, overwrite ``<name>_failures`` with the failing rows, and return ``suite_results``."""
    return suite_results(partial(audit.replace, f"{name}_failures"), df, rules)


def failing_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per failure, with its ``test_id`` and the columns of ``df``.

    Failures that are not row-level populate only the relevant columns and report their details
    in ``observed``.
    """
    if duplicates := [
        test_id
        for test_id, count in Counter(rule.test_id for rule in rules).items()
        if count > 1
    ]:
        raise ValueError(f"several tests are named {duplicates}")
    if reserved := {"test_id", "observed"} & {name.lower() for name in df.columns}:
        raise ValueError(
            f"rename the columns {sorted(reserved)}; failing rows need these names"
        )

    def filter_rules(rule_type: type[Rule]) -> list:
        return [rule for rule in rules if isinstance(rule, rule_type)]

    return union_all(
        [
            row_failures(df, filter_rules(RowRule)).selectExpr(
                "*", "string(null) as observed"
            ),
            *_table_failures(df, filter_rules(TableRule)),
            *_query_failures(df, filter_rules(QueryRule)),
            *_schema_failures(df, filter_rules(SchemaRule)),
        ]
    )


def row_failures(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Return each row once per rule it violates, tagged with that rule's ``test_id``."""
    any_failed = " or ".join(rule.broken for rule in rules) or "false"
    failed_ids = (
        ", ".join(
            f"if({rule.broken}, {sql_literal(rule.test_id)}, null)" for rule in rules
        )
        or "string(null)"
    )
    return (
        df.filter(any_failed)
        .selectExpr(f"explode(array({failed_ids})) test_id", "*")
        .filter("test_id is not null")
    )


def suite_results(
    write_failures: Callable[[DataFrame], object], df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Pass the failing rows to ``write_failures``, which must write them, and count them during that write.

    Returns one row per rule: ``test_id``, ``severity``, ``failures`` and ``status`` (``pass``, ``warn`` or ``fail``).
    """
    failures, get_counts = observe_counts(
        failing_rows(df, rules),
        [f"test_id = {sql_literal(rule.test_id)}" for rule in rules],
    )
    write_failures(failures)
    results = [
        (
            rule.test_id,
            rule.severity,
            count,
            "pass" if not count else "warn" if rule.severity == "warn" else "fail",
        )
        for rule, count in zip(rules, get_counts(), strict=True)
    ]
    return literal_table(
        df.sparkSession,
        results,
        "test_id string, severity string, failures bigint, status string",
    )


def observe_counts(
    df: DataFrame, conditions: Sequence[str]
) -> tuple[DataFrame, Callable[[], list[int]]]:
    """Return the observed DataFrame and a getter for the row count per SQL condition, available after an action."""
    metrics = Observation()
    count_exprs = ", ".join(f"count_if({condition})" for condition in conditions)
    return (
        df.observe(metrics, F.count("*"), expr(f"array({count_exprs}) as counts")),
        lambda: metrics.get["counts"],
    )


def count_checked_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the rows that match each rule's filter, returning ``test_id`` and ``checked``."""
    map_entries = ", ".join(
        f"{sql_literal(rule.test_id)}, count_if({rule.where})" for rule in rules
    )
    counts_df = df.agg(
        F.count("*"), expr(f"cast(map({map_entries}) as map<string, bigint>) as counts")
    )
    return counts_df.select(explode("counts").alias("test_id", "checked"))


def _table_failures(df: DataFrame, rules: Sequence[TableRule]) -> Iterator[DataFrame]:
    for row_filter in dict.fromkeys(rule.where for rule in rules):
        result_exprs = ", ".join(
            f"({sql_literal(rule.test_id)}, {rule.holds}, to_json(struct({rule.observed})))"
            for rule in rules
            if rule.where == row_filter
        )
        results = df.filter(row_filter).selectExpr(f"array({result_exprs}) as verdicts")
        yield results.selectExpr(
            "inline(verdicts) as (test_id, holds, observed)"
        ).filter("not holds").drop("holds")


def _query_failures(df: DataFrame, rules: Sequence[QueryRule]) -> Iterator[DataFrame]:
    shared_keys = _shared_keys([rule for rule in rules if isinstance(rule, KeyRule)])
    get_candidates = cache(
        lambda row_filter, key: _find_duplicate_candidates(
            df.filter(row_filter), sorted(key)
        )
    )
    for rule in rules:
        input_df = (
            get_candidates(*shared_keys[rule.test_id])
            if rule.test_id in shared_keys
            else df.filter(rule.where)
        )
        yield rule.failing_rows(input_df).withColumn("test_id", lit(rule.test_id))


def _shared_keys(rules: Sequence[KeyRule]) -> dict[str, tuple[str, frozenset[str]]]:
    """Map each test to its row filter and the smallest tested subset of its key, if another test shares both."""

    def find_smallest_key(rule: KeyRule) -> frozenset[str]:
        return min(
            (
                other.key
                for other in rules
                if other.where == rule.where and other.key <= rule.key
            ),
            key=len,
        )

    keys_by_test = {
        rule.test_id: (rule.where, find_smallest_key(rule)) for rule in rules
    }
    test_counts = Counter(keys_by_test.values())
    return {
        test_id: key for test_id, key in keys_by_test.items() if test_counts[key] > 1
    }


def _find_duplicate_candidates(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return rows with duplicate keys (null-safe), or all rows if there are too many such keys to broadcast."""
    join_keys = {
        f"_key_{index}": col(quoted(column)) for index, column in enumerate(key_columns)
    }
    keyed_df = df.withColumns(join_keys)
    duplicates = materialize_to_parquet(
        keyed_df.groupBy(*join_keys).count().filter("count > 1").drop("count"),
        "repeated-keys",
    )
    if not can_broadcast(duplicates):
        return df
    return null_safe_join(
        keyed_df, broadcast(duplicates), list(join_keys), "left_semi"
    ).drop(*join_keys)


def _schema_failures(df: DataFrame, rules: Sequence[SchemaRule]) -> Iterator[DataFrame]:
    dtypes = dict(df.dtypes)
    if failures := [
        (rule.test_id, message) for rule in rules if (message := rule.fault(dtypes))
    ]:
        yield literal_table(
            df.sparkSession, failures, "test_id string, observed string"
        )
