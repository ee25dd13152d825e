"""Run data tests configured in a rules table, so that adding a test requires no code change."""

from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import NumericType, StringType, StructType

from sparkmart.functions.columns import quoted, sql_literal
from sparkmart.operators.joins import union_all
from sparkmart.quality import rules
from sparkmart.quality.suite import count_checked_rows, suite_results
from sparkmart.sources.warehouse import Draft

# Maximum number of rules per scan. Longer lists are batched to keep each query plan small.
RULES_PER_SCAN = 100


def compile_rule(
    config: Row, schema: StructType, group_column: str
) -> rules.Rule | None:
    """Build a rule from a config row. Return None if its kind or column is unknown, or they are incompatible."""
    column = config.column_name
    if column not in schema.names:
        return None
    bounds = (config.min_value, config.max_value, bool(config.strictly))
    match config.kind, schema[column].dataType:
        case "not_null", _:
            rule = rules.not_null(column)
        case "unique", _:
            rule = rules.unique(column)
        case "accepted_values", _:
            rule = rules.accepted_values(column, config.accepted or [])
        case "between", NumericType():
            rule = rules.between(column, *bounds)
        case "length_between", StringType():
            rule = rules.length_between(column, *bounds)
        case _:
            return None
    if config.where_group is not None:
        rule = rule.only_where(
            f"{quoted(group_column)} = {sql_literal(config.where_group)}"
        )
    return (rule.warning() if config.severity == "warn" else rule).named(
        str(config.rule_id)
    )


def run_declared(
    audit: Draft,
    name: str,
    df: DataFrame,
    rules_df: DataFrame,
    group_column: str,
    rules_per_scan: int = RULES_PER_SCAN,
) -> DataFrame:
    """Run the configured rules and return ``checked``, ``failures`` and ``status`` for each ``rule_id``.

    The status is ``error`` if the rule cannot run. ``rules_df`` has the schema of the ``quality_rules``
    table, in which ``where_group`` is a value of ``group_column``. Failing rows overwrite ``<name>_failures``.
    """
    valid_rules = filter(
        None,
        (
            compile_rule(row, df.schema, group_column)
            for row in rules_df.toLocalIterator()
        ),
    )
    results = []
    while (batch := list(islice(valid_rules, rules_per_scan))) or not results:
        write_failures = partial(
            audit.append if results else audit.replace, f"{name}_failures"
        )
        results.append(
            suite_results(write_failures, df, batch).join(
                count_checked_rows(df, batch), "test_id"
            )
        )
    return (
        rules_df.selectExpr("rule_id", "string(rule_id) as test_id")
        .join(union_all(results), "test_id", "left")
        .selectExpr(
            "rule_id", "checked", "failures", "coalesce(status, 'error') as status"
        )
    )
