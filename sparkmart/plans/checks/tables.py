"""Run data quality checks on large tables from another domain: orders and their line items."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, lit, map_from_arrays, when

from sparkmart.functions.bands import is_finite
from sparkmart.models.expectations import MIN_COVERAGE
from sparkmart.operators.joins import skew_aware_join, null_safe_join, union_all
from sparkmart.operators.keys import audit_foreign_key, repeated_keys
from sparkmart.operators.ordering import middle_values
from sparkmart.quality import rules
from sparkmart.quality.suite import observe_counts, run_suite
from sparkmart.scratch import materialize_to_parquet
from sparkmart.session import run_concurrently
from sparkmart.sources.tables import LOAD_ID, read_table
from sparkmart.sources.warehouse import open_target


class ForeignKey(NamedTuple):
    child: str
    column: str
    parent: str
    parent_column: str


FOREIGN_KEYS = (
    ForeignKey("lineitem", "l_orderkey", "orders", "o_orderkey"),
    ForeignKey("lineitem", "l_partkey", "part", "p_partkey"),
    ForeignKey("orders", "o_custkey", "customer", "c_custkey"),
    ForeignKey("labels", "doc_id", "documents", "doc_id"),
    ForeignKey("breed_raw", LOAD_ID, "load_runs", "load_id"),
)

LINEITEM_RULES = (
    rules.not_null("l_shipdate").named("shipdate_not_null"),
    rules.accepted_values("l_returnflag", ["A", "N", "R"]).named("flag_accepted"),
    rules.length_between("l_linestatus", 1, 1).named("status_length"),
    rules.between("l_quantity", 1, 50).named("quantity_between"),
    rules.between("l_discount", 0, 0.1, strictly=True)
    .only_where("l_returnflag = 'R'")
    .named("return_discount_strict"),
    rules.not_below("l_discount", "l_tax").warning().named("discount_ge_tax"),
    rules.expression(
        "unit_price", "try_divide(l_extendedprice, l_quantity) <= 20000"
    ).warning(),
)


def check_lineitem_rules(
    spark: SparkSession, data_dir: str, output: str | None = None, target: str = "dev"
) -> DataFrame:
    """Run row-level rules with filters, strict bounds and severities on the line items, and store the failing rows."""
    line_items, get_checked_counts = observe_counts(
        read_table(spark, data_dir, "lineitem"), [rule.where for rule in LINEITEM_RULES]
    )
    with open_target(spark, output, target).draft() as draft:
        results = run_suite(draft, "lineitem", line_items, LINEITEM_RULES)
    counts_by_test = map_from_arrays(
        lit([rule.test_id for rule in LINEITEM_RULES]), lit(get_checked_counts())
    )
    results = results.withColumn(
        "checked", counts_by_test[col("test_id")].cast("bigint")
    )
    return results.select("test_id", "severity", "checked", "failures", "status")


def find_duplicate_keys(
    spark: SparkSession,
    data_dir: str,
    table: str = "lineitem",
    key: Sequence[str] = ("l_orderkey", "l_linenumber"),
) -> DataFrame:
    """List duplicate keys. ``distinct_rows`` is 1 for exact duplicates and greater for conflicting rows."""
    return repeated_keys(read_table(spark, data_dir, table), key)


def check_relationships(
    spark: SparkSession, data_dir: str, output: str | None = None, target: str = "dev"
) -> DataFrame:
    """Check the referential integrity and parent coverage of each foreign key, and store any orphans.

    ``status`` is ``fail`` if a non-null value has no parent. Otherwise it is ``warn`` if fewer than 80% of the
    parent rows are referenced.
    """
    status = f"""
        case when orphan_rows > 0 then 'fail' when covered_parents < {MIN_COVERAGE} * parent_rows then 'warn'
        else 'pass' end as status"""
    with open_target(spark, output, target).draft() as draft:

        def check_foreign_key(key: ForeignKey) -> DataFrame:
            child = read_table(spark, data_dir, key.child)
            parent = read_table(spark, data_dir, key.parent)
            summary, orphans = audit_foreign_key(
                child, key.column, parent, key.parent_column
            )
            draft.replace(f"{key.child}_{key.column}_orphans", orphans)
            return summary.selectExpr(f"'{key.column}' as relationship", "*", status)

        return union_all(
            list(run_concurrently(spark, check_foreign_key, FOREIGN_KEYS).values())
        )


def exact_price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean and median of the finite prices per return flag, regardless of price cardinality."""
    price = when(is_finite("l_extendedprice"), col("l_extendedprice")).alias("price")
    group_keys = ["l_returnflag"]
    counts = materialize_to_parquet(
        read_table(spark, data_dir, "lineitem").groupBy(*group_keys, price).count(),
        "prices",
    )
    summary = counts.groupBy(*group_keys).agg(
        expr("sum(count) as row_count"),
        expr("sum(if(price is null, 0, count)) as value_count"),
        expr("count(price) as distinct_values"),
        expr(
            "try_divide(sum(price * count), sum(if(price is null, 0, count))) as mean"
        ),
    )
    summary = materialize_to_parquet(summary, "summary")
    counts_with_totals = skew_aware_join(
        counts.filter("price is not null"),
        summary.select(*group_keys, "value_count"),
        group_keys,
    )
    medians = (
        middle_values(counts_with_totals, ["price"], group_keys)
        .groupBy(*group_keys)
        .agg(avg("price").alias("median"))
    )
    return null_safe_join(summary, medians, group_keys, "left")
