"""Single-pass approximate aggregations with bounded memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    spark_partition_id,
)

from sparkmart.functions.columns import ColumnOrName, quoted, sql_literal

# 2**14 registers give a standard error of 0.8%.
LOG_REGISTERS = 14

# A percentile's relative rank error is about 1 / accuracy.
QUANTILE_ACCURACY = 2_000

# Number of tasks that pre-merge sketches to keep the final merge small.
MERGE_FAN_IN = 64


def build_distinct_sketches(df: DataFrame, value_col: str, group_col: str) -> DataFrame:
    """Compute each group's exact ``row_count`` and a mergeable HyperLogLog ``sketch`` of its distinct non-null values."""
    return df.groupBy(group_col).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(value_col, LOG_REGISTERS).alias("sketch"),
    )


def merge_sketches(sketches_df: DataFrame, group_col: str) -> DataFrame:
    """Merge ``build_distinct_sketches`` results from disjoint inputs into one row per group."""
    return sketches_df.groupBy(group_col).agg(
        F.sum("row_count").alias("row_count"), hll_union_agg("sketch").alias("sketch")
    )


def estimate_distinct_counts(sketches_df: DataFrame, group_col: str) -> DataFrame:
    """Add distinct count estimates per group (``in_group``) and cumulatively in group order (``so_far``). Meant for few groups."""
    cumulative_window = Window.orderBy(group_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_estimate = hll_sketch_estimate(
        hll_union_agg("sketch").over(cumulative_window)
    )
    return sketches_df.withColumns(
        {"in_group": hll_sketch_estimate("sketch"), "so_far": cumulative_estimate}
    )


def approx_percentiles(value_col: ColumnOrName, percentiles: Sequence[int]) -> Column:
    """Build an aggregate that estimates the given percentiles (0 to 100). Each estimate is one of the input values."""
    return percentile_approx(
        value_col, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )


def heavy_hitters(df: DataFrame, columns: Sequence[str], min_share: float) -> DataFrame:
    """Return each non-null ``value`` that accounts for at least ``min_share`` of ``total_rows``, per ``source_column``.

    The error in ``estimated_rows`` is less than a quarter of that threshold. Values below half the
    threshold are never returned; values between half and the full threshold may be.
    """
    max_items_tracked = round(20 / min_share)
    top_k = round(2 / min_share)
    map_args = ", ".join(
        f"{sql_literal(column)}, approx_top_k_accumulate(string({quoted(column)}), {max_items_tracked})"
        for column in columns
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    return (
        df.groupBy(spark_partition_id() % MERGE_FAN_IN)
        .agg(expr("count(*) as total_rows"), expr(f"map({map_args}) as sketches"))
        .selectExpr("total_rows", "explode(sketches) as (source_column, sketch)")
        .groupBy("source_column")
        .agg(expr("sum(total_rows) as total_rows"), expr(f"{top_k_expr} as commonest"))
        .selectExpr(
            "source_column",
            "inline(commonest) as (value, estimated_rows)",
            "total_rows",
        )
        .filter(
            f"value is not null and estimated_rows >= {0.75 * min_share} * total_rows"
        )
    )
