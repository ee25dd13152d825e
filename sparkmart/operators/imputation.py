"""Impute missing numeric values from similar rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from sparkmart.operators.joins import skew_aware_join
from sparkmart.scratch import materialize_to_parquet


def with_peer_median(
    df: DataFrame,
    value_expr: str,
    group_cols: Sequence[str],
    min_peers: int,
    output_col: str,
) -> DataFrame:
    """Add the median of the SQL expression ``value_expr`` over each row's most specific peer group, ignoring nulls.

    Peers match on all ``group_cols``. Groups with fewer than ``min_peers`` values roll up by dropping the last
    column, falling back to the global median. Values must come from a small, fixed set, such as a grid.
    """
    non_null_df = df.selectExpr(*group_cols, f"{value_expr} as _value").filter(
        "_value is not null"
    )
    counts_df = non_null_df.groupBy(*group_cols, "_value").count()
    rollup_df = counts_df.rollup(*group_cols).agg(
        expr("grouping_id() as _level"),
        expr("sum(count) as _peers"),
        expr("percentile(_value, 0.5, count) as _median"),
    )
    medians_df = materialize_to_parquet(rollup_df, "medians")
    median_cols = []
    for level in range(len(group_cols) + 1):
        join_keys = group_cols[: len(group_cols) - level]
        level_df = medians_df.filter(f"_level = {2**level - 1}")
        if join_keys:
            eligible_df = level_df.filter(f"_peers >= {min_peers:d}").selectExpr(
                *join_keys, f"_median as _median_{level}"
            )
            df = skew_aware_join(df, eligible_df, join_keys, "left")
        else:
            df = df.withColumn(f"_median_{level}", level_df.select("_median").scalar())
        median_cols.append(f"_median_{level}")
    return df.withColumn(output_col, coalesce(*median_cols)).drop(*median_cols)
