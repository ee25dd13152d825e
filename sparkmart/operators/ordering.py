"""Running totals, ranks and exact medians for groups of any size.

A plain window sorts each group in a single task. These operators range-partition the rows into roughly
equal partitions instead, sort each partition in its own task, and combine only the partition totals.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    percentile_approx,
    spark_partition_id,
)

from sparkmart.functions.columns import ColumnOrName, as_column
from sparkmart.operators.joins import skew_aware_join, null_safe_join
from sparkmart.scratch import checkpoint_df, materialize_to_parquet

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)

# The sketch guarantees a relative rank error of at most 1 / accuracy. The margin allows five times that.
_SKETCH_ACCURACY = 1_000
_QUANTILE_MARGIN = 5 / _SKETCH_ACCURACY


class Ranking(NamedTuple):
    """A column to rank by in descending order, either globally or partitioned by the ``within`` column."""

    value: str
    within: str | None = None


def with_range_partition_id(
    df: DataFrame, order_by: Sequence[ColumnOrName], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition ID as ``_slice``.

    Spark chooses the partition count unless ``num_partitions`` is set. Range boundaries are sampled, so
    checkpoint the result before reading it twice.
    """
    partitioned_df = (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.repartitionByRange(*order_by)
    )
    return partitioned_df.withColumn("_slice", spark_partition_id())


def with_exclusive_running_sum(
    df: DataFrame,
    output_col: str,
    weight_col: ColumnOrName,
    order_by: Sequence[ColumnOrName],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``weight_col`` over the preceding rows in each group, or 0 for the first row."""
    partitioned_df = checkpoint_df(
        with_range_partition_id(
            df.withColumn("_weight", as_column(weight_col)), [*group_cols, *order_by]
        )
    )
    partition_cols = [*group_cols, "_slice"]
    totals_df = partitioned_df.groupBy(*partition_cols).agg(
        F.sum("_weight").alias("_weight")
    )
    # At most one group spans each partition boundary, so each partition has at most one nonzero offset.
    offsets_df = totals_df.select(
        *partition_cols,
        _sum_preceding("_weight", group_cols, ["_slice"]).alias("_carry"),
    ).filter("_carry != 0")
    local_sums_df = partitioned_df.withColumn(
        output_col, _sum_preceding("_weight", partition_cols, order_by)
    )
    return (
        null_safe_join(local_sums_df, broadcast(offsets_df), partition_cols, "left")
        .withColumn(output_col, col(output_col) + coalesce("_carry", lit(0)))
        .drop("_weight", "_slice", "_carry")
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[ColumnOrName],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must break all ties."""
    return with_exclusive_running_sum(
        df, output_col, lit(1), order_by, group_cols
    ).withColumn(output_col, col(output_col) + 1)


def with_ranks(df: DataFrame, rankings: Mapping[str, Ranking]) -> DataFrame:
    """Add a rank column per ranking: 1 plus the number of rows with a greater value, or null for a null value.

    Only the distinct values are sorted, for all rankings at once. ``df`` is evaluated twice.
    """
    stack_args = ", ".join(
        f"'{rank_col}', {group_col or 'null'}, {value_col}"
        for rank_col, (value_col, group_col) in rankings.items()
    )
    counts_df = (
        df.selectExpr(
            f"stack({len(rankings)}, {stack_args}) as (_ranking, _within, _value)"
        )
        .filter("_value is not null")
        .groupBy("_ranking", "_within", "_value")
        .count()
    )
    ranked_df = with_exclusive_running_sum(
        counts_df, "_ahead", "count", [desc("_value")], ["_ranking", "_within"]
    )
    ranked_df = materialize_to_parquet(ranked_df, "ranks")
    for rank_col, (value_col, group_col) in rankings.items():
        join_keys = {value_col: "_value"} | (
            {group_col: "_within"} if group_col else {}
        )
        lookup_df = (
            ranked_df.filter(f"_ranking = '{rank_col}'")
            .selectExpr(*join_keys.values(), "_ahead + 1")
            .toDF(*join_keys, rank_col)
        )
        df = skew_aware_join(df, lookup_df, list(join_keys), "left")
    return df


def exact_medians(
    df: DataFrame, value_col: str, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute the exact ``median``, the non-null ``value_count`` and any extra ``aggregates`` per group.

    Spark's built-in ``median`` holds all of a group's distinct values in one task's memory. This function
    first bounds the median with a quantile sketch. Values outside the bounds are only counted, leaving about
    1% to sort. The query fails if the counts place the median outside the bounds. ``df`` is evaluated twice.
    """
    median_bounds = percentile_approx(
        value_col, [0.5 - _QUANTILE_MARGIN, 0.5 + _QUANTILE_MARGIN], _SKETCH_ACCURACY
    ).alias("_bracket")
    value_count = count(value_col).alias("value_count")
    summary_df = materialize_to_parquet(
        df.groupBy(*group_cols).agg(*aggregates, value_count, median_bounds), "summary"
    )
    values_df = df.select(*group_cols, col(value_col).alias("_value")).filter(
        "_value is not null"
    )
    side_expr = "case when _value < _bracket[0] then -1 when _value > _bracket[1] then 1 else 0 end"
    counts_df = (
        skew_aware_join(
            values_df,
            summary_df.select(*group_cols, "value_count", "_bracket"),
            group_cols,
        )
        .withColumn("_side", expr(side_expr))
        .groupBy(
            *group_cols,
            "value_count",
            "_side",
            expr("if(_side = 0, _value, null) as _value"),
        )
        .count()
    )
    validated_value = expr(
        "if(_side = 0, _value, raise_error('the sketch missed the median'))"
    )
    medians_df = (
        middle_values(counts_df, ["_side", "_value"], group_cols)
        .groupBy(*group_cols)
        .agg(avg(validated_value).alias("median"))
    )
    return null_safe_join(summary_df.drop("_bracket"), medians_df, group_cols, "left")


def middle_values(
    counts_df: DataFrame, order_by: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Return each group's one or two middle values, given distinct values with their ``count`` and the group's ``value_count``.

    The median of n values lies at cumulative count n / 2, which falls either inside one value's
    cumulative range or on the boundary between two ranges.
    """
    cumulative_df = with_exclusive_running_sum(
        counts_df, "_start", "count", order_by, group_cols
    )
    return cumulative_df.filter(
        "value_count / 2 between _start and _start + count"
    ).drop("_start")


def _sum_preceding(
    weight_col: str, group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> Column:
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    return coalesce(F.sum(weight_col).over(preceding_window), lit(0))
