"""Compute failure streaks for named checks over a long run history.

Runs are range-partitioned so that a skewed group is spread across many tasks. Each partition is
summarized independently, and adjacent summaries are then merged in order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    collect_list,
    concat,
    expr,
    get,
    greatest,
    inline,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from sparkmart.operators.ordering import with_range_partition_id
from sparkmart.operators.tuning import get_task_count


def failure_streaks(
    runs_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    check_col: str,
    failed_checks: Column,
    passed_checks: Column,
) -> DataFrame:
    """Compute ``runs``, ``failed_runs``, ``flips``, ``longest_streak``, ``current_streak`` and ``last_failed_at``
    per group and check, with the check name in ``check_col``.

    ``failed_checks`` and ``passed_checks`` are arrays of a run's check names. A check listed twice in a run
    counts once, as a failure if either entry failed; runs without the check are skipped. ``order_by`` must
    start with the run timestamp and break all ties.
    """
    outcomes = concat(
        transform(
            array_distinct(failed_checks),
            lambda check: struct(check.alias(check_col), lit(True).alias("_failed")),
        ),
        transform(
            array_except(passed_checks, failed_checks),
            lambda check: struct(check.alias(check_col), lit(False).alias("_failed")),
        ),
    )
    # Repartition runs before exploding them to avoid shuffling the far more numerous outcome rows.
    num_partitions = get_task_count(runs_df)
    partitioned_df = with_range_partition_id(
        runs_df, [*group_cols, *order_by], num_partitions
    ).repartitionById(num_partitions, "_slice")
    outcomes_df = partitioned_df.select(
        "_slice", *group_cols, *order_by, inline(outcomes)
    )
    return (
        _summarize_partitions(outcomes_df, [*group_cols, check_col], order_by)
        .groupBy(*group_cols, check_col)
        .agg(
            sort_array(collect_list(struct("_slice", "_summary")))["_summary"].alias(
                "_slices"
            )
        )
        .withColumn(
            "_all",
            aggregate(
                F.slice("_slices", 2, size("_slices")),
                get("_slices", 0),
                _merge_streak_summaries,
            ),
        )
        .selectExpr(
            *group_cols,
            check_col,
            "_all.runs",
            "_all.failed_runs",
            "2 * _all.streaks - int(_all.opening > 0) - int(_all.closing > 0) as flips",
            "_all.longest as longest_streak",
            "_all.closing as current_streak",
            "_all.last_failed_at",
        )
    )


def _summarize_partitions(
    outcomes_df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Build a ``_summary`` per key and partition, including leading (``opening``) and trailing (``closing``) streak lengths."""
    cumulative_window = (
        Window.partitionBy(*key_cols, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summary_expr = f"""
        struct(
            count(*) as runs,
            count_if(_failed) as failed_runs,
            count_if(_number = _last_pass + 1) as streaks,
            bigint(max(_number - _last_pass)) as longest,
            count_if(_last_pass = 0) as opening,
            count(*) - max(_last_pass) as closing,
            max(if(_failed, {order_by[0]}, null)) as last_failed_at)"""
    return (
        outcomes_df.withColumn("_number", row_number().over(cumulative_window))
        .withColumn(
            "_last_pass", F.max(expr("if(_failed, 0, _number)")).over(cumulative_window)
        )
        .groupBy(*key_cols, "_slice")
        .agg(expr(summary_expr).alias("_summary"))
    )


def _merge_streak_summaries(earlier: Column, later: Column) -> Column:
    boundary_streak = earlier["closing"] + later["opening"]
    spans_boundary = ((earlier["closing"] > 0) & (later["opening"] > 0)).cast("int")
    return struct(
        (earlier["runs"] + later["runs"]).alias("runs"),
        (earlier["failed_runs"] + later["failed_runs"]).alias("failed_runs"),
        (earlier["streaks"] + later["streaks"] - spans_boundary).alias("streaks"),
        greatest(earlier["longest"], boundary_streak, later["longest"]).alias(
            "longest"
        ),
        when(earlier["opening"] == earlier["runs"], boundary_streak)
        .otherwise(earlier["opening"])
        .alias("opening"),
        when(later["closing"] == later["runs"], boundary_streak)
        .otherwise(later["closing"])
        .alias("closing"),
        greatest(earlier["last_failed_at"], later["last_failed_at"]).alias(
            "last_failed_at"
        ),
    )
