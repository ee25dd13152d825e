"""Performance tuning helpers for expensive per-row work. None of them affect query results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct


def repartition_small_input(df: DataFrame, *order_by: str) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, using range partitioning if ``order_by`` is given.

    A large scan already has a task for every core and is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return (
        df.repartitionByRange(parallelism, *order_by)
        if order_by
        else df.repartition(parallelism)
    )


def get_task_count(df: DataFrame) -> int:
    """Return the scan's partition count or the default parallelism, whichever is greater."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def select_with_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Select derived columns behind an optimization barrier, so that downstream operators reuse their values.

    After a plain ``select``, predicate pushdown inlines a column's expression at every reference in a
    filter, which would parse the same text again for each comparison.
    """
    return df.select(inline(array(struct(*columns))))
