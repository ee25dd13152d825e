"""Null-safe and skew-aware joins."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, count, desc, expr

from sparkmart.functions.columns import quoted, sql_literal
from sparkmart.scratch import fits_file_size_limit

# A lookup table is broadcast only if its file size and its decoded size are within these respective limits.
MAX_BROADCAST_BYTES = 8 * 2**20
MAX_DECODED_BYTES = 64 * 2**20

# Target number of rows per task when salting a hot key.
ROWS_PER_TASK = 200_000

# Only the hottest keys need salting: any other key holds less than 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 50_000

# Up to this many values are inlined in an IN filter, which enables partition pruning and file skipping.
MAX_LISTED_VALUES = 10_000


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match. The key columns come from ``left_df``."""
    aliases = {name: f"_right_{name}" for name in key}
    # Skip void (NullType) key columns: all their values are equal, yet Spark would match none of them.
    dtypes = dict(left_df.dtypes)
    conditions = (
        f"{quoted(name)} <=> {quoted(alias)}"
        for name, alias in aliases.items()
        if dtypes[name] != "void"
    )
    return left_df.join(
        right_df.withColumnsRenamed(aliases), expr(" and ".join(conditions)), how
    ).drop(*aliases.values())


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a file-backed DataFrame is small enough to broadcast."""
    return (
        fits_file_size_limit(df, MAX_BROADCAST_BYTES)
        and _estimate_memory_bytes(df) <= MAX_DECODED_BYTES
    )


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Perform a ``null_safe_join`` that handles skewed keys in ``df``. ``lookup_df`` must be file-backed.

    A small lookup table is broadcast. Otherwise each hot key is salted: its rows are spread across
    several tasks, and its lookup rows are replicated to each. This scans ``df`` twice, unless ``counts``
    provides one row for each duplicated key in ``df``, with its ``count``.
    """
    if can_broadcast(lookup_df):
        return null_safe_join(df, broadcast(lookup_df), key, how)
    if counts is None:
        task_counts_df = df.groupBy(*key).agg(
            ceil(count("*") / ROWS_PER_TASK).alias("_tasks")
        )
    else:
        task_counts_df = counts.select(
            *key, ceil(col("count") / ROWS_PER_TASK).alias("_tasks")
        )
    hot_keys_df = broadcast(
        task_counts_df.filter("_tasks > 1")
        .orderBy(desc("_tasks"), *key)
        .limit(MAX_SALTED_KEYS)
    )

    def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            null_safe_join(side_df, hot_keys_df, key, "left")
            .withColumn("_salt", expr(salt_expr))
            .drop("_tasks")
        )

    salted_df = add_salt(df, "spark_partition_id() % coalesce(_tasks, 1)")
    replicated_df = add_salt(
        lookup_df, "explode(sequence(0L, coalesce(_tasks, 1) - 1))"
    )
    return null_safe_join(salted_df, replicated_df, [*key, "_salt"], how).drop("_salt")


def filter_by_values(
    df: DataFrame, values_df: DataFrame, max_listed_values: int = MAX_LISTED_VALUES
) -> DataFrame:
    """Filter ``df`` to the values in the single column of ``values_df``, matched by column name. Nulls never match."""
    (column,) = values_df.columns
    values_df = values_df.dropna()
    value_rows = values_df.distinct().take(max_listed_values + 1)
    if len(value_rows) > max_listed_values:
        return skew_aware_join(df, values_df, [column], "left_semi")
    return df.filter(
        f"{quoted(column)} in ({', '.join(sql_literal(value) for (value,) in value_rows) or 'null'})"
    )


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def _estimate_memory_bytes(df: DataFrame) -> int:
    """Estimate a small table's in-memory size. Compression and dictionary encoding can make its files far smaller."""
    return (
        df.coalesce(1)
        .selectExpr("nvl(sum(octet_length(to_json(struct(*)))), 0)")
        .collect()[0][0]
    )
