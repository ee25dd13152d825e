"""Add lineage columns to a load: its load ID and deterministic row IDs that are stable across retries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, explode, expr, lit, xxhash64
from pyspark.sql.types import DoubleType, FloatType

from sparkmart.functions.columns import quoted
from sparkmart.functions.digests import digest_to_hex, content_digest, hashable
from sparkmart.operators.joins import can_broadcast
from sparkmart.scratch import materialize_to_parquet

DUPLICATES_PER_TASK = 100_000


def with_lineage(
    df: DataFrame,
    load_id: str,
    load_id_col: str,
    row_id_col: str,
    copies_per_task: int = DUPLICATES_PER_TASK,
) -> DataFrame:
    """Add the load ID and a unique row ID that doesn't depend on row order or partitioning.

    The row ID is a digest of the load ID, the row's content and its number among its exact duplicates.
    Duplicates are aggregated to counts before the shuffle and exploded after it, with large counts split
    across tasks. If the hashes of the duplicated rows can be broadcast, the other rows are not shuffled.
    ``df`` is evaluated up to three times and must be deterministic.
    """
    numbered_df, sign_cols = _assign_duplicate_numbers(df, copies_per_task)
    row_id = digest_to_hex(
        content_digest(lit(load_id), "_copy", *map(hashable, df.schema), *sign_cols)
    )
    return numbered_df.select(
        *map(quoted, df.columns),
        lit(load_id).alias(load_id_col),
        row_id.alias(row_id_col),
    )


def with_duplicate_number(
    df: DataFrame, output_col: str, copies_per_task: int = DUPLICATES_PER_TASK
) -> DataFrame:
    """Add a 1-based row number within each set of exact duplicates."""
    numbered_df, _ = _assign_duplicate_numbers(df, copies_per_task)
    return numbered_df.select(*map(quoted, df.columns), col("_copy").alias(output_col))


def _assign_duplicate_numbers(
    df: DataFrame, copies_per_task: int
) -> tuple[DataFrame, list[str]]:
    """Return the rows numbered in ``_copy``, and the names of the flag columns that distinguish -0.0 from 0.0."""
    # Grouping normalizes -0.0 to 0.0, so preserve the sign in a separate grouping key.
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    ]
    flag_names = {name: f"_minus_zero_{index}" for index, name in enumerate(float_cols)}
    sign_flags = {
        flag_names[name]: expr(
            f"{quoted(name)} = 0 and string({quoted(name)}) = '-0.0'"
        )
        for name in float_cols
    }
    restored_floats = {
        name: expr(f"if({flag_names[name]}, -{quoted(name)}, {quoted(name)})")
        for name in float_cols
    }
    unique_df, candidates_df = _split_unique_rows(df.withColumns(sign_flags))
    counts_df = candidates_df.groupBy(*map(quoted, candidates_df.columns)).agg(
        count("*").alias("_copies")
    )
    exploded_df = _explode_duplicate_counts(
        counts_df.withColumns(restored_floats), copies_per_task
    ).drop("_copies", "_first")
    return unique_df.withColumn("_copy", lit(1).cast("bigint")).unionByName(
        exploded_df
    ), list(sign_flags)


def _split_unique_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into known-unique rows and possible duplicates. Hash collisions do not affect correctness."""
    # Exclude maps: rows that group as equal must have the same hash regardless of map entry order.
    non_map_cols = (
        quoted(name) for name, data_type in df.dtypes if "map<" not in data_type
    )
    hashed_df = df.withColumn("_hash", xxhash64(lit(0), *non_map_cols))
    duplicate_hashes_df = materialize_to_parquet(
        hashed_df.groupBy("_hash").count().filter("count > 1").drop("count"),
        "repeated-hashes",
    )
    if not can_broadcast(duplicate_hashes_df):
        return df.limit(0), df
    if duplicate_hashes_df.isEmpty():
        return df, df.limit(0)
    return tuple(
        hashed_df.join(broadcast(duplicate_hashes_df), "_hash", how).drop("_hash")
        for how in ("left_anti", "left_semi")
    )


def _explode_duplicate_counts(counts_df: DataFrame, copies_per_task: int) -> DataFrame:
    small_groups_df = counts_df.filter(col("_copies") <= copies_per_task).withColumn(
        "_first", lit(1).cast("bigint")
    )
    large_groups_df = (
        counts_df.filter(col("_copies") > copies_per_task)
        .withColumn(
            "_first", explode(expr(f"sequence(1L, _copies, {copies_per_task}L)"))
        )
        .repartition(counts_df.sparkSession.sparkContext.defaultParallelism, "_first")
    )
    duplicate_numbers = expr(
        f"sequence(_first, least(_copies, _first + {copies_per_task - 1}))"
    )
    return small_groups_df.unionByName(large_groups_df).withColumn(
        "_copy", explode(duplicate_numbers)
    )
