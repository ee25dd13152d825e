"""Find the latest record for each key in append-only data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, row_number, struct

from sparkmart.operators.joins import null_safe_join


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` for each key. Null keys form one group; nulls sort lowest.

    Spark plans this as a partial and a final ``WindowGroupLimit``: every input partition sends at
    most one row per key to the shuffle, so a hot key costs no more than any other.
    Unlike ``max_by`` over a struct, it lets unused columns be pruned from the scan.
    """
    window = Window.partitionBy(*key_cols).orderBy(*map(desc_nulls_last, order_cols))
    return (
        df.withColumn("_age", row_number().over(window)).filter("_age = 1").drop("_age")
    )


def get_newer_records(
    df: DataFrame,
    stored_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row for each key, if the key is new or the row is strictly newer than the stored one.

    ``stored_df`` must have one row per key. The added struct ``previous`` holds the stored row's ``order_cols``
    and ``extra_cols``, and is null for a new key. No other stored column is read.
    """
    # Semi-join first: the outer join alone would shuffle the whole stored table, even for a small batch.
    matched_df = null_safe_join(
        stored_df, df.select(*key_cols).distinct(), key_cols, "left_semi"
    )
    versions_df = matched_df.select(
        *key_cols, struct(*order_cols, *extra_cols).alias("previous")
    )
    previous_order = struct(*(col("previous")[name].alias(name) for name in order_cols))
    is_newer = col("previous").isNull() | (struct(*order_cols) > previous_order)
    return null_safe_join(
        latest_per_key(df, key_cols, order_cols), versions_df, key_cols, "left"
    ).filter(is_newer)


def exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame, key_col: str, clustered_by: str
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``.

    Rows with the same key must have the same ``clustered_by`` value. ``existing_df`` is filtered to that
    column's min/max range in ``df``, so Parquet statistics can skip the rest of a long history.
    """
    min_value, max_value = df.agg(F.min(clustered_by), F.max(clustered_by)).first()
    return df.join(
        existing_df.filter(col(clustered_by).between(min_value, max_value)).select(
            key_col
        ),
        key_col,
        "left_anti",
    )
