"""Track changes to each key's content across loads.

Every function expects one row per key and load, as produced by ``latest_per_key``. This bounds each
key's window by the number of loads, however often the key was re-sent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
)


def mark_changes(
    snapshots_df: DataFrame, key_cols: Sequence[str], load_col: str, content_col: str
) -> DataFrame:
    """Add ``is_first``, ``is_last`` and ``is_changed`` (content differs from the previous load). Content must not be null."""
    load_window = Window.partitionBy(*key_cols).orderBy(load_col)
    return snapshots_df.withColumns(
        {
            "is_first": lag(load_col).over(load_window).isNull(),
            "is_last": lead(load_col).over(load_window).isNull(),
            "is_changed": coalesce(
                lag(content_col).over(load_window) != col(content_col), lit(False)
            ),
        }
    )


def version_history(
    snapshots_df: DataFrame,
    key_cols: Sequence[str],
    load_col: str,
    content_col: str,
    field_names: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 history from the first row of each run of consecutive loads with the same content.

    ``content_col`` is an array with one value for each of ``field_names``.
    Adds ``version`` (1-based), ``valid_from_load``, ``valid_to_load`` (the next version's first load),
    ``loads`` and ``changed_fields`` (the sorted names of the fields that differ from the previous version).
    """
    load_window = Window.partitionBy(*key_cols).orderBy(load_col)
    unbounded_window = load_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position_exprs = {
        "_number": row_number().over(load_window),
        "_end": count("*").over(unbounded_window) + 1,
    }
    version_starts_df = (
        mark_changes(snapshots_df, key_cols, load_col, content_col)
        .withColumns(position_exprs)
        .filter("is_first or is_changed")
    )

    versions_df = version_starts_df.withColumns(
        {
            "version": row_number().over(load_window),
            "valid_from_load": col(load_col),
            "valid_to_load": lead(load_col).over(load_window),
            "loads": coalesce(lead("_number").over(load_window), "_end")
            - col("_number"),
            "_before": coalesce(lag(content_col).over(load_window), content_col),
        }
    )
    changed_fields = F.filter(
        lit(list(field_names)),
        lambda _, index: ~get(content_col, index).eqNullSafe(get("_before", index)),
    )
    temp_cols = ("is_first", "is_last", "is_changed", *position_exprs, "_before")
    return versions_df.withColumn("changed_fields", sort_array(changed_fields)).drop(
        *temp_cols
    )
