"""Key uniqueness and referential integrity checks for large tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from sparkmart.functions.columns import quoted
from sparkmart.functions.digests import content_digest, hashable
from sparkmart.operators.joins import skew_aware_join
from sparkmart.scratch import materialize_to_parquet


def repeated_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and number of ``distinct_rows``.

    Rows are compared by content hash, so only the keys and hashes are shuffled.
    """
    hashed_df = df.select(
        *key_cols, content_digest(*map(hashable, df.schema)).alias("_digest")
    )
    versions_df = hashed_df.groupBy(*key_cols, "_digest.high", "_digest.low").agg(
        count("*").alias("_copies")
    )
    counts_df = versions_df.groupBy(*key_cols).agg(
        F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows")
    )
    return counts_df.filter("row_count > 1")


def audit_foreign_key(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> tuple[DataFrame, DataFrame]:
    """Return a one-row foreign key summary and the orphaned child rows, whose non-null key has no parent.

    The summary has ``child_rows``, ``orphan_rows``, ``orphan_keys``, ``parent_rows`` and
    ``covered_parents``. Keys from both sides are counted in one aggregation, which pre-aggregates hot keys
    before the shuffle. Only orphaned keys are retained, so the full child rows are joined against just those.
    """
    child_keys_df = child_df.selectExpr(
        f"{quoted(foreign_key)} as key", "true as is_child"
    ).filter("key is not null")
    parent_keys_df = parent_df.selectExpr(
        f"{quoted(parent_key)} as key", "false as is_child"
    )
    counts_df = (
        child_keys_df.union(parent_keys_df)
        .groupBy("key")
        .agg(
            expr("count_if(is_child) as children"),
            expr("count_if(not is_child) as parents"),
        )
        .groupBy(expr("if(parents = 0, key, null) as orphan"))
        .agg(
            expr("sum(children) as children"),
            expr("sum(parents) as parents"),
            expr("sum(if(children > 0, parents, 0)) as covered"),
        )
    )
    usage_df = materialize_to_parquet(counts_df, "key-usage")
    summary_df = usage_df.selectExpr(
        "sum(children) as child_rows",
        "sum(if(orphan is null, 0, children)) as orphan_rows",
        "count(orphan) as orphan_keys",
        "sum(parents) as parent_rows",
        "sum(covered) as covered_parents",
    )
    orphan_keys_df = usage_df.select(col("orphan").alias(foreign_key)).dropna()
    return summary_df.fillna(0), skew_aware_join(
        child_df, orphan_keys_df, [foreign_key], "left_semi"
    )
