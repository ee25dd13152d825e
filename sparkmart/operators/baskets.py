"""Market basket analysis of item co-occurrence. A basket is a row's sorted array of distinct items."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    try_divide,
)

from sparkmart.operators.joins import skew_aware_join, union_all
from sparkmart.scratch import checkpoint_df, materialize_to_parquet

MAX_ITEMS_FOR_LOCAL_PAIRING = 200


def pair_lift(
    df: DataFrame, basket_col: str, max_local_items: int = MAX_ITEMS_FOR_LOCAL_PAIRING
) -> DataFrame:
    """Compute ``baskets``, ``baskets_a``, ``baskets_b`` and ``lift`` for each co-occurring ``item_a`` < ``item_b``.

    Pairs are generated within each basket and pre-aggregated before the shuffle, avoiding a self-join.
    Duplicate baskets are expanded only once, and very large baskets are repartitioned across tasks.
    """
    baskets_df = _count_distinct_baskets(df, basket_col)
    total, max_basket_size = baskets_df.agg(
        F.sum("copies"), F.max(size("items"))
    ).first()

    exploded_df = baskets_df.select(
        "items", "copies", posexplode("items").alias("position", "item_a")
    )
    if max_basket_size and max_basket_size > max_local_items:
        is_large = size("items") > max_local_items
        num_partitions = df.sparkSession.sparkContext.defaultParallelism
        exploded_df = exploded_df.filter(~is_large).unionByName(
            exploded_df.filter(is_large).repartition(num_partitions, "item_a")
        )
    pairs_df = (
        exploded_df.selectExpr(
            "item_a", f"explode({_slice_after_position('items')}) as item_b", "copies"
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("copies").alias("baskets"))
    )

    items_df = baskets_df.select(explode("items").alias("item"), "copies")
    item_counts_df = materialize_to_parquet(
        items_df.groupBy("item").sum("copies"), "items"
    )
    for side in "ab":
        pairs_df = skew_aware_join(
            pairs_df,
            item_counts_df.toDF(f"item_{side}", f"baskets_{side}"),
            [f"item_{side}"],
        )
    lift = (
        col("baskets").cast("double")
        * lit(total)
        / (col("baskets_a").cast("double") * col("baskets_b"))
    )
    return pairs_df.withColumn("lift", lift)


def frequent_itemsets(
    df: DataFrame, basket_col: str, min_baskets: int, min_percent: float
) -> DataFrame:
    """Return frequent itemsets of any size as sorted ``items``, with their ``baskets`` count and ``support``.

    Empty baskets are ignored and infrequent items are pruned first. Each pass extends a basket's frequent
    itemsets by one subsequent item, and shuffles only their counts. MLlib's FP-growth is avoided because it
    would hold all baskets containing a common item in one task's memory.
    """
    baskets_df = _count_distinct_baskets(df, basket_col)
    (total,) = baskets_df.agg(F.sum("copies")).first()
    min_count = max(min_baskets, math.ceil((total or 0) * min_percent / 100))

    prefixes_df = _prune_infrequent_items(baskets_df, min_count).selectExpr(
        "slice(items, 1, 0) as items", "items as later", "copies"
    )
    frequent_dfs = []
    while True:
        candidates_df = prefixes_df.selectExpr(
            "*", "posexplode(later) as (position, item)"
        )
        candidates_df = candidates_df.withColumn(
            "items", expr("array_append(items, item)")
        )
        counts_df = candidates_df.groupBy("items").agg(F.sum("copies").alias("baskets"))
        frequent_dfs.append(
            materialize_to_parquet(
                counts_df.filter(col("baskets") >= min_count), "frequent"
            )
        )
        if frequent_dfs[-1].isEmpty():
            return union_all(frequent_dfs).withColumn(
                "support", try_divide("baskets", lit(total))
            )
        extendable_df = skew_aware_join(
            candidates_df.filter("position + 1 < size(later)"),
            frequent_dfs[-1],
            ["items"],
            "left_semi",
        )
        next_prefixes_df = extendable_df.selectExpr(
            "items", f"{_slice_after_position('later')} as later", "copies"
        )
        prefixes_df = materialize_to_parquet(next_prefixes_df, "growing")


def _count_distinct_baskets(df: DataFrame, basket_col: str) -> DataFrame:
    counts_df = df.groupBy(col(basket_col).alias("items")).agg(
        count("*").alias("copies")
    )
    return checkpoint_df(counts_df).filter("size(items) > 0")


def _prune_infrequent_items(baskets_df: DataFrame, min_count: int) -> DataFrame:
    """Drop items found in fewer than ``min_count`` baskets, and merge baskets that become identical."""
    # The generated ids are stable across task retries because the baskets are read from a checkpoint.
    items_df = baskets_df.withColumn(
        "basket", monotonically_increasing_id()
    ).withColumn("item", explode("items"))
    counts_df = items_df.groupBy("item").agg(F.sum("copies").alias("baskets"))
    frequent_df = materialize_to_parquet(
        counts_df.filter(col("baskets") >= min_count), "frequent-items"
    )
    pruned_df = (
        skew_aware_join(items_df, frequent_df, ["item"], "left_semi")
        .groupBy("basket", "copies")
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    return materialize_to_parquet(
        pruned_df.groupBy("items").agg(F.sum("copies").alias("copies")), "baskets"
    )


def _slice_after_position(array_col: str) -> str:
    return f"slice({array_col}, position + 2, size({array_col}))"
