"""Mix sources so that each contributes an exact target share of the total word count.

Each source's documents are sorted by hash and sampled in that order, over multiple epochs if needed, until the
source's word budget is exhausted. Running sums are computed over range partitions, so a skewed source is spread across
many tasks. Only IDs and sizes are shuffled, never text, and no Python runs on the executors.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    least,
    lit,
    map_from_arrays,
    posexplode,
    regexp_count,
    regexp_substr,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
)

from sparkmart.llm.rows import (
    restored,
    row_key,
    alias_passthrough_columns,
    text_column,
    tie_breaker,
)
from sparkmart.llm.words import WORD_PATTERN
from sparkmart.operators.joins import skew_aware_join, null_safe_join
from sparkmart.operators.latest import latest_per_key
from sparkmart.operators.ordering import with_row_number, with_exclusive_running_sum
from sparkmart.scratch import materialize_to_parquet


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. A budget of ``total_share`` times the corpus word count is split across sources by ``weights``.

    ``weights`` is either a mapping by source (missing sources get 0) or a sequence cycled over the sources in
    code-point order, nulls last. Each source is capped at ``max_epochs`` passes, and any shortfall is redistributed
    to the other sources. Changing ``seed`` samples different documents.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_share, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its figures may be negative"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``size`` (in words), ``source_size``, ``target``, ``taken`` and ``source`` for each row.

    ``taken`` is the number of words sampled from the row across all epochs, and sums to the rounded target per source.
    Null is treated as a regular source, null text has size 0, and duplicate rows are counted individually.
    Texts are counted in full, whatever their length. Other columns are ignored. Empty input returns no rows.
    """
    budgets, offsets = _compute_budgets_and_offsets(docs, config)
    sampled_words = expr("epochs * size + least(greatest(rest - before, 0), size)")
    plan = skew_aware_join(offsets, budgets, ["source"])
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows sampled by ``plan_mix``, once per time they are sampled, with a zero-based ``epoch`` column.

    Each source's boundary document, where the budget runs out, is truncated after the last word that fits. If that
    document has duplicate rows, one of them represents all in the final epoch. Rows with no words are dropped.
    Other columns pass through unless an output column has the same name.
    """
    budgets, offsets = _compute_budgets_and_offsets(docs, config)
    boundaries = skew_aware_join(offsets, budgets, ["source"]).filter(
        "rest >= before and rest < before + size"
    )
    boundary_docs = (
        skew_aware_join(
            offsets,
            materialize_to_parquet(boundaries.select("source", "key"), "mix-ends"),
            ["source", "key"],
        )
        .groupBy("source", col("key").alias("last_key"), "size")
        .agg(F.min("before").alias("before"), (count("*") > 1).alias("tied"))
    )
    cutoffs = materialize_to_parquet(
        null_safe_join(budgets, boundary_docs, ["source"]), "mix-cuts"
    )

    df = alias_passthrough_columns(
        docs,
        source=_source_column(),
        key=_shuffle_key(config),
        text=text_column(),
        tie=tie_breaker(docs),
    )
    df = skew_aware_join(
        df.filter(col("text").rlike(WORD_PATTERN)), cutoffs, ["source"]
    )
    allocations = df.withColumns(
        {
            "whole": expr("epochs + int(key < last_key)"),
            "further_words": expr("if(key = last_key and not tied, rest - before, 0)"),
        }
    )
    if not cutoffs.filter("tied").isEmpty():
        representatives = latest_per_key(
            df.filter("key = last_key and tied"), ["source"], ["tie"]
        )
        allocations = allocations.unionByName(
            representatives.withColumns(
                {"whole": lit(0), "further_words": expr("rest - before")}
            )
        )

    n_full_copies = expr("whole + further_words div size")
    partial_words = expr("further_words % size")
    full_copies = array_repeat(lit(None).cast("bigint"), n_full_copies.cast("int"))
    word_limits = when(
        partial_words > 0, array_append(full_copies, partial_words)
    ).otherwise(full_copies)
    exploded = allocations.select(
        "*", posexplode(word_limits).alias("copy", "word_limit")
    )
    prefix_pattern = concat(lit(r"^(?:\s*+\S++){"), col("word_limit"), lit("}+"))
    text = coalesce(regexp_substr("text", prefix_pattern), "text")
    return restored(
        exploded, docs, text=text, epoch=expr("int(if(copy < whole, copy, epochs))")
    )


def _source_column() -> Column:
    return col("source").cast("string")


def _shuffle_key(config: MixConfig) -> Column:
    return xxhash64(lit(config.seed), *row_key().values())


def _compute_budgets_and_offsets(
    docs: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each source's word budget and each document's word offset (``before``) within its source."""
    n_words = coalesce(regexp_count(text_column(), lit(WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    doc_sizes = docs.select(
        row_key()["doc_id"], _source_column(), _shuffle_key(config), n_words
    ).toDF("doc_id", "source", "key", "size")
    # Use the input partition ID as a secondary sort key, so a heavily duplicated row can span range partitions.
    doc_sizes = materialize_to_parquet(
        doc_sizes.withColumn("origin", spark_partition_id()), "sizes"
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    return _compute_budgets(sources, config), with_exclusive_running_sum(
        doc_sizes, "before", "size", ["key", "origin"], ["source"]
    )


def _compute_budgets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target`` word count and split it into full ``epochs`` and remaining words (``rest``)."""
    capacity = when(
        col("source_size") > 0, col("source_size") * float(config.max_epochs)
    ).otherwise(0.0)
    sources = materialize_to_parquet(
        _with_weight(sources, config).withColumn("supply", capacity), "sources"
    )
    return (
        sources.withColumn(
            "target",
            least("supply", col("weight") * _words_per_weight(sources, config)),
        )
        .withColumn("words", expr("least(bigint(round(target)), floor(supply))"))
        .selectExpr(
            "source",
            "source_size",
            "target",
            "words div greatest(source_size, 1) as epochs",
            "words % greatest(source_size, 1) as rest",
        )
    )


def _words_per_weight(sources: DataFrame, config: MixConfig) -> float:
    """Compute the words per unit weight by water-filling: redistribute the budget until no more sources hit their cap.

    Each iteration collects one row per distinct weight, regardless of the number of sources.
    """
    words_per_weight = 0.0
    while True:
        is_capped = col("supply") <= col("weight") * words_per_weight
        by_weight = sources.groupBy("weight").agg(
            F.sum("source_size").alias("words"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)).alias("used_up"),
            count_if(~is_capped).alias("left"),
        )
        totals = by_weight.collect()
        total_budget = config.total_share * sum(row.words for row in totals)
        capped_words = math.fsum(
            config.max_epochs * row.used_up for row in totals if row.used_up
        )
        uncapped_weight = math.fsum(row.weight * row.left for row in totals)
        if (
            not uncapped_weight
            or (next_estimate := (total_budget - capped_words) / uncapped_weight)
            <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = next_estimate


def _with_weight(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        weight_map = {
            source: float(weight)
            for source, weight in config.weights.items()
            if source is not None
        }
        names = lit(list(weight_map)).cast("array<string>")
        weights = lit(list(weight_map.values())).cast("array<double>")
        mapped_weight = try_element_at(map_from_arrays(names, weights), col("source"))
        fallback_weight = when(
            col("source").isNull(), float(config.weights.get(None, 0))
        ).otherwise(0.0)
        return sources.withColumn("weight", coalesce(mapped_weight, fallback_weight))
    numbered = with_row_number(sources, "number", [col("source").asc_nulls_last()])
    weights = lit([float(weight) for weight in config.weights])
    return numbered.withColumn(
        "weight", get(weights, (col("number") - 1) % len(config.weights))
    ).drop("number")
