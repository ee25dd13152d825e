"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr

from sparkmart.llm.pigeonring import find_near_duplicate_edges
from sparkmart.llm.rows import (
    ROW_KEY,
    apply_text_udf,
    restored,
    row_key,
    alias_passthrough_columns,
    text_column,
    tie_breaker,
)
from sparkmart.llm.words import TokenizedTexts, concat_ranges
from sparkmart.operators.components import build_star_forest
from sparkmart.operators.joins import skew_aware_join
from sparkmart.operators.latest import latest_per_key
from sparkmart.scratch import materialize_to_parquet

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)

# The row with the smallest value of this struct is its group's representative.
_REPRESENTATIVE_ORDER = "struct(doc_id is null as has_no_id, doc_id, text_hash)"


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: each bit is set if it is set in more than half of the shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. A shorter text is a single
    shingle. Null text and text without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint", text
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Texts without words are duplicates
    of each other. Grouping depends only on text, not on ids; a group whose ids are all null has a null component id.
    Texts are never truncated, and duplicate rows are all returned. Other columns are ignored, and empty input returns
    no rows.
    """
    clustered_docs = _with_representatives(docs, shingle_words, max_distance)
    return clustered_docs.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group in ``near_duplicate_groups``: the one with the smallest id, nulls last.

    Ties are broken by the text hash and then by a hash of the other columns, so exact duplicates are kept once. All
    columns pass through unchanged.
    """
    duplicate_keys = (
        _with_representatives(docs, shingle_words, max_distance)
        .groupBy(*ROW_KEY, expr(f"leader = {_REPRESENTATIVE_ORDER}").alias("leads"))
        .count()
        .filter("not leads or count > 1")
    )
    duplicate_keys = materialize_to_parquet(duplicate_keys, "duplicates")
    working_df = alias_passthrough_columns(docs, **row_key(), tie=tie_breaker(docs))
    # Avoid anti and semi joins here: Spark runs out of memory inferring constraints for a wide table.
    deduplicated = skew_aware_join(
        working_df, duplicate_keys.drop("count"), ROW_KEY, "left", counts=duplicate_keys
    ).filter("leads is null")
    if not duplicate_keys.filter("leads").isEmpty():
        # Materialized separately, these keys are usually few enough to join without shuffling all the text again.
        representative_keys = materialize_to_parquet(
            duplicate_keys.filter("leads"), "repeated-leaders"
        )
        tied_rows = skew_aware_join(
            working_df,
            representative_keys.drop("count"),
            ROW_KEY,
            "left",
            counts=representative_keys,
        ).filter("leads")
        deduplicated = deduplicated.unionByName(
            latest_per_key(tied_rows, ROW_KEY, ["tie"])
        )
    return restored(deduplicated, docs)


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and representative (``leader``). Each fingerprint is searched once."""
    doc_fingerprints = docs.select(
        *row_key().values(), fingerprint(text_column(), shingle_words)
    ).toDF(*ROW_KEY, "fingerprint")
    doc_fingerprints = materialize_to_parquet(doc_fingerprints, "fingerprints")
    distinct_fingerprints = doc_fingerprints.groupBy("fingerprint").agg(
        expr(f"min({_REPRESENTATIVE_ORDER}) as leader"), count("*").alias("rows")
    )
    distinct_fingerprints = materialize_to_parquet(
        distinct_fingerprints, "distinct-fingerprints"
    )
    components = build_star_forest(
        materialize_to_parquet(
            find_near_duplicate_edges(distinct_fingerprints, max_distance), "links"
        ),
        "left",
        "right",
    )
    components = materialize_to_parquet(
        components.toDF("fingerprint", "component"), "stars"
    )

    def with_component(fingerprints: DataFrame) -> DataFrame:
        joined = skew_aware_join(fingerprints, components, ["fingerprint"], "left")
        return joined.withColumn("component", coalesce("component", "fingerprint"))

    groups = (
        with_component(distinct_fingerprints)
        .groupBy("component")
        .agg(expr("min(leader) as leader"), expr("sum(rows) n"))
    )
    representatives = materialize_to_parquet(
        groups.filter("n > 1").drop("n"), "leaders"
    )
    clustered_docs = skew_aware_join(
        with_component(doc_fingerprints), representatives, ["component"], "left"
    )
    return clustered_docs.withColumn(
        "leader", expr(f"nvl(leader, {_REPRESENTATIVE_ORDER})")
    )


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> pa.Array:
    words = TokenizedTexts([text.lower() for text in texts])
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
    )
    shingles = words.phrases(
        concat_ranges(words.bounds[:-1], shingle_counts),
        np.repeat(shingle_lengths, shingle_counts),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)),
        "<u8",
        shingle_counts.sum(),
    )
    # Building a histogram per byte takes eight passes over the hashes instead of one per bit.
    histogram_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T
    byte_counts = (
        np.bincount(histogram_offsets + values, minlength=len(texts) * 256)
        for values in hash_bytes
    )
    bit_counts = np.hstack(
        [counts.reshape(-1, 256) @ _BITS_OF_BYTE for counts in byte_counts]
    )
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
