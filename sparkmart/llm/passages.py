"""Remove passages that occur more than once in a corpus, using relative Lempel-Ziv (RLZ) parsing.

The corpus is its own reference. Parsing every document against every reference block would be quadratic, so blocks
are partitioned by content, and a document is only parsed against those that could yield a long factor:

1. A window's *anchor* is its minimizer, the n-gram with the lowest hash. Consecutive windows with the same anchor form
   a *segment*. Identical windows have identical anchors, so a segment can only match segments with the same anchor.
2. Counting anchors resolves most segments without shuffling text. A segment with a unique anchor has no long factor.
   If all segments with a given anchor also have the same 64-bit digest, each is a single factor.
3. The remaining segments are grouped by anchor into reference blocks, indexed, and factorized word by word.
4. Only literals are joined back, since a segment containing a literal has no exact duplicate. All other windows in a
   segment with a shared anchor fall within long factors, and overlapping factors are merged into duplicate spans.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    struct,
    when,
)

from sparkmart.llm.factoring import ReferenceBlock
from sparkmart.llm.rows import (
    ROW_KEY,
    as_bytes,
    chunk_batches,
    apply_text_udf,
    restored,
    row_key,
    alias_passthrough_columns,
    text_column,
    rebatch_by_key,
)
from sparkmart.llm.words import (
    SPANS_TYPE,
    TokenizedTexts,
    mix64,
    concat_ranges,
    sliding_reduce,
    window_hashes,
)
from sparkmart.operators.joins import null_safe_join
from sparkmart.scratch import materialize_to_parquet
from sparkmart.session import SHUFFLE_CLEANUP_SETTINGS, session_defaults

# Shorter anchors produce fewer segments but more chance matches.
ANCHOR_WORDS = 10
SEGMENTS_PER_BLOCK = 2000

# A run of windows in a document, as a half-open range of the word offsets at which they start.
_LOCATION_SCHEMA = "doc_id long, text_hash long, start long, end long"


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, max_segments_per_anchor: int = 1000
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs elsewhere, in the same document or another.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, including the
    first, so duplicate rows lose all their words unless they are shorter than one window. Null text stays null and has
    no words. Adds ``n_words``, ``n_removed`` and ``removed_spans`` (half-open word ranges in the original text).
    Texts are parsed in full, whatever their length, and IDs may be null or duplicated. Other columns pass through
    unless an output column has the same name. Empty input returns no rows.

    A hot anchor with more than ``max_segments_per_anchor`` segments would create an oversized block, so its windows
    are hashed individually and distributed across all blocks. This does not change the result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    df = alias_passthrough_columns(docs, **row_key(), text=text_column())
    texts = df.select(*ROW_KEY, "text")
    with session_defaults(docs.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        shared = materialize_to_parquet(
            _find_shared_anchor_segments(texts, window, max_segments_per_anchor),
            "shared-pieces",
        )
        literals = materialize_to_parquet(
            _find_literal_spans(texts, shared, window), "literals"
        )
    doc_spans = null_safe_join(shared.drop("unsettled"), literals, ROW_KEY, "left")
    result_schema = (
        f"text string, n_words long, n_removed long, removed_spans {SPANS_TYPE}"
    )
    result = apply_text_udf(
        partial(_remove_repeated_spans, window=window),
        result_schema,
        col("text"),
        col("shared"),
        col("literals"),
    )
    df = null_safe_join(df, doc_spans, ROW_KEY, "left").withColumn("cut", result)
    new_columns = {
        name: col("cut")[name] for name in ("n_words", "n_removed", "removed_spans")
    }
    return restored(df, docs, text=coalesce("cut.text", "text"), **new_columns)


def _find_shared_anchor_segments(
    texts: DataFrame, window: int, max_segments_per_anchor: int
) -> DataFrame:
    """Group segments with a ``shared`` anchor by document, and list those that still need parsing as ``unsettled``."""
    segments = texts.mapInArrow(
        partial(_find_segments, window=window),
        f"{_LOCATION_SCHEMA}, anchor long, digest long",
    )
    segments = materialize_to_parquet(segments, "pieces")
    anchors = (
        segments.groupBy("anchor")
        .agg(
            count("*").alias("pieces"),
            (F.min("digest") != F.max("digest")).alias("varied"),
        )
        .filter("pieces > 1")
        .select(
            "anchor",
            "varied",
            (col("pieces") > max_segments_per_anchor).alias("crowded"),
        )
    )
    # Materialize both sides of the join so AQE can split the skewed partition of a hot anchor.
    shared = segments.join(materialize_to_parquet(anchors, "anchors"), "anchor")
    return shared.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "end")).alias("shared"),
        collect_set(
            when(col("varied"), struct("start", "end", "anchor", "crowded"))
        ).alias("unsettled"),
    )


def _find_literal_spans(texts: DataFrame, shared: DataFrame, window: int) -> DataFrame:
    """Find the spans of unresolved segments in which no repeated window starts, and group them by document."""
    unresolved_docs = null_safe_join(
        texts, shared.filter("size(unsettled) > 0").drop("shared"), ROW_KEY
    )
    segments = unresolved_docs.mapInArrow(
        partial(_extract_segment_texts, window=window),
        f"{_LOCATION_SCHEMA}, anchor long, words binary",
    )
    location_aggs = (any_value(name).alias(name) for name in (*ROW_KEY, "start", "end"))
    distinct_segments = segments.groupBy("anchor", "words").agg(
        *location_aggs, count("*").alias("copies")
    )
    blocks = distinct_segments.repartition("anchor").sortWithinPartitions("anchor")
    literals = blocks.mapInArrow(
        partial(_parse_blocks, window=window), _LOCATION_SCHEMA
    )
    return literals.groupBy(*ROW_KEY).agg(
        collect_list(struct("start", "end")).alias("literals")
    )


def _find_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    anchor_words = min(ANCHOR_WORDS, (window + 1) // 2)
    for batch in chunk_batches(batches):
        words = TokenizedTexts(as_bytes(batch["text"]))
        if not len(window_starts := words.window_starts(window)):
            continue
        word_hashes = words.hashes()
        ngram_hashes = window_hashes(word_hashes, anchor_words)
        # Pack the position into the low 32 bits, so a window's minimum identifies its leftmost lowest-hash n-gram.
        packed = ngram_hashes >> 32 << 32 | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        anchor_positions = (
            sliding_reduce(packed, window - anchor_words + 1, np.minimum)[window_starts]
            & 0xFFFFFFFF
        ).view(np.int64)
        run_starts = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
        digests = np.add.reduceat(
            mix64(window_hashes(word_hashes, window)[window_starts]), run_starts
        )
        columns = {
            "anchor": ngram_hashes[anchor_positions[run_starts]].view(np.int64),
            "digest": digests.view(np.int64),
        }
        yield _build_location_batch(
            batch,
            words,
            window_starts[run_starts],
            np.diff(run_starts, append=len(window_starts)),
            columns,
        )


def _extract_segment_texts(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        words = TokenizedTexts(as_bytes(batch["text"]))
        starts, ends = words.span_ranges(batch["unsettled"])
        segments = batch["unsettled"].flatten()
        is_hot = segments.field("crowded").to_numpy(zero_copy_only=False)

        word_offsets, n_windows = starts[~is_hot], (ends - starts)[~is_hot]
        anchors = segments.field("anchor").filter(~is_hot)
        segment_texts = pa.array(
            words.phrases(word_offsets, n_windows + window - 1), pa.binary()
        )
        yield _build_location_batch(
            batch,
            words,
            word_offsets,
            n_windows,
            {"anchor": anchors, "words": segment_texts},
        )

        if len(word_offsets := concat_ranges(starts[is_hot], (ends - starts)[is_hot])):
            # Hash each window two ways: one hash is its anchor, and the other, hex-encoded, is its single-word text.
            word_hashes = words.hashes()
            anchors, digests = (
                window_hashes(hashes, window)[word_offsets].view(np.int64)
                for hashes in (word_hashes, mix64(~word_hashes))
            )
            segment_texts = pa.array(
                np.frombuffer(digests.tobytes().hex().encode(), "S16")
            )
            yield _build_location_batch(
                batch,
                words,
                word_offsets,
                1,
                {"anchor": anchors, "words": segment_texts},
            )


def _build_location_batch(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    word_offsets: np.ndarray,
    n_windows,
    columns: dict,
) -> pa.RecordBatch:
    doc_indices = words.text_of(word_offsets)
    start = word_offsets - words.bounds[doc_indices]
    key_columns = {name: batch[name].take(doc_indices) for name in ROW_KEY}
    return pa.record_batch(
        {**key_columns, "start": start, "end": start + n_windows, **columns}
    )


def _parse_blocks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_key(batches, ["anchor"], SEGMENTS_PER_BLOCK):
        starts, ends, copies = (
            block[name].to_numpy() for name in ("start", "end", "copies")
        )
        segment_ids, positions = ReferenceBlock(
            block["words"], ends - starts, copies
        ).literals(window)
        run_starts = np.flatnonzero(
            (np.diff(segment_ids, prepend=-1) != 0)
            | (np.diff(positions, prepend=-1) != 1)
        )
        start = starts[segment_ids[run_starts]] + positions[run_starts]
        key_columns = {
            name: block[name].take(segment_ids[run_starts]) for name in ROW_KEY
        }
        runs = pa.record_batch(
            {
                **key_columns,
                "start": start,
                "end": start + np.diff(run_starts, append=len(segment_ids)),
            }
        )
        # A digest is too short to be a long factor, but a duplicated one represents a repeated window, not a literal.
        yield runs.filter(copies[segment_ids[run_starts]] == 1)


def _remove_repeated_spans(
    texts: list[bytes], shared: pa.ListArray, literals: pa.ListArray, window: int
) -> pa.StructArray:
    words = TokenizedTexts(texts)
    repeat_starts = np.flatnonzero(
        words.covered(*words.span_ranges(shared))
        & ~words.covered(*words.span_ranges(literals))
    )
    is_removed = words.covered(repeat_starts, repeat_starts + window)
    columns = [
        words.texts_without(is_removed),
        words.counts,
        words.count_per_text(is_removed),
        words.spans(is_removed),
    ]
    return pa.StructArray.from_arrays(
        columns, ["text", "n_words", "n_removed", "removed_spans"]
    )
