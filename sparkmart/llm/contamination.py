"""Detect and remove benchmark contamination in training documents.

The benchmark's word windows (n-grams) are hashed and broadcast, so documents are scanned without a shuffle. Hash
matches are verified against the words to rule out collisions. Words are runs of ASCII letters, digits and any non-ASCII
characters, with A-Z lowercased, so matching ignores differences in ASCII punctuation and whitespace.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    expr,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
)

from sparkmart.llm.rows import (
    as_bytes,
    apply_text_udf,
    restored,
    alias_passthrough_columns,
    text_column,
)
from sparkmart.llm.words import (
    ALPHANUMERIC,
    SPANS_TYPE,
    TokenizedTexts,
    offsets,
    concat_ranges,
    window_hashes,
)
from sparkmart.scratch import materialize_to_parquet

MAX_BROADCAST_BYTES = 64 * 2**20

_WINDOWS_TYPE = "array<struct<hash long, length long, words binary>>"
_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>"
)

# A bitmap indexed by the low hash bits prefilters most windows before the binary search.
# Its load factor is at most 1 / _SLOTS_PER_HASH.
_SLOTS_PER_HASH = 32


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    A word is a hit if it is part of a match for ``window`` consecutive words of an item, or for an entire shorter item.
    Adds ``n_words``, ``n_hit``, ``hit_spans`` (half-open word index ranges) and ``item_ids`` (sorted distinct strings,
    with a null id as the empty string). Null texts have no words, and items with no words never match. Texts are never
    truncated, and identical texts get identical results. Other columns pass through unless an output column has the
    same name. Empty input produces no rows, and an empty benchmark produces no hits.

    If the benchmark windows exceed ``max_broadcast_bytes``, they are broadcast in chunks, with one document scan each.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    item_windows = apply_text_udf(
        partial(_extract_item_windows, window=window), _WINDOWS_TYPE, text_column()
    )
    windows_df = benchmark.select(
        expr("nvl(string(item_id), '') as item_id"), item_windows.alias("windows")
    )
    windows_df = materialize_to_parquet(
        windows_df.select("item_id", inline(array_distinct("windows"))),
        "benchmark-windows",
    )
    estimated_bytes = windows_df.selectExpr(
        f"sum(length(words) + octet_length(item_id) + {24 + 2 * _SLOTS_PER_HASH})"
    ).first()[0]
    num_chunks = math.ceil((estimated_bytes or 1) / max_broadcast_bytes)

    working_df = alias_passthrough_columns(
        docs,
        text=text_column(),
        found=lit(None).cast(f"struct<{_CONTAMINATION_SCHEMA}>"),
    )
    for chunk_id in range(num_chunks):
        if chunk_id:
            # Materialize the previous scan so that no task holds two broadcast chunks at once.
            working_df = materialize_to_parquet(working_df, "scanned")
        chunk_df = windows_df.filter(
            pmod(xxhash64("hash", "item_id"), lit(num_chunks)) == chunk_id
        )
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _build_hash_index(chunk_df.toArrow())
        )
        previous_hits = col("found.hit_spans"), col("found.item_ids")
        working_df = working_df.withColumn(
            "found",
            apply_text_udf(
                partial(_scan, shared=broadcast_index),
                _CONTAMINATION_SCHEMA,
                col("text"),
                *previous_hits,
            ),
        )
    return restored(
        working_df,
        docs,
        **{
            name: col("found")[name]
            for name in working_df.schema["found"].dataType.names
        },
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, remove: str = "documents"
) -> DataFrame:
    """Remove the ``"documents"`` flagged by ``with_contamination``, or only their contaminated ``"spans"``.

    All other rows are unchanged, including duplicates and rows with null or empty text.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    annotated_df = with_contamination(
        alias_passthrough_columns(docs, text=text_column()), benchmark, window
    )
    if remove == "documents":
        return restored(annotated_df.filter("n_hit = 0"), docs)
    cleaned_text = apply_text_udf(
        _remove_spans, "string", when(col("n_hit") > 0, col("text")), col("hit_spans")
    )
    return restored(annotated_df, docs, text=coalesce(cleaned_text, "text"))


def _tokenize_normalized(texts: list[bytes]) -> TokenizedTexts:
    return TokenizedTexts([text.lower() for text in texts], ALPHANUMERIC)


def _extract_item_windows(texts: list[bytes], window: int) -> pa.ListArray:
    words = _tokenize_normalized(texts)
    counts = np.where(words.counts > 0, np.maximum(words.counts - window, 0) + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    lengths = np.repeat(np.minimum(words.counts, window), counts)
    word_hashes = words.hashes()
    hashes = np.zeros(len(starts), np.uint64)
    for length in np.unique(lengths):
        hashes[lengths == length] = window_hashes(word_hashes, length)[
            starts[lengths == length]
        ]
    columns = [
        hashes.view(np.int64),
        lengths,
        pa.array(words.phrases(starts, lengths), pa.binary()),
    ]
    return pa.ListArray.from_arrays(
        offsets(counts),
        pa.StructArray.from_arrays(columns, ["hash", "length", "words"]),
    )


def _build_hash_index(windows: pa.Table) -> dict:
    """Build an index of distinct windows sorted by hash, with the words and benchmark item ids for each."""
    distinct_windows = (
        windows.group_by(["hash", "words"], use_threads=False)
        .aggregate([("item_id", "list")])
        .sort_by("hash")
    )
    hashes = distinct_windows["hash"].to_numpy()
    slots = np.zeros(2 ** (len(hashes) * _SLOTS_PER_HASH).bit_length(), bool)
    slots[hashes & len(slots) - 1] = True
    return {
        "lengths": pc.unique(windows["length"]).to_pylist(),
        "slots": slots,
        "hashes": hashes,
        "words": distinct_windows["words"].combine_chunks(),
        "item_ids": distinct_windows["item_id_list"].combine_chunks(),
    }


def _scan(
    texts: list[bytes], spans: pa.ListArray, item_ids: pa.ListArray, shared: Broadcast
) -> pa.StructArray:
    """Merge the hits for one benchmark chunk with the ``spans`` and ``item_ids`` from previous chunks."""
    hash_index = shared.value
    words = _tokenize_normalized(texts)
    word_hashes = words.hashes()
    hit_mask = words.covered(*words.span_ranges(spans))
    item_ids_per_text = [
        set(previous_ids or ()) for previous_ids in item_ids.to_pylist()
    ]
    for length in hash_index["lengths"]:
        starts, entry_indices = _find_verified_matches(
            words, window_hashes(word_hashes, length).view(np.int64), length, hash_index
        )
        hit_mask |= words.covered(starts, starts + length)
        text_indices, entry_indices = np.unique(
            [words.text_of(starts), entry_indices], axis=1
        )
        for text_index, ids in zip(
            text_indices,
            hash_index["item_ids"].take(entry_indices).to_pylist(),
            strict=True,
        ):
            item_ids_per_text[text_index].update(ids)
    sorted_item_ids = pa.array(map(sorted, item_ids_per_text), pa.list_(pa.string()))
    columns = [
        words.counts,
        words.count_per_text(hit_mask),
        words.spans(hit_mask),
        sorted_item_ids,
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_words", "n_hit", "hit_spans", "item_ids"]
    )


def _find_verified_matches(
    words: TokenizedTexts, hashes: np.ndarray, length: int, hash_index: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index of each window that matches the benchmark, and its position in the hash index."""
    starts = np.flatnonzero(hash_index["slots"][hashes & len(hash_index["slots"]) - 1])
    starts = starts[starts + length <= words.bounds[words.text_of(starts) + 1]]
    left, right = (
        np.searchsorted(hash_index["hashes"], hashes[starts], side)
        for side in ("left", "right")
    )
    starts, entry_indices = np.repeat(starts, right - left), concat_ranges(
        left, right - left
    )
    candidate_pairs = zip(
        words.phrases(starts, length),
        as_bytes(hash_index["words"].take(entry_indices)),
        strict=True,
    )
    is_match = np.array(
        [
            doc_phrase == benchmark_phrase
            for doc_phrase, benchmark_phrase in candidate_pairs
        ],
        bool,
    )
    return starts[is_match], entry_indices[is_match]


def _remove_spans(texts: list[bytes], spans: pa.ListArray) -> pa.Array:
    words = TokenizedTexts(texts, ALPHANUMERIC)
    return words.texts_without(words.covered(*words.span_ranges(spans)))
