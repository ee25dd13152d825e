"""Score document quality by the likelihood ratio of its n-grams in trusted text versus the whole corpus.

Both are modelled as multinomials over hashed unigrams and bigrams (Xie et al., "Data Selection for Language Models
via Importance Resampling", 2023). A token is a case-sensitive word or a run of punctuation, so all-caps text and
decorative symbols affect the score. There is no resampling: the same threshold applies to every document.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, col, lit

from sparkmart.llm.rows import (
    as_bytes,
    chunk_batches,
    apply_text_udf,
    restored,
    alias_passthrough_columns,
    text_column,
    uniform_hash,
)
from sparkmart.llm.words import (
    WORDS_AND_PUNCTUATION,
    TokenizedTexts,
    mix64,
    window_hashes,
)

NUM_BUCKETS = 2**16

# Ordinary prose scores about 0, since it makes up most of the corpus. A document is rejected
# if its n-grams are on average less than half as likely in trusted text.
MIN_SCORE = math.log(0.5)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3

# Whitespace and UTF-8 continuation bytes.
_UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


def fit_log_ratios(
    docs: DataFrame, trusted: DataFrame, max_trusted: int = 200_000
) -> np.ndarray:
    """Return each n-gram bucket's log probability ratio between the trusted documents and all of ``docs``.

    ``trusted`` lists the ``doc_id`` of high-quality documents. The ``max_trusted`` ids with the lowest hashes are
    broadcast, so one scan counts both distributions without shuffling text. With no trusted text, all log ratios are 0.
    """
    trusted_ids = trusted.select("doc_id").withColumn("draw", uniform_hash("doc_id"))
    # Pre-filter to about twice the required ids to limit the input to the final top-k task.
    sample_fraction = (
        2
        * max_trusted
        / max(trusted_ids.agg(approx_count_distinct("doc_id")).first()[0], 1)
    )
    trusted_ids = (
        trusted_ids.filter(col("draw") <= sample_fraction)
        .distinct()
        .orderBy("draw", "doc_id")
        .limit(max_trusted)
        .drop("draw")
    )
    labeled_docs = docs.select("doc_id", text_column().alias("text")).join(
        broadcast(trusted_ids.withColumn("trusted", lit(True))), "doc_id", "left"
    )
    partial_counts = labeled_docs.select("text", "trusted").mapInArrow(
        _count_ngrams, "bucket long, raw long, target long"
    )
    totals = partial_counts.groupBy("bucket").sum("raw", "target").toArrow()
    raw_counts, target_counts = np.zeros((2, NUM_BUCKETS))
    raw_counts[totals[0].to_numpy()], target_counts[totals[0].to_numpy()] = (
        totals[1],
        totals[2],
    )
    if not target_counts.any():
        return target_counts
    # Rescale so both distributions are smoothed equally: a bucket too rare to be expected in the target scores about 0.
    return np.log(
        (target_counts + 1) / (raw_counts * target_counts.sum() / raw_counts.sum() + 1)
    )


def with_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    min_score: float = MIN_SCORE,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics over each full text, and a ``kept`` flag. Words are delimited by ASCII whitespace.

    ``n_words``, ``word_chars``  number of words, and of code points in them
    ``n_symbols``                number of characters in ``#*$%&|<>``
    ``n_dup_lines``              number of non-blank lines that duplicate an earlier line
    ``n_repeat_words``           number of words covered by a trigram that repeats within the text
    ``base_failed``              too few words, or too many repeated words
    ``kept``                     not ``base_failed``, and ``quality_score`` at least ``min_score``
    ``quality_score``            mean of ``log_ratios`` over the text's n-grams

    Null or empty text gets 0 for every metric, so it fails the word count check. Identical texts get identical results,
    and values exactly at a threshold pass. Other columns pass through unless an output column has the same name. Empty
    input returns no rows.
    """
    result_type = ", ".join(
        [*(f"{name} long" for name in METRIC_COLUMNS), "score double"]
    )
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)
    working_df = alias_passthrough_columns(
        docs,
        found=apply_text_udf(
            lambda texts: _compute_metrics(texts, broadcast_ratios.value),
            result_type,
            text_column(),
        ),
    )
    metrics = col("found")
    base_failed = (metrics.n_words < min_words) | (
        100 * metrics.n_repeat_words > max_repeat_percent * metrics.n_words
    )
    quality_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & (metrics.score >= min_score),
        "quality_score": metrics.score,
    }
    return restored(
        working_df,
        docs,
        **{name: metrics[name] for name in METRIC_COLUMNS},
        **quality_columns,
    )


def _ngram_buckets(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (bucket ids, n-gram count per text), first for unigrams and then for bigrams."""
    tokens = TokenizedTexts(texts, WORDS_AND_PUNCTUATION)
    token_hashes = tokens.hashes()
    yield (token_hashes & NUM_BUCKETS - 1).view(np.int64), tokens.counts
    bigram_hashes = window_hashes(token_hashes, 2)[tokens.window_starts(2)]
    yield (bigram_hashes & NUM_BUCKETS - 1).view(np.int64), np.maximum(
        tokens.counts - 1, 0
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count_by_bucket = partial(np.bincount, minlength=NUM_BUCKETS)
    raw_counts, target_counts = np.zeros((2, NUM_BUCKETS), np.int64)
    for batch in chunk_batches(batches):
        is_trusted = batch["trusted"].is_valid().to_numpy(zero_copy_only=False)
        for buckets, counts in _ngram_buckets(as_bytes(batch["text"])):
            raw_counts += count_by_bucket(buckets)
            target_counts += count_by_bucket(buckets[np.repeat(is_trusted, counts)])
    nonempty_buckets = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {
            "bucket": nonempty_buckets,
            "raw": raw_counts[nonempty_buckets],
            "target": target_counts[nonempty_buckets],
        }
    )


def _compute_metrics(texts: list[bytes], log_ratios: np.ndarray) -> pa.StructArray:
    log_ratio_sums, ngram_counts = np.zeros((2, len(texts)))
    for buckets, counts in _ngram_buckets(texts):
        log_ratio_sums += np.bincount(
            np.repeat(np.arange(len(texts)), counts), log_ratios[buckets], len(texts)
        )
        ngram_counts += counts
    words = TokenizedTexts(texts)
    columns = [
        words.counts,
        [len(text.translate(None, _UNCOUNTED_BYTES)) for text in texts],
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        _count_repeated_words(words),
        log_ratio_sums / np.maximum(ngram_counts, 1),
    ]
    return pa.StructArray.from_arrays(columns, [*METRIC_COLUMNS, "score"])


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    starts = words.window_starts(_REPEAT_WINDOW)
    text_salts = np.repeat(
        mix64(np.arange(len(words.counts), dtype=np.uint64)), words.counts
    )
    keys = window_hashes(words.hashes(), _REPEAT_WINDOW)[starts] + text_salts[starts]
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = starts[order[np.append(duplicate_indices, duplicate_indices + 1)]]
    return words.count_per_text(
        words.covered(repeat_starts, repeat_starts + _REPEAT_WINDOW)
    )
