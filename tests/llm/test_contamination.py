import re
from collections import Counter

import numpy as np
import pytest

from sparkmart.llm.contamination import decontaminate, with_contamination
from sparkmart.sources.tables import literal_table
from tests.frames import collect_sorted_tuples
from tests.llm.corpus import (
    ascii_lower,
    assert_passed_through,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

QUESTION = random_text(1, 30).split()
ITEMS = [
    (10, " ".join(QUESTION)),
    (9, ", ".join(QUESTION[15:]).upper()),
    (3, "Two wörds?"),
    (3, "Two wörds?"),
    (None, "nameless"),
    (4, None),
    (5, "?!"),
    (6, " ".join(random_text(9004, 90_000).split()[-12:])),
]
TEXTS = [
    "before " + "_".join(QUESTION[2:12]) + " after",
    " ".join(QUESTION[2:11]),
    " ".join(QUESTION[11:20]),
    "\n".join(QUESTION) + " two, WöRDS. two WÖRDS",
    "two",
    "wörds nameless nameless2",
]


def brute_force_contamination(text: str | None) -> tuple:
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in ITEMS
        if tokenize(item_text)
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = {
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in (
            start
            for start in range(len(words))
            if words[start : start + ngram_size] in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            item_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(hit_positions)),
        tuple(sorted(item_ids)),
    )


def assert_matches_brute_force(spark, rows, **options) -> None:
    result_df = with_contamination(
        with_clashing_columns(documents(spark, rows)), benchmark(spark), **options
    )
    assert Counter(
        (
            row.n_words,
            row.n_hit,
            tuple(pos for span in row.hit_spans for pos in range(*span)),
            tuple(row.item_ids),
        )
        for row in result_df.collect()
    ) == Counter(brute_force_contamination(text) for _, text in rows)
    assert_passed_through(result_df, ["n_words"])


def benchmark(spark, items=ITEMS):
    return literal_table(spark, items, "item_id long, text string")


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 2000])
def test_contamination_matches_brute_force_with_single_or_chunked_broadcast(
    spark, max_broadcast_bytes
):
    assert_matches_brute_force(
        spark,
        [*enumerate(TEXTS), *edge_case_rows()],
        max_broadcast_bytes=max_broadcast_bytes,
    )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    def make_colliding_hashes(hashes, length):
        return np.zeros(max(len(hashes) - length + 1, 0), np.uint64)

    monkeypatch.setattr(
        "sparkmart.llm.contamination.window_hashes", make_colliding_hashes
    )
    assert_matches_brute_force(spark, list(enumerate(TEXTS)))


def test_decontaminate_removes_documents_or_matching_spans(spark):
    clean_rows = [(2, "Clean."), (2, "Clean."), (3, None)]
    docs_df = with_clashing_columns(
        documents(spark, [(1, "Say (TWO wörds) now."), *clean_rows])
    )
    assert (
        collect_sorted_tuples(
            decontaminate(docs_df, benchmark(spark)), "doc_id", "text"
        )
        == clean_rows
    )
    spans_removed_df = decontaminate(docs_df, benchmark(spark), remove="spans")
    assert collect_sorted_tuples(spans_removed_df, "doc_id", "text") == [
        (1, "Say (now."),
        *clean_rows,
    ]
    assert_passed_through(spans_removed_df)


def test_empty_benchmark_produces_no_matches(spark):
    result_df = with_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert collect_sorted_tuples(result_df, "n_words", "n_hit", "item_ids") == [
        (2, 0, [])
    ]
