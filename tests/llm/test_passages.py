import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sparkmart.llm.factoring import ReferenceBlock
from sparkmart.llm.passages import remove_repeated_passages
from tests.frames import collect_sorted_tuples
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
    words_of,
)


def brute_force_passages(rows, window) -> Counter:
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    ngram_counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(words_of(text))
    )
    results = Counter()
    for doc_id, words in ((doc_id, words_of(text)) for doc_id, text in rows):
        starts = (
            start
            for start, ngram in enumerate(get_ngrams(words))
            if ngram_counts[ngram] > 1
        )
        removed = {start + offset for start in starts for offset in range(window)}
        results[
            doc_id,
            len(words),
            len(removed),
            *(word for pos, word in enumerate(words) if pos not in removed),
        ] += 1
    return results


def make_overlapping_texts() -> list[tuple[int, str]]:
    """Generate overlapping excerpts of varying length, near-duplicates, periodic texts and two-word-vocabulary texts."""
    rng = random.Random(5)
    shared_words = random_text(0, 900).split()

    def sample_excerpt() -> list[str]:
        return shared_words[rng.randrange(900) :][: rng.randint(5, 90)]

    texts = [
        f"{' '.join(sample_excerpt())} {random_text(seed, seed % 4)}\n{'  '.join(sample_excerpt())}"
        for seed in range(1, 31)
    ]
    original = random_text(100, 150).split()
    texts += [
        " ".join([*original[:pos], f"edit{pos}", *original[pos + 1 :]])
        for pos in range(0, 150, 11)
    ]
    texts += [
        "a " * 35,
        "b " * 36,
        "c d e " * 40,
        "f g " * 18,
        *(random_text(seed, 120, 2) for seed in range(10)),
    ]
    texts += [
        f"{random_text(200 + length, length)} {suffix}"
        for length in (34, 35, 36)
        for suffix in "xy"
    ]
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("window", "max_anchor_pieces"), [(35, 1000), (35, 3), (9, 20), (1, 2)]
)
def test_passage_removal_matches_brute_force(
    spark, many_tasks, window, max_anchor_pieces
):
    rows = make_overlapping_texts() + edge_case_rows()
    result_rows = remove_repeated_passages(
        documents(spark, rows), window, max_anchor_pieces
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, *words_of(row.text))
        for row in result_rows
    )
    assert actual == brute_force_passages(rows, window)
    assert all(
        row.n_removed == sum(end - start for start, end in row.removed_spans)
        for row in result_rows
    )


def test_detects_repeated_window_across_factor_boundary():
    # The first factor of the first piece is "a b c d". Resuming the scan at "e" would miss "d e f".
    pieces = pa.array([b"a b c d e f g", b"a b c d x", b"d e f"])
    block = ReferenceBlock(
        pieces, windows=np.array([5, 3, 1]), copies=np.array([1, 1, 1])
    )
    assert block.longest_factors(np.array([0, 0, 0]), np.array([0, 2, 3])).tolist() == [
        4,
        2,
        3,
    ]
    assert list(zip(*block.literals(3))) == [(0, 2), (0, 4), (1, 2)]


def test_preserves_remaining_whitespace_and_extra_columns(spark):
    rows = [
        (1, "Keep\tthis:\n a b\nc  and  this\n"),
        (2, "a b c"),
        (3, None),
        (4, " A b c "),
    ]
    result_df = remove_repeated_passages(
        with_clashing_columns(documents(spark, rows)), window=3
    )
    assert collect_sorted_tuples(result_df, "doc_id", "text", "removed_spans") == [
        (1, "Keep\tthis:\n and  this\n", [(2, 5)]),
        (2, "", [(0, 3)]),
        (3, None, []),
        (4, " A b c ", []),
    ]
    assert_passed_through(result_df, ["n_words"])
