import pytest

from sparkmart.operators.lexicons import (
    MAX_BROADCAST_CHARACTERS,
    score_against_lexicons,
)
from sparkmart.sources.tables import literal_table
from tests.frames import collect_sorted_tuples

TEXTS = ["Unfriendly, friendly", "100% a.b", "axb", "é", "", None]
ENTRIES = [
    *(
        ("main", keyword, weight)
        for keyword, weight in [
            (" Friendly", 3),
            ("friendly", -1),
            ("end", 0),
            ("É", 1),
        ]
    ),
    *(("marks", keyword, 2) for keyword in ["%", "_", "a.b"]),
    *(
        ("unusable", keyword, weight)
        for keyword, weight in [(" ", 1), (None, 1), ("friendly", None)]
    ),
]


@pytest.mark.parametrize("max_broadcast_characters", [MAX_BROADCAST_CHARACTERS, 0])
def test_automaton_and_join_both_match_naive_substring_search(
    spark, max_broadcast_characters
):
    def compute_expected_scores(text: str | None, lexicon: str) -> tuple:
        valid_entries = [
            entry
            for entry in ENTRIES
            if entry[0] == lexicon and None not in entry and entry[1].strip()
        ]
        weights = [
            weight
            for _, keyword, weight in valid_entries
            if keyword.strip().lower() in (text or "").lower()
        ]
        return (
            len(weights),
            sum(max(w, 0) for w in weights),
            sum(min(w, 0) for w in weights),
            sum(weights),
        )

    texts_df = literal_table(spark, enumerate(TEXTS), "id int, text string")
    entries_df = literal_table(
        spark, ENTRIES, "lexicon string, keyword string, weight bigint"
    )
    expected = [
        (text_id, lexicon, *compute_expected_scores(text, lexicon))
        for text_id, text in enumerate(TEXTS)
        for lexicon in ("main", "marks", "unusable")
    ]
    assert (
        collect_sorted_tuples(
            score_against_lexicons(
                texts_df, "id", "text", entries_df, max_broadcast_characters
            )
        )
        == expected
    )
