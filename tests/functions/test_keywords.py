from pyspark.sql.functions import array, lit, struct

from sparkmart.functions.bands import (
    bucket_by_upper_bound,
    bucket_by_lower_bound,
    meets_threshold,
)
from sparkmart.functions.keywords import (
    matching_keywords,
    contains_word,
    keyword_scores_by_sign,
)
from tests.frames import evaluate

KEYWORDS = {"Friendly": 3, "end": 1, "100%": 2, "aloof": -2}


def test_keyword_scores_match_substrings_and_count_each_keyword_once(spark):
    expected = {
        "unfriendly, friendly": [4, 0],
        "100 aloof": [0, -2],
        "100%": [2, 0],
        "": [0, 0],
        None: [0, 0],
    }
    assert (
        evaluate(
            spark, array(*keyword_scores_by_sign("value", KEYWORDS).values()), expected
        )
        == expected
    )


def test_matching_keywords_are_sorted(spark):
    expected = {
        "friendly but aloof": ["aloof", "end", "friendly"],
        "other": [],
        None: [],
    }
    assert (
        evaluate(spark, matching_keywords("value", KEYWORDS)["keyword"], expected)
        == expected
    )


def test_contains_word_requires_non_alphanumeric_boundaries(spark):
    matches = [
        "good-natured",
        "very_good-natured!",
        "xgood-natured good-natured",
        "<good-natured>",
    ]
    non_matches = [
        "ungood-natured",
        "good-natured2",
        "égood-natured",
        "good natured",
        "<good>-<natured>",
    ]
    expected = dict.fromkeys(matches, True) | dict.fromkeys(non_matches, False)
    assert (
        evaluate(spark, contains_word("value", lit("good-natured")), expected)
        == expected
    )


def test_boundary_value_falls_in_upper_bucket(spark):
    buckets = struct(
        bucket_by_lower_bound("value", {"mid": 0, "high": 3}, "low"),
        bucket_by_upper_bound("value", {"mid": 3, "low": 0}, "high"),
        meets_threshold("value", 3),
    )
    expected = {
        -1: ("low", "low", False),
        0: ("mid", "mid", False),
        3: ("high", "high", True),
        None: ("low", "high", False),
    }
    assert evaluate(spark, buckets, expected, "int") == expected
