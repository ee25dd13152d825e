from pyspark.sql.functions import array

from sparkmart.functions.ranges import (
    bucket_start,
    decimal_midpoint,
    midpoint,
    range_max,
    range_min,
)
from tests.frames import evaluate


def test_range_bounds_parse_leading_and_trailing_digits(spark):
    expected = {
        "23 - 29": [23, 29],
        "14": [14, 14],
        "2.7 - 4.5": [2, 5],
        "NaN - 8": [None, 8],
        "3 - 5 kg": [3, None],
        "14\n": [14, None],
        "１２ - １４": [None, None],
        f"{2**63} - {2**63 - 1}": [None, 2**63 - 1],
        "0" * 30 + "7": [7, 7],
        "1" * 100_000 + "x": [None, None],
        None: [None, None],
    }
    assert (
        evaluate(spark, array(range_min("value"), range_max("value")), expected)
        == expected
    )


def test_range_max_returns_first_number_followed_by_unit(spark):
    expected = {
        "10 - 12 years": 12,
        "8 years - 10 years": 8,
        "15Years": 15,
        "9 - 11 Year": None,
        "12": None,
    }
    assert evaluate(spark, range_max("value", "year|Years"), expected) == expected


def test_midpoint_does_not_overflow(spark):
    expected = {2**63 - 1: float(2**63), None: None}
    assert evaluate(spark, midpoint("value", "value"), expected, "bigint") == expected


def test_decimal_midpoint_requires_full_string_match(spark):
    expected = {
        "2.5 - 4.5": 3.5,
        "2–3": 2.5,
        "7": 7.0,
        "7 kg": None,
        "1. - 2": None,
        "1\t- 2": None,
        None: None,
    }
    assert evaluate(spark, decimal_midpoint("value"), expected) == expected


def test_buckets_start_at_multiples_of_their_width(spark):
    expected = {4.5: 0.0, 5.0: 5.0, -0.5: -5.0, 1e20: 1e20, None: None}
    assert evaluate(spark, bucket_start("value", 5), expected, "double") == expected
