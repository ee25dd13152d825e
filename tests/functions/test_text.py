import string

import pytest
from pyspark.sql.functions import expr

from sparkmart.functions import text
from sparkmart.functions.columns import sql_literal
from tests.frames import evaluate


@pytest.mark.parametrize("trim", [text.trim_white_space, text.trim_if_padded])
def test_trim_strips_only_leading_and_trailing_whitespace(spark, trim):
    padded = [
        template.format(space)
        for space in text.WHITE_SPACE
        for template in ("{0}a b", "a b{0}", "{0} a b {0}")
    ]
    unchanged = [None, "", "~", "é", "​a​", "\x1fa\x00", "à", "\U0001f415"]
    expected = dict.fromkeys(padded, "a b") | {value: value for value in unchanged}
    assert evaluate(spark, trim("value"), expected) == expected


def test_clean_text_converts_blank_strings_to_null(spark):
    expected = {" a ": "a", "": None, "\t　": None, None: None}
    assert evaluate(spark, text.clean_text("value"), expected) == expected


def test_first_match_is_null_without_a_match(spark):
    expected = {"a12b34": "12", "none": None, None: None}
    assert evaluate(spark, text.first_match("value", "([0-9]+)"), expected) == expected


def test_title_case_splits_words_on_whitespace_and_most_punctuation(spark):
    punctuation_cases = {
        f"a{char}B": f"A{char}b" if char in "'`=" else f"A{char}B"
        for char in string.punctuation
    }
    expected = punctuation_cases | {
        "EVEN\xa0tempered": "Even\xa0Tempered",
        "éVEILLÉ": "Éveillé",
        "--x": "--X",
        "": "",
        None: None,
    }
    assert evaluate(spark, text.title_case("value"), expected) == expected


def test_title_case_list_preserves_order_and_duplicates_and_drops_empty_items(spark):
    expected = {
        "Friendly,, friendly , ": ["Friendly", "Friendly"],
        "good-natured,  Calm\n, a  b; c": ["Good-Natured", "Calm", "A  B; C"],
        " , ": [],
        None: [],
    }
    assert evaluate(spark, text.title_case_list("value"), expected) == expected


def test_list_separator_is_literal(spark):
    assert evaluate(spark, text.title_case_list("value", "|"), ["ab|cd"]) == {
        "ab|cd": ["Ab", "Cd"]
    }


def test_sql_literal_round_trips_special_characters(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "100\\%",
        "line\nbreak",
        "\\u0041",
        "\U0001f415",
    ]
    assert (
        list(
            spark.range(1)
            .select(*(expr(sql_literal(value)) for value in values))
            .first()
        )
        == values
    )
