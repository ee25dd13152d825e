"""Match lowercased text against a short list of weighted keywords, without a join or a shuffle.

Each keyword is searched for separately, which works well for dozens of keywords. For lists
stored in a table, see ``sparkmart.operators.lexicons``.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, contains, expr, lit, regexp_replace

from sparkmart.functions.columns import ColumnOrName, quoted, sql_literal

KeywordWeights = Mapping[str, int]


def keyword_score(lowercase_col: str, keywords: KeywordWeights) -> Column:
    """Sum the weights of keywords found as substrings of the column, counting each once. Null input yields 0."""
    terms = (
        f"if({_contains_keyword_sql(lowercase_col, word)}, {weight:d}, 0)"
        for word, weight in keywords.items()
    )
    return expr(" + ".join(["0L", *terms]))


def keyword_scores_by_sign(
    lowercase_col: str, keywords: KeywordWeights
) -> dict[str, Column]:
    """Return ``positive_score`` and ``negative_score`` columns that sum the matched weights by sign."""
    positive = {word: weight for word, weight in keywords.items() if weight > 0}
    negative = {word: weight for word, weight in keywords.items() if weight < 0}
    return {
        "positive_score": keyword_score(lowercase_col, positive),
        "negative_score": keyword_score(lowercase_col, negative),
    }


def matching_keywords(lowercase_col: str, keywords: KeywordWeights) -> Column:
    """Return the matched ``(keyword, weight)`` structs, sorted by keyword. Null input yields an empty array."""
    match_exprs = (
        f"if({_contains_keyword_sql(lowercase_col, word)}, ({sql_literal(word.lower())} as keyword, {keywords[word]:d}L as weight), null)"
        for word in sorted(keywords, key=str.lower)
    )
    return expr(f"array_compact(array({', '.join(match_exprs)}))")


def total_weight(matches: ColumnOrName) -> Column:
    """Sum the weights in an array returned by ``matching_keywords``."""
    return aggregate(
        matches, lit(0).cast("bigint"), lambda acc, match: acc + match["weight"]
    )


def contains_word(text: ColumnOrName, keyword: Column) -> Column:
    """Return whether the text has a whole-word match for the keyword, which must start and end with a letter or digit.

    Wrapping each alphanumeric run in angle brackets reduces this to a substring search, so one regex
    works for all keywords.
    """
    bracketed = (
        regexp_replace(value, r"[\p{L}\p{Nd}]+", "<$0>") for value in (text, keyword)
    )
    return contains(*bracketed)


def _contains_keyword_sql(lowercase_col: str, keyword: str) -> str:
    return f"contains({quoted(lowercase_col)}, {sql_literal(keyword.lower())})"
