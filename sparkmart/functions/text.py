"""Trim, split and normalize the case of free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    expr,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract,
    regexp_extract_all,
    split,
    substr,
    transform,
    upper,
    when,
)

from sparkmart.functions.columns import ColumnOrName, quoted, sql_literal

# Characters with the Unicode White_Space property, which excludes zero-width spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_ANY_WHITE_SPACE = r"\p{IsWhite_Space}"

# All ASCII punctuation except the apostrophe, backtick and equals sign.
WORD_DELIMITERS = '!"#$%&()*+,-./:;<>?@[\\]^_{|}~'


def literal_pattern(text: str) -> str:
    """Escape ``text`` so that it matches literally in a Java regular expression."""
    return "".join(
        f"\\{char}" if char.isascii() and not char.isalnum() else char for char in text
    )


def trim_white_space(text: ColumnOrName) -> Column:
    """Strip Unicode whitespace from both ends. Spark's ``trim`` strips only ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def trim_if_padded(column: str) -> Column:
    """Trim like ``trim_white_space``, but several times faster on text that starts and ends with visible ASCII.

    This generates much more code, so limit it to about 15 columns per query stage.
    """
    text = quoted(column)
    last_byte = f"substr(binary({text}), -1)"
    has_visible_ends = f"{text} >= '!' and {text} < '~' and {last_byte} >= binary('!') and {last_byte} < binary('~')"
    return expr(
        f"if({has_visible_ends}, {text}, btrim({text}, {sql_literal(WHITE_SPACE)}))"
    )


def clean_text(text: ColumnOrName) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return nullif(trim_white_space(text), lit(""))


def first_match(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, or null where ``regexp_extract`` returns an empty string."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def title_case(text: ColumnOrName) -> Column:
    """Uppercase the first character of each word and lowercase the rest.

    Words are split on whitespace and ``WORD_DELIMITERS``, whereas Spark's ``initcap`` splits only on spaces.
    """
    delimiters = literal_pattern(WORD_DELIMITERS) + _ANY_WHITE_SPACE
    words = regexp_extract_all(
        text, lit(f"[^{delimiters}]++[{delimiters}]*+|[{delimiters}]++"), 0
    )
    capitalized = transform(
        words,
        lambda word: concat(upper(word.substr(1, 1)), lower(substr(word, lit(2)))),
    )
    return array_join(capitalized, "")


def title_case_list(text: ColumnOrName, separator: str = ",") -> Column:
    """Split delimited text into trimmed, non-empty, title-cased items.

    Order and duplicates are preserved. Null input yields an empty array.
    """

    def normalize_item(item: Column) -> Column:
        # Fast path: most items are already a single capitalized word, which is much cheaper to detect than to rebuild.
        is_title_case = item.rlike(r"\A ?[A-Z][a-z]*+\z")
        return when(is_title_case, ltrim(item)).otherwise(
            title_case(trim_white_space(item))
        )

    items = split(coalesce(text, lit("")), literal_pattern(separator))
    return array_remove(transform(items, normalize_item), "")
