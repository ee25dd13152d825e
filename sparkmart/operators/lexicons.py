"""Score text against keyword lexicons that are stored in a table and may be large."""

from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
)

from sparkmart.functions.text import clean_text
from sparkmart.operators.joins import skew_aware_join
from sparkmart.scratch import materialize_to_parquet

# Lexicons up to this total character count are broadcast to every task; larger ones are matched with a join.
MAX_BROADCAST_CHARACTERS = 2_000_000

# Length in bytes of the keyword prefix used as the join key.
PREFIX_BYTES = 6


def score_against_lexicons(
    df: DataFrame,
    key_col: str,
    text_col: str,
    lexicon_df: DataFrame,
    max_broadcast_characters: int = MAX_BROADCAST_CHARACTERS,
) -> DataFrame:
    """Compute ``matches``, ``positive_score``, ``negative_score`` and ``net_score`` per key and lexicon.

    ``lexicon_df`` has the columns ``lexicon``, ``keyword`` and ``weight``. Keywords are trimmed,
    lowercased and matched as substrings of the lowercased text. Each entry counts once per
    text. Entries without a keyword or weight are ignored, but their lexicon is still reported.
    """
    weights_df = materialize_to_parquet(_weights_by_keyword(lexicon_df), "keywords")
    total_length = F.sum(length(concat_ws(" ", "lexicon", "keyword")))
    total_characters, max_keyword_bytes = weights_df.agg(
        total_length, F.max(octet_length("keyword"))
    ).first()

    texts_df = df.select(key_col, coalesce(lower(text_col), lit("")).alias("_text"))
    keywords_df = weights_df.select("keyword").filter("keyword != ''")
    if max_keyword_bytes and total_characters <= max_broadcast_characters:
        matched_keywords = _find_keywords(
            col("_text"), sorted({keyword for (keyword,) in keywords_df.collect()})
        )
        matches_df = texts_df.select(
            key_col, explode(array_append(matched_keywords, "")).alias("keyword")
        )
    else:
        matches_df = texts_df.select(key_col, lit("").alias("keyword")).union(
            _match_by_prefix_join(
                texts_df, key_col, keywords_df, max_keyword_bytes or 0
            )
        )
    return (
        skew_aware_join(matches_df, weights_df, ["keyword"])
        .groupBy(key_col, "lexicon")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("matches", "positive_score", "negative_score")
            )
        )
        .withColumn("net_score", col("positive_score") + col("negative_score"))
    )


def _weights_by_keyword(lexicon_df: DataFrame) -> DataFrame:
    """Sum the weights of duplicate entries. Each lexicon also gets a zero-score empty keyword that matches every text."""
    cleaned_df = lexicon_df.select(
        "lexicon", lower(clean_text("keyword")).alias("keyword"), "weight"
    )
    placeholder_df = lexicon_df.selectExpr("lexicon", "'' as keyword", "null as weight")
    return (
        cleaned_df.dropna(subset=["keyword", "weight"])
        .unionByName(placeholder_df)
        .groupBy("lexicon", "keyword")
        .agg(
            count("weight").alias("matches"),
            F.sum(greatest("weight", lit(0))).alias("positive_score"),
            F.sum(least("weight", lit(0))).alias("negative_score"),
        )
    )


def _find_keywords(text: Column, keywords: Sequence[str]) -> Column:
    """Find the keywords in the text in a single pass, using an Aho-Corasick automaton."""

    @arrow_udf("array<string>")
    def match_keywords(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for keyword in keywords:
            automaton.add_word(keyword, keyword)
        automaton.make_automaton()
        for batch in batches:
            matches = [
                {keyword for _, keyword in automaton.iter(value)}
                for value in batch.to_pylist()
            ]
            yield pa.array(matches, pa.list_(pa.string()))

    return match_keywords(text)


def _match_by_prefix_join(
    texts_df: DataFrame, key_col: str, keywords_df: DataFrame, max_keyword_bytes: int
) -> DataFrame:
    """Return distinct (key, keyword) matches. Each text offset is compared only with keywords that share its prefix."""
    prefix_expr = f"substr(binary(keyword), 1, {PREFIX_BYTES})"
    prefixes_df = materialize_to_parquet(
        keywords_df.distinct().selectExpr("keyword", f"{prefix_expr} as _prefix"),
        "keyword-starts",
    )
    (prefix_lengths,) = prefixes_df.agg(collect_set(length("_prefix"))).first()
    substrings_df = (
        texts_df.withColumn("_text", col("_text").cast("binary"))
        .withColumn("_place", expr("explode(sequence(1, greatest(length(_text), 1)))"))
        .select(key_col, expr(f"substr(_text, _place, {max_keyword_bytes}) as _ahead"))
        .withColumn("_size", explode(lit(prefix_lengths).cast("array<int>")))
        .withColumn("_prefix", expr("substr(_ahead, 1, _size)"))
    )
    candidates_df = skew_aware_join(substrings_df, prefixes_df, ["_prefix"])
    return (
        candidates_df.filter("startswith(_ahead, binary(keyword))")
        .select(key_col, "keyword")
        .distinct()
    )
