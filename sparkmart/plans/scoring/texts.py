"""Alternatives to the main scoring model for temperaments and other text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sparkmart.functions.bands import bucket_by_lower_bound, meets_threshold
from sparkmart.functions.keywords import (
    KeywordWeights,
    matching_keywords,
    contains_word,
    keyword_scores_by_sign,
    total_weight,
)
from sparkmart.models.breeds import read_staging
from sparkmart.models.scores import FAMILY_KEYWORDS, family_category
from sparkmart.operators.lexicons import score_against_lexicons
from sparkmart.operators.tuning import repartition_small_input
from sparkmart.sources.tables import read_table

DOCUMENT_KEYWORDS = {"the": 3, "with": 2, "of the": 2, "ou": -1, "license": -5}
DOCUMENT_BANDS = {"high": 6, "good": 3, "neutral": 0}


def score_documents(
    spark: SparkSession, data_dir: str, keywords: KeywordWeights = DOCUMENT_KEYWORDS
) -> DataFrame:
    """Score documents against weighted keywords, and assign a flag and score band as in the breed scoring model."""
    documents = repartition_small_input(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    label_columns = {
        "flagged": meets_threshold("net_score", DOCUMENT_BANDS["good"]),
        "band": bucket_by_lower_bound("net_score", DOCUMENT_BANDS, "low"),
    }
    return (
        documents.selectExpr("doc_id", "lower(text) as lowered")
        .withColumns(keyword_scores_by_sign("lowered", keywords))
        .selectExpr(
            "doc_id",
            "positive_score",
            "negative_score",
            "positive_score + negative_score as net_score",
        )
        .withColumns(label_columns)
    )


def score_with_lexicons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every breed against each editor-maintained lexicon in ``trait_weights``.

    Keywords are matched as case-insensitive literals. Each entry counts once per breed, and ``matches`` includes
    zero-weight entries.
    """
    lexicon_entries = read_table(spark, data_dir, "trait_weights").withColumnRenamed(
        "trait", "keyword"
    )
    breeds = read_staging(spark, data_dir).filter("breed_id is not null")
    return score_against_lexicons(breeds, "breed_id", "temperament", lexicon_entries)


def rescore_whole_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore breeds with whole-word matching, so 'friendly' no longer matches 'unfriendly', and report the changes.

    ``lost_keywords`` lists the keywords that occur only as substrings of longer words.
    """
    substring_only_matches = F.filter(
        "matched", lambda entry: ~contains_word("lowered", entry["keyword"])
    )
    return (
        read_staging(spark, data_dir)
        .filter("breed_id is not null")
        .selectExpr("breed_id", "lower(temperament) as lowered")
        .withColumn("matched", matching_keywords("lowered", FAMILY_KEYWORDS))
        .withColumns(
            {"substring_score": total_weight("matched"), "lost": substring_only_matches}
        )
        .withColumn("whole_word_score", col("substring_score") - total_weight("lost"))
        .selectExpr(
            "breed_id",
            "substring_score",
            "whole_word_score",
            "lost.keyword as lost_keywords",
        )
        .withColumn(
            "category_changed",
            family_category("substring_score") != family_category("whole_word_score"),
        )
    )
