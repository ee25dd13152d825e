"""The scoring model: rates each breed's family friendliness from the keywords in its temperament."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from sparkmart.functions.bands import bucket_by_lower_bound, meets_threshold
from sparkmart.functions.columns import ColumnOrName
from sparkmart.functions.keywords import keyword_scores_by_sign

# Temperament keywords, grouped by the weight each adds to a breed's score.
KEYWORDS_BY_WEIGHT = {
    3: [
        "gentle",
        "patient",
        "tolerant",
        "loving",
        "affectionate",
        "friendly",
        "sweet-tempered",
        "familial",
    ],
    2: [
        "playful",
        "loyal",
        "devoted",
        "trustworthy",
        "calm",
        "easygoing",
        "adaptable",
        "sociable",
        "good-natured",
        "even tempered",
        "good-tempered",
        "cheerful",
        "merry",
        "happy",
        "joyful",
        "people-oriented",
        "companionable",
    ],
    1: ["intelligent", "trainable", "obedient", "responsive", "reliable", "stable"],
    -5: ["aggressive"],
    -3: ["dominant", "fierce"],
    -2: ["territorial", "suspicious", "aloof"],
    -1: ["independent", "stubborn", "willful", "strong willed"],
}
FAMILY_KEYWORDS = {
    word: weight for weight, words in KEYWORDS_BY_WEIGHT.items() for word in words
}

# Minimum score for each category.
CATEGORY_THRESHOLDS = {
    "highly_family_friendly": 6,
    "family_friendly": 3,
    "moderately_suitable": 0,
}
LOWEST_CATEGORY = "less_suitable"
FRIENDLY_THRESHOLD = CATEGORY_THRESHOLDS["family_friendly"]
HIGHLY_FRIENDLY_THRESHOLD = CATEGORY_THRESHOLDS["highly_family_friendly"]

RATING_COLUMNS = (
    "family_friendly_score",
    "is_family_friendly",
    "family_friendly_category",
)
SCORE_COLUMNS = (
    "breed_id",
    "breed_name",
    "temperament",
    "positive_score",
    "negative_score",
    *RATING_COLUMNS,
)


def build_scores(staging_df: DataFrame) -> DataFrame:
    return with_scores(staging_df).selectExpr(*SCORE_COLUMNS)


def with_scores(staging_df: DataFrame) -> DataFrame:
    """Add the score columns, unless they are already present.

    Keywords match as substrings and count once each. Rows with a null id score zero.
    """
    if set(SCORE_COLUMNS) <= set(staging_df.columns):
        return staging_df
    lowercased_df = staging_df.withColumn(
        "_lowered", expr("if(breed_id is null, '', lower(coalesce(temperament, '')))")
    )
    return (
        lowercased_df.withColumns(keyword_scores_by_sign("_lowered", FAMILY_KEYWORDS))
        .withColumn("family_friendly_score", expr("positive_score + negative_score"))
        .withColumns(_rating_exprs())
        .drop("_lowered")
    )


def family_category(score: ColumnOrName) -> Column:
    return bucket_by_lower_bound(score, CATEGORY_THRESHOLDS, LOWEST_CATEGORY)


@cache
def _rating_exprs() -> dict[str, Column]:
    return {
        "is_family_friendly": meets_threshold(
            "family_friendly_score", FRIENDLY_THRESHOLD
        ),
        "family_friendly_category": family_category("family_friendly_score"),
    }
