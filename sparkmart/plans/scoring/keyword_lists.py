"""Coverage reports for editors of the keyword list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline_outer, lower

from sparkmart.functions.keywords import matching_keywords, total_weight
from sparkmart.functions.text import literal_pattern
from sparkmart.models.breeds import breed_profiles, read_staging, explode_traits
from sparkmart.models.scores import FAMILY_KEYWORDS, FRIENDLY_THRESHOLD
from sparkmart.sources.tables import literal_table


def keyword_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each keyword, count the matching breeds and those whose family-friendly flag would change without it."""
    is_friendly = f"score >= {FRIENDLY_THRESHOLD}"
    is_friendly_without_keyword = f"score - weight >= {FRIENDLY_THRESHOLD}"
    match_counts = (
        read_staging(spark, data_dir)
        .filter("breed_id is not null")
        .selectExpr("lower(temperament) as lowered")
        .select(matching_keywords("lowered", FAMILY_KEYWORDS).alias("matched"))
        .select("matched", total_weight("matched").alias("score"))
        .select("score", inline_outer("matched"))
        .groupBy("keyword")
        .agg(
            expr("count(*) as breeds"),
            expr(f"count_if({is_friendly}) as friendly_breeds"),
            expr(
                f"count_if(({is_friendly}) != ({is_friendly_without_keyword})) as decisive_breeds"
            ),
        )
    )
    keywords = literal_table(
        spark, FAMILY_KEYWORDS.items(), "keyword string, weight bigint"
    )
    return keywords.join(match_counts, "keyword", "left").fillna(0)


def unscored_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List traits that contain no keyword, with their breed counts and how many of those breeds match no keyword."""
    keyword_pattern = "|".join(map(literal_pattern, FAMILY_KEYWORDS))
    return (
        explode_traits(breed_profiles(read_staging(spark, data_dir)))
        .groupBy("temperament")
        .agg(
            expr("count(*) as breeds"),
            expr("avg(family_friendly_score) as mean_score"),
            expr(
                "count_if(positive_score = 0 and negative_score = 0) as unmatched_breeds"
            ),
        )
        .filter(~lower("temperament").rlike(keyword_pattern))
    )
