"""Lists and rankings of breeds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last

from sparkmart.models.breeds import breed_profiles, has_marts, read_breeds
from sparkmart.models.marts import AVERAGE_COLUMNS, MEDIUM
from sparkmart.models.staging import build_staging
from sparkmart.operators.ordering import Ranking, with_ranks, with_row_number
from sparkmart.operators.tuning import select_with_barrier
from sparkmart.scratch import materialize_to_parquet
from sparkmart.sources.tables import read_table
from sparkmart.sources.warehouse import open_target

SWEET_SPOT = "life_span_years_avg between 10 and 15 and weight_kg_avg between 10 and 35"

RANKINGS = {
    "weight_rank": Ranking("weight_kg_avg"),
    "life_span_rank": Ranking("life_span_years_avg"),
    "group_weight_rank": Ranking("weight_kg_avg", within="breed_group"),
    "group_life_span_rank": Ranking("life_span_years_avg", within="breed_group"),
}


def top_longevity(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """List the longest-living breeds with their weight class, breaking ties by ascending id."""
    sort_keys = [desc("life_span_years_avg"), "breed_id"]
    top_breeds = (
        read_breeds(spark, data_dir)
        .orderBy(*sort_keys)
        .limit(places)
        .filter("life_span_years_avg is not null")
    )
    row_number = F.row_number().over(Window.orderBy(*sort_keys)).alias("place")
    return top_breeds.select(
        row_number,
        "breed_id",
        "breed_name",
        "life_span_years_avg",
        "weight_kg_avg",
        "weight_class",
    )


def recommend_breeds(
    spark: SparkSession, data_dir: str, min_score: int = 6, weight_class: str = MEDIUM
) -> DataFrame:
    """Rank the breeds in a weight class scoring at least ``min_score`` by family score, then life span, then id."""
    output_columns = [
        "breed_id",
        "breed_name",
        "family_friendly_score",
        "weight_kg_avg",
        "life_span_years_avg",
    ]
    is_candidate = (col("weight_class") == weight_class) & (
        col("family_friendly_score") >= min_score
    )
    breeds = select_with_barrier(
        read_breeds(spark, data_dir), *output_columns, "weight_class"
    )
    # Materialize first: a global sort reads its input twice, once to sample it and once to sort it.
    candidates = materialize_to_parquet(
        breeds.filter(is_candidate).select(*output_columns), "candidates"
    )
    sort_keys = [
        desc("family_friendly_score"),
        desc_nulls_last("life_span_years_avg"),
        "breed_id",
    ]
    return with_row_number(candidates, "place", sort_keys)


def sweet_spot_breeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the breeds that live 10 to 15 years and weigh 10 to 35 kg, with their family category."""
    measures = ["life_span_years_avg", "weight_kg_avg"]
    score_columns = ["family_friendly_score", "family_friendly_category"]
    return select_with_barrier(
        read_breeds(spark, data_dir),
        "breed_id",
        "breed_name",
        *measures,
        *score_columns
    ).filter(SWEET_SPOT)


def rank_breeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all breeds by weight and by life span, overall and within their group.

    Values are ranked in descending order. Ties share a rank and leave a gap, and null values get a null rank.
    """
    measures = read_breeds(spark, data_dir).select(
        "breed_id", "breed_group", "weight_kg_avg", "life_span_years_avg"
    )
    return with_ranks(materialize_to_parquet(measures, "measures"), RANKINGS)


def breed_star_view(
    spark: SparkSession, data_dir: str, output: str | None = None, target: str = "dev"
) -> DataFrame:
    """Overwrite ``breed_star``, the dashboard's denormalized table of breed attributes, averages and traits."""
    attribute_columns = [
        "breed_name",
        "breed_group",
        "origin",
        "family_friendly_score",
        "family_friendly_category",
    ]
    wide_df = read_breeds(spark, data_dir).select(
        "breed_id", *attribute_columns, "weight_class", *AVERAGE_COLUMNS, "traits"
    )
    return open_target(spark, output, target).replace("breed_star", wide_df)


def preview_dim_breed(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return the breeds with the lowest ids as a deterministic preview of the dimension."""
    if has_marts(spark, data_dir):
        breeds = read_breeds(spark, data_dir)
    else:
        # Filter by id before staging to avoid shuffling the other breeds' rows.
        raw = read_table(spark, data_dir, "breed_raw")
        max_id = (
            raw.select("id")
            .dropna()
            .distinct()
            .orderBy("id")
            .limit(rows)
            .agg(F.max("id"))
            .scalar()
        )
        breeds = breed_profiles(build_staging(raw.filter(col("id") <= max_id)))
    preview = breeds.orderBy("breed_id").limit(rows)
    return preview.select(
        "breed_id", "breed_name", "breed_group", "family_friendly_score", "weight_class"
    )
