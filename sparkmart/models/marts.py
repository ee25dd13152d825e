"""The star schema: the breed dimension, the fact table of measures and the trait bridge table."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    explode,
    expr,
    isnull,
    sort_array,
    when,
)

from sparkmart.functions.bands import bucket_by_upper_bound
from sparkmart.functions.columns import ColumnOrName
from sparkmart.functions.ranges import midpoint
from sparkmart.functions.text import title_case_list
from sparkmart.models.scores import RATING_COLUMNS, with_scores
from sparkmart.models.staging import MEASURES

# Weight classes and their upper bounds in kg.
SMALL = "Small (<10kg)"
MEDIUM = "Medium (10-25kg)"
LARGE = "Large (25-45kg)"
GIANT = "Giant (>45kg)"
WEIGHT_UPPER_BOUNDS = {SMALL: 10, MEDIUM: 25, LARGE: 45}

AVERAGE_COLUMNS = tuple(f"{measure}_avg" for measure in MEASURES)
FACT_COLUMNS = (
    "breed_id",
    *(
        f"{measure}_{suffix}"
        for measure in MEASURES
        for suffix in ("min", "max", "avg")
    ),
)
DIMENSION_COLUMNS = (
    *(
        "breed_id",
        "breed_name",
        "breed_group",
        "bred_for",
        "origin",
        "country_code",
        "description",
        "history",
    ),
    *(*RATING_COLUMNS, "weight_class", "reference_image_id"),
)


def weight_class(weight_kg: ColumnOrName, unknown: str | None = GIANT) -> Column:
    """Bucket a weight into its class. Null weights map to ``unknown``, which is Giant in the dimension."""
    return when(isnull(weight_kg), unknown).otherwise(
        bucket_by_upper_bound(weight_kg, WEIGHT_UPPER_BOUNDS, GIANT)
    )


def with_measures(staging: DataFrame) -> DataFrame:
    """Add each measure's average (the midpoint of its range) and the ``weight_class``."""
    return staging.withColumns(_average_exprs()).withColumn(
        "weight_class", _weight_class_expr()
    )


@cache
def listed_traits() -> Column:
    """Split ``temperament`` into an array of title-cased traits, keeping duplicates."""
    return title_case_list("temperament")


def build_dimension(staging: DataFrame, *carried: str) -> DataFrame:
    """Build the breed dimension with one row per staged row, passing through any ``carried`` columns.

    Scores are keyed by breed id, so the row with a null id gets null ratings.
    """
    rating_exprs = {
        name: expr(f"if(breed_id is null, null, {name})") for name in RATING_COLUMNS
    }
    return (
        with_measures(with_scores(staging))
        .withColumns(rating_exprs)
        .selectExpr(*DIMENSION_COLUMNS, *carried)
    )


def build_facts(staging: DataFrame) -> DataFrame:
    """Build one fact row per staged row. Out-of-range and reversed bounds are kept for the data tests to catch."""
    return with_measures(staging).selectExpr(*FACT_COLUMNS)


def build_bridge(staging: DataFrame) -> DataFrame:
    """Build one bridge row per staged row and listed trait. Duplicates are kept for the data tests to catch."""
    return staging.select("breed_id", explode(listed_traits()).alias("temperament"))


MARTS = {
    "dim_breed": build_dimension,
    "fact_breed_metrics": build_facts,
    "dim_temperaments": build_bridge,
}


def join_marts(dimension: DataFrame, facts: DataFrame, bridge: DataFrame) -> DataFrame:
    """Join the stored marts into one row per breed, with its sorted ``traits``.

    A breed's traits were parsed from a single string, so they are safe to collect into one row.
    """
    traits = bridge.groupBy("breed_id").agg(
        sort_array(collect_list("temperament")).alias("traits")
    )
    joined = dimension.join(facts, "breed_id").join(traits, "breed_id", "left")
    return joined.withColumn("traits", coalesce("traits", array()))


@cache
def _average_exprs() -> dict[str, Column]:
    return {
        f"{measure}_avg": midpoint(f"{measure}_min", f"{measure}_max")
        for measure in MEASURES
    }


@cache
def _weight_class_expr() -> Column:
    return weight_class("weight_kg_avg")
