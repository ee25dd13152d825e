"""Model the relationship between breed size and life span."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from sparkmart.functions.bands import bucket_by_upper_bound
from sparkmart.functions.ranges import in_halves
from sparkmart.models.breeds import read_breeds
from sparkmart.models.expectations import plausibility_predicate
from sparkmart.models.marts import AVERAGE_COLUMNS, WEIGHT_UPPER_BOUNDS
from sparkmart.operators.clustering import cluster_cells
from sparkmart.operators.least_squares import fit_linear_regression
from sparkmart.operators.tuning import select_with_barrier
from sparkmart.scratch import materialize_to_parquet

# Feature scaling for clustering: this many kilograms contribute the same distance as one year.
KG_PER_YEAR = 10


def cluster_size_lifespan(
    spark: SparkSession, data_dir: str, max_iterations: int = 100
) -> DataFrame:
    """Cluster breeds by weight and life span using k-means, initialized from the weight classes.

    Plausible averages are multiples of 0.5 within fixed bounds, so any number of breeds aggregates to at most
    240 by 59 distinct points.
    """
    initial_cluster_bounds = dict(enumerate(WEIGHT_UPPER_BOUNDS.values(), 1))
    measures = ["weight_kg_avg", "life_span_years_avg"]
    cells = (
        select_with_barrier(
            read_breeds(spark, data_dir), *measures, "is_family_friendly"
        )
        .filter(plausibility_predicate(*measures))
        .groupBy(*measures)
        .agg(
            expr("count(*) as breeds"),
            expr("count_if(is_family_friendly) as friendly_breeds"),
        )
        .withColumn(
            "cluster",
            bucket_by_upper_bound(
                "weight_kg_avg", initial_cluster_bounds, len(initial_cluster_bounds) + 1
            ),
        )
    )
    features = [col("weight_kg_avg"), col("life_span_years_avg") * KG_PER_YEAR]
    return (
        cluster_cells(
            materialize_to_parquet(cells, "cells"),
            features,
            "breeds",
            "cluster",
            max_iterations,
        )
        .groupBy("cluster")
        .agg(
            expr("sum(breeds) as breeds"),
            expr("sum(weight_kg_avg * breeds) / sum(breeds) as weight_kg"),
            expr("sum(life_span_years_avg * breeds) / sum(breeds) as life_span_years"),
            expr("sum(friendly_breeds) as friendly_breeds"),
        )
    )


def fit_lifespan_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress life span on weight and height by least squares, and predict it for every breed of plausible size.

    The model is trained on breeds with a plausible life span. If there is no unique solution, all predictions are
    null.
    """
    measures = materialize_to_parquet(
        read_breeds(spark, data_dir).select("breed_id", *AVERAGE_COLUMNS), "measures"
    )
    breeds = measures.filter(
        plausibility_predicate("weight_kg_avg", "height_cm_avg")
    ).selectExpr(
        "*",
        f"({plausibility_predicate('life_span_years_avg')}) is true as used_for_training",
    )
    weight = in_halves("weight_kg_avg")
    height = in_halves("height_cm_avg")
    prediction = lit(None).cast("double")
    if model := fit_linear_regression(
        breeds.filter("used_for_training"),
        [weight, height],
        in_halves("life_span_years_avg"),
    ):
        intercept, weight_coef, height_coef = model
        prediction = (weight * weight_coef + height * height_coef + intercept) / 2
    return breeds.select(
        "breed_id",
        "life_span_years_avg",
        "used_for_training",
        prediction.alias("predicted_years"),
    )
