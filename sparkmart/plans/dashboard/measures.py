"""Distributions of weight, height and life span."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    posexplode,
    struct,
)

from sparkmart.functions.ranges import bucket_start, in_halves
from sparkmart.models.breeds import read_breeds
from sparkmart.models.expectations import plausibility_predicate
from sparkmart.models.marts import AVERAGE_COLUMNS
from sparkmart.models.scores import HIGHLY_FRIENDLY_THRESHOLD
from sparkmart.operators.least_squares import correlation_aggregates, with_correlation
from sparkmart.operators.sketches import approx_percentiles
from sparkmart.operators.tuning import select_with_barrier
from sparkmart.scratch import checkpoint_df

BUCKET_WIDTHS = {"life_span_years_avg": 1, "weight_kg_avg": 5, "height_cm_avg": 5}
PERCENTILES = (1, 25, 50, 75, 99)


def weight_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, family-friendly and unknown-weight breeds in each weight class."""
    class_counts = (
        read_breeds(spark, data_dir)
        .groupBy("weight_class")
        .agg(
            expr("count(*) as breeds"),
            expr("count_if(is_family_friendly) as friendly_breeds"),
            expr("count_if(weight_kg_avg is null) as unknown_weight"),
        )
    )
    share = col("breeds") / F.sum("breeds").over(Window.partitionBy())
    return class_counts.select(
        "weight_class",
        "breeds",
        share.alias("share"),
        "friendly_breeds",
        "unknown_weight",
    )


def metric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the breeds per bucket of average life span, weight and height. Missing values go in a null bucket."""
    buckets = [
        bucket_start(metric, width).alias(metric)
        for metric, width in BUCKET_WIDTHS.items()
    ]
    return (
        read_breeds(spark, data_dir)
        .select(*buckets)
        .unpivot([], list(BUCKET_WIDTHS), "metric", "bucket_start")
        .groupBy("metric", "bucket_start")
        .agg(count("*").alias("breeds"))
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of average life span, weight and height in one pass."""
    summaries = (
        struct(
            lit(metric).alias("metric"),
            count(metric).alias("value_count"),
            approx_percentiles(metric, PERCENTILES).alias("estimates"),
        )
        for metric in AVERAGE_COLUMNS
    )
    return (
        read_breeds(spark, data_dir)
        .agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select("*", posexplode(lit(list(PERCENTILES))).alias("position", "percentile"))
        .selectExpr(
            "metric", "percentile", "value_count", "estimates[position] as estimate"
        )
    )


def size_lifespan_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 2D histogram of weight against life span, so the scatter plot scales to any number of breeds."""
    axes = {"weight_from": "weight_kg_avg", "life_span_from": "life_span_years_avg"}
    return (
        select_with_barrier(
            read_breeds(spark, data_dir), *axes.values(), "family_friendly_score"
        )
        .filter("weight_kg_avg is not null and life_span_years_avg is not null")
        .groupBy(
            *(
                bucket_start(metric, BUCKET_WIDTHS[metric]).alias(axis)
                for axis, metric in axes.items()
            )
        )
        .agg(
            expr("count(*) as breeds"),
            expr(
                f"count_if(family_friendly_score >= {HIGHLY_FRIENDLY_THRESHOLD}) as highly_friendly"
            ),
            expr("avg(family_friendly_score) as mean_score"),
        )
    )


def size_lifespan_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate life span with weight for breeds with plausible values, overall and per breed group.

    ``correlation`` is Pearson's r and ``slope`` is in years per kg. Each is null when zero variance makes it undefined.
    """
    measures = ["weight_kg_avg", "life_span_years_avg"]
    aggregates = correlation_aggregates(*map(in_halves, measures))
    valid_df = select_with_barrier(
        read_breeds(spark, data_dir), "breed_group", *measures
    ).filter(plausibility_predicate(*measures))
    group_sums = checkpoint_df(
        valid_df.groupBy("breed_group").agg(*aggregates.values())
    )
    overall_sums = group_sums.agg(
        lit("all").alias("scope"), *(F.sum(name).alias(name) for name in aggregates)
    )
    sums_by_scope = group_sums.withColumn("scope", lit("group")).unionByName(
        overall_sums, allowMissingColumns=True
    )
    return with_correlation(sums_by_scope).selectExpr(
        "scope", "breed_group", "coalesce(n, 0) breeds", "correlation", "slope"
    )
