"""Profile how the staging model's cleaning and parsing affect the raw text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, regexp_replace, try_divide

from sparkmart.functions.bands import case_when
from sparkmart.functions.digests import content_digest
from sparkmart.functions.ranges import decimal_midpoint, range_max, range_min
from sparkmart.functions.text import clean_text, trim_if_padded
from sparkmart.models.breeds import read_staging
from sparkmart.models.staging import MEASURES, COLUMN_RENAMES
from sparkmart.operators.tuning import repartition_small_input
from sparkmart.sources.tables import RAW_TEXT_COLUMNS, literal_table, read_table

# Kilograms per pound, and centimetres per inch.
METRIC_PER_IMPERIAL = {"weight": 0.45359237, "height": 2.54}


def profile_raw_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank, padded and clean rows and the distinct cleaned values in each text column.

    Cleaning converts blank strings to null and trims whitespace. ``max_length`` is measured after cleaning.
    """
    raw_text = repartition_small_input(
        read_table(spark, data_dir, "breed_raw").select(*RAW_TEXT_COLUMNS)
    )
    # Group by digest to avoid shuffling long strings.
    value_counts = (
        raw_text.unpivot([], None, "column_name", "raw")
        .withColumn("trimmed", trim_if_padded("raw"))
        .withColumn("digest", content_digest("trimmed"))
        .selectExpr(
            "column_name",
            "digest.*",
            "char_length(trimmed) as length",
            "raw != trimmed as is_padded",
        )
        .groupBy("column_name", "high", "low", "length")
        .agg(expr("count(*) as copies"), expr("count_if(is_padded) as padded"))
    )
    profiles = value_counts.groupBy("column_name").agg(
        expr("sum(if(length is null, copies, 0)) as null_rows"),
        expr("sum(if(length = 0, copies, 0)) as blank_rows"),
        expr("sum(if(length > 0, padded, 0)) as padded_rows"),
        expr("sum(if(length > 0, copies - padded, 0)) as clean_rows"),
        expr("count_if(length > 0) as distinct_values"),
        expr("bigint(nullif(max(length), 0)) as max_length"),
    )
    column_names = literal_table(
        spark, [(name,) for name in RAW_TEXT_COLUMNS], "column_name string"
    )
    count_columns = [name for name in profiles.columns if name != "max_length"]
    return column_names.join(profiles, "column_name", "left").fillna(0, count_columns)


def audit_range_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the formats of the range strings, like ``9 - 9``, and count how often each yields null or reversed bounds.

    ``shape`` is the text with each digit sequence replaced by a single 9, and ``example`` is the lexicographically
    smallest text with that shape. Covers all raw rows, not only the latest versions.
    """
    raw_names = {staged: raw for raw, staged in COLUMN_RENAMES.items()}
    units = {raw_names[source.text]: source.unit for source in MEASURES.values()}
    upper_bound = case_when(
        (col("source_column") == name, range_max("text", unit))
        for name, unit in units.items()
    )
    # Range strings have low cardinality, so aggregate first and parse each distinct value once.
    return (
        read_table(spark, data_dir, "breed_raw")
        .unpivot([], list(units), "source_column", "raw")
        .groupBy("source_column", "raw")
        .agg(count("*").alias("copies"))
        .withColumn("text", clean_text("raw"))
        .filter("text is not null")
        .withColumns(
            {
                "shape": regexp_replace("text", "[0-9]+", "9"),
                "low": range_min("text"),
                "high": upper_bound,
            }
        )
        .groupBy("source_column", "shape")
        .agg(
            expr("sum(copies) as row_count"),
            expr("min(text) as example"),
            expr("sum(if(low is null, copies, 0)) as min_null"),
            expr("sum(if(high is null, copies, 0)) as max_null"),
            expr("sum(if(low > high, copies, 0)) as reversed"),
        )
    )


def cross_check_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each breed's metric and imperial range midpoints, parsed as decimals.

    A ``ratio`` far from 1 indicates a unit mismatch.
    """
    stack_args = ", ".join(
        f"'{measure}', {measure}_metric_raw, {measure}_imperial_raw, {factor}D"
        for measure, factor in METRIC_PER_IMPERIAL.items()
    )
    return (
        read_staging(spark, data_dir)
        .filter("breed_id is not null")
        .selectExpr(
            "breed_id",
            f"stack({len(METRIC_PER_IMPERIAL)}, {stack_args}) as (measure, metric, imperial, factor)",
        )
        .select(
            "breed_id",
            "measure",
            decimal_midpoint("metric").alias("metric_mid"),
            (decimal_midpoint("imperial") * col("factor")).alias("converted_mid"),
        )
        .withColumn("ratio", try_divide("converted_mid", "metric_mid"))
    )
