"""Monitor daily loads for run status, data volume and hot values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, expr, lit

from sparkmart.functions.times import seconds_between
from sparkmart.operators.joins import union_all
from sparkmart.operators.latest import exclude_existing_keys
from sparkmart.operators.sketches import (
    estimate_distinct_counts,
    build_distinct_sketches,
    heavy_hitters,
    merge_sketches,
)
from sparkmart.scratch import materialize_to_parquet
from sparkmart.sources.tables import LOAD_ID, ROW_ID, read_table
from sparkmart.sources.warehouse import open_dataset

LOAD_SKETCHES = "load_sketches"
SKETCHED_ROWS = "sketched_rows"


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw table with the load log, reporting row, key and duplicate counts, status and duration per load.

    Loads missing from the raw table have zero rows, and loads missing from the log have ``logged`` set to false.
    ``repeated_rows`` counts exact duplicates beyond the first occurrence.
    """
    raw_counts = (
        read_table(spark, data_dir, "breed_raw")
        .groupBy(col(LOAD_ID).alias("load_id"))
        .agg(
            expr("count(*) as row_count"),
            expr("count(distinct id) as distinct_ids"),
            expr("count_if(id is null) as null_id_rows"),
            expr(f"count(*) - count(distinct {ROW_ID}) as repeated_rows"),
        )
    )
    duration = (
        seconds_between("started_at", "finished_at")
        .cast("double")
        .alias("duration_seconds")
    )
    load_log = read_table(spark, data_dir, "load_runs").select(
        "load_id", lit(True).alias("logged"), "status", duration
    )
    return (
        raw_counts.join(load_log, "load_id", "full")
        .fillna(0, raw_counts.columns)
        .fillna({"logged": False})
    )


def daily_load_health(
    spark: SparkSession, data_dir: str, slow_seconds: float = 30.0
) -> DataFrame:
    """Report run counts, rows loaded and days since the last success for each day in the load log's date range.

    Days without a run are included. ``days_stale`` is 0 on a day with a successful run, and null before the
    first success.
    """
    row_counts = (
        read_table(spark, data_dir, "breed_raw")
        .groupBy(col(LOAD_ID).alias("load_id"))
        .count()
    )
    runs = read_table(spark, data_dir, "load_runs").withColumn(
        "day", col("started_at").cast("date")
    )
    daily_stats = (
        runs.join(row_counts, "load_id", "left")
        .groupBy("day")
        .agg(
            expr("count(*) as runs"),
            expr("count_if(status = 'success') as successful_runs"),
            count_if(seconds_between("started_at", "finished_at") > slow_seconds).alias(
                "slow_runs"
            ),
            expr("sum(if(status = 'success', count, 0)) as rows_loaded"),
        )
    )
    date_spine = runs.selectExpr("sequence(min(day), max(day)) as days").selectExpr(
        "explode(days) as day"
    )
    # The unpartitioned window is safe because there is only one row per day.
    last_success = F.max(expr("if(successful_runs > 0, day, null)")).over(
        Window.orderBy("day")
    )
    return (
        date_spine.join(daily_stats, "day", "left")
        .fillna(0)
        .withColumn("days_stale", datediff("day", last_success))
    )


def approx_distinct_breeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the per-load and cumulative number of distinct breeds.

    Each load's sketch is stored in ``load_sketches``, so later runs need only the new rows as input. Late-arriving
    rows are merged into their load's sketch. Processed row ids are stored to prevent double counting in later runs.
    """
    rows = read_table(spark, data_dir, "breed_raw").selectExpr(
        f"{LOAD_ID} as load_id", ROW_ID, "id"
    )
    with open_dataset(spark, output).draft() as draft:
        existing_sketches = []
        if SKETCHED_ROWS in draft:
            rows = materialize_to_parquet(
                exclude_existing_keys(
                    rows, draft.read(SKETCHED_ROWS), ROW_ID, "load_id"
                ),
                "uncounted",
            )
            existing_sketches.append(draft.read(LOAD_SKETCHES))
        draft.append(SKETCHED_ROWS, rows.drop("id"))
        sketches = union_all(
            [*existing_sketches, build_distinct_sketches(rows, "id", "load_id")]
        )
        draft.upsert(LOAD_SKETCHES, merge_sketches(sketches, "load_id"), ["load_id"])
    estimates = estimate_distinct_counts(draft.read(LOAD_SKETCHES), "load_id")
    return estimates.selectExpr(
        "load_id", "row_count", "in_group as breeds_in_load", "so_far as breeds_so_far"
    )


def approx_hot_values(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("id", "name", "breed_group", "temperament"),
    share: float = 0.01,
) -> DataFrame:
    """Find values that occur in at least ``share`` of the raw rows, such as a breed re-sent by a retry storm.

    Runs in a single pass using fixed-size sketches. Values below half that threshold are never reported.
    """
    return heavy_hitters(read_table(spark, data_dir, "breed_raw"), columns, share)
