"""Incrementally update staging, trait counts and load checks from raw rows that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sparkmart.models.breeds import explode_traits, with_traits
from sparkmart.models.expectations import plausible
from sparkmart.models.marts import with_measures
from sparkmart.models.release import stage_changes
from sparkmart.models.scores import with_scores
from sparkmart.models.staging import build_staging, clean_rows
from sparkmart.operators.latest import get_newer_records
from sparkmart.quality.rules import not_null
from sparkmart.scratch import materialize_to_parquet
from sparkmart.sources.tables import LOAD_ID, RAW_COLUMNS, RECENCY_COLUMNS, ROW_ID
from sparkmart.sources.warehouse import Draft, Warehouse, open_target
from sparkmart.streaming.batches import (
    DEFAULT_NUM_BATCHES,
    apply_count_deltas,
    run_table_stream,
    build_warehouse_writer,
    deduplicate_stream,
)

TRAIT_COUNTS = "trait_counts"
COUNTED_TEMPERAMENTS = "counted_temperaments"
LOAD_CHECKS = "load_checks"
LOAD_CHECK_FAILURES = "load_check_failures"

CHECKED_COLUMNS = (
    "id",
    "name",
    "weight__metric",
    "height__metric",
    "life_span",
    *RECENCY_COLUMNS,
)
ARRIVAL_RULES = {
    "null_id": not_null("breed_id"),
    "null_name": not_null("breed_name"),
    "bad_weight": plausible("weight_kg_avg"),
    "bad_height": plausible("height_cm_avg"),
    "bad_life_span": plausible("life_span_years_avg"),
}


def follow_current_breeds(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert each breed's latest row into ``staging`` if it is newer than the stored row."""

    def upsert_batch(draft: Draft, batch_df: DataFrame) -> None:
        changes_df = (
            stage_changes(batch_df, draft.read("staging"))
            if "staging" in draft
            else build_staging(batch_df)
        )
        draft.upsert("staging", changes_df.drop("previous"), ["breed_id"])

    return build_warehouse_writer(raw, warehouse, "current_breeds", upsert_batch)


def follow_trait_counts(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Update ``trait_counts`` by adding each updated breed's new traits and retracting its previous ones."""

    def update_trait_counts(draft: Draft, batch_df: DataFrame) -> None:
        counted_df = (
            draft.read(COUNTED_TEMPERAMENTS)
            if COUNTED_TEMPERAMENTS in draft
            else batch_df.limit(0)
        )
        changes_df = materialize_to_parquet(
            get_newer_records(
                batch_df, counted_df, ["breed_id"], RECENCY_COLUMNS, ["temperament"]
            ),
            "changes",
        )
        draft.upsert(COUNTED_TEMPERAMENTS, changes_df.drop("previous"), ["breed_id"])
        signed_changes_df = changes_df.filter(
            "temperament is distinct from previous.temperament"
        ).selectExpr(
            "breed_id",
            "stack(2, temperament, 1L, previous.temperament, -1L) as (temperament, sign)",
        )
        deltas_df = explode_traits(
            with_traits(with_scores(signed_changes_df))
        ).selectExpr(
            "temperament",
            "sign as breeds",
            "if(is_family_friendly, sign, 0) as friendly_breeds",
        )
        apply_count_deltas(draft, TRAIT_COUNTS, deltas_df, "temperament")

    temperaments_df = raw.filter("id is not null").selectExpr(
        "id as breed_id", "temperament", *RECENCY_COLUMNS
    )
    return build_warehouse_writer(
        temperaments_df, warehouse, TRAIT_COUNTS, update_trait_counts
    )


def follow_load_checks(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Validate deduplicated raw rows, update per-load counts in ``load_checks``, and store the failing rows.

    Duplicates can arrive at any time, so the stream's state retains every row ID, but no other columns.
    """

    def record_check_results(draft: Draft, batch_df: DataFrame) -> None:
        checked_df = materialize_to_parquet(batch_df, "checked")
        failures_df = checked_df.filter("failing_row is not null").select(
            *ARRIVAL_RULES, "failing_row.*"
        )
        draft.append(LOAD_CHECK_FAILURES, failures_df)
        failure_exprs = (f"bigint({name}) as {name}" for name in ARRIVAL_RULES)
        deltas_df = checked_df.selectExpr(
            "load_id",
            "1L as checked",
            *failure_exprs,
            "bigint(failing_row is not null) failing_rows",
        )
        apply_count_deltas(draft, LOAD_CHECKS, deltas_df, "load_id")

    cleaned_df = clean_rows(raw.select(*CHECKED_COLUMNS))
    # Include the payload only for failing rows to reduce shuffle size.
    failing_row_expr = f"if({' or '.join(ARRIVAL_RULES)}, struct({', '.join(cleaned_df.columns)}), null) as failing_row"
    check_results_df = (
        with_measures(cleaned_df)
        .selectExpr(
            "*",
            *(
                f"{rule.broken} is true as {name}"
                for name, rule in ARRIVAL_RULES.items()
            ),
        )
        .selectExpr(ROW_ID, f"{LOAD_ID} as load_id", *ARRIVAL_RULES, failing_row_expr)
    )
    return build_warehouse_writer(
        deduplicate_stream(check_results_df, ROW_ID),
        warehouse,
        LOAD_CHECKS,
        record_check_results,
    )


def stream_current_breeds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: str = "dev",
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Update the staging table from the raw stream. The final result matches the batch model."""
    warehouse = open_target(spark, output, target)
    run_table_stream(
        data_dir, "breed_raw", RAW_COLUMNS, follow_current_breeds, warehouse, batches
    )
    return warehouse.read("staging")


def stream_trait_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: str = "dev",
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Update the dashboard's breed counts per trait from the raw stream."""
    warehouse = open_target(spark, output, target)
    run_table_stream(
        data_dir,
        "breed_raw",
        ["id", "temperament", *RECENCY_COLUMNS],
        follow_trait_counts,
        warehouse,
        batches,
    )
    return warehouse.read(TRAIT_COUNTS)


def stream_load_checks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: str = "dev",
    batches: int = DEFAULT_NUM_BATCHES,
    state_stores: int | None = None,
) -> DataFrame:
    """Run the key, name and range checks on the raw stream, with running failure counts per load.

    Rows are deduplicated across micro-batches. Failing rows are stored in ``load_check_failures``.
    """
    warehouse = open_target(spark, output, target)
    run_table_stream(
        data_dir,
        "breed_raw",
        CHECKED_COLUMNS,
        follow_load_checks,
        warehouse,
        batches,
        state_stores,
    )
    return warehouse.read(LOAD_CHECKS)
