"""Incrementally update stored tables from new loads, writing only what changed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sparkmart.models.breeds import read_staging
from sparkmart.models.marts import MARTS, join_marts
from sparkmart.models.release import (
    ALL_TESTS,
    BUILT_TABLE,
    refresh_models,
    release_models,
    stage_changes,
    read_stored_models,
    write_models,
)
from sparkmart.operators.joins import null_safe_join
from sparkmart.operators.schemas import row_counts
from sparkmart.quality.report import summarize_results
from sparkmart.scratch import materialize_to_parquet
from sparkmart.sources.tables import read_incoming
from sparkmart.sources.warehouse import Draft, open_target


def merge_new_loads(
    spark: SparkSession, data_dir: str, output: str | None = None, target: str = "dev"
) -> DataFrame:
    """Upsert the incoming loads into the stored staging table, and return it with each row's ``action``.

    The raw history is read only if the table does not exist yet. Late-arriving rows never overwrite newer ones.
    """
    with open_target(spark, output, target).draft() as draft:
        if "staging" not in draft:
            draft.replace("staging", read_staging(spark, data_dir))
        changes_df = materialize_to_parquet(
            stage_changes(read_incoming(spark, data_dir), draft.read("staging")),
            "changes",
        )
        draft.upsert("staging", changes_df.drop("previous"), ["breed_id"])
    actions_df = changes_df.selectExpr(
        "breed_id", "if(previous is null, 'inserted', 'updated') as action"
    )
    return null_safe_join(
        draft.read("staging"), actions_df, ["breed_id"], "left"
    ).fillna({"action": "kept"})


def refresh_marts_incrementally(
    spark: SparkSession, data_dir: str, output: str | None = None, target: str = "dev"
) -> DataFrame:
    """Refresh the mart rows for breeds that the incoming loads insert or update, and return the joined marts.

    The raw history is read only if the marts do not exist yet, or if one of them was overwritten independently.
    No data quality tests are run; use ``gate_incremental_refresh`` for that.
    """
    with open_target(spark, output, target).draft() as draft:
        refreshed_df = _refresh(draft, data_dir)
    return (
        join_marts(*map(draft.read, MARTS))
        .join(refreshed_df.withColumn("refreshed", lit(True)), "breed_id", "left")
        .selectExpr(
            "breed_id",
            "breed_name",
            "family_friendly_score",
            "weight_class",
            "life_span_years_avg",
            "weight_kg_avg",
            "traits",
            "refreshed is not null as refreshed",
        )
    )


def gate_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: str = "dev",
    select: Sequence[str] = ALL_TESTS,
    skip: Sequence[str] = (),
) -> DataFrame:
    """Refresh the models incrementally, test the full tables, and publish them only if no test fails.

    Returns each model's test results and its row counts in the candidate and in the target after the run. A blocked
    refresh leaves all models unchanged and makes the CLI exit with status 1; a retry can still publish the same loads.
    """
    warehouse = open_target(spark, output, target)
    candidate = warehouse.draft()
    _refresh(candidate, data_dir)
    release = release_models(candidate, select, skip)

    post_release = warehouse.draft()
    published_models = {
        name: post_release.read(name) for name in MARTS if name in post_release
    }
    if len(published_models) == len(MARTS):
        published_models = read_stored_models(post_release)
    empty_models = {name: df.limit(0) for name, df in release.models.items()}
    return (
        row_counts(release.models, "model", "candidate_rows")
        .join(
            row_counts(empty_models | published_models, "model", "published_rows"),
            "model",
        )
        .join(summarize_results(release.results, "model"), "model", "left")
        .join(
            release.results.groupBy("model").agg(F.sum("failures").alias("failures")),
            "model",
            "left",
        )
        .withColumns({"tests": col("total_tests"), "published": lit(release.published)})
        .select(
            "model",
            "tests",
            "failed",
            "warnings",
            "failures",
            "published",
            "candidate_rows",
            "published_rows",
        )
        .fillna(0)
    )


def _refresh(draft: Draft, data_dir: str) -> DataFrame:
    if BUILT_TABLE not in draft:
        write_models(draft, data_dir)
    return refresh_models(draft, read_incoming(draft.warehouse.spark, data_dir))
