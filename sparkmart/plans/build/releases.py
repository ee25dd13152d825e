"""Release jobs that control which data is published to the marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit, struct

from sparkmart.models.breeds import breed_profiles, read_breeds, read_staging
from sparkmart.models.marts import MARTS
from sparkmart.models.quarantine import with_quarantine_reasons
from sparkmart.models.release import release_models, write_marts, write_models
from sparkmart.models.staging import build_staging
from sparkmart.operators.schemas import row_counts
from sparkmart.quality.report import summarize_results
from sparkmart.scratch import materialize_to_parquet, resolve_output_dir
from sparkmart.session import parses_json
from sparkmart.sources.loader import open_loader, read_responses
from sparkmart.sources.tables import RECENCY_COLUMNS, read_incoming, table_path
from sparkmart.sources.warehouse import open_target

COMPARED_ATTRIBUTES = ("family_friendly_category", "weight_class")


def gate_release(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: str = "dev",
    skip: Sequence[str] = (),
) -> DataFrame:
    """Build the models, run all data tests, and publish the marts only if no test fails.

    Returns a summary row per model plus an ``all`` total. A blocked release sets ``release_allowed`` to false and
    makes the CLI exit with status 1. ``skip`` excludes tests by pattern, such as ``*.table.row_count``.
    """
    candidate = open_target(spark, output, target).draft()
    write_models(candidate, data_dir)
    release = release_models(candidate, skip=skip)
    with_totals = release.results.withColumn(
        "model", expr("explode(array(model, 'all'))")
    )
    return summarize_results(with_totals, "model").withColumn(
        "release_allowed", lit(release.published)
    )


@parses_json
def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: str = "dev",
    archive: str | None = None,
    skip: Sequence[str] = (),
) -> DataFrame:
    """Run the daily pipeline: ingest the responses, rebuild and test the models, and publish them if no test fails.

    Returns row counts and test results for the raw table and each model. The job can be restarted at any
    point and never loads a response twice. If the input contains ``breed_raw``, the stored raw table
    references its files, so they must not be moved or deleted. Publishing also refreshes ``catalog``.
    """
    output = resolve_output_dir(spark, output)
    warehouse = open_target(spark, output, target)
    loader = open_loader(spark, output, archive)
    loader.build_on(table_path(data_dir, "breed_raw"))
    loader.ingest(read_responses(spark, data_dir))
    candidate = warehouse.draft()
    write_models(candidate, loader.warehouse.folder)
    release = release_models(candidate, skip=skip, with_catalog=True)
    return (
        row_counts({"raw": loader.raw_table(), **release.models}, "model", "row_count")
        .join(summarize_results(release.results, "model"), "model", "left")
        .selectExpr(
            "model as relation",
            "row_count",
            "total_tests as tests",
            "failed",
            "warnings",
        )
        .fillna(0)
        .withColumn("published", lit(release.published))
    )


def publish_with_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None, target: str = "dev"
) -> DataFrame:
    """Publish the breeds that pass the row-level tests, and write the rest to ``quarantine`` with failure reasons.

    Unlike in ``gate_release``, invalid breeds do not block the release of valid ones. The reasons are defined in
    ``models.quarantine.QUARANTINE_RULES``.
    """
    checked_df = materialize_to_parquet(
        with_quarantine_reasons(read_staging(spark, data_dir)), "judged"
    )
    with open_target(spark, output, target).draft() as draft:
        write_marts(
            draft,
            data_dir,
            {
                name: build(checked_df.filter("size(reasons) = 0"))
                for name, build in MARTS.items()
            },
        )
        draft.replace("quarantine", checked_df.filter("size(reasons) > 0"))
    return checked_df.selectExpr(
        "breed_id", "breed_name", "reasons", "size(reasons) = 0 as published"
    )


def compare_release_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the family category and weight class transitions that the incoming loads would cause.

    Returns a breed count per ``attribute`` and old/new value pair, including unchanged pairs. ``old_value`` is null
    for new breeds. Nothing is written, so this can be used as a dry run before a release.
    """

    def pack_attributes(breeds: DataFrame, alias: str) -> DataFrame:
        version = struct(*RECENCY_COLUMNS).alias("version")
        return breeds.select(
            "breed_id", struct(version, *COMPARED_ATTRIBUTES).alias(alias)
        )

    incoming = breed_profiles(build_staging(read_incoming(spark, data_dir)))
    stack_args = ", ".join(
        f"'{name}', old.{name}, new.{name}" for name in COMPARED_ATTRIBUTES
    )
    return (
        pack_attributes(read_breeds(spark, data_dir), "old")
        .join(pack_attributes(incoming, "incoming"), "breed_id", "full")
        .selectExpr(
            "old",
            "if(old is null or incoming.version > old.version, incoming, old) as new",
        )
        .selectExpr(
            f"stack({len(COMPARED_ATTRIBUTES)}, {stack_args}) as (attribute, old_value, new_value)"
        )
        .groupBy("attribute", "old_value", "new_value")
        .agg(count("*").alias("breeds"))
    )
