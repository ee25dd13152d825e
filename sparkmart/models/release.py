"""Write the models to a warehouse by full rebuild, incremental refresh or write-audit-publish."""

import logging
from collections.abc import Sequence
from fnmatch import fnmatchcase
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from sparkmart.filesystem import FileSystem
from sparkmart.models.catalog import build_catalog
from sparkmart.models.expectations import SUITES, Models
from sparkmart.models.marts import MARTS
from sparkmart.models.scores import build_scores, with_scores
from sparkmart.models.staging import STAGING_COLUMNS, build_staging, clean_rows
from sparkmart.operators.joins import null_safe_join, union_all
from sparkmart.operators.latest import get_newer_records
from sparkmart.operators.tuning import select_with_barrier
from sparkmart.quality.report import ReleaseBlockedError, raise_on_failure, log_summary
from sparkmart.quality.suite import run_suite
from sparkmart.scratch import materialize_to_parquet
from sparkmart.session import run_concurrently
from sparkmart.sources.tables import (
    RAW_COLUMNS,
    RECENCY_COLUMNS,
    has_table,
    literal_table,
    read_table,
)
from sparkmart.sources.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)

LAYERS = {"staging": "staging", "scores": "intermediate"} | dict.fromkeys(
    MARTS, "marts"
)

# The scored staging row behind each breed in the marts. Used to detect changes in later refreshes and to test
# them without the raw history. Absent if the target's marts weren't built together in a full build.
BUILT_TABLE = "built_breeds"

# Stores the location of the raw table used by the last build, so that the views can read from it.
SOURCE_TABLE = "model_source"

ALL_TESTS = ("*",)


class ReleaseResult(NamedTuple):
    """The tested models, one result row per model and test, and whether the models were published."""

    models: Models
    results: DataFrame
    published: bool


def derive_models(staging_df: DataFrame) -> dict[str, DataFrame]:
    """Return all five models in dependency order, as queries over the staging model."""
    return _build_views(staging_df) | {
        name: build(staging_df) for name, build in MARTS.items()
    }


def build_scored_staging(raw_df: DataFrame) -> DataFrame:
    """Build the staging model with score columns, from which every other model is cheap to derive."""
    return _score_staging(build_staging(raw_df), from_increment=False)


def write_models(draft: Draft, data_dir: str) -> None:
    """Rebuild all five models in a single pass over the raw table in ``data_dir``."""
    built_df = draft.replace(
        BUILT_TABLE,
        build_scored_staging(read_table(draft.warehouse.spark, data_dir, "breed_raw")),
    )
    draft.replace_all(
        {
            SOURCE_TABLE: _build_source_table(draft, data_dir),
            **{name: build(built_df) for name, build in MARTS.items()},
        }
    )


def write_marts(draft: Draft, data_dir: str, marts: Models) -> None:
    """Write a partial build (a subset of marts or breeds). The next refresh then starts with a full rebuild."""
    draft.drop(BUILT_TABLE)
    draft.replace_all({SOURCE_TABLE: _build_source_table(draft, data_dir), **marts})


def set_view_source(draft: Draft, data_dir: str) -> None:
    """Point the views at the raw table in ``data_dir``."""
    draft.replace(SOURCE_TABLE, _build_source_table(draft, data_dir))


def read_stored_models(target: Draft) -> dict[str, DataFrame]:
    """Read the five models as of their last build or refresh."""
    models = (
        _build_views(target.read(BUILT_TABLE))
        if BUILT_TABLE in target
        else read_current_views(target)
    )
    models |= {name: target.read(name) for name in MARTS if name in target}
    if missing := [name for name in LAYERS if name not in models]:
        raise ValueError(
            f"{target.warehouse.folder} lacks the models {', '.join(missing)}"
        )
    return models


def read_current_views(target: Draft) -> dict[str, DataFrame]:
    """Return the ``staging`` and ``scores`` views over the current raw table and any incremental loads."""
    spark = target.warehouse.spark
    built_df = target.read(BUILT_TABLE) if BUILT_TABLE in target else None
    data_dir = (
        target.read(SOURCE_TABLE).first().data_dir if SOURCE_TABLE in target else None
    )
    if data_dir is None or not has_table(spark, data_dir, "breed_raw"):
        return {} if built_df is None else _build_views(built_df)
    raw_df = read_table(spark, data_dir, "breed_raw")
    if built_df is None:
        return _build_views(build_staging(raw_df))
    # The raw table may lack incremental rows, so add their ids before deduplicating. The join below fills in the rest.
    incremental_df = built_df.filter("from_increment").selectExpr(
        "breed_id as id", *RECENCY_COLUMNS
    )
    latest_df = build_staging(union_all([raw_df, incremental_df]))

    # Prefer the built row while it is the breed's latest, even if a raw row ties on every recency column.
    join_keys = ["breed_id", *RECENCY_COLUMNS]
    value_cols = [name for name in STAGING_COLUMNS if name not in join_keys]
    stored_df = built_df.selectExpr(
        *join_keys,
        "true as is_built",
        *(f"{name} as built_{name}" for name in value_cols),
    )
    merged_exprs = {
        name: expr(f"if(is_built, built_{name}, {name})") for name in value_cols
    }
    return _build_views(
        null_safe_join(latest_df, stored_df, join_keys, "left").withColumns(
            merged_exprs
        )
    )


def create_views(warehouse: Warehouse) -> None:
    """Register a warehouse's views and tables with Spark SQL. A stored ``staging`` table overrides that view."""
    for name, df in read_current_views(warehouse.draft()).items():
        df.createOrReplaceTempView(name)
    warehouse.create_views()


def stage_changes(raw_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Stage the rows of ``raw_df`` that are new or newer than the stored ones, each with its ``previous`` version."""
    versions_df = stored_df.selectExpr("breed_id as id", *RECENCY_COLUMNS)
    return clean_rows(
        get_newer_records(
            raw_df.select(*RAW_COLUMNS), versions_df, ["id"], RECENCY_COLUMNS
        ),
        "previous",
    )


def refresh_models(draft: Draft, raw_df: DataFrame) -> DataFrame:
    """Upsert only the breeds that have a new or newer row in ``raw_df``, and return their ids."""
    changes_df = materialize_to_parquet(
        _score_staging(
            stage_changes(raw_df, draft.read(BUILT_TABLE)), from_increment=True
        ),
        "changes",
    )
    replace_breeds(draft, changes_df)
    return changes_df.select("breed_id")


def replace_breeds(
    draft: Draft, scored_df: DataFrame, remove: DataFrame | None = None
) -> None:
    """Upsert scored staging rows into all models. Breeds in ``remove`` are deleted even without a replacement row."""
    tables = {BUILT_TABLE: scored_df} | {
        name: build(scored_df) for name, build in MARTS.items()
    }
    # Delete old bridge rows explicitly: a breed with no traits left has no new row to replace them.
    delete_keys_df = union_all(
        [df.select("breed_id") for df in (scored_df, remove) if df is not None]
    )

    def upsert(name: str) -> None:
        draft.upsert(
            name,
            tables[name],
            ["breed_id"],
            remove=delete_keys_df if name == "dim_temperaments" else remove,
        )

    run_concurrently(scored_df.sparkSession, upsert, tables)


def audit_models(
    audit: Draft,
    models: Models,
    select: Sequence[str] = ALL_TESTS,
    skip: Sequence[str] = (),
) -> DataFrame:
    """Run the models' test suites concurrently, and store the failing rows and the ``test_results`` table.

    ``select`` and ``skip`` are globs like ``*.table.row_count``, matched against ``<test_id>`` or ``<model>.<test_id>``.
    """

    def should_run(*names: str) -> bool:
        selected, skipped = (
            any(fnmatchcase(name, glob) for name in names for glob in globs)
            for globs in (select, skip)
        )
        return selected and not skipped

    suites = {
        model: [
            rule
            for rule in suite(models)
            if should_run(rule.test_id, f"{model}.{rule.test_id}")
        ]
        for model, suite in SUITES.items()
    }
    if not any(suites.values()):
        raise ValueError("no test is selected")

    def run_model_tests(model: str) -> DataFrame:
        return run_suite(audit, model, models[model], suites[model]).select(
            lit(model).alias("model"), "*"
        )

    results = run_concurrently(audit.warehouse.spark, run_model_tests, SUITES)
    results_df = audit.replace(
        "test_results", union_all(list(results.values())).coalesce(1)
    ).coalesce(1)
    log_summary(results_df)
    return results_df


def release_models(
    candidate: Draft,
    select: Sequence[str] = ALL_TESTS,
    skip: Sequence[str] = (),
    with_catalog: bool = False,
) -> ReleaseResult:
    """Test a draft's models and publish the draft if no test fails. The test results are always published."""
    warehouse = candidate.warehouse
    models = read_stored_models(candidate)
    with warehouse.draft() as audit:
        results_df = audit_models(audit, models, select, skip)
    try:
        raise_on_failure(results_df)
    except ReleaseBlockedError as exc:
        log.error("%s", exc)
        return ReleaseResult(models, results_df, published=False)
    if with_catalog:
        candidate.replace("catalog", build_catalog(models))
    warehouse.publish(candidate)
    return ReleaseResult(models, results_df, published=True)


def _build_views(staging_df: DataFrame) -> dict[str, DataFrame]:
    return {
        "staging": staging_df.select(*STAGING_COLUMNS),
        "scores": build_scores(staging_df),
    }


def _score_staging(staging_df: DataFrame, from_increment: bool) -> DataFrame:
    # Without the barrier, codegen would fuse staging and scoring into a method too large for the JVM to compile.
    return with_scores(select_with_barrier(staging_df, *STAGING_COLUMNS)).withColumn(
        "from_increment", lit(from_increment)
    )


def _build_source_table(draft: Draft, data_dir: str) -> DataFrame:
    spark = draft.warehouse.spark
    return literal_table(
        spark, [(FileSystem(spark, data_dir).qualified(data_dir),)], "data_dir string"
    )
