"""Run data tests on the models. Each job overwrites ``<name>_failures`` with its failing rows.

Models are built from the raw table in ``data_dir``. If that directory is a target, its stored models are tested.
``select`` is a glob pattern, such as ``breed_id.*``, that filters the tests by name.
"""

from collections.abc import Sequence
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sparkmart.models.breeds import has_marts, read_breeds, read_staging
from sparkmart.models.expectations import (
    PLAUSIBLE_RANGES,
    PLAUSIBLE_MEAN_LIFE_SPAN,
    PLAUSIBLE_MEDIAN_WEIGHT,
    SUITES,
    measure_rules,
)
from sparkmart.models.marts import MARTS, with_measures
from sparkmart.models.release import (
    ALL_TESTS,
    audit_models,
    derive_models,
    read_stored_models,
)
from sparkmart.models.staging import MEASURES
from sparkmart.operators.ordering import exact_medians
from sparkmart.operators.tuning import select_with_barrier
from sparkmart.quality.declared import run_declared
from sparkmart.quality.rules import between
from sparkmart.quality.suite import row_failures, run_suite
from sparkmart.scratch import materialize_to_parquet
from sparkmart.sources.tables import LOAD_ID, read_table
from sparkmart.sources.warehouse import Warehouse, open_target


def validate_staging(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: str = "dev",
    select: str = "*",
) -> DataFrame:
    """Run the staging model's three tests of keys and names."""
    return _validate_model(spark, data_dir, output, target, "staging", select)


def validate_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: str = "dev",
    select: str = "*",
) -> DataFrame:
    """Run the scoring model's 29 tests of nulls, types, ranges, accepted values, consistency and table shape."""
    return _validate_model(spark, data_dir, output, target, "scores", select)


def validate_dim_breed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: str = "dev",
    select: str = "*",
) -> DataFrame:
    """Run the breed dimension's 13 tests of keys, names, accepted values and row counts."""
    return _validate_model(spark, data_dir, output, target, "dim_breed", select)


def validate_fact_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: str = "dev",
    select: str = "*",
) -> DataFrame:
    """Run the fact table's 23 tests of keys, plausible ranges, min/max ordering, mean and median."""
    return _validate_model(
        spark, data_dir, output, target, "fact_breed_metrics", select
    )


def validate_dim_temperaments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: str = "dev",
    select: str = "*",
) -> DataFrame:
    """Run the trait bridge table's nine tests of keys, lengths, duplicates, coverage and row count."""
    return _validate_model(spark, data_dir, output, target, "dim_temperaments", select)


def validate_published_target(
    spark: SparkSession,
    data_dir: str,
    target: str = "dev",
    select: Sequence[str] = ALL_TESTS,
    skip: Sequence[str] = (),
) -> DataFrame:
    """Run the data tests on the stored models. ``data_dir`` is the build's output directory.

    No model is rebuilt or modified, so a mart corrupted after release fails its tests. The results also overwrite the
    target's ``test_results``.
    """
    with open_target(spark, data_dir, target).draft() as draft:
        return audit_models(draft, read_stored_models(draft), select, skip)


def run_declared_rules(
    spark: SparkSession, data_dir: str, output: str | None = None, target: str = "dev"
) -> DataFrame:
    """Validate staging against the ``quality_rules`` table. Rules that cannot run are reported as ``error``."""
    staging = materialize_to_parquet(read_staging(spark, data_dir), "staging")
    with open_target(spark, output, target).draft() as draft:
        return run_declared(
            draft,
            "declared",
            staging,
            read_table(spark, data_dir, "quality_rules"),
            "breed_group",
        )


def store_fact_failures(
    spark: SparkSession, data_dir: str, output: str | None = None, target: str = "dev"
) -> DataFrame:
    """Overwrite ``fact_audit`` with each measure that fails a test, along with its source text and load id."""
    source_columns = {measure: source.text for measure, source in MEASURES.items()}
    facts = with_measures(read_staging(spark, data_dir))
    failures = row_failures(
        select_with_barrier(
            facts, "breed_id", *PLAUSIBLE_RANGES, *source_columns.values(), LOAD_ID
        ),
        measure_rules(),
    )
    value_cases = " ".join(
        f"when '{column}' then double({column})" for column in PLAUSIBLE_RANGES
    )
    text_cases = " ".join(
        f"when startswith(test_id, '{measure}') then {column}"
        for measure, column in source_columns.items()
    )
    audit = failures.selectExpr(
        "test_id",
        "breed_id",
        f"case substring_index(test_id, '.', 1) {value_cases} end as value",
        f"case {text_cases} end as source_text",
        LOAD_ID,
    )
    return open_target(spark, output, target).replace("fact_audit", audit)


def check_group_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each breed group's mean life span and exact median weight are within plausible ranges.

    Table-level tests with the same thresholds can miss a group whose values are all in the wrong unit.
    """
    measures = read_breeds(spark, data_dir).select(
        "breed_group", "life_span_years_avg", "weight_kg_avg"
    )
    extra_aggregates = expr("count(*) as breeds"), expr(
        "avg(life_span_years_avg) as mean_life_span"
    )
    return exact_medians(
        materialize_to_parquet(measures, "measures"),
        "weight_kg_avg",
        ["breed_group"],
        *extra_aggregates,
    ).selectExpr(
        "breed_group",
        "breeds",
        "mean_life_span",
        "median as median_weight",
        f"if({between('mean_life_span', *PLAUSIBLE_MEAN_LIFE_SPAN).broken}, 'fail', 'pass') as mean_status",
        f"if({between('median', *PLAUSIBLE_MEDIAN_WEIGHT).broken}, 'fail', 'pass') as median_status",
    )


def _validate_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    target: str,
    model: str,
    select: str,
) -> DataFrame:
    is_target = has_marts(spark, data_dir)
    models = (
        read_stored_models(Warehouse(spark, data_dir).draft())
        if is_target
        else _build_validation_inputs(spark, data_dir, model)
    )
    suite = [
        rule for rule in SUITES[model](models) if fnmatchcase(rule.test_id, select)
    ]
    if not suite:
        raise ValueError(f"no test of {model} matches {select!r}")
    with open_target(spark, output, target).draft() as draft:
        return run_suite(draft, model, models[model], suite)


def _build_validation_inputs(
    spark: SparkSession, data_dir: str, model: str
) -> dict[str, DataFrame]:
    """Build the model under test. For a mart, also supply the distinct raw ids as its reference model's keys."""
    models = {
        model: materialize_to_parquet(
            derive_models(read_staging(spark, data_dir))[model], model
        )
    }
    if model in MARTS:
        keys = (
            read_table(spark, data_dir, "breed_raw")
            .selectExpr("id as breed_id")
            .distinct()
        )
        models["staging" if model == "dim_breed" else "dim_breed"] = (
            materialize_to_parquet(keys, "keys")
        )
    return models
