"""Build individual models, or all five, from the raw table."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from sparkmart.functions.text import title_case_list
from sparkmart.models.breeds import read_staging
from sparkmart.models.catalog import build_catalog
from sparkmart.models.marts import MARTS
from sparkmart.models.release import (
    LAYERS,
    derive_models,
    read_stored_models,
    write_marts,
    write_models,
)
from sparkmart.models.scores import build_scores
from sparkmart.models.staging import build_staging
from sparkmart.operators.joins import union_all, filter_by_values
from sparkmart.scratch import materialize_to_parquet
from sparkmart.sources.tables import LOAD_ID, read_table
from sparkmart.sources.warehouse import open_target


def stage_breeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest raw row per breed, clean its text and parse its ranges.

    Registers the result as the temp view ``staging``. Range bounds are parsed from the leading and trailing digits
    (for life span, the digits before ``year``) and are null if missing. Rows with a null id are treated as one breed.
    """
    staging = read_staging(spark, data_dir)
    staging.createOrReplaceTempView("staging")
    return staging


def stage_as_of_date(
    spark: SparkSession, data_dir: str, as_of: str = "2025-03-01"
) -> DataFrame:
    """Rebuild staging from the loads that succeeded before ``as_of``, an ISO date or timestamp (UTC by default)."""
    as_of_ts = datetime.fromisoformat(as_of)
    cutoff = (
        as_of_ts.astimezone(UTC).replace(tzinfo=None) if as_of_ts.tzinfo else as_of_ts
    )
    runs = read_table(spark, data_dir, "load_runs").withColumnRenamed(
        "load_id", LOAD_ID
    )
    successful_loads = runs.filter(
        f"status = 'success' and finished_at < timestamp_ntz '{cutoff}'"
    )
    return build_staging(
        filter_by_values(
            read_table(spark, data_dir, "breed_raw"), successful_loads.select(LOAD_ID)
        )
    )


def score_breeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each breed's family-friendliness from its temperament keywords and register the temp view ``scores``.

    Keywords match as substrings and count once each. A breed is family-friendly with a score of at least 3,
    highly family-friendly with at least 6, and less suitable below 0.
    """
    scores = build_scores(read_staging(spark, data_dir))
    scores.createOrReplaceTempView("scores")
    return scores


def build_dim_breed(
    spark: SparkSession, data_dir: str, output: str | None = None, target: str = "dev"
) -> DataFrame:
    """Overwrite ``dim_breed`` with each breed's descriptive attributes, family score and weight class.

    The class boundaries are 10, 25 and 45 kg of average weight. A null weight is classified as Giant.
    """
    return _build_mart(spark, data_dir, output, target, "dim_breed")


def build_fact_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None, target: str = "dev"
) -> DataFrame:
    """Overwrite ``fact_breed_metrics`` with each breed's min, max and average life span, weight and height."""
    return _build_mart(spark, data_dir, output, target, "fact_breed_metrics")


def build_dim_temperaments(
    spark: SparkSession, data_dir: str, output: str | None = None, target: str = "dev"
) -> DataFrame:
    """Overwrite ``dim_temperaments`` with one row per breed and temperament trait."""
    return _build_mart(spark, data_dir, output, target, "dim_temperaments")


def explode_origins_and_purposes(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ("origin", "bred_for")
) -> DataFrame:
    """Explode comma-separated staging columns into a bridge table, with each value's 1-based ``position``."""
    breeds = read_staging(spark, data_dir).filter("breed_id is not null")
    return (
        breeds.unpivot("breed_id", list(columns), "source_column", "text")
        .select(
            "breed_id",
            "source_column",
            posexplode(title_case_list("text")).alias("position", "value"),
        )
        .withColumn("position", col("position") + 1)
    )


def rebuild_models(
    spark: SparkSession, data_dir: str, output: str | None = None, target: str = "dev"
) -> DataFrame:
    """Run a full refresh of a target and return a summary of its five stored models.

    All models are replaced atomically. Later sessions see ``staging`` and ``scores`` in the target as views over
    the current raw table. This session also gets the temp views ``<target>_staging`` and ``<target>_scores``, as built.
    """
    with open_target(spark, output, target).draft() as draft:
        write_models(draft, data_dir)
    models = read_stored_models(draft)
    for name in models.keys() - MARTS.keys():
        models[name].createOrReplaceTempView(f"{target}_{name}")
    return union_all([_describe_model(name, df) for name, df in models.items()])


def document_models(
    spark: SparkSession, data_dir: str, output: str | None = None, target: str = "dev"
) -> DataFrame:
    """Overwrite ``catalog`` with the description, type, tests and completeness of every model column."""
    models = derive_models(
        materialize_to_parquet(read_staging(spark, data_dir), "staging")
    )
    return open_target(spark, output, target).replace("catalog", build_catalog(models))


def _build_mart(
    spark: SparkSession, data_dir: str, output: str | None, target: str, name: str
) -> DataFrame:
    with open_target(spark, output, target).draft() as draft:
        write_marts(draft, data_dir, {name: MARTS[name](read_staging(spark, data_dir))})
    return draft.read(name)


def _describe_model(name: str, df: DataFrame) -> DataFrame:
    return df.selectExpr(
        f"'{name}' as model",
        f"'{LAYERS[name]}' as layer",
        f"'{'table' if name in MARTS else 'view'}' as materialized",
        f"{len(df.columns)} as column_count",
        "count(*) as row_count",
        "count(distinct breed_id) as breeds",
        "count_if(breed_id is null) as null_key_rows",
    )
