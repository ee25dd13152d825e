"""Detect published marts that are out of sync with the raw table, and roll back bad loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    isnull,
    lit,
    when,
)

from sparkmart.functions.digests import content_digest
from sparkmart.models.marts import DIMENSION_COLUMNS, MARTS, build_dimension
from sparkmart.models.release import (
    BUILT_TABLE,
    read_current_views,
    set_view_source,
    replace_breeds,
    build_scored_staging,
    read_stored_models,
    write_models,
)
from sparkmart.models.scores import with_scores
from sparkmart.operators.joins import (
    skew_aware_join,
    null_safe_join,
    union_all,
    filter_by_values,
)
from sparkmart.scratch import materialize_to_parquet, resolve_output_dir
from sparkmart.sources.loader import RAW_TABLE
from sparkmart.sources.tables import LOAD_ID, RAW_COLUMNS, literal_table, read_table
from sparkmart.sources.warehouse import Draft, open_dataset, open_target

RETRACTED_ROWS = "retracted_rows"


def find_stale_marts(
    spark: SparkSession, data_dir: str, target: str = "dev"
) -> DataFrame:
    """List the breeds whose published mart rows would change on rebuild. ``data_dir`` is the build's output directory.

    All mart columns are compared with values derived from the current ``staging`` view, so re-ingesting an identical
    row is not a change. ``stale_marts`` lists the marts that differ; ``is_new`` flags breeds not yet in the dimension.
    """
    published = open_target(spark, data_dir, target).draft()
    stored = read_stored_models(published)
    current = materialize_to_parquet(
        with_scores(
            read_current_views(published)["staging"].filter("breed_id is not null")
        ),
        "current",
    )

    def hash_rows_with_sign(mart: str, df: DataFrame, sign: int) -> DataFrame:
        digests = df.select(
            "breed_id", lit(mart), content_digest(*df.columns), lit(sign)
        )
        return digests.toDF("breed_id", "mart", "digest", "sign")

    other_marts = [mart for mart in MARTS if mart != "dim_breed"]
    diff_sides = [
        (mart, *side)
        for mart in other_marts
        for side in ((MARTS[mart](current), 1), (stored[mart], -1))
    ]
    mismatches = (
        union_all([hash_rows_with_sign(*side) for side in diff_sides])
        .groupBy("breed_id", "mart", "digest")
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
        .groupBy("breed_id")
        .agg(collect_set("mart").alias("other_marts"))
    )
    stale_marts = array_append(
        coalesce("other_marts", array()), when(col("differs"), "dim_breed")
    )
    return (
        _compare_dimension(current, stored["dim_breed"])
        .join(mismatches, "breed_id", "left")
        .filter("differs or other_marts is not null")
        .withColumn("stale_marts", array_intersect(lit(list(MARTS)), stale_marts))
        .select(
            "breed_id",
            "breed_name",
            LOAD_ID,
            "is_new",
            "current_score",
            "published_score",
            "stale_marts",
        )
    )


def retract_failed_loads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: str = "dev",
    loads: Sequence[str] = (),
) -> DataFrame:
    """Remove ``loads`` (by default, those logged as errors) from the stored raw table and repair the marts.

    The removed rows are moved to ``retracted_rows``, and only breeds built from those rows are rebuilt.
    Returns each breed with a retracted row and its ``action``: ``removed``, ``reverted`` to an older row, or ``kept``.
    If the output has no raw table or models yet, they are initialized from the input.
    """
    if loads:
        loads_to_retract = literal_table(spark, zip(loads), f"{LOAD_ID} string")
    else:
        loads_to_retract = (
            read_table(spark, data_dir, "load_runs")
            .filter("status = 'error'")
            .selectExpr(f"load_id {LOAD_ID}")
        )
    output = resolve_output_dir(spark, output)
    warehouse = open_target(spark, output, target)
    dataset = open_dataset(spark, output)
    if RAW_TABLE not in dataset:
        dataset.replace(RAW_TABLE, read_table(spark, data_dir, RAW_TABLE))
    if BUILT_TABLE not in warehouse:
        with warehouse.draft() as draft:
            write_models(draft, dataset.folder)

    # Both steps work from persisted state, so the job can be safely rerun if it fails between them.
    with dataset.draft() as raw_draft:
        raw_draft.append(
            RETRACTED_ROWS, raw_draft.take_out(RAW_TABLE, loads_to_retract)
        )
    with warehouse.draft() as models_draft:
        affected_ids = materialize_to_parquet(
            filter_by_values(models_draft.read(BUILT_TABLE), loads_to_retract).select(
                "breed_id"
            ),
            "spoiled",
        )
        remaining_rows = skew_aware_join(
            raw_draft.read(RAW_TABLE).select(*RAW_COLUMNS),
            affected_ids.toDF("id"),
            ["id"],
            "left_semi",
        )
        replace_breeds(
            models_draft,
            materialize_to_parquet(build_scored_staging(remaining_rows), "restaged"),
            remove=affected_ids,
        )
        set_view_source(models_draft, dataset.folder)
    return _summarize_retractions(
        filter_by_values(raw_draft.read(RETRACTED_ROWS), loads_to_retract), models_draft
    )


def _compare_dimension(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each current breed with its current and published scores and a ``differs`` flag. Reads each input once."""
    score = col("family_friendly_score")
    rebuilt = build_dimension(current, LOAD_ID).select(
        *("breed_id", "breed_name", LOAD_ID),
        score.alias("current_score"),
        content_digest(*DIMENSION_COLUMNS).alias("current_digest"),
    )
    published = stored.select(
        "breed_id",
        score.alias("published_score"),
        content_digest(*stored.columns).alias("published_digest"),
    ).withColumn("published_rows", count("*").over(Window.partitionBy("breed_id")))
    return (
        rebuilt.join(published, "breed_id", "left")
        .withColumn("is_new", isnull("published_rows"))
        .withColumn(
            "differs",
            expr("is_new or published_rows > 1 or current_digest != published_digest"),
        )
    )


def _summarize_retractions(retracted: DataFrame, models_draft: Draft) -> DataFrame:
    summary = retracted.groupBy(col("id").alias("breed_id")).agg(
        count("*").alias("retracted_rows"), F.max(LOAD_ID).alias("last_retracted")
    )
    for model_df in (
        models_draft.read(BUILT_TABLE).selectExpr(
            "breed_id", f"{LOAD_ID} as current_load_id"
        ),
        models_draft.read("dim_breed").select(
            "breed_id", "breed_name", "family_friendly_score"
        ),
        models_draft.read("fact_breed_metrics").select("breed_id", "weight_kg_avg"),
        models_draft.read("dim_temperaments")
        .groupBy("breed_id")
        .agg(count("*").alias("trait_rows")),
    ):
        summary = null_safe_join(summary, model_df, ["breed_id"], "left")
    action = """
        case when current_load_id is null then 'removed' when last_retracted > current_load_id then 'reverted'
        else 'kept' end as action"""
    detail_columns = (
        "current_load_id",
        "breed_name",
        "family_friendly_score",
        "weight_kg_avg",
        "trait_rows",
    )
    return summary.fillna({"trait_rows": 0}).selectExpr(
        "breed_id", "retracted_rows", action, *detail_columns
    )
