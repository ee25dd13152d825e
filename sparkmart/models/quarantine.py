"""Quarantine rules for staged breeds, using the same thresholds as the models' data tests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from sparkmart.models.expectations import (
    NAME_LENGTH_RANGE,
    PLAUSIBLE_RANGES,
    TEMPERAMENT_LENGTH_RANGE,
    TRAIT_LENGTH_RANGE,
    plausible,
)
from sparkmart.models.marts import listed_traits, with_measures
from sparkmart.models.staging import MEASURES, STAGING_COLUMNS
from sparkmart.operators.joins import skew_aware_join
from sparkmart.quality.rules import length_between
from sparkmart.scratch import materialize_to_parquet

QUARANTINE_RULES = {
    "null_id": "breed_id is null",
    "bad_name": f"breed_name is null or {length_between('breed_name', *NAME_LENGTH_RANGE).broken}",
    "duplicate_name": "name_holders > 1",
    "out_of_range": " or ".join(
        plausible(column).broken for column in PLAUSIBLE_RANGES
    ),
    "reversed_range": " or ".join(
        f"{measure}_min > {measure}_max" for measure in MEASURES
    ),
    "bad_temperament": (
        f"{length_between('temperament', *TEMPERAMENT_LENGTH_RANGE).broken}"
        f" or exists(traits, trait -> {length_between('trait', *TRAIT_LENGTH_RANGE).broken})"
    ),
    "repeated_trait": "size(array_distinct(traits)) < size(traits)",
}


def with_quarantine_reasons(staging: DataFrame) -> DataFrame:
    """Add ``reasons``, the names of the matching ``QUARANTINE_RULES`` in order. A breed with none can be published."""
    duplicate_names = (
        staging.filter("breed_name is not null")
        .groupBy("breed_name")
        .agg(count("*").alias("name_holders"))
        .filter("name_holders > 1")
    )
    breeds = with_measures(
        skew_aware_join(
            staging,
            materialize_to_parquet(duplicate_names, "shared-names"),
            ["breed_name"],
            "left",
        )
    )
    reasons_sql = ", ".join(
        f"if({predicate}, '{reason}', null)"
        for reason, predicate in QUARANTINE_RULES.items()
    )
    return breeds.withColumn("traits", listed_traits()).selectExpr(
        *STAGING_COLUMNS, f"array_compact(array({reasons_sql})) as reasons"
    )
