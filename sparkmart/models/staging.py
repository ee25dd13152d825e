"""The staging model: the latest raw row for each breed, with cleaned text and parsed ranges."""

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from sparkmart.functions.ranges import range_max, range_min
from sparkmart.functions.text import clean_text
from sparkmart.operators.latest import latest_per_key
from sparkmart.sources.tables import RAW_COLUMNS, RAW_TEXT_COLUMNS, RECENCY_COLUMNS


class Range(NamedTuple):
    """A staging column of range strings, and an optional regex for the unit that must follow the upper bound."""

    text: str
    unit: str | None = None


# Each measure is parsed into the staging columns <measure>_min and <measure>_max.
MEASURES = {
    "life_span_years": Range("life_span_raw", unit="year|Years"),
    "weight_kg": Range("weight_metric_raw"),
    "height_cm": Range("height_metric_raw"),
}

COLUMN_RENAMES = {
    "id": "breed_id",
    "name": "breed_name",
    "life_span": "life_span_raw",
    "weight__imperial": "weight_imperial_raw",
    "weight__metric": "weight_metric_raw",
    "height__imperial": "height_imperial_raw",
    "height__metric": "height_metric_raw",
}

STAGING_COLUMNS = (
    *("breed_id", "breed_name", "breed_group", "bred_for", "origin", "country_code"),
    *("temperament", "description", "history"),
    *("weight_metric_raw", "weight_imperial_raw", "weight_kg_min", "weight_kg_max"),
    *("height_metric_raw", "height_imperial_raw", "height_cm_min", "height_cm_max"),
    *("life_span_raw", "life_span_years_min", "life_span_years_max"),
    *("reference_image_id", *RECENCY_COLUMNS),
)


def build_staging(raw_df: DataFrame) -> DataFrame:
    """Build one row per id, treating null ids as one key. Deduplicates first to avoid parsing superseded rows."""
    return clean_rows(get_latest_raw_rows(raw_df))


def get_latest_raw_rows(raw_df: DataFrame) -> DataFrame:
    """Return the latest raw row for each id, without cleaning it."""
    return latest_per_key(raw_df.select(*RAW_COLUMNS), ["id"], RECENCY_COLUMNS)


def clean_rows(raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert raw rows to the staging schema, plus ``passthrough_cols``. Non-measure text columns are optional."""
    text_exprs = {
        name: expr
        for name, expr in _clean_text_exprs().items()
        if name in raw_df.columns
    }
    parsed_df = (
        raw_df.withColumns(text_exprs)
        .withColumnsRenamed(COLUMN_RENAMES)
        .withColumns(_range_bound_exprs())
    )
    return parsed_df.selectExpr(
        *(name for name in STAGING_COLUMNS if name in parsed_df.columns),
        *passthrough_cols,
    )


@cache
def _clean_text_exprs() -> dict[str, Column]:
    return {name: clean_text(name) for name in RAW_TEXT_COLUMNS}


@cache
def _range_bound_exprs() -> dict[str, Column]:
    min_exprs = {
        f"{measure}_min": range_min(source.text) for measure, source in MEASURES.items()
    }
    max_exprs = {
        f"{measure}_max": range_max(source.text, source.unit)
        for measure, source in MEASURES.items()
    }
    return min_exprs | max_exprs
