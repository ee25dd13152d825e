"""The data catalog for the models: each column's description, data tests and completeness."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sparkmart.models.expectations import SUITES, Models
from sparkmart.operators.joins import union_all
from sparkmart.operators.schemas import non_null_counts
from sparkmart.sources.tables import LOAD_ID, ROW_ID, literal_table

_MEASURE_DESCRIPTIONS = {
    "life_span_years": "life span in years",
    "weight_kg": "weight in kg",
    "height_cm": "height in cm",
}
_SUFFIX_DESCRIPTIONS = {
    "min": "The lower bound",
    "max": "The upper bound",
    "avg": "The middle of the range",
}

DESCRIPTIONS = {
    "staging": "Each breed's newest raw row, with clean text and parsed ranges.",
    "scores": "How family-friendly each breed is, by the keywords in its temperament.",
    "dim_breed": "The dimension: what describes each breed.",
    "fact_breed_metrics": "The facts: each breed's life span, weight and height.",
    "dim_temperaments": "The bridge: a row per breed and trait.",
    "breed_id": "The source's id of the breed.",
    "breed_name": "The breed's name.",
    "breed_group": "The kennel group.",
    "bred_for": "The breed's purposes, as a comma list.",
    "origin": "Its places of origin, as a comma list.",
    "country_code": "The code of its home country.",
    "temperament": "Its traits: a comma list, or in the bridge one trait in title case.",
    "description": "Prose about the breed.",
    "history": "Prose about its past.",
    "reference_image_id": "The source's id of its picture.",
    "life_span_raw": "The life span as the source words it.",
    "weight_metric_raw": "The weight in kg as the source words it.",
    "weight_imperial_raw": "The weight in pounds as the source words it.",
    "height_metric_raw": "The height in cm as the source words it.",
    "height_imperial_raw": "The height in inches as the source words it.",
    "positive_score": "The points of the welcome keywords in the temperament.",
    "negative_score": "The points of the unwelcome keywords, at most 0.",
    "family_friendly_score": "The sum of both scores.",
    "is_family_friendly": "Whether that sum is high enough to recommend the breed to families.",
    "family_friendly_category": "The band that the sum lies in.",
    "weight_class": "The band of the average weight; an unknown weight counts as Giant.",
    LOAD_ID: "The load that brought the raw row.",
    ROW_ID: "The id of the raw row.",
} | {
    f"{measure}_{suffix}": f"{suffix_description} of the {measure_description}."
    for measure, measure_description in _MEASURE_DESCRIPTIONS.items()
    for suffix, suffix_description in _SUFFIX_DESCRIPTIONS.items()
}

_SCHEMA = "model string, column_name string, position int, data_type string, description string, tests array<string>"


def build_catalog(models: Models) -> DataFrame:
    """Return one row per model and column, with its type, description, tests, and non-null and total row counts.

    An extra row per model, at position 0 with a null column name, holds the model's description and table-level tests.
    """
    entries = []
    for model, df in models.items():
        tests = sorted(rule.test_id.split(".") for rule in SUITES[model](models))
        for position, (name, data_type) in enumerate([(None, None), *df.dtypes]):
            column_tests = [
                test for column, test in tests if column == (name or "table")
            ]
            entries.append(
                (
                    model,
                    name,
                    position,
                    data_type,
                    DESCRIPTIONS[name or model],
                    column_tests,
                )
            )
    counts = union_all(
        [
            non_null_counts(df).selectExpr(f"'{model}' as model", "*")
            for model, df in models.items()
        ]
    )
    counts_by_model = counts.groupBy("model", "row_count").agg(
        expr(
            "map_from_entries(collect_list(struct(column_name, filled_rows))) as filled"
        )
    )
    catalog = literal_table(counts.sparkSession, entries, _SCHEMA).join(
        counts_by_model, "model"
    )
    return catalog.selectExpr(
        "* except (filled, row_count)",
        "filled[column_name] as filled_rows",
        "row_count",
    )
