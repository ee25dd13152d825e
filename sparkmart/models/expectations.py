"""The 77 data quality tests for the five models."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from sparkmart.models.scores import (
    CATEGORY_THRESHOLDS,
    FRIENDLY_THRESHOLD,
    LOWEST_CATEGORY,
    SCORE_COLUMNS,
    RATING_COLUMNS,
)
from sparkmart.models.staging import MEASURES
from sparkmart.quality import rules
from sparkmart.quality.rules import RowRule, Rule

Models = Mapping[str, DataFrame]

# Plausible (min, max) values for each measure.
PLAUSIBLE_RANGES = {
    "life_span_years_min": (1, 25),
    "life_span_years_max": (1, 30),
    "life_span_years_avg": (1, 30),
    "weight_kg_min": (0.5, 100),
    "weight_kg_max": (1, 120),
    "weight_kg_avg": (0.5, 120),
    "height_cm_min": (10, 100),
    "height_cm_max": (15, 120),
    "height_cm_avg": (10, 120),
}
PLAUSIBLE_MEAN_LIFE_SPAN = (8, 18)
PLAUSIBLE_MEDIAN_WEIGHT = (5, 50)

# Expected (min, max) row counts for each model, assuming a catalog of a few hundred breeds.
ROW_COUNT_RANGES = {
    "scores": (1, 500),
    "dim_breed": (50, 500),
    "fact_breed_metrics": (50, 500),
    "dim_temperaments": (100, 2000),
}

# Allowed (min, max) string lengths, in code points.
NAME_LENGTH_RANGE = (2, 100)
TEMPERAMENT_LENGTH_RANGE = (1, 500)
TRAIT_LENGTH_RANGE = (2, 50)

# Minimum fraction of parent table rows that the child table should reference.
MIN_COVERAGE = 0.8

CATEGORIES = (*CATEGORY_THRESHOLDS, LOWEST_CATEGORY)


def plausible(column: str) -> RowRule:
    return rules.between(column, *PLAUSIBLE_RANGES[column])


def plausibility_predicate(*columns: str) -> str:
    """Return a SQL predicate requiring each column to be non-null and within its plausible range."""
    return " and ".join(plausible(column).holds for column in columns)


def measure_rules() -> list[RowRule]:
    """Return rules checking that each measure is in its plausible range and each average is between its min and max."""
    ordering_rules = [
        rule
        for measure in MEASURES
        for rule in (
            rules.not_below(f"{measure}_avg", f"{measure}_min").named(
                f"{measure}_avg.ge_min"
            ),
            rules.not_below(f"{measure}_max", f"{measure}_avg").named(
                f"{measure}_avg.le_max"
            ),
        )
    ]
    return [*map(plausible, PLAUSIBLE_RANGES), *ordering_rules]


def _key_rules() -> list[Rule]:
    return [
        rules.not_null("breed_id"),
        rules.unique("breed_id"),
        rules.of_type("breed_id", "bigint"),
    ]


def _staging_rules(models: Models) -> list[Rule]:
    return [
        rules.unique("breed_id"),
        rules.not_null("breed_id"),
        rules.not_null("breed_name"),
    ]


def _score_rules(models: Models) -> list[Rule]:
    ranges = {
        "positive_score": (0, 200),
        "negative_score": (-200, 0),
        "family_friendly_score": (-200, 200),
    }
    when_clauses = " ".join(
        f"when family_friendly_score >= {threshold} then '{name}'"
        for name, threshold in CATEGORY_THRESHOLDS.items()
    )
    invariants = {
        "table.net_sum": "family_friendly_score = positive_score + negative_score",
        "table.flag_matches": f"is_family_friendly = (family_friendly_score >= {FRIENDLY_THRESHOLD})",
        "table.category_matches": f"family_friendly_category = case {when_clauses} else '{LOWEST_CATEGORY}' end",
    }
    return [
        *_key_rules(),
        *map(
            rules.not_null,
            ("breed_name", "positive_score", "negative_score", *RATING_COLUMNS),
        ),
        *(
            rules.of_type(column, "string")
            for column in ("breed_name", "temperament", "family_friendly_category")
        ),
        *(rules.of_type(column, "bigint") for column in ranges),
        *(rules.between(column, *bounds) for column, bounds in ranges.items()),
        *(
            rules.expression(test_id, predicate).warning()
            for test_id, predicate in invariants.items()
        ),
        rules.of_type("positive_score", "bigint", "int"),
        rules.length_between("breed_name", 1, 100),
        rules.length_between("temperament", *TEMPERAMENT_LENGTH_RANGE),
        rules.accepted_values("family_friendly_category", CATEGORIES),
        rules.not_below("positive_score", "negative_score").named(
            "table.positive_ge_negative"
        ),
        rules.unique("breed_id", "breed_name"),
        rules.columns_in_order(SCORE_COLUMNS),
        rules.row_count_between(*ROW_COUNT_RANGES["scores"]),
    ]


def _dimension_rules(models: Models) -> list[Rule]:
    category_rule = rules.accepted_values(
        "family_friendly_category", (*CATEGORIES, "unknown")
    )
    return [
        *_key_rules(),
        *map(rules.not_null, ("breed_name", *RATING_COLUMNS)),
        rules.not_null("breed_name").named("breed_name.expect_not_null"),
        rules.unique("breed_name"),
        rules.length_between("breed_name", *NAME_LENGTH_RANGE),
        category_rule.named("family_friendly_category.in_set"),
        rules.row_count_between(*ROW_COUNT_RANGES["dim_breed"]),
        rules.equal_row_count(models["staging"]),
    ]


def _fact_rules(models: Models) -> list[Rule]:
    return [
        *_key_rules(),
        *measure_rules(),
        rules.relationships("breed_id", models["dim_breed"], "breed_id"),
        rules.mean_between("life_span_years_avg", *PLAUSIBLE_MEAN_LIFE_SPAN),
        rules.median_between("weight_kg_avg", *PLAUSIBLE_MEDIAN_WEIGHT),
        rules.row_count_between(*ROW_COUNT_RANGES["fact_breed_metrics"]),
        rules.equal_row_count(models["dim_breed"]),
    ]


def _bridge_rules(models: Models) -> list[Rule]:
    return [
        rules.not_null("breed_id"),
        rules.of_type("breed_id", "bigint"),
        rules.relationships("breed_id", models["dim_breed"], "breed_id"),
        rules.not_null("temperament"),
        rules.not_null("temperament").named("temperament.expect_not_null"),
        rules.length_between("temperament", *TRAIT_LENGTH_RANGE),
        rules.unique_combination("breed_id", "temperament"),
        rules.coverage("breed_id", models["dim_breed"], MIN_COVERAGE).warning(),
        rules.row_count_between(*ROW_COUNT_RANGES["dim_temperaments"]),
    ]


# Test suite factory for each model. Each takes all five models because some tests compare across models.
SUITES: dict[str, Callable[[Models], list[Rule]]] = {
    "staging": _staging_rules,
    "scores": _score_rules,
    "dim_breed": _dimension_rules,
    "fact_breed_metrics": _fact_rules,
    "dim_temperaments": _bridge_rules,
}
