"""Test the five models against hand-calculated expected results."""

import pytest

from sparkmart.models.catalog import build_catalog
from sparkmart.models.marts import AVERAGE_COLUMNS, GIANT, LARGE, MEDIUM, SMALL
from sparkmart.models.release import audit_models, derive_models
from sparkmart.models.staging import build_staging
from sparkmart.sources.tables import LOAD_ID, ROW_ID
from sparkmart.sources.warehouse import Warehouse
from tests.frames import make_input_df, collect_sorted_tuples
from tests.samples import raw_row

COLUMNS = (
    "id",
    "name",
    "weight__metric",
    "height__metric",
    "life_span",
    "temperament",
    LOAD_ID,
    ROW_ID,
)
LIVELY_TEMPERAMENT = "Stubborn, Curious, Playful, Adventurous, Active, Fun-loving"
ROWS = [
    (
        1,
        " First ",
        "3 - 5",
        "23 - 29",
        "10 - 12 years",
        LIVELY_TEMPERAMENT,
        "1.5",
        "a1",
    ),
    (
        1,
        "Current",
        "3 - 6",
        "23 - 29",
        "10 - 12 years",
        LIVELY_TEMPERAMENT,
        "2.5",
        "a2",
    ),
    (1, "Same load", "3 - 6", "23 - 29", "10 - 12 years", "Calm", "2.5", "a0"),
    (
        2,
        "Decimal",
        "2.7 - 4.5",
        "20",
        "12 years",
        "good-natured, EVEN tempered",
        "2.5",
        "b",
    ),
    (3, "No low", "NaN - 8", "25 - 30", "8 - 15 Years", None, "2.5", "c"),
    (4, "  ", "", "   ", "", "  ", "2.5", "d"),
    (
        5,
        "Single",
        "14",
        "40 - 50",
        "12",
        "Aggressive, Dominant, unfriendly",
        "2.5",
        "e",
    ),
    (
        6,
        "Title year",
        "10 - 10",
        "30 - 30",
        "9 - 11 Year",
        "Friendly,, friendly , ",
        "2.5",
        "f",
    ),
    (7, "Repeated", "25 - 25", "60 - 70", "8 years - 10 years", "Loyal", "2.5", "g"),
    (8, "En dash", "45 – 90", "70 – 80", "8 – 10 years", "Independent", "2.5", "h"),
    (9, "Text order", "1 - 2", "10 - 15", "1 - 2 years", "Merry", "9.5", "i1"),
    (9, "Text order", "8 - 9", "10 - 15", "1 - 2 years", "Merry", "10.5", "i2"),
    (
        10,
        "Huge",
        "99999999999999999999 - 5",
        "10 - 15",
        "20 year",
        "Gentle",
        "2.5",
        "j",
    ),
    (
        11,
        "Sexed",
        "Male: 16 - 18; Female: 14 - 16",
        "10 - 15",
        "5 years",
        "Calm",
        "2.5",
        "k",
    ),
]


@pytest.fixture(scope="module")
def models(spark):
    return derive_models(
        build_staging(
            make_input_df(spark, "breed_raw", (dict(zip(COLUMNS, row)) for row in ROWS))
        )
    )


def test_staging_keeps_lexicographically_greatest_load_and_row_id(models):
    assert [
        row_id
        for _, row_id in collect_sorted_tuples(models["staging"], "breed_id", ROW_ID)
    ] == ["a2", *"bcdefgh", "i1", *"jk"]


def test_scores(models):
    assert collect_sorted_tuples(
        models["scores"].drop("breed_name", "temperament")
    ) == [
        (1, 5, -1, 4, True, "family_friendly"),
        (2, 4, 0, 4, True, "family_friendly"),
        (3, 0, 0, 0, False, "moderately_suitable"),
        (4, 0, 0, 0, False, "moderately_suitable"),
        (5, 3, -8, -5, False, "less_suitable"),
        (6, 3, 0, 3, True, "family_friendly"),
        (7, 2, 0, 2, False, "moderately_suitable"),
        (8, 0, -1, -1, False, "less_suitable"),
        (9, 2, 0, 2, False, "moderately_suitable"),
        (10, 3, 0, 3, True, "family_friendly"),
        (11, 2, 0, 2, False, "moderately_suitable"),
    ]


def test_averages_and_weight_classes(models):
    joined_df = models["dim_breed"].join(models["fact_breed_metrics"], "breed_id")
    assert collect_sorted_tuples(
        joined_df, "breed_id", *AVERAGE_COLUMNS, "weight_class"
    ) == [
        (1, 11.0, 4.5, 26.0, SMALL),
        (2, 12.0, 3.5, 20.0, SMALL),
        (3, 11.5, None, 27.5, GIANT),
        (4, None, None, None, GIANT),
        (5, None, 14.0, 45.0, MEDIUM),
        (6, None, 10.0, 30.0, MEDIUM),
        (7, 8.0, 25.0, 65.0, LARGE),
        (8, 9.0, 67.5, 75.0, GIANT),
        (9, 1.5, 1.5, 12.5, SMALL),
        (10, 20.0, None, 12.5, GIANT),
        (11, 5.0, None, 12.5, GIANT),
    ]


def test_bridge_table_preserves_duplicates(models):
    bridge_rows = collect_sorted_tuples(models["dim_temperaments"])
    assert len(bridge_rows) == 18 and bridge_rows.count((6, "Friendly")) == 2
    assert {(1, "Fun-Loving"), (2, "Good-Natured"), (2, "Even Tempered")} < set(
        bridge_rows
    )


def test_null_ids_deduplicate_to_one_row_with_zero_score(spark):
    raw_df = make_input_df(
        spark, "breed_raw", [raw_row(None, "1"), raw_row(None, "2", name="Newer")]
    )
    models = derive_models(build_staging(raw_df))
    assert collect_sorted_tuples(
        models["scores"], "breed_name", "family_friendly_score"
    ) == [("Newer", 0)]
    assert collect_sorted_tuples(
        models["dim_breed"], "breed_name", "family_friendly_score"
    ) == [("Newer", None)]


def test_audit_reports_exactly_the_seeded_violations(spark, models, tmp_path):
    results_df = audit_models(Warehouse(spark, str(tmp_path)).draft(), models)
    assert results_df.count() == 77
    assert collect_sorted_tuples(
        results_df.filter("status != 'pass'"), "model", "test_id", "failures"
    ) == [
        ("dim_breed", "breed_name.expect_not_null", 1),
        ("dim_breed", "breed_name.not_null", 1),
        ("dim_breed", "table.row_count", 1),
        ("dim_temperaments", "table.row_count", 1),
        ("dim_temperaments", "table.unique_combination", 1),
        ("fact_breed_metrics", "table.row_count", 1),
        ("scores", "breed_name.not_null", 1),
        ("staging", "breed_name.not_null", 1),
    ]


def test_catalog_has_metadata_and_counts_for_every_column(models):
    catalog = {
        (row.model, row.column_name): row for row in build_catalog(models).collect()
    }
    assert catalog["staging", "breed_id"].tests == ["not_null", "unique"]
    assert catalog["dim_breed", None].tests == ["equal_rowcount", "row_count"]
    assert sum(len(entry.tests) for entry in catalog.values()) == 77
    for model, df in models.items():
        rows = df.collect()
        assert catalog.pop((model, None)).row_count == len(rows)
        for position, (name, data_type) in enumerate(df.dtypes, 1):
            entry = catalog.pop((model, name))
            assert entry.description and (entry.position, entry.data_type) == (
                position,
                data_type,
            )
            assert (entry.filled_rows, entry.row_count) == (
                sum(row[name] is not None for row in rows),
                len(rows),
            )
    assert not catalog
