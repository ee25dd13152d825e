"""Test report jobs on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest

from sparkmart.jobs import discover_jobs
from tests.frames import collect_sorted_tuples
from tests.samples import raw_row, response, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: collect_sorted_tuples(
        discover_jobs()[job](spark, write_tables(tmp_path, **tables))
    )


def load_run(
    load_id: str, day: int, duration_seconds: float | None, status: str | None
) -> dict:
    start = datetime(2025, 1, day, 23, 59, 50)
    end = (
        None
        if duration_seconds is None
        else start + timedelta(seconds=duration_seconds)
    )
    return {
        "load_id": load_id,
        "started_at": start,
        "finished_at": end,
        "status": status,
    }


def test_compare_release_marts(run):
    # Breed 1 changes temperament and weight, breed 2's stale row is ignored, and breed 3 is new and has no weight.
    incoming = [
        raw_row(1, "2", temperament="Fierce", weight={"metric": "3 - 5"}),
        raw_row(2, "1", temperament="Fierce"),
        raw_row(3, "2", temperament=None),
        raw_row(None, "2"),
    ]
    assert run(
        "compare_release_marts",
        breed_raw=[raw_row(1), raw_row(2)],
        breed_incoming=incoming,
    ) == [
        ("family_friendly_category", None, "moderately_suitable", 1),
        ("family_friendly_category", "family_friendly", "family_friendly", 1),
        ("family_friendly_category", "family_friendly", "less_suitable", 1),
        ("weight_class", None, "Giant (>45kg)", 1),
        ("weight_class", "Medium (10-25kg)", "Medium (10-25kg)", 1),
        ("weight_class", "Medium (10-25kg)", "Small (<10kg)", 1),
    ]


@pytest.mark.parametrize("copies", [1, 4000])
def test_breed_change_history(run, many_tasks, copies):
    redelivered_rows = [
        raw_row(1, "1", "a", name="Superseded"),
        raw_row(1, "1", "b"),
        raw_row(1, "2", name=" Breed 1\t"),
    ]
    rows = [*redelivered_rows, *(raw_row(None, load_id) for load_id in "123")] * copies
    rows += [raw_row(1, "3", name=None, origin="Breed 1"), raw_row(1, "4")]
    rows += [
        raw_row(2, load_id, temperament=text)
        for load_id, text in [("1", None), ("2", " "), ("2", " "), ("3", "Calm")]
    ]
    assert run("breed_change_history", breed_raw=rows) == [
        (1, 1, "1", "3", 2, "Breed 1", "Loyal, Calm", []),
        (1, 2, "3", "4", 1, None, "Loyal, Calm", ["name", "origin"]),
        (1, 3, "4", None, 1, "Breed 1", "Loyal, Calm", ["name", "origin"]),
        (2, 1, "1", "3", 2, "Breed 2", None, []),
        (2, 2, "3", None, 1, "Breed 2", "Calm", ["temperament"]),
    ]


def test_load_change_counts(run):
    # Load "10" sorts first as a string. Values are trimmed and compared case-sensitively; the highest row ID in a load is kept.
    records = [
        (1, "10", "a", "Rex"),
        (1, "8", "b", " Rex "),
        (1, "9", "c", "Rex"),
        (1, "9", "d", "REX"),
    ]
    records += [(2, "8", "e", "Fox"), (None, "7", "f", "Nobody")]
    rows = [raw_row(*ids, name=name) for *ids, name in records]
    assert run("load_change_counts", breed_raw=rows) == [
        ("10", 1, 0, 0, 1),
        ("8", 1, 0, 1, 2),
        ("9", 0, 1, 0, 2),
    ]


def test_daily_load_health(run):
    runs = [
        load_run("a", 1, 31, "error"),
        load_run("b", 2, 30, "success"),
        load_run("c", 2, 5, "Success"),
    ]
    rows = [raw_row(1, load_id) for load_id in "abbc"]
    assert run(
        "daily_load_health",
        load_runs=[*runs, load_run("d", 4, None, None)],
        breed_raw=rows,
    ) == [
        (date(2025, 1, 1), 1, 0, 1, 0, None),
        (date(2025, 1, 2), 2, 1, 0, 2, 0),
        (date(2025, 1, 3), 0, 0, 0, 0, 1),
        (date(2025, 1, 4), 1, 0, 0, 0, 2),
    ]


def test_load_metrics(run):
    rows = [
        raw_row(1, "a"),
        raw_row(1, "a"),
        raw_row(1, "a", "resent"),
        raw_row(None, "a"),
        raw_row(2, "unlogged"),
    ]
    runs = [load_run("a", 1, 12.5, "success"), load_run("open", 2, None, None)]
    assert run("load_metrics", breed_raw=rows, load_runs=runs) == [
        ("a", 4, 1, 1, 1, True, "success", 12.5),
        ("open", 0, 0, 0, 0, True, None, None),
        ("unlogged", 1, 1, 0, 0, False, None, None),
    ]


def test_keyword_match_report(run):
    # The breeds score 3, 3 - 1 and 3 + 3.
    temperaments = {
        1: "Unfriendly, friendly",
        2: "Friendly, Stubborn",
        3: "Friendly, Gentle",
        None: "Gentle",
    }
    rows = [
        raw_row(breed_id, temperament=text) for breed_id, text in temperaments.items()
    ]
    report = run("keyword_match_report", breed_raw=rows)
    assert len(report) == 41
    assert [row for row in report if any(row[2:])] == [
        ("friendly", 3, 3, 2, 1),
        ("gentle", 3, 1, 1, 0),
        ("stubborn", -1, 1, 0, 1),
    ]


def test_unscored_traits(run):
    temperaments = {
        1: "alert, ALERT, Unfriendly",
        2: "Alert, strong-willed",
        None: "Odd",
    }
    rows = [
        raw_row(breed_id, temperament=text) for breed_id, text in temperaments.items()
    ]
    assert run("unscored_traits", breed_raw=rows) == [
        ("Alert", 2, 1.5, 1),
        ("Strong-Willed", 1, 0.0, 1),
    ]


def test_payload_schema_drift(run):
    responses = [
        response(
            1,
            [
                {"id": 1, "weight": {"metric": "3"}, "gone": None, "hollow": {}},
                {"id": 10**20},
            ],
            load="9",
        ),
        response(2, [{"id": "x", "Tags": [{"deep": 1}]}, {"id": 2.5}], load="10"),
        response(3, [{"refused": True}], status=500),
    ]
    assert run("payload_schema_drift", api_responses=responses, breed_raw=[]) == [
        ("Tags", "array", 1, "10", "10", False),
        ("id", "number", 3, "10", "9", True),
        ("id", "string", 1, "10", "10", True),
        ("weight__metric", "string", 1, "9", "9", True),
    ]


def test_profile_raw_text(run):
    names = [None, "", "　\t", "\xa0Rex\n", "Rex", "Rex", "​rex"]
    rows = [raw_row(1, name=name) for name in names]
    profiles = {
        column: counts for column, *counts in run("profile_raw_text", breed_raw=rows)
    }
    assert (len(profiles), profiles["name"], profiles["origin"]) == (
        14,
        [1, 2, 1, 3, 2, 4],
        [7, 0, 0, 0, 0, None],
    )


def test_audit_range_formats(run):
    raw_ranges = [
        ("30 - 10", "9 Year"),
        (" 4 - 15", "8 years - 10 years"),
        ("NaN - 8", " "),
        ("9" * 20 + " - 1", None),
    ]
    rows = [
        raw_row(1, weight__metric=weight, life_span=life_span, height__metric=None)
        for weight, life_span in raw_ranges
    ]
    assert run("audit_range_formats", breed_raw=rows) == [
        ("life_span", "9 Year", 1, "9 Year", 0, 1, 0),
        ("life_span", "9 years - 9 years", 1, "8 years - 10 years", 0, 0, 0),
        ("weight__metric", "9 - 9", 3, "30 - 10", 1, 0, 1),
        ("weight__metric", "NaN - 9", 1, "NaN - 8", 1, 0, 0),
    ]


def test_check_relationships(run):
    assert run(
        "check_relationships",
        lineitem=[
            {"l_orderkey": order, "l_partkey": part}
            for order, part in [(0, 7), (1, 7), (2, None), (3, 0)]
        ],
        orders=[{"o_orderkey": order_key, "o_custkey": 0} for order_key in range(5)],
        part=[{"p_partkey": 0}],
        customer=[{"c_custkey": 0}, {"c_custkey": 1}],
        labels=[],
        documents=[],
        breed_raw=[raw_row(1, "1.50")],
        load_runs=[load_run("1.5", 1, 5, "success")],
    ) == [
        ("_dlt_load_id", 1, 1, 1, 1, 0, "fail"),
        ("doc_id", 0, 0, 0, 0, 0, "pass"),
        ("l_orderkey", 4, 0, 0, 5, 4, "pass"),
        ("l_partkey", 3, 2, 1, 1, 1, "fail"),
        ("o_custkey", 5, 0, 0, 2, 1, "warn"),
    ]


def test_store_fact_failures(run):
    rows = [
        raw_row(1, "1", life_span="90 years"),
        raw_row(1, "2", weight__metric=" 30 - 10 "),
    ]
    rows += [
        raw_row(None, "3", height__metric="9 - 120"),
        raw_row(2, weight__metric=None),
    ]
    assert run("store_fact_failures", breed_raw=rows) == [
        ("height_cm_min.between", None, 9.0, "9 - 120", "3"),
        ("weight_kg_avg.ge_min", 1, 20.0, "30 - 10", "2"),
        ("weight_kg_avg.le_max", 1, 20.0, "30 - 10", "2"),
    ]


def test_null_key_rows(run):
    rows = [
        raw_row(None, "10", "z", name=" "),
        *[raw_row(None, "9", "a", name=" Rex")] * 2,
        raw_row(1, "99"),
    ]
    assert run("null_key_rows", breed_raw=rows) == [
        ("a", "9", "Rex", 2, True),
        ("z", "10", None, 1, False),
    ]
