"""Test the warehouse state after initial runs and reruns of the build and publish jobs."""

import json

import pytest

from sparkmart.cli import main, sql
from sparkmart.models.marts import MARTS
from sparkmart.models.release import (
    read_current_views,
    derive_models,
    read_stored_models,
)
from sparkmart.models.staging import build_staging
from sparkmart.plans.build import repairs
from sparkmart.plans.build.increments import (
    gate_incremental_refresh,
    merge_new_loads,
    refresh_marts_incrementally,
)
from sparkmart.plans.build.models import (
    build_dim_breed,
    rebuild_models,
    stage_as_of_date,
)
from sparkmart.plans.build.releases import (
    daily_refresh,
    gate_release,
    publish_with_quarantine,
)
from sparkmart.plans.build.repairs import find_stale_marts, retract_failed_loads
from sparkmart.plans.checks.models import validate_published_target, validate_staging
from sparkmart.plans.history import changes
from sparkmart.sources.warehouse import Warehouse, open_dataset, open_target
from tests.frames import make_input_df, has_same_rows, collect_sorted_tuples
from tests.samples import raw_row, response, write_tables

VALID_BREEDS = [raw_row(breed_id) for breed_id in range(60)]


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


def assert_built_from(spark, output: str, rows: list[dict]) -> None:
    expected_models = derive_models(
        build_staging(make_input_df(spark, "breed_raw", rows))
    )
    for name, stored_df in read_stored_models(
        open_target(spark, output).draft()
    ).items():
        assert has_same_rows(stored_df, expected_models[name]), name


def test_daily_refresh_publishes_valid_data_and_is_idempotent(spark, tmp_path, output):
    responses = [
        response(1, [{"id": 60, "name": "Newcomer", "temperament": "Merry"}]),
        response(2, {"id": 61}),
    ]
    data_dir = write_tables(tmp_path, breed_raw=VALID_BREEDS, api_responses=responses)
    for _ in range(2):
        assert collect_sorted_tuples(
            daily_refresh(spark, data_dir, output, "prod")
        ) == [
            ("dim_breed", 61, 13, 0, 0, True),
            ("dim_temperaments", 121, 9, 0, 0, True),
            ("fact_breed_metrics", 61, 23, 0, 0, True),
            ("raw", 61, 0, 0, 0, True),
            ("scores", 61, 29, 0, 0, True),
            ("staging", 61, 3, 0, 0, True),
        ]
    assert open_target(spark, output, "prod").read("dim_breed").count() == 61
    assert "dim_breed" not in open_target(spark, output, "dev")
    assert collect_sorted_tuples(
        open_target(spark, output, "prod")
        .read("catalog")
        .select("row_count")
        .distinct()
    ) == [(61,), (121,)]


def test_gate_publishes_on_warnings_and_keeps_previous_release_on_failures(
    spark, tmp_path, output, caplog
):
    null_temperament_rows = [
        raw_row(breed_id, temperament=None) for breed_id in range(60, 80)
    ]
    warning_df = gate_release(
        spark,
        write_tables(
            tmp_path / "warned", breed_raw=VALID_BREEDS + null_temperament_rows
        ),
        output,
    )
    assert ("all", 77, 76, 0, 1, "WARNING", True) in collect_sorted_tuples(warning_df)

    rows_with_height_outlier = [*VALID_BREEDS, raw_row(99, height__metric="90 - 130")]
    blocked_df = gate_release(
        spark,
        write_tables(tmp_path / "blocked", breed_raw=rows_with_height_outlier),
        output,
    )
    assert ("all", 77, 76, 1, 0, "ERROR", False) in collect_sorted_tuples(blocked_df)
    log_events = [
        json.loads(entry.message)
        for entry in caplog.records
        if entry.name == "sparkmart.quality.report"
    ]
    assert [
        (event["severity"], event["summary"]["failed"]) for event in log_events
    ] == [("WARNING", 0), ("ERROR", 1)]
    warehouse = open_target(spark, output)
    assert (
        warehouse.read("dim_breed").count()
        == warehouse.read("fact_breed_metrics").count()
        == 80
    )
    failures_df = warehouse.read("fact_breed_metrics_failures")
    assert collect_sorted_tuples(failures_df, "test_id", "breed_id") == [
        ("height_cm_max.between", 99)
    ]
    assert warehouse.read("test_results").filter("status = 'fail'").count() == 1


def test_initial_refresh_needs_no_history_and_skipped_tests_do_not_block(
    spark, tmp_path
):
    responses = [response(1, [{"id": 1, "name": "Newcomer", "temperament": "Merry"}])]
    summary = daily_refresh(
        spark,
        write_tables(tmp_path, api_responses=responses),
        skip=["*.table.row_count"],
    ).collect()
    assert (
        all(row.published and row.row_count == 1 for row in summary)
        and sum(row.tests for row in summary) == 73
    )


def test_select_runs_only_matching_model_tests(spark, awkward_dir):
    results_df = validate_staging(spark, awkward_dir, select="breed_id.*")
    assert collect_sorted_tuples(results_df, "test_id", "status") == [
        ("breed_id.not_null", "fail"),
        ("breed_id.unique", "pass"),
    ]
    with pytest.raises(ValueError, match="no test of staging"):
        validate_staging(spark, awkward_dir, select="bread_id.*")


def test_interrupted_rebuild_is_atomic_and_can_be_retried(
    spark, tmp_path, output, crash_once
):
    rebuild_models(
        spark, write_tables(tmp_path / "old", breed_raw=[raw_row(1)]), output
    )
    new_data_dir = write_tables(tmp_path / "new", breed_raw=[raw_row(2)])
    crash_once(Warehouse, "publish")
    with pytest.raises(InterruptedError):
        rebuild_models(spark, new_data_dir, output)
    assert collect_sorted_tuples(
        open_target(spark, output).read("dim_breed"), "breed_id"
    ) == [(1,)]
    rebuild_models(spark, new_data_dir, output)
    assert collect_sorted_tuples(
        open_target(spark, output).read("dim_breed"), "breed_id"
    ) == [(2,)]
    assert collect_sorted_tuples(
        spark.sql("select breed_id from dev_staging join dev_scores using (breed_id)")
    ) == [(2,)]


def test_every_breed_is_either_published_or_quarantined(spark, awkward_dir, output):
    results = publish_with_quarantine(spark, awkward_dir, output).collect()
    warehouse = open_target(spark, output)
    ids = {
        name: {row.breed_id for row in warehouse.read(name).collect()}
        for name in (*MARTS, "quarantine")
    }
    assert (
        ids["dim_breed"]
        == ids["fact_breed_metrics"]
        == {row.breed_id for row in results if row.published}
    )
    assert set() < ids["dim_temperaments"] <= ids["dim_breed"]
    assert ids["quarantine"] == {row.breed_id for row in results if row.reasons}


@pytest.fixture
def increments(tmp_path) -> tuple[list[dict], str, str]:
    """Return all rows, a directory with history and incoming loads, and one with only the incoming loads."""
    history = [raw_row(breed_id, load="2") for breed_id in (None, 1, 2, 3)]
    null_fields = {"weight__metric": None, "height__metric": None, "temperament": None}
    incoming = [
        raw_row(breed_id, load_id, **null_fields)
        for breed_id, load_id in [(None, "3"), (1, "3"), (2, "1"), (4, "1")]
    ]
    full_dir = write_tables(
        tmp_path / "both", breed_raw=history, breed_incoming=incoming
    )
    return (
        history + incoming,
        full_dir,
        write_tables(tmp_path / "alone", breed_incoming=incoming),
    )


def test_merge_rerun_is_idempotent_and_needs_no_history(spark, increments, output):
    _, full_dir, incoming_dir = increments
    merged_df = merge_new_loads(spark, full_dir, output)
    expected_actions = [
        (None, "updated"),
        (1, "updated"),
        (2, "kept"),
        (3, "kept"),
        (4, "inserted"),
    ]
    assert collect_sorted_tuples(merged_df, "breed_id", "action") == expected_actions
    rerun_df = merge_new_loads(spark, incoming_dir, output)
    assert has_same_rows(merged_df.drop("action"), rerun_df.filter("action = 'kept'"))


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, increments, output
):
    rows, *data_dirs = increments
    for data_dir in data_dirs:
        refresh_marts_incrementally(spark, data_dir, output)
        assert_built_from(spark, output, rows)


@pytest.mark.parametrize("other_job", [build_dim_breed, publish_with_quarantine])
def test_incremental_refresh_restores_marts_overwritten_by_another_job(
    spark, increments, output, other_job
):
    rows, full_dir, _ = increments
    for job in (refresh_marts_incrementally, other_job, refresh_marts_incrementally):
        job(spark, full_dir, output)
    assert_built_from(spark, output, rows)


def test_blocked_refresh_leaves_models_unchanged_and_can_be_published_later(
    spark, increments, output
):
    rows, full_dir, incoming_dir = increments
    rebuild_models(spark, full_dir, output)
    assert main(["gate_incremental_refresh", incoming_dir, "--output", output]) == 1
    assert_built_from(spark, output, rows[:4])
    assert collect_sorted_tuples(
        open_target(spark, output).read("scores_failures"), "test_id"
    ) == [("breed_id.not_null",)]
    for _ in range(2):
        summary_df = gate_incremental_refresh(
            spark, incoming_dir, output, select=["breed_id.unique"], skip=["scores.*"]
        )
        assert {
            ("staging", 1, 0, 0, 0, True, 5, 5),
            ("scores", 0, 0, 0, 0, True, 5, 5),
        } < set(collect_sorted_tuples(summary_df))
    assert_built_from(spark, output, rows)


def test_mart_corrupted_after_release_fails_validation(spark, tmp_path, output):
    rebuild_models(
        spark, write_tables(tmp_path, breed_raw=VALID_BREEDS), output, "prod"
    )
    (tmp_path / "breed_raw.parquet").unlink()
    assert main(["validate_published_target", output, "--target", "prod"]) == 0
    prod = open_target(spark, output, "prod")
    prod.replace("dim_breed", prod.read("dim_breed").filter("breed_id != 7"))
    assert collect_sorted_tuples(
        validate_published_target(spark, output, "prod")
        .filter("status != 'pass'")
        .drop("severity")
    ) == [
        ("dim_breed", "table.equal_rowcount", 1, "fail"),
        ("dim_temperaments", "breed_id.relationships", 2, "fail"),
        ("fact_breed_metrics", "breed_id.relationships", 1, "fail"),
        ("fact_breed_metrics", "table.equal_rowcount", 1, "fail"),
    ]
    assert main(["validate_fact_metrics", prod.folder]) == 1
    assert main(["validate_published_target", output, "--target", "dev"]) == 2


def test_views_reflect_raw_updates_in_new_session_and_expose_stale_marts(
    spark, tmp_path, output
):
    history = [raw_row(breed_id) for breed_id in range(4)]
    rebuild_models(spark, write_tables(tmp_path, breed_raw=history), output)
    updates = [
        {"name": " Breed 0 "},
        {"life_span": "9 years"},
        {"temperament": "calm, loyal"},
    ]
    updates += [{"temperament": "Loyal, Calm, Calm"}, {"temperament": None}]
    write_tables(
        tmp_path,
        breed_raw=history
        + [raw_row(breed_id, "2", **fields) for breed_id, fields in enumerate(updates)],
    )

    from_clause = (
        "staging join scores using (breed_id) left join dim_breed using (breed_id)"
    )
    counts_df = sql(
        spark.newSession(),
        f"{output}/dev",
        f"select count(*), count(weight_class) from {from_clause}",
    )
    assert collect_sorted_tuples(counts_df) == [(5, 4)]
    assert collect_sorted_tuples(find_stale_marts(spark, output)) == [
        (1, "Breed 1", "2", False, 4, 4, ["fact_breed_metrics"]),
        (3, "Breed 3", "2", False, 4, 4, ["dim_temperaments"]),
        (4, "Breed 4", "2", True, 0, None, ["dim_breed", "fact_breed_metrics"]),
    ]


def test_views_keep_incremental_rows_and_drop_rows_deleted_from_raw(
    spark, tmp_path, increments, output
):
    rows, full_dir, _ = increments
    refresh_marts_incrementally(spark, full_dir, output)
    write_tables(tmp_path / "both", breed_raw=[*rows[:2], raw_row(2, load="0")])
    versions_df = sql(
        spark.newSession(),
        f"{output}/dev",
        "select breed_id, _dlt_load_id from staging",
    )
    assert collect_sorted_tuples(versions_df) == [
        (None, "3"),
        (1, "3"),
        (2, "0"),
        (4, "1"),
    ]


def test_stored_row_wins_ties_but_is_superseded_by_newer_raw_row(
    spark, tmp_path, output
):
    null_lineage = {"_dlt_load_id": None, "_dlt_id": None}
    history = [
        raw_row(None, name="Built"),
        raw_row(1, name=None),
        raw_row(2, name="Built") | null_lineage,
        raw_row(3),
    ]
    incoming = [raw_row(breed_id, "5", name="Increment") for breed_id in (4, 5, 6, 7)]
    refresh_marts_incrementally(
        spark,
        write_tables(tmp_path, breed_raw=history, breed_incoming=incoming),
        output,
    )

    tied_rows = [*history[:3], incoming[0]]
    rewritten_rows = [
        row | {"name": "Raw", "temperament": "Fierce"}
        for row in (*tied_rows, raw_row(5, "4"), raw_row(6, "6"))
    ]
    write_tables(tmp_path, breed_raw=rewritten_rows * 2)
    scores_df = read_current_views(open_target(spark, output).draft())["scores"]
    assert collect_sorted_tuples(
        scores_df, "breed_id", "breed_name", "family_friendly_score"
    ) == [
        *((None, "Built", 0), (1, None, 4), (2, "Built", 4)),
        *(
            (4, "Increment", 4),
            (5, "Increment", 4),
            (6, "Raw", -3),
            (7, "Increment", 4),
        ),
    ]


def test_missing_duplicate_and_modified_mart_rows_are_stale_without_new_loads(
    spark, tmp_path, output
):
    history = [raw_row(breed_id) for breed_id in (None, 1, 2, 3, 4, 5, 5)] + [
        raw_row(6, name=None, temperament=None)
    ]
    rebuild_models(spark, write_tables(tmp_path, breed_raw=history), output)
    with open_target(spark, output).draft() as draft:
        dim_df, fact_df, bridge_df = map(draft.read, MARTS)
        modified_df = dim_df.filter("breed_id = 3").replace(
            4, None, "family_friendly_score"
        )
        duplicates_df = dim_df.filter("breed_id = 2 or breed_id is null")
        draft.replace(
            "dim_breed",
            dim_df.filter("breed_id not in (1, 3)")
            .union(duplicates_df)
            .union(modified_df),
        )
        draft.replace(
            "fact_breed_metrics", fact_df.union(fact_df.filter("breed_id = 4"))
        )
        draft.replace("dim_temperaments", bridge_df.filter("breed_id != 3"))
    assert collect_sorted_tuples(
        find_stale_marts(spark, output).drop("breed_name", "_dlt_load_id")
    ) == [
        (1, True, 4, None, ["dim_breed"]),
        (2, False, 4, 4, ["dim_breed"]),
        (2, False, 4, 4, ["dim_breed"]),
        (3, False, 4, None, ["dim_breed", "dim_temperaments"]),
        (4, False, 4, 4, ["fact_breed_metrics"]),
    ]
    write_tables(tmp_path, breed_raw=[])
    assert find_stale_marts(spark, output).isEmpty()


def test_interrupted_retraction_completes_on_retry_and_is_idempotent(
    spark, tmp_path, output, crash_once
):
    valid_rows = [
        raw_row(None, "1"),
        raw_row(1, "1"),
        raw_row(3, "3"),
        raw_row(4, "2.0"),
    ]
    failed_load_rows = [
        raw_row(breed_id, "2", temperament="Fierce") for breed_id in (None, 1, 1, 2, 3)
    ]
    data_dir = write_tables(tmp_path, breed_raw=valid_rows + failed_load_rows)
    crash_once(repairs, "replace_breeds")
    with pytest.raises(InterruptedError):
        retract_failed_loads(spark, data_dir, output, loads=["2"])
    for _ in range(2):
        assert collect_sorted_tuples(
            retract_failed_loads(spark, data_dir, output, loads=["2"])
        ) == [
            (None, 1, "reverted", "1", "Breed None", None, 22.0, 2),
            (1, 2, "reverted", "1", "Breed 1", 4, 22.0, 2),
            (2, 1, "removed", None, None, None, None, 0),
            (3, 1, "kept", "3", "Breed 3", 4, 22.0, 2),
        ]
    assert has_same_rows(
        open_dataset(spark, output).read("breed_raw"),
        make_input_df(spark, "breed_raw", valid_rows),
    )
    assert_built_from(spark, output, valid_rows)


def test_as_of_staging_includes_only_completed_loads(spark, awkward_dir):
    assert stage_as_of_date(spark, awkward_dir, "2025-02-26T01:00:00+01:00").isEmpty()
    assert not stage_as_of_date(spark, awkward_dir, "2025-02-26T00:00:01").isEmpty()


def test_compaction_is_idempotent(spark, awkward_dir):
    compacted_df = changes.compact_raw_history(spark, awkward_dir)
    assert has_same_rows(compacted_df, changes.without_resent_rows(compacted_df))


def test_value_moved_to_null_column_is_detected_as_staging_change(spark):
    name_row = raw_row(1, name="Toy")
    group_row = raw_row(1, name=None, breed_group="Toy")
    assert not changes.has_same_current_rows(
        *(make_input_df(spark, "breed_raw", [row]) for row in (name_row, group_row))
    )


def test_compaction_that_would_change_staging_is_not_published(
    spark, awkward_dir, output, monkeypatch
):
    monkeypatch.setattr(
        changes, "without_resent_rows", lambda raw_df: raw_df.filter("id is not null")
    )
    with pytest.raises(RuntimeError, match="would change the staging model"):
        changes.compact_raw_history(spark, awkward_dir, output)
    assert "breed_raw_compacted" not in open_dataset(spark, output)
