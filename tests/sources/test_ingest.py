"""Ingestion tests. All API responses are synthetic, including the malformed ones."""

import json
import logging
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from sparkmart.plans.build.models import stage_breeds
from sparkmart.plans.ingest.archives import (
    archive_retention,
    audit_archive,
    restore_from_archive,
)
from sparkmart.plans.ingest.evolution import (
    append_evolving_load,
    load_list_tables,
    load_profile_tables,
)
from sparkmart.plans.ingest.responses import (
    ingest_outcomes,
    ingest_saved_responses,
    rehearse_ingest,
    resume_ingest,
)
from sparkmart.session import DUPLICATE_JSON_KEY_SETTINGS
from sparkmart.sources.loader import RAW_TABLE, REJECTED_RESPONSES, Loader
from sparkmart.sources.tables import LOAD_ID, ROW_ID
from sparkmart.sources.warehouse import Warehouse
from tests.frames import make_input_df, has_same_rows, collect_sorted_tuples
from tests.samples import raw_row, response, write_tables


@pytest.fixture
def loader(spark, tmp_path):
    return Loader(spark, str(tmp_path / "out"), str(tmp_path / "archive"))


@pytest.fixture
def responses(spark):
    return lambda *rows: make_input_df(spark, "api_responses", rows)


def read_archive_files(loader: Loader) -> dict[Path, str]:
    return {
        path: path.read_text(encoding="utf-8")
        for path in Path(loader.archive_folder).glob("*/part-*")
    }


def read_archived_lines(loader: Loader) -> list[dict]:
    lines = (
        line
        for text in read_archive_files(loader).values()
        for line in text.splitlines()
    )
    return [json.loads(line, parse_float=str) for line in lines]


def test_archive_is_lossless_and_partitioned_by_run_timestamp(loader, responses):
    body = '[\n {"id": 1, "extra": {"x": [1.10, null]}, "text": "a\\nb", "big": 123456789012345678901234567890}\r\n]'
    loader.ingest(
        responses(
            response(1, body, run_at=datetime(2025, 1, 31, 2, 0, 5, 900_000)),
            response(2, "{}"),
        )
    )
    assert [line["records"] for line in read_archived_lines(loader)] == [
        json.loads(body, parse_float=str)
    ]
    assert {path.parent.name for path in read_archive_files(loader)} == {
        "archive_name=raw_20250131T020005Z"
    }


def test_rerun_appends_only_new_responses_without_overwriting(
    loader, responses, caplog
):
    first = response(1, [{"id": 1}, {"id": 1}])
    second = response(2, [{"id": 2}])
    loader.ingest(responses(first))
    initial_files = read_archive_files(loader)
    with caplog.at_level(logging.INFO, "sparkmart"):
        loader.ingest(responses(first, second))
    assert "fetched 1 records, loaded 1" in caplog.text
    assert collect_sorted_tuples(loader.raw_table(), "id", ROW_ID) == [
        (1, "1-0"),
        (1, "1-1"),
        (2, "2-0"),
    ]
    assert (
        initial_files.items() < read_archive_files(loader).items()
        and len(read_archived_lines(loader)) == 2
    )


def test_retry_after_crash_between_archive_and_load_ingests_exactly_once(
    loader, responses, crash_once
):
    responses_df = responses(response(1, [{"id": 1}]))
    crash_once(Warehouse, "publish")
    with pytest.raises(InterruptedError):
        loader.ingest(responses_df)
    assert len(read_archived_lines(loader)) == 1 and RAW_TABLE not in loader.warehouse
    loader.ingest(responses_df)
    assert len(read_archived_lines(loader)) == 1 and loader.raw_table().count() == 1


def test_catch_up_skips_old_loads_and_resumes_partial_load(spark, loader, responses):
    loader.start_from(make_input_df(spark, "breed_raw", [raw_row(0, load="1")]))
    pages = [response(i, [{"id": i}], load_id) for i, load_id in enumerate("1223", 1)]
    assert loader.catch_up(responses(*pages[:2])) == (1, 1)
    assert loader.catch_up(responses(*pages)) == (2, 2)
    assert loader.catch_up(responses(*pages)) == (0, 0)
    assert collect_sorted_tuples(loader.raw_table(), LOAD_ID, "id") == [
        ("1", 0),
        ("2", 2),
        ("2", 3),
        ("3", 4),
    ]


@pytest.mark.parametrize("setting", ["archive", "dataset"])
def test_missing_setting_raises_before_writing(spark, tiny_dir, tmp_path, setting):
    with pytest.raises(ValueError, match=f"missing required setting: {setting}"):
        ingest_outcomes(
            spark,
            tiny_dir,
            str(tmp_path),
            **{"archive": str(tmp_path / "archive"), setting: ""},
        )
    assert not list(tmp_path.iterdir())


def test_raw_and_rejected_tables_default_to_archive_location(spark, tmp_path):
    deeply_nested_body = "[" + '{"a":' * 1001 + "1" + "}" * 1001 + "]"
    data_dir = write_tables(
        tmp_path / "in",
        api_responses=[response(1, [{"id": 1}]), response(2, deeply_nested_body)],
    )
    ingest_outcomes(spark, data_dir, archive=str(tmp_path / "bucket"))
    warehouse = Warehouse(spark, str(tmp_path / "bucket" / "raw"))
    assert collect_sorted_tuples(warehouse.read(RAW_TABLE), "id") == [(1,)]
    assert collect_sorted_tuples(
        warehouse.read(REJECTED_RESPONSES), "response_id", "body"
    ) == [(2, deeply_nested_body)]


@pytest.mark.parametrize(
    ("setting", "reason"), [(None, None), ("false", "invalid_json")]
)
def test_preserves_duplicate_json_key_setting_of_caller_session(
    spark, tmp_path, setting, reason
):
    (conf_key,), caller_session = DUPLICATE_JSON_KEY_SETTINGS, spark.newSession()
    if setting:
        caller_session.conf.set(conf_key, setting)
    outcomes_df = rehearse_ingest(
        caller_session,
        write_tables(tmp_path, api_responses=[response(1, '[{"id": 1, "id": 2}]')]),
    )
    assert (caller_session.conf.get(conf_key, None), outcomes_df.first().reason) == (
        setting,
        reason,
    )


def test_backlog_can_be_loaded_across_multiple_runs(spark, tmp_path):
    pages = [response(i, [{"id": i}], load_id) for i, load_id in enumerate("123")]
    data_dir = write_tables(tmp_path, breed_raw=[], api_responses=pages)
    assert [
        resume_ingest(spark, data_dir, str(tmp_path / "out"), max_loads=2).count()
        for _ in range(3)
    ] == [2, 3, 3]


def test_successful_responses_are_written_to_configured_prefix_and_dataset(
    spark, tmp_path
):
    response_rows = [response(1, [{"id": 1}]), response(2, [{"id": 2}], status=500)]
    data_dir = write_tables(tmp_path / "in", api_responses=response_rows)
    settings = {
        "output": str(tmp_path / "out"),
        "archive": str(tmp_path / "bucket"),
        "prefix": "p",
        "dataset": "d",
    }
    assert collect_sorted_tuples(
        ingest_outcomes(spark, data_dir, **settings), "code", "reason"
    ) == [(200, None), (500, "http_error")]
    assert len(list(tmp_path.glob("bucket/p/*/part-*"))) == 1
    assert collect_sorted_tuples(
        Warehouse(spark, str(tmp_path / "out" / "d")).read(RAW_TABLE), "id"
    ) == [(1,)]


@pytest.mark.parametrize(
    ("job", "sizes"), [(append_evolving_load, [3, 3, 4]), (load_list_tables, [2, 2, 3])]
)
def test_skips_previously_appended_records(spark, tmp_path, job, sizes):
    first_row, late_row = (
        raw_row(breed_id, load="2", alt_names=["Other"]) for breed_id in (2, 3)
    )
    for incoming, expected_count in zip(
        [[first_row, first_row], [first_row, first_row], [first_row, late_row]], sizes
    ):
        data_dir = write_tables(
            tmp_path, breed_raw=[raw_row(1)], breed_incoming=incoming
        )
        assert job(spark, data_dir, str(tmp_path / "out")).count() == expected_count


@pytest.mark.parametrize("job", [load_list_tables, load_profile_tables])
def test_child_rows_have_unique_ids_and_exactly_one_parent(
    spark, awkward_dir, tmp_path, job
):
    job(spark, awkward_dir, str(tmp_path))
    draft = Warehouse(spark, str(tmp_path / "flat")).draft()
    rows = [row for table in draft.tables for row in draft.read(table).collect()]
    row_ids = {row.row_id for row in rows}
    assert len(row_ids) == len(rows)
    assert set() < {row.parent_id for row in rows if "parent_id" in row} <= row_ids


def test_restores_raw_table_from_archive(spark, loader, responses):
    loader.ingest(
        responses(
            response(1, [{"id": 1, "name": " é\n"}, {"id": "2"}]), response(2, [])
        )
    )
    assert has_same_rows(
        restore_from_archive(spark, loader.archive_folder), loader.raw_table()
    )


def test_old_archives_can_expire_only_if_all_records_are_stored(
    spark, loader, responses, tmp_path
):
    today = datetime(2025, 5, 1)
    records = [{"id": 1, "name": "Rex"}, {"id": 2}]
    response_rows = [
        response(age, records, f"load{age}", run_at=today - timedelta(age))
        for age in range(89, 93)
    ]
    loader.ingest(responses(*response_rows))
    missing_ids = {"89-0", "89-1", "90-1"}
    overrides = {"91-0": {"name": "REX"}}
    rows = [
        row.asDict() | overrides.get(row[ROW_ID], {})
        for row in loader.raw_table().collect()
    ]
    stored_rows = [
        *(row for row in rows if row[ROW_ID] not in missing_ids),
        raw_row(3, "load92"),
    ]
    data_dir = write_tables(tmp_path, breed_raw=stored_rows)

    retention_df = archive_retention(
        spark, data_dir, loader.archive_folder, as_of="2025-05-01"
    )
    assert collect_sorted_tuples(
        retention_df, "age_days", "missing_records", "verdict"
    ) == [
        (89, 2, "keep"),
        (90, 1, "only_copy"),
        (91, 1, "only_copy"),
        (92, 0, "expire"),
    ]
    assert collect_sorted_tuples(
        audit_archive(spark, data_dir, loader.archive_folder)
    ) == [
        ("load89", 0, 0, 0, 2),
        ("load90", 1, 0, 0, 1),
        ("load91", 1, 1, 0, 0),
        ("load92", 2, 0, 1, 0),
    ]


def test_downstream_jobs_can_read_stored_raw_table(spark, loader, responses):
    loader.ingest(responses(response(1, [{"id": 1, "weight": {"metric": "3 - 5"}}])))
    assert collect_sorted_tuples(
        stage_breeds(spark, loader.warehouse.folder), "breed_id", "weight_kg_max"
    ) == [(1, 5)]


def test_landing_files_are_loaded_once_and_must_be_json_arrays(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "out"
    landing_dir.mkdir()
    (landing_dir / "list.json").write_text('[\n{"id": 1, "name": "Marsh Terrier"}\n]')
    (landing_dir / "object.json").write_text('{"id": 2}')
    for _ in range(2):
        outcomes_df = ingest_saved_responses(spark, str(landing_dir), str(output_dir))
        assert collect_sorted_tuples(outcomes_df, "reason", "records") == [
            (None, 1),
            ("not_a_list", 0),
        ]
    raw_df = Warehouse(spark, str(output_dir / "raw")).read(RAW_TABLE)
    assert collect_sorted_tuples(raw_df, "id", "name", "weight__metric") == [
        (1, "Marsh Terrier", None)
    ]
