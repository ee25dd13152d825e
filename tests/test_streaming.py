"""Every stream ends at its specified result, even if it crashes and more files arrive later."""

import os
import shutil
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sparkmart.sources.archive import read_archives
from sparkmart.sources.loader import REJECTED_RESPONSES
from sparkmart.sources.warehouse import Warehouse
from sparkmart.streaming.breeds import (
    stream_current_breeds,
    stream_load_checks,
    stream_trait_counts,
)
from sparkmart.streaming.logs import stream_failure_alerts, stream_hourly_errors
from sparkmart.streaming.responses import stream_ingest_responses
from tests.comparison import assert_matches_specification
from tests.frames import collect_sorted_tuples
from tests.samples import raw_row, response, write_file, write_tables

SOURCES = {
    stream_current_breeds: "breed_raw",
    stream_trait_counts: "breed_raw",
    stream_load_checks: "breed_raw",
    stream_hourly_errors: "service_logs",
    stream_failure_alerts: "service_logs",
    stream_ingest_responses: "api_responses",
}


@pytest.mark.parametrize("job", SOURCES)
def test_a_batch_that_is_run_again_counts_once_and_so_does_an_old_file(
    spark, awkward_dir, tmp_path, crash_once, job
):
    table = SOURCES[job]
    data_dir = tmp_path / "in"
    output = str(tmp_path / "out")
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet").to_pylist()

    def deliver(number: int) -> None:
        write_file(
            data_dir / f"{table}.parquet" / f"{number}.parquet", table, rows[number::3]
        )

    deliver(0)
    deliver(1)
    crash_once(Warehouse, "publish", after_call=True)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job(spark, str(data_dir), output)
    deliver(2)
    month_ago = time.time() - 30 * 86_400
    os.utime(data_dir / f"{table}.parquet" / "2.parquet", (month_ago, month_ago))
    assert_matches_specification(
        job(spark, str(data_dir), output), str(data_dir), job.__name__
    )


def test_a_fresh_checkpoint_over_old_tables_is_an_error(spark, tmp_path):
    write_file(tmp_path / "breed_raw.parquet" / "1.parquet", "breed_raw", [raw_row(1)])
    stream_current_breeds(spark, str(tmp_path), str(tmp_path / "out"))
    shutil.copytree(
        tmp_path / "out", tmp_path / "copy", ignore=shutil.ignore_patterns("_streams")
    )
    write_file(tmp_path / "breed_raw.parquet" / "2.parquet", "breed_raw", [raw_row(2)])
    for _ in range(2):
        with pytest.raises(
            StreamingQueryException, match="doesn't belong to the tables"
        ):
            stream_current_breeds(
                spark, str(tmp_path), str(tmp_path / "copy"), batches=1
            )


@pytest.mark.parametrize(("wanted", "stores"), [(None, 20), (3, 3)])
def test_state_stores_follow_the_input_unless_their_number_is_given(
    spark, tmp_path, monkeypatch, wanted, stores
):
    data_dir = write_tables(tmp_path, breed_raw=[raw_row(1)])
    size = (tmp_path / "breed_raw.parquet").stat().st_size
    monkeypatch.setattr(
        "sparkmart.streaming.batches.INPUT_BYTES_PER_STATE_STORE", size / 19.5
    )
    stream_load_checks(
        spark, data_dir, str(tmp_path / "out"), batches=1, state_stores=wanted
    )
    assert (
        len(list(tmp_path.glob("out/dev/_streams/load_checks/state/0/[0-9]*")))
        == stores
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_a_lost_trait_is_taken_back_and_a_late_row_changes_nothing(spark, tmp_path):
    arrivals = [("2", "Friendly, Alert"), ("3", "alert"), ("1", "Calm")]
    counts = []
    for load, temperament in arrivals:
        row = raw_row(1, load, temperament=temperament)
        write_file(
            tmp_path / "breed_raw.parquet" / f"{load}.parquet", "breed_raw", [row]
        )
        counts.append(
            collect_sorted_tuples(
                stream_trait_counts(spark, str(tmp_path), str(tmp_path / "out"))
            )
        )
    assert counts == [
        [("Alert", 1, 1), ("Friendly", 1, 1)],
        [("Alert", 1, 0)],
        [("Alert", 1, 0)],
    ]


def test_a_table_file_that_has_grown_adds_only_its_new_responses(spark, tmp_path):
    fetched = [response(1, [{"id": 1}]), response(2, {}), response(3, [{}, {"id": 1}])]
    for known in (2, 3):
        data_dir = write_tables(tmp_path, api_responses=fetched[:known])
        loads = stream_ingest_responses(
            spark, data_dir, str(tmp_path / "out"), str(tmp_path / "archive"), batches=1
        )
    assert collect_sorted_tuples(loads) == [("2.5", 2, 1, 3, 1, 1)]
    assert collect_sorted_tuples(
        read_archives(spark, str(tmp_path / "archive" / "breeds")), "response_id"
    ) == [(1,), (3,)]
    rejected = Warehouse(spark, str(tmp_path / "out" / "raw")).read(REJECTED_RESPONSES)
    assert collect_sorted_tuples(rejected, "response_id", "body", "reason") == [
        (2, "{}", "not_a_list")
    ]
