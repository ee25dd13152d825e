import json

import pytest

from sparkmart.cli import main
from tests.frames import collect_sorted_tuples
from tests.samples import raw_row, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_published_table_can_be_queried_with_sql(tmp_path, capsys):
    data_dir = write_tables(tmp_path, breed_raw=[raw_row(1, name=" Marsh Terrier ")])
    assert (
        main(
            [
                "build_dim_breed",
                data_dir,
                "--output",
                str(tmp_path),
                "--target",
                "prod",
                "--show",
                "0",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "sql",
                str(tmp_path / "prod"),
                "select upper(breed_name) as name from dim_breed",
            ]
        )
        == 0
    )
    assert "|MARSH TERRIER|" in capsys.readouterr().out


def test_passes_options_to_job_and_saves_result(spark, tmp_path):
    data_dir = write_tables(tmp_path, documents=[{"doc_id": 1, "text": "A Kennel"}])
    save_path = str(tmp_path / "saved")
    assert (
        main(
            [
                "score_documents",
                data_dir,
                "--keywords",
                '{"kennel": 7}',
                "--save",
                save_path,
            ]
        )
        == 0
    )
    assert collect_sorted_tuples(spark.read.parquet(save_path)) == [
        (1, 7, 0, 7, True, "high")
    ]


@pytest.mark.parametrize(
    ("job", "name", "status"),
    [
        ("validate_staging", "Named", 0),
        ("validate_staging", " ", 1),
        ("gate_release", " ", 1),
    ],
)
def test_failed_quality_checks_exit_with_status_one(tmp_path, job, name, status):
    assert (
        main([job, write_tables(tmp_path, breed_raw=[raw_row(1, name=name)])]) == status
    )


@pytest.mark.parametrize("archive", [[], ["--archive", ""]])
def test_missing_setting_is_reported_as_json_error(tiny_dir, tmp_path, capsys, archive):
    assert main(["ingest_outcomes", tiny_dir, "--output", str(tmp_path), *archive]) == 2
    assert not list(tmp_path.iterdir())
    assert json.loads(capsys.readouterr().out) == {
        "status": "error",
        "message": "missing required setting: archive",
    }
