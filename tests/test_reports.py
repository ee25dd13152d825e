import json
from datetime import datetime

from sparkmart.plans.monitoring.data_tests import report_test_runs
from tests.samples import write_tables


def test_writes_one_json_record_per_run_with_failed_tests(spark, tmp_path):
    failure = {
        "unique_id": "names",
        "status": "fail",
        "execution_time": 0.5,
        "failures": 3,
        "message": "3 repeats",
    }
    results_by_run = {1: [failure, {"unique_id": "keys", "status": "pass"}], 2: None}
    runs = [
        {
            "run_id": run_id,
            "deployment_id": 1,
            "finished_at": datetime(2025, 1, 1),
            "results": results,
        }
        for run_id, results in results_by_run.items()
    ]
    for num_runs in (1, 2):
        report_test_runs(
            spark, write_tables(tmp_path, test_runs=runs[:num_runs]), str(tmp_path)
        )

    lines = (
        line
        for path in tmp_path.glob("test_reports/*.json")
        for line in path.read_text().splitlines()
    )
    failed_report, no_results_report = sorted(
        map(json.loads, lines), key=lambda record: record["run_id"]
    )
    assert (failed_report["level"], failed_report["failed_tests"]) == (
        "ERROR",
        [failure],
    )
    assert failed_report["summary"] == {
        "total_tests": 2,
        "passed": 1,
        "failed": 1,
        "warnings": 0,
    }
    assert (
        no_results_report["level"] == "WARNING" and "summary" not in no_results_report
    )
