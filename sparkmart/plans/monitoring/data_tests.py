"""Analyze the result files of past data test runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from sparkmart.filesystem import FileSystem
from sparkmart.functions.bands import is_finite
from sparkmart.operators.sketches import approx_percentiles
from sparkmart.operators.streaks import failure_streaks
from sparkmart.quality.report import log_level
from sparkmart.scratch import resolve_output_dir
from sparkmart.sources.tables import read_table

_MESSAGE = """
    if(total_tests is null,
        'no result file; the tests may not have run',
        format_string('%d of %d tests passed, %d failed, %d warned', passed, total_tests, failed, warnings))"""


def report_test_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize each test run with counts, a log level and an exit code, and append a JSON record to ``test_reports``.

    Only the ``fail`` and ``warn`` statuses raise the log level. A missing result file is reported as a warning.
    """
    reports = (
        read_table(spark, data_dir, "test_runs")
        .selectExpr(
            "*",
            "bigint(array_size(results)) as total_tests",
            "bigint(array_size(filter(results, test -> test.status = 'pass'))) as passed",
            "filter(results, test -> test.status = 'fail') as failed_tests",
            "filter(results, test -> test.status = 'warn') as warned_tests",
        )
        .selectExpr(
            "*",
            "bigint(array_size(failed_tests)) as failed",
            "bigint(array_size(warned_tests)) as warnings",
        )
        .withColumn("level", log_level())
    )
    _write_records(reports, f"{resolve_output_dir(spark, output)}/test_reports")
    return reports.selectExpr(
        *("run_id", "total_tests", "passed", "failed", "warnings"),
        "total_tests - passed - failed - warnings as other",
        "level",
        "if(level = 'ERROR', 1, 0) as exit_code",
        "failed_tests.unique_id as failed_tests",
        "warned_tests.unique_id as warned_tests",
    )


def flaky_test_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flakiness and failure streaks for each deployment, target and test with at least one failure.

    ``flips`` counts transitions between failing and not failing; a high count indicates a flaky test.
    ``current_streak`` is the number of trailing consecutive failures. Runs that omit a test don't reset its streak.
    """
    runs = read_table(spark, data_dir, "test_runs").selectExpr(
        "* except (results)", "results.unique_id as tests", "results.status as statuses"
    )

    def filter_tests(statuses: str) -> Column:
        return expr(
            f"filter(tests, (test, position) -> test is not null and statuses[position] in ({statuses}))"
        )

    group_columns = ["deployment_id", "target"]
    order_columns = ["finished_at", "run_id"]
    streaks = failure_streaks(
        runs,
        group_columns,
        order_columns,
        "unique_id",
        filter_tests("'fail'"),
        filter_tests("'pass', 'warn'"),
    )
    return streaks.filter("failed_runs > 0")


def approx_test_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test's maximum, approximate median and approximate p95 duration, to identify slow tests."""
    return (
        read_table(spark, data_dir, "test_runs")
        .selectExpr(
            "inline(arrays_zip(results.unique_id, results.execution_time)) as (unique_id, seconds)"
        )
        .filter(col("unique_id").isNotNull() & is_finite("seconds"))
        .groupBy("unique_id")
        .agg(
            count("*").alias("executions"),
            F.max("seconds").alias("max_seconds"),
            approx_percentiles("seconds", (50, 95)).alias("estimates"),
        )
        .selectExpr(
            "* except (estimates)",
            "estimates[0] as p50_seconds",
            "estimates[1] as p95_seconds",
        )
    )


def _write_records(reports: DataFrame, output_dir: str) -> None:
    records = reports.selectExpr(
        *("run_id", "deployment_id", "target", "finished_at", "level"),
        f"{_MESSAGE} as message",
        "if(total_tests is null, null, struct(total_tests, passed, failed, warnings)) as summary",
        *("failed_tests", "warned_tests"),
    )
    spark = reports.sparkSession
    if FileSystem(spark, output_dir).exists(output_dir):
        records = records.join(
            spark.read.schema("run_id bigint").json(output_dir), "run_id", "left_anti"
        )
    records.write.mode("append").json(output_dir)
