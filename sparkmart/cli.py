"""Run a job, or query the tables that jobs have published."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession

from sparkmart.functions.keywords import KeywordWeights
from sparkmart.jobs import Job, discover_jobs
from sparkmart.models.release import create_views
from sparkmart.session import get_session, configure_shuffle_partitions
from sparkmart.sources.warehouse import Warehouse

_TEST_FAILED = "status in ('fail', 'error')"

# These jobs exit with status 1 if any result row matches the condition, which blocks a deployment.
FAILURE_CONDITIONS = {
    "daily_refresh": "not published",
    "gate_incremental_refresh": "not published",
    "gate_release": "not release_allowed",
    "report_test_runs": "exit_code != 0",
    "ingest_outcomes": "status = 'error'",
    "rehearse_ingest": "status = 'error'",
    "ingest_saved_responses": "status = 'error'",
    "validate_*": _TEST_FAILED,
    "run_declared_rules": _TEST_FAILED,
    "check_lineitem_rules": _TEST_FAILED,
    "check_relationships": _TEST_FAILED,
    "check_group_statistics": "'fail' in (mean_status, median_status)",
}

# argparse settings for job parameters, keyed by type annotation. Other types are parsed as strings.
_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    Sequence[str]: {"nargs": "+"},
    Sequence[float]: {"nargs": "+", "type": float},
    KeywordWeights: {"type": json.loads, "metavar": "JSON"},
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run the command. The exit status is 1 if a data check fails, and 2 if a setting or input is invalid."""
    options = vars(
        _build_parser(jobs or {**discover_jobs(), "sql": sql}).parse_args(argv)
    )
    job, master, save_path, show_rows = (
        options.pop(name) for name in ("job", "master", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("sparkmart").setLevel(logging.INFO)

    spark = get_session(master)
    if "data_dir" in options:
        configure_shuffle_partitions(spark, options["data_dir"])
    try:
        result_df = job(spark, **options)
    except ValueError as error:
        print(json.dumps({"status": "error", "message": str(error)}))
        return 2
    if save_path:
        result_df.write.parquet(save_path)
        result_df = spark.read.parquet(save_path)
    result_df.show(show_rows, truncate=60)
    failure_conditions = (
        condition
        for pattern, condition in FAILURE_CONDITIONS.items()
        if fnmatchcase(job.__name__, pattern)
    )
    return int(
        any(
            not result_df.filter(condition).isEmpty()
            for condition in failure_conditions
        )
    )


def sql(spark: SparkSession, warehouse: str, statement: str) -> DataFrame:
    """Run Spark SQL on the published tables in a warehouse directory, such as <output>/prod or <output>/raw.

    A target with models also exposes the staging and scores views. A stored table named staging overrides that view.
    """
    create_views(Warehouse(spark, warehouse))
    return spark.sql(statement)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sparkmart", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "'").replace("%", "%%")
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Add each job parameter after ``spark`` as a positional argument, or as an option if it has a default."""
    subparser.set_defaults(job=job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        if parameter.default is parameter.empty:
            subparser.add_argument(name)
        else:
            type_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {})
            flag = f"--{name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **type_kwargs,
            )
    subparser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )
    subparser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows to print; default: 20",
    )
