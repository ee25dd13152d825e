"""Load fetched responses into the append-only raw table with exactly-once semantics.

The raw rows and the log of processed responses are committed atomically. If a run is interrupted,
the next run finds each response either in both tables or in neither.
"""

import logging
from functools import partial
from operator import call
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from sparkmart.filesystem import FileSystem
from sparkmart.operators.joins import skew_aware_join
from sparkmart.operators.latest import exclude_existing_keys
from sparkmart.operators.tuning import select_with_barrier, repartition_small_input
from sparkmart.scratch import materialize_to_parquet, resolve_output_dir
from sparkmart.session import run_concurrently
from sparkmart.sources.archive import write_archives
from sparkmart.sources.responses import (
    accepted,
    parse_raw_rows,
    filter_rejected,
    with_outcome,
)
from sparkmart.sources.tables import DECLARED_SCHEMAS, read_table
from sparkmart.sources.warehouse import Draft, open_dataset

log = logging.getLogger(__name__)

RAW_TABLE = "breed_raw"
RESPONSE_LOG = "response_log"
REJECTED_RESPONSES = "rejected_responses"
DEFAULT_PREFIX = "breeds"


class LoadCounts(NamedTuple):
    """Counts of records in newly processed responses and of rows appended to the raw table."""

    fetched: int
    loaded: int


class Loader:
    """Ingestion entry point. Archives to ``<archive>/<prefix>`` and loads into ``<output>/<dataset>``."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        archive: str,
        prefix: str = DEFAULT_PREFIX,
        dataset: str = "raw",
    ):
        required = {"output": output, "archive": archive, "dataset": dataset}
        if missing := [
            name for name, value in required.items() if not value or value.isspace()
        ]:
            raise ValueError(f"missing required setting: {', '.join(missing)}")
        self.archive_folder = f"{archive.rstrip('/')}/{prefix}"
        self.warehouse = open_dataset(spark, output, dataset)

    def raw_table(self) -> DataFrame:
        return self.warehouse.read(RAW_TABLE)

    def start_from(self, history: DataFrame) -> None:
        """Seed the raw table with a copy of ``history``, unless the table already exists."""
        if RAW_TABLE not in self.warehouse:
            self.warehouse.replace(RAW_TABLE, history)

    def build_on(self, path: str) -> None:
        """Like ``start_from``, but register Parquet files in place. Does nothing if the path doesn't exist."""
        if RAW_TABLE not in self.warehouse and FileSystem(
            self.warehouse.spark, path
        ).exists(path):
            with self.warehouse.draft() as draft:
                draft.adopt(
                    RAW_TABLE, path, StructType.fromDDL(DECLARED_SCHEMAS[RAW_TABLE])
                )

    def ingest(self, responses: DataFrame) -> DataFrame:
        """Land, archive and load new responses. Return each input response's logged ``reason`` and ``records``."""
        with self.warehouse.draft() as draft:
            landed = land_responses(filter_unprocessed(draft, responses))
            # Write the raw rows and the archive concurrently, but commit the rows only once the archive is complete.
            archive_task = partial(
                write_archives, accepted(landed), self.archive_folder
            )
            run_concurrently(
                self.warehouse.spark,
                call,
                [archive_task, partial(append_responses, draft, landed)],
            )
        return draft.read(RESPONSE_LOG).join(
            responses.select("response_id"), "response_id", "left_semi"
        )

    def catch_up(
        self, responses: DataFrame, max_loads: int | None = None
    ) -> LoadCounts:
        """Like ``ingest``, but skip the loads that the raw table was seeded with.

        If ``max_loads`` is set, process at most that many loads, oldest first. The rest are archived
        and deferred to the next run.
        """
        seed_loads = self.warehouse.draft().partitions(RAW_TABLE).toDF("load_id")
        if RESPONSE_LOG in self.warehouse:
            response_log = self.warehouse.read(RESPONSE_LOG)
            seed_loads = seed_loads.join(
                response_log.select("load_id").distinct(), "load_id", "left_anti"
            )
            responses = responses.join(
                response_log.select("response_id"), "response_id", "left_anti"
            )
        landed = land_responses(
            skew_aware_join(
                responses,
                materialize_to_parquet(seed_loads, "loads"),
                ["load_id"],
                "left_anti",
            )
        )
        write_archives(accepted(landed), self.archive_folder)
        if max_loads is not None:
            oldest_loads = (
                landed.select("load_id").distinct().orderBy("load_id").limit(max_loads)
            )
            landed = landed.join(oldest_loads, "load_id", "left_semi")
        with self.warehouse.draft() as draft:
            return append_responses(draft, landed)


def open_loader(
    spark: SparkSession,
    output: str | None,
    archive: str | None,
    prefix: str = DEFAULT_PREFIX,
    dataset: str = "raw",
) -> Loader:
    """Create a loader for a job. The archive location defaults to ``<output>/archive``."""
    output = resolve_output_dir(spark, output)
    return Loader(
        spark,
        output,
        f"{output}/archive" if archive is None else archive,
        prefix,
        dataset,
    )


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read fetched responses and repartition them across all cores, since parsing costs far more than reading.

    Responses from the same load are co-located to avoid every task writing a file to that load's raw table partition.
    """
    return repartition_small_input(
        read_table(spark, data_dir, "api_responses"), "load_id", "response_id"
    )


def read_accepted_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate responses on read and return the accepted ones. For repeated reads, use ``land_responses``."""
    validated_df = with_outcome(read_responses(spark, data_dir))
    return accepted(select_with_barrier(validated_df, *validated_df.columns))


def land_responses(responses: DataFrame) -> DataFrame:
    """Materialize responses with their validation outcomes, so that downstream steps don't revalidate them."""
    return materialize_to_parquet(with_outcome(responses), "landing")


def filter_unprocessed(draft: Draft, responses: DataFrame) -> DataFrame:
    """Return the responses that are not yet in the response log."""
    if RESPONSE_LOG not in draft:
        return responses
    return exclude_existing_keys(
        responses, draft.read(RESPONSE_LOG), "response_id", clustered_by="response_id"
    )


def append_responses(draft: Draft, landed: DataFrame) -> LoadCounts:
    """Append the records of accepted responses, quarantine rejected responses, and log all outcomes."""
    fetched_metrics = Observation()
    loaded_metrics = Observation()
    raw_df = parse_raw_rows(accepted(landed)).observe(
        loaded_metrics, expr("count(*) as records")
    )
    outcomes = landed.select("response_id", "load_id", "reason", "records")
    outcomes = outcomes.observe(
        fetched_metrics, expr("coalesce(sum(records), 0) as records")
    )
    draft.append_all(
        {
            RAW_TABLE: raw_df,
            RESPONSE_LOG: outcomes,
            REJECTED_RESPONSES: filter_rejected(landed),
        }
    )
    counts = LoadCounts(fetched_metrics.get["records"], loaded_metrics.get["records"])
    log.info("fetched %d records, loaded %d", *counts)
    return counts
