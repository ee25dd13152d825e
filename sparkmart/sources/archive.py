"""Audit archive of all data received from the source, with one JSON Lines directory per run.

Each line holds one response: ``{"response": {"response_id": ..., "load_id": ...}, "records": [...]}``.
Records keep their original text and are never re-serialized, so no fields or numeric precision are lost.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit

from sparkmart.filesystem import FileSystem
from sparkmart.functions.times import format_utc_timestamp
from sparkmart.operators.latest import exclude_existing_keys
from sparkmart.operators.tuning import repartition_small_input
from sparkmart.scratch import materialize_to_parquet
from sparkmart.sources.responses import accepted, parse_raw_rows, with_outcome
from sparkmart.sources.tables import ROW_ID, has_table, read_table

_SCHEMA = "response struct<response_id: bigint, load_id: string>, records string, archive_name string"

# Replacing line breaks is safe: in valid JSON they only occur as whitespace between tokens.
_LINE = r"""
    concat(
        '{"response":', to_json(struct(response_id, load_id)),
        ',"records":', replace(replace(body, '\n', ' '), '\r', ' '), '}')"""


def archive_name(run_at: Column | str) -> Column:
    return concat(lit("raw_"), format_utc_timestamp(run_at))


def write_archives(accepted: DataFrame, folder: str) -> None:
    """Append responses that are not yet archived to their run's archive. Existing files are never overwritten."""
    spark = accepted.sparkSession
    df = accepted.withColumn("archive_name", archive_name("run_at"))
    if FileSystem(spark, folder).exists(folder):
        df = exclude_existing_keys(
            df, read_archives(spark, folder), "response_id", clustered_by="archive_name"
        )
    # Rebalance so that a small run produces one file and a large run is split across tasks.
    lines = df.selectExpr("archive_name", f"{_LINE} as line").hint(
        "rebalance", "archive_name"
    )
    lines.write.mode("append").partitionBy("archive_name").text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read archived responses as ``archive_name``, ``run_at``, ``response_id``, ``load_id`` and ``body``."""
    run_at = (
        """to_timestamp_ntz(archive_name, "'raw_'yyyyMMdd'T'HHmmss'Z'") as run_at"""
    )
    return (
        spark.read.schema(_SCHEMA)
        .json(folder)
        .selectExpr("archive_name", run_at, "response.*", "records as body")
    )


def read_archived_files(spark: SparkSession, path: str) -> DataFrame:
    """Read archived responses with their validation outcomes and any recorded ``row_ids``.

    ``path`` is an archive directory or contains the ``raw_archive`` table, where each file is a separate archive.
    """
    if has_table(spark, path, "raw_archive"):
        alias_exprs = (
            "string(archive_id) as archive_name",
            "archived_at as run_at",
            "archive_id as response_id",
        )
        files = read_table(spark, path, "raw_archive").selectExpr(
            *alias_exprs, "load_id", "body", "row_ids"
        )
    else:
        files = read_archives(spark, path).withColumn(
            "row_ids", lit(None).cast("array<string>")
        )
    return materialize_to_parquet(
        with_outcome(
            repartition_small_input(files).withColumn("http_status", lit(200))
        ),
        "archived",
    )


def parse_archived_rows(files: DataFrame) -> DataFrame:
    """Parse valid ``read_archived_files`` output into raw rows. Missing row IDs are derived as during ingestion."""
    raw_df = parse_raw_rows(
        accepted(files),
        "archive_name",
        "run_at",
        "get(row_ids, position) as recorded_id",
    )
    return raw_df.withColumn(ROW_ID, coalesce("recorded_id", ROW_ID)).drop(
        "recorded_id"
    )
