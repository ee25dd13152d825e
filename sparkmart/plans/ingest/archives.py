"""Write, restore, audit and evaluate retention for the JSON archive of source responses."""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit

from sparkmart.functions.digests import content_digest
from sparkmart.functions.variants import variant_to_map, variant_as_type
from sparkmart.operators.joins import filter_by_values
from sparkmart.operators.latest import latest_per_key
from sparkmart.operators.payloads import explode_records
from sparkmart.scratch import materialize_to_parquet, resolve_output_dir
from sparkmart.session import parses_json
from sparkmart.sources.archive import (
    read_archived_files,
    parse_archived_rows,
    read_archives,
    write_archives,
)
from sparkmart.sources.loader import DEFAULT_PREFIX, RAW_TABLE, read_accepted_responses
from sparkmart.sources.tables import (
    LOAD_ID,
    RAW_COLUMNS,
    RECENCY_COLUMNS,
    ROW_ID,
    read_table,
)
from sparkmart.sources.warehouse import open_dataset

RETENTION_DAYS = 90


@parses_json
def archive_responses(
    spark: SparkSession,
    data_dir: str,
    archive: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Archive each run's accepted responses unchanged, then read back and summarize each archive.

    Archives are named by run timestamp in UTC. ``fields`` counts the records' non-null top-level fields,
    including undeclared ones.
    """
    archive_dir = f"{resolve_output_dir(spark, archive)}/{prefix}"
    write_archives(read_accepted_responses(spark, data_dir), archive_dir)
    records = explode_records(
        read_archives(spark, archive_dir), "body", keep_empty=True
    )
    non_null_count_sql = (
        "size(filter(map_values(fields), value -> not is_variant_null(value)))"
    )
    archive_stats = (
        records.select(
            "archive_name", "position", variant_to_map("record").alias("fields")
        )
        .select(
            "archive_name",
            "position",
            variant_as_type("fields['id']", "integer"),
            expr(non_null_count_sql),
        )
        .toDF("archive_name", "position", "id", "filled")
        .groupBy("archive_name")
        .agg(
            expr("count_if(coalesce(position, 0) = 0) as responses"),
            expr("count(position) as records"),
            expr("count(distinct id) as distinct_ids"),
            expr("sum(if(position is null, 0, filled)) as fields"),
        )
    )
    return materialize_to_parquet(archive_stats, "archives")


@parses_json
def restore_from_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dataset: str = "restored",
) -> DataFrame:
    """Rebuild a lost raw table from the archive. Run ``audit_archive`` beforehand to see how much is recoverable.

    ``data_dir`` contains the ``raw_archive`` table, or is a directory such as ``<output>/archive/breeds``. Rows are
    deduplicated by row id, preferring the latest file, and written to a separate dataset. Unreadable files are skipped.
    """
    return open_dataset(spark, output, dataset).replace(
        RAW_TABLE, _read_latest_archived_rows(spark, data_dir)
    )


@parses_json
def audit_archive(
    spark: SparkSession, data_dir: str, archives: str | None = None
) -> DataFrame:
    """Reconcile the raw table with the archive, counting restorable, altered and unarchived row ids per load.

    ``not_loaded`` counts row ids found only in the archive. Reads the ``raw_archive`` table unless ``archives``
    specifies a directory. Rows are compared by digest to avoid shuffling text columns.
    """
    stored = (
        read_table(spark, data_dir, RAW_TABLE)
        .select(*RECENCY_COLUMNS, _digest().alias("stored"))
        .distinct()
    )
    restored = _read_latest_archived_rows(
        spark, archives or data_dir, restored=_digest()
    ).select(*RECENCY_COLUMNS, "restored")
    grouped_by_load = stored.join(restored, list(RECENCY_COLUMNS), "full").groupBy(
        col(LOAD_ID).alias("load_id")
    )
    counts = grouped_by_load.agg(
        expr("count_if(stored = restored) as restorable"),
        expr("count_if(stored != restored) as altered"),
        expr("count_if(restored is null) as not_archived"),
        expr("count_if(stored is null) as not_loaded"),
    )
    return materialize_to_parquet(counts, "archive-audit")


@parses_json
def archive_retention(
    spark: SparkSession,
    data_dir: str,
    archives: str | None = None,
    as_of: str | None = None,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Report which archives are eligible for expiry on ``as_of`` (default: today in UTC). Nothing is deleted.

    An archive's ``verdict`` is ``keep`` until it is ``days`` old. After that it is ``only_copy`` if any of its records
    is missing or different in the raw table, ``unreadable`` if that cannot be determined, and ``expire`` otherwise.
    Reads the ``raw_archive`` table unless ``archives`` specifies a directory.
    """
    as_of_date = date.fromisoformat(as_of) if as_of else datetime.now(UTC).date()
    files = read_archived_files(spark, archives or data_dir)
    stored = filter_by_values(
        read_table(spark, data_dir, RAW_TABLE),
        files.selectExpr(f"load_id as {LOAD_ID}"),
    )
    digest_counts = (
        parse_archived_rows(files)
        .groupBy("archive_name", _digest().alias("digest"))
        .count()
    )
    missing_digests = digest_counts.join(
        stored.select(_digest().alias("digest")).distinct(), "digest", "left_anti"
    )
    verdict_sql = f"""
        case when age_days < {days:d} then 'keep' when missing_records > 0 then 'only_copy'
        when unreadable > 0 then 'unreadable' else 'expire' end as verdict"""
    retention_report = (
        files.select("archive_name", "run_at", "records", "reason")
        .unionByName(missing_digests, allowMissingColumns=True)
        .groupBy("archive_name")
        .agg(
            datediff(lit(as_of_date), F.max("run_at")).alias("age_days"),
            expr("sum(records) as records"),
            expr("coalesce(sum(count), 0) as missing_records"),
            expr("count(reason) as unreadable"),
        )
        .selectExpr("* except (unreadable)", verdict_sql)
    )
    return materialize_to_parquet(retention_report, "retention")


def _read_latest_archived_rows(
    spark: SparkSession, location: str, **derived_columns: Column
) -> DataFrame:
    rows = parse_archived_rows(read_archived_files(spark, location)).withColumns(
        derived_columns
    )
    return latest_per_key(rows, [ROW_ID], ["run_at", "response_id", "position"]).drop(
        "archive_name", "run_at"
    )


def _digest() -> Column:
    return content_digest(*RAW_COLUMNS)
