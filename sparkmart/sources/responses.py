"""Validate API responses and parse them into raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from sparkmart.operators.payloads import explode_declared_records, inspect_json_lists
from sparkmart.sources.tables import LOAD_ID, RAW_COLUMNS, ROW_ID

RECORD_SCHEMA = """
    id bigint, name string, breed_group string, bred_for string, life_span string, temperament string,
    origin string, country_code string, description string, history string, reference_image_id string,
    weight struct<imperial: string, metric: string>, height struct<imperial: string, metric: string>"""

_REJECTION_REASON_SQL = """
    case
        when http_status is null then 'no_response'
        when http_status >= 400 then 'http_error'
        when not well_formed then 'invalid_json'
        when records is null then 'not_a_list'
    end"""


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read saved ``.json`` bodies as responses.

    ``response_id`` is a hash of the file path; ``load_id`` and ``run_at`` come from the modification time.
    """
    files = spark.read.text(
        path, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    modified_at = "_metadata.file_modification_time"
    return files.selectExpr(
        "xxhash64(_metadata.file_path) as response_id",
        f"string(cast(unix_micros({modified_at}) * 0.000001 as decimal(18, 6))) as load_id",
        f"convert_timezone('UTC', {modified_at}) as run_at",
        "200 as http_status",
        "value as body",
    )


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add the rejection ``reason`` (null if accepted) and the number of ``records`` to load."""
    validated_df = inspect_json_lists(responses, "body").withColumn(
        "reason", expr(_REJECTION_REASON_SQL)
    )
    return validated_df.withColumn(
        "records", expr("if(reason is null, records, 0L)")
    ).drop("well_formed")


def accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason is null")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason is not null")


def with_record_lineage(records: DataFrame) -> DataFrame:
    """Add lineage columns. The row ID combines response ID and record position, so it is stable across retries."""
    return records.withColumns(
        {LOAD_ID: col("load_id"), ROW_ID: expr("concat(response_id, '-', position)")}
    )


def parse_raw_rows(responses: DataFrame, *extra_exprs: str) -> DataFrame:
    """Flatten accepted responses into one uncleaned row per record, also selecting any ``extra_exprs``."""
    records = explode_declared_records(
        responses, "body", StructType.fromDDL(RECORD_SCHEMA)
    )
    return with_record_lineage(records).selectExpr(
        "response_id", "position", *RAW_COLUMNS, *extra_exprs
    )
