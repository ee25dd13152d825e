"""Input table readers and their declared schemas.

A ``data_dir`` either contains the tables as ``<name>.parquet`` or is a warehouse that an upstream job published to.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkmart.filesystem import FileSystem
from sparkmart.operators.schemas import flatten_structs
from sparkmart.sources.warehouse import Warehouse

LOAD_ID = "_dlt_load_id"
ROW_ID = "_dlt_id"

# The latest row has the highest load ID, with ties broken by row ID. Both compare as strings, never numerically.
RECENCY_COLUMNS = (LOAD_ID, ROW_ID)

RAW_TEXT_COLUMNS = (
    "name",
    "breed_group",
    "bred_for",
    "life_span",
    "temperament",
    "origin",
    "country_code",
    "description",
    "history",
    "reference_image_id",
    "weight__imperial",
    "weight__metric",
    "height__imperial",
    "height__metric",
)
RAW_COLUMNS = ("id", *RAW_TEXT_COLUMNS, *RECENCY_COLUMNS)

DECLARED_SCHEMAS = {
    "breed_raw": ", ".join(
        ["id bigint", *(f"{name} string" for name in RAW_COLUMNS[1:])]
    ),
    "api_responses": "response_id bigint, load_id string, run_at timestamp_ntz, http_status int, body string",
    "raw_archive": "archive_id bigint, load_id string, archived_at timestamp_ntz, body string, row_ids array<string>",
    "load_runs": """
        load_id string, started_at timestamp_ntz, finished_at timestamp_ntz, status string, started_by string""",
    "test_runs": """
        run_id bigint, deployment_id bigint, target string, finished_at timestamp_ntz,
        results array<struct<
            unique_id: string, status: string, execution_time: double, failures: bigint, message: string>>""",
    "service_logs": """
        entry_id bigint, deployment_id bigint, logged_at timestamp_ntz, received_at timestamp_ntz,
        resource_type string, component string, severity string, message string,
        summary struct<total_tests: bigint, passed: bigint, failed: bigint, warnings: bigint>""",
    "trait_weights": "lexicon string, trait string, weight bigint",
    "quality_rules": """
        rule_id bigint, kind string, column_name string, min_value double, max_value double,
        strictly boolean, accepted array<string>, where_group string, severity string""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return name in Warehouse(spark, data_dir) or FileSystem(spark, data_dir).exists(
        table_path(data_dir, name)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    if name not in DECLARED_SCHEMAS:
        return read_with_inferred_schema(spark, data_dir, name)
    if name in (warehouse := Warehouse(spark, data_dir)):
        return warehouse.read(name).to(StructType.fromDDL(DECLARED_SCHEMAS[name]))
    return spark.read.schema(DECLARED_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema it was stored with."""
    warehouse = Warehouse(spark, data_dir)
    return (
        warehouse.read(name)
        if name in warehouse
        else spark.read.parquet(table_path(data_dir, name))
    )


def read_load_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's distinct load IDs, using partition metadata if it is a warehouse table."""
    snapshot = Warehouse(spark, data_dir).draft()
    if "breed_raw" in snapshot:
        return snapshot.partitions("breed_raw")
    return read_table(spark, data_dir, "breed_raw").select(LOAD_ID).distinct()


def read_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed records not yet loaded into the raw table, flattened to match its layout."""
    return flatten_structs(read_with_inferred_schema(spark, data_dir, "breed_incoming"))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame. Passing the rows as Arrow embeds them in the plan and avoids a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
