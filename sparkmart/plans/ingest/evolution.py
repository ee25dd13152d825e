"""Handle source schema evolution and add lineage columns to loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, expr

from sparkmart.functions.columns import sql_literal
from sparkmart.operators.inference import (
    InferredColumn,
    apply_layout,
    extend_layout,
    leaves_by_shape,
)
from sparkmart.operators.joins import union_all
from sparkmart.operators.latest import exclude_existing_keys
from sparkmart.operators.lineage import with_duplicate_number, with_lineage
from sparkmart.operators.payloads import explode_records, quote_long_numbers
from sparkmart.operators.schemas import (
    SEPARATOR,
    compare_schemas,
    non_null_counts,
    normalize_nested_table,
)
from sparkmart.scratch import materialize_to_parquet
from sparkmart.session import CODEGEN_SETTINGS, parses_json, session_defaults
from sparkmart.sources.loader import (
    RAW_TABLE,
    read_accepted_responses,
    land_responses,
    read_responses,
)
from sparkmart.sources.responses import accepted, with_record_lineage
from sparkmart.sources.tables import (
    LOAD_ID,
    RECENCY_COLUMNS,
    ROW_ID,
    literal_table,
    read_with_inferred_schema,
    read_incoming,
    read_table,
)
from sparkmart.sources.warehouse import open_dataset

FLAT_TABLE = "breeds"
PROFILE_TABLE = "profiles"
INFERRED_TABLE = "inferred_records"
INFERRED_LAYOUT = "inferred_columns"

_COMPARISON_SCHEMA = """
    column_name string, stored_position int, incoming_position int,
    stored_type string, incoming_type string, verdict string"""


def append_evolving_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten the incoming records and append them to the raw table, adding any new fields to its schema.

    The first run initializes the table from the input's raw table. Later runs skip rows that are already stored.
    """
    incoming = read_incoming(spark, data_dir)
    with open_dataset(spark, output).draft() as draft:
        if RAW_TABLE in draft:
            incoming = exclude_existing_keys(
                incoming, draft.read(RAW_TABLE), ROW_ID, clustered_by=LOAD_ID
            )
        else:
            draft.replace(RAW_TABLE, read_table(spark, data_dir, "breed_raw"))
        draft.append(RAW_TABLE, incoming)
    return draft.read(RAW_TABLE)


def load_list_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    column: str = "alt_names",
) -> DataFrame:
    """Normalize and append new records, with one child table per array, and return the child table for ``column``.

    Every row gets a unique ``row_id``, including duplicates. Child rows reference their parent through ``parent_id``.
    """
    tables = _append_flat_tables(
        read_with_inferred_schema(spark, data_dir, "breed_incoming"),
        output,
        FLAT_TABLE,
        ROW_ID,
        LOAD_ID,
    )
    return tables[f"{FLAT_TABLE}{SEPARATOR}{column}"]


def load_profile_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append new breed profiles, normalizing nested arrays into child tables, and summarize each table.

    ``parents`` counts the parent table's rows that have at least one child row in this table.
    """
    profiles = read_with_inferred_schema(spark, data_dir, "breed_profiles")
    tables = _append_flat_tables(
        profiles, output, PROFILE_TABLE, "record_id", "load_id"
    )

    def summarize_table(name: str) -> DataFrame:
        parents_sql = "0L" if name == PROFILE_TABLE else "count_if(position = 0)"
        return tables[name].selectExpr(
            f"{sql_literal(name)} table_name",
            "count(*) row_count",
            f"{parents_sql} as parents",
        )

    return union_all([summarize_table(name) for name in tables])


def check_source_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the incoming load's column names, types and order with the raw table's schema before appending.

    ``verdict`` is the first match among ``new``, ``missing``, ``type_differs``, ``moved`` and ``same``.
    ``incoming_filled`` is the column's non-null count in the incoming load.
    """
    incoming = read_incoming(spark, data_dir)
    comparison = compare_schemas(
        read_with_inferred_schema(spark, data_dir, "breed_raw").schema, incoming.schema
    )
    incoming_counts = non_null_counts(incoming).selectExpr(
        "column_name", "filled_rows as incoming_filled"
    )
    return literal_table(spark, comparison, _COMPARISON_SCHEMA).join(
        incoming_counts, "column_name", "left"
    )


@parses_json
def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source field and JSON type, its first and last load, and whether the raw table declares it.

    Nested objects are flattened recursively, with names joined by ``__``; arrays are not traversed. A field whose
    type changes has one row per type.
    """
    records = explode_records(read_accepted_responses(spark, data_dir), "body")
    json_type = expr("if(kind in ('integer', 'decimal'), 'number', kind)")
    leaf_fields = leaves_by_shape(records, "load_id").withColumns(
        {"field_path": array_join("path", SEPARATOR), "json_type": json_type}
    )
    # A nested field's flattened path can collide with another field's name; count them once per record.
    return (
        leaf_fields.drop("path", "kind")
        .distinct()
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("records").alias("records"),
            F.min("first_load").alias("first_load_id"),
            F.max("last_load").alias("last_load_id"),
        )
        .withColumn(
            "declared",
            col("field_path").isin(
                read_with_inferred_schema(spark, data_dir, "breed_raw").columns
            ),
        )
    )


@parses_json
def load_inferred_schema(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_columns: int = 10_000,
) -> DataFrame:
    """Load records using schema inference, adding a typed column for each new field or type.

    A value whose type differs from the field's original type is written to ``<field>__as_<kind>``. Numbers that
    exceed bigint or double precision are stored as strings. Previously loaded responses are skipped. If the table
    would need more than ``max_columns`` inferred columns, the job fails without writing anything.
    """
    responses = accepted(land_responses(read_responses(spark, data_dir))).withColumn(
        "body", quote_long_numbers("body")
    )
    with open_dataset(spark, output).draft() as draft:
        layout = []
        if INFERRED_TABLE in draft:
            stored_layout = draft.read(INFERRED_LAYOUT).collect()
            layout = [
                InferredColumn(name, tuple(path), kind)
                for name, path, kind in stored_layout
            ]
            responses = exclude_existing_keys(
                responses, draft.read(INFERRED_TABLE), "response_id", "response_id"
            )
        records = with_record_lineage(explode_records(responses, "body"))
        metadata_columns = ["response_id", "position", *RECENCY_COLUMNS]
        layout = extend_layout(
            layout, records, "load_id", metadata_columns, max_columns
        )
        with session_defaults(spark, CODEGEN_SETTINGS):
            draft.append(
                INFERRED_TABLE, apply_layout(records, layout, metadata_columns)
            )
        layout_table = literal_table(
            spark, layout, "name string, path array<string>, kind string"
        )
        draft.replace(INFERRED_LAYOUT, layout_table.coalesce(1))
    return draft.read(INFERRED_TABLE)


def stamp_load_lineage(
    spark: SparkSession,
    data_dir: str,
    table: str = "lineitem",
    load_id: str = "1746064800.5",
) -> DataFrame:
    """Add the load id and a unique row id to every row of a table. Row ids are stable across retries."""
    return with_lineage(read_table(spark, data_dir, table), load_id, LOAD_ID, ROW_ID)


def _append_flat_tables(
    records: DataFrame, output: str | None, root_table: str, key: str, load_column: str
) -> dict[str, DataFrame]:
    """Normalize and append the records whose ``key`` is not yet stored, and return the updated tables."""
    with open_dataset(records.sparkSession, output, "flat").draft() as draft:
        if root_table in draft:
            records = exclude_existing_keys(
                records, draft.read(root_table), key, clustered_by=load_column
            )
        keyed_records = with_duplicate_number(records, "row_id").withColumn(
            "row_id", concat_ws("#", key, "row_id")
        )
        tables = normalize_nested_table(
            materialize_to_parquet(keyed_records, "records"), root_table, "row_id"
        )
        draft.append_all(tables)
    return {table: draft.read(table) for table in tables}
