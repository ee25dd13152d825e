"""Flatten nested columns, and evolve or compare schemas across loads."""

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

from sparkmart.functions.columns import quoted, sql_literal
from sparkmart.operators.joins import union_all

SEPARATOR = "__"


def flatten_structs(df: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Recursively flatten structs into ``parent__child`` columns, preserving column order. Arrays are left intact."""
    paths = [path for path, _ in leaf_fields(df.schema)]
    flat_names = [separator.join(path) for path in paths]
    if duplicate_names := [
        name
        for name, count in Counter(name.lower() for name in flat_names).items()
        if count > 1
    ]:
        raise ValueError(
            f"flattening would give several columns named {duplicate_names}"
        )
    return df.selectExpr(
        *(
            f"{'.'.join(map(quoted, path))} AS {quoted(name)}"
            for path, name in zip(paths, flat_names)
        )
    )


def leaf_fields(
    schema: StructType, parent_path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Yield the path and data type of each non-struct field."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from leaf_fields(field.dataType, (*parent_path, field.name))
        else:
            yield (*parent_path, field.name), field.dataType


def normalize_nested_table(
    df: DataFrame, table_name: str, row_id_col: str
) -> dict[str, DataFrame]:
    """Normalize a nested table into flat tables: ``table_name``, plus ``<table_name>__<column>`` for each array at any depth.

    A child table has one row per array element: the ``parent_id`` of its source row, its 0-based ``position``,
    its ``value`` (flattened, if a struct) and its own ``row_id``. The IDs in ``row_id_col``
    must be unique; ``lineage.with_duplicate_number`` can be used to ensure this.
    """
    flat_df = flatten_structs(df)
    array_cols = [
        field.name for field in flat_df.schema if isinstance(field.dataType, ArrayType)
    ]
    tables = {table_name: flat_df.drop(*array_cols)}
    for column in array_cols:
        elements_df = flat_df.selectExpr(
            f"{quoted(row_id_col)} parent_id",
            f"posexplode({quoted(column)}) as (position, value)",
        )
        child_df = elements_df.selectExpr(
            "*", f"concat_ws('/', parent_id, {sql_literal(column)}, position) as row_id"
        )
        tables |= normalize_nested_table(
            child_df, f"{table_name}{SEPARATOR}{column}", "row_id"
        )
    return tables


def row_counts(
    tables: Mapping[str, DataFrame], name_col: str, count_col: str
) -> DataFrame:
    """Return each table's name and row count as ``name_col`` and ``count_col``. Parquet counts come from file footers."""
    count_dfs = [
        df.selectExpr(sql_literal(table_name), "count(*)").toDF(name_col, count_col)
        for table_name, df in tables.items()
    ]
    return union_all(count_dfs)


def non_null_counts(df: DataFrame) -> DataFrame:
    """Return the non-null count (``filled_rows``) and the table's ``row_count`` for each ``column_name``."""
    map_args = ", ".join(
        f"{sql_literal(name)}, count({quoted(name)})" for name in df.columns
    )
    totals_df = df.selectExpr(f"map({map_args}) as counts", "count(*) as row_count")
    return totals_df.selectExpr(
        "explode(counts) as (column_name, filled_rows)", "row_count"
    )


def widen_schema(stored: StructType, incoming: StructType) -> StructType:
    """Append new columns to the stored schema. Raise on a type change, which would make existing files unreadable."""
    stored_types = {
        field.name.lower(): field.dataType.simpleString() for field in stored
    }
    for field in incoming:
        stored_type = stored_types.get(field.name.lower())
        incoming_type = field.dataType.simpleString()
        if stored_type not in (None, incoming_type):
            raise ValueError(
                f"column {field.name!r} is stored as {stored_type} but arrives as {incoming_type}"
            )
    return StructType(
        [
            *stored,
            *(field for field in incoming if field.name.lower() not in stored_types),
        ]
    )


def compare_schemas(stored: StructType, incoming: StructType) -> list[tuple]:
    """Return the name, both 1-based positions, both types and a change status for each column in either schema."""
    old_fields, new_fields = (
        {
            field.name: (position, field.dataType.simpleString())
            for position, field in enumerate(schema, 1)
        }
        for schema in (stored, incoming)
    )
    comparison = []
    for name in old_fields | new_fields:
        old_position, old_type = old_fields.get(name, (None, None))
        new_position, new_type = new_fields.get(name, (None, None))
        if name not in old_fields:
            status = "new"
        elif name not in new_fields:
            status = "missing"
        elif old_type != new_type:
            status = "type_differs"
        else:
            status = "same" if old_position == new_position else "moved"
        comparison.append(
            (name, old_position, new_position, old_type, new_type, status)
        )
    return comparison
