"""Infer the schema of JSON records and flatten them into typed columns."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, expr, first

from sparkmart.functions.columns import sql_literal
from sparkmart.functions.variants import variant_to_map, variant_type, variant_as_type
from sparkmart.operators.joins import union_all
from sparkmart.operators.schemas import SEPARATOR
from sparkmart.scratch import checkpoint_df


class InferredColumn(NamedTuple):
    """The output column for the values of one type at one JSON path."""

    name: str
    path: tuple[str, ...]
    kind: str


def leaves_by_shape(df: DataFrame, load_col: str) -> DataFrame:
    """Return ``path``, ``kind``, ``records``, ``first_load`` and ``last_load`` per record ``shape`` and leaf field.

    Objects in the variant column ``record`` are traversed to any depth; every other non-null value is
    a leaf. Records are first grouped by schema hash (``shape``), so only one record per schema is traversed.
    """
    schemas_df = df.groupBy(expr("sha2(schema_of_variant(record), 256) as shape")).agg(
        count("*").alias("records"),
        F.min(load_col).alias("first_load"),
        F.max(load_col).alias("last_load"),
        first("record").alias("value"),
    )
    objects_df = schemas_df.withColumn("path", array().cast("array<string>"))

    level_dfs = []
    while not level_dfs or not objects_df.isEmpty():
        fields_df = objects_df.select(
            "*", explode(variant_to_map("value")).alias("key", "child")
        )
        child_exprs = {
            "path": expr("array_append(path, key)"),
            "value": col("child"),
            "kind": variant_type("child"),
        }
        level_dfs.append(
            checkpoint_df(fields_df.withColumns(child_exprs).drop("key", "child"))
        )
        objects_df = level_dfs[-1].filter("kind = 'object'")
    return union_all(level_dfs).filter("kind not in ('object', 'null')").drop("value")


def extend_layout(
    layout: Sequence[InferredColumn],
    df: DataFrame,
    load_col: str,
    reserved_names: Sequence[str],
    max_columns: int,
) -> list[InferredColumn]:
    """Evolve the schema by adding a column for each leaf path and type missing from ``layout``.

    A field's first observed type gets the base name ``parent__child``; later types get
    ``parent__child__as_<kind>``. Existing columns never change name or type. Exceeding ``max_columns``
    raises ``ValueError``, since it most likely means that the JSON keys are data, such as ids.
    """
    grouped_leaves = leaves_by_shape(df, load_col).groupBy("path", "kind")
    leaf_stats_df = grouped_leaves.agg(
        F.min("first_load").alias("first_load"), F.sum("records").alias("records")
    )
    sorted_leaves_df = leaf_stats_df.orderBy(
        "first_load", desc("records"), "path", "kind"
    ).limit(max_columns + 1)

    layout = list(layout)
    existing_fields = {(column.path, column.kind) for column in layout}
    used_names = {name.lower() for name in reserved_names} | {
        column.name for column in layout
    }
    for leaf in sorted_leaves_df.collect():
        if (tuple(leaf.path), leaf.kind) not in existing_fields:
            layout.append(
                InferredColumn(
                    _unique_column_name(leaf.path, leaf.kind, used_names),
                    tuple(leaf.path),
                    leaf.kind,
                )
            )
            used_names.add(layout[-1].name)
    if len(layout) > max_columns:
        raise ValueError(f"the records need more than {max_columns} columns")
    return layout


def apply_layout(
    df: DataFrame, layout: Sequence[InferredColumn], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_cols``, followed by the layout's columns extracted from the variant column ``record``."""
    # Convert each object to a map only once, level by level, regardless of how many of its fields are read.
    parents = sorted(
        {column.path[:depth] for column in layout for depth in range(len(column.path))}
    )
    map_cols = {parent: f"_object_{index}" for index, parent in enumerate(parents)}

    def path_to_sql(path: tuple[str, ...]) -> str:
        return f"{map_cols[path[:-1]]}[{sql_literal(path[-1])}]" if path else "record"

    for depth in sorted({len(parent) for parent in parents}):
        map_exprs = {
            map_cols[parent]: variant_to_map(path_to_sql(parent))
            for parent in parents
            if len(parent) == depth
        }
        df = df.withColumns(map_exprs)
    leaf_exprs = (
        variant_as_type(path_to_sql(column.path), column.kind).alias(column.name)
        for column in layout
    )
    return df.select(*passthrough_cols, *leaf_exprs)


def _unique_column_name(path: Sequence[str], kind: str, used_names: set[str]) -> str:
    base_name = SEPARATOR.join(re.sub(r"\W", "_", key.lower()) or "_" for key in path)
    name, attempt = base_name, 0
    while name in used_names:
        attempt += 1
        name = f"{base_name}{SEPARATOR}as_{kind}" + (
            f"_{attempt}" if attempt > 1 else ""
        )
    return name
