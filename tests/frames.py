"""Helpers for building, collecting and comparing small test DataFrames."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession

from sparkmart.sources.tables import DECLARED_SCHEMAS, literal_table

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame with an input table's declared schema, filling missing columns with null."""
    empty_df = literal_table(spark, [], DECLARED_SCHEMAS[table_name])
    return literal_table(
        spark,
        ([row.get(column) for column in empty_df.columns] for row in rows),
        empty_df.schema,
    )


def evaluate(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> dict:
    """Evaluate an expression over a ``value`` column and return a mapping from each input to its result."""
    df = literal_table(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", expression).collect())


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def has_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    return Counter(map(repr, left_df.collect())) == Counter(
        map(repr, right_df.select(*left_df.columns).collect())
    )
