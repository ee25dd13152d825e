import pytest
from pyspark.sql.types import StructType

from sparkmart.operators.schemas import (
    compare_schemas,
    flatten_structs,
    normalize_nested_table,
)
from sparkmart.sources.tables import literal_table
from tests.frames import collect_sorted_tuples


def test_flattens_nested_structs_preserving_column_order(spark):
    schema = "id int, a struct<`b.c`: struct<d: int>, list: array<int>>, last int"
    flat_df = flatten_structs(
        literal_table(
            spark, [(1, {"b.c": {"d": 2}, "list": []}, 3), (4, None, 5)], schema
        )
    )
    assert flat_df.columns == ["id", "a__b.c__d", "a__list", "last"]
    assert collect_sorted_tuples(flat_df) == [(1, 2, [], 3), (4, None, None, 5)]


def test_flatten_raises_on_column_name_collision(spark):
    with pytest.raises(ValueError, match="a__b"):
        flatten_structs(literal_table(spark, [], "a struct<b: int>, A__B int"))


def test_normalizes_nested_arrays_into_child_tables(spark):
    litters = [{"year": 2024, "pups": ["Ash", None]}, {"year": 2025, "pups": []}]
    schema = "id string, litters array<struct<year: int, pups: array<string>>>"
    tables = normalize_nested_table(
        literal_table(spark, [("a", litters), ("b", None)], schema), "dogs", "id"
    )
    assert {name: collect_sorted_tuples(df) for name, df in tables.items()} == {
        "dogs": [("a",), ("b",)],
        "dogs__litters": [("a", 0, 2024, "a/litters/0"), ("a", 1, 2025, "a/litters/1")],
        "dogs__litters__value__pups": [
            ("a/litters/0", 0, "Ash", "a/litters/0/value__pups/0"),
            ("a/litters/0", 1, None, "a/litters/0/value__pups/1"),
        ],
    }


def test_compare_schemas_reports_first_matching_status_per_column(spark):
    stored = StructType.fromDDL("same int, moved int, type_differs int, missing int")
    incoming = StructType.fromDDL("same int, type_differs string, moved int, new int")
    comparison = compare_schemas(stored, incoming)
    assert [row[-1] for row in comparison] == [*stored.names, "new"]
    assert ("type_differs", 3, 2, "int", "string", "type_differs") in comparison
