"""The malformed JSON in these tests is synthetic."""

from pyspark.sql.types import StructType

from sparkmart.operators.payloads import explode_declared_records, inspect_json_lists
from sparkmart.sources.tables import literal_table
from tests.frames import collect_sorted_tuples


def test_counts_records_only_in_strict_json_arrays_of_objects(spark):
    valid_array_counts = {
        "[]": 0,
        ' [{},\n{"a": [1]}]\r\n': 2,
        '[{"a": 1, "a": 2}]': 1,
        '[{"unused": "x"}]': 1,
    }
    other_json = ["{}", "null", "7", '"[]"', "[1]", "[{}, null]", "[[]]", '["{}"]']
    malformed = [None, "", " ", "[", "[{},]", "[{'a': 1}]", '[{"a": NaN}]', "[{a: 1}]"]
    malformed += ["[] junk", "[] []", "[],[]", "[]]"]
    expected = (
        {
            body: (True, record_count)
            for body, record_count in valid_array_counts.items()
        }
        | dict.fromkeys(other_json, (True, None))
        | dict.fromkeys(malformed, (False, None))
    )
    result_df = inspect_json_lists(
        literal_table(spark, [(body,) for body in expected], "body string"), "body"
    )
    assert {
        row.body: (row.well_formed, row.records) for row in result_df.collect()
    } == expected


def test_type_mismatch_nulls_the_field_without_dropping_the_record(spark):
    expected_by_json = {
        '{"size": {"unit": " kg"}, "name": "caf\\u00e9", "id": 1}': (1, "café", " kg"),
        '{"id": "2", "name": "kept", "size": "large"}': (None, "kept", None),
        '{"id": 3, "name": 7, "size": {"unit": ["kg"]}}': (3, None, None),
        '{"id": 4.0, "name": true}': (None, None, None),
        '{"id": 1e2, "name": {}}': (None, None, None),
        '{"id": 9223372036854775808, "name": ""}': (None, "", None),
        '{"ID": 5, "Name": "other case"}': (None, None, None),
        '{"id": 6, "id": 7}': (7, None, None),
    }
    payload_df = literal_table(
        spark, [(f"[{','.join(expected_by_json)}]",)], "body string"
    )
    schema = StructType.fromDDL("id bigint, name string, size struct<unit: string>")
    records_df = explode_declared_records(payload_df, "body", schema)
    assert records_df.columns == ["position", "id", "name", "size__unit"]
    assert collect_sorted_tuples(records_df) == [
        (position, *values) for position, values in enumerate(expected_by_json.values())
    ]
