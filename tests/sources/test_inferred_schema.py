import json
from collections import Counter
from decimal import Decimal

import pytest

from sparkmart.plans.ingest.evolution import load_inferred_schema
from sparkmart.sources.tables import RECENCY_COLUMNS
from tests.comparison import run_specification
from tests.frames import collect_sorted_tuples
from tests.samples import response, write_tables

FIXED_COLUMNS = ("response_id", "position", *RECENCY_COLUMNS)


def leaf_values(value) -> list:
    if isinstance(value, dict):
        return [leaf for child in value.values() for leaf in leaf_values(child)]
    if isinstance(value, list):
        return [json.dumps(value, separators=(",", ":"), ensure_ascii=False)]
    if isinstance(value, int) and value >= 2**63:
        return [str(value)]
    return [] if value is None else [value]


def test_loads_all_values_from_every_record(spark, any_dir):
    expected = {
        (row["response_id"], row["position"]): Counter(
            leaf_values(json.loads(row["record"]))
        )
        for row in run_specification(any_dir, "response_records")
    }
    loaded_rows = load_inferred_schema(spark, any_dir).collect()
    assert len(loaded_rows) == len(expected)
    for row in loaded_rows:
        assert (
            Counter(value for value in row[len(FIXED_COLUMNS) :] if value is not None)
            == expected[row[:2]]
        )


def test_schema_evolution_adds_columns_for_new_fields_and_changed_types(
    spark, tmp_path
):
    first = response(1, [{"id": 1, "size": {"kg": 2}}], load="1")
    second = response(
        2,
        [{"id": "two", "size": {"kg": 2.5}, "Shed Fur": True, "position": "x"}],
        load="2",
    )
    load_inferred_schema(
        spark, write_tables(tmp_path / "first", api_responses=[first]), str(tmp_path)
    )
    df = load_inferred_schema(
        spark,
        write_tables(tmp_path / "both", api_responses=[first, second]),
        str(tmp_path),
    )
    columns = [
        "id",
        "size__kg",
        "id__as_string",
        "size__kg__as_number",
        "shed_fur",
        "position__as_string",
    ]
    assert set(df.columns) == {*FIXED_COLUMNS, *columns}
    assert collect_sorted_tuples(df, *columns) == [
        (None, None, "two", 2.5, True, "x"),
        (1, 2, None, None, None, None),
    ]


def test_wide_record_gets_one_column_per_field(spark, tmp_path):
    record = {f"field_{i}": i for i in range(600)}
    df = load_inferred_schema(
        spark, write_tables(tmp_path, api_responses=[response(1, [record])])
    )
    assert df.drop(*FIXED_COLUMNS).first().asDict() == record


def test_exceeding_max_columns_raises_before_writing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, api_responses=[response(1, [{"a": 1, "b": 2, "c": 3}])]
    )
    with pytest.raises(ValueError, match="more than 2 columns"):
        load_inferred_schema(spark, data_dir, str(tmp_path / "out"), max_columns=2)
    assert not (tmp_path / "out").exists()


def test_preserves_numeric_precision(spark, tmp_path):
    numbers = [
        "12345678901234567891",
        "12345678901234567892",
        "1" + "0" * 19,
        "-0.000000001234567890123456789",
        "2.5",
    ]
    numbers += [
        "9" * 38,
        "9" * 39,
        "-0." + "3" * 50,
        "1.2345678901234567891e5",
        "1e400",
        "1.5E-7",
        "-7",
    ]
    note = '\\" ' + "9" * 50
    body = (
        "["
        + ", ".join(f'{{"note": "{note}", "id": {number}}}' for number in numbers)
        + "]"
    )
    df = load_inferred_schema(
        spark, write_tables(tmp_path, api_responses=[response(1, body)])
    )
    id_rows = df.orderBy("position").drop(*FIXED_COLUMNS, "note").collect()
    assert [
        Decimal(str(value)) for row in id_rows for value in row if value is not None
    ] == list(map(Decimal, numbers))
    assert collect_sorted_tuples(df.select("note").distinct()) == [(note[1:],)]
