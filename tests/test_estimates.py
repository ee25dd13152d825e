"""Approximate aggregations match the exact results within their error bounds."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from sparkmart.models.marts import AVERAGE_COLUMNS
from sparkmart.operators.sketches import (
    estimate_distinct_counts,
    build_distinct_sketches,
    heavy_hitters,
)
from sparkmart.plans.dashboard.measures import PERCENTILES, approx_metric_quantiles
from sparkmart.plans.monitoring.data_tests import approx_test_durations
from sparkmart.plans.monitoring.loads import approx_distinct_breeds, approx_hot_values
from tests.comparison import run_specification
from tests.frames import collect_sorted_tuples
from tests.samples import raw_row, write_tables


def is_near_percentile(
    estimate: float | None, values: list[float], percentile: int
) -> bool:
    """Return whether the estimate is one of the values and has a rank error of at most 1%."""
    if not values:
        return estimate is None
    count_lt = sum(value < estimate for value in values)
    count_le = sum(value <= estimate for value in values)
    one_percent = len(values) / 100
    return (
        estimate in values
        and count_lt <= (percentile + 1) * one_percent
        and count_le >= (percentile - 1) * one_percent
    )


def read_raw_rows(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/breed_raw.parquet").to_pylist()


def test_approx_metric_quantiles(spark, any_dir):
    breeds = run_specification(any_dir, "breed_profiles")
    actual = collect_sorted_tuples(approx_metric_quantiles(spark, any_dir))
    assert [row[:2] for row in actual] == sorted(
        (metric, level) for metric in AVERAGE_COLUMNS for level in PERCENTILES
    )
    for metric, percentile, count, estimate in actual:
        values = [breed[metric] for breed in breeds if breed[metric] is not None]
        assert count == len(values) and is_near_percentile(estimate, values, percentile)


def test_approx_test_durations(spark, any_dir):
    durations = defaultdict(list)
    for result in run_specification(any_dir, "listed_test_results"):
        if None not in (
            result["unique_id"],
            result["execution_time"],
        ) and math.isfinite(result["execution_time"]):
            durations[result["unique_id"]].append(result["execution_time"])
    actual = collect_sorted_tuples(approx_test_durations(spark, any_dir))
    assert [row[:3] for row in actual] == sorted(
        (name, len(values), max(values)) for name, values in durations.items()
    )
    for name, _, _, median, p95 in actual:
        assert is_near_percentile(median, durations[name], 50) and is_near_percentile(
            p95, durations[name], 95
        )


def test_approx_distinct_breeds(spark, any_dir):
    ids_by_load = defaultdict(list)
    cumulative_ids = set()
    for row in read_raw_rows(any_dir):
        ids_by_load[row["_dlt_load_id"]].append(row["id"])
    actual = collect_sorted_tuples(approx_distinct_breeds(spark, any_dir))
    assert [row[:2] for row in actual] == sorted(
        (load_id, len(ids)) for load_id, ids in ids_by_load.items()
    )
    for load_id, _, *estimates in actual:
        ids = set(ids_by_load[load_id]) - {None}
        cumulative_ids |= ids
        assert estimates == pytest.approx(
            [len(ids), len(cumulative_ids)], rel=0.05, abs=2
        )


def test_distinct_counts_update_incrementally_without_earlier_loads(spark, tmp_path):
    for load_id, ids in {"1": [None], "2": [1, 2, 2], "3": [2, 3]}.items():
        data_dir = write_tables(
            tmp_path / load_id,
            breed_raw=[raw_row(breed_id, load_id) for breed_id in ids],
        )
        estimates_df = approx_distinct_breeds(spark, data_dir, str(tmp_path))
    assert collect_sorted_tuples(estimates_df) == [
        ("1", 1, 0, 0),
        ("2", 3, 2, 2),
        ("3", 2, 2, 3),
    ]


def test_late_rows_merge_into_load_sketch_idempotently(spark, tmp_path):
    rows = [raw_row(breed_id) for breed_id in range(101)]
    for batch, count in [(rows[:100], 100), (rows[100:], 101), (rows, 101)]:
        estimates_df = approx_distinct_breeds(
            spark, write_tables(tmp_path, breed_raw=batch), str(tmp_path)
        )
        assert collect_sorted_tuples(estimates_df) == [("1.5", count, count, count)]


def test_approx_hot_values(spark, any_dir):
    rows = read_raw_rows(any_dir)
    columns = ("id", "name", "breed_group", "temperament")
    exact_counts = Counter(
        (column, str(row[column]))
        for row in rows
        for column in columns
        if row[column] is not None
    )
    actual = {row[:2]: row[2:] for row in approx_hot_values(spark, any_dir).collect()}
    assert actual.keys() >= {
        value for value, count in exact_counts.items() if count >= 0.01 * len(rows)
    }
    for value, (estimate, total) in actual.items():
        assert total == len(rows) and exact_counts[value] >= 0.005 * total >= abs(
            estimate - exact_counts[value]
        )


def test_sketches_stay_accurate_at_high_cardinality(spark, many_tasks):
    value_expr = "case when id % 100 = 0 then -1 when id % 250 = 1 then -2 when id % 3 > 0 then id end"
    df = spark.range(300_000, numPartitions=70).selectExpr(
        f"{value_expr} as value", "'all' as load"
    )
    assert collect_sorted_tuples(heavy_hitters(df, ["value"], 0.01)) == [
        ("value", "-1", pytest.approx(3000, abs=750), 300_000)
    ]
    estimate = (
        estimate_distinct_counts(build_distinct_sketches(df, "value", "load"), "load")
        .first()
        .so_far
    )
    assert estimate == pytest.approx(df.distinct().count(), rel=0.03)
