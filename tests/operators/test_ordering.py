import random
import statistics

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    desc,
    isnotnull,
    lit,
    median,
    rank,
    when,
)

from sparkmart.operators.ordering import (
    Ranking,
    exact_medians,
    with_ranks,
    with_range_partition_id,
    with_exclusive_running_sum,
)
from sparkmart.sources.tables import literal_table
from tests.frames import has_same_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def rows(spark):
    rng = random.Random(2)
    groups = ["hot"] * 8 + ["a", "b", None]
    values = [None, 5.0, *map(float, range(60))]
    random_rows = [(i, rng.choice(groups), rng.choice(values)) for i in range(600)]
    fixed_rows = [
        (600 + i, "even", value) for i, value in enumerate([1.0, 2.0, 3.0, 10.0])
    ]
    return literal_table(
        spark,
        [*random_rows, *fixed_rows, (700, "void", None)],
        "id int, team string, value double",
    )


def test_skewed_group_is_split_across_range_partitions(rows):
    partition_sizes_df = (
        with_range_partition_id(rows, ["team", "id"])
        .filter("team = 'hot'")
        .groupBy("_slice")
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < rows.count() / 4


@pytest.mark.parametrize("group", [[], ["team"]])
def test_running_sum_matches_window_function(rows, group):
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy(desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = rows.withColumn(
        "before", coalesce(F.sum("value").over(preceding_window), lit(0))
    )
    assert has_same_rows(
        with_exclusive_running_sum(rows, "before", "value", [desc("id")], group),
        expected_df,
    )


@pytest.mark.parametrize("scopes", [[None], ["team"], [None, "team"]])
def test_ranks_match_window_function(rows, scopes):
    def build_rank_expr(group_col: str | None):
        descending_window = Window.partitionBy(group_col or []).orderBy(desc("value"))
        return when(isnotnull("value"), rank().over(descending_window))

    ranked_df = with_ranks(
        rows, {f"in_{group_col}": Ranking("value", group_col) for group_col in scopes}
    )
    assert has_same_rows(
        ranked_df,
        rows.withColumns(
            {f"in_{group_col}": build_rank_expr(group_col) for group_col in scopes}
        ),
    )


def test_medians_are_exact(rows):
    input_rows = rows.collect()
    results = {
        row.team: row[1:]
        for row in exact_medians(rows, "value", ["team"], avg("value")).collect()
    }
    assert results.pop("void") == (None, 0, None)
    assert results["even"] == (4.0, 4, 2.5)
    for team, result in results.items():
        values = [
            row.value
            for row in input_rows
            if row.team == team and row.value is not None
        ]
        assert result == (
            pytest.approx(statistics.mean(values)),
            len(values),
            statistics.median(values),
        )


def test_medians_stay_exact_for_groups_of_any_size(spark):
    # Groups range from one to over 30,000 distinct values, far more than the quantile sketch retains.
    df = spark.range(1, 300_000, numPartitions=16).selectExpr(
        "int(8 * ln(id)) as team", "double(hash(id)) as value"
    )
    expected_df = df.groupBy("team").agg(median("value").alias("median"))
    assert has_same_rows(expected_df, exact_medians(df, "value", ["team"]))


def test_raises_when_sketch_bounds_exclude_the_median(rows, monkeypatch):
    monkeypatch.setattr(
        F, "percentile_approx", lambda value, *_: array(F.min(value), F.min(value))
    )
    with pytest.raises(SparkRuntimeException, match="missed the median"):
        exact_medians(rows, "value", ["team"]).collect()
