import pytest
from pyspark.sql.functions import spark_partition_id

from sparkmart.operators import joins
from sparkmart.scratch import materialize_to_parquet
from tests.frames import has_same_rows


@pytest.fixture
def rows(spark):
    key_expr = "case when id % 2 = 0 then 1 when id % 3 = 0 then null else id end"
    return spark.range(800, numPartitions=8).selectExpr(f"{key_expr} as key")


@pytest.fixture
def lookup(spark):
    return materialize_to_parquet(
        spark.range(400).selectExpr("nullif(id, 0) as key", "-id as value"), "lookup"
    )


@pytest.fixture
def salting(monkeypatch, configure, many_tasks):
    """Lower the thresholds so the lookup is too large to broadcast and the hot keys are too large for one task."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 50)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_does_not_change_the_result(rows, lookup, salting, how):
    assert has_same_rows(
        joins.skew_aware_join(rows, lookup, ["key"], how),
        joins.null_safe_join(rows, lookup, ["key"], how),
    )


def test_salting_distributes_exact_duplicates_across_partitions(rows, lookup, salting):
    joined_df = joins.skew_aware_join(rows, lookup, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    assert len({row.task for row in joined_df.collect() if row.key == 1}) >= 4


def test_precomputed_counts_salt_hot_keys_without_rescanning_input(
    rows, lookup, salting, capsys
):
    counts_df = materialize_to_parquet(
        rows.groupBy("key").count().filter("count > 1"), "counts"
    )
    joined_df = joins.skew_aware_join(rows, lookup, ["key"], "left", counts_df)
    joined_df.explain()
    assert capsys.readouterr().out.count("Range") == 1
    assert has_same_rows(joined_df, joins.null_safe_join(rows, lookup, ["key"], "left"))
    assert (
        len(
            {
                row.task
                for row in joined_df.withColumn("task", spark_partition_id()).collect()
                if row.key == 1
            }
        )
        >= 4
    )


def test_lookup_of_unknown_size_falls_back_to_salted_join(spark, rows, capsys):
    joins.skew_aware_join(rows, spark.range(3).toDF("key"), ["key"]).explain()
    assert "_salt" in capsys.readouterr().out


def test_lookup_small_on_disk_but_large_when_decoded_is_not_broadcast(
    spark, configure, monkeypatch, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_DECODED_BYTES", 500_000)
    lookup_df = materialize_to_parquet(
        spark.range(100).selectExpr("id", "repeat('x', 10000) as note"), "lookup"
    )
    joins.skew_aware_join(spark.range(10), lookup_df, ["id"]).explain()
    assert "SortMergeJoin" in capsys.readouterr().out
