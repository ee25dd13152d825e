from collections import Counter
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from sparkmart import session
from sparkmart.jobs import discover_jobs
from sparkmart.scratch import (
    checkpoint_df,
    materialize_to_parquet,
    get_shared_dir,
    short_lived_results,
)


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_intermediate_results_are_written_to_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        path.is_relative_to(shared_dir)
        for path in get_input_files(materialize_to_parquet(spark.range(3), "numbers"))
    )
    assert (
        checkpoint_df(spark.range(3)).count() == 3
        and shared_dir in spark.sparkContext.getCheckpointDir()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_short_lived_results_deletes_only_files_created_in_its_scope(spark):
    existing_files = get_input_files(materialize_to_parquet(spark.range(3), "earlier"))
    with short_lived_results(spark):
        scoped_files = get_input_files(materialize_to_parquet(spark.range(3), "own"))
    assert (
        scoped_files
        and not any(map(Path.exists, scoped_files))
        and all(map(Path.exists, existing_files))
    )


def test_session_defaults_preserve_existing_config_and_are_unset_on_exit(spark):
    with session.session_defaults(
        spark, {"spark.sql.shuffle.partitions": "3", "sparkmart.example": "on"}
    ):
        assert (
            session.get_shuffle_partitions(spark),
            spark.conf.get("sparkmart.example"),
        ) == (8, "on")
    assert spark.conf.get("sparkmart.example", None) is None


def test_session_defaults_persist_until_last_overlapping_context_exits(spark):
    with ExitStack() as first, ExitStack() as second:
        for stack in (first, second):
            stack.enter_context(
                session.session_defaults(spark, {"sparkmart.example": "on"})
            )
        first.close()
        assert spark.conf.get("sparkmart.example") == "on"
    assert spark.conf.get("sparkmart.example", None) is None


@pytest.mark.parametrize(("size", "tasks"), [(10, 8), (500, 50)])
def test_shuffle_partitions_scale_with_input_size(
    spark, request, tmp_path, monkeypatch, size, tasks
):
    request.addfinalizer(
        lambda: spark.conf.unset(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
        )
    )
    monkeypatch.setattr(session, "INPUT_BYTES_PER_TASK", 10)
    (tmp_path / "table").write_bytes(bytes(size))
    session.configure_shuffle_partitions(spark, str(tmp_path))
    assert session.get_shuffle_partitions(spark) == tasks


@pytest.mark.parametrize(
    "job", ["recommend_breeds", "flaky_test_streaks", "stamp_load_lineage"]
)
def test_row_numbering_is_stable_after_shuffle_file_loss(
    spark, tiny_dir, many_tasks, job
):
    result_df = discover_jobs()[job](spark, tiny_dir)
    expected = Counter(result_df.collect())
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert expected and Counter(result_df.collect()) == expected
