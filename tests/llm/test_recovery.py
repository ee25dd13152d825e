"""Fault-tolerance tests for mid-task failures, duplicate task attempts and lost shuffle files."""

from collections import Counter

import pytest

from sparkmart.llm import jobs
from sparkmart.llm.files import new_file


def test_file_writes_are_atomic_and_idempotent(tmp_path):
    target = tmp_path / "shard"
    with pytest.raises(InterruptedError), new_file(target.as_uri()) as file:
        file.write(b"half")
        raise InterruptedError
    assert not list(tmp_path.iterdir())

    with new_file(target.as_uri()) as original_attempt, new_file(
        target.as_uri()
    ) as speculative_attempt:
        original_attempt.write(b"whole")
        speculative_attempt.write(b"whole")
        assert not target.exists()
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"whole"]


@pytest.mark.parametrize(
    "job", [jobs.cut_repeated_passages, jobs.plan_source_mix, jobs.judge_urls]
)
def test_results_are_unchanged_after_shuffle_file_loss(
    spark, tiny_dir, many_tasks, without_broadcasts, job
):
    result_df = job(spark, tiny_dir)
    expected = Counter(result_df.collect())
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert expected and Counter(result_df.collect()) == expected
