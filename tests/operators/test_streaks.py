import random
from itertools import groupby, pairwise

from pyspark.sql.functions import col

from sparkmart.operators.streaks import failure_streaks
from sparkmart.sources.tables import literal_table
from tests.frames import collect_sorted_tuples


def test_streaks_continue_across_partitions(spark, many_tasks):
    rng = random.Random(3)
    histories = {
        "always": [True] * 200,
        "flaky": [rng.random() < 0.5 for _ in range(200)],
        "late": [False] * 90 + [True] * 110,
        "middle": [False] * 10 + [True] * 150 + [False] * 40,
        "never": [False] * 200,
        "seldom run": [
            rng.choice([True, True, False, *[None] * 30]) for _ in range(200)
        ],
    }

    def get_checks(time: int, failed: bool) -> list[str]:
        return [name for name, history in histories.items() if history[time] is failed]

    def build_expected_row(name: str) -> tuple:
        outcomes = [failed for failed in histories[name] if failed is not None]
        streaks = [len(list(group)) * failed for failed, group in groupby(outcomes)]
        last_failure = max(
            (time for time, failed in enumerate(histories[name]) if failed),
            default=None,
        )
        transitions = sum(before != after for before, after in pairwise(outcomes))
        return (
            None,
            name,
            len(outcomes),
            sum(outcomes),
            transitions,
            max(streaks),
            streaks[-1],
            last_failure,
        )

    # Each failing check appears twice in the failing array and also in the passing array.
    runs = [
        (
            None,
            time,
            get_checks(time, True) * 2,
            get_checks(time, False) + get_checks(time, True),
        )
        for time in range(200)
    ]
    runs_df = literal_table(
        spark,
        runs,
        "site string, time int, failing array<string>, passing array<string>",
    )
    streaks_df = failure_streaks(
        runs_df, ["site"], ["time"], "check", col("failing"), col("passing")
    )
    assert collect_sorted_tuples(streaks_df) == [
        build_expected_row(name) for name in histories
    ]
