import random
from datetime import datetime, timedelta

import pytest

from sparkmart.operators.rate_limit import MAX_SEQUENTIAL_EVENTS, rate_limit
from sparkmart.sources.tables import literal_table
from tests.frames import collect_sorted_tuples


@pytest.mark.parametrize("max_walked_events", [MAX_SEQUENTIAL_EVENTS, 20])
def test_notifications_match_sequential_scan_of_all_events(
    spark, many_tasks, max_walked_events
):
    rng = random.Random(4)
    start = datetime(2025, 1, 1)
    minute_offsets = {
        "busy": range(0, 120, 2),
        "quiet": range(0, 5000, 5),
        "at once": [0],
    }
    events = [
        (
            site,
            start + timedelta(minutes=rng.choice(minute_offsets[site])),
            event_id,
            600,
        )
        for event_id, site in enumerate(rng.choices(list(minute_offsets), k=400))
    ]
    expected = []
    for site, event_time, event_id, period in sorted(events):
        if (
            expected
            and expected[-1][0] == site
            and event_time < expected[-1][2] + timedelta(seconds=period)
        ):
            expected[-1][3] += 1
        else:
            expected.append([site, event_id, event_time, 0])

    events_df = literal_table(
        spark, events, "site string, time timestamp_ntz, number bigint, period int"
    )
    notifications_df = rate_limit(
        events_df, ["site"], "time", "number", "period", max_walked_events
    )
    assert collect_sorted_tuples(notifications_df) == sorted(map(tuple, expected))
