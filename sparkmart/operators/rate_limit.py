"""Rate-limit events so that notifications are at least one period apart.

The rule is sequential: an event is emitted if it occurs at least one period after the last emitted event.
An event that follows a full period of inactivity is always emitted, so each group splits into independent
bursts. Small bursts are scanned sequentially in one task. Larger ones use pointer doubling, which takes a
number of iterations logarithmic in the burst's duration and never collects the burst into one task.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    sort_array,
    struct,
)

from sparkmart.functions.times import epoch_micros
from sparkmart.operators.joins import skew_aware_join
from sparkmart.operators.ordering import with_exclusive_running_sum
from sparkmart.scratch import checkpoint_df, materialize_to_parquet

# A burst of this many events uses about 30 MB in one task.
MAX_SEQUENTIAL_EVENTS = 500_000


def rate_limit(
    events_df: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    event_id_col: str,
    period_seconds_col: str,
    max_sequential_events: int = MAX_SEQUENTIAL_EVENTS,
) -> DataFrame:
    """Return the emitted events, each with the number of events ``suppressed`` before the next one.

    Events are ordered by ``time_col``, then by ``event_id_col``, which must be unique within a group.
    ``period_seconds_col`` must be positive and constant within a group. None of these columns may be null.
    ``events_df`` is evaluated more than once.
    """
    event = struct(
        epoch_micros(time_col).alias("at"),
        col(event_id_col).alias("id"),
        col(time_col).alias("time"),
    )
    period_micros = col(period_seconds_col).cast("bigint") * 1_000_000
    normalized_df = events_df.select(
        *group_cols, event.alias("_event"), period_micros.alias("_period")
    )
    slotted_df = normalized_df.withColumn(
        "_slot", expr("_event.at - pmod(_event.at, _period)")
    )
    slot_keys = [*group_cols, "_period", "_slot"]
    burst_keys = [*group_cols, "_burst"]
    bursts_df = materialize_to_parquet(
        _assign_slots_to_bursts(slotted_df, group_cols), "bursts"
    )
    is_large = col("_size") > max_sequential_events

    emitted_df = _rate_limit_sequentially(
        skew_aware_join(slotted_df, bursts_df.filter(~is_large), slot_keys), burst_keys
    )
    if not bursts_df.filter(is_large).isEmpty():
        emitted_df = emitted_df.unionByName(
            _rate_limit_by_pointers(
                skew_aware_join(slotted_df, bursts_df.filter(is_large), slot_keys),
                burst_keys,
            )
        )
    return emitted_df.select(
        *group_cols,
        col("_event.id").alias(event_id_col),
        col("_event.time").alias(time_col),
        "suppressed",
    )


def _assign_slots_to_bursts(
    slotted_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Map each period-long time slot to its ``_burst`` and burst ``_size``. Windows process one row per slot, not per event."""
    slot_keys = [*group_cols, "_period", "_slot"]
    slot_stats_df = slotted_df.groupBy(*slot_keys).agg(
        F.min("_event.at").alias("_first"),
        F.max("_event.at").alias("_last"),
        count("*").alias("_size"),
    )
    slot_window = Window.partitionBy(*group_cols).orderBy("_slot")
    is_new_burst = col("_first") - lag("_last").over(slot_window) >= col("_period")
    return (
        slot_stats_df.withColumn("_after_quiet", is_new_burst)
        .withColumn("_burst", count_if("_after_quiet").over(slot_window))
        .select(
            *slot_keys,
            "_burst",
            F.sum("_size")
            .over(Window.partitionBy(*group_cols, "_burst"))
            .alias("_size"),
        )
    )


def _rate_limit_sequentially(
    events_df: DataFrame, burst_keys: Sequence[str]
) -> DataFrame:
    def iter_emit_indices(timestamps: np.ndarray, period: int) -> Iterator[int]:
        """Yield the index of each emitted event, followed by the index one past the last event."""
        index = 0
        while index < len(timestamps):
            yield index
            index = timestamps.searchsorted(timestamps[index] + period)
        yield index

    @arrow_udf("array<int>")
    def find_emit_indices(timestamps: pa.Array, periods: pa.Array) -> pa.Array:
        bursts = zip(timestamps.to_numpy(zero_copy_only=False), periods.to_numpy())
        return pa.array(
            [list(iter_emit_indices(*burst)) for burst in bursts], pa.list_(pa.int32())
        )

    return (
        events_df.groupBy(*burst_keys, "_period")
        .agg(sort_array(collect_list("_event")).alias("_events"))
        .withColumn("_stops", find_emit_indices("_events.at", "_period"))
        .selectExpr(
            *burst_keys,
            """inline(transform(
                slice(_stops, 2, size(_stops)),
                (next, number) -> (_events[_stops[number]] as _event, next - _stops[number] - 1L as suppressed)))""",
        )
    )


def _rate_limit_by_pointers(
    events_df: DataFrame, burst_keys: Sequence[str]
) -> DataFrame:
    # Each event is sorted twice: at its own timestamp, and as a probe one period later, ahead of any events at
    # that time. Counting the real events before each gives the event's index and that of its successor.
    with_probes_df = events_df.withColumn(
        "_real", explode(array(lit(True), lit(False)))
    )
    order_by = [expr("if(_real, _event.at, _event.at + _period)"), "_real", "_event.id"]
    indexed_df = with_exclusive_running_sum(
        with_probes_df, "_before", col("_real").cast("int"), order_by, burst_keys
    )
    pointers_df = checkpoint_df(
        indexed_df.groupBy(*burst_keys, "_size", "_event").agg(
            expr("max(if(_real, _before, null))").alias("_from"),
            expr("max(if(_real, null, _before))").alias("_to"),
        )
    )

    # After n iterations, ``reached_df`` holds the first 2**n emitted events, and each jump advances by 2**n of them.
    source_keys = [*burst_keys, "_from"]
    reached_df = pointers_df.filter("_from = 0").select(*source_keys)
    jumps_df = pointers_df.filter("_to < _size").select(*source_keys, "_to")
    while not jumps_df.isEmpty():
        newly_reached_df = reached_df.join(jumps_df, source_keys).select(
            *burst_keys, col("_to").alias("_from")
        )
        reached_df = checkpoint_df(reached_df.unionByName(newly_reached_df))
        first_hop_df = jumps_df.withColumnRenamed("_to", "_via")
        second_hop_df = jumps_df.withColumnRenamed("_from", "_via")
        jumps_df = checkpoint_df(
            first_hop_df.join(second_hop_df, [*burst_keys, "_via"]).drop("_via")
        )
    return pointers_df.join(reached_df, source_keys).select(
        *burst_keys, "_event", expr("_to - _from - 1").alias("suppressed")
    )
