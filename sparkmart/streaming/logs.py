"""Monitor the service log, handling duplicate, late and out-of-order entries.

There is no watermark, so late entries are never dropped and the streams' state retains every counted entry ID.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, window
from pyspark.sql.streaming import DataStreamWriter

from sparkmart.operators.joins import skew_aware_join
from sparkmart.operators.rate_limit import rate_limit
from sparkmart.scratch import materialize_to_parquet
from sparkmart.sources.warehouse import Draft, Warehouse, open_target
from sparkmart.streaming.batches import (
    DEFAULT_NUM_BATCHES,
    run_table_stream,
    build_warehouse_writer,
    deduplicate_stream,
)

HOURLY_ERRORS = "hourly_errors"
ALERT_ENTRIES = "alert_entries"
NOTIFICATIONS = "notifications"


class Policy(NamedTuple):
    """An alert policy: a SQL predicate on log entries and the minimum interval between notifications."""

    matches: str
    period_seconds: int


_GLOBAL_ERROR = "resource_type = 'global' and severity = 'ERROR'"
POLICIES = {
    "test_failures": Policy(
        f"{_GLOBAL_ERROR} and component = 'data-tests' and summary.failed > 0", 3600
    ),
    "run_failures": Policy(
        f"{_GLOBAL_ERROR} and component in ('data-tests', 'ingestion')", 1800
    ),
}

_WATCHED_COLUMNS = (
    "entry_id",
    "deployment_id",
    "logged_at",
    "resource_type",
    "component",
    "severity",
    "summary",
)
_ALERT_GROUP = ["policy", "deployment_id"]


def follow_hourly_errors(logs: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Update ``hourly_errors``, counting each entry in its event-time window regardless of how late it arrives."""
    hourly_counts_df = (
        _deduplicate_entries(logs, "component", "severity", "summary.failed")
        .groupBy(window("logged_at", "1 hour"), "component")
        .agg(
            expr("count(*) as entries"),
            expr("count_if(severity = 'ERROR') as errors"),
            expr("count_if(severity = 'WARNING') as warnings"),
            expr("coalesce(sum(failed), 0) as failed_tests"),
        )
        .selectExpr("window.start as window_start", "* except (window)")
    )

    def upsert_batch(draft: Draft, updated_counts_df: DataFrame) -> None:
        draft.upsert(HOURLY_ERRORS, updated_counts_df, ["window_start", "component"])

    return build_warehouse_writer(
        hourly_counts_df, warehouse, HOURLY_ERRORS, upsert_batch
    ).outputMode("update")


def follow_failure_alerts(logs: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Update ``notifications`` for all policies, rate-limited in event-time order. Nothing is actually sent."""
    matching_df = logs.filter(
        " or ".join(f"({policy.matches})" for policy in POLICIES.values())
    )
    match_exprs = [f"{policy.matches} as {name}" for name, policy in POLICIES.items()]
    stack_args = ", ".join(
        f"'{name}', {policy.period_seconds}, {name}"
        for name, policy in POLICIES.items()
    )
    entries_df = (
        _deduplicate_entries(matching_df, "deployment_id", *match_exprs)
        .selectExpr(
            "*", f"stack({len(POLICIES)}, {stack_args}) as (policy, period, matches)"
        )
        .filter("matches")
        .select(*_ALERT_GROUP, "period", "entry_id", "logged_at")
    )
    return build_warehouse_writer(
        entries_df, warehouse, "failure_alerts", _recompute_notifications
    )


def stream_hourly_errors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: str = "dev",
    batches: int = DEFAULT_NUM_BATCHES,
    state_stores: int | None = None,
) -> DataFrame:
    """Count the log stream's entries, errors, warnings and failed tests per component and hour."""
    warehouse = open_target(spark, output, target)
    run_table_stream(
        data_dir,
        "service_logs",
        _WATCHED_COLUMNS,
        follow_hourly_errors,
        warehouse,
        batches,
        state_stores,
    )
    return warehouse.read(HOURLY_ERRORS)


def stream_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: str = "dev",
    batches: int = DEFAULT_NUM_BATCHES,
    state_stores: int | None = None,
) -> DataFrame:
    """Raise rate-limited alerts from the log stream when data tests or ingestion runs fail.

    Per policy and deployment, an entry triggers a notification if a full period has elapsed since the previous one.
    ``suppressed`` counts the entries until the next notification. A late entry can revise later notifications.
    """
    warehouse = open_target(spark, output, target)
    run_table_stream(
        data_dir,
        "service_logs",
        _WATCHED_COLUMNS,
        follow_failure_alerts,
        warehouse,
        batches,
        state_stores,
    )
    return warehouse.read(NOTIFICATIONS)


def _deduplicate_entries(logs: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_stream(
        logs.selectExpr("entry_id", "logged_at", *columns), "entry_id"
    )


def _recompute_notifications(draft: Draft, batch: DataFrame) -> None:
    """Recompute each group from the last notification before its earliest new entry, leaving older ones unchanged."""
    new_entries_df = draft.append(ALERT_ENTRIES, batch)
    if NOTIFICATIONS not in draft:
        draft.replace(NOTIFICATIONS, _rate_limit_alerts(new_entries_df))
        return
    notifications_df = draft.read(NOTIFICATIONS)
    earliest_df = new_entries_df.groupBy(*_ALERT_GROUP).agg(
        F.min("logged_at").alias("earliest")
    )
    prior_notifications_df = notifications_df.join(earliest_df, _ALERT_GROUP).filter(
        "logged_at < earliest"
    )
    restart_times_df = materialize_to_parquet(
        earliest_df.unionByName(prior_notifications_df, allowMissingColumns=True)
        .groupBy(*_ALERT_GROUP)
        .agg(expr("coalesce(max(logged_at), max(earliest)) as restart")),
        "restarts",
    )
    (min_restart_time,) = restart_times_df.selectExpr("string(min(restart))").first()

    def filter_affected_rows(df: DataFrame) -> DataFrame:
        # The first filter is pushed down to the scan, which skips files that contain only older rows.
        recent_df = df.filter(
            col("logged_at") >= lit(min_restart_time).cast("timestamp_ntz")
        )
        return skew_aware_join(recent_df, restart_times_df, _ALERT_GROUP).filter(
            "logged_at >= restart"
        )

    recomputed_df = _rate_limit_alerts(filter_affected_rows(draft.read(ALERT_ENTRIES)))
    draft.upsert(
        NOTIFICATIONS,
        recomputed_df,
        ["policy", "entry_id"],
        remove=filter_affected_rows(notifications_df),
    )


def _rate_limit_alerts(entries_df: DataFrame) -> DataFrame:
    return rate_limit(entries_df, _ALERT_GROUP, "logged_at", "entry_id", "period")
