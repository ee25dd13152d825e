"""Summarize data test results and block the release on failures."""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, when

log = logging.getLogger(__name__)


class ReleaseBlockedError(RuntimeError):
    """Raised when a test of severity ``error`` fails or cannot run."""

    def __init__(self, test_ids: Sequence[str]):
        super().__init__(
            f"{len(test_ids)} data tests block the release: {', '.join(test_ids)}"
        )
        self.test_ids = list(test_ids)


def log_level() -> Column:
    """Derive the log level from the ``failed`` and ``warnings`` counts. Null counts map to ``WARNING``."""
    return expr(
        "case when failed > 0 then 'ERROR' when warnings = 0 then 'INFO' else 'WARNING' end"
    )


def summarize_results(results: DataFrame, *group_columns: str) -> DataFrame:
    """Return ``total_tests``, ``passed``, ``failed``, ``warnings`` and the log ``level`` for each group.

    A test that could not run counts as failed. An empty result set gets the level ``WARNING``.
    """
    counts = results.groupBy(*group_columns).agg(
        expr("count(*) as total_tests"),
        expr("count_if(status = 'pass') as passed"),
        expr("count_if(status in ('fail', 'error')) as failed"),
        expr("count_if(status = 'warn') as warnings"),
    )
    return counts.withColumn(
        "level", when(expr("total_tests = 0"), "WARNING").otherwise(log_level())
    )


def log_summary(results: DataFrame) -> None:
    """Log the summary at its derived level as one JSON line, with the fields that alert policies match on."""
    summary = summarize_results(results).first().asDict()
    level = summary.pop("level")
    log.log(
        getattr(logging, level),
        json.dumps({"component": "data-tests", "severity": level, "summary": summary}),
    )


def raise_on_failure(results: DataFrame) -> None:
    """Raise ``ReleaseBlockedError`` if any test has the status ``fail`` or ``error``."""
    qualified_id = concat_ws(
        ".", *(column for column in ("model", "test_id") if column in results.columns)
    )
    if (
        blocking_tests := results.filter("status in ('fail', 'error')")
        .select(qualified_id)
        .collect()
    ):
        raise ReleaseBlockedError(sorted(test_id for (test_id,) in blocking_tests))
