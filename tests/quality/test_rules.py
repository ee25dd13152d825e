import statistics
from collections import Counter

import pytest

from sparkmart.operators import joins
from sparkmart.quality import rules
from sparkmart.quality.declared import run_declared
from sparkmart.quality.report import (
    ReleaseBlockedError,
    raise_on_failure,
    summarize_results,
)
from sparkmart.quality.suite import failing_rows, run_suite, suite_results
from sparkmart.sources.tables import literal_table
from sparkmart.sources.warehouse import Warehouse
from tests.frames import make_input_df, collect_sorted_tuples


@pytest.fixture
def rows(spark):
    data = [
        (1, "a", 1.0),
        (1, "a", 2.0),
        (1, "bb", 3.0),
        (2, None, 10.0),
        (None, None, None),
        (None, None, None),
    ]
    return literal_table(spark, data, "id bigint, name string, size double")


def count_failures(df, suite) -> list[int]:
    numbered_rules = [rule.named(f"{i:03d}") for i, rule in enumerate(suite)]
    stored_counts = Counter()
    results_df = suite_results(
        lambda failures_df: stored_counts.update(
            row.test_id for row in failures_df.collect()
        ),
        df,
        numbered_rules,
    )
    reported_counts = dict(collect_sorted_tuples(results_df, "test_id", "failures"))
    assert Counter(reported_counts) == stored_counts
    return list(reported_counts.values())


def test_each_rule_type_reports_expected_failure_count(spark, rows):
    cases = [
        (rules.not_null("id").only_where("size > 0"), 0),
        (rules.not_null("name"), 3),
        (rules.unique("size"), 0),
        (rules.unique("id"), 1),
        (rules.unique("id", "size"), 0),
        (rules.unique("id", "name"), 1),
        (rules.unique_combination("id", "size").only_where("id = 1"), 0),
        (rules.unique_combination("id", "name"), 2),
        (rules.accepted_values("id", ["1", "2"]), 0),
        (rules.accepted_values("name", ["bb", None]), 2),
        (rules.accepted_values("name", []), 3),
        (rules.between("size", 1, 10), 0),
        (rules.between("size", 1, 10, strictly=True), 2),
        (rules.between("size", None, 2.5), 2),
        (rules.length_between("name", 1, 2), 0),
        (rules.length_between("name", 2, None), 2),
        (rules.not_below("size", "id"), 0),
        (rules.not_below("size", "id", strictly=True), 1),
        (rules.expression("holds", "size > 0"), 0),
        (rules.expression("breaks", "size = id"), 3),
        (rules.relationships("id", spark.range(3), "id"), 0),
        (rules.relationships("id", spark.range(2, 3).toDF("key"), "key"), 3),
        (rules.coverage("id", spark.range(4), 0.5), 0),
        (rules.coverage("id", spark.range(5), 0.5), 6),
        (rules.equal_row_count(spark.range(6)), 0),
        (rules.equal_row_count(spark.range(5)), 1),
        (rules.row_count_between(6, 6), 0),
        (rules.row_count_between(6, 6).only_where("id = 1"), 1),
        (rules.mean_between("size", 4, 4), 0),
        (rules.mean_between("size", 0, 3), 1),
        (rules.mean_between("size", 0, 3).only_where("id is null"), 0),
        (rules.median_between("size", 0, 1).only_where("id is null"), 0),
        (rules.of_type("id", "int", "bigint"), 0),
        (rules.of_type("id", "string"), 1),
        (rules.of_type("absent", "string"), 1),
        (rules.columns_in_order(["id", "name", "size"]), 0),
        (rules.columns_in_order(["name", "id", "size"]), 1),
    ]
    assert count_failures(rows, [rule for rule, _ in cases]) == [
        expected for _, expected in cases
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_overlapping_unique_keys_report_failures_independently(
    rows, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    suite = [
        rules.unique("the.name"),
        rules.unique("count", "the.name"),
        rules.unique_combination("the.name", "size"),
        rules.unique("the.name").only_where("size > 1").named("large"),
    ]
    failures_df = failing_rows(
        rows.union(rows.filter("id = 2")).toDF("count", "the.name", "size"), suite
    )
    assert Counter(map(tuple, failures_df.collect())) == Counter(
        [
            ("the.name.unique", None, "a", None, '{"row_count":2}'),
            ("table.compound_unique", 1, "a", None, '{"row_count":2}'),
            ("table.compound_unique", 2, None, None, '{"row_count":2}'),
            ("table.unique_combination", None, None, 10.0, '{"row_count":2}'),
            ("table.unique_combination", None, None, None, '{"row_count":2}'),
        ]
    )


@pytest.mark.parametrize(
    "values", [[1, 2, 3, 10], [1, 2, 2, 10], [1, 3, 10], [2], [1, 10]]
)
def test_median_rule_matches_exact_median(spark, values):
    bounds = [
        (low, high) for low in (0, 2, 2.5, 2.6, 6) for high in (2, 2.4, 2.5, 5.5, 10)
    ]
    df = literal_table(spark, [(value,) for value in values], "value int")
    failure_counts = count_failures(
        df, [rules.median_between("value", *pair) for pair in bounds]
    )
    assert failure_counts == [
        int(not low <= statistics.median(values) <= high) for low, high in bounds
    ]


def test_each_run_overwrites_failures_table(spark, rows, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for max_size in (2, 5):
        with warehouse.draft() as audit:
            run_suite(
                audit,
                "things",
                rows,
                [rules.between("size", 0, max_size), rules.unique("id")],
            )
    assert collect_sorted_tuples(warehouse.read("things_failures")) == [
        ("id.unique", 1, None, None, '{"row_count":3}'),
        ("size.between", 2, None, 10.0, None),
    ]


def test_rejects_duplicate_rule_names(rows):
    with pytest.raises(ValueError, match="id.not_null"):
        failing_rows(rows, [rules.not_null("id"), rules.not_null("id")])


def test_declared_rules_can_be_batched_across_scans(spark, rows, tmp_path):
    kinds = ["not_null", "between", "unique", "length_between"]
    rule_rows = [
        {"rule_id": i, "kind": kind, "column_name": "name", "max_value": 2}
        for i, kind in enumerate(kinds)
    ]
    audit = Warehouse(spark, str(tmp_path)).draft()
    rules_df = make_input_df(spark, "quality_rules", rule_rows)
    results_df = run_declared(audit, "own", rows, rules_df, "name", rules_per_scan=2)
    assert collect_sorted_tuples(results_df) == [
        (0, 6, 3, "fail"),
        (1, None, None, "error"),
        (2, 6, 1, "fail"),
        (3, 6, 0, "pass"),
    ]
    assert audit.read("own_failures").count() == 4


@pytest.mark.parametrize(
    ("statuses", "summary"),
    [
        (["pass"], (1, 1, 0, 0, "INFO")),
        (["pass", "warn"], (2, 1, 0, 1, "WARNING")),
        ([], (0, 0, 0, 0, "WARNING")),
        (["warn", "fail"], (2, 0, 1, 1, "ERROR")),
        (["error"], (1, 0, 1, 0, "ERROR")),
    ],
)
def test_only_fail_or_error_status_blocks_release(spark, statuses, summary):
    results_df = literal_table(
        spark,
        [(status, status) for status in statuses],
        "test_id string, status string",
    )
    assert collect_sorted_tuples(summarize_results(results_df)) == [summary]
    if summary[-1] == "ERROR":
        with pytest.raises(ReleaseBlockedError, match=statuses[-1]):
            raise_on_failure(results_df)
    else:
        raise_on_failure(results_df)
