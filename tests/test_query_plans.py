"""Test the physical plan properties that jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from sparkmart.jobs import discover_jobs
from sparkmart.models.expectations import measure_rules
from sparkmart.models.marts import FACT_COLUMNS, MARTS, build_dimension
from sparkmart.models.release import read_current_views, build_scored_staging
from sparkmart.models.staging import build_staging
from sparkmart.operators.baskets import frequent_itemsets
from sparkmart.operators.joins import filter_by_values
from sparkmart.plans.history import changes
from sparkmart.quality.rules import unique
from sparkmart.quality.suite import failing_rows
from sparkmart.scratch import materialize_to_parquet
from sparkmart.sources.tables import literal_table, read_table
from sparkmart.sources.warehouse import open_dataset, open_target
from tests.comparison import assert_matches_specification
from tests.frames import collect_sorted_tuples


@pytest.fixture
def explain(capsys, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )

    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan_of(spark, tiny_dir, explain):
    return lambda job: explain(discover_jobs()[job](spark, tiny_dir))


@pytest.fixture
def writes(monkeypatch) -> dict:
    """Capture the DataFrames written to Parquet during the test, keyed by output path."""
    dfs_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path):
        dfs_by_path[path] = writer._df
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return dfs_by_path


@pytest.mark.parametrize(
    "job",
    ["stage_breeds", "score_breeds", "sweet_spot_breeds", "latest_event_per_user"],
)
def test_deduplication_uses_map_side_limit_and_one_shuffle_without_join(plan_of, job):
    post_shuffle, pre_shuffle = plan_of(job).split("Exchange")
    assert (
        re.search("WindowGroupLimit.*Partial", pre_shuffle)
        and "Join" not in post_shuffle
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("score_breeds", "id name temperament"),
        ("metric_histograms", "id life_span weight__metric height__metric"),
        ("unscored_traits", "id temperament"),
        ("load_metrics", "id"),
    ],
)
def test_raw_scan_prunes_unused_columns(plan_of, job, columns):
    (read_schema,) = re.findall(r"breed_raw.*ReadSchema: struct<(.*)>", plan_of(job))
    assert re.findall(r"(\w+):", read_schema) == [
        *columns.split(),
        "_dlt_load_id",
        "_dlt_id",
    ]


def test_key_filters_are_pushed_down_to_scan(plan_of):
    assert "PushedFilters: [IsNotNull(id)]" in plan_of("top_longevity")
    assert "PushedFilters: [IsNull(id)]" in plan_of("null_key_rows")


@pytest.mark.parametrize("job", ["top_longevity", "preview_dim_breed"])
def test_top_n_queries_avoid_global_sort(plan_of, job):
    assert "TakeOrderedAndProject" in plan_of(job)


@pytest.mark.parametrize("job", ["sweet_spot_breeds", "size_lifespan_density"])
def test_measure_filters_do_not_reparse_text(plan_of, job):
    assert not re.search("Filter .*regexp_extract", plan_of(job))


def test_flaky_test_streaks_aggregates_before_shuffle(plan_of):
    operators = re.findall(
        r"- (Exchange|Window|Generate|\w+Aggregate)\b", plan_of("flaky_test_streaks")
    )
    assert (
        "Exchange"
        not in operators[operators.index("Window") - 1 : operators.index("Generate")]
    )


def test_widest_codegen_stages_stay_below_jit_method_size_limit(
    spark, tiny_dir, configure, capsys
):
    configure({"spark.sql.adaptive.enabled": "false"})
    raw_df = read_table(spark, tiny_dir, "breed_raw")
    jobs = ["breed_change_history", "load_change_counts", "sweet_spot_breeds"]
    models = [build_scored_staging(raw_df), build_dimension(build_staging(raw_df))]
    for df in [*models, *(discover_jobs()[job](spark, tiny_dir) for job in jobs)]:
        df.explain("codegen")
        assert (
            max(
                map(
                    int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
                )
            )
            < 8000
        )


def test_all_row_rules_share_one_scan(spark, explain):
    facts_df = materialize_to_parquet(
        spark.range(3).select(*(col("id").alias(name) for name in FACT_COLUMNS)),
        "facts",
    )
    plan = explain(failing_rows(facts_df, measure_rules()))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_nested_unique_keys_share_one_full_shuffle_on_narrowest_key(
    spark, explain, writes
):
    df = materialize_to_parquet(
        spark.range(9).selectExpr("id % 8 as id", "string(id) as name"), "named"
    )
    plan = explain(failing_rows(df, [unique("id", "name"), unique("id")]))
    (key_count_plan,) = [
        explain(written_df)
        for path, written_df in writes.items()
        if "/repeated-keys-" in path
    ]
    assert key_count_plan.count("Exchange") == 1 and "name#" not in key_count_plan
    assert (
        re.findall("Exchange hashpartitioning|LeftSemi", plan)
        == ["Exchange hashpartitioning", "LeftSemi"] * 2
    )


@pytest.mark.parametrize(
    ("job", "condition"), [("latest_load_rows", "= 9.5"), ("stage_as_of_date", "10.5")]
)
def test_stored_raw_table_scan_prunes_partitions_by_load_id(
    spark, awkward_dir, tmp_path, explain, job, condition
):
    open_dataset(spark, str(tmp_path)).replace(
        "breed_raw", read_table(spark, awkward_dir, "breed_raw")
    )
    (tmp_path / "raw" / "load_runs.parquet").symlink_to(
        f"{awkward_dir}/load_runs.parquet"
    )
    result_df = discover_jobs()[job](spark, str(tmp_path / "raw"))
    (partition_filters,) = re.findall(
        r"PartitionFilters: \[(.*?)\]", explain(result_df)
    )
    assert "_dlt_load_id" in partition_filters and condition in partition_filters
    assert_matches_specification(result_df, awkward_dir, job)


@pytest.mark.parametrize(("max_listed", "is_joined"), [(2, False), (1, True)])
def test_filter_by_values_falls_back_to_join_above_limit(
    spark, explain, max_listed, is_joined
):
    df = literal_table(spark, zip(["a", "a", "b", "it's", None]), "key string")
    filtered_df = filter_by_values(
        df,
        literal_table(spark, zip(["a", "a", "it's", None]), "key string"),
        max_listed,
    )
    assert ("Join" in explain(filtered_df), collect_sorted_tuples(filtered_df)) == (
        is_joined,
        [("a",), ("a",), ("it's",)],
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("exact_price_statistics", "lineitem"),
        ("check_lineitem_rules", "lineitem"),
        ("score_with_lexicons", "breed_raw"),
    ],
)
def test_large_table_is_scanned_once(plan_of, explain, writes, job, table):
    plans = plan_of(job) + "".join(map(explain, writes.values()))
    assert len(re.findall(f"FileScan.*{table}.parquet", plans)) == 1


def test_find_stale_marts_scans_raw_table_and_each_mart_once(
    spark, tiny_dir, tmp_path, explain, writes
):
    discover_jobs()["rebuild_models"](spark, tiny_dir, str(tmp_path))
    writes.clear()
    plans = explain(
        discover_jobs()["find_stale_marts"](spark, str(tmp_path))
    ) + "".join(map(explain, writes.values()))
    for table in ("breed_raw.parquet", *MARTS):
        assert len(re.findall(f"FileScan.*/{table}", plans)) == 1, table
    assert len(re.findall("FileScan.*/current-", plans)) == len(MARTS)


def test_staging_view_key_filter_is_pushed_down_to_raw_table(
    spark, tiny_dir, tmp_path, explain
):
    discover_jobs()["rebuild_models"](spark, tiny_dir, str(tmp_path))
    staging_df = read_current_views(open_target(spark, str(tmp_path)).draft())[
        "staging"
    ]
    plan = explain(staging_df.filter("breed_id = 7").select("breed_name"))
    (scan,) = re.findall("FileScan.*breed_raw.parquet.*", plan)
    assert "EqualTo(id,7)" in scan and "history" not in plan


def test_change_history_shuffles_and_sorts_content_once(spark, tiny_dir, capsys):
    changes.breed_change_history(spark, tiny_dir).explain("formatted")
    plan = capsys.readouterr().out
    for operator in ("Exchange", "Sort"):
        assert (
            sum(
                "content#" in columns
                for columns in re.findall(rf"\) {operator}\nInput (.*)", plan)
            )
            == 1
        )
    assert plan.count("ReadSchema") == 1


@pytest.mark.parametrize("max_listed", [1, 1000])
def test_skewed_breed_keys_are_deduplicated_before_shuffle(
    spark, awkward_dir, explain, monkeypatch, max_listed
):
    monkeypatch.setattr(changes, "FLOOD_ROWS", 3)
    monkeypatch.setattr(changes, "MAX_LISTED_VALUES", max_listed)
    history_df = changes.breed_change_history(spark, awkward_dir)
    post_shuffle, pre_shuffle = re.split(
        r"Exchange hashpartitioning\(id#\w+, \d+\)", explain(history_df)
    )
    assert (
        re.search("WindowGroupLimit.*Partial", pre_shuffle)
        and "Exchange" not in post_shuffle
    )
    assert_matches_specification(history_df, awkward_dir, "breed_change_history")


def test_compaction_shuffles_long_text_once(spark, tiny_dir, writes, capsys):
    discover_jobs()["compact_raw_history"](spark, tiny_dir)
    (compacted_df,) = writes.values()
    compacted_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert sum("history#" in columns for columns in shuffle_inputs) == 1


def test_infrequent_items_are_pruned_before_extending_itemsets(spark, writes):
    baskets_df = literal_table(
        spark,
        [(["a", "b", "c", f"rare{i}"],) for i in range(9)],
        "basket array<string>",
    )
    assert frequent_itemsets(baskets_df, "basket", 2, 0).count() == 7
    candidates_by_level = [
        collect_sorted_tuples(df) for path, df in writes.items() if "/growing-" in path
    ]
    assert candidates_by_level[0] == [(["a"], ["b", "c"], 9), (["b"], ["c"], 9)]
