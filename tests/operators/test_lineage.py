from sparkmart.operators.lineage import with_lineage
from sparkmart.plans.ingest.evolution import stamp_load_lineage
from sparkmart.sources.tables import LOAD_ID, ROW_ID, literal_table, read_table
from tests.frames import has_same_rows, collect_sorted_tuples

SCHEMA = "a string, b string, number double, list array<string>"
ROWS = [
    *[("x", None, 1.0, None)] * 25,
    (None, "x", 1.0, None),
    ("xy", "", None, None),
    ("x", "y", None, None),
    *(
        (None, None, number, None)
        for number in (None, 0.0, -0.0, float("nan"), float("nan"))
    ),
    *((None, None, None, values) for values in ([], [None], [None, "x"], ["x", None])),
]


def test_duplicates_and_near_duplicates_get_unique_ids_and_keep_their_values(spark):
    df = literal_table(spark, ROWS, SCHEMA)
    lineage_df = with_lineage(df, "1", "load", "row", copies_per_task=4)
    assert has_same_rows(df, lineage_df)
    assert len(set(collect_sorted_tuples(lineage_df, "row"))) == len(ROWS)


def test_ids_depend_on_load_id_but_not_on_order_or_partitioning(spark):
    df = literal_table(spark, ROWS, SCHEMA)
    shuffled_df = literal_table(spark, ROWS[::-1], SCHEMA).repartition(3)
    lineage_df = with_lineage(df, "1", "load", "row")
    assert has_same_rows(
        lineage_df, with_lineage(shuffled_df, "1", "load", "row", copies_per_task=4)
    )
    assert set(collect_sorted_tuples(lineage_df, "row")).isdisjoint(
        collect_sorted_tuples(with_lineage(df, "2", "load", "row"), "row")
    )


def test_ids_are_unchanged_when_duplicates_exceed_broadcast_threshold(
    spark, monkeypatch
):
    df = literal_table(spark, ROWS, SCHEMA)
    lineage_df = with_lineage(df, "1", "load", "row")
    monkeypatch.setattr("sparkmart.operators.joins.MAX_BROADCAST_BYTES", 0)
    assert has_same_rows(lineage_df, with_lineage(df, "1", "load", "row"))


def test_nested_values_equal_only_under_grouping_get_unique_ids(spark):
    df = spark.range(3).selectExpr(
        "if(id = 0, map(1, 1, 2, 2), map(2, 2, 1, 1)) as entries",
        "array(double(if(id = 0, '0.0', '-0.0'))) as zeros",
    )
    assert (
        len(set(collect_sorted_tuples(with_lineage(df, "1", "load", "row"), "row")))
        == 3
    )


def test_lineage_composes_with_renames_and_filters_on_wide_table_with_duplicates(spark):
    def rename_columns(df):
        return df.toDF(*(f"c{i}" for i in range(len(df.columns))))

    wide_df = rename_columns(
        spark.range(6).selectExpr(*(f"id % 4 + {i}" for i in range(40)))
    )
    assert (
        len(
            set(
                collect_sorted_tuples(
                    rename_columns(with_lineage(wide_df, "1", "load", "row")).filter(
                        "c0 + rand() >= 0"
                    )
                )
            )
        )
        == 6
    )


def test_unique_rows_stay_in_their_partitions(spark):
    input_df = spark.range(0, 50, numPartitions=5)
    lineage_df = with_lineage(input_df, "1", "load", "row")
    assert has_same_rows(
        *(
            df.selectExpr("id", "spark_partition_id() as place")
            for df in (input_df, lineage_df)
        )
    )


def test_job_adds_lineage_to_every_line_item(spark, any_dir):
    items_df = read_table(spark, any_dir, "lineitem")
    lineage_df = stamp_load_lineage(spark, any_dir, load_id="7.5")
    assert has_same_rows(items_df, lineage_df)
    assert (
        lineage_df.filter(f"{LOAD_ID} = '7.5'")
        .select(ROW_ID)
        .dropna()
        .distinct()
        .count()
        == items_df.count()
    )
