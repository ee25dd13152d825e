import shutil

import pytest

from sparkmart.filesystem import FileSystem
from sparkmart.session import run_concurrently
from sparkmart.sources import warehouse as warehouses
from sparkmart.sources.tables import literal_table
from sparkmart.sources.warehouse import StreamBatch, Warehouse, open_target
from tests.frames import collect_sorted_tuples


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def table(spark):
    return lambda *rows: literal_table(spark, rows, "key int, value string")


def test_draft_changes_become_visible_atomically_on_publish(warehouse, table):
    warehouse.replace("a", table((1, "old")))
    with warehouse.draft() as draft:
        draft.replace("a", table((1, "new")))
        draft.replace("b", table())
        assert (
            collect_sorted_tuples(warehouse.read("a")) == [(1, "old")]
            and "b" not in warehouse
        )
    assert (
        collect_sorted_tuples(warehouse.read("a")) == [(1, "new")]
        and collect_sorted_tuples(warehouse.read("b")) == []
    )
    assert len(warehouse.stale_folders()) == 1


def test_failed_job_leaves_tables_unchanged(warehouse, table):
    warehouse.replace("a", table((1, "old")))
    with pytest.raises(InterruptedError), warehouse.draft() as draft:
        draft.append("a", table((2, "lost")))
        raise InterruptedError
    assert collect_sorted_tuples(warehouse.read("a")) == [(1, "old")]


def test_publish_raises_on_write_conflict(warehouse, table):
    stale_draft = warehouse.draft()
    stale_draft.replace("a", table((1, "slow")))
    warehouse.replace("a", table((1, "fast")))
    with pytest.raises(RuntimeError, match="another job"):
        warehouse.publish(stale_draft)


def test_jobs_writing_different_tables_can_publish_concurrently(
    spark, warehouse, table
):
    drafts = {f"table_{i}": warehouse.draft() for i in range(10)}
    for name, draft in drafts.items():
        draft.replace(name, table())
    run_concurrently(spark, lambda name: warehouse.publish(drafts[name]), drafts)
    assert all(name in warehouse for name in drafts)


def test_publish_retries_on_manifest_version_conflict(
    warehouse, table, tmp_path, monkeypatch
):
    def move_with_conflict(fs, source, target):
        monkeypatch.undo()
        shutil.copy(tmp_path / "_manifests" / "00000001.json", target)
        fs.move(source, target)

    warehouse.replace("a", table())
    monkeypatch.setattr(FileSystem, "move", move_with_conflict)
    warehouse.replace("b", table())
    assert "a" in warehouse and "b" in warehouse


def test_read_succeeds_after_old_manifest_is_deleted(warehouse, table, tmp_path):
    for version in (1, 2, 3):
        warehouse.replace("a", table((version, "x")))
    (tmp_path / "_manifests" / "00000001.json").unlink()
    assert collect_sorted_tuples(warehouse.read("a")) == [(3, "x")]


def test_manifests_are_relisted_only_if_cached_version_is_deleted(
    spark, warehouse, table, tmp_path, monkeypatch
):
    idle_reader = Warehouse(spark, str(tmp_path))
    active_reader = Warehouse(spark, str(tmp_path))
    warehouse.replace("a", table((1, "x")))
    assert all("a" in reader for reader in (warehouse, idle_reader, active_reader))
    with monkeypatch.context() as patch:
        patch.delattr(FileSystem, "last_name")
        for version in (2, 3):
            warehouse.replace("a", table((version, "x")))
        assert collect_sorted_tuples(active_reader.read("a")) == [(3, "x")]
    for version in (1, 2):
        (tmp_path / "_manifests" / f"{version:08d}.json").unlink()
    assert collect_sorted_tuples(idle_reader.read("a")) == [(3, "x")]


def test_compaction_merges_small_appends_and_skips_large_ones(
    spark, warehouse, table, monkeypatch
):
    monkeypatch.setattr(warehouses, "MAX_PENDING_APPENDS", 3)
    monkeypatch.setattr(warehouses, "SMALL_PART_BYTES", 50_000)
    with warehouse.draft() as draft:
        large_files = set(
            draft.append(
                "a", spark.range(5000).selectExpr("-1 as key", "md5(string(id)) value")
            ).inputFiles()
        )
        for i in range(8):
            assert collect_sorted_tuples(draft.append("a", table((i // 2, None)))) == [
                (i // 2, None)
            ]
    stored_df = warehouse.read("a")
    assert collect_sorted_tuples(stored_df, "key") == [(-1,)] * 5000 + [
        (i // 2,) for i in range(8)
    ]
    assert (
        large_files < set(stored_df.inputFiles())
        and len(stored_df.inputFiles()) == len(large_files) + 1
    )


def test_compaction_preserves_partitioning_and_does_not_restore_dropped_loads(
    spark, warehouse, monkeypatch
):
    def make_loads_df(*load_ids):
        return literal_table(
            spark,
            [(load_id, 1) for load_id in load_ids],
            "_dlt_load_id string, id long",
        )

    monkeypatch.setattr(warehouses, "MAX_PENDING_APPENDS", 3)
    with warehouse.draft() as draft:
        first_append_df = draft.append(
            "breed_raw", make_loads_df("alone", "1.5", "bad", "")
        )
        draft.append("breed_raw", make_loads_df("1.5", "bad", None))
        draft.take_out("breed_raw", make_loads_df("bad").drop("id"))
        draft.append("breed_raw", make_loads_df("1.5"))
    stored_df = warehouse.read("breed_raw")
    assert collect_sorted_tuples(stored_df) == collect_sorted_tuples(
        make_loads_df("alone", "1.5", "1.5", "1.5", "", None)
    )
    assert (
        len(stored_df.inputFiles()) == 3
        and len(set(stored_df.inputFiles()) & set(first_append_df.inputFiles())) == 1
    )


def test_append_adds_columns_without_rewriting_files(spark, warehouse, table):
    initial_files = set(warehouse.replace("a", table((1, "x"))).inputFiles())
    with warehouse.draft() as draft:
        draft.append("a", literal_table(spark, [(True, 2)], "extra boolean, key int"))
        with pytest.raises(ValueError, match="stored as int"):
            draft.append("a", literal_table(spark, [("3",)], "key string"))
    assert collect_sorted_tuples(warehouse.read("a")) == [
        (1, "x", None),
        (2, None, True),
    ]
    assert initial_files < set(warehouse.read("a").inputFiles())


@pytest.mark.parametrize(("max_pending", "rewrite_share"), [(16, 0), (2, 0), (2, 100)])
def test_upsert_replaces_or_deletes_all_rows_for_a_key(
    warehouse, table, monkeypatch, max_pending, rewrite_share
):
    monkeypatch.setattr(warehouses, "MAX_PENDING_UPSERTS", max_pending)
    monkeypatch.setattr(warehouses, "REWRITE_SHARE", rewrite_share)
    with warehouse.draft() as draft:
        draft.upsert(
            "a",
            table((None, "a"), (1, "a"), (1, "b"), (2, "a"), (3, "a"), (4, "a")),
            ["key"],
        )
        initial_files = set(draft.read("a").inputFiles())
        draft.upsert(
            "a",
            table((None, "b"), (1, "c")),
            ["key"],
            remove=table((1, ""), (2, ""), (3, "")),
        )
        draft.upsert("a", table((None, "c"), (2, "d"), (2, "d")), ["key"])
        assert collect_sorted_tuples(draft.read("a")) == [
            (None, "c"),
            (1, "c"),
            (2, "d"),
            (2, "d"),
            (4, "a"),
        ]
        draft.upsert("a", table((2, "e")), ["key"])
    assert collect_sorted_tuples(warehouse.read("a")) == [
        (None, "c"),
        (1, "c"),
        (2, "e"),
        (4, "a"),
    ]
    assert initial_files.isdisjoint(warehouse.read("a").inputFiles()) == (
        (max_pending, rewrite_share) == (2, 0)
    )


def test_raw_table_preserves_string_load_ids_and_drops_partitions_without_rewrite(
    spark, warehouse
):
    load_ids = [
        "9.5",
        "9.50",
        "10.5",
        "007",
        "",
        " a/b=c%",
        "é" * 300,
        "__HIVE_DEFAULT_PARTITION__",
        None,
    ]
    df = literal_table(
        spark,
        [(load_id, i) for i, load_id in enumerate(load_ids)],
        "_dlt_load_id string, id long",
    )
    with warehouse.draft() as draft:
        assert draft.replace("breed_raw", df.limit(0)).isEmpty()
        draft.append("breed_raw", df)
        draft.append("breed_raw", df)
        assert collect_sorted_tuples(draft.read("breed_raw")) == collect_sorted_tuples(
            df.union(df)
        )
        assert collect_sorted_tuples(
            draft.partitions("breed_raw")
        ) == collect_sorted_tuples(df, "_dlt_load_id")

        retained_files = {
            path for path in draft.read("breed_raw").inputFiles() if "=9.50/" in path
        }
        dropped_df = draft.take_out(
            "breed_raw",
            literal_table(spark, [("9.5",), ("",), ("absent",)], "_dlt_load_id string"),
        )
    assert collect_sorted_tuples(dropped_df, "id") == [(0,), (0,), (4,), (4,)]
    assert collect_sorted_tuples(warehouse.read("breed_raw")) == collect_sorted_tuples(
        df.union(df).filter("id not in (0, 4)")
    )
    assert set() < retained_files < set(warehouse.read("breed_raw").inputFiles())
    stale_partitions = sorted(
        folder.partition("_dlt_load_id=")[2] for folder in warehouse.stale_folders()
    )
    assert stale_partitions == [
        "",
        "9.5",
        "9.5",
        "__HIVE_DEFAULT_PARTITION__",
        "__HIVE_DEFAULT_PARTITION__",
    ]


def test_publishing_stream_batch_is_idempotent(warehouse, table):
    for batch_id in (0, 0, 1):
        draft = warehouse.draft()
        draft.append("a", table((batch_id, "x")))
        warehouse.publish(draft, StreamBatch("feed", "query", batch_id))
    assert collect_sorted_tuples(warehouse.read("a")) == [(0, "x"), (1, "x")]


@pytest.mark.parametrize(
    ("query_id", "number"), [("other", 1), ("other", 2), ("query", 0), ("query", 3)]
)
def test_rejects_stream_batch_out_of_sequence_or_from_another_query(
    warehouse, query_id, number
):
    for batch_id in (0, 1):
        warehouse.publish(warehouse.draft(), StreamBatch("feed", "query", batch_id))
    with pytest.raises(RuntimeError, match="checkpoint"):
        warehouse.publish(warehouse.draft(), StreamBatch("feed", query_id, number))


def test_rejects_unknown_target(spark, tmp_path):
    with pytest.raises(ValueError, match="target"):
        open_target(spark, str(tmp_path), "staging")
