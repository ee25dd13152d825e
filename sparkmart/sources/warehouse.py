"""Write-audit-publish storage for named Parquet tables, with atomic multi-table commits.

Overwriting a Parquet directory deletes the old table before the new one exists, and can't span
multiple tables. Instead, every write goes to a new directory, and a small versioned manifest lists
each table's directories. A write is visible to readers only once its manifest is published, so a job
that is interrupted or blocked before then leaves the published tables unchanged.

Each table supports one writer at a time. Multiple applications can share a warehouse only on file systems
where a rename never overwrites, such as HDFS. Nothing is ever deleted: ``stale_folders`` lists what can be expired.
Old manifests can also be expired, oldest first.
"""

import json
import threading
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.types import StructType

from sparkmart.filesystem import FileSystem
from sparkmart.operators.joins import skew_aware_join, null_safe_join, filter_by_values
from sparkmart.operators.schemas import widen_schema
from sparkmart.scratch import resolve_output_dir
from sparkmart.session import run_concurrently
from sparkmart.sources.partitions import (
    partition_value,
    read_partitions,
    write_partitions,
)

TARGETS = ("dev", "prod")

# These tables are partitioned, so filters on the given column benefit from partition pruning.
PARTITION_COLUMNS = {"breed_raw": "_dlt_load_id"}

# Upserts are stored as deltas and merged on read. After this many they are compacted: into the base
# table if they have reached this fraction of its size, and otherwise into a single delta.
MAX_PENDING_UPSERTS = 16
REWRITE_SHARE = 0.2

# Compact small parts after this many appends, so a long-running stream doesn't leave one directory per batch.
MAX_PENDING_APPENDS = 32
SMALL_PART_BYTES = 32 * 2**20

PUBLISH_ATTEMPTS = 5
_publish_lock = threading.Lock()


class StreamBatch(NamedTuple):
    """A micro-batch identifier. Spark assigns a new ``query_id`` whenever a stream starts without its checkpoint."""

    stream: str
    query_id: str
    number: int


class Warehouse:
    """The published tables under one root directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._files = FileSystem(spark, self.folder)
        self._version_seen = 0

    def __contains__(self, table: str) -> bool:
        return table in self.draft()

    def read(self, table: str) -> DataFrame:
        return self.draft().read(table)

    def create_views(self) -> None:
        """Register the current snapshot of each published table as a temporary view of the same name."""
        snapshot = self.draft()
        for table in snapshot.tables:
            snapshot.read(table).createOrReplaceTempView(table)

    def draft(self) -> "Draft":
        """Start a draft from the latest published snapshot."""
        return Draft(self, self._manifest()[1]["tables"])

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df``, publish it, and return the data read back from storage."""
        draft = self.draft()
        stored_df = draft.replace(table, df)
        self.publish(draft)
        return stored_df

    def publish(self, draft: "Draft", batch: StreamBatch | None = None) -> None:
        """Commit a draft's changes atomically. A micro-batch is published only once."""
        with _publish_lock:
            for _ in range(PUBLISH_ATTEMPTS):
                # Retry if another application commits the next version first.
                with suppress(FileExistsError):
                    return self._write_next_manifest(draft, batch)
        raise RuntimeError(
            f"too many jobs are publishing to {self.folder}; start this one again"
        )

    def stale_folders(self) -> list[str]:
        """List the directories referenced only by older manifests or unpublished drafts."""
        live_parts = {
            part
            for entry in self.draft().tables.values()
            for part in entry["parts"] + entry["upserts"]
        }
        live_parent_dirs = {part.rpartition("/")[0] for part in live_parts}

        def find_unreferenced(folder: str) -> Iterator[str]:
            for part in (
                f"{folder}/{name}"
                for name in self._files.names(f"{self.folder}/{folder}")
            ):
                if part in live_parent_dirs:
                    yield from find_unreferenced(part)
                elif part not in live_parts:
                    yield f"{self.folder}/{part}"

        return [
            path
            for table in self._files.names(self.folder)
            for path in find_unreferenced(table)
        ]

    def _write_next_manifest(self, draft: "Draft", batch: StreamBatch | None) -> None:
        version, manifest = self._manifest()
        if batch and not self._record_batch(manifest, batch):
            return
        changed = [
            table
            for table in draft.origin | draft.tables
            if draft.tables.get(table) != draft.origin.get(table)
        ]
        if conflicts := [
            table
            for table in changed
            if manifest["tables"].get(table) != draft.origin.get(table)
        ]:
            raise RuntimeError(
                f"another job changed {conflicts} in {self.folder}; start this one again"
            )
        tables = manifest["tables"] | {
            table: draft.tables.get(table) for table in changed
        }
        manifest["tables"] = {table: entry for table, entry in tables.items() if entry}
        temp_path = f"{self.folder}/_pending/{uuid.uuid4().hex}.json"
        self._files.write_text(temp_path, json.dumps(manifest))
        self._files.move(temp_path, self._manifest_path(version + 1))

    def _record_batch(self, manifest: dict, batch: StreamBatch) -> bool:
        """Record a stream's next batch in the manifest, or return False for a replay of its last batch.

        Any other batch raises an error, because it would lose or duplicate rows.
        """
        last_batch_id = manifest["batches"].get(batch.stream, -1)
        query_id = manifest.setdefault("query_ids", {}).setdefault(
            batch.stream, batch.query_id
        )
        if batch.query_id != query_id or batch.number not in (
            last_batch_id,
            last_batch_id + 1,
        ):
            raise RuntimeError(
                f"the checkpoint of the stream {batch.stream!r} doesn't belong to the tables in {self.folder}; "
                "restore the one that does, or stream into a new output"
            )
        manifest["batches"][batch.stream] = batch.number
        return batch.number > last_batch_id

    def _manifest(self) -> tuple[int, dict]:
        version = self._version_seen = self._newest_version(self._version_seen)
        if not version:
            return 0, {"tables": {}, "batches": {}}
        return version, json.loads(self._files.read_text(self._manifest_path(version)))

    def _newest_version(self, known: int) -> int:
        """Find the latest version, probing forward from ``known`` if it exists to avoid a full listing per batch."""
        if not self._files.exists(self._manifest_path(known)):
            return int(
                (
                    self._files.last_name(f"{self.folder}/_manifests/*.json") or "0"
                ).removesuffix(".json")
            )
        while self._files.exists(self._manifest_path(known + 1)):
            known += 1
        return known

    def _manifest_path(self, version: int) -> str:
        return f"{self.folder}/_manifests/{version:08d}.json"


class Draft:
    """A warehouse transaction whose writes are visible only through this draft until it is published.

    As a context manager, it publishes when the block exits without an exception.
    """

    def __init__(self, warehouse: Warehouse, origin: dict[str, dict]):
        self.warehouse = warehouse
        self.origin = origin
        self.tables = dict(origin)

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is None:
            self.warehouse.publish(self)

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def read(self, table: str) -> DataFrame:
        if table not in self:
            raise KeyError(f"no table {table!r} in {self.warehouse.folder}")
        entry = self.tables[table]
        base_df = self._scan(table, entry["parts"], self._schema(table))
        if not entry["upserts"]:
            return base_df
        unchanged_df = null_safe_join(
            base_df,
            self._upserts(table).select(*entry["key"]),
            entry["key"],
            "left_anti",
        )
        return unchanged_df.unionByName(
            self._last_upserts(table).filter("not _removed").drop("_upsert", "_removed")
        )

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the data read back from storage."""
        self.tables[table] = {
            "schema": df.schema.jsonValue(),
            "parts": self._write(table, df),
            "upserts": [],
        }
        return self.read(table)

    def adopt(self, table: str, path: str, schema: StructType) -> None:
        """Register external Parquet files as a table without copying them. The files must not move or change."""
        part = FileSystem(self.warehouse.spark, path).qualified(path)
        self.tables[table] = {
            "schema": schema.jsonValue(),
            "parts": [part],
            "upserts": [],
        }

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append and return rows, adding any new columns to the schema. Only small parts are ever rewritten."""
        return self._scan(table, self._add_parts(table, df), df.schema)

    def drop(self, table: str) -> None:
        """Drop a table if it exists, without deleting its data files."""
        self.tables.pop(table, None)

    def partitions(self, table: str) -> DataFrame:
        """Return a table's distinct partition values. Only parts with no value in their path are scanned."""
        column, (value_by_part, mixed_parts) = PARTITION_COLUMNS[
            table
        ], self._split_parts(table)
        path_values = pa.table(
            {column: pa.array(set(value_by_part.values()), pa.string())}
        )
        scanned_values_df = self._scan(table, mixed_parts, self._schema(table)).select(
            column
        )
        return (
            self.warehouse.spark.createDataFrame(path_values)
            .union(scanned_values_df)
            .distinct()
        )

    def take_out(self, table: str, values_df: DataFrame) -> DataFrame:
        """Delete and return the rows with the given partition values. Single-value parts aren't rewritten."""
        column, (value_by_part, mixed_parts) = PARTITION_COLUMNS[
            table
        ], self._split_parts(table)
        deleted_df = filter_by_values(self.read(table), values_df)
        mixed_df = self._scan(table, mixed_parts, self._schema(table))
        deleted_values = {
            value
            for (value,) in filter_by_values(
                self.partitions(table), values_df
            ).collect()
        }
        if not filter_by_values(mixed_df, values_df).isEmpty():
            mixed_parts = self._write(
                table, skew_aware_join(mixed_df, values_df, [column], "left_anti")
            )
        retained_parts = [
            part for part, value in value_by_part.items() if value not in deleted_values
        ]
        self.tables[table] = self.tables[table] | {
            "parts": retained_parts + mixed_parts
        }
        return deleted_df

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite multiple tables concurrently."""
        return run_concurrently(
            self.warehouse.spark,
            lambda table: self.replace(table, tables[table]),
            tables,
        )

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to multiple tables concurrently."""
        run_concurrently(
            self.warehouse.spark,
            lambda table: self._add_parts(table, tables[table]),
            tables,
        )

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        remove: DataFrame | None = None,
    ) -> None:
        """Replace all existing rows for each key in ``df``, writing only the changes.

        Keys need not be unique, and key matching is null-safe. Existing rows for the keys in ``remove``
        are deleted even if ``df`` has no replacement for them.
        """
        if table not in self:
            self.replace(table, df)
            return
        entry = self.tables[table]
        if entry.get("key", list(key)) != list(key):
            raise ValueError(f"{table!r} is keyed by {entry['key']}, not {list(key)}")
        schema = widen_schema(self._schema(table), df.schema)
        changes_df = df.withColumn("_removed", lit(False))
        if remove is not None:
            tombstones_df = remove.select(*key).withColumn("_removed", lit(True))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        upserts = entry["upserts"] + self._write(
            table, changes_df.withColumn("_upsert", lit(len(entry["upserts"])))
        )
        self.tables[table] = entry | {
            "schema": schema.jsonValue(),
            "key": list(key),
            "upserts": upserts,
        }
        if len(upserts) >= MAX_PENDING_UPSERTS:
            self._merge_upserts(table)

    def _add_parts(self, table: str, df: DataFrame) -> list[str]:
        entry = self.tables.get(table, {"parts": [], "upserts": []})
        if entry["upserts"]:
            raise ValueError(
                f"{table!r} is kept by upserts, which would hide appended rows"
            )
        schema = (
            widen_schema(self._schema(table), df.schema) if table in self else df.schema
        )
        parts = self._write(table, df)
        appends = [*entry.get("appends", []), parts]
        self.tables[table] = entry | {
            "schema": schema.jsonValue(),
            "parts": entry["parts"] + parts,
            "appends": appends,
        }
        if len(appends) >= MAX_PENDING_APPENDS:
            self._merge_appends(table)
        return parts

    def _merge_appends(self, table: str) -> None:
        """Compact recently appended small parts into one per partition. The result counts as one pending append."""
        entry = self.tables[table]
        column = PARTITION_COLUMNS.get(table)
        recent_parts = {
            part for parts in entry["appends"] for part in parts
        }.intersection(entry["parts"])
        small_parts = [
            part for part in recent_parts if self._bytes([part]) < SMALL_PART_BYTES
        ]
        value_by_part = {
            part: partition_value(part, column) if column else None
            for part in small_parts
        }
        parts_per_value = Counter(value_by_part.values())
        to_compact = {
            part for part in small_parts if parts_per_value[value_by_part[part]] > 1
        }
        compacted_parts = []
        if to_compact:
            df = self._scan(table, sorted(to_compact), self._schema(table))
            compacted_parts = self._write(
                table, df.hint("rebalance", column) if column else df.hint("rebalance")
            )
        retained_parts = [part for part in entry["parts"] if part not in to_compact]
        self.tables[table] = entry | {
            "parts": retained_parts + compacted_parts,
            "appends": [compacted_parts],
        }

    def _merge_upserts(self, table: str) -> None:
        entry = self.tables[table]
        if self._bytes(entry["upserts"]) >= REWRITE_SHARE * self._bytes(entry["parts"]):
            self.replace(table, self.read(table))
        else:
            compacted_df = self._last_upserts(table).withColumn("_upsert", lit(0))
            self.tables[table] = entry | {"upserts": self._write(table, compacted_df)}

    def _upserts(self, table: str) -> DataFrame:
        upsert_schema = (
            self._schema(table).add("_upsert", "integer").add("_removed", "boolean")
        )
        return self._scan(table, self.tables[table]["upserts"], upsert_schema)

    def _last_upserts(self, table: str) -> DataFrame:
        """Return the rows from the latest upsert for each key."""
        if len(self.tables[table]["upserts"]) == 1:
            return self._upserts(table)
        recency_window = Window.partitionBy(*self.tables[table]["key"]).orderBy(
            desc("_upsert")
        )
        return (
            self._upserts(table)
            .withColumn("_age", rank().over(recency_window))
            .filter("_age = 1")
            .drop("_age")
        )

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self.tables[table]["schema"])

    def _write(self, table: str, df: DataFrame) -> list[str]:
        """Write to a new directory and return its parts: the partition subdirectories, or the directory itself."""
        if column := PARTITION_COLUMNS.get(table):
            # Use a Hive-style partition name so Spark can read multiple writes as one partitioned table.
            part = f"{table}/write=w{uuid.uuid4().hex}"
            return [
                f"{part}/{name}"
                for name in write_partitions(df, self._path(part), column)
            ]
        part = f"{table}/{uuid.uuid4().hex}"
        df.write.parquet(self._path(part))
        return [part]

    def _scan(self, table: str, parts: Sequence[str], schema: StructType) -> DataFrame:
        spark = self.warehouse.spark
        paths = [self._path(part) for part in parts]
        if column := PARTITION_COLUMNS.get(table):
            return read_partitions(spark, self._path(table), paths, schema, column)
        return spark.read.schema(schema).parquet(*paths)

    def _split_parts(self, table: str) -> tuple[dict[str, str], list[str]]:
        """Return a mapping of single-value parts to their partition value, and a list of the remaining parts."""
        values = {
            part: partition_value(part, PARTITION_COLUMNS[table])
            for part in self.tables[table]["parts"]
        }
        return {part: value for part, value in values.items() if value}, [
            part for part in values if not values[part]
        ]

    def _bytes(self, parts: Sequence[str]) -> int:
        return sum(
            FileSystem(self.warehouse.spark, path).total_bytes(path)
            for path in map(self._path, parts)
        )

    def _path(self, part: str) -> str:
        """Resolve a part's path. Managed parts are relative so the warehouse can be moved; external ones are URIs."""
        return part if ":/" in part else f"{self.warehouse.folder}/{part}"


def open_target(
    spark: SparkSession, output: str | None, target: str = "dev"
) -> Warehouse:
    """Open the warehouse for a deployment target. Each target is isolated in its own directory."""
    if target not in TARGETS:
        raise ValueError(f"target must be one of {TARGETS}, not {target!r}")
    return Warehouse(spark, f"{resolve_output_dir(spark, output)}/{target}")


def open_dataset(
    spark: SparkSession, output: str | None, dataset: str = "raw"
) -> Warehouse:
    """Open the ingestion warehouse, which is the shared source for all targets."""
    return Warehouse(spark, f"{resolve_output_dir(spark, output)}/{dataset}")
