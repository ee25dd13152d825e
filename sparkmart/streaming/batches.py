"""Read stored tables as streams, and write streams to a warehouse with exactly-once semantics."""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from sparkmart.filesystem import FileSystem
from sparkmart.scratch import short_lived_results
from sparkmart.session import (
    DUPLICATE_JSON_KEY_SETTINGS,
    session_defaults,
    session_override,
)
from sparkmart.sources.tables import read_table, table_path
from sparkmart.sources.warehouse import Draft, StreamBatch, Warehouse

DEFAULT_NUM_BATCHES = 3
MAX_FILES_PER_BATCH = 5_000

# By default, Spark silently skips files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"

INPUT_BYTES_PER_STATE_STORE = 2**30
_STATE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Keep unbounded state on disk in RocksDB, and checkpoint only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Hadoop's local file system has its own checksums, and by default spawns a process for every rename.
LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

StreamWriterFactory = Callable[[DataFrame, Warehouse], DataStreamWriter]


def build_warehouse_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Draft, DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that applies each micro-batch to a draft and publishes it atomically with the batch ID.

    Spark may replay the last batch after a restart. The replay is processed to restore the stream's
    state, but isn't published again. The stream fails if its checkpoint was lost or replaced.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = warehouse.draft()
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with short_lived_results(warehouse.spark):
            process_batch(draft, batch_df)
        warehouse.publish(draft, StreamBatch(name, query_id, batch_id))

    return stream_df.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", f"{warehouse.folder}/_streams/{name}"
    )


def deduplicate_stream(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate on ``id_column`` across micro-batches, keeping the first row. Every ID is retained in state."""

    def deduplicate_arrow_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            yield record_batch.take(
                pc.index_in(record_batch[id_column].unique(), record_batch[id_column])
            )

    # Deduplicate locally first: streaming dropDuplicates shuffles every row, so a hot key would overload one task.
    return stream_df.mapInArrow(
        deduplicate_arrow_batches, stream_df.schema
    ).dropDuplicates([id_column])


def apply_count_deltas(
    draft: Draft, table: str, deltas_df: DataFrame, key: str
) -> None:
    """Add the non-key columns of ``deltas_df`` to a table of counts per key. Drop keys whose counts are all 0."""
    count_columns = [name for name in deltas_df.columns if name != key]
    if table in draft:
        deltas_df = draft.read(table).unionByName(deltas_df)
    totals_df = deltas_df.groupBy(key).agg(
        *(expr(f"sum({name}) as {name}") for name in count_columns)
    )
    draft.replace(
        table, totals_df.filter(" or ".join(f"{name} != 0" for name in count_columns))
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, **options
) -> DataFrame:
    """Read a directory of Parquet files as a stream, regardless of file age."""
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge=MAX_FILE_AGE, **options)
        .parquet(path)
    )


def start(
    writer: DataStreamWriter, warehouse: Warehouse, num_state_stores: int
) -> StreamingQuery:
    """Start a query with on-disk state. The checkpoint permanently fixes the state store count on the first run."""
    spark = warehouse.spark
    settings = STATE_SETTINGS | DUPLICATE_JSON_KEY_SETTINGS
    if (
        FileSystem(spark, warehouse.folder)
        .qualified(warehouse.folder)
        .startswith("file:")
    ):
        settings |= LOCAL_CHECKPOINT_SETTINGS
    with session_defaults(spark, settings), session_override(
        spark, _STATE_PARTITIONS_KEY, str(num_state_stores)
    ):
        return writer.start()


def estimate_state_partitions(spark: SparkSession, path: str) -> int:
    """Estimate the number of state partitions from the current input size.

    The minimum is the session's shuffle partition count or, if that is unset, its default parallelism.
    """
    size_estimate = math.ceil(
        FileSystem(spark, path).total_bytes(path) / INPUT_BYTES_PER_STATE_STORE
    )
    return max(
        size_estimate,
        int(
            spark.conf.get(_STATE_PARTITIONS_KEY, None)
            or spark.sparkContext.defaultParallelism
        ),
    )


def run_table_stream(
    data_dir: str,
    table: str,
    columns: Sequence[str],
    writer_factory: StreamWriterFactory,
    warehouse: Warehouse,
    num_batches: int = DEFAULT_NUM_BATCHES,
    num_state_stores: int | None = None,
) -> None:
    """Stream a table's available files to the factory's writer in about ``num_batches`` micro-batches, then stop.

    Later runs resume from the checkpoint and read only new files. ``num_state_stores`` defaults to an estimate
    from the table's size on the first run; set it explicitly if the table will grow to many times that size.
    """
    spark = warehouse.spark
    source_df = read_table(spark, data_dir, table).select(*columns)
    source_path = table_path(data_dir, table)
    num_state_stores = num_state_stores or estimate_state_partitions(spark, source_path)
    if file_stamp := FileSystem(spark, source_path).file_stamp(source_path):
        # A file can't span micro-batches, so split a single-file table first.
        split_dir = f"{warehouse.folder}/_inbox/{writer_factory.__name__}"
        num_files = _split_file(
            source_df,
            num_batches,
            f"{split_dir}/{file_stamp}",
            f"{warehouse.folder}/_pending/{uuid.uuid4().hex}",
        )
        source_path = split_dir
    else:
        num_files = FileSystem(spark, source_path).total_files(source_path)
    files_per_batch = min(math.ceil(num_files / num_batches) or 1, MAX_FILES_PER_BATCH)
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "recursiveFileLookup": bool(file_stamp),
    }
    stream_df = read_parquet_stream(spark, source_path, source_df.schema, **options)
    start(
        writer_factory(stream_df, warehouse).trigger(availableNow=True),
        warehouse,
        num_state_stores,
    ).awaitTermination()


def _split_file(df: DataFrame, num_batches: int, output_dir: str, temp_dir: str) -> int:
    """Split ``df`` into files in ``output_dir`` unless it already exists, and return the file count."""
    fs = FileSystem(df.sparkSession, output_dir)
    if not fs.exists(output_dir):
        num_splits = num_batches * df.rdd.getNumPartitions()
        df.write.option("maxRecordsPerFile", df.count() // num_splits + 1).parquet(
            temp_dir
        )
        fs.move(temp_dir, output_dir)
    return len(fs.names(output_dir))
