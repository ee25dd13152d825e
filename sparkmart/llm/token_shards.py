"""Store a corpus as token ids in compressed shards that support random access.

A folder contains the shards and ``manifest.parquet``, which lists them in order. Shard layout (little-endian):

    blocks       the concatenated token ids of all documents, encoded as described in ``patched_blocks``
    block index  the start offset of each block and the end offset of the last (8 bytes each)
    documents    per document: id (8 bytes), id null flag (1 byte), token count (8 bytes)
    footer       block count and document count (8 bytes each), then the 8 magic bytes ``PFORIDS1``
"""

import gc
import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from sparkmart.filesystem import FileSystem
from sparkmart.llm.files import create_empty_dir, new_file, open_file
from sparkmart.llm.patched_blocks import BLOCK_SIZE, decode_blocks, encode_blocks
from sparkmart.llm.rows import ROW_KEY, as_bytes, chunk_batches, row_key, text_column
from sparkmart.llm.tokenizing import Encoder
from sparkmart.llm.words import offsets
from sparkmart.scratch import materialize_to_parquet

_MAGIC = b"PFORIDS1"
_FOOTER_FORMAT = "<qq8s"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<i8")])

_TEXT_BYTES_PER_BATCH = 5 * 2**20
_TOKENS_PER_BATCH = 1024 * BLOCK_SIZE


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    by_word: bool = False,
    percentile: float = 90,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and write the token ids to an empty folder in ascending ``doc_id`` order.

    Each task streams one ``doc_id`` range into one shard. Texts are never truncated; null or empty text is stored as
    just ``eos_id``. Null ids sort first, and rows with the same id are all stored, ordered by text hash. Other columns
    are ignored, and empty input produces no shards. See ``Encoder`` for ``by_word``.

    Returns the manifest: each ``shard`` with its ``n_docs``, ``n_tokens``, ``n_bytes`` and ``start`` token offset.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_definition = file.read()
    Encoder(
        tokenizer_definition, by_word
    )  # Validate the tokenizer before anything is written.
    folder = create_empty_dir(spark, folder)
    broadcast_tokenizer = spark.sparkContext.broadcast(
        {"definition": tokenizer_definition}
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in broadcast_tokenizer.value:
            broadcast_tokenizer.value["encoder"] = Encoder(
                broadcast_tokenizer.value["definition"], by_word
            )
        encoded_batches = (
            (
                batch["doc_id"],
                broadcast_tokenizer.value["encoder"].encode(as_bytes(batch["text"])),
            )
            for batch in chunk_batches(
                batches, max_bytes=_TEXT_BYTES_PER_BATCH, max_rows=2**16
            )
        )
        if first_batch := next(encoded_batches, None):
            shard_name = f"shard-{TaskContext.get().partitionId():07d}.pfor"
            with new_file(f"{folder}/{shard_name}") as shard_file:
                shard_stats = _write_shard(
                    shard_file,
                    chain([first_batch], encoded_batches),
                    eos_id,
                    percentile,
                )
            _release_memory()
            yield pa.RecordBatch.from_pylist([{"shard": shard_name, **shard_stats}])

    # Including the source partition id in the range key spreads a heavily duplicated row across several shards.
    keyed_docs = docs.select(
        *row_key().values(), spark_partition_id(), text_column()
    ).toDF(*ROW_KEY, "origin", "text")
    sorted_docs = (
        keyed_docs.repartitionByRange(*ROW_KEY, "origin")
        .sortWithinPartitions(*ROW_KEY)
        .select("doc_id", "text")
    )
    shards = materialize_to_parquet(
        sorted_docs.mapInArrow(
            write_partition, "shard string, n_docs long, n_tokens long, n_bytes long"
        ),
        "shards",
    )
    token_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards.withColumn("start", token_offset).write.parquet(f"{folder}/manifest.parquet")
    return spark.read.parquet(f"{folder}/manifest.parquet")


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored document's ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit token ids, including the EOS token.
    """
    folder = FileSystem(spark, folder).qualified(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{entry['shard']}") as file:
                yield from TokenShard(file).documents(entry["start"])
        _release_memory()

    manifest = spark.read.parquet(f"{folder}/manifest.parquet").select("shard", "start")
    partitioned_manifest = manifest.repartition(max(manifest.count(), 1))
    return partitioned_manifest.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenShard:
    """Random-access reader for an open shard, for use in a training job's data loader."""

    def __init__(self, file: pa.NativeFile):
        footer_start = file.size() - struct.calcsize(_FOOTER_FORMAT)
        footer = file.read_at(struct.calcsize(_FOOTER_FORMAT), max(footer_start, 0))
        if footer_start < 0 or not footer.endswith(_MAGIC):
            raise ValueError("not a complete token shard")
        n_blocks, n_docs, _ = struct.unpack(_FOOTER_FORMAT, footer)
        index_bytes = 8 * (n_blocks + 1)
        table_bytes = n_docs * _DOCUMENT_DTYPE.itemsize
        metadata = file.read_at(
            index_bytes + table_bytes, footer_start - table_bytes - index_bytes
        )
        self._file = file
        self._block_starts = np.frombuffer(metadata, "<i8", n_blocks + 1)
        self._documents = np.frombuffer(metadata, _DOCUMENT_DTYPE, offset=index_bytes)
        self.document_starts = offsets(self._documents["n_tokens"])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at shard positions ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start < stop <= self.document_starts[-1]:
            raise IndexError(f"the shard has no ids from {start} to {stop}")
        block_offsets = self._block_starts[
            start // BLOCK_SIZE : (stop - 1) // BLOCK_SIZE + 2
        ]
        data = np.frombuffer(
            self._file.read_at(block_offsets[-1] - block_offsets[0], block_offsets[0]),
            np.uint8,
        )
        return decode_blocks(data, block_offsets[:-1] - block_offsets[0])[
            start % BLOCK_SIZE :
        ][: stop - start]

    def documents(self, token_offset: int) -> Iterator[pa.RecordBatch]:
        batch_starts = np.unique(
            self.document_starts[:-1] // _TOKENS_PER_BATCH, return_index=True
        )[1]
        for first, stop in zip(
            batch_starts, [*batch_starts[1:], len(self._documents)], strict=True
        ):
            doc_table = self._documents[first:stop]
            doc_starts = self.document_starts[first : stop + 1]
            token_ids = self.ids(doc_starts[0], doc_starts[-1]).astype(
                "<u4", copy=False
            )
            buffers = [
                None,
                pa.array(4 * (doc_starts - doc_starts[0]), pa.int32()).buffers()[1],
                pa.py_buffer(token_ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        doc_table["doc_id"].copy(), mask=doc_table["is_null"].copy()
                    ),
                    "start": token_offset + doc_starts[:-1],
                    "n_tokens": np.diff(doc_starts),
                    "ids": pa.Array.from_buffers(pa.binary(), len(doc_table), buffers),
                }
            )


def _release_memory() -> None:
    """Return freed memory to the OS. Workers outlive their tasks and would otherwise stay at peak memory usage."""
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _write_shard(
    file: pa.NativeFile,
    encoded_batches: Iterable[tuple[pa.Array, pa.ListArray]],
    eos_id: int,
    percentile: float,
) -> dict[str, int]:
    block_sizes, doc_tables = [], []

    def write_blocks(token_ids: np.ndarray) -> None:
        for start in range(0, len(token_ids), _TOKENS_PER_BATCH):
            data, sizes = encode_blocks(
                token_ids[start : start + _TOKENS_PER_BATCH], percentile
            )
            file.write(data)
            block_sizes.append(sizes)

    buffered_ids = np.empty(0, np.uint32)
    for doc_ids, token_ids in encoded_batches:
        doc_offsets = token_ids.offsets.to_numpy()
        columns = [doc_ids.fill_null(0), doc_ids.is_null(), np.diff(doc_offsets) + 1]
        doc_tables.append(np.rec.fromarrays(columns, _DOCUMENT_DTYPE))
        buffered_ids = np.append(
            buffered_ids,
            np.insert(token_ids.flatten().to_numpy(), doc_offsets[1:], eos_id),
        )
        full_blocks, buffered_ids = np.split(
            buffered_ids, [len(buffered_ids) // BLOCK_SIZE * BLOCK_SIZE]
        )
        write_blocks(full_blocks)
    write_blocks(buffered_ids)

    block_offsets = offsets(np.concatenate(block_sizes)).astype("<i8")
    doc_table = np.concatenate(doc_tables)
    file.write(
        block_offsets.tobytes()
        + doc_table.tobytes()
        + struct.pack(_FOOTER_FORMAT, len(block_offsets) - 1, len(doc_table), _MAGIC)
    )
    return {
        "n_docs": len(doc_table),
        "n_tokens": int(doc_table["n_tokens"].sum()),
        "n_bytes": file.tell(),
    }
