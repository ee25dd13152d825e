"""Helpers for passing input columns through an operator and sending text to Python in size-bounded chunks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct, to_json, xxhash64

from sparkmart.functions.columns import quoted

# Identifies documents even when ids are null or not unique. Rows that match on both columns are duplicates.
ROW_KEY = ("doc_id", "text_hash")

# Sized so that the arrays built from a chunk fit in the CPU cache. A longer text gets its own chunk.
MAX_CHUNK_BYTES = 2**19
MAX_CHUNK_ROWS = 512


def text_column() -> Column:
    return col("text").cast("string")


def row_key() -> dict[str, Column]:
    return {
        "doc_id": col("doc_id").cast("bigint"),
        "text_hash": xxhash64(text_column()),
    }


def uniform_hash(*columns: str) -> Column:
    """Return a hash uniformly distributed between 0 and 1, for sampling that is independent of row order."""
    return xxhash64(*columns) / 2.0**64 + 0.5


def tie_breaker(docs: DataFrame) -> Column:
    """Hash all columns except ``text`` to break ties deterministically among rows with the same ``ROW_KEY``."""
    return xxhash64(
        to_json(struct(*(quoted(name) for name in docs.columns if name != "text")))
    )


def alias_passthrough_columns(
    source_df: DataFrame, **working_columns: Column
) -> DataFrame:
    """Add ``working_columns`` and alias the input columns by position to avoid collisions with an operator's names."""
    positional_names = (f"_{index}" for index in range(len(source_df.columns)))
    return source_df.select("*", *working_columns.values()).toDF(
        *positional_names, *working_columns
    )


def restored(
    working_df: DataFrame, source_df: DataFrame, **results: Column
) -> DataFrame:
    """Restore ``source_df``'s columns from ``working_df`` and add ``results``, replacing columns of the same name."""
    source_columns = [
        results.pop(name.lower(), col(f"_{index}")).alias(name)
        for index, name in enumerate(source_df.columns)
    ]
    return working_df.select(
        *source_columns, *(result.alias(name) for name, result in results.items())
    )


def iter_chunk_slices(
    texts: pa.Array, max_bytes: int = MAX_CHUNK_BYTES, max_rows: int = MAX_CHUNK_ROWS
) -> Iterator[slice]:
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = int(
            np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + max_bytes,
                "right",
            )
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def chunk_batches(
    batches: Iterator[pa.RecordBatch], **limits: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks based on the size of their ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], **limits)
    )


def apply_text_udf(
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column,
    *extra_columns: Column,
) -> Column:
    """Apply ``func(texts, *arrays)`` to each chunk as an Arrow UDF, passing the texts as a list of bytes."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        texts, *extra_arrays = columns
        results = (
            func(as_bytes(texts[chunk]), *(column[chunk] for column in extra_arrays))
            for chunk in iter_chunk_slices(texts)
        )
        return pa.concat_arrays(list(results))

    # Mark the UDF nondeterministic, or Spark evaluates it once for a filter on its result and again for the projection.
    return arrow_udf(apply_in_chunks, result_type).asNondeterministic()(
        text, *extra_columns
    )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: Sequence[str], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by ``key`` to about ``target_rows`` rows, without splitting a group across batches."""
    buffered = None
    for batch in batches:
        for start in range(0, len(batch), target_rows):
            chunk = batch[start : start + target_rows]
            buffered = (
                chunk if buffered is None else pa.concat_batches([buffered, chunk])
            )
            if last_group_start := int(
                np.flatnonzero(group_start_mask(buffered, key))[-1]
            ):
                yield buffered[:last_group_start]
                buffered = buffered[last_group_start:]
    if buffered is not None:
        yield buffered


def group_start_mask(batch: pa.RecordBatch, key: Sequence[str]) -> np.ndarray:
    """Return a boolean mask marking the first row of each key in a sorted batch."""
    columns = (batch[name].to_numpy() for name in key)
    return np.append(
        True, np.any([column[1:] != column[:-1] for column in columns], axis=0)
    )
