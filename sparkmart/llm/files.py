"""Stream files directly from Spark tasks, for formats that have no built-in writer."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from sparkmart.filesystem import FileSystem

BUFFER_BYTES = 2**20


def create_empty_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory for tasks and return its fully qualified URI. Raise if it is not empty."""
    filesystem = FileSystem(spark, path)
    if filesystem.names(path):
        raise ValueError(f"{path} is not empty")
    filesystem.make_folder(path)
    return filesystem.qualified(path)


def open_file(address: str) -> pa.NativeFile:
    filesystem, path = _resolve_uri(address)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or retried tasks never publish a partial file."""
    filesystem, path = _resolve_uri(address)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.pending"
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except Exception:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def _resolve_uri(address: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(
        quote(address.replace("s3a://", "s3://", 1), safe=":/@")
    )
