"""Keep intermediate results where they outlive any executor: in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from sparkmart.filesystem import FileSystem

# Maps each shared directory to this process's scratch subdirectory.
_app_scratch_dirs: dict[str, str] = {}

# Directories created by ``materialize_to_parquet`` within the current ``short_lived_results`` block.
_scoped_temp_dirs: ContextVar[list[str]] = ContextVar("short_lived")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all nodes. Only a local session may leave it unconfigured."""
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if context.master != "local" and not context.master.startswith("local["):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="sparkmart-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory. It is cleaned up when the application exits."""
    shared_dir = get_shared_dir(spark)
    if shared_dir not in _app_scratch_dirs:
        app_dir = f"{shared_dir}/sparkmart-{uuid.uuid4().hex}"
        FileSystem(spark, app_dir).make_temporary_folder(app_dir)
        _app_scratch_dirs[shared_dir] = app_dir
    return f"{_app_scratch_dirs[shared_dir]}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return the given output directory, or a new scratch directory for a trial run if it is None."""
    if output is None:
        return new_scratch_dir(spark, "output")
    if not output.strip():
        raise ValueError("missing required setting: a location is blank")
    return output.rstrip("/")


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame eagerly to truncate its lineage. Best for narrow rows that are read in full."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, enabling column pruning and size statistics."""
    path = new_scratch_dir(df.sparkSession, prefix)
    df.write.parquet(path)
    _scoped_temp_dirs.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fits_file_size_limit(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the DataFrame is backed by files totaling at most ``max_bytes``."""
    paths = [unquote(uri) for uri in df.inputFiles()]
    if not paths:
        return False
    sizes = map(FileSystem(df.sparkSession, paths[0]).total_bytes, paths)
    return all(running_total <= max_bytes for running_total in accumulate(sizes))


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the results materialized in the block, so that long-running jobs don't fill the disk."""
    temp_dirs: list[str] = []
    token = _scoped_temp_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_temp_dirs.reset(token)
        for path in temp_dirs:
            FileSystem(spark, path).remove_folder(path)
