"""Read and write Parquet data partitioned by a string column with arbitrary values.

Spark reads an empty partition value back as null and cannot use a long one as a directory name, so only
path-safe values get their own partition. All others go to Spark's default (null) partition, with the
original value stored in the data files.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructField, StructType

from sparkmart.filesystem import FileSystem
from sparkmart.functions.columns import quoted
from sparkmart.operators.joins import union_all
from sparkmart.session import session_defaults

_PATH_SAFE_PATTERN = "[0-9A-Za-z.-]{1,100}"
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_OTHER_VALUE = "_other_value"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def write_partitions(df: DataFrame, path: str, column: str) -> list[str]:
    """Write the DataFrame to a new directory, partitioned by ``column``, and return the partition names."""
    value = col(column)
    is_path_safe = col(column).rlike(rf"\A{_PATH_SAFE_PATTERN}\z")
    output_df = df.withColumns(
        {column: when(is_path_safe, value), _OTHER_VALUE: when(~is_path_safe, value)}
    )
    output_df.write.partitionBy(column).parquet(path)
    return FileSystem(df.sparkSession, path).names(path)


def partition_value(path: str, column: str) -> str | None:
    """Parse the partition value from a path. Return None for the default partition or an unpartitioned directory."""
    match = re.search(rf"/{re.escape(column)}=({_PATH_SAFE_PATTERN})\Z", path)
    return match[1] if match else None


def read_partitions(
    spark: SparkSession,
    base_path: str,
    paths: Sequence[str],
    schema: StructType,
    column: str,
) -> DataFrame:
    """Read ``paths``, which may be partitions under ``base_path`` or unpartitioned directories."""
    value_paths = [path for path in paths if partition_value(path, column)]
    default_paths = [path for path in paths if path.endswith(f"={_DEFAULT_PARTITION}")]
    unpartitioned_paths = sorted(set(paths) - {*value_paths, *default_paths})
    scans = []
    if value_paths:
        # Cap the listing parallelism; Spark would otherwise launch one task per directory.
        with session_defaults(
            spark,
            {_LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)},
        ):
            scans.append(
                spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*value_paths)
            )
    if default_paths:
        fields = [
            StructField(_OTHER_VALUE, field.dataType) if field.name == column else field
            for field in schema
        ]
        scans.append(
            spark.read.schema(StructType(fields))
            .parquet(*default_paths)
            .toDF(*schema.names)
        )
    if unpartitioned_paths or not scans:
        scans.append(spark.read.schema(schema).parquet(*unpartitioned_paths))
    return union_all([scan.select(*map(quoted, schema.names)) for scan in scans])
