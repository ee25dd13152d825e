"""Row lookups on append-only tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from sparkmart.functions.text import clean_text
from sparkmart.operators.latest import latest_per_key
from sparkmart.sources.tables import (
    LOAD_ID,
    RECENCY_COLUMNS,
    ROW_ID,
    read_load_ids,
    read_table,
)


def latest_load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest load's raw rows unchanged. For a stored raw table, only that partition is read."""
    (latest_load_id,) = read_load_ids(spark, data_dir).agg(F.max(LOAD_ID)).first()
    return read_table(spark, data_dir, "breed_raw").filter(
        col(LOAD_ID) == latest_load_id
    )


def null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw records with a null id and flag the single record that staging retains."""
    null_id_rows = read_table(spark, data_dir, "breed_raw").filter("id is null")
    version = struct(*RECENCY_COLUMNS)
    return (
        null_id_rows.groupBy(ROW_ID, LOAD_ID, clean_text("name").alias("breed_name"))
        .agg(count("*").alias("copies"))
        .withColumn(
            "survives_staging", version == null_id_rows.agg(F.max(version)).scalar()
        )
    )


def latest_event_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest event. All columns act as tie-breakers, so the result is independent of input order."""
    events = read_table(spark, data_dir, "events")
    return latest_per_key(
        events, ["user_id"], ["ts", "event_id", "event_type", "value", "props"]
    )
