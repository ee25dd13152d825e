"""Streaming ingestion of API responses."""

from functools import partial, update_wrapper

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from sparkmart.sources.archive import write_archives
from sparkmart.sources.loader import (
    DEFAULT_PREFIX,
    RAW_TABLE,
    RESPONSE_LOG,
    append_responses,
    land_responses,
    filter_unprocessed,
)
from sparkmart.sources.responses import accepted
from sparkmart.sources.tables import LOAD_ID
from sparkmart.sources.warehouse import Draft, Warehouse, open_dataset
from sparkmart.streaming.batches import (
    DEFAULT_NUM_BATCHES,
    run_table_stream,
    build_warehouse_writer,
)


def follow_responses(
    responses: DataFrame, warehouse: Warehouse, archive: str | None = None
) -> DataStreamWriter:
    """Append records from accepted responses to the raw table, and quarantine rejected responses with their bodies.

    If an ``archive`` location is given, accepted responses are archived there first, as in batch ingestion.
    """

    def ingest_batch(draft: Draft, batch_df: DataFrame) -> None:
        unprocessed_df = filter_unprocessed(draft, land_responses(batch_df))
        if archive:
            write_archives(accepted(unprocessed_df), f"{archive}/{DEFAULT_PREFIX}")
        append_responses(draft, unprocessed_df)

    return build_warehouse_writer(responses, warehouse, "responses", ingest_batch)


def stream_ingest_responses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    archive: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Ingest responses as a stream, and return response, record and ID counts per load.

    Each record is written to the raw table exactly once. Invalid responses go to ``rejected_responses`` with their
    bodies. If ``archive`` is not set, archiving is skipped and these records can't be restored from an archive.
    """
    warehouse = open_dataset(spark, output)
    writer_factory = update_wrapper(
        partial(follow_responses, archive=archive), follow_responses
    )
    run_table_stream(
        data_dir, "api_responses", ["*"], writer_factory, warehouse, batches
    )
    response_counts_df = (
        warehouse.read(RESPONSE_LOG)
        .groupBy("load_id")
        .agg(
            expr("count_if(reason is null) as accepted"),
            expr("count(reason) as rejected"),
        )
    )
    record_counts_df = (
        warehouse.read(RAW_TABLE)
        .groupBy(col(LOAD_ID).alias("load_id"))
        .agg(
            expr("count(*) as records"),
            expr("count(distinct id) as distinct_ids"),
            expr("count_if(id is null) as null_ids"),
        )
    )
    return response_counts_df.join(record_counts_df, "load_id", "left").fillna(0)
