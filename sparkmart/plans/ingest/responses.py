"""Load the fetched responses into the raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from sparkmart.scratch import new_scratch_dir
from sparkmart.session import parses_json
from sparkmart.sources.loader import DEFAULT_PREFIX, Loader, open_loader, read_responses
from sparkmart.sources.responses import read_response_files
from sparkmart.sources.tables import LOAD_ID, read_table


@parses_json
def ingest_responses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Validate, archive, flatten and append the responses, and return the updated raw table.

    A response is accepted if its status is below 400 and its body is a JSON array of objects. Fields with the
    wrong JSON type are set to null without dropping the record.
    """
    loader = open_loader(spark, output, archive)
    loader.ingest(read_responses(spark, data_dir))
    return loader.raw_table()


@parses_json
def ingest_outcomes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    archive: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    dataset: str = "raw",
) -> DataFrame:
    """Ingest the responses and return the status, error reason and loaded record count for each.

    ``reason`` is ``no_response``, ``http_error``, ``invalid_json`` or ``not_a_list``. A rejected response does not
    affect the others, and its body is quarantined in ``rejected_responses``. The ``archive`` location is required, and
    also stores the dataset unless ``output`` is set. A missing setting raises an error before anything is written.
    """
    if not archive or archive.isspace():
        raise ValueError("missing required setting: archive")
    loader = Loader(
        spark, archive if output is None else output, archive, prefix, dataset
    )
    return _build_ingest_results(loader.ingest(read_responses(spark, data_dir)))


def rehearse_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ``ingest_outcomes`` in a scratch directory that is removed when the application exits."""
    return ingest_outcomes(spark, data_dir, archive=new_scratch_dir(spark, "rehearsal"))


@parses_json
def ingest_saved_responses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Ingest a directory with one ``.json`` file per fetched response, reporting results like ``ingest_outcomes``."""
    return _build_ingest_results(
        open_loader(spark, output, archive).ingest(read_response_files(spark, data_dir))
    )


@parses_json
def resume_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    archive: str | None = None,
    max_loads: int | None = None,
) -> DataFrame:
    """Append each missing load to the raw table exactly once, and return per-load row counts before and after.

    A run resumes from stored data alone, regardless of where the previous run stopped. With ``max_loads``, it archives
    everything but appends at most that many loads, oldest first, so a large backlog can be processed in batches.
    """
    history = read_table(spark, data_dir, "breed_raw")
    responses = read_responses(spark, data_dir)
    loader = open_loader(spark, output, archive)
    loader.start_from(history)
    loader.catch_up(responses, max_loads)

    counts_before = history.groupBy(LOAD_ID).agg(count("*").alias("rows_before"))
    counts_after = (
        loader.raw_table()
        .groupBy(LOAD_ID)
        .agg(expr("count(*) rows_after"), expr("count(distinct id) ids"))
    )
    return (
        counts_after.join(counts_before, LOAD_ID, "left")
        .fillna({"rows_before": 0})
        .selectExpr(
            f"{LOAD_ID} as load_id",
            "rows_before",
            "rows_after",
            "rows_after - rows_before as rows_added",
            "ids as distinct_ids",
        )
    )


def _build_ingest_results(landed_responses: DataFrame) -> DataFrame:
    return landed_responses.selectExpr(
        "response_id",
        "load_id",
        "if(reason is null, 'success', 'error') as status",
        "if(reason is null, 200, 500) as code",
        "reason",
        "records",
    )
