"""Track breed changes across loads. Duplicates of a breed within a load are resolved by the highest row id."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    expr,
    lit,
    xxhash64,
)

from sparkmart.functions.digests import content_digest
from sparkmart.functions.text import clean_text, trim_if_padded
from sparkmart.operators.joins import MAX_LISTED_VALUES
from sparkmart.operators.latest import latest_per_key
from sparkmart.operators.tuning import repartition_small_input
from sparkmart.operators.versions import mark_changes, version_history
from sparkmart.sources.tables import (
    LOAD_ID,
    RAW_COLUMNS,
    RAW_TEXT_COLUMNS,
    RECENCY_COLUMNS,
    ROW_ID,
    read_table,
)
from sparkmart.sources.warehouse import open_dataset

# A breed with more rows than this is treated as a skewed key: daily loads would take decades to add as many.
FLOOD_ROWS = 10_000


def breed_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each breed, with version numbers, validity ranges and changed fields.

    A version starts when the cleaned content differs from the breed's previous load, and is valid until the
    next version's first load. ``loads`` counts the loads that contained the version.
    """
    output_fields = {"breed_name": "name", "temperament": "temperament"}
    hash_only_fields = [
        name for name in RAW_TEXT_COLUMNS if name not in output_fields.values()
    ]
    raw = read_table(spark, data_dir, "breed_raw")
    snapshots = _content_per_load(
        raw, _field_hashes(hash_only_fields), *output_fields.values(), gather=True
    )
    # The output fields are shuffled as text anyway, so hash them after the shuffle.
    snapshots = snapshots.withColumn(
        "content", concat("content", _field_hashes(output_fields.values()))
    )
    return version_history(
        snapshots,
        ["id"],
        LOAD_ID,
        "content",
        [*hash_only_fields, *output_fields.values()],
    ).select(
        col("id").alias("breed_id"),
        *("version", "valid_from_load", "valid_to_load", "loads"),
        *(clean_text(source).alias(name) for name, source in output_fields.items()),
        "changed_fields",
    )


def load_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, changed and unchanged breeds per load, with a running total of distinct breeds."""
    snapshots = _content_per_load(
        read_table(spark, data_dir, "breed_raw"), xxhash64(_field_hashes())
    )
    load_counts = (
        mark_changes(snapshots, ["id"], LOAD_ID, "content")
        .groupBy(col(LOAD_ID).alias("load_id"))
        .agg(
            expr("count_if(is_first) as new_breeds"),
            expr("count_if(is_changed) as changed_breeds"),
            expr("count_if(not is_first and not is_changed) as unchanged_breeds"),
        )
    )
    # The unpartitioned window is safe because there is only one row per load.
    return load_counts.withColumn(
        "known_breeds", F.sum("new_breeds").over(Window.orderBy("load_id"))
    )


def compact_raw_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw table to ``breed_raw_compacted``, dropping re-sent rows but keeping every change between loads.

    The compacted table is published only after validating that it produces exactly the same staging rows.
    """
    raw = read_table(spark, data_dir, "breed_raw")
    with open_dataset(spark, output).draft() as draft:
        compacted = draft.replace("breed_raw_compacted", without_resent_rows(raw))
        if not has_same_current_rows(raw, compacted):
            raise RuntimeError(
                "compaction would change the staging model; the copy was not published"
            )
    return compacted


def without_resent_rows(raw: DataFrame) -> DataFrame:
    """Return the first, last and changed snapshots of each id, plus the deduplicated rows with a null id.

    Rows are selected by id and digest, so the text columns are shuffled only once, for the deduplication and join.
    """
    # Rows with a null id are keyed by row id, so each is both first and last for its key.
    key_columns = ["id", "unidentified"]
    fallback_key = expr(f"if(id is null, {ROW_ID}, null) as unidentified")
    digests = raw.select(
        "id",
        fallback_key,
        content_digest(*RAW_TEXT_COLUMNS).alias("content"),
        *RECENCY_COLUMNS,
    )
    snapshots = mark_changes(
        latest_per_key(digests, [*key_columns, LOAD_ID], [ROW_ID]),
        key_columns,
        LOAD_ID,
        "content",
    )
    retained_row_ids = snapshots.filter("is_first or is_changed or is_last").select(
        ROW_ID
    )
    return (
        latest_per_key(raw, [ROW_ID], [LOAD_ID])
        .join(retained_row_ids, ROW_ID)
        .select(*RAW_COLUMNS)
    )


def has_same_current_rows(raw: DataFrame, other: DataFrame) -> bool:
    """Return whether two raw tables have the same latest row for every id. Staging depends only on these rows."""

    def get_latest_checksums(df: DataFrame, sign: int) -> DataFrame:
        versions = df.select(
            "id", *RECENCY_COLUMNS, content_digest(*RAW_TEXT_COLUMNS).alias("checksum")
        )
        return latest_per_key(versions, ["id"], RECENCY_COLUMNS).withColumn(
            "side", lit(sign)
        )

    net_counts = (
        get_latest_checksums(raw, 1)
        .union(get_latest_checksums(other, -1))
        .groupBy("id", *RECENCY_COLUMNS, "checksum")
        .sum("side")
    )
    return net_counts.filter("`sum(side)` != 0").isEmpty()


def _field_hashes(fields: Iterable[str] = RAW_TEXT_COLUMNS) -> Column:
    """Hash each cleaned text column. A field is only compared with its previous value, so 64 bits are sufficient."""
    return array(
        *(xxhash64(coalesce(trim_if_padded(name), lit(""))) for name in fields)
    )


def _content_per_load(
    raw: DataFrame, content: Column, *passthrough_columns: str, gather: bool = False
) -> DataFrame:
    """Deduplicate by breed and load. ``gather`` saves a shuffle but adds scans, so it only benefits wide rows."""
    snapshots = repartition_small_input(raw.filter("id is not null")).select(
        "id", *RECENCY_COLUMNS, content.alias("content"), *passthrough_columns
    )
    if gather:
        snapshots = _repartition_by_breed(snapshots, _find_skewed_ids(raw))
    return latest_per_key(snapshots, ["id", LOAD_ID], [ROW_ID]).drop(ROW_ID)


def _repartition_by_breed(snapshots: DataFrame, skewed_ids: list[int]) -> DataFrame:
    """Repartition by breed id so that the per-load and per-breed windows share one shuffle.

    Rows for ``skewed_ids`` are first deduplicated within each load to avoid oversized partitions.
    """
    if skewed_ids:
        is_skewed = col("id").isin(skewed_ids)
        snapshots = snapshots.filter(~is_skewed).union(
            latest_per_key(snapshots.filter(is_skewed), ["id", LOAD_ID], [ROW_ID])
        )
    return snapshots.repartition("id")


def _find_skewed_ids(raw: DataFrame) -> list[int]:
    """Return the most frequent ids with more than ``FLOOD_ROWS`` rows, up to ``MAX_LISTED_VALUES``.

    Ids beyond that limit account for too small a share of the rows to cause straggler tasks.
    """
    counts = (
        raw.filter("id is not null")
        .groupBy("id")
        .count()
        .filter(col("count") > FLOOD_ROWS)
    )
    return [row.id for row in counts.orderBy(desc("count")).take(MAX_LISTED_VALUES)]
