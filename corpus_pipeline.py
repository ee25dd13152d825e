"""Build training token shards from raw documents: filter, deduplicate, decontaminate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory containing the ``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns. Null
values and duplicate rows are allowed, and empty input produces empty output. Stages that pass text to Python limit the
session's Arrow batch size, unless a limit is already configured.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from sparkmart.cli import main
from sparkmart.llm.contamination import decontaminate
from sparkmart.llm.jobs import (
    DEFAULT_MIX_CONFIG,
    score_documents,
    pack_documents,
    read_corpus,
)
from sparkmart.llm.mixing import mix_sources
from sparkmart.llm.rows import restored, alias_passthrough_columns
from sparkmart.llm.simhash import drop_near_duplicates
from sparkmart.scratch import materialize_to_parquet
from sparkmart.session import (
    ARROW_BATCH_SETTINGS,
    apply_default_settings,
    configure_shuffle_partitions,
)
from sparkmart.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    apply_default_settings(spark, ARROW_BATCH_SETTINGS)
    working_df = alias_passthrough_columns(docs, doc_id=col("doc_id"), text=col("text"))
    return restored(score_documents(working_df, sf_dir).filter("kept"), docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each SimHash cluster. Texts with no words form one cluster."""
    apply_default_settings(spark, ARROW_BATCH_SETTINGS)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or an entire shorter item. Null texts are kept."""
    apply_default_settings(spark, ARROW_BATCH_SETTINGS)
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample rows to fit each source's budget, preserving their ids.

    Null counts as its own source, and rows with no words are dropped. The document that crosses a budget limit is
    truncated and its ``n_chars`` is recomputed.
    """
    working_df = alias_passthrough_columns(
        docs,
        **{name: col(name) for name in ("doc_id", "text", "source")},
        whole_text=col("text")
    )
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        original_n_chars = col(working_df.columns[docs.columns.index("n_chars")])
        recomputed_n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        updated_columns["n_chars"] = when(
            col("text") == col("whole_text"), original_n_chars
        ).otherwise(recomputed_n_chars)
    return restored(
        mix_sources(working_df, DEFAULT_MIX_CONFIG), docs, **updated_columns
    )


def pack_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write each row's token ids to ``<output>/tokens`` and return them as read back. A null text yields only EOS."""
    apply_default_settings(spark, ARROW_BATCH_SETTINGS)
    return pack_documents(docs, output)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("mixing", mix_to_target_weights),
    ("token_ids", pack_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Without ``output``, the shards are deleted on application exit.

    Each stage's output is materialized to shared storage, so losing an executor never recomputes earlier stages.
    """
    configure_shuffle_partitions(spark, sf_dir)
    *preprocessing_stages, (pack_stage_name, pack_stage) = STAGES
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in preprocessing_stages:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return materialize_to_parquet(
        pack_stage(spark, docs, sf_dir, output), pack_stage_name
    )


if __name__ == "__main__":
    sys.exit(main(jobs={"run": run}))
