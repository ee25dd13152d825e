"""Jobs that run each operator on the tables in an input directory, using production settings."""

import logging
import os
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha2,
    substring_index,
    trim,
    when,
)

from sparkmart.llm import warc
from sparkmart.llm.contamination import with_contamination
from sparkmart.llm.language import fit_language_model, with_language
from sparkmart.llm.mixing import MixConfig, plan_mix
from sparkmart.llm.passages import remove_repeated_passages
from sparkmart.llm.quality import (
    METRIC_COLUMNS,
    MIN_SCORE,
    fit_log_ratios,
    with_quality,
)
from sparkmart.llm.simhash import near_duplicate_groups
from sparkmart.llm.surrogates import replace_personal_data
from sparkmart.llm.token_shards import read_token_shards, write_token_shards
from sparkmart.llm.url_rules import with_url_verdict
from sparkmart.llm.warc_members import normalize_archives, read_index, read_records
from sparkmart.scratch import fits_file_size_limit, new_scratch_dir, resolve_output_dir
from sparkmart.sources.tables import read_table

logger = logging.getLogger(__name__)

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

DEFAULT_MIX_CONFIG = MixConfig(weights=(5, 2, 1), total_share=1.5, max_epochs=2)

URL_RULES = """
    values ('allow', 'com', '/'),
           ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'),
           ('block', 'net', '/fr/') as rules (verdict, host, path)"""

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONFIG_KEY = "spark.sparkmart.surrogates.secret"
_DEMO_SECRET = "a public key for trial runs"

# Spark's minimum split size for a file scan.
_MIN_SPLIT_BYTES = 4 * 2**20


def pack_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token shards to ``<output>/tokens`` and return a per-document summary of the shards."""
    return pack_documents(
        read_corpus(spark, data_dir, "documents"), output, tokenizer_dir
    )


def identify_languages(
    spark: SparkSession, data_dir: str, texts_per_language: int = 1000
) -> DataFrame:
    """Predict each document's language. One third of them are ``held_out`` from training to evaluate accuracy."""
    held_out = expr("crc32(string(doc_id)) % 3 <=> 1").alias("held_out")
    docs = read_corpus(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out
    )
    model = fit_language_model(
        docs.filter("not held_out"), texts_per_language=texts_per_language
    )
    return with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "family"
    )


def cut_repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 35
) -> DataFrame:
    """Remove repeated passages; return each document's total and removed word counts and a hash of what remains."""
    deduplicated = remove_repeated_passages(
        read_corpus(spark, data_dir, "documents"), window
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def judge_quality(
    spark: SparkSession, data_dir: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Compute quality metrics, and flag documents as ``kept`` if their wording resembles the high-quality examples."""
    scored = score_documents(
        read_corpus(spark, data_dir, "documents"), data_dir, min_score
    )
    return scored.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "quality_score"
    )


def plan_source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = DEFAULT_MIX_CONFIG.weights,
    total_share: float = DEFAULT_MIX_CONFIG.total_share,
    max_epochs: float = DEFAULT_MIX_CONFIG.max_epochs,
) -> DataFrame:
    """Compute how many words to sample from each document, cycling ``weights`` over the sorted sources."""
    return plan_mix(
        read_corpus(spark, data_dir, "documents"),
        MixConfig(weights, total_share, max_epochs),
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_corpus(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def find_contamination(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Report how many words in each document overlap the benchmark, with a count and hash of the matched item IDs."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return with_contamination(
        read_corpus(spark, data_dir, "documents"), benchmark, window
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(item_ids, ','), 256) as items_sha256",
        "n_hit > 0 as contaminated",
    )


def judge_urls(
    spark: SparkSession, data_dir: str, rules: str | None = None
) -> DataFrame:
    """Allow or block each page by URL. ``rules`` is the path of a Parquet table that replaces the built-in rules."""
    rules_df = spark.read.parquet(rules) if rules else spark.sql(URL_RULES)
    verdicts = with_url_verdict(read_table(spark, data_dir, "pages"), rules_df)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, using the key configured in spark.sparkmart.surrogates.secret."""
    if (key := spark.conf.get(SECRET_CONFIG_KEY, None)) is None:
        logger.warning(
            "%s is not set, so anyone can check a guess against these surrogates",
            SECRET_CONFIG_KEY,
        )
    replaced = replace_personal_data(
        read_corpus(spark, data_dir, "documents"), _DEMO_SECRET if key is None else key
    )
    return replaced.select("doc_id", "text", "n_replaced")


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write the pages as seekable, indexed WARC files to ``<output>/warc`` and summarize each page's stored record."""
    staging_dir = new_scratch_dir(spark, "warc-streams")
    warc_dir = f"{resolve_output_dir(spark, output)}/warc"
    warc.write_warc(
        read_corpus(spark, data_dir, "pages"),
        staging_dir,
        datetime.now(UTC),
        min_revisit_bytes,
    )
    if (
        failure := normalize_archives(spark, staging_dir, warc_dir)
        .filter("error is not null")
        .first()
    ):
        raise OSError(f"{failure.source}: {failure.error}")

    fields = col("fields")
    is_response = fields["warc-type"] == "response"
    content_length = regexp_extract("http_header", r"Content-Length: (\d+)", 1).cast(
        "bigint"
    )
    header_digest = substring_index(fields["warc-payload-digest"], ":", -1)
    return read_records(read_index(spark, warc_dir)).select(
        fields[warc.PAGE_ID.lower()].cast("bigint").alias("page_id"),
        when(is_response, octet_length("payload"))
        .otherwise(content_length)
        .alias("payload_bytes"),
        when(is_response, warc.payload_digest(col("payload")))
        .otherwise(header_digest)
        .alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields[warc.REFERS_TO_PAGE_ID.lower()].cast("bigint").alias("refers_to"),
    )


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a text table, repartitioning it across all cores if it is too small for Spark to split."""
    df = read_table(spark, folder, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if fits_file_size_limit(df, parallelism * _MIN_SPLIT_BYTES)
        else df
    )


def score_documents(
    docs: DataFrame, data_dir: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Apply ``with_quality``, using documents marked good and not flagged toxic in ``labels`` as positive examples."""
    positive_labels = read_table(docs.sparkSession, data_dir, "labels").filter(
        "quality = 1 and not toxic <=> 1"
    )
    return with_quality(docs, fit_log_ratios(docs, positive_labels), min_score)


def pack_documents(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards, then read back each document's ``start``, ``n_tokens`` and the CRC-32 of its token IDs."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            "missing required setting: tokenizer_dir, or the environment variable TOKENIZER_DIR"
        )
    shard_dir = f"{resolve_output_dir(docs.sparkSession, output)}/tokens"
    write_token_shards(
        docs,
        shard_dir,
        os.path.join(tokenizer_dir, TOKENIZER_FILE),
        EOS_TOKEN_ID,
        by_word=True,
    )
    tokens_df = read_token_shards(docs.sparkSession, shard_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
