"""Tests for the LLM jobs and corpus pipeline on sample, edge-case and empty tables."""

import re
import struct
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from sparkmart.cli import main
from sparkmart.jobs import get_module_jobs
from sparkmart.llm import jobs
from sparkmart.llm.token_shards import read_token_shards
from sparkmart.scratch import materialize_to_parquet
from sparkmart.session import run_concurrently
from sparkmart.sources.tables import literal_table
from sparkmart.specifications import list_specifications
from tests.comparison import assert_matches_specification
from tests.frames import collect_sorted_tuples
from tests.llm.corpus import (
    assert_passed_through,
    edge_case_rows,
    random_text,
    with_clashing_columns,
    words_of,
)

JOBS = get_module_jobs(jobs)
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}


def write_tables(spark, data_dir, **rows_by_table) -> str:
    for name, schema in SCHEMAS.items():
        df = literal_table(spark, rows_by_table.get(name, []), schema)
        with_clashing_columns(df).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    rows = [
        (doc_id, text, None, "a" if (doc_id or 0) % 2 else None, None)
        for doc_id, text in edge_case_rows()
    ]
    labels = [(9007, 1, None), (9007, 1, 0), (None, 1, 0), (9004, None, None)]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("odd"),
        documents=rows,
        labels=labels,
        benchmark=[(None, None)],
    )


@pytest.mark.parametrize("name", sorted(JOBS.keys() & list_specifications()))
def test_job_matches_sql_specification(spark, sample_dir, name):
    assert_matches_specification(JOBS[name](spark, sample_dir), sample_dir, name)


def test_checksums_and_fingerprints_are_reported_unsigned(spark, odd_dir):
    (eos_only_row,) = jobs.pack_tokens(spark, odd_dir).where("doc_id = 9001").collect()
    assert (eos_only_row.n_tokens, eos_only_row.ids_crc32) == (
        1,
        zlib.crc32(struct.pack("<I", 1)),
    )
    fingerprints = dict(
        collect_sorted_tuples(
            jobs.group_near_duplicates(spark, odd_dir), "doc_id", "fingerprint"
        )
    )
    assert (fingerprints[9001], fingerprints[-(2**63)]) == (
        "0" * 16,
        xxhash.xxh64_hexdigest(b"one", 42),
    )


@pytest.mark.parametrize(
    "name", ["plan_source_mix", "judge_urls", "pseudonymize_documents"]
)
def test_physical_plans_have_no_python_udfs_or_cross_joins(
    spark, tiny_dir, monkeypatch, capsys, name
):
    write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: writer._df.explain() or write(writer, path),
    )
    materialize_to_parquet(JOBS[name](spark, tiny_dir), name)
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 2 and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plans
    )


def test_empty_tables_produce_empty_results(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path)
    counts = run_concurrently(
        spark,
        lambda job: len(job(spark, data_dir).collect()),
        [corpus_pipeline.run, *JOBS.values()],
    )
    assert list(counts.values()) == [0] * 11


def test_job_runs_from_cli(spark, tiny_dir, tmp_path):
    output_path = str(tmp_path / "plan")
    assert (
        main(
            ["plan_source_mix", tiny_dir, "--weights", "1", "0", "--save", output_path],
            JOBS,
        )
        == 0
    )
    assert (
        spark.read.parquet(output_path)
        .where("source = 'src1'")
        .groupBy()
        .sum("taken")
        .first()[0]
        == 0
    )


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("quality", 6),
        ("near_duplicates", 9),
        ("decontamination", 13),
        ("token_ids", 13),
    ],
)
def test_stage_handles_edge_case_rows(spark, odd_dir, name, rows):
    docs_df = spark.read.parquet(f"{odd_dir}/documents.parquet")
    result_df = materialize_to_parquet(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, odd_dir), name
    )
    assert result_df.count() == rows
    if name != "token_ids":
        assert result_df.dtypes == docs_df.dtypes
        assert_passed_through(result_df)


def test_mixing_stage_handles_edge_cases_and_updates_n_chars_when_truncating(
    spark, odd_dir
):
    docs_df = spark.read.parquet(f"{odd_dir}/documents.parquet")
    mixed_df = materialize_to_parquet(
        corpus_pipeline.mix_to_target_weights(spark, docs_df, odd_dir), "mix"
    )
    assert mixed_df.dtypes == docs_df.dtypes
    assert_passed_through(mixed_df)
    input_texts = [text for _, text in edge_case_rows()]
    rows = collect_sorted_tuples(mixed_df, "text", "n_chars")
    target_word_count = 1.5 * sum(len(words_of(text)) for text in input_texts)
    assert sum(len(words_of(text)) for text, _ in rows) == pytest.approx(
        target_word_count, abs=1
    )
    assert all(
        n_chars == (None if text in input_texts else len(text))
        for text, n_chars in rows
    )


def test_pipeline_writes_only_clean_deduplicated_documents_to_shards(spark, tmp_path):
    clean = [random_text(seed, 2000, 300) for seed in range(12)]
    benchmark_text = random_text(50, 20)
    low_quality = ["too short", "again " * 80, clean[0].replace(" ", "## ")]
    rejected = [
        *low_quality,
        clean[1],
        f"{clean[2]} more",
        f"{random_text(51, 60, 300)} {benchmark_text}",
    ]
    rows = [
        (doc_id, text, "en", f"source{doc_id % 2}", len(text))
        for doc_id, text in enumerate(clean + rejected)
    ]
    labels = [(doc_id, 1, 0) for doc_id in range(6)]
    data_dir = write_tables(
        spark, tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )
    packed_df = corpus_pipeline.run(spark, data_dir, output=str(tmp_path))
    # The first source is capped at two epochs, so the remaining budget covers one epoch of the second.
    assert Counter(row.doc_id for row in packed_df.collect()) == {
        doc_id: 2 - doc_id % 2 for doc_id in range(12)
    }
    assert read_token_shards(spark, str(tmp_path / "tokens")).count() == 18
