import re
from collections import Counter

import numpy as np

from sparkmart.llm.jobs import judge_quality
from sparkmart.llm.quality import (
    NUM_BUCKETS,
    METRIC_COLUMNS,
    fit_log_ratios,
    with_quality,
)
from sparkmart.sources.tables import literal_table
from tests.frames import collect_sorted_tuples
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
    words_of,
)


def reference_quality_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * num_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


def test_quality_metrics_match_reference(spark):
    half_repeated = f"{random_text(1, 15)} " * 2 + random_text(2, 30)
    texts = ["a\n\n \n \na\na \na\r\na", "<b>#1 & 50%</b> | *$*", "x x x x"]
    texts += [random_text(3, 49), random_text(3, 50), half_repeated, half_repeated[:-7]]
    rows = [
        *enumerate(texts + [random_text(seed, 200, 7) for seed in range(5)]),
        *edge_case_rows(),
    ]
    scored_df = with_quality(
        with_clashing_columns(documents(spark, rows)), np.zeros(NUM_BUCKETS)
    )
    assert collect_sorted_tuples(scored_df, *METRIC_COLUMNS, "base_failed") == sorted(
        reference_quality_metrics(text) for _, text in rows
    )
    assert scored_df.filter("kept = base_failed or quality_score != 0").isEmpty()
    assert_passed_through(scored_df, ["n_words", "kept"])


def test_rejects_text_unlike_trusted_documents_at_any_length(spark):
    clean_rows = [(i, random_text(i, 60 + 10 * i, 300)) for i in range(60)]
    low_quality_rows = [
        (100 + i, random_text(i, 60 * 4**i, 300).replace(" ", "!! ")) for i in range(4)
    ]
    docs_df = documents(spark, [*clean_rows, *low_quality_rows, (None, None)])
    trusted_ids_df = literal_table(
        spark, [(doc_id,) for doc_id in (None, 999, 0, *range(0, 60, 2))], "doc_id long"
    )
    scored_df = with_quality(
        docs_df,
        fit_log_ratios(with_clashing_columns(docs_df), trusted_ids_df, max_trusted=25),
    )
    assert collect_sorted_tuples(scored_df.filter("kept"), "doc_id") == [
        (doc_id,) for doc_id in range(60)
    ]
    assert scored_df.filter("base_failed").count() == 1


def test_log_ratios_are_zero_when_no_or_all_documents_are_trusted(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, "c d")])
    assert not fit_log_ratios(docs_df, docs_df.limit(0)).any()
    assert not fit_log_ratios(docs_df, docs_df).any()


def test_predictions_match_held_out_labels(spark, sample_dir, tmp_path):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labels_df.filter("doc_id % 2 = 0").write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    scored_df = (
        judge_quality(spark, str(tmp_path))
        .filter("doc_id % 2 = 1 and not base_failed")
        .join(labels_df, "doc_id")
    )
    confusion_counts = Counter(collect_sorted_tuples(scored_df, "quality", "kept"))
    assert confusion_counts.keys() == {(0, False), (1, True)}
