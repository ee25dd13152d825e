import math
from collections import Counter

import pytest

from sparkmart.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.frames import has_same_rows, collect_sorted_tuples
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
    words_of,
)

RECIPE = MixConfig((5, 2, 1), total_share=1.5, max_epochs=2)
SOURCES = ["big"] * 9 + ["B", "a", "a", "a", "\uff5e", "😀", "😀", None, None]
ROWS = [
    *(
        (doc_id, random_text(doc_id, doc_id * 7 % 50), SOURCES[doc_id % len(SOURCES)])
        for doc_id in range(300)
    ),
    *((doc_id, text, "odd") for doc_id, text in edge_case_rows() if doc_id != 9004),
    *[(7, random_text(7, 37), "copies")] * 120,
    (8, None, "wordless"),
]


def reference_mixing_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped_targets = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            sources_over_cap := [
                source for source in weights if targets[source] > 2 * sizes[source]
            ]
        ):
            return targets | capped_targets
        capped_targets |= {source: 2 * sizes[source] for source in sources_over_cap}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in sources_over_cap
        }


def sum_by_key(pairs) -> Counter:
    totals = Counter()
    for key, amount in pairs:
        totals[key] += amount
    return totals


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS, ", source string")


def test_plan_meets_target_word_count_per_source(docs, many_tasks):
    sizes = sum_by_key((source, len(words_of(text))) for _, text, source in ROWS)
    plan_rows = plan_mix(docs, RECIPE).collect()
    targets = reference_mixing_targets(sizes)
    assert len(plan_rows) == len(ROWS)
    assert {row.source: row.source_size for row in plan_rows} == sizes
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    assert sum_by_key((row.source, row.taken) for row in plan_rows) == pytest.approx(
        targets, abs=0.5
    )
    assert all(0 <= row.taken <= 2 * row.size for row in plan_rows)
    assert (
        max(
            Counter(
                row.source for row in plan_rows if row.taken % max(row.size, 1)
            ).values()
        )
        == 1
    )


def test_targets_match_reference_when_many_sources_reach_epoch_cap(spark, many_tasks):
    sizes = {f"site{rank}": 3000 // rank for rank in range(1, 3100)}
    docs_df = documents(
        spark,
        [(1, "w " * size, source) for source, size in sizes.items()],
        ", source string",
    )
    assert dict(
        collect_sorted_tuples(plan_mix(docs_df, RECIPE), "source", "target")
    ) == pytest.approx(reference_mixing_targets(sizes))


def test_supports_unlimited_epochs(spark):
    docs_df = documents(
        spark, [(1, "a b c", "x"), (2, "d", "y"), (3, "", "z")], ", source string"
    )
    assert collect_sorted_tuples(
        plan_mix(docs_df, MixConfig([1], 10, math.inf)), "doc_id", "taken"
    ) == [(1, 20), (2, 20), (3, 0)]


def test_plan_depends_on_seed_but_not_partitioning_or_extra_columns(docs):
    plan_df = plan_mix(docs, RECIPE)
    assert has_same_rows(
        plan_df, plan_mix(with_clashing_columns(docs.repartition(7)), RECIPE)
    )
    assert not has_same_rows(
        plan_df, plan_mix(docs, MixConfig((5, 2, 1), 1.5, 2, seed=1))
    )


def test_mixed_word_counts_match_plan(docs, many_tasks, without_broadcasts):
    mixed_df = mix_sources(with_clashing_columns(docs), RECIPE)
    rows = mixed_df.collect()
    planned_counts = sum_by_key(
        ((row.source, row.doc_id), row.taken)
        for row in plan_mix(docs, RECIPE).collect()
    )
    assert (
        sum_by_key(((row.source, row.doc_id), len(words_of(row.text))) for row in rows)
        == planned_counts
    )
    for row in rows:
        assert any(
            row.doc_id == doc_id and (text or "").startswith(row.text)
            for doc_id, text, _ in ROWS
        )
    assert {row.epoch for row in rows} == {0, 1}
    assert_passed_through(mixed_df, ["epoch"])
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()


def test_supports_named_weights_and_truncates_long_text_at_word_boundary(spark):
    rows = [
        (1, random_text(1, 90_000), "long"),
        (2, "a\nb  c d", None),
        (3, "e f g h i j", "unwanted"),
    ]
    mixed_df = mix_sources(
        documents(spark, rows, ", source string"),
        MixConfig({"long": 1, None: 1, "absent": 9}, 0.5, 2.5),
    )
    assert collect_sorted_tuples(mixed_df, "doc_id", "epoch", "text") == [
        (1, 0, random_text(1, 45_005 - 10)),
        (2, 0, "a\nb  c d"),
        (2, 1, "a\nb  c d"),
        (2, 2, "a\nb"),
    ]


def test_caps_all_sources_when_budget_exceeds_capacity(spark):
    docs_df = documents(spark, [(1, "a b", "x"), (2, "c", "y")], ", source string")
    assert collect_sorted_tuples(
        plan_mix(docs_df, MixConfig([1], 10, 3)), "doc_id", "target", "taken"
    ) == [(1, 6, 6), (2, 3, 3)]


@pytest.mark.parametrize("weights", [[], {}, [1, -1]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="recipe"):
        MixConfig(weights)
