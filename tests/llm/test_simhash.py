import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from sparkmart.llm.pigeonring import find_near_duplicate_edges
from sparkmart.llm.simhash import drop_near_duplicates, near_duplicate_groups
from sparkmart.sources.tables import literal_table
from tests.frames import collect_sorted_tuples
from tests.llm.corpus import (
    ascii_lower,
    assert_passed_through,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
    words_of,
)


def reference_fingerprint(text: str | None) -> int:
    words = words_of(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


@pytest.mark.parametrize(
    ("max_distance", "max_bucket", "headroom"),
    [(3, 512, 4), (3, 16, 4), (3, 512, 10**8), (0, 8, 4), (1, 512, 4), (6, 512, 4)],
)
def test_edges_yield_same_components_as_brute_force(
    spark, many_tasks, monkeypatch, max_distance, max_bucket, headroom
):
    # A very large headroom makes this small input use the same bucketing as billions of fingerprints would.
    monkeypatch.setattr("sparkmart.llm.pigeonring._HEADROOM", headroom)
    rng = random.Random(max_distance)

    def flip_bits(value: int, count: int, bits=range(64)) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    # Generate pairs at and just above the Hamming distance threshold, plus a dense cluster that overflows buckets.
    fingerprints = {rng.getrandbits(64) for _ in range(500)}
    fingerprints |= {
        flip_bits(value, max_distance + (rng.random() < 0.3)) for value in fingerprints
    }
    fingerprints |= {flip_bits(2**63, 6, range(0, 64, 3)) for _ in range(300)}
    df = literal_table(
        spark,
        [((value + 2**63) % 2**64 - 2**63,) for value in fingerprints],
        "fingerprint long",
    )
    edges = [
        (src % 2**64, dst % 2**64)
        for src, dst in find_near_duplicate_edges(
            df, max_distance, max_bucket
        ).collect()
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, near_pairs(fingerprints, max_distance)
    )


def test_near_duplicate_groups_match_brute_force(spark):
    original = random_text(1, 400).split()
    variants = [
        " ".join(original[step * 4 :] + random_text(2, step * 4).split())
        for step in range(25)
    ]
    rows = [
        *enumerate(
            [*variants, variants[3].upper(), "É b", "é B", "ONE", "a b c a b c"]
        ),
        *edge_case_rows(),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = reference_components(fingerprints, near_pairs(fingerprints, 3))
    assert max(map(len, components.values())) > 3

    def get_min_doc_id(fingerprint: int) -> int | None:
        member_ids = (
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in components[fingerprint]
        )
        return min(
            (doc_id for doc_id in member_ids if doc_id is not None), default=None
        )

    actual = near_duplicate_groups(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    expected = [
        (doc_id, fp, get_min_doc_id(fp)) for (doc_id, _), fp in zip(rows, fingerprints)
    ]
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark, without_broadcasts):
    text_a, text_b, text_c, text_d = (random_text(seed, 3000) for seed in range(4))
    rows = [
        (None, text_a),
        (5, text_a + " more"),
        *((doc_id, text_a) for doc_id in range(6, 40)),
    ]
    rows += [
        (1, text_b),
        (1, text_b),
        (1, text_c),
        (None, text_d),
        (None, text_d),
        (3, None),
        (2, " "),
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    )
    expected = [
        (None, text_d),
        (1, text_b),
        (1, text_c),
        (2, " "),
        (5, text_a + " more"),
    ]
    assert Counter(collect_sorted_tuples(deduplicated_df, "doc_id", "text")) == Counter(
        expected
    )
    assert_passed_through(deduplicated_df)


def test_join_scans_input_once_when_duplicates_exceed_broadcast_limit(
    spark, without_broadcasts, capsys
):
    deduplicated_df = drop_near_duplicates(
        spark.range(20).selectExpr("id as doc_id", "md5(string(id % 5)) as text")
    )
    deduplicated_df.explain()
    assert capsys.readouterr().out.count("Range") == 1
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in range(5)
    ]


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_near_duplicate_edges(literal_table(spark, [], "fingerprint long"), 9)
