import random
from collections import Counter
from itertools import combinations

import pytest

from sparkmart.operators.baskets import frequent_itemsets, pair_lift
from sparkmart.sources.tables import literal_table


@pytest.fixture(scope="module")
def baskets() -> list[list[str]]:
    rng = random.Random(6)
    return [sorted(rng.sample("abcdefghij", rng.randrange(7))) for _ in range(200)] + [
        list("uvwxyz")
    ] * 12


def make_baskets_df(spark, baskets):
    return literal_table(
        spark, [(basket,) for basket in baskets], "basket array<string>"
    )


def subset_counts(baskets, sizes) -> Counter:
    return Counter(
        subset
        for basket in baskets
        for size in sizes
        for subset in combinations(basket, size)
    )


@pytest.mark.parametrize("max_paired_in_place", [100, 3])
def test_pair_lift_matches_brute_force_for_small_and_large_baskets(
    spark, baskets, max_paired_in_place
):
    item_counts = subset_counts(baskets, [1])
    basket_count = sum(map(bool, baskets))
    expected = {
        (a, b): (
            pair_count,
            item_counts[a,],
            item_counts[b,],
            pytest.approx(
                pair_count * basket_count / item_counts[a,] / item_counts[b,]
            ),
        )
        for (a, b), pair_count in subset_counts(baskets, [2]).items()
    }
    actual = pair_lift(
        make_baskets_df(spark, baskets), "basket", max_paired_in_place
    ).collect()
    assert {row[:2]: row[2:] for row in actual} == expected


@pytest.mark.parametrize(("min_baskets", "min_percent"), [(12, 1), (1, 10), (1000, 1)])
def test_frequent_itemsets_match_brute_force_counts(
    spark, baskets, min_baskets, min_percent
):
    min_support = max(min_baskets, sum(map(bool, baskets)) * min_percent / 100)
    expected = {
        subset: count
        for subset, count in subset_counts(baskets, range(1, 7)).items()
        if count >= min_support
    }
    actual = frequent_itemsets(
        make_baskets_df(spark, baskets), "basket", min_baskets, min_percent
    ).collect()
    assert {tuple(row["items"]): row.baskets for row in actual} == expected
