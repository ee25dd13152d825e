import random
from itertools import pairwise

from sparkmart.operators.components import connected_components
from sparkmart.sources.tables import literal_table
from tests.frames import collect_sorted_tuples


def test_finds_long_chain_star_and_cycle_components_across_partitions(
    spark, many_tasks
):
    chain = random.Random(5).sample(range(500), 500)
    star = range(1000, 1300)
    cycle = [-(2**63), 2**63 - 1, -1]
    edges = [
        *pairwise(chain),
        *((star[-1], node) for node in star),
        *pairwise(cycle * 2),
        (5000, 5000),
    ]
    edges_df = literal_table(spark, edges, "a bigint, b bigint").repartition(8)
    expected = sorted(
        (node, min(nodes), len(nodes))
        for nodes in (chain, star, cycle)
        for node in nodes
    )
    assert (
        collect_sorted_tuples(
            connected_components(edges_df, "a", "b", links_per_task=100)
        )
        == expected
    )
