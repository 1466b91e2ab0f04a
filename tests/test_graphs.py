"""Tests for graph algorithms on long chains, stars and cycles."""

import random
from itertools import pairwise

from tablelens.operators import graphs
from tests.support import to_multiset, make_dataframe

EDGE_SCHEMA = "a BIGINT, b BIGINT"


def test_connected_components_of_shuffled_chain_star_and_isolated_nodes(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((399, leaf) for leaf in range(300, 399)),
        (400, 400),
        (402, 401),
        (401, 402),
    ]

    components = graphs.connected_components(
        spark.range(404), make_dataframe(spark, edges, EDGE_SCHEMA), "id"
    )
    assert to_multiset(components) == to_multiset(
        enumerate([0] * 300 + [300] * 100 + [400, 401, 401, 403])
    )


def test_shortest_paths_in_cycle_and_diamond_graphs(spark):
    cycle = [(n, (n + 1) % 9) for n in range(9)]
    diamond = [(20, 22), (20, 21), (21, 23), (22, 23)]

    expected = [
        (a, b, (b - a) % 9, (a + 1) % 9) for a in range(9) for b in range(9) if a != b
    ]
    expected += [(a, b, 1, b) for a, b in diamond] + [(20, 23, 2, 21)]
    assert to_multiset(
        graphs.shortest_paths(make_dataframe(spark, cycle + diamond, EDGE_SCHEMA))
    ) == to_multiset(expected)


def test_follow_chains_traverses_only_from_start_nodes(spark):
    successors = spark.range(100).selectExpr("id", "id + 3")
    reachable = graphs.follow_chains(
        make_dataframe(spark, [(1,), (500,)], "id BIGINT"), successors
    )
    assert to_multiset(reachable) == to_multiset(
        [(1 + 3 * n, n) for n in range(34)] + [(500, 0)]
    )
