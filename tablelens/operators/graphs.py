"""Graph algorithms implemented as iterative joins, with iteration counts logarithmic in the graph size."""

from pyspark.sql import DataFrame

from tablelens.relational import aggregate, lookup_join
from tablelens.sources.workspace import (
    Relay,
    keeps_only_result,
    materialize,
    materialize_with_metrics,
)


def connected_components(
    nodes: DataFrame, edges: DataFrame, node_col: str
) -> DataFrame:
    """Add a ``component`` column holding the smallest node in each node's connected component.

    ``edges`` must have two node columns. Uses the star contraction algorithm from Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). It never increases the edge count or collects
    adjacency lists, so the cost of a high-degree node or giant component is bounded by its edge count.
    """
    labelled = nodes.join(_find_roots(edges).toDF(node_col, "_root"), node_col, "left")
    return labelled.selectExpr(
        *nodes.columns, f"coalesce(_root, {node_col}) AS component"
    )


def _find_roots(edges: DataFrame) -> DataFrame:
    """Return ``(high, low)`` rows mapping each non-root node to the smallest node in its component."""
    oriented_edges = (
        edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    with Relay(edges.sparkSession) as edge_tables, Relay(
        edges.sparkSession
    ) as hub_tables:
        oriented_edges, n_edges = edge_tables.advance(
            oriented_edges.distinct(), "count(*)"
        )
        while n_edges:
            neighbours = oriented_edges.selectExpr(
                "stack(2, high, low, low, high) AS (node, neighbour)"
            )
            hubs = aggregate(
                neighbours,
                ["node"],
                "least(node, min(neighbour)) AS hub",
                "min(neighbour) < node AND count(*) > 1 AS is_loose",
            )
            hubs, n_unconverged = hub_tables.advance(hubs, "count_if(is_loose)")
            if n_unconverged == 0:
                break
            oriented_edges, n_edges = edge_tables.advance(
                _small_star(_large_star(oriented_edges, hubs)), "count(*)"
            )
        return materialize(oriented_edges)


def _large_star(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return lookup_join(
        edges, hubs.selectExpr("node AS low", "hub"), ["low"]
    ).selectExpr("high", "hub AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_hub = lookup_join(
        edges, aggregate(edges, ["high"], "min(low) AS hub"), ["high"]
    )
    return edges_with_hub.selectExpr(
        "IF(low = hub, high, low) AS high", "hub AS low"
    ).distinct()


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return all-pairs shortest paths in a directed graph as ``(source, target, n_hops, first_hop)``.

    Unreachable pairs are omitted. Ties are broken by the smallest first hop.
    """
    distinct_edges = edges.toDF("source", "target").where("source != target").distinct()
    with Relay(edges.sparkSession) as tables:
        paths, max_hops = tables.advance(
            distinct_edges.selectExpr("*", "1 AS n_hops", "target AS first_hop"),
            "max(n_hops)",
        )
        hop_limit = 1
        while max_hops == hop_limit:
            suffixes = paths.selectExpr(
                "source AS via", "target", "n_hops AS more_hops"
            )
            extended = (
                paths.withColumnRenamed("target", "via")
                .join(suffixes, "via")
                .where("source != target")
            )
            candidates = paths.union(
                extended.selectExpr(
                    "source", "target", "n_hops + more_hops", "first_hop"
                )
            )
            shortest = aggregate(
                candidates,
                ["source", "target"],
                "min(struct(n_hops, first_hop)) AS best",
            )
            paths, max_hops = tables.advance(
                shortest.select("source", "target", "best.*"), "max(n_hops)"
            )
            hop_limit *= 2
        return materialize(paths)


@keeps_only_result
def follow_chains(starts: DataFrame, successors: DataFrame) -> DataFrame:
    """Return ``(node, n_steps)`` for every node reachable from a start node.

    ``starts`` must have one column. ``successors`` maps each node to a single successor and must be acyclic.
    Pointer jumping doubles the stride on each iteration, so a chain of length n takes O(log n) joins.
    """
    reached = starts.toDF("node").selectExpr("node", "0L AS n_steps")
    jumps, n_jumps = materialize_with_metrics(
        successors.toDF("node", "ahead"), "count(*)"
    )
    stride = 1
    while n_jumps:
        expand_expr = (
            f"stack(2, node, n_steps, ahead, n_steps + {stride}) AS (node, n_steps)"
        )
        reached = (
            reached.join(jumps, "node", "left")
            .selectExpr(expand_expr)
            .where("node IS NOT NULL")
        )
        doubled_jumps = (
            jumps.toDF("node", "via")
            .join(jumps.toDF("via", "ahead"), "via")
            .drop("via")
        )
        jumps, n_jumps = materialize_with_metrics(doubled_jumps, "count(*)")
        stride *= 2
    return reached
