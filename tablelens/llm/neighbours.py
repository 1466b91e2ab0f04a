"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of a vector are quantized independently, so two codebooks of K centroids give K * K cells.
A query uses a heap to probe cells in order of summed distance to their two centroids until it has enough
candidates, which are then reranked by exact Euclidean distance.

Codebooks are trained on a sample, but every row is indexed. The number of candidates needed (the budget)
depends on how clustered the data is, so it is calibrated against brute-force search. Search joins query
blocks with index shards, both bounded in size, and large cells are split across shards. Duplicate vectors
that cannot reach the top k are pruned first, which avoids all-pairs comparisons among duplicates.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tablelens.functions.sql import identifier
from tablelens.llm.batches import Batches, map_batches, map_rows
from tablelens.relational import aggregate, bounded_sample, lookup_join
from tablelens.sources.workspace import (
    keeps_only_result,
    materialize,
    materialize_with_metrics,
)

ENTRIES_PER_CELL = 16
# Limits the cell size array, which is broadcast to every task, to about a million elements.
MAX_CENTROIDS = 1024
KMEANS_STEPS = 12
SHARD_ENTRIES = 4096
BLOCK_QUERIES = 1024

NEIGHBOURS = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for finding ``k`` neighbours per query at an approximate target ``recall``.

    Codebooks are trained on at most ``max_training_rows`` rows, and the candidate budget is calibrated on
    at most ``max_calibration_queries`` queries against all rows. Both samples are selected by hash.
    """

    k: int = 10
    recall: float = 0.97
    max_training_rows: int = 20_000
    max_calibration_queries: int = 200


@keeps_only_result
def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    search: SearchConfig = SearchConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's approximate neighbours, excluding its own id.

    The score is the double-precision Euclidean distance, with ties broken by lowest id. Rows are skipped if
    the id is null, or if the vector is null, all zeros, contains a null or non-finite value, or does not have
    the most common dimension. Duplicate row ids count once, using the nearest vector; duplicate query ids use
    the lexicographically smallest vector. Other columns are ignored. Empty input yields empty output.
    """
    vectors = filter_valid_vectors(rows, id_col, vector_col)
    modal_dim = (
        aggregate(vectors, ["size(vector) AS width"], "count(*) AS n")
        .orderBy(desc("n"), "width")
        .first()
    )
    if modal_dim is None:
        return _rank_top_k(
            vectors.selectExpr("id AS query_id", "id AS vec_id", "0D AS score"),
            search.k,
        )
    dim_filter = f"size(vector) = {modal_dim.width}"
    index = MultiIndex.build(
        vectors.where(dim_filter), modal_dim.n, search.max_training_rows
    ).contenders(search.k)
    valid_queries = filter_valid_vectors(queries, id_col, vector_col).where(dim_filter)
    valid_queries, n_queries = materialize_with_metrics(
        aggregate(valid_queries, ["id"], "min(vector) AS vector"), "count(*)"
    )
    # Pad the calibration set with indexed rows when there are too few queries to estimate recall.
    n_padding = max(search.max_calibration_queries - n_queries, 0)
    padding_queries = bounded_sample(
        index.entries.select("id", "vector"), n_padding, "id"
    )
    calibration_queries = bounded_sample(
        valid_queries, search.max_calibration_queries, "id"
    ).union(padding_queries)
    budget = index.budget_for(
        aggregate(calibration_queries, ["id"], "min(vector) AS vector"),
        search.k,
        search.recall,
    )
    return index.search(valid_queries, search.k, budget)


def filter_valid_vectors(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return ``(id, vector)`` for rows with a non-null id and a finite, non-zero vector."""
    vectors = df.selectExpr(
        f"bigint({identifier(id_col)}) AS id", f"{identifier(vector_col)} AS vector"
    )
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    return vectors.where(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


@dataclass(frozen=True)
class Codebooks:
    """Two equally sized sets of centroids, one for each half of a vector."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> "Codebooks":
        """Run k-means (Lloyd's algorithm) on each half, initializing centroids from the sample's first rows."""
        codebooks = []
        for subvectors in np.array_split(sample, 2, axis=1):
            centroids = subvectors[:n_centroids].copy()
            for _ in range(KMEANS_STEPS):
                labels = _find_nearest_centroids(subvectors, centroids)
                sums = np.zeros_like(centroids)
                counts = np.bincount(labels, minlength=len(centroids))[:, None]
                np.add.at(sums, labels, subvectors)
                np.divide(sums, counts, out=centroids, where=counts > 0)
            codebooks.append(centroids)
        return cls(*codebooks)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first, second = np.array_split(vectors, 2, axis=1)
        return _find_nearest_centroids(first, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second, self.second)

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids, nearest first. The heap holds only the frontier of the sorted distance grid."""
        first, second = np.array_split(query[None], 2, axis=1)
        row_dists = sorted(
            zip(
                _squared_distances(first, self.first)[0].tolist(),
                range(len(self.first)),
            )
        )
        column_dists = sorted(
            zip(
                _squared_distances(second, self.second)[0].tolist(),
                range(len(self.second)),
            )
        )
        frontier = [(row_dists[0][0] + column_dists[0][0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield row_dists[row][1] * len(column_dists) + column_dists[column][1]
            if column == 0 and row + 1 < len(row_dists):
                heapq.heappush(
                    frontier, (row_dists[row + 1][0] + column_dists[0][0], row + 1, 0)
                )
            if column + 1 < len(column_dists):
                heapq.heappush(
                    frontier,
                    (row_dists[row][0] + column_dists[column + 1][0], row, column + 1),
                )


@dataclass(frozen=True)
class ShardLayout:
    """Mapping from cells to shards, with entries packed into consecutive shards in cell order."""

    codebooks: Codebooks
    cell_sizes: np.ndarray
    shard_entries: int

    @cached_property
    def cell_starts(self) -> np.ndarray:
        """Offset of the first entry in each cell."""
        return np.cumsum(self.cell_sizes) - self.cell_sizes

    def visited(self, query: np.ndarray, budget: float) -> Iterator[int]:
        """Yield the non-empty cells to probe, nearest first, until they cover ``budget`` entries."""
        for cell in self.codebooks.walk(query):
            if budget <= 0:
                return
            if size := self.cell_sizes.item(cell):
                budget -= size
                yield cell

    def shards_of(self, cell: int) -> range:
        """Return the shards that may contain entries of a non-empty cell."""
        start = self.cell_starts.item(cell)
        return range(
            start // self.shard_entries,
            (start + self.cell_sizes.item(cell) - 1) // self.shard_entries + 1,
        )


@dataclass(frozen=True)
class MultiIndex:
    """Index entries ``(id, vector, cell, shard)`` and their shard layout. Queries are ``(id, vector)`` DataFrames."""

    entries: DataFrame
    layout: Broadcast

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_rows: int,
        max_training_rows: int = SearchConfig.max_training_rows,
    ) -> "MultiIndex":
        """Build an index from ``n_rows`` valid vectors of the same dimension."""
        sample = bounded_sample(vectors, max_training_rows, "id", "vector").toArrow()[
            "vector"
        ]
        n_centroids = min(math.isqrt(n_rows // ENTRIES_PER_CELL) + 1, MAX_CENTROIDS)
        codebooks = Codebooks.fit(_to_matrix(sample.combine_chunks()), n_centroids)
        schema = vectors.selectExpr("id", "vector", "0L AS cell").schema
        return cls._laid_out(
            materialize(map_batches(vectors, partial(_with_cells, codebooks), schema)),
            codebooks,
        )

    @classmethod
    def _laid_out(cls, entries: DataFrame, codebooks: Codebooks) -> "MultiIndex":
        """Build an index by assigning shards to a materialized ``(id, vector, cell)`` table."""
        sizes = np.zeros(len(codebooks.first) ** 2, np.int64)
        cell_counts = entries.groupBy("cell").count().toArrow()
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        layout = entries.sparkSession.sparkContext.broadcast(
            ShardLayout(codebooks, sizes, SHARD_ENTRIES)
        )
        salted = entries.selectExpr(
            "*", "xxhash64(id, _metadata.file_name, _metadata.row_index) AS shard"
        )
        return cls(
            materialize(
                map_batches(salted, partial(_with_shards, layout), salted.schema)
            ),
            layout,
        )

    def contenders(self, k: int) -> "MultiIndex":
        """Return the index without duplicate vectors that cannot be in any query's top ``k``.

        Ties are broken by lowest id, so each distinct vector needs only its ``k`` lowest ids, plus one in case the
        query is among them. Each task ranks its duplicates locally first, so a full group is never shuffled to one task.
        """
        rank = "dense_rank() OVER (PARTITION BY cell, vector ORDER BY id) AS nth_copy"
        top_ranked = self.entries.selectExpr("id", "vector", "cell", rank).where(
            f"nth_copy <= {k + 1}"
        )
        pruned_entries, n_entries = materialize_with_metrics(
            top_ranked.drop("nth_copy"), "count(*)"
        )
        layout = self.layout.value
        return (
            self
            if n_entries == layout.cell_sizes.sum()
            else self._laid_out(pruned_entries, layout.codebooks)
        )

    def search(self, queries: DataFrame, k: int, budget: int) -> DataFrame:
        """Return each query's top ``k`` neighbours, probing its nearest cells until they cover ``budget`` entries."""
        probe_schema = "visits ARRAY<STRUCT<shard: BIGINT, cells: ARRAY<INT>>>"
        # Query rows are small but expensive to process, so size-based partitioning would create too few tasks.
        partitioned = queries.repartition(
            queries.sparkSession.sparkContext.defaultParallelism, "id"
        )
        routed = map_rows(
            partitioned,
            ["vector"],
            partial(_plan_shard_probes, self.layout, budget),
            probe_schema,
            keep_inputs=True,
        )
        return self._reranked(routed.selectExpr("id", "vector", "inline(visits)"), k)

    def search_exhaustively(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the exact ``k`` nearest neighbours by comparing every query block with every shard."""
        last_shard = (
            self.layout.value.cell_sizes.sum() - 1
        ) // self.layout.value.shard_entries
        probes = queries.selectExpr(
            "*", f"explode(sequence(0L, {last_shard}L)) AS shard"
        )
        return self._reranked(
            probes.selectExpr("*", "CAST(NULL AS ARRAY<INT>) AS cells"), k
        )

    def budget_for(self, queries: DataFrame, k: int, recall: float) -> int:
        """Return the smallest candidate budget that achieves the target ``recall`` on these queries."""
        queries = materialize(queries)
        ground_truth, n_neighbours = materialize_with_metrics(
            self.search_exhaustively(queries, k), "count(*)"
        )
        if not n_neighbours:
            return k + 1
        neighbour_cells = ground_truth.join(
            self.entries.selectExpr("id AS vec_id", "cell"), "vec_id"
        )
        targets = aggregate(
            neighbour_cells, ["query_id AS id", "vec_id"], "min(cell) AS cell"
        )
        targets = aggregate(targets, ["id"], "collect_list(cell) AS cells").join(
            queries, "id"
        )
        budgets = map_rows(
            targets,
            ["vector", "cells"],
            partial(_compute_required_budgets, self.layout),
            "budgets ARRAY<BIGINT>",
        )
        quantile = f"percentile_disc({float(recall)}D) WITHIN GROUP (ORDER BY budget)"
        return max(
            int(
                budgets.selectExpr("explode(budgets) AS budget")
                .selectExpr(quantile)
                .first()[0]
            ),
            k + 1,
        )

    def _reranked(self, probes: DataFrame, k: int) -> DataFrame:
        def rerank(query_block: pa.Table, entries: pa.Table) -> pa.Table:
            return _find_nearest_entries(query_block, entries, k)

        probes = materialize(probes)
        # Replicate each shard once per query block; a shard probed by few queries needs only one copy.
        block_counts = aggregate(
            probes, ["shard"], f"count(*) div {BLOCK_QUERIES} + 1 AS n_blocks"
        )
        query_blocks = lookup_join(probes, block_counts, ["shard"]).selectExpr(
            "shard", "pmod(xxhash64(id), n_blocks) AS block", "id", "vector", "cells"
        )
        entries = self.entries.join(block_counts, "shard").selectExpr(
            "shard",
            "explode(sequence(0L, n_blocks - 1)) AS block",
            "id AS entry_id",
            "vector AS entry",
            "cell",
        )
        cogrouped = query_blocks.groupBy("shard", "block").cogroup(
            entries.groupBy("shard", "block")
        )
        return _rank_top_k(cogrouped.applyInArrow(rerank, NEIGHBOURS), k)


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated = aggregate(candidates, ["query_id", "vec_id"], "min(score) AS score")
    rank = "row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank"
    return deduplicated.selectExpr("query_id", rank, "vec_id", "score").where(
        f"rank <= {k}"
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ others.T + (others**2).sum(1)


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(points, len(points) // BLOCK_QUERIES + 1)
    return np.concatenate(
        [_squared_distances(chunk, centroids).argmin(1) for chunk in chunks]
    )


def _with_cells(codebooks: Codebooks, batches: Batches) -> Batches:
    for batch in batches:
        yield batch.append_column(
            "cell", pa.array(codebooks.cells_of(_to_matrix(batch["vector"])))
        )


def _with_shards(shared: Broadcast, batches: Batches) -> Batches:
    """Map the salt in the ``shard`` column to one of the shards covering the entry's cell."""
    layout = shared.value
    for batch in batches:
        cells = batch["cell"].to_numpy()
        positions = (
            layout.cell_starts[cells]
            + batch["shard"].to_numpy() % layout.cell_sizes[cells]
        )
        yield batch.drop_columns("shard").append_column(
            "shard", pa.array(positions // layout.shard_entries)
        )


def _plan_shard_probes(
    layout: Broadcast, budget: int, query: np.ndarray
) -> tuple[list[tuple[int, list[int]]]]:
    cells_by_shard: dict[int, list[int]] = {}
    for cell in layout.value.visited(query.astype(np.float64), budget):
        for shard in layout.value.shards_of(cell):
            cells_by_shard.setdefault(shard, []).append(cell)
    return (list(cells_by_shard.items()),)


def _compute_required_budgets(
    layout: Broadcast, query: np.ndarray, cells: np.ndarray
) -> tuple[list[int]]:
    target_cells = set(cells.tolist())
    budget_by_cell = {}
    n_scanned = 0
    for cell in layout.value.visited(query.astype(np.float64), math.inf):
        if cell in target_cells:
            budget_by_cell[cell] = n_scanned + 1
            if len(budget_by_cell) == len(target_cells):
                break
        n_scanned += layout.value.cell_sizes.item(cell)
    return ([budget_by_cell[cell] for cell in cells],)


def _nearest_candidate_mask(
    query: np.ndarray, squared_norms: np.ndarray, dot_products: np.ndarray, n: int
) -> np.ndarray:
    """Return a mask of vectors that may be among the ``n`` nearest to the query.

    Computing distances from squared norms and dot products is fast but loses precision, so each estimate
    gets a margin that covers its rounding error.
    """
    if len(squared_norms) <= n:
        return np.ones(len(squared_norms), bool)
    finfo = np.finfo(np.float64)
    squared_norm_sums = squared_norms + query @ query
    estimates = squared_norm_sums - 2 * dot_products
    margins = 8 * (len(query) + 2) * finfo.eps * squared_norm_sums + finfo.tiny
    return ~(estimates - margins > np.partition(estimates + margins, n - 1)[n - 1])


def _find_nearest_entries(query_block: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest distinct ids in its probed cells, or in all cells if ``cells`` is null."""
    results: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    if len(query_block) and len(entries):
        entries = entries.sort_by("entry_id")
        ids = entries["entry_id"].to_numpy()
        cells = entries["cell"].to_numpy()
        vectors = _to_matrix(entries["entry"].combine_chunks())
        queries = _to_matrix(query_block["vector"].combine_chunks())
        probes = query_block["cells"].to_numpy()
        squared_norms = (vectors**2).sum(1)
        n_candidates = k + np.count_nonzero(ids[1:] == ids[:-1])
        for query_id, query, probed_cells, dot_products in zip(
            query_block["id"].to_pylist(), queries, probes, queries @ vectors.T
        ):
            candidates = np.flatnonzero(
                (ids != query_id)
                & (probed_cells is None or np.isin(cells, probed_cells))
            )
            candidates = candidates[
                _nearest_candidate_mask(
                    query,
                    squared_norms[candidates],
                    dot_products[candidates],
                    n_candidates,
                )
            ]
            differences = vectors[candidates] - query
            scores = np.sqrt(np.einsum("ij,ij->i", differences, differences))
            top_k = {}
            for i in np.argsort(scores, kind="stable"):
                top_k.setdefault(ids[candidates[i]], scores[i])
                if len(top_k) == k:
                    break
            results["query_id"] += [query_id] * len(top_k)
            results["vec_id"] += top_k.keys()
            results["score"] += top_k.values()
    return pa.table(
        results,
        pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ),
    )
