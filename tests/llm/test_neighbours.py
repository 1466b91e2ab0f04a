"""Tests that multi-index search meets its recall target against brute force and returns exact distances."""

import numpy as np
import pyarrow as pa
import pytest

from tablelens.llm import jobs, neighbours
from tablelens.llm.neighbours import (
    Codebooks,
    MultiIndex,
    nearest_neighbours,
    filter_valid_vectors,
)
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, make_dataframe, sql

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def compute_recall(results: list, vectors: np.ndarray, query_ids: range) -> float:
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        rows = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == pytest.approx(
            sorted(distances[[row.vec_id for row in rows]]), abs=1e-12
        )
        hits += len(
            {row.vec_id for row in rows}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    return hits / 10 / len(query_ids)


def test_traverses_cells_in_order_of_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks.fit(rng.normal(size=(200, 5)), 7)
    query = rng.normal(size=5)
    cell_distances = ((codebooks.first - query[:3]) ** 2).sum(1)[:, None] + (
        (codebooks.second - query[3:]) ** 2
    ).sum(1)
    assert list(codebooks.walk(query)) == np.argsort(cell_distances.ravel()).tolist()


def test_clustered_vectors_need_small_search_budget_and_skewed_cell_is_sharded(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_ENTRIES", 200)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 8)
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(40, 16))[rng.integers(40, size=4500)]
        + rng.normal(0, 0.15, (4500, 16))
    ).astype("f4")
    vectors[3000:] = vectors[3000]
    embeddings = filter_valid_vectors(
        make_dataframe(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    )
    index = MultiIndex.build(embeddings, len(vectors), max_training_rows=1000)
    shard_sizes = dict(index.entries.groupBy("shard").count().collect())
    assert sum(shard_sizes.values()) == 4500 and max(shard_sizes.values()) < 300

    budget = index.budget_for(embeddings.where("id % 50 = 1"), 10, 0.97)
    assert budget < 450
    assert (
        compute_recall(
            index.search(embeddings.where("id % 50 = 0"), 10, budget).collect(),
            vectors,
            range(0, 4500, 50),
        )
        >= 0.9
    )


def test_prunes_excess_duplicate_vectors_without_changing_neighbours(spark):
    vectors = np.random.default_rng(2).normal(size=(900, 4)).astype("f4")
    vectors[::3] = vectors[0]
    embeddings = filter_valid_vectors(
        make_dataframe(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    )
    index = MultiIndex.build(embeddings, len(vectors)).contenders(10)
    assert sorted(row.id for row in index.entries.collect()) == [
        n for n in range(900) if n % 3 or n <= 30
    ]
    results = index.search_exhaustively(embeddings.where("id % 10 = 0"), 10).collect()
    assert compute_recall(results, vectors, range(0, 900, 10)) == 1


@pytest.mark.parametrize(
    ("offset", "step"), [(0, 1), (0.1, 0.3), (1e9, 1), (0, 1e-170), (1e160, 1e150)]
)
@np.errstate(all="ignore")
def test_reranking_is_exact_when_dot_products_lose_precision(offset, step):
    vectors = offset + step * np.random.default_rng(3).integers(-3, 4, (300, 5)).astype(
        float
    )
    entries = pa.table(
        {
            "entry_id": np.arange(300) % 280,
            "entry": vectors.tolist(),
            "cell": np.zeros(300, int),
        }
    )
    queries = pa.table(
        {"id": range(20), "vector": vectors[:20].tolist(), "cells": [[0]] * 20}
    )
    actual_ids = neighbours._find_nearest_entries(queries, entries, 10)[
        "vec_id"
    ].to_pylist()
    for query_id in range(20):
        differences = vectors - vectors[query_id]
        ranked = sorted(
            zip(
                np.sqrt(np.einsum("ij,ij->i", differences, differences)),
                np.arange(300) % 280,
            )
        )
        expected_ids = list(
            dict.fromkeys(vec_id for _, vec_id in ranked if vec_id != query_id)
        )
        assert actual_ids[10 * query_id : 10 * query_id + 10] == expected_ids[:10]


def test_handles_edge_case_rows_and_ties(spark):
    valid_rows = [
        (0, [1, 1]),
        (7, [1, 2]),
        (5, [2, 1]),
        (5, [2, 1]),
        (9, [1, 1]),
        (3, [4, 5]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
        [1, 1, 1],
    ]
    embeddings = make_dataframe(
        spark,
        [*valid_rows, (None, [1, 1]), *enumerate(invalid_vectors, 100)],
        EMBEDDINGS_SCHEMA,
    )
    embeddings = with_conflicting_columns(embeddings, "vector", "cell", "score", "rank")
    results = nearest_neighbours(
        embeddings, embeddings.where("vec_id = 0 OR vec_id >= 100")
    )
    assert to_multiset(results) == to_multiset(
        [(0, 1, 9, 0.0), (0, 2, 5, 1.0), (0, 3, 7, 1.0), (0, 4, 3, 5.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_when_no_neighbours_exist(spark, rows):
    embeddings = make_dataframe(spark, rows, EMBEDDINGS_SCHEMA)
    results = nearest_neighbours(embeddings, embeddings)
    assert results.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert results.count() == 0


def test_embedding_neighbours_job_meets_recall_target(spark, sample_dir):
    vectors = np.array(
        [
            vector
            for (vector,) in sql(
                sample_dir, "SELECT embedding FROM embeddings ORDER BY vec_id"
            )
        ]
    )
    results = jobs.embedding_neighbours(spark, sample_dir).collect()
    assert compute_recall(results, vectors, range(0, len(vectors), 100)) >= 0.9
