"""Tests that the prefix-filtered Jaccard join finds the same pairs as a brute-force comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tablelens.llm import jaccard, jobs, jobs_sql
from tablelens.llm.shingles import SimilarityConfig
from tests.llm.support import (
    make_corpus,
    generate_words,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, sql


def make_near_duplicate_clusters() -> list[tuple[int, str]]:
    """Generate near-duplicate clusters of varying size, with many pairs near the threshold and some chained edits."""
    rng, texts = random.Random(0), []
    for cluster_id, n_copies in enumerate((150, 60, 40, 8, 5, 3, 3, 2, 2)):
        members = [generate_words(rng.choice((6, 30, 80)), cluster_id)]
        for _ in range(n_copies):
            words = list(rng.choice(members) if cluster_id % 2 else members[0])
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randint(0, 1)] = generate_words(
                    rng.randint(0, 1), rng.random()
                )
            members.append(words)
        texts += [" ".join(words) for words in members[cluster_id % 3 :] if words]
    rng.shuffle(texts)
    return list(enumerate(texts))


def brute_force_similar_pairs(
    rows: list[tuple[int, str]], similarity: SimilarityConfig
) -> list[tuple[int, int, float]]:
    shingles, k = {}, similarity.shingle_words
    for doc_id, text in rows:
        words = split_words(text)
        shingles[doc_id] = {
            tuple(words[start : start + k])
            for start in range(max(len(words) - k + 1, 1))
        }
    scores = (
        (a, b, Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b])))
        for a, b in combinations(shingles, 2)
    )
    return [
        (a, b, float(score))
        for a, b, score in scores
        if score >= Fraction(str(similarity.threshold))
    ]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 0.9), SimilarityConfig(2, 0.6, max_matches=6)]
)
def test_groups_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(jaccard, "TILE_POSTINGS", 16)
    rows = make_near_duplicate_clusters()
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    for a, b, _ in brute_force_similar_pairs(rows, similarity):
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = {
            doc_id: low if label == high else label
            for doc_id, label in component_ids.items()
        }
    groups = jaccard.group_similar(make_corpus(spark, rows), similarity)
    assert to_multiset(groups.select("doc_id", "component_id")) == to_multiset(
        component_ids.items()
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_POSTINGS", 16)
    rows = make_near_duplicate_clusters()
    similarity = SimilarityConfig(2, 0.8)
    reference_pairs = brute_force_similar_pairs(rows, similarity)
    canonical_ids = {doc_id: doc_id for doc_id, _ in rows} | {
        b: a for a, b, score in reversed(reference_pairs) if score == 1
    }
    pairs, members = jaccard.find_similar_pairs(make_corpus(spark, rows), similarity)
    assert to_multiset(members) == to_multiset(canonical_ids.items())
    assert to_multiset(pairs) == to_multiset(
        pair
        for pair in reference_pairs
        if canonical_ids[pair[0]] == pair[0] and canonical_ids[pair[1]] == pair[1]
    )


def test_handles_edge_case_rows_and_ties(spark):
    words = generate_words(12, 1)
    long_text = prose(50_000, 2)
    rows = [
        (1, None, 0, 1),
        (2, " ", 0, 2),
        (3, "Two words", 1, 3),
        (4, "two\nWORDS", 1, 3),
        (5, "É", 1, 5),
        (6, "é", 1, 6),
        (7, " ".join(words), 10, 7),
        (8, " ".join(words[:11]), 9, 7),
        (9, " ".join(words[:10]), 8, 9),
        (9, "two words", 1, 3),
        (10, long_text, 49_998, 10),
        (None, f"{long_text} more", 49_999, 10),
        *[(None, "alone", 1, None)] * 2,
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, [row[:2] for row in rows]),
        "size",
        "leader",
        "node",
        "component_id",
    )
    assert to_multiset(jaccard.group_similar(docs, jobs.CLOSE_COPIES)) == to_multiset(
        (row[0], *row[2:]) for row in rows
    )
    deduplicated = jaccard.drop_near_duplicates(docs, jobs.CLOSE_COPIES)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        {row[:2] for row in rows if row[0] == row[3]}
    )


def test_near_duplicate_groups_job_matches_reference_sql(spark, sample_dir):
    assert to_multiset(jobs.near_duplicate_groups(spark, sample_dir)) == to_multiset(
        sql(sample_dir, jobs_sql.NEAR_DUPLICATE_GROUPS)
    )
