"""Tests for source mixing: per-source target sizes and per-document copy counts."""

from collections import Counter

import pytest

from tablelens.llm import jobs
from tablelens.llm.mixing import MixConfig, count_copies, mix, source_rates
from tests.llm.support import make_corpus, prose, with_conflicting_columns, split_words
from tests.support import to_multiset, get_executed_plan, settings, sql


def compute_expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source for source, share in shares.items() if share > 2 * sizes[source]
            ]
        ):
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"B": 10, "a": 200, "é": 60, "😀": 0, None: 130}
    docs = make_corpus(
        spark,
        [
            (n, prose(size, n), "en", source)
            for n, (source, size) in enumerate(sizes.items())
        ],
    )
    rates = source_rates(docs, jobs.RECIPE).select("source", "weight", "target", "rate")
    expected = [
        ("B", 3.0, 20.0, 2.0),
        ("a", 1.0, 230.0, 1.15),
        ("é", 2.0, 120.0, 2.0),
        ("😀", 3.0, 0.0, 0.0),
    ]
    assert to_multiset(rates) == to_multiset([*expected, (None, 1.0, 230.0, 230 / 130)])


def test_copy_counts_match_sampling_rate_regardless_of_partitioning(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "'x' AS text", "string(id % 3) AS source", "5 AS n_tokens"
    )
    config = MixConfig({"0": 2.7, "1": 0.3}, size_col="n_tokens")
    mixed = mix(docs, config)
    copy_counts = Counter(row.doc_id for row in mixed.collect())
    assert [
        {copy_counts[n] for n in range(source, 9000, 3)} for source in range(3)
    ] == [{2, 3}, {0, 1}, {0}]
    assert [
        sum(copy_counts[n] for n in range(source, 9000, 3)) for source in (0, 1)
    ] == pytest.approx([8100, 900], abs=100)
    assert to_multiset(mix(docs.repartition(5), config)) == to_multiset(mixed)
    assert "hashpartitioning" not in get_executed_plan(mixed)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, None),
        (None, "", "en", None),
        *[(2, "a b", "en", "s")] * 2,
        (3, prose(100_000, 1), "en", "s"),
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, rows), "size", "rate", "n_copies", "target"
    )
    copy_counts = count_copies(docs, MixConfig([1], scale=2)).select(
        "doc_id", "size", "source_size", "n_copies"
    )
    assert to_multiset(copy_counts) == to_multiset(
        [
            (1, 0, 0, 0),
            (None, 0, 0, 0),
            *[(2, 2, 100_004, 2)] * 2,
            (3, 100_000, 100_004, 2),
        ]
    )
    assert to_multiset(mix(docs, MixConfig([1], scale=2))) == to_multiset(
        docs.where("source = 's'").collect() * 2
    )
    assert mix(make_corpus(spark, []), jobs.RECIPE).count() == 0
    with pytest.raises(ValueError, match="negative"):
        MixConfig([1, -1])


def test_source_mix_job_meets_targets(spark, sample_dir):
    docs = {
        n: (len(split_words(text)), source)
        for n, text, source in sql(
            sample_dir, "SELECT doc_id, text, source FROM documents"
        )
    }
    sizes = Counter()
    for size, source in docs.values():
        sizes[source] += size
    targets = compute_expected_targets(sizes)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = jobs.source_mix(spark, sample_dir).collect()
    expected = (
        (n, size, sizes[source], float(targets[source]))
        for n, (size, source) in docs.items()
    )
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    assert all(row.taken <= 2 * row.size for row in rows)
    assert sum(row.taken for row in rows) == pytest.approx(
        1.5 * sizes.total(), rel=0.05
    )
