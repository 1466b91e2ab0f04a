"""Tests for Bloom filters: no false negatives, few false positives, and rejection of mismatched sizes."""

import pytest

from tablelens import relational
from tablelens.operators import bloom
from tablelens.operators.bloom import BloomFilters, BloomSpec, MergedFilters
from tablelens.plans import blooms
from tests.support import to_multiset, get_executed_plan, sql


@pytest.mark.parametrize(
    ("max_bits", "max_rows"),
    [(1 << 30, 0), (0, 500_000), (0, 0)],
    ids=["pages", "words", "shuffle"],
)
def test_semi_join_has_no_false_negatives_and_few_false_positives(
    spark, data_dir, monkeypatch, max_bits, max_rows
):
    monkeypatch.setattr(bloom, "MAX_BROADCAST_BITS", max_bits)
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", max_rows)
    orders = sql(
        data_dir, "SELECT o_orderkey, o_custkey FROM orders WHERE o_custkey IS NOT NULL"
    )
    build_keys = {
        key
        for (key,) in sql(
            data_dir, "SELECT c_custkey FROM customer WHERE c_mktsegment = 'BUILDING'"
        )
    }
    unmatched_keys = {key for _, key in orders} - build_keys

    actual = to_multiset(blooms.bloom_semi_join(spark, data_dir))
    false_positives = {key for _, key in actual} - build_keys
    assert actual == to_multiset(
        order
        for order in orders
        if order[1] in build_keys or order[1] in false_positives
    )
    assert len(false_positives) <= max(5, 0.05 * len(unmatched_keys))


def test_small_filter_is_probed_without_shuffle(spark, sample_dir):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        blooms.bloom_semi_join(spark, sample_dir)
    )


def test_pruned_join_reports_passed_row_count(spark, sample_dir, tmp_path):
    n_matching = sum(
        row.n_lines
        for row in blooms.bloom_pruned_join(spark, sample_dir, str(tmp_path)).collect()
    )
    ((n_lines,),) = sql(sample_dir, "SELECT count(*) FROM lineitem")

    assert (
        n_matching
        <= spark.read.parquet(str(tmp_path / "report")).first().n_passed
        <= n_matching + 0.03 * n_lines
    )
    assert (
        BloomFilters.read(spark, str(tmp_path / "filter")).spec.hash_name == "xxhash64"
    )


def test_pruned_join_applies_filter_too_large_to_broadcast(
    spark, sample_dir, tmp_path, monkeypatch
):
    def run_pruned_join(folder):
        joined = to_multiset(blooms.bloom_pruned_join(spark, sample_dir, str(folder)))
        return joined, *(
            to_multiset(spark.read.parquet(str(folder / name)))
            for name in ("filter", "report")
        )

    broadcast_outputs = run_pruned_join(tmp_path / "small")
    monkeypatch.setattr(bloom, "MAX_BROADCAST_BITS", 64)
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 0)
    assert run_pruned_join(tmp_path / "large") == broadcast_outputs


def test_estimates_distinct_users_from_merged_filters(spark, data_dir):
    exact_query = """
        SELECT event_type, count(DISTINCT [ts::DATE]), count(DISTINCT user_id) FROM events
        WHERE event_type IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    expected = [
        (name, n_days, pytest.approx(n_users, rel=0.05, abs=2))
        for name, n_days, n_users in sql(data_dir, exact_query)
    ]
    assert (
        sorted(to_multiset(blooms.bloom_distinct_estimate(spark, data_dir))) == expected
    )


def test_estimate_corrects_for_hash_collisions(spark):
    dense_filter = BloomFilters.build(
        spark.range(100_000), "id", BloomSpec(65_536, "xxhash64")
    )
    assert dense_filter.estimate_distinct().first().approx_distinct == pytest.approx(
        100_000, rel=0.02
    )


def test_int_and_bigint_keys_match(spark):
    filters = BloomFilters.build(
        spark.range(100).selectExpr("int(id) AS key"), "key", BloomSpec.sized(100)
    )
    assert filters.passing(spark.range(100), "id").count() == 100


@pytest.mark.parametrize(
    "other", [BloomSpec(128, "fingerprint"), BloomSpec(64, "xxhash64")]
)
def test_merge_rejects_mismatched_size_or_hash(spark, tmp_path, other):
    elements = spark.range(5).selectExpr("1L AS filter_id", "id")
    partial = BloomFilters.build(
        elements, "id", BloomSpec(64), ["filter_id"]
    ).to_table()
    merged = MergedFilters(spark, str(tmp_path))
    merged.merge(1, partial)
    merged.merge(2, partial)

    with pytest.raises(ValueError, match="different sizes or hashes"):
        merged.merge(
            3, BloomFilters.build(elements, "id", other, ["filter_id"]).to_table()
        )
    assert to_multiset(merged.table.read()) == to_multiset(
        [(1, 0, 0b11111, 64, "fingerprint")]
    )
