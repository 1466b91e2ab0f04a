"""Tests for bitmap tables: known values, round trips, and code paths for very large groups."""

import pytest

from tablelens.operators import bitmap_exchange, bitmap_order, bitmap_relations, bitmaps
from tablelens.plans import bitmaps as jobs
from tablelens.plans import bitmaps_sql
from tablelens.sources.tables import read_table
from tests.odd_tables import encode_blob
from tests.support import to_multiset, make_dataframe, sql

SET_KEY = ["set_id"]


@pytest.fixture
def bitmap(spark):
    return lambda *members: bitmaps.build(
        make_dataframe(spark, [(1, m) for m in members], "set_id INT, pos BIGINT"),
        SET_KEY,
    )


@pytest.mark.parametrize(
    ("operation", "expected"),
    [
        (bitmaps.intersection, [3]),
        (bitmaps.union, [0, 3, 63, 64]),
        (bitmaps.symmetric_difference, [0, 63, 64]),
        (bitmaps.difference, [0, 64]),
    ],
)
def test_set_algebra(bitmap, operation, expected):
    combined = operation(bitmap(0, 3, 64), bitmap(3, 63), SET_KEY)
    assert to_multiset(bitmaps.members(combined, [])) == to_multiset(zip(expected))


def test_words_statistics_fingerprints_and_blobs_match_known_values(spark, bitmap):
    words = bitmap(0, 3, 64)
    sizes = bitmaps.sized(
        make_dataframe(spark, [(1, 128), (2, 0)], "set_id INT, capacity BIGINT"),
        SET_KEY,
    )

    assert to_multiset(words) == to_multiset([(1, 0, 9), (1, 1, 1)])
    assert to_multiset(bitmaps.statistics(words, sizes, SET_KEY)) == to_multiset(
        [(1, 3, False, 65, 2, 20), (2, 0, True, 0, 0, 4)]
    )
    assert to_multiset(
        bitmap_relations.group_equal_sets(words, sizes).select("fingerprint")
    ) == to_multiset([(1241,), (1234,)])
    assert to_multiset(bitmap_exchange.to_blobs(words, sizes, SET_KEY)) == to_multiset(
        [(1, encode_blob(9, 1)), (2, encode_blob())]
    )


def test_ranges_cross_word_and_segment_boundaries(spark):
    ranges = [(62, 66), (5, 5), (9, 2), (16_000, 50_000), (20_000, 50_001)]
    words = bitmaps.from_ranges(
        make_dataframe(spark, ranges, "lo INT, hi INT"), [], "lo", "hi"
    )
    assert to_multiset(bitmaps.members(words, [])) == to_multiset(
        zip({pos for span in ranges for pos in range(*span)})
    )


def test_nearest_members_at_max_position(spark, bitmap):
    max_pos = 2**63 - 1
    probes = make_dataframe(
        spark, [(1, 1, 5), (2, 1, max_pos)], "probe_id INT, set_id INT, pos BIGINT"
    )
    assert to_multiset(
        bitmap_order.nearest_members(probes, bitmap(max_pos), SET_KEY)
    ) == to_multiset([(1, max_pos, -1), (2, max_pos, max_pos)])


@pytest.mark.parametrize("chunk_bytes", [1, 3, 8, 13, 300])
def test_chunks_match_blob_and_round_trip_at_any_size(spark, chunk_bytes):
    original = encode_blob(-1, 0, 0x0102030405060708, *[0] * 70, -(2**63), 1)
    valid = bitmap_exchange.valid_blobs(
        make_dataframe(spark, [(1, original)], "set_id INT, set_bytes BINARY")
    )
    words = bitmap_exchange.from_blobs(valid, SET_KEY)
    chunks = bitmap_exchange.to_chunks(words, valid, SET_KEY, chunk_bytes)

    expected = [
        original[start : start + chunk_bytes]
        for start in range(0, len(original), chunk_bytes)
    ]
    assert to_multiset(chunks) == to_multiset(
        (1, index, len(expected), data) for index, data in enumerate(expected)
    )
    assert to_multiset(
        bitmap_exchange.from_chunks(chunks, SET_KEY, chunk_bytes)
    ) == to_multiset(words)


def test_blob_import_export_round_trip(spark, odd_dir, tmp_path):
    jobs.bitmap_import(spark, odd_dir, str(tmp_path))
    words, counts, quarantine = (
        spark.read.parquet(str(tmp_path / n))
        for n in ("bitmaps", "word_counts", "quarantine")
    )

    source_blobs = dict(
        read_table(spark, odd_dir, "set_blobs").select("blob_id", "set_bytes").collect()
    )
    exported = dict(bitmap_exchange.to_blobs(words, counts, ["blob_id"]).collect())
    assert sorted(
        [*exported, *(row.blob_id for row in quarantine.collect())]
    ) == sorted(source_blobs)
    assert all(
        data == source_blobs[blob_id].removesuffix(b"tail")
        for blob_id, data in exported.items()
    )


@pytest.mark.parametrize(
    "name",
    ["bitmap_runs", "bitmap_seek_set", "bitmap_seek_clear", "bitmap_apply_changes"],
)
def test_sets_and_change_logs_split_across_tasks_match_reference_sql(
    spark, odd_dir, tiny_blocks, name
):
    assert to_multiset(getattr(jobs, name)(spark, odd_dir)) == to_multiset(
        sql(odd_dir, getattr(bitmaps_sql, name.upper()))
    )


@pytest.mark.parametrize("name", ["bitmap_overlaps", "bitmap_index_filter"])
def test_skewed_words_split_into_tiles_match_reference_sql(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(bitmap_relations, "TILE_SETS", 2)
    assert to_multiset(getattr(jobs, name)(spark, odd_dir)) == to_multiset(
        sql(odd_dir, getattr(bitmaps_sql, name.upper()))
    )
