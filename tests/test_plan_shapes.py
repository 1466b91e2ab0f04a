"""Tests for physical plan properties that the jobs rely on at scale."""

import hashlib
import re

import pytest

from tablelens.operators import bitmap_exchange, bitmaps, chunks, ordered, reassembly
from tablelens.plans import messages_sql
from tablelens.plans.catalog import JOBS
from tablelens.plans.inputs import export_tables, read_received_chunks
from tablelens.relational import bounded_sample
from tablelens.sources import files
from tablelens.sources.tables import read_table
from tablelens.sources.workspace import shared_folder
from tests.odd_tables import encode_blob
from tests.support import to_multiset, get_executed_plan, settings, sql


def test_bitmap_lookup_uses_skew_join_for_hot_key(spark):
    probes = spark.range(0, 60_000, 1, 12).selectExpr(
        "id", "IF(id % 3 = 0, 7, id) AS pos", "1 AS set_id"
    )
    words = bitmaps.build(spark.range(5_000).selectExpr("id * 11 AS pos"), [])
    small_scale_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with settings(spark, small_scale_conf):
        assert "skew=true" in get_executed_plan(bitmaps.contains(probes, words, []))


def test_large_group_is_split_into_bounded_blocks(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_BLOCK_ROWS", 1_000)
    df = spark.range(9_000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")

    blocks_df = ordered.assign_blocks(df, ["key"], ["id"])
    assert blocks_df.groupBy(ordered.BLOCK).count().where("count > 1000").isEmpty()
    running_max_df = ordered.with_running_extrema(
        blocks_df, ["key"], ["id"], previous=ordered.max_before("id")
    )
    assert running_max_df.where(
        "NOT previous <=> IF(key = 0 AND id > 0, id - 3, NULL)"
    ).isEmpty()


@pytest.mark.parametrize(
    ("name", "costly"),
    [("decode_hints", "sha2("), ("ind_partial", "regexp_extract_all(")],
)
def test_expensive_expression_is_evaluated_once(spark, odd_dir, name, costly):
    assert get_executed_plan(JOBS[name](spark, odd_dir)).count(costly) == 1


def test_attribute_sets_are_not_decoded_for_every_value(spark, odd_dir):
    filters = [
        line
        for line in get_executed_plan(
            JOBS["ind_by_column"](spark, odd_dir)
        ).splitlines()
        if "Filter " in line
    ]
    assert not any("lambdafunction" in line for line in filters)


def test_send_does_not_shuffle(spark, odd_dir):
    assert "Exchange" not in get_executed_plan(
        chunks.send(read_table(spark, odd_dir, "messages"))
    )


def test_bitmap_xor_shuffles_each_side_once_and_pushes_down_filters(spark, odd_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(JOBS["bitmap_xor"](spark, odd_dir))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "EqualTo(feed,mirror)" in plan and "seen_at" not in plan


def test_non_skewed_messages_are_shuffled_once(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(reassembly, "materialize", lambda df: df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        received_df = read_received_chunks(spark, odd_dir)
        for reassembled_df in (
            chunks.join(received_df),
            reassembly.receive(received_df)[0],
        ):
            plan = get_executed_plan(reassembled_df)
            assert (plan.count("Exchange "), plan.count("FileScan")) == (1, 1)


def test_reassembler_filters_stale_chunks_without_shuffle(
    spark, odd_dir, tmp_path, monkeypatch
):
    reassembler = reassembly.IncrementalReassembler(spark, str(tmp_path))
    received_df = read_received_chunks(spark, odd_dir)
    reassembler.receive(1, received_df)
    original_receive, plans = reassembly.receive, []
    monkeypatch.setattr(
        reassembly,
        "receive",
        lambda df: plans.append(get_executed_plan(df)) or original_receive(df),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        reassembler.receive(2, received_df)
    assert "Exchange hashpartitioning" not in plans[0]


def test_heavily_duplicated_chunks_are_partially_aggregated_before_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(chunks, "MAX_ORDINARY_BYTES", 1_000)
    duplicated_df = spark.range(0, 9_002, 1, 6).selectExpr(
        "id div 9000 AS message_id",
        "2 AS chunk_count",
        "int(id % 2) AS chunk_index",
        "binary(string(id % 2)) AS data",
    )
    reassembled_df = chunks.join(duplicated_df)
    assert re.search(
        r"Exchange hashpartitioning\([^)]*chunk_index.*\n.*partial_min\(data",
        get_executed_plan(reassembled_df),
    )
    assert to_multiset(reassembled_df) == to_multiset([(0, 2, b"01"), (1, 2, b"01")])


def test_receive_matches_reference_sql_for_skewed_messages(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(chunks, "MAX_ORDINARY_BYTES", 400)
    assert to_multiset(JOBS["message_receive"](spark, odd_dir)) == to_multiset(
        sql(odd_dir, messages_sql.MESSAGE_RECEIVE)
    )


def test_sparse_bitmaps_are_densified_across_multiple_tasks(spark):
    sizes = spark.range(32).selectExpr("id AS set_id", "1000000L AS n_words")
    words = sizes.selectExpr("set_id", "999999L AS word_idx", "5L AS word")
    blobs = bitmap_exchange.to_blobs(words, sizes, ["set_id"])
    partition_ids, digests = zip(
        *blobs.selectExpr("spark_partition_id()", "sha2(set_bytes, 256)").collect()
    )
    assert len(set(partition_ids)) >= 8
    assert digests == (hashlib.sha256(encode_blob(*[0] * 999_999, 5)).hexdigest(),) * 32


def test_bloom_filters_are_much_smaller_than_distinct_values(
    spark, sample_dir, tmp_path
):
    JOBS["ind_bloom_candidates"](spark, sample_dir, str(tmp_path / "filters"))
    n_distinct_cells = (
        export_tables(spark, sample_dir).cells().filled().frame.distinct().count()
    )
    assert spark.read.parquet(str(tmp_path / "filters")).count() < n_distinct_cells / 3


@pytest.mark.parametrize(
    "name",
    ["bitmap_overlap_groups", "ind_nary", "schema_proposal", "document_round_trip"],
)
def test_job_leaves_at_most_one_temporary_table(spark, odd_dir, name):
    tables_before = set(files.list_folder(spark, shared_folder(spark)))
    JOBS[name](spark, odd_dir).collect()
    assert len(set(files.list_folder(spark, shared_folder(spark))) - tables_before) <= 1


@pytest.mark.parametrize("key", ["id", "id % 2"])
def test_bounded_sample_has_requested_size_and_filters_before_ranking(spark, key):
    df = spark.range(0, 50_000, 1, 5).selectExpr(f"{key} AS key")
    sample = bounded_sample(df, 10, "key")
    assert "Filter" in get_executed_plan(sample) or key != "id"
    assert sample.count() == 10
    assert to_multiset(sample) == to_multiset(
        bounded_sample(df.repartition(2), 10, "key")
    )
