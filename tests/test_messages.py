"""Tests for message chunking, framing and reassembly."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tablelens.operators import chunks
from tablelens.operators.reassembly import IncrementalReassembler
from tablelens.plans import messages, messages_sql
from tablelens.plans.inputs import read_received_chunks
from tablelens.sources.tables import read_table
from tests.support import to_multiset, fails_once, make_dataframe, sql

MESSAGE_SCHEMA = "message_id BIGINT, payload BINARY"


def deliveries(data_dir: str) -> list[tuple]:
    """Reassemble messages one frame at a time, allowing an ID to be reused once its message is complete."""
    ordered_frames_query = f"""{messages_sql.VALID_FRAMES}
        SELECT (receiver, message_id), chunk_count, chunk_index, arrived_at, unhex(data)
        FROM valid ORDER BY arrived_at, frame_id"""
    pending = {}
    n_delivered = Counter()
    delivered = []
    for key, count, index, arrived_at, data in sql(data_dir, ordered_frames_query):
        expected_count, parts = pending.setdefault(key, (count, {}))
        if count == expected_count:
            parts[index] = data
        if len(parts) == expected_count:
            del pending[key]
            n_delivered[key] += 1
            payload = b"".join(parts[index] for index in range(count))
            delivered.append(
                (
                    *key,
                    n_delivered[key],
                    arrived_at,
                    len(payload),
                    hashlib.sha256(payload).hexdigest(),
                )
            )
    return delivered


def test_frame_layout(spark):
    chunk_df = make_dataframe(
        spark,
        [(7, 3, 1, b"AB")],
        "message_id BIGINT, chunk_count INT, chunk_index INT, data BINARY",
    )
    assert chunks.frame(chunk_df).first().frame_bytes == bytes.fromhex(
        "00000007 00000003 00000001 4142"
    )
    with pytest.raises(Exception, match="does not fit"):
        chunks.frame(chunk_df.replace(7, 2**31, "message_id")).collect()


def test_20_mib_payload_is_reassembled_from_reordered_and_duplicate_frames(spark):
    payload = random.Random(0).randbytes(20 << 20)
    frames = chunks.send(make_dataframe(spark, [(1, payload)], MESSAGE_SCHEMA)).select(
        "frame_bytes"
    )

    assert to_multiset(frames.selectExpr("length(frame_bytes)")) == {
        (260_000,): 80,
        (172_492,): 1,
    }
    assert (
        chunks.join(chunks.valid_chunks(frames.union(frames).repartition(5)))
        .first()
        .payload
        == payload
    )


@pytest.mark.parametrize("chunk_bytes", [1, 3, 1024])
def test_split_join_round_trip_returns_only_complete_messages(spark, chunk_bytes):
    rows = list(enumerate([b"", b"\0", "é🜁".encode() * 700]))
    chunks_df = chunks.split(
        make_dataframe(spark, [*rows, (8, None), (9, bytes(2000))], MESSAGE_SCHEMA),
        chunk_bytes,
    )

    reassembled_df = chunks.join(
        chunks_df.where("NOT (message_id = 9 AND chunk_index = 1)")
    )
    assert to_multiset(reassembled_df.drop("chunk_count")) == to_multiset(rows)


def test_round_trip_fails_on_frame_loss(spark, odd_dir, monkeypatch):
    original_send = chunks.send
    monkeypatch.setattr(
        chunks, "send", lambda df: original_send(df).where("chunk_index = 0")
    )
    with pytest.raises(Exception, match="did not arrive as it was sent"):
        messages.message_round_trip(spark, odd_dir)


def test_reassembly_with_reused_ids(spark, data_dir):
    assert to_multiset(messages.reassemble_reused_ids(spark, data_dir)) == to_multiset(
        deliveries(data_dir)
    )


def test_skewed_message_ids_spanning_multiple_tasks(spark, odd_dir, tiny_blocks):
    assert to_multiset(messages.reassemble_reused_ids(spark, odd_dir)) == to_multiset(
        deliveries(odd_dir)
    )
    assert to_multiset(messages.missing_chunk_ranges(spark, odd_dir)) == to_multiset(
        sql(odd_dir, messages_sql.MISSING_CHUNK_RANGES)
    )


def test_transfer_time_quantiles(spark, data_dir):
    times_by_receiver = defaultdict(list)
    for receiver, _, milliseconds in sql(data_dir, messages_sql.TRANSFER_TIMES):
        times_by_receiver[receiver].append(milliseconds)

    actual = messages.transfer_time_quantiles(spark, data_dir).collect()
    assert {(row.receiver, row.n_messages, row.max_ms) for row in actual} == {
        (r, len(t), max(t)) for r, t in times_by_receiver.items()
    }
    for row in actual:
        times = times_by_receiver[row.receiver]
        for quantile, estimate in ((0.5, row.p50_ms), (0.95, row.p95_ms)):
            assert estimate in times
            assert sum(time < estimate for time in times) <= (quantile + 0.01) * len(
                times
            )
            assert sum(time <= estimate for time in times) >= (quantile - 0.01) * len(
                times
            )


def test_receive_writes_pending_chunks_and_quarantines_invalid_frames(
    spark, odd_dir, tmp_path
):
    messages.message_receive(spark, odd_dir, str(tmp_path))

    pending_df = (
        spark.read.parquet(str(tmp_path / "pending"))
        .groupBy("receiver", "message_id")
        .count()
    )
    incomplete_query = f"SELECT receiver, message_id, received FROM ({messages_sql.CHUNK_COMPLETENESS}) WHERE NOT complete"
    assert to_multiset(pending_df) == to_multiset(sql(odd_dir, incomplete_query))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "frame_id", "verdict"
    )
    invalid_query = f"SELECT frame_id, verdict FROM ({messages_sql.UNFRAME_CHUNKS}) WHERE verdict != 'ok'"
    assert to_multiset(quarantine_df) == to_multiset(sql(odd_dir, invalid_query))


def test_manifest_restores_all_messages_from_chunk_store(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(chunks, "RESTORED_BYTES_PER_TASK", 100_000)
    messages.chunk_dedup_store(spark, odd_dir, str(tmp_path))
    store, manifest = (
        spark.read.parquet(str(tmp_path / name)) for name in ("chunks", "manifest")
    )

    assert store.count() == store.select("data").distinct().count() < manifest.count()
    sent_df = (
        read_table(spark, odd_dir, "messages").select("message_id", "payload").dropna()
    )
    assert to_multiset(
        chunks.join(chunks.restore(store, manifest)).drop("chunk_count")
    ) == to_multiset(sent_df)


def test_reassembler_delivers_exactly_once_across_failures_and_replays(
    spark, odd_dir, tmp_path
):
    received_df = read_received_chunks(spark, odd_dir)
    reassembler = IncrementalReassembler(spark, str(tmp_path))
    reassembler.receive(1, received_df.where("day(arrived_at) < 15"))
    with fails_once(reassembler.pending, "replace"):
        reassembler.receive(2, received_df.where("day(arrived_at) >= 15"))
    reassembler.receive(2, received_df.where("day(arrived_at) >= 15"))
    pending_before_replay = to_multiset(reassembler.pending.read())
    reassembler.receive(3, received_df)

    delivered_df = reassembler.inbox.read().selectExpr(
        "* EXCEPT (payload)", *messages.PAYLOAD_SUMMARY
    )
    assert to_multiset(delivered_df) == to_multiset(
        sql(odd_dir, messages_sql.MESSAGE_RECEIVE)
    )
    assert to_multiset(reassembler.pending.read()) == pending_before_replay
