"""Jobs that transfer large payloads over a channel with a maximum frame size."""

from pyspark.sql import DataFrame, SparkSession

from tablelens.functions import blobs
from tablelens.functions.sql import earlier_than
from tablelens.operators import bitmap_exchange, chunks, reassembly
from tablelens.operators.reassembly import MESSAGE, IncrementalReassembler
from tablelens.plans import DEFAULT_CUTOFF
from tablelens.plans.inputs import read_received_chunks
from tablelens.relational import aggregate
from tablelens.sources.tables import read_table
from tablelens.sources.workspace import (
    new_folder_path,
    temporary_tables,
    write_partitioned_tables,
    write_table,
    write_tables,
)

# Job results contain only sizes and checksums; the raw bytes are in the output tables.
PAYLOAD_SUMMARY = (
    "bigint(length(payload)) AS n_bytes",
    "sha2(payload, 256) AS payload_sha256",
)
FRAME_SUMMARY = (
    "length(frame_bytes) AS frame_length",
    "sha2(frame_bytes, 256) AS frame_sha256",
)
DATA_SUMMARY = ("length(data) AS n_bytes", "sha2(data, 256) AS data_sha256")


def split_payloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    chunk_bytes: int = 1024,
) -> DataFrame:
    """Split each document's UTF-8 bytes into indexed chunks and write them to a table."""
    document_chunks = chunks.split(
        _read_document_payloads(spark, data_dir), chunk_bytes
    )
    stored = write_table(
        document_chunks, out_dir or new_folder_path(spark, "document-chunks")
    )
    return stored.selectExpr("message_id", "chunk_index", "chunk_count", *DATA_SUMMARY)


def document_round_trip(
    spark: SparkSession, data_dir: str, chunk_bytes: int = 1024
) -> DataFrame:
    """Chunk, reassemble and decode each document; chunk boundaries may split multibyte characters."""
    reassembled = chunks.join(
        chunks.split(_read_document_payloads(spark, data_dir), chunk_bytes)
    )
    return reassembled.selectExpr(
        "message_id AS doc_id",
        "chunk_count",
        "length(decode(payload, 'UTF-8')) AS n_chars",
        *PAYLOAD_SUMMARY,
    )


def message_send(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write payloads to an outbox as frames, and quarantine messages whose ID does not fit in the header."""
    messages = read_table(spark, data_dir, "messages")
    stored = write_tables(
        out_dir or new_folder_path(spark, "send"),
        outbox=chunks.send(messages),
        quarantine=chunks.find_unsendable_messages(messages),
    )
    return stored["outbox"].selectExpr(
        "message_id", "chunk_index", "chunk_count", "sender", "receiver", *FRAME_SUMMARY
    )


def unframe_chunks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw frames into a typed chunk table, and quarantine invalid frames with a rejection reason."""
    decoded = chunks.parse_frames(read_table(spark, data_dir, "frames")).selectExpr(
        "* EXCEPT (frame_bytes)", "IF(verdict = 'ok', NULL, frame_bytes) AS frame_bytes"
    )
    stored = write_partitioned_tables(
        decoded,
        out_dir or new_folder_path(spark, "chunks"),
        "IF(verdict = 'ok', 'chunks', 'quarantine')",
    )
    return stored.selectExpr(
        "frame_id", "verdict", "message_id", "chunk_count", "chunk_index", *DATA_SUMMARY
    )


def message_receive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deliver each complete message to the inbox once, keep the rest pending and quarantine invalid frames."""
    frames = read_table(spark, data_dir, "frames")
    with temporary_tables(spark):
        complete, pending = reassembly.receive(chunks.valid_chunks(frames))
        stored = write_tables(
            out_dir or new_folder_path(spark, "receive"),
            inbox=complete,
            pending=pending,
            quarantine=chunks.parse_frames(frames)
            .where("verdict != 'ok'")
            .select(*frames.columns, "verdict"),
        )
    return stored["inbox"].selectExpr(
        *MESSAGE, "chunk_count", "sender", "completed_at", *PAYLOAD_SUMMARY
    )


def message_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Round-trip payloads through a directory of frames, and fail if any sent payload is lost or corrupted."""
    out_dir = out_dir or new_folder_path(spark, "round-trip")
    messages = read_table(spark, data_dir, "messages")
    frames = write_table(
        chunks.send(messages).select("receiver", "frame_bytes"), f"{out_dir}/channel"
    )
    received = write_table(
        chunks.join(chunks.valid_chunks(frames), MESSAGE), f"{out_dir}/received"
    )

    status_expr = f"""CASE
        WHEN NOT ({chunks.ID_FITS_HEADER}) THEN 'rejected'
        WHEN sent_sha256 IS NULL THEN 'no_payload'
        WHEN sent_sha256 = payload_sha256 THEN 'delivered'
        ELSE raise_error(concat('message ', message_id, ' did not arrive as it was sent'))
    END"""
    sent = messages.selectExpr(*MESSAGE, "sha2(payload, 256) AS sent_sha256")
    joined = sent.join(
        received.selectExpr(*MESSAGE, "chunk_count", *PAYLOAD_SUMMARY),
        list(MESSAGE),
        "left",
    )
    report = joined.selectExpr(
        "message_id",
        "receiver",
        f"{status_expr} AS status",
        "chunk_count AS n_chunks",
        "n_bytes",
        "payload_sha256",
    )
    return write_table(report, f"{out_dir}/report")


def chunk_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare received and expected chunk counts for each message."""
    return reassembly.compute_progress(read_received_chunks(spark, data_dir)).drop(
        "first_sent_at", "last_arrived_at"
    )


def missing_chunk_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the chunk ranges that must be retransmitted to complete each message."""
    return reassembly.find_missing_ranges(read_received_chunks(spark, data_dir))


def message_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message IDs with conflicting frames, caused by ID collisions or corrupted duplicates."""
    return reassembly.find_conflicts(read_received_chunks(spark, data_dir))


def reassemble_reused_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reassemble and write all deliveries, allowing an ID to be reused once its message is complete."""
    with temporary_tables(spark):
        deliveries = reassembly.reassemble_with_id_reuse(
            read_received_chunks(spark, data_dir)
        )
        stored = write_table(
            deliveries, out_dir or new_folder_path(spark, "deliveries")
        )
    return stored.selectExpr(*MESSAGE, "delivery_no", "completed_at", *PAYLOAD_SUMMARY)


def reassemble_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Reassemble in two incremental loads, carrying over incomplete messages without duplicate deliveries."""
    reassembler = IncrementalReassembler(
        spark, out_dir or new_folder_path(spark, "mailbox")
    )
    received_chunks = read_received_chunks(spark, data_dir)
    before_cutoff = earlier_than("arrived_at", cutoff)
    reassembler.receive(1, received_chunks.where(before_cutoff))
    reassembler.receive(2, received_chunks.where(f"NOT {before_cutoff}"))

    delivered = reassembler.inbox.read_loads([1, 2]).selectExpr(
        *MESSAGE,
        "0 AS n_missing",
        "int(load) AS delivered_in",
        "sha2(payload, 256) AS payload_sha256",
    )
    pending = aggregate(
        reassembler.pending.read(),
        MESSAGE,
        "int(max(chunk_count) - count(*)) AS n_missing",
    )
    return delivered.unionByName(pending, allowMissingColumns=True)


def chunk_dedup_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write deduplicated chunks and a manifest for restoring messages, and return usage counts per chunk."""
    _, manifest = _write_chunk_store(spark, data_dir, out_dir)
    return aggregate(
        manifest,
        ["data_sha256", "n_bytes"],
        "count(*) AS n_uses",
        "count(DISTINCT message_id) AS n_messages",
        "count(DISTINCT receiver) AS n_receivers",
    )


def chunk_store_restore(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated chunk store, then restore every payload using only the store and its manifest."""
    restored = chunks.join(
        chunks.restore(*_write_chunk_store(spark, data_dir, out_dir))
    )
    return restored.selectExpr("message_id", *PAYLOAD_SUMMARY)


def transfer_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50 and p95 transfer times of complete messages per receiver, using mergeable sketches."""
    return aggregate(
        reassembly.compute_transfer_times(read_received_chunks(spark, data_dir)),
        ["receiver"],
        "count(*) AS n_messages",
        "percentile_approx(transfer_ms, 0.5, 1000) AS p50_ms",
        "percentile_approx(transfer_ms, 0.95, 1000) AS p95_ms",
        "max(transfer_ms) AS max_ms",
    )


def received_filter_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract serialized filters from reassembled messages, merge them by receiver and size, and write the result."""
    with temporary_tables(spark):
        messages, _ = reassembly.receive(read_received_chunks(spark, data_dir))
        filters = bitmap_exchange.valid_blobs(
            messages.selectExpr("receiver", "payload AS set_bytes")
        ).where(f"n_words >= 1 AND length(set_bytes) = {blobs.byte_size('n_words')}")
        merged = bitmap_exchange.merge_blobs(filters, ["receiver"])
        stored = write_table(
            merged, out_dir or new_folder_path(spark, "merged-filters")
        )
    return stored.selectExpr(
        "receiver",
        "n_words",
        "n_blobs AS n_filters",
        "n_members AS n_bits_set",
        "sha2(set_bytes, 256) AS merged_sha256",
    )


def _read_document_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").selectExpr(
        "doc_id AS message_id", "binary(text) AS payload"
    )


def _write_chunk_store(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    unique_chunks, manifest = chunks.deduplicate(
        chunks.split(read_table(spark, data_dir, "messages"))
    )
    stored = write_tables(
        out_dir or new_folder_path(spark, "chunk-store"),
        chunks=unique_chunks,
        manifest=manifest,
    )
    return stored["chunks"], stored["manifest"]
