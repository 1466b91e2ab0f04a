"""Jobs that replay a stored table through a streaming job and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from tablelens.functions.sql import earlier_than
from tablelens.operators.bloom import BloomFilters, BloomSpec
from tablelens.operators.reassembly import ARRIVAL, MESSAGE
from tablelens.plans import DEFAULT_CUTOFF
from tablelens.plans.inputs import (
    read_bloom_elements,
    read_set_sizes,
    write_puzzle_files,
)
from tablelens.plans.messages import PAYLOAD_SUMMARY
from tablelens.sources import files
from tablelens.sources.line_files import scan_lines
from tablelens.sources.tables import read_table
from tablelens.sources.workspace import new_folder_path
from tablelens.streaming.bitmaps import BitmapBuilder, BitmapUpdater
from tablelens.streaming.bloom import BloomDeduplicator, BloomProber
from tablelens.streaming.foreign_keys import OrphanMonitor
from tablelens.streaming.messages import Reassembler, Sender
from tablelens.streaming.puzzles import PuzzleSolver
from tablelens.streaming.replay import batch_bytes, replay

_OFFER_ORDER = ("offered_at", "blob_id")


def stream_recover(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Solve puzzle files in micro-batches as they arrive."""
    job = PuzzleSolver(
        spark, out_dir or new_folder_path(spark, "stream-recover"), is_escaped=True
    )
    source_dir = f"{job.folder}/source"
    files.write_once(
        spark,
        source_dir,
        lambda staging_dir: write_puzzle_files(spark, data_dir, staging_dir),
    )
    reader = spark.readStream.option(
        "maxBytesPerTrigger", batch_bytes(spark, files.total_bytes(spark, source_dir))
    )
    job.drain(scan_lines(reader, source_dir, job.dialect))
    return job.results.read()


def stream_send(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split a stream of messages into frames as they arrive."""
    job = Sender(spark, out_dir or new_folder_path(spark, "stream-send"))
    replay(job, data_dir, "messages", ["sent_at", "message_id"])
    return job.outbox.read().selectExpr(
        "message_id",
        "chunk_index",
        "chunk_count",
        "receiver",
        "sha2(frame_bytes, 256) AS frame_sha256",
    )


def stream_reassemble(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reassemble a stream of frames with bounded state, emitting each message as soon as it is complete."""
    return (
        _run_reassembler(spark, data_dir, out_dir)
        .inbox.read()
        .selectExpr(*MESSAGE, "completed_at", *PAYLOAD_SUMMARY)
    )


def stream_expired_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the incomplete messages that were dead-lettered after a one-hour inactivity timeout."""
    return _run_reassembler(spark, data_dir, out_dir).dead_letters.read()


def stream_first_seen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate a stream, emitting only first occurrences, with state bounded by the Bloom filters' size."""
    job = BloomDeduplicator(
        spark, out_dir or new_folder_path(spark, "stream-first-seen")
    )
    replay(job, data_dir, "set_blobs", _OFFER_ORDER)
    return job.passed.read().select("filter_id", "bucket", "blob_id")


def stream_bloom_probe(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Check a stream against stored Bloom filters built from pre-cutoff elements, counting hits and misses."""
    out_dir = out_dir or new_folder_path(spark, "stream-probe")
    before_cutoff = earlier_than("offered_at", cutoff)
    filters = BloomFilters.build(
        read_bloom_elements(spark, data_dir).where(before_cutoff),
        "fingerprint",
        BloomSpec(),
        ["filter_id"],
    )
    files.write_once(spark, f"{out_dir}/filters", filters.to_table().write.parquet)
    job = BloomProber(spark, out_dir, BloomFilters.read(spark, f"{out_dir}/filters"))
    replay(job, data_dir, "set_blobs", _OFFER_ORDER, where=f"NOT {before_cutoff}")
    return job.counts.read()


def stream_bitmap_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a bitmap table and its member counts from a stream of set membership events."""
    job = BitmapBuilder(spark, out_dir or new_folder_path(spark, "stream-bitmaps"))
    replay(job, data_dir, "set_members", ["seen_at", "set_id", "pos"])
    return job.member_counts()


def stream_bitmap_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update bitmaps from a change stream that may contain late or duplicate events."""
    job = BitmapUpdater(
        spark,
        out_dir or new_folder_path(spark, "stream-changes"),
        read_set_sizes(spark, data_dir),
    )
    replay(job, data_dir, "set_changes", ["change_id"])
    return job.words.read().select("set_id", "word_idx", "word")


def stream_ind_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the declared foreign keys as lines are ingested, and return the remaining orphan values."""
    job = OrphanMonitor(
        spark,
        out_dir or new_folder_path(spark, "stream-orphans"),
        read_table(spark, data_dir, "export_files"),
    )
    replay(job, data_dir, "export_lines", ["landed_at", "line_id"])
    return job.orphans.read()


def _run_reassembler(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Reassembler:
    job = Reassembler(spark, out_dir or new_folder_path(spark, "stream-reassemble"))
    replay(job, data_dir, "frames", ARRIVAL)
    return job
