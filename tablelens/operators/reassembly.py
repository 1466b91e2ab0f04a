"""Message reassembly that handles out-of-order, late, duplicate and missing chunks.

Messages are keyed by receiver and id. Chunks are applied in arrival order: the first one sets the expected
chunk count, chunks with a different count are ignored, and only the first chunk for each index is accepted.

Chunks of non-skewed messages are shuffled once, then deduplicated and concatenated within the partition.
For skewed messages, chunks are selected by aggregating headers, which combines duplicates map-side. The
data is then joined back on the unique ``frame_id`` and concatenated only for complete messages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablelens.functions.text import comparison_key
from tablelens.operators.chunks import JOINED_DATA, transform_by_message_skew
from tablelens.operators.graphs import follow_chains
from tablelens.operators.ordered import (
    assign_blocks,
    max_before,
    min_after,
    with_running_extrema,
)
from tablelens.relational import aggregate, broadcast_if_small, lookup_join
from tablelens.sources.stores import AppendTable, SnapshotTable
from tablelens.sources.workspace import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
    temporary_tables,
)

MESSAGE = ("receiver", "message_id")
ARRIVAL = ("arrived_at", "frame_id")

HEADER_SCHEMA = """receiver STRING, message_id BIGINT, chunk_count INT, chunk_index INT, frame_id BIGINT,
    sender STRING, sent_at TIMESTAMP_NTZ, arrived_at TIMESTAMP_NTZ"""
CHUNK_SCHEMA = f"{HEADER_SCHEMA}, data BINARY"
INBOX_SCHEMA = """receiver STRING, message_id BIGINT, chunk_count INT, sender STRING,
    completed_at TIMESTAMP_NTZ, payload BINARY"""

_TURN = "struct(arrived_at, frame_id)"


def compute_progress(chunks: DataFrame) -> DataFrame:
    """Compute ``expected``, ``received``, ``n_repeats``, ``n_other_count`` and ``complete`` for each message.

    ``first_sent_at`` and ``last_arrived_at`` are computed over accepted chunks only.
    """
    by_count = aggregate(
        _aggregate_by_chunk_index(
            chunks,
            MESSAGE,
            "count(*) AS n_frames",
            f"min_by(sent_at, {_TURN}) AS sent_at",
        ),
        [*MESSAGE, "chunk_count AS expected"],
        "min(first) AS opened",
        "count(*) AS received",
        "sum(n_frames) AS n_frames",
        "min(sent_at) AS first_sent_at",
        "max(first.arrived_at) AS last_arrived_at",
    )
    first_count_stats = "min_by(struct(expected, received, n_frames, first_sent_at, last_arrived_at), opened) AS fixed"
    return aggregate(
        by_count, MESSAGE, first_count_stats, "sum(n_frames) AS n_valid"
    ).selectExpr(
        *MESSAGE,
        "fixed.expected",
        "fixed.received",
        "fixed.n_frames - fixed.received AS n_repeats",
        "n_valid - fixed.n_frames AS n_other_count",
        "fixed.received = fixed.expected AS complete",
        "fixed.first_sent_at",
        "fixed.last_arrived_at",
    )


def get_accepted_headers(chunks: DataFrame, keys: Sequence[str] = MESSAGE) -> DataFrame:
    """Return the header and ``frame_id`` of each accepted chunk, with its message's ``complete`` flag.

    ``opens`` marks the chunk that set the expected chunk count.
    """
    by_index = _aggregate_by_chunk_index(chunks, keys)
    by_count = aggregate(
        by_index,
        [*keys, "chunk_count"],
        "min(first) AS opened",
        "count(*) = chunk_count AS complete",
    )
    by_message = aggregate(
        by_count,
        keys,
        "min(struct(opened, chunk_count AS expected, complete)) AS fixed",
    )
    # Use null-safe equality: a plain = would add a null filter to only one side and prevent scan reuse.
    accepted = lookup_join(by_index, by_message.select(*keys, "fixed.*"), keys).where(
        "chunk_count <=> expected"
    )
    return accepted.selectExpr(
        *keys,
        "chunk_count",
        "chunk_index",
        "first.frame_id",
        "complete",
        "first = opened AS opens",
    )


def receive(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return complete messages and the accepted chunks of incomplete ones in one pass. ``frame_id`` must be unique."""

    def reassemble_skewed(df: DataFrame) -> DataFrame:
        return _merge_complete_chunks(
            df.join(get_accepted_headers(df).select("frame_id", "complete"), "frame_id")
        )

    merged = materialize(
        transform_by_message_skew(
            chunks,
            MESSAGE,
            lambda df: _merge_complete_chunks(_select_accepted_chunks(df)),
            reassemble_skewed,
        )
    )
    complete = merged.where("chunk_index IS NULL").selectExpr(
        *MESSAGE,
        "chunk_count",
        "sender",
        "arrived_at AS completed_at",
        "data AS payload",
    )
    return complete, merged.where("chunk_index IS NOT NULL")


def _select_accepted_chunks(chunks: DataFrame) -> DataFrame:
    """Select the accepted chunks using window functions, and flag whether each message is ``complete``."""
    partition_clause = f"PARTITION BY {', '.join(MESSAGE)}"
    ranked = chunks.selectExpr(
        "*",
        f"min_by(chunk_count, {_TURN}) OVER ({partition_clause}) AS expected",
        f"row_number() OVER ({partition_clause}, chunk_count, chunk_index ORDER BY {', '.join(ARRIVAL)}) AS copy_no",
    )
    accepted = ranked.where("chunk_count = expected AND copy_no = 1")
    return accepted.selectExpr(
        "*", f"count(*) OVER ({partition_clause}) = chunk_count AS complete"
    )


def _merge_complete_chunks(kept: DataFrame) -> DataFrame:
    """Merge each complete message into one row with a null index and the header of its last-arriving chunk."""
    merged = aggregate(
        kept.selectExpr("*", "IF(complete, NULL, chunk_index) AS waiting_index"),
        [*MESSAGE, "chunk_count", "waiting_index"],
        "max(struct(arrived_at, frame_id, sender, sent_at)) AS last",
        f"{JOINED_DATA} AS data",
    )
    return merged.selectExpr(
        *MESSAGE, "chunk_count", "waiting_index AS chunk_index", "last.*", "data"
    )


def assemble_messages(kept: DataFrame, keys: Sequence[str] = MESSAGE) -> DataFrame:
    """Assemble complete messages from accepted chunks, using the sender and time of the last-arriving chunk."""
    return aggregate(
        kept.where("complete"),
        [*keys, "chunk_count"],
        f"max_by(sender, {_TURN}) AS sender",
        "max(arrived_at) AS completed_at",
        f"{JOINED_DATA} AS payload",
    )


def find_missing_ranges(chunks: DataFrame) -> DataFrame:
    """Return ``(first_index, last_index)`` for each range of missing chunk indexes in a message.

    Gaps are derived from the received chunks, so the cost is independent of the declared chunk count.
    """
    pending = get_accepted_headers(chunks).where("NOT complete")
    boundary_expr = "explode(IF(opens, array(chunk_index, chunk_count), array(chunk_index))) AS border"
    boundaries = assign_blocks(
        pending.selectExpr(*MESSAGE, boundary_expr), MESSAGE, ["border"]
    )
    gaps = with_running_extrema(
        boundaries, MESSAGE, ["border"], previous=max_before("border")
    ).selectExpr(
        *MESSAGE, "coalesce(previous + 1, 0) AS first_index", "border - 1 AS last_index"
    )
    return gaps.where("first_index <= last_index")


def find_conflicts(chunks: DataFrame) -> DataFrame:
    """Return messages with multiple senders, multiple chunk counts, or conflicting data for the same index."""
    version_keys = [
        *MESSAGE,
        "sender",
        "chunk_count",
        "chunk_index",
        f"{comparison_key('data')} AS content",
    ]
    versions = materialize(aggregate(chunks, version_keys, "count(*) AS n"))
    counts = aggregate(
        versions,
        MESSAGE,
        "sum(n) AS n_frames",
        "count(DISTINCT sender) AS n_senders",
        "count(DISTINCT chunk_count) AS n_counts",
    )
    by_index = aggregate(
        versions,
        [*MESSAGE, "chunk_count", "chunk_index"],
        "min(content) != max(content) AS is_disputed",
    )
    conflict_counts = aggregate(
        by_index, MESSAGE, "count_if(is_disputed) AS n_disputed"
    )
    return counts.join(conflict_counts, list(MESSAGE)).where(
        "n_senders > 1 OR n_counts > 1 OR n_disputed > 0"
    )


def compute_transfer_times(chunks: DataFrame) -> DataFrame:
    """Compute ``transfer_ms``, rounded down, for each complete message that has a send time."""
    seconds_expr = "CAST(last_arrived_at - first_sent_at AS DECIMAL(20, 6))"
    complete = compute_progress(chunks).where("complete AND first_sent_at IS NOT NULL")
    return complete.selectExpr(
        *MESSAGE, f"bigint(floor({seconds_expr} * 1000)) AS transfer_ms"
    )


def reassemble_with_id_reuse(chunks: DataFrame) -> DataFrame:
    """Return ``(receiver, message_id, delivery_no, completed_at, payload)``, allowing id reuse after completion.

    A chunk starts a new message if none is in progress, and a duplicate index overwrites the earlier data.
    To avoid a sequential scan per id, this treats *every* chunk as a candidate start and computes where its
    message would end, then follows the chain of start chunks from the id's first chunk.
    """
    count_keys = [*MESSAGE, "chunk_count"]
    candidates = materialize(_find_candidate_messages(chunks))
    first_frames = aggregate(
        candidates, MESSAGE, f"min_by(frame_id, {_TURN}) AS frame_id"
    ).select("frame_id")
    starts = follow_chains(
        first_frames,
        candidates.select("frame_id", "ends_with.next_id").where("next_id IS NOT NULL"),
    )
    ends = candidates.join(starts.toDF("frame_id", "n_steps"), "frame_id").selectExpr(
        "ends_with.turn.frame_id",
        "struct(ends_with.turn, int(n_steps + 1) AS delivery_no) AS closes",
    )

    with_next_end = with_running_extrema(
        candidates.join(ends, "frame_id", "left"),
        count_keys,
        ARRIVAL,
        closed_later=min_after("closes"),
    )
    accepted = (
        with_next_end.selectExpr(
            "frame_id", "next_copy", "coalesce(closes, closed_later) AS delivery"
        )
        .where(
            "delivery IS NOT NULL AND coalesce(next_copy.turn > delivery.turn, true)"
        )
        .selectExpr(
            "frame_id",
            "delivery.delivery_no",
            "delivery.turn.arrived_at AS completed_at",
        )
    )
    return aggregate(
        chunks.join(accepted, "frame_id"),
        [*MESSAGE, "delivery_no", "completed_at"],
        f"{JOINED_DATA} AS payload",
    )


class IncrementalReassembler:
    """Incremental reassembly: complete messages are appended to ``inbox`` once; others are buffered in ``pending``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.inbox = AppendTable(spark, f"{path}/inbox", INBOX_SCHEMA)
        self.pending = SnapshotTable(spark, f"{path}/pending", CHUNK_SCHEMA)

    def receive(self, load_id: int, chunks: DataFrame) -> None:
        """Ingest the next load of chunks. The inbox's key columns identify the messages already delivered.

        Already buffered and late-arriving chunks are detected from their headers to avoid shuffling their data.
        """
        if self.inbox.has(load_id) and self.pending.has(load_id):
            return
        delivered = self.inbox.read(before=load_id).select(*MESSAGE)
        pending_chunks = self.pending.read(before=load_id)
        late_ids = lookup_join(
            chunks.select(*MESSAGE, "frame_id"), delivered, MESSAGE, "left_semi"
        ).select("frame_id")
        duplicate_ids = chunks.select("frame_id").join(
            pending_chunks, "frame_id", "left_semi"
        )
        with temporary_tables(self.spark):
            stale_ids, n_stale = materialize_with_metrics(
                late_ids.union(duplicate_ids), "count(*)"
            )
            new_chunks = chunks.join(
                broadcast_if_small(stale_ids, n_stale), "frame_id", "left_anti"
            )
            complete, incomplete = receive(
                pending_chunks.union(new_chunks.select(*pending_chunks.columns))
            )
            run_concurrently(
                self.spark,
                lambda: self.inbox.append(load_id, complete),
                lambda: self.pending.replace(load_id, incomplete),
            )


def _aggregate_by_chunk_index(
    chunks: DataFrame, keys: Sequence[str], *aggregates: str
) -> DataFrame:
    return aggregate(
        chunks,
        [*keys, "chunk_count", "chunk_index"],
        f"min({_TURN}) AS first",
        *aggregates,
    )


def _find_candidate_messages(chunks: DataFrame) -> DataFrame:
    """Return headers with ``ends_with``: the chunk, if any, that would complete a message starting at that row.

    This is the latest of each index's first occurrence at or after the row. Each occurrence is either the first
    for its index or the next duplicate of an earlier chunk, so a running maximum over ``next_copy`` finds it.
    """
    count_keys = [*MESSAGE, "chunk_count"]
    headers = assign_blocks(
        chunks.select(*count_keys, "chunk_index", *ARRIVAL), MESSAGE, ARRIVAL
    )
    headers = with_running_extrema(
        headers, MESSAGE, ARRIVAL, following=min_after(_TURN)
    )
    headers = headers.selectExpr(
        "*", f"struct({_TURN} AS turn, following.frame_id AS next_id) AS chunk"
    ).drop("following")

    first_chunks = aggregate(
        headers, [*count_keys, "chunk_index"], "min(chunk) AS first"
    )
    first_ends = aggregate(
        first_chunks,
        count_keys,
        "IF(count(*) = chunk_count, max(first), NULL) AS first_end",
    )

    headers = with_running_extrema(
        headers, [*count_keys, "chunk_index"], ARRIVAL, next_copy=min_after("chunk")
    )
    headers = with_running_extrema(
        headers,
        count_keys,
        ARRIVAL,
        awaited=max_before("next_copy"),
        misses_index=max_before("next_copy IS NULL"),
    )
    ends_with_expr = "IF(first_end IS NULL OR misses_index <=> true, NULL, greatest(first_end, awaited)) AS ends_with"
    candidates = lookup_join(headers, first_ends, count_keys).selectExpr(
        "*", ends_with_expr
    )
    return candidates.drop("chunk", "awaited", "misses_index", "first_end")
