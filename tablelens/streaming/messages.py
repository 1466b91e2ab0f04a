"""Streaming jobs that split messages into frames and reassemble them."""

import json
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tablelens.operators import chunks
from tablelens.operators.reassembly import (
    HEADER_SCHEMA,
    INBOX_SCHEMA,
    MESSAGE,
    get_accepted_headers,
    assemble_messages,
)
from tablelens.relational import aggregate, lookup_join
from tablelens.sources.stores import AppendTable, SnapshotTable
from tablelens.sources.tables import SCHEMAS
from tablelens.sources.workspace import run_concurrently, materialize_with_metrics
from tablelens.streaming.job import StreamJob

_ATTEMPT_KEY = (*MESSAGE, "started_at", "last_at")
_ATTEMPT_SCHEMA = "receiver STRING, message_id BIGINT, started_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ"


class Sender(StreamJob):
    """Splits messages into frames and appends them to ``outbox``. Messages with invalid IDs go to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        frame_schema = """message_id BIGINT, chunk_index INT, chunk_count INT, sender STRING, receiver STRING,
            sent_at TIMESTAMP_NTZ, frame_bytes BINARY"""
        self.outbox = AppendTable(spark, f"{folder}/outbox", frame_schema)
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", SCHEMAS["messages"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.outbox.append(batch_id, chunks.send(batch_df)),
            lambda: self.quarantine.append(
                batch_id, chunks.find_unsendable_messages(batch_df)
            ),
        )


class Reassembler(StreamJob):
    """Delivers complete messages to ``inbox`` and expires incomplete ones after an idle timeout.

    Frames are sessionized by receiver and message ID into *attempts*. An attempt expires after a gap longer
    than ``idle_timeout`` and goes to ``dead_letters`` if chunks are still missing. Expiry uses event time
    (the latest ``arrived_at`` of any valid frame), so results do not depend on batch boundaries as long as
    batches follow arrival order. An out-of-order frame still joins its attempt if that attempt is active.

    Each batch rewrites only metadata: the active ``attempts`` and the headers of ``pending`` chunks. A pending
    chunk's payload is written to ``held`` once, under its batch ID, and read once, when its message completes.
    A batch's payloads are deleted as soon as none of them is pending. Unlike per-key state in a single task,
    storing state in tables lets the frames of a hot key be aggregated in parallel.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        idle_timeout: timedelta = timedelta(hours=1),
    ):
        super().__init__(spark, folder)
        self._idle = (
            f"INTERVAL {idle_timeout // timedelta(microseconds=1)} MICROSECONDS"
        )
        self.inbox = AppendTable(spark, f"{folder}/inbox", INBOX_SCHEMA)
        self.dead_letters = AppendTable(
            spark,
            f"{folder}/dead_letters",
            f"{_ATTEMPT_SCHEMA}, expected INT, received BIGINT",
        )
        self.attempts = SnapshotTable(
            spark, f"{folder}/attempts", f"{_ATTEMPT_SCHEMA}, delivered BOOLEAN"
        )
        self.pending = SnapshotTable(
            spark,
            f"{folder}/pending",
            f"{HEADER_SCHEMA}, started_at TIMESTAMP_NTZ, held_in BIGINT",
        )
        self.held = AppendTable(spark, f"{folder}/held", "frame_id BIGINT, data BINARY")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_chunks = chunks.valid_chunks(batch_df).selectExpr(
            "*", f"{self._period('arrived_at')} AS period"
        )
        periods, max_event_time = materialize_with_metrics(
            self._attempt_periods(new_chunks, batch_id), "string(max(last_at))"
        )
        is_active = (
            f"last_at + {self._idle} >= TIMESTAMP_NTZ'{max_event_time}'"
            if max_event_time
            else "true"
        )

        pending = self.pending.read(before=batch_id).selectExpr(
            "*", f"{self._period('started_at')} AS period"
        )
        candidates = new_chunks.selectExpr(
            "* EXCEPT (data)", f"{batch_id}L AS held_in"
        ).unionByName(pending.drop("started_at"))
        undelivered = lookup_join(
            candidates, periods.where("NOT delivered"), [*MESSAGE, "period"]
        )
        headers = get_accepted_headers(undelivered, _ATTEMPT_KEY).select(
            "frame_id", "started_at", "last_at", "complete"
        )
        accepted, batches_to_read, batches_to_retain = materialize_with_metrics(
            candidates.join(headers, "frame_id"),
            f"to_json(collect_set(IF(complete AND held_in < {batch_id}, held_in, NULL)))",
            f"to_json(collect_set(IF(NOT complete AND {is_active}, held_in, NULL)))",
        )
        new_payloads = new_chunks.select("frame_id", "data")

        incomplete = accepted.where("NOT complete")
        expired_attempts = aggregate(
            incomplete.where(f"NOT {is_active}"),
            [*_ATTEMPT_KEY, "chunk_count AS expected"],
            "count(*) AS received",
        )
        statuses = periods.select(*_ATTEMPT_KEY, "delivered").union(
            accepted.select(*_ATTEMPT_KEY, "complete")
        )
        active_attempts = aggregate(
            statuses.where(is_active), _ATTEMPT_KEY, "bool_or(delivered) AS delivered"
        )
        run_concurrently(
            self.spark,
            lambda: self._deliver(
                batch_id,
                accepted.where("complete"),
                new_payloads,
                json.loads(batches_to_read),
            ),
            lambda: self.held.append(
                batch_id,
                new_payloads.join(incomplete.where(is_active), "frame_id", "left_semi"),
            ),
            lambda: self.dead_letters.append(batch_id, expired_attempts),
            lambda: self.attempts.replace(batch_id, active_attempts),
            lambda: self.pending.replace(batch_id, incomplete.where(is_active)),
        )
        self.held.discard_own_loads(
            before=batch_id + 1, keep=json.loads(batches_to_retain)
        )

    def _deliver(
        self,
        batch_id: int,
        headers: DataFrame,
        new_payloads: DataFrame,
        batches_to_read: list[int],
    ) -> None:
        """Append complete messages to ``inbox``. Skip already delivered batches, whose payloads may be deleted."""
        if not self.inbox.has(batch_id):
            payloads = new_payloads.union(
                self.held.read_loads(batches_to_read).drop("load")
            )
            self.inbox.append(
                batch_id,
                assemble_messages(headers.join(payloads, "frame_id"), _ATTEMPT_KEY),
            )

    def _period(self, timestamp_col: str) -> str:
        return f"(({timestamp_col} - TIMESTAMP_NTZ'0001-01-01') div {self._idle})"

    def _attempt_periods(self, new_chunks: DataFrame, batch_id: int) -> DataFrame:
        """Map each message and period (a time bucket of length ``idle_timeout``) to its attempt.

        Gaps within a period cannot exceed the timeout, so the window functions need one row per period, not per frame.
        """
        active_attempts = self.attempts.read(before=batch_id).selectExpr(
            *MESSAGE, self._period("started_at"), "started_at", "last_at", "delivered"
        )
        new_spans = new_chunks.selectExpr(
            *MESSAGE,
            "period",
            "arrived_at AS since",
            "arrived_at AS until",
            "false AS delivered",
        )
        spans = aggregate(
            new_spans.union(active_attempts),
            [*MESSAGE, "period"],
            "min(since) AS since",
            "max(until) AS until",
            "bool_or(delivered) AS delivered",
        )
        message_window = "PARTITION BY receiver, message_id ORDER BY period"
        prev_arrival = f"max(until) OVER ({message_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        attempt_window = "OVER (PARTITION BY receiver, message_id, started_at)"
        return (
            spans.selectExpr(
                "*",
                f"IF(since <= {prev_arrival} + {self._idle}, NULL, since) AS opening",
            )
            .selectExpr("*", f"max(opening) OVER ({message_window}) AS started_at")
            .selectExpr(
                *MESSAGE,
                "period",
                "started_at",
                f"max(until) {attempt_window} AS last_at",
                f"bool_or(delivered) {attempt_window} AS delivered",
            )
        )
