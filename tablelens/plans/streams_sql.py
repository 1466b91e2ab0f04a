"""DuckDB reference queries that compute the streaming jobs' final output in batch."""

from tablelens.plans.bitmaps_sql import apply_changes_sql
from tablelens.plans.blooms_sql import ELEMENTS
from tablelens.plans.messages_sql import MESSAGE_SEND, PAYLOAD, VALID_FRAMES
from tablelens.plans.profiles_sql import DECLARED_KEYS
from tablelens.plans.puzzles_sql import SOLVED_RECORDS

_ATTEMPTS = f"""{VALID_FRAMES},
opened AS (
    SELECT *, coalesce(arrived_at - lag(arrived_at) OVER arrivals > INTERVAL 1 HOUR, true) AS opens FROM valid
    WINDOW arrivals AS (PARTITION BY receiver, message_id ORDER BY arrived_at, frame_id)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY receiver, message_id ORDER BY arrived_at, frame_id) AS attempt
    FROM opened),
kept AS (
    SELECT *, first(chunk_count) OVER whole AS expected, min(arrived_at) OVER whole AS started_at,
        max(arrived_at) OVER whole AS last_at
    FROM numbered
    WINDOW whole AS (PARTITION BY receiver, message_id, attempt ORDER BY arrived_at, frame_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    QUALIFY chunk_count = expected AND 1 = row_number()
        OVER (PARTITION BY receiver, message_id, attempt, chunk_count, chunk_index ORDER BY arrived_at, frame_id)),
attempts AS (
    SELECT receiver, message_id, started_at, last_at, expected, count(*) AS received,
        max(arrived_at) AS completed_at, {PAYLOAD} AS payload
    FROM kept GROUP BY ALL)"""

STREAM_RECOVER = SOLVED_RECORDS

STREAM_SEND = f"SELECT message_id, chunk_index, chunk_count, receiver, frame_sha256 FROM ({MESSAGE_SEND})"

STREAM_REASSEMBLE = f"""{_ATTEMPTS}
SELECT receiver, message_id, completed_at, octet_length(payload) AS n_bytes, sha256(payload) AS payload_sha256
FROM attempts WHERE received = expected"""

STREAM_EXPIRED_MESSAGES = f"""{_ATTEMPTS}
SELECT receiver, message_id, started_at, last_at, expected, received FROM attempts
WHERE received < expected AND last_at + INTERVAL 1 HOUR < (SELECT max(arrived_at) FROM valid)"""

STREAM_BLOOM_PROBE = f"""{ELEMENTS}
SELECT filter_id, count(*) FILTER (might_contain) AS n_hits, count(*) FILTER (NOT might_contain) AS n_misses
FROM probes GROUP BY filter_id"""

STREAM_BITMAP_BUILD = """
SELECT set_id, count(DISTINCT pos) AS n_members, count(DISTINCT pos // 64) AS n_words_used,
    max(pos) + 1 AS logical_length
FROM set_members WHERE pos >= 0 GROUP BY set_id"""

STREAM_BITMAP_CHANGES = apply_changes_sql("(FROM housed LIMIT 0)")

STREAM_IND_MONITOR = f"""{DECLARED_KEYS}
SELECT dependent, referenced, value AS orphan_value, n_cells FROM checked WHERE is_orphan"""
