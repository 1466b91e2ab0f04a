"""DuckDB reference queries for the bitmap jobs, computed from one row per member instead of packed words."""

from tablelens.plans.messages_sql import signed


def bitmap_words_sql(members_query: str, keys: str = "set_id") -> str:
    """Return SQL that packs distinct ``pos`` rows into signed 64-bit words per key (bit 63 is the sign bit)."""
    bit_value = "if(pos % 64 = 63, -1, 1) * (1::HUGEINT << pos % 64)"
    return f"SELECT {keys}, pos // 64 AS word_idx, sum({bit_value})::BIGINT AS word FROM ({members_query}) GROUP BY ALL"


def fingerprint(mixed: str) -> str:
    """Return SQL for a set's fingerprint, given the XOR of its ``WEIGHTED_WORD`` values (null for an empty set)."""
    seeded = f"xor(coalesce({mixed}, 0), 1234)"
    return f"((xor({seeded} >> 32, {seeded}) + {1 << 31}) % {1 << 32} - {1 << 31})::INT"


WEIGHTED_WORD = f"(word::HUGEINT + {1 << 64}) * (word_idx + 1) % {1 << 64}"

BLOB_WORDS = f"""
WITH valid_blobs AS (
    SELECT *, hex(set_bytes)[9:8 + 16 * n_words::BIGINT] AS digits
    FROM (SELECT *, {signed("hex(set_bytes)[1:8]", 32)} AS n_words FROM set_blobs)
    WHERE n_words >= 0 AND octet_length(set_bytes) >= 4 + 8 * n_words::BIGINT),
blob_words AS (
    SELECT blob_id, word_idx, {signed("word", 64)} AS word, n_words
    FROM (SELECT blob_id, n_words, unnest(range(n_words)) AS word_idx,
        unnest(regexp_extract_all(digits, '.{{16}}')) AS word FROM valid_blobs))"""

_SETS = """
WITH RECURSIVE members AS (SELECT DISTINCT set_id, pos FROM set_members WHERE pos >= 0),
main AS (SELECT DISTINCT set_id, pos FROM set_members WHERE pos >= 0 AND feed = 'main'),
mirror AS (SELECT DISTINCT set_id, pos FROM set_members WHERE pos >= 0 AND feed = 'mirror'),
rooms AS (SELECT set_id, (capacity + 63) // 64 AS n_words, 64 * n_words AS room FROM bitsets),
housed AS (SELECT set_id, pos FROM members JOIN rooms USING (set_id) WHERE pos < room),
indexed AS (
    SELECT index_id, set_id, pos, count(*) OVER (PARTITION BY set_id) AS n_members
    FROM members JOIN bitsets USING (set_id) WHERE index_id IS NOT NULL),
sharing AS (
    SELECT a.set_id AS set_a, b.set_id AS set_b, index_id, a.n_members AS n_a, b.n_members AS n_b, count(*) AS n_shared
    FROM indexed a JOIN indexed b USING (index_id, pos) WHERE a.set_id != b.set_id GROUP BY ALL),
changes AS (
    SELECT *, row_number() OVER (ORDER BY changed_at, change_id) AS turn
    FROM (SELECT DISTINCT * FROM set_changes) JOIN rooms USING (set_id)),
covered AS (
    SELECT set_id, unnest(range(pos, pos_end)) AS pos, turn FROM changes
    WHERE op = 'set_range' AND 0 <= changes.pos AND changes.pos <= pos_end AND pos_end <= room)"""


def apply_changes_sql(start: str) -> str:
    """Return SQL for the bitmap words after applying the change log to the initial members in ``start``."""
    final_members = """
        SELECT set_id, pos FROM live WHERE turn >= coalesce(assigned, 0)
        GROUP BY ALL HAVING count(*) FILTER (op != 'clear') % 2 = 1"""
    return f"""{_SETS},
    events AS (
        SELECT set_id, pos, 0 AS turn, 'set' AS op FROM {start}
        UNION ALL SELECT *, 'set' FROM covered
        UNION ALL SELECT set_id, pos, turn, op FROM changes
            WHERE op IN ('set', 'clear', 'flip') AND 0 <= pos AND pos < room),
    wipes AS (SELECT set_id, max(turn) AS wiped FROM changes WHERE op = 'clear_all' GROUP BY set_id),
    live AS (
        SELECT *, max(turn) FILTER (op != 'flip') OVER (PARTITION BY set_id, pos) AS assigned
        FROM events LEFT JOIN wipes USING (set_id) WHERE turn >= coalesce(wiped, 0))
    {bitmap_words_sql(final_members)}"""


def _runs_sql(members: str) -> str:
    return f"""(
        SELECT set_id, min(pos) AS run_start, max(pos) + 1 AS run_end
        FROM (SELECT *, pos - row_number() OVER (PARTITION BY set_id ORDER BY pos) AS run FROM {members})
        GROUP BY set_id, run)"""


BITMAP_BUILD = f"{_SETS} {bitmap_words_sql('FROM members')}"
BITMAP_AND = f"{_SETS} {bitmap_words_sql('FROM main INTERSECT FROM mirror')}"
BITMAP_OR = f"{_SETS} {bitmap_words_sql('FROM main UNION FROM mirror')}"
BITMAP_XOR = f"{_SETS} {bitmap_words_sql('(FROM main EXCEPT FROM mirror) UNION (FROM mirror EXCEPT FROM main)')}"
BITMAP_AND_NOT = f"{_SETS} {bitmap_words_sql('FROM main EXCEPT FROM mirror')}"
BITMAP_FROM_RANGES = (
    f"{_SETS} {bitmap_words_sql('SELECT DISTINCT set_id, pos FROM covered')}"
)
BITMAP_APPLY_CHANGES = apply_changes_sql("housed")

BITMAP_STATS = f"""{_SETS}
SELECT set_id, count(pos) AS n_members, count(pos) = 0 AS is_empty, coalesce(max(pos) + 1, 0) AS logical_length,
    n_words, 4 + 8 * n_words AS binary_size
FROM rooms LEFT JOIN housed USING (set_id) GROUP BY set_id, n_words"""

BITMAP_CONTAINS = f"""{_SETS}
SELECT probe_id, if(p.set_id IS NULL OR p.pos IS NULL, NULL, m.pos IS NOT NULL) AS is_member
FROM set_probes p LEFT JOIN members m ON m.set_id = p.set_id AND m.pos = p.pos"""

BITMAP_SEEK_SET = f"""{_SETS}
SELECT probe_id,
    if(p.set_id IS NOT NULL AND p.pos >= 0, coalesce(above.pos, -1), NULL) AS next_set,
    if(p.set_id IS NOT NULL AND p.pos IS NOT NULL, coalesce(below.pos, -1), NULL) AS previous_set
FROM set_probes p
ASOF LEFT JOIN members above ON above.set_id = p.set_id AND above.pos >= p.pos
ASOF LEFT JOIN members below ON below.set_id = p.set_id AND below.pos <= p.pos"""

BITMAP_SEEK_CLEAR = f"""{_SETS}
SELECT probe_id,
    CASE WHEN room IS NULL OR pos < 0 THEN NULL WHEN pos >= room OR run_end = room THEN -1
        ELSE coalesce(run_end, pos) END AS next_clear,
    CASE WHEN room IS NULL THEN NULL WHEN pos < 0 THEN -1 ELSE coalesce(run_start - 1, pos) END AS previous_clear
FROM set_probes p LEFT JOIN rooms USING (set_id)
LEFT JOIN {_runs_sql("housed")} r ON r.set_id = p.set_id AND run_start <= pos AND pos < run_end"""

BITMAP_RUNS = f"""{_SETS}
SELECT *, lead(run_start) OVER (PARTITION BY set_id ORDER BY run_start) - run_end AS gap_after
FROM {_runs_sql("members")}"""

BITMAP_EXPORT = f"""{_SETS},
words AS ({bitmap_words_sql("FROM housed")}),
spelled AS (
    SELECT set_id, string_agg(lpad(hex(coalesce(word, 0)), 16, '0'), '' ORDER BY word_idx) AS digits
    FROM (SELECT set_id, unnest(range(n_words)) AS word_idx FROM rooms) LEFT JOIN words USING (set_id, word_idx)
    GROUP BY set_id)
SELECT set_id, 4 + 8 * n_words AS n_bytes, sha256(unhex(concat(printf('%08x', n_words), digits))) AS blob_sha256
FROM rooms LEFT JOIN spelled USING (set_id)"""

BITMAP_IMPORT = f"""{BLOB_WORDS}
FROM blob_words WHERE word != 0"""

BITMAP_MEMBERS = f"""{BLOB_WORDS},
members AS (SELECT blob_id, 64 * word_idx + b AS pos FROM blob_words, range(64) AS bits(b) WHERE word >> b & 1 = 1)
SELECT blob_id, count(pos) AS n_members, concat('{{', string_agg(pos, ', ' ORDER BY pos), '}}') AS members_text
FROM valid_blobs LEFT JOIN members USING (blob_id) GROUP BY blob_id"""

BITMAP_EQUAL_GROUPS = f"""{_SETS},
contents AS (
    SELECT set_id, bit_xor({WEIGHTED_WORD}) AS mixed, list([word_idx, word] ORDER BY word_idx) AS content
    FROM ({bitmap_words_sql("FROM housed")}) GROUP BY set_id)
SELECT set_id, {fingerprint("mixed")} AS fingerprint,
    min(set_id) OVER same AS group_id, count(*) OVER same AS group_size
FROM rooms LEFT JOIN contents USING (set_id) WINDOW same AS (PARTITION BY n_words, content)"""

BITMAP_OVERLAPS = f"""{_SETS}
SELECT set_a, set_b, index_id, n_shared FROM sharing WHERE set_a < set_b"""

BITMAP_SUBSETS = f"""{_SETS}
SELECT set_a AS subset_id, set_b AS superset_id, n_b - n_a AS n_extra FROM sharing WHERE n_shared = n_a"""

BITMAP_OVERLAP_GROUPS = f"""{_SETS},
connected(set_id, other) AS (
    SELECT set_id, set_id FROM bitsets UNION SELECT set_id, set_b FROM connected JOIN sharing ON set_a = other),
labels AS (SELECT set_id, min(other) AS group_id FROM connected GROUP BY set_id),
totals AS (
    SELECT group_id, count(DISTINCT set_id) AS n_sets, count(DISTINCT pos) AS n_members
    FROM labels LEFT JOIN members USING (set_id) GROUP BY group_id)
FROM labels JOIN totals USING (group_id)"""

BITMAP_INDEX_ROLLUP = f"""{_SETS}
SELECT index_id, n_sets, count(n_holders) AS n_any, count(*) FILTER (n_holders = n_sets) AS n_all,
    count(*) FILTER (n_holders = 1) AS n_once, n_once = n_any AS is_disjoint
FROM (SELECT index_id, count(*) AS n_sets FROM bitsets WHERE index_id IS NOT NULL GROUP BY index_id)
LEFT JOIN (SELECT index_id, count(*) AS n_holders FROM indexed GROUP BY index_id, pos) USING (index_id)
GROUP BY index_id, n_sets"""

BITMAP_INDEX_FILTER = """
WITH segments AS (
    SELECT c_mktsegment AS segment, list(DISTINCT c_custkey) AS s FROM customer
    WHERE c_custkey >= 0 AND segment IS NOT NULL GROUP BY segment),
priorities AS (
    SELECT o_orderpriority AS priority, list(DISTINCT o_custkey) AS p FROM orders
    WHERE o_custkey >= 0 AND priority IS NOT NULL GROUP BY priority)
SELECT segment, priority, len(list_intersect(s, p)) AS n_both, len(list_distinct(s || p)) AS n_either,
    len(s) - n_both AS n_segment_only
FROM segments, priorities"""

BITMAP_DAILY_RETENTION = """
WITH visits AS (SELECT DISTINCT ts::DATE AS event_date, user_id FROM events WHERE ts IS NOT NULL AND user_id >= 0)
SELECT v.event_date, count(*) AS n_active, count(prior.user_id) AS n_kept, count(*) - count(prior.user_id) AS n_gained,
    (SELECT count(*) FROM visits WHERE event_date = v.event_date - 1) - count(prior.user_id) AS n_lost,
    (SELECT count(DISTINCT user_id) FROM visits WHERE event_date <= v.event_date) AS n_ever
FROM visits v LEFT JOIN visits prior ON prior.user_id = v.user_id AND prior.event_date = v.event_date - 1
GROUP BY v.event_date"""
