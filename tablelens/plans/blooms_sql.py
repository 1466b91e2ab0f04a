"""DuckDB reference queries for the Bloom filter jobs with exact results, computed from unpacked bucket rows."""

from tablelens.plans.bitmaps_sql import (
    BLOB_WORDS,
    WEIGHTED_WORD,
    fingerprint,
    bitmap_words_sql,
)
from tablelens.plans.messages_sql import FRAME

ELEMENTS = f"""{BLOB_WORDS},
elements AS (
    SELECT *, {fingerprint("mixed")} AS fingerprint, abs(fingerprint::BIGINT) % 167772160 AS bucket
    FROM valid_blobs
    LEFT JOIN (SELECT blob_id, bit_xor({WEIGHTED_WORD}) AS mixed FROM blob_words GROUP BY blob_id) USING (blob_id)),
added AS (FROM elements WHERE offered_at < '2025-03-15'),
probes AS (
    SELECT blob_id, filter_id,
        EXISTS (FROM added a WHERE a.filter_id = p.filter_id AND a.bucket = p.bucket) AS might_contain,
        EXISTS (FROM added a WHERE a.filter_id = p.filter_id AND a.digits = p.digits) AS truly_contains
    FROM elements p WHERE offered_at >= '2025-03-15')
"""

BLOOM_BUILD = ELEMENTS + bitmap_words_sql(
    "SELECT DISTINCT filter_id, shard_no, bucket AS pos FROM elements",
    "filter_id, shard_no",
)

BLOOM_MERGE = ELEMENTS + bitmap_words_sql(
    "SELECT DISTINCT filter_id, bucket AS pos FROM elements", "filter_id"
)

BLOOM_PROBE = f"""{ELEMENTS}
SELECT blob_id, might_contain, truly_contains FROM probes"""

BLOOM_FIRST_SEEN = f"""{ELEMENTS}
SELECT blob_id, filter_id, bucket,
    row_number() OVER (PARTITION BY filter_id, bucket ORDER BY offered_at, blob_id) = 1 AS is_new
FROM elements"""

BLOOM_SIZE_AUDIT = f"""{ELEMENTS}
SELECT filter_id, num_bits, count(DISTINCT digits) AS n_elements, count(DISTINCT fingerprint) AS n_fingerprints,
    count(DISTINCT abs(fingerprint::BIGINT) % num_bits) AS n_bits_set, n_elements - n_bits_set AS n_hidden,
    n_bits_set / num_bits AS fill_ratio
FROM elements, unnest([4096, 65536, 1048576, 167772160]::BIGINT[]) AS sizes(num_bits) GROUP BY filter_id, num_bits"""

BLOOM_PRUNED_JOIN = """
SELECT o_orderkey, o_custkey, count(*) AS n_lines, sum(l_quantity) AS total_quantity
FROM orders JOIN lineitem ON l_orderkey = o_orderkey
WHERE o_orderpriority = '1-URGENT' AND o_orderstatus = 'F' GROUP BY ALL"""

BLOOM_FILTER_SHIPMENT = f"""{ELEMENTS},
words AS ({bitmap_words_sql("SELECT DISTINCT 1 AS message_id, bucket AS pos FROM elements", "message_id")}),
quads AS (
    SELECT 0 AS place, printf('%08x', 2621440) AS digits
    UNION ALL
    SELECT 1 + 2 * word_idx + half, substr(lpad(hex(coalesce(word, 0)), 16, '0'), 1 + 8 * half, 8)
    FROM range(2621440) AS places(word_idx) LEFT JOIN words USING (word_idx), range(2) AS halves(half)),
chunks AS (
    SELECT 1 AS message_id, 81 AS chunk_count, (4 * place // 259988)::INT AS chunk_index,
        string_agg(digits, '' ORDER BY place) AS data
    FROM quads GROUP BY chunk_index)
SELECT chunk_index, octet_length({FRAME})::INT AS frame_length, sha256({FRAME}) AS frame_sha256 FROM chunks"""
