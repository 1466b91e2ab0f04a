"""DuckDB reference queries for the message jobs. Binary data is handled as hex strings."""


def signed(hex_expr: str, bits: int) -> str:
    """Return SQL that parses a hex string as a signed 32-bit or 64-bit integer."""
    unsigned = f"try_cast('0x' || {hex_expr} AS UBIGINT)::HUGEINT"
    return f"(({unsigned} + {1 << bits - 1}) % {1 << bits} - {1 << bits - 1})::{'INT' if bits == 32 else 'BIGINT'}"


def chunks_sql(relation: str, chunk_bytes: int) -> str:
    """Return SQL that splits the hex-encoded payloads in a relation's ``digits`` column into chunks."""
    return f"""(
        SELECT * EXCLUDE (digits), substr(digits, chunk_index * {2 * chunk_bytes} + 1, {2 * chunk_bytes}) AS data
        FROM (SELECT *, unnest(range(chunk_count))::INT AS chunk_index
            FROM (SELECT *, greatest(ceil(strlen(digits) / {2 * chunk_bytes}), 1)::INT AS chunk_count
                FROM {relation} WHERE digits IS NOT NULL)))"""


FRAME = "unhex(printf('%08x%08x%08x', message_id, chunk_count, chunk_index) || data)"
PAYLOAD = "unhex(string_agg(data, '' ORDER BY chunk_index))"

_MESSAGE_CHUNKS = chunks_sql(
    "(SELECT message_id, sender, receiver, hex(payload) AS digits FROM messages)",
    259_988,
)

VALID_FRAMES = f"""
WITH decoded AS (
    SELECT * EXCLUDE (frame_bytes, digits), {signed("digits[1:8]", 32)}::BIGINT AS message_id,
        {signed("digits[9:16]", 32)} AS chunk_count, {signed("digits[17:24]", 32)} AS chunk_index, digits[25:] AS data
    FROM (SELECT *, if(octet_length(frame_bytes) >= 12, hex(frame_bytes), NULL) AS digits FROM frames)),
valid AS (FROM decoded WHERE message_id >= 0 AND 0 <= chunk_index AND chunk_index < chunk_count)"""

_RECEIVED = f"""{VALID_FRAMES},
judged AS (
    SELECT *, first(chunk_count) OVER (PARTITION BY receiver, message_id ORDER BY arrived_at, frame_id) AS expected,
        row_number()
            OVER (PARTITION BY receiver, message_id, chunk_count, chunk_index ORDER BY arrived_at, frame_id) AS copy_no
    FROM valid),
kept AS (FROM judged WHERE chunk_count = expected AND copy_no = 1),
received AS (
    SELECT receiver, message_id, chunk_count, chunk_count - count(*) AS n_missing, min(sent_at) AS sent_at,
        last(sender ORDER BY arrived_at, frame_id) AS sender, max(arrived_at) AS completed_at, {PAYLOAD} AS payload
    FROM kept GROUP BY receiver, message_id, chunk_count)"""

SPLIT_PAYLOADS = f"""
SELECT message_id, chunk_index, chunk_count, (strlen(data) // 2)::INT AS n_bytes, sha256(unhex(data)) AS data_sha256
FROM {chunks_sql("(SELECT doc_id AS message_id, hex(encode(text)) AS digits FROM documents)", 1024)}"""

DOCUMENT_ROUND_TRIP = """
SELECT doc_id, greatest(ceil(strlen(text) / 1024), 1)::INT AS chunk_count, length(text)::INT AS n_chars,
    strlen(text) AS n_bytes, sha256(text) AS payload_sha256
FROM documents WHERE text IS NOT NULL"""

MESSAGE_SEND = f"""
SELECT message_id, chunk_index, chunk_count, sender, receiver,
    octet_length({FRAME})::INT AS frame_length, sha256({FRAME}) AS frame_sha256
FROM {_MESSAGE_CHUNKS} WHERE message_id BETWEEN 0 AND 2147483647"""

MESSAGE_ROUND_TRIP = """
SELECT message_id, receiver,
    CASE WHEN message_id NOT BETWEEN 0 AND 2147483647 THEN 'rejected' WHEN payload IS NULL THEN 'no_payload'
        ELSE 'delivered' END AS status,
    if(status = 'delivered', greatest(ceil(octet_length(payload) / 259988), 1), NULL)::INT AS n_chunks,
    if(status = 'delivered', octet_length(payload), NULL) AS n_bytes,
    if(status = 'delivered', sha256(payload), NULL) AS payload_sha256
FROM messages"""

CHUNK_DEDUP_STORE = f"""
SELECT sha256(unhex(data)) AS data_sha256, (strlen(data) // 2)::INT AS n_bytes, count(*) AS n_uses,
    count(DISTINCT message_id) AS n_messages, count(DISTINCT receiver) AS n_receivers
FROM {_MESSAGE_CHUNKS} GROUP BY data"""

CHUNK_STORE_RESTORE = """
SELECT message_id, octet_length(payload) AS n_bytes, sha256(payload) AS payload_sha256
FROM messages WHERE payload IS NOT NULL"""

UNFRAME_CHUNKS = f"""{VALID_FRAMES}
SELECT frame_id,
    CASE WHEN data IS NULL THEN 'no_header' WHEN message_id < 0 THEN 'bad_id' WHEN chunk_count < 1 THEN 'bad_count'
        WHEN chunk_index NOT BETWEEN 0 AND chunk_count - 1 THEN 'bad_index' ELSE 'ok' END AS verdict,
    message_id, chunk_count, chunk_index, (strlen(data) // 2)::INT AS n_bytes, sha256(unhex(data)) AS data_sha256
FROM decoded"""

MESSAGE_RECEIVE = f"""{_RECEIVED}
SELECT receiver, message_id, chunk_count, sender, completed_at,
    octet_length(payload) AS n_bytes, sha256(payload) AS payload_sha256
FROM received WHERE n_missing = 0"""

CHUNK_COMPLETENESS = f"""{_RECEIVED}
SELECT receiver, message_id, expected,
    count(*) FILTER (chunk_count = expected AND copy_no = 1) AS received,
    count(*) FILTER (chunk_count = expected AND copy_no > 1) AS n_repeats,
    count(*) FILTER (chunk_count != expected) AS n_other_count,
    received = expected AS complete
FROM judged GROUP BY receiver, message_id, expected"""

MISSING_CHUNK_RANGES = f"""{_RECEIVED},
marks AS (
    SELECT receiver, message_id, chunk_count, chunk_index FROM kept
    UNION SELECT receiver, message_id, chunk_count, -1 FROM kept)
SELECT receiver, message_id, chunk_index + 1 AS first_index,
    lead(chunk_index, 1, chunk_count) OVER (PARTITION BY receiver, message_id ORDER BY chunk_index) - 1 AS last_index
FROM marks QUALIFY first_index <= last_index"""

MESSAGE_ID_CONFLICTS = f"""{VALID_FRAMES}
SELECT receiver, message_id, count(*) AS n_frames, count(DISTINCT sender) AS n_senders,
    count(DISTINCT chunk_count) AS n_counts,
    count(DISTINCT (chunk_count, chunk_index)) FILTER (n_versions > 1) AS n_disputed
FROM (SELECT *, count(DISTINCT data)
    OVER (PARTITION BY receiver, message_id, chunk_count, chunk_index) AS n_versions FROM valid)
GROUP BY receiver, message_id HAVING n_senders > 1 OR n_counts > 1 OR n_disputed > 0"""

REASSEMBLE_INCREMENTAL = f"""{_RECEIVED}
SELECT receiver, message_id, n_missing::INT AS n_missing,
    if(n_missing = 0, if(completed_at < '2025-03-15', 1, 2), NULL) AS delivered_in,
    if(n_missing = 0, sha256(payload), NULL) AS payload_sha256
FROM received"""

TRANSFER_TIMES = f"""{_RECEIVED}
SELECT receiver, message_id, floor((epoch_us(completed_at) - epoch_us(sent_at)) / 1000)::BIGINT AS transfer_ms
FROM received WHERE n_missing = 0 AND sent_at IS NOT NULL"""

RECEIVED_FILTER_MERGE = f"""{_RECEIVED},
filters AS (
    SELECT receiver, hex(payload) AS digits, {signed("hex(payload)[1:8]", 32)} AS n_words FROM received
    WHERE n_missing = 0 AND n_words >= 1 AND octet_length(payload) = 4 + 8 * n_words::BIGINT),
merged AS (
    SELECT receiver, n_words, idx, count(*) AS n_filters, bit_or(('0x' || word)::UBIGINT) AS word
    FROM (SELECT receiver, n_words, unnest(range(n_words)) AS idx,
        unnest(regexp_extract_all(digits[9:], '.{{16}}')) AS word FROM filters)
    GROUP BY receiver, n_words, idx)
SELECT receiver, n_words, n_filters, sum(bit_count(word::HUGEINT))::BIGINT AS n_bits_set,
    sha256(unhex(printf('%08x', n_words) || string_agg(printf('%016x', word), '' ORDER BY idx))) AS merged_sha256
FROM merged GROUP BY receiver, n_words, n_filters"""
