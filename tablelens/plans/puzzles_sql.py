"""DuckDB reference queries for the puzzle jobs, run against the same input tables."""

_HAS_ALPHABET = "alphabet != '' AND len(list_distinct(string_split(alphabet, ''))) = length(alphabet)"
_HAS_DIGEST = "regexp_full_match(digest, '[0-9a-f]{64}')"
_THRESHOLD = "factorial(length(alphabet)::INT) // factorial(greatest(length(alphabet) - word_length - 1, 0)::INT)"
_FIELD = r' *("(?:[^"\\]|\\.)*"|[^;"]*);'

_QUEUE = f"""
WITH RECURSIVE given AS (
    SELECT puzzle_id AS row_id, *, count(*) AS n_rows,
        coalesce({_HAS_ALPHABET} AND word_length BETWEEN 1 AND 64 AND {_HAS_DIGEST}, false) AS is_valid
    FROM puzzles GROUP BY ALL)"""

_RECORDS = rf"""
WITH RECURSIVE split AS (
    SELECT line_id, arrived_at, regexp_full_match(line_text || ';', '(?:{_FIELD})*') AS parses,
        list_transform(regexp_extract_all(line_text || ';', '{_FIELD}', 1),
            lambda f: if(f LIKE '"%', regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), nullif(f, ''))) AS fields
    FROM puzzle_lines WHERE line_no > 0 AND line_text != ''),
typed AS (
    SELECT *, if(regexp_full_match(fields[1], '[+-]?[0-9]+'), try_cast(fields[1] AS INT), NULL)::BIGINT AS id,
        fields[3] AS alphabet, fields[5] AS digest, list_filter(fields[6:], lambda f: f IS NOT NULL) AS hints,
        if(regexp_full_match(fields[4], '[+-]?[0-9]+'), try_cast(fields[4] AS INT), NULL) AS word_length,
        CASE WHEN NOT parses THEN 'bad_syntax'
            WHEN len(fields) < 5 THEN 'too_short'
            WHEN id IS NULL THEN 'bad_id'
            WHEN ({_HAS_ALPHABET}) IS NOT TRUE THEN 'bad_alphabet'
            WHEN (word_length BETWEEN 1 AND 64) IS NOT TRUE THEN 'bad_length'
            WHEN {_HAS_DIGEST} IS NOT TRUE THEN 'bad_digest'
            ELSE 'ok' END AS verdict
    FROM split),
given AS (
    SELECT t.line_id AS row_id, t.line_id, t.arrived_at, t.verdict, t.verdict = 'ok' AS is_valid, ok.id AS puzzle_id,
        ok.fields[2] AS player_name, ok.alphabet, ok.word_length, ok.digest, ok.hints
    FROM typed t LEFT JOIN typed ok ON ok.line_id = t.line_id AND ok.verdict = 'ok')"""

_HINTS = """
lettered AS (
    SELECT *, array_to_string(list_sort(string_split(alphabet, '')), '') AS letters
    FROM given WHERE is_valid AND length(alphabet) <= 11),
orderings(letters, hint_text, rest) AS (
    SELECT DISTINCT letters, '', letters FROM lettered
    UNION ALL
    SELECT letters, hint_text || letter, replace(rest, letter, '')
    FROM (SELECT *, unnest(string_split(rest, '')) AS letter FROM orderings WHERE length(rest) > 1)),
possible_hints AS (
    SELECT letters, hint_text, rest AS excluded_letter, sha256(hint_text) AS hint_digest
    FROM orderings WHERE length(rest) = 1),
decoded AS (
    FROM (SELECT row_id, letters, unnest(hints) AS hint_digest, generate_subscripts(hints, 1) - 1 AS hint_index
        FROM lettered)
    JOIN possible_hints USING (letters, hint_digest)),
reduced AS (
    SELECT *, translate(alphabet, coalesce(excluded, ''), '') AS letters_left
    FROM lettered LEFT JOIN (
        SELECT row_id, string_agg(DISTINCT excluded_letter, '') AS excluded, count(*) AS n_decoded
        FROM decoded GROUP BY row_id) USING (row_id)),
searched AS (
    SELECT row_id, translate(letters, coalesce(excluded, ''), '') AS letters, word_length, digest
    FROM reduced WHERE pow(length(letters_left), word_length) <= 10000000)"""

_WORDS = """
prefixes(letters, word_length, word) AS (
    SELECT DISTINCT letters, word_length, '' FROM searched WHERE letters != ''
    UNION ALL
    SELECT letters, word_length, word || unnest(string_split(letters, ''))
    FROM prefixes WHERE length(word) < word_length),
words AS (SELECT *, sha256(word) AS word_digest FROM prefixes WHERE length(word) = word_length),
found AS (
    SELECT row_id, word AS plaintext, if(word IS NULL, 'not_found', 'solved') AS outcome
    FROM searched s LEFT JOIN words w
        ON (s.letters, s.word_length, digest) = (w.letters, w.word_length, word_digest))"""

_OUTCOMES = f"""{_HINTS}, {_WORDS},
outcomes AS (
    SELECT *, coalesce(outcome, if(is_valid, 'too_large', 'invalid')) AS status
    FROM given LEFT JOIN found USING (row_id))"""

SOLVED_RECORDS = f"""{_RECORDS}, {_OUTCOMES}
SELECT puzzle_id, status, plaintext FROM outcomes"""

PUZZLE_FILE_RECOVERY = f"""
SELECT *, 'ID: ' || puzzle_id || ' | Password: ' || plaintext AS report_line FROM ({SOLVED_RECORDS})"""

RECOVER_PLAINTEXTS = f"""{_QUEUE}, {_OUTCOMES}
SELECT puzzle_id, status, plaintext FROM outcomes"""

PUZZLE_RECOVERY_RESUME = f"""{_QUEUE}, {_OUTCOMES}
SELECT puzzle_id, status, plaintext, if(queued_at < '2025-03-15', 1, 2) AS run_no FROM outcomes"""

RECOVERY_SUMMARY = f"""{_QUEUE}, {_OUTCOMES}
SELECT status, count(*) AS n_puzzles, sum(n_rows)::BIGINT AS n_rows FROM outcomes GROUP BY status"""

RECOVER_WITHOUT_HINTS = f"""{_QUEUE},
searched AS (
    SELECT row_id, alphabet AS letters, word_length, digest FROM given
    WHERE CASE WHEN is_valid AND length(alphabet) <= 20
        THEN pow(length(alphabet), word_length) < least({_THRESHOLD}, 10000001) END),
{_WORDS}
SELECT puzzle_id,
    coalesce(outcome, CASE WHEN NOT is_valid THEN 'invalid'
        WHEN length(alphabet) > 20 THEN 'too_large' ELSE 'needs_hints' END) AS status,
    plaintext
FROM given LEFT JOIN found USING (row_id)"""

PUZZLE_INGEST = f"""{_RECORDS}
SELECT line_id, verdict, puzzle_id, player_name, alphabet, word_length, digest,
    if(is_valid, coalesce(array_to_string(hints, ','), ''), NULL) AS hint_list
FROM given"""

PUZZLE_UPSERT = f"""{_RECORDS}
SELECT puzzle_id, line_id, alphabet, word_length, digest, count(*) OVER (PARTITION BY puzzle_id) AS n_records
FROM given WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY puzzle_id ORDER BY arrived_at DESC, line_id DESC) = 1"""

HINT_BUDGET = f"""{_QUEUE},
sized AS (
    SELECT puzzle_id, length(alphabet) AS n, word_length, coalesce(list_count(hints), 0)::INT AS n_hints,
        ({_THRESHOLD})::BIGINT AS threshold
    FROM given WHERE is_valid AND length(alphabet) <= 20)
SELECT puzzle_id, n_hints, threshold, min(k)::INT AS budget, pow(n - min(k), word_length) AS keyspace
FROM sized, range(n_hints + 1) AS tried(k)
WHERE k = n_hints OR pow(n - k, word_length) < threshold
GROUP BY puzzle_id, n_hints, threshold, n, word_length"""

DECODE_HINTS = f"""{_QUEUE}, {_HINTS}
SELECT row_id AS puzzle_id, hint_index::INT AS hint_index, hint_text, excluded_letter FROM decoded"""

REDUCE_ALPHABET = f"""{_QUEUE}, {_HINTS}
SELECT puzzle_id, letters_left, coalesce(list_count(hints), 0)::INT AS n_hints,
    (n_hints - coalesce(n_decoded, 0))::INT AS n_unmatched, coalesce(length(excluded), 0)::INT AS n_excluded
FROM reduced"""

PERMUTATION_SPACE = f"""{_QUEUE}, {_HINTS}
FROM possible_hints"""

WORD_SPACE = f"""{_QUEUE}, {_HINTS}, {_WORDS}
FROM words"""

MATCH_DIGESTS = f"""{_QUEUE}, {_HINTS}, {_WORDS}
SELECT digest, count(DISTINCT puzzle_id) AS n_puzzles, min(word) AS plaintext
FROM puzzles LEFT JOIN words ON word_digest = digest WHERE digest IS NOT NULL GROUP BY digest"""

DIGEST_TABLE = """
SELECT plaintext, sha256(plaintext) AS digest
FROM (SELECT c_name AS plaintext FROM customer UNION SELECT s_name FROM supplier UNION SELECT p_name FROM part)
WHERE plaintext IS NOT NULL"""
