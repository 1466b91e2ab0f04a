"""Reference DuckDB queries for the exact corpus jobs, comparing full texts instead of hashes."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"

REPEATED_PASSAGE_REMOVAL = f"""
WITH split AS (SELECT doc_id, {_WORDS.format("text")} AS w FROM documents),
words AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS nth, len(w) AS n FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY nth ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
        AS passage
    FROM words
),
judged AS (SELECT *, nth + 34 <= n AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
marked AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY nth ROWS 34 PRECEDING) AS goes FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY nth) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS.format(_LOWERED)} AS w FROM documents),
words AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS nth, len(w) AS n FROM split),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER in_order, lead(word, 2) OVER in_order) AS shingle
    FROM words WINDOW in_order AS (PARTITION BY doc_id ORDER BY nth) QUALIFY nth <= greatest(n - 2, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 90 * (x.n + y.n - shared)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
