"""DuckDB reference queries for the inclusion dependency (IND) jobs, run against the same input tables."""


def _split_fields_sql(line: str) -> str:
    return rf"""list_transform(
        regexp_extract_all({line} || ';', '("(?:[^"\\]|\\.)*"|[^;"]*);', 1),
        lambda f: nullif(if(f LIKE '"%', regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), f), ''))"""


def inclusions_sql(cells: str) -> str:
    """Return SQL that finds INDs in a ``(name, value)`` relation by counting shared values per column pair."""
    return f"""(
        WITH held AS (SELECT DISTINCT name, value FROM {cells} WHERE value IS NOT NULL)
        SELECT a.name AS dependent, b.name AS referenced
        FROM held a JOIN held b ON a.value = b.value AND a.name != b.name
        GROUP BY a.name, b.name HAVING count(*) = (SELECT count(*) FROM held WHERE name = a.name))"""


def _unpivot_sql(*tables: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table}.' || bare_name AS name, bare_name, value
            FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*) INTO NAME bare_name VALUE value)"""
        for table in tables
    )


EXPORT = f"""
WITH RECURSIVE export_tables AS (
    SELECT file_id, file_path[:-5] AS table_name, declared_refs, {_split_fields_sql("header_line")} AS header
    FROM export_files WHERE file_path LIKE '%.csv' AND file_path NOT LIKE '%/%'),
export_columns AS (
    SELECT table_name, place, header[place] AS column_name, table_name || '.' || header[place] AS name
    FROM export_tables, range(1, len(header) + 1) AS places(place)),
records AS (
    SELECT table_name, line_id, landed_at, {_split_fields_sql("line_text")} AS fields
    FROM export_lines JOIN export_tables USING (file_id) WHERE trim(line_text, ' ') != ''),
all_cells AS (SELECT * EXCLUDE (fields), fields[place] AS value FROM records JOIN export_columns USING (table_name)),
cells AS (FROM all_cells WHERE value IS NOT NULL),
counted AS (SELECT name, value, count(*) AS n_cells, min(landed_at) AS first_landed_at FROM cells GROUP BY ALL),
sizes AS (
    SELECT name, table_name, count(DISTINCT value) AS n_values, count(value) AS n_cells, count(*) AS n_records
    FROM all_cells GROUP BY ALL),
shared AS (
    SELECT a.name AS dependent, b.name AS referenced, count(*) AS n_shared, sum(a.n_cells) AS n_shared_cells
    FROM counted a JOIN counted b ON a.value = b.value AND a.name != b.name GROUP BY ALL),
pairs AS (SELECT shared.*, a, b FROM shared JOIN sizes a ON a.name = dependent JOIN sizes b ON b.name = referenced),
inclusions AS (FROM pairs WHERE n_shared = a.n_values),
holders AS (SELECT value, list(name ORDER BY name) AS names FROM counted GROUP BY value)
"""

IND_FOLDER_REPORT = f"""{EXPORT}
SELECT dependent, string_agg(referenced, ', ' ORDER BY referenced) AS referenced,
    dependent || ' < ' || string_agg(referenced, ', ' ORDER BY referenced) AS report_line
FROM {inclusions_sql("(SELECT column_name AS name, value FROM cells)")} GROUP BY dependent"""

IND_WAREHOUSE_TABLES = f"""
FROM {inclusions_sql(f"({_unpivot_sql('region', 'nation', 'customer', 'supplier', 'part', 'orders', 'lineitem')})")}"""

IND_SAME_NAME_COLUMNS = f"""
WITH cells AS ({_unpivot_sql("documents", "labels", "benchmark", "pages", "conversations")})
SELECT 'qualified' AS naming, * FROM {inclusions_sql("cells")}
UNION ALL SELECT 'bare', * FROM {inclusions_sql("(SELECT bare_name AS name, value FROM cells)")}"""

ATTRIBUTE_SETS = f"""{EXPORT}
SELECT array_to_string(names, ', ') AS column_names, len(names)::INT AS n_columns, count(*) AS n_values
FROM holders GROUP BY names"""

INCLUSION_LISTS = f"""{EXPORT}
SELECT name AS dependent,
    coalesce(array_to_string(list_filter(names, lambda other: other != name), ', '), '') AS candidates,
    count(*) AS n_values
FROM counted JOIN holders USING (value) GROUP BY name, names"""

IND_BY_COLUMN = f"""{EXPORT}
SELECT name AS dependent, count(referenced)::INT AS n_referenced,
    coalesce(string_agg(referenced, ', ' ORDER BY referenced), '') AS referenced
FROM sizes LEFT JOIN inclusions ON dependent = name WHERE n_values > 0 GROUP BY name"""

IND_PARTIAL = f"""{EXPORT}
SELECT dependent, referenced, a.n_values AS n_values, a.n_values - n_shared AS n_missing_values,
    (a.n_cells - n_shared_cells)::BIGINT AS n_missing_cells
FROM pairs WHERE 10 * n_shared >= 9 * a.n_values"""

IND_VIOLATIONS = f"""{EXPORT}
SELECT dependent, referenced, value AS missing_value, n_cells, first_landed_at
FROM pairs JOIN counted own ON own.name = dependent
WHERE 10 * n_shared >= 9 * a.n_values
    AND NOT EXISTS (FROM counted other WHERE other.name = referenced AND other.value = own.value)"""

IND_AFTER_NORMALIZING = rf"""{EXPORT},
lowered AS (
    SELECT name, translate(trim(value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM counted),
normalized AS (
    SELECT name, if(regexp_full_match(text, '[0-9]+(\.0+)?'),
        coalesce(nullif(ltrim(split_part(text, '.', 1), '0'), ''), '0'), nullif(text, '')) AS value
    FROM lowered)
SELECT dependent, referenced, n_shared IS NOT NULL AS holds_exactly
FROM {inclusions_sql("normalized")} LEFT JOIN inclusions USING (dependent, referenced)"""

IND_MINIMAL_COVER = f"""{EXPORT},
followers AS (
    SELECT dependent, min(referenced) AS referenced FROM inclusions
    WHERE a.n_values = b.n_values AND referenced < dependent GROUP BY dependent),
proper AS (SELECT dependent, referenced FROM inclusions WHERE a.n_values < b.n_values)
SELECT *, 'equal' AS kind FROM followers
UNION ALL
SELECT *, 'subset' FROM (
    FROM proper EXCEPT SELECT x.dependent, y.referenced FROM proper x JOIN proper y ON x.referenced = y.dependent)
WHERE dependent NOT IN (SELECT dependent FROM followers) AND referenced NOT IN (SELECT dependent FROM followers)"""

IND_INCREMENTAL = f"""{EXPORT},
early AS (SELECT *, true AS held FROM {inclusions_sql("(FROM cells WHERE landed_at < '2025-03-15')")})
SELECT dependent, referenced,
    CASE WHEN held IS NULL THEN 'new' WHEN n_shared IS NULL THEN 'broken' ELSE 'kept' END AS verdict
FROM early FULL JOIN inclusions USING (dependent, referenced)"""
