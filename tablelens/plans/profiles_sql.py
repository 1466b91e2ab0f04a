"""DuckDB reference queries for the exact profiling jobs, run against the same input tables."""

from tablelens.plans.inclusions_sql import EXPORT

COLUMN_PROFILE = f"""{EXPORT},
tops AS (
    SELECT name, max(length(value))::INT AS max_length, first(value ORDER BY n_cells DESC, value) AS top_value,
        max(n_cells) AS top_count
    FROM counted GROUP BY name)
SELECT name AS column_name, coalesce(n_records, 0) AS n_records, coalesce(n_records - n_cells, 0) AS n_nulls,
    coalesce(n_values, 0) AS n_distinct, coalesce(n_values = n_records, false) AS is_key,
    max_length, top_value, top_count
FROM export_columns LEFT JOIN sizes USING (name) LEFT JOIN tops USING (name)"""

COLUMN_OVERLAP = f"""{EXPORT}
SELECT dependent AS column_a, referenced AS column_b, a.n_values AS n_a, b.n_values AS n_b, n_shared,
    n_shared / (n_a + n_b - n_shared) AS jaccard
FROM pairs WHERE dependent < referenced"""

COLUMN_DOMAINS = f"""{EXPORT},
connected(name, other) AS (
    SELECT name, name FROM sizes WHERE n_values > 0
    UNION
    SELECT name, referenced FROM connected JOIN pairs ON dependent = other
    WHERE 2 * n_shared >= a.n_values + b.n_values - n_shared),
labels AS (SELECT name, min(other) AS domain_name FROM connected GROUP BY name),
domains AS (
    SELECT domain_name, count(DISTINCT name)::INT AS n_columns, count(DISTINCT value) AS n_values
    FROM labels JOIN counted USING (name) GROUP BY domain_name)
SELECT name AS column_name, domain_name, n_columns, n_values FROM labels JOIN domains USING (domain_name)"""

FOREIGN_KEY_CANDIDATES = f"""{EXPORT}
SELECT dependent, referenced, a.n_values / b.n_values AS coverage,
    row_number() OVER (PARTITION BY dependent ORDER BY b.n_values, referenced)::INT AS candidate_rank,
    a.n_values = a.n_cells AS one_to_one
FROM inclusions WHERE b.n_values = b.n_records"""

DECLARED_KEYS = f"""{EXPORT},
declared AS (
    SELECT DISTINCT table_name || '.' || ref.column_name AS dependent,
        ref.ref_table || '.' || ref.ref_column AS referenced
    FROM export_tables, unnest(declared_refs) AS refs(ref)),
checked AS (
    SELECT dependent, referenced, own.value, coalesce(own.n_cells, 0) AS n_cells,
        own.value IS NOT NULL AND parent.value IS NULL AS is_orphan
    FROM declared
    LEFT JOIN counted own ON own.name = dependent
    LEFT JOIN counted parent ON parent.name = referenced AND parent.value = own.value
    WHERE dependent IN (SELECT name FROM export_columns) AND referenced IN (SELECT name FROM export_columns))
"""

FOREIGN_KEY_VALIDATION = f"""{DECLARED_KEYS}
SELECT dependent, referenced, sum(n_cells)::BIGINT AS n_checked, sum(if(is_orphan, n_cells, 0))::BIGINT AS n_orphans,
    count(*) FILTER (is_orphan) AS n_orphan_values, NOT bool_or(is_orphan) AS holds
FROM checked GROUP BY dependent, referenced"""

TABLE_JOIN_PATHS = f"""{EXPORT},
links AS (
    SELECT DISTINCT a.table_name AS source, b.table_name AS target FROM inclusions
    WHERE b.n_values = b.n_records AND 2 * a.n_values >= b.n_values AND source != target),
walks(from_table, to_table, n_hops, next_table) AS (
    SELECT source, target, 1, target FROM links
    UNION
    SELECT from_table, target, n_hops + 1, next_table FROM walks JOIN links ON source = to_table
    WHERE n_hops < (SELECT count(*) FROM export_tables))
FROM walks WHERE from_table != to_table
QUALIFY row_number() OVER (PARTITION BY from_table, to_table ORDER BY n_hops, next_table) = 1"""
