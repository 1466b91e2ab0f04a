"""DuckDB reference queries for the CSV folder jobs, run against the same input tables."""

from tablelens.plans.inclusions_sql import EXPORT

CSV_FOLDER_LOAD = f"""{EXPORT}
SELECT table_name, len(header)::INT AS n_columns, array_to_string(header, ', ') AS column_names,
    count(line_id) AS n_records,
    count(*) FILTER (len(fields) < len(header)) AS n_short,
    count(*) FILTER (len(fields) > len(header)) AS n_long,
    (SELECT count(*) FROM all_cells c WHERE c.table_name = t.table_name AND value IS NULL) AS n_null_cells
FROM export_tables t LEFT JOIN records USING (table_name) GROUP BY t.table_name, header"""

CSV_FOLDER_CELLS = f"""{EXPORT}
SELECT table_name, column_name, value AS cell_value FROM cells"""
