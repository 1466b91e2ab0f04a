"""Read and write folders of CSV tables, stored as files or as landing tables of headers and lines.

Each top-level ``*.csv`` is a table of string columns whose header is the first non-blank line. Fields are
delimited by ``;`` and may be quoted with ``"``. Values are not trimmed, empty fields are null, and every line is
a record unless it is empty or contains only spaces.

Subfolders are treated as tables only when ``in_parts`` is set, meaning each table is a folder of part files,
as written by ``write_csv_folder`` or Spark's CSV writer.
"""

import csv
import re
from collections import Counter
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import col, expr

from tablelens.functions.delimited import Dialect
from tablelens.functions.sql import literal
from tablelens.functions.text import matches
from tablelens.relational import aggregate, broadcast_if_small
from tablelens.sources import files
from tablelens.sources.line_files import decode_file_name, write_line_files
from tablelens.sources.tables import literal_table
from tablelens.sources.text_tables import ForeignKey, Header, TextTables
from tablelens.sources.workspace import run_concurrently

SUFFIX = ".csv"
DIALECT = Dialect(skip_leading_space=False)
_PLAIN_FIELDS = r'(?:(?:"[^";\\]*"|[^";]*)(?:;|\z))*+'

LOAD_REPORT = """table_name STRING, n_columns INT, column_names STRING, n_records BIGINT, n_short BIGINT,
    n_long BIGINT, n_null_cells BIGINT"""


class CsvFile(NamedTuple):
    """A CSV table stored as a single file or as a folder of part files that each start with the header line."""

    entry: files.FolderEntry
    header_line: str | None
    latest_header_start: int
    header: Header


def list_csv_files(
    spark: SparkSession, folder: str, in_parts: bool = False
) -> list[CsvFile]:
    """List the CSV tables in a folder, reading their headers concurrently."""

    def read_metadata(name: str, entry: files.FolderEntry) -> CsvFile:
        path = files.find_visible_file(spark, entry.path) if in_parts else entry.path
        line, max_offset = (
            files.read_first_line(spark, path, skip_blank=not in_parts)
            if path
            else (None, 0)
        )
        return CsvFile(entry, line, max_offset, _parse_header(name, line))

    entries = (
        entry for entry in files.list_folder(spark, folder) if entry.is_file != in_parts
    )
    named_entries = (
        (decode_file_name(entry.name) if in_parts else entry.name, entry)
        for entry in entries
    )
    tables = [
        (name, entry)
        for name, entry in named_entries
        if name.endswith(SUFFIX) and "/" not in name
    ]
    if not tables:
        raise FileNotFoundError(f"there is no {SUFFIX} file in {folder}")
    if invalid := [
        name
        for name, entry in tables
        if entry.name.startswith(files.HIDING_PREFIXES) or ":" in entry.name
    ]:
        raise ValueError(
            f"Spark does not read files whose names hold a colon or start with _ or a dot: {invalid}"
        )
    return run_concurrently(
        spark, *(partial(read_metadata, *table) for table in tables)
    )


def read_csv_tables(
    spark: SparkSession, folder: str, in_parts: bool = False
) -> dict[str, DataFrame]:
    """Read each table in the folder into a separate DataFrame, deriving its schema from its header."""
    csv_files = list_csv_files(spark, folder, in_parts)
    return {
        file.header.table: _apply_header(
            _parse_fields(_scan_data_lines(spark, [file])), file.header
        )
        for file in csv_files
    }


def read_csv_folder(
    spark: SparkSession, folder: str, in_parts: bool = False
) -> TextTables:
    """Read all tables in the folder into a single DataFrame, regardless of table or column count."""
    csv_files = list_csv_files(spark, folder, in_parts)
    return TextTables(
        [file.header for file in csv_files],
        _parse_fields(_scan_data_lines(spark, csv_files)),
        empty_is_null=True,
    )


def load_csv_folder(
    spark: SparkSession, folder: str, out_dir: str, in_parts: bool = False
) -> DataFrame:
    """Write each table to ``out_dir/<table>.parquet`` and return the metrics collected during the load.

    Colons, percent signs and a leading underscore or dot in a table name are percent-encoded as ``%XX``.
    """

    def load_table(file: CsvFile) -> dict:
        header = file.header
        n_columns = len(header.columns)
        n_values = (
            f"size(array_remove(array_compact(slice(fields, 1, {n_columns})), ''))"
        )
        metrics = Observation()
        records_df = _parse_fields(_scan_data_lines(spark, [file])).observe(
            metrics,
            expr("count(*) AS n_records"),
            expr(f"count_if(size(fields) < {n_columns}) AS n_short"),
            expr(f"count_if(size(fields) > {n_columns}) AS n_long"),
            expr(f"coalesce(sum({n_columns} - {n_values}), 0) AS n_null_cells"),
        )
        encoded_name = re.sub(
            r"^[_.]|[:%]",
            lambda match: f"%{ord(match[0]):02X}",
            f"{header.table}.parquet",
        )
        _apply_header(records_df, header).write.parquet(f"{out_dir}/{encoded_name}")
        return {
            "table_name": header.table,
            "n_columns": n_columns,
            "column_names": ", ".join(header.columns),
            **metrics.get,
        }

    load_tasks = (
        partial(load_table, file)
        for file in list_csv_files(spark, folder, in_parts)
        if file.header.columns
    )
    return literal_table(spark, run_concurrently(spark, *load_tasks), LOAD_REPORT)


def read_ingested_tables(catalog_df: DataFrame, lines_df: DataFrame) -> TextTables:
    """Read the tables of a CSV folder that has been ingested into landing tables.

    ``catalog_df`` has one row per file: ``file_id``, ``file_path``, ``header_line`` and ``declared_refs``.
    The headers of the top-level CSV files define the folder's schema and are collected at planning time.
    ``lines_df`` has ``file_id`` and ``line_text`` and may be a streaming DataFrame.
    """
    is_table = f"endswith(file_path, '{SUFFIX}') AND NOT contains(file_path, '/')"
    tables = sorted(catalog_df.where(is_table).collect(), key=lambda row: row.file_id)
    headers = [
        _parse_header(row.file_path, row.header_line, row.declared_refs)
        for row in tables
    ]
    lookup_df = _build_table_number_lookup(
        lines_df.sparkSession,
        [{"file_id": row.file_id} for row in tables],
        "file_id BIGINT",
    )
    return TextTables(
        headers, _parse_fields(lines_df.join(lookup_df, "file_id")), empty_is_null=True
    )


def write_csv_folder(catalog_df: DataFrame, lines_df: DataFrame, folder: str) -> None:
    """Write ingested headers and lines as part files, ordered by ``line_id``."""
    is_unsafe_path = "arrays_overlap(split(file_path, '/'), array('', '..'))"
    safe_path = f"IF({is_unsafe_path}, raise_error(concat(file_path, ' does not lie inside the folder')), file_path)"
    headers_df = catalog_df.selectExpr(
        "file_id", f"{safe_path} AS file_name", "header_line AS header"
    )
    write_line_files(
        headers_df, lines_df.withColumnRenamed("line_id", "line_no"), folder
    )


def _build_table_number_lookup(
    spark: SparkSession, tables: Sequence[dict], schema: str
) -> DataFrame:
    rows = [table | {"table_no": table_no} for table_no, table in enumerate(tables)]
    return broadcast_if_small(
        literal_table(spark, rows, f"{schema}, table_no INT"), len(rows)
    )


def _scan_data_lines(spark: SparkSession, tables: Sequence[CsvFile]) -> DataFrame:
    """Return ``(table_no, line_text)`` for every line except each file's header.

    Spark's CSV reader drops lines of only tabs or control characters, and its text reader has no line numbers.
    Instead, lines matching the header are counted within the split that contains it, and all but one are
    added back. No other lines are shuffled, no matter how often the header repeats in later splits.
    """
    raw_df = spark.read.text(
        [files.escape_glob(table.entry.path) for table in tables],
        recursiveFileLookup=True,
    )
    path_suffix = f"substring_index(_metadata.file_path, '/', {-1 if tables[0].entry.is_file else -2})"
    name_expr = f"url_decode(replace(substring_index({path_suffix}, '/', 1), '+', '%2B')) AS name"
    headers = [
        {
            "name": table.entry.name,
            "header_line": table.header_line,
            "latest_start": table.latest_header_start,
        }
        for table in tables
    ]
    lines_df = raw_df.selectExpr(
        "value AS line_text",
        "_metadata.file_path",
        "_metadata.file_block_start",
        name_expr,
    ).join(
        _build_table_number_lookup(
            spark, headers, "name STRING, header_line STRING, latest_start BIGINT"
        ),
        "name",
    )
    is_header_candidate = "line_text = header_line AND file_block_start <= latest_start"
    matches_any_header = col("line_text").isin([table.header_line for table in tables])
    candidates_df = lines_df.where(matches_any_header).where(is_header_candidate)
    counts_df = aggregate(
        candidates_df,
        ["table_no", "line_text", "file_path"],
        "int(count(*)) - 1 AS n_records",
    )
    repeated_headers_df = counts_df.selectExpr(
        "table_no", "explode(array_repeat(line_text, n_records))"
    )
    return (
        lines_df.where(f"NOT ({is_header_candidate})")
        .select("table_no", "line_text")
        .union(repeated_headers_df)
    )


def _parse_fields(lines_df: DataFrame) -> DataFrame:
    """Add a ``fields`` column. Most lines have no delimiter or escape inside quotes and only need a plain split."""
    separator = literal(DIALECT.separator)
    quote = literal(DIALECT.quote)
    fields_expr = f"""CASE
        WHEN NOT contains(line_text, {quote}) THEN split(line_text, {separator})
        WHEN {matches("line_text", _PLAIN_FIELDS)} THEN split(replace(line_text, {quote}), {separator})
        ELSE {DIALECT.syntax.values("line_text")}
    END"""
    # Make the array non-nullable, or Catalyst would parse each line a second time just for the null check.
    return lines_df.where("trim(line_text) != ''").selectExpr(
        "*", f"coalesce({fields_expr}, array()) AS fields"
    )


def _apply_header(records_df: DataFrame, header: Header) -> DataFrame:
    """Project parsed fields into the header's columns, suffixing empty or duplicate names with their index."""
    name_counts = Counter(name.lower() for name in header.columns)
    names = [
        name if name and name_counts[name.lower()] == 1 else f"{name}_{i}"
        for i, name in enumerate(header.columns)
    ]
    return records_df.selectExpr(
        *(f"nullif(get(fields, {i}), '')" for i in range(len(names)))
    ).toDF(*names)


def _parse_header(
    file_name: str, line: str | None, declared_refs: list[Row] | None = None
) -> Header:
    table = file_name.removesuffix(SUFFIX)
    columns = next(
        csv.reader(
            [line or ""],
            delimiter=DIALECT.separator,
            quotechar=DIALECT.quote,
            escapechar=DIALECT.escape,
        )
    )
    if declared_refs is None:
        return Header(table, columns)
    complete_refs = (
        ref for ref in declared_refs if ref is not None and None not in tuple(ref)
    )
    foreign_keys = [
        ForeignKey(f"{table}.{ref.column_name}", f"{ref.ref_table}.{ref.ref_column}")
        for ref in complete_refs
    ]
    return Header(table, columns, foreign_keys)
