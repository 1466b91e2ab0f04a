"""Jobs that read delimited files."""

from pyspark.sql import DataFrame, SparkSession

from tablelens.plans.inputs import export_tables, write_export_folder
from tablelens.relational import aggregate
from tablelens.sources import delimited_files
from tablelens.sources.csv_folder import load_csv_folder
from tablelens.sources.tables import read_table
from tablelens.sources.workspace import (
    new_folder_path,
    write_partitioned_tables,
    write_table,
)


def csv_folder_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the export as CSV files, load each into its own table and report its record counts."""
    out_dir = out_dir or new_folder_path(spark, "folder-load")
    folder = write_export_folder(spark, data_dir, f"{out_dir}/folder")
    return load_csv_folder(spark, folder, f"{out_dir}/tables", in_parts=True)


def csv_folder_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the export's non-null cells to one table, so that any value can be traced to its source columns."""
    tables = export_tables(spark, data_dir)
    with_origin = (
        tables.cells()
        .filled()
        .frame.selectExpr(f"{tables.origin_of('column_id')} AS origin", "value")
    )
    cells = with_origin.selectExpr(
        "origin.table_name", "origin.column_name", "value AS cell_value"
    )
    return write_table(cells, out_dir or new_folder_path(spark, "cells"))


def csv_dialect_read(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse uploads without ``strict_quotes`` into fields, using each upload's own CSV dialect."""
    return _read_upload_fields(spark, data_dir, out_dir, "NOT strict_quotes")


def csv_strict_quotes_read(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse uploads with ``strict_quotes`` into fields, ignoring text outside quotes."""
    return _read_upload_fields(spark, data_dir, out_dir, "strict_quotes")


def csv_skip_ragged(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid upload records, quarantine ragged records and unreadable files, and return counts per upload."""
    target_table_expr = """CASE
        WHEN verdict = 'kept' THEN 'records'
        WHEN verdict IN ('header', 'empty') THEN 'headers'
        ELSE 'quarantine'
    END"""
    records = delimited_files.read_records(
        read_table(spark, data_dir, "uploads", spread=True), "upload_id"
    )
    counts = aggregate(
        write_partitioned_tables(
            records,
            out_dir or new_folder_path(spark, "upload-records"),
            target_table_expr,
        ),
        ["upload_id", "width"],
        "count_if(verdict = 'kept') AS n_kept",
        "count_if(verdict = 'ragged') AS n_ragged",
    )
    return counts.selectExpr(
        "upload_id",
        "width IS NOT NULL AS readable",
        "width AS n_fields",
        "nvl2(width, n_kept, NULL) AS n_kept",
        "nvl2(width, n_ragged, NULL) AS n_skipped",
    )


def _read_upload_fields(
    spark: SparkSession, data_dir: str, out_dir: str | None, kind: str
) -> DataFrame:
    uploads = read_table(spark, data_dir, "uploads", spread=True).where(kind)
    out_dir = out_dir or new_folder_path(spark, "uploads")
    records = write_table(
        delimited_files.read_records(uploads, "upload_id"), f"{out_dir}/records"
    )
    write_table(
        delimited_files.find_unreadable_files(uploads, records, "upload_id"),
        f"{out_dir}/quarantine",
    )
    return delimited_files.explode_fields(records, "upload_id")
