"""Input readers and staging helpers shared by several jobs."""

from pyspark.sql import DataFrame, SparkSession

from tablelens.operators import bitmaps, chunks
from tablelens.operators.bloom import bit_set_elements
from tablelens.operators.puzzles import PUZZLE_COLUMNS
from tablelens.relational import aggregate
from tablelens.sources.csv_folder import read_ingested_tables, write_csv_folder
from tablelens.sources.line_files import escape_line, write_line_files
from tablelens.sources.tables import read_table
from tablelens.sources.text_tables import TextTables

SET_KEY = ("set_id",)


def export_tables(spark: SparkSession, data_dir: str) -> TextTables:
    """Read the CSV tables ingested into ``export_files`` and ``export_lines``."""
    lines = read_table(spark, data_dir, "export_lines", spread=True)
    return read_ingested_tables(read_table(spark, data_dir, "export_files"), lines)


def write_export_folder(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Write ``export_files`` and ``export_lines`` as CSV part files and return the folder path."""
    write_csv_folder(
        read_table(spark, data_dir, "export_files"),
        read_table(spark, data_dir, "export_lines"),
        folder,
    )
    return folder


def write_puzzle_files(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Write ``puzzle_lines`` as part files, adding a default header where missing, and return the folder path.

    Records are escaped because they may contain line breaks and unclosed quotes, which are ambiguous in plain CSV.
    """
    lines = read_table(spark, data_dir, "puzzle_lines").where("line_no >= 0")
    lines = lines.selectExpr(
        "file_name AS file_id", "line_no", f"{escape_line('line_text')} AS line_text"
    )
    header_expr = "get(collect_list(line_text) FILTER (WHERE line_no = 0), 0)"
    headers = aggregate(
        lines,
        ["file_id"],
        f"coalesce({header_expr}, '{';'.join(PUZZLE_COLUMNS)}') AS header",
    )
    write_line_files(
        headers.selectExpr("*", "file_id AS file_name"),
        lines.where("line_no > 0"),
        folder,
    )
    return folder


def read_received_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``frames`` and decode the valid ones into chunks."""
    return chunks.valid_chunks(read_table(spark, data_dir, "frames"))


def read_set_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each set in ``bitsets``, in 64-bit words."""
    return bitmaps.sized(read_table(spark, data_dir, "bitsets"), SET_KEY)


def read_bloom_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid ``set_blobs`` and add their fingerprints."""
    return bit_set_elements(read_table(spark, data_dir, "set_blobs", spread=True))
