"""Read and write text files in parallel across tasks.

A file of any size is written as a ``file=<encoded name>`` folder of part files, each containing the header
followed by one range of lines. Files are read split by split and never collected in one place.
"""

from urllib.parse import unquote_plus

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from tablelens.functions.delimited import Dialect
from tablelens.functions.sql import literal
from tablelens.relational import lookup_join

FOLDER_PREFIX = "file="
# Escape sequences for storing a multiline record on one line. The escape character must come first.
LINE_ESCAPES = {"%": "%25", "\r": "%0D", "\n": "%0A"}

# The low 33 bits of this ID hold the row number within the partition.
_IS_FIRST_OF_TASK = f"(monotonically_increasing_id() & {2**33 - 1}) = 0"


def write_line_files(headers_df: DataFrame, lines_df: DataFrame, folder: str) -> None:
    """Write part files from ``(file_id, file_name, header)`` and ``(file_id, line_no, line_text)``.

    Any file name is supported, including names that Spark would treat as hidden or Hadoop would reject.
    Lines with an unknown ``file_id`` are dropped.
    """
    files_df = headers_df.selectExpr(
        "file_id", "replace(url_encode(file_name), '%', '~') AS file", "header"
    )
    body_df = lookup_join(lines_df, files_df, ["file_id"]).select(
        "file", "header", "line_no", "line_text"
    )
    partitioned_df = body_df.unionByName(
        files_df.drop("file_id"), allowMissingColumns=True
    ).repartitionByRange("file", "line_no")
    sorted_df = partitioned_df.sortWithinPartitions("file", "line_no").selectExpr(
        "*", f"{_IS_FIRST_OF_TASK} AS opens_part"
    )
    text_expr = r"""CASE
        WHEN line_no IS NULL THEN header
        WHEN opens_part THEN concat(header, '\n', coalesce(line_text, ''))
        ELSE line_text
    END"""
    sorted_df.selectExpr("file", f"{text_expr} AS text").write.partitionBy("file").text(
        folder
    )


def decode_file_name(folder_name: str) -> str:
    """Decode the file name from a part-file folder's name. Names written by other programs are returned unchanged."""
    if not folder_name.startswith(FOLDER_PREFIX):
        return folder_name
    return unquote_plus(folder_name.removeprefix(FOLDER_PREFIX).replace("~", "%"))


def escape_line(text_expr: str) -> str:
    """Return SQL that escapes text to fit on one line. ``parse_escaped_records`` restores it losslessly."""
    for character, escape_sequence in LINE_ESCAPES.items():
        text_expr = f"replace({text_expr}, {literal(character)}, '{escape_sequence}')"
    return text_expr


def strip_carriage_return(line_expr: str) -> str:
    """Return SQL that strips the trailing CR left by a CRLF line ending."""
    return rf"IF(endswith({line_expr}, '\r'), left({line_expr}, length({line_expr}) - 1), {line_expr})"


def scan_lines(
    reader: DataFrameReader | DataStreamReader, path: str, dialect: Dialect
) -> DataFrame:
    """Read ``(file_path, split_start, line)`` from a file, or from all files under a folder.

    Lines are split on LF and keep any trailing CR. A line is null if its bytes are invalid in the charset.
    """
    raw_df = reader.options(
        encoding=dialect.charset, lineSep="\n", recursiveFileLookup=True
    ).text(path)
    line_expr = f"{dialect.decoded('binary(value)')} AS line"
    return raw_df.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start AS split_start", line_expr
    )


def parse_escaped_records(lines_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Return ``(file_path, split_start, line_in_split, record_id, line_text)`` for files with one record per line.

    Reverses ``escape_line`` and drops headers and empty lines. Spark's CSV reader would also drop space-only
    lines, which must be reported as bad records.
    """
    text_expr = "line"
    for character, escape_sequence in reversed(LINE_ESCAPES.items()):
        text_expr = f"replace({text_expr}, '{escape_sequence}', {literal(character)})"
    numbered_df = lines_df.selectExpr(
        "*", "monotonically_increasing_id() AS record_id"
    ).selectExpr(
        "* EXCEPT (line)",
        "row_number() OVER (PARTITION BY file_path, split_start ORDER BY record_id) AS line_in_split",
        f"{text_expr} AS line_text",
    )
    is_header = f"{dialect.has_header} AND split_start = 0 AND line_in_split = 1"
    return numbered_df.where(f"NOT ({is_header}) AND NOT line_text <=> ''")
