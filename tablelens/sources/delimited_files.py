"""Parse whole delimited files, each according to its own dialect descriptor.

Each file is one row containing ``file_bytes`` and its dialect settings. Records may span multiple lines, so
each file is parsed as a unit, and files are parsed in parallel without a shuffle. Use ``record_files`` to
read files of any size from a path.
"""

from pyspark.sql import DataFrame

from tablelens.functions.delimited import Syntax, try_decode
from tablelens.relational import with_computed

SYNTAX = Syntax(
    "sep_char",
    "quote_char",
    "escape_char",
    "strict_quotes",
    "skip_leading_space",
    "patterns",
)


def find_unreadable_files(
    files_df: DataFrame, records_df: DataFrame, key: str
) -> DataFrame:
    """Return the original rows of the files that ``read_records`` failed to parse, with a ``problem`` column."""
    errors_df = records_df.where("width IS NULL").selectExpr(
        key, "file_bytes", "verdict AS problem"
    )
    return (
        files_df.drop("file_bytes")
        .join(errors_df, key)
        .select(*files_df.columns, "problem")
    )


def explode_fields(records_df: DataFrame, key: str) -> DataFrame:
    """Return ``(key, record_no, field_no, field_value)`` for data records in readable files, including ragged ones."""
    fields_df = records_df.where("verdict IN ('kept', 'ragged')").selectExpr(
        key, "record_no", "posexplode(fields)"
    )
    return fields_df.selectExpr(
        key, "record_no", "pos + 1 AS field_no", "col AS field_value"
    )


def read_records(files_df: DataFrame, key: str) -> DataFrame:
    """Return ``(key, record_no, verdict, fields, width, file_bytes)`` for every record, including headers.

    ``verdict`` is ``header``, ``kept`` or ``ragged``. A record is ``ragged`` if ``skip_ragged`` is set and its
    field count differs from ``width``, the field count of the first record. A file with no records yields
    one row with the verdict ``empty``; an unreadable file yields one row with its error code and raw bytes.
    """
    parse_expr = f"transform(records, record -> {SYNTAX.values('record')})"
    parsed_df = _split_and_validate(files_df).selectExpr(
        "*", f"IF(problem IS NULL, {parse_expr}, NULL) AS parsed"
    )
    per_file_df = parsed_df.selectExpr(
        key,
        "has_header",
        "skip_ragged",
        "problem",
        "parsed",
        "IF(problem IS NULL, coalesce(array_size(get(parsed, 0)), 0), NULL) AS width",
        "IF(problem IS NULL, NULL, file_bytes) AS file_bytes",
    )
    verdict_expr = """CASE
        WHEN problem IS NOT NULL THEN problem
        WHEN place IS NULL THEN 'empty'
        WHEN has_header AND place = 0 THEN 'header'
        WHEN skip_ragged AND size(fields) != width THEN 'ragged'
        ELSE 'kept'
    END"""
    return per_file_df.selectExpr(
        "*", "posexplode_outer(parsed) AS (place, fields)"
    ).selectExpr(
        key,
        "place + 1L - int(has_header) AS record_no",
        f"{verdict_expr} AS verdict",
        "fields",
        "width",
        "file_bytes",
    )


def _split_and_validate(files_df: DataFrame) -> DataFrame:
    """Add ``records`` (the raw text of each record) and ``problem`` (an error code, or null for a readable file)."""
    decoded_df = with_computed(
        files_df,
        text=try_decode("file_bytes", "charset_name"),
        patterns=SYNTAX.all_patterns(),
    )
    split_df = with_computed(
        decoded_df,
        records=f"IF({SYNTAX.closes_quotes('text')}, {SYNTAX.records('text')}, NULL)",
    )
    error_expr = f"""CASE
        WHEN file_bytes IS NULL THEN 'no_file'
        WHEN text IS NULL THEN 'bad_encoding'
        WHEN records IS NULL THEN 'open_quote'
        WHEN NOT forall(records, record -> {SYNTAX.is_well_formed("record")}) THEN 'stray_quote'
    END"""
    return with_computed(split_df, problem=error_expr)
