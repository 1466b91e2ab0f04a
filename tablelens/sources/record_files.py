"""Read records from delimited files of any size, including records with line breaks inside quoted fields.

A task that starts mid-file cannot know whether it is inside quotes. Each block of lines is therefore parsed
speculatively for both initial quote states, recording the final state and the number of records started for each.
These summaries, one row per block, determine each block's actual initial state and its line and record offsets. A
second pass moves every line to the block where its record starts, which is the only shuffle of the text.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tablelens.functions.delimited import Dialect
from tablelens.relational import (
    aggregate,
    broadcast_if_small,
    lookup_join,
    with_computed,
)
from tablelens.sources.line_files import scan_lines, strip_carriage_return
from tablelens.sources.workspace import materialize, materialize_with_metrics

# Maximum lines per block. Dividing splits into blocks keeps window partitions small and tasks balanced.
BLOCK_LINES = 4_000
# First records may be wide, so this many bytes count as one row toward the broadcast threshold.
BROADCAST_ROW_BYTES = 100

_SPLIT = ("file_path", "split_start")
_BLOCK = (*_SPLIT, "block_no")
_IN_SPLIT = "PARTITION BY file_path, split_start ORDER BY record_id"
_IN_BLOCK = "PARTITION BY file_path, split_start, block_no ORDER BY record_id"
_IN_FILE = "PARTITION BY file_path ORDER BY split_start"
_BLOCKS_IN_FILE = f"{_IN_FILE}, block_no"
_EARLIER = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def read_delimited(
    spark: SparkSession, path: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Read the data records at a path as ``(file_path, record_no, start_line, fields, column_names)``.

    Column names come from each file's first non-blank record, or are null if the dialect has no header. An
    unreadable file fails the job.
    """
    syntax = dialect.syntax
    fields_expr = f"""CASE
        WHEN line_text IS NULL THEN raise_error(concat(file_path, ' is unreadable: bad_encoding'))
        WHEN NOT {syntax.is_well_formed("line_text")} THEN raise_error(concat(file_path, ' is unreadable: stray_quote'))
        ELSE {syntax.values("line_text")}
    END"""
    is_first = f"record_no = {int(not dialect.has_header)}"
    with fixed_splits(spark):
        records_df = assemble_records(scan_lines(spark.read, path, dialect), dialect)
        records_df, first_record_bytes = materialize_with_metrics(
            records_df.selectExpr(
                "file_path", "record_no", "start_line", f"{fields_expr} AS fields"
            ),
            f"sum(IF({is_first}, octet_length(concat_ws(' ', file_path, fields)) + 16 * size(fields), 0))",
        )
    first_records_df = records_df.where(is_first).selectExpr(
        "file_path", "fields AS first"
    )
    first_records_df = broadcast_if_small(
        first_records_df, (first_record_bytes or 0) // BROADCAST_ROW_BYTES
    )
    data_df = lookup_join(
        records_df.where("record_no > 0"), first_records_df, ["file_path"]
    )
    filtered_df = (
        data_df.where("size(fields) = size(first)") if dialect.skip_ragged else data_df
    )
    return filtered_df.selectExpr(
        *records_df.columns, f"IF({dialect.has_header}, first, NULL) AS column_names"
    )


def assemble_records(
    lines: DataFrame, dialect: Dialect, forgiving: bool = False
) -> DataFrame:
    """Assemble scanned lines into records with ``line_text``, ``file_path``, ``record_no`` and ``start_line``.

    The header is record 0. Blank lines before it are skipped, as are empty lines between records. ``split_start``,
    ``line_in_split`` and the unique ``record_id`` refer to a record's first line. A file that ends inside quotes
    raises ``ValueError``. With ``forgiving``, a line is continued only if later lines complete a well-formed
    record, so an unclosed quote invalidates only its own line. Without it, ``lines`` is scanned twice, during this
    call and when the result is evaluated; run both scans within ``fixed_splits``.
    """
    lines = lines.selectExpr("*", "monotonically_increasing_id() AS record_id")
    transitions_df = (
        _with_lenient_quote_transitions(lines, dialect)
        if forgiving
        else _with_quote_transitions(lines, dialect)
    )
    transitions_df = transitions_df.selectExpr(
        "*", f"record_id div {BLOCK_LINES} AS block_no"
    )
    blocks_df, unclosed_quote_path = materialize_with_metrics(
        _resolve_block_boundaries(transitions_df, dialect),
        "max(IF(is_unclosed, file_path, NULL))",
    )
    if unclosed_quote_path:
        raise ValueError(f"{unclosed_quote_path} is unreadable: open_quote")

    # Key lines by the record offset of the block where their record starts, so each partition starts outside quotes.
    records_before = """CASE
        WHEN record_id >= first_own_id AND record_id <= last_id THEN records_before
        WHEN record_id BETWEEN first_id AND last_id THEN continued_before
        ELSE raise_error(concat(file_path, ' changed or was split differently between two scans'))
    END"""
    assigned_df = transitions_df.join(blocks_df, list(_BLOCK), "left").selectExpr(
        *transitions_df.columns,
        "lines_before + record_id - first_id + 1 AS line_no",
        "int(record_id - split_first_id + 1) AS line_in_split",
        f"{records_before} AS records_before",
    )
    window = "PARTITION BY file_path, records_before ORDER BY line_no"
    numbered_df = _with_quote_states(assigned_df, window).selectExpr(
        "*",
        f"records_before + count_if(state_0 = 0 AND NOT is_empty) OVER ({window}) AS record_no",
    )
    record_lines_df = numbered_df.where(
        f"(state_0 = 1 OR NOT is_empty) AND record_no >= {int(not dialect.has_header)}"
    )
    # Aggregate the position columns separately so that unused ones are pruned before the shuffle.
    position_columns = ("split_start", "line_in_split", "record_id")
    grouped_df = aggregate(
        record_lines_df,
        ["file_path", "records_before", "record_no"],
        "min(line_no) AS start_line",
        *(f"min_by({column}, line_no) AS {column}" for column in position_columns),
        "sort_array(collect_list(struct(line_no, line))) AS pieces",
    )
    records_df = with_computed(
        grouped_df,
        text=r"IF(exists(pieces, p -> p.line IS NULL), NULL, array_join(pieces.line, '\n'))",
    )
    return records_df.selectExpr(
        "file_path",
        "record_no",
        "start_line",
        *position_columns,
        f"{strip_carriage_return('text')} AS line_text",
    )


@contextmanager
def fixed_splits(spark: SparkSession) -> Iterator[None]:
    """Keep file splits deterministic within this context, even if executors are added or removed."""
    config_key = "spark.sql.files.minPartitionNum"
    if spark.conf.get(config_key, None) or spark.conf.get(
        "spark.sql.leafNodeDefaultParallelism", None
    ):
        yield
        return
    spark.conf.set(config_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(config_key)


def _with_quote_transitions(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Add ``after_0`` and ``after_1``: the quote state after a line that starts outside (0) or inside (1) quotes."""
    syntax = dialect.syntax
    continuation = f"concat({syntax.quote}, ' ', line)"
    return _with_line_flags(
        lines,
        f"IF(contains(line, {syntax.quote}), int(NOT {syntax.closes_quotes('line')}), 0) AS after_0",
        f"IF(contains(line, {syntax.quote}), int(NOT {syntax.closes_quotes(continuation)}), 1) AS after_1",
    )


def _with_lenient_quote_transitions(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Add quote transitions like ``_with_quote_transitions``, but tolerate malformed quoting.

    A quote stays open only if its field is well-formed and a later line completes a valid record.
    """
    syntax = dialect.syntax
    continuation = f"concat({syntax.quote}, ' ', {strip_carriage_return('line')})"

    def ends_in_quoted_field(text_expr: str) -> str:
        return syntax.is_well_formed(f"concat({text_expr}, ' ', {syntax.quote})")

    flagged_df = _with_line_flags(
        lines,
        f"contains(line, {syntax.quote}) AND {ends_in_quoted_field('line')} AS opens",
        f"IF({ends_in_quoted_field(continuation)}, NULL, coalesce({syntax.is_well_formed(continuation)}, false)) AS ends_well",
    )
    # Materialize so that line IDs stay stable and passes that need only the flags do not read the text.
    materialized_df = materialize(flagged_df)
    endings_df = aggregate(
        materialized_df,
        _SPLIT,
        "min_by(ends_well, nvl2(ends_well, record_id, NULL)) AS ends_well",
    )
    lookahead_df = endings_df.selectExpr(
        *_SPLIT,
        f"last(ends_well, true) OVER ({_IN_FILE} DESC {_EARLIER}) AS ends_well_later",
    )
    has_valid_ending = f"coalesce(last(ends_well, true) OVER ({_IN_SPLIT} DESC {_EARLIER}), ends_well_later)"
    return materialized_df.join(lookahead_df, list(_SPLIT)).selectExpr(
        "*",
        f"IF(opens AND {has_valid_ending}, 1, 0) AS after_0",
        "int(ends_well IS NULL) AS after_1",
    )


def _with_line_flags(lines: DataFrame, *flag_exprs: str) -> DataFrame:
    line_expr = strip_carriage_return("line")
    return lines.selectExpr(
        "*",
        f"{line_expr} <=> '' AS is_empty",
        f"trim({line_expr}) <=> '' AS is_blank",
        *flag_exprs,
    )


def _with_quote_states(transitions_df: DataFrame, window: str) -> DataFrame:
    """Add ``state_0`` and ``state_1``: the quote state before each row if the first starts outside (0) or inside (1).

    A transition preserves the state, flips it or resets it to a fixed value. The state is therefore the parity
    of the flips since the last reset.
    """
    flips_df = transitions_df.selectExpr(
        "*", f"sum(after_0) OVER ({window}) - after_0 AS n_flips"
    )
    last_reset = (
        f"last(IF(after_0 = after_1, n_flips, NULL), true) OVER ({window} {_EARLIER})"
    )
    return flips_df.selectExpr(
        "*",
        *(f"(n_flips + coalesce({last_reset}, {s})) % 2 AS state_{s}" for s in (0, 1)),
    )


def _resolve_block_boundaries(transitions_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Return each block's line ID range and the number of lines and data records that precede it.

    Lines before ``first_own_id`` continue a record from the block whose record offset is ``continued_before``.
    """
    states_df = _with_quote_states(transitions_df, _IN_BLOCK).selectExpr(
        "*",
        *(
            f"count_if(state_{s} = 0 AND NOT is_empty) OVER ({_IN_BLOCK}) AS n_records_{s}"
            for s in (0, 1)
        ),
    )
    summaries_df = aggregate(
        states_df,
        _BLOCK,
        "min(record_id) AS first_id",
        "max(record_id) AS last_id",
        "min(IF(state_1 = 0, record_id, NULL)) AS first_outside_id",
        "min(IF(is_blank, NULL, n_records_0)) AS first_filled",
        *(f"max(n_records_{s}) AS n_records_{s}" for s in (0, 1)),
        *(
            f"max_by(IF(state_{s} = 0, after_0, after_1), record_id) AS after_{s}"
            for s in (0, 1)
        ),
    )
    offsets_df = _with_quote_states(summaries_df, _BLOCKS_IN_FILE).selectExpr(
        "*",
        "IF(state_0 = 0, first_id, first_outside_id) AS first_own_id",
        f"{_sum_before('last_id - first_id + 1')} AS lines_before",
        f"{_sum_before('IF(state_0 = 0, n_records_0, n_records_1)')} AS records_before",
    )
    header_offset = (
        "min(records_before + first_filled) OVER (PARTITION BY file_path)"
        if dialect.has_header
        else "0"
    )
    continuation_offset = f"last(nvl2(first_own_id, records_before, NULL), true) OVER ({_BLOCKS_IN_FILE} {_EARLIER})"
    is_last = f"lead(block_no) OVER ({_BLOCKS_IN_FILE}) IS NULL"
    return offsets_df.selectExpr(
        *_BLOCK,
        "first_id",
        "first_own_id",
        "last_id",
        f"min(first_id) OVER (PARTITION BY {', '.join(_SPLIT)}) AS split_first_id",
        "lines_before",
        f"records_before - {header_offset} AS records_before",
        f"{continuation_offset} - {header_offset} AS continued_before",
        f"IF(state_0 = 0, after_0, after_1) = 1 AND {is_last} AS is_unclosed",
    )


def _sum_before(count_expr: str) -> str:
    return f"coalesce(sum({count_expr}) OVER ({_BLOCKS_IN_FILE} {_EARLIER}), 0)"
