"""Jobs that ingest digest puzzles, size their search space and solve them."""

from pyspark.sql import DataFrame, SparkSession

from tablelens.functions.delimited import Dialect
from tablelens.functions.sql import earlier_than
from tablelens.operators import keyspace, recovery
from tablelens.operators.puzzle_stores import (
    LatestPuzzleStore,
    HintTable,
    SolutionStore,
)
from tablelens.operators.puzzles import RECORD_FIELDS, with_hint_budgets, parse_records
from tablelens.plans import DEFAULT_CUTOFF
from tablelens.plans.inputs import write_puzzle_files
from tablelens.relational import aggregate, union_all
from tablelens.sources.line_files import parse_escaped_records, scan_lines
from tablelens.sources.record_files import assemble_records
from tablelens.sources.tables import read_table, read_tables
from tablelens.sources.workspace import (
    new_folder_path,
    temporary_tables,
    write_partitioned_tables,
    write_table,
)

# SQL expression that formats the report line for a solved puzzle.
REPORT_LINE = "concat('ID: ', puzzle_id, ' | Password: ', plaintext)"

NAME_COLUMNS = {"customer": "c_name", "supplier": "s_name", "part": "p_name"}

_RECORD_ROUTE = "IF(verdict = 'ok', 'puzzles', 'quarantine')"


def recover_files(
    spark: SparkSession,
    path: str,
    dialect: Dialect = Dialect(),
    out_dir: str | None = None,
) -> DataFrame:
    """Solve the puzzle files at ``path`` and write the parsed records, the results and a report sorted by ID.

    Quoted fields may contain line breaks. An unterminated quote invalidates only its own line.
    """
    with temporary_tables(spark):
        records = assemble_records(
            scan_lines(spark.read, path, dialect), dialect, forgiving=True
        )
        return _recover(
            records.where("record_no > 0"),
            dialect,
            out_dir or new_folder_path(spark, "recovery"),
        )


def puzzle_file_recovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the puzzle lines to files, recover each digest's plaintext and write the report."""
    out_dir = out_dir or new_folder_path(spark, "recovery")
    dialect = Dialect()
    lines = scan_lines(
        spark.read, write_puzzle_files(spark, data_dir, f"{out_dir}/files"), dialect
    )
    return _recover(parse_escaped_records(lines, dialect), dialect, out_dir)


def _recover(raw_records: DataFrame, dialect: Dialect, out_dir: str) -> DataFrame:
    records = write_partitioned_tables(
        parse_records(raw_records, dialect), f"{out_dir}/records", _RECORD_ROUTE
    )
    with temporary_tables(raw_records.sparkSession):
        outcomes = recovery.solve_records(records).selectExpr(
            "*", f"{REPORT_LINE} AS report_line"
        )
        results = write_table(outcomes, f"{out_dir}/results")
    report = results.where("status = 'solved'").orderBy("puzzle_id", "record_id")
    report.select("report_line").write.text(f"{out_dir}/report")
    return results.drop("record_id")


def recover_plaintexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve all queued puzzles in a single batch."""
    return recovery.solve(_read_queue(spark, data_dir)).select(
        "puzzle_id", "status", "plaintext"
    )


def puzzle_recovery_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Solve the puzzles queued before the cutoff, then resume on the full queue, skipping those already processed."""
    solutions = SolutionStore(spark, out_dir or new_folder_path(spark, "solutions"))
    solutions.finish(1, _read_queue(spark, data_dir, earlier_than("queued_at", cutoff)))
    solutions.finish(2, _read_queue(spark, data_dir))
    return solutions.table.read()


def recover_without_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve puzzles for which brute-forcing the full alphabet is cheaper than decoding a hint."""
    return recovery.solve_without_hints(_read_queue(spark, data_dir)).select(
        "puzzle_id", "status", "plaintext"
    )


def recovery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count queued puzzles and rows by status: solved, not found, too large or invalid."""
    queue = _read_queue(spark, data_dir)
    outcomes = recovery.solve(queue).join(
        queue.groupBy("puzzle_id").count(), "puzzle_id"
    )
    return aggregate(
        outcomes, ["status"], "count(*) AS n_puzzles", "sum(count) AS n_rows"
    )


def puzzle_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse and validate puzzle records, and route each to the clean or quarantine table."""
    records = write_partitioned_tables(
        _read_records(spark, data_dir),
        out_dir or new_folder_path(spark, "puzzle-records"),
        _RECORD_ROUTE,
    )
    return records.selectExpr(
        "line_id", "verdict", *RECORD_FIELDS, "array_join(hints, ',') AS hint_list"
    )


def puzzle_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Upsert resent and revised records in two loads, keeping the latest record per puzzle ID."""
    puzzle_store = LatestPuzzleStore(
        spark, out_dir or new_folder_path(spark, "current-puzzles")
    )
    records = _read_records(spark, data_dir)
    before_cutoff = earlier_than("arrived_at", cutoff)
    puzzle_store.merge(1, records.where(before_cutoff))
    puzzle_store.merge(2, records.where(f"NOT {before_cutoff}"))
    return puzzle_store.table.read().select(
        "puzzle_id", "line_id", "alphabet", "word_length", "digest", "n_records"
    )


def hint_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of hints worth decoding and the remaining keyspace size for each puzzle."""
    budgets = with_hint_budgets(_read_queue(spark, data_dir))
    return budgets.select(
        "puzzle_id", "n_hints", "threshold", "budget", "keyspace"
    ).distinct()


def decode_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each hint into its permutation and the letter it excludes."""
    return recovery.decode_hints(_read_queue(spark, data_dir))


def reduce_alphabet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the letters excluded by hints from each alphabet, and count the unmatched hints."""
    reduced = recovery.reduce_alphabets(
        _read_queue(spark, data_dir, recovery.IS_DECODABLE)
    )
    return reduced.select(
        "puzzle_id", "letters_left", "n_hints", "n_unmatched", "n_excluded"
    )


def permutation_space(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a lookup table of every possible hint for the alphabets in use."""
    hints = recovery.possible_hints(
        recovery.filter_decodable(_read_queue(spark, data_dir))
    )
    return write_table(hints.rows, out_dir or new_folder_path(spark, "hint-space"))


def word_space(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all candidate words remaining after applying the hints, with their digests."""
    with temporary_tables(spark):
        candidates = recovery.build_word_candidates(
            recovery.build_search_targets(_read_queue(spark, data_dir))
        )
        return write_table(
            candidates.rows, out_dir or new_folder_path(spark, "word-space")
        )


def match_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each digest against the candidates of all puzzles, which can solve puzzles with incorrect hints."""
    return recovery.match_digests(_read_queue(spark, data_dir))


def hint_table_reuse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Decode two loads using a persisted hint table, appending only new alphabets, and return usage statistics."""
    hint_table = HintTable(spark, out_dir or new_folder_path(spark, "hint-table"))
    before_cutoff = earlier_than("queued_at", cutoff)
    decoded = []
    for load_id, condition in enumerate(
        (before_cutoff, f"NOT {before_cutoff}"), start=1
    ):
        puzzles = _read_queue(spark, data_dir, condition)
        hint_table.extend(load_id, puzzles)
        decoded.append(hint_table.decode(puzzles))

    entries = hint_table.table.read_loads(hint_table.table.loads())
    entry_counts = aggregate(
        entries, ["letters"], "int(min(load)) AS added_in", "count(*) AS n_stored"
    )
    puzzle_counts = aggregate(
        recovery.filter_decodable(_read_queue(spark, data_dir)),
        ["letters"],
        "count(DISTINCT puzzle_id) AS n_puzzles",
    )
    hit_counts = aggregate(union_all(decoded), ["letters"], "count(*) AS n_decoded")
    return (
        entry_counts.join(puzzle_counts, "letters")
        .join(hit_counts, "letters", "left")
        .fillna({"n_decoded": 0})
    )


def digest_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a lookup table mapping SHA-256 digests to customer, supplier and part names."""
    tables = read_tables(spark, data_dir, list(NAME_COLUMNS))
    names = union_all(
        tables[table].selectExpr(f"{column} AS name")
        for table, column in NAME_COLUMNS.items()
    )
    return write_table(
        keyspace.digest_lookup(names, "name"),
        out_dir or new_folder_path(spark, "digests"),
    )


def _read_queue(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> DataFrame:
    queued = read_table(spark, data_dir, "puzzles").where(condition)
    return queued.select("puzzle_id", "alphabet", "word_length", "digest", "hints")


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_records(
        read_table(spark, data_dir, "puzzle_lines", spread=True).where(
            "line_no > 0 AND line_text != ''"
        )
    )
