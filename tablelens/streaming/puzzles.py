"""Streaming job that solves puzzles as their files arrive."""

from pyspark.sql import DataFrame, SparkSession

from tablelens.functions.delimited import Dialect
from tablelens.operators import recovery
from tablelens.operators.puzzle_stores import HintTable
from tablelens.operators.puzzles import parse_records
from tablelens.sources.line_files import parse_escaped_records
from tablelens.sources.record_files import assemble_records
from tablelens.sources.stores import AppendTable
from tablelens.sources.workspace import run_concurrently, materialize
from tablelens.streaming.job import StreamJob


class PuzzleSolver(StreamJob):
    """Solves puzzles from a ``scan_lines`` stream, writing one row to ``results`` per record, valid or not.

    Invalid records also go to ``quarantine`` with their raw text and source location. An alphabet's
    permutations are hashed into ``hints`` when it is first seen, so later batches only need a lookup. Set
    ``is_escaped`` if the files contain one escaped record per line.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dialect: Dialect = Dialect(),
        is_escaped: bool = False,
    ):
        super().__init__(spark, folder)
        self.dialect = dialect
        self.is_escaped = is_escaped
        self.hints = HintTable(spark, f"{folder}/hint_table")
        quarantine_schema = "file_path STRING, split_start BIGINT, line_in_split INT, verdict STRING, line_text STRING"
        self.results = AppendTable(
            spark,
            f"{folder}/results",
            "puzzle_id BIGINT, status STRING, plaintext STRING",
        )
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", quarantine_schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.is_escaped:
            raw_records = parse_escaped_records(batch_df, self.dialect)
        else:
            raw_records = assemble_records(
                batch_df, self.dialect, forgiving=True
            ).where("record_no > 0")
        records = materialize(parse_records(raw_records, self.dialect))
        self.hints.extend(batch_id, records.where("size(hints) > 0"))
        run_concurrently(
            self.spark,
            lambda: self.results.append(
                batch_id, recovery.solve_records(records, self.hints.possible_hints)
            ),
            lambda: self.quarantine.append(batch_id, records.where("verdict != 'ok'")),
        )
