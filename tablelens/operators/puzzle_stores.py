"""Puzzle state that is persisted across runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablelens.operators import recovery
from tablelens.operators.keyspace import N_ORDERINGS, hint_space
from tablelens.operators.puzzles import N_HINTS
from tablelens.relational import aggregate
from tablelens.sources.stores import AppendTable, KeyedTable
from tablelens.sources.workspace import materialize_with_metrics, temporary_tables

# Alphabets with at least MIN_SHELVED_LETTERS letters are hashed into N_SHELVES partitions; smaller ones share another.
MIN_SHELVED_LETTERS = 9
N_SHELVES = 1024
_SHELF = (
    f"IF(length(letters) < {MIN_SHELVED_LETTERS}, -1, pmod(hash(letters), {N_SHELVES}))"
)
_PARTITION = "concat(load, '/', shelf)"


class SolutionStore:
    """Append-only store of puzzle results from completed runs."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = AppendTable(
            spark, path, "puzzle_id BIGINT, status STRING, plaintext STRING, run_no INT"
        )

    def finish(self, run_no: int, queue: DataFrame) -> None:
        """Solve the queued puzzles that have no stored result. Each run's results are written atomically."""
        if self.table.has(run_no):
            return
        with temporary_tables(self.spark):
            pending, n_pending = materialize_with_metrics(
                queue.join(self.table.read(), "puzzle_id", "left_anti"), "count(*)"
            )
            if n_pending:
                self.table.append(
                    run_no,
                    recovery.solve(pending).selectExpr("*", f"{run_no} AS run_no"),
                )


class HintTable:
    """Lookup table of all possible hints for the alphabets seen so far, so each alphabet is hashed only once.

    Hints are partitioned by load and by alphabet. ``alphabets`` maps each alphabet to its load.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        schema = "letters STRING, hint_text STRING, excluded_letter STRING, hint_digest STRING, shelf INT"
        self.table = AppendTable(spark, f"{path}/hints", schema, partition_by="shelf")
        self.alphabets = AppendTable(spark, f"{path}/alphabets", "letters STRING")

    def extend(self, load_id: int, puzzles: DataFrame) -> None:
        """Generate and append hints for the puzzle alphabets that are not stored yet."""
        if self.alphabets.has(load_id):
            return
        required_alphabets = (
            recovery.filter_decodable(puzzles).select("letters").distinct()
        )
        with temporary_tables(self.spark):
            new_alphabets = required_alphabets.join(
                self.alphabets.read(), "letters", "left_anti"
            )
            new_alphabets, n_hints = materialize_with_metrics(
                new_alphabets, f"sum({N_ORDERINGS})"
            )
            if n_hints:
                self.table.append(
                    load_id,
                    hint_space(new_alphabets, n_hints).selectExpr(
                        "*", f"{_SHELF} AS shelf"
                    ),
                )
                self.alphabets.append(load_id, new_alphabets)

    def possible_hints(self, decodable: DataFrame) -> recovery.Candidates:
        """Return the stored hints for the ``letters`` of decodable puzzles, using partition pruning.

        Each partition's row count is derived from its alphabets, which avoids scanning the hints to count them.
        """
        stored_alphabets = self.alphabets.read_loads(self.alphabets.loads())
        required_alphabets = decodable.selectExpr("letters", f"{N_HINTS} AS n_sought")
        all_alphabets = required_alphabets.unionByName(
            stored_alphabets, allowMissingColumns=True
        )
        alphabet_loads = aggregate(
            all_alphabets, ["letters"], "max(load) AS load", "sum(n_sought) AS n_sought"
        )
        partitions = aggregate(
            alphabet_loads.selectExpr("*", f"{_SHELF} AS shelf"),
            ["load", f"{_PARTITION} AS name"],
            f"sum({N_ORDERINGS}) AS n_rows",
            "sum(n_sought) AS n_sought",
        )
        requested = partitions.where("n_sought > 0").collect()
        available = [partition for partition in requested if partition.load is not None]
        hints = self.table.read_loads(
            sorted({partition.load for partition in available})
        )
        return recovery.Candidates(
            hints.where(
                expr(_PARTITION).isin([partition.name for partition in available])
            ).drop("load", "shelf"),
            sum(partition.n_rows for partition in available),
            sum(partition.n_sought for partition in requested),
        )

    def decode(self, puzzles: DataFrame, key: str = "puzzle_id") -> DataFrame:
        """Look up ``(key, letters, hint_index, hint_text, excluded_letter)`` without recomputing digests."""
        decodable = recovery.filter_decodable(puzzles)
        matched = self.possible_hints(decodable).find(
            recovery.explode_hints(decodable, key), "hint_digest", ["letters"]
        )
        return matched.select(
            key, "letters", "hint_index", "hint_text", "excluded_letter"
        ).distinct()


class LatestPuzzleStore:
    """Keyed store of the latest valid record and the valid record count for each puzzle id."""

    def __init__(self, spark: SparkSession, path: str):
        # Version structs are compared field by field, so arrived_at and line_id must be their first fields.
        schema = """puzzle_id BIGINT, n_records BIGINT, arrived_at TIMESTAMP_NTZ, line_id BIGINT, player_name STRING,
            alphabet STRING, word_length INT, digest STRING, hints ARRAY<STRING>"""
        self.table = KeyedTable(spark, path, schema, ["puzzle_id"])

    def merge(self, load_id: int, records: DataFrame) -> None:
        """Upsert parsed records, keeping the latest by ``arrived_at`` and breaking ties by highest ``line_id``."""
        existing = self.table.read(before=load_id)
        version = (
            f"struct({', '.join(existing.drop('puzzle_id', 'n_records').columns)})"
        )
        updates = aggregate(
            records.where("verdict = 'ok'"),
            ["puzzle_id"],
            "count(*) AS n_new",
            f"max({version}) AS new",
        )
        merged = updates.join(
            existing.selectExpr("puzzle_id", "n_records", f"{version} AS old"),
            "puzzle_id",
            "left",
        )
        latest = "inline(array(greatest(new, old)))"
        self.table.upsert(
            load_id,
            merged.selectExpr(
                "puzzle_id", "n_new + coalesce(n_records, 0) AS n_records", latest
            ),
        )
