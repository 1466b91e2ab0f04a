"""Incremental maintenance of inclusion dependencies without reprocessing earlier loads."""

from pyspark.sql import DataFrame, SparkSession

from tablelens.functions.sql import constant
from tablelens.operators.inclusion import AttributeSets, inclusions
from tablelens.relational import aggregate
from tablelens.sources.stores import AppendTable, KeyedTable, SnapshotTable
from tablelens.sources.text_tables import Cells
from tablelens.sources.workspace import run_concurrently, materialize, temporary_tables


class InclusionIndex:
    """A persistent inverted index from values to columns, with a value count per attribute set.

    Each load updates only the values whose attribute set changes. Inclusions are then recomputed
    from the small attribute set table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.holders = KeyedTable(
            spark,
            f"{path}/holders",
            "value STRING, column_names ARRAY<STRING>",
            ["value"],
        )
        self.sets = SnapshotTable(
            spark,
            f"{path}/attribute_sets",
            "column_names ARRAY<STRING>, n_values BIGINT",
        )
        self.inclusions = AppendTable(
            spark, f"{path}/inclusions", "dependent STRING, referenced STRING"
        )

    def merge(self, load_id: int, cells: Cells) -> None:
        """Merge a load's cells, which may include new columns, and store the resulting inclusions."""
        if self.inclusions.has(load_id):
            return
        with temporary_tables(self.spark):
            changes = materialize(self._moves(load_id, cells))
            deltas = changes.selectExpr(
                "stack(2, column_names, 1L, former_names, -1L) AS (column_names, n_values)"
            )
            counts = self.sets.read(before=load_id).union(
                deltas.where("column_names IS NOT NULL")
            )
            sets = aggregate(
                counts, ["column_names"], "sum(n_values) AS n_values"
            ).where("n_values > 0")
            run_concurrently(
                self.spark,
                lambda: self.holders.upsert(load_id, changes),
                lambda: self.sets.replace(load_id, sets),
            )
        self.inclusions.append(
            load_id, inclusions(_to_attribute_sets(self.sets.read()))
        )

    def compare(self, earlier_load: int, later_load: int) -> DataFrame:
        """Diff the inclusions of two loads, setting ``verdict`` to ``kept``, ``broken`` or ``new``."""
        status_expr = f"CASE WHEN count(*) = 2 THEN 'kept' WHEN min(load) = {earlier_load} THEN 'broken' ELSE 'new' END"
        snapshots = self.inclusions.read_loads([earlier_load, later_load])
        return aggregate(
            snapshots, ["dependent", "referenced"], f"{status_expr} AS verdict"
        )

    def _moves(self, load_id: int, cells: Cells) -> DataFrame:
        names_expr = f"transform(collect_set(column_id), id -> {cells.name_of('id')}) AS landed_in"
        incoming = aggregate(cells.filled().compact().frame, ["value"], names_expr)
        existing = self.holders.read(before=load_id).toDF("value", "former_names")
        union_expr = "sort_array(array_union(landed_in, coalesce(former_names, array()))) AS column_names"
        merged = incoming.join(existing, "value", "left").selectExpr(
            "value", "former_names", union_expr
        )
        return merged.where("NOT column_names <=> former_names")


def _to_attribute_sets(sets: DataFrame) -> AttributeSets:
    names = sorted(
        name
        for (name,) in sets.selectExpr("explode(column_names)").distinct().collect()
    )
    column_id = f"int(array_position({constant(names, 'ARRAY<STRING>')}, name) - 1)"
    return AttributeSets(
        sets.selectExpr(
            f"transform(column_names, name -> {column_id}) AS column_ids", "n_values"
        ),
        names,
    )
