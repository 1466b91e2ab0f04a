"""Monitor declared foreign keys for violations as a directory's CSV lines are ingested."""

from pyspark.sql import DataFrame, SparkSession

from tablelens.operators.foreign_keys import key_names, key_usage
from tablelens.sources.csv_folder import read_ingested_tables
from tablelens.sources.stores import KeyedTable
from tablelens.streaming.job import StreamJob, advance_state

_ORPHAN_KEY = ["dependent", "referenced", "orphan_value"]


class OrphanMonitor(StreamJob):
    """Maintains ``orphans``: foreign key values with no matching parent, and their occurrence counts.

    A parent may arrive any time before or after its dependents, so the state has one entry per monitored
    foreign key and distinct value. Each batch writes only new, updated or resolved orphans.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, catalog: DataFrame):
        super().__init__(spark, folder)
        self.catalog = catalog
        schema = (
            "dependent STRING, referenced STRING, orphan_value STRING, n_cells BIGINT"
        )
        self.orphans = KeyedTable(spark, f"{folder}/orphans", schema, _ORPHAN_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        tables = read_ingested_tables(self.catalog, stream_df)
        usage = key_usage(tables, tables.cells()).where("n_cells > 0")
        return usage.selectExpr(
            *key_names(tables), "value AS orphan_value", "n_cells", "has_parent"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_orphans = self.orphans.read(before=batch_id).selectExpr(
            *_ORPHAN_KEY, "true AS was_open"
        )
        updates = batch_df.join(existing_orphans, _ORPHAN_KEY, "left").where(
            "NOT has_parent OR was_open"
        )
        if not self.orphans.upsert(batch_id, updates, delete_when="has_parent"):
            advance_state(batch_df)
