"""Incrementally loaded Parquet tables.

Each load is staged in a hidden folder and committed atomically by renaming it to ``load=<id>``. Writes are
idempotent: repeating a load ID is a no-op, and ``read(before=n)`` returns the table as it was before the latest
load ``n``. A job that maintains several tables can therefore be interrupted at any point and safely rerun.

Like Spark checkpoints, this requires a single writer per table and a file system with atomic renames.
"""

from collections.abc import Callable, Collection, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from tablelens.sources import files
from tablelens.sources.tables import literal_table
from tablelens.sources.workspace import materialize, parquet_writer

_LOAD_PREFIX = "load="


class AppendTable:
    """An append-only table whose folder can be read by any Parquet reader.

    ``partition_by``, if set, must be the last column and enables partition pruning for filters on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self._removers: dict[int, Callable[[], None]] = {}

    @cached_property
    def columns(self) -> list[str]:
        """The table's column names."""
        return StructType.fromDDL(self.schema).names

    def has(self, load_id: int) -> bool:
        """Return whether a load has been committed."""
        return files.exists(self.spark, self._folder(load_id))

    def loads(self, before: int | None = None) -> list[int]:
        """Return the committed load IDs in ascending order."""
        names = (entry.name for entry in files.list_folder(self.spark, self.path))
        load_ids = (
            int(name.removeprefix(_LOAD_PREFIX))
            for name in names
            if name.startswith(_LOAD_PREFIX)
        )
        return sorted(
            load_id for load_id in load_ids if before is None or load_id < before
        )

    def append(self, load_id: int, df: DataFrame) -> bool:
        """Append a load. Return False without evaluating ``df`` if the load is already committed."""
        write = partial(
            parquet_writer(df.selectExpr(*self.columns)).save,
            partitionBy=self.partition_by,
        )
        delete_load = files.write_once(self.spark, self._folder(load_id), write)
        if delete_load:
            self._removers[load_id] = delete_load
        return delete_load is not None

    def read_loads(self, load_ids: Sequence[int]) -> DataFrame:
        """Read the given loads, with each row's load ID in the ``load`` column."""
        schema = f"{self.schema}, load BIGINT"
        if not load_ids:
            return literal_table(self.spark, [], schema)
        folders = (files.escape_glob(self._folder(load_id)) for load_id in load_ids)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed loads, or only those earlier than ``before``."""
        return self.read_loads(self.loads(before)).drop("load")

    def discard_own_loads(self, before: int, keep: Collection[int] = ()) -> None:
        """Delete earlier loads written by this instance. Loads from other runs are never deleted."""
        for load_id in [
            load_id
            for load_id in self._removers
            if load_id < before and load_id not in keep
        ]:
            self._removers.pop(load_id)()

    def _folder(self, load_id: int) -> str:
        return f"{self.path}/{_LOAD_PREFIX}{load_id}"


class SnapshotTable:
    """A table where each load writes a full snapshot. Load IDs must be increasing."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._versions = AppendTable(spark, path, schema)

    def has(self, load_id: int) -> bool:
        """Return whether this load or a later one has been committed."""
        return any(version >= load_id for version in self._versions.loads())

    def replace(self, load_id: int, df: DataFrame) -> None:
        """Write a new snapshot, retaining the previous one in case the load is retried."""
        previous_id = max(self._versions.loads(), default=load_id - 1)
        if previous_id < load_id:
            self._versions.append(load_id, df)
            self._versions.discard_own_loads(before=previous_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest one earlier than ``before``."""
        return self._versions.read_loads(self._versions.loads(before)[-1:]).drop("load")


class KeyedTable:
    """A merge-on-read table with one current row per key, where each load writes only the changed rows.

    Reads merge the changes into the latest snapshot. Once ``max_changes`` loads have accumulated, the
    next load compacts them into a new snapshot. Keys must be non-null and load IDs must be increasing.
    The partition column, if any, must be one of the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_changes: int = 16,
        partition_by: str | None = None,
    ):
        self.keys = list(keys)
        self.max_changes = max_changes
        self._snapshots = AppendTable(spark, f"{path}/snapshots", schema, partition_by)
        self._changes = AppendTable(
            spark, f"{path}/changes", f"is_deleted BOOLEAN, {schema}", partition_by
        )

    def has(self, load_id: int) -> bool:
        """Return whether this load or a later one has been committed."""
        snapshot_ids, change_ids = self._live_loads()
        return any(
            committed_id >= load_id for committed_id in snapshot_ids + change_ids
        )

    def upsert(self, load_id: int, df: DataFrame, delete_when: str = "false") -> bool:
        """Insert, update or delete one row per key. Return False if this load or a later one is already committed."""
        if self.has(load_id):
            return False
        changes_df = df.selectExpr(
            *self._snapshots.columns, f"{delete_when} AS is_deleted"
        )
        snapshot_ids, change_ids = self._live_loads()
        if not snapshot_ids:
            return self._snapshots.append(load_id, changes_df.where("NOT is_deleted"))
        self._changes.discard_own_loads(before=snapshot_ids[0])
        self._snapshots.discard_own_loads(before=snapshot_ids[0])
        if len(change_ids) < self.max_changes:
            return self._changes.append(load_id, changes_df)
        return self._snapshots.append(
            load_id, self._overlay(self.read(), materialize(changes_df))
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current row for each key, using only loads earlier than ``before`` if given."""
        snapshot_ids, change_ids = self._live_loads(before)
        snapshot_df = self._snapshots.read_loads(snapshot_ids).drop("load")
        if not change_ids:
            return snapshot_df
        changes_df = self._changes.read_loads(change_ids)
        if len(change_ids) > 1:
            value_columns = [
                name for name in self._changes.columns if name not in self.keys
            ]
            latest_df = changes_df.groupBy(*self.keys).agg(
                max_by(struct(*value_columns), "load").alias("latest")
            )
            changes_df = latest_df.select(*self.keys, "latest.*")
        return self._overlay(snapshot_df, changes_df)

    def _live_loads(self, before: int | None = None) -> tuple[list[int], list[int]]:
        """Return the load IDs of the latest snapshot, if any, and of the changes committed after it."""
        snapshot_ids = self._snapshots.loads(before)[-1:]
        return snapshot_ids, [
            load_id
            for load_id in self._changes.loads(before)
            if snapshot_ids and load_id > snapshot_ids[0]
        ]

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        upserts_df = changes_df.where("NOT is_deleted").selectExpr(
            *self._snapshots.columns
        )
        return upserts_df.unionByName(base_df.join(changes_df, self.keys, "left_anti"))
