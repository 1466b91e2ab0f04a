"""Persist output and intermediate tables to shared storage that survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, wraps
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import expr

from tablelens.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_JOBS = 8

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablelens-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables written by ``materialize`` within this context."""
    with files.scratch_folder(spark, shared_folder(spark)) as scratch_dir:
        token = _scratch_folder.set(scratch_dir)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that checks page size from the first row; the default buffers 100 rows of any size."""
    return df.write.format("parquet").option("parquet.page.size.row.check.min", 1)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    parquet_writer(df).save(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(files.escape_glob(path))


def write_with_metrics(df: DataFrame, path: str, *agg_exprs: str) -> tuple[Any, ...]:
    """Write a new table, computing SQL aggregates in the same pass. Return ``(stored_df, *metrics)``."""
    observation = Observation()
    metrics = {f"metric_{i}": agg_expr for i, agg_expr in enumerate(agg_exprs)}
    stored_df = write_table(
        df.observe(
            observation, *(expr(f"{sql} AS {name}") for name, sql in metrics.items())
        ),
        path,
    )
    metric_values = observation.get
    return (stored_df, *(metric_values[name] for name in metrics))


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write independent tables concurrently to ``folder/<name>`` and read them back."""
    spark = next(iter(tables.values())).sparkSession
    write_actions = (
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *write_actions)))


def write_partitioned_tables(
    df: DataFrame, folder: str, partition_expr: str
) -> DataFrame:
    """Write rows to ``folder/table=<partition_expr>`` in a single pass and read all partitions back."""
    return write_table(
        df.withColumn("table", expr(partition_expr)), folder, partition_by="table"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    Uses a Parquet table rather than a checkpoint so downstream steps benefit from column pruning and
    the optimizer sees the actual size instead of an estimate that compounds with every iteration.
    """
    return write_table(df, _scratch_path(df.sparkSession))


def materialize_with_metrics(df: DataFrame, *agg_exprs: str) -> tuple[Any, ...]:
    """Materialize a DataFrame, computing SQL aggregates in the same pass. Return ``(stored_df, *metrics)``."""
    return write_with_metrics(df, _scratch_path(df.sparkSession), *agg_exprs)


def keeps_only_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate tables.

    The function's first argument must be a DataFrame or an object with a ``records`` DataFrame.
    """

    @wraps(build)
    def wrapper(source: Any, *args: Any, **kwargs: Any) -> DataFrame:
        spark = (
            source if isinstance(source, DataFrame) else source.records
        ).sparkSession
        path = _scratch_path(spark)
        with temporary_tables(spark):
            return write_table(build(source, *args, **kwargs), path)

    return wrapper


class Relay:
    """Retains only the latest table of an iterative job, deleting each one once the next is written."""

    def __init__(self, spark: SparkSession):
        self._spark, self._held = spark, ExitStack()

    def __enter__(self) -> "Relay":
        return self

    def __exit__(self, *_: object) -> None:
        self._held.close()

    def advance(self, df: DataFrame, *agg_exprs: str) -> tuple[Any, ...]:
        """Like ``materialize_with_metrics``, but replaces the previous table, which ``df`` may safely read."""
        with self._held:
            self._held = ExitStack()
            path = self._held.enter_context(
                files.scratch_folder(self._spark, shared_folder(self._spark))
            )
            return write_with_metrics(df, f"{path}/table", *agg_exprs)


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete shuffle files when a query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def _scratch_path(spark: SparkSession) -> str:
    return f"{_scratch_folder.get() or shared_folder(spark)}/scratch-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
