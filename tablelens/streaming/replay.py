"""Replay a stored table through a streaming job, e.g. for a backfill."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from tablelens.sources import files
from tablelens.sources.tables import SCHEMAS, read_table, table_path
from tablelens.sources.workspace import parquet_writer
from tablelens.streaming.job import StreamJob

MIN_BATCHES = 3
MIN_FILE_BYTES = 1 << 20
MAX_FILE_BYTES = 128 << 20


def batch_bytes(spark: SparkSession, n_bytes: int) -> int:
    """Return the target bytes per batch, capped at one full-size file per core so larger inputs use more batches."""
    return min(
        n_bytes // MIN_BATCHES + 1,
        spark.sparkContext.defaultParallelism * MAX_FILE_BYTES,
    )


def replay(
    job: StreamJob,
    data_dir: str,
    name: str,
    order_by: Sequence[str],
    where: str = "true",
) -> None:
    """Run a job over a table in batches ordered by ``order_by``. Call again to resume an interrupted run.

    All batches are first staged in a queue directory. Each is moved to the stream's source directory only after
    the previous one finishes, so ordering does not depend on file modification times.
    """
    spark = job.spark
    queue_dir = f"{job.folder}/queue"
    source_dir = f"{job.folder}/source"
    n_bytes = files.total_bytes(spark, table_path(data_dir, name))
    n_cores = spark.sparkContext.defaultParallelism
    files_per_batch = max(
        1, min(n_cores, batch_bytes(spark, n_bytes) // MIN_FILE_BYTES)
    )
    n_files = (n_bytes // batch_bytes(spark, n_bytes) + 1) * files_per_batch

    partitioned = (
        read_table(spark, data_dir, name)
        .where(where)
        .repartitionByRange(n_files, *order_by)
    )
    batches = partitioned.selectExpr(
        "*",
        f"format_string('%09d', spark_partition_id() div {files_per_batch}) AS batch",
    )
    files.write_once(
        spark, queue_dir, partial(parquet_writer(batches).save, partitionBy="batch")
    )
    files.touch(spark, f"{source_dir}/_open")

    stream_df = spark.readStream.schema(SCHEMAS[name]).parquet(
        source_dir, recursiveFileLookup=True
    )
    query = job.start(
        stream_df, n_partitions=max(min(n_cores, n_files), n_bytes // MAX_FILE_BYTES)
    )
    try:
        query.processAllAvailable()
        for entry in files.list_folder(spark, queue_dir):
            if not entry.is_file:
                files.publish(spark, entry.path, f"{source_dir}/{entry.name}")
                query.processAllAvailable()
    finally:
        query.stop()
