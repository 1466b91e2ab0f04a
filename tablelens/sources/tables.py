"""Readers for the input Parquet tables at ``<data_dir>/<name>.parquet`` (a file or a directory)."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablelens.functions.sql import constant
from tablelens.sources import files
from tablelens.sources.workspace import run_concurrently

SCHEMAS = {
    "export_files": """file_id BIGINT, file_path STRING, header_line STRING,
        declared_refs ARRAY<STRUCT<column_name: STRING, ref_table: STRING, ref_column: STRING>>""",
    "export_lines": "line_id BIGINT, file_id BIGINT, line_text STRING, landed_at TIMESTAMP_NTZ",
    "uploads": """upload_id BIGINT, file_name STRING, charset_name STRING, has_header BOOLEAN,
        sep_char STRING, quote_char STRING, escape_char STRING, strict_quotes BOOLEAN,
        skip_leading_space BOOLEAN, skip_ragged BOOLEAN, file_bytes BINARY""",
    "puzzle_lines": """line_id BIGINT, file_name STRING, line_no INT, line_text STRING,
        arrived_at TIMESTAMP_NTZ""",
    "puzzles": """puzzle_id BIGINT, player_name STRING, alphabet STRING, word_length INT, digest STRING,
        hints ARRAY<STRING>, queued_at TIMESTAMP_NTZ""",
    "messages": "message_id BIGINT, sender STRING, receiver STRING, sent_at TIMESTAMP_NTZ, payload BINARY",
    "frames": """frame_id BIGINT, sender STRING, receiver STRING, sent_at TIMESTAMP_NTZ,
        arrived_at TIMESTAMP_NTZ, frame_bytes BINARY""",
    "bitsets": "set_id BIGINT, index_id BIGINT, set_name STRING, capacity BIGINT",
    "set_members": "set_id BIGINT, pos BIGINT, feed STRING, seen_at TIMESTAMP_NTZ",
    "set_changes": """change_id BIGINT, set_id BIGINT, op STRING, pos BIGINT, pos_end BIGINT,
        changed_at TIMESTAMP_NTZ""",
    "set_probes": "probe_id BIGINT, set_id BIGINT, pos BIGINT",
    "set_blobs": "blob_id BIGINT, filter_id BIGINT, shard_no INT, set_bytes BINARY, offered_at TIMESTAMP_NTZ",
}

# Repartitioning targets at least MIN_REPARTITION_BYTES per partition. Above MAX_REPARTITION_BYTES per
# core, the scan already has enough parallelism.
MIN_REPARTITION_BYTES = 64 << 10
MAX_REPARTITION_BYTES = 2 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table, using its declared schema if it has one.

    A scan gets at most one task per row group. For compute-heavy jobs, ``spread`` repartitions a small
    table across the cores in blocks of adjacent rows. Large tables are never repartitioned.
    """
    path = table_path(data_dir, name)
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    df = reader.parquet(path)
    if not spread:
        return df
    n_bytes = files.total_bytes(spark, path)
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = min(n_cores, n_bytes // MIN_REPARTITION_BYTES)
    if n_partitions < 3 or n_bytes > n_cores * MAX_REPARTITION_BYTES:
        return df
    return df.repartition(n_partitions, expr("_metadata.row_index div 64"))


def read_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str], spread: bool = False
) -> dict[str, DataFrame]:
    """Read several tables by name, listing their files and loading their schemas concurrently."""
    read_actions = (
        partial(read_table, spark, data_dir, name, spread) for name in names
    )
    return dict(zip(names, run_concurrently(spark, *read_actions)))


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Build a small metadata DataFrame from literal rows without starting Python workers."""
    df = spark.range(1, numPartitions=1).selectExpr(
        f"inline({constant(list(rows), f'ARRAY<STRUCT<{schema}>>')})"
    )
    return df if rows else df.limit(0)
