"""Helpers for comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_arrow_table(rows: Iterable[Iterable], schema: str) -> pa.Table:
    """Build an Arrow table from Python rows and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[Iterable], schema: str
) -> DataFrame:
    """Build a DataFrame from Python rows via Arrow, so reading it needs no Python workers."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def sql(data_dir: str, query: str) -> list[tuple]:
    """Run DuckDB SQL over a folder of Parquet tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(query).fetchall()


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count rows for order-independent comparison, rounding floats to 12 significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(_normalize_value(row) for row in rows)


def _normalize_value(value: object) -> object:
    if isinstance(value, (tuple, list)):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value


def read_text_lines(folder: Path) -> list[str]:
    """Read the lines of a text output's part files, in order."""
    return [
        line
        for part in sorted(folder.glob("part-*"))
        for line in part.read_text("utf-8").splitlines()
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def fails_once(owner: object, method: str) -> Iterator[None]:
    """Patch ``owner.method`` to raise ``OSError`` and assert that the block fails with that error."""

    def raise_error(*_: object) -> None:
        raise OSError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="stopped on purpose"
    ):
        patch.setattr(owner, method, raise_error)
        yield
