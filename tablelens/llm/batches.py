"""Helpers for running Python functions on executors over size-bounded Arrow batches."""

import os
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablelens.functions.sql import identifier

PACKAGE = __name__.partition(".")[0]
SLICE_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(sc: SparkContext) -> None:
    """Distribute the package source to executors once per application, so it need not be installed on them."""
    if sc in _shipped_contexts:
        return
    staging_dir = os.path.join(SparkFiles.getRootDirectory(), uuid.uuid4().hex)
    os.mkdir(staging_dir)
    zip_path = os.path.join(staging_dir, f"{PACKAGE}-{uuid.uuid4().hex}.zip")
    with zipfile.ZipFile(zip_path, "w") as archive:
        for name, source in _iter_source_files(resources.files(PACKAGE), PACKAGE):
            archive.writestr(name, source)
    sc.addPyFile(zip_path)
    _shipped_contexts.add(sc)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Run ``mapInArrow`` over slices of a few megabytes to limit the function's memory usage."""
    ship_package(df.sparkSession.sparkContext)
    return df.mapInArrow(
        lambda batches: function(_split_large_batches(batches)), schema
    )


def _split_large_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    for batch in batches:
        if batch.nbytes > SLICE_BYTES and len(batch) > 1:
            yield from _split_large_batches(
                (batch[: len(batch) // 2], batch[len(batch) // 2 :])
            )
        elif len(batch):
            yield batch


def map_columns(
    df: DataFrame,
    inputs: Sequence[str],
    function: Callable[..., Iterable],
    output_ddl: str,
    keep_inputs: bool = False,
) -> DataFrame:
    """Apply a function to the ``inputs`` columns as Arrow arrays, replacing them with the ``output_ddl`` columns.

    Other columns are passed through.
    """
    added = StructType.fromDDL(output_ddl)
    passthrough_schema = df.drop(*added.names, *(() if keep_inputs else inputs)).schema
    names = list(dict.fromkeys([*passthrough_schema.names, *inputs]))
    # Use positional aliases because Spark misparses names with dots or backticks when passing columns to Python.
    aliased_df = df.selectExpr(
        *(f"{identifier(name)} AS column_{idx}" for idx, name in enumerate(names))
    )
    schema = StructType([*passthrough_schema, *added])
    mapper = partial(
        _apply_to_batches,
        function,
        list(map(names.index, inputs)),
        schema.names,
        to_arrow_schema(added),
    )
    return map_batches(aliased_df, mapper, schema)


def map_rows(
    df: DataFrame,
    inputs: Sequence[str],
    function: Callable[..., tuple],
    output_ddl: str,
    keep_inputs: bool = False,
) -> DataFrame:
    """Row-wise version of ``map_columns``. Values are passed as ``str``, ``bytes`` or NumPy arrays, by column type."""

    def apply_to_rows(*columns: pa.Array) -> Iterable[tuple]:
        return zip(
            *map(
                function, *(column.to_numpy(zero_copy_only=False) for column in columns)
            )
        )

    return map_columns(df, inputs, apply_to_rows, output_ddl, keep_inputs)


def _apply_to_batches(
    function: Callable[..., Iterable],
    inputs: list[int],
    names: list[str],
    added: pa.Schema,
    batches: Batches,
) -> Batches:
    for batch in batches:
        results = function(*batch.select(inputs).columns)
        columns = [
            pa.array(values, field.type)
            for values, field in zip(results, added, strict=True)
        ]
        yield pa.record_batch(
            [*batch.columns[: len(names) - len(added)], *columns], names
        )
