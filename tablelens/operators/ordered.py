"""Running minima and maxima over groups of any size.

A window function processes each group in a single task. To handle skew, large groups are first
range-partitioned into blocks of consecutive rows. The window is evaluated per block, and one summary
row per block propagates the result across blocks.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, expr, greatest, least, spark_partition_id

from tablelens.relational import lookup_join
from tablelens.sources.workspace import materialize, materialize_with_metrics

BLOCK = "_block"
MAX_BLOCK_ROWS = 500_000


class RunningExtremum(NamedTuple):
    """A running minimum or maximum of a SQL expression over the preceding rows in a given sort direction."""

    value: str
    direction: Callable[[str], Column]
    extreme: Callable[[Column], Column]
    combine: Callable[[Column, str], Column]

    def over(self, partition_cols: Sequence[str], order_cols: Sequence[str]) -> Column:
        """Return the running extremum as a window expression that excludes the current row."""
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(self.direction, order_cols)
        )
        return self.extreme(expr(self.value)).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def max_before(value: str) -> RunningExtremum:
    """Define a running maximum over the preceding rows in a group."""
    return RunningExtremum(value, asc, F.max, greatest)


def min_after(value: str) -> RunningExtremum:
    """Define a running minimum over the following rows in a group."""
    return RunningExtremum(value, desc, F.min, least)


def assign_blocks(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Materialize ``df``, adding a ``BLOCK`` ID column only if a group is too large for one task.

    Blocks are ordered by ``order_cols``, which must uniquely identify rows within a group.
    They can be reused for any finer grouping.
    """
    materialized, n_rows = materialize_with_metrics(df, "count(*)")
    if (
        n_rows <= MAX_BLOCK_ROWS
        or materialized.groupBy(*keys)
        .count()
        .where(f"count > {MAX_BLOCK_ROWS}")
        .isEmpty()
    ):
        return materialized
    return materialized.repartitionByRange(
        4 * n_rows // MAX_BLOCK_ROWS, *keys, *order_cols
    ).withColumn(BLOCK, spark_partition_id())


def with_running_extrema(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    **columns: RunningExtremum,
) -> DataFrame:
    """Add running minimum or maximum columns to a DataFrame prepared by ``assign_blocks``."""
    if BLOCK not in df.columns:
        return df.withColumns(
            {name: spec.over(keys, order_cols) for name, spec in columns.items()}
        )

    # Materialize because the data is read twice, and each evaluation would sample different range boundaries.
    df = materialize(df)
    block_keys = [*keys, BLOCK]
    summaries = df.groupBy(*block_keys).agg(
        *(spec.extreme(expr(spec.value)).alias(name) for name, spec in columns.items())
    )
    cross_block_extrema = summaries.select(
        *block_keys,
        *(
            spec._replace(value=name).over(keys, [BLOCK]).alias(name)
            for name, spec in columns.items()
        ),
    )
    return lookup_join(
        df,
        cross_block_extrema.dropna(how="all", subset=list(columns)),
        block_keys,
        "left",
    ).withColumns(
        {
            name: spec.combine(spec.over(block_keys, order_cols), name)
            for name, spec in columns.items()
        }
    )
