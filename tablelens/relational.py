"""Join and projection helpers that handle data skew and unreliable size estimates."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Assumes narrow rows of up to about 200 bytes.
MAX_BROADCAST_ROWS = 500_000


def is_small(max_rows: int) -> bool:
    """Return whether a DataFrame with at most ``max_rows`` narrow rows is small enough to broadcast."""
    return max_rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` if the upper bound on its row count is small enough; otherwise force a shuffle join."""
    return broadcast(df) if is_small(max_rows) else force_shuffle_join(df)


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Spark estimates generated rows from their source and may underestimate their size."""
    return df.hint("merge")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per join key.

    Adaptive query execution splits a skewed partition only if both sides come directly from the join's
    own shuffle. A lookup table just grouped by the same keys would keep its partitioning and prevent
    that optimization. Adding a hash of the keys as an extra join key forces a new shuffle.
    """
    key_hash = f"hash({', '.join(keys)}) AS _key_hash"
    joined_df = df.selectExpr("*", key_hash).join(
        lookup_df.selectExpr("*", key_hash), [*keys, "_key_hash"], how
    )
    return joined_df.drop("_key_hash")


def with_computed(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns for expensive expressions, evaluating each only once per row.

    Catalyst inlines a projected expression into every filter that references it, but cannot inline
    through a generator.
    """
    fields = ", ".join(
        f"'{name}', {expression}" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(named_struct({fields})))")


def bounded_sample(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Return a deterministic sample: the ``n_rows`` rows with the smallest key hashes.

    A plain top-N would make every task send ``n_rows`` rows, so rows are first filtered by a hash threshold.
    """
    normalized_hash = f"shiftrightunsigned(xxhash64({', '.join(keys)}), 11) / {2**53}D"
    fraction = (2 * n_rows + 100) / max(df.count(), 1)
    # Rows with the same keys are sampled together, so the initial fraction may yield too few rows.
    while (
        fraction < 1 and df.where(f"{normalized_hash} < {fraction}D").count() < n_rows
    ):
        fraction *= 8
    return (
        df.where(f"{normalized_hash} < {fraction}D")
        .orderBy(expr(normalized_hash))
        .limit(n_rows)
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, using a balanced tree to keep query planning fast for many inputs."""
    frames = list(frames)
    if not frames:
        raise ValueError("there is nothing to unite")
    if len(frames) == 1:
        return frames[0]
    middle = len(frames) // 2
    return union_all(frames[:middle]).unionByName(union_all(frames[middle:]))


def aggregate(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Apply ``groupBy(keys).agg(aggregates)`` with both given as SQL expressions, as in ``selectExpr``."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, aggregates))
