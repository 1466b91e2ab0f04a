"""Mix sources to target weights by upsampling and downsampling documents. Uses only DataFrame operations.

Each source's sampling rate is its target size divided by its total size. A document is emitted
floor(rate) times, plus once more if its seeded hash falls below the fractional part of the rate. Sampling
depends only on the document and the seed, so it is deterministic across reruns and task retries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from tablelens.functions.sql import constant, identifier
from tablelens.llm.corpus import (
    document_key,
    fresh_name,
    text_or_empty,
    join_annotations,
    words,
)
from tablelens.relational import aggregate, broadcast_if_small
from tablelens.sources.workspace import keeps_only_result, materialize


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mixture.

    ``weights`` is either a mapping from source to weight (None is the null source, and unlisted sources
    default to 0) or a sequence assigned round-robin to sources in code point order, nulls last. The total
    target size is ``scale`` times the corpus size. Each source is capped at ``max_rate`` times its own
    size, and the excess is redistributed to the others by weight. ``size_col`` names a token count
    column; if unset, word counts are used.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_rate: float = 4.0
    seed: int = 0
    source_col: str = "source"
    size_col: str | None = None

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.scale, self.max_rate) < 0:
            raise ValueError(
                "a recipe needs weights, and no weight, scale or rate may be negative"
            )


def mix(
    docs: DataFrame, recipe: MixConfig, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Emit each row ``n_copies`` times (see ``count_copies``), leaving its columns unchanged."""
    copies_col = fresh_name("copies")
    counted = _with_rates(
        docs,
        recipe,
        text_col,
        lambda s: {copies_col: _n_copies(f"{s}.rate", recipe, id_col, text_col)},
    )
    return counted.withColumn(
        copies_col, expr(f"explode(array_repeat(true, int({copies_col})))")
    ).drop(copies_col)


def count_copies(
    docs: DataFrame, recipe: MixConfig, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add per-row ``size`` and ``n_copies``, and per-source ``source_size``, ``target`` and ``rate``.

    Null and empty texts have size 0, and long texts are not truncated. Null is treated as a separate source.
    A source of size 0 has target and rate 0. Duplicate rows are each counted and sampled identically.
    Existing columns with the output names are overwritten. Empty input yields empty output.
    """
    return _with_rates(
        docs,
        recipe,
        text_col,
        lambda source: {
            "size": _size(recipe, text_col),
            **{name: f"{source}.{name}" for name in ("source_size", "target", "rate")},
            "n_copies": _n_copies(f"{source}.rate", recipe, id_col, text_col),
        },
    )


def _with_rates(
    docs: DataFrame,
    recipe: MixConfig,
    text_col: str,
    outputs: Callable[[str], dict[str, str]],
) -> DataFrame:
    rates = source_rates(docs, recipe, text_col)
    rate_lookup = rates.selectExpr(
        "array(source) AS source_key", "source_size", "target", "rate"
    )
    join_key = f"array(string({identifier(recipe.source_col)}))"
    return join_annotations(
        docs, join_key, broadcast_if_small(rate_lookup, rates.count()), outputs
    )


def _size(recipe: MixConfig, text_col: str) -> str:
    size = (
        identifier(recipe.size_col)
        if recipe.size_col
        else f"size({words(text_or_empty(text_col))})"
    )
    return f"coalesce(bigint({size}), 0L)"


def _n_copies(rate: str, recipe: MixConfig, id_col: str, text_col: str) -> str:
    uniform_hash = f"shiftrightunsigned(xxhash64({recipe.seed}L, {document_key(id_col, text_col)}), 11) / {2**53}D"
    return f"floor({rate}) + int({uniform_hash} < {rate} - floor({rate}))"


@keeps_only_result
def source_rates(
    docs: DataFrame, recipe: MixConfig, text_col: str = "text"
) -> DataFrame:
    """Return ``(source, weight, source_size, target, rate)`` for each source.

    The result stays distributed because the source column may have high cardinality (e.g. hostnames).
    """
    doc_sizes = docs.selectExpr(
        f"string({identifier(recipe.source_col)}) AS source",
        f"{_size(recipe, text_col)} AS size",
    )
    sources = _with_weights(
        materialize(aggregate(doc_sizes, ["source"], "sum(size) AS source_size")),
        recipe.weights,
    )
    sources = sources.selectExpr(
        "*", f"{float(recipe.max_rate)}D * source_size AS ceiling"
    )
    target = (
        f"least(ceiling, weight * {_compute_size_per_weight(sources, recipe.scale)}D)"
    )
    rate = f"coalesce(try_divide({target}, source_size), 0D)"
    return sources.selectExpr(
        "source", "weight", "source_size", f"{target} AS target", f"{rate} AS rate"
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_map = constant(
            {name: weight for name, weight in weights.items() if name is not None},
            "MAP<STRING, DOUBLE>",
        )
        weight = f"IF(source IS NULL, {float(weights.get(None, 0))}D, coalesce(try_element_at({weight_map}, source), 0D))"
        return sources.selectExpr("*", f"{weight} AS weight")
    weight = (
        f"{constant(list(weights), 'ARRAY<DOUBLE>')}[int(position % {len(weights)})]"
    )
    return materialize(_with_positions(sources).selectExpr("*", f"{weight} AS weight"))


def _with_positions(sources: DataFrame) -> DataFrame:
    """Add each source's global ``position``: its row index within a range partition plus that partition's offset."""
    partitioned = sources.repartitionByRange(asc_nulls_last("source")).selectExpr(
        "*", "spark_partition_id() AS part"
    )
    partitioned = materialize(partitioned)
    partition_sizes = aggregate(partitioned, ["part"], "count(*) AS n")
    offsets = partition_sizes.selectExpr(
        "part", "sum(n) OVER (ORDER BY part) - n AS offset"
    )
    local_index = "row_number() OVER (PARTITION BY part ORDER BY source NULLS LAST) - 1"
    return partitioned.join(offsets, "part").selectExpr(
        *sources.columns, f"offset + {local_index} AS position"
    )


def _compute_size_per_weight(sources: DataFrame, scale: float) -> float:
    """Compute the target size per unit of weight, iteratively redistributing the excess from capped sources."""
    size_per_weight = 0.0
    while True:
        is_capped = f"weight * {size_per_weight}D >= ceiling"
        total_size, capped_size, uncapped_weight = sources.selectExpr(
            "sum(source_size)",
            f"sum(IF({is_capped}, ceiling, 0D))",
            f"sum(IF({is_capped}, 0D, weight))",
        ).first()
        next_estimate = (
            (scale * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate
