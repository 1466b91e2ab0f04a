"""Positional queries on bitmap sets: runs, gaps and nearest set or clear bits.

A set is represented by its *run boundaries*, the positions where membership changes. These are computed with
bitwise operations on words, and each run has two regardless of its length.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablelens.operators import bitmaps
from tablelens.operators.ordered import (
    assign_blocks,
    max_before,
    min_after,
    with_running_extrema,
)
from tablelens.relational import aggregate, lookup_join

_LAST_WORD_IDX = (1 << 57) - 1


def run_boundaries(words: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``(keys, pos, opens)`` for the start and the exclusive end of each run."""
    has_carry = f"word < 0 AND word_idx < {_LAST_WORD_IDX}"
    word_struct = "named_struct('idx', word_idx, 'held', word, 'changes', word ^ shiftleft(word, 1))"
    carry_struct = "named_struct('idx', word_idx + 1, 'held', 0L, 'changes', 1L)"
    partial_masks = words.selectExpr(
        *keys,
        f"inline(IF({has_carry}, array({word_struct}, {carry_struct}), array({word_struct})))",
    )
    boundary_masks = aggregate(
        partial_masks,
        [*keys, "idx AS word_idx"],
        "bit_or(held) AS held",
        "bit_xor(changes) AS word",
    )
    return bitmaps.members(boundary_masks, [*keys, "held"]).selectExpr(
        *keys, "pos", "bit_get(held, int(pos & 63)) = 1 AS opens"
    )


def runs(words: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``(keys, run_start, run_end, gap_after)`` for each maximal run; ``run_end`` is exclusive."""
    boundaries = assign_blocks(run_boundaries(words, keys), keys, ["pos"])
    lookahead_df = with_running_extrema(
        boundaries,
        keys,
        ["pos"],
        run_end=min_after("pos"),
        next_start=min_after("IF(opens, pos, NULL)"),
    )
    return lookahead_df.where("opens").selectExpr(
        *keys, "pos AS run_start", "run_end", "next_start - run_end AS gap_after"
    )


def nearest_members(
    probes: DataFrame, words: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``(probe_id, next_set, previous_set)``: the nearest set bits at or after and at or before ``pos``.

    A result is -1 if no such bit exists. ``next_set`` is null for a negative position, and both results
    are null if the position or any key is null.
    """
    is_valid = _is_valid_probe(keys)
    return _locate_probes(probes, words, keys).selectExpr(
        "probe_id",
        f"IF({is_valid} AND pos >= 0, IF(is_member, pos, coalesce(edge_after, -1)), NULL) AS next_set",
        f"IF({is_valid}, IF(is_member, pos, coalesce(edge_before, 0) - 1), NULL) AS previous_set",
    )


def nearest_gaps(
    probes: DataFrame, words: DataFrame, sizes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``(probe_id, next_clear, previous_clear)``, like ``nearest_members`` but for clear bits.

    The forward search is bounded by the set's capacity. Results are null for sets missing from ``sizes``.
    """
    is_valid = _is_valid_probe(["n_words"])
    next_clear = "IF(is_member, edge_after, pos)"
    return _locate_probes(
        lookup_join(probes, sizes, keys, "left"), words, keys
    ).selectExpr(
        "probe_id",
        f"IF({is_valid} AND pos >= 0, IF({next_clear} < n_words * 64, {next_clear}, -1), NULL) AS next_clear",
        f"IF({is_valid}, IF(is_member, edge_before - 1, greatest(pos, -1)), NULL) AS previous_clear",
    )


def _locate_probes(
    probes: DataFrame, words: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find the run boundaries around each probe. Boundaries have a null ``probe_id``, so they sort first on ties."""
    order_cols = ["pos", "probe_id"]
    combined = with_running_extrema(
        assign_blocks(
            probes.unionByName(run_boundaries(words, keys), allowMissingColumns=True),
            keys,
            order_cols,
        ),
        keys,
        order_cols,
        opened=max_before("IF(opens, pos, NULL)"),
        edge_before=max_before("nvl2(opens, pos, NULL)"),
        edge_after=min_after("nvl2(opens, pos, NULL)"),
    )
    return combined.where("opens IS NULL").selectExpr(
        "*", "coalesce(opened = edge_before, false) AS is_member"
    )


def _is_valid_probe(columns: Sequence[str]) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in ["pos", *columns])
