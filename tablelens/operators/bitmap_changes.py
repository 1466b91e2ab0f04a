"""Apply an ordered change log to bitmap tables.

A change has ``change_id``, ``changed_at``, ``op``, ``pos`` and ``pos_end``. Its effect on a word has the
form ``(word & keep) ^ toggle``, as does the effect of any sequence of changes. Each word's history can
therefore be reduced independently, and long histories are reduced in blocks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablelens.operators import bitmaps
from tablelens.operators.ordered import BLOCK, assign_blocks
from tablelens.relational import aggregate, lookup_join

EDIT_SCHEMA = """op STRING, turn STRUCT<changed_at: TIMESTAMP_NTZ, change_id: BIGINT>, segment BIGINT,
    first_pos BIGINT, last_pos BIGINT"""


def validate_changes(
    changes: DataFrame, sizes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a ``problem`` column with each change's rejection reason, or null if the change is valid."""
    rejection_reason = """CASE
        WHEN n_words IS NULL THEN 'unknown_set'
        WHEN op = 'clear_all' THEN NULL
        WHEN op IN ('set', 'clear', 'flip') THEN IF(0 <= pos AND pos < n_words * 64, NULL, 'bad_position')
        WHEN op = 'set_range' THEN IF(0 <= pos AND pos <= pos_end AND pos_end <= n_words * 64, NULL, 'bad_range')
        ELSE 'unknown_op'
    END"""
    return lookup_join(changes, sizes, keys, "left").selectExpr(
        *changes.columns, f"{rejection_reason} AS problem"
    )


def to_edits(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split valid changes into *edits* (``keys`` and ``EDIT_SCHEMA``), each within one segment of a set.

    ``clear_all`` is the exception: it applies to the whole set and is recorded at position 0.
    """
    ranges = changes.selectExpr(
        *keys,
        "op",
        "struct(changed_at, change_id) AS turn",
        "IF(op = 'clear_all', 0, pos) AS start",
        "CASE op WHEN 'clear_all' THEN 1 WHEN 'set_range' THEN pos_end ELSE try_add(pos, 1) END AS stop",
    )
    return bitmaps.split_ranges(ranges, "start", "stop").drop("start", "stop")


def mark_overridden(edits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``is_overridden``, true if a later edit sets or clears the same positions or clears the whole set.

    An overridden edit can no longer affect the result, regardless of late-arriving changes.
    """
    range_keys = [*keys, "first_pos", "last_pos"]
    latest_resets = aggregate(
        edits.where("op = 'clear_all'"), keys, "max(turn) AS wiped"
    )
    latest_writes = aggregate(
        edits.where("op IN ('set', 'clear', 'set_range')"),
        range_keys,
        "max(turn) AS fixed",
    )
    joined = lookup_join(
        lookup_join(edits, latest_resets, keys, "left"),
        latest_writes,
        range_keys,
        "left",
    )
    is_overridden = (
        "coalesce(turn < greatest(wiped, IF(op = 'clear_all', NULL, fixed)), false)"
    )
    return joined.selectExpr(*edits.columns, f"{is_overridden} AS is_overridden")


def compute_changed_words(
    words: DataFrame, edits: DataFrame, keys: Sequence[str], from_empty: bool = False
) -> DataFrame:
    """Apply edits in order and return the words that changed, including those that became zero.

    Duplicate edits are applied once. With ``from_empty``, the edits are treated as the sets' full history,
    and ``words`` is only the baseline for comparison.
    """
    join_keys = [*keys, "word_idx"]
    latest_resets = aggregate(
        edits.where("op = 'clear_all'"), keys, "max(turn) AS wiped"
    )
    active_edits = lookup_join(
        edits.where("op != 'clear_all'"), latest_resets, keys, "left"
    ).where("coalesce(turn > wiped, true)")
    stored_words = lookup_join(words, latest_resets, keys, "left").selectExpr(
        *join_keys,
        "word AS stored",
        f"IF({from_empty} OR wiped IS NOT NULL, 0L, word) AS start",
    )
    joined = stored_words.join(
        _compute_word_effects(active_edits, keys), join_keys, "full"
    ).fillna({"stored": 0, "start": 0, "keep": -1, "toggle": 0})
    updated_word = "((start & keep) ^ toggle)"
    return joined.where(f"{updated_word} != stored").selectExpr(
        *join_keys, f"{updated_word} AS word"
    )


def _compute_word_effects(edits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``(keys, word_idx, keep, toggle)`` with the net effect of all edits on each word."""
    # Keep every distinct flip, but only the latest of the edits that set or clear the same positions.
    dedup_keys = [*keys, "segment", "op", "first_pos", "last_pos"]
    deduplicated = aggregate(
        edits,
        [*dedup_keys, "IF(op = 'flip', turn.change_id, NULL)"],
        "max(turn) AS turn",
    )
    blocks = assign_blocks(
        deduplicated.select(*dedup_keys, "turn"), [*keys, "segment"], ["turn"]
    )

    effects = bitmaps.covered_words(blocks).selectExpr(
        "*",
        "IF(op = 'flip', -1L, ~word) AS keep",
        "IF(op = 'clear', 0L, word) AS toggle",
    )
    if BLOCK in effects.columns:
        effects = _compose_effects(
            effects, [*keys, "word_idx", BLOCK]
        ).withColumnRenamed(BLOCK, "turn")
    return _compose_effects(effects, [*keys, "word_idx"])


def _compose_effects(effects: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    compose_expr = """aggregate(
        sort_array(collect_list(struct(turn, keep, toggle))),
        named_struct('keep', -1L, 'toggle', 0L),
        (done, step) -> named_struct(
            'keep', done.keep & step.keep, 'toggle', (done.toggle & step.keep) ^ step.toggle))"""
    # Repartition first: map-side aggregation with collect_list would not reduce the shuffle size.
    aggregated = aggregate(
        effects.repartition(*group_keys), group_keys, f"{compose_expr} AS effect"
    )
    return aggregated.selectExpr(*group_keys, "inline(array(effect))")
