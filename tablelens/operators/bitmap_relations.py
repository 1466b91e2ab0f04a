"""Set relationships within a bitmap table: equality, containment, overlap and disjointness.

Sets are identified by ``set_id``. An *indexed* table also has ``index_id``, and sets are only compared
within the same index.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablelens.functions import bits
from tablelens.operators import bitmaps
from tablelens.operators.graphs import connected_components
from tablelens.relational import aggregate, lookup_join, force_shuffle_join
from tablelens.sources.workspace import keeps_only_result, materialize

# Approximate number of sets per salt bucket (tile) in joins that produce pairs of sets.
TILE_SETS = 256

_POSITION = ["index_id", "pos"]


def group_equal_sets(words: DataFrame, sizes: DataFrame) -> DataFrame:
    """Group equal sets, returning ``(set_id, fingerprint, group_id, group_size)`` for every set in ``sizes``.

    Fingerprints collide easily, so sets are compared by word count and a SHA-256 content hash. The hash is
    computed per segment and then across segments, which avoids collecting an entire set into one row.
    """
    segment_hashes = aggregate(
        words,
        ["set_id", bitmaps.SEGMENT_OF_WORD],
        f"bit_xor({bits.weighted_word('word', 'word_idx')}) AS mixed",
        "sha2(string(sort_array(collect_list(array(word_idx, word)))), 256) AS content",
    )
    set_hashes = aggregate(
        segment_hashes,
        ["set_id"],
        "bit_xor(mixed) AS mixed",
        "sha2(string(sort_array(collect_list(content))), 256) AS content",
    )
    sets = materialize(
        sizes.join(set_hashes, "set_id", "left").fillna({"mixed": 0, "content": ""})
    )
    groups = aggregate(
        sets,
        ["n_words", "content"],
        "min(set_id) AS group_id",
        "count(*) AS group_size",
    )
    return lookup_join(sets, groups, ["n_words", "content"]).selectExpr(
        "set_id",
        f"{bits.fingerprint('mixed')} AS fingerprint",
        "group_id",
        "group_size",
    )


def indexed(words: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``index_id`` from the catalog, dropping sets that do not belong to an index."""
    return lookup_join(
        words,
        catalog.select("set_id", "index_id").where("index_id IS NOT NULL"),
        ["set_id"],
    )


def overlapping_pairs(words: DataFrame) -> DataFrame:
    """Return ``(set_a, set_b, index_id, n_shared)`` for each pair of overlapping sets within an index.

    The self-join is restricted to word indexes where more than one set has the same bit set, so an index
    of disjoint sets generates no pairs regardless of its size.
    """
    join_keys = ["index_id", "word_idx"]
    overlap_flags = aggregate(
        words,
        join_keys,
        "sum(bit_count(word)) > bit_count(bit_or(word)) AS is_contested",
    )
    words = materialize(
        lookup_join(words, overlap_flags.where("is_contested"), join_keys, "left_semi")
    )
    a = words.selectExpr("index_id", "word_idx", "set_id AS set_a", "word AS a")
    b = words.selectExpr("index_id", "word_idx", "set_id AS set_b", "word AS b")
    overlaps = _salted_join(a, b, join_keys, "set_a").where(
        "set_a < set_b AND (a & b) != 0"
    )
    return aggregate(
        overlaps, ["set_a", "set_b", "index_id"], "sum(bit_count(a & b)) AS n_shared"
    )


@keeps_only_result
def subset_pairs(words: DataFrame) -> DataFrame:
    """Return ``(subset_id, superset_id, n_extra)`` for each subset relationship within an index.

    A superset must contain the subset's least frequent member, so only sets with that member are checked.
    A position common to all sets generates no candidates unless some set has no less frequent member.
    """
    words = materialize(words)
    members = bitmaps.members(words, ["index_id", "set_id"])
    counts = lookup_join(
        members, force_shuffle_join(members.groupBy(*_POSITION).count()), _POSITION
    )
    sets = materialize(
        aggregate(
            counts,
            ["index_id", "set_id"],
            "min_by(pos, count) AS pos",
            "count(*) AS n_members",
        )
    )

    matches = _salted_join(
        sets,
        members.selectExpr(*_POSITION, "set_id AS superset_id"),
        _POSITION,
        "set_id",
    )
    candidates = materialize(
        lookup_join(
            matches,
            sets.selectExpr("set_id AS superset_id", "n_members AS n_superset"),
            ["superset_id"],
        )
        .where("set_id != superset_id AND n_members <= n_superset")
        .selectExpr("set_id", "superset_id", "n_superset - n_members AS n_extra")
    )
    superset_words = words.selectExpr(
        "set_id AS superset_id", "word_idx", "word AS superset_word"
    )
    subset_words = _salted_join(candidates, words, ["set_id"], "superset_id")
    word_pairs = lookup_join(
        subset_words, superset_words, ["superset_id", "word_idx"], "left"
    )
    missing_bits = aggregate(
        word_pairs,
        ["set_id AS subset_id", "superset_id", "n_extra"],
        "bit_or(word & ~coalesce(superset_word, 0L)) AS lacking",
    )
    return missing_bits.where("lacking = 0").drop("lacking")


@keeps_only_result
def overlap_groups(words: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``(set_id, group_id, n_sets, n_members)`` for the connected components of overlapping sets per index.

    For each of its members, a set gets an edge to the lowest ``set_id`` containing that member. This yields
    the same components as adding an edge for every overlapping pair.
    """
    words = materialize(words)
    members = bitmaps.members(indexed(words, catalog), ["index_id", "set_id"])
    shared_positions = aggregate(
        members, _POSITION, "min(set_id) AS first_holder", "count(*) AS n"
    ).where("n > 1")
    edges = lookup_join(
        members, force_shuffle_join(shared_positions), _POSITION
    ).select("set_id", "first_holder")
    sets = connected_components(
        catalog.select("set_id"), edges, "set_id"
    ).withColumnRenamed("component", "group_id")

    group_words = bitmaps.union_by_key(
        lookup_join(words, sets, ["set_id"]), ["group_id"]
    )
    partial_counts = sets.selectExpr("group_id", "1 AS n_sets", "0 AS n_members").union(
        group_words.selectExpr("group_id", "0", "bit_count(word)")
    )
    groups = aggregate(
        partial_counts,
        ["group_id"],
        "sum(n_sets) AS n_sets",
        "sum(n_members) AS n_members",
    )
    return lookup_join(sets, groups, ["group_id"]).select(
        "set_id", "group_id", "n_sets", "n_members"
    )


def index_rollup(words: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the sets in each index and the positions that occur in any, all and exactly one of them."""
    position_counts = (
        bitmaps.members(indexed(words, catalog), ["index_id"])
        .groupBy("index_id", "pos")
        .count()
    )
    histogram = aggregate(
        position_counts, ["index_id", "count AS n_holders"], "count(*) AS n_positions"
    )
    indexes = aggregate(
        catalog.where("index_id IS NOT NULL"), ["index_id"], "count(*) AS n_sets"
    )
    return aggregate(
        indexes.join(histogram, "index_id", "left"),
        ["index_id", "n_sets"],
        "sum(coalesce(n_positions, 0)) AS n_any",
        "sum(IF(n_holders = n_sets, n_positions, 0)) AS n_all",
        "sum(IF(n_holders = 1, n_positions, 0)) AS n_once",
    ).selectExpr("*", "n_once = n_any AS is_disjoint")


def crosstab_counts(
    a: DataFrame, label_a: str, b: DataFrame, label_b: str
) -> DataFrame:
    """Return ``(label_a, label_b, n_a, n_b, n_both)`` for every pair of labels from two bitmap indexes.

    Each label's cardinality is stored in a sentinel row with ``word_idx = -1`` and a zero word. A single
    join on ``word_idx`` therefore also produces the label pairs that have no members in common.
    """

    def add_cardinality(index: DataFrame, label: str, side: str) -> DataFrame:
        sentinel_rows = bitmaps.cardinalities(index, [label]).selectExpr(
            label, "-1L", "0L", "n_members"
        )
        return index.selectExpr(
            label, "word_idx", f"word AS {side}", f"0L AS n_{side}"
        ).union(sentinel_rows)

    joined = _salted_join(
        add_cardinality(a, label_a, "a"),
        add_cardinality(b, label_b, "b"),
        ["word_idx"],
        label_a,
    )
    return aggregate(
        joined,
        [label_a, label_b],
        "max(n_a) AS n_a",
        "max(n_b) AS n_b",
        "sum(bit_count(a & b)) AS n_both",
    )


def retention(daily_bitmaps: DataFrame, day_col: str) -> DataFrame:
    """Count active, retained, gained, lost and cumulative distinct members for each day that has members.

    In both windows, each partition has at most one row per calendar day.
    """
    word_window = f"OVER (PARTITION BY word_idx ORDER BY {day_col}"
    with_history = daily_bitmaps.selectExpr(
        day_col,
        "word",
        f"IF(lag({day_col}) {word_window}) = {day_col} - 1, lag(word) {word_window}), 0L) AS day_before",
        f"coalesce(bit_or(word) {word_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0L) AS ever_before",
    )
    daily_totals = aggregate(
        with_history,
        [day_col],
        "sum(bit_count(word)) AS n_active",
        "sum(bit_count(word & day_before)) AS n_kept",
        "sum(bit_count(word & ~ever_before)) AS n_new",
    )
    day_window = f"OVER (ORDER BY {day_col})"
    return daily_totals.selectExpr(
        day_col,
        "n_active",
        "n_kept",
        "n_active - n_kept AS n_gained",
        f"IF(lag({day_col}) {day_window} = {day_col} - 1, lag(n_active) {day_window}, 0) - n_kept AS n_lost",
        f"sum(n_new) {day_window} AS n_ever",
    )


def _salted_join(
    a: DataFrame, b: DataFrame, keys: Sequence[str], salt_col: str
) -> DataFrame:
    """Run a many-to-many join, salting skewed keys to spread their rows across tasks."""
    tile_counts = aggregate(a, keys, f"count(*) div {TILE_SETS} + 1 AS n_tiles").where(
        "n_tiles > 1"
    )
    salted = lookup_join(a, tile_counts, keys, "left").selectExpr(
        *a.columns, f"pmod(xxhash64({salt_col}), nvl(n_tiles, 1)) AS tile"
    )
    replicated = lookup_join(b, tile_counts, keys, "left").selectExpr(
        *b.columns, "explode(sequence(0, nvl(n_tiles, 1) - 1)) AS tile"
    )
    return force_shuffle_join(salted).join(replicated, [*keys, "tile"])
