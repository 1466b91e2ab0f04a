"""Sets of non-negative integers stored as tables of 64-bit words.

A *bitmap table* has key columns that identify the set, ``word_idx`` and ``word``; zero words are omitted.
Operators group and join by key and ``word_idx``, so even a single very large set is distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablelens.functions import bits, blobs
from tablelens.functions.sql import ceil_div
from tablelens.relational import aggregate, lookup_join

# Long ranges and whole sets are processed in segments of 2^14 positions (256 words).
SEGMENT_BITS = 14
SEGMENT_OF_WORD = f"shiftright(word_idx, {SEGMENT_BITS - 6})"


def build(df: DataFrame, keys: Sequence[str], position_col: str = "pos") -> DataFrame:
    """Pack each key's positions into words, ignoring null and negative positions."""
    return aggregate(
        df.where(f"{position_col} >= 0"),
        [*keys, f"{bits.word_index(position_col)} AS word_idx"],
        f"bit_or({bits.bit_mask(position_col)}) AS word",
    )


def members(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode bitmaps into one ``(keys, pos)`` row per member. Zero bytes are skipped."""
    octets = bitmaps.selectExpr("*", "explode(sequence(0, 56, 8)) AS low_bit").where(
        "(word >> low_bit & 255) != 0"
    )
    set_bits = octets.selectExpr("*", "explode(sequence(0, 7)) AS bit").where(
        "bit_get(word, low_bit + bit) = 1"
    )
    return set_bits.selectExpr(*keys, "word_idx * 64L + low_bit + bit AS pos")


def split_ranges(ranges: DataFrame, start: str, end: str) -> DataFrame:
    """Split half-open ranges at segment boundaries, adding ``segment``, ``first_pos`` and ``last_pos``."""
    segments = f"sequence(shiftright(bigint({start}), {SEGMENT_BITS}), shiftright({end} - 1L, {SEGMENT_BITS}))"
    subranges = ranges.where(f"0 <= {start} AND {start} < {end}").selectExpr(
        "*", f"explode({segments}) AS segment"
    )
    return subranges.selectExpr(
        "*",
        f"greatest({start}, shiftleft(segment, {SEGMENT_BITS})) AS first_pos",
        f"least({end} - 1, shiftleft(segment, {SEGMENT_BITS}) + {(1 << SEGMENT_BITS) - 1}) AS last_pos",
    )


def covered_words(subranges: DataFrame) -> DataFrame:
    """Add ``word_idx`` and ``word``, with one row per word between ``first_pos`` and ``last_pos``."""
    word_idx_expr = f"explode(sequence({bits.word_index('first_pos')}, {bits.word_index('last_pos')})) AS word_idx"
    return subranges.selectExpr("*", word_idx_expr).selectExpr(
        "*", f"{bits.span_mask('word_idx', 'first_pos', 'last_pos')} AS word"
    )


def from_ranges(
    ranges: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Build bitmaps from the union of half-open ranges, deduplicating subranges before expanding them to words."""
    subranges = (
        split_ranges(ranges, start, end)
        .select(*keys, "first_pos", "last_pos")
        .distinct()
    )
    return union_by_key(covered_words(subranges), keys)


def union_by_key(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the union of all sets with the same ``keys``."""
    return aggregate(bitmaps, [*keys, "word_idx"], "bit_or(word) AS word")


def union(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the per-key union of two bitmap tables."""
    return _combine(a, b, keys, "a | b")


def intersection(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the per-key intersection of two bitmap tables."""
    return _combine(a, b, keys, "a & b", "inner")


def symmetric_difference(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the per-key symmetric difference of two bitmap tables."""
    return _combine(a, b, keys, "a ^ b")


def difference(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the per-key difference: members of ``a`` that are not in ``b``."""
    return _combine(a, b, keys, "a & ~b", "left")


def _combine(
    a: DataFrame, b: DataFrame, keys: Sequence[str], word_expr: str, how: str = "full"
) -> DataFrame:
    """Join two bitmap tables and combine their words with ``word_expr``.

    Newly built or bucketed tables are already partitioned on the join keys and are not shuffled.
    """
    join_keys = [*keys, "word_idx"]
    joined = a.selectExpr(*join_keys, "word AS a").join(
        b.selectExpr(*join_keys, "word AS b"), join_keys, how
    )
    return (
        joined.fillna(0, ["a", "b"])
        .selectExpr(*join_keys, f"{word_expr} AS word")
        .where("word != 0")
    )


def contains(
    probes: DataFrame,
    bitmaps: DataFrame,
    keys: Sequence[str],
    position_col: str = "pos",
    output_col: str = "is_member",
) -> DataFrame:
    """Flag whether each probe's position is in its set. The flag is null if the position or any key is null."""
    join_keys = [*keys, "_word_idx"]
    keyed = probes.selectExpr("*", f"{bits.word_index(position_col)} AS _word_idx")
    joined = lookup_join(
        keyed,
        bitmaps.selectExpr(*keys, "word_idx AS _word_idx", "word AS _word"),
        join_keys,
        "left",
    )
    keys_not_null = " AND ".join(f"{column} IS NOT NULL" for column in join_keys)
    result = joined.selectExpr(
        "*",
        f"IF({keys_not_null}, {bits.has_bit('_word', position_col)}, NULL) AS {output_col}",
    )
    return result.drop("_word_idx", "_word")


def sized(catalog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``(keys, n_words)``, rounding each set's ``capacity`` up to whole words of 64 positions."""
    return catalog.selectExpr(
        *keys, f"{ceil_div('capacity', bits.WORD_BITS)} AS n_words"
    )


def filter_within_capacity(
    bitmaps: DataFrame, sizes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the words that belong to a set in ``sizes`` and fall within its word-aligned capacity."""
    return (
        lookup_join(bitmaps, sizes, keys)
        .where("word_idx < n_words")
        .select(*keys, "word_idx", "word")
    )


def cardinalities(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``(keys, n_members, n_words_used, logical_length)``; the logical length is the highest member plus 1."""
    return aggregate(
        bitmaps,
        keys,
        "sum(bit_count(word)) AS n_members",
        "count(*) AS n_words_used",
        f"max(word_idx * 64 + {bits.bit_length('word')}) AS logical_length",
    )


def statistics(bitmaps: DataFrame, sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the cardinality, empty flag, logical length and serialized size of every set in ``sizes``."""
    return sizes.join(cardinalities(bitmaps, keys), list(keys), "left").selectExpr(
        *keys,
        "coalesce(n_members, 0) AS n_members",
        "n_members IS NULL AS is_empty",
        "coalesce(logical_length, 0) AS logical_length",
        "n_words",
        f"{blobs.byte_size('n_words')} AS binary_size",
    )
