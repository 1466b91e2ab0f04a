"""Convert bitmap tables to and from the exchange format: an int32 word count, then each word as an int64."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablelens.functions import blobs
from tablelens.functions.binary import int32_hex, int64_hex, read_int64, split_bytes
from tablelens.functions.sql import ceil_div
from tablelens.operators import bitmaps
from tablelens.operators.chunks import CHUNK_BYTES, JOINED_DATA
from tablelens.relational import aggregate, force_shuffle_join, with_computed
from tablelens.sources.workspace import materialize

# Sparse sets are mostly zeros, so decoding skips all-zero slices of this many words.
_WORDS_PER_SLICE = 32

# Target number of serialized blob bytes produced by each task.
BYTES_PER_TASK = 16 << 20


def valid_blobs(df: DataFrame, blob_col: str = "set_bytes") -> DataFrame:
    """Return the rows with a valid blob, adding its word count as ``n_words``."""
    return with_computed(df, n_words=blobs.word_count(blob_col)).where(
        blobs.is_valid(blob_col, "n_words")
    )


def invalid_blobs(df: DataFrame, blob_col: str = "set_bytes") -> DataFrame:
    """Return the rows whose blob is null, is truncated or has a negative word count."""
    return df.where(f"NOT {blobs.is_valid(blob_col, blobs.word_count(blob_col))}")


def from_blobs(
    valid_df: DataFrame, keys: Sequence[str], blob_col: str = "set_bytes"
) -> DataFrame:
    """Deserialize valid blobs into a bitmap table."""
    words = valid_df.selectExpr(
        *keys, f"posexplode({blobs.words(blob_col, 'n_words')}) AS (idx, word)"
    )
    return words.where("word != 0").selectExpr(*keys, "bigint(idx) AS word_idx", "word")


def to_blobs(words: DataFrame, sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Serialize each set in ``sizes`` to a ``(keys, set_bytes)`` row. Words must lie within the set's capacity."""
    return aggregate(
        _build_zero_filled_chunks(words, sizes, keys, CHUNK_BYTES, keys),
        keys,
        f"{JOINED_DATA} AS set_bytes",
    )


def merge_blobs(valid_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union valid blobs by key and size, returning ``(keys, n_words, n_blobs, n_members, set_bytes)``."""
    group_keys = [*keys, "n_words"]
    valid_df = materialize(valid_df.select(*group_keys, "set_bytes"))
    sizes = aggregate(valid_df, group_keys, "count(*) AS n_blobs")
    words = bitmaps.union_by_key(from_blobs(valid_df, group_keys), group_keys)
    counts = sizes.join(bitmaps.cardinalities(words, group_keys), group_keys, "left")
    merged = counts.join(
        force_shuffle_join(to_blobs(words, sizes, group_keys)), group_keys
    )
    return merged.selectExpr(
        *group_keys, "n_blobs", "coalesce(n_members, 0) AS n_members", "set_bytes"
    )


def to_chunks(
    words: DataFrame,
    sizes: DataFrame,
    keys: Sequence[str],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Serialize each set to ``(keys, chunk_index, chunk_count, data)`` rows without materializing the full blob."""
    return _build_zero_filled_chunks(
        words, sizes, keys, chunk_bytes, [*keys, "chunk_index"]
    )


def _build_zero_filled_chunks(
    words: DataFrame,
    sizes: DataFrame,
    keys: Sequence[str],
    chunk_bytes: int,
    partition_cols: Sequence[str],
) -> DataFrame:
    """Build chunks by shuffling only the non-zero words and then zero-filling the gaps. Offsets are in hex digits.

    The partition count is based on the output size, because AQE would base it on the much smaller shuffle size.
    """
    n_tasks = (
        sizes.selectExpr(f"sum({blobs.byte_size('n_words')})").first()[0] or 0
    ) // BYTES_PER_TASK + 1
    n_tasks = max(n_tasks, words.sparkSession.sparkContext.defaultParallelism)
    chunk_digits = 2 * chunk_bytes
    hex_values = words.selectExpr(
        *keys,
        f"2 * {blobs.byte_size('word_idx')} AS start",
        f"{int64_hex('word')} AS digits",
    )
    hex_values = hex_values.union(sizes.selectExpr(*keys, "0L", int32_hex("n_words")))
    chunk_index_expr = f"explode(sequence(start div {chunk_digits}, (start + length(digits) - 1) div {chunk_digits})) AS chunk_index"
    skipped_digits = f"int(greatest(chunk_index * {chunk_digits} - start, 0))"
    offset = f"int(greatest(start - chunk_index * {chunk_digits}, 0))"
    fragments = hex_values.selectExpr("*", chunk_index_expr).selectExpr(
        *keys,
        "chunk_index",
        "NULL AS chunk_count",
        f"{offset} AS offset",
        f"substring(digits, {skipped_digits} + 1, {chunk_digits} - {offset}) AS digits",
    )

    n_bytes = blobs.byte_size("n_words")
    n_chunks = ceil_div(n_bytes, chunk_bytes)
    end_markers = sizes.selectExpr(
        "*", f"explode(sequence(0, {n_chunks} - 1)) AS chunk_index"
    ).selectExpr(
        *keys,
        "chunk_index",
        f"int({n_chunks})",
        f"int(least(2 * {n_bytes} - chunk_index * {chunk_digits}, {chunk_digits}))",
        "''",
    )

    chunks = aggregate(
        fragments.union(end_markers).repartition(n_tasks, *partition_cols),
        [*keys, "chunk_index"],
        "max(chunk_count) AS chunk_count",
        "sort_array(collect_list(struct(offset, digits))) AS pieces",
    )
    previous_end = (
        "IF(nth = 0, 0, pieces[nth - 1].offset + length(pieces[nth - 1].digits))"
    )
    padded = f"transform(pieces, (piece, nth) -> concat(repeat('0', piece.offset - {previous_end}), piece.digits))"
    return chunks.selectExpr(
        *keys,
        "int(chunk_index) AS chunk_index",
        "chunk_count",
        f"unhex(array_join({padded}, '')) AS data",
    )


def from_chunks(
    chunks: DataFrame, keys: Sequence[str], chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Deserialize ``to_chunks`` output chunk by chunk. Words split across chunks are merged with bitwise OR."""
    start = f"(bigint(chunk_index) * {chunk_bytes} - {blobs.COUNT_BYTES})"
    aligned = f"concat(unhex(repeat('00', int({start} & 7))), data)"
    slices = chunks.selectExpr(
        *keys,
        "chunk_index",
        f"posexplode({split_bytes(aligned, _WORDS_PER_SLICE * blobs.WORD_BYTES)}) AS (nth, stretch)",
    ).where(f"stretch != unhex(repeat('00', {_WORDS_PER_SLICE * blobs.WORD_BYTES}))")
    word_bytes = f"rpad(substring(stretch, place * {blobs.WORD_BYTES} + 1, {blobs.WORD_BYTES}), {blobs.WORD_BYTES})"
    words = aggregate(
        slices.selectExpr(
            "*", f"explode(sequence(0, {_WORDS_PER_SLICE - 1})) AS place"
        ),
        [
            *keys,
            f"shiftright({start}, 3) + nth * {_WORDS_PER_SLICE} + place AS word_idx",
        ],
        f"bit_or({read_int64(word_bytes)}) AS word",
    )
    return words.where("word_idx >= 0 AND word != 0")
