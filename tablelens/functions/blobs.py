"""Bitset serialization format: a big-endian int32 word count followed by that many int64 words."""

from tablelens.functions import bits
from tablelens.functions.binary import read_int32, read_int64
from tablelens.functions.sql import indexes, let

COUNT_BYTES = 4
WORD_BYTES = 8


def byte_size(n_words: str) -> str:
    """Return the byte size of a blob with ``n_words`` words, which is also the offset of the word at that index."""
    return f"({COUNT_BYTES} + {WORD_BYTES} * bigint({n_words}))"


def word_count(blob: str) -> str:
    """Read the word count from a blob's header."""
    return read_int32(blob)


def is_valid(blob: str, n_words: str) -> str:
    """Check that a blob contains its declared number of words. Allows trailing bytes and never returns null."""
    return f"coalesce({n_words} >= 0 AND length({blob}) >= {byte_size(n_words)}, false)"


def words(blob: str, n_words: str) -> str:
    """Deserialize a valid blob into an array of words."""
    word = read_int64("whole", f"int({byte_size('nth')})")
    return let("whole", blob, f"transform({indexes(n_words)}, nth -> {word})")


def members(blob: str, n_words: str) -> str:
    """Return the positions of the set bits in a valid blob, in ascending order."""
    set_bits = "filter(sequence(0, 63), bit -> bit_get(word, bit) = 1)"
    positions = f"IF(word = 0, array(), transform({set_bits}, bit -> idx * 64L + bit))"
    return f"flatten(transform({words(blob, n_words)}, (word, idx) -> {positions}))"


def fingerprint(blob: str, n_words: str) -> str:
    """Compute the 32-bit fingerprint of the bitset in a valid blob."""
    weighted_words = f"transform({words(blob, n_words)}, (word, idx) -> {bits.weighted_word('word', 'idx')})"
    return f"aggregate({weighted_words}, 0L, (mixed, part) -> mixed ^ part, mixed -> {bits.fingerprint('mixed')})"


def canonicalize(blob: str, n_words: str) -> str:
    """Strip trailing bytes from a valid blob, so blobs are equal exactly when their word counts and words match."""
    return f"substring({blob}, 1, int({byte_size(n_words)}))"
