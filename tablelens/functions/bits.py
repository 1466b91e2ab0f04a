"""SQL expressions for bitsets packed into 64-bit words: position p is bit p mod 64 of word p div 64."""

WORD_BITS = 64

# Seed for bitset fingerprints; also the fingerprint of the empty set.
FINGERPRINT_SEED = 1234


def word_index(position: str) -> str:
    """Return the index of the word containing a bit position."""
    return f"shiftright(bigint({position}), 6)"


def bit_mask(position: str) -> str:
    """Build a 64-bit mask with only the position's bit set."""
    return f"shiftleft(1L, int(({position}) & 63))"


def has_bit(word: str, position: str) -> str:
    """Check whether the position's bit is set in its word. A null word is treated as 0."""
    return f"((coalesce({word}, 0L) & {bit_mask(position)}) != 0)"


def bit_length(word: str) -> str:
    """Return the index of the highest set bit of a non-zero word, plus 1."""
    return f"length(bin({word}))"


def span_mask(word_idx: str, first_pos: str, last_pos: str) -> str:
    """Build a mask of the word's bits from ``first_pos`` to ``last_pos``, both inclusive."""
    low = f"int(greatest({first_pos} - {word_idx} * 64, 0))"
    high = f"int(least({last_pos} - {word_idx} * 64, 63))"
    return f"(shiftleft(-1L, {low}) & shiftrightunsigned(-1L, 63 - {high}))"


def low_int32(value: str) -> str:
    """Return the low 32 bits of a 64-bit value as a signed integer."""
    return f"int(shiftright(shiftleft({value}, 32), 32))"


def weighted_word(word: str, word_idx: str) -> str:
    """Multiply a word by its 1-based index, wrapping at 64 bits.

    ANSI mode raises on overflow, so the two halves of the word are multiplied separately.
    """
    low = f"(({word} & 4294967295L) * ({word_idx} + 1))"
    high = f"(shiftright({word}, 32) * ({word_idx} + 1) + shiftright({low}, 32))"
    return f"(shiftleft({high}, 32) | ({low} & 4294967295L))"


def fingerprint(weighted_xor: str) -> str:
    """Compute a bitset's 32-bit fingerprint from the XOR of all its weighted words."""
    return low_int32(
        f"shiftright({weighted_xor}, 32) ^ {weighted_xor} ^ {FINGERPRINT_SEED}"
    )
