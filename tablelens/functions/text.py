"""SQL expressions for formatting, normalizing, hashing and comparing values as strings."""

from pyspark.sql.types import DataType, DoubleType, FloatType

from tablelens.functions.sql import literal

DIGEST_LENGTH = 64

# Number format with enough decimal places for the smallest double.
_PLAIN_DECIMAL_FORMAT = "concat('0.0', repeat('#', 339))"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire text matches. Unlike ``$``, the end anchor does not allow a trailing newline."""
    return f"({text} RLIKE {literal(rf'\A(?:{pattern})\z')})"


def sha256(value: str) -> str:
    """Compute the lowercase hex SHA-256 digest of a non-null value.

    Spark treats ``sha2`` as nullable, so without ``coalesce`` it would hash twice to filter null join keys.
    """
    return f"coalesce(sha2({value}, 256), '')"


def is_digest(text: str) -> str:
    """Check whether the text is a lowercase hex SHA-256 digest."""
    return matches(text, f"[0-9a-f]{{{DIGEST_LENGTH}}}")


def comparison_key(value: str) -> str:
    """Build a grouping or join key of at most 64 bytes for a string or binary value.

    Short values are used as is, and longer ones are replaced by the SHA-256 of their full content.
    A digest is longer than any unhashed value, so the two cannot collide.
    """
    return f"IF(octet_length({value}) < {DIGEST_LENGTH}, string({value}), sha2({value}, 256))"


def parse_int(text: str) -> str:
    """Parse an optional sign and ASCII digits as a 32-bit integer, returning null if invalid."""
    return f"IF({matches(text, '[+-]?[0-9]+')}, try_cast({text} AS INT), NULL)"


def normalized(text: str) -> str:
    """Trim spaces, lowercase A-Z and normalize integers such as 007 or 7.0 to 7. Empty results become null."""
    trimmed = f"trim({text})"
    ascii_lowered = f"translate({trimmed}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    lowered = (
        f"IF(octet_length({text}) = length({text}), lower({trimmed}), {ascii_lowered})"
    )
    int_pattern = literal(r"\A(?:0(?=[0-9]))*+([0-9]++)(?:\.0++)?\z")
    return f"""CASE
        WHEN startswith({trimmed}, '0') OR endswith({trimmed}, '0') THEN regexp_replace({lowered}, {int_pattern}, '$1')
        WHEN {trimmed} != '' THEN {lowered}
    END"""


def as_text(value: str, data_type: DataType) -> str:
    """Format a typed value as a string for comparison. Floating-point values never use scientific notation."""
    if not isinstance(data_type, (DoubleType, FloatType)):
        return f"string({value})"
    magnitude = f"abs({value})"
    has_exponent = f"({magnitude} >= 1E7 AND {magnitude} < double('inf')) OR ({magnitude} < 1E-3 AND {magnitude} > 0)"
    formatted = f"IF({has_exponent}, format_number({value}, {_PLAIN_DECIMAL_FORMAT}), string({value}))"
    if isinstance(data_type, FloatType):
        return formatted
    # Before Java 19, large doubles are formatted with more digits than are needed to round-trip.
    candidates = (f"bround(bigint({value}), {-n})" for n in (4, 3, 2, 1))
    int_branches = " ".join(
        f"WHEN double({rounded}) = {value} THEN {rounded}" for rounded in candidates
    )
    fmt_branches = " ".join(
        f"WHEN double(format_string('%.{n}e', {value})) = {value} THEN '%.{n}e'"
        for n in (14, 15)
    )
    scientific = f"format_string(CASE {fmt_branches} ELSE '%.16e' END, {value})"
    return f"""CASE
        WHEN {magnitude} < 1E16 OR {magnitude} >= 1E37 THEN {formatted}
        WHEN {magnitude} < 9.223372E18 THEN concat(CASE {int_branches} ELSE bigint({value}) END, '.0')
        WHEN {magnitude} < 1E37 THEN string(CAST({scientific} AS DECIMAL(38, 1)))
    END"""
