"""SQL expressions for big-endian integers and binary slicing. Offsets are zero-based."""

from tablelens.functions.bits import low_int32
from tablelens.functions.sql import ceil_div, let


def int32_hex(value: str) -> str:
    """Format a 32-bit integer as 8 hex digits."""
    return f"lpad(hex(({value}) & 4294967295L), 8, '0')"


def int64_hex(value: str) -> str:
    """Format a 64-bit integer as 16 hex digits."""
    return f"lpad(hex({value}), 16, '0')"


def read_int32(data: str, offset: int | str = 0) -> str:
    """Read a signed 32-bit integer at the given byte offset."""
    return low_int32(f"bigint(conv(hex(substring({data}, {offset} + 1, 4)), 16, 10))")


def read_int64(data: str, offset: int | str = 0) -> str:
    """Read a signed 64-bit integer at the given byte offset."""
    return f"bigint(conv(hex(substring({data}, {offset} + 1, 8)), 16, -10))"


def split_bytes(data: str, chunk_size: int) -> str:
    """Split data into chunks of ``chunk_size`` bytes. The last may be shorter; empty input yields one chunk."""
    last_idx = f"int(greatest({ceil_div('length(whole)', chunk_size)}, 1) - 1)"
    chunks = f"transform(sequence(0, {last_idx}), nth -> substring(whole, nth * {chunk_size} + 1, {chunk_size}))"
    return let("whole", data, chunks)
