"""Split payloads into numbered chunks and encode chunks as self-describing frames.

A *chunk table* has ``message_id``, ``chunk_count``, ``chunk_index`` (zero-based) and ``data``. A *frame* is
a header with those three numbers as big-endian int32, followed by the data.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tablelens.functions.binary import int32_hex, read_int32, split_bytes
from tablelens.functions.sql import ceil_div
from tablelens.relational import (
    aggregate,
    broadcast_if_small,
    lookup_join,
    force_shuffle_join,
    with_computed,
)
from tablelens.sources.workspace import materialize, materialize_with_metrics

# The channel's maximum frame size, split into header and data.
FRAME_BYTES = 260_000
HEADER_BYTES = 12
CHUNK_BYTES = FRAME_BYTES - HEADER_BYTES

RESTORED_BYTES_PER_TASK = 64 << 20
# Messages up to this size, including duplicate chunks and headers, are shuffled to one task without prior checks.
MAX_ORDINARY_BYTES = 64 << 20

ID_FITS_HEADER = "message_id BETWEEN 0 AND 2147483647"
JOINED_DATA = "listagg(data) WITHIN GROUP (ORDER BY chunk_index)"

Transform = Callable[[DataFrame], DataFrame]


def split(messages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split ``payload`` into one row per chunk. An empty payload yields one empty chunk; null payloads are dropped."""
    if chunk_bytes < 1:
        raise ValueError("a chunk must hold at least one byte")
    with_chunk_count = messages.where("payload IS NOT NULL").selectExpr(
        "*",
        f"int(greatest({ceil_div('length(payload)', chunk_bytes)}, 1)) AS chunk_count",
    )
    chunks_expr = (
        f"posexplode({split_bytes('payload', chunk_bytes)}) AS (chunk_index, data)"
    )
    return with_chunk_count.selectExpr("* EXCEPT (payload)", chunks_expr)


def join(chunks: DataFrame, keys: Sequence[str] = ("message_id",)) -> DataFrame:
    """Reassemble the output of ``split`` into ``(keys, chunk_count, payload)`` for each complete message.

    Chunks may be out of order or duplicated. An oversized message is shuffled to a single task only if it is
    complete, and only after its chunks have been deduplicated in parallel.
    """
    group_keys = [*keys, "chunk_count"]

    def reassemble(df: DataFrame) -> DataFrame:
        deduplicated = aggregate(df, [*group_keys, "chunk_index"], "min(data) AS data")
        assembled = aggregate(
            deduplicated,
            group_keys,
            "count(*) AS n_chunks",
            f"{JOINED_DATA} AS payload",
        )
        return assembled.where("n_chunks = chunk_count").drop("n_chunks")

    def reassemble_skewed(df: DataFrame) -> DataFrame:
        counts = aggregate(df, group_keys, "count(DISTINCT chunk_index) AS n_chunks")
        return reassemble(
            lookup_join(
                df,
                materialize(counts.where("n_chunks < chunk_count")),
                group_keys,
                "left_anti",
            )
        )

    return transform_by_message_skew(chunks, group_keys, reassemble, reassemble_skewed)


def transform_by_message_skew(
    chunks: DataFrame,
    group_keys: Sequence[str],
    regular_fn: Transform,
    skewed_fn: Transform,
) -> DataFrame:
    """Apply equivalent transforms to regular messages and the few oversized ones, and union the results.

    Message sizes are computed in one pass. ``regular_fn`` receives chunks partitioned by message, so the data is
    shuffled once regardless of any grouping or ranking within a message. ``skewed_fn`` must handle skew itself.
    """
    key_expr = f"struct({', '.join(group_keys)}) AS _message"
    sizes = aggregate(chunks, [key_expr], "sum(length(data) + 64L) AS n_bytes")
    skewed_keys, n_skewed = materialize_with_metrics(
        sizes.where(f"n_bytes > {MAX_ORDINARY_BYTES}"), "count(*)"
    )
    if not n_skewed:
        return regular_fn(chunks.repartition(*group_keys))
    keyed, skewed_keys = chunks.selectExpr("*", key_expr), broadcast_if_small(
        skewed_keys, n_skewed
    )
    regular, skewed = (
        lookup_join(keyed, skewed_keys, ["_message"], how).drop("_message")
        for how in ("anti", "semi")
    )
    return regular_fn(regular.repartition(*group_keys)).unionByName(skewed_fn(skewed))


def frame(chunks: DataFrame) -> DataFrame:
    """Replace ``data`` with the encoded ``frame_bytes``. The job fails if a message ID does not fit the header."""
    checked_id = f"IF({ID_FITS_HEADER}, message_id, raise_error('a message id does not fit the frame header'))"
    header = ", ".join(map(int32_hex, (checked_id, "chunk_count", "chunk_index")))
    return chunks.selectExpr(
        "*", f"concat(unhex(concat({header})), data) AS frame_bytes"
    ).drop("data")


def send(messages: DataFrame) -> DataFrame:
    """Return the frames of all messages whose ID fits the header. No shuffle is required."""
    return frame(split(messages.where(ID_FITS_HEADER)))


def find_unsendable_messages(messages: DataFrame) -> DataFrame:
    """Return the messages whose ID does not fit the header."""
    return messages.where(f"NOT ({ID_FITS_HEADER})")


def parse_frames(frames: DataFrame) -> DataFrame:
    """Decode ``frame_bytes`` into the chunk columns and add the header validation result as ``verdict``."""

    def if_has_header(expr: str) -> str:
        return f"IF(length(frame_bytes) >= {HEADER_BYTES}, {expr}, NULL)"

    decoded = with_computed(
        frames,
        message_id=if_has_header(f"bigint({read_int32('frame_bytes', 0)})"),
        chunk_count=if_has_header(read_int32("frame_bytes", 4)),
        chunk_index=if_has_header(read_int32("frame_bytes", 8)),
    )
    status_expr = """CASE
        WHEN message_id IS NULL THEN 'no_header'
        WHEN message_id < 0 THEN 'bad_id'
        WHEN chunk_count < 1 THEN 'bad_count'
        WHEN chunk_index < 0 OR chunk_index >= chunk_count THEN 'bad_index'
        ELSE 'ok'
    END"""
    data_expr = if_has_header(f"substring(frame_bytes, {HEADER_BYTES + 1})")
    return decoded.selectExpr("*", f"{data_expr} AS data", f"{status_expr} AS verdict")


def valid_chunks(frames: DataFrame) -> DataFrame:
    """Return the chunks decoded from frames with a valid header."""
    return parse_frames(frames).where("verdict = 'ok'").drop("verdict", "frame_bytes")


def deduplicate(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a store of distinct ``data`` values and a chunk manifest that references them by ``data_sha256``."""
    hashed = chunks.selectExpr(
        "*", "length(data) AS n_bytes", "sha2(data, 256) AS data_sha256"
    )
    return aggregate(hashed, ["data_sha256"], "any_value(data) AS data"), hashed.drop(
        "data"
    )


def restore(store: DataFrame, manifest: DataFrame) -> DataFrame:
    """Reverse ``deduplicate`` by joining ``data`` from the store back onto the manifest.

    A chunk shared by many messages takes little space in the manifest but expands in the join. The join is
    therefore salted, with one salt value per ``RESTORED_BYTES_PER_TASK`` of a chunk's output.
    """
    salts = aggregate(
        manifest,
        ["data_sha256"],
        f"sum(n_bytes + 64L) div {RESTORED_BYTES_PER_TASK} + 1 AS n_lanes",
    )
    salted_manifest = lookup_join(manifest, salts, ["data_sha256"]).selectExpr(
        *manifest.columns, "pmod(xxhash64(message_id, chunk_index), n_lanes) AS lane"
    )
    replicas = store.join(salts, "data_sha256").selectExpr(
        *store.columns, "explode(sequence(0, n_lanes - 1)) AS lane"
    )
    return salted_manifest.join(
        force_shuffle_join(replicas), ["data_sha256", "lane"]
    ).drop("lane")
