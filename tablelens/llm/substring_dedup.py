"""Substring deduplication: remove every repeated passage in a corpus using fixed-block anchors.

Each document is split into non-overlapping blocks of half a window, so every window contains a full block.
These blocks form the index, which is probed with every n-gram of the same length. A block that matches at
any other location is an anchor; only windows containing an anchor can be duplicates. Anchors are extended in
both directions to full windows, and matching windows are merged into maximal spans. Matching uses grouping
rather than pairwise comparison, so the cost stays linear in the word count even for a million copies of a passage.

Both stages look for duplicate fingerprints, which are packed into rows by bucket for the shuffle. The bucket
count grows with the corpus, so a window's collision probability stays at about 2**-44 at any scale.

Fingerprints are deduplicated map-side before being sent to their buckets. Locations of local duplicates are
confirmed immediately and partitioned by document, which avoids skew from hot passages. The set of confirmed
locations is independent of input row order, so a retried task sends each location to the same bucket.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tablelens.functions.sql import identifier, literal
from tablelens.llm.batches import Batches, map_batches
from tablelens.llm.corpus import (
    SPACE,
    WORD,
    covered_spans,
    document_key,
    text_or_empty,
    total_length,
    join_sparse_annotations,
    remove_spans,
)
from tablelens.llm.hashing import run_starts, window_hashes, word_hashes
from tablelens.operators.bloom import bloom_prefilter
from tablelens.relational import aggregate, force_shuffle_join
from tablelens.sources.workspace import (
    eager_shuffle_cleanup,
    keeps_only_result,
    materialize_with_metrics,
)

TEXT_BYTES_PER_BUCKET = 6 << 20

# Start location of an n-gram: the document key and the word offset.
LOCATION_DTYPE = np.dtype([("id", "<i8"), ("variant", "<i8"), ("start", "<i4")])
# A bucket's distinct keys with any locations to check (``places``), or confirmed duplicate locations (``settled``).
BUCKET_PAYLOAD_SCHEMA = "bucket INT, keys BINARY, places BINARY, settled BINARY"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs elsewhere, including in the same document.

    All occurrences are removed, so no tie-breaking is needed; duplicate rows also count as repeats. Words are
    compared exactly, ignoring the whitespace between them. Each word is removed with its trailing whitespace, and
    other formatting is preserved. Overwrites the text and adds ``n_removed`` and ``removed_spans``, measured in words.

    Null texts, empty texts and texts shorter than a window are unchanged. Texts of any length are processed
    in full. IDs may be null or duplicated. Existing columns with the output names are overwritten, and
    empty input produces empty output.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        spans = repeated_spans(docs, window, id_col, text_col)
    text = identifier(text_col)
    leading_whitespace = f"regexp_extract({text}, {literal(f'^[{SPACE}]*')}, 0)"
    words_with_whitespace = (
        f"regexp_extract_all({text}, {literal(f'{WORD}[{SPACE}]*')}, 0)"
    )

    def build_output_exprs(annotation: str) -> dict[str, str]:
        remaining_words = remove_spans(words_with_whitespace, f"{annotation}.spans")
        return {
            text_col: f"IF({annotation} IS NULL, {text}, concat_ws('', {leading_whitespace}, {remaining_words}))",
            "n_removed": total_length(f"{annotation}.spans"),
            "removed_spans": f"coalesce({annotation}.spans, array())",
        }

    return join_sparse_annotations(
        docs, document_key(id_col, text_col), spans, build_output_exprs
    )


@keeps_only_result
def repeated_spans(
    docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``(doc, spans)`` with the maximal repeated word spans of each document that has any."""
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = docs.selectExpr(
        f"{document_key(id_col, text_col)} AS doc",
        f"binary({text_or_empty(text_col)}) AS text",
    )
    texts = texts.select("doc.*", "text")
    n_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    n_buckets = max(
        n_bytes // TEXT_BYTES_PER_BUCKET,
        8 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    block = (window + 1) // 2

    # A false positive only costs an extra anchor extension, so 32-bit keys are enough for the probes.
    anchors, n_candidates = materialize_with_metrics(
        _find_repeats(texts, partial(_emit_block_keys, block, n_buckets), np.uint32),
        "count(*)",
    )
    candidates = bloom_prefilter(texts, anchors, n_candidates, "variant").join(
        force_shuffle_join(anchors), ["id", "variant"]
    )
    sorted_candidates = candidates.sortWithinPartitions("id", "variant")
    windows = _find_repeats(
        sorted_candidates,
        partial(_emit_window_keys, block, window, n_buckets),
        np.uint64,
    )
    return windows.selectExpr(
        "struct(id, variant) AS doc", f"{covered_spans('starts', window)} AS spans"
    )


def _find_repeats(
    texts: DataFrame, emit_payloads: Callable[[Batches], Batches], key_type: type
) -> DataFrame:
    """Return ``(id, variant, starts)`` for the emitted locations whose key occurs at least twice."""

    def find_bucket_duplicates(payloads: pa.Table) -> pa.Table:
        keys = [
            np.frombuffer(packed, key_type) for packed in payloads["keys"].to_pylist()
        ]
        locations = [
            np.frombuffer(packed, LOCATION_DTYPE)
            for packed in payloads["places"].to_pylist()
        ]
        query_keys = np.concatenate(
            [
                row_keys[: len(row_locations)]
                for row_keys, row_locations in zip(keys, locations)
            ]
        )
        sorted_keys = np.sort(np.concatenate(keys))
        next_indices = np.searchsorted(sorted_keys, query_keys) + 1
        is_duplicate = (next_indices < len(sorted_keys)) & (
            sorted_keys.take(next_indices, mode="clip") == query_keys
        )
        confirmed_locations = np.frombuffer(
            b"".join(payloads["settled"].to_pylist()), LOCATION_DTYPE
        )
        duplicates = np.concatenate(
            [np.concatenate(locations)[is_duplicate], confirmed_locations]
        )
        return pa.table({name: duplicates[name] for name in LOCATION_DTYPE.names})

    payloads = map_batches(texts, emit_payloads, BUCKET_PAYLOAD_SCHEMA)
    duplicates = payloads.groupBy("bucket").applyInArrow(
        find_bucket_duplicates, "id BIGINT, variant BIGINT, start INT"
    )
    return aggregate(
        duplicates, ["id", "variant"], "sort_array(collect_set(start)) AS starts"
    )


class _WordBatch:
    """Word hashes and positions for a batch of documents, flattened into contiguous arrays."""

    def __init__(self, batch: pa.RecordBatch):
        hashes_per_doc = [word_hashes(text) for text in batch["text"].to_pylist()]
        lengths = np.array([len(hashes) for hashes in hashes_per_doc])
        self.batch = batch
        self.hashes = np.concatenate(hashes_per_doc)
        self.first = np.cumsum(lengths) - lengths
        self.row = np.repeat(np.arange(len(lengths)), lengths)
        self.position = np.arange(len(self.hashes)) - self.first[self.row]
        self.remaining = lengths[self.row] - self.position

    def places(self, starts: np.ndarray) -> np.ndarray:
        locations = np.empty(len(starts), LOCATION_DTYPE)
        for name in ("id", "variant"):
            locations[name] = self.batch[name].to_numpy()[self.row[starts]]
        locations["start"] = self.position[starts]
        return locations


def _emit_block_keys(block: int, n_buckets: int, batches: Batches) -> Batches:
    """Yield payloads with the key of every ``block``-word n-gram and the locations of the aligned blocks.

    There are relatively few aligned blocks, so they are buffered until the task has read all its rows.
    """
    index = []
    for words in map(_WordBatch, batches):
        starts = np.flatnonzero(words.remaining >= block)
        keys = window_hashes(words.hashes, block)[starts]
        is_indexed = words.position[starts] % block == 0
        index.append((keys[is_indexed], words.places(starts[is_indexed])))
        probes = np.sort(keys[~is_indexed])
        probes = probes[run_starts(probes)]
        yield _pack_by_bucket(
            probes >> np.uint64(32), n_buckets, keys=probes.astype(np.uint32)
        )
    if index:
        keys, locations = map(np.concatenate, zip(*index))
        index.clear()
        yield from _pre_aggregate_keys(
            keys, keys >> np.uint64(32), locations, n_buckets, np.uint32
        )


def _emit_window_keys(
    block: int, window: int, n_buckets: int, batches: Batches
) -> Batches:
    """Yield payloads with the key and location of every window that contains an anchor from ``starts``."""
    for words in map(_WordBatch, batches):
        anchor_lists = words.batch["starts"]
        anchors = (
            np.repeat(words.first, anchor_lists.value_lengths().to_numpy())
            + anchor_lists.flatten().to_numpy()
        )
        has_anchor = np.zeros(len(words.hashes), bool)
        for offset in range(window - block + 1):
            has_anchor[anchors[words.position[anchors] >= offset] - offset] = True
        starts = np.flatnonzero(has_anchor & (words.remaining >= window))
        keys, bucket_hashes = (
            window_hashes(words.hashes, window, lane)[starts] for lane in (0, 1)
        )
        yield from _pre_aggregate_keys(
            keys, bucket_hashes, words.places(starts), n_buckets, np.uint64
        )


def _pre_aggregate_keys(
    keys: np.ndarray,
    bucket_hashes: np.ndarray,
    locations: np.ndarray,
    n_buckets: int,
    key_type: type,
) -> Batches:
    """Emit locally unique keys with their locations; emit duplicate keys once and mark their locations as confirmed."""
    sort_order = np.argsort(keys)
    is_run_start = run_starts(keys[sort_order])
    is_first = np.empty_like(is_run_start)
    is_unique = np.empty_like(is_run_start)
    is_first[sort_order], is_unique[sort_order] = is_run_start, is_run_start & np.roll(
        is_run_start, -1
    )
    is_representative = is_first & ~is_unique
    confirmed_locations = locations[~is_unique]
    yield _pack_by_bucket(
        bucket_hashes[is_unique],
        n_buckets,
        keys=keys[is_unique].astype(key_type),
        places=locations[is_unique],
    )
    yield _pack_by_bucket(
        bucket_hashes[is_representative],
        n_buckets,
        keys=keys[is_representative].astype(key_type),
    )
    yield _pack_by_bucket(
        confirmed_locations["variant"].astype(np.uint64),
        n_buckets,
        settled=confirmed_locations,
    )


def _pack_by_bucket(
    bucket_hashes: np.ndarray, n_buckets: int, **arrays: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition the arrays and serialize them into one payload row per non-empty bucket."""
    buckets = (bucket_hashes % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    sort_order = np.argsort(buckets, kind="stable")
    bucket_starts = np.flatnonzero(run_starts(buckets[sort_order]))
    packed = dict.fromkeys(("keys", "places", "settled"), [b""] * len(bucket_starts))
    for name, values in arrays.items():
        packed[name] = [
            part.tobytes() for part in np.split(values[sort_order], bucket_starts)[1:]
        ]
    columns = {name: pa.array(parts, pa.binary()) for name, parts in packed.items()}
    return pa.record_batch(
        {"bucket": buckets[sort_order[bucket_starts]].astype(np.int32), **columns}
    )
