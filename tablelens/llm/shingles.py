"""Word shingle sets for documents, with their sizes, rarest-first prefixes and bit signatures."""

from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length
from xxhash import xxh3_128_digest

from tablelens.llm.batches import Batches, map_batches, map_rows
from tablelens.llm.hashing import run_starts, window_hashes, word_hashes

# The frequency sketch scales with the corpus size in bytes. It is split into stripes and capped at 32 MiB.
TEXT_BYTES_PER_COUNTER = 16
STRIPE_COUNTERS = 4096
MAX_STRIPES = 2048

SIGNATURE_WORDS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: a Jaccard similarity of at least ``threshold`` over shingles of ``shingle_words`` words.

    Prefixes are extended to require up to ``max_matches`` shared shingles. This only affects performance.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    max_matches: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.max_matches) < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the counts at least 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, so that ties are resolved with exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles, after ASCII lowercasing.

    A text shorter than ``shingle_words`` yields a single shingle of all its words; a text with no words yields none.
    """
    words = word_hashes(text.lower())
    shingles = np.sort(window_hashes(words, min(shingle_words, len(words)) or 1))
    return shingles[run_starts(shingles)]


def with_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace the binary ``text`` column with a ``shingles`` column of shingle hashes."""
    return map_rows(
        texts,
        ["text"],
        lambda text: (shingle_set(text, shingle_words).view(np.int64),),
        "shingles ARRAY<BIGINT>",
    )


def with_set_summaries(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replace binary ``text`` with its shingle set's ``size``, ``digest``, ``signature`` and longest ``prefix``.

    The prefix holds the rarest shingles under a corpus-wide ordering. Each shingle flips one signature bit,
    so the Hamming distance between two signatures is a lower bound on the size of their sets' symmetric difference.
    """
    frequencies = texts.sparkSession.sparkContext.broadcast(
        frequency_sketch(texts, similarity.shingle_words)
    )
    summarize = partial(
        _summarize_shingle_set, similarity, similarity.ratio, frequencies
    )
    return map_rows(
        texts,
        ["text"],
        summarize,
        "size BIGINT, digest BINARY, signature ARRAY<BIGINT>, prefix ARRAY<BIGINT>",
    )


def _summarize_shingle_set(
    similarity: SimilarityConfig,
    ratio: tuple[int, int],
    frequencies: Broadcast,
    text: bytes,
) -> tuple:
    shingles = shingle_set(text, similarity.shingle_words)
    prefix_length = (
        len(shingles) * (ratio[1] - ratio[0]) // ratio[1] + similarity.max_matches
    )
    prefix_indices = np.argsort(
        frequencies.value[_counter_indexes(shingles, len(frequencies.value))],
        kind="stable",
    )[:prefix_length]
    flip_counts = np.bincount(
        (shingles % np.uint64(64 * SIGNATURE_WORDS)).astype(int),
        minlength=64 * SIGNATURE_WORDS,
    )
    signature = np.packbits(flip_counts & 1).view(np.int64)
    return (
        len(shingles),
        xxh3_128_digest(shingles.tobytes()),
        signature,
        shingles[prefix_indices].view(np.int64),
    )


def frequency_sketch(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """Estimate each shingle's document frequency across the corpus using hashed counters.

    Any shingle ordering produces the same matches, so the sketch only needs to rank common shingles last.
    """
    n_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    n_stripes = min(
        n_bytes // (TEXT_BYTES_PER_COUNTER * STRIPE_COUNTERS) + 1, MAX_STRIPES
    )
    schema = "stripe INT, counts BINARY"
    partial_counts = map_batches(
        texts.select("text"), partial(_count_shingles, shingle_words, n_stripes), schema
    )
    sketch = np.zeros((n_stripes, STRIPE_COUNTERS), np.float32)
    for stripe, counts in map_batches(
        partial_counts.repartition("stripe"), _merge_counters, schema
    ).collect():
        sketch[stripe] = np.frombuffer(counts, np.float32)
    return sketch.ravel()


def _counter_indexes(shingles: np.ndarray, n_counters: int) -> np.ndarray:
    return ((shingles >> np.uint64(16)) % np.uint64(n_counters)).astype(int)


def _count_shingles(shingle_words: int, n_stripes: int, batches: Batches) -> Batches:
    """Count the shingles in one partition, storing each stripe in the smallest dtype that fits."""
    counts = np.zeros(n_stripes * STRIPE_COUNTERS, np.uint32)
    for batch in batches:
        shingles = np.concatenate(
            [shingle_set(text, shingle_words) for text in batch["text"].to_pylist()]
        )
        np.add.at(counts, _counter_indexes(shingles, len(counts)), np.uint32(1))
    stripes = enumerate(counts.reshape(n_stripes, STRIPE_COUNTERS))
    yield _pack_stripes(
        {
            idx: stripe.astype(np.min_scalar_type(stripe.max()))
            for idx, stripe in stripes
            if stripe.any()
        }
    )


def _merge_counters(batches: Batches) -> Batches:
    totals = defaultdict(lambda: np.zeros(STRIPE_COUNTERS, np.uint64))
    for batch in batches:
        for stripe, counts in zip(
            batch["stripe"].to_pylist(), batch["counts"].to_pylist()
        ):
            totals[stripe] += np.frombuffer(
                counts, f"u{len(counts) // STRIPE_COUNTERS}"
            )
    yield _pack_stripes(
        {stripe: counts.astype(np.float32) for stripe, counts in totals.items()}
    )


def _pack_stripes(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
    packed = pa.array([stripe.tobytes() for stripe in counts.values()], pa.binary())
    return pa.record_batch(
        {"stripe": pa.array(list(counts), pa.int32()), "counts": packed}
    )
