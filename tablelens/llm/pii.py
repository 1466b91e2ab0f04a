"""PII detection using validated regex patterns and a semi-Markov conditional random field (CRF).

Regex patterns detect strictly formatted values: email addresses, IP addresses, card numbers and international
phone numbers. The model detects free-form entities such as names, street addresses and locally formatted numbers.
It scores whole spans by length, shape, digit count, checksum and context, and predicts boundaries and entity
types jointly. The entity types come from the training data.

Every span of at most ``MAX_SPAN_TOKENS`` tokens is a candidate, so only the training labels determine what is
detected. Candidates are pruned using an upper bound on their score, and the rest are scored for each entity type.
Documents are scanned within their input partitions, without a shuffle. The model has a fixed size.
"""

import re
import struct
import sys
from bisect import bisect_left
from codecs import utf_32_le_decode
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache, partial
from itertools import accumulate, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from tablelens.llm.batches import map_columns, map_rows
from tablelens.llm.hashing import MULTIPLIERS, run_starts
from tablelens.llm.semi_markov import FEATURE_BITS, Candidates, Example, SemiMarkovCrf
from tablelens.relational import bounded_sample

SPANS = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, by_pattern: BOOLEAN>>"
MAX_SPAN_TOKENS = 14
CONTEXT_TOKENS = 3
# The digit count feature is capped at this value.
MANY_DIGITS = 24
# Candidates are scored in chunks of this many tokens to bound memory usage on long texts.
STRETCH_TOKENS = 1024
# Short texts are concatenated up to roughly this size so that they share scoring chunks and a vocabulary.
GROUP_CHARS = 1 << 19

TOKEN = re.compile(r"(\w+|\S)")
DIGIT = re.compile("[0-9]")
TRAITS = struct.Struct("8Q")
SPAN_LENGTHS = np.arange(1, MAX_SPAN_TOKENS + 1)[:, None]
SPAN_FACTORS = np.cumprod(np.full(MAX_SPAN_TOKENS, MULTIPLIERS[0]))[:, None]
# Radix for packing a span's counts of digits, lowercase words, capitalised words and inner gaps into one integer.
COUNT_BASE = MAX_SPAN_TOKENS + 1
# Span-level features are indexed first, followed by boundary features.
N_SPAN_FEATURES = 7

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Return whether a string of digits has a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_card(match: re.Match) -> bool:
    digits = _extract_digits(match)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_ip(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


# Regex and validator for each entity type. The first two deliberately consume incomplete matches and let the
# validator reject them, because retrying from every character of a failed match would take quadratic time.
PATTERNS: dict[str, tuple[re.Pattern, Callable[[re.Match], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda match: bool(match[1]),
    ),
    "ip": (re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}


@dataclass(frozen=True)
class Tagger:
    """A trained CRF and its entity types, which correspond to labels starting at 1."""

    kinds: tuple[str, ...]
    crf: SemiMarkovCrf

    @cached_property
    def count_ceilings(self) -> np.ndarray:
        """Upper bounds on the count features' score, indexed by packed counts. The last entry is the global maximum."""
        counts = np.arange((MANY_DIGITS + 1) * COUNT_BASE**3)
        features = (
            _count_features(counts, np.array([luhn_sum])) for luhn_sum in (0, 1)
        )
        upper_bounds = np.maximum(*map(self.crf.best_scores, features))
        return np.append(upper_bounds, upper_bounds.max())


def train_tagger(
    labelled: DataFrame,
    max_sequences: int = 4000,
    max_sequence_tokens: int = 256,
    n_epochs: int = 3,
) -> Tagger:
    """Train a tagger on ``(text, spans)``, where spans are structs of ``kind``, ``start`` and ``end`` in code points.

    Executors split the texts into sequences between labelled spans and compute the features. The weights are
    then fitted on a hash-based sample of up to ``max_sequences`` sequences of at most ``max_sequence_tokens``
    tokens. Spans that match no candidate are ignored, and a model trained without spans detects nothing.
    """
    kinds_df = (
        labelled.selectExpr("explode(spans.kind) AS kind")
        .where("kind IS NOT NULL")
        .distinct()
    )
    kinds = tuple(sorted(row.kind for row in kinds_df.collect()))
    fields = (
        "n_tokens: INT, starts: BINARY, ends: BINARY, features: BINARY, labels: BINARY"
    )
    featurize = partial(_build_examples, kinds, max_sequence_tokens)
    sequences_df = map_rows(
        labelled.select("text", "spans"),
        ["text", "spans"],
        featurize,
        f"examples ARRAY<STRUCT<{fields}>>",
    )
    sample_df = bounded_sample(
        sequences_df.selectExpr("inline(examples)"), max_sequences, "features", "labels"
    )
    examples = []
    for n_tokens, *buffers in sample_df.collect() if kinds else ():
        starts, ends, features, labels = (
            np.frombuffer(buffer, np.int32) for buffer in buffers
        )
        examples.append(
            Example(
                n_tokens,
                Candidates(starts, ends, features.reshape(len(starts), -1)),
                labels,
            )
        )
    return Tagger(kinds, SemiMarkovCrf.fit(examples, len(kinds), n_epochs))


def find_personal_data(
    docs: DataFrame, tagger: Tagger, text_col: str = "text"
) -> DataFrame:
    """Add a ``spans`` column of ``(kind, start, end, by_pattern)`` structs, sorted by start offset.

    Offsets are in code points. Each pattern yields its leftmost non-overlapping matches, which are then validated.
    Matches of different types may overlap, and ties follow the order of ``PATTERNS``. Predicted spans are added
    only if they overlap no pattern match. Null and empty texts have no spans, long texts are never truncated,
    and duplicate rows get the same result. Other columns are preserved, except an existing ``spans`` column.
    An empty input produces an empty result.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)
    return map_columns(
        docs,
        [text_col],
        partial(_detect_spans, broadcast_tagger),
        f"spans {SPANS}",
        keep_inputs=True,
    )


def pattern_spans(text: str) -> list[Span]:
    """Return all pattern matches that pass validation, sorted by start offset."""
    spans = (
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match)
    )
    return sorted(spans, key=lambda span: span[1])


def _detect_spans(tagger: Broadcast, column: pa.Array) -> tuple[list[list[tuple]]]:
    texts = [text or "" for text in column.to_pylist()]
    batch_ids = np.cumsum([len(text) for text in texts]) // GROUP_CHARS
    predictions = chain.from_iterable(
        _predict_spans(tagger.value, texts[batch]) for batch in _run_slices(batch_ids)
    )
    return (list(map(_merge_spans, map(pattern_spans, texts), predictions)),)


def _predict_spans(tagger: Tagger, texts: Sequence[str]) -> list[list[Span]]:
    """Return the entity spans in the highest-scoring segmentation of each text."""
    sequence = _TokenSequence(texts)
    spans = [[] for _ in texts]
    for text_idx, chunks in groupby(sequence.stretches(tagger), itemgetter(0)):
        offsets = sequence.offsets[sequence.first_tokens[text_idx] :]
        for start, end, label in tagger.crf.best_segments(map(itemgetter(1), chunks)):
            spans[text_idx].append(
                (
                    tagger.kinds[label - 1],
                    offsets[start, 0].item(),
                    offsets[end - 1, 1].item(),
                )
            )
    return spans


def _merge_spans(matched: list[Span], tagged: list[Span]) -> list[tuple]:
    """Merge pattern matches with predicted spans, dropping predictions that overlap a match."""
    starts = [start for _, start, _ in matched]
    max_ends = [0, *accumulate((end for *_, end in matched), max)]
    spans = [(*span, True) for span in matched]
    spans += [
        (kind, start, end, False)
        for kind, start, end in tagged
        if max_ends[bisect_left(starts, end)] <= start
    ]
    return sorted(spans, key=lambda span: span[1])


def _run_slices(sorted_values: np.ndarray) -> list[slice]:
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(run_starts(sorted_values)), len(sorted_values)]
        )
    ]


def _build_examples(
    kinds: tuple[str, ...], max_tokens: int, text: str | None, spans: np.ndarray | None
) -> tuple[list[tuple]]:
    if not text or not TOKEN.search(text):
        return ([],)
    labels, examples, prev_end = {}, [], 0
    valid_spans = (
        span
        for span in (() if spans is None else spans)
        if span and None not in span.values()
    )
    for span in sorted(valid_spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= prev_end:
            labels[span["start"], span["end"]], prev_end = (
                kinds.index(span["kind"]) + 1,
                span["end"],
            )
    sequence = _TokenSequence([text])
    for chunk_start, chunk_end in _pieces(
        sequence.offsets[:-CONTEXT_TOKENS], labels, max_tokens
    ):
        candidates = sequence.candidates(chunk_start, chunk_end)
        starts, ends, features = (
            column[candidates.starts >= chunk_start] for column in candidates
        )
        char_ranges = zip(
            sequence.offsets[starts, 0].tolist(), sequence.offsets[ends - 1, 1].tolist()
        )
        columns = (
            starts - chunk_start,
            ends - chunk_start,
            features,
            np.array([labels.get(bounds, 0) for bounds in char_ranges]),
        )
        examples.append(
            (
                chunk_end - chunk_start,
                *(column.astype(np.int32).tobytes() for column in columns),
            )
        )
    return (examples,)


def _pieces(
    offsets: np.ndarray, spans: Iterable[tuple[int, int]], max_tokens: int
) -> Iterator[tuple[int, int]]:
    """Yield ranges of at most ``max_tokens`` tokens covering a text, without splitting spans that fit in one range."""
    is_inside_span = np.zeros(len(offsets) + 1, bool)
    for start, end in spans:
        is_inside_span[
            bisect_left(offsets[:, 0], start + 1) : bisect_left(offsets[:, 0], end)
        ] = True
    chunk_start = 0
    while chunk_start < len(offsets):
        max_end = min(chunk_start + max_tokens, len(offsets))
        chunk_end = next(
            (idx for idx in range(max_end, chunk_start, -1) if not is_inside_span[idx]),
            max_end,
        )
        yield chunk_start, chunk_end
        chunk_start = chunk_end


@cache
def _code_point_mask(pattern: str) -> np.ndarray:
    """Return a boolean mask of the code points that match a single-character pattern."""
    codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    mask = np.zeros(len(codes), bool)
    for match in re.finditer(
        f"{pattern}+", codes.tobytes().decode("utf-32-le", "surrogatepass")
    ):
        mask[match.start() : match.end()] = True
    return mask


def _tokenize(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end code point offsets of ``TOKEN`` matches and their ``_token_features``, one column each."""
    in_word = _code_point_mask(r"\w")[codes]
    in_token = _code_point_mask(r"\S")[codes]
    is_boundary = ~np.pad(in_word[:-1] & in_word[1:], 1)
    starts = np.flatnonzero(in_token & is_boundary[:-1])
    ends = np.flatnonzero(in_token & is_boundary[1:]) + 1
    buffers = map(
        pa.py_buffer,
        (np.append(0, np.cumsum(ends - starts)) * codes.itemsize, codes[in_token]),
    )
    tokens = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, *buffers]
    ).dictionary_encode()
    vocabulary = tokens.dictionary.to_numpy(zero_copy_only=False)
    features = np.frombuffer(
        b"".join(map(_token_features, vocabulary)), np.uint64
    ).reshape(len(vocabulary), -1)
    return starts, ends, features.T.take(tokens.indices.to_numpy(), 1)


@lru_cache(maxsize=1 << 16)
def _token_features(codes: bytes) -> bytes:
    """Pack a token's word, shape and coarse shape hashes, case flags, digit count and two Luhn sums."""
    token = utf_32_le_decode(codes)[0]
    is_lowercase_word = token.isalpha() and token.islower()
    shape_features = _shape_features(
        "a" if is_lowercase_word else "".join(map(_character_class, token))
    )
    if is_lowercase_word or not DIGIT.search(token):
        return TRAITS.pack(
            xxh3_64_intdigest(token.lower().encode()), *shape_features, 0, 0, 0
        )
    digits = [int(digit) for digit in DIGIT.findall(token)][::-1]
    luhn_sums = (
        sum(
            sum(divmod(digit << (idx + parity) % 2, 10))
            for idx, digit in enumerate(digits)
        )
        for parity in (0, 1)
    )
    return TRAITS.pack(shape_features[0], *shape_features, len(digits), *luhn_sums)


@lru_cache(maxsize=1 << 16)
def _character_class(c: str) -> str:
    return "0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c


@lru_cache(maxsize=1 << 12)
def _shape_features(classes: str) -> tuple[int, int, bool, bool]:
    coarse = re.sub(r"(.)\1+", r"\1", classes)
    coarse = coarse if len(coarse) <= 3 else "mixed"
    shape = (
        f"{coarse}{min(len(classes), 20)}" if coarse in ("0", "A", "mixed") else coarse
    )
    return (
        xxh3_64_intdigest(shape.encode()),
        xxh3_64_intdigest(coarse.encode()),
        coarse == "a",
        coarse == "Aa",
    )


class _TokenSequence:
    """The concatenated tokens of a batch of texts, used to generate candidate spans and their features."""

    def __init__(self, texts: Sequence[str]):
        # Padding tokens after each text provide context on both sides, because negative indexes wrap around.
        codes = np.frombuffer(
            ("." * CONTEXT_TOKENS).join([*texts, ""]).encode("utf-32-le"), "<u4"
        )
        starts, ends, features = _tokenize(codes)
        text_starts = np.cumsum([0, *(len(text) + CONTEXT_TOKENS for text in texts)])
        self.first_tokens = starts.searchsorted(text_starts)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.first_tokens))
        self.offsets = (np.array([starts, ends]) - text_starts[self.owners]).T
        # Maximum length of a span that ends at each token without crossing a text boundary.
        self.reach = np.arange(1, len(starts) + 1) - self.first_tokens[self.owners]
        # Separator before each token: 0 for none, 1 for spaces and 2 for a line break.
        self.gap = (starts > np.roll(ends, 1)).astype(np.uint64)
        self.gap[starts.searchsorted(np.flatnonzero(codes == ord("\n")))] = 2
        self.gap[self.first_tokens[:-1]] = 1
        padding_idx = self.first_tokens[1:, None] - np.arange(1, CONTEXT_TOKENS + 1)
        features[:, padding_idx] = self.gap[padding_idx] = self.reach[padding_idx] = 0
        self.word, self.shape, self.coarse = features[:3]

        # Prefix sums give any span's counts, and its Luhn sum for either parity of its last digit's position.
        is_lower, is_title, n_digits, unshifted_sum, shifted_sum = features[3:].view(
            np.int64
        )
        counts = (
            (n_digits * COUNT_BASE + is_lower) * COUNT_BASE + is_title
        ) * COUNT_BASE
        self.counts_through = np.cumsum(counts + (self.gap > 0))
        self.counts_before = self.counts_through - counts
        self.parity = np.cumsum(n_digits) & 1
        luhn_sums = [
            np.where(self.parity == parity, unshifted_sum, shifted_sum)
            for parity in (0, 1)
        ]
        self.luhn_totals = np.pad(np.cumsum(luhn_sums, axis=1), ((0, 0), (1, 0)))
        self.of_first, self.of_last = self._boundary_features()

    def stretches(self, tagger: Tagger) -> Iterator[tuple[int, Candidates]]:
        """Yield ``(text index, pruned candidates)`` in bounded chunks, with token positions relative to that text."""
        n_tokens = len(self.offsets) - CONTEXT_TOKENS
        for chunk_start in range(0, n_tokens, STRETCH_TOKENS):
            starts, ends, features = self.candidates(
                chunk_start, min(chunk_start + STRETCH_TOKENS, n_tokens), tagger
            )
            for text_slice in _run_slices(self.owners[starts]):
                text_idx = self.owners[starts[text_slice.start]]
                offset = self.first_tokens[text_idx]
                yield text_idx, Candidates(
                    starts[text_slice] - offset,
                    ends[text_slice] - offset,
                    features[text_slice],
                )

    def candidates(
        self, chunk_start: int, chunk_end: int, tagger: Tagger | None = None
    ) -> Candidates:
        """Return candidates ending in ``(chunk_start, chunk_end]``. With a tagger, prune those it can never select."""
        first_idx = np.maximum(
            np.arange(chunk_start + 1 - MAX_SPAN_TOKENS, chunk_end), 0
        )
        last_idx = np.arange(chunk_start, chunk_end)
        # Span-level arrays have one row per span length and one column per last token.
        shapes = _hash_feature(1, self._span_hashes(self.shape, first_idx, last_idx))
        coarse_shapes = _hash_feature(
            2, self._span_hashes(self.coarse, first_idx, last_idx)
        )
        boundary_shapes = _finalize_hash(
            _view_by_span_length(_hash_state(6, self.shape[first_idx])),
            self.shape[last_idx],
        )
        counts = self.counts_through[last_idx] - _view_by_span_length(
            self.counts_before[first_idx]
        )
        is_candidate = SPAN_LENGTHS <= self.reach[last_idx]
        if tagger:
            crf = tagger.crf
            upper_bounds = tagger.count_ceilings.take(counts, mode="clip")
            upper_bounds += _view_by_span_length(
                crf.best_scores(self.of_first[first_idx])
            )
            upper_bounds += crf.best_scores(self.of_last[chunk_start:chunk_end])
            for feature in (
                _hash_feature(0, SPAN_LENGTHS),
                shapes,
                coarse_shapes,
                boundary_shapes,
            ):
                upper_bounds += crf.best_weights.take(feature)
            is_candidate &= crf.can_win(upper_bounds, SPAN_LENGTHS)

        columns, rows = np.divmod(np.flatnonzero(is_candidate.T), MAX_SPAN_TOKENS)
        start = chunk_start + columns - rows
        end = chunk_start + columns + 1
        flat_idx = rows * len(last_idx) + columns
        parity = self.parity[end - 1]
        features = (
            _hash_feature(0, end - start),
            shapes.take(flat_idx),
            coarse_shapes.take(flat_idx),
            _count_features(
                counts.take(flat_idx),
                self.luhn_totals[parity, end] - self.luhn_totals[parity, start],
            ),
            boundary_shapes.take(flat_idx),
            self.of_first[start],
            self.of_last[end - 1],
        )
        return Candidates(start, end, np.column_stack(features))

    def _span_hashes(
        self, token_hashes: np.ndarray, first_idx: np.ndarray, last_idx: np.ndarray
    ) -> np.ndarray:
        """Compute polynomial span hashes by summing token hashes weighted by their distance from the span's end."""
        hashes = (
            _view_by_span_length(token_hashes[first_idx] + self.gap[first_idx + 1])
            * SPAN_FACTORS
        )
        hashes[0] = token_hashes[last_idx] * SPAN_FACTORS[0]
        for prev_row, row in pairwise(hashes):
            row += prev_row
        return hashes

    def _boundary_features(self) -> list[np.ndarray]:
        """Precompute hashed span start and span end features, as two arrays with one row per token."""
        word = self.word
        coarse = self.coarse
        gap = self.gap
        idx = np.arange(len(self.offsets) - CONTEXT_TOKENS)
        start_features = (
            (word[idx],),
            (coarse[idx - 1], gap[idx], coarse[idx]),
            (gap[idx - 1], coarse[idx - 1], gap[idx]),
            (word[idx - 1],),
            (word[idx - 2],),
            (word[idx - 3],),
            (word[idx - 2], word[idx - 1]),
        )
        end_features = (
            (word[idx],),
            (coarse[idx], gap[idx + 1], coarse[idx + 1]),
            (gap[idx + 1], coarse[idx + 1], gap[idx + 2], coarse[idx + 2]),
            (word[idx + 1],),
        )
        feature_groups = enumerate(start_features, N_SPAN_FEATURES), enumerate(
            end_features, N_SPAN_FEATURES + len(start_features)
        )
        return [
            np.array(
                [_hash_feature(feature_idx, *parts) for feature_idx, parts in group],
                np.int32,
            ).T
            for group in feature_groups
        ]


def _view_by_span_length(start_values: np.ndarray) -> np.ndarray:
    """Return a strided view of first-token values, with one row per span length and one column per last token."""
    shape = MAX_SPAN_TOKENS, len(start_values) + 1 - MAX_SPAN_TOKENS
    return np.ndarray(
        shape, start_values.dtype, start_values, strides=start_values.strides * 2
    )[::-1]


def _count_features(counts: np.ndarray, luhn_sums: np.ndarray) -> np.ndarray:
    n_digits, remainder = np.divmod(counts, COUNT_BASE**3)
    n_lower, n_title, n_gaps = np.unravel_index(remainder, (COUNT_BASE,) * 3)
    has_valid_checksum = (n_digits >= 12) & (luhn_sums % 10 == 0)
    features = (
        (np.minimum(n_digits, MANY_DIGITS), has_valid_checksum),
        (n_lower, n_title),
        (n_gaps, n_digits > 0),
    )
    return np.column_stack(
        [
            _hash_feature(feature_idx, *parts)
            for feature_idx, parts in enumerate(features, 3)
        ]
    )


def _hash_feature(nth: int, *parts: np.ndarray) -> np.ndarray:
    return _finalize_hash(_hash_state(nth, *parts[:-1]), parts[-1])


def _hash_state(nth: int, *parts: np.ndarray) -> np.ndarray:
    """Return the intermediate hash state of feature ``nth``, before its last part is mixed in."""
    state = _feature_seed(nth)
    for part in parts:
        state = (state ^ part.astype(np.uint64, copy=False)) * MULTIPLIERS[0]
        state ^= state >> np.uint64(29)
    return state


@cache
def _feature_seed(nth: int) -> np.ndarray:
    state = np.array([nth + 1], np.uint64) * MULTIPLIERS[1]
    return state ^ state >> np.uint64(29)


def _finalize_hash(state: np.ndarray, last_part: np.ndarray) -> np.ndarray:
    state = state ^ last_part.astype(np.uint64, copy=False)
    state *= MULTIPLIERS[0]
    state >>= np.uint64(64 - FEATURE_BITS)
    return state.view(np.int64)
