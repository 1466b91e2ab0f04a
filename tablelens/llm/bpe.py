"""Streaming byte-pair encoding (BPE) and incremental decoding.

Subsequent input can only change a token through a chain of merges of increasing rank, so every merge list has
a bounded lookahead (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
The encoder buffers a window of twice that length and emits the tokens that precede the lookahead. Its
state size is independent of text and word length, and its running time is linear in both.

Tokenizers are loaded from byte-level ``tokenizer.json`` files. Each distinct word in a batch is encoded once,
and each worker keeps a bounded cache of short pieces (pre-tokens).
"""

import codecs
import json
import re
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import islice
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tablelens.llm.batches import map_columns, map_rows
from tablelens.llm.bpe_pieces import BYTE_OF_SYMBOL, PieceSplitter, split_words
from tablelens.sources.files import escape_glob

MAX_CACHED_PIECES = 600_000
MAX_CACHED_PIECE_LENGTH = 32
DECODE_STEP = 1 << 16

_SYMBOL_OF_BYTE = "".join(map(chr, sorted(BYTE_OF_SYMBOL, key=BYTE_OF_SYMBOL.get)))


def encode(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Tokenize a text column without a shuffle, replacing it with ``token_ids``.

    Special tokens in the text are recognized, but none are added. No truncation or padding is applied.
    Null and empty texts produce no ids, and duplicate rows produce identical ids. Other columns pass
    through, except that an existing ``token_ids`` is overwritten. Empty input produces empty output.
    """
    spec_broadcast = _broadcast_tokenizer_spec(docs.sparkSession, tokenizer_path)
    return map_columns(
        docs,
        [text_col],
        lambda texts: [_get_encoder(spec_broadcast.value).encode(texts)],
        "token_ids ARRAY<INT>",
    )


def decode(df: DataFrame, tokenizer_path: str, ids_col: str = "token_ids") -> DataFrame:
    """Replace a column of token ids with its ``decoded`` text, including special tokens.

    Null and empty arrays decode to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    becomes U+FFFD. If the tokenizer has no decoder, the raw tokens are joined with spaces. Other columns
    pass through, except that an existing ``decoded`` is overwritten. Empty input produces empty output.
    """
    spec_broadcast = _broadcast_tokenizer_spec(df.sparkSession, tokenizer_path)
    return map_rows(
        df,
        [ids_col],
        lambda ids: (_get_decoder(spec_broadcast.value).decode(ids),),
        "decoded STRING",
    )


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Round-trip text in a single Python worker, with the same semantics as ``encode`` and ``decode``.

    The text column is replaced with ``decoded`` and ``packed_ids``. Ids are packed as little-endian
    unsigned 32-bit integers, the layout that training data loaders memory-map.
    """
    spec_broadcast = _broadcast_tokenizer_spec(docs.sparkSession, tokenizer_path)

    def round_trip(texts: pa.Array) -> tuple[list[bytes], list[str]]:
        encoded = _get_encoder(spec_broadcast.value).encode(texts)
        return [ids.tobytes() for ids in encoded], list(
            map(_get_decoder(spec_broadcast.value).decode, encoded)
        )

    return map_columns(
        docs, [text_col], round_trip, "packed_ids BINARY, decoded STRING"
    )


def _broadcast_tokenizer_spec(spark: SparkSession, path: str) -> Broadcast:
    """Read, validate and broadcast a tokenizer file. Paths without a URI scheme are local to the driver."""
    if "://" in path:
        content = spark.read.text(escape_glob(path), wholetext=True).first().value
    else:
        with open(path, encoding="utf-8") as file:
            content = file.read()
    _check_supported(json.loads(content))
    return spark.sparkContext.broadcast(content)


def compute_lookahead(merges: Sequence[Sequence[str]]) -> int:
    """Compute how many symbols must follow a token before further input can no longer change it.

    ``max_distance[token]`` is how far from the end of the input that token can start as the first unstable token.
    A merge can make the token to its left unstable, and a token extended to the right keeps its start offset.
    Counting an end-of-word suffix as symbols can only overestimate the lookahead, which is safe.
    """
    max_distance: dict[str, int] = defaultdict(int)
    for left, right in merges:
        if left + right in max_distance:
            raise ValueError(
                f"the token {left + right!r} is used or made before its merge"
            )
        max_distance[left] = max(max_distance[left], max_distance[right] + len(left))
        max_distance[left + right] = max_distance[left]
    return max(max_distance.values(), default=0)


class Transducer:
    """Converts a word's symbols to BPE tokens using a bounded sliding window."""

    def __init__(self, merges: Sequence[Sequence[str]], suffix: str = ""):
        self.suffix = suffix
        self.lookahead = compute_lookahead(merges)
        self.window = 2 * self.lookahead + 1
        self._results = [sys.intern(left + right) for left, right in merges]
        self._ranks: dict[str, dict[str, int]] = defaultdict(dict)
        for rank, (left, right) in enumerate(merges):
            self._ranks[sys.intern(left)][sys.intern(right)] = rank

    def stream(self, symbols: Iterable[str]) -> Iterator[str]:
        """Yield stable tokens whenever the window fills, and flush the rest at the end of the word."""
        symbols = iter(symbols)
        pending = list(islice(symbols, self.window))
        for symbol in symbols:
            if len(pending) == self.window:
                for token in self._merged(pending.copy()):
                    if len(pending) - len(token) < self.lookahead:
                        break
                    del pending[: len(token)]
                    yield token
            pending.append(symbol)
        if pending:
            pending[-1] += self.suffix
            yield from self._merged(pending)

    def _merged(self, tokens: list[str]) -> list[str]:
        """Repeatedly apply the lowest-rank merge, leftmost first, until no merges apply."""
        merge_ranks = self._ranks
        merged_tokens = self._results
        no_merge = len(self._results)
        ranks = [
            merge_ranks[left].get(right, no_merge)
            for left, right in zip(tokens, tokens[1:])
        ]
        while ranks and (min_rank := min(ranks)) < no_merge:
            idx = ranks.index(min_rank)
            del tokens[idx + 1], ranks[idx]
            token = tokens[idx] = merged_tokens[min_rank]
            if idx:
                ranks[idx - 1] = merge_ranks[tokens[idx - 1]].get(token, no_merge)
            if idx < len(ranks):
                ranks[idx] = merge_ranks[token].get(tokens[idx + 1], no_merge)
        return tokens


class Encoder(dict):
    """Encodes batches of texts. Also a cache from each piece to its ids, packed as little-endian 32-bit integers."""

    def __init__(self, description: str):
        spec = json.loads(description)
        _check_supported(spec)
        model = spec["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.transducer = Transducer(merges, model.get("end_of_word_suffix") or "")
        self._pieces = PieceSplitter(spec).pieces
        self._ids = defaultdict(
            bytes,
            {
                sys.intern(token): pack("<i", idx)
                for token, idx in model["vocab"].items()
            },
        )
        self._special_ids = {
            token["content"]: pack("<i", token["id"]) for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids for each text."""
        words, word_offsets = split_words(texts)
        dict_array = words.dictionary_encode()
        encoded = list(
            map(self._word_ids, dict_array.dictionary.to_numpy(zero_copy_only=False))
        )
        _, offsets, data = (
            pa.array(encoded, pa.large_binary()).take(dict_array.indices).buffers()
        )
        starts = np.frombuffer(offsets, np.int64, len(words) + 1)[word_offsets] // 4
        return np.split(np.frombuffer(data, "<i4", starts[-1]), starts[1:-1])

    def _word_ids(self, word: str) -> bytes:
        if self._special.search(word):
            return b"".join(
                self._special_ids.get(part) or self._word_ids(part)
                for part in self._special.split(word)
            )
        return b"".join([self[piece] for piece in self._pieces(word)])

    def __missing__(self, piece: str) -> bytes:
        symbols = piece.encode().decode("latin-1").translate(_SYMBOL_OF_BYTE)
        ids = b"".join([self._ids[token] for token in self.transducer.stream(symbols)])
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            if len(self) >= MAX_CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    if model["type"] != "BPE" or (
        spec["decoder"] and spec["decoder"]["type"] != "ByteLevel"
    ):
        raise ValueError("only byte-level BPE tokenizers are supported")
    if any(token["content"].split() != [token["content"]] for token in added_tokens):
        raise ValueError("special tokens with white space are not supported")
    options = "dropout unk_token continuing_subword_prefix ignore_merges single_word lstrip rstrip normalized".split()
    if unsupported := [
        name
        for name in options
        if any(config.get(name) for config in (model, *added_tokens))
    ]:
        raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")


class Decoder:
    """Decodes token ids incrementally, buffering only the bytes of an incomplete character between chunks."""

    def __init__(self, description: str):
        spec = json.loads(description)
        tokens = {token_id: token for token, token_id in spec["model"]["vocab"].items()}
        tokens |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        self._separator = b"" if spec["decoder"] else b" "

        def to_bytes(token: str) -> bytes:
            is_bytes = spec["decoder"] and all(
                ord(symbol) in BYTE_OF_SYMBOL for symbol in token
            )
            return self._separator + (
                token.translate(BYTE_OF_SYMBOL).encode("latin-1")
                if is_bytes
                else token.encode()
            )

        self._bytes = pa.array(
            [
                to_bytes(tokens[idx]) if idx in tokens else b""
                for idx in range(max(tokens) + 1)
            ]
        )

    def decode(self, ids: np.ndarray | None) -> str:
        """Decode a complete array of token ids to text."""
        starts = range(0, 0 if ids is None else len(ids), DECODE_STEP)
        return "".join(
            self.stream(ids[start : start + DECODE_STEP] for start in starts)
        )

    def stream(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield decoded text as chunks of ids arrive. The concatenated output is independent of chunk boundaries."""
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        skip_bytes = len(self._separator)
        for ids in chunks:
            valid_ids = ids[(ids >= 0) & (ids < len(self._bytes))].astype(
                np.int32, copy=False
            )
            tokens = self._bytes.take(valid_ids)
            if tokens.total_values_length:
                yield utf8_decoder.decode(
                    tokens.buffers()[2][
                        skip_bytes : tokens.total_values_length
                    ].to_pybytes()
                )
                skip_bytes = 0
        yield utf8_decoder.decode(b"", final=True)


# Cache one encoder and one decoder per Python worker so its tasks share the lookup tables and piece cache.
@lru_cache(maxsize=1)
def _get_encoder(description: str) -> Encoder:
    return Encoder(description)


@lru_cache(maxsize=1)
def _get_decoder(description: str) -> Decoder:
    return Decoder(description)
