"""Pre-tokenization for byte-level BPE: split text into the pieces within which merges are applied."""

import json
import re
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

# Printable bytes map to themselves in a byte-level vocabulary; the rest map to code points starting at 256.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
BYTE_OF_SYMBOL = {byte: byte for byte in PRINTABLE_BYTES} | dict(
    enumerate((byte for byte in range(256) if byte not in PRINTABLE_BYTES), 256)
)

# The two common pre-tokenizer patterns: one preserves whitespace and the other drops it. Neither lets a piece
# span a word and its trailing whitespace, so text can safely be split at that boundary first.
SPACED_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"
BARE_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# This range has no combining characters, and its character classes and casing are stable across Unicode versions.
LATIN = "".join(map(chr, range(0x180)))

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_MAY_END_SPACE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each word's trailing whitespace. Return the words (zero-copy) and per-text word offsets."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    text_bytes = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]]
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[1:-1] = _IS_SPACE.take(text_bytes[1:]) & ~_MAY_END_SPACE.take(
        text_bytes[:-1]
    )
    is_boundary[starts - starts[0]] = True
    boundaries = np.flatnonzero(is_boundary) + starts[0]
    words = pa.Array.from_buffers(
        texts.type, len(boundaries) - 1, [None, pa.py_buffer(boundaries), data]
    )
    return words, np.searchsorted(boundaries, starts)


class PieceSplitter:
    """Normalizes and pre-tokenizes words according to a ``tokenizer.json`` spec.

    Latin words use a fast path that is several times faster. All others fall back to the tokenizers package,
    so that results match its version of the Unicode tables.
    """

    def __init__(self, spec: dict):
        pattern = _get_pre_tokenizer_pattern(spec["pre_tokenizer"] or {})
        for char_class in (r"\p{L}", r"\p{N}", r"\s"):
            latin_chars = regex.findall(
                char_class.replace(r"\s", r"\p{White_Space}"), LATIN
            )
            pattern = pattern.replace(char_class, re.escape("".join(latin_chars)))
        self._latin_pieces = re.compile(pattern).findall
        self._has_other = re.compile(f"[^\0-{LATIN[-1]}]").search
        normalizers = (
            spec["normalizer"].get("normalizers", [spec["normalizer"]])
            if spec["normalizer"]
            else []
        )
        self._latin_steps = [
            _build_latin_normalizer(config)
            for config in normalizers
            if config["type"] != "NFC"
        ]

        minimal_spec = spec | {
            "added_tokens": [],
            "model": spec["model"] | {"vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(minimal_spec))
        self._normalize = tokenizer.normalizer.normalize_str if normalizers else str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def pieces(self, word: str) -> list[str]:
        """Normalize a word returned by ``split_words`` and split it into pieces."""
        if self._has_other(word):
            pre_tokens = self._split(self._normalize(word))
            return [
                piece.translate(BYTE_OF_SYMBOL).encode("latin-1").decode()
                for piece, _ in pre_tokens
            ]
        for normalize in self._latin_steps:
            word = normalize(word)
        return self._latin_pieces(word)


def _get_pre_tokenizer_pattern(pre_tokenizer: dict) -> str:
    match pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return SPACED_PIECES
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
        ] if (
            pattern == BARE_PIECES
        ):
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {pre_tokenizer}")


def _build_latin_normalizer(normalizer: dict) -> Callable[[str], str]:
    match normalizer:
        case {"type": "Lowercase"}:
            return str.lower
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return partial(re.compile("[\t-\r \x85\xa0]+").sub, " ")
    raise ValueError(f"unsupported normalizer: {normalizer}")
