"""Tests for BPE parity with the tokenizers package and for the transducer's lookahead bound."""

import hashlib
import itertools
import json
import os
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablelens.llm import bpe, jobs
from tablelens.llm.bpe_pieces import LATIN
from tests.llm.support import make_corpus, prose, with_conflicting_columns
from tests.support import to_multiset, get_executed_plan, make_dataframe, sql

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "It's  DON'T we'll 1234.5\r\n\r\n  indented  ",
    "ΟΔΟΣ İstanbul ǅ é ́ Å 한글 漢字 👩‍👩‍👧 ½²",
    "a  b \u0085c!\x1c\x1f? \x00 ﻿",
    "x<|endoftext|>y <|startoftext|> <|ENDOFTEXT|> <|endoftext|",
    "</w> a</w>",
    "a" * 5001 + " " + "=-" * 3000 + " " * 700 + "".join(prose(2000, 1).split()),
    prose(60_000, 2),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def codec(path) -> tuple[Tokenizer, bpe.Encoder, bpe.Decoder]:
    with open(path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    return (
        Tokenizer.from_file(path),
        bpe.Encoder(tokenizer_json),
        bpe.Decoder(tokenizer_json),
    )


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def apply_merges_in_order(symbols: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(symbols)
    for merge in merges:
        pos = 0
        while pos + 1 < len(tokens):
            if (tokens[pos], tokens[pos + 1]) == merge:
                tokens[pos : pos + 2] = ["".join(merge)]
            pos += 1
    return tokens


def test_round_trips_edge_case_rows(spark, path, codec):
    tokenizer = codec[0]
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    encoded = bpe.encode(
        with_conflicting_columns(make_corpus(spark, rows), "token_ids", "decoded"), path
    )
    assert to_multiset(encoded.select("doc_id", "token_ids", "doc")) == to_multiset(
        (n, encode_token_ids(tokenizer, t), "mine") for n, t in rows
    )
    expected = [
        (
            n,
            tokenizer.decode(
                encode_token_ids(tokenizer, text), skip_special_tokens=False
            ),
        )
        for n, text in rows
    ]
    assert to_multiset(
        bpe.decode(encoded, f"file://{path}").select("doc_id", "decoded")
    ) == to_multiset(expected)


def test_handles_invalid_token_ids_and_empty_input(spark, path, codec):
    encoded = make_dataframe(
        spark, [(None,), ([],), ([None, -1, 70_000, 320, 321],)], "token_ids ARRAY<INT>"
    )
    assert [row.decoded for row in bpe.decode(encoded, path).collect()] == [
        "",
        "",
        codec[0].decode([320, 321]),
    ]
    assert bpe.encode_and_decode(make_corpus(spark, []), path).count() == 0


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.one_of(
            st.text(), st.sampled_from([" ", "\n", " ", "'s", "<|endoftext|>", "\x1d"])
        )
    ).map("".join)
)
def test_encoding_matches_reference_for_arbitrary_text(codec, text):
    assert codec[1].encode(pa.array(["skipped", text])[1:])[
        0
    ].tolist() == encode_token_ids(codec[0], text)


def test_encoding_matches_reference_for_latin_and_whitespace_characters(codec):
    whitespace = "".join(filter(str.isspace, map(chr, range(0x3001))))
    texts = [f"{c}a{c}{c} {c}1{c}.{c} \n{c}" for c in LATIN + whitespace]
    assert [ids.tolist() for ids in codec[1].encode(pa.array(texts))] == [
        encode_token_ids(codec[0], text) for text in texts
    ]


def test_streaming_decode_is_independent_of_chunk_boundaries(codec):
    tokenizer, _, decoder = codec
    rng = random.Random(0)
    for ids in (
        encode_token_ids(tokenizer, EDGE_CASE_TEXTS[4]),
        *(rng.choices(range(300), k=40) for _ in range(50)),
    ):
        streamed_text = "".join(
            decoder.stream(np.array([token_id]) for token_id in ids)
        )
        assert streamed_text == tokenizer.decode(ids, skip_special_tokens=False)


def test_lookahead_depends_on_merge_order():
    assert bpe.compute_lookahead([("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]) == 4
    assert bpe.compute_lookahead([("a", "b"), ("b", "c"), ("c", "d"), ("d", "e")]) == 1
    with pytest.raises(ValueError, match="before its merge"):
        bpe.compute_lookahead([("ab", "c"), ("a", "b")])


def test_streaming_matches_whole_word_merging():
    rng = random.Random(1)
    for _ in range(400):
        vocab, merges = list("abc"), []
        for _ in range(rng.randint(0, 12)):
            merge = (rng.choice(vocab), rng.choice(vocab))
            if "".join(merge) not in vocab:
                merges.append(merge)
                vocab.append("".join(merge))
        word = "".join(rng.choices(vocab, k=80))
        assert list(bpe.Transducer(merges).stream(word)) == apply_merges_in_order(
            word, merges
        )


def test_lookahead_stays_within_window_on_unbounded_input(codec):
    transducer = codec[1].transducer
    read_counter = itertools.count()
    n_emitted = 0
    symbols = (
        symbol for symbol, _ in zip(itertools.cycle("thequickbrownfox"), read_counter)
    )
    for token in itertools.islice(transducer.stream(symbols), 2000):
        n_emitted += len(token)
    assert next(read_counter) - n_emitted <= transducer.window + 1 < 300


def test_rejects_unsupported_options(path):
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.Encoder(json.dumps(spec))


def test_encoding_does_not_shuffle(spark, path):
    assert "Exchange" not in get_executed_plan(
        bpe.encode_and_decode(make_dataframe(spark, [("a",)], "text STRING"), path)
    )


def test_token_digests_job_matches_reference(spark, sample_dir):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    expected = []
    for doc_id, text in sql(sample_dir, "SELECT doc_id, text FROM documents"):
        ids = encode_token_ids(tokenizer, text)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert to_multiset(jobs.token_digests(spark, sample_dir)) == to_multiset(expected)
