"""Tests for PII detection: parity with reference regexes, CRF inference against brute force, and held-out accuracy.

All names, addresses and numbers in this module are synthetic.
"""

import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
import pytest

from tablelens.llm import batches, jobs, pii
from tablelens.llm.redaction import redact
from tablelens.llm.semi_markov import FEATURE_BITS, Candidates, Example, SemiMarkovCrf
from tests.llm.support import make_corpus, prose, with_conflicting_columns
from tests.support import to_multiset, make_dataframe, sql

LABELLED_SCHEMA = "text STRING, spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(
                (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[digit] if i % 2 else digit
                for i, digit in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def generate_labelled_texts(
    seeds: range,
) -> Iterator[tuple[str, list[tuple[str, int, int]]]]:
    for seed in seeds:
        rng = random.Random(seed)
        name = prose(rng.randint(1, 2), seed).title()
        cue, value, kind = rng.choice(
            [
                (rng.choice(("Mrs. ", "Dr. ", "my name is ")), name, "name"),
                (
                    "",
                    f"{rng.randint(1, 999)} {name} {rng.choice(('Street', 'Road'))}",
                    "address",
                ),
                (
                    "",
                    f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}",
                    "phone",
                ),
                (
                    rng.choice(("", "page ", "the name of ")),
                    f"{rng.randint(1, 3000)}{rng.choice(('', '.5', '%'))}",
                    None,
                ),
            ]
        )
        prefix = f"{prose(rng.randint(0, 5), -seed)} {cue}"
        spans = [(kind, len(prefix), len(prefix + value))] if kind else []
        yield f"{prefix}{value}{rng.choice(('', ',', '.'))} {prose(rng.randint(0, 5), seed + 0.5)}", spans


@pytest.fixture(scope="module")
def labelled(spark):
    return make_dataframe(
        spark,
        [
            *generate_labelled_texts(range(1, 600)),
            (None, None),
            ("page 1", [None, (None, 0, 1)]),
        ],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def tagger(labelled) -> pii.Tagger:
    return pii.train_tagger(labelled)


def make_random_crf(seed: int) -> tuple[SemiMarkovCrf, Candidates]:
    rng = np.random.default_rng(seed)
    spans = np.array(
        [(start, end) for end in range(1, 7) for start in range(max(end - 3, 0), end)]
    )
    crf = SemiMarkovCrf(rng.normal(-1, 3, (len(spans), 2)), rng.normal(0, 0.7, (3, 3)))
    return crf, Candidates(*spans.T, np.arange(len(spans))[:, None])


def enumerate_segmentations(
    crf: SemiMarkovCrf, spans: Candidates, pos: int = 0, prev_label: int = 0
) -> Iterator[tuple[float, list]]:
    if pos == 6:
        yield crf.transitions[prev_label, 0], []
        return
    for score, remaining_segments in enumerate_segmentations(crf, spans, pos + 1):
        yield score + crf.transitions[prev_label, 0], remaining_segments
    for row in np.flatnonzero(spans.starts == pos):
        for label in (1, 2):
            for score, remaining_segments in enumerate_segmentations(
                crf, spans, spans.ends[row], label
            ):
                segment_score = (
                    crf.transitions[prev_label, label] + crf.weights[row, label - 1]
                )
                yield score + segment_score, [
                    (pos, spans.ends[row], label),
                    *remaining_segments,
                ]


@pytest.mark.parametrize("seed", range(20))
def test_decoding_returns_highest_scoring_segmentation(seed):
    crf, spans = make_random_crf(seed)
    chunks = [
        Candidates(*(column[(spans.ends + 1) // 2 == i] for column in spans))
        for i in (1, 2, 3)
    ]
    assert (
        crf.best_segments([spans])
        == crf.best_segments(chunks)
        == max(enumerate_segmentations(crf, spans))[1]
    )


def test_gradient_matches_finite_differences():
    crf, spans = make_random_crf(0)
    labels = 2 * ((spans.starts == 1) & (spans.ends == 4))

    def compute_log_likelihood() -> float:
        scores = {
            tuple(path): score for score, path in enumerate_segmentations(crf, spans)
        }
        return scores[((1, 4, 2),)] - np.logaddexp.reduce(list(scores.values()))

    _, *gradients = crf.gradient([Example(6, spans, labels)])
    for parameters, gradient in zip((crf.weights, crf.transitions), gradients):
        for index in np.ndindex(parameters.shape):
            baseline = compute_log_likelihood()
            parameters[index] += 1e-7
            assert (compute_log_likelihood() - baseline) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_pattern_spans_match_reference_regexes():
    rng = random.Random(0)
    parts = [*"a_@..- +(1", "25", "256", "007", "4111111111111111", "b.c", "1.2.3", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=12))
        assert pii.pattern_spans(text) == find_reference_spans(text)


def test_meets_precision_and_recall_targets_on_held_out_data(spark, tagger):
    texts, spans = zip(*generate_labelled_texts(range(1000, 1400)))
    rows = pii.find_personal_data(
        make_corpus(spark, enumerate(texts)), tagger
    ).collect()
    predicted = {(row.doc_id, *span[:3]) for row in rows for span in row.spans}
    expected = {
        (doc_id, *span) for doc_id, doc_spans in enumerate(spans) for span in doc_spans
    }
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


@pytest.mark.parametrize("n_words_before", [3, 255])
def test_learns_spans_without_digits_or_honorifics(spark, n_words_before):
    def make_example(seed: int) -> tuple[str, list[tuple[str, int, int]]]:
        name = prose(2, seed)
        cue, value, suffix, kind = [
            ("", name.title(), " wrote", "name"),
            ("on ", f"{name.title()} Road", "", "address"),
            ("signed ", name, ",", "name"),
        ][seed % 3]
        prefix = f"{prose(n_words_before, -seed)} {cue}"
        return f"{prefix}{value}{suffix} {prose(3, seed + 0.5)}", [
            (kind, len(prefix), len(prefix + value))
        ]

    model = pii.train_tagger(
        make_dataframe(spark, map(make_example, range(1, 400)), LABELLED_SCHEMA)
    )
    texts, spans = zip(*map(make_example, range(1000, 1030)))
    detections = pii.find_personal_data(make_corpus(spark, enumerate(texts)), model)
    assert dict(detections.select("doc_id", "spans").collect()) == {
        n: [(*doc_spans[0], False)] for n, doc_spans in enumerate(spans)
    }


def make_edge_case_texts(n_texts: int) -> list[str]:
    rng = random.Random(0)
    parts = [
        *"aA_@..-  \n\t+(1²٣İß中😀\0\x1c\xa0",
        "Dr. ",
        "Kemo ",
        "256",
        "4111 1111 1111 1111",
        "7" * 30,
    ]
    return [
        "",
        " \n",
        *("".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(n_texts)),
        "",
    ]


def test_prunes_most_plain_text_candidates_before_full_scoring(
    spark, tagger, monkeypatch
):
    scored_counts = []
    original_scores = SemiMarkovCrf.scores

    def scores_spy(crf: SemiMarkovCrf, candidates: Candidates) -> np.ndarray:
        scored_counts.append(len(candidates.starts))
        return original_scores(crf, candidates)

    monkeypatch.setattr(SemiMarkovCrf, "scores", scores_spy)
    monkeypatch.setattr(
        batches,
        "map_batches",
        lambda df, function, _: function(df.toArrow().to_batches()),
    )
    texts = [f"Dr. Kemo Liba {prose(500, seed)}" for seed in range(20)]
    result_batches = pii.find_personal_data(
        make_corpus(spark, enumerate(texts)), tagger
    )
    expected_span = {"kind": "name", "start": 4, "end": 13, "by_pattern": False}
    assert [
        spans for batch in result_batches for spans in batch["spans"].to_pylist()
    ] == [[expected_span]] * 20
    assert sum(scored_counts) < 0.02 * 20 * 500 * pii.MAX_SPAN_TOKENS


@pytest.mark.parametrize("seed", [None, *range(5)])
def test_pruning_and_batching_do_not_change_predictions(tagger, monkeypatch, seed):
    if seed is not None:
        rng = np.random.default_rng(seed)
        weights = rng.normal(-0.2, 1, (1 << FEATURE_BITS, seed % 3 + 1)).astype(
            np.float32
        )
        tagger = pii.Tagger(
            tagger.kinds,
            SemiMarkovCrf(weights, rng.normal(0, 2, (weights.shape[1] + 1,) * 2)),
        )
    texts = [
        *make_edge_case_texts(40),
        " ".join(text for text, _ in generate_labelled_texts(range(1000, 1040))),
    ]

    def predict_without_pruning(text: str) -> list[pii.Span]:
        offsets = [match.span() for match in pii.TOKEN.finditer(text)]
        segments = tagger.crf.best_segments(
            [pii._TokenSequence([text]).candidates(0, len(offsets))] if offsets else []
        )
        return [
            (tagger.kinds[label - 1], offsets[start][0], offsets[end - 1][1])
            for start, end, label in segments
        ]

    expected = list(map(predict_without_pruning, texts))
    assert any(expected)
    assert pii._predict_spans(tagger, texts) == expected
    monkeypatch.setattr(pii, "STRETCH_TOKENS", pii.MAX_SPAN_TOKENS)
    assert pii._predict_spans(tagger, texts) == expected


def test_concatenating_texts_preserves_tokens_and_features():
    texts = [text for text in make_edge_case_texts(200) if text.strip()]

    def list_candidates(batch_texts: list[str]) -> list[tuple]:
        sequence = pii._TokenSequence(batch_texts)
        starts, ends, features = sequence.candidates(
            0, len(sequence.offsets) - pii.CONTEXT_TOKENS
        )
        return list(
            zip(
                sequence.offsets[starts, 0],
                sequence.offsets[ends - 1, 1],
                features.tolist(),
            )
        )

    expected_spans = [
        (first_token.start(), last_token.end())
        for tokens in (list(pii.TOKEN.finditer(text)) for text in texts)
        for i, last_token in enumerate(tokens)
        for first_token in tokens[i::-1][: pii.MAX_SPAN_TOKENS]
    ]
    batched_candidates = list_candidates(texts)
    assert [candidate[:2] for candidate in batched_candidates] == expected_spans
    assert batched_candidates == [
        candidate for text in texts for candidate in list_candidates([text])
    ]


def test_detects_and_redacts_pii_in_edge_case_rows(spark, tagger):
    padding = (
        f"{'a' * 200_000} {'7' * 200_000} @ {prose(30_000, 1)} {'page 12, ' * 1500}"
    )
    rows = [
        (1, None, None),
        (2, "", ""),
        *[
            (
                None,
                "😀 é ask Dr. Kemo Liba or kemo@mail.example",
                "😀 é ask Dr. <NAME> or <EMAIL>",
            )
        ]
        * 2,
        (3, "10.0.0.1@a.example and +4222222222222 too", "<EMAIL> and <PHONE> too"),
        (4, f"{padding} to 12 Rase Road", f"{padding} to <ADDRESS>"),
    ]
    detections = pii.find_personal_data(
        with_conflicting_columns(
            make_corpus(spark, [row[:2] for row in rows]), "spans"
        ),
        tagger,
    )
    redacted = redact(detections).collect()
    assert to_multiset((row.doc_id, row.text) for row in redacted) == to_multiset(
        (row[0], row[2]) for row in rows
    )
    assert [span.kind for row in redacted if row.doc_id == 3 for span in row.spans] == [
        "email",
        "ip",
        "phone",
        "card",
    ]


def test_handles_empty_training_set_and_corpus(spark):
    untrained = pii.train_tagger(make_dataframe(spark, [], LABELLED_SCHEMA))
    assert pii.find_personal_data(make_corpus(spark, []), untrained).count() == 0
    assert pii.find_personal_data(
        make_corpus(spark, [(1, "1.2.3.4")]), untrained
    ).first().spans == [("ip", 0, 7, True)]


def test_personal_data_report_job_matches_reference(spark, sample_dir, labelled):
    expected = []
    for doc_id, text in sql(sample_dir, "SELECT doc_id, text FROM documents"):
        spans = find_reference_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(
                    sum(span[0] == kind for span in spans)
                    for kind in REFERENCE_PATTERNS
                ),
                digest,
            )
        )
    assert to_multiset(
        jobs.personal_data_report(spark, sample_dir, labelled).drop("spans")
    ) == to_multiset(expected)
