"""Tests that block-anchor deduplication removes the same words as a brute-force comparison of all windows."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablelens.llm import jobs, jobs_sql
from tablelens.llm.substring_dedup import (
    LOCATION_DTYPE,
    _emit_block_keys,
    remove_repeated_passages,
)
from tests.llm.support import (
    make_corpus,
    generate_words,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, settings, sql


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]
    doc_ngrams = [
        [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]
        for _, words in tokenized
    ]
    ngram_counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    results = []
    for (doc_id, words), ngrams in zip(tokenized, doc_ngrams):
        removed = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(window)
        }
        results.append(
            (
                doc_id,
                len(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )
    return results


def run_dedup(spark, rows: list[tuple], window: int) -> Counter:
    cleaned = remove_repeated_passages(make_corpus(spark, rows), window).collect()
    return to_multiset(
        (row.doc_id, row.n_removed, split_words(row.text)) for row in cleaned
    )


def test_preserves_whitespace_and_reports_spans_on_edge_cases(spark):
    rows = [
        (1, " x\ta b\nc d\n\ny "),
        (1, "a b c d"),
        (2, None),
        (3, ""),
        (4, "A b c"),
        *[(None, "p q r")] * 2,
    ]
    cleaned = remove_repeated_passages(
        with_conflicting_columns(
            make_corpus(spark, rows), "n_removed", "spans", "variant"
        ),
        3,
    )
    assert to_multiset(
        cleaned.select("doc_id", "text", "n_removed", "removed_spans")
    ) == to_multiset(
        [
            (1, " x\ty ", 4, [(1, 5)]),
            (1, "", 4, [(0, 4)]),
            (2, None, 0, []),
            (3, "", 0, []),
            (4, "A b c", 0, []),
            *[(None, "", 3, [(0, 3)])] * 2,
        ]
    )
    assert remove_repeated_passages(make_corpus(spark, [])).count() == 0


def test_detects_only_full_window_repeats_at_every_offset(spark):
    rows = []
    for offset in range(40):
        passage = prose(35 - offset % 2, offset)
        rows += [
            (2 * offset, f"{prose(offset // 2, -offset - 1)} {passage}"),
            (2 * offset + 1, f"1 2 {offset} {passage} end"),
        ]
    assert run_dedup(spark, rows, 35) == to_multiset(brute_force(rows, 35))


@pytest.mark.parametrize("window", [1, 8, 11])
def test_small_vocabulary_and_long_text(spark, window):
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices("abc", [6, 3, 1], k=rng.randint(0, 50))))
        for n in range(120)
    ]
    long_text = generate_words(60_000, 1)
    rows.append((120, " ".join(long_text + long_text[777:999])))
    assert run_dedup(spark, rows, window) == to_multiset(brute_force(rows, window))


def test_repeats_within_and_across_small_batches(spark):
    rows = [
        (n, f"{prose(n % 7, n)} {prose(12, n % 3 and n // 2)} {prose(9, -n)}")
        for n in range(90)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        assert run_dedup(spark, rows, 10) == to_multiset(brute_force(rows, 10))


def test_hot_key_bucketing_is_balanced_and_independent_of_row_order():
    rows = [
        {
            "id": n,
            "variant": n - 200,
            "text": f"a b c d e f {prose(3, n // 2)}".encode(),
        }
        for n in range(400)
    ]

    def count_emitted_locations(rows: list[dict]) -> Counter:
        batches = (
            pa.RecordBatch.from_pylist(rows[start : start + 25])
            for start in range(0, len(rows), 25)
        )
        return Counter(
            (record["bucket"], location)
            for output_batch in _emit_block_keys(3, 16, batches)
            for record in output_batch.to_pylist()
            for location in np.frombuffer(
                record["places"] + record["settled"], LOCATION_DTYPE
            ).tolist()
        )

    bucket_sizes = Counter(bucket for bucket, _ in count_emitted_locations(rows))
    assert bucket_sizes.total() == 1200 and max(bucket_sizes.values()) < 100
    assert count_emitted_locations(
        random.Random(0).sample(rows, len(rows))
    ) == count_emitted_locations(rows)


def test_job_matches_reference_sql(spark, sample_dir):
    expected = sql(sample_dir, jobs_sql.REPEATED_PASSAGE_REMOVAL)
    assert to_multiset(jobs.repeated_passage_removal(spark, sample_dir)) == to_multiset(
        expected
    )
