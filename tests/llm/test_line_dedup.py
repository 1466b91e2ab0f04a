"""Tests that winnowing removes the same lines as a brute-force comparison of all line runs."""

import random
from itertools import pairwise

import pytest

from tablelens.llm import jobs
from tablelens.llm.line_dedup import PADDING, remove_repeated_lines
from tests.llm.support import make_corpus, prose, with_conflicting_columns
from tests.support import to_multiset, sql

RESULT_COLUMNS = ("doc_id", "n_lines", "n_removed_lines", "text")


def brute_force(rows: list[tuple], min_run: int) -> list[tuple]:
    seen_runs, results = set(), []
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        nonblank_indices, removed_indices = [
            n for n, line in enumerate(lines) if line.strip(PADDING)
        ], set()
        for start in range(len(nonblank_indices) - min_run + 1):
            run = tuple(
                lines[n].strip(PADDING)
                for n in nonblank_indices[start : start + min_run]
            )
            if run in seen_runs:
                removed_indices.update(nonblank_indices[start : start + min_run])
            seen_runs.add(run)
        removed_indices |= {
            n
            for a, b in pairwise(nonblank_indices)
            if {a, b} <= removed_indices
            for n in range(a, b)
        }
        cleaned_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )
        results.append(
            (
                doc_id,
                len(nonblank_indices),
                len(removed_indices.intersection(nonblank_indices)),
                cleaned_text,
            )
        )
    return results


def test_removes_later_duplicate_runs_and_preserves_edge_case_rows(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
        (2, "x\n\n a\r\n\nb\nc\nd\n\ny"),
        (3, "a\nb\nz\nc\nd"),
        (4, "p\nq\nr\np\nq\nr"),
        (5, None),
        (6, ""),
        (None, "b\nc\nd"),
    ]
    cleaned = remove_repeated_lines(
        with_conflicting_columns(
            make_corpus(spark, rows), "n_lines", "runs", "line", "numbers"
        )
    )
    assert to_multiset(
        cleaned.select(*RESULT_COLUMNS, "removed_runs", "runs")
    ) == to_multiset(
        (*row, "mine")
        for row in [
            (1, 4, 0, "a\nb\nc\nd", []),
            (1, 4, 0, "a\nb\nc\nd", []),
            (2, 6, 4, "x\n\n\ny", [(1, 5)]),
            (3, 5, 0, "a\nb\nz\nc\nd", []),
            (4, 6, 3, "p\nq\nr", [(3, 6)]),
            (5, 0, 0, None, []),
            (6, 0, 0, "", []),
            (None, 3, 3, "", [(0, 3)]),
        ]
    )
    assert remove_repeated_lines(make_corpus(spark, [])).count() == 0


@pytest.mark.parametrize("min_run", [1, 3, 6])
def test_matches_brute_force_on_low_cardinality_lines(spark, min_run):
    rng = random.Random(min_run)
    rows = [
        (
            n,
            "\n".join(
                rng.choices(["a", "b", "c", "d ", "d", ""], k=rng.randint(0, 30))
            ),
        )
        for n in range(150)
    ]
    rows.append((150, "\n".join(str(n % 20_000) for n in range(30_000))))
    assert to_multiset(
        remove_repeated_lines(make_corpus(spark, rows), min_run).select(*RESULT_COLUMNS)
    ) == to_multiset(brute_force(rows, min_run))


def test_job_deduplicates_single_lines_line_pairs_and_short_documents(spark, tmp_path):
    # Synthetic test data.
    first_line, second_line, third_line = (prose(60, n) for n in range(3))
    rows = [
        (1, f"{first_line}\n{second_line}\nAdvertisement"),
        (2, f"{third_line}\nAdvertisement"),
        (3, f"Before\n{first_line}\n{second_line}\nAfter"),
        (4, third_line),
    ]
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (1, 3, 0, rows[0][1]),
        (2, 2, 1, third_line),
        (3, 4, 2, "Before\nAfter"),
        (4, 1, 1, ""),
    ]
    assert to_multiset(jobs.repeated_line_removal(spark, str(tmp_path))) == to_multiset(
        expected
    )


def test_repeated_line_removal_job_matches_brute_force(spark, sample_dir):
    expected = brute_force(sql(sample_dir, "SELECT doc_id, text FROM documents"), 1)
    assert to_multiset(jobs.repeated_line_removal(spark, sample_dir)) == to_multiset(
        expected
    )
