"""Tests that the output of each corpus pipeline stage propagates to the next stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tablelens.llm import jobs
from tablelens.sources import files
from tablelens.sources.workspace import materialize, shared_folder
from tests.llm.support import make_corpus, prose, with_conflicting_columns
from tests.support import get_executed_plan


def test_each_stage_produces_expected_output(spark):
    shared_lines = "\n".join(prose(12, f"shared {n}") for n in range(3))
    rows = [(n, prose(100, n)) for n in range(10, 50)] + [
        (1, f"{prose(40, 1)}\n{shared_lines}"),
        (2, f"{shared_lines}\n{prose(40, 2)}"),
        (3, shared_lines),
        (4, None, None, None),
        (5, "too short"),
        (6, prose(100, 6).replace(" ", " | ")),
        (50, f"{prose(100, 10)} edited"),
        *[(None, prose(30_000, 7), None, "web")] * 2,
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, rows), "n_lines", "given", "size", "kept", "packed_ids"
    )
    results = []
    input_columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, ""))
        results.append(docs.collect())

    filtered, line_deduped, doc_deduped, mixed, encoded = (
        Counter(row.doc_id for row in result) for result in results
    )
    assert Counter(row[0] for row in rows) - filtered == {4: 1, 5: 1, 6: 1}
    assert filtered - line_deduped == {3: 1}
    assert line_deduped - doc_deduped == {50: 1, None: 1}
    assert mixed.keys() == doc_deduped.keys() and set(mixed.values()) == {1, 2}
    assert encoded == mixed
    second_doc = next(row for row in results[3] if row.doc_id == 2)
    assert (second_doc.text, second_doc.n_chars, second_doc.n_lines) == (
        prose(40, 2),
        len(prose(40, 2)),
        "mine",
    )
    assert all(len(row.packed_ids) == 4 * row.n_tokens > 0 for row in results[4])


def test_removes_single_duplicate_line_and_duplicate_paragraph_between_edits(spark):
    # Synthetic test data.
    notice, (opening, copied, closing) = prose(9, "notice"), (
        prose(60, f"paragraph {n}") for n in range(3)
    )
    edited = [
        " ".join(
            word if n % 10 else f"re{word}" for n, word in enumerate(paragraph.split())
        )
        for paragraph in (opening, closing)
    ]
    texts = {
        1: f"{opening}\n{copied}\n{closing}",
        2: f"{edited[0]}\n{copied}\n{edited[1]}",
        3: f"{prose(80, 3)}\n{notice}",
        4: f"{notice}\n{prose(80, 4)}",
    }
    docs = make_corpus(spark, texts.items())
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = materialize(stage(spark, docs, ""))
    assert dict(docs.select("doc_id", "text").collect()) == texts | {
        2: "\n".join(edited),
        4: prose(80, 4),
    }


def test_handles_empty_input_and_cleans_up_intermediate_files(spark, tmp_path):
    make_corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    files_before = set(files.list_folder(spark, shared_folder(spark)))
    assert (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "tokens")).count() == 0
    )
    assert set(files.list_folder(spark, shared_folder(spark))) == files_before


@pytest.mark.parametrize(
    "job", [jobs.quality_verdicts, jobs.source_mix, jobs.repeated_line_removal]
)
def test_native_jobs_use_no_python_udfs(spark, tmp_path, job):
    make_corpus(spark, [(1, prose(20, 1))]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    plan = get_executed_plan(job(spark, str(tmp_path)))
    assert not any(
        operator in plan for operator in ("EvalPython", "InArrow", "InPandas")
    )
