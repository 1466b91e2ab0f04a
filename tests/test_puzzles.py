"""Tests for candidate generation against itertools, and for resuming failed puzzle runs. All words are synthetic."""

import re
from collections import Counter
from datetime import datetime
from itertools import permutations, product
from math import factorial

import pytest

from tablelens import relational
from tablelens.functions.delimited import Dialect
from tablelens.operators import keyspace, puzzle_stores, recovery
from tablelens.operators.puzzle_stores import HintTable, SolutionStore
from tablelens.operators.puzzles import with_hint_budgets
from tablelens.plans import puzzles, puzzles_sql
from tablelens.sources import files
from tablelens.sources.tables import read_table
from tests.odd_tables import digest
from tests.support import (
    to_multiset,
    fails_once,
    get_executed_plan,
    make_dataframe,
    sql,
    read_text_lines,
)

PUZZLE_SCHEMA = "puzzle_id BIGINT, alphabet STRING, word_length INT, digest STRING, hints ARRAY<STRING>"


def build_permutation_rows(letters: str) -> list[tuple]:
    return [
        (letters, "".join(p[:-1]), p[-1], digest("".join(p[:-1])))
        for p in permutations(letters)
    ]


def test_hint_space_contains_each_permutation_once(spark):
    alphabets = ["a", "ab", " ;é🜁", "abcde", "*abcde🜁"]
    hints_df = keyspace.hint_space(
        make_dataframe(spark, zip(alphabets), "letters STRING"), 100_000
    )
    assert to_multiset(hints_df) == to_multiset(
        row for letters in alphabets for row in build_permutation_rows(letters)
    )


def test_word_space_contains_each_word_once(spark):
    spaces = [
        ("a", 1),
        ("a", 64),
        ("ab", 1),
        ("ab", 15),
        (" é🜁", 4),
        ("abcdefghijklmnopqrst", 3),
    ]
    words_df = keyspace.word_space(
        make_dataframe(spark, spaces, "letters STRING, word_length INT"), 100_000
    )
    expected = [
        (*space, word, digest(word))
        for space in spaces
        for word in map("".join, product(space[0], repeat=space[1]))
    ]
    assert to_multiset(words_df) == to_multiset(expected)


def test_hint_budget_is_exact_for_all_sizes(spark):
    def compute_budget(n: int, length: int, n_hints: int) -> tuple[int, int]:
        threshold = factorial(n) // factorial(max(n - length - 1, 0))
        return threshold, next(
            (k for k in range(n_hints) if (n - k) ** length < threshold), n_hints
        )

    sizes = list(product(range(1, 21), range(1, 65), [0, 9, 25]))
    rows = [
        (i, "abcdefghijklmnopqrst"[:n], length, digest(""), ["h"] * h)
        for i, (n, length, h) in enumerate(sizes)
    ]

    budgets_df = with_hint_budgets(make_dataframe(spark, rows, PUZZLE_SCHEMA)).select(
        "puzzle_id", "threshold", "budget"
    )
    assert to_multiset(budgets_df) == to_multiset(
        (i, *compute_budget(*size)) for i, size in enumerate(sizes)
    )
    assert compute_budget(11, 10, 9) == (39_916_800, 6)


def test_solve_at_alphabet_and_word_space_size_limits(spark):
    alphabet = "ABCDEFGHIJK"
    hints = [
        digest(alphabet.replace(letter, "")[::-1])
        for letter in alphabet
        if letter not in "CJ"
    ]
    rows = [
        (1, alphabet, 10, digest("JCCJCJJJCC"), hints),
        (2, "0123456789", 7, digest("9081726"), []),
        (3, alphabet, 7, digest("A" * 7), []),
    ]

    results = recovery.solve(make_dataframe(spark, rows, PUZZLE_SCHEMA)).select(
        "puzzle_id", "status", "plaintext"
    )
    assert to_multiset(results) == to_multiset(
        [(1, "solved", "JCCJCJJJCC"), (2, "solved", "9081726"), (3, "too_large", None)]
    )


def test_falls_back_to_sort_merge_join_when_both_sides_exceed_broadcast_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 0)
    plan = get_executed_plan(puzzles.decode_hints(spark, odd_dir))

    assert re.findall(r"BroadcastHashJoin \[([a-z_]+)", plan) == ["_page_no"]
    assert "SortMergeJoin" in plan and plan.count("sha2(") == 1
    assert to_multiset(puzzles.recover_plaintexts(spark, odd_dir)) == to_multiset(
        sql(odd_dir, puzzles_sql.RECOVER_PLAINTEXTS)
    )


def test_solves_many_puzzles_sharing_small_keyspace(spark):
    rows = [(n, "abc", 2, digest("ba"), [digest("ab")]) for n in range(50)]
    assert to_multiset(
        recovery.solve(make_dataframe(spark, rows, PUZZLE_SCHEMA)).select("plaintext")
    ) == {("ba",): 50}


@pytest.mark.parametrize(
    ("dialect", "line"),
    [
        (Dialect(charset="IBM850"), "{id};N;éb;2;{digest}"),
        (Dialect(), '{id};  "N; N";éb;2;{digest}'),
        (
            Dialect(
                separator=",",
                quote="'",
                escape="'",
                charset="ISO-8859-1",
                has_header=False,
            ),
            "{id},'N''N',éb,2,{digest}",
        ),
        (
            Dialect(charset="UTF-16LE", strict_quotes=True),
            'no."{id}";N;"é" and "b";"2";"{digest}"',
        ),
    ],
)
def test_recover_files_writes_report_sorted_by_id_for_each_dialect(
    spark, tmp_path, dialect, line
):
    words = {10: "éb", 9: "bb", 11: "xx", -1: "bé"}
    lines = ["header"] * dialect.has_header + [
        line.format(id=n, digest=digest(word)) for n, word in words.items()
    ]
    (tmp_path / "puzzles.csv").write_bytes(
        "\r\n".join([*lines, "", "broken"]).encode(dialect.charset)
    )

    results = puzzles.recover_files(
        spark, str(tmp_path / "puzzles.csv"), dialect, str(tmp_path / "out")
    )

    assert to_multiset(results.select("status")) == {
        ("solved",): 3,
        ("not_found",): 1,
        ("invalid",): 1,
    }
    assert read_text_lines(tmp_path / "out/report") == [
        "ID: -1 | Password: bé",
        "ID: 9 | Password: bb",
        "ID: 10 | Password: éb",
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out/records/table=quarantine"))
    assert to_multiset(quarantine_df.select("verdict", "line_text")) == to_multiset(
        [("too_short", "broken")]
    )


def test_hint_table_reuse(spark, data_dir):
    decodable = (
        recovery.filter_decodable(read_table(spark, data_dir, "puzzles"))
        .distinct()
        .collect()
    )
    expected = []
    for letters, n_puzzles in Counter(
        "".join(sorted(puzzle.alphabet)) for puzzle in decodable
    ).items():
        matching_puzzles = [
            puzzle for puzzle in decodable if sorted(puzzle.alphabet) == list(letters)
        ]
        candidate_digests = {row[3] for row in build_permutation_rows(letters)}
        first_load = (
            1
            if any(
                puzzle.queued_at < datetime(2025, 3, 15) for puzzle in matching_puzzles
            )
            else 2
        )
        n_decoded = sum(
            hint in candidate_digests
            for puzzle in matching_puzzles
            for hint in puzzle.hints or []
        )
        expected.append(
            (letters, first_load, len(candidate_digests), n_puzzles, n_decoded)
        )

    assert to_multiset(puzzles.hint_table_reuse(spark, data_dir)) == to_multiset(
        expected
    )


def test_hint_table_appends_only_new_alphabets(spark, tmp_path):
    hint_table = HintTable(spark, str(tmp_path))
    for load, alphabets in enumerate([["abc"], ["cba", "xy"], ["yx"]]):
        hint_table.extend(
            load,
            make_dataframe(
                spark,
                [(1, alphabet, 1, digest(""), None) for alphabet in alphabets],
                PUZZLE_SCHEMA,
            ),
        )

    assert to_multiset(
        hint_table.table.read_loads(hint_table.table.loads()).select("letters", "load")
    ) == {("abc", 0): 6, ("xy", 1): 2}


def test_stored_hints_are_counted_without_scanning_data(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(puzzle_stores, "_SHELF", "length(letters) % 2")
    hint_table = HintTable(spark, str(tmp_path))

    def make_puzzles(*alphabets):
        return make_dataframe(
            spark,
            [(1, alphabet, 1, digest(""), [digest("a")]) for alphabet in alphabets],
            PUZZLE_SCHEMA,
        )

    for load, alphabets in enumerate([["abc", "ab", "wxyz"], ["def", "de"], ["gh"]]):
        hint_table.extend(load, make_puzzles(*alphabets))
    decodable_df = recovery.filter_decodable(make_puzzles("ba", "ab", "fed", "other"))
    assert to_multiset(
        hint_table.possible_hints(decodable_df).rows.select("letters")
    ) == {("ab",): 2, ("wxyz",): 24, ("def",): 6}

    # Corrupt the stored hints so that any attempt to read them fails.
    for path in (tmp_path / "hints").rglob("*.parquet"):
        path.write_bytes(b"no Parquet file")
    candidates = hint_table.possible_hints(decodable_df)
    assert (candidates.n_rows, candidates.n_sought) == (32, 4)


def test_hint_table_decode_handles_null_empty_and_duplicate_inputs(spark, tmp_path):
    hint_table = HintTable(spark, str(tmp_path))
    hint = digest("a")
    cases = [
        *[(1, "ab", [None, hint, ""])] * 2,
        (2, "cd", None),
        (3, "ef", []),
        (4, None, [hint]),
    ]
    puzzles_df = make_dataframe(
        spark,
        [
            (puzzle_id, alphabet, 1, digest(""), hints)
            for puzzle_id, alphabet, hints in cases
        ],
        PUZZLE_SCHEMA,
    )
    assert hint_table.decode(puzzles_df).isEmpty()

    hint_table.extend(0, puzzles_df)
    assert to_multiset(hint_table.decode(puzzles_df)) == to_multiset(
        [(1, "ab", 1, "a", "b")]
    )
    assert hint_table.decode(puzzles_df.where("puzzle_id > 1")).isEmpty()
    assert hint_table.decode(puzzles_df.limit(0)).isEmpty()


def test_failed_run_commits_nothing_and_retries_skip_finished_puzzles(spark, tmp_path):
    puzzles_df = make_dataframe(
        spark,
        [(n % 3, "ab", 1, digest("abc"[n % 3]), None) for n in range(6)],
        PUZZLE_SCHEMA,
    )
    store = SolutionStore(spark, str(tmp_path))
    store.finish(1, puzzles_df.where("puzzle_id = 0"))
    with fails_once(files, "publish"):
        store.finish(2, puzzles_df)
    assert spark.read.parquet(str(tmp_path)).count() == 1

    for run_no in (2, 2, 3):
        store.finish(run_no, puzzles_df)
    assert store.table.loads() == [1, 2]
    assert to_multiset(store.table.read()) == to_multiset(
        [(0, "solved", "a", 1), (1, "solved", "b", 2), (2, "not_found", None, 2)]
    )
