"""Tests for functional dependency and key discovery against a brute-force search of column subsets."""

import random
from collections.abc import Callable, Iterator, Sequence
from itertools import combinations

import pytest

from tablelens.operators import dependencies
from tablelens.plans.inputs import export_tables
from tablelens.sources.text_tables import Header, TextTables
from tests.support import to_multiset, make_dataframe

COLUMN_NAMES = "fedcba"


def make_synthetic_tables() -> dict[str, list[list]]:
    rng = random.Random(0)
    rows = [
        [rng.choice("01"), rng.choice("012"), rng.choice("01"), rng.choice("0123")]
        for _ in range(30)
    ]
    return {
        "derived": [
            [*row, str(hash((int(row[0]), int(row[1]))) % 4), rng.choice([None, "x"])]
            for row in rows
        ],
        "keyed": [[*row, str(sum(map(int, row)) % 4), "same"] for row in rows],
        "ragged": [["1"], ["1", None, "x"], ["2", "", "x", "y", "z", "w", "dropped"]],
        "single": [["1", None, "3", "4", "5", "6"]] * 2,
        "empty": [],
    }


def find_minimal_sets(
    columns: Sequence[int], predicate: Callable[[tuple], bool]
) -> list[tuple]:
    minimal_sets = []
    for subset in (
        subset
        for size in range(len(columns) + 1)
        for subset in combinations(columns, size)
    ):
        if not any(set(other) < set(subset) for other in minimal_sets) and predicate(
            subset
        ):
            minimal_sets.append(subset)
    return minimal_sets


def n_distinct(rows: list[list], columns: Sequence[int]) -> int:
    return len({tuple(row[column] for column in columns) for row in rows})


def records_by_table(tables: TextTables) -> Iterator[tuple[Header, range, list[list]]]:
    records = tables.records.select("table_no", "fields").collect()
    for table_no, header in enumerate(tables.headers):
        padded = (
            fields + [None] * len(header.columns)
            for row_table_no, fields in records
            if row_table_no == table_no
        )
        if rows := [[value or None for value in fields] for fields in padded]:
            yield header, range(len(header.columns)), rows


def format_column_names(header: Header, columns: Sequence[int]) -> str:
    return ", ".join(header.columns[column] for column in columns)


@pytest.fixture(scope="module", params=["made_up", "export"])
def tables(request, spark, sample_dir) -> TextTables:
    if request.param == "export":
        return export_tables(spark, sample_dir)
    synthetic_tables = make_synthetic_tables()
    records = [
        (table_no, row)
        for table_no, rows in enumerate(synthetic_tables.values())
        for row in rows
    ]
    df = make_dataframe(spark, records, "table_no INT, fields ARRAY<STRING>")
    return TextTables(
        [Header(name, list(COLUMN_NAMES)) for name in synthetic_tables],
        df,
        empty_is_null=True,
    )


def test_functional_dependencies(tables):
    expected = []
    for header, columns, rows in records_by_table(tables):
        for target in columns:
            other_columns = [column for column in columns if column != target]
            for determinant in find_minimal_sets(
                other_columns,
                lambda lhs: n_distinct(rows, lhs) == n_distinct(rows, (*lhs, target)),
            ):
                is_key = n_distinct(rows, determinant) == n_distinct(rows, columns)
                expected.append(
                    (
                        header.table,
                        format_column_names(header, determinant),
                        header.columns[target],
                        len(determinant),
                        is_key,
                    )
                )
    assert to_multiset(dependencies.functional_dependencies(tables)) == to_multiset(
        expected
    )


def test_minimal_keys_when_refutations_exceed_per_pass_limit(tables, monkeypatch):
    monkeypatch.setattr(dependencies, "REFUTATIONS_PER_PASS", 25)
    expected = []
    for header, columns, rows in records_by_table(tables):
        non_null_columns = [
            column for column in columns if all(row[column] for row in rows)
        ]
        keys = find_minimal_sets(
            non_null_columns,
            lambda subset: subset
            and n_distinct(rows, subset) == n_distinct(rows, columns),
        )
        expected += [
            (header.table, format_column_names(header, key), len(key)) for key in keys
        ]
    assert to_multiset(dependencies.minimal_keys(tables)) == to_multiset(expected)


def test_keys_are_refuted_by_single_collision_but_not_by_duplicate_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(dependencies, "PAIRS_PER_PASS", 1)
    rows = [
        (0, [str(n), str(n % 499), str(n % 2), None if n == 7 else str(n)])
        for n in range(500)
    ]
    edge_cases = [
        (1, ["a,", "b"]),
        (1, ["a", ",b"]),
        (1, ["a", "b"]),
        (2, [None, "x"]),
        (2, ["x", None]),
        (3, []),
    ]
    df = make_dataframe(
        spark,
        [*rows, *rows[:50], *edge_cases, *edge_cases],
        "table_no INT, fields ARRAY<STRING>",
    )
    headers = [
        Header("long", list("abcd")),
        *(Header(name, list("ab")) for name in ("joined", "nulls", "bare")),
    ]

    keys = dependencies.minimal_keys(TextTables(headers, df))
    assert to_multiset(keys) == to_multiset(
        [("long", "a", 1), ("long", "b, c", 2), ("joined", "a, b", 2)]
    )


def test_key_discovery_compares_bounded_number_of_full_records(spark, monkeypatch):
    original_refutations = dependencies._refutations
    record_counts = []

    def spy_refutations(records, targets):
        record_counts.append(records.count())
        return original_refutations(records, targets)

    monkeypatch.setattr(dependencies, "_refutations", spy_refutations)
    fields = "array(string(id div 100), string(id % 100), IF(id % 5 = 0, 'hot', string(id))) AS fields"
    tables = TextTables(
        [Header("t", list("abc"))],
        spark.range(50_000).selectExpr("0 AS table_no", fields),
    )

    assert to_multiset(dependencies.minimal_keys(tables)) == to_multiset(
        [("t", "a, b", 2)]
    )
    assert 0 < max(record_counts) <= 20_000
