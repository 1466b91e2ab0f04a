"""Tests for inclusion dependency discovery against reference implementations using Python sets."""

import random
from datetime import datetime
from decimal import Decimal
from itertools import combinations, permutations

import pytest

from tablelens.operators import inclusion
from tablelens.operators.inclusion import discover_inclusions
from tablelens.operators.inclusion_index import InclusionIndex
from tablelens.operators.nary import nary_inclusions
from tablelens.plans.inclusions import ind_bloom_candidates, ind_nary, report_folder
from tablelens.plans.inclusions_sql import EXPORT
from tablelens.sources.text_tables import TextTables
from tests.support import to_multiset, fails_once, make_dataframe, sql, read_text_lines


def build_string_schema(names) -> str:
    return ", ".join(f"{name} STRING" for name in names)


def find_unary_inclusions(columns: dict[str, set]) -> list[tuple]:
    return [
        (a, b)
        for a, b in permutations(columns, 2)
        if columns[a] and columns[a] <= columns[b]
    ]


def find_composite_inclusions(tables: dict[str, tuple[list, list]]) -> list[tuple]:
    """Find composite inclusion dependencies in ``{table: (header, records)}`` by brute force."""
    inclusions = []
    for (left, (left_header, left_rows)), (
        right,
        (right_header, right_rows),
    ) in permutations(tables.items(), 2):

        def is_inclusion(mapping: tuple) -> bool:
            left_tuples = {tuple(row[a] for a, _ in mapping) for row in left_rows}
            non_null = {values for values in left_tuples if None not in values}
            return bool(non_null) and non_null <= {
                tuple(row[b] for _, b in mapping) for row in right_rows
            }

        pairs = [
            (a, b)
            for a in range(len(left_header))
            for b in range(len(right_header))
            if is_inclusion(((a, b),))
        ]
        valid_mappings = {(pair,) for pair in pairs}
        for arity in range(2, len({a for a, _ in pairs}) + 1):
            for mapping in combinations(pairs, arity):
                is_one_to_one = all(len(set(side)) == arity for side in zip(*mapping))
                if (
                    is_one_to_one
                    and valid_mappings.issuperset(combinations(mapping, arity - 1))
                    and is_inclusion(mapping)
                ):
                    valid_mappings.add(mapping)
        for mapping in valid_mappings - {(pair,) for pair in pairs}:
            is_maximal = not any(set(mapping) < set(other) for other in valid_mappings)
            lhs = ", ".join(left_header[a] for a, _ in mapping)
            rhs = ", ".join(right_header[b] for _, b in mapping)
            inclusions.append((left, lhs, right, rhs, len(mapping), is_maximal))
    return inclusions


def test_report_folder_writes_sorted_text(spark, tmp_path):
    (tmp_path / "in").mkdir()
    nations = [f'"{n}";"NATION {n}   ";"{n % 5}"' for n in range(25)]
    regions = [f'"{n}";"REGION {n}"' for n in range(5)]
    (tmp_path / "in/nation.csv").write_text(
        "\n".join(['"N_NATIONKEY";"N_NAME";"N_REGIONKEY"', *nations])
    )
    (tmp_path / "in/region.csv").write_text(
        "\r\n".join(['"R_REGIONKEY";"R_NAME"', *regions])
    )

    report_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    assert read_text_lines(tmp_path / "out/report") == [
        "N_REGIONKEY < N_NATIONKEY, R_REGIONKEY",
        "R_REGIONKEY < N_NATIONKEY, N_REGIONKEY",
    ]


@pytest.mark.parametrize("max_mask_columns", [1024, 0])
def test_wide_table_inclusions_with_bitmasks_and_sets(
    spark, monkeypatch, max_mask_columns
):
    monkeypatch.setattr(inclusion, "MAX_MASK_COLUMNS", max_mask_columns)
    rng = random.Random(1)
    columns = {f"c.{n}`": rng.choices([None, "", *"abcdef"], k=4) for n in range(130)}
    df = make_dataframe(
        spark, zip(*columns.values()), build_string_schema(f"c{n}" for n in range(130))
    ).toDF(*columns)

    expected = find_unary_inclusions(
        {name: set(values) - {None} for name, values in columns.items()}
    )
    assert to_multiset(discover_inclusions({"t": df}, qualified=False)) == to_multiset(
        expected
    )


def test_typed_values_are_compared_as_strings(spark):
    typed_df = make_dataframe(
        spark,
        [(1, 1, 1.0, 1e21, -1.25e-5, datetime(2025, 3, 9, 2, 30, 0, 500_000))],
        "i INT, l BIGINT, d DOUBLE, big DOUBLE, small DOUBLE, t TIMESTAMP_NTZ",
    )
    strings = {
        "d": "1.0",
        "big": "1" + "0" * 21 + ".0",
        "small": "-0.0000125",
        "t": "2025-03-09 02:30:00.5",
    }
    string_df = make_dataframe(
        spark, [tuple(strings.values())], build_string_schema(strings)
    )

    equal_pairs = [
        ("typed.i", "typed.l"),
        *((f"typed.{name}", f"text.{name}") for name in strings),
    ]
    assert to_multiset(
        discover_inclusions({"typed": typed_df, "text": string_df})
    ) == to_multiset(equal_pairs + [pair[::-1] for pair in equal_pairs])


def test_composite_inclusions_in_export_match_reference(spark, data_dir):
    tables = {
        name: (header, [])
        for name, header in sql(
            data_dir, f"{EXPORT} SELECT table_name, header FROM export_tables"
        )
    }
    for name, fields in sql(
        data_dir, f"{EXPORT} SELECT DISTINCT table_name, fields FROM records"
    ):
        tables[name][1].append(fields + [None] * len(tables[name][0]))

    expected = find_composite_inclusions(tables)
    assert expected and to_multiset(ind_nary(spark, data_dir)) == to_multiset(expected)


def test_composite_inclusion_requires_all_projections_and_respects_field_boundaries(
    spark,
):
    tables = {
        "fits_whole": (["z", "y", "x"], [("1", "a", "p"), ("1", "b", None)]),
        "parent": (["k", "l", "m"], [("1", "a", "p"), ("2", "b", "q")]),
        "glued": (["u", "v"], [("ab", "c")]),
        "cut_elsewhere": (["u", "v"], [("a", "bc"), ("ab", "d"), ("e", "c")]),
    }
    dfs = {
        name: make_dataframe(spark, rows, build_string_schema(header))
        for name, (header, rows) in tables.items()
    }

    actual = to_multiset(nary_inclusions(TextTables.of(dfs)))
    assert actual == to_multiset(find_composite_inclusions(tables))
    assert {row[:2] for row in actual} == {
        ("fits_whole", "z, x"),
        ("fits_whole", "y, x"),
    }


def test_bloom_candidates_have_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    values = {
        name: set(column_values)
        for name, column_values in sql(
            data_dir, f"{EXPORT} SELECT name, list(value) FROM counted GROUP BY name"
        )
    }
    low_overlap_pairs = {
        (a, b)
        for a, b in permutations(values, 2)
        if 2 * len(values[a] - values[b]) >= len(values[a])
    }

    candidates = set(to_multiset(ind_bloom_candidates(spark, data_dir)))
    assert candidates >= set(find_unary_inclusions(values))
    assert len(candidates & low_overlap_pairs) <= 0.01 * len(low_overlap_pairs)


def test_index_merge_adds_new_tables_and_is_idempotent_after_failure(spark, tmp_path):
    def make_cells(**tables: list[str]):
        return TextTables.of(
            {
                name: make_dataframe(spark, zip(values), "v STRING")
                for name, values in tables.items()
            }
        ).cells()

    index = InclusionIndex(spark, str(tmp_path))
    index.merge(1, make_cells(a=["1"], b=["1", "2"]))
    second_batch = make_cells(a=["3"], c=["1", "2", "3"])
    with fails_once(index.sets, "replace"):
        index.merge(2, second_batch)
    index.merge(2, second_batch)
    index.merge(2, second_batch)
    index.merge(3, second_batch)

    assert to_multiset(index.compare(1, 3)) == to_multiset(
        [("a.v", "b.v", "broken"), ("a.v", "c.v", "new"), ("b.v", "c.v", "new")]
    )
    assert to_multiset(index.sets.read().select("n_values")) == to_multiset([(1,)] * 3)


def test_doubles_are_formatted_as_shortest_decimal(spark):
    rng = random.Random(0)
    numbers = [2e23, 1e23, 2.82879384806159e17, -(2.0**60), 1e15, 0.00012, 12345678.5]
    numbers += [
        round(rng.uniform(-9, 9), rng.randint(0, 17)) * 10.0 ** rng.randint(-20, 35)
        for _ in range(3000)
    ]
    formatted_df = (
        TextTables.of({"t": make_dataframe(spark, zip(numbers), "x DOUBLE")})
        .cells()
        .frame.select("value")
    )
    decimal_strings = (f"{Decimal(repr(number)):f}" for number in numbers)
    assert to_multiset(formatted_df) == to_multiset(
        (text if "." in text else f"{text}.0",) for text in decimal_strings
    )
