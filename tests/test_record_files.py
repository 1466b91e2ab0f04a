"""Reading files with quoted line breaks in splits gives the same records as reading them whole."""

import random

import pytest

from tablelens import relational
from tablelens.functions.delimited import Dialect
from tablelens.sources import record_files
from tablelens.sources.line_files import scan_lines
from tablelens.sources.record_files import (
    fixed_splits,
    read_delimited,
    assemble_records,
)
from tests.support import to_multiset, get_executed_plan, settings


@pytest.fixture
def tiny_splits(spark):
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "96",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        yield


@pytest.mark.parametrize(
    ("dialect", "ending"),
    [(Dialect(), "\n"), (Dialect(escape='"', charset="UTF-16LE"), "\r\n")],
)
def test_reads_records_across_arbitrary_split_boundaries(
    spark, tmp_path, tiny_splits, dialect, ending
):
    rng = random.Random(0)
    text = f"{ending}  {ending}a;b{ending}"
    expected = []
    for record_no in range(1, 61):
        fields = [
            "".join(rng.choices('\n\n\r;"\\é ', k=rng.choice((0, 3, 12)))),
            rng.choice([None, "x\n" * 70, "", "\n"]),
        ]
        fields[1] = fields[1] if record_no % 10 == 0 else None
        expected.append((record_no, text.count("\n") + 1, fields, ["a", "b"]))
        escaped_fields = (
            field
            and "".join(
                dialect.escape * (c in ('"', dialect.escape)) + c for c in field
            )
            for field in fields
        )
        text += ";".join(
            "" if field is None else f'"{field}"' for field in escaped_fields
        ) + ending * rng.choice((1, 1, 2))
    (tmp_path / "large.csv").write_bytes(text.encode(dialect.charset))

    assert (
        scan_lines(spark.read, str(tmp_path), dialect)
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 5
    )
    assert to_multiset(
        read_delimited(spark, str(tmp_path), dialect).drop("file_path")
    ) == to_multiset(expected)


def test_unclosed_quote_affects_only_its_own_line(spark, tmp_path, tiny_splits):
    unquoted_records = [f"{n};plain" for n in range(40)]
    records = [
        "head",
        '1;"open',
        *unquoted_records,
        '2;"fine"',
        '3;"' + "long\n" * 60 + '";"and\nmore"',
        '4;"open',
        '5;"a\nb"',
        '6;"end',
    ]
    (tmp_path / "records.csv").write_text("\n".join([*records, *unquoted_records]))

    actual_df = assemble_records(
        scan_lines(spark.read, str(tmp_path), Dialect()), Dialect(), forgiving=True
    )
    assert to_multiset(actual_df.select("record_no", "line_text")) == to_multiset(
        enumerate([*records, *unquoted_records])
    )


@pytest.mark.parametrize("has_header", [True, False])
def test_reads_edge_case_files_across_block_boundaries(
    spark, tmp_path, monkeypatch, has_header
):
    monkeypatch.setattr(record_files, "BLOCK_LINES", 2)
    file_contents = {
        "empty": "",
        "blank": "\n  \n\n",
        "late": '\n\n \n\n\n"a\n\n\n\nb";c\n;\n\n\n\n\n"";"\n"\n;\nshort',
        "bare": "x",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
    header = ["a\n\n\n\nb", "c"]
    data = [(11, [None, None]), (16, ["", "\n"]), (18, [None, None]), (19, ["short"])]
    if has_header:
        expected = [
            ("late", record_no, *record, header)
            for record_no, record in enumerate(data, start=1)
        ]
    else:
        expected = [
            ("late", record_no, *record, None)
            for record_no, record in enumerate(
                [(3, [None]), (6, header), *data], start=1
            )
        ]
        expected += [("blank", 1, 2, [None], None), ("bare", 1, 1, ["x"], None)]

    actual_df = read_delimited(spark, str(tmp_path), Dialect(has_header=has_header))
    assert to_multiset(
        actual_df.selectExpr(
            "substring_index(file_path, '/', -1)", "* EXCEPT (file_path)"
        )
    ) == to_multiset(expected)


def test_records_include_start_line_position(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(record_files, "BLOCK_LINES", 2)
    (tmp_path / "data.csv").write_text('a\n"b\n\nc"\n\nd')
    records_df = assemble_records(
        scan_lines(spark.read, str(tmp_path), Dialect()), Dialect(), forgiving=True
    )
    positions_df = records_df.select(
        "record_no", "start_line", "split_start", "line_in_split", "record_id"
    )
    assert to_multiset(positions_df) == to_multiset(
        [(0, 1, 0, 1, 0), (1, 2, 0, 2, 1), (2, 6, 0, 6, 5)]
    )


def test_record_assembly_shuffles_once_without_materializing_lines(spark, tmp_path):
    (tmp_path / "data.csv").write_text("a;b\n" + '1;"x\ny"\n' * 50)
    plan = get_executed_plan(
        assemble_records(scan_lines(spark.read, str(tmp_path), Dialect()), Dialect())
    )
    assert (plan.count("Exchange hashpartitioning"), plan.count("FileScan text")) == (
        1,
        1,
    )


def test_headers_are_broadcast_only_below_size_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 10)
    for header, is_shuffled in (("a", False), ("a" * 5_000, True)):
        (tmp_path / "data.csv").write_text(f"{header}\n1\n2")
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            records_df = read_delimited(spark, str(tmp_path))
            assert (
                "Exchange hashpartitioning" in get_executed_plan(records_df)
            ) == is_shuffled
        assert to_multiset(records_df.select("fields", "column_names")) == to_multiset(
            [(["1"], [header]), (["2"], [header])]
        )


def test_fixed_splits_pins_config_and_changed_splits_raise(spark, tmp_path):
    (tmp_path / "data.csv").write_text("a;b\n" + '1;"x\ny"\n' * 50)
    with fixed_splits(spark):
        assert spark.conf.get("spark.sql.files.minPartitionNum") == str(
            spark.sparkContext.defaultParallelism
        )
        records_df = assemble_records(
            scan_lines(spark.read, str(tmp_path), Dialect()), Dialect()
        )
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "96"}), pytest.raises(
        Exception, match="split differ"
    ):
        records_df.collect()
