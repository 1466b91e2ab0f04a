"""Tests for delimited file parsing against a character-by-character reference parser, and for CSV folder I/O."""

import pytest

from tablelens.functions.delimited import Dialect
from tablelens.plans import csv_files, csv_files_sql
from tablelens.plans.inclusions import ind_folder_report
from tablelens.plans.inclusions_sql import IND_FOLDER_REPORT
from tablelens.plans.inputs import write_export_folder
from tablelens.sources.csv_folder import (
    read_csv_folder,
    read_csv_tables,
    write_csv_folder,
)
from tablelens.sources.line_files import decode_file_name
from tablelens.sources.record_files import read_delimited
from tablelens.sources.tables import SCHEMAS, read_table
from tests.support import to_multiset, make_dataframe, settings, sql


def parse_upload(upload) -> list[list] | None:
    """Parse an upload into records, including the header. Return None if it is unreadable."""
    try:
        text = bytes(upload.file_bytes).decode(upload.charset_name)
    except (TypeError, UnicodeDecodeError):
        return None
    quote = upload.quote_char
    escape = upload.escape_char

    # Each field is a list of alternating unquoted and quoted segments.
    records, pos = [[[""]]], 0
    while pos < len(text):
        field, char, next_char = records[-1][-1], text[pos], text[pos + 1 : pos + 2]
        in_quotes = len(field) % 2 == 0
        if in_quotes and char == escape and next_char in (quote, escape):
            field[-1] += next_char
            pos += 1
        elif char == quote:
            field.append("")
        elif not in_quotes and char == upload.sep_char:
            records[-1].append([""])
        elif not in_quotes and char == "\n":
            records.append([[""]])
        elif in_quotes or char + next_char != "\r\n":
            field[-1] += char
        pos += 1

    def strip_leading_space(segment: str) -> str:
        return segment.lstrip(" ") if upload.skip_leading_space else segment

    def is_well_formed(field: list[str]) -> bool:
        if upload.strict_quotes:
            return len(field) % 2 == 1
        return len(field) == 1 or [strip_leading_space(field[0]), *field[2:]] == [
            "",
            "",
        ]

    def extract_value(field: list[str]) -> str | None:
        if len(field) > 1:
            return "".join(field[1::2])
        return None if upload.strict_quotes else strip_leading_space(field[0]) or None

    if not all(is_well_formed(field) for record in records for field in record):
        return None
    return [
        [extract_value(field) for field in record]
        for record in records
        if record != [[""]]
    ]


@pytest.mark.parametrize(
    ("job", "strict"),
    [(csv_files.csv_dialect_read, False), (csv_files.csv_strict_quotes_read, True)],
)
def test_upload_fields_match_reference_parser(spark, data_dir, tmp_path, job, strict):
    uploads = [
        upload
        for upload in read_table(spark, data_dir, "uploads").collect()
        if upload.strict_quotes == strict
    ]
    expected = [
        (upload.upload_id, record_no, field_no, value)
        for upload in uploads
        for record_no, record in enumerate(
            (parse_upload(upload) or [])[upload.has_header :], 1
        )
        for field_no, value in enumerate(record, 1)
    ]

    assert to_multiset(job(spark, data_dir, str(tmp_path))) == to_multiset(expected)
    quarantine = spark.read.parquet(str(tmp_path / "quarantine")).drop("problem")
    assert to_multiset(quarantine) == to_multiset(
        upload for upload in uploads if parse_upload(upload) is None
    )


def test_ragged_records_are_skipped_when_configured(spark, data_dir, tmp_path):
    expected_counts, expected_records = [], []
    for upload in read_table(spark, data_dir, "uploads").collect():
        records = parse_upload(upload)
        if records is None:
            expected_counts.append((upload.upload_id, False, None, None, None))
            continue
        n_columns = len(records[0]) if records else 0
        data = records[upload.has_header :]
        accepted = [
            record
            for record in data
            if len(record) == n_columns or not upload.skip_ragged
        ]
        expected_counts.append(
            (
                upload.upload_id,
                True,
                n_columns,
                len(accepted),
                len(data) - len(accepted),
            )
        )
        expected_records += [(upload.upload_id, record) for record in accepted]

    assert to_multiset(
        csv_files.csv_skip_ragged(spark, data_dir, str(tmp_path / "out"))
    ) == to_multiset(expected_counts)
    stored = spark.read.parquet(str(tmp_path / "out/table=records"))
    assert to_multiset(stored.select("upload_id", "fields")) == to_multiset(
        expected_records
    )


@pytest.mark.parametrize("charset", ["utf-16be", "windows-1252"])
def test_read_delimited_applies_dialect(spark, tmp_path, charset):
    path = tmp_path / "data.txt"
    path.write_text(
        'a;b;c\n1;;""\n2;  "x;y";z\n3;"q\\"r";"p  "\n4;short\n5;l;o;ng\n6;"two\nlines";€',
        charset,
    )

    records = read_delimited(
        spark, str(path), Dialect(charset=charset, skip_ragged=True)
    )
    assert [row.fields for row in records.orderBy("record_no").collect()] == [
        ["1", None, ""],
        ["2", "x;y", "z"],
        ["3", 'q"r', "p  "],
        ["6", "two\nlines", "€"],
    ]


def test_long_fields_do_not_overflow_stack_and_unclosed_quotes_raise(spark, tmp_path):
    (tmp_path / "long.csv").write_text('"' + 'a\\"' * 200_000 + '";b')
    (tmp_path / "cut.csv").write_text('"' + 'a\\"' * 200_000)

    (record,) = read_delimited(
        spark, str(tmp_path / "long.csv"), Dialect(has_header=False)
    ).collect()
    assert record.fields == ['a"' * 200_000, "b"]
    with pytest.raises(Exception, match="unreadable: open_quote"):
        read_delimited(spark, str(tmp_path / "cut.csv")).collect()


def test_invalid_encoding_raises(spark, tmp_path):
    (tmp_path / "data.csv").write_text("a\né", "UTF-8")
    with pytest.raises(Exception, match="unreadable: bad_encoding"):
        read_delimited(spark, str(tmp_path), Dialect(charset="US-ASCII")).collect()


@pytest.mark.parametrize(
    "settings",
    [{"separator": '"'}, {"quote": ""}, {"separator": " "}, {"charset": "nonesuch"}],
)
def test_invalid_dialects_are_rejected(settings):
    with pytest.raises(ValueError):
        Dialect(**settings)


def test_only_top_level_csv_files_are_tables(spark, tmp_path):
    (tmp_path / "sub.csv").mkdir()
    for name in (
        "x.CSV",
        "x.txt",
        "x.csv.bak",
        "sub.csv/inner.csv",
        "sub.csv/_SUCCESS",
    ):
        (tmp_path / name).write_text("A\n1\n")
    with pytest.raises(FileNotFoundError, match="no .csv file"):
        read_csv_folder(spark, str(tmp_path))

    (tmp_path / "t.csv").write_text(
        '\n  \nA;"b c";a\n5" disk;"";7" disk\n\n1\n\t\nA;"b c";a', "utf-8-sig"
    )
    ((name, table),) = read_csv_tables(spark, str(tmp_path)).items()
    assert (name, table.columns) == ("t", ["A_0", "b c", "a_2"])
    assert to_multiset(table) == to_multiset(
        [
            ('5" disk', None, '7" disk'),
            ("1", None, None),
            ("\t", None, None),
            ("A", "b c", "a"),
        ]
    )


@pytest.fixture
def many_parts(spark):
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "9",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


def test_export_folder_preserves_line_order(spark, odd_dir, tmp_path, many_parts):
    write_export_folder(spark, odd_dir, str(tmp_path / "folder"))

    contents_query = """
        SELECT file_path, header_line || chr(10) || coalesce((
            SELECT string_agg(concat(line_text, chr(10)), '' ORDER BY line_id)
            FROM export_lines WHERE file_id = f.file_id), '')
        FROM export_files f"""
    actual_contents = {}
    for folder in (tmp_path / "folder").glob("file=*"):
        headers, bodies = zip(
            *(
                part.read_text("utf-8").split("\n", 1)
                for part in sorted(folder.glob("part-*"))
            )
        )
        actual_contents[decode_file_name(folder.name)] = "\n".join(
            [*set(headers), "".join(bodies)]
        )
    assert actual_contents == dict(sql(odd_dir, contents_query))


def test_large_files_are_written_and_read_in_parts(
    spark, odd_dir, tmp_path, many_parts
):
    assert to_multiset(
        csv_files.csv_folder_load(spark, odd_dir, str(tmp_path))
    ) == to_multiset(sql(odd_dir, csv_files_sql.CSV_FOLDER_LOAD))
    assert len(list((tmp_path / "folder/file=children.csv").glob("part-*"))) > 1
    assert spark.read.parquet(str(tmp_path / "tables/children.parquet")).columns == [
        "PARENT",
        "A",
        "B",
        "NOTE",
        "VOID",
    ]
    assert to_multiset(ind_folder_report(spark, odd_dir)) == to_multiset(
        sql(odd_dir, IND_FOLDER_REPORT)
    )


@pytest.mark.parametrize("path", ["../up.csv", "/root.csv"])
def test_path_traversal_is_rejected(spark, tmp_path, path):
    catalog = make_dataframe(spark, [(1, path, "A", None)], SCHEMAS["export_files"])
    with pytest.raises(Exception, match="inside the folder"):
        write_csv_folder(
            catalog,
            make_dataframe(spark, [], SCHEMAS["export_lines"]),
            str(tmp_path / "folder"),
        )


@pytest.mark.parametrize("lead", ["", " \r\n" * 70])
def test_repeated_header_lines_do_not_cause_partition_skew(spark, tmp_path, lead):
    (tmp_path / "joined.csv").write_bytes((lead + "a;b\n1;2\n" * 200).encode())
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "160",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        records = (
            read_csv_tables(spark, str(tmp_path))["joined"]
            .selectExpr("*", "spark_partition_id()")
            .collect()
        )

    assert to_multiset(record[:2] for record in records) == to_multiset(
        [("a", "b")] * 199 + [("1", "2")] * 200
    )
    assert max(to_multiset(records).values()) < 30
