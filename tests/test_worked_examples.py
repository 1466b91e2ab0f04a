"""Check job results and side outputs on small synthetic inputs against hand-computed expected values."""

from datetime import datetime, timedelta

import pytest

from tablelens.plans.catalog import JOBS
from tests import odd_tables
from tests.odd_tables import START, encode_blob, digest, frame
from tests.support import to_multiset


def at(minutes: int) -> datetime:
    return START + timedelta(minutes=minutes)


def export(**values_by_table: list[str]) -> dict[str, list]:
    """Build one export table with a single column ``V`` per list of values; line n overall arrives at minute n."""
    lines = [
        (file_id, value)
        for file_id, values in enumerate(values_by_table.values())
        for value in values
    ]
    return {
        "export_files": [
            (file_id, f"{name}.csv", "V", None)
            for file_id, name in enumerate(values_by_table)
        ],
        "export_lines": [(n, *line, at(n)) for n, line in enumerate(lines)],
    }


DIGITS = list("123456789")
PARTIAL_INCLUSION_TABLES = export(a=[*DIGITS, "x", "x"], b=[*DIGITS, "p", "q"])
LATE_OFFSET_MINUTES = 30 * 24 * 60
BLOB_TABLES = {
    "set_blobs": [
        (1, 7, 0, encode_blob(1), at(5)),
        (2, 7, 1, encode_blob(1), at(0)),
        (3, 7, 0, b"\0\0\0\2cut", at(1)),
        (4, 7, 0, encode_blob(1), at(LATE_OFFSET_MINUTES)),
        (5, 7, 0, encode_blob(8, 1), at(LATE_OFFSET_MINUTES)),
    ]
}
CHANGE_TABLES = {
    "bitsets": [(1, 9, "a", 128), (2, 9, "b", 64), (3, 8, "c", 64)],
    "set_members": [
        (s, pos, "main", START)
        for s, pos in [(1, 0), (1, 1), (1, 2), (1, 127), (2, 1), (2, 2), (3, 1)]
    ],
    "set_probes": [(1, 1, 1), (2, 1, 127), (3, 1, 50)],
    "set_changes": [
        (1, 1, "flip", 2, None, at(9)),
        (1, 1, "flip", 2, None, at(9)),
        (2, 1, "set_range", 2, 5, at(1)),
        (3, 1, "clear", 127, None, at(2)),
        (4, 2, "set", 4, None, at(3)),
        (5, 2, "clear_all", None, None, at(4)),
        (6, 2, "set", 5, None, at(4)),
        (7, 2, "set", 64, None, at(5)),
        (8, 2, "drop", 0, None, at(5)),
        (9, 4, "set", 0, None, at(5)),
    ],
}
REJECTED_CHANGES = [(7, "bad_position"), (8, "unknown_op"), (9, "unknown_set")]
FRAME_ARRIVALS = [
    (0, 1, 3, 0),
    (1, 1, 3, 0),
    (2, 1, 2, 1),
    (50, 1, 3, 2),
    (60, 2, 1, 0),
    (200, 3, 2, 1),
]
FRAME_TABLES = {
    "frames": [
        (n, "s", "r", None, at(minute), frame(*header, b"x"))
        for n, (minute, *header) in enumerate(FRAME_ARRIVALS)
    ]
}
MESSAGE_TABLES = {
    "messages": [
        (1, "s", "r", START, b"ok"),
        (-1, "s", "r", START, b"low"),
        (2**31, "s", "r", START, b"high"),
    ]
}
REJECTED_MESSAGES = [(-1, b"low"), (2**31, b"high")]
PUZZLE_RECORDS = [
    f'1;"Ann\nLee";AB;2;{digest("AB")}',
    f"2;Bo;AB;2;{digest('AB')}\r",
    f'3;"Cy;AB;2;{digest("AB")}',
    f'4;"%0A";AB;2;{digest("BB")}',
]
PUZZLE_LINE_TABLES = {
    "puzzle_lines": [
        (n, "_p 1:2.csv", n, text, START)
        for n, text in enumerate(["head\ner", *PUZZLE_RECORDS])
    ]
}
EXPECTED_SOLUTIONS = [
    (1, "solved", "AB"),
    (None, "invalid", None),
    (None, "invalid", None),
    (4, "solved", "BB"),
]
REJECTED_RECORDS = [
    ("bad_digest", PUZZLE_RECORDS[1]),
    ("bad_syntax", PUZZLE_RECORDS[2]),
]
SPECIAL_FILENAME_TABLES = {
    "export_files": [
        (1, "_a.csv", "A", None),
        (2, "b 10:30.csv", "B", None),
        (3, ".é%*.csv", "C", None),
    ]
    + [(4, "old.csv/x.csv", "D", None), (5, "old.csv/_SUCCESS", "E", None)],
    "export_lines": [
        (n, *line, START)
        for n, line in enumerate(
            [(1, "1"), (1, "\t"), (2, "1"), (2, "B"), (2, " "), (3, "B"), (4, "1")]
        )
    ],
}

# Job name, input tables, expected result (None if tested elsewhere), and (folder, columns, rows) per side output.
EXAMPLES = [
    (
        "ind_folder_report",
        SPECIAL_FILENAME_TABLES,
        [("C", "B", "C < B")],
        [("inclusions", "dependent", [("C",)])],
    ),
    (
        "csv_folder_load",
        SPECIAL_FILENAME_TABLES
        | {"export_files": SPECIAL_FILENAME_TABLES["export_files"][:2]},
        [("_a", 1, "A", 2, 0, 0, 0), ("b 10:30", 1, "B", 2, 0, 0, 0)],
        [
            ("tables/%5Fa.parquet", "A", [("1",), ("\t",)]),
            ("tables/b 10%3A30.parquet", "B", [("1",), ("B",)]),
        ],
    ),
    ("ind_partial", PARTIAL_INCLUSION_TABLES, [("a.V", "b.V", 10, 1, 2)], []),
    ("ind_violations", PARTIAL_INCLUSION_TABLES, [("a.V", "b.V", "x", 2, at(9))], []),
    (
        "ind_after_normalizing",
        export(a=[" Ab", "007"], b=["ab", "7.0", "z"], c=["z"]),
        [("a.V", "b.V", False), ("c.V", "b.V", True)],
        [],
    ),
    (
        "ind_minimal_cover",
        export(a=["1"], b=["1", "2"], c=["2", "1"], d=["1", "2", "3"]),
        [("c.V", "b.V", "equal"), ("a.V", "b.V", "subset"), ("b.V", "d.V", "subset")],
        [],
    ),
    (
        "bitmap_apply_changes",
        CHANGE_TABLES,
        [(1, 0, 0b11011), (2, 0, 0b100000), (3, 0, 0b10)],
        [("quarantine", "change_id problem", REJECTED_CHANGES)],
    ),
    (
        "stream_bitmap_changes",
        CHANGE_TABLES,
        [(1, 0, 0b11000), (2, 0, 0b100000)],
        [("quarantine", "change_id problem", REJECTED_CHANGES)],
    ),
    ("bitmap_seek_clear", CHANGE_TABLES, [(1, 3, -1), (2, -1, 126), (3, 50, 50)], []),
    ("bitmap_overlaps", CHANGE_TABLES, [(1, 2, 9, 2)], []),
    (
        "bitmap_build",
        {"set_members": [(1, pos, None, START) for pos in (65, -1, None)]},
        [(1, 1, 2)],
        [("quarantine", "pos", [(-1,), (None,)])],
    ),
    (
        "bitmap_members",
        BLOB_TABLES,
        None,
        [("", "blob_id pos", [(1, 0), (2, 0), (4, 0), (5, 3), (5, 64)])],
    ),
    (
        "bloom_first_seen",
        BLOB_TABLES,
        [
            (2, 7, 1234 ^ 1, True),
            (1, 7, 1234 ^ 1, False),
            (4, 7, 1234 ^ 1, False),
            (5, 7, 1234 ^ 8 ^ 2, True),
        ],
        [],
    ),
    (
        "bloom_build",
        BLOB_TABLES,
        None,
        [("quarantine", "blob_id set_bytes", [(3, b"\0\0\0\2cut")])],
    ),
    (
        "stream_bloom_probe",
        BLOB_TABLES,
        [(7, 1, 1)],
        [("new_elements", "blob_id set_bytes", [(5, encode_blob(8, 1))])],
    ),
    (
        "chunk_completeness",
        FRAME_TABLES,
        [
            ("r", 1, 3, 2, 1, 1, False),
            ("r", 2, 1, 1, 0, 0, True),
            ("r", 3, 2, 1, 0, 0, False),
        ],
        [],
    ),
    (
        "stream_expired_messages",
        FRAME_TABLES,
        [("r", 1, at(0), at(50), 3, 2)],
        [("inbox", "message_id payload", [(2, b"x")])],
    ),
    (
        "message_send",
        MESSAGE_TABLES,
        None,
        [("quarantine", "message_id payload", REJECTED_MESSAGES)],
    ),
    (
        "stream_send",
        MESSAGE_TABLES,
        None,
        [("quarantine", "message_id payload", REJECTED_MESSAGES)],
    ),
    (
        "match_digests",
        {
            "puzzles": [
                (1, None, "ab", 1, digest("b"), [digest("a")], START),
                (2, None, "bc", 1, digest("b"), None, START),
                (3, None, "bc", 1, digest("z"), None, START),
            ]
        },
        [(digest("b"), 2, "b"), (digest("z"), 1, None)],
        [],
    ),
    (
        "puzzle_file_recovery",
        PUZZLE_LINE_TABLES,
        None,
        [
            ("results", "puzzle_id status plaintext", EXPECTED_SOLUTIONS),
            ("records/table=puzzles", "player_name", [("Ann\nLee",), ("%0A",)]),
            ("records/table=quarantine", "verdict line_text", REJECTED_RECORDS),
        ],
    ),
    (
        "stream_recover",
        PUZZLE_LINE_TABLES,
        EXPECTED_SOLUTIONS,
        [("quarantine", "verdict line_text", REJECTED_RECORDS)],
    ),
]


@pytest.mark.parametrize(
    ("name", "tables", "result", "side_tables"),
    EXAMPLES,
    ids=[case[0] for case in EXAMPLES],
)
def test_job_matches_expected_output(
    spark, tmp_path_factory, name, tables, result, side_tables
):
    data_dir = odd_tables.write(tmp_path_factory.mktemp("in"), tables)
    out_dir = tmp_path_factory.mktemp("out") / name
    rows = to_multiset(
        JOBS[name](spark, data_dir, *([str(out_dir)] if side_tables else []))
    )

    assert result is None or rows == to_multiset(result)
    for folder, columns, expected in side_tables:
        assert to_multiset(
            spark.read.parquet(str(out_dir / folder)).select(*columns.split())
        ) == to_multiset(expected)
