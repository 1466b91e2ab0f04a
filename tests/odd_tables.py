"""Small synthetic test tables covering nulls, duplicates, ties, boundary values and corrupt data."""

import hashlib
import random
import string
import struct
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tablelens.operators.chunks import CHUNK_BYTES
from tablelens.sources.tables import SCHEMAS
from tests.support import make_arrow_table

INT_MAX = 2**31 - 1
START = datetime(2025, 3, 1)

# Bit positions that are null, negative, or on word and segment boundaries.
BOUNDARY_POSITIONS = [
    None,
    -1,
    -64,
    0,
    1,
    62,
    63,
    64,
    65,
    127,
    128,
    191,
    192,
    16383,
    16384,
]

OTHER_SCHEMAS = {
    "region": "r_regionkey INT, r_name STRING",
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
    "customer": "c_custkey BIGINT, c_name STRING, c_acctbal DOUBLE, c_mktsegment STRING",
    "supplier": "s_suppkey BIGINT, s_name STRING",
    "part": "p_partkey BIGINT, p_name STRING",
    "orders": "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_orderpriority STRING",
    "lineitem": "l_orderkey BIGINT, l_quantity DOUBLE, l_shipdate TIMESTAMP_NTZ",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING",
    "documents": "doc_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, html STRING",
    "conversations": "conv_id BIGINT, text STRING",
}


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def frame(
    message_id: int, chunk_count: int, chunk_index: int, data: bytes = b""
) -> bytes:
    return struct.pack(">iii", message_id, chunk_count, chunk_index) + data


def encode_blob(*words: int) -> bytes:
    return struct.pack(f">i{len(words)}q", len(words), *words)


def quote_field(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'


def write(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as a Parquet file and return the folder path."""
    for name, table in tables.items():
        pq.write_table(
            make_arrow_table(table, (SCHEMAS | OTHER_SCHEMAS)[name]),
            folder / f"{name}.parquet",
        )
    return str(folder)


def rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    puzzles = _make_puzzles(rng)
    return {
        **_make_export_tables(rng),
        "uploads": [_make_upload(rng, upload_id) for upload_id in range(600)],
        "puzzles": puzzles + rng.choices(puzzles, k=20),
        "puzzle_lines": _make_puzzle_lines(rng, puzzles),
        "messages": _make_messages(rng),
        "frames": _make_frames(rng),
        **_make_set_tables(rng),
        "set_changes": _make_set_changes(rng),
        "set_probes": _make_set_probes(),
        "set_blobs": _make_set_blobs(rng),
        **_make_warehouse_tables(rng),
    }


def _random_day(rng: random.Random) -> datetime:
    return START + timedelta(days=rng.randrange(28))


def _make_export_tables(rng: random.Random) -> dict[str, list[tuple]]:
    """Build CSV exports with parent tables, child tables and partial inclusion dependencies.

    Covers edge cases in names, values and declared foreign keys, as well as ragged rows.
    """
    long_value = "x" * 30_000
    edge_values = [
        "a;b",
        'say "hi"',
        "back\\",
        '\\"',
        ";",
        " pad ",
        "PAD",
        "É",
        "é",
        "NULL",
        "🜁",
        "～",
        long_value,
        long_value + "y",
    ]
    numbers = ["1", "01", "1.0", "1.", "00", "0", "2", "2.00", "2.50", " ", ""]

    def format_line(*values: str) -> str:
        return ";".join(
            quote_field(v) if rng.random() < 0.4 or set(v) & set(';"\\') else v
            for v in values
        )

    parents = [
        (str(n), rng.choice("uvw"), rng.choice("xy"), edge_values[n % len(edge_values)])
        for n in range(20)
    ]
    foreign_keys = [
        ("PARENT", "parents", "ID"),
        ("PARENT", "parents", "ID"),
        ("PARENT", "header only", "H"),
        ("NOTE", "50% [of] a+b", "NOTE"),
        ("VOID", "parents", "ID"),
        ("A", "children", "A"),
        ("A", None, "ID"),
        ("GONE", "parents", "ID"),
        ("A", "notes", "ID"),
        None,
    ]
    files = {
        "parents.csv": (
            '"ID";"A";"B";"NOTE"',
            [],
            [format_line(*parent) for parent in parents],
        ),
        "children.csv": (
            "PARENT;A;B;NOTE;VOID",
            foreign_keys,
            [format_line(*rng.choice(parents), "") for _ in range(40)],
        ),
        "near.csv": (
            "N",
            [("N", "parents", "ID")],
            [*map(str, range(9)), "orphan", "orphan", None, "", "   "],
        ),
        "half.csv": (
            "B;ID;A",
            None,
            [format_line(b, n, a) for n, a, b, _ in parents[:10]],
        ),
        "quarter.csv": (
            "ID;A",
            None,
            [format_line(n, a if n != "3" else "") for n, a, _, _ in parents[:5]],
        ),
        "twin.csv": (
            '"it\'s ${x}";"semi;colon"',
            None,
            [format_line(n, a) for n, a, _, _ in parents],
        ),
        "50% [of] a+b.csv": (
            "NOTE;M",
            None,
            [
                "NOTE;M",
                "x",
                "x;y;z",
                ";",
                *(format_line(v, v) for v in edge_values[::2]),
            ],
        ),
        "numbers.csv": (
            "P;Q;R",
            [],
            [
                format_line(v, rng.choice("012"), rng.choice([" pad", "Pad"]))
                for v in numbers
            ],
        ),
        "wide.csv": (
            ";".join(f"W{n}" for n in range(70)),
            None,
            [format_line(*(f"w{n % 60}" for n in range(70)))],
        ),
        "header only.csv": ("H", [], []),
        "notes.txt": ("ID", None, ["1"]),
        "upper.CSV": ("ID", None, ["1"]),
        "old.csv/inner.csv": ("ID", None, ["1"]),
    }
    lines = [
        (file_id, text)
        for file_id, (_, _, texts) in enumerate(files.values())
        for text in texts
    ] + [(99, "1")]
    return {
        "export_files": [
            (n, path, header, refs)
            for n, (path, (header, refs, _)) in enumerate(files.items())
        ],
        "export_lines": [
            (n * 10**12 - 5, file_id, text, _random_day(rng))
            for n, (file_id, text) in enumerate(lines)
        ],
    }


def _make_upload(rng: random.Random, upload_id: int) -> tuple:
    """Build an upload whose dialect may use regex metacharacters.

    Fields are mostly well formed, but every third file is random noise.
    """
    separator, quote, escape = rng.choice(
        [';"\\', ',""', "|'\\", "\t$^", "]\\\\", ".%-", "dQE", "§«»"]
    )
    if upload_id % 3 == 0:
        text = "".join(
            rng.choices(
                ["a", " ", "\n", "\r", separator, quote, quote, escape],
                k=rng.randrange(9),
            )
        )
    else:
        quoted_tokens = [
            "a",
            " ",
            separator,
            "\n",
            "\r\n",
            escape + quote,
            escape + escape,
            "é",
            "\x85",
            "🜁",
        ]
        fields = [
            quote + "".join(rng.choices(quoted_tokens, k=rng.randrange(4))) + quote
            for _ in range(6)
        ]
        fields += ["", " ", "b ", " c", "x\ry", " " + fields[0]]
        text = "".join(
            rng.choice(fields) + rng.choice([separator] * 3 + ["\n", "\r\n", "\n\n"])
            for _ in range(8)
        )

    charset = rng.choice(["UTF-8", "UTF-16LE", "ISO-8859-1", "US-ASCII"])
    trailing_bytes = rng.choice([b""] * 12 + [b"\xff", b"\x00\xd8", b"\xed\xa0\x80"])
    data = (
        None if upload_id % 50 == 1 else text.encode(charset, "ignore") + trailing_bytes
    )
    has_header, *other_flags = (rng.random() < 0.5 for _ in range(4))
    return (
        upload_id,
        "upload.csv",
        charset,
        has_header,
        separator,
        quote,
        escape,
        *other_flags,
        data,
    )


def _make_puzzles(rng: random.Random) -> list[tuple]:
    """Build puzzles with correct, incorrect and unusable hints, followed by one per boundary or invalid case."""
    alphabets = [
        "a",
        "ba",
        "ab",
        "xyz",
        'q ;"\\',
        "🜁é～Z",
        "ABCDEF",
        "FEDCBA",
        "GFEDCBA",
        "abcdefghijkl",
    ]
    overrides = [
        *[{}] * 90,
        *({"alphabet": alphabet} for alphabet in (None, "", "aba")),
        *(
            {"alphabet": string.ascii_letters[:n], "length": length}
            for n in (20, 21)
            for length in (2, 9, 30)
        ),
        *(
            {"length": length}
            for length in (None, 0, -1, 64, 65, INT_MAX, -INT_MAX - 1)
        ),
        *(
            {"digest": text}
            for text in (None, "abc", digest("a").upper(), digest("no such word"))
        ),
        {"hints": None},
        {"alphabet": "z", "length": 64, "digest": digest("z" * 64), "hints": []},
    ]
    puzzles = []
    for puzzle_id, override in enumerate(overrides, start=-3):
        alphabet, length = rng.choice(alphabets), rng.choice([1, 2, 3, 5])
        used_letters = rng.sample(alphabet, rng.randint(1, min(len(alphabet), 3)))
        word = "".join(rng.choices(used_letters, k=length))
        excluded = [
            letter
            for letter in alphabet
            if rng.random() < (0.1 if letter in used_letters else 0.8)
        ]
        hints = [
            digest("".join(rng.sample(alphabet.replace(x, ""), len(alphabet) - 1)))
            for x in excluded
        ]
        hints += rng.choice(
            [
                [],
                [],
                hints[:1],
                [None],
                ["", "junk"],
                [hint.upper() for hint in hints[:1]],
            ]
        )
        fields = {
            "alphabet": alphabet,
            "length": length,
            "digest": digest(word),
            "hints": hints,
        } | override
        puzzles.append(
            (
                puzzle_id,
                rng.choice([None, "player"]),
                *fields.values(),
                _random_day(rng),
            )
        )
    return puzzles


def _make_puzzle_lines(rng: random.Random, puzzles: list[tuple]) -> list[tuple]:
    """Serialize puzzles as CSV lines, with duplicate IDs, malformed lines, and unusual or missing headers."""

    def format_field(value: object) -> str:
        if value is None:
            return ""
        return (
            quote_field(str(value))
            if rng.random() < 0.3 or " " in str(value)
            else str(value)
        )

    texts = [
        rng.choice([";", ";  "]).join(
            map(format_field, [puzzle_id % 90, *fields, *(hints or [])])
        )
        for puzzle_id, *fields, hints, _ in puzzles
    ]
    valid_suffix = f";p;ab;2;{digest('ba')}"
    texts += [
        text + valid_suffix
        for text in ("+007", "-0", "1.0", "7 ", "", "٧", '"open', 'a"b', '"1" ')
    ]
    texts += [
        f"{puzzle_id}{valid_suffix}"
        for puzzle_id in (INT_MAX, INT_MAX + 1, -INT_MAX - 1)
    ]
    texts += [
        None,
        "",
        "  ",
        "\t",
        "1;p;ab",
        f"5{valid_suffix};;",
        f"5{valid_suffix};;",
    ]

    arrival_times = [_random_day(rng) for _ in range(5)]
    headers = [
        (-1 - n, f"file {n}/é.csv", 0, text, arrival_times[n])
        for n, text in enumerate(["id", None, "", f"9{valid_suffix}"])
    ]
    return headers + [
        (n, f"file {n % 5}/é.csv", n // 5 + 1, text, arrival_times[n % 5])
        for n, text in enumerate(texts)
    ]


def _make_messages(rng: random.Random) -> list[tuple]:
    """Build messages with payload sizes around the chunk size and IDs around the frame header's limits."""
    sizes = [0, 1, 31, CHUNK_BYTES - 1, CHUNK_BYTES, CHUNK_BYTES + 1]
    payloads = dict(
        enumerate([*map(rng.randbytes, sizes), None, bytes(2 * CHUNK_BYTES), b"same"])
    )
    payloads |= {INT_MAX: b"same", INT_MAX + 1: b"", -1: None, 2**40: b"same"}
    return [
        (n, rng.choice(["s", None]), rng.choice("rR"), _random_day(rng), data)
        for n, data in payloads.items()
    ]


def _make_frames(rng: random.Random) -> list[tuple]:
    """Build conflicting and corrupt chunks, serialized Bloom filters, and invalid frames.

    Chunk arrival times include ties and gaps of exactly or just over one hour.
    """
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    arrivals = []
    for message_id in [*range(50), INT_MAX]:
        received_at = rng.choice(
            [
                datetime(2025, 3, 9, 0, 30),
                datetime(2025, 3, 14, 22),
                datetime(2025, 3, 20),
            ]
        )
        chunk_counts = rng.choice([[1], [2], [3], [1, 2], [2, 2, 3], [40]])
        for chunk_count in rng.choices(chunk_counts, k=rng.choice([1, 3, 6, 12, 60])):
            received_at += rng.choice(
                [timedelta()] * 3 + [hour / 30] * 6 + [hour, hour + microsecond]
            )
            chunk = frame(
                message_id,
                chunk_count,
                rng.randrange(chunk_count),
                rng.randbytes(rng.randrange(3)),
            )
            arrivals.append((rng.choice("rrrR"), received_at, chunk))

    extra_frames = [None, b"", b"short"]
    extra_frames += [
        frame(*header)
        for header in [
            (-1, 1, 0),
            (1, 0, 0),
            (1, -INT_MAX - 1, 0),
            (1, 2, 2),
            (1, 2, -1),
        ]
    ]
    extra_frames += [frame(200, INT_MAX, index) for index in (0, 5, INT_MAX - 1)]
    for message_id, data in enumerate(
        [
            encode_blob(5, -1),
            encode_blob(2, 0),
            encode_blob(0),
            encode_blob(),
            encode_blob(1) + b"x",
            encode_blob(1, 2)[:-1],
        ],
        100,
    ):
        extra_frames += [
            frame(message_id, 2, 0, data[:3]),
            frame(message_id, 2, 1, data[3:]),
        ]
    arrivals += [("r", _random_day(rng), data) for data in extra_frames]

    rng.shuffle(arrivals)
    senders = ["s"] * 9 + ["t", None]
    return [
        (
            frame_id,
            rng.choice(senders),
            receiver,
            rng.choice([None, received_at - hour, received_at + 1500 * microsecond]),
            received_at,
            data,
        )
        for frame_id, (receiver, received_at, data) in enumerate(arrivals, start=-9)
    ]


def _make_set_tables(rng: random.Random) -> dict[str, list[tuple]]:
    """Build random, full, long and empty sets, a fingerprint collision, and a chain of overlapping sets."""
    bitsets = [
        (n, rng.choice([None, 1, 1, 2]), None, rng.choice([0, 1, 64, 65, 192, 40_000]))
        for n in range(-2, 24)
    ]
    members = {
        n: rng.sample(BOUNDARY_POSITIONS, rng.randrange(6)) for n in range(-2, 26)
    }
    bitsets += [(30, 3, "full", 128), (31, 3, "long", 40_000), (32, 4, "empty", 9)]
    members |= {
        30: range(128),
        31: [*range(5, 700), *range(1000, 1200, 3), 2**40, 2**62],
    }
    bitsets += [(33, None, "lookalike", 128), (34, None, "lookalike", 100)]
    members |= {33: [1], 34: [64]}
    chain = rng.sample(range(40, 60), 20)
    bitsets += [(n, 5, "chain", 64) for n in chain]
    members |= {n: [pos, pos + 1] for pos, n in enumerate(chain)}

    feeds = ["main", "main", "mirror", "mirror", "MAIN", None]
    member_rows = [
        (n, pos, feed, _random_day(rng))
        for n in members
        for pos in members[n]
        for feed in rng.choices(feeds, k=2)
    ]
    return {"bitsets": bitsets, "set_members": member_rows}


def _make_set_changes(rng: random.Random) -> list[tuple]:
    """Build out-of-order change events skewed toward a few positions, with timestamp ties and duplicates."""
    ops = ["set", "clear", "flip", "flip", "set_range"] * 8 + [
        "clear_all",
        "FLIP",
        None,
    ]
    set_ids = [rng.choice([30, 31, 31, rng.randrange(26)]) for _ in range(900)]
    changes = [
        (
            change_id,
            set_id,
            rng.choice(ops),
            rng.choice(BOUNDARY_POSITIONS),
            rng.choice([*BOUNDARY_POSITIONS, 40_000]),
            _random_day(rng),
        )
        for change_id, set_id in enumerate(set_ids)
    ]
    changes += [
        (900, 31, "set", 2**63 - 1, None, START),
        (901, 31, "set_range", -(2**63), 2**63 - 1, START),
    ]
    return changes + rng.choices(changes, k=200)


def _make_set_probes() -> list[tuple]:
    """Build probes for every boundary position in known and unknown sets, plus one heavily repeated probe."""
    probes = [
        (n, pos)
        for n in [None, *range(-2, 35)]
        for pos in [*BOUNDARY_POSITIONS, 699, 700, 1001, 2**63 - 1, -(2**63)]
    ]
    return [
        (probe_id, *probe)
        for probe_id, probe in enumerate(probes + [(31, 699)] * 80, start=-3)
    ]


def _make_set_blobs(rng: random.Random) -> list[tuple]:
    """Build blobs whose fingerprints overflow, collide or equal the minimum int32.

    Also includes invalid blobs and one filter whose first blob arrives late.
    """
    words = [
        0,
        1,
        2,
        -1,
        -(2**63),
        2**63 - 1,
        1 << 32,
        (1 << 31) ^ 1234,
        rng.getrandbits(63),
    ]
    valid = [
        encode_blob(*rng.choices(words, k=rng.randrange(4)))
        + rng.choice([b"", b"", b"tail"])
        for _ in range(200)
    ]
    invalid = [
        None,
        b"",
        b"\0\0\0",
        encode_blob(1, 2)[:-1],
        struct.pack(">i", -1),
        struct.pack(">iq", INT_MAX, 1),
    ]
    blobs = [*valid, encode_blob(*range(-150, 150)), *invalid]
    blob_rows = [
        (n, rng.randrange(3), rng.randrange(2), data, _random_day(rng))
        for n, data in enumerate(blobs)
    ]
    return [*blob_rows, (999, 9, 0, encode_blob(1), datetime(2025, 3, 15))]


def _make_warehouse_tables(rng: random.Random) -> dict[str, list[tuple]]:
    """Build typed tables with nulls, negative keys, and strings that represent numbers and timestamps."""

    def choose_or_null(*values: object) -> object:
        return rng.choice([None, *values])

    texts = ["", "é" * 1023, "x" * 1024, "x" * 1025, "1", "é", "é"]
    return {
        "region": [
            (0, "1.0"),
            (1, "2.5"),
            (2, "2025-03-01 00:00:00"),
            (3, "2025-03-01 00:00:00.25"),
        ],
        "nation": [(n, None, n % 4) for n in range(6)],
        "customer": [
            (
                n,
                choose_or_null("", "a", "A "),
                choose_or_null(1.0),
                choose_or_null("BUILDING", "building", ""),
            )
            for n in range(-2, 150)
        ],
        "supplier": [
            (1, "10000000.0"),
            (2, "-12345678900.5"),
            (3, "0.0005"),
            (4, "1.0"),
            (5, "2.5"),
        ],
        "part": [(1, ""), (2, None)],
        "orders": [
            (
                n,
                choose_or_null(*range(-3, 200)),
                choose_or_null("F", "F", "f"),
                choose_or_null("1-URGENT", "2"),
            )
            for n in range(300)
        ]
        + [(300, 5000, "F", "lonely")],
        "lineitem": [
            (
                rng.randrange(320),
                choose_or_null(1.0, 2.5, 1e7, -12345678900.5, 0.0005),
                choose_or_null(START, START + timedelta(seconds=0.25)),
            )
            for _ in range(400)
        ],
        "events": [
            (
                n // 2,
                choose_or_null(*[_random_day(rng)] * 9),
                choose_or_null(-1, 0, 63, 64, 2**40),
                choose_or_null("a", "A"),
            )
            for n in range(70)
        ],
        "documents": list(enumerate([*texts, None])),
        "labels": [(0, 1), (1, None), (50, 0)],
        "benchmark": list(enumerate(texts[:3])),
        "pages": [(1, "x" * 1025)],
        "conversations": [(1, "x" * 1026), (1, "x" * 1026)],
    }
