"""Parsing, validation and cost estimation for digest puzzles.

A puzzle gives the SHA-256 ``digest`` of a word of ``word_length`` letters from its ``alphabet``. Each of
its ``hints`` is the digest of a permutation of all letters but one; the omitted letter is not in the word.
"""

from pyspark.sql import DataFrame

from tablelens.functions.delimited import Dialect
from tablelens.functions.text import is_digest, parse_int
from tablelens.relational import with_computed

MAX_WORD_LENGTH = 64

# 21! overflows a 64-bit integer.
MAX_FACTORIAL = 20

# Positional fields of a record; all remaining fields are hints.
RECORD_FIELDS = {
    "puzzle_id": f"bigint({parse_int('get(fields, 0)')})",
    "player_name": "get(fields, 1)",
    "alphabet": "get(fields, 2)",
    "word_length": parse_int("get(fields, 3)"),
    "digest": "get(fields, 4)",
}
PUZZLE_COLUMNS = (*RECORD_FIELDS, "hints")

# Predicates that a valid puzzle must satisfy, keyed by the verdict reported on failure.
_VALIDATION_RULES = {
    "bad_alphabet": "alphabet != '' AND size(array_distinct(split(alphabet, ''))) = length(alphabet)",
    "bad_length": f"word_length BETWEEN 1 AND {MAX_WORD_LENGTH}",
    "bad_digest": is_digest("digest"),
}
IS_VALID = f"coalesce({' AND '.join(_VALIDATION_RULES.values())}, false)"
N_HINTS = "coalesce(array_size(array_compact(hints)), 0)"

# Estimated number of hashes needed to decode hints, for n letters and word length L: n! / (n-L-1)!
DECODING_COST = "(factorial(length(alphabet)) div factorial(greatest(length(alphabet) - word_length - 1, 0)))"


def parse_records(lines: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Parse and validate each ``line_text``, adding ``verdict`` and ``PUZZLE_COLUMNS``.

    The puzzle columns are populated only when the verdict is ``ok``; ``line_text`` is kept only for rejected rows.
    """
    syntax = dialect.syntax
    split = with_computed(
        lines,
        fields=f"IF({syntax.is_well_formed('line_text')}, {syntax.values('line_text')}, NULL)",
    )
    hints_expr = (
        f"array_compact(slice(fields, {len(RECORD_FIELDS) + 1}, array_size(fields)))"
    )
    parsed = with_computed(split, **RECORD_FIELDS, hints=hints_expr)

    rules = {
        "bad_syntax": "fields IS NOT NULL",
        "too_short": f"size(fields) >= {len(RECORD_FIELDS)}",
        "bad_id": "puzzle_id IS NOT NULL",
        **_VALIDATION_RULES,
    }
    when_clauses = " ".join(
        f"WHEN ({predicate}) IS NOT TRUE THEN '{verdict}'"
        for verdict, predicate in rules.items()
    )
    return with_computed(
        parsed, verdict=f"CASE {when_clauses} ELSE 'ok' END"
    ).selectExpr(
        *(column for column in lines.columns if column != "line_text"),
        "verdict",
        *(
            f"IF(verdict = 'ok', {column}, NULL) AS {column}"
            for column in PUZZLE_COLUMNS
        ),
        "IF(verdict = 'ok', NULL, line_text) AS line_text",
    )


def with_hint_budgets(puzzles: DataFrame) -> DataFrame:
    """Return valid puzzles with the number of hints worth decoding and the remaining keyspace size.

    ``budget`` is the minimum number of hints that reduces the keyspace below ``threshold`` (the decoding
    cost), capped at ``n_hints``.
    """
    with_costs = puzzles.where(
        f"{IS_VALID} AND length(alphabet) <= {MAX_FACTORIAL}"
    ).selectExpr("*", f"{N_HINTS} AS n_hints", f"{DECODING_COST} AS threshold")
    sufficient_counts = "filter(sequence(0, length(alphabet)), k -> pow(length(alphabet) - k, word_length) < threshold)"
    with_budgets = with_costs.selectExpr(
        "*", f"least(array_min({sufficient_counts}), n_hints) AS budget"
    )
    return with_budgets.selectExpr(
        "*", "pow(length(alphabet) - budget, word_length) AS keyspace"
    )
