"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
SYLLABLES = "ba ke li mo nu ra se ti vo zu an el is or un".split()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_words(n_words: int, seed: object) -> list[str]:
    """Generate random pronounceable words with a low chance of repeated n-grams."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def prose(n_words: int, seed: object) -> str:
    """Generate a single line of synthetic text."""
    return " ".join(generate_words(n_words, seed))


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows."""
    full_rows = (
        (*row, "en", "web")[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    )
    return make_dataframe(spark, full_rows, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns or require quoting."""
    return df.withColumns(
        {name: lit("mine") for name in (*names, "doc", "id", "odd.name", "odd `name`")}
    )
