"""Secret scanning using high-recall regex patterns and a random forest to filter out false positives.

Patterns cannot distinguish a key from a commit hash, a long identifier or ``YOUR_TOKEN_HERE``. A random forest
trained on reviewed findings therefore classifies each candidate by its length, character class transitions,
dictionary coverage, file path and surrounding words.

Documents are scanned and candidates are scored within their input partitions, without a shuffle. Only the
model and a dictionary of bounded size are sent to the executors.
"""

import math
import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product
from zlib import crc32

from pyspark import Broadcast
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tablelens.functions.sql import identifier, literal
from tablelens.llm.batches import map_rows
from tablelens.llm.corpus import text_or_empty
from tablelens.relational import aggregate, bounded_sample
from tablelens.sources.files import scratch_folder
from tablelens.sources.workspace import (
    materialize,
    shared_folder,
    temporary_tables,
    write_with_metrics,
)

MIN_WORD_LETTERS = 4
MAX_WORD_LETTERS = 16
CONTEXT_CHARS = 48
PATH_BUCKETS = 8

# Keywords that indicate a credential, a non-sensitive value or a placeholder, respectively.
SECRET_WORDS = "auth authorization bearer credential key passphrase passwd password pwd secret token".split()
HARMLESS_WORDS = (
    "checksum commit digest etag hash id integrity md public request revision sha trace uuid version"
).split()
PLACEHOLDER_WORDS = (
    "changeme dummy example fake here insert placeholder redacted replace sample test todo xxxx your"
).split()
# Path keywords by typical file category: configuration, tests, documentation and generated files.
PATH_WORDS = (
    set(
        "conf config credentials deploy env ini prod properties secrets settings yaml yml".split()
    ),
    set("fixture fixtures mock spec test testdata tests".split()),
    set("doc docs example examples md readme rst sample tutorial".split()),
    set("dist lock min sum vendor".split()),
)

_SECRET_NAME = rf"(?i:{'|'.join(SECRET_WORDS)})\w{{0,16}}+"
# Each pattern's first capture group is the candidate. Earlier patterns take precedence when candidates overlap.
PATTERNS = {
    "private_key": re.compile(
        r"(-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]*+(?:-----END [A-Z ]{0,40}-----)?)"
    ),
    "url_password": re.compile(r"://[^\s:/@]++:([^\s/@]{4,}+)@"),
    "assigned": re.compile(
        rf"""{_SECRET_NAME}["'\]]{{0,2}}[ \t]*+(?::=|=>|[:=])[ \t]*+["'`]?([^\s"'`,;]{{6,}}+)"""
    ),
    "long_token": re.compile(
        r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{20,}+(?:\.[A-Za-z0-9_-]{10,}+)*+=*+)"
    ),
}
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
CHARACTER_CLASSES = {"a": "[a-z]", "A": "[A-Z]", "0": "[0-9]", "-": "[^aA0]"}


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the dictionary used to compute its features."""

    forest: RandomForestClassificationModel
    dictionary: Broadcast


def common_words(
    docs: DataFrame, n_words: int = 50_000, text_col: str = "text"
) -> frozenset[str]:
    """Return the ``n_words`` most frequent words across all texts, as a dictionary for the corpus's languages."""
    word_pattern = (
        rf"(?<![a-z0-9])[a-z]{{{MIN_WORD_LETTERS},{MAX_WORD_LETTERS}}}+(?![a-z0-9])"
    )
    words_df = docs.selectExpr(
        f"explode(regexp_extract_all(lower({text_or_empty(text_col)}), {literal(word_pattern)}, 0)) AS word"
    )
    with temporary_tables(docs.sparkSession):
        counts_df = materialize(
            aggregate(words_df, ["word"], "count(*) AS n").where("n > 1")
        )
        # Derive the cutoff from a histogram of the counts to avoid collecting the top words of every partition.
        n_above_sql = "sum(count) OVER (ORDER BY n DESC) - count AS n_above"
        histogram_df = (
            counts_df.groupBy("n")
            .count()
            .selectExpr("n", n_above_sql)
            .where(f"n_above < {n_words}")
        )
        frequent_df = counts_df.where(
            f"n >= {histogram_df.agg(F.min('n')).first()[0] or 0}"
        )
        return frozenset(
            row.word
            for row in frequent_df.orderBy(desc("n"), "word").limit(n_words).collect()
        )


def train_model(
    findings: DataFrame,
    dictionary: Collection[str],
    max_findings: int = 100_000,
    n_trees: int = 40,
    seed: int = 0,
) -> SecretModel:
    """Train a random forest on a hash-based sample of at most ``max_findings`` reviewed findings.

    A finding is ``(text, path, start, end, is_secret)``. Rows without a label or a valid span are skipped, and
    the remaining rows must include both classes.
    """
    spark = findings.sparkSession
    broadcast_words = spark.sparkContext.broadcast(
        frozenset((*dictionary, *SECRET_WORDS, *HARMLESS_WORDS, *PLACEHOLDER_WORDS))
    )
    valid_df = findings.where(
        "is_secret IS NOT NULL AND 0 <= start AND start < end AND end <= length(text)"
    )
    sample_df = bounded_sample(valid_df, max_findings, "text", "path", "start")
    features_df = map_rows(
        sample_df.selectExpr(
            "text", "path", "start", "end", "double(is_secret) AS label"
        ),
        ["text", "path", "start", "end"],
        lambda *finding: (extract_features(*finding, broadcast_words.value),),
        "features ARRAY<DOUBLE>",
    )
    with scratch_folder(spark, shared_folder(spark)) as temp_dir:
        features_df, has_both_classes = write_with_metrics(
            features_df, f"{temp_dir}/findings", "min(label) < max(label)"
        )
        if not has_both_classes:
            raise ValueError("training needs both real secrets and false positives")
        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=10, featureSubsetStrategy="onethird", seed=seed
        )
        # Save and reload: a newly fitted model references its training data and session, which cannot be sent to executors.
        classifier.fit(
            features_df.withColumn("features", array_to_vector("features"))
        ).save(f"{temp_dir}/forest")
        return SecretModel(
            RandomForestClassificationModel.load(f"{temp_dir}/forest"), broadcast_words
        )


def scan(
    docs: DataFrame,
    model: SecretModel,
    min_score: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str | None = None,
) -> DataFrame:
    """Return one row per candidate with the document id, ``kind``, ``start``, ``end``, ``score`` and ``is_secret``.

    Offsets are in code points, and the secret value is not included. A score equal to ``min_score`` counts as
    a secret. Null and empty texts have no candidates, and long texts are never truncated. Null paths are
    treated as empty, null ids are preserved, and duplicate rows produce duplicate findings. Other columns are
    ignored, and an empty input produces an empty result.
    """
    path_sql = f"string({identifier(path_col) if path_col else 'NULL'}) AS path"
    texts_df = docs.selectExpr(
        f"{identifier(id_col)} AS id", f"{text_or_empty(text_col)} AS text", path_sql
    )
    schema = "found ARRAY<STRUCT<kind: STRING, start: INT, end: INT, features: ARRAY<DOUBLE>>>"
    candidates_df = map_rows(
        texts_df,
        ["text", "path"],
        partial(_featurize_candidates, model.dictionary),
        schema,
    )
    features_df = candidates_df.selectExpr("id", "inline(found)").withColumn(
        "features", array_to_vector("features")
    )
    predictions_df = model.forest.transform(features_df)
    return predictions_df.withColumn(
        "score", vector_to_array("probability")[1]
    ).selectExpr(
        f"id AS {identifier(id_col)}",
        "kind",
        "start",
        "end",
        "score",
        f"score >= {float(min_score)}D AS is_secret",
    )


def candidates(text: str) -> list[tuple[str, int, int]]:
    """Return non-overlapping ``(kind, start, end)`` spans of potential credentials, sorted by start offset."""
    spans, covered_mask = [], bytearray(len(text))
    for kind, pattern in PATTERNS.items():
        if kind == "assigned" and "=" not in text and ":" not in text:
            continue
        for match in pattern.finditer(text):
            start, end = match.span(1)
            if (
                kind == "long_token"
                and match[1].isalpha()
                and (match[1][1:].islower() or match[1].isupper())
            ):
                continue
            if covered_mask.find(1, start, end) < 0:
                covered_mask[start:end] = b"\1" * (end - start)
                spans.append((kind, start, end))
    return sorted(spans, key=lambda candidate: candidate[1])


def _featurize_candidates(
    dictionary: Broadcast, text: str, path: str | None
) -> tuple[list[tuple]]:
    return (
        [
            (kind, *span, extract_features(text, path, *span, dictionary.value))
            for kind, *span in candidates(text)
        ],
    )


def extract_features(
    text: str, path: str | None, start: int, end: int, dictionary: Collection[str]
) -> list[float]:
    """Return the feature vector for the candidate ``text[start:end]``."""
    value = text[start:end]
    features = (
        len(value),
        *_character_features(value),
        _dictionary_coverage(value.lower(), dictionary),
        sum(word in value.lower() for word in PLACEHOLDER_WORDS + SECRET_WORDS),
        *_path_features(_name_parts(path or "")),
        *_context_features(
            text[max(start - CONTEXT_CHARS, 0) : start], text[end : end + CONTEXT_CHARS]
        ),
    )
    return [float(feature) for feature in features]


def _character_features(value: str) -> list[float]:
    """Return class transition rates, repeated and sequential character rates, entropy, hex ratio and bracket/dot count."""
    classes = value
    for symbol, pattern in CHARACTER_CLASSES.items():
        classes = re.sub(pattern, symbol, classes)
    transitions = Counter(pairwise(classes))
    n_pairs = max(len(value) - 1, 1)
    code_point_deltas = Counter(ord(b) - ord(a) for a, b in pairwise(value))
    return [
        *(transitions[pair] / n_pairs for pair in product(CHARACTER_CLASSES, repeat=2)),
        sum(n for (a, b), n in transitions.items() if a != b) / n_pairs,
        code_point_deltas[0] / n_pairs,
        code_point_deltas[1] / n_pairs,
        -sum(
            n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()
        ),
        len(re.findall("[0-9a-fA-F]", value)) / len(value),
        len(re.findall(r"[<>{}()\[\].]", value)),
    ]


def _dictionary_coverage(value: str, dictionary: Collection[str]) -> float:
    """Return the fraction of characters covered by dictionary words, using greedy longest matching."""
    n_covered = position = 0
    while position < len(value):
        lengths = range(
            min(MAX_WORD_LETTERS, len(value) - position), MIN_WORD_LETTERS - 1, -1
        )
        match_length = next(
            (n for n in lengths if value[position : position + n] in dictionary), 0
        )
        n_covered, position = n_covered + match_length, position + max(match_length, 1)
    return n_covered / len(value)


def _path_features(parts: list[str]) -> list[float]:
    buckets = {crc32(part.encode()) % PATH_BUCKETS for part in parts}
    return [
        *(not keywords.isdisjoint(parts) for keywords in PATH_WORDS),
        *(idx in buckets for idx in range(PATH_BUCKETS)),
    ]


def _context_features(before: str, after: str) -> list[float]:
    """Return the inverse distance to the nearest keyword of each list on each side, plus flags for adjacent delimiters."""
    contexts = (_name_parts(before)[::-1], _name_parts(after))
    proximities = (
        next(
            (
                1 / distance
                for distance, word in enumerate(context, 1)
                if word in keywords
            ),
            0,
        )
        for context in contexts
        for keywords in (SECRET_WORDS, HARMLESS_WORDS, PLACEHOLDER_WORDS)
    )
    return [
        *proximities,
        before.endswith(("'", '"')),
        before.rstrip(" \t'\"").endswith((":", "=")),
        after.startswith("@"),
    ]


def _name_parts(text: str) -> list[str]:
    return [part.lower() for part in NAME_PART.findall(text)]
