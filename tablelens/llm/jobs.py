"""End-to-end jobs over the ``documents``, ``embeddings`` and ``pages`` tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession

from tablelens.llm import (
    bpe,
    html_templates,
    jaccard,
    line_dedup,
    mixing,
    neighbours,
    pii,
    quality,
    secret_scan,
    substring_dedup,
)
from tablelens.llm.corpus import text_or_empty, words
from tablelens.llm.shingles import SimilarityConfig
from tablelens.relational import with_computed
from tablelens.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
RECIPE = mixing.MixConfig(weights=(3, 1, 2), scale=1.5, max_rate=2)
CLOSE_COPIES = SimilarityConfig(shingle_words=3, threshold=0.9)
# Deduplicate single lines, since a line is often a whole paragraph and boilerplate can be just one word.
RUN_LINES = 1
PASSAGE_WORDS = 35
QUERY_EVERY = 100

TOKEN_DIGESTS = (
    "length(packed_ids) div 4 AS n_tokens",
    "sha2(packed_ids, 256) AS ids_sha256",
    "sha2(decoded, 256) AS decoded_sha256",
)


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return f"{tokenizer_dir}/{TOKENIZER_FILE}"


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return bpe.encode_and_decode(docs, tokenizer_path(tokenizer_dir)).selectExpr(
        "doc_id", *TOKEN_DIGESTS
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and check them against the thresholds for its language and source."""
    return quality.assess_quality(_read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources according to ``RECIPE`` and report the number of words sampled from each document."""
    copy_counts = mixing.count_copies(_read_documents(spark, data_dir), RECIPE)
    return copy_counts.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * n_copies AS taken",
        "n_copies",
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first occurrence of each."""
    cleaned = line_dedup.remove_repeated_lines(
        _read_documents(spark, data_dir), RUN_LINES
    )
    return cleaned.select("doc_id", "n_lines", "n_removed_lines", "text")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated passages and report each document's removed word count and a digest of the remaining text."""
    cleaned = substring_dedup.remove_repeated_passages(
        _read_documents(spark, data_dir), PASSAGE_WORDS
    )
    return with_computed(cleaned, kept=words(text_or_empty("text"))).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(concat_ws(' ', kept), 256) AS kept_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively by Jaccard similarity of at least 0.9 on three-word shingles."""
    return jaccard.group_similar(_read_documents(spark, data_dir), CLOSE_COPIES)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours among all embeddings for each one whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.where(f"vec_id % {QUERY_EVERY} = 0")
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each page using its host's template."""
    pages = read_table(spark, data_dir, "pages", spread=True).select(
        "page_id", "url", "html"
    )
    return html_templates.extract_main_text(pages).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def secret_findings(
    spark: SparkSession, data_dir: str, labelled: DataFrame
) -> DataFrame:
    """Train on labelled findings, then score each candidate credential. The ``source`` column is used as the path."""
    docs = _read_documents(spark, data_dir)
    return secret_scan.scan(
        docs,
        secret_scan.train_model(labelled, secret_scan.common_words(docs)),
        path_col="source",
    )


def personal_data_report(
    spark: SparkSession, data_dir: str, labelled: DataFrame
) -> DataFrame:
    """Train a tagger on labelled spans, then report each document's PII spans and pattern match counts."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    detections = pii.find_personal_data(docs, pii.train_tagger(labelled))

    def format_spans(spans: str) -> str:
        return f"concat_ws(',', transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)))"

    return detections.selectExpr(
        "doc_id", "spans", "filter(spans, span -> span.by_pattern) AS matched"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(matched, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in pii.PATTERNS
        ),
        f"sha2({format_spans('matched')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True)
