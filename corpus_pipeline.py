"""Corpus preprocessing pipeline: filter, deduplicate, resample and tokenize raw documents.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR OUT_DIR

Each stage consumes the full output of the previous one, and all but the last preserve the input columns,
regardless of their names. Texts are never truncated, null ids sort last, a null language or source forms
its own group, and empty input produces empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tablelens.llm import bpe, jaccard, jobs, line_dedup, mixing, quality
from tablelens.session import build_session
from tablelens.sources.tables import read_table
from tablelens.sources.workspace import (
    Relay,
    eager_shuffle_cleanup,
    new_folder_path,
    temporary_tables,
    write_table,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules.

    Null and empty texts are dropped. A signal equal to its threshold passes, and duplicate rows get the same result.
    """
    return quality.filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first occurrence, and recompute ``n_chars``.

    Documents that lose every line are dropped; null and empty texts are kept. Duplicate rows count as one document.
    """
    deduped_df = line_dedup.remove_repeated_lines(
        docs.selectExpr("doc_id", "text", "struct(*) AS given"), jobs.RUN_LINES
    )
    filtered_df = deduped_df.where("n_removed_lines = 0 OR n_removed_lines < n_lines")
    updated_row = (
        col("given")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("bigint"))
    )
    return filtered_df.select(updated_row.alias("updated")).select("updated.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Null and empty texts never match other documents. Duplicate rows are reduced to one.
    """
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target size.

    Copies keep their ``doc_id``. Null and empty texts have size 0, and duplicate rows are sampled identically.
    """
    return mixing.mix(docs, jobs.RECIPE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``packed_ids``, the token count, and digests of the ids and decoded text.

    Null and empty texts produce no tokens, and duplicate rows produce identical tokens. Extra columns are dropped.
    """
    encoded_df = bpe.encode_and_decode(
        docs.select("doc_id", "lang", "source", "text"), jobs.tokenizer_path()
    )
    return encoded_df.selectExpr(
        "doc_id", "lang", "source", *jobs.TOKEN_DIGESTS, "packed_ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage's Parquet output is deleted once the next one is written."""
    docs = read_table(spark, sf_dir, "documents", spread=True)
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with Relay(spark) as checkpoints, eager_shuffle_cleanup(spark):
        for stage in cleaning_stages:
            with temporary_tables(spark):
                docs, _ = checkpoints.advance(stage(spark, docs, sf_dir), "count(*)")
        return write_table(
            final_stage(spark, docs, sf_dir),
            out_dir or new_folder_path(spark, "tokens"),
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn <data_dir>/documents.parquet into training tokens."
    )
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir)
