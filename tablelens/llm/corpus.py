"""SQL expressions for tokenization, document keys and spans (evaluated in the JVM), plus annotation joins."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablelens.functions.sql import identifier, let, literal
from tablelens.operators.bloom import BloomFilters, BloomSpec
from tablelens.relational import force_shuffle_join

# Regex character class body for ASCII whitespace: space, and tab through carriage return.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"
NULL_ID = 2**63 - 1


def text_or_empty(text_col: str) -> str:
    """Return SQL that coalesces a null text column to an empty string."""
    return f"coalesce({identifier(text_col)}, '')"


def words(text: str) -> str:
    """Return SQL that splits text into words on ASCII whitespace."""
    return f"regexp_extract_all({text}, {literal(WORD)}, 0)"


def document_key(id_col: str, *content_cols: str) -> str:
    """Return SQL for a non-null ``(id, variant)`` key that distinguishes documents with null or duplicate ids.

    Keys sort by id (nulls last), then by content hash. Rows share a key only if both match.
    """
    columns = [identifier(name) for name in (id_col, *content_cols)]
    hash_args = ", ".join(f"{column}, {column} IS NULL" for column in columns)
    return f"named_struct('id', coalesce(bigint({columns[0]}), {NULL_ID}L), 'variant', xxhash64({hash_args}))"


def fresh_name(purpose: str) -> str:
    """Generate a unique temporary column name that does not collide with input columns."""
    return f"{purpose}_{uuid.uuid4().hex}"


def join_annotations(
    docs: DataFrame,
    key: str,
    annotations: DataFrame,
    output_exprs: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """Left join annotations to documents. The first annotation column is matched to ``key`` and must be unique.

    ``output_exprs`` takes the name of a struct column holding the matched row (null if unmatched) and returns
    SQL expressions keyed by output column name. The struct has a unique name to avoid column collisions.
    """
    struct_col = fresh_name("facts")
    joined = docs.join(
        annotations.selectExpr(f"struct(*) AS {struct_col}"),
        expr(f"{key} = {struct_col}.{annotations.columns[0]}"),
        "left",
    )
    return joined.withColumns(
        {column: expr(sql) for column, sql in output_exprs(struct_col).items()}
    ).drop(struct_col)


def join_sparse_annotations(
    docs: DataFrame,
    key: str,
    annotations: DataFrame,
    output_exprs: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """Like ``join_annotations`` for a materialized table of any size, shuffling only documents that may match."""
    unmatched, candidates = split_by_bloom_filter(docs, key, annotations)
    joined = join_annotations(
        candidates, key, force_shuffle_join(annotations), output_exprs
    )
    return join_annotations(unmatched, key, annotations.limit(0), output_exprs).union(
        joined
    )


def split_by_bloom_filter(
    docs: DataFrame, key: str, lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into definite non-matches and possible matches of ``key`` in the first column of ``lookup``.

    ``lookup`` should be materialized. If its Bloom filter is too large to broadcast, every document is a possible match.
    """
    spec = BloomSpec.sized(lookup.count(), bits_per_element=16)
    if not spec.fits_broadcast:
        return docs.limit(0), docs
    bloom_filter = BloomFilters.build(lookup, lookup.columns[0], spec)
    probed = bloom_filter.probe(
        docs.selectExpr(f"{key} AS key", "struct(*) AS row"), "key"
    )
    return probed.where("NOT might_contain").select("row.*"), probed.where(
        "might_contain"
    ).select("row.*")


def covered_spans(starts: str, width: int) -> str:
    """Return SQL that merges windows at sorted, distinct starts into maximal ``(start, end)`` spans, end exclusive."""
    first_starts = f"filter(at, (s, k) -> coalesce(s - get(at, k - 1) > {width}, true))"
    last_starts = f"filter(at, (s, k) -> coalesce(get(at, k + 1) - s > {width}, true))"
    return let(
        "at",
        starts,
        f"zip_with({first_starts}, {last_starts}, (a, z) -> named_struct('start', a, 'end', z + {width}))",
    )


def total_length(spans: str) -> str:
    """Return SQL for the total length of disjoint spans, or 0 if the array is null."""
    return (
        f"coalesce(aggregate({spans}, 0L, (n, span) -> n + span.end - span.start), 0L)"
    )


def remove_spans(items: str, spans: str) -> str:
    """Return SQL that removes sorted, disjoint spans from an array in linear time."""
    gaps = (
        "zip_with(concat(array(0), cuts.end), concat(cuts.start, array(size(whole))),"
        " (a, z) -> slice(whole, a + 1, z - a))"
    )
    return let("whole", items, let("cuts", spans, f"flatten({gaps})"))
