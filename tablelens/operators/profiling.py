"""Exact and sketch-based column statistics."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablelens.operators.bloom import BloomFilters, BloomSpec
from tablelens.operators.inclusion import attribute_sets
from tablelens.operators.overlap import compute_overlaps
from tablelens.relational import aggregate
from tablelens.sources.text_tables import Cells, TextTables
from tablelens.sources.workspace import materialize

# Theta sketches keep the 2^n smallest hashes. They are exact below that cardinality and independent of row order.
DISTINCT_SKETCH_BITS = 14
SIMILARITY_SKETCH_BITS = 12

# Columns with Jaccard similarity s share no MinHash value with probability (1 - s) ** N_MIN_HASHES.
N_MIN_HASHES = 32

# Target Bloom filter false positive rate for column pairs where half the dependent values are missing.
# A fixed allowance is subtracted from the budget, since with few columns even one false positive is too many.
FALSE_POSITIVE_RATE = 0.0025
FALSE_POSITIVE_ALLOWANCE = 5
MIN_FALSE_POSITIVES = 0.001


def profile_columns(cells: Cells) -> DataFrame:
    """Compute each column's record, null and distinct counts, uniqueness, maximum length and most frequent value."""
    counts = aggregate(cells.frame, ["column_id", "value"], "count(*) AS n_cells")
    column_ids = cells.frame.sparkSession.range(len(cells.names), numPartitions=1)
    profiles = aggregate(
        counts.union(column_ids.selectExpr("int(id)", "NULL", "0L")),
        ["column_id"],
        "sum(n_cells) AS n_records",
        "sum(IF(value IS NULL, n_cells, 0)) AS n_nulls",
        "count(value) AS n_distinct",
        "max(length(value)) AS max_length",
        "min(struct(-n_cells AS rank, value)) FILTER (WHERE value IS NOT NULL) AS top",
    )
    return profiles.selectExpr(
        f"{cells.name_of('column_id')} AS column_name",
        "n_records",
        "n_nulls",
        "n_distinct",
        "n_records > 0 AND n_distinct = n_records AS is_key",
        "max_length",
        "top.value AS top_value",
        "-top.rank AS top_count",
    )


def estimate_distinct(cells: Cells) -> DataFrame:
    """Return ``(column_name, n_cells, approx_distinct)`` with about 1% estimation error, shuffling only sketches."""
    estimates = aggregate(
        cells.filled().frame,
        ["column_id"],
        "count(*) AS n_cells",
        f"theta_sketch_estimate(theta_sketch_agg(xxhash64(value), {DISTINCT_SKETCH_BITS})) AS approx_distinct",
    )
    return estimates.selectExpr(
        f"{cells.name_of('column_id')} AS column_name", "n_cells", "approx_distinct"
    )


def find_similar_columns(cells: Cells, min_jaccard: float = 0.5) -> DataFrame:
    """Return ``(column_a, column_b, approx_jaccard)`` for similar columns, using a fixed-size summary per column.

    Columns that share a MinHash value become candidate pairs, and Theta sketches estimate their similarity.
    """
    min_hashes = ", ".join(
        f"min(xxhash64(value, {seed}))" for seed in range(N_MIN_HASHES)
    )
    summaries = materialize(
        aggregate(
            cells.filled().mapped("xxhash64(value)").frame,
            ["column_id"],
            f"theta_sketch_agg(value, {SIMILARITY_SKETCH_BITS}) AS sketch",
            f"array({min_hashes}) AS min_hashes",
        )
    )
    signatures = summaries.selectExpr(
        "column_id", "explode(CAST(min_hashes AS ARRAY<STRING>)) AS value"
    )
    candidates = compute_overlaps(
        attribute_sets(Cells(signatures, cells.names))
    ).select("column_a", "column_b")
    sketches = summaries.selectExpr(cells.name_of("column_id"), "sketch")
    with_sketch_a = candidates.join(sketches.toDF("column_a", "a"), "column_a")
    sketch_pairs = with_sketch_a.join(sketches.toDF("column_b", "b"), "column_b")
    intersection_size = "theta_sketch_estimate(theta_intersection(a, b))"
    union_size = (
        f"theta_sketch_estimate(theta_union(a, b, {SIMILARITY_SKETCH_BITS + 1}))"
    )
    scored = sketch_pairs.selectExpr(
        "column_a", "column_b", f"{intersection_size} / {union_size} AS approx_jaccard"
    )
    return scored.where(f"approx_jaccard >= {min_jaccard}")


def column_filters(tables: TextTables) -> BloomFilters:
    """Build a Bloom filter per ``column_id`` and ``column_name``, all at the smallest size the cardinalities allow."""
    cells = tables.cells().filled()
    counts = aggregate(
        cells.frame, ["column_id"], "approx_count_distinct(value, 0.1) AS n_values"
    ).collect()
    spec = BloomSpec(_choose_filter_size([row.n_values for row in counts]), "xxhash64")
    words = BloomFilters.build(cells.frame, "value", spec, ["column_id"]).words
    named_words = words.selectExpr(f"{cells.name_of('column_id')} AS column_name", "*")
    return BloomFilters(named_words, spec, ["column_name", "column_id"])


def _choose_filter_size(cardinalities: Sequence[int]) -> int:
    """Find the smallest size in bits within the false positive budget. A false positive needs all missing values to collide."""
    max_false_positives = max(
        FALSE_POSITIVE_RATE * len(cardinalities) ** 2 - FALSE_POSITIVE_ALLOWANCE,
        MIN_FALSE_POSITIVES,
    )
    missing_histogram, num_bits = (
        Counter(min((n + 1) // 2, 64) for n in cardinalities),
        1024,
    )

    def estimate_false_positives() -> float:
        return sum(
            n_cols * min(n_values / num_bits, 1) ** n_missing
            for n_missing, n_cols in missing_histogram.items()
            for n_values in cardinalities
        )

    while estimate_false_positives() > max_false_positives:
        num_bits += num_bits // 8
    return num_bits


def find_candidate_inclusions(filters: BloomFilters) -> DataFrame:
    """Find column pairs where one Bloom filter is a subset of the other. There are no false negatives.

    Filters are compared word by word. For each word of the dependent filter, list the columns whose word at
    the same index is a bitwise superset. A referenced column must appear in all of these lists.
    """
    words_by_index = aggregate(
        filters.words, ["word_idx"], "collect_list(struct(column_name, word)) AS held"
    )
    supersets_expr = (
        "sort_array(filter(held, other -> (own.word & ~other.word) = 0).column_name)"
    )
    lists_expr = f"transform(held, own -> struct(own.column_name, {supersets_expr}))"
    candidate_lists = words_by_index.selectExpr(
        f"inline({lists_expr}) AS (dependent, covering)"
    )
    candidates = candidate_lists.distinct().selectExpr(
        "dependent", "explode_outer(covering) AS referenced"
    )
    pairs = aggregate(
        candidates, ["dependent", "referenced"], "count(*) AS n_lists"
    ).selectExpr(
        "*", "n_lists = max(n_lists) OVER (PARTITION BY dependent) AS is_on_all"
    )
    return pairs.where("is_on_all AND dependent != referenced").select(
        "dependent", "referenced"
    )
