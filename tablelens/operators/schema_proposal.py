"""Heuristic primary and foreign key inference for undocumented tables."""

from dataclasses import replace

from pyspark.sql import DataFrame

from tablelens.operators.key_classifier import with_name_features
from tablelens.operators.overlap import (
    DEFAULT_MIN_INCLUSION_PERCENT,
    compute_containment,
    filter_partial_inclusions,
)
from tablelens.relational import aggregate, broadcast_if_small, with_computed
from tablelens.sources.tables import literal_table
from tablelens.sources.text_tables import TextTables
from tablelens.sources.workspace import run_concurrently, keeps_only_result, materialize

# Minimum ratio of distinct key values to records; below 1 to tolerate dirty exports.
MIN_UNIQUENESS = 0.98
MIN_CONFIDENCE = 0.6

# Foreign key confidence is a noisy-OR of three independent, weighted signals: matching names, coverage of
# the referenced key, and the absence of competing keys. Orphan values then lower the score.
CONFIDENCE = """n_shared / n_values * (1
    - (1 - 0.8 * int(names_table OR same_name))
    * (1 - IF(is_primary_key, 0.5, 0.9) * n_shared / referenced_values)
    * (1 - 0.7 * int(n_rivals = 0 AND NOT is_primary_key)))"""


@keeps_only_result
def propose_schema(tables: TextTables) -> DataFrame:
    """Infer keys as ``(table_name, kind, column_names, confidence, referenced_table, referenced_columns)``.

    Every table gets a row of kind ``primary_key``, whose confidence is its uniqueness ratio, or ``no_key``
    if it has no values. Rows of kind ``foreign_key`` are consistent with the primary keys: each set of
    columns has at most one foreign key, it references a proposed primary key, and references between
    primary keys are acyclic. Records are deduplicated first.
    """
    tables = replace(tables, records=materialize(tables.compact().records.distinct()))
    pairs = materialize(compute_containment(tables.cells()))
    primary_keys = materialize(_infer_primary_keys(tables, pairs))
    inclusions = with_name_features(filter_partial_inclusions(pairs), tables)
    single_fks, composite_fks = run_concurrently(
        pairs.sparkSession,
        lambda: _infer_single_foreign_keys(inclusions, primary_keys),
        lambda: _infer_composite_foreign_keys(inclusions, primary_keys, tables),
    )

    names = [{"table_name": header.table} for header in tables.headers]
    per_table = literal_table(pairs.sparkSession, names, "table_name STRING").join(
        primary_keys, "table_name", "left"
    )
    return per_table.selectExpr(
        "table_name",
        "nvl2(column_names, 'primary_key', 'no_key') AS kind",
        "column_names",
        "confidence",
    ).unionByName(
        single_fks.union(composite_fks).selectExpr("*", "'foreign_key' AS kind"),
        allowMissingColumns=True,
    )


def _infer_primary_keys(tables: TextTables, pairs: DataFrame) -> DataFrame:
    """Choose each table's key from single columns and column prefixes, preferring the one that ends leftmost.

    Later columns are often unique by chance. If no candidate reaches ``MIN_UNIQUENESS``, fall back to the
    one with the highest uniqueness ratio.
    """
    prefix_window = "OVER (PARTITION BY table_no ORDER BY place)"
    columns = pairs.where("dependent_id = referenced_id").selectExpr(
        "dependent_id AS column_id",
        f"inline(array({tables.origin_of('dependent_id')}))",
        "n_values",
        "n_records",
    )
    prefixes = columns.selectExpr(
        "table_no",
        "table_name",
        "place",
        "n_records",
        f"array_join(collect_list(column_name) {prefix_window}, ', ') AS column_name",
        f"max(n_values / n_records) {prefix_window} < {MIN_UNIQUENESS} AS lacks_key",
    ).where("place > 0 AND lacks_key")

    prefix_keys = ["table_no", "place"]
    tuples = _project_tuples(
        tables,
        prefixes.selectExpr(*prefix_keys, "sequence(0, place) AS places"),
        len(tables.column_names()),
    )
    distinct_counts = aggregate(
        tuples, prefix_keys, "count(DISTINCT value) AS n_values"
    )

    candidates = columns.where("n_values > 0").unionByName(
        prefixes.join(distinct_counts, prefix_keys), allowMissingColumns=True
    )
    rank = f"struct(-least(n_values / n_records, {MIN_UNIQUENESS}), place, column_id IS NULL)"
    key = "struct(column_name AS column_names, column_id, place, n_values / n_records AS confidence)"
    return aggregate(
        candidates, ["table_name"], f"min_by({key}, {rank}) AS best"
    ).select("table_name", "best.*")


def _infer_single_foreign_keys(
    inclusions: DataFrame, primary_keys: DataFrame
) -> DataFrame:
    key_ids = primary_keys.select("column_id")
    candidates = materialize(
        inclusions.join(key_ids.toDF("referenced_id"), "referenced_id")
        .join(
            key_ids.selectExpr("column_id AS dependent_id", "true AS is_primary_key"),
            "dependent_id",
            "left",
        )
        .fillna({"is_primary_key": False})
        .selectExpr("*", "count(*) OVER (PARTITION BY dependent_id) - 1 AS n_rivals")
        .selectExpr("*", f"{CONFIDENCE} AS confidence")
    )
    # To prevent cycles, a primary key may only reference one that ranks higher by cardinality, support and id.
    support = aggregate(
        candidates, ["referenced_id"], "count_if(names_table) AS support"
    )
    rhs_ranks_higher = "(referenced_values, support, referenced_id) > (n_values, coalesce(own_support, 0), dependent_id)"
    eligible = (
        candidates.join(support, "referenced_id")
        .join(support.toDF("dependent_id", "own_support"), "dependent_id", "left")
        .where(
            f"confidence >= {MIN_CONFIDENCE} AND (NOT is_primary_key OR {rhs_ranks_higher})"
        )
    )
    best_match_expr = "max_by(rhs, struct(confidence, support, referenced_id)) AS rhs"
    return aggregate(
        eligible, ["lhs"], best_match_expr, "max(confidence) AS confidence"
    ).selectExpr(
        "lhs.table_name",
        "lhs.column_name AS column_names",
        "confidence",
        "rhs.table_name AS referenced_table",
        "rhs.column_name AS referenced_columns",
    )


def _infer_composite_foreign_keys(
    inclusions: DataFrame, primary_keys: DataFrame, tables: TextTables
) -> DataFrame:
    """Match each column of a composite key to a similarly named column, then verify tuple-level containment."""
    pair_keys = ["lhs_no", "rhs_no"]
    composite_keys = primary_keys.where("column_id IS NULL").selectExpr(
        "table_name", "place + 1 AS arity"
    )
    name_matches = inclusions.where(
        "lhs.table_no != rhs.table_no AND (names_table OR same_name OR share_word)"
    )
    column_matches = aggregate(
        name_matches.selectExpr("*", "rhs.table_name")
        .join(composite_keys, "table_name")
        .where("rhs.place < arity"),
        ["lhs.table_no AS lhs_no", "rhs.table_no AS rhs_no", "rhs", "arity"],
        "max_by(lhs, struct(n_shared, dependent_id)) AS lhs",
    )
    mappings = aggregate(
        column_matches,
        [*pair_keys, "arity"],
        "sort_array(collect_list(struct(rhs, lhs))) AS pairs",
    )
    mappings = materialize(mappings.where("size(array_distinct(pairs.lhs)) = arity"))

    unpivot_expr = "stack(2, lhs_no, pairs.lhs.place, true, rhs_no, pairs.rhs.place, false) AS (table_no, places, is_lhs)"
    tuples = _project_tuples(
        tables,
        mappings.selectExpr(*pair_keys, unpivot_expr),
        2 * len(tables.headers) ** 2,
    )
    membership = aggregate(
        tuples,
        [*pair_keys, "value"],
        "bool_or(is_lhs) AS in_lhs",
        "bool_or(NOT is_lhs) AS in_rhs",
    )
    containment = aggregate(
        membership,
        pair_keys,
        "try_divide(count_if(in_lhs AND in_rhs), count_if(in_lhs)) AS confidence",
        "(count_if(in_rhs), rhs_no) > (count_if(in_lhs), lhs_no) AS goes_up",
    )
    candidates = mappings.join(
        containment.where(f"100 * confidence >= {DEFAULT_MIN_INCLUSION_PERCENT}"),
        pair_keys,
    ).selectExpr(
        "pairs[0].lhs.table_name AS table_name",
        "array_join(pairs.lhs.column_name, ', ') AS column_names",
        "struct(confidence, pairs[0].rhs.table_name AS target, array_join(pairs.rhs.column_name, ', ') AS key) AS link",
        "goes_up",
    )
    pk_flags = primary_keys.selectExpr(
        "table_name", "column_names", "true AS is_primary_key"
    )
    eligible = candidates.join(pk_flags, ["table_name", "column_names"], "left").where(
        "is_primary_key IS NULL OR goes_up"
    )
    best_matches = aggregate(
        eligible, ["table_name", "column_names"], "max(link) AS link"
    )
    return best_matches.select("table_name", "column_names", "link.*")


def _project_tuples(
    tables: TextTables, projections: DataFrame, max_projections: int
) -> DataFrame:
    """Project records onto each ``(table_no, places)`` as a JSON ``value``, skipping tuples that contain nulls."""
    projected = with_computed(
        tables.records.join(
            broadcast_if_small(projections, max_projections), "table_no"
        ),
        parts="array_compact(transform(places, nth -> get(fields, nth)))",
    )
    return projected.where("size(parts) = size(places)").selectExpr(
        *projections.columns, "to_json(parts) AS value"
    )
