"""N-ary inclusion dependencies, the candidates for composite foreign keys.

A mapping pairs columns of a dependent table with columns of a referenced table. It is *satisfied* if the
dependent table has at least one null-free tuple in those columns and all such tuples occur in the referenced
table. It is *valid* if it and all its sub-mappings are satisfied. The search is level-wise: mappings are
extended one column pair at a time, and all candidates of the same arity are validated in a single scan.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from tablelens.operators.inclusion import attribute_sets, included_ids
from tablelens.relational import aggregate, broadcast_if_small, union_all, with_computed
from tablelens.sources.text_tables import TextTables
from tablelens.sources.workspace import (
    keeps_only_result,
    materialize,
    materialize_with_metrics,
)

_TABLE_COLUMNS = ["dependent_table", "referenced_table"]
_MAPPING_COLUMNS = [*_TABLE_COLUMNS, "pairs"]
_SUB_MAPPINGS = "explode(transform(pairs, pair -> array_remove(pairs, pair)))"


@keeps_only_result
def nary_inclusions(tables: TextTables) -> DataFrame:
    """Return all valid mappings of arity two or more, flagging the maximal ones."""
    # Length-prefix each value so that concatenated values are unambiguous.
    length_prefixed = (
        "transform(fields, key -> concat(length(key), ':', key)) AS fields"
    )
    tables = replace(
        tables,
        records=materialize(
            tables.compact().records.selectExpr("table_no", length_prefixed)
        ),
    )

    levels = [materialize(_unary_mappings(tables))]
    while True:
        candidates, n_candidates = materialize_with_metrics(
            _extend_mappings(levels[-1], levels[0]), "count(*)"
        )
        if n_candidates == 0:
            return _format_inclusions(union_all(levels), tables)
        levels.append(
            materialize(_validate_candidates(candidates, n_candidates, tables))
        )


def _unary_mappings(tables: TextTables) -> DataFrame:
    mappings = included_ids(attribute_sets(tables.cells())).selectExpr(
        f"{tables.origin_of('dependent_id')}.table_no AS dependent_table",
        f"{tables.origin_of('referenced_id')}.table_no AS referenced_table",
        "array(struct(dependent_id, referenced_id)) AS pairs",
    )
    return mappings.where("dependent_table != referenced_table")


def _extend_mappings(valid_mappings: DataFrame, unary_mappings: DataFrame) -> DataFrame:
    """Generate candidates of the next arity, pruning any with an invalid sub-mapping."""
    extended = (
        valid_mappings.join(
            unary_mappings.selectExpr(*_TABLE_COLUMNS, "pairs[0] AS added"),
            _TABLE_COLUMNS,
        )
        .where("added.dependent_id > array_max(pairs.dependent_id)")
        .where("NOT array_contains(pairs.referenced_id, added.referenced_id)")
        .selectExpr(*_TABLE_COLUMNS, "array_append(pairs, added) AS pairs")
    )
    sub_mappings = extended.selectExpr("*", f"{_SUB_MAPPINGS} AS part")
    valid_sub_mappings = sub_mappings.join(
        valid_mappings.selectExpr("pairs AS part"), "part", "left_semi"
    )
    return (
        valid_sub_mappings.groupBy(*_MAPPING_COLUMNS)
        .count()
        .where("count = size(pairs)")
        .drop("count")
    )


def _validate_candidates(
    candidates: DataFrame, n_candidates: int, tables: TextTables
) -> DataFrame:
    """Validate candidates as unary inclusions by treating each side as a single composite column."""
    sides = candidates.selectExpr(
        "stack(2, dependent_table, pairs.dependent_id, referenced_table, pairs.referenced_id) AS (table_no, ids)"
    )
    sides = sides.distinct().selectExpr(
        "table_no",
        "string(ids) AS side",
        f"transform(ids, id -> {tables.origin_of('id')}.place) AS places",
    )
    projected = with_computed(
        tables.records.join(broadcast_if_small(sides, 2 * n_candidates), "table_no"),
        value="aggregate(places, '', (so_far, place) -> concat(so_far, get(fields, place)))",
    )
    sides_by_value = aggregate(
        projected.where("value IS NOT NULL"),
        ["value"],
        "sort_array(collect_set(side)) AS sides",
    )
    inclusion_lists = (
        sides_by_value.select("sides")
        .distinct()
        .selectExpr("explode(sides) AS side", "sides")
    )
    checks = candidates.selectExpr("*", "string(pairs.dependent_id) AS side").join(
        inclusion_lists, "side"
    )
    results = aggregate(
        checks,
        _MAPPING_COLUMNS,
        "bool_and(array_contains(sides, string(pairs.referenced_id))) AS fits",
    )
    return results.where("fits").drop("fits")


def _format_inclusions(valid_mappings: DataFrame, tables: TextTables) -> DataFrame:
    valid_mappings = valid_mappings.where("size(pairs) > 1")
    non_maximal = valid_mappings.selectExpr(
        f"{_SUB_MAPPINGS} AS pairs", "false AS is_maximal"
    ).distinct()
    origins = f"struct({tables.origin_of('pair.dependent_id')} AS lhs, {tables.origin_of('pair.referenced_id')} AS rhs)"
    sorted_origins = f"sort_array(transform(pairs, pair -> {origins})) AS origins"
    return (
        valid_mappings.join(non_maximal, "pairs", "left")
        .selectExpr(sorted_origins, "is_maximal")
        .selectExpr(
            "origins[0].lhs.table_name AS dependent_table",
            "array_join(origins.lhs.column_name, ', ') AS dependent_columns",
            "origins[0].rhs.table_name AS referenced_table",
            "array_join(origins.rhs.column_name, ', ') AS referenced_columns",
            "size(origins) AS arity",
            "coalesce(is_maximal, true) AS is_maximal",
        )
    )
