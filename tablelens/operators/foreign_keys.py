"""Foreign key candidate discovery, join path search and validation of declared foreign keys."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tablelens.functions.sql import constant
from tablelens.functions.text import comparison_key
from tablelens.operators.graphs import shortest_paths
from tablelens.operators.overlap import compute_containment, filter_partial_inclusions
from tablelens.relational import aggregate, broadcast_if_small
from tablelens.sources.text_tables import Cells, TextTables
from tablelens.sources.workspace import materialize_with_metrics


class ValidationResult(NamedTuple):
    """Summary counts per declared foreign key, and each orphan record with the foreign key it violates."""

    summary: DataFrame
    orphans: DataFrame


def filter_key_references(pairs: DataFrame, min_percent: int = 100) -> DataFrame:
    """Keep the ``compute_containment`` rows where a key contains at least ``min_percent`` of another column's values.

    A key is a unique, non-null column. Adds ``coverage``, the fraction of the key's values that are referenced,
    and ``candidate_rank``, which ranks each dependent column's candidates by descending coverage.
    """
    candidates = filter_partial_inclusions(pairs, min_percent).where(
        "referenced_values = referenced_records"
    )
    return candidates.selectExpr(
        "*", "n_shared / referenced_values AS coverage"
    ).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY dependent_id ORDER BY coverage DESC, referenced_id) AS candidate_rank",
    )


def rank_candidates(cells: Cells) -> DataFrame:
    """Return the inclusion dependencies that reference a key, ranked per dependent column."""
    return filter_key_references(compute_containment(cells)).selectExpr(
        "dependent",
        "referenced",
        "coverage",
        "candidate_rank",
        "n_values = n_cells AS one_to_one",
    )


def join_paths(tables: TextTables, min_coverage_percent: int = 50) -> DataFrame:
    """Return shortest paths ``(from_table, to_table, n_hops, next_table)`` over candidates with enough coverage."""
    candidates = filter_key_references(compute_containment(tables.cells())).where(
        f"100 * n_shared >= {min_coverage_percent} * referenced_values"
    )
    edges = candidates.selectExpr(
        *(
            f"{tables.origin_of(col)}.table_name"
            for col in ("dependent_id", "referenced_id")
        )
    )
    return shortest_paths(edges).toDF("from_table", "to_table", "n_hops", "next_table")


def key_usage(tables: TextTables, cells: Cells) -> DataFrame:
    """Return ``(key_no, value, n_cells, has_parent)`` for each parent or child value of each declared foreign key.

    Uses a single aggregation, so it supports streaming and hot keys are partially aggregated before the shuffle.
    """
    return aggregate(
        _foreign_key_cells(tables, cells),
        ["key_no", "value"],
        "count_if(NOT is_parent) AS n_cells",
        "bool_or(is_parent) AS has_parent",
    )


def key_names(tables: TextTables) -> list[str]:
    """Return SQL expressions for the ``dependent`` and ``referenced`` column names of foreign key ``key_no``."""
    keys = constant(tables.foreign_keys(), "ARRAY<ARRAY<STRING>>")
    return [f"{keys}[key_no][0] AS dependent", f"{keys}[key_no][1] AS referenced"]


def validate(tables: TextTables, *record_columns: str) -> ValidationResult:
    """Validate the declared foreign keys, including ``record_columns`` in the output for each orphan record.

    Only key values are shuffled. A second scan then retrieves the records with orphan values.
    """
    usage = key_usage(tables, tables.cells().compact()).where("n_cells > 0")
    counts = aggregate(
        usage,
        ["key_no", "IF(has_parent, NULL, value) AS orphan"],
        "sum(n_cells) AS n_cells",
    )
    counts, n_orphan_values = materialize_with_metrics(counts, "count(orphan)")

    all_keys = counts.sparkSession.range(len(tables.foreign_keys()), numPartitions=1)
    summary = aggregate(
        counts.union(all_keys.selectExpr("int(id)", "NULL", "0L")),
        ["key_no"],
        "sum(n_cells) AS n_checked",
        "sum(IF(orphan IS NULL, 0, n_cells)) AS n_orphans",
        "count(orphan) AS n_orphan_values",
    ).selectExpr(
        *key_names(tables),
        "n_checked",
        "n_orphans",
        "n_orphan_values",
        "n_orphans = 0 AS holds",
    )

    child_cells = _foreign_key_cells(tables, tables.cells(*record_columns)).where(
        "NOT is_parent"
    )
    orphans = child_cells.selectExpr("*", f"{comparison_key('value')} AS orphan").join(
        broadcast_if_small(counts.where("orphan IS NOT NULL"), n_orphan_values),
        ["key_no", "orphan"],
        "left_semi",
    )
    return ValidationResult(
        summary,
        orphans.selectExpr(
            *key_names(tables), "value AS orphan_value", *record_columns
        ),
    )


def _foreign_key_cells(tables: TextTables, cells: Cells) -> DataFrame:
    """Return one row per non-null cell and declared foreign key that involves its column."""
    roles = {name: [] for name in cells.names}
    for key_no, key in enumerate(tables.foreign_keys()):
        roles[key.dependent].append({"key_no": key_no, "is_parent": False})
        roles[key.referenced].append({"key_no": key_no, "is_parent": True})
    roles_by_column = constant(
        list(roles.values()), "ARRAY<ARRAY<STRUCT<key_no: INT, is_parent: BOOLEAN>>>"
    )
    return cells.filled().frame.selectExpr("*", f"inline({roles_by_column}[column_id])")
