"""Value overlap between columns, partial inclusion dependencies and their violations.

Column pairs are generated from distinct attribute sets rather than individual values, so the number of
pairs depends on the schema, not on how often or how widely a value occurs.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from tablelens.operators.graphs import connected_components
from tablelens.operators.inclusion import AttributeSets
from tablelens.relational import aggregate, broadcast_if_small
from tablelens.sources.text_tables import Cells
from tablelens.sources.workspace import materialize

DEFAULT_MIN_INCLUSION_PERCENT = 90


def compute_overlaps(sets: AttributeSets) -> DataFrame:
    """Return ``(column_a, column_b, n_a, n_b, n_shared, jaccard)`` for each column pair that shares a value."""
    pairs = (
        sets.per_column("a")
        .selectExpr("a", "explode_outer(column_ids) AS b", "n_values")
        .where("a <= b")
    )
    pair_counts = aggregate(pairs, ["a", "b"], "sum(n_values) AS n_shared").selectExpr(
        "*",
        "max(n_shared) OVER (PARTITION BY a) AS n_a",
        "max(n_shared) OVER (PARTITION BY b) AS n_b",
    )
    return pair_counts.where("a < b").selectExpr(
        f"{sets.name_of('a')} AS column_a",
        f"{sets.name_of('b')} AS column_b",
        "n_a",
        "n_b",
        "n_shared",
        "n_shared / (n_a + n_b - n_shared) AS jaccard",
    )


def find_domains(sets: AttributeSets, min_percent: int = 50) -> DataFrame:
    """Cluster columns by value overlap and return ``(column_name, domain_name, n_columns, n_values)``.

    Domains are connected components, linking columns with a Jaccard similarity of at least ``min_percent`` percent.
    """
    sets = replace(sets, frame=materialize(sets.frame))
    edges = compute_overlaps(sets).where(
        f"100 * n_shared >= {min_percent} * (n_a + n_b - n_shared)"
    )
    memberships = sets.named().selectExpr(
        "explode_outer(column_names) AS column_name", "*"
    )
    labelled = connected_components(
        memberships, edges.select("column_a", "column_b"), "column_name"
    )
    is_first_in_set = (
        "column_name = min(column_name) OVER (PARTITION BY component, column_names)"
    )
    contributions = labelled.selectExpr(
        "column_name", "component", f"IF({is_first_in_set}, n_values, 0) AS n_values"
    )
    return aggregate(
        contributions, ["column_name", "component"], "sum(n_values) AS share"
    ).selectExpr(
        "column_name",
        "component AS domain_name",
        "int(count(*) OVER (PARTITION BY component)) AS n_columns",
        "sum(share) OVER (PARTITION BY component) AS n_values",
    )


def compute_containment(cells: Cells) -> DataFrame:
    """Compute containment statistics for each ordered column pair that shares a value, plus all self-pairs.

    ``n_shared`` and ``n_shared_cells`` count the distinct values and cells of ``dependent`` that have a match
    in ``referenced``. ``n_values``, ``n_cells`` and ``n_records`` are totals for the dependent column, and
    ``referenced_values`` and ``referenced_records`` are totals for the referenced column.
    """
    return _compute_containment(_aggregate_column_values(cells.compact()), cells)


def filter_partial_inclusions(
    pairs: DataFrame, min_percent: int = DEFAULT_MIN_INCLUSION_PERCENT
) -> DataFrame:
    """Keep ``compute_containment`` rows where another column has at least ``min_percent`` of the dependent's values."""
    return pairs.where(
        f"dependent_id != referenced_id AND 100 * n_shared >= {min_percent} * n_values"
    )


def find_partial_inclusions(
    cells: Cells, min_percent: int = DEFAULT_MIN_INCLUSION_PERCENT
) -> DataFrame:
    """Find inclusions that hold for at least ``min_percent`` of distinct values, with missing value and cell counts."""
    return filter_partial_inclusions(
        compute_containment(cells.filled()), min_percent
    ).selectExpr(
        "dependent",
        "referenced",
        "n_values",
        "n_values - n_shared AS n_missing_values",
        "n_cells - n_shared_cells AS n_missing_cells",
    )


def find_violations(
    cells: Cells, *aggregates: str, min_percent: int = DEFAULT_MIN_INCLUSION_PERCENT
) -> DataFrame:
    """Return ``(dependent, referenced, missing_value, n_cells)`` for values that violate partial inclusions.

    ``aggregates`` are extra aggregate expressions evaluated over the cells containing each such value.
    """
    value_counts = materialize(_aggregate_column_values(cells.filled(), *aggregates))
    violated = filter_partial_inclusions(
        _compute_containment(value_counts, cells), min_percent
    ).where("n_shared < n_values")
    violated_pairs = violated.selectExpr(
        "dependent_id AS column_id", "referenced_id", "dependent", "referenced"
    )
    dependent_values = broadcast_if_small(violated_pairs, len(cells.names) ** 2).join(
        value_counts, "column_id"
    )
    return (
        dependent_values.where("NOT array_contains(column_ids, referenced_id)")
        .drop("column_id", "referenced_id", "column_ids")
        .withColumnRenamed("value", "missing_value")
    )


def _aggregate_column_values(cells: Cells, *aggregates: str) -> DataFrame:
    """Count cells per column and value, then add attribute sets. Window partitions have at most one row per column."""
    counts = aggregate(
        cells.frame, ["column_id", "value"], "count(*) AS n_cells", *aggregates
    )
    attribute_set_expr = "sort_array(collect_list(column_id) OVER (PARTITION BY value))"
    return counts.selectExpr(
        "*", f"IF(value IS NULL, array(column_id), {attribute_set_expr}) AS column_ids"
    )


def _compute_containment(value_counts: DataFrame, cells: Cells) -> DataFrame:
    set_counts = aggregate(
        value_counts,
        ["column_id AS dependent_id", "column_ids"],
        "count(value) AS n_values",
        "sum(IF(value IS NULL, 0, n_cells)) AS n_cells",
        "sum(n_cells) AS n_rows",
    )
    pairs = aggregate(
        set_counts.selectExpr("*", "explode(column_ids) AS referenced_id"),
        ["dependent_id", "referenced_id"],
        "sum(n_values) AS n_shared",
        "sum(n_cells) AS n_shared_cells",
        "sum(n_rows) AS n_rows",
    )
    # A column fully overlaps itself, so the maxima over its pairs give its totals.
    return pairs.selectExpr(
        "dependent_id",
        "referenced_id",
        f"{cells.name_of('dependent_id')} AS dependent",
        f"{cells.name_of('referenced_id')} AS referenced",
        "n_shared",
        "n_shared_cells",
        "max(n_shared) OVER (PARTITION BY dependent_id) AS n_values",
        "max(n_shared_cells) OVER (PARTITION BY dependent_id) AS n_cells",
        "max(n_rows) OVER (PARTITION BY dependent_id) AS n_records",
        "max(n_shared) OVER (PARTITION BY referenced_id) AS referenced_values",
        "max(IF(dependent_id = referenced_id, n_rows, 0)) OVER (PARTITION BY referenced_id) AS referenced_records",
    )
