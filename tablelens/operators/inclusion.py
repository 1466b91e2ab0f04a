"""Unary inclusion dependencies: column A is included in B if A is non-empty and all its values occur in B.

Discovery avoids pairwise column comparisons. A single shuffle groups cells by value to compute each
value's *attribute set*, the columns that contain it. Inclusions and overlaps are derived from the few
distinct sets (Kruse et al., "Scaling Out the Discovery of Inclusion Dependencies", 2015).
Values are compared as exact strings, and nulls are ignored.
"""

from collections.abc import Mapping
from dataclasses import replace
from typing import Self

from pyspark.sql import DataFrame

from tablelens.functions.bits import WORD_BITS, bit_mask, has_bit, word_index
from tablelens.functions.sql import constant, indexes
from tablelens.functions.text import normalized
from tablelens.operators import bitmaps
from tablelens.relational import aggregate
from tablelens.sources.text_tables import Cells, NumberedColumns, TextTables
from tablelens.sources.workspace import materialize

# Up to this many columns, attribute sets are aggregated as fixed-width bitmasks, which keeps the main
# aggregation in whole-stage codegen. Wider schemas use collect_set, as their masks would be mostly zeros.
MAX_MASK_COLUMNS = 1024


class AttributeSets(NumberedColumns):
    """One row per attribute set: sorted ``column_ids`` and ``n_values``, the count of values in exactly those columns."""

    def per_column(self, name: str) -> DataFrame:
        """Explode each set into one row per member column, adding the column ID as ``name``."""
        # Sets are never empty. With a plain explode, Catalyst would infer a non-empty check on every value.
        return self.frame.selectExpr("*", f"explode_outer(column_ids) AS {name}")

    def named(self) -> DataFrame:
        """Resolve column IDs to names and return ``(column_names, n_values)``."""
        names_expr = f"transform(column_ids, column_id -> {self.name_of('column_id')})"
        return self.frame.selectExpr(f"{names_expr} AS column_names", "n_values")

    def pooled(self, name_mapping: Mapping[str, str]) -> Self:
        """Return the sets with every column renamed, merging columns that map to the same name."""
        names = sorted(set(name_mapping.values()))
        id_by_name = {name: column_id for column_id, name in enumerate(names)}
        new_ids = constant(
            [id_by_name[name_mapping[name]] for name in self.names], "ARRAY<INT>"
        )
        remap_expr = f"sort_array(array_distinct(transform(column_ids, old -> {new_ids}[old]))) AS column_ids"
        return type(self)(self.frame.selectExpr(remap_expr, "n_values"), names)


def attribute_sets(cells: Cells) -> AttributeSets:
    """Count distinct values, grouped by the set of columns that contain them."""
    values = cells.filled().compact().frame
    if len(cells.names) > MAX_MASK_COLUMNS:
        columns_by_value = aggregate(
            values, ["value"], "sort_array(collect_set(column_id)) AS column_ids"
        )
        return AttributeSets(
            aggregate(columns_by_value, ["column_ids"], "count(*) AS n_values"),
            cells.names,
        )

    masks = {
        f"mask_{word_idx}": _mask_of("column_id", str(word_idx))
        for word_idx in range(_n_words(cells))
    }
    columns_by_value = aggregate(
        values,
        ["value"],
        *(f"bit_or({expr}) AS {alias}" for alias, expr in masks.items()),
    )
    sets = aggregate(columns_by_value, list(masks), "count(*) AS n_values")
    is_member = has_bit(
        f"array({', '.join(masks)})[{word_index('column_id')}]", "column_id"
    )
    column_ids = f"filter({indexes(str(len(cells.names)))}, column_id -> {is_member}) AS column_ids"
    return AttributeSets(sets.selectExpr(column_ids, "n_values"), cells.names)


def inclusion_lists(sets: AttributeSets) -> DataFrame:
    """Return ``(dependent, candidates, n_values)``, pairing each column of a set with the set's other columns.

    A referenced column must appear in all of the dependent's candidate lists, so an empty list
    indicates values that rule out every inclusion.
    """
    exploded = sets.named().selectExpr("explode_outer(column_names) AS dependent", "*")
    return exploded.selectExpr(
        "dependent", "array_remove(column_names, dependent) AS candidates", "n_values"
    )


def included_ids(sets: AttributeSets) -> DataFrame:
    """Return ``(dependent_id, referenced_id)`` by intersecting each column's attribute sets as bitmasks."""
    word_expr = f"aggregate(column_ids, 0L, (mask, column_id) -> mask | {_mask_of('column_id', 'nth')})"
    with_masks = sets.frame.selectExpr(
        "*", f"transform({indexes(str(_n_words(sets)))}, nth -> {word_expr}) AS words"
    )
    words = (
        replace(sets, frame=with_masks)
        .per_column("dependent_id")
        .selectExpr("dependent_id", "posexplode_outer(words) AS (word_idx, word)")
    )
    intersections = aggregate(
        words, ["dependent_id", "word_idx"], "bit_and(word) AS word"
    )
    pairs = bitmaps.members(intersections, ["dependent_id"]).where(
        "pos != dependent_id"
    )
    return pairs.selectExpr("dependent_id", "int(pos) AS referenced_id")


def inclusions(sets: AttributeSets) -> DataFrame:
    """Return ``(dependent, referenced)`` for every inclusion. Equivalent columns appear in both directions."""
    return _resolve_pair_names(included_ids(sets), sets)


def discover_inclusions(
    tables: Mapping[str, DataFrame], qualified: bool = True
) -> DataFrame:
    """Discover all unary inclusion dependencies within and across the given tables."""
    return inclusions(attribute_sets(TextTables.of(tables).cells(qualified=qualified)))


def inclusion_report(pairs: DataFrame) -> DataFrame:
    """Format one ``A < B, C`` line per dependent column, with referenced columns sorted by name."""
    grouped = aggregate(
        pairs,
        ["dependent"],
        "array_join(sort_array(collect_list(referenced)), ', ') AS referenced",
    )
    return grouped.selectExpr(
        "*", "concat(dependent, ' < ', referenced) AS report_line"
    )


def including_columns(sets: AttributeSets) -> DataFrame:
    """Return ``(dependent, referenced)`` per non-empty column, with ``referenced`` a sorted, possibly empty array."""
    placeholders = sets.per_column("dependent_id").selectExpr(
        "dependent_id", "int(NULL) AS referenced_id"
    )
    pairs = _resolve_pair_names(included_ids(sets).union(placeholders), sets)
    return aggregate(
        pairs, ["dependent"], "sort_array(collect_list(referenced)) AS referenced"
    )


def inclusions_after_normalizing(cells: Cells) -> DataFrame:
    """Return ``(dependent, referenced, holds_exactly)`` after normalizing padding, case and number formats.

    Each column gets a normalized copy whose ID is offset by the column count. Normalization leaves most
    values unchanged, so running discovery on both versions costs little more than running it on one.
    """
    n_cols = len(cells.names)
    stack_expr = f"stack(2, column_id, value, column_id + {n_cols}, {normalized('value')}) AS (column_id, value)"
    pairs = included_ids(
        attribute_sets(
            Cells(
                cells.filled().frame.selectExpr(stack_expr),
                [*cells.names, *cells.names],
            )
        )
    )
    flagged_pairs = aggregate(
        pairs.toDF("a", "b").where(f"a div {n_cols} = b div {n_cols}"),
        [f"a % {n_cols} AS dependent_id", f"b % {n_cols} AS referenced_id"],
        f"bool_or(a < {n_cols}) AS holds_exactly",
        f"bool_or(a >= {n_cols}) AS holds_normalized",
    )
    return _resolve_pair_names(
        flagged_pairs.where("holds_normalized"), cells, "holds_exactly"
    )


def minimal_cover(pairs: DataFrame) -> DataFrame:
    """Reduce a complete set of inclusions to a minimal cover of ``(dependent, referenced, kind)`` rows.

    Kind ``equal`` maps a column to its representative, the first column by name with the same values.
    Kind ``subset`` marks the transitive reduction of the inclusions between representatives.
    """
    pairs = materialize(pairs.select("dependent", "referenced"))
    mutual = pairs.join(
        pairs.toDF("referenced", "dependent"), ["dependent", "referenced"], "left_semi"
    )
    equal = aggregate(
        mutual.where("referenced < dependent"),
        ["dependent"],
        "min(referenced) AS referenced",
    )
    redundant_columns = equal.select("dependent")
    from_representatives = pairs.join(redundant_columns, "dependent", "left_anti")
    proper = from_representatives.join(
        redundant_columns.toDF("referenced"), "referenced", "left_anti"
    )
    transitive = proper.withColumnRenamed("referenced", "via").join(
        proper.withColumnRenamed("dependent", "via"), "via"
    )
    direct = proper.join(transitive, ["dependent", "referenced"], "left_anti")
    return equal.selectExpr("*", "'equal' AS kind").unionByName(
        direct.selectExpr("*", "'subset' AS kind")
    )


def _resolve_pair_names(
    pairs: DataFrame, columns: NumberedColumns, *extra_cols: str
) -> DataFrame:
    return pairs.selectExpr(
        f"{columns.name_of('dependent_id')} AS dependent",
        f"{columns.name_of('referenced_id')} AS referenced",
        *extra_cols,
    )


def _n_words(columns: NumberedColumns) -> int:
    return len(columns.names) // WORD_BITS + 1


def _mask_of(column_id: str, word_idx: str) -> str:
    return f"IF({word_index(column_id)} = {word_idx}, {bit_mask(column_id)}, 0L)"
