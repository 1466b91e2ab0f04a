"""Discover functional dependencies and minimal keys of any size by generating and validating candidates.

Two records that match on some columns and differ on another show that those columns do not determine it.
The candidates are always the minimal column sets with no known counterexample. Each pass groups the records
by every pending candidate, across all tables at once, and each group with differing records yields a new
counterexample. A candidate that passes validation holds exactly, and is minimal because all its subsets were
invalidated. This visits only the border of the column-set lattice (Papenbrock and Naumann, "A Hybrid Approach
to Functional Dependency Discovery", 2016). Only column sets are collected to the driver, never values.

A key is violated by any two distinct records that match on it. Key validation therefore groups only the
candidate columns' values, and compares full records for just a sample of the resulting pairs.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tablelens.functions.sql import indexes
from tablelens.relational import aggregate, broadcast_if_small, lookup_join
from tablelens.sources.tables import literal_table
from tablelens.sources.text_tables import Header, TextTables
from tablelens.sources.workspace import materialize, temporary_tables

# Maximum violations collected per pass. If the limit is reached, the remaining candidates are validated again.
REFUTATIONS_PER_PASS = 100_000
# Record pairs sampled per pass, divided among the key candidates. One pair invalidates a candidate; additional
# pairs also prune its supersets.
PAIRS_PER_PASS = 10_000

Columns = frozenset[int]


@dataclass
class _DependencySearch:
    """Search state for the minimal subsets of ``usable`` columns that functionally determine ``targets``."""

    table_no: int
    targets: Columns
    usable: Columns
    guesses: set[Columns]
    proven: set[Columns] = field(default_factory=set)

    def refute(self, agree_set: Columns) -> None:
        """Replace the candidates that a record pair violates with their minimal supersets that it does not.

        ``agree_set`` holds the columns on which the two records match.
        """
        if self.targets <= agree_set:
            return
        remaining = {lhs for lhs in self.guesses if not lhs <= agree_set}
        extended = {
            lhs | {column}
            for lhs in self.guesses - remaining
            for column in self.usable - agree_set
        }
        self.guesses = remaining | {
            lhs for lhs in extended if not any(other < lhs for other in remaining)
        }


def functional_dependencies(tables: TextTables) -> DataFrame:
    """Return the minimal, non-trivial functional dependencies of every non-empty table.

    Comparisons are null-safe, and constant columns are determined by the empty set.
    """
    spark, rows = tables.records.sparkSession, []
    with temporary_tables(spark):
        records, searches = _distinct_records(tables), []
        for table_no, columns, _ in _non_empty_tables(records, tables):
            searches += [
                _DependencySearch(
                    table_no, Columns({target}), columns - {target}, {Columns()}
                )
                for target in columns
            ]
        _validate_candidates(records, searches)
    for search in searches:
        header, table_searches = tables.headers[search.table_no], [
            s for s in searches if s.table_no == search.table_no
        ]
        rows += [
            {
                "table_name": header.table,
                "determinant_columns": _format_column_names(header, columns),
                "dependent_column": _format_column_names(header, search.targets),
                "arity": len(columns),
                "determines_all": all(
                    any(lhs <= columns for lhs in (s.targets, *s.proven))
                    for s in table_searches
                ),
            }
            for columns in search.proven
        ]
    schema = "table_name STRING, determinant_columns STRING, dependent_column STRING, arity INT, determines_all BOOLEAN"
    return literal_table(spark, rows, schema)


def minimal_keys(tables: TextTables) -> DataFrame:
    """Return every minimal, non-empty set of non-null columns that uniquely identifies a table's distinct records."""
    spark = tables.records.sparkSession
    with temporary_tables(spark):
        records = _distinct_records(tables)
        searches = [
            _DependencySearch(
                table_no,
                columns,
                non_null_columns,
                {Columns({column}) for column in non_null_columns},
            )
            for table_no, columns, non_null_columns in _non_empty_tables(
                records, tables
            )
        ]
        _validate_candidates(records, searches, any_pair_refutes=True)
    keys = (
        (tables.headers[search.table_no], key)
        for search in searches
        for key in search.proven
    )
    rows = [
        {
            "table_name": header.table,
            "key_columns": _format_column_names(header, key),
            "arity": len(key),
        }
        for header, key in keys
    ]
    return literal_table(
        spark, rows, "table_name STRING, key_columns STRING, arity INT"
    )


def _distinct_records(tables: TextTables) -> DataFrame:
    """Return distinct records as ``(table_no, fields, record_id)``, with a compact value or null per header column."""
    width_expr = f"array({', '.join(str(len(header.columns)) for header in tables.headers) or 0})[table_no]"
    fields_expr = (
        f"transform({indexes(width_expr)}, place -> get(fields, place)) AS fields"
    )
    records = tables.compact().records.selectExpr("table_no", fields_expr).distinct()
    return materialize(
        records.selectExpr("*", "monotonically_increasing_id() AS record_id")
    )


def _non_empty_tables(
    records: DataFrame, tables: TextTables
) -> Iterator[tuple[int, Columns, Columns]]:
    """Yield ``(table_no, columns, non_null_columns)`` for each table that has records."""
    null_index_expr = "explode(transform(fields, (value, place) -> IF(value IS NULL, place, NULL))) AS place"
    nulls_by_table = aggregate(
        records.selectExpr("table_no", null_index_expr),
        ["table_no"],
        "collect_set(place)",
    )
    for table_no, columns_with_nulls in nulls_by_table.collect():
        columns = Columns(range(len(tables.headers[table_no].columns)))
        yield table_no, columns, columns.difference(columns_with_nulls)


def _validate_candidates(
    records: DataFrame,
    searches: list[_DependencySearch],
    any_pair_refutes: bool = False,
) -> None:
    while pending_searches := [
        search for search in searches if search.guesses != search.proven
    ]:
        targets: dict[tuple[int, Columns], set[int]] = defaultdict(set)
        for search in pending_searches:
            for candidate in search.guesses - search.proven:
                targets[search.table_no, candidate] |= search.targets
        records_to_compare = (
            _find_counterexamples(records, list(targets))
            if any_pair_refutes
            else records
        )
        violations = _refutations(records_to_compare, targets).take(
            REFUTATIONS_PER_PASS
        )
        agree_sets_by_table = defaultdict(list)
        for table_no, agree_set in sorted(
            violations, key=lambda row: -len(row.agreeing)
        ):
            agree_sets_by_table[table_no].append(Columns(agree_set))
        for search in pending_searches:
            tested_candidates = search.guesses
            for agree_set in agree_sets_by_table[search.table_no]:
                search.refute(agree_set)
            if len(violations) < REFUTATIONS_PER_PASS:
                search.proven = tested_candidates & search.guesses


def _find_counterexamples(
    records: DataFrame, candidates: list[tuple[int, Columns]]
) -> DataFrame:
    """Return at least one violating record pair per non-unique key candidate, bounded regardless of input size."""
    rows = [
        {"guess_no": i, "table_no": key[0], "guess": sorted(key[1])}
        for i, key in enumerate(candidates)
    ]
    candidates_df = literal_table(
        records.sparkSession, rows, "guess_no INT, table_no INT, guess ARRAY<INT>"
    )
    projected = records.join(
        broadcast_if_small(candidates_df, len(rows)), "table_no"
    ).selectExpr(
        "guess_no", "transform(guess, place -> fields[place]) AS values", "record_id"
    )
    groups = aggregate(
        projected,
        ["guess_no", "values"],
        "min(record_id) AS first",
        "max(record_id) AS last",
    )
    n_buckets = max(1, PAIRS_PER_PASS // len(rows))
    duplicates = groups.where("first < last").selectExpr(
        "*", f"pmod(hash(first), {n_buckets}) AS lot"
    )
    pairs = aggregate(
        duplicates,
        ["guess_no", "lot"],
        "min(first) AS first",
        "min_by(last, first) AS last",
    )
    ids = pairs.selectExpr("explode(array(first, last)) AS record_id")
    return materialize(
        records.join(
            broadcast_if_small(ids, 2 * n_buckets * len(rows)), "record_id", "left_semi"
        )
    )


def _refutations(
    records: DataFrame, targets: dict[tuple[int, Columns], set[int]]
) -> DataFrame:
    """Return ``(table_no, agreeing)`` for at least one record pair per violated candidate-to-target dependency.

    Each record is compared with its group's minimum, which partial aggregation computes even for skewed groups.
    """
    rows = [
        {"table_no": key[0], "guess": sorted(key[1]), "targets": sorted(rhs)}
        for key, rhs in targets.items()
    ]
    candidates_df = literal_table(
        records.sparkSession, rows, "table_no INT, guess ARRAY<INT>, targets ARRAY<INT>"
    )
    keyed = records.join(
        broadcast_if_small(candidates_df, len(rows)), "table_no"
    ).selectExpr(
        "*",
        "to_json(struct(table_no, guess, transform(guess, place -> fields[place]) AS values)) AS group",
    )
    group_minimums = aggregate(
        keyed, ["group"], "min(fields) AS first", "count(*) AS n"
    ).where("n > 1")
    agree_set_expr = "filter(sequence(0, size(fields) - 1), place -> fields[place] <=> first[place]) AS agreeing"
    agree_sets = lookup_join(keyed, group_minimums, ["group"]).selectExpr(
        "table_no", "targets", agree_set_expr
    )
    return (
        agree_sets.where("size(array_except(targets, agreeing)) > 0")
        .drop("targets")
        .distinct()
    )


def _format_column_names(header: Header, columns: Columns) -> str:
    return ", ".join(header.columns[index] for index in sorted(columns))
