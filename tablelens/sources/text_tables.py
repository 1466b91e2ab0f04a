"""Tables of different schemas held in one frame, so that one plan profiles them all."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablelens.functions.sql import constant, identifier
from tablelens.functions.text import as_text, comparison_key
from tablelens.relational import union_all


class ForeignKey(NamedTuple):
    """Two ``table.column`` names: every value of the first should occur in the second."""

    dependent: str
    referenced: str


@dataclass(frozen=True)
class Header:
    """A table's name and columns, and its declared foreign keys (None if nobody has listed them)."""

    table: str
    columns: Sequence[str]
    foreign_keys: Sequence[ForeignKey] | None = None

    def names(self, qualified: bool = True) -> list[str]:
        """The columns as ``table.column``, or by their bare names."""
        return [
            f"{self.table}.{column}" if qualified else column for column in self.columns
        ]


@dataclass(frozen=True)
class NumberedColumns:
    """A frame that speaks of columns by number. ``names`` is sorted, so numbers sort as names do."""

    frame: DataFrame
    names: Sequence[str]

    def name_of(self, column_id: str) -> str:
        """SQL for the name behind a column number."""
        return f"{constant(list(self.names), 'ARRAY<STRING>')}[{column_id}]"


class Cells(NumberedColumns):
    """One row per cell: ``column_id`` and ``value``, which is null for an empty cell."""

    def mapped(self, value: str) -> Self:
        """The same cells with each value replaced by a SQL expression."""
        return replace(self, frame=self.frame.withColumn("value", expr(value)))

    def compact(self) -> Self:
        """The cells with long values replaced by digests, for jobs that only compare values."""
        return self.mapped(comparison_key("value"))

    def filled(self) -> Self:
        """The cells that have a value."""
        return replace(self, frame=self.frame.where("value IS NOT NULL"))


@dataclass(frozen=True)
class TextTables:
    """``records`` has ``table_no``, an index into ``headers``, and ``fields``, an array of text.

    A record may have fewer or more fields than its header, and further columns that say where it
    came from. With ``empty_is_null``, as in CSV, an empty field has no value.
    """

    headers: Sequence[Header]
    records: DataFrame
    empty_is_null: bool = False

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> Self:
        """Any collection of named, typed tables."""
        headers, records = [], []
        for table_no, (name, table) in enumerate(tables.items()):
            fields = ", ".join(
                as_text(identifier(field.name), field.dataType)
                for field in table.schema
            )
            headers.append(Header(name, table.columns))
            # The generator has the array built once per record, not once for each cell taken from it.
            records.append(
                table.selectExpr(
                    f"{table_no} AS table_no",
                    f"explode(array(array({fields}))) AS fields",
                )
            )
        return cls(headers, union_all(records))

    def where(self, condition: str) -> Self:
        """The same tables with only some records."""
        return replace(self, records=self.records.where(condition))

    def value_of(self, field: str) -> str:
        """SQL for the value that an element of ``fields`` stands for."""
        return f"IF({field} != '', {field}, NULL)" if self.empty_is_null else field

    def compact(self) -> Self:
        """Just the records' values, with long ones replaced by digests, for jobs that only compare them."""
        keys = f"transform(fields, field -> {comparison_key(self.value_of('field'))}) AS fields"
        return replace(self, records=self.records.selectExpr("table_no", keys))

    def column_names(self, qualified: bool = True) -> list[str]:
        """All column names in code point order; a column's number is its place in this list."""
        return sorted(
            {name for header in self.headers for name in header.names(qualified)}
        )

    def cells(self, *carried: str, qualified: bool = True) -> Cells:
        """Unpivot the records. Without ``qualified``, same-named columns of different tables are one."""
        names = self.column_names(qualified)
        number = {name: column_id for column_id, name in enumerate(names)}
        layouts = [
            [number[name] for name in header.names(qualified)]
            for header in self.headers
        ]
        layout = f"{constant(layouts, 'ARRAY<ARRAY<INT>>')}[table_no]"
        placed = self.records.selectExpr(
            "*", f"posexplode({layout}) AS (place, column_id)"
        )
        return Cells(
            placed.selectExpr(
                "column_id", f"{self.value_of('get(fields, place)')} AS value", *carried
            ),
            names,
        )

    def origin_of(self, column_id: str) -> str:
        """SQL for where a qualified column lies: a struct of table_no, table_name, place, column_name."""
        origins = {
            name: {
                "table_no": table_no,
                "table_name": header.table,
                "place": place,
                "column_name": column,
            }
            for table_no, header in enumerate(self.headers)
            for place, (name, column) in enumerate(zip(header.names(), header.columns))
        }
        origin_type = (
            "STRUCT<table_no: INT, table_name: STRING, place: INT, column_name: STRING>"
        )
        return f"{constant([origins[name] for name in sorted(origins)], f'ARRAY<{origin_type}>')}[{column_id}]"

    def foreign_keys(self) -> list[ForeignKey]:
        """The distinct declared foreign keys whose two columns exist."""
        known = set(self.column_names())
        declared = {key for header in self.headers for key in header.foreign_keys or ()}
        return sorted(key for key in declared if known.issuperset(key))
