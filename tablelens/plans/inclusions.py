"""Jobs that discover inclusion dependencies (INDs) between columns."""

from pyspark.sql import DataFrame, SparkSession

from tablelens.functions.sql import earlier_than
from tablelens.operators import inclusion, overlap, profiling
from tablelens.operators.inclusion_index import InclusionIndex
from tablelens.operators.nary import nary_inclusions
from tablelens.plans import DEFAULT_CUTOFF
from tablelens.plans.inputs import export_tables, write_export_folder
from tablelens.sources.csv_folder import read_csv_folder
from tablelens.sources.tables import read_tables
from tablelens.sources.text_tables import TextTables
from tablelens.sources.workspace import new_folder_path, write_table

WAREHOUSE_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
)
TEXT_TABLES = ("documents", "labels", "benchmark", "pages", "conversations")


def report_folder(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    qualified: bool = False,
    in_parts: bool = False,
) -> DataFrame:
    """Find all INDs in a folder of CSV files and write them as a table and as a sorted text report."""
    out_dir = out_dir or new_folder_path(spark, "folder-report")
    attr_sets = inclusion.attribute_sets(
        read_csv_folder(spark, folder, in_parts).cells(qualified=qualified)
    )
    report = write_table(
        inclusion.inclusion_report(inclusion.inclusions(attr_sets)),
        f"{out_dir}/inclusions",
    )
    report.orderBy("dependent").select("report_line").write.text(f"{out_dir}/report")
    return report


def ind_folder_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the export as CSV files and report its INDs, treating columns with the same name as one."""
    out_dir = out_dir or new_folder_path(spark, "folder-report")
    return report_folder(
        spark,
        write_export_folder(spark, data_dir, f"{out_dir}/folder"),
        out_dir,
        in_parts=True,
    )


def ind_warehouse_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find and write all INDs among the columns of the seven typed warehouse tables."""
    inds = inclusion.discover_inclusions(
        read_tables(spark, data_dir, WAREHOUSE_TABLES, spread=True)
    )
    return write_table(inds, out_dir or new_folder_path(spark, "warehouse-inclusions"))


def ind_same_name_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find INDs among the text tables, both by table-qualified column name and with same-named columns merged."""
    tables = TextTables.of(read_tables(spark, data_dir, TEXT_TABLES))
    attr_sets = inclusion.attribute_sets(tables.cells())
    bare_names = {
        name: bare
        for header in tables.headers
        for name, bare in zip(header.names(), header.columns)
    }
    qualified_inds = inclusion.inclusions(attr_sets).selectExpr(
        "'qualified' AS naming", "*"
    )
    return qualified_inds.union(
        inclusion.inclusions(attr_sets.pooled(bare_names)).selectExpr(
            "'bare' AS naming", "*"
        )
    )


def attribute_sets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the distinct value count of each attribute set in the export; all INDs can be derived from these sets."""
    summary = _build_export_attribute_sets(spark, data_dir).named()
    return write_table(
        summary, out_dir or new_folder_path(spark, "attribute-sets")
    ).selectExpr(
        "array_join(column_names, ', ') AS column_names",
        "size(column_names) AS n_columns",
        "n_values",
    )


def inclusion_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's distinct values by the other columns that contain them, to show why an IND fails."""
    candidate_lists = inclusion.inclusion_lists(
        _build_export_attribute_sets(spark, data_dir)
    )
    return candidate_lists.selectExpr(
        "dependent", "array_join(candidates, ', ') AS candidates", "n_values"
    )


def ind_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each non-empty column in the export, list the other columns that contain all of its values."""
    return inclusion.including_columns(
        _build_export_attribute_sets(spark, data_dir)
    ).selectExpr(
        "dependent",
        "size(referenced) AS n_referenced",
        "array_join(referenced, ', ') AS referenced",
    )


def ind_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partial INDs that hold for at least 90% of the dependent column's distinct values."""
    return overlap.find_partial_inclusions(export_tables(spark, data_dir).cells())


def ind_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that violate partial INDs, with the earliest ingestion time of each."""
    return overlap.find_violations(
        export_tables(spark, data_dir).cells("landed_at"),
        "min(landed_at) AS first_landed_at",
    )


def ind_after_normalizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find INDs after normalizing padding, letter case and number formats, which can prevent exact matches."""
    return inclusion.inclusions_after_normalizing(
        export_tables(spark, data_dir).cells()
    )


def ind_minimal_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a minimal cover of the export's INDs: group equivalent columns and drop transitive dependencies."""
    return inclusion.minimal_cover(
        inclusion.inclusions(_build_export_attribute_sets(spark, data_dir))
    )


def ind_nary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find n-ary INDs (two or more columns), which are candidates for composite foreign keys."""
    return nary_inclusions(export_tables(spark, data_dir))


def ind_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Index the lines ingested before the cutoff, merge in the rest and classify each IND as kept, broken or new."""
    tables = export_tables(spark, data_dir)
    index = InclusionIndex(spark, out_dir or new_folder_path(spark, "inclusion-index"))
    before_cutoff = earlier_than("landed_at", cutoff)
    index.merge(1, tables.where(before_cutoff).cells())
    index.merge(2, tables.where(f"NOT {before_cutoff}").cells())
    return index.compare(1, 2)


def ind_bloom_candidates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one Bloom filter per column and use the filters to find candidate INDs, with no false negatives."""
    tables = export_tables(spark, data_dir)
    filters = profiling.column_filters(tables).write(
        out_dir or new_folder_path(spark, "column-filters")
    )
    return profiling.find_candidate_inclusions(filters)


def _build_export_attribute_sets(
    spark: SparkSession, data_dir: str
) -> inclusion.AttributeSets:
    return inclusion.attribute_sets(export_tables(spark, data_dir).cells())
