"""Jobs that profile the export's columns and discover key relationships."""

from pyspark.sql import DataFrame, SparkSession

from tablelens.operators import (
    dependencies,
    foreign_keys,
    key_classifier,
    overlap,
    profiling,
)
from tablelens.operators.inclusion import attribute_sets
from tablelens.operators.schema_proposal import propose_schema
from tablelens.plans.inclusions import WAREHOUSE_TABLES
from tablelens.plans.inputs import export_tables
from tablelens.sources.tables import read_tables
from tablelens.sources.text_tables import TextTables
from tablelens.sources.workspace import materialize, new_folder_path, write_table


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column for nulls, distinct values, uniqueness and its most frequent value."""
    return profiling.profile_columns(export_tables(spark, data_dir).cells())


def column_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values shared by each pair of columns to find candidate join keys."""
    return overlap.compute_overlaps(
        attribute_sets(export_tables(spark, data_dir).cells())
    )


def column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster columns into domains by direct or transitive value overlap."""
    return overlap.find_domains(attribute_sets(export_tables(spark, data_dir).cells()))


def column_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count without shuffling the values."""
    return profiling.estimate_distinct(export_tables(spark, data_dir).cells())


def column_similarity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns with similar value sets using one fixed-size sketch per column."""
    return profiling.find_similar_columns(export_tables(spark, data_dir).cells())


def foreign_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank inclusion dependencies that reference a unique column by their coverage of its values."""
    return foreign_keys.rank_candidates(export_tables(spark, data_dir).cells())


def foreign_key_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the declared foreign keys and quarantine each orphan record with the constraint it violates."""
    validation = foreign_keys.validate(
        export_tables(spark, data_dir), "line_id", "line_text"
    )
    write_table(
        validation.orphans,
        f"{out_dir or new_folder_path(spark, 'key-validation')}/quarantine",
    )
    return validation.summary


def foreign_key_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a classifier on the declared foreign keys, save it, and score each candidate with its table held out."""
    candidates = materialize(
        key_classifier.labelled_candidates(export_tables(spark, data_dir))
    )
    model = write_table(
        key_classifier.train(candidates), out_dir or new_folder_path(spark, "key-model")
    )
    return key_classifier.score_held_out(candidates, model)


def warehouse_key_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the candidate foreign keys of the typed warehouse tables with a model trained on the export."""
    model = key_classifier.train(
        key_classifier.labelled_candidates(export_tables(spark, data_dir))
    )
    warehouse = TextTables.of(
        read_tables(spark, data_dir, WAREHOUSE_TABLES, spread=True)
    )
    return key_classifier.score(
        key_classifier.labelled_candidates(warehouse), model
    ).drop("declared")


def table_join_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest join paths between tables over discovered foreign keys."""
    return foreign_keys.join_paths(export_tables(spark, data_dir))


def schema_proposal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a primary key per table and a consistent set of foreign keys, using only the data and names."""
    return propose_schema(export_tables(spark, data_dir))


def functional_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover functional dependencies in each table to identify redundancy."""
    return dependencies.functional_dependencies(export_tables(spark, data_dir))


def minimal_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each table's candidate keys: the minimal unique column sets that foreign keys can reference."""
    return dependencies.minimal_keys(export_tables(spark, data_dir))
