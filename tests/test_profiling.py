"""Tests for profiling estimates against exact counts, and key models against held-out declared keys."""

from graphlib import TopologicalSorter

import pytest

from tablelens.operators import key_classifier, profiling
from tablelens.operators.schema_proposal import propose_schema
from tablelens.plans import profiles
from tablelens.plans.inclusions_sql import EXPORT
from tablelens.plans.inputs import export_tables
from tablelens.plans.profiles_sql import COLUMN_OVERLAP, DECLARED_KEYS
from tablelens.sources.text_tables import TextTables
from tablelens.sources.workspace import materialize
from tests.support import to_multiset, sql


def test_distinct_estimates(spark, data_dir):
    exact = sql(
        data_dir,
        f"{EXPORT} SELECT name, n_cells, n_values FROM sizes WHERE n_values > 0 ORDER BY name",
    )
    expected = [
        (name, n_cells, pytest.approx(n_values, rel=0.05, abs=2))
        for name, n_cells, n_values in exact
    ]
    assert (
        sorted(to_multiset(profiles.column_distinct_approx(spark, data_dir)))
        == expected
    )


def test_similarity_estimates(spark, data_dir):
    exact = {(a, b): jaccard for a, b, *_, jaccard in sql(data_dir, COLUMN_OVERLAP)}
    estimates = {
        (a, b): estimate
        for a, b, estimate in profiles.column_similarity_approx(
            spark, data_dir
        ).collect()
    }

    assert {pair for pair, jaccard in exact.items() if jaccard >= 0.6} <= set(estimates)
    assert all(
        exact[pair] >= 0.4 and abs(estimate - exact[pair]) <= 0.1
        for pair, estimate in estimates.items()
    )


def test_estimates_are_accurate_when_cardinality_exceeds_sketch_size(spark):
    df = spark.range(200_000).selectExpr(
        "id AS a", "199999 - id AS b", "id + 40000 AS c", "id + 150000 AS d"
    )
    cells = TextTables.of({"t": df}).cells(qualified=False)
    duplicated_cells = TextTables.of({"t": df.union(df).repartition(5)}).cells(
        qualified=False
    )

    estimates = to_multiset(profiling.estimate_distinct(cells).drop("n_cells"))
    assert all(
        estimate == pytest.approx(200_000, rel=0.03) for _, estimate in estimates
    )
    assert estimates == to_multiset(
        profiling.estimate_distinct(duplicated_cells).drop("n_cells")
    )
    two_thirds = pytest.approx(2 / 3, abs=0.05)
    assert sorted(to_multiset(profiling.find_similar_columns(cells))) == [
        ("a", "b", 1),
        ("a", "c", two_thirds),
        ("b", "c", two_thirds),
    ]


def test_orphan_records_are_quarantined_with_their_key(spark, data_dir, tmp_path):
    profiles.foreign_key_validation(spark, data_dir, str(tmp_path))

    expected_query = f"""{DECLARED_KEYS}
        SELECT dependent, referenced, checked.value, line_id, line_text
        FROM checked JOIN cells ON name = dependent AND cells.value = checked.value JOIN export_lines USING (line_id)
        WHERE is_orphan"""
    assert to_multiset(spark.read.parquet(str(tmp_path / "quarantine"))) == to_multiset(
        sql(data_dir, expected_query)
    )


def test_classifier_scores_expected_candidates(spark, data_dir):
    expected_query = f"""{DECLARED_KEYS}
        SELECT dependent, referenced, if(declared_refs IS NULL, NULL,
            EXISTS (FROM declared d WHERE d.dependent = pairs.dependent AND d.referenced = pairs.referenced))
        FROM pairs JOIN export_tables t ON t.table_name = a.table_name
        WHERE b.n_values = b.n_records AND 10 * n_shared >= 9 * a.n_values"""
    scored = profiles.foreign_key_classifier(spark, data_dir).collect()

    assert to_multiset(row[:3] for row in scored) == to_multiset(
        sql(data_dir, expected_query)
    )
    assert all(0 <= row.score <= 1 for row in scored)


def test_classifier_ranks_held_out_keys_above_spurious_inclusions(spark, sample_dir):
    scored = profiles.foreign_key_classifier(spark, sample_dir).collect()
    positive_scores = [row.score for row in scored if row.declared]
    negative_scores = [row.score for row in scored if row.declared is False]

    u_statistic = sum(
        (a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores
    )
    assert u_statistic >= 0.9 * len(positive_scores) * len(negative_scores)


def test_held_out_scores_match_model_trained_without_the_table(spark, sample_dir):
    candidates = materialize(
        key_classifier.labelled_candidates(export_tables(spark, sample_dir))
    )
    held_out_table = candidates.where("declared").first().table_name
    is_held_out = candidates.table_name == held_out_table

    expected = to_multiset(
        key_classifier.score(
            candidates.where(is_held_out),
            key_classifier.train(candidates.where(~is_held_out)),
        )
    )
    assert expected and expected <= to_multiset(
        key_classifier.score_held_out(candidates, key_classifier.train(candidates))
    )


def test_model_generalizes_to_unseen_tables(spark, sample_dir):
    scored = profiles.warehouse_key_scores(spark, sample_dir).orderBy("score").collect()
    best_matches = {row.dependent: row.referenced for row in scored if row.score > 0.5}

    assert best_matches.items() >= {
        ("nation.n_regionkey", "region.r_regionkey"),
        ("customer.c_nationkey", "nation.n_nationkey"),
        ("supplier.s_nationkey", "nation.n_nationkey"),
        ("orders.o_custkey", "customer.c_custkey"),
        ("lineitem.l_orderkey", "orders.o_orderkey"),
        ("lineitem.l_partkey", "part.p_partkey"),
        ("lineitem.l_suppkey", "supplier.s_suppkey"),
    }


def test_proposal_is_consistent(spark, data_dir):
    proposal = profiles.schema_proposal(spark, data_dir).collect()
    headers = dict(
        sql(data_dir, f"{EXPORT} SELECT table_name, header FROM export_tables")
    )
    records = sql(data_dir, f"{EXPORT} SELECT DISTINCT table_name, fields FROM records")
    primary_keys = {
        row.table_name: row.column_names
        for row in proposal
        if row.kind == "primary_key"
    }
    foreign_keys = [row for row in proposal if row.kind == "foreign_key"]

    assert sorted(
        row.table_name for row in proposal if row.kind != "foreign_key"
    ) == sorted(headers)
    for row in (row for row in proposal if row.kind == "primary_key"):
        table_records = [
            dict(zip(headers[name], fields))
            for name, fields in records
            if name == row.table_name
        ]
        keys = {
            tuple(map(record.get, row.column_names.split(", ")))
            for record in table_records
        }
        assert row.confidence == sum(None not in key for key in keys) / len(
            table_records
        )
    assert set(primary_keys) == {name for name, _ in records}
    assert all(
        primary_keys[row.referenced_table] == row.referenced_columns
        for row in foreign_keys
    )
    fk_graph = {
        (row.table_name, row.column_names): [
            (row.referenced_table, row.referenced_columns)
        ]
        for row in foreign_keys
    }
    assert len(fk_graph) == len(foreign_keys)
    TopologicalSorter(fk_graph).prepare()


def test_proposal_infers_declared_keys_from_data(spark, sample_dir):
    tables = export_tables(spark, sample_dir)
    documented_tables = {
        header.table for header in tables.headers if header.foreign_keys is not None
    }
    proposal = profiles.schema_proposal(spark, sample_dir).collect()
    proposed = {
        (
            f"{row.table_name}.{row.column_names}",
            f"{row.referenced_table}.{row.referenced_columns}",
        )
        for row in proposal
        if row.kind == "foreign_key"
        and row.table_name in documented_tables
        and "," not in row.column_names
    }

    true_positives = proposed & set(tables.foreign_keys())
    assert len(true_positives) >= 0.85 * len(proposed) and len(
        true_positives
    ) >= 0.85 * len(tables.foreign_keys())
    assert all(row.confidence >= 0.95 for row in proposal if row.kind == "primary_key")


def test_proposed_composite_foreign_keys_match_on_tuples_and_are_unidirectional(spark):
    items = spark.range(200).selectExpr(
        "id div 2 AS order_no", "id % 2 + id div 2 % 2 AS line"
    )
    notes = items.selectExpr(
        "concat('n', order_no, '-', line) AS id", "line AS item_line", "order_no"
    )
    mismatched = notes.selectExpr(
        "concat('m', id) AS id", "2 - item_line AS line", "order_no"
    )
    tables = TextTables.of(
        {"copy": items, "items": items, "notes": notes, "mismatched": mismatched}
    )

    foreign_keys = propose_schema(tables).where("kind = 'foreign_key'").drop("kind")
    assert to_multiset(foreign_keys) == to_multiset(
        [
            ("copy", "order_no, line", 1.0, "items", "order_no, line"),
            ("notes", "order_no, item_line", 1.0, "items", "order_no, line"),
        ]
    )
