"""Tests for tables persisted across loads and for the shared workspace folder."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from tablelens.plans.catalog import JOBS
from tablelens.sources import files, workspace
from tablelens.sources.stores import AppendTable, KeyedTable, SnapshotTable
from tests.support import to_multiset, fails_once, make_dataframe


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "a [b]"), "id BIGINT")
    assert table.read().isEmpty()
    assert table.append(1, spark.range(2))
    with fails_once(files, "publish"):
        table.append(3, spark.range(50))
    assert table.append(3, spark.range(2, 3))
    assert not table.append(1, spark.range(9))

    assert to_multiset(table.read()) == to_multiset(zip(range(3)))
    assert to_multiset(table.read(before=3)) == to_multiset(zip(range(2)))


def test_snapshot_table_deletes_only_its_own_old_versions(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "id BIGINT").replace(0, spark.range(0))
    table = SnapshotTable(spark, str(tmp_path), "id BIGINT")
    for load_id in (1, 2, 3, 4, 4, 1):
        table.replace(load_id, spark.range(load_id))

    assert (table.read().count(), table.read(before=4).count()) == (4, 3)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "load=0",
        "load=3",
        "load=4",
    ]


def test_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "value STRING, key INT", ["key"], max_changes=2
    )
    loads = [
        {1: "a", 2: "b"},
        {1: None, 3: "c"},
        {1: "d", 3: None},
        {2: None},
        {},
        {2: "e", 9: None},
    ]
    expected = {}
    for load_id, changes in enumerate(loads):
        changes_df = make_dataframe(spark, changes.items(), "key INT, value STRING")
        assert table.upsert(load_id, changes_df, delete_when="value IS NULL")
        assert not table.upsert(load_id, changes_df) and not table.upsert(0, changes_df)

        assert to_multiset(
            table.read(before=load_id).select("key", "value")
        ) == to_multiset(expected.items())
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert to_multiset(table.read().select("key", "value")) == to_multiset(
            expected.items()
        )

    assert sorted(path.name for path in tmp_path.glob("*/load=*")) == [
        "load=3",
        "load=4",
        "load=5",
    ]


@pytest.mark.parametrize(
    "name",
    [
        "bitmap_apply_changes",
        "bloom_merge",
        "hint_table_reuse",
        "ind_incremental",
        "puzzle_recovery_resume",
        "puzzle_upsert",
        "reassemble_incremental",
    ],
)
def test_incremental_job_is_idempotent(spark, odd_dir, tmp_path, name):
    first_result = to_multiset(JOBS[name](spark, odd_dir, str(tmp_path)))
    written_paths = set(tmp_path.rglob("*"))

    assert to_multiset(JOBS[name](spark, odd_dir, str(tmp_path))) == first_result
    assert set(tmp_path.rglob("*")) == written_paths


def test_existing_output_is_never_overwritten(spark, tmp_path):
    (tmp_path / "precious").write_text("keep me")
    with pytest.raises(AnalysisException, match="already exists"):
        workspace.write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious").exists()


def test_only_temporary_tables_are_deleted_on_exit(spark):
    def get_first_data_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    retained_file = get_first_data_file(workspace.materialize(spark.range(1)))
    with workspace.temporary_tables(spark):
        (temp_file,) = workspace.run_concurrently(
            spark, lambda: get_first_data_file(workspace.materialize(spark.range(1)))
        )
        assert temp_file.exists() and temp_file.is_relative_to(
            urlparse(workspace.shared_folder(spark)).path
        )
    assert retained_file.exists() and not temp_file.exists()


def test_cluster_requires_shared_folder():
    mock_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(mock_session)

    mock_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert workspace.new_folder_path(mock_session, "job").startswith(
        "hdfs:///shared/job-"
    )
