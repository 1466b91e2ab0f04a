"""Tests for the command-line interface."""

from tablelens.cli import main
from tablelens.plans.catalog import JOBS
from tests.odd_tables import digest
from tests.support import to_multiset, sql


def test_jobs_command_lists_all_jobs(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_inclusions(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text("ID\n1\n")
    (tmp_path / "b.csv").write_text("ID\n1\n2\n")
    main(["inclusions", str(tmp_path), "--qualified"], spark)
    assert capsys.readouterr().out.splitlines()[0] == "a.ID < b.ID"


def test_recover(spark, tmp_path, capsys):
    # The password is synthetic test data.
    (tmp_path / "p.csv").write_text(f"4,someone,abc,3,{digest('cca')},{digest('ca')}\n")
    main(
        ["recover", str(tmp_path / "p.csv"), "--separator", ",", "--no-has-header"],
        spark,
    )
    assert capsys.readouterr().out.splitlines()[:2] == [
        "ID: 4 | Password: cca",
        "solved: 1",
    ]


def test_run(spark, odd_dir, tmp_path):
    main(["run", "bitmap_build", odd_dir, "--out", str(tmp_path)], spark)
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "set_id",
        "word_idx",
        "word",
    ]
    invalid_rows = to_multiset(
        sql(odd_dir, "FROM set_members WHERE pos IS NULL OR pos < 0")
    )
    assert (
        invalid_rows
        and to_multiset(spark.read.parquet(str(tmp_path / "tables/quarantine")))
        == invalid_rows
    )
