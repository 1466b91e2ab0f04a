"""Streaming jobs match their batch results regardless of micro-batch boundaries or restarts."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tablelens.operators import keyspace, puzzle_stores
from tablelens.operators.reassembly import ARRIVAL, MESSAGE
from tablelens.plans import streams, streams_sql
from tablelens.plans.blooms_sql import ELEMENTS
from tablelens.plans.catalog import discover_jobs
from tablelens.sources import files
from tablelens.sources.line_files import scan_lines
from tablelens.sources.tables import SCHEMAS
from tablelens.streaming import replay
from tablelens.streaming.bitmaps import BitmapUpdater
from tablelens.streaming.foreign_keys import OrphanMonitor
from tablelens.streaming.messages import Reassembler
from tablelens.streaming.puzzles import PuzzleSolver
from tests.odd_tables import START, digest, frame
from tests.support import to_multiset, make_dataframe, sql

STREAM_JOBS = discover_jobs(streams)


class CheckedReassembler(Reassembler):
    """Checks after each batch that no attempt is stale and that only undelivered attempts have pending data."""

    def store(self, batch_df, load_id):
        super().store(batch_df, load_id)
        attempts = self.attempts.read().collect()
        assert max(row.last_at for row in attempts) - min(
            row.last_at for row in attempts
        ) <= timedelta(hours=1)
        pending_keys = set(to_multiset(self.pending.read().select(*MESSAGE)))
        assert pending_keys == {
            (row.receiver, row.message_id) for row in attempts if not row.delivered
        }


def assert_one_element_per_bucket(emitted_rows, data_dir):
    elements = set(
        sql(data_dir, f"{ELEMENTS} SELECT filter_id, bucket, blob_id FROM elements")
    )
    assert set(emitted_rows) <= elements
    assert to_multiset(row[:2] for row in emitted_rows.elements()) == to_multiset(
        {row[:2] for row in elements}
    )


@pytest.fixture(scope="module", params=["before", "after"])
def resumed(request, spark, odd_dir, tmp_path_factory):
    """Return a future per job, restarted after a failure just before or after one table commits the second batch."""
    root = tmp_path_factory.mktemp("streams")
    original_publish = files.publish
    failed_jobs = set()

    def publish_with_injected_failure(session, staging_path, target_path):
        job_name = target_path.removeprefix(f"{root}/").split("/")[0]
        if job_name in failed_jobs or not target_path.endswith("load=1"):
            return original_publish(session, staging_path, target_path)
        failed_jobs.add(job_name)
        if request.param == "after":
            original_publish(session, staging_path, target_path)
        raise OSError("stopped on purpose")

    def run_with_restart(name):
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            STREAM_JOBS[name](spark, odd_dir, f"{root}/{name}")
        return to_multiset(STREAM_JOBS[name](spark, odd_dir, f"{root}/{name}"))

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(files, "publish", publish_with_injected_failure)
        return {name: pool.submit(run_with_restart, name) for name in STREAM_JOBS}


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_failed_job_resumes_without_data_loss_or_duplicates(resumed, odd_dir, name):
    if name == "stream_first_seen":
        assert_one_element_per_bucket(resumed[name].result(), odd_dir)
    else:
        assert resumed[name].result() == to_multiset(
            sql(odd_dir, getattr(streams_sql, name.upper()))
        )


def test_first_seen_emits_one_element_per_bucket(spark, sample_dir):
    assert_one_element_per_bucket(
        to_multiset(streams.stream_first_seen(spark, sample_dir)), sample_dir
    )


def test_reassembly_ignores_batch_boundaries_and_evicts_expired_state(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(replay, "MIN_BATCHES", 8)
    job = CheckedReassembler(spark, str(tmp_path))
    replay.replay(job, odd_dir, "frames", ARRIVAL)

    assert len(job.inbox.loads()) == 8
    assert to_multiset(job.dead_letters.read()) == to_multiset(
        sql(odd_dir, streams_sql.STREAM_EXPIRED_MESSAGES)
    )
    assert to_multiset(
        streams.stream_reassemble(spark, odd_dir, str(tmp_path))
    ) == to_multiset(sql(odd_dir, streams_sql.STREAM_REASSEMBLE))
    assert sorted(path.name for path in (tmp_path / "pending").iterdir()) == [
        "load=6",
        "load=7",
    ]


def test_out_of_order_frame_completes_active_attempt(spark, tmp_path):
    job = Reassembler(spark, str(tmp_path))
    for load_id, arrival_minutes in enumerate(
        [{0: 0, 2: 55, 3: 110, 4: 165}, {1: 70, 5: 200}]
    ):
        rows = [
            (
                n,
                None,
                "r",
                None,
                START + timedelta(minutes=minute),
                frame(1, 6, n, b"%d" % n),
            )
            for n, minute in arrival_minutes.items()
        ]
        job.store(make_dataframe(spark, rows, SCHEMAS["frames"]), load_id)

    assert to_multiset(job.inbox.read().select("payload")) == to_multiset(
        [(b"012345",)]
    )
    assert job.dead_letters.read().isEmpty()


def test_buffered_chunks_are_written_once_and_deleted_on_delivery(spark, tmp_path):
    job = Reassembler(spark, str(tmp_path))
    buffer_snapshots = []
    for load_id, chunk in enumerate(
        [(1, 2, 0, b"a"), (2, 2, 0, b"b"), (1, 2, 1, b"c")]
    ):
        job.store(
            make_dataframe(
                spark,
                [(load_id, None, "r", None, START, frame(*chunk))],
                SCHEMAS["frames"],
            ),
            load_id,
        )
        buffer_snapshots.append(
            to_multiset(job.held.read_loads(job.held.loads()).select("load", "data"))
        )

    assert buffer_snapshots == [
        to_multiset([(0, b"a")]),
        to_multiset([(0, b"a"), (1, b"b")]),
        to_multiset([(1, b"b")]),
    ]
    assert to_multiset(job.inbox.read().select("payload")) == to_multiset([(b"ac",)])


def test_batch_size_is_capped_for_large_inputs(spark):
    assert (
        replay.batch_bytes(spark, 10**14)
        == spark.sparkContext.defaultParallelism * replay.MAX_FILE_BYTES
    )


def test_known_alphabet_is_not_rehashed(spark, tmp_path, monkeypatch):
    job = PuzzleSolver(spark, str(tmp_path / "job"))
    for load_id, alphabet in enumerate(["abc", "cba"]):
        # The plaintexts are synthetic; the second puzzle's hint excludes a letter required by its solution.
        (tmp_path / f"{load_id}.csv").write_text(
            f'head\n{load_id};"A\nB";{alphabet};1;{digest("ac"[load_id])};{digest("ab")}'
        )
        job.store(
            scan_lines(spark.read, str(tmp_path / f"{load_id}.csv"), job.dialect),
            load_id,
        )
        for module in (keyspace, puzzle_stores):
            monkeypatch.setattr(module, "hint_space", None)

    assert to_multiset(job.results.read()) == to_multiset(
        [(0, "solved", "a"), (1, "not_found", None)]
    )


def test_batch_reads_only_affected_buckets_of_compacted_log(spark, tmp_path):
    job = BitmapUpdater(
        spark,
        str(tmp_path),
        make_dataframe(spark, [(1, 1), (2, 1)], "set_id BIGINT, n_words BIGINT"),
        1000,
    )

    def store_changes(load_id, *changes):
        rows = [
            (change_id, set_id, op, pos, None, START)
            for change_id, set_id, op, pos in changes
        ]
        job.store(make_dataframe(spark, rows, SCHEMAS["set_changes"]), load_id)

    store_changes(0, (1, 1, "flip", 0), (2, 1, "flip", 1), (3, 2, "set", 5))
    other_bucket = job.log.read().where("set_id = 2").first().bucket
    # The other set's files are deliberately corrupted, so that reading them would fail.
    for path in tmp_path.rglob(f"bucket={other_bucket}/*.parquet"):
        path.write_bytes(b"no Parquet file")
    store_changes(1, (5, 1, "clear", 0), (4, 1, "set", 0), (6, 1, "set", 2))

    assert to_multiset(
        job.log.read().where(f"bucket != {other_bucket}").select("turn.change_id")
    ) == to_multiset([(2,), (5,), (6,)])
    assert to_multiset(
        job.words.read().where(f"bucket != {other_bucket}").select("word")
    ) == to_multiset([(0b110,)])


def test_orphan_counts_are_updated_after_each_batch(spark, tmp_path):
    catalog = [
        (1, "child.csv", "P", [("P", "parent", "ID")]),
        (2, "parent.csv", "ID", None),
    ]

    def ingest_and_count_orphans(*lines):
        lines_df = make_dataframe(
            spark,
            [(0, file_id, text, START) for file_id, text in lines],
            SCHEMAS["export_lines"],
        )
        lines_df.write.mode("append").parquet(str(tmp_path / "lines"))
        job = OrphanMonitor(
            spark,
            str(tmp_path / "job"),
            make_dataframe(spark, catalog, SCHEMAS["export_files"]),
        )
        job.drain(
            spark.readStream.schema(lines_df.schema).parquet(str(tmp_path / "lines"))
        )
        return dict(job.orphans.read().select("orphan_value", "n_cells").collect())

    assert ingest_and_count_orphans((1, "a"), (1, "b"), (2, "c")) == {"a": 1, "b": 1}
    assert ingest_and_count_orphans((2, "a"), (1, "b"), (1, "c")) == {"b": 2}
    assert ingest_and_count_orphans((1, "a"), (2, "b")) == {}
