"""Streaming jobs that incrementally update bitmap tables."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablelens.operators import bitmaps
from tablelens.operators.bitmap_changes import (
    EDIT_SCHEMA,
    compute_changed_words,
    validate_changes,
    mark_overridden,
    to_edits,
)
from tablelens.relational import aggregate, lookup_join
from tablelens.sources.stores import AppendTable, KeyedTable
from tablelens.sources.tables import SCHEMAS
from tablelens.sources.workspace import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
)
from tablelens.streaming.job import StreamJob, advance_state

_SET_KEY = ["set_id"]
_WORD_SCHEMA = "set_id BIGINT, word_idx BIGINT, word BIGINT"


class BitmapBuilder(StreamJob):
    """Packs ``(set_id, pos)`` events into bitmap ``words``. Each batch upserts only the affected words."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.words = KeyedTable(
            spark, f"{folder}/bitmaps", _WORD_SCHEMA, [*_SET_KEY, "word_idx"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return bitmaps.build(stream_df, _SET_KEY)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.words.upsert(batch_id, batch_df):
            advance_state(batch_df)

    def member_counts(self) -> DataFrame:
        """Return the current cardinality of each set."""
        return bitmaps.cardinalities(self.words.read(), _SET_KEY)


class BitmapUpdater(StreamJob):
    """Applies a change stream to ``words``, tolerating late and duplicate events. Sets in ``sizes`` start empty.

    To apply late changes in the correct order, changes that are still in effect are stored per segment in
    ``log``, and overridden changes are deleted. Both tables are hash-partitioned by set into ``n_buckets``,
    which must not change after the first run. Each batch reads only the buckets containing its sets and
    replays only the affected segments.
    """

    def __init__(
        self, spark: SparkSession, folder: str, sizes: DataFrame, n_buckets: int = 8
    ):
        super().__init__(spark, folder)
        self.sizes = sizes
        self._bucket = f"pmod(hash(set_id), {n_buckets}) AS bucket"
        self.words = self._bucketed("bitmaps", _WORD_SCHEMA, "word_idx")
        self.log = self._bucketed(
            "log", f"set_id BIGINT, {EDIT_SCHEMA}", "segment", "turn"
        )
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", f"{SCHEMAS['set_changes']}, problem STRING"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        validated = validate_changes(batch_df, self.sizes, _SET_KEY)
        edits = to_edits(validated.where("problem IS NULL"), _SET_KEY).selectExpr(
            "*", self._bucket
        )
        new_edits, buckets_json = materialize_with_metrics(
            edits, "to_json(collect_set(bucket))"
        )
        bucket_filter = col("bucket").isin(json.loads(buckets_json))

        logged = _flag_affected_rows(
            self.log.read(before=batch_id).where(bucket_filter), new_edits
        )
        logged = logged.where("is_touched OR op = 'clear_all'").selectExpr(
            *new_edits.columns, "true AS is_logged"
        )
        all_edits = logged.union(new_edits.selectExpr("*", "false"))
        history = materialize(
            mark_overridden(
                aggregate(all_edits, new_edits.columns, "max(is_logged) AS is_logged"),
                _SET_KEY,
            )
        )

        words = (
            self.words.read(before=batch_id)
            .where(bucket_filter)
            .selectExpr("*", f"{bitmaps.SEGMENT_OF_WORD} AS segment")
        )
        affected_words = _flag_affected_rows(words, new_edits).where("is_touched")
        changed_words = compute_changed_words(
            affected_words,
            history.where("NOT is_overridden"),
            _SET_KEY,
            from_empty=True,
        )
        run_concurrently(
            self.spark,
            lambda: self.words.upsert(
                batch_id,
                changed_words.selectExpr("*", self._bucket),
                delete_when="word = 0",
            ),
            lambda: self.log.upsert(
                batch_id,
                history.where("is_logged = is_overridden"),
                delete_when="is_overridden",
            ),
            lambda: self.quarantine.append(
                batch_id, validated.where("problem IS NOT NULL")
            ),
        )

    def _bucketed(self, name: str, schema: str, *keys: str) -> KeyedTable:
        path = f"{self.folder}/{name}"
        return KeyedTable(
            self.spark,
            path,
            f"{schema}, bucket INT",
            [*_SET_KEY, *keys, "bucket"],
            partition_by="bucket",
        )


def _flag_affected_rows(df: DataFrame, edits: DataFrame) -> DataFrame:
    """Filter to the edited sets and flag rows in affected segments. ``clear_all`` affects every segment of a set."""
    edited_sets = aggregate(edits, _SET_KEY, "bool_or(op = 'clear_all') AS is_cleared")
    edited_segments = edits.selectExpr(
        *_SET_KEY, "segment", "true AS is_edited"
    ).distinct()
    joined = lookup_join(
        lookup_join(df, edited_sets, _SET_KEY),
        edited_segments,
        [*_SET_KEY, "segment"],
        "left",
    )
    return joined.selectExpr(
        *df.columns, "is_cleared OR is_edited IS NOT NULL AS is_touched"
    )
