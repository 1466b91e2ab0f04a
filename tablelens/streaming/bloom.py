"""Bloom filter deduplication and membership checks for streams of serialized bit sets."""

from pyspark.sql import DataFrame, SparkSession

from tablelens.operators.bloom import BloomFilters, BloomSpec, bit_set_elements
from tablelens.relational import aggregate
from tablelens.sources.stores import AppendTable, KeyedTable
from tablelens.sources.tables import SCHEMAS
from tablelens.sources.workspace import run_concurrently, materialize
from tablelens.streaming.job import StreamJob, advance_state


class BloomDeduplicator(StreamJob):
    """Deduplicates a stream by ``filter_id`` and bucket, appending the first element per key to ``passed``.

    Streaming deduplication has no map-side combine. To avoid skew from heavily duplicated keys, rows
    are first deduplicated on a key salted with ``n_lanes`` values. The state stores only keys, at most
    ``n_lanes + 1`` per filter bit.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: BloomSpec = BloomSpec(),
        n_lanes: int = 64,
    ):
        super().__init__(spark, folder)
        self.spec = spec
        self.n_lanes = n_lanes
        self.passed = AppendTable(
            spark, f"{folder}/passed", f"{SCHEMAS['set_blobs']}, bucket BIGINT"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        elements = bit_set_elements(stream_df).selectExpr(
            *stream_df.columns,
            f"{self.spec.bucket('fingerprint')} AS bucket",
            f"pmod(hash(blob_id), {self.n_lanes}) AS lane",
        )
        return elements.dropDuplicates(["filter_id", "bucket", "lane"]).dropDuplicates(
            ["filter_id", "bucket"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.passed.append(batch_id, batch_df):
            advance_state(batch_df)


class BloomProber(StreamJob):
    """Probes static filters, appending misses to ``new_elements`` and tracking hit and miss totals in ``counts``."""

    def __init__(self, spark: SparkSession, folder: str, filters: BloomFilters):
        super().__init__(spark, folder)
        self.filters = filters
        self.new_elements = AppendTable(
            spark, f"{folder}/new_elements", SCHEMAS["set_blobs"]
        )
        self.counts = KeyedTable(
            spark,
            f"{folder}/counts",
            "filter_id BIGINT, n_hits BIGINT, n_misses BIGINT",
            ["filter_id"],
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        probed = materialize(
            self.filters.probe(bit_set_elements(batch_df), "fingerprint").select(
                *batch_df.columns, "might_contain"
            )
        )
        prev_counts = self.counts.read(before=batch_id).join(
            probed.select("filter_id").distinct(), "filter_id", "left_semi"
        )
        all_counts = prev_counts.union(
            probed.selectExpr(
                "filter_id", "bigint(might_contain)", "bigint(NOT might_contain)"
            )
        )
        totals = aggregate(
            all_counts,
            ["filter_id"],
            "sum(n_hits) AS n_hits",
            "sum(n_misses) AS n_misses",
        )
        run_concurrently(
            self.spark,
            lambda: self.new_elements.append(
                batch_id, probed.where("NOT might_contain")
            ),
            lambda: self.counts.upsert(batch_id, totals),
        )
