"""Jobs that build, merge, probe and serialize Bloom filters."""

from pyspark.sql import DataFrame, SparkSession

from tablelens.functions.bits import WORD_BITS
from tablelens.functions.sql import earlier_than, literal
from tablelens.operators import bitmap_exchange, bitmaps, bloom, chunks
from tablelens.operators.bloom import (
    DEFAULT_NUM_BITS,
    BloomFilters,
    BloomSpec,
    MergedFilters,
)
from tablelens.plans import DEFAULT_CUTOFF
from tablelens.plans.inputs import read_bloom_elements
from tablelens.plans.messages import FRAME_SUMMARY
from tablelens.relational import aggregate, lookup_join
from tablelens.sources.stores import AppendTable
from tablelens.sources.tables import literal_table, read_table, read_tables
from tablelens.sources.workspace import (
    materialize,
    materialize_with_metrics,
    new_folder_path,
    write_table,
    write_tables,
)

AUDITED_SIZES = (4_096, 65_536, 1_048_576, DEFAULT_NUM_BITS)

_SHARD = ("filter_id", "shard_no")


def bloom_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one Bloom filter per filter id and shard from the input bitsets, and quarantine invalid blobs."""
    output_tables = write_tables(
        out_dir or new_folder_path(spark, "shard-filters"),
        filters=BloomFilters.build(
            read_bloom_elements(spark, data_dir), "fingerprint", BloomSpec(), _SHARD
        ).to_table(),
        quarantine=bitmap_exchange.invalid_blobs(
            read_table(spark, data_dir, "set_blobs")
        ),
    )
    return output_tables["filters"].select(*_SHARD, "word_idx", "word")


def bloom_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Write per-shard filters in two incremental loads and merge them into one stored filter per filter id."""
    out_dir = out_dir or new_folder_path(spark, "merged-filters")
    elements = read_bloom_elements(spark, data_dir)
    before_cutoff = earlier_than("offered_at", cutoff)
    partial_filters = AppendTable(
        spark, f"{out_dir}/partial", f"shard_no INT, {MergedFilters.SCHEMA}"
    )
    merged_filters = MergedFilters(spark, f"{out_dir}/merged")
    for load_id, condition in enumerate(
        (before_cutoff, f"NOT {before_cutoff}"), start=1
    ):
        shard_filters = BloomFilters.build(
            elements.where(condition), "fingerprint", BloomSpec(), _SHARD
        )
        partial_filters.append(load_id, shard_filters.to_table())
        merged_filters.merge(load_id, partial_filters.read_loads([load_id]))
    return merged_filters.table.read().select("filter_id", "word_idx", "word")


def bloom_probe(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Probe filters of pre-cutoff elements with the rest, adding exact membership to identify false positives."""
    elements = materialize(
        read_bloom_elements(spark, data_dir).select(
            "blob_id", "filter_id", "offered_at", "fingerprint", "identity"
        )
    )
    before_cutoff = earlier_than("offered_at", cutoff)
    filters = BloomFilters.build(
        elements.where(before_cutoff), "fingerprint", BloomSpec(), ["filter_id"]
    )
    added = (
        elements.where(before_cutoff)
        .selectExpr("filter_id", "identity", "true AS was_added")
        .distinct()
    )
    probed = filters.probe(elements.where(f"NOT {before_cutoff}"), "fingerprint")
    return lookup_join(probed, added, ["filter_id", "identity"], "left").selectExpr(
        "blob_id", "might_contain", "was_added IS NOT NULL AS truly_contains"
    )


def bloom_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the first element in each filter bucket as new, for approximate deduplication in fixed space."""
    elements = read_bloom_elements(spark, data_dir).select(
        "blob_id", "filter_id", "offered_at", "fingerprint"
    )
    flagged = bloom.flag_first_seen(
        elements, "fingerprint", BloomSpec(), ["filter_id"], ["offered_at", "blob_id"]
    )
    return flagged.select("blob_id", "filter_id", "bucket", "is_new")


def bloom_size_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each filter's fill ratio and hash collision count at several filter sizes."""
    return bloom.audit_filter_sizes(
        read_bloom_elements(spark, data_dir), ["filter_id"], AUDITED_SIZES
    )


def bloom_semi_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    segment: str = "BUILDING",
) -> DataFrame:
    """Write a Bloom filter of one segment's customers and return the orders that may match (no false negatives)."""
    customers, orders = read_tables(spark, data_dir, ["customer", "orders"]).values()
    segment_customers = customers.where(f"c_mktsegment = {literal(segment)}")
    customer_filter = BloomFilters.build(
        segment_customers, "c_custkey", BloomSpec.sized(segment_customers.count())
    )
    stored_filter = customer_filter.write(
        out_dir or new_folder_path(spark, "customer-filter")
    )
    return stored_filter.passing(orders.select("o_orderkey", "o_custkey"), "o_custkey")


def bloom_pruned_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute exact line item totals for urgent, finished orders, pruning the join input with a Bloom filter."""
    out_dir = out_dir or new_folder_path(spark, "pruned-join")
    orders, line_items = read_tables(spark, data_dir, ["orders", "lineitem"]).values()
    urgent = orders.where(
        "o_orderpriority = '1-URGENT' AND o_orderstatus = 'F'"
    ).select("o_orderkey", "o_custkey")
    order_filter = BloomFilters.build(
        urgent, "o_orderkey", BloomSpec.sized(urgent.count())
    ).write(f"{out_dir}/filter")

    def aggregate_by_order(df: DataFrame) -> DataFrame:
        return aggregate(
            df,
            ["l_orderkey AS o_orderkey"],
            "count(*) AS n_lines",
            "sum(l_quantity) AS total_quantity",
        )

    # The filter is never shrunk. If it is too large to broadcast, pre-aggregate to shuffle only one row per order.
    if order_filter.spec.fits_broadcast:
        candidate_totals = aggregate_by_order(
            order_filter.passing(line_items, "l_orderkey")
        )
    else:
        candidate_totals = order_filter.passing(
            aggregate_by_order(line_items), "o_orderkey"
        )
    totals, n_passed = materialize_with_metrics(
        candidate_totals, "coalesce(sum(n_lines), 0)"
    )
    write_table(
        literal_table(spark, [{"n_passed": n_passed}], "n_passed BIGINT"),
        f"{out_dir}/report",
    )
    return urgent.join(totals, "o_orderkey")


def bloom_distinct_estimate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of users per event type and day, then merge them to estimate distinct users per type."""
    events = read_table(spark, data_dir, "events").where(
        "event_type IS NOT NULL AND user_id IS NOT NULL"
    )
    spec = BloomSpec.sized(
        events.selectExpr("approx_count_distinct(user_id)").first()[0],
        bits_per_element=16,
    )
    visits = events.selectExpr("event_type", "date(ts) AS event_date", "user_id")
    daily_filters = BloomFilters.build(
        visits, "user_id", spec, ["event_type", "event_date"]
    )
    stored_filters = daily_filters.write(
        out_dir or new_folder_path(spark, "daily-filters")
    )

    counts = aggregate(
        stored_filters.words,
        ["event_type"],
        "count(DISTINCT struct(event_date)) AS n_filters",
    )
    estimates = stored_filters.merged(["event_type"]).estimate_distinct()
    return counts.join(
        estimates.withColumnRenamed("approx_distinct", "approx_users"), "event_type"
    )


def bloom_filter_shipment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serialize one full-size Bloom filter of all elements to frames, raising if the round trip changes it."""
    out_dir = out_dir or new_folder_path(spark, "shipment")
    keys = ["message_id"]
    elements = read_bloom_elements(spark, data_dir).selectExpr(
        "1L AS message_id", "fingerprint"
    )
    bloom_filter = BloomFilters.build(elements, "fingerprint", BloomSpec(), keys).write(
        f"{out_dir}/filter"
    )
    sizes = literal_table(
        spark,
        [{"message_id": 1, "n_words": DEFAULT_NUM_BITS // WORD_BITS}],
        "message_id BIGINT, n_words BIGINT",
    )
    frames = write_table(
        chunks.frame(bitmap_exchange.to_chunks(bloom_filter.words, sizes, keys)),
        f"{out_dir}/frames",
    )

    decoded_words = bitmap_exchange.from_chunks(
        chunks.valid_chunks(frames.select("frame_bytes")), keys
    )
    if not bitmaps.symmetric_difference(
        bloom_filter.words, decoded_words, keys
    ).isEmpty():
        raise RuntimeError(f"the frames in {out_dir} do not give back the filter")
    return frames.selectExpr("chunk_index", *FRAME_SUMMARY)
