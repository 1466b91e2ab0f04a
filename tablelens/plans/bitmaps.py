"""Jobs on sets of integer positions, stored as bitmap tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablelens.functions import blobs
from tablelens.operators import bitmap_exchange, bitmap_order, bitmap_relations, bitmaps
from tablelens.operators.bitmap_changes import (
    compute_changed_words,
    validate_changes,
    to_edits,
)
from tablelens.plans.inputs import SET_KEY, read_set_sizes
from tablelens.sources.stores import AppendTable, KeyedTable
from tablelens.sources.tables import read_table, read_tables
from tablelens.sources.workspace import (
    run_concurrently,
    new_folder_path,
    temporary_tables,
    write_table,
    write_tables,
)


def bitmap_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each set's positions as 64-bit words, and quarantine null and negative positions."""
    members = read_table(spark, data_dir, "set_members")
    outputs = write_tables(
        out_dir or new_folder_path(spark, "bitmaps"),
        bitmaps=bitmaps.build(members, SET_KEY),
        quarantine=members.where("pos IS NULL OR pos < 0"),
    )
    return outputs["bitmaps"]


def bitmap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cardinality, emptiness, logical length and storage size of every cataloged set."""
    return bitmaps.statistics(*_load_cataloged_bitmaps(spark, data_dir), SET_KEY)


def bitmap_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every probe for exact membership in its set."""
    probe_results = bitmaps.contains(
        read_table(spark, data_dir, "set_probes"),
        _build_member_bitmaps(spark, data_dir),
        SET_KEY,
    )
    return probe_results.select("probe_id", "is_member")


def bitmap_and(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intersection of the main and mirror feeds."""
    return _compare_feeds(spark, data_dir, bitmaps.intersection)


def bitmap_or(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the main and mirror feeds."""
    return _compare_feeds(spark, data_dir, bitmaps.union)


def bitmap_xor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symmetric difference of the main and mirror feeds."""
    return _compare_feeds(spark, data_dir, bitmaps.symmetric_difference)


def bitmap_and_not(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the set difference: members of the main feed that are not in the mirror feed."""
    return _compare_feeds(spark, data_dir, bitmaps.difference)


def bitmap_from_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the valid ranges in the change log into one bitmap per set."""
    ranges = read_table(spark, data_dir, "set_changes").where("op = 'set_range'")
    valid = validate_changes(ranges, read_set_sizes(spark, data_dir), SET_KEY).where(
        "problem IS NULL"
    )
    return bitmaps.from_ranges(valid, SET_KEY, "pos", "pos_end")


def bitmap_apply_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the cataloged sets and merge the change log into them. Reruns are idempotent."""
    out_dir = out_dir or new_folder_path(spark, "changed-bitmaps")
    words, sizes = _load_cataloged_bitmaps(spark, data_dir)
    validated = validate_changes(
        read_table(spark, data_dir, "set_changes"), sizes, SET_KEY
    )
    target = KeyedTable(
        spark, f"{out_dir}/bitmaps", words.schema.toDDL(), [*SET_KEY, "word_idx"]
    )
    quarantine = AppendTable(spark, f"{out_dir}/quarantine", validated.schema.toDDL())

    run_concurrently(
        spark,
        lambda: target.upsert(0, words),
        lambda: quarantine.append(1, validated.where("problem IS NOT NULL")),
    )
    if not target.has(1):
        with temporary_tables(spark):
            updates = compute_changed_words(
                target.read(),
                to_edits(validated.where("problem IS NULL"), SET_KEY),
                SET_KEY,
            )
            target.upsert(1, updates, delete_when="word = 0")
    return target.read()


def bitmap_seek_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the next and previous set bit for each probe, including the probe position itself."""
    return bitmap_order.nearest_members(
        read_table(spark, data_dir, "set_probes"),
        _build_member_bitmaps(spark, data_dir),
        SET_KEY,
    )


def bitmap_seek_clear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the next and previous clear bit for each probe, including the probe position itself."""
    return bitmap_order.nearest_gaps(
        read_table(spark, data_dir, "set_probes"),
        *_load_cataloged_bitmaps(spark, data_dir),
        SET_KEY,
    )


def bitmap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each set into runs of consecutive members and the gaps between them."""
    return bitmap_order.runs(_build_member_bitmaps(spark, data_dir), SET_KEY)


def bitmap_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store every cataloged set as one blob in the exchange format."""
    serialized = bitmap_exchange.to_blobs(
        *_load_cataloged_bitmaps(spark, data_dir), SET_KEY
    )
    return write_table(
        serialized, out_dir or new_folder_path(spark, "set-blobs")
    ).selectExpr(
        *SET_KEY,
        "bigint(length(set_bytes)) AS n_bytes",
        "sha2(set_bytes, 256) AS blob_sha256",
    )


def bitmap_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load serialized bit sets into a bitmap table, record their word counts and quarantine invalid blobs."""
    raw_blobs = read_table(spark, data_dir, "set_blobs", spread=True)
    valid = bitmap_exchange.valid_blobs(raw_blobs)
    outputs = write_tables(
        out_dir or new_folder_path(spark, "imported-sets"),
        bitmaps=bitmap_exchange.from_blobs(valid, ["blob_id", "n_words"]),
        word_counts=valid.select("blob_id", "n_words"),
        quarantine=bitmap_exchange.invalid_blobs(raw_blobs),
    )
    return outputs["bitmaps"].select("blob_id", "word_idx", "word", "n_words")


def bitmap_members(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store one row per member of each serialized bit set, and format each set as a string like {0, 3, 64}."""
    valid = bitmap_exchange.valid_blobs(
        read_table(spark, data_dir, "set_blobs", spread=True)
    )
    members = bitmaps.members(
        bitmap_exchange.from_blobs(valid, ["blob_id"]), ["blob_id"]
    )
    write_table(members, out_dir or new_folder_path(spark, "blob-members"))
    return valid.selectExpr(
        "blob_id", f"{blobs.members('set_bytes', 'n_words')} AS members"
    ).selectExpr(
        "blob_id",
        "bigint(size(members)) AS n_members",
        "concat('{', array_join(members, ', '), '}') AS members_text",
    )


def bitmap_equal_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all cataloged sets and group those that are equal."""
    return bitmap_relations.group_equal_sets(*_load_cataloged_bitmaps(spark, data_dir))


def bitmap_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of sets within an index that share members."""
    catalog = read_table(spark, data_dir, "bitsets")
    return bitmap_relations.overlapping_pairs(
        bitmap_relations.indexed(_build_member_bitmaps(spark, data_dir), catalog)
    )


def bitmap_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the subset relationships between the sets of an index."""
    catalog = read_table(spark, data_dir, "bitsets")
    return bitmap_relations.subset_pairs(
        bitmap_relations.indexed(_build_member_bitmaps(spark, data_dir), catalog)
    )


def bitmap_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the overlapping sets of each index into disjoint groups (connected components)."""
    return bitmap_relations.overlap_groups(
        _build_member_bitmaps(spark, data_dir), read_table(spark, data_dir, "bitsets")
    )


def bitmap_index_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all sets of each index and check whether they are pairwise disjoint."""
    return bitmap_relations.index_rollup(
        _build_member_bitmaps(spark, data_dir), read_table(spark, data_dir, "bitsets")
    )


def bitmap_index_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index customers by segment and by order priority, and count every combination from the indexes."""
    customers, orders = read_tables(spark, data_dir, ["customer", "orders"]).values()
    indexes = write_tables(
        out_dir or new_folder_path(spark, "customer-indexes"),
        by_segment=bitmaps.build(
            customers.where("c_mktsegment IS NOT NULL"),
            ["c_mktsegment AS segment"],
            "c_custkey",
        ),
        by_priority=bitmaps.build(
            orders.where("o_orderpriority IS NOT NULL"),
            ["o_orderpriority AS priority"],
            "o_custkey",
        ),
    )
    counts = bitmap_relations.crosstab_counts(
        indexes["by_segment"], "segment", indexes["by_priority"], "priority"
    )
    return counts.selectExpr(
        "segment",
        "priority",
        "n_both",
        "n_a + n_b - n_both AS n_either",
        "n_a - n_both AS n_segment_only",
    )


def bitmap_daily_retention(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a bitmap of active users per day, and compute retained, gained, churned and cumulative users."""
    events = read_table(spark, data_dir, "events").where("ts IS NOT NULL")
    visits = events.selectExpr("date(ts) AS event_date", "user_id")
    daily_users = write_table(
        bitmaps.build(visits, ["event_date"], "user_id"),
        out_dir or new_folder_path(spark, "daily-users"),
    )
    return bitmap_relations.retention(daily_users, "event_date")


def _build_member_bitmaps(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> DataFrame:
    return bitmaps.build(
        read_table(spark, data_dir, "set_members").where(condition), SET_KEY
    )


def _load_cataloged_bitmaps(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    sizes = read_set_sizes(spark, data_dir)
    return (
        bitmaps.filter_within_capacity(
            _build_member_bitmaps(spark, data_dir), sizes, SET_KEY
        ),
        sizes,
    )


def _compare_feeds(
    spark: SparkSession,
    data_dir: str,
    operation: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    return operation(
        _build_member_bitmaps(spark, data_dir, "feed = 'main'"),
        _build_member_bitmaps(spark, data_dir, "feed = 'mirror'"),
        SET_KEY,
    )
