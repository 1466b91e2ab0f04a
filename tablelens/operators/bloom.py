"""Single-hash Bloom filters, stored as bitmap tables of their occupied buckets.

There are no false negatives. A false positive occurs only when an element shares a bucket with an inserted one.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tablelens.functions import bits, blobs
from tablelens.functions.sql import let, literal
from tablelens.functions.text import comparison_key
from tablelens.operators import bitmaps
from tablelens.operators.bitmap_exchange import valid_blobs
from tablelens.relational import aggregate, is_small, lookup_join, with_computed
from tablelens.sources import files
from tablelens.sources.stores import KeyedTable
from tablelens.sources.workspace import materialize, write_table

# 20 MiB, in bits.
DEFAULT_NUM_BITS = 167_772_160
MIN_NUM_BITS = 1 << 16

# A single filter of up to 128 MiB is broadcast regardless of fill ratio, packed into rows of PAGE_WORDS words.
MAX_BROADCAST_BITS = 1 << 30
PAGE_WORDS = 64

# SQL templates that map an element to a bucket, by hash name. "fingerprint" expects the 32-bit fingerprint of
# a bit set; "xxhash64" casts any value to a string, so keys of different integer widths hash identically.
BUCKETS = {
    "fingerprint": "(abs(bigint({element})) % {num_bits})",
    "xxhash64": "IF({element} IS NULL, NULL, pmod(xxhash64(string({element})), {num_bits}))",
}
SPEC_COLUMNS = ("num_bits", "hash_name")


@dataclass(frozen=True)
class BloomSpec:
    """A filter's size and hash function. Both must match for filters to be merged or compared."""

    num_bits: int = DEFAULT_NUM_BITS
    hash_name: str = "fingerprint"

    def __post_init__(self) -> None:
        if self.num_bits < 1 or self.hash_name not in BUCKETS:
            raise ValueError(
                f"a filter needs at least one bit and one of the hashes {list(BUCKETS)}, not {self}"
            )

    @classmethod
    def sized(cls, n_elements: int, bits_per_element: int = 64) -> Self:
        """Return an ``xxhash64`` spec sized for a false positive rate of at most ``1 / bits_per_element``."""
        return cls(
            max(MIN_NUM_BITS, 1 << (n_elements * bits_per_element).bit_length()),
            "xxhash64",
        )

    @property
    def fits_broadcast(self) -> bool:
        """Whether a single filter can be broadcast at any fill ratio, so that probing needs no shuffle."""
        return self.num_bits <= MAX_BROADCAST_BITS

    def bucket(self, element: str) -> str:
        """Return the SQL expression for an element's bucket, which is null for a null element."""
        return BUCKETS[self.hash_name].format(element=element, num_bits=self.num_bits)


@dataclass(frozen=True)
class BloomFilters:
    """One Bloom filter per value of ``keys``, or a single filter without keys. ``n_words`` is None until counted."""

    words: DataFrame
    spec: BloomSpec
    keys: Sequence[str] = ()
    n_words: int | None = None

    @classmethod
    def build(
        cls, df: DataFrame, element: str, spec: BloomSpec, keys: Sequence[str] = ()
    ) -> Self:
        """Build one filter per key from the values of ``element``."""
        return cls(
            bitmaps.build(
                with_computed(df, _bucket=spec.bucket(element)), keys, "_bucket"
            ),
            spec,
            keys,
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load filters from a stored table, raising ``ValueError`` if their sizes or hash functions differ."""
        spec_counts = table.groupBy(*SPEC_COLUMNS).count().take(2)
        if len(spec_counts) > 1:
            raise ValueError(
                f"filters of different sizes or hashes cannot be combined: {spec_counts}"
            )
        words = table.drop(*SPEC_COLUMNS)
        keys = [
            column for column in words.columns if column not in ("word_idx", "word")
        ]
        if not spec_counts:
            return cls(words, BloomSpec.sized(0), keys, 0)
        num_bits, hash_name, n_words = spec_counts[0]
        return cls(words, BloomSpec(num_bits, hash_name), keys, n_words)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Read filters saved by ``write``."""
        return cls.from_table(spark.read.parquet(files.escape_glob(path)))

    def to_table(self) -> DataFrame:
        """Return the filters in storage format: the words plus ``num_bits`` and ``hash_name`` columns."""
        spec_exprs = (
            f"{self.spec.num_bits}L AS num_bits",
            f"{literal(self.spec.hash_name)} AS hash_name",
        )
        return self.words.selectExpr("*", *spec_exprs)

    def write(self, path: str) -> Self:
        """Write the filters to ``path`` and reload them from the written data."""
        return self.from_table(write_table(self.to_table(), path))

    def merged(self, keys: Sequence[str] = ()) -> Self:
        """Merge filters with the same ``keys``; equivalent to building one filter from all their elements."""
        return replace(self, words=bitmaps.union_by_key(self.words, keys), keys=keys)

    def probe(self, df: DataFrame, element: str) -> DataFrame:
        """Add ``might_contain``. The input is shuffled only if the filters are too large to broadcast."""
        hashed = with_computed(df, _bucket=self.spec.bucket(element))
        words = self.words
        if self.n_words is not None and is_small(self.n_words):
            words = broadcast(words)
        elif not self.keys and self.spec.fits_broadcast:
            return _probe_pages(hashed, words).drop("_bucket")
        return bitmaps.contains(
            hashed, words, self.keys, "_bucket", "might_contain"
        ).drop("_bucket")

    def passing(self, df: DataFrame, element: str) -> DataFrame:
        """Keep rows whose element may be in the filter, dropping those that are definitely absent."""
        return self.probe(df, element).where("might_contain").drop("might_contain")

    def estimate_distinct(self) -> DataFrame:
        """Return ``(keys, approx_distinct)``, estimating each filter's distinct count from its number of set bits."""
        num_bits = self.spec.num_bits
        estimate = f"bigint(round(-{num_bits} * log1p(-least(n_members, {num_bits} - 1) / {num_bits})))"
        return bitmaps.cardinalities(self.words, self.keys).selectExpr(
            *self.keys, f"{estimate} AS approx_distinct"
        )


class MergedFilters:
    """A table with one filter per ``filter_id``, updated incrementally from each load's stored partial filters."""

    SCHEMA = "filter_id BIGINT, word_idx BIGINT, word BIGINT, num_bits BIGINT, hash_name STRING"

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self.SCHEMA, ["filter_id", "word_idx"])

    def merge(self, load_id: int, partial_filters: DataFrame) -> None:
        """Upsert the words with newly set bits. Raise ``ValueError`` if filter sizes or hash functions differ."""
        stored = self.table.read(before=load_id)
        spec = BloomFilters.from_table(
            stored.union(partial_filters.select(*stored.columns))
        ).spec
        incoming = bitmaps.union_by_key(partial_filters, ["filter_id"])
        join_keys = self.table.keys
        joined = incoming.join(
            stored.selectExpr(*join_keys, "word AS held"), join_keys, "left"
        ).fillna({"held": 0})
        updates = joined.where("(word & ~held) != 0").selectExpr(
            *join_keys, "word | held AS word"
        )
        self.table.upsert(load_id, BloomFilters(updates, spec).to_table())


def bloom_prefilter(
    df: DataFrame, lookup_keys: DataFrame, n_keys: int, key: str
) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``lookup_keys``, reducing the shuffle of a subsequent exact join.

    If the filter is too large to broadcast, probing would need the same shuffle, so ``df`` is returned unchanged.
    """
    spec = BloomSpec.sized(n_keys, bits_per_element=16)
    return (
        BloomFilters.build(lookup_keys, key, spec).passing(df, key)
        if spec.fits_broadcast
        else df
    )


def bit_set_elements(df: DataFrame, blob_col: str = "set_bytes") -> DataFrame:
    """Keep rows with a valid blob, adding its ``fingerprint`` and an ``identity`` key shared by equal sets."""
    hashed = with_computed(
        valid_blobs(df, blob_col), fingerprint=blobs.fingerprint(blob_col, "n_words")
    )
    return hashed.selectExpr(
        "*", f"{comparison_key(blobs.canonicalize(blob_col, 'n_words'))} AS identity"
    )


def flag_first_seen(
    df: DataFrame,
    element: str,
    spec: BloomSpec,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``bucket`` and flag the first row per key and bucket as ``is_new``. ``order_by`` must have no ties."""
    sort_key = f"struct({', '.join(order_by)})"
    hashed = materialize(df.selectExpr("*", f"{spec.bucket(element)} AS bucket"))
    first_seen = aggregate(hashed, [*keys, "bucket"], f"min({sort_key}) AS _first")
    joined = lookup_join(hashed, first_seen, [*keys, "bucket"], "left")
    return joined.selectExpr(*hashed.columns, f"{sort_key} = _first AS is_new")


def audit_filter_sizes(
    elements: DataFrame, keys: Sequence[str], sizes: Sequence[int]
) -> DataFrame:
    """Report the fill ratio and the number of distinct bit sets lost to collisions for each filter and size."""
    distinct = elements.select(*keys, "fingerprint", "identity").distinct()
    fingerprints = aggregate(distinct, [*keys, "fingerprint"], "count(*) AS n_elements")
    buckets = aggregate(
        fingerprints.selectExpr(
            "*",
            f"explode(array({', '.join(f'{size}L' for size in sizes)})) AS num_bits",
        ),
        [
            *keys,
            "num_bits",
            BUCKETS["fingerprint"].format(element="fingerprint", num_bits="num_bits"),
        ],
        "sum(n_elements) AS n_elements",
        "count(*) AS n_fingerprints",
    )
    return aggregate(
        buckets,
        [*keys, "num_bits"],
        "sum(n_elements) AS n_elements",
        "sum(n_fingerprints) AS n_fingerprints",
        "count(*) AS n_bits_set",
    ).selectExpr(
        "*",
        "n_elements - n_bits_set AS n_hidden",
        "n_bits_set / num_bits AS fill_ratio",
    )


def _probe_pages(hashed: DataFrame, words: DataFrame) -> DataFrame:
    """Probe a single filter broadcast as dense pages, which use much less memory than one row per word."""
    word_map_expr = (
        f"map_from_entries(collect_list(struct(int(word_idx % {PAGE_WORDS}), word)))"
    )
    page_expr = let(
        "held",
        word_map_expr,
        f"transform(sequence(0, {PAGE_WORDS - 1}), nth -> held[nth])",
    )
    pages = aggregate(
        words, [f"word_idx div {PAGE_WORDS} AS _page_no"], f"{page_expr} AS _page"
    )

    word_idx = bits.word_index("_bucket")
    with_page_no = hashed.selectExpr("*", f"{word_idx} div {PAGE_WORDS} AS _page_no")
    is_set = bits.has_bit(f"_page[int({word_idx} % {PAGE_WORDS})]", "_bucket")
    return with_page_no.join(broadcast(pages), "_page_no", "left").selectExpr(
        "* EXCEPT (_page_no, _page)", f"{is_set} AS might_contain"
    )
