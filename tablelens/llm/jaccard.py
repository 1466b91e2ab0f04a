"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Sets with enough overlap must also share one of their rarest shingles, and prefixes extended by k - 1 shingles
must share k. A longer prefix costs more lookups but leaves fewer candidate pairs to verify, so k is chosen
per document from the lengths of the posting lists it would scan (Wang, Li and Feng, "Can We
Beat the Prefix Filtering?", 2012). Every remaining candidate pair is verified on its full shingle sets.

Large duplicate clusters are never expanded into pairs. Documents with identical sets collapse into one node.
When only clusters are needed, nodes in a long posting list are first verified against a single hub, and pairs
assigned to the same hub are skipped. Long posting lists are split into tiles of bounded size to limit skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, monotonically_increasing_id

from tablelens.functions.sql import identifier
from tablelens.llm.corpus import (
    NULL_ID,
    document_key,
    fresh_name,
    split_by_bloom_filter,
    text_or_empty,
    join_annotations,
)
from tablelens.llm.shingles import (
    SIGNATURE_WORDS,
    SimilarityConfig,
    with_set_summaries,
    with_shingles,
)
from tablelens.operators.bloom import bloom_prefilter
from tablelens.operators.graphs import connected_components
from tablelens.relational import (
    aggregate,
    lookup_join,
    force_shuffle_join,
    with_computed,
)
from tablelens.sources.workspace import (
    eager_shuffle_cleanup,
    keeps_only_result,
    materialize,
    materialize_with_metrics,
)

CROWDED_LIST = 24
TILE_POSTINGS = 1024
# Cost model: verifying a pair costs about size / SHINGLES_PER_POSTING + POSTINGS_PER_PAIR posting reads.
SHINGLES_PER_POSTING = 4
POSTINGS_PER_PAIR = 8


def group_similar(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Null or empty text has no shingles and matches nothing. Texts are compared in full regardless of length,
    and the threshold is inclusive. Duplicate rows get the same result. Rows that share an id are
    distinguished by their text; a component id is null only if all of its ids are null. Other columns are
    ignored, and empty input yields empty output.
    """
    return _assign_groups(docs, similarity, id_col, text_col).selectExpr(
        f"given_id AS {identifier(id_col)}",
        "size AS n_shingles",
        f"nullif(leader.id, {NULL_ID}L) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each ``group_similar`` cluster, with all columns unchanged.

    Ties on id are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    key_counts = aggregate(
        _assign_groups(docs, similarity, id_col, text_col),
        ["doc", "doc = leader AS leads"],
        "count(*) AS n",
    )
    duplicates = materialize(key_counts.where("n > 1 OR NOT leads"))
    join_key = document_key(id_col, text_col)
    key_col = fresh_name("key")
    keep_col = fresh_name("stays")
    unique_docs, candidates = split_by_bloom_filter(docs, join_key, duplicates)
    flagged = join_annotations(
        candidates,
        join_key,
        force_shuffle_join(duplicates),
        lambda struct_col: {
            key_col: join_key,
            keep_col: f"{struct_col}.leads IS NOT FALSE",
        },
    )
    return unique_docs.union(
        flagged.where(keep_col).dropDuplicates([key_col]).drop(key_col, keep_col)
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, and map each document to its set.

    Returns ``(left_id, right_id, jaccard)`` and ``(id, representative_id)``; a set is represented by its
    minimum id. Documents without shingles are excluded from both. Other semantics match ``group_similar``.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        prefix_join = _PrefixJoin(docs, similarity, id_col, text_col)
        pairs = prefix_join.links(prefix_join.postings.selectExpr("*", "node AS label"))
    representatives = prefix_join.nodes.selectExpr(
        "node", "digest", f"nullif(doc.id, {NULL_ID}L) AS representative_id"
    )
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            representatives.selectExpr(
                f"node AS {side}", f"representative_id AS {side}_id"
            ),
            [side],
        )
    is_ordered = "a_id <= b_id OR b_id IS NULL"
    return (
        pairs.selectExpr(
            f"IF({is_ordered}, a_id, b_id) AS left_id",
            f"IF({is_ordered}, b_id, a_id) AS right_id",
            "jaccard",
        ),
        lookup_join(prefix_join.members, representatives, ["digest"]).selectExpr(
            f"given_id AS {identifier(id_col)}", "representative_id"
        ),
    )


@keeps_only_result
def _assign_groups(
    docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return ``(given_id, doc, size, leader)`` per input row, where ``leader`` is the minimum key in its cluster."""
    with eager_shuffle_cleanup(docs.sparkSession):
        prefix_join = _PrefixJoin(docs, similarity, id_col, text_col)
        hub_edges = prefix_join.spokes()
        labelled = prefix_join.postings.join(hub_edges, "node", "left").withColumn(
            "label", coalesce("label", "node")
        )
        edges = (
            prefix_join.links(materialize(labelled)).select("a", "b").union(hub_edges)
        )
        nodes = materialize(
            connected_components(
                prefix_join.nodes.select("node", "digest", "doc"), edges, "node"
            )
        )
    nodes_with_leader = lookup_join(
        nodes, aggregate(nodes, ["component"], "min(doc) AS leader"), ["component"]
    )
    members = lookup_join(
        prefix_join.members,
        nodes_with_leader.select("digest", "leader"),
        ["digest"],
        "left",
    )
    return members.selectExpr(
        "given_id", "doc", "size", "coalesce(leader, doc) AS leader"
    )


class _PrefixJoin:
    """Materialized set summaries and posting lists for a corpus. A node is a distinct, non-empty shingle set.

    In each pair, ``a`` is the larger set (probe side) and ``b`` is the smaller set (index side).
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
    ):
        self.similarity = similarity
        self.p, self.q = similarity.ratio
        self.texts = docs.selectExpr(
            f"{identifier(id_col)} AS given_id",
            f"{document_key(id_col, text_col)} AS doc",
            f"binary({text_or_empty(text_col)}) AS text",
        )
        self.members = materialize(with_set_summaries(self.texts, similarity))
        summary_exprs = (
            f"first({name}) AS {name}" for name in ("size", "signature", "prefix")
        )
        distinct_sets = aggregate(
            self.members.where("size > 0"),
            ["digest"],
            "min(doc) AS doc",
            *summary_exprs,
        )
        self.nodes = materialize(
            distinct_sets.withColumn("node", monotonically_increasing_id())
        )
        self.postings = materialize(self._shared_postings())

    def _shared_postings(self) -> DataFrame:
        """Return ``(token, node, size, rank, n_postings)`` for prefix shingles shared by multiple nodes."""
        postings = self.nodes.selectExpr(
            "node", "size", "posexplode(prefix) AS (rank, token)"
        )
        shared_tokens = materialize(
            aggregate(postings, ["token"], "count(*) AS n_postings").where(
                "n_postings > 1"
            )
        )
        return lookup_join(force_shuffle_join(postings), shared_tokens, ["token"])

    def spokes(self) -> DataFrame:
        """Return ``(node, label)`` for nodes in long posting lists that are verified matches of the hub ``label``.

        A list's hub is the node with the fewest rarer shingles, making it the closest to the shared content.
        """
        hot_postings = self.postings.where(f"n_postings > {CROWDED_LIST}")
        hubs = aggregate(
            hot_postings,
            ["token"],
            "min_by(node, shiftleft(bigint(rank), 32) + hash(node)) AS b",
        )
        candidates = lookup_join(hot_postings, hubs, ["token"]).withColumnRenamed(
            "node", "a"
        )
        candidates = aggregate(candidates, ["a", "b"], "max(n_postings) AS crowd")
        for side in ("a", "b"):
            summaries = self.nodes.selectExpr(
                f"node AS {side}",
                f"size AS {side}_size",
                f"signature AS {side}_signature",
            )
            candidates = lookup_join(candidates, summaries, [side])
        verified_pairs = self._verified(
            candidates.where(self._may_link()).select("a", "b", "crowd")
        )
        return materialize(
            aggregate(
                verified_pairs, ["a"], "max_by(b, struct(crowd, b)) AS label"
            ).toDF("node", "label")
        )

    def links(self, labelled: DataFrame) -> DataFrame:
        """Return ``(a, b, jaccard)`` for all similar node pairs whose postings have different labels."""
        postings = materialize(self._contested(labelled))
        plans = self._prefix_plans(postings).join(
            self.nodes.select("node", "signature"), "node"
        )
        planned_postings = postings.join(plans, "node").withColumn(
            "signature", expr(f"IF(n_postings > {CROWDED_LIST}, signature, NULL)")
        )
        match_counts = aggregate(
            self._matches(materialize(planned_postings)),
            ["a", "b", "n_required"],
            "count(*) AS n_matches",
        )
        return materialize(
            self._verified(
                match_counts.where("n_matches >= n_required").select("a", "b")
            )
        )

    def _contested(self, labelled: DataFrame) -> DataFrame:
        """Return the postings from lists that contain more than one label.

        ``at_home`` flags postings with the list's most frequent label, which only need comparing with postings
        of other labels (``visitors``). ``n_read`` is the number of indexed postings each would scan as a probe.
        """
        min_overlap = f"{2 * self.p} * size / {self.p + self.q}"
        postings = labelled.selectExpr(
            "*",
            f"size - rank + {self.similarity.max_matches} > {min_overlap} AS indexed",
        )
        per_label = aggregate(
            postings,
            ["token", "label"],
            "count(*) AS n",
            "count_if(indexed) AS n_indexed",
        )
        token_stats = aggregate(
            per_label,
            ["token"],
            "count(*) AS n_labels",
            "sum(n_indexed) AS n_indexed",
            "max(struct(n, n_indexed, label)) AS home",
        ).where("n_labels > 1 AND n_indexed > 0")
        return lookup_join(postings, token_stats, ["token"]).selectExpr(
            *postings.columns,
            "label = home.label AS at_home",
            "home.n AS n_at_home",
            "n_indexed",
            "n_indexed - home.n_indexed AS n_indexed_visitors",
            "n_indexed - IF(label = home.label, home.n_indexed, int(indexed)) AS n_read",
        )

    def _prefix_plans(self, postings: DataFrame) -> DataFrame:
        """Return ``(node, n_required)``: the cheapest number of prefix matches to require, or null if nothing can match.

        Scanning r postings yields at most r / k candidates with k matches, and none if there are fewer than k lists.
        """
        k_values = range(1, self.similarity.max_matches + 1)
        per_node = aggregate(
            postings,
            ["node", "size"],
            *(
                f"sum(IF({self._in_prefix(k)}, n_read, 0)) AS read_{k}"
                for k in k_values
            ),
            *(
                f"count_if({self._in_prefix(k)} AND n_read > 0) AS lists_{k}"
                for k in k_values
            ),
        )
        verification_cost = f"(size / {SHINGLES_PER_POSTING} + {POSTINGS_PER_PAIR})"
        is_allowed = {k: f"{self.p} * size > {self.q * (k - 1)}" for k in k_values}
        costs = ", ".join(
            f"IF({is_allowed[k]}, named_struct('cost', read_{k} * (1 + {verification_cost} / {k}), 'k', {k}), NULL)"
            for k in k_values
        )
        has_no_candidates = " OR ".join(
            f"{is_allowed[k]} AND lists_{k} < {k}" for k in k_values
        )
        return per_node.selectExpr(
            "node",
            f"IF({has_no_candidates}, NULL, array_min(array({costs})).k) AS n_required",
        )

    def _in_prefix(self, n_required: int | str) -> str:
        return f"{self.q} * (size - rank + {n_required} - 1) >= {self.p} * size"

    def _matches(self, planned_postings: DataFrame) -> DataFrame:
        """Return one row per pair and shared prefix shingle that passes the positional, size and signature filters.

        Probes with a list's most frequent label scan only the indexed postings of other labels; the rest scan all
        indexed postings. Probes are hashed to grid rows and the index to grid columns to bound each tile's size.
        """
        probes = planned_postings.where(
            f"n_read > 0 AND {self._in_prefix('n_required')}"
        ).selectExpr("*", "at_home AS for_home")
        index = planned_postings.where("indexed").selectExpr(
            "*", "explode(IF(at_home, array(false), array(false, true))) AS for_home"
        )
        n_rows = (
            f"ceil(IF(for_home, n_at_home, n_postings - n_at_home) / {TILE_POSTINGS})"
        )
        n_columns = (
            f"ceil(IF(for_home, n_indexed_visitors, n_indexed) / {TILE_POSTINGS})"
        )

        def select_side(postings: DataFrame, side: str, *extra_exprs: str) -> DataFrame:
            aliased_cols = (
                f"{column} AS {side}_{column}"
                for column in ("size", "rank", "label", "signature")
            )
            return postings.selectExpr(
                "token", "for_home", f"node AS {side}", *aliased_cols, *extra_exprs
            )

        explode_rows, explode_columns = (
            f"explode(sequence(0, {n} - 1))" for n in (n_rows, n_columns)
        )
        a = select_side(
            probes,
            "a",
            "n_required",
            f"pmod(hash(node), {n_rows}) AS row",
            f"{explode_columns} AS column",
        )
        b = select_side(
            index,
            "b",
            f"{explode_rows} AS row",
            f"pmod(hash(node), {n_columns}) AS column",
        )
        max_overlap = "least(a_size - a_rank, b_size - b_rank) + n_required - 1"
        return (
            force_shuffle_join(a)
            .join(b, ["token", "for_home", "row", "column"])
            .where(
                "a_label != b_label AND (b_size < a_size OR b_size = a_size AND b < a)"
                f" AND {self._reaches(max_overlap)} AND {self._may_link()}"
            )
        )

    def _reaches(self, overlap: str) -> str:
        """Return a SQL predicate for whether sets of ``a_size`` and ``b_size`` with this overlap meet the threshold."""
        return f"{self.p + self.q}L * ({overlap}) >= {self.p}L * (a_size + b_size)"

    def _may_link(self) -> str:
        """Return a SQL predicate that prunes pairs whose sizes or signatures (if present) differ too much to match."""
        hamming_distance = " + ".join(
            f"bit_count(a_signature[{i}] ^ b_signature[{i}])"
            for i in range(SIGNATURE_WORDS)
        )
        min_difference = f"greatest(abs(a_size - b_size), {hamming_distance})"
        return f"{self.p + self.q}L * {min_difference} <= {self.q - self.p}L * (a_size + b_size)"

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, with their ``jaccard``. Full sets are built only for candidate nodes."""
        pairs = materialize(pairs)
        candidate_nodes = pairs.selectExpr("explode(array(a, b)) AS node").distinct()
        node_docs, n_docs = materialize_with_metrics(
            self.nodes.select("node", "doc").join(candidate_nodes, "node"), "count(*)"
        )
        texts = (
            bloom_prefilter(self.texts, node_docs, n_docs, "doc")
            .dropDuplicates(["doc"])
            .join(node_docs, "doc")
        )
        shingle_sets = materialize(
            with_shingles(texts.select("node", "text"), self.similarity.shingle_words)
        )
        joined = pairs
        for side in ("a", "b"):
            side_sets = shingle_sets.selectExpr(
                f"node AS {side}",
                f"shingles AS {side}_set",
                f"size(shingles) AS {side}_size",
            )
            joined = lookup_join(joined, side_sets, [side])
        verified_pairs = with_computed(
            joined, overlap="size(array_intersect(a_set, b_set))"
        ).where(self._reaches("overlap"))
        return verified_pairs.selectExpr(
            *pairs.columns, "overlap / (a_size + b_size - overlap) AS jaccard"
        )
