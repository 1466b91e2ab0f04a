"""Document quality rules with adaptive thresholds per language and source, using only DataFrame operations.

A fixed threshold tuned for English prose rejects German for its long words and source code for its
symbols. Instead, each signal's quartiles are estimated per group from Greenwald-Khanna sketches, which
are built per partition and then merged, so a large group is never collected in one place. A document is
rejected if a signal falls outside its group's interquartile range (IQR) fences. Unlike a percentile cutoff,
these fences reject nothing from a group that has no outliers.

Each text is processed once. Sketches and rule results are computed from a narrow table of counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablelens.functions.sql import identifier, let, literal
from tablelens.llm.corpus import (
    SPACE,
    WORD,
    covered_spans,
    document_key,
    fresh_name,
    split_by_bloom_filter,
    text_or_empty,
    total_length,
    join_annotations,
    words,
)
from tablelens.relational import (
    aggregate,
    broadcast_if_small,
    lookup_join,
    force_shuffle_join,
    with_computed,
)
from tablelens.sources.workspace import materialize, materialize_with_metrics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_non_letters",
)

# The relative rank error of a quantile sketch is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


@dataclass(frozen=True)
class QualityRule:
    """An outlier check that fails when a signal (a SQL expression over the counts) is far above its group's quartiles.

    ``min_spread`` is a lower bound on the IQR, for cases such as a signal that is mostly zero.
    """

    name: str
    signal: str
    min_spread: float
    two_sided: bool = False


RULES = (
    QualityRule("word_length", "word_chars / n_words", 0.75, two_sided=True),
    QualityRule("symbols", "n_symbols / n_words", 0.03),
    QualityRule("upper_case", "n_upper / word_chars", 0.06),
    QualityRule("non_letters", "n_non_letters / word_chars", 0.08),
    QualityRule("repeated_lines", "n_dup_lines / n_lines", 0.12),
)


@dataclass(frozen=True)
class ThresholdPolicy:
    """Configuration for computing outlier thresholds.

    Thresholds lie ``fence`` IQRs beyond the quartiles. A group with fewer than ``min_docs`` documents that
    pass the base rules falls back to its parent group's quartiles, found by dropping columns from the end
    of ``group_by``, up to the whole corpus. Ratios are noisier for texts with fewer than ``steady_words``
    words, so their margins are scaled by ``sqrt(steady_words / n_words)``.
    """

    group_by: Sequence[str] = ("lang", "source")
    rules: Sequence[QualityRule] = RULES
    fence: float = 4.0
    min_docs: int = 30
    steady_words: int = 40


def assess_quality(
    docs: DataFrame,
    policy: ThresholdPolicy = ThresholdPolicy(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, ``COUNTS``, ``base_failed``, ``kept`` and the names of its ``failed_rules``.

    The base rules reject texts with fewer than 10 words or with more than 20% of their words in repeated
    5-grams. Null and empty texts are therefore rejected, with all counts 0. Long texts are never truncated.
    A null language or source forms its own group. Duplicate rows each count towards the quartiles and get
    the same result, and a signal equal to its threshold passes. Other columns are ignored, and an empty
    input produces an empty result.
    """
    results_df = _evaluate_rules(docs, policy, id_col, text_col)
    return results_df.selectExpr(
        f"id AS {identifier(id_col)}", *COUNTS, "base_failed", "kept", "failed_rules"
    )


def filter_by_quality(
    docs: DataFrame,
    policy: ThresholdPolicy = ThresholdPolicy(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all columns unchanged."""
    rejected_df = materialize(
        _evaluate_rules(docs, policy, id_col, text_col)
        .where("NOT kept")
        .select("doc")
        .distinct()
    )
    join_key = document_key(id_col, text_col, *policy.group_by)
    passed_col = fresh_name("is_good")
    passed_df, maybe_rejected_df = split_by_bloom_filter(docs, join_key, rejected_df)
    checked_df = join_annotations(
        maybe_rejected_df,
        join_key,
        force_shuffle_join(rejected_df),
        lambda match: {passed_col: f"{match} IS NULL"},
    )
    return passed_df.union(checked_df.where(passed_col).drop(passed_col))


def _evaluate_rules(
    docs: DataFrame, policy: ThresholdPolicy, id_col: str, text_col: str
) -> DataFrame:
    counts_df = materialize(_compute_counts(docs, policy.group_by, id_col, text_col))
    thresholds_df, n_groups = materialize_with_metrics(
        compute_thresholds(counts_df, policy), "count(*)"
    )
    failed_rules_sql = ", ".join(
        f"IF({_is_outlier(rule, policy)}, {literal(rule.name)}, NULL)"
        for rule in policy.rules
    )
    return (
        lookup_join(
            counts_df, broadcast_if_small(thresholds_df, n_groups), ["group"], "left"
        )
        .selectExpr("*", f"array_compact(array({failed_rules_sql})) AS failed_rules")
        .selectExpr("*", "NOT base_failed AND size(failed_rules) = 0 AS kept")
    )


def _is_outlier(rule: QualityRule, policy: ThresholdPolicy) -> str:
    margin = f"{rule.name}.reach * sqrt(greatest(try_divide({policy.steady_words}, n_words), 1))"
    signal = f"IF(base_failed, NULL, {rule.signal})"
    return f"{signal} NOT BETWEEN {rule.name}.low - {margin} AND {rule.name}.high + {margin}"


def _compute_counts(
    docs: DataFrame, group_by: Sequence[str], id_col: str, text_col: str
) -> DataFrame:
    """Return ``(id, doc, group, COUNTS, base_failed)``. ``group`` is an array, so its elements compare null-safely."""
    group_sql = ", ".join(f"string({identifier(name)})" for name in group_by)
    texts_df = docs.selectExpr(
        f"{identifier(id_col)} AS id",
        f"{document_key(id_col, text_col, *group_by)} AS doc",
        f"CAST(array({group_sql}) AS ARRAY<STRING>) AS group",
        f"{text_or_empty(text_col)} AS text",
    )
    lines_sql = f"filter(split(text, '\\n'), line -> line RLIKE {literal(WORD)})"
    counts_df = with_computed(
        with_computed(texts_df, words=words("text"), lines=lines_sql),
        n_words="size(words)",
        word_chars="length(concat_ws('', words))",
        n_symbols=_n_matches("[#*$%&|<>]"),
        n_dup_lines="size(lines) - size(array_distinct(lines))",
        n_repeat_words=_n_repeat_words("words"),
        n_lines="size(lines)",
        n_upper=_n_matches(r"\p{Lu}"),
        n_non_letters=_n_matches(rf"[^\p{{L}}{SPACE}\p{{M}}]"),
    )
    return counts_df.selectExpr(
        "id", "doc", "group", *(f"bigint({name}) AS {name}" for name in COUNTS)
    ).selectExpr(
        "*",
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words AS base_failed",
    )


def _n_matches(pattern: str) -> str:
    return f"regexp_count(text, {literal(pattern)})"


def _n_repeat_words(word_array: str) -> str:
    """Build SQL that counts the words in repeated n-grams. Only n-grams with duplicate hashes are compared as text."""
    ngram = f"slice(w, start + 1, {REPEAT_WINDOW})"
    starts = f"sequence(0, size(w) - {REPEAT_WINDOW})"
    duplicate_starts = _filter_duplicate_starts(
        _filter_duplicate_starts(starts, "hashes[start]"), f"concat_ws(' ', {ngram})"
    )
    covered_length = total_length(
        covered_spans(f"sort_array({duplicate_starts})", REPEAT_WINDOW)
    )
    count_sql = f"IF(size(array_distinct(hashes)) = size(hashes), 0L, {covered_length})"
    count_with_hashes_sql = let(
        "hashes", f"transform({starts}, start -> xxhash64({ngram}))", count_sql
    )
    return let(
        "w", word_array, f"IF(size(w) > {REPEAT_WINDOW}, {count_with_hashes_sql}, 0L)"
    )


def _filter_duplicate_starts(starts: str, key: str) -> str:
    """Build SQL that keeps the start positions whose ``key``, an expression over ``start``, occurs more than once."""
    sorted_sql = f"sort_array(transform({starts}, start -> named_struct('key', {key}, 'start', start)))"
    duplicates_sql = "filter(ordered, (x, k) -> x.key = get(ordered, k - 1).key OR x.key = get(ordered, k + 1).key)"
    return f"{let('ordered', sorted_sql, duplicates_sql)}.start"


def compute_thresholds(counts_df: DataFrame, policy: ThresholdPolicy) -> DataFrame:
    """Compute the quartiles (``low``, ``high``) and the margin beyond them (``reach``) for each ``group`` and rule."""
    scopes_sql = f"transform(sequence(0, {len(policy.group_by)}), depth -> slice(group, 1, depth))"
    quartiles_df = aggregate(
        counts_df.where("NOT base_failed").selectExpr(
            "*", f"explode({scopes_sql}) AS scope"
        ),
        ["scope"],
        "count(*) AS n_docs",
        *(
            f"percentile_approx({r.signal}, array(0.25, 0.75), {SKETCH_ACCURACY}) AS {r.name}"
            for r in policy.rules
        ),
    )
    quartiles_df = materialize(quartiles_df)
    groups_df = quartiles_df.where(f"size(scope) = {len(policy.group_by)}").selectExpr(
        "scope AS group"
    )
    eligible_df = quartiles_df.where(f"n_docs >= {policy.min_docs} OR size(scope) = 0")
    candidates_df = lookup_join(
        groups_df.selectExpr("group", f"explode({scopes_sql}) AS scope"),
        eligible_df,
        ["scope"],
    )
    return aggregate(
        candidates_df,
        ["group"],
        *(
            f"max_by({_fences(r, policy.fence)}, size(scope)) AS {r.name}"
            for r in policy.rules
        ),
    )


def _fences(rule: QualityRule, iqr_multiplier: float) -> str:
    margin = f"{iqr_multiplier}D * greatest({rule.name}[1] - {rule.name}[0], {rule.min_spread}D)"
    low = f"{rule.name}[0]" if rule.two_sided else "double('-inf')"
    return f"named_struct('low', {low}, 'high', {rule.name}[1], 'reach', {margin})"
