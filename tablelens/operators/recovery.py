"""Solve digest puzzles by joining them to generated candidates.

Puzzles with the same letters share one pass over the permutations of those letters, and puzzles with the
same reduced alphabet and word length share one pass over the words. Hashing cost therefore scales with the
number of distinct search spaces, not with the number of puzzles.

``key`` names the column that identifies a puzzle; rows with the same key are duplicates and count once.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tablelens.functions.text import DIGEST_LENGTH
from tablelens.operators import keyspace
from tablelens.operators.bloom import bloom_prefilter
from tablelens.operators.keyspace import N_ORDERINGS, N_WORDS
from tablelens.operators.puzzles import DECODING_COST, IS_VALID, MAX_FACTORIAL, N_HINTS
from tablelens.relational import (
    aggregate,
    broadcast_if_small,
    is_small,
    force_shuffle_join,
)
from tablelens.sources.workspace import materialize, materialize_with_metrics

# A puzzle that exceeds either limit is reported as too_large instead of being searched.
MAX_LETTERS = 11
MAX_WORDS = 10_000_000

IS_DECODABLE = f"{IS_VALID} AND length(alphabet) <= {MAX_LETTERS}"


class Candidates(NamedTuple):
    """A lazily evaluated candidate table, with its exact row count and the number of digests to look up."""

    rows: DataFrame
    n_rows: int
    n_sought: int

    def find(
        self, targets: DataFrame, digest_col: str, space_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Join targets to candidates by digest, restricted to the same search space if ``space_keys`` is given.

        Spark cannot estimate generator output cardinality, so the known counts determine the join strategy:
        broadcast the smaller side if it is small enough, otherwise shuffle both by digest. When most
        candidates cannot match, a Bloom filter drops them before the shuffle.
        """
        candidates = self.rows
        join_keys = [*space_keys, digest_col]
        if self.n_sought > self.n_rows:
            return targets.join(broadcast_if_small(candidates, self.n_rows), join_keys)
        if not is_small(self.n_sought) and self.n_rows > 2 * self.n_sought:
            candidates = bloom_prefilter(candidates, targets, self.n_sought, digest_col)
        return candidates.join(broadcast_if_small(targets, self.n_sought), join_keys)


def filter_decodable(puzzles: DataFrame) -> DataFrame:
    """Keep valid puzzles whose alphabet is small enough to enumerate, adding ``letters`` in code point order."""
    return puzzles.where(IS_DECODABLE).selectExpr(
        "*", f"{_sort_letters('alphabet')} AS letters"
    )


def possible_hints(lettered: DataFrame) -> Candidates:
    """Generate all candidate hints for the ``letters`` of decodable puzzles."""
    alphabets, n_rows, n_targets = materialize_with_metrics(
        aggregate(lettered, ["letters"], f"sum({N_HINTS}) AS n_sought"),
        f"sum({N_ORDERINGS})",
        "sum(n_sought)",
    )
    return Candidates(
        keyspace.hint_space(alphabets, n_rows or 0), n_rows or 0, n_targets or 0
    )


# Provides candidate hints for the given puzzles, either generated on demand or read from a stored table.
HintSource = Callable[[DataFrame], Candidates]


def build_word_candidates(targets: DataFrame) -> Candidates:
    """Generate all candidate words for the ``letters`` and ``word_length`` of the pending targets."""
    search_spaces, n_rows, n_targets = materialize_with_metrics(
        _open(targets).groupBy("letters", "word_length").count(),
        f"sum(bigint({N_WORDS}))",
        "sum(count)",
    )
    return Candidates(
        keyspace.word_space(search_spaces, n_rows or 0), n_rows or 0, n_targets or 0
    )


def explode_hints(lettered: DataFrame, key: str) -> DataFrame:
    """Return ``(key, letters, hint_index, hint_digest)`` per hint; the digest is null if its length is invalid."""
    hints = lettered.selectExpr(
        key, "letters", "posexplode(hints) AS (hint_index, hint)"
    )
    return hints.selectExpr(
        key,
        "letters",
        "hint_index",
        f"{_limit_to_digest_length('hint')} AS hint_digest",
    )


def decode_hints(puzzles: DataFrame, key: str = "puzzle_id") -> DataFrame:
    """Return ``(key, hint_index, hint_text, excluded_letter)`` for each hint that excludes a letter."""
    return _match_hints(puzzles, key, possible_hints).distinct()


def reduce_alphabets(
    puzzles: DataFrame, key: str = "puzzle_id", hint_source: HintSource = possible_hints
) -> DataFrame:
    """Replace each distinct puzzle's hints with ``letters_left``, ``n_hints``, ``n_unmatched`` and ``n_excluded``."""
    decoded_hints = aggregate(
        _match_hints(puzzles, key, hint_source),
        [key],
        "collect_set(struct(hint_index, excluded_letter)) AS decoded",
    )
    distinct_puzzles = puzzles.selectExpr(
        "* EXCEPT (hints)", f"{N_HINTS} AS n_hints"
    ).distinct()
    excluded_letters = "coalesce(decoded.excluded_letter, array())"
    return distinct_puzzles.join(
        force_shuffle_join(decoded_hints), key, "left"
    ).selectExpr(
        *distinct_puzzles.columns,
        f"array_join(array_except(split(alphabet, ''), {excluded_letters}), '') AS letters_left",
        f"n_hints - size({excluded_letters}) AS n_unmatched",
        f"size(array_distinct({excluded_letters})) AS n_excluded",
    )


def build_search_targets(
    puzzles: DataFrame, key: str = "puzzle_id", hint_source: HintSource = possible_hints
) -> DataFrame:
    """Return one row per puzzle with its remaining ``letters``; ``status`` is set if it cannot be searched."""
    status_expr = f"""CASE
        WHEN NOT {IS_VALID} THEN 'invalid'
        WHEN length(alphabet) > {MAX_LETTERS} OR {N_WORDS} > {MAX_WORDS} THEN 'too_large'
    END"""
    reduced = reduce_alphabets(puzzles, key, hint_source).selectExpr(
        "*", f"{_sort_letters('letters_left')} AS letters"
    )
    return reduced.selectExpr(
        *puzzles.drop("hints").columns, "letters", f"{status_expr} AS status"
    )


def solve(
    puzzles: DataFrame, key: str = "puzzle_id", hint_source: HintSource = possible_hints
) -> DataFrame:
    """Return one row per puzzle with its ``plaintext`` and ``status``: solved, not_found, too_large or invalid."""
    return _search_plaintexts(build_search_targets(puzzles, key, hint_source), key)


def solve_records(
    records: DataFrame, hint_source: HintSource = possible_hints
) -> DataFrame:
    """Solve parsed, stored file records by ``record_id``, since puzzle ids may be null or duplicated."""
    puzzles = records.select(
        "record_id", "puzzle_id", "alphabet", "word_length", "digest", "hints"
    )
    return solve(puzzles, "record_id", hint_source).select(
        "record_id", "puzzle_id", "status", "plaintext"
    )


def solve_without_hints(puzzles: DataFrame, key: str = "puzzle_id") -> DataFrame:
    """Brute-force the full alphabet where that is cheaper than decoding a hint; otherwise report needs_hints."""
    status_expr = f"""CASE
        WHEN NOT {IS_VALID} THEN 'invalid'
        WHEN length(alphabet) > {MAX_FACTORIAL} THEN 'too_large'
        WHEN {N_WORDS} >= {DECODING_COST} OR {N_WORDS} > {MAX_WORDS} THEN 'needs_hints'
    END"""
    with_letters = (
        puzzles.drop("hints")
        .distinct()
        .selectExpr("*", f"{_sort_letters('alphabet')} AS letters")
    )
    return _search_plaintexts(
        with_letters.selectExpr("*", f"{status_expr} AS status"), key
    )


def match_digests(puzzles: DataFrame, key: str = "puzzle_id") -> DataFrame:
    """Look up each digest among the candidates of all puzzles, returning ``(digest, n_puzzles, plaintext)``."""
    targets, n_targets = materialize_with_metrics(
        build_search_targets(puzzles, key), "count(*)"
    )
    digest_counts = aggregate(
        targets.where("digest IS NOT NULL"), ["digest"], "count(*) AS n_puzzles"
    )
    target_digests = digest_counts.selectExpr(
        f"{_limit_to_digest_length('digest')} AS word_digest"
    )
    matched = (
        build_word_candidates(targets)
        ._replace(n_sought=n_targets)
        .find(target_digests, "word_digest")
    )
    plaintexts = matched.selectExpr(
        "word_digest AS digest", "word AS plaintext"
    ).distinct()
    return digest_counts.join(force_shuffle_join(plaintexts), "digest", "left")


def _match_hints(puzzles: DataFrame, key: str, hint_source: HintSource) -> DataFrame:
    with_hints = filter_decodable(puzzles).where("size(hints) > 0")
    matched = hint_source(with_hints).find(
        explode_hints(with_hints, key), "hint_digest", ["letters"]
    )
    return matched.select(key, "hint_index", "hint_text", "excluded_letter")


def _search_plaintexts(targets: DataFrame, key: str) -> DataFrame:
    targets = materialize(targets)
    target_digests = _open(targets).selectExpr(
        key, "letters", "word_length", "digest AS word_digest"
    )
    matched = build_word_candidates(targets).find(
        target_digests, "word_digest", ["letters", "word_length"]
    )
    return targets.join(
        force_shuffle_join(matched.select(key, "word")), key, "left"
    ).selectExpr(
        *targets.drop("letters", "status").columns,
        "coalesce(status, IF(word IS NULL, 'not_found', 'solved')) AS status",
        "word AS plaintext",
    )


def _open(targets: DataFrame) -> DataFrame:
    return targets.where("status IS NULL AND letters != ''")


def _limit_to_digest_length(expr: str) -> str:
    """Null out values of the wrong length to bound the size of broadcast rows.

    A filter would be propagated to the candidate side of the join, computing each hash twice.
    """
    return f"IF(octet_length({expr}) = {DIGEST_LENGTH}, {expr}, NULL)"


def _sort_letters(letters: str) -> str:
    return f"array_join(sort_array(split({letters}, '')), '')"
