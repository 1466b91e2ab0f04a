"""Candidate tables for hash puzzles: all permutations and words over an alphabet, with their digests.

Each keyspace is partitioned across tasks by prefix index. Each task decodes its prefixes and appends all
suffixes in generated code, so a large keyspace is never held in memory or processed by a single task.
"""

from itertools import permutations

from pyspark.sql import DataFrame

from tablelens.functions.sql import constant, indexes
from tablelens.functions.text import sha256

N_ORDERINGS = "factorial(length(letters))"
N_WORDS = "pow(length(letters), word_length)"

MIN_TASK_CANDIDATES = 20_000
MAX_TASK_CANDIDATES = 5_000_000
BLOCKS_PER_TASK = 32

# Maximum length of a permutation's suffix, and maximum number of values for each half of a word's suffix.
TAIL_LETTERS = 5
HALF_TAIL_WORDS = 128


def digest_lookup(df: DataFrame, text: str) -> DataFrame:
    """Build a ``(plaintext, digest)`` lookup table from the distinct non-null values of ``text``."""
    plaintexts = df.selectExpr(f"{text} AS plaintext").dropna().distinct()
    return plaintexts.selectExpr("plaintext", f"{sha256('plaintext')} AS digest")


def hint_space(alphabets: DataFrame, n_candidates: int) -> DataFrame:
    """Return ``(letters, hint_text, excluded_letter, hint_digest)`` for all permutations that omit one letter.

    ``alphabets`` must have distinct ``letters``, and ``n_candidates`` is the sum of their ``N_ORDERINGS``.
    """
    suffix_length = f"least(length(letters), {TAIL_LETTERS})"
    prefixes = _distribute_prefixes(
        alphabets.select("letters"),
        N_ORDERINGS,
        f"factorial({suffix_length})",
        n_candidates,
    )

    # Decode the prefix index as a mixed-radix number, where each digit selects one of the unused letters.
    next_letter = (
        "substring(state.rest, int(state.head_no % length(state.rest)) + 1, 1)"
    )
    decode_expr = f"""aggregate(
        {indexes(f"(length(letters) - {suffix_length})")},
        named_struct('head', '', 'rest', letters, 'head_no', head_no),
        (state, place) -> named_struct(
            'head', concat(state.head, {next_letter}),
            'rest', replace(state.rest, {next_letter}),
            'head_no', state.head_no div length(state.rest)),
        state -> struct(state.head, array_prepend(split(state.rest, ''), '') AS rest))"""
    with_suffixes = prefixes.selectExpr(
        "letters", f"inline(array({decode_expr}))"
    ).selectExpr("*", f"explode({_suffix_permutations()}[size(rest) - 1]) AS tail")
    hint_text = f"concat(head, {', '.join(f'rest[tail[{pos}]]' for pos in range(1, TAIL_LETTERS))})"
    hints = with_suffixes.selectExpr(
        "letters", f"{hint_text} AS hint_text", "rest[tail[0]] AS excluded_letter"
    )
    return hints.selectExpr("*", f"{sha256('hint_text')} AS hint_digest")


def word_space(keyspaces: DataFrame, n_candidates: int) -> DataFrame:
    """Return ``(letters, word_length, word, word_digest)`` for all words of each length, allowing repeated letters.

    ``keyspaces`` must have distinct ``(letters, word_length)`` rows with non-empty ``letters``, and
    ``n_candidates`` is the sum of their ``N_WORDS``. Each word is a prefix followed by two suffix halves,
    both drawn from the same small array.
    """
    half_length = f"int(least(word_length div 2, log(greatest(length(letters), 2), {HALF_TAIL_WORDS})))"
    with_lengths = keyspaces.selectExpr(
        "letters",
        "word_length",
        f"{half_length} AS half",
        f"word_length - 2 * {half_length} AS head_length",
    )
    prefixes = _distribute_prefixes(
        with_lengths,
        f"bigint({N_WORDS})",
        "bigint(pow(length(letters), 2 * half))",
        n_candidates,
    )
    suffix_halves = f"transform({indexes('int(pow(length(letters), half))')}, half_no -> {_number_to_word('half_no', 'half')})"
    words = (
        prefixes.selectExpr(
            "letters",
            "word_length",
            f"{_number_to_word('head_no', 'head_length')} AS head",
            f"{suffix_halves} AS halves",
        )
        .selectExpr("*", "explode_outer(halves) AS middle")
        .selectExpr("*", "explode_outer(halves) AS ending")
        .selectExpr("letters", "word_length", "concat(head, middle, ending) AS word")
    )
    return words.selectExpr("*", f"{sha256('word')} AS word_digest")


def _distribute_prefixes(
    keyspaces: DataFrame, size: str, n_suffixes: str, n_candidates: int
) -> DataFrame:
    """Generate one row per keyspace and prefix index (``head_no``), scaling partitions with the candidate count.

    Only the start offsets of prefix blocks are shuffled, a few dozen per task.
    """
    parallelism = keyspaces.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        1,
        min(parallelism, n_candidates // MIN_TASK_CANDIDATES),
        n_candidates // MAX_TASK_CANDIDATES,
    )
    block_size = f"({n_candidates // (n_tasks * BLOCKS_PER_TASK)} div {n_suffixes} + 1)"
    n_prefixes = f"({size} div {n_suffixes})"
    blocks = keyspaces.selectExpr(
        "*", f"explode(sequence(0L, {n_prefixes} - 1, {block_size})) AS first_head"
    )
    prefix_indexes = f"explode(sequence(first_head, least(first_head + {block_size}, {n_prefixes}) - 1)) AS head_no"
    return blocks.repartition(n_tasks).selectExpr("*", prefix_indexes)


def _number_to_word(number: str, length: str) -> str:
    """Build SQL that encodes a number as a fixed-length word, using ``letters`` as the digits."""
    digit = f"int({number} div bigint(pow(length(letters), place)) % length(letters))"
    return f"array_join(transform({indexes(length)}, place -> substring(letters, {digit} + 1, 1)), '')"


def _suffix_permutations() -> str:
    """Build a SQL array of all permutations of 1-based letter positions per suffix length, padded with 0 (no letter)."""
    permutations_by_size = [
        [
            [*permutation, *[0] * (TAIL_LETTERS - size)]
            for permutation in permutations(range(1, size + 1))
        ]
        for size in range(TAIL_LETTERS + 1)
    ]
    return constant(permutations_by_size, "ARRAY<ARRAY<ARRAY<INT>>>")
