"""Deduplicate runs of lines across a corpus using winnowing. Uses only DataFrame operations.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum line hash in every window of
``min_run`` lines. Identical windows select the same line, so every repeated run contains a shared
fingerprint and only those positions need to be checked. Candidates are extended in both directions and
compared by grouping rather than pairwise, so the cost of even a very common line is linear in its number
of occurrences. Only hashes are shuffled until the final step, which shuffles the texts with runs to remove.
"""

from pyspark.sql import DataFrame

from tablelens.functions.sql import identifier, indexes, let, literal
from tablelens.llm.corpus import (
    WORD,
    covered_spans,
    document_key,
    text_or_empty,
    total_length,
    join_sparse_annotations,
    remove_spans,
)
from tablelens.relational import aggregate, lookup_join, with_computed
from tablelens.sources.workspace import (
    eager_shuffle_cleanup,
    keeps_only_result,
    materialize,
)

# Whitespace trimmed from both ends of a line before comparison.
PADDING = " \t\v\f\r"


def remove_repeated_lines(
    docs: DataFrame, min_run: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every run of ``min_run`` lines that also starts at an earlier position in the corpus.

    Occurrences are ordered by document id, then by line position. Lines are split on ``\\n`` and trimmed
    before comparison. Blank lines are ignored when matching runs and are removed only when they fall
    between two removed lines. Overwrites the text column and adds ``n_lines``, ``n_removed_lines`` and
    ``removed_runs``, all of which count only non-blank lines.

    Null and empty texts are unchanged, and long texts are not truncated. Null ids sort last, and texts
    sharing an id are ordered by hash. Rows with the same id and text are treated as one document and get
    the same result. Existing columns with the output names are overwritten. Empty input yields empty output.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        runs = repeated_runs(docs, min_run, id_col, text_col)
    lines = f"split({text_or_empty(text_col)}, '\\n')"
    return join_sparse_annotations(
        docs,
        document_key(id_col, text_col),
        runs,
        lambda annotation: {
            text_col: f"IF({annotation} IS NULL, {identifier(text_col)}, {_remove_runs(lines, f'{annotation}.runs')})",
            "n_lines": f"bigint(size(filter({lines}, line -> {_is_non_blank('line')})))",
            "n_removed_lines": total_length(f"{annotation}.runs"),
            "removed_runs": f"coalesce({annotation}.runs, array())",
        },
    )


@keeps_only_result
def repeated_runs(
    docs: DataFrame, min_run: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``(doc, runs)`` for documents with duplicate runs, merged into maximal spans of non-blank lines."""
    if min_run < 1:
        raise ValueError("a run has at least one line")
    fingerprints = materialize(_select_fingerprints(docs, min_run, id_col, text_col))
    shared = (
        aggregate(fingerprints, ["fingerprint"], "count(*) AS n")
        .where("n > 1")
        .select("fingerprint")
    )
    candidate_runs = materialize(
        _extend_fingerprints(
            lookup_join(fingerprints, shared, ["fingerprint"]), min_run
        )
    )
    first_seen = aggregate(
        candidate_runs, ["run"], "min(struct(doc, start)) AS earliest", "count(*) AS n"
    ).where("n > 1")
    duplicate_runs = lookup_join(candidate_runs, first_seen, ["run"]).where(
        "struct(doc, start) > earliest"
    )
    run_starts = aggregate(
        duplicate_runs, ["doc"], "sort_array(collect_set(start)) AS starts"
    )
    return run_starts.selectExpr("doc", f"{covered_spans('starts', min_run)} AS runs")


def _select_fingerprints(
    docs: DataFrame, min_run: int, id_col: str, text_col: str
) -> DataFrame:
    """Return ``(doc, position, fingerprint, context)`` for each line selected by winnowing.

    ``context`` holds the line hashes covered by any window that contains the selected line.
    """
    non_blank_lines = f"filter(split({text_or_empty(text_col)}, '\\n'), line -> {_is_non_blank('line')})"
    keyed = docs.selectExpr(
        f"{document_key(id_col, text_col)} AS doc", f"{non_blank_lines} AS lines"
    )
    hashed = with_computed(
        keyed,
        hashes=f"transform(lines, line -> xxhash64(btrim(line, {literal(PADDING)})))",
    )
    argmin = let(
        "window",
        f"slice(h, s + 1, {min_run})",
        "s + int(array_position(window, array_min(window))) - 1",
    )
    positions = f"array_distinct(transform({indexes(f'size(h) - {min_run - 1}')}, s -> {argmin}))"
    context = f"slice(h, greatest(p - {min_run - 1}, 0) + 1, least(p, {min_run - 1}) + {min_run})"
    rows = f"transform({positions}, p -> named_struct('position', p, 'fingerprint', h[p], 'context', {context}))"
    return hashed.selectExpr("doc", f"inline({let('h', 'hashes', rows)})")


def _extend_fingerprints(fingerprints: DataFrame, min_run: int) -> DataFrame:
    """Return ``(doc, start, run)`` for every window of ``min_run`` lines containing a fingerprint."""
    runs = f"transform(sequence(1, size(context) - {min_run - 1}), k -> slice(context, k, {min_run}))"
    return fingerprints.selectExpr(
        "doc", "position", f"posexplode({runs}) AS (shift, run)"
    ).selectExpr(
        "doc", f"greatest(position - {min_run - 1}, 0) + shift AS start", "run"
    )


def _is_non_blank(line: str) -> str:
    return f"{line} RLIKE {literal(WORD)}"


def _remove_runs(lines: str, runs: str) -> str:
    line_numbers = f"array_compact(transform(all_lines, (line, n) -> IF({_is_non_blank('line')}, n, NULL)))"
    spans = f"transform({runs}, run -> named_struct('start', numbers[run.start], 'end', numbers[run.end - 1] + 1))"
    return let(
        "all_lines",
        lines,
        f"concat_ws('\\n', {remove_spans('all_lines', let('numbers', line_numbers, spans))})",
    )
