"""Tests that quality counts match a brute-force reference and thresholds are computed per group."""

from collections import Counter

from tablelens.llm import jobs, quality
from tests.llm.support import (
    make_corpus,
    generate_words,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, sql

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_counts(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def make_symbol_heavy_text(seed: int) -> str:
    return " ".join(f"#{word}" for word in generate_words(60, seed))


def test_counts_match_brute_force_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \n\x0b\n",
        "a a a a a",
        "a a a a a a",
        "é😀 x <b>|#\nsame\n\nsame\nsame \n \n \nsame\r",
        f"a b c d e {prose(40, 1)} a b c d e",
        f"a b c d e {prose(39, 1)} a\nb\tc d e",
        f"{prose(80_000, 2)} {prose(500, 2)}",
    ]
    rows = [(n, text, None, None) for n, text in enumerate(texts)] + [
        (None, prose(20, 3), "en", None)
    ] * 2
    verdicts = quality.assess_quality(
        with_conflicting_columns(
            make_corpus(spark, rows), "n_words", "kept", "group", "words"
        )
    )
    assert to_multiset(verdicts.select(*BASE_COLUMNS)) == to_multiset(
        compute_base_counts(*row[:2]) for row in rows
    )
    assert verdicts.where("kept AND base_failed OR kept IS NULL").count() == 0


def test_thresholds_are_per_source_with_fallback_for_small_sources(spark):
    rows = [(n, prose(60, n), "en", "news") for n in range(200)] + [
        (n, make_symbol_heavy_text(n), "en", "tags") for n in range(200, 240)
    ]
    rows += [
        (300, make_symbol_heavy_text(300), "en", "news"),
        (301, make_symbol_heavy_text(301), "en", "rare"),
        (302, prose(60, 0).upper(), None, None),
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, [*rows, (303, None), rows[0]]), "kept"
    )
    rejected = {
        row.doc_id: row.failed_rules
        for row in quality.assess_quality(docs).where("NOT kept").collect()
    }
    assert rejected == {
        300: ["symbols"],
        301: ["symbols"],
        302: ["upper_case"],
        303: [],
    }
    assert to_multiset(quality.filter_by_quality(docs)) == to_multiset(
        docs.where("doc_id < 300")
    )


def test_threshold_is_inclusive_and_looser_for_short_texts(spark):
    def make_row(doc_id: int, n_words: int, n_symbols: int) -> tuple:
        return doc_id, "#" * n_symbols + prose(n_words, doc_id)

    policy = quality.ThresholdPolicy(
        rules=[quality.QualityRule("symbols", "n_symbols / n_words", 1 / 32)]
    )
    rows = [
        *(make_row(n, 50, 0) for n in range(30)),
        make_row(30, 10, 2),
        make_row(31, 100, 20),
        make_row(32, 80, 10),
    ]
    assert to_multiset(
        quality.assess_quality(make_corpus(spark, rows), policy)
        .where("NOT kept")
        .select("doc_id")
    ) == to_multiset([(31,)])


def test_empty_table(spark):
    assert quality.assess_quality(make_corpus(spark, [])).count() == 0


def test_job_matches_brute_force_and_labels(spark, sample_dir):
    verdicts = jobs.quality_verdicts(spark, sample_dir).collect()
    expected = (
        compute_base_counts(*row)
        for row in sql(sample_dir, "SELECT doc_id, text FROM documents")
    )
    assert to_multiset(
        [row[name] for name in BASE_COLUMNS] for row in verdicts
    ) == to_multiset(expected)
    labels = dict(sql(sample_dir, "SELECT doc_id, quality FROM labels"))
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept)
        for row in verdicts
        if row.doc_id in labels and not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
