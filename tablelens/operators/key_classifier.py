"""Classify inclusions as foreign keys or spurious, training on tables with declared foreign keys.

The model is naive Bayes over a few categorical features. It stores only counts, so a table is held out by
subtracting its counts. One aggregation yields all leave-one-table-out models, and results are deterministic.
"""

from pyspark.sql import DataFrame

from tablelens.functions.sql import constant, literal
from tablelens.operators.foreign_keys import filter_key_references
from tablelens.operators.overlap import (
    DEFAULT_MIN_INCLUSION_PERCENT,
    compute_containment,
)
from tablelens.relational import aggregate
from tablelens.sources.text_tables import TextTables

# SQL expression for each feature. The constant feature "any" counts the training examples in each class.
FEATURES = {
    "any": "true",
    "names_table": "names_table",
    "same_name": "same_name",
    "coverage": "floor(log(3, coverage))",
    "best_coverage": "candidate_rank = 1",
    "repeats_values": "n_cells > 1.05 * n_values",
    "key_comes_first": "rhs.place = 0",
}
_CANDIDATE_COLUMNS = ["dependent", "referenced", "declared"]


def with_name_features(pairs: DataFrame, tables: TextTables) -> DataFrame:
    """Add column origins (``lhs``, ``rhs``) and name-based features to ``compute_containment`` rows.

    ``names_table`` is true if a stemmed token of the dependent column name is a prefix of a token of the
    referenced table name, e.g. CURRENCY and currencies. ``same_name`` is true if the column names match
    case-insensitively, and ``share_word`` if they have a token in common.
    """
    with_origins = pairs.selectExpr(
        "*",
        f"{tables.origin_of('dependent_id')} AS lhs",
        f"{tables.origin_of('referenced_id')} AS rhs",
    )
    stem = "left(word, greatest(length(word) - 1, 3))"
    in_table_name = f"exists({_tokenize_name('rhs.table_name')}, table_word -> startswith(table_word, {stem}))"
    return with_origins.selectExpr(
        "*",
        f"exists({_tokenize_name('lhs.column_name')}, word -> {in_table_name}) AS names_table",
        "lower(lhs.column_name) = lower(rhs.column_name) AS same_name",
        f"arrays_overlap({_tokenize_name('lhs.column_name')}, {_tokenize_name('rhs.column_name')}) AS share_word",
    )


def labelled_candidates(tables: TextTables) -> DataFrame:
    """Return ``(dependent, referenced, declared, table_name, traits)``. The ``declared`` label is null if unknown."""
    has_labels = constant(
        [header.foreign_keys is not None for header in tables.headers], "ARRAY<BOOLEAN>"
    )
    foreign_keys = constant(tables.foreign_keys(), "ARRAY<ARRAY<STRING>>")
    feature_exprs = ", ".join(
        f"concat('{name}=', {expr})" for name, expr in FEATURES.items()
    )
    candidates = filter_key_references(
        compute_containment(tables.cells()), DEFAULT_MIN_INCLUSION_PERCENT
    )
    return with_name_features(candidates, tables).selectExpr(
        "dependent",
        "referenced",
        f"IF({has_labels}[lhs.table_no], array_contains({foreign_keys}, array(dependent, referenced)), NULL) AS declared",
        "lhs.table_name",
        f"array({feature_exprs}) AS traits",
    )


def train(candidates: DataFrame) -> DataFrame:
    """Fit the model, returning positive and negative example counts per feature as ``(trait, n_true, n_false)``."""
    return _count_features(candidates)


def score(candidates: DataFrame, model: DataFrame) -> DataFrame:
    """Score candidates from any dataset between 0 and 1 using a trained model."""
    return _posterior(
        _explode_features(candidates).join(model, "trait", "left").fillna(0)
    )


def score_held_out(candidates: DataFrame, model: DataFrame) -> DataFrame:
    """Score the model's training candidates using leave-one-table-out cross-validation."""
    held_out = _count_features(candidates, "table_name").toDF(
        "table_name", "trait", "own_true", "own_false"
    )
    counts = (
        _explode_features(candidates)
        .join(model, "trait", "left")
        .join(held_out, ["table_name", "trait"], "left")
        .fillna(0)
    )
    return _posterior(
        counts.selectExpr(
            *_CANDIDATE_COLUMNS,
            "trait",
            "n_true - own_true AS n_true",
            "n_false - own_false AS n_false",
        )
    )


def _tokenize_name(name_expr: str) -> str:
    """Build SQL that strips a trailing "key" or "id" and extracts lowercase tokens of at least three letters."""
    return f"regexp_extract_all(regexp_replace(lower({name_expr}), '(key|id)$', ''), {literal(r'\p{L}{3,}')}, 0)"


def _explode_features(candidates: DataFrame) -> DataFrame:
    return candidates.selectExpr(
        *_CANDIDATE_COLUMNS, "table_name", "explode(traits) AS trait"
    )


def _count_features(candidates: DataFrame, *group_cols: str) -> DataFrame:
    labelled = _explode_features(candidates).where("declared IS NOT NULL")
    return aggregate(
        labelled,
        [*group_cols, "trait"],
        "count_if(declared) AS n_true",
        "count_if(NOT declared) AS n_false",
    )


def _posterior(counts: DataFrame) -> DataFrame:
    """Compute posteriors from the prior log-odds and feature weights. Decimals keep the sum order-independent."""
    weights = counts.selectExpr(
        "*", "CAST(ln((n_true + 0.5) / (n_false + 0.5)) AS DECIMAL(18, 12)) AS weight"
    )
    log_odds = (
        "sum(weight) - (count(*) - 1) * max(IF(trait = 'any=true', weight, NULL))"
    )
    return aggregate(
        weights, _CANDIDATE_COLUMNS, f"1 / (1 + exp(-({log_odds}))) AS score"
    )
