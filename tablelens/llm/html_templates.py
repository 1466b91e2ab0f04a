"""Extract the main text of web pages by inferring each host's template from token equivalence classes.

Tokens emitted together by a template have the same count on every page of a host (Arasu and
Garcia-Molina, "Extracting Structured Data from Web Pages", 2003). A token is an element or a text block
qualified by its role (its DOM path). Tokens are grouped by occurrence vector, and the classes that are
frequent, ordered and properly nested form the template. Its variable regions are called slots, and the
article is the part of the template whose slots contain the host's body text.

Occurrence vectors are hashed incrementally, page by page, so a host's pages are never collected in one task.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tablelens.functions.sql import identifier, literal
from tablelens.llm.batches import map_rows
from tablelens.llm.corpus import fresh_name, join_annotations
from tablelens.llm.html_articles import extract_article_text
from tablelens.llm.html_blocks import Page
from tablelens.relational import (
    aggregate,
    broadcast_if_small,
    lookup_join,
    force_shuffle_join,
)
from tablelens.sources.workspace import (
    keeps_only_result,
    materialize,
    materialize_with_metrics,
)

HOST = r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]+)"
TOKENS = """tokens ARRAY<STRUCT<
    token: BIGINT, parent: BIGINT, is_text: BOOLEAN, n: INT, start: INT, end: INT, n_plain: INT>>"""
# Templates with up to this many tokens are joined in full to every page. Above it, pages get only the tokens they contain.
WHOLE_TEMPLATE_TOKENS = 5000


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for accepting an equivalence class as part of a template.

    A class must occur on at least ``min_pages`` distinct pages, regardless of host size, and its tokens must have
    the same order on at least the fraction ``min_ordered`` of those pages.
    """

    min_pages: int = 4
    min_ordered: float = 0.9


def extract_main_text(
    pages: DataFrame,
    evidence: TemplateThresholds = TemplateThresholds(),
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Replace the HTML column with the article ``text``, one block per line in document order.

    Character references are decoded and whitespace within a block is collapsed. Null or empty HTML yields empty
    text, and there is no limit on page length or nesting depth. If a page has a null URL, or its host has too few
    pages for a template, only its own structure is used. Duplicate pages count once towards a template and get
    the same text. If several parts tie for the article, all are kept. Other columns pass through, except an
    existing ``text`` column. Empty input yields empty output.
    """
    templates = deduce_templates(pages, evidence, url_col, html_col)
    if (
        aggregate(templates, ["host"], "count(*) AS n")
        .where(f"n > {WHOLE_TEMPLATE_TOKENS}")
        .isEmpty()
    ):
        join_key = _extract_host(url_col)
        annotations = broadcast_if_small(
            _aggregate_entries(_build_template_entries(templates), "host"),
            templates.count(),
        )
    else:
        join_key = f"xxhash64({_extract_host(url_col)}, {identifier(html_col)})"
        keyed_pages = _with_host(pages, url_col, html_col).selectExpr(
            "*", "xxhash64(host, html) AS page"
        )
        page_tokens = map_rows(
            keyed_pages, ["html"], _extract_tokens, TOKENS
        ).selectExpr("host", "page", "explode(tokens.token) AS token")
        annotations = force_shuffle_join(
            _aggregate_entries(
                lookup_join(
                    page_tokens, _build_template_entries(templates), ["host", "token"]
                ),
                "page",
            )
        )
    tokens_col, roles_col, lengths_col = map(fresh_name, ("fixed", "roles", "prose"))
    annotated = join_annotations(
        pages,
        join_key,
        annotations,
        lambda struct_col: {
            tokens_col: f"{struct_col}.fixed",
            roles_col: f"{struct_col}.slots.token",
            lengths_col: f"{struct_col}.slots.prose",
        },
    )
    return map_rows(
        annotated,
        [html_col, tokens_col, roles_col, lengths_col],
        _extract_article,
        "text STRING",
    )


@keeps_only_result
def deduce_templates(
    pages: DataFrame,
    evidence: TemplateThresholds = TemplateThresholds(),
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return ``(host, class, parent_class, n_pages, token, parent, is_text, mean_plain)`` for each template token.

    ``parent_class`` is the enclosing class, or null for the outermost one. ``parent`` is the token of the
    enclosing element, and ``mean_plain`` is the mean number of non-link characters directly in the token per page.
    A host's template includes the classes from all of its layouts.
    """
    host_pages = _with_host(pages, url_col, html_col)
    parsed = map_rows(host_pages, ["html"], _extract_tokens, TOKENS).selectExpr(
        "*", "xxhash64(tokens) AS page"
    )
    parsed = materialize(parsed.dropDuplicates(["host", "page"]))
    occurrences = parsed.selectExpr("host", "page", "inline(tokens)")

    vectors = aggregate(
        occurrences,
        ["host", "token", "parent", "is_text"],
        "bit_xor(xxhash64(page, n)) AS class",
        "count(*) AS n_pages",
        "avg(n_plain) AS mean_plain",
    ).where(f"n_pages >= {evidence.min_pages}")
    frequent_tokens, n_tokens = materialize_with_metrics(vectors, "count(*)")

    token_classes = broadcast_if_small(
        frequent_tokens.select("host", "token", "class"), n_tokens
    )
    valid_classes = _find_valid_classes(
        lookup_join(force_shuffle_join(occurrences), token_classes, ["host", "token"]),
        evidence,
    )
    parent_classes = frequent_tokens.selectExpr(
        "host", "token AS outside", "class AS parent_class"
    )
    nested_classes = valid_classes.join(parent_classes, ["host", "outside"], "left")
    return frequent_tokens.join(nested_classes, ["host", "class"]).select(
        "host",
        "class",
        "parent_class",
        "n_pages",
        "token",
        "parent",
        "is_text",
        "mean_plain",
    )


def _find_valid_classes(
    occurrences: DataFrame, evidence: TemplateThresholds
) -> DataFrame:
    """Return ``(host, class, outside)`` for classes with a consistent token order and enclosing element.

    ``outside`` is that element, which belongs to another class. A class must also start and end with its own
    markup, so a sentence that many articles happen to share is not treated as template text.
    """
    per_page = aggregate(
        occurrences,
        ["host", "class", "page"],
        "xxhash64(sort_array(collect_list(struct(start, token))).token) AS arrangement",
        "min_by(parent, start) AS outside",
        "NOT min_by(is_text, start) AND NOT max_by(is_text, end) AS is_enclosed",
    )
    variants = aggregate(
        per_page,
        ["host", "class", "arrangement", "outside", "is_enclosed"],
        "count(*) AS n",
    )
    return aggregate(
        variants,
        ["host", "class"],
        "max_by(outside, n) AS outside",
        f"max(IF(is_enclosed, n, 0)) >= {evidence.min_ordered} * sum(n) AS is_valid",
    ).where("is_valid")


def _build_template_entries(templates: DataFrame) -> DataFrame:
    """Return ``(host, token, prose)`` for each static text and slot.

    ``prose`` is the slot's mean character count over the pages that have its role, or null for static text.
    """
    slots = aggregate(
        templates,
        ["host", "IF(is_text, parent, token) AS role"],
        "sum(IF(is_text, -mean_plain, mean_plain) * n_pages) / max(n_pages) AS prose",
    )
    return (
        templates.where("is_text")
        .selectExpr("host", "token", "double(NULL) AS prose")
        .union(slots)
    )


def _aggregate_entries(entries: DataFrame, key: str) -> DataFrame:
    return aggregate(
        entries,
        [key],
        "collect_set(token) FILTER (WHERE prose IS NULL) AS fixed",
        "collect_set(struct(token, prose)) FILTER (WHERE prose IS NOT NULL) AS slots",
    )


def _with_host(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    host_pages = pages.selectExpr(
        f"{_extract_host(url_col)} AS host", f"{identifier(html_col)} AS html"
    )
    return host_pages.where("host != '' AND html != ''")


def _extract_host(url_col: str) -> str:
    return f"lower(regexp_extract(trim({identifier(url_col)}), {literal(HOST)}, 1))"


def _extract_tokens(source: str) -> tuple[list[tuple]]:
    """Return a page's distinct tokens with their occurrence counts and position ranges."""
    page, tokens = Page(source), {}

    def record_token(
        token: int,
        parent: int | None,
        is_text: bool,
        start: int,
        end: int,
        n_plain: int,
    ) -> None:
        *_, count, first_start, _, prev_n_plain = tokens.get(token, (0, start, end, 0))
        tokens[token] = (
            token,
            parent,
            is_text,
            count + 1,
            first_start,
            end,
            prev_n_plain + n_plain,
        )

    n_plain = Counter()
    for block in page.blocks:
        n_plain[block.element] += block.n_plain
        record_token(
            block.token,
            block.element.role,
            True,
            block.position,
            block.position,
            block.n_plain,
        )
    for element in page.elements:
        record_token(
            element.role,
            element.parent and element.parent.role,
            False,
            element.start,
            element.end,
            n_plain[element],
        )
    return (list(tokens.values()),)


def _extract_article(source: str | None, *template: np.ndarray | None) -> tuple[str]:
    template_tokens, roles, avg_lengths = (
        [] if column is None else column.tolist() for column in template
    )
    return (
        extract_article_text(
            Page(source), set(template_tokens), dict(zip(roles, avg_lengths))
        ),
    )
