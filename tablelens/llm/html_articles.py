"""Select the blocks that form a page's article from its non-template content."""

import re
from collections import Counter
from collections.abc import Collection, Iterable, Mapping

from tablelens.llm.html_blocks import CONTAINERS, Block, Element, Page

# Tags, and keywords in classes, ids and ARIA roles, that indicate article content or boilerplate.
ARTICLE_MARKERS = frozenset("article entry main post story".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination"
    " popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
NAME_WORD = re.compile(r"[A-Z]?[a-z][a-z0-9]*|[A-Z0-9]+[a-z0-9]*")
# Modifiers such as "has-sidebar" describe the surrounding layout, not the element itself.
MODIFIER = re.compile(r"\b(?:has|no|with|without)[-_]\w+")

# Fractions of an element's non-link text. The search descends into a child with DOMINANT_SHARE, or with LANDMARK_SHARE
# and a landmark (h1, article or main). Without a landmark, it stops at an element with OWN_SHARE in its own paragraphs.
DOMINANT_SHARE = 0.6
LANDMARK_SHARE = 0.15
OWN_SHARE = 0.15
# Weight of the host's average text lengths relative to the page's own. Averages help find a short article next to
# a long ad, but are misleading when an optional element has shifted the roles of its siblings.
HOST_WEIGHT = 0.7
# An element with multiple links is a menu if its fraction of non-link text is below this threshold.
MENU_PLAIN_SHARE = 0.25


def extract_article_text(
    page: Page,
    template_tokens: Collection[int],
    avg_length_by_role: Mapping[int, float],
) -> str:
    """Return the article text, one block per line.

    ``template_tokens`` identifies the template's static text, and ``avg_length_by_role`` maps each template role
    to the average number of characters in its slot per page. Both are empty if the host has no template.
    """
    boilerplate = _find_boilerplate(page)
    candidates = [block for block in page.blocks if block.element not in boilerplate]
    # A headline with only empty slots means every page showed this same article, so don't strip it as template text.
    if not _find_headlines(candidates) or any(
        avg_length_by_role.get(block.element.role, 1) > 0.5 for block in candidates
    ):
        candidates = [
            block for block in candidates if block.token not in template_tokens
        ]

    n_blocks = Counter(block.element.role for block in candidates)

    def estimate_length(block: Block) -> float:
        role = block.element.role
        return (
            avg_length_by_role[role] / n_blocks[role]
            if avg_length_by_role.get(role, 0) > 0.5
            else block.n_plain
        )

    page_lengths = _subtree_sums(
        page, ((block.element, block.n_plain) for block in candidates)
    )
    avg_lengths = _subtree_sums(
        page, ((block.element, estimate_length(block)) for block in candidates)
    )
    main = _find_main_element(page, candidates, page_lengths, avg_lengths)
    article_blocks = [
        block for block in candidates if main.start < block.position < main.end
    ]
    preceding_headlines = (
        []
        if _find_headlines(article_blocks)
        else [
            block
            for block in _find_headlines(candidates)
            if block.position < main.start
        ]
    )
    return "\n".join(block.text for block in preceding_headlines[-1:] + article_blocks)


def _find_main_element(
    page: Page, candidates: list[Block], page_lengths: Counter, avg_lengths: Counter
) -> Element:
    """Descend from the root while one container dominates, scored by its page and host-average text lengths."""
    headline_counts = _subtree_sums(
        page, ((block.element, 1) for block in _find_headlines(candidates))
    )
    article_lengths = _subtree_sums(
        page,
        ((e, page_lengths[e]) for e in page.elements if e.tag in ("article", "main")),
    )

    def score(element: Element) -> float:
        return (
            page_lengths[element] ** (1 - HOST_WEIGHT)
            * avg_lengths[element] ** HOST_WEIGHT
        )

    main = page.elements[0]
    while main.tag != "article":
        containers = [
            child
            for child in main.children
            if child.tag in CONTAINERS and page_lengths[child]
        ]
        if landmark_children := [
            child
            for child in containers
            if (headline_counts[child] or article_lengths[child])
            and any(
                lengths[child] >= LANDMARK_SHARE * lengths[main]
                for lengths in (page_lengths, avg_lengths)
            )
            and page_lengths[child]
            > sum(
                page_lengths[grandchild]
                for grandchild in child.children
                if grandchild.tag == "h1"
            )
        ]:
            main = max(
                landmark_children,
                key=lambda child: (
                    article_lengths[child] > 0 and headline_counts[child] > 0,
                    score(child),
                ),
            )
            continue
        best = max(containers, key=score, default=None)
        own_length = page_lengths[main] - sum(
            page_lengths[child]
            for child in main.children
            if child.tag in CONTAINERS or child.tag == "h1"
        )
        if (
            not best
            or own_length >= OWN_SHARE * page_lengths[main]
            or score(best) < DOMINANT_SHARE * sum(map(score, containers))
        ):
            break
        if any(
            _are_similar_siblings(best, other)
            for other in containers
            if other is not best
        ):
            break
        main = best
    return main


def _are_similar_siblings(left: Element, right: Element) -> bool:
    """Return whether two siblings repeat the same structure, such as the sections of an article."""
    return (left.tag, left.names) == (right.tag, right.names) and bool(
        left.names or left.tag == "section"
    )


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements that the page's markup identifies as boilerplate, including their descendants."""
    root, *elements = page.elements
    n_plain = _subtree_sums(
        page, ((block.element, block.n_plain) for block in page.blocks)
    )
    landmark_counts = _subtree_sums(
        page, ((element, 1) for element in elements if element.tag in ("h1", "main"))
    )
    boilerplate = _find_menus(page) - set(+landmark_counts)
    in_article = set()
    in_article_header = set()
    for element in elements:
        tag, parent = element.tag, element.parent
        words = {
            word.lower() for word in NAME_WORD.findall(MODIFIER.sub("", element.names))
        }
        markers = (words & BOILERPLATE_WORDS) | ({tag} & BOILERPLATE_TAGS)
        if parent in in_article or not ARTICLE_MARKERS.isdisjoint({tag, *words}):
            in_article.add(element)
        if parent in in_article_header or (
            markers == {"header"}
            and element in in_article
            and parent not in boilerplate
        ):
            in_article_header.add(element)

        # A wrapper such as <div class="sidebar-layout">, or a page-wide <form>, contains the article itself.
        is_wrapper = landmark_counts[element] and (
            tag in ARTICLE_MARKERS or 2 * n_plain[element] > n_plain[root]
        )
        is_page_form = tag == "form" and element.children and root.children == [element]
        is_boilerplate = markers and not is_wrapper and not is_page_form
        is_headline = tag == "h1" and element in in_article_header
        if (
            parent in boilerplate or element.is_hidden or is_boilerplate
        ) and not is_headline:
            boilerplate.add(element)
    return boilerplate


def _find_menus(page: Page) -> set[Element]:
    """Find elements with high link density, along with their headings. Menus are excluded from ancestor counts."""
    menus = set()
    n_links = Counter()
    n_plain = Counter()
    n_chars = Counter()
    for block in page.blocks:
        if block.element.tag not in HEADINGS:
            n_plain[block.element] += block.n_plain
            n_chars[block.element] += len(block.text)
    for element in reversed(page.elements[1:]):
        n_links[element] += element.n_links
        is_link_dense = (
            n_links[element] > 1
            and n_plain[element] < MENU_PLAIN_SHARE * n_chars[element]
        )
        if (is_link_dense and element.tag != "p") or not (
            n_chars[element] or menus.isdisjoint(element.children)
        ):
            menus.add(element)
        else:
            for counts in (n_links, n_plain, n_chars):
                counts[element.parent] += counts[element]
    return menus


def _find_headlines(blocks: list[Block]) -> list[Block]:
    return [block for block in blocks if block.element.tag == "h1"]


def _subtree_sums(page: Page, values: Iterable[tuple[Element, float]]) -> Counter:
    sums = Counter()
    for element, value in values:
        sums[element] += value
    for element in reversed(page.elements[1:]):
        sums[element.parent] += sums[element]
    return sums
