"""Tests for extracting complete articles from synthetic sites, with and without semantic markup."""

import re
from html import unescape

import pytest

from tablelens.llm import html_templates, jobs
from tablelens.llm.html_articles import extract_article_text
from tablelens.llm.html_blocks import Page
from tablelens.llm.html_templates import deduce_templates, extract_main_text
from tests.llm.support import prose, with_conflicting_columns
from tests.support import to_multiset, make_dataframe, sql

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
MENU = "<a href=/>Home</a> | <a href='/a>b'>News</a> | <a href=/c>Contact</a>"
LAYOUTS = {
    "marked.example": """<html><head><title>{title}</title><style>p {{}}</style></head><body class="has-sidebar">
        <header><h1>Site</h1></header><nav>{menu}</nav><div class="cookieBanner">{noise}</div><main><article>
        <header><h1>{title}</h1><div>Posted {n} days ago</div></header>{paragraphs}<div class="ad">{noise}</div>
        <form><label>Mail</label></form><footer>Filed under {n}</footer></article>
        <section id="comments"><article><p>{long_noise}</p></article></section></main><aside>{noise}</aside>""",
    "opaque.example": """<div class=a1>{menu}</div><div class=a2>{noise}</div><div class=a3><div class=b1>
        <h1>{title}</h1><p>Read us every day.</p>{paragraphs}<div>All rights reserved.</div></div>
        <div class=b2><h3>Reactions</h3>{reactions}</div></div><div class=a4>Made in {n} ms</div>""",
    "table.example": """<form><table><tr><td>{menu}<td>{noise}<tr><td>Weather<br>{noise}
        <td><h1>{title}</h1>{paragraphs}<tr><td>Imprint</table></form>""",
    "plain.example": """<div>{menu}</div><div><h1>{title}</h1></div><div><div>{noise}</div><div>{divs}</div></div>
        <div>{noise}</div>""",
    "shifting.example": """{banner}<div>{menu}</div><div>{noise}</div><div><p>{title}</p>{paragraphs}</div>
        <div>{noise}</div>""",
    "blog.example": """<div id=top><h1>A blog</h1>{menu}</div><div class="post post-{n}"><div class=post-header>
        <h1><a href=/{n}>{title}</a></h1><span>{n} views</span></div><div class=text>{sections}</div></div>
        <div id=c{n}00>{reactions}</div>""",
}


def make_site_pages(n_pages: int) -> tuple[list[tuple], list[tuple]]:
    pages, expected = [], []
    for host, layout in LAYOUTS.items():
        for n in range(n_pages):
            lines = [
                prose(3 if n == 1 else 50, (host, n, k))
                for k in range(1 if n == 1 else 3 + n % 4)
            ]
            lines += ["A saying that many writers like."] * (n % 2 == 0)
            html = layout.format(
                n=n,
                menu=MENU,
                title=prose(4, (host, n)),
                noise=prose(12, n),
                long_noise=prose(400, n),
                paragraphs="".join(f"<p>{line}" for line in lines),
                banner="<div>We use cookies.</div>" * (n % 3 == 0),
                sections="".join(f"<section><p>{line}</section>" for line in lines),
                divs="".join(f"<div>{line}</div>" for line in lines),
                reactions="".join(
                    f"<div class=c><p>{prose(40, (n, k))}</p></div>"
                    for k in range(n % 7)
                ),
            )
            pages.append((len(pages), f"https://{host}/{n}", html))
            expected.append((len(expected), "\n".join([prose(4, (host, n)), *lines])))
    return pages, expected


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d<p>&lt;e&gt; &amp;amp; &#233;&#x1F600;<br>1 < 2",
            ["a bc d", "<e> &amp; é😀", "1 < 2"],
        ),
        (
            '<script>x="</p><p>no"</script><!-- <p>no --><P title="a>b">yes</P><svg/>too<style>no',
            ["yes", "too"],
        ),
        ("<ul><li>a<li>b</ul></div></span>c<p>cut <a hre", ["a", "b", "c", "cut"]),
        ("&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", ["� A"]),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            f"<div class=with-sidebar><div>{MENU * 9}</div><div><p>Short.</div></div>",
            "Short.",
        ),
        (
            f"<form><div>{MENU}</div><div><p>All in a form.</div></form>",
            "All in a form.",
        ),
        (
            "<article><p>Text<div><h3>More</h3><ul><li><a href=a>one</a><li><a href=b>two</a></ul></div>",
            "Text",
        ),
        (
            "<article><h2>T</h2><ul><li>a</ul><table><td>b</table><p><a href=c>c</a> <a href=d>d</a>",
            "T\na\nb\nc d",
        ),
        ("<div hidden>no</div><p style='display: none'>no<p>yes", "yes"),
    ],
)
def test_extracts_article_without_template(html, text):
    assert extract_article_text(Page(html.replace(" | ", " ")), (), {}) == text


def test_extracts_articles_from_multiple_layouts(spark):
    pages, expected = make_site_pages(12)
    assert dict(
        extract_main_text(make_dataframe(spark, pages, PAGES_SCHEMA))
        .select("page_id", "text")
        .collect()
    ) == dict(expected)


@pytest.mark.parametrize("is_large", [False, True])
def test_infers_template_for_rare_layout_on_high_volume_host(
    spark, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(html_templates, "WHOLE_TEMPLATE_TOKENS", 1)
    pages, expected = [(200, None, None)], {200: ""}
    for n in range(200):
        # Synthetic pages: eight use the rare layout, and the last five contain the same article.
        article_id = min(n, 195)
        css_class, boilerplate = (
            ("rare", "Read us every day.") if n < 8 else ("usual", "Tell your friends.")
        )
        title = prose(4, ("title", article_id))
        text = prose(50, article_id)
        html = f"<div class=ad>{n}</div><div class={css_class}><h1>{title}</h1><p>{boilerplate}<p>{text}</div>"
        pages.append((n, f"https://busy.example/{n}", html))
        expected[n] = f"{title}\n{text}"
    assert (
        dict(
            extract_main_text(make_dataframe(spark, pages, PAGES_SCHEMA))
            .select("page_id", "text")
            .collect()
        )
        == expected
    )


def test_infers_nested_equivalence_classes_and_rejects_unordered_ones(spark):
    def make_html(n: int) -> str:
        unordered_headings = (
            ["<h2>One</h2>", "<h3>Two</h3>"][:: 1 if n % 2 else -1] if n < 6 else []
        )
        return f"<div>Fixed<ul>{f'<li><h4>Item</h4>{n}' * (n + 2)}</ul>{''.join(unordered_headings)}</div>"

    tokens = deduce_templates(
        make_dataframe(
            spark,
            [(n, "http://a.example", make_html(n)) for n in range(8)],
            PAGES_SCHEMA,
        )
    ).collect()
    (root_class,) = {token["class"] for token in tokens if token.parent_class is None}
    outer = [(None, False)] * 3 + [(None, True)]
    inner = [(root_class, False)] * 2 + [(root_class, True)]
    assert to_multiset(
        (token.parent_class, token.is_text) for token in tokens
    ) == to_multiset(outer + inner)


def test_handles_edge_case_rows(spark):
    long_text = prose(100_000, 1)
    rows = [
        (1, None, None, ""),
        (2, "", "", ""),
        (None, None, "bare text", "bare text"),
        (4, "no url at all", f"<nav>{MENU}</nav>", ""),
        (5, "http://deep.example", "<div>" * 20_000 + long_text, long_text),
        (
            6,
            "http://tie.example",
            "<div id=a>left</div><div id=b>rite</div>",
            "left\nrite",
        ),
        *[(7, "http://same.example", "<p>the same page", "the same page")] * 6,
        *[
            (
                n,
                "http://copies.example",
                f"<div class=ad>{n}</div><h1>One</h1><p>story",
                "One\nstory",
            )
            for n in range(8, 14)
        ],
    ]
    pages = with_conflicting_columns(
        make_dataframe(spark, [row[:3] for row in rows], PAGES_SCHEMA),
        "text",
        "host",
        "fixed",
        "roles",
    )
    assert to_multiset(
        extract_main_text(pages).select("page_id", "text", "host")
    ) == to_multiset((r[0], r[3], "mine") for r in rows)
    assert extract_main_text(make_dataframe(spark, [], PAGES_SCHEMA)).count() == 0


def test_page_articles_job_matches_reference(spark, sample_dir):
    expected = []
    for page_id, url, html in sql(sample_dir, "FROM pages"):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        text = "\n".join(
            " ".join(unescape(part).split())
            for part in re.split("<[^>]*>", article)
            if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(jobs.page_articles(spark, sample_dir)) == to_multiset(expected)
