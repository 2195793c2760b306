"""Tests for main text extraction on synthetic HTML pages, with and without semantic markup."""

import re
from math import exp, sqrt
from random import Random
from statistics import fmean

import numpy as np
import pytest

from ordermill.llm import html_text
from ordermill.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    main_text,
    smoothed,
)
from ordermill.sources.tables import create_local_df
from tests.llm.corpus import get_physical_plan, random_text, with_conflicting_columns
from tests.support.comparing import collect_sorted

FIRST, SECOND, OTHER = (random_text(Random(seed), 70) for seed in range(3))
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><h2>Part</h2><ul><li>One<li>Two</ul><p>{SECOND}</p><p>End.</p>"
ARTICLE = f"Title {FIRST} Yes. Part One Two {SECOND} End."
LINKS = "<ul>" + "<li><a href='/x'>Section</a></li>" * 6 + "</ul>"
HEAD = "<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>var p = '</p>';</script></head>"
LAYOUTS = {
    "semantic tags": f"""{HEAD}<body><header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>
        <section id="comments"><article><p>{OTHER * 5}</p></article></section></main>
        <aside><p>{OTHER}</p></aside><footer>{OTHER}</footer>""",
    "telling classes": f"""<div class="cookie-notice">{OTHER}</div><div class="page has-sidebar"><div>{BODY}</div>
        <div class="leftSidebar"><p>{OTHER}</p></div></div><div id="site_footer"><p>Imprint</p></div>""",
    "no hints": f"""<div>{LINKS}</div><div><b>Buy</b> <i>now</i></div><div><div>{BODY}</div><div><h3>More</h3>{LINKS}
        </div></div><div><p><b>Ann</b> <i>said</i>: nice one</p></div><div>&copy; Site</div>""",
    "long comments without hints": f"""<div class="a"><p>{OTHER}</p></div><div class="b"><div class="c">{BODY}</div>
        <div class="d">{f"<div class='e'><a href='/u'>Ann</a><p>{OTHER}</p></div>" * 9}</div></div>""",
    "a sidebar without hints": f"<div>{BODY}</div><div><h3>About</h3><p>{OTHER[:200]}</p>{LINKS}</div>",
    "title apart": f"<main><div>{BODY.replace('</h1>', '</h1><span>Monday</span></div><div>')}</div></main><p>{OTHER}",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>Offer<tr><td>Imprint</table>",
    "form around all": f"<form><div>Login</div><article>{BODY}<form>Mail: <input><button>Go</button></form></article>",
    "adverts within": "<article>"
    + BODY.replace(
        "<h2>", f"<div class=ad>{OTHER}</div>{LINKS}<p class=share>Like<h2>"
    ),
    "hidden parts": f"<article>{BODY}<p hidden>a</p><p style='display: none'>b</p><!-- c --><noscript>d</noscript>",
    "sections": f"<div>{LINKS}</div><div><section>{BODY.replace('<h2>', '</section><section><h2>')}</section></div>",
}

TITLE = "<h1>Title</h1>"
TEXTS = [random_text(Random(seed), 20 + 9 * seed) for seed in range(7)]
PARAGRAPHS = [f"<p>{text}</p>" for text in TEXTS]
WIDGETS = "".join(
    f"<div class=page-widget-container>{block}</div>" for block in [*PARAGRAPHS, "Yes."]
)
LINK_TABLE = (
    "<table>" + "<tr><td><a href=x>Berlin</a></td><td>3.8</td></tr>" * 30 + "</table>"
)
# Markup that looks like boilerplate or splits the article, even though all of its text is main content.
MISLEADING_LAYOUTS = {
    "a form around the page": f"<form id=aspnetForm><div>{TITLE}{PARAGRAPHS[0]}{PARAGRAPHS[1]}</div></form>",
    "a wrapper named after the sidebar": f"<div class=content-sidebar-wrap><div><h2>Title</h2>{PARAGRAPHS[0]}{PARAGRAPHS[1]}</div></div>",
    "the same without a heading": f"<div class=content-sidebar-wrap>{PARAGRAPHS[3]}{PARAGRAPHS[4]}{PARAGRAPHS[5]}</div>",
    "open comments": f"<article class='post comments-open'><h2>Title</h2>{PARAGRAPHS[0]}{PARAGRAPHS[1]}</article>",
    "widgets": f"<article>{TITLE}{WIDGETS}</article>",
    "a topic as an id": f"<article>{TITLE}{''.join(PARAGRAPHS)}<section id=social-impact><h2>Why</h2>{PARAGRAPHS[0]}</section></article>",
    "an inline name": f"<article>{TITLE}{PARAGRAPHS[5]}<p>closed at <span class=share-price>41.20</span> on Monday</article>",
    "intro and body": f"<main><div class=intro>{TITLE}{PARAGRAPHS[0]}{PARAGRAPHS[1]}</div><div class=body>{''.join(PARAGRAPHS[2:])}</div></main>",
    "the same undeclared": f"<div class=intro>{TITLE}{PARAGRAPHS[0]}{PARAGRAPHS[1]}</div><div class=body>{''.join(PARAGRAPHS[2:])}</div>",
    "the article's header": f"<article><header><h2>Title</h2><p>Lead</p></header>{PARAGRAPHS[3]}{PARAGRAPHS[4]}</article>",
    "a long lead": f"{TITLE}{'<div><p>One line.</p></div>' * 6}<div>{''.join(PARAGRAPHS)}</div>",
    "linked cells": f"<article>{TITLE}{PARAGRAPHS[6]}<div>{LINK_TABLE}</div></article>",
    "linked items": f"<article>{TITLE}{PARAGRAPHS[5]}<ul><li><a href=x>Study</a><li><a href=y>Data</a></ul>{PARAGRAPHS[6]}</article>",
    "parts of unlike size": f"<div><div>{TITLE}{''.join(PARAGRAPHS) * 3}</div><div>{PARAGRAPHS[4]}{PARAGRAPHS[5]}</div></div>",
}


def strip_tags(markup: str) -> str:
    return " ".join(re.sub("<[^>]*>", " ", markup).split())


def extract_by_tag_ratio(blocks: list[tuple[str, int]]) -> str:
    """Return the text from the first text-dense block through the last, given (text, tag count) for each block."""
    ratios = [sqrt(len(text) / tag_count) for text, tag_count in blocks]
    gaussian_kernel = {d: exp(-d * d / 2) for d in range(-3, 4)}
    smoothed_ratios = [
        sum(
            gaussian_kernel.get(i - center, 0) * ratio for i, ratio in enumerate(ratios)
        )
        for center in range(len(ratios))
    ]

    def squared_error(threshold: float) -> float:
        mean = fmean(value for value in smoothed_ratios if value >= threshold)
        return sum(
            (value - mean * (value >= threshold)) ** 2 for value in smoothed_ratios
        )

    best_threshold = min(smoothed_ratios, key=squared_error)
    dense_indices = [
        i for i, value in enumerate(smoothed_ratios) if value >= best_threshold
    ]
    return " ".join(
        text for text, _ in blocks[dense_indices[0] : dense_indices[-1] + 1]
    )


@pytest.mark.parametrize("layout", MISLEADING_LAYOUTS)
def test_preserves_text_in_misleading_markup(layout):
    page = f"{HEAD}<body><nav>{LINKS}</nav>{MISLEADING_LAYOUTS[layout]}<footer>&copy; The site and its makers</footer>"
    assert (
        main_text(page)
        == main_text(MISLEADING_LAYOUTS[layout])
        == strip_tags(MISLEADING_LAYOUTS[layout])
    )


def test_pages_without_hints_match_tag_ratio_reference():
    rng = Random(2)
    for _ in range(200):
        sections = [
            (rng.randrange(12), 4, 6),
            (rng.randint(1, 12), 90, 3),
            (rng.randrange(12), 4, 6),
        ]
        lines = [
            (random_text(rng, rng.randint(1, max_words)), rng.randrange(image_limit))
            for n_lines, max_words, image_limit in sections
            for _ in range(n_lines)
        ]
        html = "".join(
            f"<div>{'<img>' * n_images}{text}</div>" for text, n_images in lines
        )
        assert main_text(html) == extract_by_tag_ratio(
            [(text, 2 + n_images) for text, n_images in lines]
        )


def test_container_is_kept_or_dropped_by_tag_ratio_regardless_of_class_name():
    article = f"<div>{TITLE}{PARAGRAPHS[3]}{PARAGRAPHS[4]}</div>"
    tag_heavy_text = " ".join(f"<b>{word}</b>" for word in OTHER.split())
    assert (
        main_text(f"{article}<div><p>{OTHER}<p>{OTHER}</div>")
        == f"{strip_tags(article)} {OTHER} {OTHER}"
    )
    assert main_text(
        f"{article}<div><p>{tag_heavy_text}<p>{tag_heavy_text}</div>"
    ) == strip_tags(article)
    assert main_text(
        f"{TITLE}<div class=sidebar>{''.join(PARAGRAPHS)}</div>"
    ) == strip_tags(TITLE + "".join(PARAGRAPHS))


@pytest.mark.parametrize("layout", sorted(LAYOUTS.keys() - {"hidden parts"}))
def test_replacing_tag_ratios_with_noise_degrades_extraction(monkeypatch, layout):
    rng = np.random.default_rng(3)
    monkeypatch.setattr(
        html_text, "smoothed", lambda ratios, _: rng.random(len(ratios))
    )
    assert sum(main_text(LAYOUTS[layout]) == ARTICLE for _ in range(50)) < 15


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


def test_uses_only_tag_ratios_when_there_is_no_container():
    tag_cloud = "<div><span><b>Tag</b></span> <span><i>cloud</i></span></div>" * 5
    assert main_text(
        f"{tag_cloud}{LINKS}<div>{FIRST}</div><div>So.</div><div>{SECOND}</div>{LINKS}{tag_cloud}"
    ) == (f"{FIRST} So. {SECOND}")


def test_smoothing_raises_short_line_between_long_lines_above_threshold():
    ratios = smoothed(np.array([2, 2, 2, 2, 90, 2, 90, 2, 2, 2, 2.0]))
    assert (ratios >= cluster_threshold(ratios)).nonzero()[0].tolist() == [
        3,
        4,
        5,
        6,
        7,
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a&amp;b \n\t&lt;i&gt;&nbsp;&#x1F600;&eacute; un<b>broken</b><br>next",
            "a&b <i> 😀é unbroken next",
        ),
        (
            "<article><p><b>open<p>see <a href=x>this</a></i></span></article>after",
            "open see this",
        ),
        ("<![if odd]><p>text<![endif]></div></p></p><!-- never closed", "text"),
        (f"just 1 < 2 &#{'9' * 5_000};", "just 1 < 2 \ufffd"),
        (
            f"{HEAD}<nav>{LINKS}</nav><div class='ad'>Buy</div><article></article><footer>Bye</footer>",
            "",
        ),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    ],
    ids=[
        "references",
        "open tags",
        "stray markup",
        "no markup",
        "no article",
        "deep nesting",
    ],
)
def test_handles_edge_case_markup(html, text):
    assert main_text(html) == text


def test_fuzzed_markup_never_raises_and_whitespace_is_normalized():
    tags = "a p b br div li td tr h1 pre form main article section header nav svg script title button".split()
    fragments = [
        f"<{tag}{attrs}>"
        for tag in tags
        for attrs in ("", " class=ad", " href role=article", " hidden", "/")
    ]
    fragments += (
        [f"</{tag}>" for tag in tags] * 2
        + [" text ", FIRST] * 30
        + ["<", "<!", "<![", "<?", "&", "&#", "-->"]
    )
    rng = Random(1)
    for _ in range(3_000):
        text = main_text("".join(rng.choices(fragments, k=rng.randrange(25))))
        assert text == " ".join(text.split())


def test_extracts_full_text_for_every_row(spark):
    long_html = "<article>" + f"<p><b>{FIRST}<br>" * 5_000
    rows = [
        (1, None),
        (2, ""),
        (3, LAYOUTS["table"]),
        (3, LAYOUTS["table"]),
        (4, long_html),
        (None, "x"),
    ]
    pages = with_conflicting_columns(
        create_local_df(spark, rows, "page_id bigint, html string"), "text"
    )
    extracted = extract_main_text(pages)
    expected = [
        (None, "x"),
        (1, ""),
        (2, ""),
        (3, ARTICLE),
        (3, ARTICLE),
        (4, " ".join([FIRST] * 5_000)),
    ]
    assert (
        extracted.columns == pages.columns
        and collect_sorted(extracted.select("page_id", "text")) == expected
    )
    assert (
        "Exchange" not in get_physical_plan(extracted)
        and extract_main_text(pages.limit(0)).isEmpty()
    )
