"""Tests for main text extraction across HTML layouts. All pages are synthetic."""

import html
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import CONFLICTING_COLUMNS, generate_words, table
from tests.support import assert_rows_equal, rows
from waytrace.llm import jobs
from waytrace.llm.main_text import (
    DEFAULT_WEIGHTS,
    max_sum_subarray,
    extract_main_text,
    fit_weights,
    main_text,
)

PAGE_SCHEMA = "page_id bigint, url string, html string, text string"


def sentence(seed, n_words):
    return " ".join(generate_words(seed, n_words))


TITLE = sentence("title", 5)
FIRST = sentence("first", 60)
SECOND = sentence("second", 40)
ARTICLE = "\n".join([TITLE, FIRST, SECOND, "End."])
PARTS = {
    "title": f"<h1>{TITLE}</h1>",
    "subtitle": f"<h2>{TITLE}</h2>",
    "first": f"<p>{FIRST}</p>",
    "rest": f"<p>{SECOND}<p>End.</p>",
    "menu": "<ul>" + '<li><a href="/x?a>b">Some other story</a></li>' * 4 + "</ul>",
    "chatter": f"<p>{sentence('chatter', 200)}</p>",
    "remarks": f"<div><b>A reader</b><p>{sentence('remark', 30)}</p></div>" * 6,
    "short": "Buy it now",
}
LAYOUTS = [
    "<nav>{menu}</nav><article>{title}{first}{rest}</article><footer>{chatter}</footer>",
    "<div>{chatter}</div><article><header>{title}</header>{first}<aside>{chatter}</aside>{rest}",
    "<div class=sidebar-left><main>{title}{first}<div class='x adSlot'>{short}</div>{rest}</main>",
    "<article>{title}{first}{menu}{rest}<div id=comments><article>{chatter}</article></div>",
    "<form><article>{title}{first}<form>{short}<input></form>{rest}</article>{short}</form>",
    "<header><h1>{short}</h1></header><div class=has-sidebar>{title}{first}{rest}</div>{menu}",
    "<div class=cookie-notice>{chatter}</div>{title}{first}<div hidden>{chatter}</div>{rest}",
    "<div>{menu}</div><div>{short}</div><div>{title}{first}{rest}</div><div>{short}</div>",
    "<table><tr><td>{menu}<td>{title}{first}{rest}<td class=widget>{chatter}</table>",
    "<main><article>{short}</article><article>{title}{first}{rest}</article></main>",
    "<div class=a>{title}{first}{rest}</div><div class=b>{remarks}</div>",
    "<table><tr><td>{menu}<td>{title}{first}{rest}<td>{menu}{short}</table><div>{short}</div>",
    "<div class=sidebar-layout>{menu}<div>{title}{first}{rest}</div></div>",
    "<a name=top>{menu}<div>{title}{first}{rest}",
    "<main>{title}<article>{first}{rest}</article><div>{remarks}</div></main>",
    "<article>{title}{first}{rest}</article><article>{chatter}</article>",
    "<article>{title}{first}{rest}<section><h2>Comments (6)</h2>{remarks}</section></article>",
    "<div>{title}{first}{rest}<h3>6 comments</h3>{remarks}</div>",
    "<div class=post>{title}{first}{rest}<ol class=commentlist><li>{chatter}</ol></div>",
    "<div class=cookiebar>{chatter}</div>{title}{first}{rest}<div id=sitefooter>{chatter}</div>",
    "<article>{title}{first}<div>Advertisement</div><div class=adbox>{short}</div>{rest}</article>",
    "<article>{title}{first}<p><span class=ad-label>{short}</span></p>{rest}</article>",
    "<article>{title}{first}<video><p>{short}</p></video>{rest}</article>",
    "<div class='post comments-open'>{title}{first}{rest}</div><aside>{chatter}</aside>",
    "<div class=content-sidebar-wrap><div>{subtitle}{first}{rest}</div><aside>{menu}</aside></div>",
    "<form><header><h1>{short}</h1></header>{menu}<div>{subtitle}{first}{rest}</div></form>",
    "<div class=post><header>{title}</header>{first}{rest}</div><aside>{chatter}</aside>",
    "<article><header>{subtitle}</header>{first}{rest}</article>",
    "<div id=logo><h1>{short}</h1></div><div>{subtitle}{first}{rest}</div><div>{remarks}</div>",
    "<div itemprop=articleBody>{title}{first}{rest}</div><div>{chatter}</div>",
    "<div class=title>{title}</div><div class=body><div>{first}{rest}</div></div>{menu}",
    "<main>{title}{first}{rest}</main><div><article>{short}</article></div>",
    "<article>{short}</article><div>{title}{first}{rest}</div>",
    "<main>{title}{first}<article>{rest}</article></main>",
    "<main>{title}<article>{first}</article>{rest}<div>{remarks}</div></main>",
    "<article>{title}{first}<div class=related-reading><h3>More</h3>{menu}</div>{rest}</article>",
    "<article>{title}<div><nav>{menu}{menu}{menu}{menu}</nav>{first}{rest}</div></article>",
    "<article>{title}{first}<div class=social-proof>{short}</div>{rest}</article>",
    "<article>{title}{first}<div class=side-panel>{chatter}</div>{rest}</article>",
    "<article>{title}{first}{rest}<section id=comments><h2>Comments</h2>{chatter}</section>",
    "<article>{title}{first}{rest}<h2>Comments</h2>{remarks}<h2>Leave a reply</h2><p>{short}</p>",
]

# Articles that must be extracted in full.
WHOLE_ARTICLES = [
    "{title}{first}<section id=side-effects><h2>Unwanted reactions</h2>{rest}</section>",
    "{title}<section id=related-work>{first}</section>{rest}",
    "{title}{first}<h2 id=social-impact>Social impact</h2>{rest}",
    "{title}{first}<section id=cookies><h2>Cookies</h2>{rest}</section>",
    "{title}<h2>Comments</h2>{first}<h2>Loops</h2>{rest}",
    "{title}{first}<h2 id=comments>Comments</h2><pre>a line of code</pre>{rest}",
    "{title}<section><h2>Comments</h2>{first}</section><section><h2>Loops</h2>{rest}</section>",
    "<h1>Tea</h1><div><div>{short}</div>{first}{rest}</div>",
    "<h2>Tea</h2><div><div>{first}{rest}</div></div>",
    "{title}<section>{first}{rest}</section><section><p>Thanks.</p></section>",
]


@pytest.fixture(scope="module")
def fitted(spark, sample):
    return fit_weights(jobs.read_table(spark, sample, "pages"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(fitted, layout):
    head = "<!DOCTYPE html><head><title>Site</title><script>a = '</p><p>no'</script></head><body>"
    for weights in DEFAULT_WEIGHTS, fitted:
        assert main_text(head + layout.format(**PARTS), weights) == ARTICLE


@pytest.mark.parametrize("layout", WHOLE_ARTICLES)
def test_keeps_article_sections_that_resemble_boilerplate(fitted, layout):
    article = layout.format(**PARTS)
    page = "<nav>{menu}</nav><article>{0}</article><footer>{short}</footer>".format(
        article, **PARTS
    )
    for weights in DEFAULT_WEIGHTS, fitted:
        assert main_text(page, weights).split("\n") == re.findall(">([^<]+)", article)


def test_nested_teaser_article_does_not_replace_main_text():
    page = "<main>{title}{first}{rest}<article>{short}</article></main>".format(**PARTS)
    assert main_text(page, DEFAULT_WEIGHTS) == ARTICLE


def test_weights_control_extraction_inside_article_tag():
    page = "<article>{title}{first}{rest}<div>{short}</div></article>".format(**PARTS)
    assert main_text(page, DEFAULT_WEIGHTS) == ARTICLE
    assert (
        main_text(page, {**DEFAULT_WEIGHTS, "container_tag": -1})
        == f"{ARTICLE}\nBuy it now"
    )


def test_supervised_fit_learns_content_after_article_tag(spark):
    page = "{menu}<article>{title}{first}</article><div>{rest}</div>{menu}".format(
        **PARTS
    )
    weights = fit_weights(
        table(spark, [(n, None, page, ARTICLE) for n in range(20)], PAGE_SCHEMA), "text"
    )
    assert main_text(page, DEFAULT_WEIGHTS) != ARTICLE == main_text(page, weights)


def test_boilerplate_only_page_returns_empty_text():
    layout = """<header>{title}</header><nav>{menu}</nav><form>{first}</form>
        <div class=sidebar>{subtitle}{chatter}</div><div><h2>Comments</h2>{remarks}</div>"""
    assert main_text(layout.format(**PARTS), DEFAULT_WEIGHTS) == ""


def test_handles_html_entities_inline_markup_and_whitespace():
    page = """<ARTICLE><p> Fish &amp;amp; <b>ch</b>ips\n\tcost&nbsp;&#8364;5,<!-- <p>no --> 1 < 2
        <a href=x>here</a><button>Share</button><br/>&lt;p&gt; stays<style>p {}</style></p>"""
    assert (
        main_text(page, DEFAULT_WEIGHTS)
        == "Fish &amp; chips cost €5, 1 < 2 here\n<p> stays"
    )


def test_consecutive_matching_containers_are_treated_as_paragraphs():
    page = f"{PARTS['menu']}<div><div class=p>One</div><div class=p>Two</div></div><div>Bye</div>"
    assert main_text(page, DEFAULT_WEIGHTS) == "One\nTwo"


def test_max_sum_subarray_matches_brute_force():
    rng = random.Random(1)
    for n in range(60):
        scores = [rng.randint(-5, 4) for _ in range(n)]
        max_sum = max(sum(scores[i:j]) for i in range(n + 1) for j in range(i, n + 1))
        assert sum(scores[slice(*max_sum_subarray(scores))]) == max_sum
    assert max_sum_subarray([2, -5, 2]) == (0, 1)


def test_edge_case_pages(spark):
    paragraphs = [sentence(n, 30) for n in range(3000)]
    cases = [
        (None, ""),
        ("", ""),
        ("<html><nav>Home</nav>", ""),
        ("bare text", "bare text"),
        ("<p>cut off <a href='", "cut off"),
        ("</div></b><p>kept<script>never closed", "kept"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    input_rows = [
        (n // 2 or None, None, page, "extra") for n, (page, _) in enumerate(cases)
    ] * 2
    expected = [
        (n // 2 or None, None, text, len(text)) for n, (_, text) in enumerate(cases)
    ] * 2
    pages = table(spark, input_rows, PAGE_SCHEMA).select(
        "*", *[F.lit(0).alias(name) for name in [*CONFLICTING_COLUMNS, "label"]]
    )
    assert_rows_equal(rows(extract_main_text(pages, fit_weights(pages))), expected)


def test_supervised_fit_learns_div_paragraphs(spark):
    def make_page(seed):
        lines = [sentence(f"{seed} {n}", 4) for n in range(12)]
        body = "".join(f"<div id=line{n}>{line}</div>" for n, line in enumerate(lines))
        return seed, None, f"{PARTS['menu'] * 3}{body}{PARTS['menu']}", "\n".join(lines)

    weights = fit_weights(
        table(spark, [make_page(n) for n in range(20)], PAGE_SCHEMA), label="text"
    )
    _, _, held_out, expected = make_page(99)
    assert (
        main_text(held_out, DEFAULT_WEIGHTS) != expected == main_text(held_out, weights)
    )


def test_generated_pages_are_extracted_exactly(spark, sample):
    expected = []
    for page in jobs.read_table(spark, sample, "pages").collect():
        parts = re.split(
            "<[^>]*>", re.search("<article>.*</article>", page.html, re.DOTALL)[0]
        )
        lines = [" ".join(html.unescape(part).split()) for part in parts]
        expected.append((page.page_id, "\n".join(filter(None, lines))))
    assert_rows_equal(
        rows(jobs.extract_page_texts(spark, sample), "page_id", "text"), expected
    )


def test_empty_input(spark):
    pages = table(spark, [], PAGE_SCHEMA)
    assert fit_weights(pages) == DEFAULT_WEIGHTS and extract_main_text(pages).isEmpty()
