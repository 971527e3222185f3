"""Tests for main-text extraction on synthetic HTML pages."""

import pytest

from basketry.llm.html_text import extract_main_text, extract_article
from tests.compare import assert_rows
from tests.llm.samples import random_text

BLOCKS = ["The headline", random_text(1, 40), "Short.", random_text(2, 25), "The end."]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{word}">{word}</a>' for word in random_text(3, 30).split()
    )
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><b>reader</b><p>{random_text(seed, 60)}</p></div>" for seed in range(4, 8)
)
NOTICE = random_text(9, 30)
TEASERS = "".join(
    f"<article><p>{random_text(seed, 30)}</p></article>" for seed in range(4, 8)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE}</article>"
    f"<section>{COMMENTS}</section></main><aside><p>{NOTICE}</p></aside><footer>{NOTICE}</footer>",
    "named": f'<div id="cookieNotice">{NOTICE}</div><div class="page has-sidebar"><div>{ARTICLE}</div>'
    f'<div class="side-bar">{NOTICE}</div></div><div class="comments">{COMMENTS}</div><form>{NOTICE}</form>',
    "unnamed": f"<div>{MENU}</div><div>{NOTICE}</div><div>{ARTICLE}</div><div>{COMMENTS}</div><div>{NOTICE}</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>{NOTICE}<tr><td>{NOTICE}</table>",
    "wrapper named after its sidebar": f'<div class="sidebar-layout"><div>{ARTICLE}</div><div>{NOTICE}</div></div>',
    "site name as a headline": f"<div><h1>Site</h1>{MENU}</div><div>{NOTICE}</div><div>{ARTICLE}</div><div>{COMMENTS}",
    "all in a form": f"<form><div>{MENU}</div><div>{ARTICLE}</div></form>",
    "menu never closed": f"<nav>{MENU}<article>{ARTICLE}",
    "advert inside": "<article>"
    + ARTICLE.replace("<p>Short", f'<div class="ad"><p>{NOTICE}</p></div><p>Short'),
    "headline apart": "<div>"
    + ARTICLE.replace("</h1>", "</h1><div>")
    + f"</div></div><div>{NOTICE}</div>",
    "header in the article": "<article><header>"
    + ARTICLE.replace("</h1>", "</h1><p>By someone</p></header>"),
    "headline deep in the header": "<article><header><div>"
    + ARTICLE.replace("</h1>", "</h1></div></header>"),
    "lesser headline": "<article><header>"
    + ARTICLE.replace("</h1>", "</h1></header>").replace("h1>", "h2>"),
    "comments in the article": f"<article>{ARTICLE}<div><h3>4 Comments</h3>{COMMENTS}</div></article>",
    "comments run on": f"<div>{ARTICLE}<h2>Kommentare (4)</h2><p>{NOTICE}</p></div>",
    "comments under a header": f"<article>{ARTICLE}<section><header><h2>Comments</h2></header>{COMMENTS}",
    "comments above": f"<h3>Comments</h3><p>{NOTICE}</p><div>{ARTICLE}</div>",
    "teasers as articles": f"<div>{ARTICLE}</div><div>{TEASERS}</div>",
    "teasers as articles in main": f"<main><div>{ARTICLE}</div>{TEASERS}</main><div>{NOTICE}</div>",
    "one teaser with a headline": f"<div>{ARTICLE}</div><article><h1>Next</h1><p>{NOTICE}</p></article>",
    "one teaser above": f"<article><h1>Next</h1><p>{NOTICE}</p></article><div>{ARTICLE}</div>",
    "one comment as an article": f"<div>{ARTICLE}</div><article><p>{random_text(4, 90)}</p></article>",
    "one comment as an article in main": f"<main><div>{ARTICLE}</div><article><p>{random_text(4, 90)}</p></article></main>",
    "one teaser and no headline": f"<div>{ARTICLE.replace('h1>', 'h2>')}</div><article><p>{NOTICE}</p></article>",
    "story outside main": f"<div>{ARTICLE}</div><main><p>{NOTICE}</p></main>",
    "headline above the article": "<p>Site<p>News"
    + ARTICLE.replace("</h1>", "</h1><article>"),
    "article beside longer text": f"<article>{ARTICLE.replace('h1>', 'h2>')}</article><div>{random_text(4, 80)}</div>",
    "no layout": f"<div>We use cookies. <a href=/ok>Fine</a></div>{MENU}{ARTICLE}<hr><p>Copyright &copy; 2020 Site",
    "state in a class": f'<div class="post comments-open">{ARTICLE.replace("h1>", "h2>")}</div><div>{NOTICE}</div>',
    "id made from the headline": "<article>"
    + ARTICLE.replace("<h1>", '<h1 id="social-life">'),
    "glued names": f"<article>{ARTICLE}<div class=sharebar>{NOTICE}</div><div id=commentlist>{COMMENTS}</div>",
    "wrapper without a headline": f"<div class=content-sidebar-wrap><div>{ARTICLE.replace('h1>', 'h2>')}</div>"
    f"<div class=sidebar>{NOTICE}</div></div>",
    "paid link": "<article>"
    + ARTICLE.replace(
        "<p>Short", '<p><a rel="nofollow sponsored" href=/>Buy</a>!<p>Short'
    ),
    "labelled advert": "<article>"
    + ARTICLE.replace(
        "<p>Short", "<p>- Advertisement -<p>Sponsored: <a href=/>Buy</a> it now<p>Short"
    ),
    "heading named header": "<article>"
    + ARTICLE.replace("h1>", "h2>").replace("<h2>", "<h2 class=section-header>"),
    "text for old browsers": f"<article>{ARTICLE}<video>{NOTICE}</video><script src=//site/>{NOTICE}</script>",
}

PARTS = [random_text(seed, 40) for seed in range(11, 15)]
FIRST, SECOND = (
    "".join(f"<p>{part}</p>" for part in half) for half in (PARTS[:2], PARTS[2:])
)
SPLIT_ARTICLE_LAYOUTS = {
    "paragraphs in a box": f"<div><h1>Top</h1>{FIRST}<div>{SECOND}</div><p>End.</p></div>",
    "short last section": f"<div><h1>Top</h1><section>{FIRST}{SECOND}</section><section><p>End.</section></div>",
    "parts around an advert": f"<div><h1>Top</h1><div>{FIRST}</div><div class=ad>{NOTICE}</div>"
    f"<div>{SECOND}<p>End.</div></div>",
    "lead and body": f"<main><h1>Top</h1><div class=lead>{FIRST}</div><div class=text>{SECOND}<p>End.</div></main>",
    "end after links": f"<article><h1>Top</h1>{FIRST}{SECOND}{'<p><a href=/more>More</a>' * 3}<p>End.</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = f'<!DOCTYPE html><head><title>{NOTICE}</title><style>p{{}}</style><script>x = "<p>{NOTICE}"</script></head>'
    assert extract_article(
        f"{head}<body><!-- <p>{NOTICE} -->{LAYOUTS[layout]}"
    ) == "\n\n".join(BLOCKS)


@pytest.mark.parametrize("layout", SPLIT_ARTICLE_LAYOUTS)
def test_extracts_all_parts_of_split_article(layout):
    page = f"<div>{MENU}</div>{SPLIT_ARTICLE_LAYOUTS[layout]}<div>{COMMENTS}</div><div>{NOTICE}</div>"
    assert extract_article(page) == "\n\n".join(["Top", *PARTS, "End."])


def test_keeps_article_headings_that_mention_comments():
    page = f"<article><h1>Comments</h1>{FIRST}<h2>Comments on the draft</h2>{SECOND}"
    assert extract_article(page) == "\n\n".join(
        ["Comments", *PARTS[:2], "Comments on the draft", *PARTS[2:]]
    )


def test_keeps_code_comments_table_headers_and_inline_sponsored_links():
    page = (
        f"<article>{FIRST}<pre>x = 1 <span class=hljs-comment># one</span><i hidden>no</i></pre>"
        "<table><tr class=header><th>Head<tr><td>Cell</table>"
        "<p>Sponsored walks are fun in <a rel=sponsored href=/>boots</a>."
    )
    expected_blocks = [
        *PARTS[:2],
        "x = 1 # one",
        "Head",
        "Cell",
        "Sponsored walks are fun in boots.",
    ]
    assert extract_article(page) == "\n\n".join(expected_blocks)


def test_selects_longest_text_run_without_semantic_markup():
    paragraphs = [random_text(seed, 50) for seed in range(3)]
    page = f"<div>{NOTICE}</div><div>{'<br><br>'.join(paragraphs)}</div><div><p>One.</p><p>Two.</p></div>"
    assert extract_article(page) == "\n\n".join(paragraphs)


def test_decodes_entities_once_and_collapses_whitespace():
    page = '<P alt="a>b"> 1 < 2 &amp;lt;\n&#233;&nbsp;&#x1F34B; wo<b>rd</b><br>next <a href=x>link</a><i hidden>no</i>'
    assert extract_article(page) == "1 < 2 &lt; é \U0001f34b word next link"


@pytest.mark.parametrize(
    "junk", ["<div>", "</b>", "<a ", "<!--", "<script>", '<p x="', "<b><p>"]
)
def test_malformed_markup_takes_linear_time(junk):
    assert extract_article(f"<p>&#{'0' * 5000}65;</p>{junk * 50_000}") == "A"


def test_returns_non_null_text_for_every_row(corpus):
    long_text = random_text(10, 100_000)
    pages = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU}</nav>"),
        (None, f"<p>{long_text}"),
        (4, "plain"),
        (4, "plain"),
    ]
    pages_df = corpus(
        [(*page, "old") for page in pages], "page_id bigint, html string, text string"
    )
    texts = ["", "", "", long_text, "plain", "plain"]
    expected = [
        (page[0], text, "mine") for page, text in zip(pages, texts, strict=True)
    ]
    assert_rows(
        extract_main_text(pages_df).select("page_id", "text", "annotation"), expected
    )
    assert_rows(extract_main_text(pages_df.limit(0)), [])
