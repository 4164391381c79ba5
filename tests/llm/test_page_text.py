"""Main text of made-up pages with known articles."""

import time

import pytest

from placetrail.llm.page_text import extract_pages, main_text

LONG = "The river rose two metres in one night and took the old bridge with it."
PAGES = {
    "article element": (
        '<html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body><nav><ul><li><a href="/a">Home</a>'
        f'</li></ul></nav><!-- ad --><div class="ad">Buy now!</div><article><h1>A&nbsp;title</h1><p><b>Bold.<br><p>{LONG}</p>'
        '<p>And.</p></article><footer>&copy; site</footer></body></html>', f"A title Bold. {LONG} And."),
    "classes only": (
        '<body><div id="site-header">Site</div><div class="menu"><a href=x>One</a><a href=y>Two</a></div><div class="content">'
        f'<h2>Title</h2><p>{LONG}</p><div class="ad-box">Ad</div><ul><li>first<li>se<i>co</i>nd</ul></div>'
        '<div class="sidebar"><p>Other stories of the day, with many words in them</p></div>'
        f'<div id="comments"><p>{LONG} I agree.</p></div><form><p>Write to us</p></form></body>', f"Title {LONG} first second"),
    "truncated": (f"<main><header><h1>Head</h1></header><p>{LONG}<p>1 &lt; 2 &amp; x<footer>end", f"Head {LONG} 1 < 2 & x"),
    "largest article": (f"<article><p>Teaser</p></article><article><p>{LONG}</p></article>", LONG),
    "interrupted article": (
        f'<article><h1><a href="/x">Linked headline</a></h1><p>{LONG}</p><div class="related">{"<p>Other story</p>" * 8}</div>'
        f'<p>{LONG}</p><ol>{"<li><a href=r>Source</a>" * 7}</ol><p>Last words.</p><p><a href="/y">Read on</a></p></article>',
        f"Linked headline {LONG} {LONG} {'Source ' * 7}Last words. Read on"),
    "interrupted text without an element": (
        f'<ul>{"<li><a href=m>Menu</a>" * 3}</ul><p>{LONG}</p><p>And.</p><ul>{"<li><a href=r>Other story</a>" * 6}</ul><p>{LONG}</p>'
        '<p><a href="/z">A linked line.</a></p><p>End.</p>', f"{LONG} And. {LONG} A linked line. End."),
    "layout classes": (
        f'<body class="widget"><div class="no-sidebar share"><article class="post has-sidebar tags-politics"><p>{LONG}</p></article></div>'
        '<p>Opening hours 9 to 5</p></body>', LONG),
    "layout class without an element": (f'<div class="page no-sidebar"><p>{LONG}</p></div>', LONG),
    "everything under a hint": (f'<div class="widget"><p>{LONG}</p></div>', LONG),
    "comment as an article": (
        f'<div class="content"><p>{LONG}</p><p>{LONG}</p></div><div id="comments"><article class="comment"><p>I agree.</p></article></div>',
        f"{LONG} {LONG}"),
    "hidden as a word": (f'<article><p title="a hidden gem">{LONG}</p><p hidden>No.</p><p hidden="">No.</p></article>', LONG),
    "odd quotes": (f"<article><p class=it's>{LONG}</p><p title=\"a > b\">And.</p></article>", f"{LONG} And."),
    "unrelated box": (f'<p>{LONG}</p><p>{LONG}</p><ul>{"<li><a href=m>Menu</a>" * 9}</ul><p>Opening hours 9 to 5</p>', f"{LONG} {LONG}"),
    "no markup": ("just  text\n here", "just text here"),
    "nothing": ("<nav>menu</nav>", ""),
    "empty": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_known_articles(name):
    html, want = PAGES[name]
    assert main_text(html) == want


def test_deep_nesting_takes_little_time():
    start = time.monotonic()
    assert main_text("<div>" * 20_000 + LONG + "</b></i>" * 20_000 + "<p " * 20_000) != ""
    assert time.monotonic() - start < 5


def test_table(spark):
    schema = "page_id bigint, url string, html string, text string"
    rows = [(1, "u", PAGES["no markup"][0], "x"), (1, "u", None, None), (None, None, "<p>" + "word " * 50_000, None)]
    got = {(r.page_id, r.url, r.text[:14], r.n_chars) for r in extract_pages(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(1, "u", "just text here", 14), (1, "u", "", 0), (None, None, "word word word", 249_999)}
    assert extract_pages(spark.createDataFrame([], schema)).collect() == []
