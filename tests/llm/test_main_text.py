"""Articles taken out of made-up pages, and out of stored ones of a known layout."""

import html
import os
import re
import time

import pytest

from tidewater.llm.main_text import extract_main_text, main_text

LONG = "The river rose again last night, and the lower town, which had been dry for a week, was under water by morning."

PAGES = {
    "parts of a page": (
        '<html><head><title>Site</title><style>p{}</style></head><body class="has-sidebar comments-open"><header><a href="/">Site</a> daily news, every day</header>'
        f'<nav><ul><li><a>Home</a><li><a>News</a></ul></nav><div id="cookie-notice">We use cookies, and more, {LONG}</div>'
        f'<main><article class="post comments-open"><header><h1>Flood</h1><p>By A. Writer</header><p>{LONG}<p>Short.</p><script>if (a<b) "</p>"</script>'
        f'<div class="ad">Buy, buy, buy. {LONG}</div><footer>Tags: water</footer></article><section id="comments"><article class="comment"><p>{LONG} {LONG}</article></section></main>'
        f'<aside>{LONG}</aside><form><label>Mail</label><input><button>Go</button></form><footer>&copy; Site</footer></body></html>',
        ["Flood", "By A. Writer", LONG, "Short."]),
    "no semantic elements": (
        f'<table><tr><td class=menu><a>Home</a><td><h1>Flood</h1><div><div class=body><p>{LONG}</p><p>{LONG}</p></div><div><a>One</a> <a>Two</a></div></div></table>',
        ["Flood", LONG, LONG]),
    "text straight in the body": (f"<ul><li><a>Home</a><li><a>News</a><li><a>Sport</a></ul>{LONG}<p>{LONG}", [LONG, LONG]),
    "headings beside the container": (f"<div><h1>Flood</h1><div><p>{LONG}</p><p>{LONG}</p></div><div><a>Share this, now, with friends</a></div></div>", ["Flood", LONG, LONG]),
    "a form around everything": (f"<form action=/><nav>Menu</nav><h1>Flood</h1><p>{LONG}</p><select><option>A</select></form>", ["Flood", LONG]),
    "lists and tables": (
        f"<article><h1>Flood</h1><p>{LONG}</p><ul><li>one<li>two <b>bold</b>er</ul><table><tr><td>3<td>4</table><pre>a\n  b</pre><p>See <a>the report</a>.</article>",
        ["Flood", LONG, "one", "two bolder", "3", "4", "a b", "See the report."]),
    "references, spaces and line breaks": (
        f"<article><p> a&nbsp;&lt;b&gt;\n\tc<br>d &amp;amp; &#x4e2d;&#20013; &eacute;&hellip; &unknown; &am <span hidden>no</span>e</p>{LONG}</article>",
        ["a <b> c d &amp; 中中 é… &unknown; &am e", LONG]),
    "badly closed": (f'<article><p><b>One.<br><p>Two</b> <i>three</p><p title="a>b" x=\'</p>\'>{LONG}</div></span></article', ["One.", "Two three", LONG]),
    "code keeps its comments": (f'<article><p>{LONG}</p><pre><span class="comment"># why</span> x &lt; 1</pre></article>', [LONG, "# why x < 1"]),
    "less than signs": ("<p>1 < 2 <3 and a<b>c</b> </ 4><!-- no --><!--> yes <![CDATA[no]]>", ["1 < 2 <3 and ac yes"]),
    "only a menu": ("<nav><a>Home</a></nav><script>x()", []),
    "plain text": ("just text", ["just text"]),
    "never closed": (f"<article><p>{LONG}</p><!-- the end <p>no</p>", [LONG]),
}


@pytest.mark.parametrize("name", PAGES)
def test_made_up_pages(name):
    source, blocks = PAGES[name]
    assert main_text(source) == "\n\n".join(blocks)


def test_stored_pages(spark, mid_dir):
    """These pages hold one article each, whose blocks plain patterns can cut out."""
    pages = spark.read.parquet(os.path.join(mid_dir, "pages.parquet"))
    for r in extract_main_text(pages).collect():
        inside = re.search(r"(?s)<article>(.*?)</article>", r.html)[1]
        blocks = (" ".join(html.unescape(re.sub(r"</?b>|<br>", " ", b)).split()) for b in re.split(r"</?(?:p|h1)>", inside))
        assert r.main.text == "\n\n".join(b for b in blocks if b)
        assert r.main.n_chars == len(r.main.text)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (None, "<p>a", "x"), (3, "<p>a", None), (3, "<p>a", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, main string")
    got = extract_main_text(pages).select("page_id", "main.*").collect()
    assert sorted(map(tuple, got), key=str) == [(1, "", 0), (2, "", 0), (3, "a", 1), (3, "a", 1), (None, "a", 1)]
    assert extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("part", ["<p>word, ", "<div>", "<b>", "<a href='", '<a "', "<!-- ", "<", "</p>", "<li><a>x", "<script>", "<table><td>", "&amp", "<span hidden>"])
def test_time_grows_with_the_page_only(part):
    def seconds(n):
        began = time.perf_counter()
        main_text(part * n)
        return time.perf_counter() - began

    assert seconds(40_000) < 12 * max(seconds(10_000), 0.01)
