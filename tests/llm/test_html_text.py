"""Main text of made-up web pages."""

from __future__ import annotations

import random
import time

import pytest
from made_up import prose

from voyagelog.llm import html_text as H

USUAL = {x: 0.01 if x.lstrip("/") in H._INLINE | H._TEXT else 2.0 for x in [*H.KINDS, *("/" + k for k in H.KINDS)]}

# Made-up pages: menus, adverts and comments around and inside the main text.
CASES = {
    "<html><head><title>No</title><style>p{}</style></head><body><nav><a>No</a></nav><article><h1>A &amp; b</h1><p>One\n two<p>three"
    "</article><footer>&copy; no</footer>": "A & b\nOne two\nthree",
    "<article><p>one <b>two</b>three<br>four</p><div class='in-page ad'>buy now</div><aside>no</aside><p>five</p></article>":
        "one twothree four\nfive",
    "<div id=sidebar>a b c d e f g h</div><main><header><h1>Title</h1></header><p>text</p><form>your mail</form>"
    "<section class=comments><article class=comment>nice post, it is long and more than the text</article></section></main>": "Title\ntext",
    "<script>var a = '<p>no</p>';</script><p>a < b and c > d &lt;p&gt; &#233;&nbsp;x</p><!-- <p>no</p> -->": "a < b and c > d <p> é x",
    "plain text": "plain text",
    "<div class='has-sidebar'><article><p>still text</p></article></div>": "still text",
    "<nav><a>never closed</a><p>text</p>": "never closed\ntext",
    "<p>kept</p><!-- open <p>no</p>": "kept",
    "<a title=\"x > y\">link</a> text": "link text",
    "<article></article>": "", "<p> \n </p>": "", "": "",
}


@pytest.mark.parametrize("html", CASES)
def test_main_text_of_a_page(html):
    assert H.Page(html).text(USUAL) == CASES[html]


def test_work_grows_with_the_page_whatever_its_markup():
    for unit in ("<a ", "<p>", '<a "', "<div class=ad>", "<!--", "<script>", "<article>", "</div>", "&#"):
        began = time.process_time()
        H.Page(unit * 100_000).text(USUAL)
        assert time.process_time() - began < 10


def made_up_page(rng: random.Random, marked: bool) -> tuple[str, str]:
    """A page whose boxes around the text carry no telling names, and its text."""
    blocks = [prose(rng, words=rng.randint(10, 80)).replace("\n", " ") for _ in range(rng.randint(2, 6))]
    box = lambda: "".join(f"<div><span>{prose(rng, words=rng.randint(2, 6))}</span></div>" for _ in range(rng.randint(1, 8)))
    text = "".join(f"<p>{x}</p>" for x in blocks)
    return f"<html><body>{box()}{f'<article>{text}</article>' if marked else text}{box()}</body></html>", "\n".join(blocks)


def test_costs_learned_from_marked_pages_find_unmarked_text(spark):
    rng = random.Random(1)
    marked = [made_up_page(rng, True) for _ in range(60)]
    plain = [made_up_page(rng, False) for _ in range(60)]
    pages = spark.createDataFrame([(i, *x) for i, x in enumerate(marked + plain)], "page_id long, html string, wanted string")
    got = H.extract_main_text(pages).collect()
    assert len(got) == 120 and sum(r.text == r.wanted for r in got) >= 118


def test_odd_tables(spark):
    schema = "page_id long, html string, text string, tag string"
    rows = [(1, None, "old", "x"), (1, None, "old", "x"), (None, "", None, None), (2, "<p>a", None, None), (3, "<p>" + "word " * 300_000, "", "")]
    got = H.extract_main_text(spark.createDataFrame(rows, schema))
    assert got.columns == ["page_id", "html", "text", "tag"]
    assert sorted(len(r.text) for r in got.collect()) == [0, 0, 0, 1, 1_499_999]
    assert H.extract_main_text(spark.createDataFrame([], schema)).count() == 0
