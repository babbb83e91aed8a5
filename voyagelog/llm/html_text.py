"""Main text of web pages: the best-scoring run of words and tags.

A page is read as a row of words and tags. Each word scores one and each tag costs as
many words as its kind says. Pages whose authors marked the main text with a single
``<article>`` or ``<main>`` teach these costs: a kind of tag found mostly outside such
text costs much, one found mostly inside it next to nothing. One scan finds the
contiguous run with the highest sum, which is the main text. Where an author marked the
element that holds most of it, the run takes that element's edges.

Menus, footers, adverts, forms, comments and the like are cut out first, by their elements
and by the words of their class, id and role. An advert inside an article doesn't split it.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelog.session import load_table

#: The most words that one tag can cost.
MAX_COST = 25.0

#: Elements whose content is never text of the page; they end only at their own end tag.
_OPAQUE = "canvas|iframe|noembed|noframes|noscript|object|script|select|style|svg|template|textarea|title|video|audio"
#: Elements around the main text.
_AROUND = frozenset("aside button dialog fieldset footer form head header menu nav".split())
#: Words in a class, id or role that mark such elements.
_AROUND_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
    "cookies disqus footer masthead menu nav navbar navigation newsletter notice pagination popup promo promotion related "
    "replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Elements that mark the main text.
_MAIN = frozenset(("article", "main"))
#: Elements within a line of text; all others end a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split())
#: Further elements that texts are made of. Until pages say otherwise, these and the ones within a line cost little.
_TEXT = frozenset("blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre ul".split())
_OTHER = frozenset("address article body caption center col colgroup details div html main picture section summary table tbody "
                   "td tfoot th thead tr".split())
#: All kinds of tags that have a cost of their own.
KINDS = sorted(_AROUND | _INLINE | _TEXT | _OTHER)

# An unclosed comment, tag or opaque element reaches to the end, as in browsers; so one pass is enough whatever the page.
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<({_OPAQUE})\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)""", re.S | re.I)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_MARK_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_marked_around(attributes: str) -> bool:
    """Whether class, id or role name something that stands around the main text."""
    return bool(attributes) and any(word.lower() in _AROUND_WORDS for found in _MARKS.findall(attributes)
                                    for word in _MARK_WORD.findall("".join(found)))


class Page:
    """A page as texts and the tags between them: ``texts[i]`` stands before ``tags[i]``."""

    def __init__(self, html: str):
        self.texts: list[str] = []
        self.tags: list[str] = []           # such as ``p`` and ``/p``; empty for a comment or opaque element
        self.ends: dict[int, int] = {}      # of an element's start tag: the place of its end tag
        around: list[tuple[int, str]] = []
        self.main: list[int] = []
        is_open: defaultdict[str, list[int]] = defaultdict(list)
        at = 0
        for found in _MARKUP.finditer(html):
            place = len(self.tags)
            self.texts.append(html[at:found.start()])
            at = found.end()
            name = (found[3] or "").lower()
            self.tags.append(found[2] + name if name else "")
            if not name:
                continue
            if found[2] or name == "p":     # a paragraph ends where the next one begins
                if is_open[name]:
                    self.ends[is_open[name].pop()] = place
            if not found[2]:
                is_open[name].append(place)
                marked = _is_marked_around(found[4])
                if name in _MAIN and not marked:
                    self.main.append(place)
                elif name in _AROUND or marked and name not in ("html", "body"):
                    around.append((place, name))
        self.texts.append(html[at:])
        self.main = [x for x in self.main if x in self.ends]
        self.cut = self._cut(around)

    def _cut(self, around: list[tuple[int, str]]) -> list[bool]:
        """Whether each text lies in an element around the main text. One that holds marked main text isn't such an element."""
        change = [0] * (len(self.texts) + 1)
        marked = set(self.main)
        holds = [0, *accumulate(i in marked for i in range(len(self.tags)))]
        inside = [0] * (len(self.texts) + 1)
        for start in self.main:
            inside[start] += 1
            inside[self.ends[start]] -= 1
        inside = list(accumulate(inside))
        for start, name in around:
            end = self.ends.get(start)
            if end is None or holds[end] > holds[start] or name == "header" and inside[start]:
                continue
            change[start + 1] += 1
            change[end + 1] -= 1
        return [x > 0 for x in accumulate(change)][:-1]

    def kept_tags(self) -> Iterator[tuple[int, str]]:
        """Tags with their places, without those of elements that are cut out."""
        return ((i, tag) for i, tag in enumerate(self.tags) if tag and not self.cut[i] and not self.cut[i + 1])

    def tag_counts(self) -> tuple[Counter, Counter]:
        """Tags inside and outside the marked main text; none if a page marks none or several."""
        inside, outside = Counter(), Counter()
        if len(self.main) == 1:
            start = self.main[0]
            end = self.ends[start]
            for i, tag in self.kept_tags():
                (inside if start < i < end else outside)[tag] += 1
        return inside, outside

    def best_run(self, costs: dict[str, float]) -> tuple[int, int]:
        """The first and last text of the contiguous run with the highest score; of equal ones the first."""
        words = [0 if cut else len(text.split()) for text, cut in zip(self.texts, self.cut, strict=True)]
        cost = dict(self.kept_tags())
        best, run, total, start = 0.0, (0, -1), 0.0, 0
        for i, n in enumerate(words):
            if total <= 0:
                total, start = 0.0, i
            total += n
            if total > best:
                best, run = total, (start, i)
            if i in cost:
                total -= costs.get(cost[i], MAX_COST / 10)
        return self._marked_edges(run, words)

    def _marked_edges(self, run: tuple[int, int], words: list[int]) -> tuple[int, int]:
        """The smallest marked element that holds over half of the run's words, or the run itself."""
        before = [0, *accumulate(words)]
        first, last = run
        held = []
        for start in self.main:
            a, b = max(first, start + 1), min(last, self.ends[start])
            if a <= b and 2 * (before[b + 1] - before[a]) > before[last + 1] - before[first]:
                held.append((self.ends[start] - start, start))
        if not held:
            return run
        start = min(held)[1]
        return start + 1, self.ends[start]

    def text(self, costs: dict[str, float]) -> str:
        """The blocks of the main text, one to a line."""
        first, last = self.best_run(costs)
        blocks: list[list[str]] = [[]]
        for i in range(first, last + 1):
            if not self.cut[i]:
                blocks[-1].append(unescape(self.texts[i]))
            tag = self.tags[i].lstrip("/") if i < last else ""
            if tag == "br":
                blocks[-1].append(" ")
            elif tag and tag not in _INLINE:
                blocks.append([])
        lines = (" ".join("".join(x).split()) for x in blocks)
        return "\n".join(x for x in lines if x)


def learn_tag_costs(pages: DataFrame, html_col: str = "html") -> dict[str, float]:
    """The cost in words of every kind of tag, from all pages that mark their main text.

    It is how many times more often the tag stands outside such text than inside. Without
    any such page, tags that texts are made of cost a hundredth of a word, all others two words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for html in batch.column(0):
                for total, found in zip((inside, outside), Page(html.as_py()).tag_counts(), strict=True):
                    total.update(found)
        yield pa.RecordBatch.from_arrays([pa.array(known), pa.array([inside[x] for x in known]), pa.array([outside[x] for x in known])],
                                         ["tag", "inside", "outside"])

    known = [*KINDS, *("/" + x for x in KINDS)]
    marked = pages.select(F.col(html_col).alias("html")).where(F.col("html").rlike("(?i)<(article|main)"))
    counts = (marked.mapInArrow(count, "tag string, inside long, outside long")
              .groupBy("tag").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")))
    found = {x.tag: (x.inside, x.outside) for x in counts.collect()}       # a row for each kind at most
    costs = {}
    for tag in known:
        inside, outside = found.get(tag, (0, 0))
        usual = 0.01 if tag.lstrip("/") in _INLINE | _TEXT else 2.0
        costs[tag] = min(MAX_COST, (outside + usual) / (inside + 1))
    return costs


def main_text(html: Column, costs: dict[str, float]) -> Column:
    """Main text of a column of whole pages. A null, empty or wordless page gives an empty text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([Page(x or "").text(costs) for x in pages], dtype="object")

    return extract(html)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text as ``text_col``, which replaces a column of that name. Every row stays."""
    return pages.withColumn(text_col, main_text(F.col(html_col), learn_tag_costs(pages, html_col)))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length."""
    found = extract_main_text(load_table(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
