"""Extracting the main text of web pages.

Events of the standard library's parser are gathered into lines, one per block of text.
Lines in menus, forms, adverts and the like are marked by their elements.  Every line gets
its ratio of text to tags; the ratios are smoothed with a Gaussian, and a threshold between
their two clusters picks content lines.  The smallest element that holds all of those, and all
marked-up articles, is the article: all its lines are kept but the marked ones.  Where content
lines lie in marked-up articles, those outside don't count.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

SMOOTHING = np.array([0.054, 0.244, 0.404, 0.244, 0.054])  # Gaussian of one line's width

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp small span "
    "strike strong sub sup time tt u var wbr br img".split())
_SKIPPED = frozenset(
    "head title script style noscript template nav aside footer form button select textarea iframe object svg canvas "
    "audio video dialog menu".split())
_HEAD_ONLY = frozenset("head title base link meta style script noscript template".split())
_NO_NESTING = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())
_SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())

# Words in class and id names that mark parts around an article.
_HINT = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo(?:tion)?|comments?|disqus|replies|cookies?|"
    r"consent|notice|popup|modal|newsletter|subscribe|menu|nav(?:bar|igation)?|breadcrumbs?|sidebar|widget|footer|"
    r"masthead|site-header|page-header|share|sharing|social|related|recommended|toolbar|pagination|login)(?=$|[\s_-])", re.I)

# Within an article such a word only counts in a name made up of these and other such words,
# so "share-buttons" is left out, but not "notice-of-meeting".
_BOXES = frozenset(
    "area bar block bottom box button buttons container content footer form header icons inline inner item items left links list "
    "main message right section site slot text title top unit wrapper wrap link articles posts post stories page cookie signup".split())


def _marks_surroundings(names: str, within: bool) -> bool:
    """Whether class and id names are those of a part that stands around an article or interrupts it."""
    if not within:
        return bool(_HINT.search(names))
    return any(_HINT.search(name) and all(_HINT.search(part) or part in _BOXES or part.isdigit() for part in re.split("[_-]+", name.lower()) if part)
               for name in names.split())


class _Lines(HTMLParser):
    """Collects ``(text, tags, linked characters, elements around it)`` per block; skipped blocks have no text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, tuple[int, ...]]] = []
        self.stack: list[tuple[str, bool, int]] = []  # name, skipped, number of an element that can hold blocks, or -1
        self.open: Counter[str] = Counter()
        self.parts: list[str] = []
        self.articles: dict[int, str] = {}
        self.tags = self.linked = self.skipped = self.count = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text or self.tags:
            self.lines.append((text, max(1, self.tags), self.linked, tuple(i for _, _, i in self.stack if i >= 0) if text else ()))
        self.parts, self.tags, self.linked = [], 0, 0

    def close_to(self, name: str) -> None:
        while self.stack:
            top, skipped, _ = self.stack.pop()
            self.open[top] -= 1
            self.skipped -= skipped
            if top == name:
                return

    def handle_starttag(self, tag, attrs):
        inline = tag in _INLINE
        if not inline:
            self.end_line()
            if self.open["head"] and tag not in _HEAD_ONLY:
                self.close_to("head")
            if self.open["p"]:
                self.close_to("p")
            if tag in _NO_NESTING and self.stack and self.stack[-1][0] == tag:
                self.close_to(tag)
        self.tags += 1
        if tag in _VOID:
            self.parts.append(" ")
            return
        names = " ".join(v for k, v in attrs if v and k in ("class", "id"))
        role = next((v for k, v in attrs if k == "role"), None)
        hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        around = tag not in ("html", "body", "main", "article") and _marks_surroundings(names, bool(self.open["article"]))
        page_header = tag == "header" and not self.open["article"] and not self.open["main"]
        skipped = tag in _SKIPPED or page_header or around or hidden or role in _SKIPPED_ROLES or (
            tag == "article" and bool(re.search(r"\bcomments?\b", names)))
        self.count += 1
        self.stack.append((tag, skipped, -1 if inline or tag in _NO_NESTING else self.count))
        if tag in ("article", "main"):
            self.articles[self.count] = tag
        self.open[tag] += 1
        self.skipped += skipped

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in _INLINE:
            self.end_line()
        self.tags += 1
        if self.open[tag]:
            self.close_to(tag)

    def handle_data(self, data):
        if not self.skipped:
            self.parts.append(data)
            if self.open["a"]:
                self.linked += len(data)


def _threshold(values: np.ndarray) -> float:
    """The value halfway between the means of the two clusters that it separates."""
    at = values.mean()
    for _ in range(20):
        low, high = values[values < at], values[values >= at]
        moved = (low.mean() + high.mean()) / 2 if len(low) and len(high) else at
        if abs(moved - at) < 1e-6:
            break
        at = moved
    return at


def main_text(html: str | None) -> str:
    """The article of one page, its blocks joined by empty lines; empty if there is none."""
    if not html:
        return ""
    opened = html.rfind("<")
    if opened > html.rfind(">") and html[opened + 1:opened + 2].strip(" 0123456789=<"):
        html = html[:opened]  # a tag that the page's end cuts off
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = parser.lines
    if not any(text for text, *_ in lines):
        return ""
    # On a scale of logarithms, short paragraphs are nearer to long ones than to menus.
    ratios = np.log1p([max(0, len(text) - linked) / tags for text, tags, linked, _ in lines])
    smooth = np.convolve(np.pad(ratios, 2, mode="edge"), SMOOTHING, mode="valid")
    content = (smooth >= _threshold(smooth)) & (ratios > 0)
    wanted: Counter[int] = Counter()
    held: Counter[int] = Counter()
    total = 0
    marked = [any(parser.articles.get(e) == "article" for e in around) for *_, around in lines]
    if (content & marked).any():
        content = content & marked
    for (_, _, _, around), chosen, within in zip(lines, content, marked):
        held.update(around)
        if chosen or within:
            wanted.update(around)
            total += 1
    # Elements are numbered as they open, so the highest number is the innermost.  Marked-up
    # articles go first; another element with a single block is no more than that block's box.
    article = max(((e in parser.articles, held[e] > 1, e) for e, n in wanted.items() if n == total), default=(0, 0, None))[2]
    return "\n\n".join(text for text, _, _, around in lines if text and (article is None or article in around))


@F.pandas_udf(T.StringType())
def _extract(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None)


def extract_articles(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text`` and its length ``n_chars``; existing columns with these names are replaced.

    A page whose HTML is NULL, empty or holds no article has an empty text.  Broken and
    truncated pages are read as far as they go.
    """
    return pages.withColumn("text", _extract(F.coalesce(F.col(html), F.lit("")))).withColumn(
        "n_chars", F.length("text").cast("long"))


def article_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_articles(pages).select("page_id", "url", "text", "n_chars")
