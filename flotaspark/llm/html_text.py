"""Main text of web pages.

A page is cut into flat text blocks. For each block the extractor knows its
number of words and its link density, those of its two neighbours, and whether
the elements around it say that it is part of an article or of the page's
furniture. A small decision tree, grown from the labelled blocks below, tells
text from the rest.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements whose text is never read.
SILENT = {"script", "style", "noscript", "template", "svg", "iframe", "object", "canvas",
          "title", "select", "textarea", "button", "option", "audio", "video"}
# A form is left out as a whole, unless it holds one of these and so wraps a page.
PAGE_PARTS = {"article", "main", "header", "nav", "footer", "h1"}
# Elements that start and end a block of text.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog",
          "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "h1", "h2", "h3", "h4",
          "h5", "h6", "head", "header", "hr", "html", "li", "main", "menu", "nav", "ol", "p",
          "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
# Elements, and names in class, id or role, that mark page furniture.
FURNITURE = {"nav", "footer", "aside", "menu", "dialog"}
FURNITURE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "contentinfo", "cookie", "cookies", "consent",
    "disqus", "footer", "gdpr", "header", "login", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notices", "pagination", "pager", "popup", "promo",
    "promoted", "related", "replies", "reply", "respond", "search", "share", "sharing", "sidebar",
    "signup", "skip", "social", "sponsor", "sponsored", "subscribe", "tags", "toolbar", "widget"}
# Words that turn these around, as in "has-sidebar": the element is something else.
OTHER_WAY = {"has", "no", "not", "with", "without"}
# What belongs to an article keeps its header, as in "entry-header".
ARTICLE_PARTS = {"article", "entry", "post", "story"}
# Furniture that is itself made of articles; an article in any other named furniture is main text.
ARTICLE_LISTS = {
    "ad", "ads", "advert", "adverts", "advertisement", "comment", "comments", "disqus", "promo",
    "promoted", "related", "replies", "reply", "respond", "sponsor", "sponsored"}
ARTICLE_WORDS = {"article", "articlebody", "content", "entry", "main", "post", "story"}
_WORD = re.compile(r"[a-z]+")

FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after",
            "in_article", "in_furniture"]
# Labelled blocks: the features above in order, then 1 for main text.
LABELLED_BLOCKS = [
    # In an article, text of any length counts.
    (120, .00, 80, .00, 60, .00, 1, 0, 1), (1, .00, 45, .00, 1, .00, 1, 0, 1),
    (7, .00, 6, .90, 90, .00, 1, 0, 1), (2, .00, 3, .00, 0, .00, 1, 0, 1),
    (35, .30, 50, .10, 20, .00, 1, 0, 1), (9, 1.0, 40, .00, 55, .00, 1, 0, 1),
    (14, .00, 0, .00, 1, 1.0, 1, 0, 1), (60, .05, 4, .00, 5, 1.0, 1, 0, 1),
    (4, 1.0, 30, .00, 70, .00, 1, 0, 1), (250, .02, 12, .00, 30, .00, 1, 0, 1),
    (3, .00, 1, 1.0, 2, 1.0, 1, 0, 1), (2, 1.0, 1, 1.0, 3, 1.0, 1, 0, 1),
    (4, .00, 5, .60, 3, .00, 1, 0, 1), (12, .90, 8, .80, 10, 1.0, 1, 0, 1),
    (30, .80, 4, 1.0, 25, .90, 1, 0, 1), (6, 1.0, 80, .00, 5, 1.0, 1, 0, 1),
    (5, .00, 3, .00, 4, .00, 1, 0, 1), (1, .00, 2, 1.0, 0, .00, 1, 0, 1),
    # Furniture around or inside an article does not.
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0), (12, .00, 1, 1.0, 8, .00, 0, 1, 0),
    (60, .00, 5, .00, 40, .00, 0, 1, 0), (30, .10, 90, .00, 6, .50, 1, 1, 0),
    (5, .00, 70, .00, 0, .00, 0, 1, 0), (90, .00, 110, .00, 50, .00, 1, 1, 0),
    (2, .00, 2, 1.0, 130, .00, 1, 1, 0), (18, .40, 75, .00, 0, .00, 0, 1, 0),
    (140, .00, 20, .00, 95, .00, 0, 1, 0), (3, 1.0, 200, .00, 2, 1.0, 1, 1, 0),
    # Without either, length and links decide.
    (85, .00, 60, .00, 70, .00, 0, 0, 1), (40, .05, 8, .00, 35, .00, 0, 0, 1),
    (24, .00, 90, .00, 4, .00, 0, 0, 1), (6, .00, 2, 1.0, 95, .00, 0, 0, 1),
    (16, .10, 45, .00, 60, .00, 0, 0, 1), (5, .00, 60, .00, 48, .00, 0, 0, 1),
    (33, .20, 30, .00, 1, 1.0, 0, 0, 1), (8, .00, 35, .00, 20, .00, 0, 0, 1),
    (60, .00, 75, .00, 1, 1.0, 0, 0, 1), (95, .00, 2, 1.0, 3, 1.0, 0, 0, 1),
    (45, .05, 1, 1.0, 6, .00, 0, 0, 1), (150, .00, 4, .00, 2, .50, 0, 0, 1),
    (3, .00, 1, 1.0, 2, 1.0, 0, 0, 0), (2, 1.0, 1, 1.0, 3, 1.0, 0, 0, 0),
    (4, .00, 5, .60, 3, .00, 0, 0, 0), (12, .90, 8, .80, 10, 1.0, 0, 0, 0),
    (30, .80, 4, 1.0, 25, .90, 0, 0, 0), (6, 1.0, 80, .00, 5, 1.0, 0, 0, 0),
    (5, .00, 3, .00, 4, .00, 0, 0, 0), (1, .00, 2, 1.0, 0, .00, 0, 0, 0),
    (7, .50, 6, .70, 2, .00, 0, 0, 0), (20, .70, 50, .00, 3, 1.0, 0, 0, 0),
    (1, 1.0, 1, 1.0, 60, .00, 0, 0, 0), (4, 1.0, 2, 1.0, 90, .00, 0, 0, 0),
    (3, .90, 50, .00, 80, .00, 0, 0, 0), (9, 1.0, 70, .00, 45, .00, 0, 0, 0),
]


def grow_tree(rows: np.ndarray, depth: int = 6) -> tuple | float:
    """A decision tree: (feature, limit, at most, above), or the share of label 1 in a leaf."""
    labels = rows[:, -1]
    share = float(labels.mean())
    if depth == 0 or share in (0.0, 1.0):
        return share
    best = None
    for feature in range(rows.shape[1] - 1):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(part.sum() * (p := labels[part].mean()) * (1 - p)
                           for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, float(limit), low
    if best is None:
        return share
    _, feature, limit, low = best
    return feature, limit, grow_tree(rows[low], depth - 1), grow_tree(rows[~low], depth - 1)


@lru_cache(maxsize=1)
def block_tree() -> tuple:
    return grow_tree(np.array(LABELLED_BLOCKS, dtype=float))


def is_text(features: tuple, tree: tuple | float) -> bool:
    while isinstance(tree, tuple):
        feature, limit, low, high = tree
        tree = low if features[feature] <= limit else high
    return tree >= 0.5


@lru_cache(maxsize=10_000)
def furniture_words(said: str) -> frozenset:
    """Furniture words of the names in ``said`` that name page furniture."""
    found = set()
    for name in said.split():
        words = set(_WORD.findall(name))
        if not words & OTHER_WAY:
            found |= (words & FURNITURE_WORDS) - ({"header"} if words & ARTICLE_PARTS else set())
    return frozenset(found)


class BlockParser(HTMLParser):
    """Collects ``blocks``: (text, words, link density, in article, in furniture, form)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple] = []
        # Open elements: tag, and what holds inside: silent, link, article, furniture,
        # whether an article inside is furniture too, and the number of the form around.
        self.open: list[tuple] = [("", False, False, False, False, False, 0)]
        # Whether each form wraps a page; number 0 stands for no form.
        self.wraps = [True]
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            words = text.count(" ") + 1
            _, _, _, article, furniture, _, form = self.open[-1]
            self.blocks.append((text, words, min(1.0, self.linked / len(text)),
                                article, furniture, form))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self.end_block()
            # A new paragraph or item ends the one before it, with what was left open in it.
            if tag in ("p", "li") or tag[0] == "h" and tag[1:].isdigit():
                self.leave(tag, stop=BLOCKS - {tag})
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        if tag in VOID:
            return
        _, silent, link, article, furniture, firm, form = self.open[-1]
        if tag == "form":
            self.end_block()
            form = len(self.wraps)
            self.wraps.append(False)
        elif tag in PAGE_PARTS:
            self.wraps[form] = True
        names, marks = set(), frozenset()
        if attrs:
            said = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
            if said:
                names, marks = set(_WORD.findall(said)), furniture_words(said)
        page_header = tag == "header" and not article
        is_article = tag in ("article", "main") or bool(names & ARTICLE_WORDS)
        if tag in ("article", "main"):
            furniture = firm
        elif tag not in ("html", "body"):
            firm = firm or tag in FURNITURE or page_header or bool(marks & ARTICLE_LISTS)
            furniture = furniture or firm or bool(marks)
        self.open.append((tag, silent or tag in SILENT, link or tag == "a",
                          article or is_article, furniture, firm, form))

    def leave(self, tag: str, stop: set = frozenset()) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if self.open[i][0] in stop:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag == "form":
            self.end_block()
        elif tag in ("td", "th"):
            self.parts.append(" ")
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        _, silent, link, *_ = self.open[-1]
        if not silent:
            self.parts.append(data)
            if link:
                self.linked += len(data.strip())


def main_text(html: str | None) -> str:
    """Main text of a page, its blocks joined by an empty line; '' if there is none."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    none = ("", 0, 0.0, False, False)
    blocks = [none, *(b for b in parser.blocks if parser.wraps[b[5]]), none]
    tree = block_tree()
    return "\n\n".join(
        b[0] for a, b, c in zip(blocks, blocks[1:], blocks[2:])
        if is_text((b[1], b[2], a[1], a[2], c[1], c[2], b[3], b[4]), tree))


def extract_text(df: DataFrame, html_col: str, text_col: str = "text") -> DataFrame:
    """``df`` with the main text of ``html_col`` as ``text_col``; all rows stay.

    A column that has this name already is replaced. Null, empty and broken pages have an empty text where nothing is found. The
    whole page is read and no block is cut.
    """
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return df.withColumn(text_col, extract(html_col))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page with its length in code points."""
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url", "html")
    return (extract_text(pages, "html")
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
