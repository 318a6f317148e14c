"""The main text of web pages from flat text blocks.

A page becomes a list of blocks in page order.  Each has its word count, the
share of its words in links, both for its neighbours as well, its place (in the
article, outside any, or in a part of the page that frames it, as menus, notices and
comments do), and whether names around it hint at adverts or sidebars.  A decision
tree trained on a small labelled table keeps or drops each block.
"""

from __future__ import annotations

import functools
import html
import operator
import re

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from periodclose.llm.common import free_name, text_or_empty
from periodclose.llm.tree_rules import rule_column, tree_paths

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "place", "hint")
IN_ARTICLE, NEUTRAL, FRAME = 1.0, 0.0, -1.0
_OTHERS = -2.0  # a frame whose articles are not the page's own, as comments are; a block there is in a FRAME

# Blocks judged by hand: words, share of links, place, hint; 1 for main text among prose, and among links.
LABELLED_BLOCKS = """
  1 0.0  1 0  1 1
  3 1.0  1 0  1 1
  8 0.0  1 0  1 1
 12 0.9  1 0  1 1
 30 0.1  1 0  1 1
 80 0.0  1 0  1 1
150 0.0  1 0  1 1
  1 0.0  1 1  0 0
  4 1.0  1 1  0 0
  9 0.0  1 1  0 0
 25 0.2  1 1  0 0
 45 0.0  1 1  0 0
 90 0.9  1 1  0 0
 90 0.0  1 1  1 1
150 0.1  1 1  1 1
  1 1.0 -1 0  0 0
  6 0.5 -1 0  0 0
 12 0.0 -1 0  0 0
 40 0.0 -1 0  0 0
 90 0.0 -1 0  0 0
150 0.0 -1 0  0 0
 30 0.0 -1 1  0 0
120 0.1 -1 1  0 0
  2 0.0  0 0  1 0
  5 0.0  0 0  1 0
 12 0.0  0 0  1 0
 25 0.0  0 0  1 1
 30 0.2  0 0  1 1
 60 0.0  0 0  1 1
150 0.1  0 0  1 1
  2 1.0  0 0  0 0
  9 0.9  0 0  0 0
 20 0.8  0 0  0 0
 35 0.7  0 0  0 0
 90 0.9  0 0  0 0
  5 0.0  0 1  0 0
 25 0.1  0 1  0 0
 45 0.0  0 1  0 0
 95 0.0  0 1  1 1
150 0.1  0 1  1 1
"""
# Words and share of links of the block before and of the one after; none at either end of a page.
AMONG_PROSE = ((40, 0.0, 60, 0.0), (9, 0.0, 80, 0.1), (90, 0.1, 25, 0.0), (0, 0.0, 50, 0.0), (50, 0.0, 0, 0.0))
AMONG_LINKS = ((3, 1.0, 1, 1.0), (9, 0.9, 20, 0.8), (35, 0.8, 6, 0.9), (0, 0.0, 2, 1.0), (2, 1.0, 0, 0.0))

_TAG = re.compile(r"<!--.*?(?:-->|\Z)"
                  r"|<(script|style|noscript|template|title|textarea|select|option|button|svg|iframe|object|video|audio|canvas)(?=[\s/>])"
                  r"[^>]*(?:(?<=/)>|>.*?(?:</\1\s*>|\Z))"
                  r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>"
                  r"|<[/!?a-zA-Z][^>]*(?:>|\Z)", re.I | re.S)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_SPACE = frozenset("br td th".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FRAMES = frozenset("nav footer aside form menu dialog head".split())
_SELF_CLOSED = frozenset("p li dt dd tr td th option".split())  # a new one ends the one before it
_HIDDEN = re.compile(r"display\s*:\s*none|\shidden\b|aria-hidden\s*=\s*[\"']?true", re.I)
_NAMED = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_FRAME_NAMES = frozenset(
    "ad ads adbox advert advertisement banner breadcrumb breadcrumbs consent contentinfo cookie cookies cookie-banner "
    "cookie-bar cookie-consent cookie-notice copyright footer gdpr login main-menu main-nav menu modal nav navbar navigation "
    "newsletter newsletter-signup notice page-footer pagination popup promo promotion search search-form share share-buttons "
    "sharing sidebar signup site-footer site-nav site-navigation social social-links social-share sponsor sponsored subscribe "
    "subscription toolbar widget widget-area".split())
_OTHERS_NAMES = frozenset(
    "comment comments comment-body comment-list comments-area comments-section discussion disqus disqus_thread recommended "
    "related related-articles related-posts reply replies respond".split())
# Words within longer names, as in "ad-slot": a hint, or for the last ones enough.  After words
# like "has" they tell what a page has elsewhere.
_HINTS = frozenset("ad ads advert advertisement banner cookie newsletter promo promotion related share sharing sidebar social "
                   "sponsor sponsored subscribe widget".split())
_COMMENTS = frozenset("comment comments replies".split())
_ABOUT = frozenset("has no with without hide show is".split())
_OTHERS_TAGS = frozenset("nav footer aside menu head".split())
_HEADER_NAMES = frozenset("header page-header site-header".split())


def _names(attributes: str) -> set[str]:
    """Whole class names, ids and roles."""
    return {part for m in _NAMED.finditer(attributes) for part in m[1].strip("\"'").lower().split()} if attributes else set()


def _words(names: set[str]) -> set[str]:
    """Words within names, without names that speak of the page's layout."""
    parts = (re.split("[-_]+", name) for name in names)
    return {word for words in parts if len(words) > 1 and words[0] not in _ABOUT for word in words}


def _place(name: str, attributes: str, outer: float) -> float:
    """Where an element's text stands, given where the element does.  Class names count as a
    whole, as "has-sidebar" is no sidebar.  An article within a frame is the page's own
    unless the frame holds those of others."""
    if outer == _OTHERS and name != "main" or name in ("html", "body"):
        return outer
    names = _names(attributes)
    if name in _OTHERS_TAGS or names & _OTHERS_NAMES or name not in ("article", "main") and _words(names) & _COMMENTS:
        return _OTHERS
    if name in ("article", "main"):
        return IN_ARTICLE
    if name in _FRAMES or names & _FRAME_NAMES or (attributes and _HIDDEN.search(attributes)):
        return FRAME
    if outer != IN_ARTICLE and (name == "header" or names & _HEADER_NAMES):
        return FRAME
    return outer


def text_blocks(page: str) -> list[dict]:
    """Blocks of a page in order, with their features.  Markup cut off at the end
    of the page is dropped; character references are decoded."""
    blocks: list[list] = []  # text, words, words in links, place, hint
    parts: list[str] = []
    link_words, link_at, at = 0, None, 0
    stack: list[tuple[str, float, bool]] = []
    place, hint, has_article = NEUTRAL, False, False

    def close() -> None:
        nonlocal link_words, link_at
        if link_at is not None:
            link_words += len("".join(parts[link_at:]).split())
            link_at = 0
        words = html.unescape("".join(parts)).split()
        if words:
            blocks.append([" ".join(words), len(words), min(link_words, len(words)), place, hint])
        parts.clear()
        link_words = 0

    for tag in _TAG.finditer(page):
        if tag.start() > at:
            parts.append(page[at:tag.start()])
        at, name = tag.end(), (tag[3] or "").lower()
        if not name:
            continue
        if name == "a":
            if tag[2] and link_at is not None:
                link_words += len("".join(parts[link_at:]).split())
                link_at = None
            elif not tag[2]:
                link_at = len(parts)
            continue
        if name in _SPACE:
            parts.append(" ")
        elif name not in _INLINE:
            close()
        if name in _VOID or tag[4].endswith("/"):
            continue
        if tag[2]:
            if any(name == opened for opened, *_ in stack):
                while stack.pop()[0] != name:
                    pass
        else:
            if name in _SELF_CLOSED and stack and stack[-1][0] == name:
                stack.pop()
            inner = _place(name, tag[4], stack[-1][1] if stack else NEUTRAL)
            has_article = has_article or inner == IN_ARTICLE
            hinted = name not in ("html", "body", "article", "main") and (
                bool(stack) and stack[-1][2] or bool(_words(_names(tag[4])) & _HINTS))
            stack.append((name, inner, hinted))
        new_place, new_hint = stack[-1][1:] if stack else (NEUTRAL, False)
        if (new_place, new_hint) != (place, hint) and parts:
            close()
        place, hint = new_place, new_hint
    parts.append(page[at:])
    close()
    density = [links / words for _, words, links, *_ in blocks]
    around = lambda i: (float(blocks[i][1]), density[i]) if 0 <= i < len(blocks) else (0.0, 0.0)
    out = []
    for i, (text, _, _, where, hinted) in enumerate(blocks):
        where = FRAME if has_article and where == NEUTRAL else max(where, FRAME)
        out.append({"text": text, "features": [*around(i), *around(i - 1), *around(i + 1), where, float(hinted)]})
    return out


def block_column(page: Column) -> Column:
    @F.pandas_udf("array<struct<text:string,features:array<double>>>")
    def blocks(pages: pd.Series) -> pd.Series:
        return pd.Series([text_blocks(p) for p in pages], dtype=object)

    return blocks(page)


def main_block_rule(spark: SparkSession):
    """Train the tree on the labelled blocks; whether a block is main text."""
    judged = [[float(v) for v in line.split()] for line in LABELLED_BLOCKS.split("\n") if line.strip()]
    rows = [([words, links, *map(float, around), place, hint], label) for words, links, place, hint, *labels in judged
            for label, places in zip(labels, (AMONG_PROSE, AMONG_LINKS), strict=True) for around in places]
    table = spark.createDataFrame(rows, "features array<double>, label double") \
        .select(array_to_vector("features").alias("features"), "label").coalesce(1)
    tree = DecisionTreeClassifier(maxDepth=8, maxBins=64, seed=1).fit(table)
    kept = [rule for rule, label in tree_paths(tree.toDebugString)[1] if label == 1.0]

    def keeps(block: Column) -> Column:
        return functools.reduce(operator.or_, [rule_column(r, lambda i: block["features"][i]) for r in kept])

    return keeps


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``main_text``: its kept blocks, one a line; empty for a null or
    empty page and for one without main text.  Where ``pages`` has a column of that
    name, the new one gets an underscore."""
    blocks = F.filter(block_column(text_or_empty(html_col)), main_block_rule(pages.sparkSession))
    return pages.withColumn(free_name(pages, "main_text"), F.array_join(F.transform(blocks, lambda b: b["text"]), "\n"))
