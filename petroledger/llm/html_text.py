"""Main text of web pages by classifying flat text blocks.

A page is flattened into blocks of text.  Each block is described by its own
word count and link density, those of its neighbours, and the kind of region it
lies in.  A decision tree trained on a small table of labelled blocks keeps the
article and drops the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from petroledger.llm.batches import text_chunks

# Comments, elements without readable text, tags with quoted attributes, and
# declarations or tags whose quotes do not close.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<skip>script|style|noscript|template|title|svg|math|iframe|object|select|textarea|button)\b[^>]*>"
    r".*?(?:</(?P=skip)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/a-z][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_LABELS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_TOKENS = re.compile(r"[a-z]+")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter q ruby rp rt s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(["article", "main"])
ASIDE = frozenset(["nav", "aside", "footer", "form", "dialog", "menu", "header"])
# Words in class, id or role that name page furniture.
FURNITURE = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter "
    "notice notices overlay pagination pager popup promo promotion related reply respond search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
# Layout classes such as "with-sidebar" describe the page, not the element.
LAYOUT = frozenset(["with", "has", "no", "without"])
OPEN_PAGE, IN_ARTICLE, IN_FURNITURE = 0, 1, -1

# Labelled blocks: region, words, link density, words and link density of the
# block before and of the block after, and whether the block is main text.
TRAINING_BLOCKS = [
    (1, 6, 0.0, 3, 0.0, 40, 0.0, 1), (1, 60, 0.0, 6, 0.0, 55, 0.1, 1), (1, 1, 0.0, 30, 0.0, 25, 0.0, 1),
    (1, 12, 0.5, 40, 0.0, 50, 0.0, 1), (1, 3, 1.0, 20, 0.1, 0, 0.0, 1), (1, 200, 0.0, 0, 0.0, 0, 0.0, 1),
    (1, 8, 0.0, 12, 1.0, 3, 1.0, 1), (1, 25, 0.2, 1, 1.0, 2, 1.0, 1), (1, 2, 0.0, 1, 0.0, 1, 0.0, 1),
    (-1, 1, 1.0, 0, 0.0, 1, 1.0, 0), (-1, 2, 1.0, 1, 1.0, 1, 1.0, 0), (-1, 40, 0.0, 5, 0.0, 60, 0.0, 0),
    (-1, 90, 0.1, 30, 0.0, 20, 0.0, 0), (-1, 12, 0.0, 2, 1.0, 7, 0.0, 0), (-1, 5, 0.0, 70, 0.0, 0, 0.0, 0),
    (-1, 18, 0.4, 45, 0.0, 9, 0.5, 0), (-1, 150, 0.0, 80, 0.0, 90, 0.0, 0), (-1, 3, 0.0, 0, 0.0, 25, 0.0, 0),
    (0, 45, 0.0, 30, 0.0, 52, 0.0, 1), (0, 80, 0.05, 7, 0.0, 61, 0.0, 1), (0, 33, 0.1, 2, 1.0, 40, 0.0, 1),
    (0, 26, 0.0, 50, 0.0, 3, 1.0, 1), (0, 120, 0.0, 0, 0.0, 0, 0.0, 1), (0, 20, 0.0, 4, 0.0, 35, 0.0, 1),
    (0, 7, 0.0, 38, 0.0, 44, 0.0, 1), (0, 5, 0.0, 1, 1.0, 60, 0.0, 1), (0, 9, 0.0, 55, 0.0, 31, 0.1, 1),
    (0, 3, 0.0, 47, 0.0, 29, 0.0, 1), (0, 11, 0.1, 42, 0.0, 2, 1.0, 1), (0, 17, 0.0, 22, 0.0, 24, 0.0, 1),
    (0, 1, 1.0, 1, 1.0, 1, 1.0, 0), (0, 2, 1.0, 0, 0.0, 2, 1.0, 0), (0, 3, 0.9, 40, 0.0, 4, 1.0, 0),
    (0, 14, 0.8, 3, 1.0, 16, 0.9, 0), (0, 30, 0.9, 10, 1.0, 25, 0.8, 0), (0, 6, 0.6, 2, 1.0, 50, 0.0, 0),
    (0, 4, 0.0, 2, 1.0, 3, 1.0, 0), (0, 8, 0.0, 5, 0.9, 0, 0.0, 0), (0, 5, 0.0, 3, 0.0, 6, 0.0, 0),
    (0, 2, 0.0, 4, 0.0, 0, 0.0, 0), (0, 9, 0.0, 1, 1.0, 7, 0.0, 0), (0, 40, 0.7, 60, 0.0, 3, 1.0, 0),
]


@dataclass(frozen=True)
class Split:
    """A tree node: rows with ``feature <= limit`` go left; leaves hold the answer."""

    answer: bool
    feature: int = -1
    limit: float = 0.0
    left: Split | None = None
    right: Split | None = None


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 6) -> Split:
    """A decision tree that lowers Gini impurity at every split."""
    answer = bool(y.mean() >= 0.5)
    best: tuple | None = None
    if depth and 0 < y.sum() < len(y):
        for feature in range(x.shape[1]):
            values = np.unique(x[:, feature])
            for limit in (values[1:] + values[:-1]) / 2:
                left = x[:, feature] <= limit
                impurity = sum(len(p) * p.mean() * (1 - p.mean()) for p in (y[left], y[~left]))
                if best is None or impurity < best[0] - 1e-12:
                    best = (impurity, feature, limit, left)
    if best is None:
        return Split(answer)
    _, feature, limit, left = best
    return Split(answer, feature, limit, grow_tree(x[left], y[left], depth - 1), grow_tree(x[~left], y[~left], depth - 1))


def decide(tree: Split, x: np.ndarray) -> np.ndarray:
    """The tree's answers for all rows of ``x``."""
    if tree.left is None or tree.right is None:
        return np.full(len(x), tree.answer)
    left = x[:, tree.feature] <= tree.limit
    answers = np.zeros(len(x), dtype=bool)
    answers[left], answers[~left] = decide(tree.left, x[left]), decide(tree.right, x[~left])
    return answers


def default_tree() -> Split:
    table = np.array(TRAINING_BLOCKS, dtype=float)
    return grow_tree(table[:, :-1], table[:, -1])


def _region(tag: str, attributes: str, outer: int) -> int:
    """Furniture holds for everything inside it; an article for all but its furniture."""
    if outer == IN_FURNITURE or tag in ASIDE:
        return IN_FURNITURE
    region = IN_ARTICLE if tag in ARTICLE else outer
    if attributes and tag not in ("html", "body", *ARTICLE):
        for groups in _LABELS.findall(attributes):
            for name in "".join(groups).lower().split():
                tokens = set(_TOKENS.findall(name))
                if tokens & FURNITURE and not tokens & LAYOUT:
                    return IN_FURNITURE
    return region


def text_blocks(page: str) -> list[tuple[str, int, float, int]]:
    """(text, words, link density, region) of every non-empty block, in page order."""
    blocks: list[tuple[str, int, float, int]] = []
    parts: list[str] = []
    open_tags: list[tuple[str, int]] = []
    region, links, linked_words, at = OPEN_PAGE, 0, 0, 0

    def finish() -> None:
        nonlocal linked_words
        words = html.unescape("".join(parts)).split()
        if words:
            blocks.append((" ".join(words), len(words), min(1.0, linked_words / len(words)), region))
        parts.clear()
        linked_words = 0

    def add(text: str) -> None:
        nonlocal linked_words
        if text:
            parts.append(text)
            if links:
                linked_words += len(text.split())

    for found in _MARKUP.finditer(page):
        add(page[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        inline = tag in INLINE
        if not inline:
            finish()
            links = 0
        if tag in VOID or found["attributes"].endswith("/") and inline:
            continue
        if tag == "a":
            links = 0 if found["close"] else 1
        elif inline and not found["attributes"]:
            continue
        elif not found["close"]:
            new = _region(tag, found["attributes"], region)
            if inline and new != region:
                finish()
            open_tags.append((tag, region))
            region = new
            continue
        if found["close"] and any(t == tag for t, _ in open_tags):
            while open_tags:
                closed, outer = open_tags.pop()
                if inline and outer != region:
                    finish()
                region = outer
                if closed == tag:
                    break
    add(page[at:])
    finish()
    return blocks


def main_text(pages: list[str], tree: Split) -> list[str]:
    """Main text of each page: its kept blocks, one per line."""
    blocks = [text_blocks(page) for page in pages]
    rows = []
    for page_blocks in blocks:
        padded = [("", 0, 0.0, 0), *page_blocks, ("", 0, 0.0, 0)]
        for before, block, after in zip(padded, padded[1:], padded[2:]):
            rows.append((block[3], block[1], block[2], before[1], before[2], after[1], after[2]))
    kept = iter(decide(tree, np.array(rows, dtype=float).reshape(-1, 7)))
    return ["\n".join([block[0] for block in page_blocks if next(kept)]) for page_blocks in blocks]


def extract_main_text(pages: DataFrame, tree: Split | None = None) -> DataFrame:
    """Per row of ``pages`` (``page_id, url, html``): ``page_id, url, text, n_chars``.

    Character references are decoded and white space inside a block becomes one
    space.  Null and empty pages, and pages without main text, give an empty text.
    """
    tree = tree or default_tree()
    id_type = pages.schema["page_id"].dataType.simpleString()
    keyed = pages.selectExpr("named_struct('page_id', page_id, 'url', url) as page", "html")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, htmls in text_chunks(batches):
            page_id, url = keys.flatten()
            texts = main_text(htmls, tree)
            yield pa.RecordBatch.from_arrays(
                [page_id, url, pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return keyed.mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars long")
