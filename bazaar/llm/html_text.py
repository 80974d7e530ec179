"""Main text of web pages by tag-path ratios.

A page's text falls into blocks, each under the path of tags from the root.
Text length and punctuation are summed per distinct path: article paragraphs
share a path rich in both, menus and notices sit under paths of many short,
unpunctuated pieces.  The two ratios are fused and smoothed along the path.
Paths that score at least the standard deviation over the page's blocks are
content, and the element around all content and its title is the article; where
the page marks its content with ``article`` or ``main``, that whole element is.
Its blocks stay in page order, short ones too; parts that name themselves menus,
forms, adverts, comments and the like are left out beforehand, unless they hold
most of the page, and so are paths that consist of links alone.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import accumulate
from statistics import pstdev

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import common

LINKED = 0.8                  # share of linked text from which a path without punctuation is a menu
MENU_LINKS = 3                # fewer such pieces are sources of the article rather than a menu

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
HEADING = re.compile(r"h[1-6]")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr img".split())
ENDED_BY_BLOCK = {"p"}
ENDED_BY_SAME = set("li dt dd option tr td th p".split())
LEFT_OUT = set("nav footer aside button select option dialog menu head".split())
# Words in class, id or role that mark parts beside the article, or wrappers that merely mention such parts.
LEFT_OUT_NAMES = set(
    "ad ads adv advert advertisement banner sponsor sponsored promo promotion cookie cookies consent gdpr notice alert "
    "popup modal overlay newsletter subscribe signup login menu nav navbar navigation breadcrumb breadcrumbs sidebar "
    "side widget footer masthead topbar toolbar share sharing social related recommended pagination pager comment "
    "comments disqus replies reply respond form search skip hidden complementary contentinfo dialog".split())


class _Element:
    """An open or closed element.  ``path`` numbers its path of block tags, and ``first`` to ``last`` its descendants."""

    __slots__ = ("tag", "up", "path", "path_up", "out", "named", "linked", "marked", "first", "last", "weight")

    def __init__(self, tag: str, up: _Element | None, number: int, paths: dict[tuple[int, str], int]):
        self.tag, self.up, self.first, self.last, self.weight = tag, up, number, number, 0.0
        if up is None:
            self.path = self.path_up = 0
            self.out = self.named = self.linked = self.marked = False
            return
        self.path, self.path_up = up.path, up.path_up
        if tag not in INLINE:
            self.path, self.path_up = paths.setdefault((up.path, tag), len(paths) + 1), up.path
        self.out, self.linked = up.out, up.linked or tag == "a"
        self.marked = up.marked or tag in ("article", "main")
        self.named = False


def _beside(tag: str, up: _Element) -> bool:
    return tag in LEFT_OUT or tag == "header" and not up.marked


def _named_beside(tag: str, attributes: str) -> bool:
    """Whether names set an element beside the article; a part of a sentence needs one whole such name."""
    if tag in ("html", "body", "main", "article"):
        return False
    names = [name for value in ATTRIBUTE.findall(attributes) for name in value.lower().strip("\"'").split()]
    if tag in INLINE:
        return any(name in LEFT_OUT_NAMES for name in names)
    return tag == "form" or any(word in LEFT_OUT_NAMES and (word == name or word != "side")
                                for name in names for word in re.split(r"[^a-z]+", name))


def blocks(page: str) -> tuple[list[tuple[_Element, str, int]], list[_Element]]:
    """Text blocks of a page in order (their element, text, and number of linked characters), and all elements."""
    paths: dict[tuple[int, str], int] = {}
    root = _Element("", None, 0, paths)
    elements, open_tags = [root], Counter()
    at, found, pieces, linked = root, [], [], 0

    def close(until: _Element) -> None:
        """Close the innermost elements, up to and including ``until``."""
        nonlocal at
        while True:
            closed, at = at, at.up
            closed.last = len(elements) - 1
            open_tags[closed.tag] -= 1
            if closed is until:
                return

    def end_block(element: _Element) -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text and not element.out:
            while element.tag in INLINE:
                element = element.up
            found.append((element, text, linked))
        pieces.clear()
        linked = 0

    def text(raw: str) -> None:
        nonlocal linked
        if raw and not at.out:
            pieces.append(html.unescape(raw))
            linked += len(pieces[-1]) * at.linked

    done = 0
    for m in MARKUP.finditer(page):
        text(page[done:m.start()])
        done = m.end()
        if m[3] is None:
            continue
        tag = m[3].lower()
        if tag not in INLINE and tag != "br":
            end_block(at)
        if tag in VOID:
            pieces.append(" " if tag == "br" else "")
        elif m[2]:
            if open_tags[tag]:
                here = at
                while here.tag != tag:
                    here = here.up
                close(here)
        else:
            if tag not in INLINE:
                ends = (ENDED_BY_BLOCK if tag not in ENDED_BY_SAME else ENDED_BY_BLOCK | {tag})
                here, ended = at, None
                while here is not root and (here.tag in INLINE or here.tag in ends):
                    if here.tag in ends:
                        ended = here
                    here = here.up
                if ended:
                    close(ended)
            beside = _beside(tag, at)
            at = _Element(tag, at, len(elements), paths)
            at.named = _named_beside(tag, m[4])
            at.out |= beside or at.named and tag in INLINE
            elements.append(at)
            open_tags[tag] += 1
    text(page[done:])
    end_block(at)
    while at:
        at.last, at = len(elements) - 1, at.up
    return found, elements


def _within(element: _Element, outer: _Element) -> bool:
    return outer.first <= element.first <= outer.last


def _scores(found: list[tuple[_Element, str, int]]) -> dict[int, float]:
    """Fused and smoothed ratio per path; paths that are menus of links are left out."""
    length, marks, links, count = (defaultdict(float) for _ in range(4))
    above = {}
    for element, text, linked in found:
        path = element.path
        above[path] = element.path_up
        length[path] += len(text)
        marks[path] += len(PUNCTUATION.findall(text))
        links[path] += linked
        count[path] += 1
    ratio = {p: (length[p] / count[p] * (1 + marks[p]) / count[p]) ** 0.5 for p in count}
    return {p: (2 * r + ratio.get(above[p], r)) / 3 for p, r in ratio.items()
            if not (links[p] >= LINKED * length[p] and marks[p] < count[p] and count[p] >= MENU_LINKS)}


def _without_named_parts(found: list[tuple[_Element, str, int]], elements: list[_Element]
                         ) -> list[tuple[_Element, str, int]]:
    """Blocks outside the parts whose names set them beside the article.

    A named element that holds most of the page's weight is a wrapper and stays,
    unless an ``article`` or ``main`` element stands outside it and none inside:
    then it is a long thread of comments or the like.
    """
    if not any(e.named for e in elements):
        return found
    score = _scores(found)
    for element, text, _ in found:
        element.weight += score.get(element.path, 0.0) * len(text)
    for element in reversed(elements[1:]):                   # descendants come after their ancestors
        element.up.weight += element.weight
    half = elements[0].weight / 2
    light = _outside(found, elements, lambda e: e.named and e.weight <= half)

    holds = [False] * len(elements)
    for element, _, _ in light:
        holds[element.first] = True
    for element in reversed(elements[1:]):
        holds[element.up.first] |= holds[element.first]
    marked = [e.tag in ("article", "main") and holds[e.first] for e in elements]
    before = [0, *accumulate(marked)]
    around: list[int] = []                                   # how many of them lie around each element
    for element in elements:
        around.append(marked[element.first] + (around[element.up.first] if element.up else 0))
    return _outside(light, elements, lambda e: e.named and e.weight > half and before[e.first] == before[e.last + 1]
                    and around[e.first] < before[-1])


def _outside(found: list[tuple[_Element, str, int]], elements: list[_Element],
             dropped: Callable[[_Element], bool]) -> list[tuple[_Element, str, int]]:
    """Blocks that lie in no ``dropped`` element."""
    gone: list[bool] = []
    for element in elements:
        gone.append(element.up is not None and gone[element.up.first] or dropped(element))
    return [block for block in found if not gone[block[0].first]]


def _article(found: list[tuple[_Element, str, int]], score: dict[tuple, float]) -> _Element:
    """The element around all content, whole ``article`` or ``main`` elements where the page has them."""
    threshold = pstdev(score[element.path] for element, _, _ in found)
    content = [n for n, (element, _, _) in enumerate(found) if score[element.path] >= threshold]
    marked = [n for n in content if found[n][0].marked]
    weight = {n: score[found[n][0].path] * len(found[n][1]) for n in content}
    if 2 * sum(weight[n] for n in marked) > sum(weight.values()):
        content = marked
    else:
        titles = [n for n in range(content[0]) if HEADING.fullmatch(found[n][0].tag)]
        content = titles[-1:] + content
    around = found[content[0]][0]
    for n in content:
        while not _within(found[n][0], around):
            around = around.up
    outer = around
    while outer and outer.tag not in ("article", "main"):
        outer = outer.up
    return outer or around


def main_text(page: str | None) -> str:
    """The article of a page: blocks joined by an empty line; empty if there is none."""
    found = _without_named_parts(*blocks(page or ""))
    score = _scores(found)
    found = [block for block in found if block[0].path in score]
    if not found:
        return ""
    article = _article(found, score)
    return "\n\n".join(text for element, text, _ in found if _within(element, article))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (html, ...) with ``text``, the main text, in place of ``html``; null pages give empty texts."""
    at = pages.columns.index("html")
    schema = pages.drop("html").select("*", F.lit("").alias("text")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(at)]
            rest = [c for i, c in enumerate(batch.columns) if i != at]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(texts, pa.string())], names=schema.names)

    return pages.mapInArrow(run, schema)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text and its length in code points for every page."""
    pages = common.read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
