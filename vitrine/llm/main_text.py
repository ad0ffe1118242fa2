"""The main text of web pages, told from the rest by the paths of its tags.

The paragraphs of an article stand at the same path from the page's root (``body/article/p``,
say), and so do the entries of a menu.  Text and punctuation are added up for each path, and
paths with much of both for each block are those of the article.  The ratios are smoothed over
neighbouring blocks, so that a short paragraph amid long ones isn't lost, and fused with how much
of a path's text is links and with what the markup itself declares to be the article.  The
blocks at the paths above a threshold show which element holds the article.  Its text is taken
whole, but for the parts that are marked as something else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.html_tokens import tokens

#: Elements that are part of the text around them.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike strong sub sup"
             " time tt u var img br wbr".split())
#: Elements that are never part of an article.
LEFT_OUT = set("script style noscript template iframe object svg canvas audio video head nav footer aside form button select textarea"
               " input dialog menu noembed noframes".split())
#: Words in class names and ids of parts that don't belong to the article.
LEFT_OUT_NAMES = set("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner comment comments disqus respond"
                     " cookie cookies consent gdpr notice notices popup modal newsletter subscribe signup login menu nav navbar navigation breadcrumb"
                     " breadcrumbs sidebar widget widgets footer masthead share sharing social related recommended pagination pager search".split())
#: Such a word after one of these describes the page's layout: ``has-sidebar``.
_DESCRIBES = {"has", "with", "no", "without", "is"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that hold text rather than other blocks.
_TEXT_BLOCKS = HEADINGS | {"p", "li", "dt", "dd", "td", "th", "pre", "blockquote", "figcaption", "caption"}
#: An element of these ends an open one that can't hold it; the search for that stops at the elements named last.
_ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}),
         "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。、,!?]")
#: Paths with less than this share of the best path's ratio aren't the article's.
THRESHOLD = 0.3


@dataclass
class _Element:
    name: str
    parent: int
    path: int
    kind: str  # "" or why its text is left out: "out", "header"
    declares: bool  # whether the markup says that this is the article
    declared: bool  # the same for this element or one around it
    end: int = 0  # one more than the number of the last element inside


@dataclass
class _Page:
    """Elements in order of their start, and the blocks of text with the element that holds each."""

    elements: list[_Element] = field(default_factory=lambda: [_Element("", 0, 0, "", False, False)])
    texts: list[str] = field(default_factory=list)
    holders: list[int] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)  # characters of the block that are links


def _kind(name: str, attributes: dict[str, str]) -> str:
    """Why an element's text is no part of the article, if its name, class, id or role tells."""
    if name in LEFT_OUT or "hidden" in attributes or re.search(r"display\s*:\s*none", attributes.get("style", "")):
        return "out"
    if name in ("html", "body", "main"):
        return ""
    for one in f"{attributes.get('class', '')} {attributes.get('id', '')} {attributes.get('role', '')}".split():
        words = [w.lower() for w in _WORD.findall(one)]
        if words and words[0] not in _DESCRIBES:
            if not LEFT_OUT_NAMES.isdisjoint(words) or one in ("complementary", "contentinfo"):
                return "out"
            if "header" in words:
                return "header"
    return "header" if name == "header" else ""


def _read(html: str) -> _Page:
    page, paths = _Page(), {}
    open_ = [0]  # numbers of the open elements
    depth: dict[str, int] = {}
    pieces: list[str] = []
    links = linked = 0

    def end_block() -> None:
        nonlocal linked
        if text := " ".join("".join(pieces).split()):
            page.texts.append(text)
            page.holders.append(open_[-1])
            page.linked.append(min(linked, len(text)))
        pieces.clear()
        linked = 0

    def close() -> str:
        element = page.elements[open_.pop()]
        element.end = len(page.elements)
        depth[element.name] -= 1
        return element.name

    for kind, value, attributes in tokens(html):
        if kind == "text":
            if page.elements[open_[-1]].kind != "out":
                pieces.append(value)
                linked += len(value) if links else 0
        elif value in INLINE:
            if value == "br":
                pieces.append(" ")
            elif value == "a":
                links = kind == "start"
        elif kind == "start":
            end_block()
            if value not in ("html", "body") or not depth.get(value):
                if page.elements[open_[-1]].name == "p":  # paragraphs hold no other blocks
                    close()
                ends, within = _ENDS.get(value, ((), ()))
                if any(depth.get(name) for name in ends):
                    for k in range(len(open_) - 1, max(0, len(open_) - 20), -1):
                        name = page.elements[open_[k]].name
                        if name in within:
                            break
                        if name in ends:
                            while len(open_) > k:
                                close()
                            break
                parent = page.elements[open_[-1]]
                label = re.sub(r"\d+", "#", f"{value}.{attributes.get('class', '')}")
                path = paths.setdefault((parent.path, label), len(paths) + 1)
                own = _kind(value, attributes)
                declares = value in ("article", "main") or attributes.get("role") == "main"
                own = "out" if parent.kind == "out" or own == "header" and not parent.declared else own or parent.kind
                page.elements.append(_Element(value, open_[-1], path, own, declares, (declares or parent.declared) and own != "out"))
                open_.append(len(page.elements) - 1)
                depth[value] = depth.get(value, 0) + 1
        elif kind == "end":
            end_block()
            if depth.get(value):
                while close() != value:
                    pass
        else:
            end_block()
    end_block()
    while len(open_) > 1:
        close()
    page.elements[0].end = len(page.elements)
    return page


def path_ratios(path: np.ndarray, length: np.ndarray, marks: np.ndarray, linked: np.ndarray, declared: np.ndarray) -> np.ndarray:
    """For each block, how much its path looks like that of an article's paragraphs.

    Takes each block's path, characters, punctuation marks and linked characters, and whether the
    markup declares it part of the article.
    """
    blocks, text, punctuation, links = (np.bincount(path, w) for w in (np.ones(len(path)), length, marks, linked))
    blocks = np.maximum(blocks, 1)
    ratio = np.sqrt(text / blocks * (1 + punctuation / blocks)) * (1 - links / np.maximum(text, 1))
    near = np.exp(-np.arange(-2, 3) ** 2 / 2)
    smooth = np.convolve(np.pad(ratio[path], 2, "edge"), near / near.sum(), "valid")
    fused = np.bincount(path, np.sqrt(smooth * ratio[path])) / blocks
    return fused[path] * np.where(declared, 100, 1)


def main_text(html: str | None) -> str:
    """The main text of a page, its blocks separated by empty lines; empty if there is none."""
    page = _read(html or "")
    elements = page.elements
    usable = [k for k, h in enumerate(page.holders) if elements[h].kind == "" or elements[h].kind == "header" and elements[h].name in HEADINGS]
    if not usable:
        return ""
    holder = np.array([page.holders[k] for k in usable])
    length = np.array([len(page.texts[k]) for k in usable])
    linked = np.array([page.linked[k] for k in usable])
    ratio = path_ratios(np.array([elements[h].path for h in holder]), length, np.array([len(_PUNCTUATION.findall(page.texts[k])) for k in usable]),
                        linked, np.array([elements[h].declared for h in holder]))
    chosen = ratio >= THRESHOLD * ratio.max()
    area = _area(elements, holder[chosen])
    inside = (holder >= area) & (holder < elements[area].end)
    if not elements[area].declared:  # then there may be menus and notices in between
        inside &= chosen | (2 * linked < length) & np.array([elements[h].name in _TEXT_BLOCKS for h in holder])
    titles = [k for k, h in enumerate(holder) if elements[h].name == "h1"]
    if titles and not inside[titles].any():
        before = [k for k in titles if holder[k] < area]
        inside[before[-1:]] = True  # the headline may stand above the element with the text
    return "\n\n".join(page.texts[k] for k, kept in zip(usable, inside, strict=True) if kept)


def _area(elements: list[_Element], chosen: np.ndarray) -> int:
    """The element that holds the article: the innermost with all chosen blocks, or the one around it that the markup declares."""
    inner, last = chosen.min(), chosen.max()
    while inner and (elements[inner].end <= last or elements[inner].name in _TEXT_BLOCKS):
        inner = elements[inner].parent
    if not elements[inner].declared:
        return inner
    while elements[elements[inner].parent].declared and not elements[inner].declares:
        inner = elements[inner].parent
    return inner


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The pages with their main text in ``text`` in place of the HTML.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and readers' comments are
    left out.  Character references are decoded, white space within a block becomes one space,
    and blocks are joined in page order by empty lines.

    A NULL or empty page, and one without text of its own, has an empty text.  Broken markup is
    read as browsers do, in time proportional to the page's length.  Repeated rows get equal
    answers.  An existing column ``text`` is replaced, and all others are kept.
    """

    @F.pandas_udf("string")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text).astype(object)

    kept = [c for c in pages.columns if c not in (html_col, "text")]
    return pages.select(*kept, read(F.coalesce(F.col(html_col), F.lit(""))).alias("text"))
