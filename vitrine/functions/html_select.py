"""JSON-LD values, and price candidates from page elements matched by CSS selectors.

A page is read once, tag by tag (``functions.html_tokens``), while the open elements are kept
on a stack.  An end tag closes the nearest open element of its name; void elements never take
children.  The selectors the stores need are small: a tag name, ``.class`` tokens,
``[attr="v"]`` and ``[attr*="v"]`` attribute tests, and the descendant combinator (a space).

For every selector in order, every matching element in document order gives its text -- all
descendant text joined by spaces, white space collapsed -- and the text is kept when it holds a
Brazilian money amount.  All texts are stretches of the page's one text, so elements that lie in
each other, as unclosed tags make them, don't have it built again for each.

This module is pickled by value into the Arrow UDF, so executors need only
the standard library and pyarrow.
"""

from __future__ import annotations

import json
import re
import sys
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa

from vitrine.functions.html_tokens import tokens
from vitrine.functions.patterns import BR_NUMBER, SELECTORS_COMMON

# Elements whose text is code or a template, not page text.
NON_TEXT_ELEMENTS = {"script", "style", "template"}

_AMOUNT = re.compile(BR_NUMBER)
_COMPOUND = re.compile(r"""([a-zA-Z][\w-]*)?((?:\.[\w-]+|\[[\w-]+(?:[*]?=)"[^"]*"\])*)""")
_PART = re.compile(r"""\.([\w-]+)|\[([\w-]+)([*]?=)"([^"]*)"\]""")


def _compile(selector: str):
    """A selector as a list of compound tests, outermost first."""
    steps = []
    for token in selector.split():
        m = _COMPOUND.fullmatch(token)
        if not m:
            raise ValueError(f"unsupported selector: {selector}")
        tag, rest = m.group(1), m.group(2) or ""
        classes, attrs = [], []
        for part in _PART.finditer(rest):
            if part.group(1):
                classes.append(part.group(1))
            else:
                attrs.append((part.group(2), part.group(3), part.group(4)))
        steps.append((tag.lower() if tag else None, classes, attrs))
    return steps


def _fits(tag: str, attributes: dict[str, str], step) -> bool:
    """Whether an element passes one compound test of a selector."""
    name, classes, tests = step
    if name is not None and tag != name:
        return False
    if classes and not set(classes) <= set(attributes.get("class", "").split()):
        return False
    for key, op, value in tests:
        if key not in attributes:
            return False
        actual = " ".join(attributes[key].split()) if key == "class" else attributes[key]
        if op == "=" and actual != value or op == "*=" and (not value or value not in actual):
            return False
    return True


class _Reader:
    """One pass over a page: its text, the JSON-LD scripts, and where in the text matching elements begin and end."""

    def __init__(self, html: str, selectors: list[str]):
        steps = [_compile(s) for s in selectors]
        tags = {part[0] for parts in steps for part in parts if not part[1] and not part[2]}
        self.matches: dict[str, list[list[int]]] = {s: [] for s in selectors}
        self.scripts: list[str] = []
        words: list[str] = []
        # open elements: tag, stretches of text to end with it, steps passed of each selector
        stack: list[tuple[str, list[list[int]], tuple[int, ...]]] = [("", [], (0,) * len(steps))]
        depth: Counter[str] = Counter()
        size, hidden, script = 0, 0, False
        for kind, value, attributes in tokens(html):
            if kind == "text":
                if script:
                    self.scripts.append(value)
                elif not hidden and (text := " ".join(value.split())):
                    words.append(text)
                    size += len(text) + 1
            elif kind == "start":
                script = value == "script" and attributes.get("type", "").strip().lower() == "application/ld+json"
                passed, own = stack[-1][2], []
                for k, (selector, parts) in enumerate(zip(selectors, steps, strict=True) if attributes or value in tags else ()):
                    done = passed[k]
                    if done == len(parts) - 1:
                        if _fits(value, attributes, parts[done]):
                            own.append([size, size])
                            self.matches[selector].append(own[-1])
                    elif _fits(value, attributes, parts[done]):
                        passed = (*passed[:k], done + 1, *passed[k + 1:])
                stack.append((value, own, passed))
                depth[value] += 1
                hidden += value in NON_TEXT_ELEMENTS
            elif kind == "end" and depth[value]:
                script, closed = False, ""
                while closed != value:
                    closed, own, _ = stack.pop()
                    depth[closed] -= 1
                    hidden -= closed in NON_TEXT_ELEMENTS
                    for stretch in own:
                        stretch[1] = size
        for _, own, _ in stack:
            for stretch in own:
                stretch[1] = size
        self.text = " ".join(words)


def price_elements(page: _Reader, selectors: tuple[str, ...], whole: bool) -> list[dict]:
    """``[{'text', 'source'}]``: the elements that hold a money amount, by selector.

    The text is that of the whole element, or just its first amount.
    """
    amounts = [m.span() for m in _AMOUNT.finditer(page.text)]
    out = []
    for selector in selectors:
        for start, end in page.matches[selector]:
            first = bisect_left(amounts, (start, 0))
            if first < len(amounts) and amounts[first][1] <= end:
                at, to = (start, end) if whole else amounts[first]
                out.append({"text": page.text[at:to].strip(), "source": f"sel:{selector}"})
    return out


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


_JSON_SPACE = " \t\n\r"


def json_values(text: str) -> list[str]:
    """The JSON value that the whole text holds, as written; of an array, its elements.

    Text that is not valid JSON, or nested too deeply to be read, has none.
    """
    text, decoder = text.strip(_JSON_SPACE), json.JSONDecoder(parse_constant=_refuse)
    try:
        value, end = decoder.raw_decode(text)
        if end != len(text):
            return []
        if not isinstance(value, list):
            return [text]
        out, at = [], 1
        for _ in value:
            while text[at] in _JSON_SPACE + ",":
                at += 1
            _, end = decoder.raw_decode(text, at)
            out.append(text[at:end])
            at = end
        return out
    except (ValueError, RecursionError):
        return []


def jsonld_of(page: _Reader) -> list[str]:
    """The values of a page's JSON-LD scripts, in document order."""
    return [value for script in page.scripts for value in json_values(script)]


def read_page(html: str | None, site: str | None, selectors: dict[str, tuple[str, ...]], whole: bool = True) -> tuple[list[str], list[dict]]:
    """JSON-LD values and price candidates of one page, from a single pass.

    ``selectors`` are those of each site; the common ones apply to every page after them.
    Unless the ``whole`` texts of elements are asked for, candidates hold their first amount only.
    """
    wanted = (*selectors.get(site or "", ()), *SELECTORS_COMMON)
    page = _Reader(html or "", list(dict.fromkeys(wanted)))
    return jsonld_of(page), price_elements(page, wanted, whole)


_PAGES_AT_ONCE = 200  # pages whose values are held in memory before they are passed on
_TEXTS = pa.list_(pa.string())
_PARTS = pa.struct([("jsonld", _TEXTS), ("prices", pa.list_(pa.struct([("text", pa.string()), ("source", pa.string())])))])


def read_pages(html: pa.Array, site: pa.Array, selectors: dict[str, tuple[str, ...]], whole: bool = True) -> Iterator[pa.Array]:
    """What ``read_page`` finds in each page, for a few pages at a time."""
    for start in range(0, len(html), _PAGES_AT_ONCE):
        pages = zip(html.slice(start, _PAGES_AT_ONCE), site.slice(start, _PAGES_AT_ONCE))
        yield pa.array([dict(zip(("jsonld", "prices"), read_page(h.as_py(), s.as_py(), selectors, whole))) for h, s in pages], _PARTS)


def read_jsonld(html: pa.Array) -> Iterator[pa.Array]:
    """The JSON-LD values of each page, for a few pages at a time."""
    for start in range(0, len(html), _PAGES_AT_ONCE):
        yield pa.array([jsonld_of(_Reader(h.as_py(), [])) if h.as_py() else [] for h in html.slice(start, _PAGES_AT_ONCE)], _TEXTS)


def _register_by_value() -> None:
    try:
        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
        import vitrine.functions.patterns as patterns
        cloudpickle.register_pickle_by_value(patterns)
    except Exception:
        pass


_register_by_value()
