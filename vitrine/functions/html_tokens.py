"""Tags and text of web pages, read in time proportional to their length.

Pages are read as browsers read them: a tag, comment or script that is never closed runs to the
end of the page, and a ``<`` that starts no tag is text.  No position is looked at again, so a
broken page costs no more than a sound one of its size.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html import unescape

#: Elements that never have children.
VOID_ELEMENTS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "menuitem", "meta", "param", "source",
                 "track", "wbr", "basefont", "bgsound", "command", "frame", "image", "isindex", "nextid", "spacer"}
#: Elements whose content is read as it stands, tags included.
RAW_ELEMENTS = {"script", "style", "xmp", "iframe", "noembed", "noframes"}
#: Elements that hold text and character references, but no tags.
TEXT_ELEMENTS = {"title", "textarea"}

_MARKUP = re.compile(r"<(?:([a-zA-Z][^\s/>]*+)|/([a-zA-Z][^\s/>]*+)|(!--)|[!?/])")
_ATTRIBUTE = re.compile(r"([\s/]*+)([^\s/>]?[^\s/>=]*+)\s*+(=?)\s*+")
_UNQUOTED = re.compile(r"[^\s>]*+")
_COMMENT_END = re.compile(r"--!?>")
_LEADING_ZEROS = re.compile(r"(&#[xX]?)0++(?=[0-9a-fA-F])")
_TOO_LARGE = re.compile(r"&#(?:[0-9]{8,}+|[xX][0-9a-fA-F]{7,}+);?")


def decode_references(text: str) -> str:
    """The text with character references such as ``&amp;`` and ``&#233;`` replaced by what they name."""
    if "&" not in text:
        return text
    if "&#" in text:
        text = _TOO_LARGE.sub("�", _LEADING_ZEROS.sub(r"\1", text))
    return unescape(text)


def _attributes(html: str, at: int) -> tuple[dict[str, str], int, bool] | None:
    """Attributes of the tag whose name ends at ``at``, the tag's end, and whether it closes itself; None if it never ends."""
    found: dict[str, str] = {}
    while True:
        part = _ATTRIBUTE.match(html, at)
        at = part.end()
        if not part[2]:
            return (found, at + 1, part[1].endswith("/")) if html.startswith(">", at) else None
        value = ""
        if part[3]:
            quote = html[at:at + 1]
            if quote in ("'", '"'):
                end = html.find(quote, at + 1)
                if end < 0:
                    return None
                value, at = html[at + 1:end], end + 1
            else:
                end = _UNQUOTED.match(html, at).end()
                value, at = html[at:end], end
        found[part[2].lower()] = decode_references(value)


def tokens(html: str) -> Iterator[tuple[str, str, dict[str, str] | None]]:
    """The page's parts in order: ``start`` and ``end`` (of a named element), ``void`` (one without children), ``text``.

    Starts and voids come with their attributes, whose names are in lower case; of a repeated
    attribute, the last counts.  Comments and declarations are left out.  The content of
    ``RAW_ELEMENTS`` comes as one text.
    """
    at, unclosed = 0, set()
    while markup := _MARKUP.search(html, at):
        if markup.start() > at:
            yield "text", decode_references(html[at:markup.start()]), None
        start, end, comment = markup.groups()
        if start:
            tag = _attributes(html, markup.end())
            if tag is None:
                return
            name, (attributes, at, closes_itself) = start.lower(), tag
            if closes_itself or name in VOID_ELEMENTS:
                yield "void", name, attributes
                continue
            yield "start", name, attributes
            if name in RAW_ELEMENTS or name in TEXT_ELEMENTS and name not in unclosed:
                close = re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE).search(html, at)
                if close is None and name in TEXT_ELEMENTS:
                    unclosed.add(name)  # there is none further on either
                    continue
                content = html[at:close.start() if close else len(html)]
                if content:
                    yield "text", content if name in RAW_ELEMENTS else decode_references(content), None
                if close is None:
                    return
                at = close.start()
        elif comment:
            close = _COMMENT_END.search(html, markup.end() - 2)
            if close is None:
                return
            at = close.end()
        else:
            close = html.find(">", markup.end())
            if close < 0:
                return
            at = close + 1
            if end:
                yield "end", end.lower(), None
    if at < len(html):
        yield "text", decode_references(html[at:]), None


def _register_by_value() -> None:
    try:
        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except ImportError:
        pass


_register_by_value()
