"""Personal data in text, found from anchors.

One Aho-Corasick pass over a text finds *anchors*: at-signs, plus-signs, digits, the
``://`` of web addresses and words that announce an account number.  From each anchor a
small parser expands to the boundaries of what stands there and validates it.  Most
text has no anchors, so the parsers see little of it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of personal data, in the order in which they are listed.
KINDS = ("email", "ip", "card", "phone", "login", "account")
SPANS = "array<struct<kind:string,start:int,end:int>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/?#@:]+:[^\s/?#@]+@[A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?")
_SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
_IBAN = re.compile(r"[ :#]{1,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")

Span = tuple[int, int]


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _only_digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _valid_ip(text: str) -> bool:
    return all(len(part := p.lstrip("0")) < 4 and int(part or 0) <= 255 for p in text.split("."))


def _valid_card(text: str) -> bool:
    return 13 <= len(digits := _only_digits(text)) <= 19 and _luhn(digits)


def _valid_phone(text: str) -> bool:
    return 9 <= len(_only_digits(text)) <= 15


def _valid_iban(text: str) -> bool:
    plain = text.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _back(text: str, at: int, floor: int, chars: frozenset) -> int:
    """Where the run of ``chars`` that ends at ``at`` starts, not before ``floor``."""
    while at > floor and text[at - 1] in chars:
        at -= 1
    return at


# A parser takes a text, an anchor's place and the end of the last match of its kind.  It
# returns the match, whether it is valid, and up to where later anchors are settled too.
Parser = Callable[[str, int, int], tuple[Span | None, bool, int]]


def _email(text: str, at: int, floor: int) -> tuple[Span | None, bool, int]:
    start, domain = _back(text, at, floor, _LOCAL), _DOMAIN.match(text, at + 1)
    return ((start, domain.end()), True, domain.end()) if domain and start < at else (None, False, floor)


def _numbers(pattern: re.Pattern, valid: Callable[[str], bool]) -> Parser:
    def parse(text: str, at: int, floor: int) -> tuple[Span | None, bool, int]:
        if found := pattern.match(text, at):
            return found.span(), valid(found[0]), found.end()
        run = _DIGITS.match(text, at)  # what fails at a number's first digit fails at its others
        return None, False, run.end() if run else floor
    return parse


def _login(text: str, at: int, floor: int) -> tuple[Span | None, bool, int]:
    start, found = _back(text, at, floor, _SCHEME), _LOGIN.match(text, at)
    return ((start, found.end()), start < at, found.end()) if found else (None, False, floor)


def _account(text: str, at: int, floor: int) -> tuple[Span | None, bool, int]:
    found = _IBAN.match(text, at + 4)
    return (found.span(1), _valid_iban(found[1]), found.end()) if found else (None, False, floor)


_PARSERS: dict[str, Parser] = {
    "email": _email, "ip": _numbers(_IP, _valid_ip), "card": _numbers(_CARD, _valid_card),
    "phone": _numbers(_PHONE, _valid_phone), "login": _login, "account": _account}
#: What each anchor may be part of.
_ANCHORS = {"@": ("email",), "+": ("phone",), "://": ("login",), "IBAN": ("account",), "Iban": ("account",),
            "iban": ("account",)} | dict.fromkeys("0123456789", ("ip", "card"))


def anchors() -> ahocorasick.Automaton:
    """The automaton that finds all anchors in one pass."""
    automaton = ahocorasick.Automaton()
    for anchor, kinds in _ANCHORS.items():
        automaton.add_word(anchor, (len(anchor) - 1, kinds))
    automaton.make_automaton()
    return automaton


def spans_of(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """The personal data in a text: kind, start and end in characters, by kind and start."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    settled = dict.fromkeys(KINDS, 0)
    for last, (back, kinds) in automaton.iter(text):
        at = last - back
        for kind in kinds:
            if at >= settled[kind]:
                span, valid, settled[kind] = _PARSERS[kind](text, at, settled[kind])
                if span and valid:
                    found[kind].append(span)
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def find_personal_data(docs: DataFrame, text_col: str = "text", spans_col: str = "personal_data") -> DataFrame:
    """Add the spans of personal data in each whole text.

    ``spans_col`` is an array of structs: ``kind`` (one of ``KINDS``), ``start`` and ``end``
    (exclusive), counted in characters.  Spans of one kind don't overlap; those of different
    kinds may.

    * ``email``: an address with a dotted domain
    * ``ip``: four numbers up to 255
    * ``card``: 13 to 19 digits with a right check digit
    * ``phone``: a plus-sign and 9 to 15 digits
    * ``login``: a web address that carries a user name and password
    * ``account``: an IBAN with right check digits, after the word IBAN

    NULL and empty texts have an empty array.  A column named ``spans_col`` is replaced; all
    others, and repeated rows, stay as they are.
    """

    @F.pandas_udf(SPANS)
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = anchors()
        for batch in texts:
            yield pd.Series([[dict(zip(("kind", "start", "end"), span, strict=True)) for span in spans_of(t, automaton)]
                             for t in batch.fillna("")], dtype=object)

    return docs.withColumn(spans_col, find(F.col(text_col)))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
