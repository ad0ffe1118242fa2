"""Text expressions shared by the cleaning, extraction and report jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.patterns import WORD_END, WORD_START


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Trim any Unicode white space (tabs, no-break spaces ...), not just ASCII spaces."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def collapse_ws(c: Column | str) -> Column:
    """Turn every run of Unicode white space into one space and trim the ends."""
    return utrim(F.regexp_replace(col_(c), r"(?U)\s+", " "))


def clean_text(c: Column | str) -> Column:
    """``collapse_ws`` with NULL read as the empty string."""
    return collapse_ws(F.coalesce(col_(c), F.lit("")))


def slugify(c: Column | str, max_len: int, lower: bool = True) -> Column:
    """Slug: drop characters other than letters, digits, ``_``, white space and ``-``;
    turn runs of white space, ``_`` and ``-`` into one ``-``; strip outer ``-``; cut.

    Accented letters are kept.  The caller decides the value for an empty slug.
    """
    s = utrim(col_(c))
    if lower:
        s = F.lower(s)
    s = F.regexp_replace(s, r"(?U)[^\p{L}\p{N}_\s-]", "")
    s = F.regexp_replace(s, r"(?U)[\s_-]+", "-")
    s = F.regexp_replace(s, r"^-+|-+$", "")
    return F.substring(s, 1, max_len)


def whole_word(word: str) -> str:
    """Case-insensitive whole-word regex for a literal word."""
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in word)
    return f"(?iU){WORD_START}{escaped}{WORD_END}"


def nonempty(c: Column | str) -> Column:
    """NULL for NULL or the empty string, else the value."""
    c = col_(c)
    return F.when(c != "", c)
