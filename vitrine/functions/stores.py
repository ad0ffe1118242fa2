"""The stores that are followed, and how pages and supplier names are told to be theirs.

Every job that depends on a store takes a list of ``Store`` entries, so following another
one needs an entry, not new code.  Where several stores match, the first in the list counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.patterns import SELECTORS_KABUM, SELECTORS_MAGALU


@dataclass(frozen=True)
class Store:
    """A followed store.

    ``hosts`` and ``names`` are parts of lower-cased hosts and supplier names that tell the
    store.  On hosts with one of ``seller_hosts`` (by default, of ``hosts``) the store itself
    sells what names no seller.  ``selectors`` find prices on its pages.
    """

    name: str
    site: str
    hosts: tuple[str, ...]
    names: tuple[str, ...]
    selectors: tuple[str, ...] = ()
    seller_hosts: tuple[str, ...] | None = None


MAGALU = Store("Magalu", "magalu", ("magalu", "magazineluiza"), ("magalu", "magazineluiza"), tuple(SELECTORS_MAGALU), ("magalu",))
KABUM = Store("KaBuM!", "kabum", ("kabum",), ("kabum",), tuple(SELECTORS_KABUM))
STORES = (MAGALU, KABUM)


def first_match(text: Column, choices: list[tuple[tuple[str, ...], str]]) -> Column:
    """The value of the first choice of which the text contains a part; NULL if none."""
    found = F.lit(None).cast("string")
    for parts, value in reversed(choices):
        for part in parts:
            found = F.when(text.contains(part), F.lit(value)).otherwise(found)
    return found
