"""Price, rating, date and title expressions used when cleaning observations.

Amounts are ``decimal(12,2)`` and ratings ``decimal(3,2)``; rounding is half-up on
the value as written (2.675 gives 2.68).  Anything that cannot be read is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.patterns import (BRANDS, COLOURS, MODEL_STOP, RATING_BARE, RATING_SCALE,
                                        STORAGE, UNKNOWN_BRAND, WORD_END, WORD_START)
from vitrine.functions.text import col_, collapse_ws, utrim, whole_word

MONEY = "decimal(12,2)"
RATING = "decimal(3,2)"

# A plain decimal number: optional sign, digits, optional fraction.
_PLAIN_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"


def money_from_number(c: Column | str) -> Column:
    """A numeric amount rounded half-up to cents; NULL, NaN, infinities and overflow give NULL."""
    c = col_(c).cast("double")
    return F.when(~F.isnan(c), c.try_cast(MONEY))


def money_from_text(c: Column | str) -> Column:
    """Amount from Brazilian text: drop ``R$``, dots and spaces, comma as decimal point.

    ``'R$ 3.099,00'`` gives 3099.00, ``'3099.0'`` gives 30990.00, ``'Grátis'`` NULL.
    """
    s = F.replace(col_(c), F.lit("R$"), F.lit(""))
    s = F.translate(s, ". ", "")
    s = F.translate(s, ",", ".")
    s = utrim(s)
    return F.when(s.rlike(_PLAIN_NUMBER), s.try_cast(MONEY))


def rating_from_text(c: Column | str) -> Column:
    """A 0-to-5 rating from free text (``'4,5 de 5'``, ``'4.5/5'``, ``'⭐ 4.6'``).

    Text that mentions reviews (``avaliaç``) without a scale is not a rating.  The
    first scale match is used, else the first bare number; a value outside [0, 5]
    is NULL without trying another match.
    """
    s = F.lower(utrim(col_(c)))
    reviews_only = (s.contains("avaliaç") & ~s.contains("de 5") & ~s.contains("/5"))
    scaled = F.regexp_extract(s, "(?U)" + RATING_SCALE, 1)
    bare = F.regexp_extract(s, "(?U)" + RATING_BARE, 1)
    num = F.translate(F.when(scaled != "", scaled).otherwise(bare), ",", ".")
    value = num.try_cast("double")
    return (F.when(s.isNull() | reviews_only | (num == ""), F.lit(None).cast(RATING))
            .when(value.between(0, 5), num.try_cast(RATING))
            .otherwise(F.lit(None).cast(RATING)))


def timestamp_from_text(c: Column | str) -> Column:
    """ISO local date-time (``T`` or space, optional fraction) or bare date; else NULL."""
    s = col_(c)
    iso = r"^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)?$"
    return F.when(s.rlike(iso), s.try_cast("timestamp_ntz"))


def timestamp_day_first(c: Column | str) -> Column:
    """A date and time written exactly as ``DD/MM/YYYY HH:MM``; else NULL."""
    s = col_(c)
    iso = F.regexp_replace(s, r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2})$", "$3-$2-$1 $4:00")
    return F.when(s.rlike(r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"), iso.try_cast("timestamp_ntz"))


def brand_of(title: Column | str, brands: list[str] = BRANDS) -> Column:
    """The first brand of ``brands`` (list order) found as a whole word, ignoring case.

    One pass of a single alternation regex collects every brand word in the
    title; the list order then decides among them.
    """
    t = utrim(col_(title))
    words = "|".join(re_escape(b) for b in brands)
    found = F.transform(F.regexp_extract_all(t, F.lit(f"(?iU){WORD_START}({words}){WORD_END}"), F.lit(1)),
                        lambda w: F.lower(w))
    expr = F.lit(UNKNOWN_BRAND)
    for brand in reversed(brands):
        expr = F.when(F.array_contains(found, brand.lower()), F.lit(brand)).otherwise(expr)
    return expr


def re_escape(word: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in word)


def variant_of(title: Column | str, colours: list[str] = COLOURS) -> Column:
    """Storage (upper-cased) and colour (capitalised) found in a title, space-joined."""
    t = utrim(col_(title))
    storage = F.upper(F.regexp_extract(t, f"(?iU){WORD_START}{STORAGE}{WORD_END}", 1))
    colour_re = f"(?iU){WORD_START}({'|'.join(colours)}){WORD_END}"
    colour = F.regexp_extract(t, colour_re, 1)
    colour = F.concat(F.upper(F.substring(colour, 1, 1)), F.lower(F.substring(colour, 2, 1 << 20)))
    return F.concat_ws(" ", F.when(storage != "", storage), F.when(colour != "", colour))


def model_of(title: Column | str, brand: Column | str, brands: list[str] = BRANDS) -> Column:
    """Model: the title after its brand, cut at ``- | , (``; the title if too short."""
    p = utrim(col_(title))
    brand = col_(brand)
    after = F.lit(None).cast("string")
    for b in brands:
        rx = whole_word(b) + r"(.*)$"
        after = F.when(brand == b, F.regexp_extract(p, "(?s)" + rx, 1)).otherwise(after)
    base = F.coalesce(utrim(after), p)
    cut = utrim(F.element_at(F.split(base, MODEL_STOP, 2), 1))
    chosen = F.when(F.length(cut) < 3, p).otherwise(cut)
    return F.substring(collapse_ws(chosen), 1, 255)


def product_code_of(title: Column | str) -> Column:
    """``p_`` and 20 hex digits of the SHA-1 of the trimmed, lower-cased, space-collapsed title."""
    norm = F.lower(collapse_ws(col_(title)))
    return F.concat(F.lit("p_"), F.substring(F.sha1(F.encode(norm, "UTF-8")), 1, 20))
