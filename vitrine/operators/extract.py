"""Offer extraction from stored page fetches.

Every fetch row is turned into its offer fields in one narrow projection:
one Arrow-batched parse gives its JSON-LD values and price elements
(``functions.html_select``), and native JSON and array functions read prices, seller
and rating from them.  The HTML column is dropped right after this projection, so it is
never shuffled; only the small per-fetch results meet the watchlist links.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import html_select
from vitrine.functions import jsonld as J
from vitrine.functions.patterns import AUTHORITY, BR_NUMBER, SOLD_BY
from vitrine.functions.stores import STORES, Store, first_match
from vitrine.functions.text import clean_text, col_, nonempty

PAGE_PARTS = "struct<jsonld: array<string>, prices: array<struct<text: string, source: string>>>"


def authority(url: Column | str) -> Column:
    """Host part of a URL (lower-cased); empty without a ``scheme://``."""
    return F.regexp_extract(F.lower(col_(url)), AUTHORITY, 1)


def site_of(url: Column | str, stores: tuple[Store, ...] = STORES) -> Column:
    """The followed store that a URL's host belongs to (its ``site``), or ``''``."""
    return F.coalesce(first_match(authority(url), [(s.hosts, s.site) for s in stores]), F.lit(""))


def tag_site(pages: DataFrame, stores: tuple[Store, ...] = STORES) -> DataFrame:
    return pages.select("fetch_id", "url", site_of("url", stores).alias("site"))


def page_parts(html: Column | str, site: Column, stores: tuple[Store, ...] = STORES, whole: bool = False) -> Column:
    """``jsonld`` (JSON texts) and ``prices`` (text and source of price elements) of a page.

    A price element's text is its first amount, or all of it if the ``whole`` text is asked for.
    """
    selectors = {s.site: s.selectors for s in stores}

    @F.arrow_udf(PAGE_PARTS)
    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for html, site in batches:
            yield from html_select.read_pages(html, site, selectors, whole)

    return read(F.coalesce(col_(html), F.lit("")), site)


def jsonld_values(html: Column | str) -> Column:
    """Every valid JSON-LD value of a page, in document order, as JSON text."""
    @F.arrow_udf("array<string>")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html in batches:
            yield from html_select.read_jsonld(html)

    return read(F.coalesce(col_(html), F.lit("")))


def normalized_candidates(cands: Column) -> Column:
    """Candidates reduced to their first money amount: struct(value, source, n, preco, value_text).

    ``n`` is the candidate's position, so sorting the structs is a stable sort
    by (value, source).  Candidates without an amount that can be read are dropped.
    """
    indexed = F.transform(cands, lambda c, i: F.struct(
        F.regexp_extract(c["text"], "(?U)" + BR_NUMBER, 0).alias("m"), c["source"].alias("source"), i.alias("n")))
    kept = F.filter(indexed, lambda c: c["m"] != "")
    amounts = F.transform(kept, lambda c: F.struct(
        F.translate(F.translate(c["m"], ".", ""), ",", ".").try_cast("double").alias("value"),
        c["source"].alias("source"), c["n"].alias("n"),
        F.concat(F.lit("R$ "), c["m"]).alias("preco"),
        F.translate(F.translate(c["m"], ".", ""), ",", ".").alias("value_text")))
    return F.filter(amounts, lambda c: c["value"].isNotNull())


def _value_text(decimal_text: Column) -> Column:
    """Shortest decimal form with at least one fractional digit (309.9, 3099.0, 43.51)."""
    s = F.coalesce(decimal_text.try_cast("decimal(38,2)").cast("string"), decimal_text)
    return F.regexp_replace(s, r"(\.\d)0$", "$1")


def price_audit_text(norm: Column, n: int = 5) -> Column:
    top = F.slice(F.array_sort(norm), 1, n)
    return F.array_join(F.transform(top, lambda c: F.concat_ws(
        " | ", c["preco"], _value_text(c["value_text"]), c["source"])), "; ")


def sold_by(html: Column | str) -> Column:
    """Seller named by a ``Vendido por`` line in the raw HTML, white space collapsed."""
    return nonempty(clean_text(F.regexp_extract(F.coalesce(col_(html), F.lit("")), "(?iU)" + SOLD_BY, 1)))


def host_seller(url: Column | str, stores: tuple[Store, ...] = STORES) -> Column:
    """The store that sells what names no seller on a URL's host."""
    return first_match(authority(url), [(s.hosts if s.seller_hosts is None else s.seller_hosts, s.name) for s in stores])


def page_fields(pages: DataFrame, stores: tuple[Store, ...] = STORES) -> DataFrame:
    """Per fetch row: site, JSON-LD values, candidates and every extracted field.

    Output columns: fetch_id, url, fetched_at, duration_s, error, site, jsonld,
    jsonld_cands, dom_cands, norm, preco, preco_num, source, preco_debug,
    fornecedor, avaliacao, avaliacoes_qtd.  ``html`` is not carried on.
    """
    base = pages.select("fetch_id", "url", F.coalesce(F.col("html"), F.lit("")).alias("html"),
                        "fetched_at", "duration_s", "error", site_of("url", stores).alias("site"))
    step = base.select("*", page_parts("html", F.col("site"), stores).alias("parts"), sold_by("html").alias("sold_by")).drop("html")
    step = step.select("*", F.col("parts.jsonld").alias("jsonld"), F.col("parts.prices").alias("dom_cands"))
    step = step.select("*", J.jsonld_price_candidates(F.col("jsonld")).alias("jsonld_cands")).select(
        "*", normalized_candidates(F.concat("jsonld_cands", "dom_cands")).alias("norm"),
        J.rating_entries(F.col("jsonld")).alias("ratings"))
    step = step.select("*", J.first_rating(F.col("ratings")).alias("rating_text"),
                       J.first_count(F.col("ratings")).alias("avaliacoes_qtd"))
    best = F.array_min("norm")
    return step.select(
        "fetch_id", "url", "fetched_at", "duration_s", "error", "site", "jsonld", "jsonld_cands", "dom_cands",
        "norm",
        F.coalesce(best["preco"], F.lit("")).alias("preco"),
        best["value"].alias("preco_num"),
        best["source"].alias("source"),
        price_audit_text(F.col("norm")).alias("preco_debug"),
        F.coalesce(J.jsonld_seller(F.col("jsonld")), F.col("sold_by"), host_seller("url", stores), F.lit(""))
        .alias("fornecedor"),
        F.coalesce(J.normalize_rating(F.col("rating_text")), F.lit("")).alias("avaliacao"),
        "avaliacoes_qtd")


def extract_jsonld(pages: DataFrame) -> DataFrame:
    """One row per JSON-LD value of every page: fetch_id, pos, value."""
    vals = pages.select("fetch_id", jsonld_values("html").alias("v"))
    return vals.select("fetch_id", F.posexplode("v").alias("pos", "value")).select(
        "fetch_id", F.col("pos").cast("int"), "value")


def jsonld_price_candidates(pages: DataFrame) -> DataFrame:
    vals = pages.select("fetch_id", J.jsonld_price_candidates(jsonld_values("html")).alias("c"))
    return (vals.select("fetch_id", F.posexplode("c").alias("n", "c"))
            .select("fetch_id", F.col("n").cast("int"), "c.text", "c.source"))


def dom_price_candidates(pages: DataFrame) -> DataFrame:
    vals = pages.select("fetch_id", page_parts("html", site_of("url"), whole=True)["prices"].alias("c"))
    return (vals.select("fetch_id", F.posexplode("c").alias("n", "c"))
            .select("fetch_id", F.col("n").cast("int"), "c.text", "c.source"))


def offer_records(attached: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 16-field offer record (plus seq, fetch_id and any ``keep`` columns) of paired links."""
    ok = F.col("status") == "ok"
    return attached.select(
        "seq", "fetch_id", "produto", "url", "fonte_coluna",
        F.when(ok, F.col("preco")).otherwise(F.lit("")).alias("preco"),
        F.when(ok, F.col("preco_num")).alias("preco_num"),
        F.when(ok, F.col("fornecedor")).otherwise(F.lit("")).alias("fornecedor"),
        F.when(ok, F.col("avaliacao")).otherwise(F.lit("")).alias("avaliacao"),
        F.when(ok, F.col("avaliacoes_qtd")).alias("avaliacoes_qtd"),
        F.lit("").alias("frete_valor"), F.lit("").alias("frete_prazo"), F.lit("").alias("frete_metodo"),
        F.substring(F.col("fetched_at").cast("string"), 1, 19).alias("data_coleta"),
        F.round("duration_s", 2).alias("duracao_s"),
        "status", "erro",
        F.when(ok, F.col("preco_debug")).otherwise(F.lit("")).alias("preco_debug"), *keep)
