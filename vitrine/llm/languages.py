"""The language of web pages, from all evidence a page carries.

Four kinds of evidence are added up as logarithms of probabilities (Bayes' rule):

* the text: how likely its character triples are in each language
* the markup: the language that ``<html lang=...>`` declares, which may be wrong
* the address: languages of pages under the same suffix (``.de``, ``.com``)
* the host: languages of the host's other pages, smoothed towards those of its suffix,
  and these towards those of all pages

Triples are counted in documents of known language.  How far declarations, suffixes and
hosts can be trusted is counted over the pages themselves, by what their texts say.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import materialize

#: Character triples are hashed into so many cells, which bounds the size of a language's model.
CELLS = 1 << 16
_PIECE = 1 << 20  # bytes of text counted at once
_TAG = re.compile(r"(?i)<(!--|(?:script|style)\b)?[^>]*>")
_ENDS = {"!--": re.compile("-->"), "script": re.compile(r"(?i)</script\s*>"), "style": re.compile(r"(?i)</style\s*>")}


def visible_text(html: str | None) -> str:
    """The text of a page without markup, scripts, styles and comments.

    Comments, scripts and styles that never end hide no more than their first tag.  The time grows
    with the page's length, whatever is left open.
    """
    html = html or ""
    kept, at, unclosed, last = [], 0, set(), html.rfind(">") + 1
    while tag := _TAG.search(html, at, last):
        kept.append(html[at:tag.start()])
        at, kind = tag.end(), (tag[1] or "").lower()
        if kind and kind not in unclosed:
            if end := _ENDS[kind].search(html, tag.end(1)):
                at = end.end()
            else:
                unclosed.add(kind)
    return unescape(" ".join([*kept, html[at:]]))


def triples(text: str | None) -> Iterator[np.ndarray]:
    """The cells of all byte triples in the lower-cased letters and spaces of a text, in parts."""
    data = re.sub(r"[\W\d_]+", " ", (text or "").lower()).encode("utf-8", "replace")
    for start in range(0, len(data) - 2, _PIECE):
        b = np.frombuffer(data[start:start + _PIECE + 2], np.uint8).astype(np.uint32)
        yield (b[:-2] * 40503 + b[1:-1] * 2309 + b[2:] * 67) % CELLS


def count_triples(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """Triple counts of each language over all documents (``lang``, ``cell``, ``n``)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for start in range(0, len(batch), 500):
                for lang, part in batch.iloc[start:start + 500].groupby("lang"):
                    cells = np.concatenate([np.zeros(0, np.uint32), *(c for text in part["text"] for c in triples(text))])
                    totals[lang] = totals.get(lang, 0) + np.bincount(cells, minlength=CELLS)
        for lang, counts in totals.items():
            cells = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "cell": cells, "n": counts[cells]})

    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter("lang is not null")
    return known.mapInPandas(run, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most: int = 200) -> dict[str, np.ndarray]:
    """For each language, the logarithm of every cell's probability.

    Counts cover all documents.  NULL languages are left out; having over ``most`` languages
    is an error, as the model must fit in memory.
    """
    counts = count_triples(docs, text_col, lang_col)
    names = [r["lang"] for r in counts.select("lang").distinct().orderBy("lang").limit(most + 1).collect()]
    if len(names) > most:
        raise ValueError(f"{lang_col} has over {most} different values")
    table = {name: np.full(CELLS, 0.5) for name in names}
    rows = counts.toPandas()  # at most CELLS rows for each language
    for lang, part in rows.groupby("lang"):
        table[lang][part["cell"].to_numpy()] += part["n"].to_numpy()
    return {lang: np.log(n / n.sum()).astype(np.float32) for lang, n in table.items()}


def _weigh_text(pages: DataFrame, model: dict[str, np.ndarray], html_col: str, trust: float) -> DataFrame:
    """Add ``text_evidence``, the log-likelihood of each page's text in each language of the model."""
    table = np.stack([model[lang] for lang in sorted(model)], axis=1) if model else np.zeros((CELLS, 0), np.float32)

    @F.pandas_udf("array<double>")
    def weigh(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield pd.Series([list(trust * sum((table[cells].sum(axis=0, dtype=float) for cells in triples(visible_text(html))),
                                              np.zeros(table.shape[1]))) for html in batch], dtype=object)

    return pages.withColumn("text_evidence", weigh(F.col(html_col)))


def _softmax(weights: Column) -> Column:
    """Log-weights as probabilities."""
    raised = F.transform(weights, lambda w: F.exp(w - F.array_max(weights)))
    total = F.aggregate(raised, F.lit(0.0), lambda a, b: a + b)
    return F.transform(raised, lambda p: p / total)


def _sums(rows: DataFrame, keys: list[str], share: str, size: int, name: str) -> DataFrame:
    """For each key, the sums of the rows' shares, as an array over the languages."""
    return rows.groupBy(*keys).agg(F.array(*(F.sum(F.col(share)[k]) for k in range(size))).alias(name))


def identify_languages(pages: DataFrame, model: dict[str, np.ndarray], id_col: str = "page_id", url_col: str = "url",
                       html_col: str = "html", smoothing: float = 5.0, trust: float = 0.1) -> DataFrame:
    """The most probable language of each page.

    Returns one row per page: ``id_col``, ``lang``, ``probability``, ``text_lang`` (by the text
    alone) and ``declared`` (by the markup, lower-cased, without region).  ``smoothing`` is the
    number of pages that a broader group counts for in a narrower one.  ``trust`` tempers the
    text, whose overlapping triples aren't independent.

    What a page's own text adds to its host and suffix is taken out again before judging it.
    A NULL or odd address belongs to the nameless host, a page without declaration to those
    that declare nothing, and a NULL or empty text speaks for no language.  Repeated rows get
    equal answers.  Other columns are ignored.  A model without languages gives NULLs.
    """
    langs, size = sorted(model), len(model)
    if not langs:
        return pages.select(id_col, *(F.lit(None).cast(t).alias(c) for c, t in (
            ("lang", "string"), ("probability", "double"), ("text_lang", "string"), ("declared", "string"))))
    names = F.array(*map(F.lit, langs))
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce(F.col(html_col), F.lit("")), r"(?is)<html\b[^<>]*?\slang\s*=\s*[\"']?([A-Za-z]+)", 1))
    rows = _weigh_text(pages.select(F.col(id_col).alias("id"), host.alias("host"), declared.alias("declared"),
                                    F.col(html_col).alias("html")), model, "html", trust).drop("html")
    rows = materialize(rows.withColumn("suffix", F.substring_index("host", ".", -1))
                       .withColumn("share", _softmax(F.col("text_evidence"))), "page-evidence")

    # stored before the join, so that adaptive execution can split a host with very many pages
    by_host = materialize(_sums(rows, ["host", "suffix"], "share", size, "of_host"), "hosts")
    by_suffix = _sums(rows, ["suffix"], "share", size, "of_suffix")
    everything = [n or 0.0 for n in _sums(rows, [], "share", size, "of_all").first()["of_all"]]  # a number for each language
    by_declared = _sums(rows, ["declared"], "share", size, "of_declared")

    def prior(k: int) -> Column:
        """The probability of a language at the page's host, without the page itself."""
        own, total = F.col("share")[k], lambda c: F.aggregate(c, F.lit(0.0), lambda a, b: a + b) - 1
        everywhere = (everything[k] - own + 1) / (sum(everything) - 1 + size)
        suffix = (F.col("of_suffix")[k] - own + smoothing * everywhere) / (total("of_suffix") + smoothing)
        return (F.col("of_host")[k] - own + smoothing * suffix) / (total("of_host") + smoothing)

    def declaration(k: int) -> Column:
        """The probability that a page of a language declares what this page does."""
        own = F.col("share")[k]
        return (F.col("of_declared")[k] - own + 0.5) / (everything[k] - own + 1)

    least = F.lit(1e-12)  # rounding may leave less than nothing of a group's only page
    evidence = F.array(*(F.col("text_evidence")[k] + F.log(F.greatest(prior(k), least)) + F.log(F.greatest(declaration(k), least))
                         for k in range(size)))
    judged = (rows.join(by_host, ["host", "suffix"]).join(by_suffix, "suffix").join(by_declared, "declared")
              .withColumn("fused", _softmax(evidence)))

    def likeliest(weights: str) -> Column:
        return names[F.array_position(weights, F.array_max(weights)).cast("int") - 1]

    return judged.select(F.col("id").alias(id_col), likeliest("fused").alias("lang"), F.array_max("fused").alias("probability"),
                         likeliest("text_evidence").alias("text_lang"), F.nullif("declared", F.lit("")).alias("declared"))
