"""Pages and JSON-LD that are odd or broken: each still gives its row and leaves the others alone.

All pages are made up for the tests, some of them corrupted on purpose.
"""

from __future__ import annotations

import datetime as dt
import json
import time

import pyarrow as pa
import pytest

from vitrine.functions.html_select import json_values, read_page, read_pages
from vitrine.functions.html_tokens import decode_references, tokens
from vitrine.functions.stores import STORES, Store
from vitrine.operators import extract as X
from vitrine.sources.tables import read_table

SCHEMA = "fetch_id long, url string, html string, fetched_at timestamp_ntz, duration_s double, error string"


def ld(text: str, kind: str = '"application/ld+json"') -> str:
    return f"<script type={kind}>{text}</script>"


def offer(price) -> str:
    return ld(json.dumps({"offers": {"price": price}}))


def rating(**fields) -> str:
    return ld(json.dumps({"aggregateRating": fields}))


def extracted(spark, pages, **options):
    rows = [(k, "https://shop.example.com/p", html, dt.datetime(2026, 3, 8, 2, 30), 1.0, None) for k, html in enumerate(pages)]
    found = X.page_fields(spark.createDataFrame(rows, SCHEMA), **options).collect()
    return [r for _, r in sorted((r.fetch_id, r) for r in found)]


def test_odd_numbers_do_not_stop_the_others(spark):
    rows = extracted(spark, [
        offer(" 12.5"), offer("١٢.٥"), '<p class="price">R$ ١٢,٥٠</p>', offer("1e999"), offer("9" * 400 + ",00"),
        rating(ratingValue=4.5, reviewCount=1e30), rating(ratingValue=4.5, reviewCount="9" * 30), offer(7)])
    assert [r.preco for r in rows] == ["R$ 12,50", "", "", "", "R$ 999,00", "", "", "R$ 7,00"]
    assert rows[5].avaliacoes_qtd is None and rows[5].avaliacao == "4,5 de 5" and rows[6].avaliacoes_qtd == 999


@pytest.mark.parametrize("text, values", [
    ('{"a": 1}', ['{"a": 1}']), (' [1, "x" , null, [2], {"b": 5.0}]\n', ["1", '"x"', "null", "[2]", '{"b": 5.0}']), ("[]", []), ('"[1]"', ['"[1]"']),
    ("{'a': 1}", []), ('{"a": "line\nbreak"}', []), ('{"a": 1}]', []), ('{"a": 1,}', []), ("NaN", []), ("", []), ("1 2", []), ("[" * 100_000, [])])
def test_only_valid_json_counts(text, values):
    assert json_values(text) == values


def test_scripts_are_those_of_the_parsed_page(spark):
    pages = [
        ld('{"a": "<!-- kept -->"}'),
        "<script>var x = '<!--';</script>" + ld('{"b": 1}'),
        "<!-- " + ld('{"hidden": 1}') + " -->" + ld('{"shown": 1}', "'application/ld+json' id=x"),
        ld('{"other": 1}', '"text/javascript"') + '<SCRIPT defer TYPE="application/ld+json">{"c": 1}</SCRIPT>', None, ""]
    assert [r.jsonld for r in extracted(spark, pages)] == [['{"a": "<!-- kept -->"}'], ['{"b": 1}'], ['{"shown": 1}'], ['{"c": 1}'], [], []]


@pytest.mark.parametrize("page, prices", [
    ("<a " * 20_000, 0), ("<!--" * 20_000, 0), ("<script>" * 20_000, 0), ("<title>" * 20_000, 0), ("<a b='" * 20_001 + '"', 0), ("<" * 60_000, 0),
    ("<div>" * 20_000 + "</p>" * 20_000, 0), ('<b class="price">R$ 10,00 ' * 3000, 3000), ('<b class="price">word ' * 20_000 + "R$ 1,00", 20_000),
    ("&#" + "9" * 20_000, 0), ('<div class="priceCard">' * 3000 + "<strong>R$ 2,00", 3001)])
def test_no_page_takes_longer_than_its_size_explains(page, prices):
    began = time.process_time()
    _, found = read_page(page, "kabum", {"kabum": (".priceCard strong",)}, whole=False)
    assert time.process_time() - began < 1
    assert len(found) == prices


def test_parts_of_a_page():
    page = """<!DOCTYPE html><A HREF='x>y' b c=d/>1 < 2 &amp; 3&#0065;</a ><br/><!-- <p> --><!--><i/>x<script>if (a</b) "</p>"</SCRIPT><title>&lt;b> <b></title></ p><p"""
    assert list(tokens(page)) == [
        ("start", "a", {"href": "x>y", "b": "", "c": "d/"}), ("text", "1 < 2 & 3A", None), ("end", "a", None), ("void", "br", {}), ("void", "i", {}),
        ("text", "x", None), ("start", "script", {}), ("text", 'if (a</b) "</p>"', None), ("end", "script", None), ("start", "title", {}),
        ("text", "<b> <b>", None), ("end", "title", None)]
    assert decode_references("&eacute;&#xe9;&#99999999999;&#xD800;&nix;&") == "éé\ufffd\ufffd&nix;&"


def test_elements_without_an_end_hold_all_that_follows():
    _, found = read_page('<b class="price">R$ 1,00 <i class="price">x R$ 2,00</i><p class="price">none</p>', "", {})
    assert [f["text"] for f in found] == ["R$ 1,00 x R$ 2,00 none", "x R$ 2,00"]


def test_collection_time_is_the_fetch_time_in_any_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30, 5, 123456),)], "fetched_at timestamp_ntz").selectExpr(
            "0L seq", "1L fetch_id", "'' produto", "'' url", "'' fonte_coluna", "'' preco", "0D preco_num", "'' fornecedor", "'' avaliacao",
            "0L avaliacoes_qtd", "fetched_at", "1D duration_s", "'erro' status", "'failed' erro", "'x' preco_debug")
        record = X.offer_records(row).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert record.data_coleta == "2026-03-08 02:30:05"
    assert (record.preco, record.preco_num, record.fornecedor, record.avaliacao, record.avaliacoes_qtd, record.preco_debug) == ("", None, "", "", None, "")


def test_a_third_store_is_a_parameter(spark):
    third = Store("Loja Nova", "nova", ("shop.example",), ("loja nova",), ("b.valor",))
    page = '<b class="valor">R$ 5,00</b>'
    assert [r.preco for r in extracted(spark, [page])] == [""]
    row = extracted(spark, [page], stores=(*STORES, third))[0]
    assert (row.site, row.preco, row.fornecedor) == ("nova", "R$ 5,00", "Loja Nova")


def test_prices_of_stored_pages_are_their_lowest_candidates(spark, sf001):
    for r in X.page_fields(read_table(spark, sf001, "page_fetches")).collect():
        amounts = [c.value for c in r.norm]
        assert r.preco_num == min(amounts, default=None) and (r.preco == "") == (not amounts)
        assert r.preco_debug.count(";") <= 4 and r.preco_debug.startswith(r.preco)
        assert all(json.loads(v) is not None or v == "null" for v in r.jsonld)


def test_values_of_pages_are_passed_on_a_few_pages_at_a_time():
    html = [f'<script type="application/ld+json">{{"n": {k}}}</script>' for k in range(450)]  # made-up pages
    parts = list(read_pages(pa.array(html), pa.array([""] * 450), {}))
    assert max(map(len, parts)) <= 200
    assert [v for part in parts for v in part.field("jsonld").to_pylist()] == [[f'{{"n": {k}}}'] for k in range(450)]
