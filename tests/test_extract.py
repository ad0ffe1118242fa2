"""Page extraction on small pages built here (made up for the test, not real store pages)."""

from __future__ import annotations

import datetime as dt

import pytest

from vitrine.functions.html_select import read_page
from vitrine.functions.stores import KABUM as KABUM_STORE
from vitrine.operators import extract as X

SCHEMA = "fetch_id long, url string, html string, fetched_at timestamp_ntz, duration_s double, error string"
KABUM = "https://www.kabum.com.br/produto/1"
MAGALU = "https://www.magazineluiza.com.br/p/1"
OTHER = "https://shop.example.com/p/1"


def ld(obj: str) -> str:
    return f'<script type="application/ld+json">{obj}</script>'


PAGES = [
    (1, OTHER, ld('{"offers": {"price": 3099.0}}')),
    (2, OTHER, ld('{"offers": {"price": 3099.0}}') + '<p class="price">10x R$ 309,90</p>'),
    (3, OTHER, ld('{"offers": [{"lowPrice": 10, "highPrice": 20, "seller": {"name": "Ignored"}}]}')),
    (4, OTHER, ld('{"offers": {"price": "3099,00"}}')),
    (5, OTHER, ld('{"offers": {"price": "1,299.00"}}')),
    (6, OTHER, ld('{"offers": {"price": 1,}') + ld('{"@graph": [{"offers": {"price": 5}}]}')),
    (7, OTHER, '<meta itemprop="price" content="10.00">'),
    (8, KABUM, '<b itemprop="price">R$ 10,00</b>'),
    (9, OTHER, '<b itemprop="price">R$ 10,00</b>'),
    (10, OTHER, ld('{"offers": {"seller": {"name": "A"}}, "aggregateRating": {"ratingValue": 4.5, "reviewCount": 1367}}')
     + ld('{"offers": {"seller": {"name": "B"}}, "aggregateRating": {"ratingValue": 3.0, "reviewCount": 9}}')),
    (11, OTHER, "<span>Vendido por Eletrônicos BR</span>"),
    (12, KABUM, "<p>nada</p>"),
    (13, MAGALU, "<p>nada</p>"),
    (14, OTHER, ld('{"aggregateRating": {"ratingValue": 5.0, "reviewCount": "1.367"}}')),
    (15, OTHER, ld('{"aggregateRating": {"ratingValue": 5, "reviewCount": "1367"}}')),
    (16, OTHER, ld('{"aggregateRating": {"ratingValue": 0, "reviewCount": 0, "ratingCount": 7}}')),
    (17, OTHER, "<!-- " + ld('{"offers": {"price": 1.0}}') + " -->"),
    (18, OTHER, ld('[{"@type": "BreadcrumbList"}, {"offers": {"price": 12.5}}]')),
    (19, OTHER, None),
    (20, OTHER, '<div><p class="price">R$ 1.234,56<p>sem fechamento'),
]


@pytest.fixture(scope="module")
def fields(spark):
    ts = dt.datetime(2026, 1, 5, 10, 0, 0)
    df = spark.createDataFrame([(i, u, h, ts, 1.0, None) for i, u, h in PAGES], SCHEMA)
    return {r["fetch_id"]: r for r in X.page_fields(df).collect()}


def test_jsonld_number_price(fields):
    assert fields[1]["preco"] == "R$ 3.099,00" and fields[1]["source"] == "jsonld"


def test_lowest_candidate_wins_and_audit(fields):
    r = fields[2]
    assert r["preco_num"] == 309.9
    assert r["preco_debug"] == 'R$ 309,90 | 309.9 | sel:[class*="price"]; R$ 3.099,00 | 3099.0 | jsonld'


def test_offer_array_low_and_high(fields):
    r = fields[3]
    assert [c["text"] for c in r["jsonld_cands"]] == ["R$ 10,00", "R$ 20,00"]
    assert r["fornecedor"] == ""


def test_text_prices(fields):
    assert fields[4]["preco_num"] == 99.0
    assert fields[5]["preco_num"] == 1.29


def test_invalid_json_and_graph_give_nothing(fields):
    assert fields[6]["jsonld_cands"] == [] and fields[6]["preco"] == ""


def test_meta_content_not_read(fields):
    assert fields[7]["dom_cands"] == []


def test_site_selectors_repeat_common_ones(fields):
    assert len(fields[8]["dom_cands"]) == 2
    assert len(fields[9]["dom_cands"]) == 1


def test_last_seller_first_rating(fields):
    r = fields[10]
    assert r["fornecedor"] == "B"
    assert r["avaliacao"] == "4,5 de 5"
    assert r["avaliacoes_qtd"] == 1367


def test_sold_by_stops_at_accent(fields):
    assert fields[11]["fornecedor"] == "Eletr"


def test_host_default_seller(fields):
    assert fields[12]["fornecedor"] == "KaBuM!"
    assert fields[13]["fornecedor"] == ""


def test_rating_and_count_forms(fields):
    assert fields[14]["avaliacao"] == "5,0 de 5" and fields[14]["avaliacoes_qtd"] == 1367
    assert fields[15]["avaliacao"] == "5" and fields[15]["avaliacoes_qtd"] == 136
    assert fields[16]["avaliacao"] == "" and fields[16]["avaliacoes_qtd"] == 7


def test_comment_script_is_not_an_element(fields):
    assert fields[17]["jsonld"] == [] and fields[17]["preco"] == ""


def test_top_level_array_flattened(fields):
    assert len(fields[18]["jsonld"]) == 2 and fields[18]["preco_num"] == 12.5


def test_null_html_is_empty(fields):
    assert fields[19]["preco"] == "" and fields[19]["preco_num"] is None and fields[19]["preco_debug"] == ""


def test_unclosed_tags_nest(fields):
    assert fields[20]["preco_num"] == 1234.56


def test_dom_descendant_selector():
    _, got = read_page('<div class="priceCard"><span>à vista</span><strong>R$ 2.630,85</strong></div>', "kabum", {"kabum": KABUM_STORE.selectors})
    assert {"text": "R$ 2.630,85", "source": "sel:.priceCard strong"} in got


def test_tag_site_upper_case_host(spark):
    df = spark.createDataFrame([(1, "HTTPS://WWW.KABUM.COM.BR/x"), (2, "www.magalu.com/x"),
                                (3, "https://m.magazineluiza.com.br")], "fetch_id long, url string")
    got = {r["fetch_id"]: r["site"] for r in X.tag_site(df).collect()}
    assert got == {1: "kabum", 2: "", 3: "magalu"}
