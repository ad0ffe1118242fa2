"""Jobs from end to end over small tables written here; pages and offers are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from vitrine.plans import extraction_jobs as X
from vitrine.plans import report_jobs as R
from vitrine.sources.star import LISTINGS, PRODUCTS, SELLERS, SUPPLIERS

KABUM, MAGALU = "https://www.kabum.com.br/p/1", "https://www.magalu.com/p/2"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    write("watchlist", [(" Phone  A ", KABUM, None), ("Phone B", "see later", MAGALU + " "), ("Phone C", None, "https://shop.example/none")],
          "produto string, link_kabum string, link_magalu string")
    at = dt.datetime(2026, 2, 3, 4, 5, 6)
    write("page_fetches", [(1, KABUM, '<b class="price">R$ 1.000,50</b>', at, 1.234, None), (2, KABUM, None, at, 2.0, "timed out"),
                           (3, MAGALU, "<p>Vendido por Loja X</p>", at + dt.timedelta(days=1), 0.5, None)],
          "fetch_id long, url string, html string, fetched_at timestamp_ntz, duration_s double, error string")
    write("fornecedores", [(1, "KaBuM!", "kabum"), (2, "magalu", "magalu"), (3, "Other", "other")], SUPPLIERS)
    write("sellers", [(1, "KaBuM!", 1), (2, "Magalu", 2), (3, "Other", 3)], SELLERS)
    write("products", [(1, "LG", "p1", "Phone A", ""), (2, "Sony", "p2", "Phone B", "")], PRODUCTS)
    facts = [(1, 1, 10, 1), (1, 2, 20, 1), (1, 1, 30, 2), (2, 1, 5, 1), (2, 2, None, 1), (2, 3, 1, 2), (1, 1, 50, None)]
    write("listings", [(k, "", price and Decimal(price), None, None, None, day and dt.datetime(2026, 1, day), product, store, store)
                       for k, (product, store, price, day) in enumerate(facts, 1)], LISTINGS)
    return folder


def test_offers_of_all_links_are_saved(spark, tables):
    found = {(r.seq, r.fetch_id): r for r in X.collect_offers(spark, tables).collect()}
    assert set(found) == {(0, 1), (0, 2), (1, 3), (2, None)}
    good = found[0, 1]
    assert (good.produto, good.preco, good.preco_num, good.fornecedor, good.status, good.erro, good.data_coleta, good.duracao_s) == (
        "Phone A", "R$ 1.000,50", 1000.5, "KaBuM!", "ok", "", "2026-02-03 04:05:06", 1.23)
    assert (found[1, 3].preco, found[1, 3].fornecedor, found[1, 3].status) == ("", "Loja X", "ok")
    for key in [(0, 2), (2, None)]:
        r = found[key]
        assert (r.preco, r.preco_num, r.fornecedor, r.avaliacao, r.avaliacoes_qtd, r.preco_debug, r.status) == ("", None, "", "", None, "", "erro")
    assert found[0, 2].erro == "timed out" and found[2, None].data_coleta is None


def test_collected_offers_are_loaded(spark, tables):
    # an offer without a page has no time and comes last; all have a title and a supplier text, be it empty
    facts = X.collect_and_load(spark, tables).orderBy("id_list").collect()
    assert [(r.id_list, r.price, r.url) for r in facts] == [(8, Decimal("1000.50"), KABUM), (9, None, KABUM), (10, None, MAGALU),
                                                            (11, None, "https://shop.example/none")]


def test_store_reports_are_written(spark, tables):
    found = {r.report: r for r in R.store_reports(spark, tables).collect()}
    assert {name: r.rows for name, r in found.items()} == {
        "daily_price_trend": 3, "store_mean_price": 2, "price_rating_points": 0, "price_rating_fit": 1, "total_price_share": 2,
        "daily_pct_change": 3, "most_observed_products": 4, "most_observed_trend": 5, "rankings": 2}
    means = {r.fornecedor: r.price_mean for r in spark.read.parquet(found["store_mean_price"].path).collect()}
    assert means == {"KaBuM!": 23.75, "Magalu": 20.0}


def test_product_reports_have_a_timeline_for_each_product_seen_often_enough(spark, tables, scratch):
    found = R.product_reports(spark, tables, out_dir=scratch).collect()
    assert sorted((r.id_product, r.title, r.slug, r.fornecedor, r.date.day, r.price_mean) for r in found) == [
        (1, "LG Phone A", "LG-Phone-A-p1", "KaBuM!", 1, 10.0), (1, "LG Phone A", "LG-Phone-A-p1", "KaBuM!", 2, 30.0),
        (1, "LG Phone A", "LG-Phone-A-p1", "Magalu", 1, 20.0)]
    assert spark.read.parquet(f"{scratch}/timelines/slug=LG-Phone-A-p1").count() == 3


def test_latest_and_best_covered(spark, tables):
    assert sorted(r.id_list for r in R.latest_observations(spark, tables).collect()) == [3, 4, 5]
    assert [tuple(r) for r in R.best_covered_products(spark, tables).collect()] == [(1, 1, 2, "LG", "Phone A", "p1")]


def test_hot_product_is_grouped_before_its_join(spark, tables):
    plan = R.cheapest_products(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    products = next(line for line in plan.splitlines() if "Join" in line and "fk_product" in line)
    assert plan.index("Aggregate [fk_product") > plan.index(products)  # plans are printed from the top: the grouping is below


def test_health_of_extraction_and_stale_links(spark, tables):
    health = {(r.site, r.date.day, r.outcome): (r.n_pages, r.share, r.n_rated) for r in X.extraction_health(spark, tables).collect()}
    assert health == {("kabum", 3, 'sel:[class*="price"]'): (1, 0.5, 0), ("kabum", 3, "failed"): (1, 0.5, 0), ("magalu", 4, "no price"): (1, 1.0, 0)}
    at = dt.datetime(2026, 2, 3, 4, 5, 6)
    magalu = (1, "Phone B", MAGALU, "link_magalu", 1, at + dt.timedelta(days=1), None)
    assert [tuple(r) for r in X.stale_watchlist_links(spark, tables).collect()] == [magalu]
    assert [tuple(r) for r in X.stale_watchlist_links(spark, tables, last=1).orderBy("seq").collect()] == [
        (0, "Phone A", KABUM, "link_kabum", 2, at, at), magalu]


def test_three_stores_are_followed_by_parameters(spark, scratch):
    # made-up pages of a third shop and of a followed one
    at = dt.datetime(2026, 2, 3, 4, 5, 6)
    pages = [(1, "https://shop.example/1", '<span class="finalPrice">R$ 10,00</span>', at, 1.0, None), (2, "https://shop.example/2", '<span class="finalPrice">R$ 30,00</span>', at, 1.0, None),
             (3, KABUM, '<b class="price">R$ 5,00</b>', at, 1.0, None), (4, "https://other.example/1", '<b class="price">R$ 5,00</b>', at, 1.0, None)]
    spark.createDataFrame(pages + pages[:1], "fetch_id long, url string, html string, fetched_at timestamp_ntz, duration_s double, error string").write.parquet(
        f"{scratch}/page_fetches.parquet")
    assert sorted((r.fornecedor, r.n_pages, r.price_mean) for r in X.three_store_trend(spark, scratch).collect()) == [("KaBuM!", 1, 5.0), ("Outra Loja", 2, 20.0)]


def test_pages_of_followed_stores_are_read_once(spark, tables, monkeypatch):
    plans = []

    def planned(df, purpose):
        plans.append(df)
        return stored(df, purpose)

    stored = X.materialize
    monkeypatch.setattr(X, "materialize", planned)
    plans.append(X.three_store_trend(spark, tables))
    texts = [df._jdf.queryExecution().optimizedPlan().toString() for df in plans]
    assert sum(text.count("ArrowEvalPython") for text in texts) == 1
