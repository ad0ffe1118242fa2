"""Report jobs: SQL comparisons on the sf0.01 tables and rules on small stars built here."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from oracle import compare
from vitrine.operators import reports as R
from vitrine.operators import view as V
from vitrine.plans import report_jobs as J
from vitrine.sources.star import LISTINGS, PRODUCTS, SELLERS, SUPPLIERS, Star

WITH_SQL = ["canonicalize_stores", "coerce_measures", "keep_stores", "add_total_price", "filter_products",
            "latest_observations", "daily_price_trend", "filtered_daily_price_trend", "store_mean_price",
            "price_rating_points", "price_rating_fit", "total_price_share", "daily_pct_change", "product_coverage",
            "product_timelines", "cheapest_products", "best_rated_products", "most_observed_products",
            "most_observed_trend", "product_catalog", "best_covered_products", "best_covered_timelines",
            "store_price_gap", "price_history_gaps", "best_current_offers", "price_change_history", "delivery_comparison",
            "seller_undercuts", "suspect_prices", "matched_price_index"]


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql(spark, sf001, name):
    ok, msg = compare(getattr(J, name)(spark, sf001), getattr(J, name.upper() + "_SQL"), sf001)
    assert ok, msg


@pytest.mark.parametrize("name", ["daily_price_trend", "cheapest_products", "most_observed_products"])
def test_matches_sql_on_odd_tables(spark, odd, name):
    ok, msg = compare(getattr(J, name)(spark, odd), getattr(J, name.upper() + "_SQL"), odd)
    assert ok, msg


def D(x):
    return None if x is None else decimal.Decimal(str(x))


def small_star(spark, facts, products=None):
    """A made-up star: suppliers 1 KaBuM!, 2 Magalu, 3 'Magazine Luiza'; one seller each."""
    sup = spark.createDataFrame([(1, "KaBuM!", "kabum"), (2, "Magalu", "magalu"),
                                 (3, "Magazine Luiza", "magazine-luiza")], SUPPLIERS)
    sel = spark.createDataFrame([(1, "KaBuM!", 1), (2, "Magalu", 2), (3, "X", 3)], SELLERS)
    prods = spark.createDataFrame(products or [(1, "Samsung", "p1", "Galaxy A", ""), (2, "LG", "p2", "TV", ""),
                                               (3, "Samsung", "p3", "Galaxy A", "")], PRODUCTS)
    rows = []
    for i, (prod, sup_id, price, rating, day) in enumerate(facts, start=1):
        ts = None if day is None else dt.datetime(2026, 1, day, 12)
        rows.append((i, "", D(price), D(rating), None, None, ts, prod, sup_id, sup_id))
    return Star(sup, sel, prods, spark.createDataFrame(rows, LISTINGS))


def test_latest_day_mean_and_ranking(spark):
    star = small_star(spark, [(1, 1, 10, None, 1), (1, 2, 20, None, 2), (1, 1, 40, None, 2), (2, 1, 5, 4.5, 1)])
    got = R.cheapest_products(V.report_view(star)).collect()
    assert [(r["id_product"], r["price"]) for r in got] == [(2, 5.0), (1, 30.0)]


def test_unrated_on_latest_day_is_absent(spark):
    star = small_star(spark, [(1, 1, 10, 4.0, 1), (1, 1, 10, None, 2), (2, 1, 5, 3.0, 1)])
    got = R.best_rated_products(V.report_view(star)).collect()
    assert [r["id_product"] for r in got] == [2]


def test_total_price_share(spark):
    star = small_star(spark, [(1, 1, 100, None, 1), (1, 1, None, None, 1), (2, 2, 150, None, 1)])
    got = {r["fornecedor"]: (r["total_price_mean"], r["share_pct"]) for r in
           R.total_price_share(V.report_view(star)).collect()}
    assert got == {"KaBuM!": (50.0, 25.0), "Magalu": (150.0, 75.0)}


def test_undated_rows_out_of_trend_in_store_mean(spark):
    star = small_star(spark, [(1, 1, 10, None, 1), (1, 1, 30, None, None)])
    view = V.report_view(star)
    assert [r["price_mean"] for r in R.daily_price_trend(view).collect()] == [10.0]
    assert [r["price_mean"] for r in R.store_mean_price(view).collect()] == [20.0]


def test_magazine_luiza_spelling_drops_out(spark):
    star = small_star(spark, [(1, 3, 10, None, 1), (1, 2, 12, None, 1)])
    assert [r["fornecedor"] for r in V.report_view(star).collect()] == ["Magalu"]


def test_pct_change_fills_forward(spark):
    view = spark.createDataFrame(
        [("S", dt.date(2026, 1, d), D(p)) for d, p in [(1, 100), (2, None), (3, 110), (4, 0), (5, 5)]],
        "fornecedor string, date date, price decimal(12,2)")
    got = [r["pct_change"] for r in R.daily_pct_change(view).orderBy("date").collect()]
    assert got[0] is None and got[1] == 0.0 and abs(got[2] - 10.0) < 1e-9 and got[3] == -100.0 and got[4] is None


def test_shared_model_merges_in_trend(spark):
    star = small_star(spark, [(1, 1, 10, None, 1), (3, 1, 30, None, 1), (2, 1, 5, None, 1)])
    got = R.most_observed_trend(V.report_view(star), 5).collect()
    assert sorted((r["model_label"], r["price_mean"]) for r in got) == [(" Galaxy A", 20.0), (" TV", 5.0)]


def test_timelines_limit_applies_before_day_test(spark):
    star = small_star(spark, [(2, 1, 10, None, 1), (1, 1, 10, None, 1), (1, 1, 12, None, 2)])
    view = V.report_view(star)
    assert R.product_timelines(view, 2, max_products=1).count() == 0
    assert R.product_timelines(view, 2).count() == 2


def test_filter_products_fields(spark):
    star = small_star(spark, [(1, 1, 10, None, 1), (2, 1, 5, None, 1)])
    view = V.report_view(star)
    assert V.filter_products(view, like="samsung", fields=("model",)).count() == 0
    assert V.filter_products(view, like=" SAMSUNG ", fields=("brand", "model")).count() == 1


def test_catalog_title_and_slug(spark):
    star = small_star(spark, [(1, 1, 10, None, 1)], products=[(1, " Samsung ", "p_ab", "Galaxy S24 / 5G", "")])
    r = R.product_catalog(V.report_view(star)).first()
    assert (r["seq"], r["title"], r["slug"]) == (0, "Samsung Galaxy S24 / 5G", "Samsung-Galaxy-S24-5G-p-ab")


def test_fit_needs_two_distinct_ratings(spark):
    star = small_star(spark, [(1, 1, 10, 4.0, 1), (1, 1, 20, 4.0, 1)])
    r = R.price_rating_fit(V.report_view(star)).first()
    assert (r["slope"], r["intercept"], r["n"]) == (None, None, 2)


def test_plans_have_no_cartesian_product(spark, sf001):
    for name in ["cheapest_products", "total_price_share", "latest_observations", "most_observed_trend"]:
        plan = getattr(J, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_unused_columns_are_pruned_at_the_scan(spark, sf001):
    plan = J.daily_price_trend(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    fact_scans = [seg for seg in plan.split("ReadSchema: ")[1:] if "fk_product" in seg.split(">")[0]]
    assert fact_scans, plan
    for seg in fact_scans:
        assert "prazo_entrega" not in seg.split(">")[0] and "url" not in seg.split(">")[0]


def test_store_price_gap(spark):
    star = small_star(spark, [(1, 1, 10, None, 1), (1, 2, 12, None, 1), (1, 2, None, None, 1),
                              (2, 1, 5, None, 1), (1, 1, 9, None, 2), (1, 2, 9, None, 2)])
    got = sorted((r["id_product"], r["date"].day, r["gap"], r["cheaper_store"])
                 for r in R.store_price_gap(V.report_view(star)).collect())
    assert got == [(1, 1, 2.0, "KaBuM!"), (1, 2, 0.0, "tie")]
