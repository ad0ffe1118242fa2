"""Price and rating reports over the report view.

Each report is the table behind one chart of the store and product reports.
Means are over observations and skip NULL prices; a group whose prices are all
NULL stays, with a NULL mean.  Jobs grouped by ``date`` leave undated rows out.

Reports on products take the rows of the view or, better, those of ``view.daily_view``.

Scale notes: every grouping is a hash aggregate with map-side partial
aggregation, so a product or store holding a large share of the rows is
combined before the shuffle.  Windows only ever run on already-aggregated
tables (per store and day, or per product and day), and top-k selections use
``limit`` or a ranked window with a limit, which Spark turns into per-partition
top-k before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.text import slugify, utrim
from vitrine.operators.ids import assign_ordinals
from vitrine.operators.view import PRODUCT_KEYS, by_day


def daily_price_trend(view: DataFrame, by: str = "fornecedor") -> DataFrame:
    """Mean price per ``(by, date)``; undated rows are left out, gaps are not filled."""
    return (view.filter(F.col("date").isNotNull())
            .groupBy(by, "date")
            .agg((F.sum("price").cast("double") / F.count("price")).alias("price_mean")))


def store_mean_price(view: DataFrame) -> DataFrame:
    """Mean price per store over all its rows (undated included), cheapest first."""
    return (view.groupBy("fornecedor")
            .agg((F.sum("price").cast("double") / F.count("price")).alias("price_mean"))
            .orderBy(F.col("price_mean").asc_nulls_last(), "fornecedor"))


def price_rating_points(view: DataFrame) -> DataFrame:
    """Facts with both a price and a valid rating."""
    return (view.filter(F.col("price").isNotNull() & F.col("avaliacao").isNotNull())
            .select("id_list", "fornecedor", "price", "avaliacao"))


def price_rating_fit(view: DataFrame) -> DataFrame:
    """Least-squares line ``price = intercept + slope * avaliacao`` over all stores.

    Exactly one row; slope and intercept are NULL with fewer than two points or
    when every rating is equal.
    """
    pts = price_rating_points(view).select(F.col("price").cast("double").alias("y"),
                                           F.col("avaliacao").cast("double").alias("x"))
    agg = pts.agg(F.count(F.lit(1)).alias("n"),
                  F.regr_slope("y", "x").alias("slope"),
                  F.regr_intercept("y", "x").alias("intercept"),
                  F.var_pop("x").alias("vx"))
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    return agg.select(F.when(ok, F.col("slope")).alias("slope"),
                      F.when(ok, F.col("intercept")).alias("intercept"),
                      F.col("n").cast("long").alias("n"))


def total_price_share(view: DataFrame) -> DataFrame:
    """Mean ``total_price`` per store and its percentage of the sum of store means.

    The share is computed on the per-store result (one row per store), so the
    window over it is tiny whatever the size of the view.
    """
    means = (view.groupBy("fornecedor")
             .agg((F.sum("total_price").cast("double") / F.count("total_price"))
                  .alias("total_price_mean")))
    total = F.sum("total_price_mean").over(Window.partitionBy())
    return (means.withColumn("share_pct", F.when(total != 0, 100.0 * F.col("total_price_mean") / total))
            .orderBy(F.col("total_price_mean").asc_nulls_last(), "fornecedor"))


def daily_pct_change(view: DataFrame) -> DataFrame:
    """Day-over-day % change of each store's daily mean price.

    NULL means are filled forward first; the previous row is the previous
    observed date.  The first row, and a missing or zero previous value, give NULL.
    """
    daily = daily_price_trend(view)
    w = Window.partitionBy("fornecedor").orderBy("date")
    carried = F.last("price_mean", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    filled = daily.withColumn("carried", carried)
    prev = F.lag("carried").over(w)
    return filled.select("fornecedor", "date",
                         F.when(prev.isNotNull() & (prev != 0),
                                100.0 * (F.col("carried") / prev - 1)).alias("pct_change"))


def product_coverage(view: DataFrame, min_days: int = 2) -> DataFrame:
    """Distinct observed days per product (any row, priced or not), at least ``min_days``."""
    return (by_day(view).filter(F.col("date").isNotNull())
            .groupBy("id_product").agg(F.countDistinct("date").alias("n_dates"))
            .filter(F.col("n_dates") >= min_days))


def display_title(brand: str = "brand", model: str = "model") -> F.Column:
    """``brand model`` (each trimmed, NULL as empty), or ``Produto`` if empty."""
    t = utrim(F.concat_ws(" ", F.coalesce(utrim(F.col(brand)), F.lit("")),
                          F.coalesce(utrim(F.col(model)), F.lit(""))))
    return F.when(t == "", F.lit("Produto")).otherwise(t)


def display_slug(brand: str = "brand", model: str = "model", code: str = "product_code") -> F.Column:
    """File-name slug of ``brand-model-code``, case kept, 80 characters, or ``produto``."""
    parts = [F.coalesce(utrim(F.col(c)), F.lit("")) for c in (brand, model, code)]
    s = slugify(F.concat_ws("-", *parts), 80, lower=False)
    return F.when(s == "", F.lit("produto")).otherwise(s)


def _distinct_products(view: DataFrame) -> DataFrame:
    return view.select(*PRODUCT_KEYS).distinct()


def product_catalog(view: DataFrame, max_products: int | None = None) -> DataFrame:
    """Distinct products ordered by brand, model, code (NULL last), with title and slug.

    ``seq`` is the 0-based position.  With ``max_products`` only the first ones
    are kept (a top-k); otherwise positions are assigned by a distributed
    range sort rather than one global window.
    """
    prods = _distinct_products(view)
    order = [F.col("brand").asc_nulls_last(), F.col("model").asc_nulls_last(),
             F.col("product_code").asc_nulls_last(), F.col("id_product").asc_nulls_last()]
    if max_products is not None:
        top = prods.orderBy(*order).limit(max_products)
        ranked = top.withColumn("seq", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))
    else:
        ranked = assign_ordinals(prods, order, "seq", start=0).withColumn("seq", F.col("seq").cast("int"))
    return ranked.select("seq", "id_product", "brand", "model", "product_code",
                         display_title().alias("title"), display_slug().alias("slug"))


def _daily_product_means(rows: DataFrame) -> DataFrame:
    return (by_day(rows).filter(F.col("date").isNotNull())
            .groupBy("id_product", "fornecedor", "date")
            .agg((F.sum("price_sum").cast("double") / F.sum("price_count")).alias("price_mean")))


def product_timelines(view: DataFrame, min_days: int = 2, max_products: int | None = None) -> DataFrame:
    """Daily mean price per product and store, for products seen on ``min_days`` days.

    ``max_products`` limits the catalog (in catalog order) before the day test.
    """
    keep = product_coverage(view, min_days).select("id_product")
    if max_products is not None:
        first = product_catalog(view, max_products).select("id_product")
        keep = keep.join(first, "id_product", "left_semi")
    return _daily_product_means(view.join(keep, "id_product", "left_semi"))


def _top_k(df: DataFrame, order: list, k: int) -> DataFrame:
    """First k rows in ``order``, numbered ``rank`` 1..k (a per-partition top-k then a merge)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _latest_day_stats(view: DataFrame) -> DataFrame:
    """Per product: price and rating sums and counts on its latest observed day.

    Rows are first combined per (product, day) with partial aggregation, then
    the latest day is picked per product with ``max_by`` -- both steps are
    skew-safe aggregates, and no raw row is joined back.
    """
    daily = (by_day(view).filter(F.col("date").isNotNull())
             .groupBy(*PRODUCT_KEYS, "date")
             .agg(F.sum("price_sum").alias("sp"), F.sum("price_count").alias("cp"),
                  F.sum("rating_sum").alias("sr"), F.sum("rating_count").alias("cr")))
    stats = F.struct("sp", "cp", "sr", "cr")
    latest = (daily.groupBy(*PRODUCT_KEYS).agg(F.max_by(stats, F.col("date")).alias("s"))
              .select(*PRODUCT_KEYS, "s.*"))
    return latest.dropna(subset=PRODUCT_KEYS)


def cheapest_products(view: DataFrame, k: int = 5) -> DataFrame:
    """The k products with the lowest mean price on their latest day (NULL means last)."""
    stats = _latest_day_stats(view).withColumn(
        "price", F.when(F.col("cp") > 0, F.col("sp").cast("double") / F.col("cp")))
    ranked = _top_k(stats, [F.col("price").asc_nulls_last(), F.col("id_product").asc()], k)
    return ranked.select("rank", "id_product", "brand", "model", "product_code", "price")


def best_rated_products(view: DataFrame, k: int = 5) -> DataFrame:
    """The k best-rated products on their latest day; products unrated that day are absent."""
    stats = (_latest_day_stats(view).filter(F.col("cr") > 0)
             .withColumn("avaliacao", F.col("sr").cast("double") / F.col("cr")))
    ranked = _top_k(stats, [F.col("avaliacao").desc(), F.col("id_product").asc()], k)
    return ranked.select("rank", "id_product", "brand", "model", "product_code", "avaliacao")


def most_observed_products(view: DataFrame, k: int = 5) -> DataFrame:
    """Per store, the k product codes with the most rows (ties by code)."""
    counts = by_day(view).groupBy("fornecedor", "product_code").agg(F.sum("n_rows").alias("n_rows"))
    w = Window.partitionBy("fornecedor").orderBy(F.col("n_rows").desc(), F.col("product_code").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("fornecedor", "rank", "product_code", "n_rows"))


def approx_most_observed_products(view: DataFrame, k: int = 5, eps: float = 0.001) -> DataFrame:
    """Per store, the k product codes with about the most rows, in bounded memory.

    Counts are within ``eps`` times the store's rows.  The sketch's error is at most 3.5
    rows in so many as it tracks codes.
    """
    top = F.expr(f"approx_top_k(product_code, {int(k)}, {math.ceil(4 / eps)})").alias("top")
    found = view.groupBy("fornecedor").agg(top).select("fornecedor", F.posexplode("top").alias("place", "found"))
    return found.select("fornecedor", (F.col("place") + 1).alias("rank"), F.col("found.item").alias("product_code"),
                        F.col("found.count").alias("n_rows"))


def most_observed_trend(view: DataFrame, k: int = 5) -> DataFrame:
    """Daily mean price of each store's k most observed products, merged by model label.

    The top list has at most k rows per tracked store, so broadcasting it is safe.
    """
    top = most_observed_products(view, k).select("fornecedor", "product_code")
    rows = by_day(view).join(F.broadcast(top), ["fornecedor", "product_code"], "left_semi")
    return (rows.filter(F.col("date").isNotNull())
            .withColumn("model_label", F.concat(F.lit(" "), F.col("model")))
            .groupBy("fornecedor", "model_label", "date")
            .agg((F.sum("price_sum").cast("double") / F.sum("price_count")).alias("price_mean")))


def best_covered_products(view: DataFrame, k: int = 5, min_days: int = 2) -> DataFrame:
    """The k products observed on the most distinct days, with brand, model and code."""
    cov = product_coverage(view, min_days)
    top = _top_k(cov, [F.col("n_dates").desc(), F.col("id_product").asc()], k)
    attrs = _distinct_products(view).join(F.broadcast(top.select("id_product")), "id_product", "left_semi")
    return (top.join(attrs, "id_product", "left")
            .select("rank", "id_product", "n_dates", "brand", "model", "product_code"))


def best_covered_timelines(view: DataFrame, k: int = 5, min_days: int = 2) -> DataFrame:
    """Daily mean price per store of the best-covered products, with display title."""
    top = best_covered_products(view, k, min_days).select(
        "id_product", display_title().alias("title"))
    rows = view.join(F.broadcast(top.select("id_product")), "id_product", "left_semi")
    return (_daily_product_means(rows).join(F.broadcast(top), "id_product", "inner")
            .select("id_product", "title", "fornecedor", "date", "price_mean"))


def store_price_gap(view: DataFrame, stores: tuple[str, str] = ("KaBuM!", "Magalu")) -> DataFrame:
    """Per product and day seen in both stores: each store's mean price and the gap.

    One grouping per (product, day) with conditional sums, so the two stores
    are compared without joining raw rows and a hot product is combined on the
    map side.  ``gap`` is the second store's mean minus the first's;
    ``cheaper_store`` names the lower one (``tie`` when equal).
    """
    a, b = stores

    def mean_of(store: str) -> F.Column:
        own = F.col("fornecedor") == store
        return F.sum(F.when(own, F.col("price_sum"))).cast("double") / F.sum(F.when(own, F.col("price_count")))

    daily = (by_day(view).filter(F.col("date").isNotNull())
             .groupBy("id_product", "product_code", "date")
             .agg(mean_of(a).alias("first_mean"), mean_of(b).alias("second_mean")))
    both = daily.filter(F.col("first_mean").isNotNull() & F.col("second_mean").isNotNull())
    return both.select(
        "id_product", "product_code", "date",
        F.col("first_mean").alias("kabum_mean"), F.col("second_mean").alias("magalu_mean"),
        (F.col("second_mean") - F.col("first_mean")).alias("gap"),
        F.when(F.col("first_mean") < F.col("second_mean"), F.lit(a))
        .when(F.col("second_mean") < F.col("first_mean"), F.lit(b)).otherwise(F.lit("tie")).alias("cheaper_store"))

