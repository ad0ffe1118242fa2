"""Report jobs over a folder holding a stored star.

Each function takes ``(spark, tables_dir)``, reads the star from
``<tables_dir>/<table>.parquet`` and returns one report.  Beside each job is a
DuckDB query over the same tables (registered as views under their names)
that states what the job returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import history as H
from vitrine.operators import pricing as P
from vitrine.operators import reports as R
from vitrine.operators import view as V
from vitrine.session import fresh_folder, materialize
from vitrine.sources.rankings import write_rankings as write_ranking_files
from vitrine.sources.star import read_star as _read_star
from vitrine.sources.tables import read_table

# DuckDB: Unicode white space as Spark's (?U)\s sees it.
_WS = r"[\s\x{0B}\x{85}\p{Z}]"


def _trim_sql(e: str) -> str:
    return f"regexp_replace({e}, '^{_WS}+|{_WS}+$', '', 'g')"


STORE_NAME_SQL = f"""CASE WHEN lower({_trim_sql('name')}) = '' THEN 'Desconhecido'
  WHEN lower({_trim_sql('name')}) LIKE '%magalu%' OR lower({_trim_sql('name')}) LIKE '%magazineluiza%' THEN 'Magalu'
  WHEN lower({_trim_sql('name')}) LIKE '%kabum%' THEN 'KaBuM!'
  ELSE {_trim_sql('name')} END"""

DENORMALIZE_SQL = """
SELECT l.id_list, l.url, l.price, l.avaliacao, l.frete_price, l.prazo_entrega, l.created_at,
       f.id_fornecedor, f.name AS fornecedor, s.id_seller, s.name AS seller,
       p.id_product, p.brand, p.code AS product_code, p.model, p.variante
FROM listings l
JOIN fornecedores f ON l.fk_fornecedor = f.id_fornecedor
JOIN sellers s ON l.fk_seller = s.id_seller
JOIN products p ON l.fk_product = p.id_product
"""

REPORT_VIEW_SQL = f"""
SELECT d.id_list, d.url, d.price,
       CASE WHEN d.avaliacao BETWEEN 0 AND 5 THEN d.avaliacao END AS avaliacao,
       d.frete_price, d.prazo_entrega, d.created_at, d.id_fornecedor, c.store AS fornecedor,
       d.id_seller, d.seller, d.id_product, d.brand, d.product_code, d.model, d.variante,
       CAST(d.created_at AS DATE) AS date,
       CAST(COALESCE(d.price, 0) + COALESCE(d.frete_price, 0) AS DECIMAL(13,2)) AS total_price
FROM ({DENORMALIZE_SQL}) d
JOIN (SELECT id_fornecedor, {STORE_NAME_SQL} AS store FROM fornecedores) c
  ON d.id_fornecedor = c.id_fornecedor
WHERE c.store IN ('Magalu', 'KaBuM!')
"""


def _with_view(body: str) -> str:
    return f"WITH v AS ({REPORT_VIEW_SQL})\n{body}"


def _days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.daily_view(_read_star(spark, tables_dir))


def _view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.report_view(_read_star(spark, tables_dir))


# --- the view and its parts -------------------------------------------------

def read_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fact table, exactly as stored (the dimensions are read alongside)."""
    return _read_star(spark, tables_dir).listings


READ_STAR_SQL = "SELECT * FROM listings"


def denormalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact joined to its supplier (raw name), seller and product."""
    return V.denormalize(_read_star(spark, tables_dir))


def canonicalize_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier names mapped to canonical store names."""
    return V.canonicalize_stores(_read_star(spark, tables_dir).fornecedores)


CANONICALIZE_STORES_SQL = f"SELECT id_fornecedor, name, {STORE_NAME_SQL} AS store FROM fornecedores"


def coerce_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day of each joined fact, and its rating voided outside [0, 5]."""
    return V.coerce_measures(V.denormalize(_read_star(spark, tables_dir))).select(
        "id_list", "avaliacao", "date")


COERCE_MEASURES_SQL = f"""SELECT id_list, CASE WHEN avaliacao BETWEEN 0 AND 5 THEN avaliacao END AS avaliacao,
  CAST(created_at AS DATE) AS date FROM ({DENORMALIZE_SQL})"""


def keep_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts of the two tracked stores, with the canonical store name."""
    return V.keep_stores(_read_star(spark, tables_dir)).select("id_list", "fornecedor")


KEEP_STORES_SQL = _with_view("SELECT id_list, fornecedor FROM v")


def add_total_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price plus shipping of every joined fact, NULL counted as 0."""
    return V.add_total_price(V.denormalize(_read_star(spark, tables_dir))).select("id_list", "total_price")


ADD_TOTAL_PRICE_SQL = f"""SELECT id_list, CAST(COALESCE(price, 0) + COALESCE(frete_price, 0) AS DECIMAL(13,2))
  AS total_price FROM ({DENORMALIZE_SQL})"""


def report_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The view every report reads."""
    return _view(spark, tables_dir)


def filter_products(spark: SparkSession, tables_dir: str, code: str | None = None,
                    like: str | None = "galaxy", fields: tuple[str, ...] = ("brand", "model")) -> DataFrame:
    """View rows whose brand or model matches ``like`` (default 'galaxy')."""
    return V.filter_products(_view(spark, tables_dir), code, like, fields)


FILTER_PRODUCTS_SQL = _with_view(
    "SELECT * FROM v WHERE regexp_matches(brand, 'galaxy', 'i') OR regexp_matches(model, 'galaxy', 'i')")


def latest_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All view rows on each product's latest observed day."""
    return V.latest_observations(_view(spark, tables_dir))


LATEST_OBSERVATIONS_SQL = _with_view("""SELECT v.* FROM v JOIN
  (SELECT id_product, max(date) AS d FROM v GROUP BY id_product) m
  ON v.id_product = m.id_product AND v.date = m.d""")


# --- aggregations -----------------------------------------------------------

def daily_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per store and day."""
    return R.daily_price_trend(_view(spark, tables_dir))


DAILY_PRICE_TREND_SQL = _with_view(
    "SELECT fornecedor, date, avg(price) AS price_mean FROM v WHERE date IS NOT NULL GROUP BY 1, 2")


def filtered_daily_price_trend(spark: SparkSession, tables_dir: str, like: str = "galaxy") -> DataFrame:
    """Mean price per store and day for products whose model matches ``like``."""
    return R.daily_price_trend(V.filter_products(_view(spark, tables_dir), None, like, ("model",)))


FILTERED_DAILY_PRICE_TREND_SQL = _with_view(
    """SELECT fornecedor, date, avg(price) AS price_mean FROM v
       WHERE date IS NOT NULL AND regexp_matches(model, 'galaxy', 'i') GROUP BY 1, 2""")


def store_mean_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean observed price per store, cheapest first."""
    return R.store_mean_price(_view(spark, tables_dir))


STORE_MEAN_PRICE_SQL = _with_view(
    "SELECT fornecedor, avg(price) AS price_mean FROM v GROUP BY 1 ORDER BY 2")


def price_rating_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts with both a price and a valid rating."""
    return R.price_rating_points(_view(spark, tables_dir))


PRICE_RATING_POINTS_SQL = _with_view(
    "SELECT id_list, fornecedor, price, avaliacao FROM v WHERE price IS NOT NULL AND avaliacao IS NOT NULL")


def price_rating_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One least-squares line of price on rating, all stores pooled."""
    return R.price_rating_fit(_view(spark, tables_dir))


PRICE_RATING_FIT_SQL = _with_view("""SELECT
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
  count(*) AS n
FROM (SELECT CAST(price AS DOUBLE) y, CAST(avaliacao AS DOUBLE) x FROM v
      WHERE price IS NOT NULL AND avaliacao IS NOT NULL)""")


def total_price_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price-plus-shipping per store and its share of the sum of store means."""
    return R.total_price_share(_view(spark, tables_dir))


TOTAL_PRICE_SHARE_SQL = _with_view("""SELECT fornecedor, m AS total_price_mean,
  CASE WHEN sum(m) OVER () <> 0 THEN 100.0 * m / sum(m) OVER () END AS share_pct
FROM (SELECT fornecedor, avg(total_price) AS m FROM v GROUP BY 1)""")


def daily_pct_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day percentage change of each store's daily mean price."""
    return R.daily_pct_change(_view(spark, tables_dir))


DAILY_PCT_CHANGE_SQL = _with_view("""SELECT fornecedor, date,
  CASE WHEN prev IS NOT NULL AND prev <> 0 THEN 100 * (carried / prev - 1) END AS pct_change
FROM (SELECT *, lag(carried) OVER (PARTITION BY fornecedor ORDER BY date) AS prev
      FROM (SELECT *, last_value(pm IGNORE NULLS) OVER (PARTITION BY fornecedor ORDER BY date
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carried
            FROM (SELECT fornecedor, date, avg(price) AS pm FROM v WHERE date IS NOT NULL GROUP BY 1, 2)))""")


def product_coverage(spark: SparkSession, tables_dir: str, min_days: int = 2) -> DataFrame:
    """Distinct observed days per product, kept from ``min_days`` days."""
    return R.product_coverage(_days(spark, tables_dir), min_days)


PRODUCT_COVERAGE_SQL = _with_view("""SELECT id_product, count(DISTINCT date) AS n_dates FROM v
  GROUP BY 1 HAVING count(DISTINCT date) >= 2""")


def product_timelines(spark: SparkSession, tables_dir: str, min_days: int = 2,
                      max_products: int | None = None) -> DataFrame:
    """Daily mean price per product and store for products seen on enough days."""
    return R.product_timelines(_days(spark, tables_dir), min_days, max_products)


PRODUCT_TIMELINES_SQL = _with_view("""SELECT id_product, fornecedor, date, avg(price) AS price_mean FROM v
  WHERE date IS NOT NULL AND id_product IN
    (SELECT id_product FROM v GROUP BY 1 HAVING count(DISTINCT date) >= 2)
  GROUP BY 1, 2, 3""")


# --- rankings -----------------------------------------------------------------

def cheapest_products(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k products with the lowest mean price on their latest observed day."""
    return R.cheapest_products(_days(spark, tables_dir), k)


_LATEST_GROUPS_SQL = """lat AS (SELECT id_product, max(date) AS d FROM v GROUP BY 1),
g AS (SELECT v.id_product, v.brand, v.model, v.product_code, avg(v.price) AS price,
             avg(v.avaliacao) AS avaliacao, count(v.avaliacao) AS n_rated
      FROM v JOIN lat ON v.id_product = lat.id_product AND v.date = lat.d
      WHERE v.brand IS NOT NULL AND v.model IS NOT NULL AND v.product_code IS NOT NULL
      GROUP BY 1, 2, 3, 4)"""

CHEAPEST_PRODUCTS_SQL = f"""WITH v AS ({REPORT_VIEW_SQL}), {_LATEST_GROUPS_SQL}
SELECT CAST(row_number() OVER (ORDER BY price ASC NULLS LAST, id_product) AS INTEGER) AS rank,
       id_product, brand, model, product_code, price
FROM g ORDER BY rank LIMIT 5"""


def best_rated_products(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k best-rated products on their latest observed day."""
    return R.best_rated_products(_days(spark, tables_dir), k)


BEST_RATED_PRODUCTS_SQL = f"""WITH v AS ({REPORT_VIEW_SQL}), {_LATEST_GROUPS_SQL}
SELECT CAST(row_number() OVER (ORDER BY avaliacao DESC, id_product) AS INTEGER) AS rank,
       id_product, brand, model, product_code, avaliacao
FROM g WHERE n_rated > 0 ORDER BY rank LIMIT 5"""


def most_observed_products(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per store, the k product codes observed most often."""
    return R.most_observed_products(_days(spark, tables_dir), k)


MOST_OBSERVED_PRODUCTS_SQL = _with_view("""SELECT fornecedor, rank, product_code, n_rows FROM (
  SELECT fornecedor, product_code, n_rows,
         CAST(row_number() OVER (PARTITION BY fornecedor ORDER BY n_rows DESC, product_code) AS INTEGER) AS rank
  FROM (SELECT fornecedor, product_code, count(*) AS n_rows FROM v GROUP BY 1, 2)) WHERE rank <= 5""")


def most_observed_trend(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Daily mean price of each store's most observed products, by model label."""
    return R.most_observed_trend(_days(spark, tables_dir), k)


MOST_OBSERVED_TREND_SQL = _with_view("""SELECT fornecedor, ' ' || model AS model_label, date, avg(price) AS price_mean
FROM v WHERE date IS NOT NULL AND (fornecedor, product_code) IN (
  SELECT fornecedor, product_code FROM (
    SELECT fornecedor, product_code,
           row_number() OVER (PARTITION BY fornecedor ORDER BY count(*) DESC, product_code) AS r
    FROM v GROUP BY 1, 2) WHERE r <= 5)
GROUP BY 1, 2, 3""")


_TITLE_SQL = f"""CASE WHEN {_trim_sql("concat_ws(' ', coalesce(" + _trim_sql('brand') + ", ''), coalesce("
                                      + _trim_sql('model') + ", ''))")} = '' THEN 'Produto'
  ELSE {_trim_sql("concat_ws(' ', coalesce(" + _trim_sql('brand') + ", ''), coalesce(" + _trim_sql('model') + ", ''))")}
  END"""


def product_catalog(spark: SparkSession, tables_dir: str, max_products: int | None = None) -> DataFrame:
    """Distinct products of the view with display title and file-name slug."""
    return R.product_catalog(_days(spark, tables_dir), max_products)


_SLUG_BODY_SQL = (f"regexp_replace(regexp_replace(regexp_replace(concat_ws('-', coalesce({_trim_sql('brand')}, ''), "
                  f"coalesce({_trim_sql('model')}, ''), coalesce({_trim_sql('product_code')}, '')), "
                  f"'[^\\p{{L}}\\p{{N}}_\\s\\x{{0B}}\\x{{85}}\\p{{Z}}-]', '', 'g'), "
                  f"'[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}_-]+', '-', 'g'), '^-+|-+$', '', 'g')")

PRODUCT_CATALOG_SQL = _with_view(f"""SELECT CAST(row_number() OVER (ORDER BY brand NULLS LAST, model NULLS LAST,
         product_code NULLS LAST, id_product) - 1 AS INTEGER) AS seq,
       id_product, brand, model, product_code, {_TITLE_SQL} AS title,
       CASE WHEN left({_SLUG_BODY_SQL}, 80) = '' THEN 'produto' ELSE left({_SLUG_BODY_SQL}, 80) END AS slug
FROM (SELECT DISTINCT id_product, brand, model, product_code FROM v)""")


def best_covered_products(spark: SparkSession, tables_dir: str, k: int = 5, min_days: int = 2) -> DataFrame:
    """The k products observed on the most distinct days."""
    return R.best_covered_products(_days(spark, tables_dir), k, min_days)


BEST_COVERED_PRODUCTS_SQL = _with_view("""SELECT CAST(row_number() OVER (ORDER BY c.n_dates DESC, c.id_product) AS INTEGER) AS rank,
       c.id_product, c.n_dates, p.brand, p.model, p.product_code
FROM (SELECT id_product, count(DISTINCT date) AS n_dates FROM v GROUP BY 1 HAVING count(DISTINCT date) >= 2) c
JOIN (SELECT DISTINCT id_product, brand, model, product_code FROM v) p ON c.id_product = p.id_product
ORDER BY rank LIMIT 5""")


def best_covered_timelines(spark: SparkSession, tables_dir: str, k: int = 5, min_days: int = 2) -> DataFrame:
    """Daily mean price per store for the best-covered products, with display title."""
    return R.best_covered_timelines(_days(spark, tables_dir), k, min_days)


BEST_COVERED_TIMELINES_SQL = _with_view(f"""SELECT id_product, {_TITLE_SQL} AS title, fornecedor, date, price_mean
FROM (SELECT v.id_product, v.brand, v.model, v.fornecedor, v.date, avg(v.price) AS price_mean
      FROM v JOIN (SELECT id_product FROM v GROUP BY 1 HAVING count(DISTINCT date) >= 2
                   ORDER BY count(DISTINCT date) DESC, id_product LIMIT 5) t ON v.id_product = t.id_product
      WHERE v.date IS NOT NULL
      GROUP BY 1, 2, 3, 4, 5)""")


def approx_most_observed_products(spark: SparkSession, tables_dir: str, k: int = 5,
                                  eps: float = 0.001) -> DataFrame:
    """Per store, the k most observed product codes, counted with a bounded-memory summary."""
    return R.approx_most_observed_products(_view(spark, tables_dir), k, eps)


def store_price_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and day observed in both stores: each store's mean price and the gap."""
    return R.store_price_gap(_days(spark, tables_dir))


STORE_PRICE_GAP_SQL = _with_view("""SELECT id_product, product_code, date, k AS kabum_mean, m AS magalu_mean,
  m - k AS gap, CASE WHEN k < m THEN 'KaBuM!' WHEN m < k THEN 'Magalu' ELSE 'tie' END AS cheaper_store
FROM (SELECT id_product, product_code, date,
             avg(price) FILTER (WHERE fornecedor = 'KaBuM!') AS k,
             avg(price) FILTER (WHERE fornecedor = 'Magalu') AS m
      FROM v WHERE date IS NOT NULL GROUP BY 1, 2, 3)
WHERE k IS NOT NULL AND m IS NOT NULL""")


def price_history_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a product that a store had before was not observed there."""
    return H.price_history_gaps(_days(spark, tables_dir))


PRICE_HISTORY_GAPS_SQL = _with_view("""SELECT t.id_product, t.fornecedor, CAST(d AS DATE) AS date,
  NOT EXISTS (SELECT 1 FROM v o WHERE o.fornecedor = t.fornecedor AND o.date = CAST(d AS DATE)) AS store_outage
FROM (SELECT id_product, fornecedor, min(date) AS first FROM v WHERE date IS NOT NULL GROUP BY 1, 2) t,
     range(t.first, (SELECT max(date) + INTERVAL 1 DAY FROM v), INTERVAL 1 DAY) r(d)
WHERE NOT EXISTS (SELECT 1 FROM v o WHERE o.id_product = t.id_product AND o.fornecedor = t.fornecedor AND o.date = CAST(d AS DATE))""")


def best_current_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheapest offer of every product on its latest day, shipping included."""
    return H.best_current_offers(_view(spark, tables_dir))


BEST_CURRENT_OFFERS_SQL = _with_view("""SELECT id_product, brand, model, product_code, date, fornecedor, seller, url, price,
  frete_price, total_price, id_list, n_offers
FROM (SELECT *, row_number() OVER (PARTITION BY id_product ORDER BY total_price, id_list) AS r, count(*) OVER (PARTITION BY id_product) AS n_offers
      FROM v JOIN (SELECT id_product AS p, max(date) AS d FROM v GROUP BY 1) ON id_product = p AND date = d WHERE price > 0)
WHERE r = 1""")


def price_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each seller asked for each product, from when to when."""
    return H.price_change_history(_view(spark, tables_dir))


PRICE_CHANGE_HISTORY_SQL = _with_view("""SELECT id_product, fornecedor, id_seller, period, price, first_seen, last_seen, n_observations,
  CASE WHEN before <> 0 THEN 100 * (CAST(price AS DOUBLE) / before - 1) END AS change_pct
FROM (SELECT *, CAST(lag(price) OVER (PARTITION BY id_product, fornecedor, id_seller ORDER BY period) AS DOUBLE) AS before
      FROM (SELECT id_product, fornecedor, id_seller, period, price, min(created_at) AS first_seen, max(created_at) AS last_seen,
                   count(*) AS n_observations
            FROM (SELECT *, sum(CASE WHEN price = was THEN 0 ELSE 1 END) OVER (
                              PARTITION BY id_product, fornecedor, id_seller ORDER BY created_at, id_list) AS period
                  FROM (SELECT *, lag(price) OVER (PARTITION BY id_product, fornecedor, id_seller ORDER BY created_at, id_list) AS was
                        FROM v WHERE price IS NOT NULL AND created_at IS NOT NULL))
            GROUP BY 1, 2, 3, 4, 5))""")


def delivery_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stores by shipping cost and promised delivery time."""
    return H.delivery_comparison(_view(spark, tables_dir))


DELIVERY_COMPARISON_SQL = _with_view("""SELECT fornecedor, count(*) AS n_offers, avg(frete_price) AS shipping_mean,
  avg(CAST(frete_price = 0 AS INTEGER)) AS free_share,
  avg(CASE WHEN regexp_matches(lower(prazo_entrega), '[0-9]+\\s*dias?\\b')
           THEN CAST(regexp_extract(lower(prazo_entrega), '([0-9]+)\\s*dias?\\b', 1) AS DOUBLE)
           WHEN contains(lower(prazo_entrega), 'amanhã') THEN 1 WHEN contains(lower(prazo_entrega), 'hoje') THEN 0 END) AS delivery_days_mean
FROM v GROUP BY 1""")


# --- whole report jobs ------------------------------------------------------------

def export_rankings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """From the stored star, compute both top-5 rankings and save them as CSV files."""
    days = _days(spark, tables_dir)
    folder = out_dir or fresh_folder(spark, "rankings")
    return write_ranking_files(R.cheapest_products(days, 5), R.best_rated_products(days, 5), folder)


def write_rankings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cheapest and best-rated rankings as CSV files and read them back."""
    return export_rankings(spark, tables_dir, out_dir)


def store_reports(spark: SparkSession, tables_dir: str, code: str | None = None,
                  like: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The whole store report: every store-level table, written under ``out_dir``.

    ``code`` and ``like`` limit it to products, by code or model.  Each report is written as
    Parquet, the rankings as CSV.  Those on products share one stored table of daily sums.
    Returns one row per report: its name, row count and path.
    """
    view = V.filter_products(_view(spark, tables_dir), code, like, ("model",))
    days = materialize(V.filter_products(_days(spark, tables_dir), code, like, ("model",)), "daily-sums")
    folder = out_dir or fresh_folder(spark, "store-reports")
    tables = {
        "daily_price_trend": R.daily_price_trend(view),
        "store_mean_price": R.store_mean_price(view),
        "price_rating_points": R.price_rating_points(view),
        "price_rating_fit": R.price_rating_fit(view),
        "total_price_share": R.total_price_share(view),
        "daily_pct_change": R.daily_pct_change(view),
        "most_observed_products": R.most_observed_products(days),
        "most_observed_trend": R.most_observed_trend(days),
    }
    rows = []
    for name, df in tables.items():
        path = f"{folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    ranked = write_ranking_files(R.cheapest_products(days, 5), R.best_rated_products(days, 5), f"{folder}/rankings")
    rows.append(("rankings", ranked.count(), f"{folder}/rankings"))
    return spark.createDataFrame(rows, "report string, rows long, path string")


def product_reports(spark: SparkSession, tables_dir: str, like: str | None = None,
                    min_days: int = 2, max_products: int | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Per-product timelines for every catalog product seen on enough days.

    The timelines are written in one folder for each product, named by its slug, and the
    best-covered five go into a summary.
    """
    days = materialize(V.filter_products(_days(spark, tables_dir), None, like, ("brand", "model")), "daily-sums")
    catalog = R.product_catalog(days, max_products).select("id_product", "title", "slug")
    timelines = R.product_timelines(days, min_days, max_products)
    out = materialize(timelines.join(catalog, "id_product", "inner").select(
        "id_product", "title", "slug", "fornecedor", "date", "price_mean"), "timelines")
    folder = out_dir or fresh_folder(spark, "product-reports")
    # given their number, tasks aren't merged for their few bytes: what takes time is the number of files
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out.repartition(tasks, "slug").write.mode("overwrite").partitionBy("slug").parquet(f"{folder}/timelines")
    R.best_covered_timelines(days, 5, min_days).write.mode("overwrite").parquet(f"{folder}/top5")
    return out


def seller_undercuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sellers that asked less than the store's own offer, by product and day."""
    return P.seller_undercuts(_view(spark, tables_dir))


SELLER_UNDERCUTS_SQL = _with_view(f""", o AS (SELECT id_product, fornecedor, date, id_seller, seller, min(price) AS seller_price,
    ({STORE_NAME_SQL.replace("(name", "(seller")}) = fornecedor AS own
  FROM v WHERE price > 0 AND date IS NOT NULL GROUP BY ALL),
s AS (SELECT id_product, fornecedor, date, min(seller_price) AS store_price FROM o WHERE own GROUP BY ALL)
SELECT id_product, fornecedor, date, id_seller, seller, seller_price, store_price, store_price - seller_price AS undercut
FROM o JOIN s USING (id_product, fornecedor, date) WHERE NOT own AND seller_price < store_price""")


def suspect_prices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Facts priced implausibly low for their product; the report view without them is written to ``out_dir``."""
    judged = P.judge_prices(_view(spark, tables_dir))
    judged.filter("not suspect").drop("suspect", "usual_price").write.mode("overwrite").parquet(out_dir or fresh_folder(spark, "plausible-view"))
    return judged.filter("suspect").select("id_list", "id_product", "fornecedor", "date", "price", "usual_price")


SUSPECT_PRICES_SQL = _with_view(""", u AS (SELECT id_product, median(CAST(price * 100 AS BIGINT)) AS usual FROM v WHERE price > 0 GROUP BY 1)
SELECT id_list, id_product, fornecedor, date, price, usual / 100 AS usual_price
FROM v LEFT JOIN u USING (id_product) WHERE price <= 0 OR 2 * CAST(price * 100 AS BIGINT) < usual""")


def matched_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's price level by month over the same products."""
    return P.matched_price_index(_view(spark, tables_dir))


MATCHED_PRICE_INDEX_SQL = _with_view(""", p AS (SELECT fornecedor, CAST(date_trunc('month', date) AS DATE) AS month, id_product, avg(CAST(price AS DOUBLE)) AS price
    FROM v WHERE price > 0 AND date IS NOT NULL GROUP BY ALL),
m AS (SELECT fornecedor, month, lag(month) OVER (PARTITION BY fornecedor ORDER BY month) AS before FROM (SELECT DISTINCT fornecedor, month FROM p)),
g AS (SELECT p.fornecedor, p.month, count(*) AS n, avg(ln(p.price / q.price)) AS growth FROM p JOIN m ON p.fornecedor = m.fornecedor AND p.month = m.month
    JOIN p q ON q.fornecedor = p.fornecedor AND q.month = m.before AND q.id_product = p.id_product GROUP BY ALL)
SELECT m.fornecedor, m.month, coalesce(n, 0) AS n_products, exp(growth) AS price_ratio,
  100 * exp(sum(coalesce(growth, 0)) OVER (PARTITION BY m.fornecedor ORDER BY m.month)) AS price_index
FROM m LEFT JOIN g ON m.fornecedor = g.fornecedor AND m.month = g.month""")


def watchlist_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each followed product with a target price costs now, and whether that meets the target."""
    return P.watchlist_alerts(read_table(spark, tables_dir, "watchlist"), best_current_offers(spark, tables_dir))
