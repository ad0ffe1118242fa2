"""Collection jobs: watchlist links and stored page fetches to offer records.

Each function takes ``(spark, tables_dir)`` and reads ``watchlist`` and/or
``page_fetches`` from it.  Page fields are extracted per fetch before any
join, so page HTML never crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.stores import STORES, Store
from vitrine.operators import extract as X
from vitrine.operators import watchlist as WL
from vitrine.operators.ids import assign_ordinals
from vitrine.operators.view import canonical_store
from vitrine.plans.load import ingest
from vitrine.session import fresh_folder, materialize
from vitrine.sources.snapshots import write_snapshot as write_snapshot_files
from vitrine.sources.star import StarLocation
from vitrine.sources.tables import read_table, read_table_in_order

ORDER_COLUMNS = ["_file", "_row"]


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_fetches")


def _watchlist(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    wl = read_table_in_order(spark, tables_dir, "watchlist")
    return wl, [c for c in wl.columns if c not in ORDER_COLUMNS]


def profile_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which watchlist column holds product names and which hold links."""
    wl, cols = _watchlist(spark, tables_dir)
    return WL.profile_watchlist(wl, cols)


def unpivot_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product link cell of the watchlist, numbered in sheet order."""
    wl, cols = _watchlist(spark, tables_dir)
    return WL.unpivot_links(wl, ORDER_COLUMNS, cols)


def attach_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every watchlist link with each stored fetch of its URL (or one error row)."""
    links = unpivot_links(spark, tables_dir)
    fetches = read_table(spark, tables_dir, "page_fetches").select(
        "url", "fetch_id", "fetched_at", "duration_s", "error")
    return WL.attach_pages(links, fetches).select(
        "seq", "produto", "url", "fonte_coluna", "fetch_id", "fetched_at", "duration_s", "status", "erro")


def tag_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store family of every fetched page's host."""
    return X.tag_site(read_table(spark, tables_dir, "page_fetches"))


TAG_SITE_SQL = r"""SELECT fetch_id, url,
  CASE WHEN contains(h, 'magalu') OR contains(h, 'magazineluiza') THEN 'magalu'
       WHEN contains(h, 'kabum') THEN 'kabum' ELSE '' END AS site
FROM (SELECT fetch_id, url, regexp_extract(lower(url), '^[a-z][a-z0-9+.-]*://([^/?#]*)', 1) AS h FROM page_fetches)"""


def extract_jsonld(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid JSON-LD value of every stored page."""
    return X.extract_jsonld(_pages(spark, tables_dir).filter(F.coalesce(F.col("html"), F.lit("")) != ""))


def jsonld_price_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price candidates from the offers of each page's JSON-LD."""
    return X.jsonld_price_candidates(_pages(spark, tables_dir))


def dom_price_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price candidates from elements matched by the store and common selectors."""
    return X.dom_price_candidates(_pages(spark, tables_dir).filter(F.coalesce(F.col("html"), F.lit("")) != ""))


def _fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.page_fields(_pages(spark, tables_dir))


def best_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's price: the lowest normalised candidate."""
    return _fields(spark, tables_dir).select("fetch_id", "preco", "preco_num", "source")


def price_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's five lowest candidates as a readable trail."""
    return _fields(spark, tables_dir).select("fetch_id", "preco_debug")


def resolve_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's seller from JSON-LD, a 'Vendido por' line or the store host."""
    return _fields(spark, tables_dir).select("fetch_id", "fornecedor")


def extract_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's rating text and review count from JSON-LD."""
    return _fields(spark, tables_dir).select("fetch_id", "avaliacao", "avaliacoes_qtd")


def offers_from(links: DataFrame, pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Offer records of watchlist links, given the stored fetches (HTML included)."""
    fields = X.page_fields(pages).select(
        "url", "fetch_id", "fetched_at", "duration_s", "error",
        "preco", "preco_num", "fornecedor", "avaliacao", "avaliacoes_qtd", "preco_debug")
    return X.offer_records(WL.attach_pages(links, materialize(fields, "page-fields")), keep)


def extract_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16-field offer record for every watchlist link and stored fetch."""
    return offers_from(unpivot_links(spark, tables_dir), _pages(spark, tables_dir))


def write_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the offer records of a collection run and read the saved snapshot back."""
    folder = out_dir or fresh_folder(spark, "snapshot")
    path = write_snapshot_files(extract_offers(spark, tables_dir), f"{folder}/offers", "parquet")
    return spark.read.parquet(path)


def collect_offers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Watchlist and stored fetches to saved offer records, end to end."""
    return write_snapshot(spark, tables_dir, out_dir)


def collect_and_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Collect offers from stored pages, save them and load them into the star; return new facts.

    Observation order is the fetch time (missing last), then fetch id, then link order.
    """
    wl_links = unpivot_links(spark, tables_dir)
    offers = materialize(offers_from(wl_links, _pages(spark, tables_dir), keep=("fetched_at",)), "offers")
    write_snapshot_files(offers.drop("fetched_at"), f"{fresh_folder(spark, 'snapshot')}/offers", "parquet")
    ordered = assign_ordinals(offers, [F.col("fetched_at").asc_nulls_last(), F.col("fetch_id").asc_nulls_last(),
                                       F.col("seq").asc()], "line_no")
    raw = ordered.drop("fetched_at", "seq", "fetch_id").withColumn("source_file", F.lit("collected"))
    location = StarLocation(root=root or fresh_folder(spark, "star"), seed=tables_dir)
    return ingest(raw, location).facts


#: A third store beside the two that are always followed.
THIRD_STORE = Store("Outra Loja", "outra", ("shop.example", "ofertas.example"), ("outra loja",),
                    ("span.finalPrice", "h4.finalPrice", ".priceCard strong"))


def three_store_trend(spark: SparkSession, tables_dir: str, stores: tuple[Store, ...] = (*STORES, THIRD_STORE)) -> DataFrame:
    """Each followed store's pages and mean price by day of the fetch, straight from the stored pages."""
    pages = _pages(spark, tables_dir).filter("error is null")
    store = canonical_store("fornecedor", stores).alias("fornecedor")
    # stored before the filter, which would otherwise read every page a second time
    prices = materialize(X.page_fields(pages, stores).select("fetch_id", store, F.to_date("fetched_at").alias("date"), "preco_num"), "page-prices")
    return (prices.distinct().filter(F.col("fornecedor").isin([s.name for s in stores])).groupBy("fornecedor", "date")
            .agg(F.count("*").alias("n_pages"), F.avg("preco_num").alias("price_mean")))


def _judged_fetches(pages: DataFrame) -> DataFrame:
    """Each stored fetch once, with the ``source`` of its price; a failed fetch has none."""
    fields = X.page_fields(pages).select("fetch_id", "url", "site", "fetched_at", "error", "avaliacao",
                                         F.when(F.col("error").isNull(), F.col("source")).alias("source"))
    return fields.dropDuplicates(["fetch_id"])


def extraction_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which source gave the prices of each store's pages by day, and how many pages failed or gave none."""
    outcome = F.when(F.col("error").isNotNull(), "failed").otherwise(F.coalesce("source", F.lit("no price"))).alias("outcome")
    counts = _judged_fetches(_pages(spark, tables_dir)).groupBy("site", F.to_date("fetched_at").alias("date"), outcome).agg(
        F.count("*").alias("n_pages"), F.count_if(F.col("error").isNull() & (F.col("avaliacao") != "")).alias("n_rated"))
    share = F.col("n_pages") / F.sum("n_pages").over(Window.partitionBy("site", "date"))  # a row for each outcome
    return counts.select("site", "date", "outcome", "n_pages", share.alias("share"), "n_rated")


def stale_watchlist_links(spark: SparkSession, tables_dir: str, last: int = 3) -> DataFrame:
    """Watchlist links none of whose ``last`` stored fetches gave a price."""
    priced = F.col("source").isNotNull()
    fetches = _judged_fetches(_pages(spark, tables_dir)).select("url", "fetch_id", "fetched_at", priced.alias("priced"))
    latest = F.row_number().over(Window.partitionBy("url").orderBy(F.desc("fetched_at"), F.desc("fetch_id"))) <= last
    urls = fetches.withColumn("latest", latest).groupBy("url").agg(
        F.count("*").alias("n_fetches"), F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.when(F.col("priced"), F.col("fetched_at"))).alias("last_priced_at"), F.bool_or(F.col("latest") & F.col("priced")).alias("works"))
    return unpivot_links(spark, tables_dir).join(urls.filter("not works"), "url").select(
        "seq", "produto", "url", "fonte_coluna", "n_fetches", "last_fetched_at", "last_priced_at")
