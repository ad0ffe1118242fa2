"""Loading jobs: clean ``offer_snapshots`` and load it into the star of a tables folder.

The stored star in the tables folder is read-only; jobs that write put the
appended rows in a fresh folder under the shared work root, on top of it.
The DuckDB queries beside the jobs restate one whole load in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import reports as R
from vitrine.operators import view as V
from vitrine.operators import warehouse as W
from vitrine.plans.cleaning_jobs import (_FRETE_SQL, _PRICE_SQL, _RATING_SQL, _SELLER_SQL, _TS_SQL, _brand_sql,
                                         _collapse, _model_sql, _slug_sql, _trim, _variant_sql)
from vitrine.plans.load import ingest
from vitrine.plans.report_jobs import CHEAPEST_PRODUCTS_SQL, REPORT_VIEW_SQL
from vitrine.session import fresh_folder
from vitrine.sources.star import StarLocation, read_star, read_star_tables
from vitrine.sources.tables import read_table

# Snapshot rows loaded before this source-file prefix form the first of two batches.
SECOND_BATCH_FROM = "snapshots/2026-04-01"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "offer_snapshots")


def upsert_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier rows the snapshots add to the stored dimension."""
    return W.upsert_suppliers(W.read_batch(_raw(spark, tables_dir)), read_star(spark, tables_dir))


def upsert_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller rows the snapshots add to the stored dimension."""
    return W.upsert_sellers(W.read_batch(_raw(spark, tables_dir)), read_star(spark, tables_dir))


def upsert_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product rows the snapshots add to the stored dimension."""
    return W.upsert_products(W.read_batch(_raw(spark, tables_dir)), read_star(spark, tables_dir))


def _load(spark: SparkSession, tables_dir: str) -> W.Load:
    return W.load_batch(_raw(spark, tables_dir), read_star(spark, tables_dir))


def build_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The facts a load of all snapshots appends (keys resolved, ids in order)."""
    return _load(spark, tables_dir).facts


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows a load leaves out, with the reason."""
    return W.prepare_batch(_raw(spark, tables_dir)).filter(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "reason")


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, dropped, rejected and inserted, and new dimension members, of one load."""
    return _load(spark, tables_dir).counts


def ingest_batch(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load all snapshots into (a writable copy-on-append of) the stored star; return the new facts."""
    location = StarLocation(root=root or fresh_folder(spark, "star"), seed=tables_dir)
    return ingest(_raw(spark, tables_dir), location).facts


def ingest_in_two_batches(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the snapshots as two consecutive batches; the star equals a single load's."""
    location = StarLocation(root=root or fresh_folder(spark, "star"), seed=tables_dir)
    raw = _raw(spark, tables_dir)
    first = ingest(raw.filter(F.col("source_file") < SECOND_BATCH_FROM), location).facts
    second = ingest(raw.filter(~(F.col("source_file") < SECOND_BATCH_FROM) | F.col("source_file").isNull()),
                    location).facts
    return first.unionByName(second)


def correct_older_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load two batches, then the first again, now reading day-first times too; return the facts of both.

    The correction replaces the first load's facts; all ids and the second load stay as they are.
    """
    location = StarLocation(root=root or fresh_folder(spark, "star"), seed=tables_dir)
    raw = _raw(spark, tables_dir)
    first, second = raw.filter(F.col("source_file") < SECOND_BATCH_FROM), raw.filter(~(F.col("source_file") < SECOND_BATCH_FROM))
    ingest(first, location, "first")
    later = ingest(second, location, "second").facts
    return ingest(first, location, "first", W.Settings(day_first=True)).facts.unionByName(later)


def rebuild_star(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load all snapshots, each line once, into an empty star; return its facts with the names of their members.

    Both date formats are read, and sellers are matched regardless of letter case and accents.
    """
    location = StarLocation(root=root or fresh_folder(spark, "rebuilt-star"))
    ingest(_raw(spark, tables_dir).dropDuplicates(["source_file", "line_no"]), location, settings=W.Settings(day_first=True, any_spelling=True))
    star = read_star_tables(spark, location)
    return (star.listings.join(star.products.select(F.col("id_product").alias("fk_product"), F.col("code").alias("product_code")), "fk_product")
            .join(star.sellers.select(F.col("id_seller").alias("fk_seller"), F.col("name").alias("seller")), "fk_seller")
            .join(star.fornecedores.select(F.col("id_fornecedor").alias("fk_fornecedor"), F.col("code").alias("supplier_code")), "fk_fornecedor")
            .select("id_list", "product_code", "supplier_code", "seller", "url", "price", "avaliacao", "frete_price", "prazo_entrega", "created_at"))


def cheapest_on_latest_day(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the snapshots, then rank the five cheapest products on their latest day."""
    location = StarLocation(root=root or fresh_folder(spark, "star"), seed=tables_dir)
    ingest(_raw(spark, tables_dir), location)
    star = read_star_tables(spark, location)
    return R.cheapest_products(V.report_view(star), 5)


# --- the same load in SQL ---------------------------------------------------------

_SUPPLIER_NAME = _trim("fornecedor")
_SELLER_NAME = _trim(f"({_SELLER_SQL})")
_OVERFLOW = ("(preco_num IS NOT NULL AND NOT isnan(preco_num) AND NOT isinf(preco_num) AND "
             "try_cast(CAST(preco_num AS VARCHAR) AS DECIMAL(12,2)) IS NULL)")

LOAD_CTES_SQL = f"""o AS (
  SELECT source_file, line_no, url, produto, {_PRICE_SQL} AS price, {_RATING_SQL} AS avaliacao_val,
         {_FRETE_SQL} AS frete_price_val, frete_prazo AS prazo_entrega, {_TS_SQL} AS created_at_ts,
         {_SUPPLIER_NAME} AS supplier_name, {_slug_sql(_SUPPLIER_NAME, 100)} AS supplier_code,
         left(CASE WHEN {_SELLER_NAME} = '' THEN 'Desconhecido' ELSE {_SELLER_NAME} END, 255) AS seller_key,
         'p_' || left(sha1(lower({_collapse('produto')})), 20) AS product_code, {_OVERFLOW} AS overflow
  FROM offer_snapshots WHERE produto IS NOT NULL AND fornecedor IS NOT NULL),
ns AS (
  SELECT (SELECT max(id_fornecedor) FROM fornecedores)
           + row_number() OVER (ORDER BY source_file, line_no, supplier_code) AS id_fornecedor,
         CASE WHEN supplier_name = '' THEN 'Desconhecido' ELSE supplier_name END AS name, supplier_code AS code
  FROM (SELECT *, row_number() OVER (PARTITION BY supplier_code ORDER BY source_file, line_no) AS rn FROM o)
  WHERE rn = 1 AND supplier_code NOT IN (SELECT code FROM fornecedores)),
asup AS (SELECT code, min(id_fornecedor) AS fk FROM
  (SELECT id_fornecedor, code FROM fornecedores UNION ALL SELECT id_fornecedor, code FROM ns) GROUP BY code),
ok AS (SELECT o.*, asup.fk FROM o JOIN asup ON o.supplier_code = asup.code),
nsel AS (
  SELECT (SELECT max(id_seller) FROM sellers)
           + row_number() OVER (ORDER BY source_file, line_no, seller_key, fk) AS id_seller,
         seller_key AS name, fk AS fk_fornecedor
  FROM (SELECT *, row_number() OVER (PARTITION BY seller_key, fk ORDER BY source_file, line_no) AS rn FROM ok) x
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM sellers s WHERE s.name = x.seller_key AND s.fk_fornecedor = x.fk)),
np AS (
  SELECT (SELECT max(id_product) FROM products)
           + row_number() OVER (ORDER BY source_file, line_no, product_code) AS id_product,
         {_brand_sql(_trim('produto'))} AS brand, product_code AS code,
         {_model_sql(_trim('produto'))} AS model, {_variant_sql(_trim('produto'))} AS variante
  FROM (SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY source_file, line_no) AS rn FROM o)
  WHERE rn = 1 AND product_code NOT IN (SELECT code FROM products)),
facts AS (
  SELECT (SELECT max(id_list) FROM listings) + row_number() OVER (ORDER BY ok.source_file, ok.line_no) AS id_list,
         left(coalesce(ok.url, ''), 500) AS url, ok.price, ok.avaliacao_val AS avaliacao,
         ok.frete_price_val AS frete_price,
         CASE WHEN ok.prazo_entrega IS NULL OR {_trim('ok.prazo_entrega')} = '' THEN NULL
              ELSE left(ok.prazo_entrega, 100) END AS prazo_entrega,
         ok.created_at_ts AS created_at, p.id AS fk_product, s.id AS fk_seller, ok.fk AS fk_fornecedor
  FROM ok
  JOIN (SELECT name, fk_fornecedor, min(id_seller) AS id FROM
        (SELECT id_seller, name, fk_fornecedor FROM sellers UNION ALL SELECT * FROM nsel) GROUP BY 1, 2) s
    ON s.name = ok.seller_key AND s.fk_fornecedor = ok.fk
  JOIN (SELECT code, min(id_product) AS id FROM
        (SELECT id_product, code FROM products UNION ALL SELECT id_product, code FROM np) GROUP BY 1) p
    ON p.code = ok.product_code
  WHERE NOT ok.overflow)"""

UPSERT_SUPPLIERS_SQL = f"WITH {LOAD_CTES_SQL} SELECT * FROM ns"
UPSERT_SELLERS_SQL = f"WITH {LOAD_CTES_SQL} SELECT * FROM nsel"
UPSERT_PRODUCTS_SQL = f"WITH {LOAD_CTES_SQL} SELECT * FROM np"
BUILD_LISTINGS_SQL = f"WITH {LOAD_CTES_SQL} SELECT * FROM facts"
INGEST_BATCH_SQL = BUILD_LISTINGS_SQL
INGEST_IN_TWO_BATCHES_SQL = BUILD_LISTINGS_SQL

_DAY_FIRST_SQL = f"""coalesce({_TS_SQL}, CASE WHEN regexp_full_match(data_coleta, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
  THEN try_strptime(data_coleta, '%d/%m/%Y %H:%M') END)"""
_FIRST_BATCH_DAY_FIRST = f"CASE WHEN source_file < '{SECOND_BATCH_FROM}' THEN {_DAY_FIRST_SQL} ELSE {_TS_SQL} END AS created_at_ts"
CORRECT_OLDER_LOAD_SQL = BUILD_LISTINGS_SQL.replace(f"{_TS_SQL} AS created_at_ts", _FIRST_BATCH_DAY_FIRST)

REBUILD_STAR_SQL = f"""WITH {LOAD_CTES_SQL.replace(f"{_TS_SQL} AS created_at_ts", f"{_DAY_FIRST_SQL} AS created_at_ts")
                              .replace("FROM offer_snapshots WHERE", "FROM (SELECT DISTINCT * FROM offer_snapshots) WHERE")},
named AS (SELECT *, first_value(seller_key) OVER (PARTITION BY supplier_code, lower(strip_accents(seller_key)) ORDER BY source_file, line_no) AS seller FROM o)
SELECT row_number() OVER (ORDER BY source_file, line_no) AS id_list, product_code, supplier_code, seller, left(coalesce(url, ''), 500) AS url, price,
       avaliacao_val AS avaliacao, frete_price_val AS frete_price,
       CASE WHEN prazo_entrega IS NULL OR {_trim('prazo_entrega')} = '' THEN NULL ELSE left(prazo_entrega, 100) END AS prazo_entrega, created_at_ts AS created_at
FROM named WHERE NOT overflow"""

_REASON_SQL = f"""CASE WHEN produto IS NULL THEN 'no title' WHEN fornecedor IS NULL THEN 'no supplier'
  WHEN {_OVERFLOW} THEN 'amount overflow' END"""

INGEST_REJECTS_SQL = f"""SELECT source_file, line_no, reason FROM
  (SELECT source_file, line_no, {_REASON_SQL} AS reason FROM offer_snapshots) WHERE reason IS NOT NULL"""

INGEST_COUNTS_SQL = f"""WITH {LOAD_CTES_SQL},
r AS (SELECT {_REASON_SQL} AS reason FROM offer_snapshots)
SELECT count(*) AS rows_read,
       count(*) FILTER (WHERE reason IN ('no title', 'no supplier')) AS rows_dropped,
       count(*) FILTER (WHERE reason = 'amount overflow') AS rows_rejected,
       (SELECT count(*) FROM facts) AS rows_inserted, (SELECT count(*) FROM ns) AS new_suppliers,
       (SELECT count(*) FROM nsel) AS new_sellers, (SELECT count(*) FROM np) AS new_products
FROM r"""

_EXTENDED_VIEW_SQL = (REPORT_VIEW_SQL
                      .replace("FROM listings l", "FROM (SELECT * FROM listings UNION ALL SELECT * FROM facts) l")
                      .replace("JOIN fornecedores f",
                               "JOIN (SELECT id_fornecedor, name, code FROM fornecedores UNION ALL SELECT * FROM ns) f")
                      .replace("JOIN sellers s",
                               "JOIN (SELECT id_seller, name, fk_fornecedor FROM sellers UNION ALL SELECT * FROM nsel) s")
                      .replace("JOIN products p",
                               "JOIN (SELECT id_product, brand, code, model, variante FROM products "
                               "UNION ALL SELECT * FROM np) p")
                      .replace("FROM fornecedores)",
                               "FROM (SELECT id_fornecedor, name, code FROM fornecedores UNION ALL SELECT * FROM ns))"))

CHEAPEST_ON_LATEST_DAY_SQL = CHEAPEST_PRODUCTS_SQL.replace(
    f"WITH v AS ({REPORT_VIEW_SQL})", f"WITH {LOAD_CTES_SQL}, v AS ({_EXTENDED_VIEW_SQL})")
