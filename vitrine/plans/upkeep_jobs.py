"""Jobs that look after snapshots and the stored star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.patterns import BRANDS
from vitrine.operators import arrivals, care
from vitrine.plans import load
from vitrine.plans.load import ingest
from vitrine.plans.loading_jobs import LOAD_CTES_SQL
from vitrine.session import fresh_folder, materialize, scratch_scope
from vitrine.sources.star import StarLocation, read_star, read_star_tables, write_star
from vitrine.sources.tables import read_table

#: Brands that products are searched for once the list has grown.
MORE_BRANDS = [*BRANDS, "Zentrix", "Kavio", "Norvik", "Telmar", "Brisa", "Quantel"]


def rejected_reasons_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected snapshot rows of each daily load, by reason."""
    return arrivals.rejected_reasons_daily(read_table(spark, tables_dir, "offer_snapshots"))


REJECTED_REASONS_DAILY_SQL = """WITH r AS (
  SELECT TRY_CAST(nullif(regexp_extract(source_file, '^snapshots/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '') AS DATE) AS load_date,
    CASE WHEN produto IS NULL THEN 'no title' WHEN fornecedor IS NULL THEN 'no supplier'
         WHEN NOT isnan(preco_num) AND NOT isinf(preco_num) AND TRY_CAST(CAST(preco_num AS VARCHAR) AS DECIMAL(12,2)) IS NULL
         THEN 'amount overflow' END AS reason FROM offer_snapshots)
SELECT load_date, k.reason, count(*) FILTER (WHERE r.reason = k.reason) AS n_rejected, count(*) AS rows_read
FROM r, (VALUES ('no title'), ('no supplier'), ('amount overflow')) k(reason) GROUP BY 1, 2"""


def arrival_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after collection observations reach the snapshots."""
    return arrivals.arrival_delays(read_table(spark, tables_dir, "offer_snapshots"))


def audit_star(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count broken links and repeated keys of the star; the offending rows' ids are written to ``out_dir``."""
    path = out_dir or fresh_folder(spark, "star-faults")
    care.star_faults(read_star(spark, tables_dir)).write.mode("overwrite").partitionBy("check_name").parquet(path)
    return care.count_faults(spark.read.schema("id long, check_name string").parquet(path))


AUDIT_STAR_SQL = """SELECT 'fact without product' AS check_name, (SELECT count(*) FROM listings WHERE fk_product NOT IN (SELECT id_product FROM products)) AS n_rows
UNION ALL SELECT 'fact without seller', (SELECT count(*) FROM listings WHERE fk_seller NOT IN (SELECT id_seller FROM sellers))
UNION ALL SELECT 'fact without supplier', (SELECT count(*) FROM listings WHERE fk_fornecedor NOT IN (SELECT id_fornecedor FROM fornecedores))
UNION ALL SELECT 'fact and seller disagree', (SELECT count(*) FROM listings l JOIN sellers s ON l.fk_seller = s.id_seller WHERE l.fk_fornecedor <> s.fk_fornecedor)
UNION ALL SELECT 'seller without supplier', (SELECT count(*) FROM sellers WHERE fk_fornecedor NOT IN (SELECT id_fornecedor FROM fornecedores))
UNION ALL SELECT 'repeated seller', (SELECT count(*) - count(DISTINCT (name, fk_fornecedor)) FROM sellers)
UNION ALL SELECT 'repeated product', (SELECT count(*) - count(DISTINCT code) FROM products)
UNION ALL SELECT 'repeated supplier', (SELECT count(*) - count(DISTINCT code) FROM fornecedores)"""


def merge_duplicate_sellers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the snapshots, merge sellers whose names are alike, and write the star anew to ``out_dir``."""
    location = StarLocation(root=fresh_folder(spark, "star"), seed=tables_dir)
    ingest(read_table(spark, tables_dir, "offer_snapshots"), location)
    merged, report = care.merge_sellers(read_star_tables(spark, location))
    write_star(merged, StarLocation(root=out_dir or fresh_folder(spark, "merged-star")), "merged")
    return report


#: Where the snapshots are cut into loads; the star is compacted before the last.
LOADS_FROM = [f"snapshots/2026-0{month}-01" for month in range(2, 8)]
#: Columns of the snapshots that no load uses.
NOT_LOADED = ["avaliacoes_qtd", "frete_metodo", "duracao_s", "status", "erro", "preco_debug"]


def compact_star(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the snapshots month by month, write the star anew to ``out_dir`` before the last load, and go on there.

    Returns all facts of the new star.
    """
    location, target = StarLocation(root=fresh_folder(spark, "star"), seed=tables_dir), StarLocation(root=out_dir or fresh_folder(spark, "compact-star"))
    raw, file = read_table(spark, tables_dir, "offer_snapshots"), F.col("source_file")
    with scratch_scope(spark):
        # cut once, as every load reads its rows several times
        nth = sum((file >= start).cast("int") for start in LOADS_FROM)
        cut = raw.drop(*NOT_LOADED).filter(file.isNotNull()).repartition("source_file", "line_no").withColumn("nth_load", nth)
        cut = materialize(cut, "snapshots-by-load", by="nth_load")
        loads = [cut.filter(F.col("nth_load") == n).drop("nth_load") for n in range(len(LOADS_FROM) + 1)]
        for rows, end in zip(loads, LOADS_FROM):
            ingest(rows, location, f"before {end[10:]}")
        load.compact_star(spark, location, target)
        ingest(loads[-1], target)
    return read_star_tables(spark, target).listings


COMPACT_STAR_SQL = f"WITH {LOAD_CTES_SQL} SELECT * FROM listings UNION ALL SELECT * FROM facts"


def retag_products(spark: SparkSession, tables_dir: str, brands: list[str] = MORE_BRANDS, out_dir: str | None = None) -> DataFrame:
    """Give products of unknown brand their brand and model, write all products to ``out_dir``, and return those changed."""
    updated, changed = care.retag_products(read_star(spark, tables_dir).products, read_table(spark, tables_dir, "offer_snapshots"), brands)
    updated.write.mode("overwrite").parquet(out_dir or fresh_folder(spark, "products"))
    return changed
