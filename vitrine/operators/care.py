"""Taking care of a stored star: finding faults, merging sellers, naming unknown brands."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.patterns import UNKNOWN_BRAND
from vitrine.functions.text import utrim
from vitrine.functions.values import brand_of, model_of, product_code_of
from vitrine.session import materialize
from vitrine.sources.star import Star

CHECKS = ("fact without product", "fact without seller", "fact without supplier", "fact and seller disagree",
          "seller without supplier", "repeated seller", "repeated product", "repeated supplier")


def star_faults(star: Star) -> DataFrame:
    """Every row that breaks a link or repeats a key: ``check_name`` and the row's ``id``."""
    facts, sellers = star.listings.select("id_list", "fk_product", "fk_seller", "fk_fornecedor"), star.sellers
    owner = sellers.select(F.col("id_seller").alias("fk_seller"), F.col("fk_fornecedor").alias("owner"))

    def unmatched(rows: DataFrame, link: str, table: DataFrame, key: str) -> DataFrame:
        return rows.join(table.select(F.col(key).alias(link)), link, "left_anti")

    def repeated(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
        several = rows.groupBy(*columns).agg(F.min(key).alias("first"), F.count("*").alias("n")).filter("n > 1")
        return rows.join(several, columns).filter(F.col(key) > F.col("first"))

    found = [
        unmatched(facts, "fk_product", star.products, "id_product"), unmatched(facts, "fk_seller", sellers, "id_seller"),
        unmatched(facts, "fk_fornecedor", star.fornecedores, "id_fornecedor"),
        facts.join(owner, "fk_seller").filter("owner <> fk_fornecedor"),
        unmatched(sellers, "fk_fornecedor", star.fornecedores, "id_fornecedor"), repeated(sellers, "id_seller", ["name", "fk_fornecedor"]),
        repeated(star.products, "id_product", ["code"]), repeated(star.fornecedores, "id_fornecedor", ["code"])]
    ids = ["id_list"] * 4 + ["id_seller"] * 2 + ["id_product", "id_fornecedor"]
    faults = [rows.select(F.lit(check).alias("check_name"), F.col(key).alias("id")) for check, rows, key in zip(CHECKS, found, ids, strict=True)]
    out = faults[0]
    for more in faults[1:]:
        out = out.union(more)
    return out


def count_faults(faults: DataFrame) -> DataFrame:
    """How many rows each check found, 0 included."""
    checks = faults.sparkSession.createDataFrame([(c,) for c in CHECKS], "check_name string")
    return checks.join(faults.groupBy("check_name").agg(F.count("*").alias("n")), "check_name", "left").select(
        "check_name", F.coalesce("n", F.lit(0)).alias("n_rows"))


def same_sellers(sellers: DataFrame) -> DataFrame:
    """For each seller, the smallest id among a supplier's sellers whose names differ only in case, accents or outer spaces."""
    name = F.collate(utrim("name"), "UNICODE_CI_AI")
    keyed = sellers.select("id_seller", "fk_fornecedor", name.alias("key"))
    kept = keyed.groupBy("fk_fornecedor", "key").agg(F.min("id_seller").alias("id_kept"))
    return keyed.join(kept, ["fk_fornecedor", "key"]).select("id_seller", "id_kept")


def merge_sellers(star: Star) -> tuple[Star, DataFrame]:
    """The star with equal sellers merged, and for each seller before: where its facts point now, and how many."""
    kept = materialize(same_sellers(star.sellers), "same-sellers")
    counts = star.listings.groupBy(F.col("fk_seller").alias("id_seller")).agg(F.count("*").alias("n"))
    moved = kept.filter("id_seller <> id_kept").withColumnRenamed("id_seller", "fk_seller")
    facts = star.listings.join(moved, "fk_seller", "left").withColumn("fk_seller", F.coalesce("id_kept", "fk_seller"))
    sellers = star.sellers.join(moved.select(F.col("fk_seller").alias("id_seller")), "id_seller", "left_anti")
    report = kept.join(counts, "id_seller", "left").select("id_seller", "id_kept", F.coalesce("n", F.lit(0)).alias("n_facts"))
    return replace(star, sellers=sellers.select(star.sellers.columns), listings=facts.select(star.listings.columns)), report


def retag_products(products: DataFrame, offers: DataFrame, brands: list[str]) -> tuple[DataFrame, DataFrame]:
    """Products with brand and model from a longer brand list where the brand was unknown; and only those changed.

    A product's title is that of the first offer (by file and line) with its code.
    """
    titles = (offers.filter("produto is not null").groupBy(product_code_of("produto").alias("code"))
              .agg(F.min(F.struct("source_file", "line_no", "produto")).alias("first")).select("code", F.col("first.produto").alias("title")))
    unknown = products.filter(F.col("brand").isNull() | (F.col("brand") == UNKNOWN_BRAND))
    tagged = unknown.join(titles, "code").withColumn("brand", brand_of("title", brands)).filter(F.col("brand") != UNKNOWN_BRAND)
    changed = materialize(tagged.select("id_product", "code", "brand", model_of("title", F.col("brand"), brands).alias("model")), "retagged")
    new = changed.select("id_product", F.col("brand").alias("new_brand"), F.col("model").alias("new_model"))
    updated = products.join(new, "id_product", "left").withColumns(
        {"model": F.when(F.col("new_brand").isNotNull(), F.col("new_model")).otherwise(F.col("model")), "brand": F.coalesce("new_brand", "brand")})
    return updated.select(products.columns), changed
