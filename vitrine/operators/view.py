"""The report view: facts joined to their dimensions, typed and store-filtered.

Every report reads this view.  It is built from the stored star as

    denormalize → canonical store names → keep the tracked stores
                → day and voided ratings → price plus shipping

The store filter is applied to the supplier dimension before it meets the
fact table, so facts of other suppliers are dropped at the first join and
never reach the seller and product joins.  Joins are plain equi-joins; the
optimizer broadcasts a dimension only when its measured size is under the
broadcast threshold and otherwise shuffles.  Reports on products read
``daily_view``, which adds facts up by day before the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.patterns import UNKNOWN_PARTY
from vitrine.functions.stores import STORES, Store, first_match
from vitrine.functions.text import col_, utrim
from vitrine.session import materialize
from vitrine.sources.star import Star

FACT_COLUMNS = ["id_list", "url", "price", "avaliacao", "frete_price", "prazo_entrega", "created_at"]
DENORMALIZED_COLUMNS = FACT_COLUMNS + ["id_fornecedor", "fornecedor", "id_seller", "seller",
                                       "id_product", "brand", "product_code", "model", "variante"]
VIEW_COLUMNS = DENORMALIZED_COLUMNS + ["date", "total_price"]


def canonical_store(name: Column | str, stores: tuple[Store, ...] = STORES) -> Column:
    """The followed store that a supplier name belongs to, else the name itself; empty is unknown."""
    n = F.lower(utrim(col_(name)))
    return (F.when(n == "", F.lit(UNKNOWN_PARTY))
            .otherwise(F.coalesce(first_match(n, [(s.names, s.name) for s in stores]), utrim(col_(name)))))


def canonicalize_stores(fornecedores: DataFrame) -> DataFrame:
    """One row per supplier with its canonical store name."""
    return fornecedores.select("id_fornecedor", "name", canonical_store("name").alias("store"))


def _suppliers(fornecedores: DataFrame, stores: tuple[Store, ...] | None) -> DataFrame:
    """Suppliers by their own names, or those of the given stores by the store's name."""
    if stores is None:
        return fornecedores.select("id_fornecedor", F.col("name").alias("fornecedor"))
    dim = fornecedores.select("id_fornecedor", canonical_store("name", stores).alias("fornecedor"))
    return dim.filter(F.col("fornecedor").isin([s.name for s in stores]))


def _join_dimensions(star: Star, suppliers: DataFrame) -> DataFrame:
    facts = star.listings.select(*FACT_COLUMNS, "fk_fornecedor", "fk_seller", "fk_product")
    sellers = star.sellers.select("id_seller", F.col("name").alias("seller"))
    products = star.products.select("id_product", "brand", F.col("code").alias("product_code"),
                                    "model", "variante")
    joined = (facts
              .join(suppliers, facts.fk_fornecedor == suppliers.id_fornecedor, "inner")
              .join(sellers, facts.fk_seller == sellers.id_seller, "inner")
              .join(products, facts.fk_product == products.id_product, "inner"))
    return joined.select(*DENORMALIZED_COLUMNS)


def denormalize(star: Star) -> DataFrame:
    """Inner join of every fact to its supplier (raw name), seller and product."""
    return _join_dimensions(star, _suppliers(star.fornecedores, None))


def valid_rating(c: Column | str) -> Column:
    c = col_(c)
    return F.when(c.between(0, 5), c)


def coerce_measures(df: DataFrame) -> DataFrame:
    """Add ``date`` (day of ``created_at``) and void ratings outside [0, 5]."""
    return (df.withColumn("avaliacao", valid_rating("avaliacao"))
            .withColumn("date", F.to_date("created_at")))


def total_price(price: Column | str = "price", shipping: Column | str = "frete_price") -> Column:
    """Price plus shipping with each NULL counted as 0 (``decimal(13,2)``)."""
    return (F.coalesce(col_(price), F.lit(0).cast("decimal(12,2)"))
            + F.coalesce(col_(shipping), F.lit(0).cast("decimal(12,2)"))).cast("decimal(13,2)")


def add_total_price(df: DataFrame) -> DataFrame:
    return df.withColumn("total_price", total_price())


def keep_stores(star: Star, stores: tuple[Store, ...] = STORES) -> DataFrame:
    """Facts of the tracked stores, with the canonical store name."""
    return _join_dimensions(star, _suppliers(star.fornecedores, stores))


def report_view(star: Star, stores: tuple[Store, ...] = STORES) -> DataFrame:
    """Joined, typed, store-filtered facts with ``date`` and ``total_price``."""
    return add_total_price(coerce_measures(keep_stores(star, stores))).select(*VIEW_COLUMNS)


PRODUCT_KEYS = ["id_product", "brand", "model", "product_code"]
DAY_SUMS = {"n_rows": F.count, "price_sum": F.sum, "price_count": F.count, "rating_sum": F.sum, "rating_count": F.count}


def _day_sums(**columns: str) -> list[Column]:
    return [DAY_SUMS[name](F.lit(1) if column == "*" else F.col(column)).alias(name) for name, column in columns.items()]


def daily_view(star: Star, stores: tuple[Store, ...] = STORES) -> DataFrame:
    """The report view with its observations added up by day, for reports on products.

    One or more rows for each product, store and day: ``n_rows``, and sums and counts of
    prices and valid ratings.  Facts are combined before they meet the products, so a product
    that holds a large share of the facts brings only its days to the join.
    """
    sellers = star.sellers.select(F.col("id_seller").alias("fk_seller"))
    facts = star.listings.select("fk_fornecedor", "fk_seller", "fk_product", "price", valid_rating("avaliacao").alias("rating"),
                                 F.to_date("created_at").alias("date"))
    suppliers = _suppliers(star.fornecedores, stores).withColumnRenamed("id_fornecedor", "fk_fornecedor")
    days = (facts.join(suppliers, "fk_fornecedor").groupBy("fk_product", "fk_seller", "fornecedor", "date")
            .agg(*_day_sums(n_rows="*", price_sum="price", price_count="price", rating_sum="rating", rating_count="rating")))
    products = star.products.select(F.col("id_product").alias("fk_product"), "id_product", "brand", "model",
                                    F.col("code").alias("product_code"))
    return days.join(sellers, "fk_seller").join(products, "fk_product").select(*PRODUCT_KEYS, "fornecedor", "date", *DAY_SUMS)


def by_day(view: DataFrame) -> DataFrame:
    """Any rows of the report view in the form of ``daily_view``; rows that have it already stay."""
    if "price_sum" in view.columns:
        return view
    return view.groupBy(*PRODUCT_KEYS, "fornecedor", "date").agg(
        *_day_sums(n_rows="*", price_sum="price", price_count="price", rating_sum="avaliacao", rating_count="avaliacao"))


def filter_products(view: DataFrame, code: str | None = None, like: str | None = None,
                    fields: tuple[str, ...] = ("brand", "model")) -> DataFrame:
    """Rows of one product code and/or whose fields match ``like``.

    ``like`` is trimmed and used as a regular expression, ignoring case
    (Unicode); a NULL field never matches.  Store reports search ``model``
    only, product reports ``brand`` or ``model``.
    """
    out = view
    if code:
        out = out.filter(F.col("product_code") == F.lit(code))
    if like is not None and like.strip():
        pattern = "(?iU)" + like.strip()
        cond = F.lit(False)
        for f in fields:
            cond = cond | F.coalesce(F.col(f).rlike(pattern), F.lit(False))
        out = out.filter(cond)
    return out


def latest_day_per_product(view: DataFrame) -> DataFrame:
    """``(id_product, date)``: each product's latest non-NULL day, across stores."""
    return (view.filter(F.col("date").isNotNull())
            .groupBy("id_product").agg(F.max("date").alias("date")))


def latest_observations(view: DataFrame) -> DataFrame:
    """All view rows on each product's latest observed day.

    The latest days, one row for each product, are stored first.  So the join reads them
    directly, and adaptive execution can split the rows of a product with very many.
    """
    latest = materialize(latest_day_per_product(view), "latest-days")
    return view.join(latest, ["id_product", "date"], "left_semi").select(*view.columns)
