"""Loading observations into the star: dimension upserts, facts, rejects, counts.

A dimension member is created by the first observation (in ``(source_file, line_no)`` order)
that presents an unseen key, and is never updated afterwards.  The batch itself is neither
sorted nor stored:

1. a small table, with a row for every 10,000 lines of a file, holds the order of the batch,
2. each different title, supplier and seller name is kept once, with its first place in that
   order; keys, the comparison with the stored dimensions and new ids are worked out on these,
3. facts look up their keys by the names as they stand in the batch, and are numbered within
   their 10,000 lines.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.patterns import BRANDS, UNKNOWN_PARTY
from vitrine.functions.text import utrim
from vitrine.functions.values import brand_of, model_of, product_code_of, variant_of
from vitrine.operators.clean import clean_snapshot, supplier_code
from vitrine.operators.ids import assign_ordinals
from vitrine.session import materialize
from vitrine.sources.star import DIMENSIONS, LISTINGS, Star

NO_TITLE = "no title"
NO_SUPPLIER = "no supplier"
AMOUNT_OVERFLOW = "amount overflow"
REASONS = (NO_TITLE, NO_SUPPLIER, AMOUNT_OVERFLOW)

ID_COLUMNS = {"fornecedores": "id_fornecedor", "sellers": "id_seller", "products": "id_product",
              "listings": "id_list"}

#: Lines of a file that are numbered together.
BIN_LINES = 10_000


@dataclass(frozen=True)
class Settings:
    """How a batch is read: ``now`` is the collection time of snapshots that have none.

    ``day_first`` also reads times written as ``DD/MM/YYYY HH:MM``.  With ``any_spelling``, a
    supplier's sellers whose names differ only in case or accents are one seller.
    """

    now: dt.datetime | None = None
    brands: list[str] = field(default_factory=lambda: BRANDS)
    day_first: bool = False
    any_spelling: bool = False


def _reason(df: DataFrame) -> F.Column:
    """Why a cleaned row is not loaded: no title, no supplier, or a price too large to store."""
    overflow = F.lit(False)
    if df.schema["price_num"].dataType.typeName() in ("double", "float", "decimal", "long", "integer"):
        n = F.col("price_num").cast("double")
        finite = n.isNotNull() & ~F.isnan(n) & (F.abs(n) != float("inf"))
        overflow = finite & n.try_cast("decimal(12,2)").isNull()
    return (F.when(F.col("produto").isNull(), F.lit(NO_TITLE))
            .when(F.col("fornecedor_name").isNull(), F.lit(NO_SUPPLIER))
            .when(overflow, F.lit(AMOUNT_OVERFLOW)))


def prepare_batch(raw: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Cleaned snapshot rows with the ``reason`` for leaving them out (NULL if accepted)."""
    df = clean_snapshot(raw, settings.now, settings.day_first)
    return df.withColumn("reason", _reason(df))


@dataclass(frozen=True)
class Batch:
    """A cleaned batch with its order and its different names.

    ``rows`` are the cleaned rows with ``file``, ``bin`` and ``line``; ``bins`` gives each bin's
    place in the order (``bin_no``), its rows by reason and the facts ``before`` it; ``names`` has
    each different title, supplier and seller name with the ``number`` of its first row.
    """

    rows: DataFrame
    bins: DataFrame
    names: DataFrame


def _counts() -> list[Column]:
    reason = F.col("reason")
    return [F.count("*").alias("rows_read"), F.count_if(reason.isin(NO_TITLE, NO_SUPPLIER)).alias("rows_dropped"),
            F.count_if(reason == AMOUNT_OVERFLOW).alias("rows_rejected"), F.count_if(reason.isNull()).alias("rows_inserted")]


def read_batch(raw: DataFrame, settings: Settings = Settings()) -> Batch:
    """Clean a raw batch and find its order and names."""
    # rows without a line number may come in any order: a hash spreads them over bins
    line = F.coalesce(F.col("line_no").cast("long"), F.pmod(F.xxhash64("url", "produto"), F.lit(1 << 24)))
    rows = prepare_batch(raw, settings).withColumns({"file": F.coalesce(F.col("source_file"), F.lit("")), "line": line})
    rows = rows.withColumn("bin", F.floor(F.col("line") / BIN_LINES))
    of_bins = rows.groupBy("file", "bin").agg(*_counts())
    in_file = Window.partitionBy("file").orderBy("bin")
    files = of_bins.groupBy("file").agg(F.count("*").alias("bins"), F.sum("rows_inserted").alias("facts"))
    in_all = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = files.select("file", F.coalesce(F.sum("bins").over(in_all), F.lit(0)).alias("bins_before"),
                         F.coalesce(F.sum("facts").over(in_all), F.lit(0)).alias("facts_before"))
    bins = materialize(of_bins.select("*", F.row_number().over(in_file).alias("nth"), F.sum("rows_inserted").over(in_file).alias("so_far"))
                       .join(files, "file")
                       .select(*of_bins.columns, (F.col("bins_before") + F.col("nth")).alias("bin_no"),
                               (F.col("facts_before") + F.col("so_far") - F.col("rows_inserted")).alias("before")), "batch-order")
    number = F.col("bin_no") * BIN_LINES + F.pmod("line", F.lit(BIN_LINES))
    named = rows.filter(F.col("reason").isNull() | (F.col("reason") == AMOUNT_OVERFLOW))
    names = (named.select("file", "bin", "line", "produto", "fornecedor_name", "seller_name").join(bins.select("file", "bin", "bin_no"), ["file", "bin"])
             .groupBy("produto", "fornecedor_name", "seller_name").agg(F.min(number).alias("number")))
    return Batch(rows, bins, materialize(names, "batch-names"))


def _titles(batch: Batch) -> DataFrame:
    """Each different title with its product code; stored, as codes take long and are used several times."""
    titles = batch.names.groupBy("produto").agg(F.min("number").alias("number"))
    return materialize(titles.withColumn("code", product_code_of("produto")), "batch-titles")


def _parties(batch: Batch) -> DataFrame:
    """Each different pair of supplier and seller name with the keys that both are stored by.

    The seller's is its name as stored: trimmed, ``Desconhecido`` if empty, 255 characters.
    """
    supplier, seller = utrim("fornecedor_name"), utrim("seller_name")
    seller = F.substring(F.when(seller == "", F.lit(UNKNOWN_PARTY)).otherwise(seller), 1, 255)
    pairs = batch.names.groupBy("fornecedor_name", "seller_name").agg(F.min("number").alias("number"))
    return materialize(pairs.select("*", supplier.alias("supplier"), supplier_code(supplier).alias("code"), seller.alias("seller")), "batch-parties")


def _alike(name: Column, settings: Settings) -> Column:
    return F.collate(name, "UNICODE_CI_AI") if settings.any_spelling else name


def _supplier_keys(parties: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Supplier codes of the batch: ``code``, ``number``, ``name`` (of the first row) and ``known``, the stored id."""
    first = parties.groupBy("code").agg(F.min(F.struct("number", F.col("supplier").alias("name"))).alias("first"))
    known = suppliers.join(first.select("code"), "code", "left_semi").groupBy("code").agg(F.min("id_fornecedor").alias("known"))
    return first.select("code", "first.*").join(known, "code", "left")


def _seller_keys(parties: DataFrame, supplier_keys: DataFrame, sellers: DataFrame, settings: Settings) -> DataFrame:
    """Sellers of the batch, by their supplier's ``code``; columns as those of ``_supplier_keys``."""
    first = (parties.groupBy("code", _alike(F.col("seller"), settings).alias("alike"))
             .agg(F.min(F.struct("number", F.col("seller").alias("name"))).alias("first")).select("code", "first.*"))
    owners = supplier_keys.filter("known is not null").select("code", F.col("known").alias("fk_fornecedor"))
    stored = sellers.join(owners, "fk_fornecedor").select("code", _alike(F.col("name"), settings).alias("alike"), "id_seller")
    wanted = first.select("code", "name", _alike(F.col("name"), settings).alias("alike"))
    known = stored.join(wanted, ["code", "alike"]).groupBy("code", wanted["name"]).agg(F.min("id_seller").alias("known"))
    return first.join(known, ["code", "name"], "left")


def _product_keys(titles: DataFrame, products: DataFrame) -> DataFrame:
    """Product codes of the batch; columns as those of ``_supplier_keys``."""
    first = titles.groupBy("code").agg(F.min(F.struct("number", F.col("produto").alias("name"))).alias("first"))
    known = products.join(first.select("code"), "code", "left_semi").groupBy("code").agg(F.min("id_product").alias("known"))
    return first.select("code", "first.*").join(known, "code", "left")


def _with_ids(keys: DataFrame, first_ids) -> tuple[DataFrame, dict[str, int]]:
    """The keys (of one or more tables, named in ``dim``) with their ``id``, and how many are new in each table.

    New members are numbered in the order of their first rows.  ``first_ids`` takes the numbers of
    new members and gives each table's next id.
    """
    members = assign_ordinals(keys.select("dim", "code", "number", "name", "known"),
                              [F.col("known").isNotNull(), "dim", "number", "code", "name"], "ordinal")  # new ones first
    edges = {r["dim"]: (r["first"], r["n"]) for r in members.filter("known is null").groupBy("dim").agg(
        F.min("ordinal").alias("first"), F.count("*").alias("n")).collect()}
    counts = {dim: edges.get(dim, (0, 0))[1] for dim in DIMENSIONS}
    starts, shift = first_ids(counts), F.lit(0)
    for dim, (first, _) in edges.items():
        shift = F.when(F.col("dim") == dim, F.lit(starts[dim] - first)).otherwise(shift)
    return members.withColumn("id", F.coalesce("known", F.col("ordinal") + shift).cast("long")), counts


def _of(keys: DataFrame, dim: str, only_new: bool = True) -> DataFrame:
    return keys.filter((F.col("dim") == dim) & (F.col("known").isNull() if only_new else F.lit(True)))


def _supplier_rows(keys: DataFrame) -> DataFrame:
    name = F.when(F.col("name") == "", F.lit(UNKNOWN_PARTY)).otherwise(F.col("name"))
    return _of(keys, "fornecedores").select(F.col("id").alias("id_fornecedor"), name.alias("name"), "code")


def _seller_rows(keys: DataFrame) -> DataFrame:
    owners = _of(keys, "fornecedores", only_new=False).select("code", F.col("id").alias("fk_fornecedor"))
    return _of(keys, "sellers").join(owners, "code").select(F.col("id").alias("id_seller"), "name", "fk_fornecedor")


def _product_rows(keys: DataFrame, brands: list[str]) -> DataFrame:
    new = _of(keys, "products").withColumn("brand", brand_of("name", brands))
    return new.select(F.col("id").alias("id_product"), "brand", "code", model_of("name", F.col("brand"), brands).alias("model"),
                      variant_of("name").alias("variante"))


def _after(table: DataFrame, id_col: str) -> int:
    return int(table.agg(F.max(id_col)).first()[0] or 0) + 1


def upsert_suppliers(batch: Batch, star: Star, settings: Settings = Settings()) -> DataFrame:
    """New supplier rows for codes the dimension lacks (first-seen name, or ``Desconhecido``)."""
    keys = _supplier_keys(_parties(batch), star.fornecedores).withColumn("dim", F.lit("fornecedores"))
    return _supplier_rows(_with_ids(keys, lambda _: {"fornecedores": _after(star.fornecedores, "id_fornecedor")})[0])


def _party_keys(parties: DataFrame, star: Star, settings: Settings) -> DataFrame:
    suppliers = _supplier_keys(parties, star.fornecedores)
    return (suppliers.withColumn("dim", F.lit("fornecedores"))
            .unionByName(_seller_keys(parties, suppliers, star.sellers, settings).withColumn("dim", F.lit("sellers"))))


def upsert_sellers(batch: Batch, star: Star, settings: Settings = Settings()) -> DataFrame:
    """New seller rows for (name, supplier) pairs the dimension lacks (byte-equal names, unless any spelling will do)."""
    starts = {"fornecedores": _after(star.fornecedores, "id_fornecedor"), "sellers": _after(star.sellers, "id_seller")}
    return _seller_rows(_with_ids(_party_keys(_parties(batch), star, settings), lambda _: starts)[0])


def upsert_products(batch: Batch, star: Star, settings: Settings = Settings()) -> DataFrame:
    """New product rows for codes the dimension lacks; attributes from the first title."""
    keys = _product_keys(_titles(batch), star.products).withColumn("dim", F.lit("products"))
    return _product_rows(_with_ids(keys, lambda _: {"products": _after(star.products, "id_product")})[0], settings.brands)


def build_listings(batch: Batch, titles: DataFrame, parties: DataFrame, id_ranges: list[tuple[int, int]]) -> DataFrame:
    """One fact per accepted observation, keys resolved, ids in observation order.

    ``titles`` and ``parties`` give the ids of each title and of each pair of supplier and seller
    names; stored before the joins, they let adaptive execution split the rows of a name with
    very many.  Facts take the ids of ``id_ranges`` (first and last), one after the other.
    """
    prazo = F.col("prazo_entrega")
    facts = batch.rows.filter("reason is null").select(
        "file", "bin", "line", "produto", "fornecedor_name", "seller_name", F.substring(F.coalesce(F.col("url"), F.lit("")), 1, 500).alias("url"),
        "price", F.col("avaliacao_val").alias("avaliacao"), F.col("frete_price_val").alias("frete_price"),
        F.when(prazo.isNull() | (utrim(prazo) == ""), F.lit(None).cast("string"))
        .otherwise(F.substring(prazo, 1, 100)).alias("prazo_entrega"), F.col("created_at_ts").alias("created_at"))
    facts = (facts.join(titles, "produto").join(parties, ["fornecedor_name", "seller_name"])
             .join(batch.bins.select("file", "bin", "bin_no", "before"), ["file", "bin"]))
    place = F.col("before") + F.row_number().over(Window.partitionBy("bin_no").orderBy("line"))
    number, used, id_list = F.col("place"), 0, F.lit(None).cast("long")
    for first, last in id_ranges:
        id_list = F.when(number > used, number + (first - 1 - used)).otherwise(id_list)
        used += last - first + 1
    return facts.withColumn("place", place).withColumn("id_list", id_list.cast("long")).select(*LISTINGS.fieldNames())


@dataclass(frozen=True)
class Load:
    """The outcome of loading one batch: the star delta, rejects and counts."""
    suppliers: DataFrame
    sellers: DataFrame
    products: DataFrame
    facts: DataFrame
    rejects: DataFrame
    counts: DataFrame

    def delta(self) -> Star:
        return Star(self.suppliers, self.sellers, self.products, self.facts)


def max_ids(star: Star) -> dict[str, int]:
    """Largest id of each star table (0 when empty), all four in one job."""
    parts = [star.table(name).agg(F.lit(name).alias("t"), F.max(col).cast("long").alias("m"))
             for name, col in ID_COLUMNS.items()]
    table = parts[0]
    for p in parts[1:]:
        table = table.unionByName(p)
    found = {r["t"]: r["m"] for r in table.collect()}
    return {name: int(found.get(name) or 0) for name in ID_COLUMNS}


def load_batch(raw: DataFrame, star: Star, settings: Settings = Settings(), reserve=None) -> Load:
    """Clean one raw batch and compute what it adds to ``star`` (nothing is written).

    ``reserve`` takes the number of new rows of each table and gives the ids that they may use:
    each dimension's first, and the facts' ranges.  By default ids follow the largest of the star.
    """
    batch = read_batch(raw, settings)
    tally = batch.bins.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows_read", "rows_dropped", "rows_rejected", "rows_inserted"))).first()
    parties, titles = _parties(batch), _titles(batch)
    ids: dict = {}

    def first_ids(new: dict[str, int]) -> dict[str, int]:
        ids.update(reserve(new | {"listings": tally["rows_inserted"]}) if reserve else _next_ids(star, tally["rows_inserted"]), new=new)
        return ids

    keys = _party_keys(parties, star, settings).unionByName(_product_keys(titles, star.products).withColumn("dim", F.lit("products")))
    keys, _ = _with_ids(keys, first_ids)
    suppliers, sellers, products = (_of(keys, dim, only_new=False).select("code", "name", "id") for dim in DIMENSIONS)
    title_ids = titles.join(products.select("code", F.col("id").alias("fk_product")), "code").select("produto", "fk_product")
    alike = _alike(F.col("seller"), settings)
    party_ids = (parties.withColumn("alike", alike).join(suppliers.select("code", F.col("id").alias("fk_fornecedor")), "code")
                 .join(sellers.select("code", _alike(F.col("name"), settings).alias("alike"), F.col("id").alias("fk_seller")), ["code", "alike"])
                 .select("fornecedor_name", "seller_name", "fk_fornecedor", "fk_seller"))
    facts = build_listings(batch, materialize(title_ids, "title-ids"), materialize(party_ids, "party-ids"), ids["listings"])
    rejects = batch.rows.filter(F.col("reason").isNotNull()).select("source_file", "line_no", "reason")
    counts = raw.sparkSession.createDataFrame([(*tally, *(ids["new"][dim] for dim in DIMENSIONS))], COUNTS)
    return Load(_supplier_rows(keys), _seller_rows(keys), _product_rows(keys, settings.brands), facts, rejects, counts)


COUNTS = ("rows_read long, rows_dropped long, rows_rejected long, rows_inserted long, "
          "new_suppliers long, new_sellers long, new_products long")


def _next_ids(star: Star, facts: int) -> dict:
    largest = max_ids(star)
    return {dim: largest[dim] + 1 for dim in DIMENSIONS} | {"listings": [(largest["listings"] + 1, largest["listings"] + facts)]}
