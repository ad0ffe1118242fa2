"""Cleaning raw offer snapshots into observations.

Snapshots come from different collection runs and file formats, so their
columns vary: the rules below look at which columns exist (and their types)
and build one projection.  Everything is a native column expression, so a
whole snapshot batch is cleaned in a single narrow stage with no shuffle.

Observation order -- which row is "first" when dimension members are created
-- is ``(source_file, line_no)``; both are carried through.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.patterns import BRANDS
from vitrine.functions.text import utrim
from vitrine.functions.values import (brand_of, model_of, money_from_number, money_from_text,
                                      product_code_of, rating_from_text, timestamp_day_first, timestamp_from_text,
                                      variant_of)
from vitrine.functions.text import slugify

# Raw snapshot column -> loader column.
RENAMES = {"preco_num": "price_num", "preco": "preco_texto", "frete_valor": "frete_price",
           "frete_prazo": "prazo_entrega", "data_coleta": "created_at"}

CONFORMED_COLUMNS = ["produto", "url", "fonte_coluna", "preco_texto", "price_num", "fornecedor",
                     "seller", "avaliacao", "avaliacoes_qtd", "frete_price", "prazo_entrega",
                     "frete_metodo", "created_at", "duracao_s", "status", "erro", "preco_debug",
                     "source_file", "line_no"]

OBSERVATION_COLUMNS = ["source_file", "line_no", "url", "fornecedor_name", "seller_name", "produto",
                       "price", "avaliacao_val", "frete_price_val", "prazo_entrega", "created_at_ts"]

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, _NUMERIC)


def conform_columns(raw: DataFrame) -> DataFrame:
    """Rename raw columns to the loader's names and add missing ones as NULL strings.

    Values are unchanged.  Columns outside the known set are kept after them.
    """
    renames = {k: v for k, v in RENAMES.items() if k in raw.columns and v not in raw.columns}
    df = raw.withColumnsRenamed(renames)
    missing = {c: F.lit(None).cast("string") for c in CONFORMED_COLUMNS if c not in df.columns}
    df = df.withColumns(missing)
    extra = [c for c in df.columns if c not in CONFORMED_COLUMNS]
    return df.select(*CONFORMED_COLUMNS, *extra)


def _amount(df: DataFrame, name: str) -> F.Column:
    return money_from_number(name) if _is_numeric(df, name) else money_from_text(F.col(name).cast("string"))


def clean_prices(conformed: DataFrame, has_price_num: bool = True) -> DataFrame:
    """Add ``price`` and ``frete_price_val`` (``decimal(12,2)``).

    ``price`` comes from the numeric ``price_num`` column when the snapshot has
    it, and from the text ``preco_texto`` only when it does not.
    """
    price = _amount(conformed, "price_num") if has_price_num else money_from_text("preco_texto")
    return conformed.withColumns({"price": price, "frete_price_val": _amount(conformed, "frete_price")})


def clean_ratings(conformed: DataFrame) -> DataFrame:
    """Add ``avaliacao_val`` (``decimal(3,2)``) read from the free rating text."""
    return conformed.withColumn("avaliacao_val", rating_from_text(F.col("avaliacao").cast("string")))


def resolve_parties(conformed: DataFrame, has_supplier: bool = True, has_seller: bool = True) -> DataFrame:
    """Add ``fornecedor_name`` and ``seller_name``.

    The supplier is ``fornecedor`` (``fonte_coluna`` if the snapshot has no such
    column).  The seller is ``seller`` unless it is NULL or blank, else the
    supplier.
    """
    supplier = F.col("fornecedor") if has_supplier else F.col("fonte_coluna")
    seller = F.col("seller")
    seller_name = (F.when(seller.isNotNull() & (utrim(seller) != ""), seller).otherwise(supplier)
                   if has_seller else supplier)
    return conformed.withColumns({"fornecedor_name": supplier, "seller_name": seller_name})


def parse_collected_at(conformed: DataFrame, has_created_at: bool = True,
                       now: dt.datetime | None = None, day_first: bool = False) -> DataFrame:
    """Add ``created_at_ts``: the ISO collection time, or ``now`` (UTC) if the column is absent.

    With ``day_first``, times written as ``DD/MM/YYYY HH:MM`` are read too; else they are NULL.
    """
    if has_created_at:
        text = F.col("created_at").cast("string")
        ts = F.coalesce(timestamp_from_text(text), timestamp_day_first(text)) if day_first else timestamp_from_text(text)
    else:
        now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        ts = F.lit(now).cast("timestamp_ntz")
    return conformed.withColumn("created_at_ts", ts)


def clean_snapshot(raw: DataFrame, now: dt.datetime | None = None, day_first: bool = False) -> DataFrame:
    """Conformed snapshot rows with every cleaned field added; nothing is filtered.

    With ``day_first``, collection times written as ``DD/MM/YYYY HH:MM`` are read too.
    """
    cols = set(raw.columns)
    df = conform_columns(raw)
    df = clean_prices(df, has_price_num="preco_num" in cols or "price_num" in cols)
    df = clean_ratings(df)
    df = resolve_parties(df, has_supplier="fornecedor" in cols, has_seller="seller" in cols)
    return parse_collected_at(df, has_created_at="data_coleta" in cols or "created_at" in cols, now=now,
                              day_first=day_first)


def normalize_observations(raw: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Raw snapshot rows → the nine-field observation (plus its order columns).

    Rows without a title or supplier are dropped; repeated rows, status and
    price are not filtered.
    """
    return (clean_snapshot(raw, now)
            .filter(F.col("produto").isNotNull() & F.col("fornecedor_name").isNotNull())
            .select(*OBSERVATION_COLUMNS))


def distinct_titles(df: DataFrame, col: str = "produto") -> DataFrame:
    return df.select(col).filter(F.col(col).isNotNull()).distinct()


def tag_brand(titles: DataFrame, brands: list[str] = BRANDS) -> DataFrame:
    """Brand of each distinct title."""
    return distinct_titles(titles).withColumn("brand", brand_of("produto", brands))


def extract_variant(titles: DataFrame) -> DataFrame:
    """Storage-and-colour variant of each distinct title."""
    return distinct_titles(titles).withColumn("variante", variant_of("produto"))


def extract_model(titles: DataFrame, brands: list[str] = BRANDS) -> DataFrame:
    """Model name of each distinct title."""
    with_brand = distinct_titles(titles).withColumn("brand", brand_of("produto", brands))
    return with_brand.select("produto", model_of("produto", F.col("brand"), brands).alias("model"))


def add_product_code(titles: DataFrame) -> DataFrame:
    """Product code of each distinct title."""
    return distinct_titles(titles).withColumn("product_code", product_code_of("produto"))


def supplier_code(name) -> F.Column:
    """Slug code of a supplier name; ``desconhecido`` when nothing is left."""
    s = slugify(name, 100)
    return F.when(s == "", F.lit("desconhecido")).otherwise(s)


def add_supplier_code(snapshots: DataFrame) -> DataFrame:
    """Slug code of each distinct supplier name."""
    return distinct_titles(snapshots, "fornecedor").withColumn("code", supplier_code(F.col("fornecedor")))
