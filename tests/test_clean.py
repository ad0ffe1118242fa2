"""Cleaning rules on small rows built here, including odd ones."""

from __future__ import annotations

import decimal

import pytest
from pyspark.sql import functions as F

from vitrine.functions import values as V
from vitrine.functions.text import utrim
from vitrine.operators import clean as C
from vitrine.operators.view import canonical_store


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def D(x):
    return None if x is None else decimal.Decimal(x)


def test_price_text(spark):
    got = one_col(spark, ["R$ 3.099,00", "R$ 0,00", "1.234", "3099.0", "-5,5", "Grátis", "12x de R$ 10,00",
                          "", "R$ 10,50", "inf", "1_000", None], V.money_from_text)
    assert got == [D("3099.00"), D("0.00"), D("1234.00"), D("30990.00"), D("-5.50"), None, None,
                   None, D("10.50"), None, None, None]


def test_price_number_half_up_and_overflow(spark):
    got = one_col(spark, [3099.0, 2.675, 39.745, float("nan"), None, 1e15, float("inf")],
                  V.money_from_number, "double")
    assert got == [D("3099.00"), D("2.68"), D("39.75"), None, None, None, None]


def test_rating_text(spark):
    texts = ["4,86 de 5", "4.5/5", "5", "⭐ 4.6", "3 de 10", "-1", "27 avaliações, 4,5 de 5",
             "3 avaliações", "27", "123,7 de 5", "", None, "  4,333 de 5 "]
    got = one_col(spark, texts, V.rating_from_text)
    assert got == [D("4.86"), D("4.50"), D("5.00"), D("4.60"), D("3.00"), D("1.00"), D("4.50"),
                   None, None, None, None, None, D("4.33")]


def test_collected_at(spark):
    import datetime as dt
    got = one_col(spark, ["2026-01-05 10:00:00", "2026-01-05T10:00:00.5", "2026-01-05", "n/d", "",
                          "03/02/2026 10:15", "2026-02-30 10:00:00", None], V.timestamp_from_text)
    assert got == [dt.datetime(2026, 1, 5, 10), dt.datetime(2026, 1, 5, 10, 0, 0, 500000),
                   dt.datetime(2026, 1, 5), None, None, None, None, None]


def test_supplier_codes_and_stores(spark):
    names = ["KaBuM!", "magazineluiza", "Magazine Luiza", "Loja São_João", "Kabum via Magalu", " ", "\tMagalu "]
    codes = one_col(spark, names, lambda c: C.supplier_code(utrim(c)))
    stores = one_col(spark, names, canonical_store)
    assert codes == ["kabum", "magazineluiza", "magazine-luiza", "loja-são-joão", "kabum-via-magalu",
                     "desconhecido", "magalu"]
    assert stores == ["KaBuM!", "Magalu", "Magazine Luiza", "Loja São_João", "Magalu", "Desconhecido", "Magalu"]


TITLES = [
    ("Capa Samsung para Apple iPhone", "Apple", "iPhone", ""),
    ("TV LG 55", "LG", "TV LG 55", ""),
    ("Vivobook 15 (Azul) 128 gb", "Desconhecida", "Vivobook 15", "128 GB Azul"),
    ("xiaomi Redmi 13 - 8GB 256GB VIOLETA", "Xiaomi", "Redmi 13", "256GB Violeta"),
    ("Smartphone Samsung Galaxy S24 Ultra 6,8\" Galaxy AI 256GB Titânio", "Samsung", "Galaxy S24 Ultra 6", "256GB"),
    ("Monitor gamer LG ultragear 27””", "LG", "ultragear 27””", ""),
    ("macbook air m4 16gb ram", "Desconhecida", "macbook air m4 16gb ram", "16GB"),
    ("  Samsung Galaxy   A54  ", "Samsung", "Galaxy A54", ""),
    ("Samsungs Galaxy", "Desconhecida", "Samsungs Galaxy", ""),
    ("", "Desconhecida", "", ""),
]


@pytest.mark.parametrize("title,brand,model,variant", TITLES)
def test_title_attributes(spark, title, brand, model, variant):
    df = spark.createDataFrame([(title,)], "produto string")
    row = df.select(V.brand_of("produto").alias("b"), V.variant_of("produto").alias("v")).first()
    m = df.withColumn("b", V.brand_of("produto")).select(V.model_of("produto", F.col("b"))).first()[0]
    assert (row["b"], m, row["v"]) == (brand, model, variant)


def test_product_code_normal_form(spark):
    df = spark.createDataFrame([("Smartphone Motorola Edge 60 Pro 512GB Cinza",), ("  SMARTPHONE  motorola\tEdge 60 "
                                "Pro 512GB Cinza ",)], "produto string")
    codes = [r[0] for r in df.select(V.product_code_of("produto")).collect()]
    assert codes == ["p_712f90a8367b70150fff", "p_712f90a8367b70150fff"]


def test_normalize_observations_drops_only_untitled_or_unsupplied(spark):
    rows = [("t", "Magalu", None, 1.0, "a.csv", 2), (None, "Magalu", None, 1.0, "a.csv", 3),
            ("t", None, "x", 1.0, "a.csv", 4), ("", "", "  ", None, "a.csv", 5)]
    raw = spark.createDataFrame(rows, "produto string, fornecedor string, seller string, preco_num double, "
                                      "source_file string, line_no long")
    got = {r["line_no"]: r for r in C.normalize_observations(raw).collect()}
    assert sorted(got) == [2, 5]
    assert got[2]["seller_name"] == "Magalu" and got[5]["seller_name"] == ""


def test_conform_columns_adds_missing_as_null(spark):
    raw = spark.createDataFrame([("t", 1.5, "a.xlsx", 2)], "produto string, preco_num double, source_file string, "
                                                            "line_no long")
    out = C.conform_columns(raw)
    assert out.columns[:5] == ["produto", "url", "fonte_coluna", "preco_texto", "price_num"]
    r = out.first()
    assert r["price_num"] == 1.5 and r["seller"] is None and r["created_at"] is None
