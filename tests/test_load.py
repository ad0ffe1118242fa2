"""Loading into the star: SQL comparisons, properties of loads, and small made-up batches."""

from __future__ import annotations

import os

import pytest

from oracle import compare
from vitrine.operators import warehouse as W
from vitrine.plans import loading_jobs as LJ
from vitrine.operators.warehouse import Settings
from vitrine.sources.star import SCHEMAS, Star, read_star
from vitrine.sources.tables import read_table


@pytest.mark.parametrize("name", ["upsert_suppliers", "upsert_sellers", "upsert_products", "build_listings",
                                  "ingest_batch", "ingest_rejects", "ingest_counts", "correct_older_load", "rebuild_star"])
def test_loading_matches_sql(spark, sf001, name):
    ok, msg = compare(getattr(LJ, name)(spark, sf001), getattr(LJ, name.upper() + "_SQL"), sf001)
    assert ok, msg


def test_first_observation_names_new_members(spark):
    # made-up batch: a new supplier spelled two ways, a blank seller and a repeated title
    rows = [("Phone X", " Loja Nova ", None, 10.0, "a.csv", 3), ("phone  x", "LOJA NOVA", "", 11.0, "a.csv", 2),
            ("Phone X", "Loja Nova", "Vendedor A", 12.0, "b.csv", 2), ("Tablet Y", "", None, 1e13, "b.csv", 3)]
    raw = spark.createDataFrame(rows, "produto string, fornecedor string, seller string, preco_num double, "
                                      "source_file string, line_no long")
    empty = Star(*[spark.createDataFrame([], SCHEMAS[n]) for n in ("fornecedores", "sellers", "products",
                                                                   "listings")])
    load = W.load_batch(raw, empty)
    sup = sorted(tuple(r) for r in load.suppliers.collect())
    assert sup == [(1, "LOJA NOVA", "loja-nova"), (2, "Desconhecido", "desconhecido")]
    assert sorted(tuple(r) for r in load.products.select("id_product", "code").collect())[0][0] == 1
    assert load.products.count() == 2
    sellers = sorted((r["name"], r["fk_fornecedor"]) for r in load.sellers.collect())
    assert sellers == [("Desconhecido", 2), ("LOJA NOVA", 1), ("Loja Nova", 1), ("Vendedor A", 1)]
    facts = load.facts.orderBy("id_list").collect()
    assert [f["price"] is not None for f in facts] == [True, True, True]
    assert [r["reason"] for r in load.rejects.collect()] == ["amount overflow"]


def one_offer(spark, title, line=1):
    # made-up offer
    return spark.createDataFrame([(title, "Loja Nova", None, 10.0, "a.csv", line)],
                                 "produto string, fornecedor string, seller string, preco_num double, source_file string, line_no long")
