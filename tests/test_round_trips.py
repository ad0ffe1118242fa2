"""Files give back what was written, whatever the texts hold."""

from __future__ import annotations

import os

import pytest
from vitrine.sources.rankings import write_rankings

TEXTS = [" Loja X ", 'a "quoted" one', "back\\slash", "comma, too", "tab\t", "", None, "ção", "line\nbreak", '"', "'"]


def offers(spark, texts):
    return spark.createDataFrame([(t, float(k)) for k, t in enumerate(texts)], "produto string, preco_num double")


def test_rankings_keep_spaces_quotes_and_empty_texts(spark, scratch):
    rows = [(k, k, t, t, f"p{k}", 1.5) for k, t in enumerate(TEXTS, 1)]
    schema = "rank int, id_product long, brand string, model string, product_code string, {} double"
    found = write_rankings(spark.createDataFrame(rows, schema.format("price")), spark.createDataFrame(rows[:2], schema.format("avaliacao")), scratch)
    cheapest = found.filter("ranking = 'mais_baratos'").orderBy("rank").collect()
    assert [(r["rank"], r.id_product, r.brand, r.model, r.product_code, r.value) for r in cheapest] == rows
    assert found.filter("ranking = 'melhor_avaliados'").count() == 2
