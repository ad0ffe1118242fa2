"""Snapshot files, the star store and the streaming jobs, on inputs written by the tests."""

from __future__ import annotations

import io
import os
import tracemalloc
import zipfile

import pytest
from pyspark.sql import functions as F

from oracle import rows_equal
from vitrine.operators import reports as R
from vitrine.operators import reports
from vitrine.operators import view as V
from vitrine.sources.rankings import write_rankings
from vitrine.sources.star import  read_star
from vitrine.sources.tables import read_table


def put(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_rankings_files_round_trip(spark, sf001, scratch):
    view = V.report_view(read_star(spark, sf001))
    latest = V.latest_observations(view)
    cheap, best = R.cheapest_products(latest), R.best_rated_products(latest)
    write_rankings(best.withColumnRenamed("avaliacao", "price"), best, f"{scratch}/rank")
    back = write_rankings(cheap, best, f"{scratch}/rank")  # replaces the files written just before
    files = sorted(f for f in os.listdir(f"{scratch}/rank") if not f.startswith("."))
    assert files == ["rank_top5_mais_baratos.csv", "rank_top5_melhor_avaliados.csv"]
    want = [("mais_baratos", r["rank"], r["id_product"], r["brand"], r["model"], r["product_code"], r["price"])
            for r in cheap.collect()]
    want += [("melhor_avaliados", r["rank"], r["id_product"], r["brand"], r["model"], r["product_code"],
              r["avaliacao"]) for r in best.collect()]
    ok, msg = rows_equal([tuple(r) for r in back.collect()], want)
    assert ok, msg


def _split_listings(spark, sf001, folder, parts=4):
    facts = read_table(spark, sf001, "listings")
    # late facts: files are cut by id_list, which is not in time order
    for i in range(parts):
        (facts.filter(F.col("id_list") % parts == i).coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/part={i}"))
    return f"{folder}/part=*"


def test_sketch_bounds_against_exact_counts(spark, sf001):
    view = V.report_view(read_star(spark, sf001))
    exact = {(r["fornecedor"], r["product_code"]): r["count"]
             for r in view.groupBy("fornecedor", "product_code").count().collect()}
    totals = {r["fornecedor"]: r["count"] for r in view.groupBy("fornecedor").count().collect()}
    eps, k = 0.01, 5
    got = reports.approx_most_observed_products(view.repartition(7), k, eps).collect()
    for store, n in totals.items():
        counts = sorted((c for (s, _), c in exact.items() if s == store), reverse=True)
        kth = counts[k - 1]
        mine = [r for r in got if r["fornecedor"] == store]
        assert len(mine) == k
        for r in mine:
            true = exact[(store, r["product_code"])]
            assert true - eps * n <= r["n_rows"] <= true
            assert true >= kth - 2 * eps * n
        reported = {r["product_code"] for r in mine}
        for (s, code), c in exact.items():
            if s == store and c > kth + 2 * eps * n:
                assert code in reported
