"""Care of snapshots and star: SQL comparisons and small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from oracle import compare
from vitrine.operators import arrivals, care
from vitrine.plans import upkeep_jobs as J
from vitrine.sources.star import LISTINGS, PRODUCTS, SELLERS, SUPPLIERS, Star


@pytest.mark.parametrize("name", ["rejected_reasons_daily", "audit_star"])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    ok, msg = compare(getattr(J, name)(spark, folder), getattr(J, name.upper() + "_SQL"), folder)
    assert ok, msg


def star(spark, sellers, facts, suppliers=((1, "A", "a"), (2, "B", "b")), products=((1, None, "p1", None, ""),)):
    rows = [(k, "", None, None, None, None, None, 1, seller, supplier) for k, (seller, supplier) in enumerate(facts)]
    return Star(spark.createDataFrame(list(suppliers), SUPPLIERS), spark.createDataFrame(list(sellers), SELLERS),
                spark.createDataFrame(list(products), PRODUCTS), spark.createDataFrame(rows, LISTINGS))


def test_sellers_alike_but_for_case_accents_and_outer_spaces_are_merged(spark):
    sellers = [(5, " SAO JOAO\t", 1), (3, "São João", 1), (4, "são joão", 2), (6, "Sao  Joao", 1), (7, "Sao-Joao", 1), (8, "Açaí", 1), (9, "\xa0acai", 1)]
    merged, report = care.merge_sellers(star(spark, sellers, [(5, 1), (5, 1), (3, 1), (9, 1), (99, 1)]))
    assert {tuple(r) for r in report.collect()} == {(5, 3, 2), (3, 3, 1), (4, 4, 0), (6, 6, 0), (7, 7, 0), (8, 8, 0), (9, 8, 1)}
    assert {r.id_seller for r in merged.sellers.collect()} == {3, 4, 6, 7, 8}
    assert [r.fk_seller for r in merged.listings.orderBy("id_list").collect()] == [3, 3, 3, 8, 99]
    assert all(r.id_seller == r.id_kept for r in care.merge_sellers(merged)[1].collect())


def test_products_of_unknown_brand_are_named_once(spark):
    offers = spark.createDataFrame([("Fone Kavio Um", "b.csv", 2), ("fone  KAVIO um", "a.csv", 9), ("Capa", "a.csv", 3)],
                                   "produto string, source_file string, line_no long")
    from vitrine.functions.values import product_code_of
    codes = {r.produto: r.code for r in offers.select("produto", product_code_of("produto").alias("code")).collect()}
    products = spark.createDataFrame([(1, None, codes["Fone Kavio Um"], "old", "x"), (2, "Desconhecida", codes["Capa"], "m", ""),
                                      (3, "Sony", codes["Fone Kavio Um"], "kept", None)], PRODUCTS)
    updated, changed = care.retag_products(products, offers, ["Kavio"])
    assert [tuple(r) for r in changed.collect()] == [(1, codes["Fone Kavio Um"], "Kavio", "fone KAVIO um")]
    assert [(r.brand, r.model) for r in updated.orderBy("id_product").collect()] == [("Kavio", "fone KAVIO um"), ("Desconhecida", "m"), ("Sony", "kept")]
    assert care.retag_products(updated, offers, ["Kavio"])[1].isEmpty()


def test_delays_read_both_date_formats(spark):
    lines = [("snapshots/2026-03-10/a.csv", 1, "2026-03-10 08:00:00"), ("snapshots/2026-03-10/a.csv", 1, "2026-03-10 08:00:00"),
             ("snapshots/2026-03-10/a.csv", 2, "08/03/2026 23:59"), ("snapshots/2026-03-10/a.csv", 3, "31/02/2026 10:00"),
             ("snapshots/2026-02-30/a.csv", 4, "2026-03-10"), ("elsewhere/2026-03-10/a.csv", 5, None), ("snapshots/2026-03-10/a.csv", 6, "2026-03-11")]
    found = arrivals.arrival_delays(spark.createDataFrame(lines, "source_file string, line_no long, data_coleta string")).collect()
    assert {r.delay_days: (r.n_rows, r.n_second_format, r.share_within) for r in found} == {
        None: (3, 0, None), -1: (1, 0, 1 / 3), 0: (1, 0, 2 / 3), 2: (1, 1, 1.0)}


def test_each_load_before_and_after_compaction_reads_only_its_own_snapshots(spark, tmp_path, monkeypatch):
    files = [f"snapshots/2026-0{month}-0{day}/a.csv" for month in range(1, 8) for day in (1, 2)]
    rows = [(f"Fone {k}", "KaBuM!", "Loja", "9.90", file, 1) for k, file in enumerate([*files, None])]
    spark.createDataFrame(rows, "produto string, fornecedor string, seller string, preco string, source_file string, line_no long").write.parquet(
        str(tmp_path / "offer_snapshots.parquet"))
    loads = []

    def ingest(raw, *_):
        loads.append(sorted(r.source_file for r in raw.collect()))
        assert "nth_load" in raw._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]

    monkeypatch.setattr(J, "ingest", ingest)
    J.compact_star(spark, str(tmp_path))
    assert loads == [files[k:k + 2] for k in range(0, 14, 2)]
