"""Watchlist roles, link rows and page pairing on small sheets and stored tables."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from oracle import duck
from vitrine.plans import extraction_jobs as EJ


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_links_of_stored_watchlists(spark, which, request):
    """Every cell that holds an address gives one link, numbered from 0 without gaps."""
    tables = request.getfixturevalue(which)
    links = EJ.unpivot_links(spark, tables).orderBy("seq").collect()
    assert [r.seq for r in links] == list(range(len(links)))
    cells = duck(tables).execute("""SELECT count(*) FILTER (trim(link_kabum, ' \t\n\u00a0') LIKE 'http%'), count(*) FILTER (trim(link_magalu, ' \t\n\u00a0') LIKE 'http%'),
        count(*) FILTER (trim(link_outra_loja, ' \t\n\u00a0') LIKE 'http%') FROM watchlist""").fetchone()
    assert tuple(sum(r.fonte_coluna == c for r in links) for c in ("link_kabum", "link_magalu", "link_outra_loja")) == cells


def test_attach_pages_counts(spark, sf001):
    links = EJ.unpivot_links(spark, sf001)
    fetches = pq.read_table(os.path.join(sf001, "page_fetches.parquet")).to_pandas()
    per_url = fetches.groupby("url").size().to_dict()
    attached = EJ.attach_pages(spark, sf001)
    want = sum(max(1, per_url.get(r["url"], 0)) for r in links.collect())
    assert attached.count() == want
    no_page = attached.filter("fetch_id IS NULL")
    assert no_page.filter("status <> 'erro' OR erro = ''").count() == 0
    assert attached.filter("fetch_id IS NOT NULL AND status = 'ok'").filter("erro <> ''").count() == 0


def test_page_html_never_meets_a_join_or_aggregate_shuffle(spark, sf001):
    """Pages are reduced to their fields before the join with the links.

    (A round-robin spread of a small single-file input may move pages between
    tasks locally; it is skipped whenever the input has enough partitions.)
    """
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    old = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")  # the shuffle-join plan a large watchlist would get
    try:
        plan = EJ.extract_offers(spark, sf001)._jdf.queryExecution().executedPlan()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    exchanges = []

    def walk(node):
        name = node.nodeName()
        if "AdaptiveSparkPlan" in name:
            walk(node.executedPlan())
            return
        if "Exchange" in name and "hashpartitioning" in node.toString():
            exchanges.append(node)
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i))

    walk(plan)
    assert exchanges
    for ex in exchanges:
        cols = [a.name() for a in scala_list(ex.output())]
        assert "html" not in cols, cols


def scala_list(seq):
    return [seq.apply(i) for i in range(seq.size())]
