"""Results must not depend on the physical plan: join strategy or partition counts."""

from __future__ import annotations

from contextlib import contextmanager

import pytest

from oracle import rows_equal
from vitrine.operators import reports as R
from vitrine.operators import view as V
from vitrine.operators import warehouse as W
from vitrine.sources.star import read_star
from vitrine.sources.tables import read_table


@contextmanager
def conf(spark, **settings):
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


SHUFFLE_JOINS = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "3",
                 "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("report", ["cheapest_products", "most_observed_products", "daily_price_trend",
                                    "product_coverage", "best_covered_timelines"])
def test_reports_same_without_broadcast(spark, odd, report):
    fn = getattr(R, report)
    base = [tuple(r) for r in fn(V.report_view(read_star(spark, odd))).collect()]
    with conf(spark, **SHUFFLE_JOINS):
        other = [tuple(r) for r in fn(V.report_view(read_star(spark, odd))).collect()]
    ok, msg = rows_equal(other, base)
    assert ok, msg


def test_load_same_without_broadcast(spark, odd):
    raw = read_table(spark, odd, "offer_snapshots")
    base = [tuple(r) for r in W.load_batch(raw, read_star(spark, odd)).facts.collect()]
    with conf(spark, **SHUFFLE_JOINS):
        other = [tuple(r) for r in W.load_batch(raw.repartition(5), read_star(spark, odd)).facts.collect()]
    ok, msg = rows_equal(other, base)
    assert ok, msg
