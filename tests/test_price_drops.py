"""Price drops while page fetches arrive late, twice and in several runs."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from vitrine.streaming.price_drops import price_drops_stream

SCHEMA = "fetch_id long, url string, html string, fetched_at timestamp_ntz, duration_s double, error string"


def page(price: int | None) -> str:
    offer = f'{{"@type": "Product", "offers": {{"price": "{price}.50"}}}}' if price else "{}"
    return f'<html><script type="application/ld+json">{offer}</script></html>'


def drops_in_order(fetches: list[tuple]) -> dict[int, tuple[float, float]]:
    """Price and previous price of each drop, page by page in order of time."""
    last, found = {}, {}
    for fetch_id, url, html, at, _, error in sorted(set(fetches), key=lambda f: (f[3], f[0])):
        if error is None and '"price"' in html:
            price = float(html.split('"price": "')[1].split('"')[0])
            if price < last.get(url, 0):
                found[fetch_id] = (price, last[url])
            last[url] = price
    return found


def test_late_and_repeated_fetches_correct_earlier_drops(spark, scratch):
    # made-up pages: several fetches a day, equal times, failed fetches and pages without a price
    rng, start = random.Random(3), datetime(2024, 5, 1)
    fetches = [(k, f"https://www.amazon.com.br/dp/{min(rng.randrange(6), 3)}", page(rng.choice([None, *range(10, 30)])),
                start + timedelta(hours=rng.randrange(300)), 1.0, rng.choice([None] * 9 + ["timeout"])) for k in range(400)]
    arrived = fetches + rng.sample(fetches, 40)
    rng.shuffle(arrived)

    def arrive(part: int) -> None:
        rows = arrived[part * 110:(part + 1) * 110]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/fetches")

    def run() -> dict:
        found = price_drops_stream(spark, f"{scratch}/fetches", f"{scratch}/out", f"{scratch}/progress", files_per_trigger=1).collect()
        assert all(abs(r.drop_pct - 100 * (1 - r.price / r.previous_price)) < 1e-9 for r in found)
        return {r.fetch_id: (r.price, r.previous_price) for r in found}

    arrive(0)
    arrive(1)
    first = run()
    assert first == drops_in_order(arrived[:220])
    arrive(2)
    arrive(3)
    last = run()
    assert last == drops_in_order(fetches) and len(last) > 50
    assert first.items() - last.items()  # some early reports were changed or withdrawn
    assert run() == last
