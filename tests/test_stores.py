"""The store dimension against a plain-Python version."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from shelfwise import jobs
from shelfwise.operators.cleaning import clean_inventory
from shelfwise.operators.stores import store_history
from shelfwise.sources.feed import read_feed
from tests import bruteforce as bf
from tests.feed_rows import feed_df


def plain(rows):
    stores = {}
    for r in rows:
        if r["store_id"] is not None and r["region"] is not None:
            code, region = r["store_id"].strip().upper(), bf.title(r["region"].strip())
            if code and region:
                stores.setdefault(code, {}).setdefault(bf.month_of(r["sale_date"]), []).append((region, r))
    out = {}
    for code, months in stores.items():
        stretches = []
        for month in sorted(months):
            counts = Counter(region for region, _ in months[month])
            region = min(counts, key=lambda x: (-counts[x], x))
            if not stretches or stretches[-1][0] != region:
                stretches.append((region, month, []))
            stretches[-1][2].extend(r for _, r in months[month])
        for (region, start, held), after in zip(stretches, [*stretches[1:], None], strict=True):
            end = after and after[1] - dt.timedelta(1)
            revenue = sum((r["revenue"] or Decimal(0) for r in held), Decimal(0))
            out[code, start] = (region, end, len(held), revenue, len({r["store_id"] for r in held}))
    return out


def found(table):
    return {(r["store_code"], r["valid_from"]): tuple(r[c] for c in ("region", "valid_to", "rows", "total_revenue", "spellings")) for r in table.collect()}


def test_given_feeds(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert found(jobs.store_history(spark, folder)) == plain(bf.clean(read_feed(spark, folder).toPandas()))


def test_moves_ties_and_spellings(spark):
    row = lambda month, region, store="ST-1": {"Date": dt.date(2024, month, 9), "Region": region, "Store_ID": store}
    rows = [row(1, "North"), row(1, "north\t", "st-1\t"), row(1, "South"), row(3, " north", " ST-1"), row(4, "South"), row(4, "East")]
    rows += [row(5, "North"), row(1, "North", " \t"), row(1, None), row(1, "\t"), row(2, "West", None)]
    feed = feed_df(spark, rows)
    got = found(store_history(clean_inventory(feed)))
    assert got == plain(bf.clean(feed.toPandas()))
    assert [(start.month, r[0], r[4]) for (_, start), r in sorted(got.items())] == [(1, "North", 3), (4, "East", 1), (5, "North", 1)]
    assert store_history(clean_inventory(feed.limit(0))).count() == 0
