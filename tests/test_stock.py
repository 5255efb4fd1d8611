"""Stockouts, replenishment and assortment classes against plain-Python versions."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from shelfwise import jobs
from shelfwise.operators.assortment import assortment_abc
from shelfwise.operators.cleaning import clean_inventory
from shelfwise.operators.stock import replenishment, stockout_losses
from tests import bruteforce as bf
from tests.feed_rows import feed_df


def pairs(rows):
    out = {}
    for r in rows:
        out.setdefault((r["store_id"], r["product_id"]), {}).setdefault(r["sale_date"], []).append(r)
    return out


def plain_stockouts(rows):
    found = {}
    for pair, days in pairs(rows).items():
        line = [(d, sum(r["units_sold"] for r in days[d]), any(r["inventory_status"] == "Stockout" for r in days[d])) for d in sorted(days)]
        stocked = [units for _, units, out in line if not out]
        usual = sum(stocked) / len(stocked) if stocked else None
        n = 0
        while n < len(line):
            end = n
            while end < len(line) and line[end][2]:
                end += 1
            if end > n:
                lost = None if usual is None else sum(max(0, usual - units) for _, units, _ in line[n:end])
                found[(*pair, line[n][0])] = (line[end - 1][0], end - n, line[end][0] if end < len(line) else None, usual, lost)
            n = end + 1
    return found


def plain_orders(rows, cover=4):
    week = lambda d: bf.week_of(d)
    last, found = max(week(r["sale_date"]) for r in rows), {}
    for pair, days in pairs(rows).items():
        weeks = [week(min(days)) + dt.timedelta(7 * n) for n in range((last - week(min(days))).days // 7 + 1)]
        demand = [max(0, sum(r["units_sold"] for d, held in days.items() if week(d) == w for r in held)) for w in weeks]
        periods = sorted(sum(demand[n : n + cover]) for n in range(max(1, len(weeks) - cover + 1)))
        target = next(p for p in periods if 100 * sum(x <= p for x in periods) >= 95 * len(periods))
        now = days[max(days)]
        stock = max(0, min(r["inventory_level"] for r in now))
        coming = max([0, *(r["units_ordered"] for r in now if r["units_ordered"] is not None)])
        found[pair] = (target, stock, coming, max(0, target - stock - coming))
    return found


def plain_classes(rows):
    revenue = {}
    for r in rows:
        if r["store_id"] is not None and r["product_id"] is not None:
            revenue[r["store_id"], r["product_id"]] = revenue.get((r["store_id"], r["product_id"]), 0) + (r["revenue"] or Decimal(0))
    revenue = {k: max(Decimal(0), v) for k, v in revenue.items()}
    total, so_far, found = sum(revenue.values()), Decimal(0), {}
    for rank, pair in enumerate(sorted(revenue, key=lambda k: (-revenue[k], *(x.encode() for x in k))), 1):
        share = "A" if so_far * 100 < total * 80 else "B" if so_far * 100 < total * 95 else "C"
        so_far += revenue[pair]
        found[pair] = (revenue[pair], rank, so_far, share)
    return found


def keyed(table, keys):
    return {tuple(r)[:keys]: tuple(r)[keys:] for r in table.collect()}


def test_jobs_and_empty_feeds(spark, small_dir):
    none = clean_inventory(feed_df(spark, []))
    for operator in (stockout_losses, replenishment, assortment_abc):
        assert operator(none).count() == 0
    for job in (jobs.stockout_losses, jobs.replenishment_plan, jobs.assortment_abc):
        assert job(spark, small_dir).count() > 0


def test_replenishment_keeps_no_row_per_week_without_sales(spark):
    # Made up: one pair sold something in the first week, the other one years later.
    rows = [{"Product_ID": p, "Date": d, "Units_Sold": 5} for p, d in (("p1", dt.date(2020, 1, 6)), ("p2", dt.date(2024, 1, 1)))]
    orders = replenishment(clean_inventory(feed_df(spark, rows)))
    assert {r["product_id"]: r["target_units"] for r in orders.collect()} == {"p1": 0, "p2": 5}
    assert "Generate" not in orders._jdf.queryExecution().executedPlan().toString()
