"""Price response against a plain least-squares fit with one level for each product."""

import math

import numpy as np
import pytest

from shelfwise.operators.cleaning import clean_inventory
from shelfwise.operators.pricing import price_response
from shelfwise.sources.feed import read_feed
from tests import bruteforce as bf
from tests.feed_rows import feed_df


def plain(rows):
    categories = {}
    for r in rows:
        if r["product_id"] is not None and r["discount"] is not None and r["units_sold"] > 0:
            net = r["price"] * (100 - r["discount"]) / 100
            if net > 0:
                categories.setdefault(r["category"], []).append((r["product_id"], net, math.log(net), math.log(r["units_sold"])))
    out = {}
    for category, sales in categories.items():
        products = sorted({s[0] for s in sales})
        n, free = len(sales), len(sales) - len(products) - 1
        if len({s[:2] for s in sales}) == len(products):
            out[category] = (n, len(products), None, None)
            continue
        levels = np.zeros((n, len(products) + 1))
        levels[range(n), [products.index(s[0]) for s in sales]] = 1
        levels[:, -1] = [s[2] for s in sales]
        y = np.array([s[3] for s in sales])
        fit = np.linalg.lstsq(levels, y, rcond=None)[0]
        error = None
        if free >= 1:
            left = y - levels @ fit
            error = math.sqrt(left @ left / free * np.linalg.pinv(levels.T @ levels)[-1, -1])
        out[category] = (n, len(products), fit[-1], error)
    return out


def same(got, want):
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key][:2] == row[:2]
        for a, b in zip(got[key][2:], row[2:], strict=True):
            assert a == (None if b is None else pytest.approx(b, abs=1e-6)), key


def found(table):
    return {r["category"]: tuple(r)[1:] for r in table.collect()}


def test_given_feeds(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        feed = read_feed(spark, folder).where("Product_ID IS NULL OR Product_ID < 'P00100'")
        same(found(price_response(clean_inventory(feed))), plain(bf.clean(feed.toPandas())))


def test_known_response_and_small_categories(spark):
    # Units fall with the square of the price, whatever the product's own level.
    rows = [{"Product_ID": f"P{p}", "Price": float(x), "Units_Sold": level * (64 // x) ** 2} for p, level in ((1, 1), (2, 10)) for x in (1, 2, 4, 8)]
    rows += [{"Category": "One Price", "Price": 10.0, "Discount": 50}, {"Category": "One Price", "Price": 5.0}]
    rows += [{"Category": "Two Rows", "Price": 10.0}, {"Category": "Two Rows", "Price": 5.0}]
    rows += [{"Category": None, "Discount": 100}, {"Category": None, "Discount": None}, {"Category": None, "Units_Sold": 0}]
    feed = feed_df(spark, rows)
    got = found(price_response(clean_inventory(feed)))
    same(got, plain(bf.clean(feed.toPandas())))
    assert got["Toys"][2] == pytest.approx(-2) and got["Toys"][3] == pytest.approx(0, abs=1e-6)
    assert got["One Price"] == (2, 1, None, None) and got["Two Rows"][3] is None and None not in got
