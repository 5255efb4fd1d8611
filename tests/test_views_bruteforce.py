"""The cleaning and the three KPI views against the plain-Python versions,
on the small real tables and on the copy with nulls, repeats and repeated keys."""

import pytest

from shelfwise.operators.cleaning import CLEAN_COLUMNS, clean_inventory
from shelfwise.operators.kpis import category_trends, inventory_exceptions, store_kpi
from shelfwise.sources.feed import read_feed
from tests import bruteforce as bf


@pytest.fixture(scope="module", params=["small", "odd"])
def loaded(request, spark, small_dir, odd_dir):
    path = small_dir if request.param == "small" else odd_dir
    feed = read_feed(spark, path)
    expected_rows = bf.clean(feed.toPandas())
    return clean_inventory(feed), expected_rows


def test_clean_rows_match_exactly(loaded):
    clean, expected = loaded
    compared = [c for c in CLEAN_COLUMNS if c not in ("weather_condition", "discount")]
    got = sorted(tuple(str(r[c]) for c in compared) for r in clean.collect())
    want = sorted(tuple(str(r[c]) for c in compared) for r in expected)
    assert len(got) == len(want)
    assert got == want


def test_store_kpi_matches(loaded):
    clean, expected = loaded
    want = bf.store_kpi(expected)
    got = {(r["store_id"], r["region"], r["sales_month"]): r for r in store_kpi(clean).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        for col, v in w.items():
            assert g[col] == v, (k, col, g[col], v)


def test_exceptions_match(loaded):
    clean, expected = loaded
    want = bf.exceptions(expected)
    got = {
        (r["store_id"], r["region"], r["product_id"], r["category"], r["seasonality"]): r
        for r in inventory_exceptions(clean).collect()
    }
    assert set(got) == set(want)
    for k, w in want.items():
        for col, v in w.items():
            assert got[k][col] == v, (k, col, got[k][col], v)


def test_trends_match(loaded):
    clean, expected = loaded
    want = bf.trends(expected)
    got = {(r["category"], r["region"], r["seasonality"], r["sales_week"]): r for r in category_trends(clean).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        for col, v in w.items():
            assert got[k][col] == v, (k, col, got[k][col], v)


def test_views_agree_on_total_revenue(loaded):
    clean, _ = loaded
    from pyspark.sql import functions as F

    totals = [
        df.agg(F.sum(c)).first()[0]
        for df, c in (
            (store_kpi(clean), "total_revenue"),
            (inventory_exceptions(clean), "total_revenue"),
            (category_trends(clean), "weekly_revenue"),
        )
    ]
    assert totals[0] == totals[1] == totals[2]
