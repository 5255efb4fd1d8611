"""More reports against plain-Python versions built on the exact cleaned rows."""

from decimal import ROUND_HALF_UP, Decimal

import pytest

from shelfwise.operators import kpis, quality, reports
from shelfwise.operators.cleaning import clean_inventory
from shelfwise.sources.feed import read_feed
from tests import bruteforce as bf


@pytest.fixture(scope="module", params=["small", "odd"])
def data(request, spark, small_dir, odd_dir):
    folder = small_dir if request.param == "small" else odd_dir
    feed = read_feed(spark, folder)
    pdf = feed.toPandas()
    return feed, clean_inventory(feed).cache(), bf.clean(pdf), pdf


def _r(x, places):
    return None if x is None else float(Decimal(x).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def _pct(num, den):
    if den is None or num is None or den == 0:
        return None
    return _r(Decimal(num) * 100 / Decimal(den), 2)


def test_keep_cents_rows_match(data):
    feed, _, _, pdf = data
    want = sorted(tuple(str(r[c]) for c in ("store_id", "sale_date", "revenue", "actual_vs_forecast_pct", "price_vs_competitor", "inventory_status")) for r in bf.clean(pdf, cents=True))
    got = sorted(
        tuple(str(r[c]) for c in ("store_id", "sale_date", "revenue", "actual_vs_forecast_pct", "price_vs_competitor", "inventory_status"))
        for r in clean_inventory(feed, cents=True).collect()
    )
    assert got == want


def test_store_growth_per_series(data):
    _, clean, rows, _ = data
    want = bf.store_kpi(rows)
    series = {}
    for k in want:
        series.setdefault((k[0], k[1]), []).append(k)
    expected = {}
    for keys in series.values():
        keys.sort(key=lambda k: bf._sort_key(k[2]))
        prev = None
        for k in keys:
            expected[k] = bf.growth(want[k]["total_revenue"], prev)
            prev = want[k]["total_revenue"]
    got = {(r["store_id"], r["region"], r["sales_month"]): r["mom_revenue_growth_pct"] for r in kpis.store_growth_per_series(clean).collect()}
    assert got == expected


def test_forecast_accuracy(data):
    _, clean, rows, _ = data
    groups = {}
    for r in rows:
        if r["demand_forecast"] is None:
            continue
        g = groups.setdefault((r["store_id"], bf.month_of(r["sale_date"])), [0, Decimal(0), Decimal(0)])
        g[0] += r["units_sold"]
        g[1] += r["demand_forecast"]
        g[2] += abs(r["units_sold"] - r["demand_forecast"])
    want = {k: (u, f, e, _pct(e, u), _pct(u - f, f)) for k, (u, f, e) in groups.items()}
    got = {
        (r["store_id"], r["sales_month"]): (r["units_sold"], r["forecast"], r["abs_error"], r["wape_pct"], r["bias_pct"])
        for r in reports.forecast_accuracy_by_store_month(clean).collect()
    }
    assert got == want


def test_weighted_sell_through(data):
    _, clean, rows, _ = data
    groups = {}
    for r in rows:
        g = groups.setdefault((r["region"], bf.month_of(r["sale_date"])), [0, 0])
        g[0] += r["units_sold"]
        g[1] += r["inventory_level"]
    got = {(r["region"], r["sales_month"]): r for r in reports.weighted_sell_through(clean).collect()}
    assert set(got) == set(groups)
    for k, (u, i) in groups.items():
        assert (got[k]["units_sold_total"], got[k]["inventory_total"]) == (u, i)
        if u + i == 0:
            assert got[k]["sell_through_rate"] is None
        else:
            assert got[k]["sell_through_rate"] == pytest.approx(u / (u + i) * 100, rel=1e-12)


def test_status_and_tier_distributions(data):
    _, clean, rows, _ = data
    counts = {}
    for r in rows:
        counts[r["inventory_status"]] = counts.get(r["inventory_status"], 0) + 1
    got = {r["inventory_status"]: (r["record_count"], r["pct_of_total"]) for r in quality.status_distribution(clean).collect()}
    assert got == {k: (v, _r(Decimal(v) * 100 / len(rows), 1)) for k, v in counts.items()}

    tiers = {}
    for r in rows:
        rate = r["sell_through_rate"]
        label = (
            "High Performer (65%+)" if rate is not None and rate >= 65
            else "On Track (45-64%)" if rate is not None and rate >= 45
            else "Monitor (25-44%)" if rate is not None and rate >= 25
            else "Underperforming (<25%)"
        )
        tiers.setdefault(label, []).append(rate)
    want = {
        k: (len(v), _r(bf._mean(v, 2), 1)) for k, v in tiers.items()
    }
    got = {r["performance_tier"]: (r["record_count"], r["avg_sell_through"]) for r in quality.tier_distribution(clean).collect()}
    assert got == want


def test_allocation_diagnosis(data):
    _, clean, rows, _ = data
    groups = {}
    for r in rows:
        groups.setdefault((r["category"], r["region"]), []).append(r)
    want = {}
    for k, g in groups.items():
        mean = bf._mean([r["sell_through_rate"] for r in g], 2)
        units = sum(r["units_sold"] for r in g)
        fcs = [r["demand_forecast"] for r in g if r["demand_forecast"] is not None]
        fc = sum(fcs, Decimal(0)) if fcs else None
        var = None if not fc else (units - fc) / fc * 100
        problem = mean is not None and var is not None and mean < 35 and abs(var) <= 5
        want[k] = (_r(mean, 2) if mean is not None else None, _pct(units - fc, fc) if fc else None, problem)
    got = {
        (r["category"], r["region"]): (r["mean_sell_through"], r["forecast_variance_pct"], r["allocation_problem"])
        for r in reports.allocation_diagnosis(clean).collect()
    }
    assert got == want


def test_stores_with_overstock_uses_recent_rows(data):
    _, clean, rows, _ = data
    import datetime as dt

    latest = max(r["sale_date"] for r in rows)
    recent = [r for r in rows if r["sale_date"] >= latest - dt.timedelta(days=27)]
    exc = bf.exceptions(recent)
    want = {}
    for k, v in exc.items():
        if v["exception_flag"] == "Overstock Risk" and k[0] is not None:
            w = want.setdefault(k[0], [0, set()])
            w[0] += 1
            if k[2] is not None:
                w[1].add(k[2])
    got = {r["store_id"]: (r["overstock_groups"], r["products"]) for r in reports.stores_with_overstock(clean).collect()}
    assert got == {s: (n, len(p)) for s, (n, p) in want.items()}


def test_summaries_over_views(data):
    _, clean, rows, _ = data
    kpi = bf.store_kpi(rows)
    [summary] = reports.executive_summary(kpis.store_kpi(clean)).collect()
    revs = [v["total_revenue"] for v in kpi.values() if v["total_revenue"] is not None]
    assert summary["total_revenue"] == sum(revs, Decimal(0))
    assert summary["stores"] == len({k[0] for k in kpi if k[0] is not None})
    rates = [Decimal(str(v["avg_sell_through_rate"])) for v in kpi.values() if v["avg_sell_through_rate"] is not None]
    assert summary["avg_sell_through_rate"] == _r(sum(rates) / len(rates), 2)
    by_region = {}
    for k, v in kpi.items():
        if v["total_revenue"] is not None:
            by_region[k[1]] = by_region.get(k[1], Decimal(0)) + v["total_revenue"]
        else:
            by_region.setdefault(k[1], None)
    total = sum(v for v in by_region.values() if v is not None)
    got = {r["region"]: (r["revenue"], r["share_pct"]) for r in reports.revenue_by_region(kpis.store_kpi(clean)).collect()}
    assert got == {k: (v, _pct(v, total) if v is not None else None) for k, v in by_region.items()}
