"""Reports, sketches and models against plain-Python versions on the small tables."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.dates import month_start
from shelfwise.operators import approx, forecasting, kpis, reports
from shelfwise.operators.cleaning import clean_inventory
from shelfwise.sources.feed import read_feed


@pytest.fixture(scope="module", params=["small", "odd"])
def clean(request, spark, small_dir, odd_dir):
    folder = small_dir if request.param == "small" else odd_dir
    return clean_inventory(read_feed(spark, folder)).cache()


def _pct(cur, prev):
    if prev is None or cur is None or prev == 0:
        return None
    return float(((cur - prev) / prev * 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_reallocation_matches_all_pairs_search(clean):
    exc = kpis.inventory_exceptions(clean, keep_means=True).collect()
    keys = ("store_id", "region", "product_id", "category", "seasonality")
    by_item = {}
    for r in exc:
        by_item.setdefault((r["product_id"], r["seasonality"]), []).append(r)
    want = {}
    for d in exc:
        if d["exception_flag"] not in ("Overstock Risk", "Slow Moving") or d["store_id"] is None:
            continue
        cands = [
            r
            for r in by_item.get((d["product_id"], d["seasonality"]), [])
            if r["product_id"] is not None
            and r["seasonality"] is not None
            and r["product_id"] == d["product_id"]
            and r["seasonality"] == d["seasonality"]
            and r["store_id"] is not None
            and r["store_id"] != d["store_id"]
            and r["_mean_rate"] is not None
            and r["_mean_rate"] >= 65
        ]
        if not cands:
            continue
        cands.sort(
            key=lambda r: (
                -r["_mean_rate"],
                -r["allocation_priority_score"],
                r["store_id"],
                (r["region"] is not None, r["region"] or ""),
                (r["category"] is not None, r["category"] or ""),
            )
        )
        best = cands[0]
        want[tuple(d[k] for k in keys)] = (best["store_id"], best["region"], best["avg_sell_through"])
    got = {
        tuple(r[k] for k in keys): (r["receiver_store_id"], r["receiver_region"], r["receiver_sell_through"])
        for r in reports.reallocation_candidates(kpis.inventory_exceptions(clean, keep_means=True)).collect()
    }
    assert got == want


def test_category_momentum_and_declining(clean):
    trend = kpis.category_trends(clean)
    parts = {}
    for r in trend.collect():
        parts.setdefault((r["category"], r["sales_week"]), []).append(r["weekly_revenue"])
    weekly = {
        k: (sum(v for v in vals if v is not None) if any(v is not None for v in vals) else None)
        for k, vals in parts.items()
    }
    want = {}
    for cat in {c for c, _ in weekly}:
        prev = None
        for wk in sorted(w for c, w in weekly if c == cat and w is not None):
            want[(cat, wk)] = _pct(weekly[(cat, wk)], prev)
            prev = weekly[(cat, wk)]
    mom = reports.category_momentum(trend)
    got = {(r["category"], r["sales_week"]): r["growth_pct"] for r in mom.collect()}
    assert got == want
    latest = max(w for _, w in want)
    declining = {c for (c, w), g in want.items() if w == latest and g is not None and g < 0}
    assert {r["category"] for r in reports.declining_categories(mom).collect()} == declining


def test_store_ranking_top_and_bottom(clean):
    kpi = kpis.store_kpi(clean)
    totals = {}
    for r in kpi.where(F.col("store_id").isNotNull()).collect():
        totals.setdefault(r["store_id"], []).append(r["total_revenue"])
    rev = {s: (sum(v for v in vals if v is not None) if any(v is not None for v in vals) else None) for s, vals in totals.items()}
    top = sorted(rev, key=lambda s: (rev[s] is None, -(rev[s] or 0), s))[:5]
    bottom = sorted(rev, key=lambda s: (rev[s] is not None, rev[s] or 0, s))[:5]
    got = reports.store_ranking(kpi).collect()
    assert [r["store_id"] for r in got if r["rank_group"] == "top"] == top
    assert [r["store_id"] for r in got if r["rank_group"] == "bottom"] == bottom
    assert [r["rank"] for r in got if r["rank_group"] == "top"] == list(range(1, len(top) + 1))


def test_priority_ranking_is_gap_free_and_top_ten_agrees(clean):
    exc = kpis.inventory_exceptions(clean)
    ranking = reports.store_allocation_ranking(exc).orderBy("rank").collect()
    assert [r["rank"] for r in ranking] == list(range(1, len(ranking) + 1))
    top = reports.top_priority_stores(exc).orderBy("rank").collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in ranking[:10]]


def test_declining_stores_fall_against_previous_month(clean):
    kpi = kpis.store_kpi(clean)
    out = reports.declining_stores(kpi, kpis.category_trends(clean)).collect()
    per = {}
    for r in kpi.where(F.col("store_id").isNotNull()).collect():
        k = (r["store_id"], r["sales_month"])
        per[k] = per.get(k, Decimal(0)) + (r["total_revenue"] or 0)
    latest = max(m for _, m in per)
    for r in out:
        months = sorted(m for s, m in per if s == r["store_id"] and m < latest)
        assert r["latest_month"] == latest
        assert r["previous_store_revenue"] == per[(r["store_id"], months[-1])]
        assert r["store_revenue"] < r["previous_store_revenue"]
        assert r["store_change_pct"] == _pct(r["store_revenue"], r["previous_store_revenue"])
    falling = {
        s
        for (s, m) in per
        if m == latest
        and [mm for ss, mm in per if ss == s and mm < latest]
        and per[(s, m)] < per[(s, max(mm for ss, mm in per if ss == s and mm < latest))]
    }
    assert {r["store_id"] for r in out} == falling


def test_sketches_within_bounds(clean):
    exact = {
        (r["store_id"], r["region"], r["sales_month"]): r["n"]
        for r in clean.groupBy("store_id", "region", month_start(F.col("sale_date")).alias("sales_month"))
        .agg(F.count_distinct("product_id").alias("n"))
        .collect()
    }
    for r in approx.approx_products_per_store_month(clean).collect():
        n = exact[(r["store_id"], r["region"], r["sales_month"])]
        assert abs(r["products_est"] - n) <= max(2, 0.05 * n)
    rates = {}
    for r in clean.select("category", "sell_through_rate").collect():
        if r["sell_through_rate"] is not None:
            rates.setdefault(r["category"], []).append(float(r["sell_through_rate"]))
    for r in approx.sell_through_quantiles(clean).collect():
        vals = sorted(rates.get(r["category"], []))
        assert r["n"] == len(vals)
        for p, col in ((0.5, "p50"), (0.9, "p90")):
            lo = sum(v < r[col] for v in vals)
            hi = sum(v <= r[col] for v in vals)
            assert lo - 0.01 * len(vals) <= p * len(vals) <= hi + 0.01 * len(vals)


def test_smoothing_follows_the_recurrence(clean):
    out = forecasting.smoothed_weekly_demand(clean, alpha=0.3).collect()
    series = {}
    for r in out:
        series.setdefault((r["store_id"], r["product_id"]), []).append(r)
    for rows in series.values():
        rows.sort(key=lambda r: r["sales_week"])
        s = None
        for r in rows:
            s = float(r["units_sold"]) if s is None else 0.3 * r["units_sold"] + 0.7 * s
            assert r["smoothed"] == pytest.approx(s, rel=1e-12)


def test_demand_model_beats_store_product_mean(clean):
    out = forecasting.demand_forecast_model(clean)
    mae = out.agg(F.avg(F.abs(F.col("actual_units") - F.col("predicted_units")))).first()[0]
    assert out.where(F.col("predicted_units") < 0).count() == 0
    assert mae <= forecasting.baseline_mae(clean)
