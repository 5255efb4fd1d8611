"""Plain-Python versions of the cleaning and the KPI views, for comparison.

Row by row with ``decimal.Decimal`` (half-up rounding, the quotient scales
of the cleaning rules) and pandas group-bys, independent of Spark."""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal, getcontext

import pandas as pd

getcontext().prec = 60

STATUS_ORDER = ("Stockout", "Dead Stock", "Low Stock", "Overstock Risk", "Healthy")


def q(x: Decimal | None, places: int) -> Decimal | None:
    if x is None:
        return None
    out = x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return out.copy_abs() if out == 0 else out


def dec(x) -> Decimal | None:
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    return Decimal(repr(x)) if isinstance(x, float) else Decimal(int(x))


def d(x, cents: bool = False) -> Decimal | None:
    return q(dec(x), 2 if cents else 0)


def _none(x):
    if x is None:
        return None
    if isinstance(x, float) and math.isnan(x):
        return None
    if x is pd.NaT:
        return None
    return x


def title(s):
    if s is None:
        return None
    s = s.strip(" ")
    out, prev_space = [], True
    for ch in s:
        out.append(ch.upper() if prev_space else ch.lower())
        prev_space = ch == " "
    return "".join(out)


def clean_row(r: dict, cents: bool = False) -> dict | None:
    sold, inv, date, price = (_none(r[k]) for k in ("Units_Sold", "Inventory_Level", "Date", "Price"))
    if sold is None or inv is None or date is None or price is None or d(price, cents) <= 0:
        return None
    fc, disc, comp = (_none(r[k]) for k in ("Demand_Forecast", "Discount", "Competitor_Pricing"))
    ds, di = d(sold), d(inv)
    revenue = None if disc is None else q(ds * d(price, cents) * (1 - d(disc) / 100), 2)
    rate = None if ds + di == 0 else q(q(ds / (ds + di), 12) * 100, 2)
    days = None if sold == 0 else q(q(di / ds, 11) * 7, 1)
    f = d(fc, cents)
    var = None if fc is None or f == 0 else q(q((ds - f) / f, 11) * 100, 2)
    if inv == 0:
        status = "Stockout"
    elif sold == 0 and inv > 50:
        status = "Dead Stock"
    elif inv < 10:
        status = "Low Stock"
    elif rate is not None and rate < 25:
        status = "Overstock Risk"
    else:
        status = "Healthy"
    strip = lambda s: None if _none(s) is None else s.strip(" ")
    return {
        "sale_date": date,
        "store_id": strip(r["Store_ID"]),
        "product_id": strip(r["Product_ID"]),
        "category": title(_none(r["Category"])),
        "region": title(_none(r["Region"])),
        "inventory_level": int(inv),
        "units_sold": int(sold),
        "units_ordered": None if _none(r["Units_Ordered"]) is None else int(r["Units_Ordered"]),
        "demand_forecast": q(dec(fc), 2),
        "price": q(dec(price), 2),
        "discount": None if disc is None else int(disc),
        "is_promotion": None if _none(r["Holiday_Promotion"]) is None else int(r["Holiday_Promotion"]),
        "competitor_price": q(dec(comp), 2),
        "seasonality": strip(r["Seasonality"]),
        "revenue": revenue,
        "sell_through_rate": rate,
        "days_of_supply": days,
        "actual_vs_forecast_pct": var,
        "price_vs_competitor": None if comp is None else d(price, cents) - d(comp, cents),
        "inventory_status": status,
    }


def clean(feed: pd.DataFrame, cents: bool = False) -> list[dict]:
    out = []
    for r in feed.to_dict("records"):
        c = clean_row(r, cents)
        if c is not None:
            out.append(c)
    return out


def _mean(values, scale):
    vals = [v for v in values if v is not None]
    if not vals:
        return None
    return q(sum(vals, Decimal(0)) / len(vals), scale + 4)


def _round(x, n):
    return None if x is None else float(q(x, n))


def _sort_key(v):
    return (0, "") if v is None else (1, v)


def growth(cur, prev):
    if prev is None or cur is None or prev == 0:
        return None
    return float(q(q((cur - prev) / prev, 6) * 100, 2))


def month_of(day: dt.date) -> dt.date:
    return day.replace(day=1)


def week_of(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=day.weekday())


def _groups(rows, key):
    groups: dict = {}
    for r in rows:
        groups.setdefault(key(r), []).append(r)
    return groups


def store_kpi(rows: list[dict]) -> dict:
    groups = _groups(rows, lambda r: (r["store_id"], r["region"], month_of(r["sale_date"])))
    out = {}
    for k, g in groups.items():
        mean_rate = _mean([r["sell_through_rate"] for r in g], 2)
        revs = [r["revenue"] for r in g if r["revenue"] is not None]
        out[k] = {
            "products_carried": len({r["product_id"] for r in g if r["product_id"] is not None}),
            "total_revenue": sum(revs, Decimal(0)) if revs else None,
            "total_units_sold": sum(r["units_sold"] for r in g),
            "avg_sell_through_rate": _round(mean_rate, 2),
            "avg_days_of_supply": _round(_mean([r["days_of_supply"] for r in g], 1), 1),
            "stockout_count": sum(r["inventory_status"] == "Stockout" for r in g),
            "overstock_count": sum(r["inventory_status"] == "Overstock Risk" for r in g),
            "performance_tier": (
                "High Performer" if mean_rate is not None and mean_rate >= 65
                else "On Track" if mean_rate is not None and mean_rate >= 45
                else "Monitor" if mean_rate is not None and mean_rate >= 25
                else "Underperforming"
            ),
        }
    by_store = _groups(list(out), lambda k: k[0])
    for store, keys in by_store.items():
        keys.sort(key=lambda k: (_sort_key(k[2]), _sort_key(k[1])))
        prev = None
        for k in keys:
            out[k]["mom_revenue_growth_pct"] = growth(out[k]["total_revenue"], prev)
            prev = out[k]["total_revenue"]
    return out


def exceptions(rows: list[dict]) -> dict:
    groups = _groups(rows, lambda r: (r["store_id"], r["region"], r["product_id"], r["category"], r["seasonality"]))
    out = {}
    for k, g in groups.items():
        inv = sum(r["inventory_level"] for r in g) / len(g)
        rate = _mean([r["sell_through_rate"] for r in g], 2)
        days = _mean([r["days_of_supply"] for r in g], 1)
        var = _mean([r["actual_vs_forecast_pct"] for r in g], 2)
        fc = _mean([r["demand_forecast"] for r in g], 2)
        revs = [r["revenue"] for r in g if r["revenue"] is not None]
        rev = sum(revs, Decimal(0)) if revs else None
        if inv == 0:
            flag = "Stockout"
        elif rate is not None and days is not None and rate < 20 and days > 60:
            flag = "Overstock Risk"
        elif rate is not None and rate < 35:
            flag = "Slow Moving"
        elif var is not None and var < -20:
            flag = "Under Forecast"
        elif var is not None and var > 20:
            flag = "Outperforming Forecast"
        else:
            flag = "Healthy"
        t1 = Decimal(40) if rate is None else min(rate * Decimal("0.4"), Decimal(40))
        t2 = Decimal(35) if fc is None else min(fc / 100 * Decimal("0.35"), Decimal(35))
        t3 = Decimal(25) if rev is None else min(q(rev / 10000, 6) * Decimal("0.25"), Decimal(25))
        out[k] = {
            "avg_sell_through": _round(rate, 2),
            "total_revenue": rev,
            "exception_flag": flag,
            "allocation_priority_score": float(q(q(t1 + t2 + t3, 6), 1)),
        }
    return out


def trends(rows: list[dict]) -> dict:
    groups = _groups(rows, lambda r: (r["category"], r["region"], r["seasonality"], week_of(r["sale_date"])))
    out = {}
    for k, g in groups.items():
        revs = [r["revenue"] for r in g if r["revenue"] is not None]
        fcs = [r["demand_forecast"] for r in g if r["demand_forecast"] is not None]
        units = sum(r["units_sold"] for r in g)
        fc = sum(fcs, Decimal(0)) if fcs else None
        out[k] = {
            "weekly_revenue": sum(revs, Decimal(0)) if revs else None,
            "weekly_units_sold": units,
            "promo_units": sum(r["units_sold"] for r in g if r["is_promotion"] == 1),
            "actual_vs_forecast_pct": None if not fc else float(q(q((units - fc) / fc, 15) * 100, 2)),
        }
    for cat, keys in _groups(list(out), lambda k: k[0]).items():
        keys.sort(key=lambda k: (_sort_key(k[3]), _sort_key(k[1]), _sort_key(k[2])))
        prev, running = None, Decimal(0)
        for k in keys:
            rev = out[k]["weekly_revenue"]
            running = running + (rev or 0)
            out[k]["cumulative_revenue"] = running
            out[k]["wow_revenue_growth_pct"] = growth(rev, prev)
            prev = rev
    return out
