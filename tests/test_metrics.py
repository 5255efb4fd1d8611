"""Row metrics on hand-computed edge rows, including the rounding traps."""

from decimal import Decimal

import pytest

from shelfwise.operators.cleaning import clean_inventory, clean_rejects
from tests.feed_rows import feed_df

D = Decimal

# sold, inventory, forecast, price, discount, competitor ->
# revenue, sell-through, days of supply, variance, price gap, status
EDGE_ROWS = [
    (50, 200, 40, 20, 10, 19, D("900.00"), D("20.00"), D("28.0"), D("25.00"), D("1"), "Overstock Risk"),
    (80, 20, 100, 33.50, 20, 29.69, D("2176.00"), D("80.00"), D("1.8"), D("-20.00"), D("4"), "Healthy"),
    (0, 0, 0, 10, 0, 10, D("0.00"), None, None, None, D("0"), "Stockout"),
    (0, 51, 5, 10, 0, 10, D("0.00"), D("0.00"), None, D("-100.00"), D("0"), "Dead Stock"),
    (0, 50, 5, 10, 0, 10, D("0.00"), D("0.00"), None, D("-100.00"), D("0"), "Overstock Risk"),
    (5, 9, 0.40, 10.49, 5, 10.50, D("47.50"), D("35.71"), D("12.6"), None, D("-1"), "Low Stock"),
    (25, 75, 25, 10, 0, 10, D("250.00"), D("25.00"), D("21.0"), D("0.00"), D("0"), "Healthy"),
    (24, 76, -4, 10, 0, 10, D("240.00"), D("24.00"), D("22.2"), D("-700.00"), D("0"), "Overstock Risk"),
    (12, 1, 12, 10, 0, 10, D("120.00"), D("92.31"), D("0.6"), D("0.00"), D("0"), "Low Stock"),
    (23, 137, 23, 10, 0, 10, D("230.00"), D("14.38"), D("41.7"), D("0.00"), D("0"), "Overstock Risk"),
    (28, 87, 28, 10, 0, 10, D("280.00"), D("24.35"), D("21.7"), D("0.00"), D("0"), "Overstock Risk"),
]


def _rows(spark, edge):
    return feed_df(
        spark,
        [
            {
                "Units_Sold": s,
                "Inventory_Level": i,
                "Demand_Forecast": float(f),
                "Price": float(p),
                "Discount": d,
                "Competitor_Pricing": float(c),
                "Product_ID": f"P{n:05d}",
            }
            for n, (s, i, f, p, d, c, *_rest) in enumerate(edge)
        ],
    )


def test_edge_rows_match_hand_computed_metrics(spark):
    out = {r["product_id"]: r for r in clean_inventory(_rows(spark, EDGE_ROWS)).collect()}
    for n, (*_inputs, rev, rate, days, var, gap, status) in enumerate(EDGE_ROWS):
        r = out[f"P{n:05d}"]
        assert (r["revenue"], r["sell_through_rate"], r["days_of_supply"]) == (rev, rate, days), n
        assert (r["actual_vs_forecast_pct"], r["price_vs_competitor"], r["inventory_status"]) == (var, gap, status), n


def test_cleaned_types_follow_decimal_rules(spark):
    types = dict(clean_inventory(_rows(spark, EDGE_ROWS[:1])).dtypes)
    assert types["revenue"] == "decimal(35,2)"
    assert types["sell_through_rate"] == "decimal(17,2)"
    assert types["days_of_supply"] == "decimal(14,1)"
    assert types["actual_vs_forecast_pct"] == "decimal(18,2)"
    assert types["price_vs_competitor"] == "decimal(12,0)"
    assert types["price"] == "decimal(10,2)"


def test_keep_cents_variant(spark):
    out = {r["product_id"]: r for r in clean_inventory(_rows(spark, EDGE_ROWS), cents=True).collect()}
    assert out["P00001"]["revenue"] == D("2144.00")
    assert out["P00001"]["price_vs_competitor"] == D("3.81")
    assert out["P00005"]["revenue"] == D("49.83")
    assert out["P00005"]["actual_vs_forecast_pct"] == D("1150.00")
    assert out["P00005"]["price_vs_competitor"] == D("-0.01")
    assert dict(clean_inventory(_rows(spark, EDGE_ROWS[:1]), cents=True).dtypes)["revenue"] == "decimal(38,2)"


@pytest.mark.parametrize(
    "row, reason",
    [
        ({"Date": None}, "null date"),
        ({"Units_Sold": None}, "null units sold"),
        ({"Inventory_Level": None}, "null inventory"),
        ({"Price": None}, "null price"),
        ({"Price": 0.0}, "price rounds to zero or below"),
        ({"Price": -3.0}, "price rounds to zero or below"),
        ({"Price": 0.49}, "price rounds to zero or below"),
        ({"Date": None, "Price": None}, "null date"),
    ],
)
def test_rejected_rows_get_first_broken_rule(spark, row, reason):
    feed = feed_df(spark, [row])
    assert clean_inventory(feed).count() == 0
    assert [r["reason"] for r in clean_rejects(feed).collect()] == [reason]


def test_price_of_half_unit_is_kept_and_text_is_standardised(spark):
    feed = feed_df(
        spark,
        [{"Price": 0.50, "Store_ID": " ST-1 ", "Category": " garden & outdoor", "Region": "mid atlantic", "Seasonality": " Fall"}],
    )
    [r] = clean_inventory(feed).collect()
    assert (r["store_id"], r["category"], r["region"], r["seasonality"]) == ("ST-1", "Garden & Outdoor", "Mid Atlantic", "Fall")
    hyphen = clean_inventory(feed_df(spark, [{"Category": "HEALTH-BEAUTY\t"}])).first()["category"]
    assert hyphen == "Health-beauty\t"


def test_repeats_are_kept(spark):
    feed = feed_df(spark, [{}, {}])
    assert clean_inventory(feed).count() == 2
