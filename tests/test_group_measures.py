"""The reusable group measures agree with the columns of the views built from them."""

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.dates import month_start, week_start
from shelfwise.operators import kpis
from shelfwise.operators.cleaning import clean_inventory
from shelfwise.sources.feed import read_feed


@pytest.fixture(scope="module")
def clean(spark, odd_dir):
    return clean_inventory(read_feed(spark, odd_dir)).cache()


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_store_measures_match_scorecard(clean):
    keyed = clean.withColumn("sales_month", month_start(F.col("sale_date")))
    keys = ["store_id", "region", "sales_month"]
    kpi = kpis.store_kpi(clean)
    counts = ["stockout_count", "overstock_count", "dead_stock_count"]
    assert _rows(kpis.status_counts(keyed, keys), keys + counts) == _rows(kpi, keys + counts)
    promo = ["promo_revenue", "non_promo_revenue"]
    assert _rows(kpis.promo_split(keyed, keys), keys + promo) == _rows(kpi, keys + promo)


def test_weekly_measures_match_trends(clean):
    keyed = clean.withColumn("sales_week", week_start(F.col("sale_date")))
    keys = ["category", "region", "seasonality", "sales_week"]
    trend = kpis.category_trends(clean)
    prices = ["avg_our_price", "avg_competitor_price", "avg_price_gap"]
    assert _rows(kpis.competitive_pricing(keyed, keys), keys + prices) == _rows(trend, keys + prices)
    variance = kpis.group_forecast_variance(keyed, keys).withColumnRenamed("forecast_variance_pct", "actual_vs_forecast_pct")
    assert _rows(variance, keys + ["actual_vs_forecast_pct"]) == _rows(trend, keys + ["actual_vs_forecast_pct"])
    units = kpis.promo_split(keyed, keys, "units_sold")
    assert _rows(units, keys + ["promo_units_sold", "non_promo_units_sold"]) == _rows(trend, keys + ["promo_units", "non_promo_units"])
    weekly = trend.select(*keys, "weekly_revenue")
    grown = kpis.with_wow_growth(kpis.with_cumulative_revenue(weekly))
    cols = keys + ["cumulative_revenue", "wow_revenue_growth_pct"]
    assert _rows(grown, cols) == _rows(trend, cols)
