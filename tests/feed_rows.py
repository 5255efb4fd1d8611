"""Builders for small made-up feed rows used across the tests."""

from __future__ import annotations

import datetime as dt

from shelfwise import config

DEFAULTS = {
    "Date": dt.date(2024, 3, 5),
    "Store_ID": "ST-000001",
    "Product_ID": "P00001",
    "Category": "Toys",
    "Region": "North",
    "Inventory_Level": 10,
    "Units_Sold": 5,
    "Units_Ordered": 6,
    "Demand_Forecast": 5.0,
    "Price": 10.0,
    "Discount": 0,
    "Weather_Condition": "Sunny",
    "Holiday_Promotion": 0,
    "Competitor_Pricing": 10.0,
    "Seasonality": "Spring",
    "source_file": "landing/test/file_a.csv",
    "received_at": dt.datetime(2024, 3, 6, 6, 0, 0),
}


def feed_df(spark, rows: list[dict]):
    """A feed DataFrame (17 columns) from partial row dicts over DEFAULTS."""
    full = [tuple({**DEFAULTS, **r}[c] for c in config.FEED_COLUMNS + config.DELIVERY_COLUMNS) for r in rows]
    return spark.createDataFrame(full, schema=config.FEED_WITH_DELIVERY_SCHEMA)
