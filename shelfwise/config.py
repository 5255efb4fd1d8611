"""Business constants: feed schema, labels and thresholds.

Values here define the business rules and must stay as written: the 15 feed
fields (in their delivered order and their human CSV header spelling), the
stock-status, tier and exception labels, and the thresholds that separate them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 feed fields as loaded: column name and Spark type, in delivered order.
FEED_FIELDS: list[tuple[str, T.DataType]] = [
    ("Date", T.DateType()),
    ("Store_ID", T.StringType()),
    ("Product_ID", T.StringType()),
    ("Category", T.StringType()),
    ("Region", T.StringType()),
    ("Inventory_Level", T.IntegerType()),
    ("Units_Sold", T.IntegerType()),
    ("Units_Ordered", T.IntegerType()),
    ("Demand_Forecast", T.DoubleType()),
    ("Price", T.DoubleType()),
    ("Discount", T.IntegerType()),
    ("Weather_Condition", T.StringType()),
    ("Holiday_Promotion", T.IntegerType()),
    ("Competitor_Pricing", T.DoubleType()),
    ("Seasonality", T.StringType()),
]
FEED_COLUMNS: list[str] = [name for name, _ in FEED_FIELDS]

# Human CSV header names of the same 15 fields, in the same order.
CSV_HEADER_NAMES: list[str] = [
    "Date",
    "Store ID",
    "Product ID",
    "Category",
    "Region",
    "Inventory Level",
    "Units Sold",
    "Units Ordered",
    "Demand Forecast",
    "Price",
    "Discount",
    "Weather Condition",
    "Holiday/Promotion",
    "Competitor Pricing",
    "Seasonality",
]

# Delivery metadata carried next to the 15 fields.
DELIVERY_FIELDS: list[tuple[str, T.DataType]] = [
    ("source_file", T.StringType()),
    ("received_at", T.TimestampType()),
]
DELIVERY_COLUMNS: list[str] = [name for name, _ in DELIVERY_FIELDS]

FEED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEED_FIELDS])
FEED_WITH_DELIVERY_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in FEED_FIELDS + DELIVERY_FIELDS]
)

# Row stock status labels, in rule order.
STOCKOUT = "Stockout"
DEAD_STOCK = "Dead Stock"
LOW_STOCK = "Low Stock"
OVERSTOCK_RISK = "Overstock Risk"
HEALTHY = "Healthy"

# Group exception labels, in rule order (the position is the severity).
SLOW_MOVING = "Slow Moving"
UNDER_FORECAST = "Under Forecast"
OUTPERFORMING_FORECAST = "Outperforming Forecast"
EXCEPTION_SEVERITY: list[str] = [
    STOCKOUT,
    OVERSTOCK_RISK,
    SLOW_MOVING,
    UNDER_FORECAST,
    OUTPERFORMING_FORECAST,
]

# Sell-through tiers: lower bound (percent) and label, highest first.
TIER_BOUNDS: list[tuple[int, str]] = [
    (65, "High Performer"),
    (45, "On Track"),
    (25, "Monitor"),
]
TIER_FLOOR = "Underperforming"

# Longer labels used when rows (not scorecards) are bucketed by tier.
ROW_TIER_BOUNDS: list[tuple[int, str]] = [
    (65, "High Performer (65%+)"),
    (45, "On Track (45-64%)"),
    (25, "Monitor (25-44%)"),
]
ROW_TIER_FLOOR = "Underperforming (<25%)"

# Row status thresholds.
DEAD_STOCK_MIN_INVENTORY = 50  # unsold rows above this inventory are dead stock
LOW_STOCK_MAX_INVENTORY = 10  # inventory below this is low stock
OVERSTOCK_MAX_SELL_THROUGH = 25  # row sell-through below this is overstock risk

# Group exception thresholds.
EXC_OVERSTOCK_MAX_SELL_THROUGH = 20
EXC_OVERSTOCK_MIN_DAYS = 60
EXC_SLOW_MAX_SELL_THROUGH = 35
EXC_VARIANCE_BAND = 20

# Days of supply treats each row as one week of sales.
PERIOD_DAYS = 7
