"""Cleaning the raw feed into the metric-bearing ("silver") table.

The cleaning step is one narrow transformation (filter + projection, no
shuffle), so it streams through whole-stage codegen at scan speed and can be
fused into any downstream aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise import config
from shelfwise.functions import metrics as m
from shelfwise.functions.text import title_case, trim_spaces

CLEAN_COLUMNS = [
    "sale_date",
    "store_id",
    "product_id",
    "category",
    "region",
    "inventory_level",
    "units_sold",
    "units_ordered",
    "demand_forecast",
    "price",
    "discount",
    "weather_condition",
    "is_promotion",
    "competitor_price",
    "seasonality",
    "revenue",
    "sell_through_rate",
    "days_of_supply",
    "actual_vs_forecast_pct",
    "price_vs_competitor",
    "inventory_status",
]

CENTS_METRIC_TYPES = {
    "revenue": T.DecimalType(38, 2),
    "sell_through_rate": T.DecimalType(17, 2),
    "days_of_supply": T.DecimalType(14, 1),
    "actual_vs_forecast_pct": T.DecimalType(18, 2),
    "price_vs_competitor": T.DecimalType(11, 2),
}

# Rejection reasons, in the order the quality rules are checked.
REJECT_NULL_DATE = "null date"
REJECT_NULL_SOLD = "null units sold"
REJECT_NULL_INVENTORY = "null inventory"
REJECT_NULL_PRICE = "null price"
REJECT_PRICE = "price rounds to zero or below"


def keep_predicate(cents: bool = False) -> Column:
    """True for feed rows the cleaning keeps: date, units sold and inventory
    present, and a price that rounds (to whole units, or cents) above zero."""
    return (
        F.col("Units_Sold").isNotNull()
        & F.col("Inventory_Level").isNotNull()
        & F.col("Date").isNotNull()
        & (m.whole(F.col("Price"), cents) > 0)
    )


def _cents_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` with its quotient held at ``places`` decimals, for the
    cents-keeping variant (whole-number operands hold it there by themselves)."""
    return F.round(num / den, places)


def clean_inventory(
    feed: DataFrame, cents: bool = False, period_days: int = config.PERIOD_DAYS, carry: Sequence[str] = ()
) -> DataFrame:
    """Clean the feed and add the six row metrics.

    Keeps rows passing ``keep_predicate``; repeats stay.  IDs, weather and
    season are space-trimmed; category and region are trimmed and
    title-cased; forecast and prices become ``DECIMAL(10,2)``.  Metrics use
    the raw values rounded to whole numbers (to cents with ``cents=True``).
    ``carry`` names feed columns to keep as they are behind the cleaned ones.

    The work is staged: operands are rounded once, metrics are computed from
    those, and the status reads the finished sell-through, so each generated
    expression stays small and nothing is evaluated twice."""
    return add_metrics(standardise(feed, cents, carry), cents, period_days, carry)


def standardise(feed: DataFrame, cents: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """The filter and column standardisation of the cleaning, plus the rounded
    metric operands (``_sold``, ``_inv``, ``_price``, ``_disc``, ``_fc``, ``_comp``)."""
    dec2 = T.DecimalType(10, 2)
    return feed.where(keep_predicate(cents)).select(
        F.col("Date").cast("date").alias("sale_date"),
        trim_spaces(F.col("Store_ID")).alias("store_id"),
        trim_spaces(F.col("Product_ID")).alias("product_id"),
        title_case(F.col("Category")).alias("category"),
        title_case(F.col("Region")).alias("region"),
        F.col("Inventory_Level").cast("int").alias("inventory_level"),
        F.col("Units_Sold").cast("int").alias("units_sold"),
        F.col("Units_Ordered").cast("int").alias("units_ordered"),
        F.col("Demand_Forecast").cast(dec2).alias("demand_forecast"),
        F.col("Price").cast(dec2).alias("price"),
        F.col("Discount").cast("int").alias("discount"),
        trim_spaces(F.col("Weather_Condition")).alias("weather_condition"),
        F.col("Holiday_Promotion").cast("int").alias("is_promotion"),
        F.col("Competitor_Pricing").cast(dec2).alias("competitor_price"),
        trim_spaces(F.col("Seasonality")).alias("seasonality"),
        # Rounded operands of the metrics (whole units, or cents).
        m.whole(F.col("Units_Sold")).alias("_sold"),
        m.whole(F.col("Inventory_Level")).alias("_inv"),
        m.whole(F.col("Price"), cents).alias("_price"),
        m.whole(F.col("Discount"), cents).alias("_disc"),
        m.whole(F.col("Demand_Forecast"), cents).alias("_fc"),
        m.whole(F.col("Competitor_Pricing"), cents).alias("_comp"),
        *carry,
    )


def add_metrics(
    standardised: DataFrame, cents: bool = False, period_days: int = config.PERIOD_DAYS, carry: Sequence[str] = ()
) -> DataFrame:
    """Add the six row metrics to the output of ``standardise``.

    Decimal division holds each quotient at 12 places (sell-through) or 11 before it is scaled and
    rounded half-up, so results are exact and reproducible."""
    sold, inv = F.col("_sold"), F.col("_inv")
    price, disc, fc, comp = F.col("_price"), F.col("_disc"), F.col("_fc"), F.col("_comp")
    # Units are whole numbers, so their whole-number operands are exact in both
    # variants and hold the quotient scales at 12 (sell-through) and 11 places.
    rate = F.round(sold / F.nullif(sold + inv, F.lit(0)) * F.lit(100), 2)
    dos = F.when(F.col("units_sold") == 0, F.lit(None)).otherwise(F.round(inv / sold * F.lit(period_days), 1))
    if not cents:
        var = F.round((sold - fc) / F.nullif(fc, F.lit(0)) * F.lit(100), 2)
    else:
        fc_cents = (fc * F.lit(100)).cast(T.DecimalType(12, 0))
        sold_cents = (sold * F.lit(100)).cast(T.DecimalType(12, 0))
        var = F.round(_cents_ratio(sold_cents - fc_cents, F.nullif(fc_cents, F.lit(0)), 11) * F.lit(100), 2)
    base = [c for c in CLEAN_COLUMNS[:15]]
    metrics = standardised.select(
        *base,
        F.round(sold * price * (F.lit(1) - disc / F.lit(100)), 2).alias("revenue"),
        rate.alias("sell_through_rate"),
        dos.alias("days_of_supply"),
        var.alias("actual_vs_forecast_pct"),
        F.round(price - comp, 2).alias("price_vs_competitor"),
        *carry,
    )
    out = metrics.select(
        *base,
        "revenue",
        "sell_through_rate",
        "days_of_supply",
        "actual_vs_forecast_pct",
        "price_vs_competitor",
        m.inventory_status(F.col("units_sold"), F.col("inventory_level"), F.col("sell_through_rate")).alias(
            "inventory_status"
        ),
        *carry,
    )
    if cents:
        # Pin the metric types of the cents variant to those of the whole-unit
        # table, widened where cents need it (revenue and the price gap).
        out = out.select(
            *[
                F.col(c).cast(CENTS_METRIC_TYPES[c]).alias(c) if c in CENTS_METRIC_TYPES else F.col(c)
                for c in CLEAN_COLUMNS
            ],
            *carry,
        )
    return out


def reject_reason() -> Column:
    """First cleaning rule a feed row breaks; NULL for rows that are kept."""
    return (
        F.when(F.col("Date").isNull(), F.lit(REJECT_NULL_DATE))
        .when(F.col("Units_Sold").isNull(), F.lit(REJECT_NULL_SOLD))
        .when(F.col("Inventory_Level").isNull(), F.lit(REJECT_NULL_INVENTORY))
        .when(F.col("Price").isNull(), F.lit(REJECT_NULL_PRICE))
        .when(m.whole(F.col("Price")) <= 0, F.lit(REJECT_PRICE))
    )


def clean_rejects(feed: DataFrame) -> DataFrame:
    """Feed rows the cleaning drops, all columns kept, with the first rule broken."""
    return feed.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull())


def dimension_spelling_audit(feed: DataFrame) -> DataFrame:
    """How each raw Category and Region spelling maps to its cleaned value.

    One scan: each row is unpivoted into its two (dimension, raw value)
    pairs and counted in a single map-side-combined aggregation."""
    pairs = feed.select(
        F.explode(
            F.array(
                F.struct(F.lit("category").alias("dimension"), F.col("Category").alias("raw_value")),
                F.struct(F.lit("region").alias("dimension"), F.col("Region").alias("raw_value")),
            )
        ).alias("p")
    ).select("p.dimension", "p.raw_value")
    return (
        pairs.groupBy("dimension", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("dimension", "raw_value", title_case(F.col("raw_value")).alias("clean_value"), "rows")
    )


# Reference SQL (DuckDB dialect) for the rejected rows, over ``inventory_feed``.
CLEAN_REJECTS_SQL = """
SELECT *,
  CASE WHEN Date IS NULL THEN 'null date'
       WHEN Units_Sold IS NULL THEN 'null units sold'
       WHEN Inventory_Level IS NULL THEN 'null inventory'
       WHEN Price IS NULL THEN 'null price'
       ELSE 'price rounds to zero or below' END AS reason
FROM inventory_feed
WHERE Date IS NULL OR Units_Sold IS NULL OR Inventory_Level IS NULL OR Price IS NULL OR Price < 0.5
"""


# Title-casing as the cleaning does it (trim spaces, lower-case, then upper-case
# the first letter of each space-separated word), written for DuckDB.
def title_case_sql(column: str) -> str:
    """DuckDB expression title-casing ``column`` the way ``title_case`` does."""
    return (
        f"array_to_string(list_transform(string_split(lower(trim({column}, ' ')), ' '), "
        f"lambda w: upper(w[1:1]) || w[2:]), ' ')"
    )


DIMENSION_SPELLING_AUDIT_SQL = f"""
SELECT dimension, raw_value, {title_case_sql('raw_value')} AS clean_value, count(*) AS rows
FROM (
  SELECT 'category' AS dimension, Category AS raw_value FROM inventory_feed
  UNION ALL
  SELECT 'region' AS dimension, Region AS raw_value FROM inventory_feed
)
GROUP BY dimension, raw_value
"""

# Rows kept by the cleaning: a price rounds above zero exactly when it is at least 0.50.
CLEAN_FILTER_SQL = "Units_Sold IS NOT NULL AND Inventory_Level IS NOT NULL AND Date IS NOT NULL AND Price >= 0.5"
