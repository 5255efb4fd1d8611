"""Data-quality checks and inspection queries over the raw feed, the cleaned
table and the KPI views.

Means of values that the views already rounded are taken on the exact
decimal value (a DOUBLE with 1 or 2 places is cast back to its DECIMAL
first), so a mean is never perturbed by binary floating point.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.labels import row_tier
from shelfwise.operators.cleaning import keep_predicate


def dec_mean(c: str | Column, scale: int) -> Column:
    """Mean of a column holding values with at most ``scale`` decimals, computed exactly."""
    col = F.col(c) if isinstance(c, str) else c
    return F.avg(col.cast(T.DecimalType(28, scale)))


def unrounded_mean(c: str, scale: int) -> Column:
    """Mean as a double: the exact sum of values with at most ``scale`` decimals, divided once."""
    return F.sum(F.col(c).cast(T.DecimalType(28, scale))).cast("double") / F.count(c)


def ranking_mean(c: str, scale: int) -> Column:
    """Mean in units of the last decimal, held at 20 places, so that close means keep their order."""
    units = F.sum(F.col(c).cast(T.DecimalType(28, scale)) * F.lit(10**scale)).cast(T.DecimalType(18, 0))
    return units / F.count(c).cast(T.DecimalType(19, 0))


def raw_row_count(feed: DataFrame) -> DataFrame:
    """Rows loaded, repeats included."""
    return feed.agg(F.count(F.lit(1)).alias("total_rows_loaded"))


def _null_count(c: str) -> Column:
    return F.sum(F.when(F.col(c).isNull(), F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def raw_profile(feed: DataFrame) -> DataFrame:
    """One-row profile of the raw feed as stored: counts, distinct IDs and
    dimensions, date range, NULL counts and value ranges.  One scan."""
    return feed.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("Store_ID").alias("unique_stores"),
        F.count_distinct("Product_ID").alias("unique_products"),
        F.count_distinct("Category").alias("unique_categories"),
        F.count_distinct("Region").alias("unique_regions"),
        F.min("Date").alias("earliest_date"),
        F.max("Date").alias("latest_date"),
        _null_count("Units_Sold").alias("null_units_sold"),
        _null_count("Inventory_Level").alias("null_inventory"),
        _null_count("Price").alias("null_price"),
        _null_count("Demand_Forecast").alias("null_forecast"),
        F.min(F.col("Units_Sold").cast("int")).alias("min_units_sold"),
        F.max(F.col("Units_Sold").cast("int")).alias("max_units_sold"),
        F.avg(F.col("Units_Sold").cast("double")).alias("avg_units_sold"),
        F.min(F.col("Inventory_Level").cast("int")).alias("min_inventory"),
        F.max(F.col("Inventory_Level").cast("int")).alias("max_inventory"),
        F.min(F.col("Price").cast("double")).alias("min_price"),
        F.max(F.col("Price").cast("double")).alias("max_price"),
    )


def region_breakdown(feed: DataFrame) -> DataFrame:
    """Per raw Region spelling: distinct stores, distinct categories and rows, largest first."""
    return (
        feed.groupBy("Region")
        .agg(
            F.count_distinct("Store_ID").alias("stores_in_region"),
            F.count_distinct("Category").alias("categories"),
            F.count(F.lit(1)).alias("total_records"),
        )
        .orderBy(F.col("total_records").desc())
    )


def share_of_total(count: Column, places: int = 1) -> Column:
    """``count`` as a percent of its column total over all rows, rounded half-up.

    Runs as a window over already-aggregated rows."""
    total = F.sum(count).over(Window.partitionBy())
    return F.round(count * F.lit(Decimal("100.0")) / total, places).cast("double")


def status_distribution(clean: DataFrame) -> DataFrame:
    """Cleaned rows per inventory status with each status's share of all rows."""
    return (
        clean.groupBy("inventory_status")
        .agg(F.count(F.lit(1)).alias("record_count"))
        .withColumn("pct_of_total", share_of_total(F.col("record_count")))
        .orderBy(F.col("record_count").desc())
    )


def tier_distribution(clean: DataFrame) -> DataFrame:
    """Cleaned rows per sell-through tier with the tier's mean sell-through (1 place)."""
    return (
        clean.groupBy(row_tier(F.col("sell_through_rate")).alias("performance_tier"))
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.round(F.avg("sell_through_rate"), 1).cast("double").alias("avg_sell_through"),
        )
        .orderBy(F.col("avg_sell_through").desc())
    )


def layer_row_counts(feed: DataFrame) -> DataFrame:
    """Rows in the raw layer beside rows surviving cleaning, in one scan of the feed."""
    counts = feed.agg(
        F.count(F.lit(1)).alias("bronze"),
        F.count_if(F.coalesce(keep_predicate(), F.lit(False))).alias("silver"),
    )
    return counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("bronze").alias("layer"), F.col("bronze").alias("row_count")),
                F.struct(F.lit("silver").alias("layer"), F.col("silver").alias("row_count")),
            )
        ).alias("r")
    ).select("r.layer", "r.row_count")


PREVIEW_COLUMNS = [
    "store_id",
    "product_id",
    "units_sold",
    "inventory_level",
    "price",
    "discount",
    "revenue",
    "sell_through_rate",
    "days_of_supply",
    "actual_vs_forecast_pct",
    "inventory_status",
]


def metric_preview(clean: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` cleaned rows with their inputs and metrics, for a visual check."""
    return clean.select(*PREVIEW_COLUMNS).limit(n)


def metric_audit(clean: DataFrame) -> DataFrame:
    """For every cleaned row with sales, recompute revenue, sell-through and
    days of supply from the cleaned columns (cents kept) beside the stored metrics.

    ``manual_revenue_check`` treats the discount as a fraction, as the original
    audit was written (so it is far off for whole-percent discounts);
    ``manual_revenue_check_pct`` is the corrected whole-percent check."""
    dec0 = T.DecimalType(10, 0)
    sold = F.col("units_sold").cast(dec0)
    inv = F.col("inventory_level").cast(dec0)
    price = F.col("price")
    disc = F.col("discount").cast(dec0)
    return clean.where(F.col("units_sold") > 0).select(
        "store_id",
        "product_id",
        "units_sold",
        "price",
        "discount",
        "inventory_level",
        "demand_forecast",
        "revenue",
        "sell_through_rate",
        "days_of_supply",
        "actual_vs_forecast_pct",
        F.round(sold * price * (F.lit(1) - disc), 2).cast("double").alias("manual_revenue_check"),
        F.round(sold * price * (F.lit(1) - disc / F.lit(100)), 2).cast("double").alias("manual_revenue_check_pct"),
        F.round(sold / F.nullif(sold + inv, F.lit(0)) * F.lit(100), 2).cast("double").alias("manual_str_check"),
        F.round(inv / F.nullif(sold, F.lit(0)) * F.lit(7), 1).cast("double").alias("manual_dos_check"),
    )


def store_kpi_summary(kpi: DataFrame) -> DataFrame:
    """One-row summary of the store scorecard."""
    return kpi.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("store_id").alias("unique_stores"),
        F.count_distinct("sales_month").alias("months_covered"),
        F.min("total_revenue").alias("min_store_revenue"),
        F.max("total_revenue").alias("max_store_revenue"),
        unrounded_mean("avg_sell_through_rate", 2).alias("overall_avg_sell_through"),
    )


def exception_distribution(exc: DataFrame) -> DataFrame:
    """Exception groups per flag with their mean priority score (1 place), largest first."""
    return (
        exc.groupBy("exception_flag")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.round(dec_mean("allocation_priority_score", 1), 1).cast("double").alias("avg_priority_score"),
        )
        .orderBy(F.col("count").desc())
    )


def category_summary(trend: DataFrame) -> DataFrame:
    """Per category: trend rows (region and season counted separately), total
    revenue and the unrounded mean weekly growth; highest revenue first."""
    return (
        trend.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("weeks_of_data"),
            F.sum("weekly_revenue").alias("total_revenue"),
            unrounded_mean("wow_revenue_growth_pct", 2).alias("avg_wow_growth"),
        )
        .orderBy(F.col("total_revenue").desc())
    )


# Reference SQL (DuckDB dialect) over the raw feed registered as ``inventory_feed``.

RAW_ROW_COUNT_SQL = "SELECT count(*) AS total_rows_loaded FROM inventory_feed"

RAW_PROFILE_SQL = """
SELECT
  count(*) AS total_records,
  count(DISTINCT Store_ID) AS unique_stores,
  count(DISTINCT Product_ID) AS unique_products,
  count(DISTINCT Category) AS unique_categories,
  count(DISTINCT Region) AS unique_regions,
  min(Date) AS earliest_date,
  max(Date) AS latest_date,
  CAST(count(*) - count(Units_Sold) AS BIGINT) AS null_units_sold,
  CAST(count(*) - count(Inventory_Level) AS BIGINT) AS null_inventory,
  CAST(count(*) - count(Price) AS BIGINT) AS null_price,
  CAST(count(*) - count(Demand_Forecast) AS BIGINT) AS null_forecast,
  min(Units_Sold) AS min_units_sold,
  max(Units_Sold) AS max_units_sold,
  avg(CAST(Units_Sold AS DOUBLE)) AS avg_units_sold,
  min(Inventory_Level) AS min_inventory,
  max(Inventory_Level) AS max_inventory,
  min(Price) AS min_price,
  max(Price) AS max_price
FROM inventory_feed
"""

REGION_BREAKDOWN_SQL = """
SELECT Region,
       count(DISTINCT Store_ID) AS stores_in_region,
       count(DISTINCT Category) AS categories,
       count(*) AS total_records
FROM inventory_feed
GROUP BY Region
ORDER BY total_records DESC
"""

# A price rounds (half away from zero) above zero exactly when it is at least 0.50.
LAYER_ROW_COUNTS_SQL = """
SELECT 'bronze' AS layer, count(*) AS row_count FROM inventory_feed
UNION ALL
SELECT 'silver' AS layer, count(*) AS row_count FROM inventory_feed
WHERE Units_Sold IS NOT NULL AND Inventory_Level IS NOT NULL AND Date IS NOT NULL AND Price >= 0.5
"""

# Row status in integers: for rows that reach the sell-through rule (inventory >= 10,
# so sold + inventory > 0), the rounded rate is below 25 exactly when
# sold / (sold + inventory) < 0.2499499999995, i.e. sold * 10^13 < 2499499999995 * (sold + inventory).
# The share is count * 100 / total rounded half away from zero to 1 place.
STATUS_DISTRIBUTION_SQL = """
WITH clean AS (
  SELECT CAST(Units_Sold AS HUGEINT) AS s, CAST(Inventory_Level AS HUGEINT) AS i
  FROM inventory_feed
  WHERE Units_Sold IS NOT NULL AND Inventory_Level IS NOT NULL AND Date IS NOT NULL AND Price >= 0.5
), status AS (
  SELECT CASE WHEN i = 0 THEN 'Stockout'
              WHEN s = 0 AND i > 50 THEN 'Dead Stock'
              WHEN i < 10 THEN 'Low Stock'
              WHEN s * 10000000000000 < 2499499999995 * (s + i) THEN 'Overstock Risk'
              ELSE 'Healthy' END AS inventory_status
  FROM clean
), counts AS (
  SELECT inventory_status, count(*) AS record_count FROM status GROUP BY inventory_status
)
SELECT inventory_status, record_count,
       CAST((2 * record_count * 1000 + sum(record_count) OVER ()) // (2 * sum(record_count) OVER ()) AS DOUBLE) / 10
         AS pct_of_total
FROM counts
ORDER BY record_count DESC
"""
