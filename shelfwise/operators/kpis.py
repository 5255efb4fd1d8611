"""The three KPI views over the cleaned table.

Each view aggregates first and only then applies its window, so windows run
over already-aggregated rows (store x region x month, or category x region x
season x week): the heavy work is one hash aggregation with map-side partial
aggregation, and the window shuffle moves only the small aggregate.

Averages are taken on the decimal metrics and rounded before the final cast
to DOUBLE, so they are exact to the stated places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise import config
from shelfwise.functions.dates import month_start, week_start
from shelfwise.functions.labels import allocation_priority, exception_flag, performance_tier, status_count
from shelfwise.functions.metrics import growth_pct

STORE_KPI_KEYS = ["store_id", "region", "sales_month"]
EXCEPTION_KEYS = ["store_id", "region", "product_id", "category", "seasonality"]
TREND_KEYS = ["category", "region", "seasonality", "sales_week"]


def avg_round(c: str | Column, places: int) -> Column:
    """Mean of the non-NULL values rounded half-up to ``places``, as DOUBLE."""
    return F.round(F.avg(c), places).cast("double")


def _promo_sum(measure: str, flag: int) -> Column:
    return F.sum(F.when(F.col("is_promotion") == flag, F.col(measure)).otherwise(F.lit(0)))


def store_month_aggregates(clean: DataFrame) -> DataFrame:
    """Per (store_id, region, sales_month): every scorecard column except growth,
    plus the unrounded mean sell-through (``_mean_rate``) used for the tier.

    Products are counted apart from the measures.  Together, every product of a
    store-month would carry the sums behind all measures through the shuffle."""
    monthly = clean.withColumn("sales_month", month_start(F.col("sale_date")))
    products = (
        monthly.select(*[F.col(k).alias(f"_{k}") for k in STORE_KPI_KEYS], "product_id")
        .distinct()
        .groupBy(*[f"_{k}" for k in STORE_KPI_KEYS])
        .agg(F.count("product_id").alias("products_carried"))
    )
    measures = monthly.groupBy(*STORE_KPI_KEYS).agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum("units_sold").alias("total_units_sold"),
        F.sum("units_ordered").alias("total_units_ordered"),
        avg_round("inventory_level", 0).alias("avg_inventory"),
        avg_round("sell_through_rate", 2).alias("avg_sell_through_rate"),
        avg_round("days_of_supply", 1).alias("avg_days_of_supply"),
        avg_round("actual_vs_forecast_pct", 2).alias("avg_forecast_variance_pct"),
        status_count(F.col("inventory_status"), config.STOCKOUT).alias("stockout_count"),
        status_count(F.col("inventory_status"), config.OVERSTOCK_RISK).alias("overstock_count"),
        status_count(F.col("inventory_status"), config.DEAD_STOCK).alias("dead_stock_count"),
        _promo_sum("revenue", 1).alias("promo_revenue"),
        _promo_sum("revenue", 0).alias("non_promo_revenue"),
        F.avg("sell_through_rate").alias("_mean_rate"),
    )
    same = F.expr(" AND ".join(f"{k} <=> _{k}" for k in STORE_KPI_KEYS))
    return measures.join(products, same).drop(*[f"_{k}" for k in STORE_KPI_KEYS])


STORE_KPI_COLUMNS = [
    "store_id",
    "region",
    "sales_month",
    "products_carried",
    "total_revenue",
    "total_units_sold",
    "total_units_ordered",
    "avg_inventory",
    "avg_sell_through_rate",
    "avg_days_of_supply",
    "avg_forecast_variance_pct",
    "stockout_count",
    "overstock_count",
    "dead_stock_count",
    "promo_revenue",
    "non_promo_revenue",
    "mom_revenue_growth_pct",
    "performance_tier",
]


def store_growth_window(per_series: bool = False) -> Window:
    """Order of a store's scorecard rows for month-over-month growth.

    By default one series per store, ordered by month then region (nulls
    first), so a store reported under two regions in one month compares the
    second region with the first.  ``per_series`` gives each (store, region)
    its own series."""
    keys = ["store_id", "region"] if per_series else ["store_id"]
    order = [F.col("sales_month").asc_nulls_first()]
    if not per_series:
        order.append(F.col("region").asc_nulls_first())
    return Window.partitionBy(*keys).orderBy(*order)


def with_store_growth(agg: DataFrame, per_series: bool = False) -> DataFrame:
    """Add ``mom_revenue_growth_pct`` and ``performance_tier`` to store-month aggregates."""
    prev = F.lag("total_revenue").over(store_growth_window(per_series))
    return agg.withColumn("mom_revenue_growth_pct", growth_pct(F.col("total_revenue"), prev)).withColumn(
        "performance_tier", performance_tier(F.col("_mean_rate"))
    )


def store_kpi(clean: DataFrame, per_series: bool = False) -> DataFrame:
    """Monthly store scorecard: one row per (store_id, region, sales_month)."""
    return with_store_growth(store_month_aggregates(clean), per_series).select(*STORE_KPI_COLUMNS)


def store_growth_per_series(clean: DataFrame) -> DataFrame:
    """Month-over-month revenue growth per (store, region) series."""
    return store_kpi(clean, per_series=True).select(
        "store_id", "region", "sales_month", "total_revenue", "mom_revenue_growth_pct"
    )


def exception_aggregates(clean: DataFrame) -> DataFrame:
    """Per store-product group: rounded means, revenue and the unrounded means behind the flag."""
    return clean.groupBy(*EXCEPTION_KEYS).agg(
        avg_round("inventory_level", 0).alias("avg_inventory"),
        avg_round("units_sold", 1).alias("avg_units_sold"),
        avg_round("units_ordered", 1).alias("avg_units_ordered"),
        avg_round("demand_forecast", 1).alias("avg_demand_forecast"),
        avg_round("sell_through_rate", 2).alias("avg_sell_through"),
        avg_round("days_of_supply", 1).alias("avg_days_supply"),
        avg_round("actual_vs_forecast_pct", 2).alias("avg_forecast_variance"),
        avg_round("price", 2).alias("avg_price"),
        avg_round("competitor_price", 2).alias("avg_competitor_price"),
        F.sum("revenue").alias("total_revenue"),
        F.avg("inventory_level").alias("_mean_inventory"),
        F.avg("sell_through_rate").alias("_mean_rate"),
        F.avg("days_of_supply").alias("_mean_days"),
        F.avg("actual_vs_forecast_pct").alias("_mean_variance"),
        F.avg("demand_forecast").alias("_mean_forecast"),
    )


EXCEPTION_COLUMNS = EXCEPTION_KEYS + [
    "avg_inventory",
    "avg_units_sold",
    "avg_units_ordered",
    "avg_demand_forecast",
    "avg_sell_through",
    "avg_days_supply",
    "avg_forecast_variance",
    "avg_price",
    "avg_competitor_price",
    "total_revenue",
    "exception_flag",
    "allocation_priority_score",
]


def with_exception_scores(agg: DataFrame) -> DataFrame:
    """Add the exception flag and allocation priority score to group aggregates."""
    return agg.withColumn(
        "exception_flag",
        exception_flag(F.col("_mean_inventory"), F.col("_mean_rate"), F.col("_mean_days"), F.col("_mean_variance")),
    ).withColumn(
        "allocation_priority_score",
        allocation_priority(F.col("_mean_rate"), F.col("_mean_forecast"), F.col("total_revenue")),
    )


def inventory_exceptions(clean: DataFrame, keep_means: bool = False) -> DataFrame:
    """All-time store-product health: flag and priority per
    (store_id, region, product_id, category, seasonality), Healthy groups included.

    ``keep_means`` also returns the unrounded means (``_mean_rate`` ...) for
    reports that rank on them."""
    out = with_exception_scores(exception_aggregates(clean))
    if keep_means:
        return out
    return out.select(*EXCEPTION_COLUMNS)


TREND_COLUMNS = TREND_KEYS + [
    "weekly_revenue",
    "weekly_units_sold",
    "weekly_demand_forecast",
    "avg_sell_through",
    "avg_our_price",
    "avg_competitor_price",
    "avg_price_gap",
    "promo_units",
    "non_promo_units",
    "cumulative_revenue",
    "wow_revenue_growth_pct",
    "actual_vs_forecast_pct",
]


def category_trends(clean: DataFrame) -> DataFrame:
    """Weekly category scorecard per (category, region, seasonality, sales_week).

    Running revenue and week-over-week growth run per category across all its
    regions and seasons, ordered by week, region, season (nulls first)."""
    weekly = clean.groupBy(
        "category", "region", "seasonality", week_start(F.col("sale_date")).alias("sales_week")
    ).agg(
        F.sum("revenue").alias("weekly_revenue"),
        F.sum("units_sold").alias("weekly_units_sold"),
        F.sum("demand_forecast").alias("weekly_demand_forecast"),
        avg_round("sell_through_rate", 2).alias("avg_sell_through"),
        avg_round("price", 2).alias("avg_our_price"),
        avg_round("competitor_price", 2).alias("avg_competitor_price"),
        avg_round(F.col("price") - F.col("competitor_price"), 2).alias("avg_price_gap"),
        _promo_sum("units_sold", 1).alias("promo_units"),
        _promo_sum("units_sold", 0).alias("non_promo_units"),
    )
    w = _trend_window()
    fc = F.col("weekly_demand_forecast")
    return weekly.select(
        *TREND_KEYS,
        "weekly_revenue",
        "weekly_units_sold",
        "weekly_demand_forecast",
        "avg_sell_through",
        "avg_our_price",
        "avg_competitor_price",
        "avg_price_gap",
        "promo_units",
        "non_promo_units",
        F.sum("weekly_revenue").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(
            "cumulative_revenue"
        ),
        growth_pct(F.col("weekly_revenue"), F.lag("weekly_revenue").over(w)).alias("wow_revenue_growth_pct"),
        F.round((F.col("weekly_units_sold") - fc) / F.nullif(fc, F.lit(0)) * F.lit(100), 2)
        .cast("double")
        .alias("actual_vs_forecast_pct"),
    )


# ---------------------------------------------------------------- reusable group measures


def status_counts(clean: DataFrame, by: list[str]) -> DataFrame:
    """Per ``by`` group: rows with status Stockout, Overstock Risk and Dead Stock.

    Low Stock is not counted, as in the scorecard."""
    s = F.col("inventory_status")
    return clean.groupBy(*by).agg(
        status_count(s, config.STOCKOUT).alias("stockout_count"),
        status_count(s, config.OVERSTOCK_RISK).alias("overstock_count"),
        status_count(s, config.DEAD_STOCK).alias("dead_stock_count"),
    )


def promo_split(clean: DataFrame, by: list[str], measure: str = "revenue") -> DataFrame:
    """Per ``by`` group: ``measure`` summed separately for promotion flag 1 and 0.

    Rows whose flag is NULL or anything else fall in neither sum."""
    return clean.groupBy(*by).agg(
        _promo_sum(measure, 1).alias(f"promo_{measure}"),
        _promo_sum(measure, 0).alias(f"non_promo_{measure}"),
    )


def competitive_pricing(clean: DataFrame, by: list[str]) -> DataFrame:
    """Per ``by`` group: mean own price, competitor price and per-row gap, 2 places (cents kept)."""
    return clean.groupBy(*by).agg(
        avg_round("price", 2).alias("avg_our_price"),
        avg_round("competitor_price", 2).alias("avg_competitor_price"),
        avg_round(F.col("price") - F.col("competitor_price"), 2).alias("avg_price_gap"),
    )


def group_forecast_variance(clean: DataFrame, by: list[str]) -> DataFrame:
    """Per ``by`` group: (sum sold - sum forecast) / sum forecast x 100, 2 places; NULL
    when the forecast sum is 0 or NULL (a NULL forecast drops out of its sum only)."""
    agg = clean.groupBy(*by).agg(
        F.sum("units_sold").alias("units_sold"), F.sum("demand_forecast").alias("demand_forecast")
    )
    fc = F.col("demand_forecast")
    return agg.withColumn(
        "forecast_variance_pct",
        F.round((F.col("units_sold") - fc) / F.nullif(fc, F.lit(0)) * F.lit(100), 2).cast("double"),
    )


def _trend_window() -> Window:
    return Window.partitionBy("category").orderBy(
        F.col("sales_week").asc_nulls_first(),
        F.col("region").asc_nulls_first(),
        F.col("seasonality").asc_nulls_first(),
    )


def with_cumulative_revenue(weekly: DataFrame) -> DataFrame:
    """Running ``weekly_revenue`` per category over its weekly rows, never reset."""
    frame = _trend_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return weekly.withColumn("cumulative_revenue", F.sum("weekly_revenue").over(frame))


def with_wow_growth(weekly: DataFrame) -> DataFrame:
    """Week-over-week revenue growth per category against the previous weekly row."""
    prev = F.lag("weekly_revenue").over(_trend_window())
    return weekly.withColumn("wow_revenue_growth_pct", growth_pct(F.col("weekly_revenue"), prev))
