"""Planner reports over the KPI views: top-k lists, dashboard measures,
dashboard page data and the standing planner questions.

Top-k lists use ``orderBy(...).limit(n)``, which Spark runs as a per-partition
top-k merged on the driver (no global sort).  "Latest" periods are the
greatest period present in the data, never the wall clock; they are read as
one scalar first so the period filter becomes a literal that Parquet scans
can use to skip data.  Percent changes are computed on decimals with enough
scale that rounding the result half-up to 2 places is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise import config
from shelfwise.functions.dates import month_start, week_start
from shelfwise.functions.labels import severity
from shelfwise.operators.cleaning import CLEAN_FILTER_SQL, title_case_sql
from shelfwise.operators.kpis import EXCEPTION_KEYS, STORE_KPI_COLUMNS, inventory_exceptions
from shelfwise.operators.quality import dec_mean, ranking_mean
from shelfwise.operators.ranks import with_rank
from shelfwise.sources.tables import checkpoint_root

_EXACT = T.DecimalType(24, 2)


def pct_change(current: Column, previous: Column, places: int = 2) -> Column:
    """(current - previous) / previous x 100, rounded half-up; NULL if previous is NULL or 0."""
    cur, prev = current.cast(_EXACT), previous.cast(_EXACT)
    return F.round((cur - prev) / F.nullif(prev, F.lit(0)) * F.lit(100), places).cast("double")


def pct_of(part: Column, whole: Column, places: int = 2) -> Column:
    """part x 100 / whole, rounded half-up; NULL if whole is NULL or 0."""
    return F.round(part.cast(_EXACT) * F.lit(100) / F.nullif(whole.cast(_EXACT), F.lit(0)), places).cast("double")


def latest_value(df: DataFrame, column: str | Column):
    """Greatest value of one column: a single scalar, read with one aggregate."""
    col = F.col(column) if isinstance(column, str) else column
    return df.agg(F.max(col).alias("v")).first()["v"]


# ---------------------------------------------------------------- top-k lists


def top_store_months(kpi: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-revenue store-months with their whole scorecard row."""
    return kpi.orderBy(
        F.col("total_revenue").desc_nulls_last(),
        F.col("store_id").asc_nulls_first(),
        F.col("region").asc_nulls_first(),
        F.col("sales_month").asc_nulls_first(),
    ).limit(n).select(*STORE_KPI_COLUMNS)


def top_exceptions(exc: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` most urgent non-Healthy exceptions by allocation priority."""
    return (
        exc.where(F.col("exception_flag") != config.HEALTHY)
        .orderBy(
            F.col("allocation_priority_score").desc_nulls_last(),
            *[F.col(k).asc_nulls_first() for k in EXCEPTION_KEYS],
        )
        .limit(n)
        .select("store_id", "category", "exception_flag", "avg_sell_through", "avg_days_supply", "allocation_priority_score")
    )


def top_category_growth(trend: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` category-weeks with the strongest week-over-week growth."""
    return (
        trend.where(F.col("wow_revenue_growth_pct").isNotNull())
        .orderBy(
            F.col("wow_revenue_growth_pct").desc(),
            *[F.col(k).asc_nulls_first() for k in ("category", "region", "seasonality", "sales_week")],
        )
        .limit(n)
        .select("category", "sales_week", "weekly_revenue", "wow_revenue_growth_pct", "actual_vs_forecast_pct")
    )


# ---------------------------------------------------------------- measures


def stores_need_attention(
    kpi: DataFrame, ok_tiers: Sequence[str] = (config.HEALTHY,), by: Sequence[str] = ()
) -> DataFrame:
    """Per ``by`` group, by default over all: distinct stores with any month whose tier is outside ``ok_tiers``.

    The default accepts only a tier named Healthy, which no scorecard tier is
    called, so every store counts; pass e.g. ``("High Performer", "On Track")``."""
    flagged = F.when(~F.col("performance_tier").isin(*ok_tiers), F.col("store_id"))
    return kpi.groupBy(*by).agg(F.count_distinct(flagged).alias("stores_need_attention"))


def weighted_sell_through(clean: DataFrame, by: Sequence[str] = ("region", "sales_month")) -> DataFrame:
    """Volume-weighted sell-through per ``by`` group: sums, not row ratios."""
    agg = clean.withColumn("sales_month", month_start(F.col("sale_date"))).groupBy(*by).agg(
        F.sum("units_sold").alias("units_sold_total"),
        F.sum("inventory_level").alias("inventory_total"),
    )
    den = F.col("units_sold_total") + F.col("inventory_total")
    return agg.withColumn(
        "sell_through_rate",
        F.col("units_sold_total").cast("double") / F.nullif(den, F.lit(0)).cast("double") * F.lit(100.0),
    )


def flag_count(exc: DataFrame, flag: str, name: str, by: Sequence[str] = ("region",)) -> DataFrame:
    """Per ``by`` group: how many exception rows carry ``flag`` (0 when none)."""
    return exc.groupBy(*by).agg(F.count_if(F.col("exception_flag") == flag).alias(name))


def overstock_count(exc: DataFrame, by: Sequence[str] = ("region",)) -> DataFrame:
    return flag_count(exc, config.OVERSTOCK_RISK, "overstock_count", by)


def slow_mover_count(exc: DataFrame, by: Sequence[str] = ("region",)) -> DataFrame:
    return flag_count(exc, config.SLOW_MOVING, "slow_mover_count", by)


def stockout_count(exc: DataFrame, by: Sequence[str] = ("region",)) -> DataFrame:
    return flag_count(exc, config.STOCKOUT, "stockout_count", by)


# ---------------------------------------------------------------- dashboard data


def executive_summary(kpi: DataFrame) -> DataFrame:
    """One-line business summary over all store-months."""
    return kpi.agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("total_units_sold").alias("total_units_sold"),
        F.count_distinct("store_id").alias("stores"),
        F.sum("stockout_count").alias("stockouts"),
        F.sum("overstock_count").alias("overstocks"),
        F.sum("dead_stock_count").alias("dead_stock"),
        F.round(dec_mean("avg_sell_through_rate", 2), 2).cast("double").alias("avg_sell_through_rate"),
        F.round(dec_mean("avg_forecast_variance_pct", 2), 2).cast("double").alias("avg_forecast_variance_pct"),
    )


def store_ranking(kpi: DataFrame, n: int = 5) -> DataFrame:
    """Top and bottom ``n`` stores by revenue over all months (NULL revenue ranks lowest)."""
    per_store = (
        kpi.where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.sum("total_revenue").alias("store_revenue"))
    )
    top_order = [F.col("store_revenue").desc_nulls_last(), F.col("store_id").asc()]
    bottom_order = [F.col("store_revenue").asc_nulls_first(), F.col("store_id").asc()]

    def ranked(order: list[Column], group: str) -> DataFrame:
        return (
            per_store.orderBy(*order)
            .limit(n)
            .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select(F.lit(group).alias("rank_group"), F.col("rank").cast("int"), "store_id", "store_revenue")
        )

    return ranked(top_order, "top").unionByName(ranked(bottom_order, "bottom"))


def allocation_action_list(exc: DataFrame) -> DataFrame:
    """Every non-Healthy store-product with its flag, severity (rule order) and score."""
    return exc.where(F.col("exception_flag") != config.HEALTHY).select(
        *EXCEPTION_KEYS,
        "exception_flag",
        severity(F.col("exception_flag")).cast("int").alias("severity"),
        "allocation_priority_score",
    )


def category_momentum(trend: DataFrame) -> DataFrame:
    """Each category-week labelled growing, declining or flat against the
    category's previous week with data (gaps are not filled)."""
    weekly = trend.groupBy("category", "sales_week").agg(F.sum("weekly_revenue").alias("weekly_revenue"))
    w = Window.partitionBy("category").orderBy(F.col("sales_week").asc_nulls_first())
    g = pct_change(F.col("weekly_revenue"), F.lag("weekly_revenue").over(w))
    return weekly.withColumn("growth_pct", g).withColumn(
        "momentum",
        F.when(F.col("growth_pct") > 0, F.lit("growing"))
        .when(F.col("growth_pct") < 0, F.lit("declining"))
        .when(F.col("growth_pct") == 0, F.lit("flat")),
    )


def declining_stores(kpi: DataFrame, trend: DataFrame) -> DataFrame:
    """Stores whose revenue fell in the latest month, one row per region the
    store reports that month, beside that region's own month-over-month change."""
    latest = latest_value(kpi, "sales_month")
    store_month = (
        kpi.where(F.col("store_id").isNotNull())
        .groupBy("store_id", "sales_month")
        .agg(F.sum("total_revenue").alias("store_revenue"))
    )
    sw = Window.partitionBy("store_id").orderBy("sales_month")
    falling = (
        store_month.withColumn("previous_store_revenue", F.lag("store_revenue").over(sw))
        .where((F.col("sales_month") == F.lit(latest)) & (F.col("store_revenue") < F.col("previous_store_revenue")))
        .select(
            "store_id",
            F.col("sales_month").alias("latest_month"),
            "store_revenue",
            "previous_store_revenue",
            pct_change(F.col("store_revenue"), F.col("previous_store_revenue")).alias("store_change_pct"),
        )
    )
    region_month = trend.groupBy("region", month_start(F.col("sales_week")).alias("sales_month")).agg(
        F.sum("weekly_revenue").alias("region_revenue")
    )
    rw = Window.partitionBy("region").orderBy("sales_month")
    region_change = (
        region_month.withColumn("prev", F.lag("region_revenue").over(rw))
        .where(F.col("sales_month") == F.lit(latest))
        .select(F.col("region").alias("r_region"), pct_change(F.col("region_revenue"), F.col("prev")).alias("region_change_pct"))
    )
    store_regions = (
        kpi.where(F.col("sales_month") == F.lit(latest)).select("store_id", "region").distinct()
    )
    return (
        falling.join(store_regions, "store_id")
        .join(region_change, F.col("region").eqNullSafe(F.col("r_region")), "left")
        .select(
            "store_id",
            "region",
            "latest_month",
            "store_revenue",
            "previous_store_revenue",
            "store_change_pct",
            "region_change_pct",
        )
    )


def revenue_by_region(kpi: DataFrame) -> DataFrame:
    """Revenue and share of the total per region (treemap data)."""
    per_region = kpi.groupBy("region").agg(F.sum("total_revenue").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    return per_region.withColumn("share_pct", pct_of(F.col("revenue"), total))


def revenue_vs_sell_through(kpi: DataFrame) -> DataFrame:
    """Per store: revenue, mean sell-through and mean inventory (scatter data)."""
    return kpi.groupBy("store_id").agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.round(dec_mean("avg_sell_through_rate", 2), 2).cast("double").alias("avg_sell_through"),
        F.round(dec_mean("avg_inventory", 0), 0).cast("double").alias("avg_inventory"),
    )


def _store_priority(exc: DataFrame) -> DataFrame:
    return (
        exc.where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("groups"),
            dec_mean("allocation_priority_score", 1).alias("_mean_score"),
            ranking_mean("allocation_priority_score", 1).alias("_order_score"),
        )
    )


def _priority_order() -> list[Column]:
    return [F.col("_order_score").desc_nulls_last(), F.col("store_id").asc()]


def _priority_out(df: DataFrame) -> DataFrame:
    return df.select(
        "store_id",
        "groups",
        F.round("_mean_score", 2).cast("double").alias("avg_priority_score"),
        F.col("rank").cast("int"),
    )


def store_allocation_ranking(exc: DataFrame) -> DataFrame:
    """Every store ranked by mean allocation priority (1 = highest), gap-free."""
    return _priority_out(with_rank(_store_priority(exc), *_priority_order()))


def top_priority_stores(exc: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stores with the highest mean allocation priority, ranks 1..n."""
    top = _store_priority(exc).orderBy(*_priority_order()).limit(n)
    return _priority_out(top.withColumn("rank", F.row_number().over(Window.orderBy(*_priority_order()))))


def category_week_heatmap(clean: DataFrame) -> DataFrame:
    """Mean sell-through per (sales_week, category) cell; empty cells are absent."""
    return clean.groupBy(week_start(F.col("sale_date")).alias("sales_week"), "category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.round(F.avg("sell_through_rate"), 2).cast("double").alias("avg_sell_through"),
    )


def promo_lift(trend: DataFrame) -> DataFrame:
    """Weekly promotion vs non-promotion units and their percent difference.

    A volume comparison, not a causal estimate of promotion effect."""
    weekly = trend.groupBy("sales_week").agg(
        F.sum("promo_units").alias("promo_units"), F.sum("non_promo_units").alias("non_promo_units")
    )
    return weekly.withColumn("lift_pct", pct_change(F.col("promo_units"), F.col("non_promo_units")))


def allocation_diagnosis(
    clean: DataFrame, max_sell_through: float = 35, max_abs_variance: float = 5
) -> DataFrame:
    """Per (category, region): low sell-through with an accurate forecast marks
    an allocation problem (stock in the wrong stores), not a demand problem."""
    agg = clean.groupBy("category", "region").agg(
        F.avg("sell_through_rate").alias("_mean_rate"),
        F.sum("units_sold").alias("_units"),
        F.sum("demand_forecast").alias("_forecast"),
    )
    units, fc = F.col("_units").cast(_EXACT), F.col("_forecast").cast(_EXACT)
    accurate = F.abs(units - fc) * F.lit(100) <= F.lit(max_abs_variance) * F.abs(fc)
    problem = (F.col("_mean_rate") < F.lit(max_sell_through)) & (fc != 0) & accurate
    return agg.select(
        "category",
        "region",
        F.round("_mean_rate", 2).cast("double").alias("mean_sell_through"),
        pct_change(F.col("_units"), F.col("_forecast")).alias("forecast_variance_pct"),
        F.coalesce(problem, F.lit(False)).alias("allocation_problem"),
    )


def reallocation_candidates(exc_with_means: DataFrame, min_receiver_sell_through: float = 65) -> DataFrame:
    """Pair each Overstock Risk or Slow Moving store-product with the best other
    store carrying the same product in the same season.

    Receivers (mean sell-through >= the threshold) are ranked per product and
    season; only the best two *stores* are kept, which is enough because a
    donor can exclude at most one store (its own).  The donor join is then an
    equi-join against at most one row per product and season, so its output
    is linear in the number of donors, however many stores sell a product.

    ``exc_with_means`` is ``inventory_exceptions(clean, keep_means=True)``."""
    pref = [
        F.col("_mean_rate").desc(),
        F.col("allocation_priority_score").desc(),
        F.col("store_id").asc(),
        F.col("region").asc_nulls_first(),
        F.col("category").asc_nulls_first(),
    ]
    # Donors and receivers both read the exception groups; the groups (one row
    # per store-product, far fewer than the rows) are checkpointed to the shared
    # checkpoint folder so the cleaned rows are aggregated once, not per branch.
    checkpoint_root(exc_with_means.sparkSession)
    groups = exc_with_means.select(
        *EXCEPTION_KEYS, "exception_flag", "_mean_rate", "allocation_priority_score", "avg_sell_through"
    ).checkpoint()
    # Left to choose the shuffle, Spark applies both rank limits before it as well as after,
    # so a product that every store sells sends only a few receivers of each task.
    receivers = groups.where(
        (F.col("_mean_rate") >= F.lit(min_receiver_sell_through))
        & F.col("product_id").isNotNull()
        & F.col("seasonality").isNotNull()
        & F.col("store_id").isNotNull()
    )
    best_per_store = receivers.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("product_id", "seasonality", "store_id").orderBy(*pref))
    ).where("_rn = 1")
    top_stores = best_per_store.withColumn(
        "_store_rank", F.row_number().over(Window.partitionBy("product_id", "seasonality").orderBy(*pref))
    ).where("_store_rank <= 2")
    cand = F.struct(
        F.col("store_id").alias("store_id"),
        F.col("region").alias("region"),
        F.col("avg_sell_through").alias("sell_through"),
    )
    pairs = top_stores.groupBy("product_id", "seasonality").agg(
        F.first(F.when(F.col("_store_rank") == 1, cand), ignorenulls=True).alias("r1"),
        F.first(F.when(F.col("_store_rank") == 2, cand), ignorenulls=True).alias("r2"),
    )
    donors = groups.where(
        F.col("exception_flag").isin(config.OVERSTOCK_RISK, config.SLOW_MOVING) & F.col("store_id").isNotNull()
    ).select(*EXCEPTION_KEYS, "exception_flag")
    chosen = F.when(F.col("r1.store_id") != F.col("store_id"), F.col("r1")).otherwise(F.col("r2"))
    return (
        donors.join(pairs, ["product_id", "seasonality"])
        .withColumn("_r", chosen)
        .where(F.col("_r").isNotNull())
        .select(
            *EXCEPTION_KEYS,
            "exception_flag",
            F.col("_r.store_id").alias("receiver_store_id"),
            F.col("_r.region").alias("receiver_region"),
            F.col("_r.sell_through").alias("receiver_sell_through"),
        )
    )


# ---------------------------------------------------------------- planner questions


def lowest_sell_through_stores(clean: DataFrame, month=None, n: int = 10) -> DataFrame:
    """The ``n`` stores with the lowest mean sell-through in ``month``
    (default: the latest month in the data), rank 1 = lowest."""
    if month is None:
        latest_day = latest_value(clean, "sale_date")
        if latest_day is None:
            month = None
        else:
            month = latest_day.replace(day=1)
    month_lit = F.lit(month).cast("date")
    in_month = clean.where(
        (F.col("sale_date") >= month_lit) & (F.col("sale_date") < F.add_months(month_lit, 1))
    )
    per_store = (
        in_month.where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(
            F.avg("sell_through_rate").alias("_mean_rate"),
            ranking_mean("sell_through_rate", 2).alias("_order_rate"),
        )
        .where(F.col("_mean_rate").isNotNull())
    )
    order = [F.col("_order_rate").asc(), F.col("store_id").asc()]
    return (
        per_store.orderBy(*order)
        .limit(n)
        .select(
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            "store_id",
            month_lit.alias("sales_month"),
            F.round("_mean_rate", 2).cast("double").alias("avg_sell_through"),
        )
    )


def declining_categories(momentum: DataFrame) -> DataFrame:
    """Categories whose revenue declined in the latest week against their previous week with data."""
    latest = latest_value(momentum, "sales_week")
    return momentum.where(
        (F.col("sales_week") == F.lit(latest).cast("date")) & (F.col("momentum") == "declining")
    ).select("category", "sales_week", "weekly_revenue", "growth_pct")


def actual_vs_forecast_by_category(trend: DataFrame) -> DataFrame:
    """Units sold against demand forecast per category, with the percent variance of the sums."""
    agg = trend.groupBy("category").agg(
        F.sum("weekly_units_sold").alias("units_sold"),
        F.sum("weekly_demand_forecast").alias("demand_forecast"),
    )
    return agg.withColumn("variance_pct", pct_change(F.col("units_sold"), F.col("demand_forecast"))).withColumn(
        "demand_forecast", F.col("demand_forecast").cast("decimal(38,2)")
    )


def stores_with_overstock(clean: DataFrame, days: int = 28) -> DataFrame:
    """Stores with Overstock Risk groups over the last ``days`` days of data.

    The exception rules are applied to the recent rows only, so the flag
    reflects the current period rather than all history."""
    latest = latest_value(clean, "sale_date")
    recent = clean.where(F.col("sale_date") >= F.date_sub(F.lit(latest).cast("date"), days - 1))
    flagged = inventory_exceptions(recent).where(F.col("exception_flag") == config.OVERSTOCK_RISK)
    return (
        flagged.where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("overstock_groups"), F.count_distinct("product_id").alias("products"))
    )


def days_of_supply_by_region(kpi: DataFrame) -> DataFrame:
    """Regions ordered by mean days of supply (highest first)."""
    return (
        kpi.groupBy("region")
        .agg(F.round(dec_mean("avg_days_of_supply", 1), 1).cast("double").alias("avg_days_of_supply"))
        .orderBy(F.col("avg_days_of_supply").desc_nulls_last())
    )


def store_region_changes(clean: DataFrame) -> DataFrame:
    """Stores reported under more than one region, one row per (store, region)."""
    per = (
        clean.where(F.col("store_id").isNotNull() & F.col("region").isNotNull())
        .groupBy("store_id", "region")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("sale_date").alias("first_sale_date"),
            F.max("sale_date").alias("last_sale_date"),
        )
    )
    n_regions = F.count(F.lit(1)).over(Window.partitionBy("store_id"))
    return per.withColumn("_n", n_regions).where(F.col("_n") >= 2).drop("_n")


def forecast_accuracy_by_store_month(clean: DataFrame) -> DataFrame:
    """Accuracy of the supplied forecast per (store, month) from sums:
    WAPE (absolute error over units sold) and bias (units vs forecast)."""
    dec38 = T.DecimalType(38, 2)
    agg = (
        clean.where(F.col("demand_forecast").isNotNull())
        .groupBy("store_id", month_start(F.col("sale_date")).alias("sales_month"))
        .agg(
            F.sum("units_sold").alias("units_sold"),
            F.sum("demand_forecast").cast(dec38).alias("forecast"),
            F.sum(F.abs(F.col("units_sold") - F.col("demand_forecast"))).cast(dec38).alias("abs_error"),
        )
    )
    return agg.withColumn("wape_pct", pct_of(F.col("abs_error"), F.col("units_sold"))).withColumn(
        "bias_pct", pct_change(F.col("units_sold"), F.col("forecast"))
    )


def category_week_matrix(clean: DataFrame, categories: Sequence[str] | None = None) -> DataFrame:
    """Wide form of the sell-through heatmap: one row per week, one column per category.

    Pass ``categories`` to fix the columns; otherwise the distinct categories
    (a short list of labels) are read first, which keeps the pivot to a single
    aggregation with known output columns."""
    cells = clean.where(F.col("category").isNotNull()).select(
        week_start(F.col("sale_date")).alias("sales_week"), "category", "sell_through_rate"
    )
    if categories is None:
        categories = sorted(r["category"] for r in cells.select("category").distinct().collect())
    return (
        cells.groupBy("sales_week")
        .pivot("category", list(categories))
        .agg(F.round(F.avg("sell_through_rate"), 2).cast("double"))
    )


# Reference SQL (DuckDB dialect) over the raw feed registered as ``inventory_feed``.

STORE_REGION_CHANGES_SQL = f"""
WITH clean AS (
  SELECT trim(Store_ID, ' ') AS store_id, {title_case_sql('Region')} AS region, Date AS sale_date
  FROM inventory_feed WHERE {CLEAN_FILTER_SQL}
), per AS (
  SELECT store_id, region, count(*) AS rows, min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date
  FROM clean WHERE store_id IS NOT NULL AND region IS NOT NULL
  GROUP BY store_id, region
)
SELECT * FROM per
WHERE store_id IN (SELECT store_id FROM per GROUP BY store_id HAVING count(*) >= 2)
"""

WEIGHTED_SELL_THROUGH_SQL = f"""
WITH agg AS (
  SELECT {title_case_sql('Region')} AS region,
         CAST(date_trunc('month', Date) AS DATE) AS sales_month,
         CAST(sum(Units_Sold) AS BIGINT) AS units_sold_total,
         CAST(sum(Inventory_Level) AS BIGINT) AS inventory_total
  FROM inventory_feed WHERE {CLEAN_FILTER_SQL}
  GROUP BY ALL
)
SELECT region, sales_month, units_sold_total, inventory_total,
       CAST(units_sold_total AS DOUBLE) / CAST(nullif(units_sold_total + inventory_total, 0) AS DOUBLE) * 100.0
         AS sell_through_rate
FROM agg
"""

# With the default accepted tiers (a tier named Healthy, which no scorecard row
# has) every store of the cleaned rows counts.
STORES_NEED_ATTENTION_SQL = f"""
SELECT count(DISTINCT trim(Store_ID, ' ')) AS stores_need_attention
FROM inventory_feed WHERE {CLEAN_FILTER_SQL}
"""
