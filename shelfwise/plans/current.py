"""Exceptions and category trends that are brought up to date delivery by delivery.

Both are kept as sums that new deliveries are added to, so earlier ones are not read again. A delivery
is all feed rows that arrived at the same time, and deliveries are taken in that order. Each published
version is marked with the deliveries that it contains. A run looks for that mark among the feed's
deliveries and takes what comes after it; version and mark appear together, so a run that was stopped
has changed nothing, and no delivery counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import week_start
from shelfwise.operators.cleaning import clean_inventory
from shelfwise.operators.health import HEALTH_SUMS, flag_of_sums, health_sums
from shelfwise.operators.kpis import EXCEPTION_KEYS, TREND_COLUMNS, TREND_KEYS, with_cumulative_revenue, with_wow_growth
from shelfwise.sources.tables import CLEAN, KPI, Lake

FLAGS_TABLE = "exception_flags"
TRENDS_TABLE = "category_trends_current"
_FLAG_COLUMNS = [*EXCEPTION_KEYS, "exception_flag", "flag_since", "previous_flag", "flag_changes"]
_TREND_MEANS = {"avg_sell_through": 6, "avg_our_price": 6, "avg_competitor_price": 6, "avg_price_gap": 6}
_TREND_SUMS = ["weekly_revenue", "weekly_units_sold", "weekly_demand_forecast", "promo_units", "non_promo_units"]


def delivery_marks(feed: DataFrame) -> DataFrame:
    """One row per delivery in time order, with a mark of it and all before it.

    The mark follows from when they arrived and how many rows they have, so only one column is read."""
    so_far = Window.orderBy("received_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    each = F.xxhash64("received_at", "rows").cast("decimal(38,0)")
    counted = feed.groupBy("received_at").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("received_at", F.md5(F.sum(each).over(so_far).cast("string")).alias("mark"))


def new_deliveries(lake: Lake, feed: DataFrame, layer: str, table: str) -> tuple[DataFrame | None, DataFrame | None, str]:
    """The published table if it is a former state of this feed, the rows that came after, and their mark.

    The rows are None if the table is up to date."""
    marks = delivery_marks(feed)
    last = marks.orderBy(F.desc("received_at")).first()
    mark = last["mark"] if last else "empty"
    state, before = lake.newest(layer, table)
    if before == mark:
        return state, None, mark
    taken = marks.where(F.col("mark") == before).first() if before else None
    if taken is None:
        return None, feed, mark
    return state, feed.where(F.col("received_at") > F.lit(taken["received_at"])), mark


def exception_flags(lake: Lake, feed: DataFrame) -> DataFrame:
    """Each store-product group with its exception flag, and since when it has it.

    ``flag_since`` is the arrival of the delivery that gave the flag, ``previous_flag`` the one before
    (NULL if the group was new) and ``flag_changes`` how often the flag has changed."""
    state, rows, mark = new_deliveries(lake, feed, CLEAN, FLAGS_TABLE)
    if rows is None:
        return state.select(*_FLAG_COLUMNS)
    steps = health_sums(clean_inventory(rows, carry=["received_at"]), [*EXCEPTION_KEYS, "received_at"])
    if state is not None:
        steps = steps.unionByName(state.drop("received_at"), allowMissingColumns=True)
    else:
        steps = steps.selectExpr(
            "*", "CAST(NULL AS STRING) AS exception_flag", "CAST(NULL AS TIMESTAMP) AS flag_since",
            "CAST(NULL AS STRING) AS previous_flag", "CAST(NULL AS BIGINT) AS flag_changes",
        )
    # The stored state has no arrival time and comes first; each delivery adds to the sums before it.
    in_order = Window.partitionBy(*EXCEPTION_KEYS).orderBy(F.col("received_at").asc_nulls_first())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    types = {f.name: f.dataType for f in steps.schema.fields}
    running = steps.withColumns({c: F.sum(c).over(so_far).cast(types[c]) for c in HEALTH_SUMS})
    flagged = (
        running.withColumn("_flag", flag_of_sums())
        .withColumn("_before", F.lag("_flag").over(in_order))
        .withColumn("_changed", F.col("received_at").isNotNull() & ~F.col("_flag").eqNullSafe(F.col("_before")))
    )
    latest = lambda c: F.max_by(c, F.coalesce(F.unix_micros("received_at"), F.lit(-(1 << 62))))
    change = F.max(F.when(F.col("_changed"), F.struct("received_at", "_before")))
    merged = flagged.groupBy(*EXCEPTION_KEYS).agg(
        *[latest(c).alias(c) for c in HEALTH_SUMS],
        latest("_flag").alias("exception_flag"),
        change.alias("_change"),
        F.max("flag_since").alias("_since"),
        F.max("previous_flag").alias("_previous"),
        # The first flag of a new group is no change.
        (F.coalesce(F.max("flag_changes"), F.lit(0)) + F.count_if(F.col("_changed") & F.col("_before").isNotNull())).alias("flag_changes"),
    )
    current = merged.select(
        *EXCEPTION_KEYS,
        *HEALTH_SUMS,
        "exception_flag",
        F.coalesce("_change.received_at", "_since").alias("flag_since"),
        F.when(F.col("_change").isNotNull(), F.col("_change._before")).otherwise(F.col("_previous")).alias("previous_flag"),
        "flag_changes",
    )
    return lake.publish(current, CLEAN, FLAGS_TABLE, origin=mark).select(*_FLAG_COLUMNS)


def category_trends_current(lake: Lake, feed: DataFrame) -> DataFrame:
    """The weekly category scorecard of ``operators.kpis.category_trends``, kept up to date."""
    state, rows, mark = new_deliveries(lake, feed, KPI, TRENDS_TABLE)
    if rows is None:
        return state.select(*TREND_COLUMNS)
    clean = clean_inventory(rows)
    promo = lambda flag: F.sum(F.when(F.col("is_promotion") == flag, F.col("units_sold")).otherwise(0))
    measures = ["sell_through_rate", "price", "competitor_price", F.col("price") - F.col("competitor_price")]
    weekly = clean.groupBy("category", "region", "seasonality", week_start(F.col("sale_date")).alias("sales_week")).agg(
        *[F.sum(c).alias(name) for name, c in zip(_TREND_SUMS, ("revenue", "units_sold", "demand_forecast"))],
        promo(1).alias("promo_units"),
        promo(0).alias("non_promo_units"),
        *[f(c).alias(f"{name}_{part}") for name, c in zip(_TREND_MEANS, measures, strict=True) for part, f in (("sum", F.sum), ("n", F.count))],
    )
    sums = [c for c in weekly.columns if c not in TREND_KEYS]
    if state is not None:
        types = {f.name: f.dataType for f in weekly.schema.fields}
        both = weekly.unionByName(state.select(*weekly.columns))
        weekly = both.groupBy(*TREND_KEYS).agg(*[F.sum(c).cast(types[c]).alias(c) for c in sums])
    mean = lambda name, places: F.round(F.round(F.col(f"{name}_sum") / F.nullif(F.col(f"{name}_n"), F.lit(0)), places), 2)
    forecast = F.col("weekly_demand_forecast")
    against = F.round((F.col("weekly_units_sold") - forecast) / F.nullif(forecast, F.lit(0)) * F.lit(100), 2)
    trends = with_wow_growth(with_cumulative_revenue(weekly)).withColumns(
        {name: mean(name, places).cast("double") for name, places in _TREND_MEANS.items()}
        | {"actual_vs_forecast_pct": against.cast("double")}
    )
    return lake.publish(trends, KPI, TRENDS_TABLE, origin=mark).select(*TREND_COLUMNS)
