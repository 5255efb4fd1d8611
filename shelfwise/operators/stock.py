"""Stock of each store and product over time: spells without stock, and what to order now.

Both start from one row per store, product and day or week, so the windows run over a few hundred rows
for each store and product, however many rows were delivered.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise import config
from shelfwise.functions.dates import week_start
from shelfwise.sources.tables import checkpoint_root

_PAIR = ["store_id", "product_id"]


def stockout_losses(clean: DataFrame) -> DataFrame:
    """Every unbroken run of reported days on which a store was out of a product, and the sales it cost.

    A day is out of stock if any of its rows is.  ``back_in_stock`` is the next reported day, if there is
    one.  The loss of a day is how far its units stay below ``usual_units``, the mean of the pair's days
    in stock; both are NULL if it has none."""
    days = clean.groupBy(*_PAIR, "sale_date").agg(
        F.sum("units_sold").alias("units"), F.max(F.col("inventory_status") == config.STOCKOUT).alias("out")
    )
    pair = Window.partitionBy(*_PAIR)
    in_order = pair.orderBy("sale_date")
    spells = days.select(
        "*",
        F.avg(F.when(~F.col("out"), F.col("units"))).over(pair).alias("usual_units"),
        F.lead("sale_date").over(in_order).alias("next_day"),
        # Days of one spell have the same number of days in stock before them.
        F.count_if(~F.col("out")).over(in_order).alias("spell"),
    ).where("out")
    return (
        spells.groupBy(*_PAIR, "spell", "usual_units")
        .agg(
            F.min("sale_date").alias("first_day"),
            F.max("sale_date").alias("last_day"),
            F.count(F.lit(1)).alias("reported_days"),
            F.max_by("next_day", "sale_date").alias("back_in_stock"),
            F.sum(F.when(F.col("usual_units") > F.col("units"), F.col("usual_units") - F.col("units")).otherwise(0.0)).alias("lost"),
        )
        .select(
            *_PAIR, "first_day", "last_day", "reported_days", "back_in_stock", "usual_units",
            F.when(F.col("usual_units").isNotNull(), F.col("lost")).alias("lost_units"),
        )
    )


def replenishment(clean: DataFrame, cover_weeks: int = 4, service_level: Decimal = Decimal("0.95")) -> DataFrame:
    """How many units of each product every store should order now.

    The target covers the demand of ``cover_weeks`` weeks in at least ``service_level`` of all such
    periods since the product was first seen in the store, weeks without rows included.  Stock on the
    shelf and units on order, as of the latest day with rows, count against it."""
    # All of a pair's rows go to one task once; the sums per day, per week and per pair follow there.
    rows = clean.select(*_PAIR, "sale_date", "units_sold", "inventory_level", "units_ordered").repartition(*_PAIR)
    days = rows.groupBy(*_PAIR, "sale_date").agg(
        F.sum("units_sold").alias("units"), F.min("inventory_level").alias("stock"), F.max("units_ordered").alias("ordered")
    )
    weeks = days.groupBy(*_PAIR, week_start(F.col("sale_date")).alias("week")).agg(
        F.greatest(F.sum("units"), F.lit(0)).alias("demand"),
        *[F.max_by(c, "sale_date").alias(c) for c in ("stock", "ordered")],
    )
    level = lambda c: F.greatest(F.coalesce(F.max_by(c, "week"), F.lit(0)).cast("bigint"), F.lit(0))
    # A pair has at most one entry for each week of the calendar, so its history stays short.
    pairs = weeks.groupBy(*_PAIR).agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.map_from_entries(F.collect_list(F.struct("week", "demand"))).alias("sold"),
        level("stock").alias("stock_units"),
        level("ordered").alias("on_order_units"),
    )
    checkpoint_root(clean.sparkSession)
    pairs = pairs.checkpoint()  # the last week of all pairs is needed before any target
    last_week = F.lit(pairs.agg(F.max("last_week")).first()[0]).cast("date")
    calendar = F.sequence("first_week", last_week, F.expr("INTERVAL 7 DAYS"))
    demand = pairs.withColumn("demand", F.transform(calendar, lambda week: F.coalesce(F.try_element_at("sold", week), F.lit(0))))
    # A period is named by the place of its last week; weeks before the first one count nothing.
    units = lambda end: reduce(add, [F.coalesce(F.get("demand", end - back), F.lit(0)) for back in range(cover_weeks)])
    ends = F.sequence(F.least(F.lit(cover_weeks), F.size("demand")) - 1, F.size("demand") - 1)
    ordered = demand.withColumn("ordered", F.sort_array(F.transform(ends, units)))
    enough = F.ceil(F.size("ordered") * F.lit(service_level)).cast("int")
    return ordered.select(
        *_PAIR,
        F.element_at("ordered", F.greatest(enough, F.lit(1))).alias("target_units"),
        "stock_units",
        "on_order_units",
    ).withColumn("order_units", F.greatest(F.expr("target_units - stock_units - on_order_units"), F.lit(0)))
