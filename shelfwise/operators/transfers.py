"""Moving stock between stores so that it lies where the product sells.

Each product's stock is shared out by demand.  What stores have above their share is lined up unit by
unit against what others lack, and the n-th surplus unit covers the n-th missing one.  Stores therefore
never have to be compared with each other: running totals say where each store's units begin and end,
and the gives and takes between two neighbouring ends belong to one pair of stores.  The plan is one
sorted pass over a product's stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_FROM_START = (Window.unboundedPreceding, Window.currentRow)


def stock_balance(clean: DataFrame) -> DataFrame:
    """Per product and store: its demand (units sold), its stock, and its ``target`` share of all stock.

    Stock is the smallest inventory level on the store's latest day with rows; negative figures count
    as 0.  The target is rounded down exactly.  Products that nobody bought are left out."""
    # The day, counted backwards, above 32 bits of inventory: one number, so the rows need no sorting.
    latest = F.min(F.expr("-shiftleft(CAST(unix_date(sale_date) AS BIGINT), 32) + inventory_level"))
    stores = clean.groupBy("product_id", "store_id").agg(F.sum("units_sold").alias("demand"), latest.alias("latest"))
    product = Window.partitionBy("product_id")
    return (
        stores.select(
            "product_id",
            "store_id",
            F.greatest("demand", F.lit(0)).alias("demand"),
            F.greatest(F.shiftright(F.shiftleft("latest", 32), 32), F.lit(0)).alias("stock"),
        )
        .withColumn("all_demand", F.sum("demand").over(product))
        .withColumn("all_stock", F.sum("stock").over(product))
        .where("all_demand > 0")
        .selectExpr(
            "product_id",
            "store_id",
            "demand",
            "stock",
            "CAST(all_stock AS DECIMAL(19, 0)) * CAST(demand AS DECIMAL(19, 0)) div all_demand AS target",
        )
    )


def stock_transfers(clean: DataFrame) -> DataFrame:
    """How many units of each product go from one store to another: one row per pair that moves any.

    Stores give in the order of their surplus and receive in the order of their need, largest first,
    ties by store.  Every need is met, and no store gives more than its surplus."""
    gap = F.col("stock") - F.col("target")
    sides = stock_balance(clean).select(
        "product_id", "store_id", (gap > 0).alias("gives"), F.abs(gap).alias("units")
    ).where("units > 0")
    in_line = Window.partitionBy("product_id", "gives").orderBy(F.desc("units"), F.asc_nulls_first("store_id"))
    lined_up = sides.withColumn("end", F.sum("units").over(in_line.rowsBetween(*_FROM_START)))
    # From the last unit back to the first, the store seen last on each side is the one whose units these are.
    backwards = Window.partitionBy("product_id").orderBy(F.desc("end"), "gives")
    seen = lambda gives: F.last(F.when(F.col("gives") == gives, F.struct("store_id")), ignorenulls=True).over(
        backwards.rowsBetween(*_FROM_START)
    )
    return (
        lined_up.select(
            "product_id",
            seen(True).alias("giver"),
            seen(False).alias("taker"),
            (F.col("end") - F.lead("end", 1, 0).over(backwards)).alias("units"),
        )
        .where("units > 0 AND giver IS NOT NULL AND taker IS NOT NULL")
        .select(
            "product_id",
            F.col("giver.store_id").alias("from_store_id"),
            F.col("taker.store_id").alias("to_store_id"),
            "units",
        )
    )
