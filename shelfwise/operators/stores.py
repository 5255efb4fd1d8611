"""The store dimension: one code per real store, and the region it belonged to over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import month_start
from shelfwise.functions.text import title_case


def _stripped(c: str) -> Column:
    """Text without white space of any kind at its ends, tabs and non-breaking spaces included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def store_history(clean: DataFrame) -> DataFrame:
    """Each store's stretches of months in one region, so that scorecards needn't split stores.

    Store codes differ neither by case nor by white space around them.  A store's region in a month is
    the one that most of its rows carry, the smaller name in a tie; a month without rows ends no stretch.
    ``valid_to`` is the day before the next stretch, NULL for the last.  Rows, revenue and ``spellings``
    of the code count all rows dated in the stretch, whatever region they carry.  Rows without a store or
    region are left out.

    Rows are counted per month, region and spelling first; all that follows works on these few."""
    named = clean.select(
        F.upper(_stripped("store_id")).alias("store_code"),
        title_case(_stripped("region")).alias("region"),
        month_start(F.col("sale_date")).alias("month"),
        "store_id",
        "revenue",
    ).where("store_code != '' AND region != ''")
    counted = named.groupBy("store_code", "month", "region", "store_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("revenue").alias("revenue")
    )
    regions = counted.groupBy("store_code", "month", "region").agg(F.sum("rows").alias("rows"))
    months = regions.groupBy("store_code", "month").agg(F.min_by("region", F.struct(-F.col("rows"), "region")).alias("region"))
    in_order = Window.partitionBy("store_code").orderBy("month")
    moved = ~F.col("region").eqNullSafe(F.lag("region").over(in_order))
    stretches = months.withColumn("moved", moved).withColumn("stretch", F.count_if("moved").over(in_order))
    history = (
        counted.drop("region")
        .join(stretches.select("store_code", "month", "region", "stretch"), ["store_code", "month"])
        .groupBy("store_code", "stretch", "region")
        .agg(
            F.min("month").alias("valid_from"),
            F.sum("rows").alias("rows"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("total_revenue"),
            F.count_distinct("store_id").alias("spellings"),
        )
    )
    next_start = F.lead("valid_from").over(Window.partitionBy("store_code").orderBy("valid_from"))
    return history.select(
        "store_code", "region", "valid_from", F.date_sub(next_start, 1).alias("valid_to"), "rows", "total_revenue", "spellings"
    )
