"""Feed profiles from small stored summaries of the delivery files.

A summary has the counts of one file and sketches of its distinct IDs. Counts add up and sketches merge,
in any order, so any set of files can be profiled without reading the feed again. A sketch takes a few
kilobytes however many rows the file has; its estimates are within about 1% (standard error).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import month_start, utc_date

SKETCH_BITS = 13
_NULLS = {
    "null_units_sold": "Units_Sold",
    "null_inventory": "Inventory_Level",
    "null_price": "Price",
    "null_forecast": "Demand_Forecast",
}
_DISTINCT = {"stores": ["Store_ID"], "products": ["Product_ID"], "store_products": ["Store_ID", "Product_ID"]}


def file_summaries(feed: DataFrame) -> DataFrame:
    """One summary per file and month of arrival (UTC), which is one per file unless it arrived in pieces.

    IDs count as stored; a NULL isn't a value, and a pair needs both of its IDs."""

    def sketch(columns: list[str]) -> Column:
        complete = F.concat(*columns).isNotNull()
        return F.hll_sketch_agg(F.when(complete, F.xxhash64(*columns)), SKETCH_BITS)

    return feed.groupBy("source_file", month_start(utc_date(F.col("received_at"))).alias("arrival_month")).agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col(c).isNull()).alias(name) for name, c in _NULLS.items()],
        *[sketch(columns).alias(name) for name, columns in _DISTINCT.items()],
    )


def update_summaries(lake, feed: DataFrame, table: str) -> DataFrame:
    """The stored summaries ``bronze.<table>`` of a feed, with those of its new files added.

    Only files without a summary are summarised. If a file with one is gone from the feed, or has another
    number of rows, the summaries belong to another feed and are made anew."""
    known = lake.scan_parts("bronze", table)
    if known is not None:
        present = feed.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
        counted = known.groupBy("source_file").agg(F.sum("records").alias("rows"))
        if counted.subtract(present).isEmpty():
            new = feed.join(known.select("source_file").distinct(), "source_file", "left_anti")
            if new.isEmpty():
                return known
            batch = F.lit(f"{len(lake.part_folders('bronze', table)):08d}")
            return lake.publish_parts(file_summaries(new), "bronze", table, batch)
    return lake.publish_parts(file_summaries(feed), "bronze", table, F.lit(f"{0:08d}"), whole=True)


def monthly_profile(summaries: DataFrame) -> DataFrame:
    """Rows, NULLs and distinct IDs per month of arrival, and rows and distinct IDs up to its end."""
    months = summaries.groupBy("arrival_month").agg(
        *[F.sum(c).alias(c) for c in ("records", *_NULLS)], *[F.hll_union_agg(c).alias(c) for c in _DISTINCT]
    )
    # One row per calendar month: few, however large the feed.
    to_date = Window.orderBy("arrival_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select(
        "arrival_month",
        F.col("records").alias("total_records"),
        *_NULLS,
        F.hll_sketch_estimate("stores").alias("unique_stores"),
        F.hll_sketch_estimate("products").alias("unique_products"),
        F.sum("records").over(to_date).alias("records_to_date"),
        *[F.hll_sketch_estimate(F.hll_union_agg(c).over(to_date)).alias(f"{c}_to_date") for c in _DISTINCT],
    )
