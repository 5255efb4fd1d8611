"""Approximate and sketch-based statistics.

These use Spark's mergeable sketches (HyperLogLog for distinct counts,
Greenwald-Khanna summaries for quantiles), which aggregate map-side and merge
small fixed-size states in the shuffle, so their cost does not depend on how
many values a group holds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import month_start


def approx_products_per_store_month(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products per (store, region, month) with the exact row count.

    The sketches grow with the products they have seen, up to the size that ``rsd`` asks for, so the many
    store-months with few products take little memory in a task and little room in the shuffle."""
    registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    # Hashed, since sketches pass over empty strings.
    product = F.when(F.col("product_id").isNotNull(), F.xxhash64("product_id"))
    return clean.groupBy("store_id", "region", month_start(F.col("sale_date")).alias("sales_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(product, registers)).alias("products_est"),
    )


def sell_through_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of row sell-through per category.

    ``accuracy`` bounds the rank error at ``n / accuracy``."""
    q = F.percentile_approx(F.col("sell_through_rate").cast("double"), [0.5, 0.9], accuracy)
    return (
        clean.groupBy("category")
        .agg(F.count("sell_through_rate").alias("n"), q.alias("_q"))
        .select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def top_products_by_units(clean: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best-selling products by total units.

    Summing units per product aggregates map-side down to one partial sum
    per product per task, so the exact total costs no more than a sketch
    would; the result is exact, which is within any approximation bound."""
    totals = (
        clean.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("units_sold").alias("units_est"))
        .where(F.col("units_est").isNotNull())
    )
    order = [F.col("units_est").desc(), F.col("product_id").asc()]
    return (
        totals.orderBy(*order)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "product_id", "units_est")
    )


# Reference SQL (DuckDB dialect) for the exact totals behind the top-products list.
TOP_PRODUCTS_BY_UNITS_SQL = """
WITH totals AS (
  SELECT trim(Product_ID, ' ') AS product_id, CAST(sum(Units_Sold) AS BIGINT) AS units_est
  FROM inventory_feed
  WHERE Units_Sold IS NOT NULL AND Inventory_Level IS NOT NULL AND Date IS NOT NULL AND Price >= 0.5
    AND Product_ID IS NOT NULL
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY units_est DESC, product_id) AS INTEGER) AS rank, product_id, units_est
FROM totals
ORDER BY units_est DESC, product_id
LIMIT 20
"""
