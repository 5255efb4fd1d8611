"""Which part of the assortment earns the money."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ranks import with_rank

_MONEY = "decimal(30,2)"


def assortment_abc(clean: DataFrame, a_share: Decimal = Decimal("0.80"), b_share: Decimal = Decimal("0.95")) -> DataFrame:
    """Every product of every store ranked by revenue, with class A, B or C.

    A row is in class A if the better ranks together earn less than ``a_share`` of all revenue, in B if
    less than ``b_share``, else in C.  Revenue that is NULL or negative counts as 0.  Ties go by store,
    then by product."""
    earned = clean.where("store_id IS NOT NULL AND product_id IS NOT NULL").groupBy("store_id", "product_id").agg(
        F.greatest(F.coalesce(F.sum("revenue"), F.lit(0)), F.lit(0)).cast(_MONEY).alias("revenue")
    )
    ranked = with_rank(earned, F.desc("revenue"), F.asc("store_id"), F.asc("product_id"), running="revenue")
    better, total = (F.col("cumulative") - F.col("revenue")).cast(_MONEY), F.col("total").cast(_MONEY)
    part = lambda share: better < total * F.lit(share).cast("decimal(6,5)")
    return ranked.select(
        "store_id",
        "product_id",
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        F.col("rank").alias("revenue_rank"),
        F.col("cumulative").cast("decimal(38,2)").alias("cumulative_revenue"),
        F.when(part(a_share), F.lit("A")).when(part(b_share), F.lit("B")).otherwise(F.lit("C")).alias("abc_class"),
    )
