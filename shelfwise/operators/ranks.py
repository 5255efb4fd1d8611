"""Ranks and running totals over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sources.tables import checkpoint_root


def with_rank(df: DataFrame, *order: Column, running: str | None = None) -> DataFrame:
    """``df`` with ``rank``: 1, 2, 3 ... in the given order, which has to leave no ties.

    ``running`` names a column to add up along the ranks: ``cumulative`` is its sum so far, the row
    itself included, and ``total`` its sum over all rows.

    A window over all rows would sort them in one task.  Here each task sorts one range of the order, and
    what the ranges before it hold is added to its own numbers.  Only one row for each range is gathered."""
    checkpoint_root(df.sparkSession)
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = {"rank": F.lit(1)} | ({"cumulative": F.col(running)} if running else {})
    held = ranges.groupBy("_range").agg(*[F.sum(c).alias(name) for name, c in sizes.items()])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = held.select(
        "_range",
        *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_{name}") for name in sizes],
        *([F.sum("cumulative").over(every).alias("total")] if running else []),
    )
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = ranges.withColumns({name: F.sum(c).over(inside) for name, c in sizes.items()})
    return (
        numbered.join(F.broadcast(offsets), "_range")
        .withColumns({name: F.col(name) + F.col(f"_{name}") for name in sizes})
        .drop("_range", *[f"_{name}" for name in sizes])
    )
