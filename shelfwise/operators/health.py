"""Store-product health from sums that can be merged, for results that are built up in steps.

A mean can't be merged with another one, but its sum and count can. These sums give the same flags and
tiers as the means over all rows in ``operators.kpis``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.labels import exception_flag

#: Metrics that flags and tiers look at, and the decimal places at which Spark holds their means.
_MEAN_PLACES = {"sell_through_rate": 6, "days_of_supply": 5, "actual_vs_forecast_pct": 6}
HEALTH_SUMS = ["rows", "units", "stock", *[f"{m}_{part}" for m in _MEAN_PLACES for part in ("sum", "n")]]


def health_sums(clean: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``keys`` group of cleaned rows: the sums and counts behind its health."""
    return clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("units_sold").alias("units"),
        F.sum("inventory_level").alias("stock"),
        *[f(m).alias(f"{m}_{part}") for m in _MEAN_PLACES for part, f in (("sum", F.sum), ("n", F.count))],
    )


def merged_sums(partial: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The sums of ``health_sums`` for coarser groups."""
    return partial.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in HEALTH_SUMS])


def mean_of(metric: str) -> Column:
    """Mean of a metric from its sum and count; NULL where it has no value."""
    return F.round(F.col(f"{metric}_sum") / F.nullif(F.col(f"{metric}_n"), F.lit(0)), _MEAN_PLACES[metric])


def flag_of_sums() -> Column:
    """Exception flag of a group from its sums."""
    return exception_flag(F.col("stock") / F.col("rows"), *[mean_of(m) for m in _MEAN_PLACES])
