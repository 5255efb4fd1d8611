"""Classifiers and scores over rows or group means."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise import config


def _tier(rate: Column, bounds: Sequence[tuple[int, str]], floor: str) -> Column:
    expr = None
    for bound, label in bounds:
        expr = (F.when if expr is None else expr.when)(rate >= bound, F.lit(label))
    return expr.otherwise(F.lit(floor))


def performance_tier(rate: Column) -> Column:
    """Scorecard tier from a sell-through rate; NULL falls to the bottom tier."""
    return _tier(rate, config.TIER_BOUNDS, config.TIER_FLOOR)


def row_tier(rate: Column) -> Column:
    """Tier label with its percent range, for bucketing individual rows."""
    return _tier(rate, config.ROW_TIER_BOUNDS, config.ROW_TIER_FLOOR)


def exception_flag(mean_inventory: Column, mean_rate: Column, mean_days: Column, mean_variance: Column) -> Column:
    """Exception flag of a store-product group from its unrounded means.

    First match wins; a comparison with NULL never matches, so a group that
    never sells (NULL days of supply) is Slow Moving rather than Overstock Risk."""
    return (
        F.when(mean_inventory == 0, F.lit(config.STOCKOUT))
        .when(
            (mean_rate < config.EXC_OVERSTOCK_MAX_SELL_THROUGH) & (mean_days > config.EXC_OVERSTOCK_MIN_DAYS),
            F.lit(config.OVERSTOCK_RISK),
        )
        .when(mean_rate < config.EXC_SLOW_MAX_SELL_THROUGH, F.lit(config.SLOW_MOVING))
        .when(mean_variance < -config.EXC_VARIANCE_BAND, F.lit(config.UNDER_FORECAST))
        .when(mean_variance > config.EXC_VARIANCE_BAND, F.lit(config.OUTPERFORMING_FORECAST))
        .otherwise(F.lit(config.HEALTHY))
    )


def allocation_priority(mean_rate: Column, mean_forecast: Column, total_revenue: Column) -> Column:
    """Restocking priority, 0-100, 1 place, as DOUBLE.

    40% sell-through, 35% expected demand, 25% revenue, each capped.  The
    weights are decimal literals so the sum stays exact; ``least`` skips NULL,
    so a NULL term scores its full cap."""
    score = (
        F.least(mean_rate * F.lit(Decimal("0.4")), F.lit(40))
        + F.least((mean_forecast / F.lit(100)) * F.lit(Decimal("0.35")), F.lit(35))
        + F.least((total_revenue / F.lit(10000)) * F.lit(Decimal("0.25")), F.lit(25))
    )
    return F.round(score, 1).cast("double")


def severity(flag: Column) -> Column:
    """Rule-order rank of an exception flag: 1 for Stockout .. 5; NULL otherwise."""
    expr = None
    for rank, label in enumerate(config.EXCEPTION_SEVERITY, start=1):
        expr = (F.when if expr is None else expr.when)(flag == label, F.lit(rank))
    return expr


def status_count(status: Column, label: str) -> Column:
    """Count of rows whose status equals ``label`` (0 when none)."""
    return F.sum(F.when(status == label, F.lit(1)).otherwise(F.lit(0)))
