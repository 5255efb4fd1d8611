"""Building blocks of the business metrics: rounding of operands, stock status and growth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise import config


def whole(c: Column, cents: bool = False) -> Column:
    """``c`` as a decimal rounded half away from zero to 0 places (2 with ``cents``)."""
    return c.cast(T.DecimalType(10, 2) if cents else T.DecimalType(10, 0))


def inventory_status(sold: Column, inventory: Column, rate: Column) -> Column:
    """Stock status of one row; the first matching rule wins and NULL never matches.

    ``rate`` is the row's rounded sell-through rate."""
    inv = inventory.cast("int")
    return (
        F.when(inv == 0, F.lit(config.STOCKOUT))
        .when((sold.cast("int") == 0) & (inv > config.DEAD_STOCK_MIN_INVENTORY), F.lit(config.DEAD_STOCK))
        .when(inv < config.LOW_STOCK_MAX_INVENTORY, F.lit(config.LOW_STOCK))
        .when(rate < config.OVERSTOCK_MAX_SELL_THROUGH, F.lit(config.OVERSTOCK_RISK))
        .otherwise(F.lit(config.HEALTHY))
    )


def growth_pct(current: Column, previous: Column) -> Column:
    """(current - previous) / previous x 100 on decimals, 2 places, as DOUBLE.

    NULL when ``previous`` is NULL or 0.  For two ``DECIMAL(38,2)`` sums Spark
    holds the quotient at 6 places before scaling."""
    return F.round((current - previous) / F.nullif(previous, F.lit(0)) * F.lit(100), 2).cast("double")
