"""The dashboard's five measures for every setting of its slicers.

None of the measures of a total is the sum of its parts: a store that needs attention in two regions
counts once, and a store-product that is overstocked over the year need not be so in each month. So
every measure is computed from the rows of its own slice.

The cleaned rows are reduced once, to sums per store-product and month that can be merged further.
The flags of a slice depend on the months it covers, but region and category are keys of the flagged
groups already; the tiers depend on whether a category is chosen. Two levels of groups each are
therefore enough for all eight settings, and only their small results go through grouping sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise import config
from shelfwise.functions.dates import month_start
from shelfwise.functions.labels import performance_tier
from shelfwise.operators.health import flag_of_sums, health_sums, mean_of, merged_sums
from shelfwise.operators.kpis import EXCEPTION_KEYS
from shelfwise.sources.tables import checkpoint_root

SLICERS = ["region", "category", "sales_month"]
_SETTINGS = [[s for n, s in enumerate(SLICERS) if setting >> n & 1] for setting in range(1 << len(SLICERS))]
_FLAG_COUNTS = {
    "overstock_count": config.OVERSTOCK_RISK,
    "slow_mover_count": config.SLOW_MOVING,
    "stockout_count": config.STOCKOUT,
}


def _sliced(rows: DataFrame, with_slicer: str, used: bool, *measures: Column) -> DataFrame:
    """Measures for the settings that use ``with_slicer``, or for those that don't, named in ``slicers``."""
    settings = [s for s in _SETTINGS if (with_slicer in s) == used]
    if not used:
        rows = rows.withColumn(with_slicer, F.lit(None).cast("date" if with_slicer == "sales_month" else "string"))
    # grouping() tells "all values" from a value that is NULL.
    names = F.concat_ws(",", *[F.when(F.grouping(s) == 0, F.lit(s)) for s in SLICERS])
    return rows.groupingSets(settings, *SLICERS).agg(names.alias("slicers"), *measures)


def slicer_measures(clean: DataFrame, ok_tiers: Sequence[str] = (config.HEALTHY,)) -> DataFrame:
    """One row per slicer setting and combination of its values, NULL being a value too.

    ``slicers`` names the setting, such as ``region,sales_month``, and is empty for the grand total;
    columns of unused slicers are NULL.  Each row has what the measures give for the rows of its slice
    alone: stores with a month whose tier is outside ``ok_tiers``, sell-through weighted by volume, and
    store-product groups flagged as overstocked, slow moving and stocked out.  No rows give no rows."""
    monthly = clean.withColumn("sales_month", month_start(F.col("sale_date")))
    partial = health_sums(monthly, [*EXCEPTION_KEYS, "sales_month"])
    checkpoint_root(clean.sparkSession)
    partial = partial.checkpoint()

    attention = F.when(~performance_tier(mean_of("sell_through_rate")).isin(*ok_tiers), F.col("store_id"))
    counts = [F.count_if(F.col("flag") == label).alias(name) for name, label in _FLAG_COUNTS.items()]
    parts = [_sliced(merged_sums(partial, SLICERS), "sales_month", used, F.sum("units").alias("units"), F.sum("stock").alias("stock")) for used in (True, False)]
    for groups, used in ((partial, True), (merged_sums(partial, EXCEPTION_KEYS), False)):
        keys = SLICERS if used else SLICERS[:2]
        flagged = groups.withColumn("flag", flag_of_sums()).groupBy(*keys).agg(*counts)
        parts.append(_sliced(flagged, "sales_month", used, *[F.sum(c).alias(c) for c in _FLAG_COUNTS]))
    for used in (True, False):
        keys = SLICERS if used else ["region", "sales_month"]
        stores = merged_sums(partial, ["store_id", *keys]).select(*keys, attention.alias("attention"))
        parts.append(_sliced(stores, "category", used, F.count_distinct("attention").alias("stores_need_attention")))

    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    # Each measure stands in one row of its slice; the sum brings them together, NULL keys included.
    together = every.groupBy("slicers", *SLICERS).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("units", "stock", "stores_need_attention", *_FLAG_COUNTS)]
    )
    volume = F.nullif(F.col("units") + F.col("stock"), F.lit(0)).cast("double")
    return together.select(
        "slicers",
        *SLICERS,
        "stores_need_attention",
        (F.col("units").cast("double") / volume * F.lit(100.0)).alias("sell_through_rate"),
        *_FLAG_COUNTS,
    )
