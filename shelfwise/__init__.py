"""shelfwise: retail inventory and merchandise-planning analytics on Apache Spark.

The library loads store/product inventory feeds, cleans them, derives row
metrics (revenue, sell-through, days of supply, forecast variance, price gap,
stock status) and rolls them up into monthly store scorecards, store-product
exception reports and weekly category trends, plus the data-quality checks,
feed-handling jobs and planner reports built on top of them.

Every operator is a plain ``Column -> Column`` or ``DataFrame -> DataFrame``
function made of Spark built-ins, so Catalyst can prune, push down and
pipeline the whole plan.
"""

__version__ = "0.1.0"
