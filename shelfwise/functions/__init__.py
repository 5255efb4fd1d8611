"""Column-level building blocks: text cleanup, date buckets, row metrics and labels."""

from shelfwise.functions.dates import month_start, utc_date, week_start
from shelfwise.functions.labels import (
    allocation_priority,
    exception_flag,
    performance_tier,
    row_tier,
    status_count,
)
from shelfwise.functions.metrics import growth_pct, inventory_status, whole
from shelfwise.functions.text import title_case, trim_spaces

__all__ = [
    "allocation_priority",
    "exception_flag",
    "growth_pct",
    "inventory_status",
    "month_start",
    "performance_tier",
    "row_tier",
    "status_count",
    "title_case",
    "trim_spaces",
    "utc_date",
    "week_start",
    "whole",
]
