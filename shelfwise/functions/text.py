"""Text standardisation for IDs and dimension labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column) -> Column:
    """Strip space characters from both ends; tabs and other blanks are kept."""
    return F.trim(c)


def title_case(c: Column) -> Column:
    """Trim spaces, then upper-case the first letter of each space-separated word
    and lower-case every other letter (``mid-atlantic`` becomes ``Mid-atlantic``)."""
    return F.initcap(F.trim(c))
