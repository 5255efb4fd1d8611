"""A table layout in which a filter on any one of several columns skips most files.

Sorting by the first column alone serves only filters on that column.  Here every column is cut into
ranges that hold about the same number of rows, and the bits of the range numbers are interleaved, so
that each file covers a narrow stretch of every column.  Readers skip files by the smallest and greatest
value that Parquet stores for each column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_BLOCKS = 64
BLOCK_ROWS = 1_000_000
SAMPLE_ROWS = 20_000  # rows that come to the driver to choose the ranges; they only steer the layout


def _range_number(column: str, values: list, bits: int) -> Column:
    """Which of 2**bits ranges with equal shares of the sampled ``values`` a row is in; NULL in the first."""
    known = sorted(v for v in values if v is not None)
    ends = sorted({known[len(known) * n >> bits] for n in range(1, 1 << bits)}) if known else []
    return sum((F.coalesce(F.col(column) >= F.lit(end), F.lit(False)).cast("int") for end in ends), F.lit(0))


def clustered(df: DataFrame, columns: Sequence[str], blocks: int | None = None) -> DataFrame:
    """``df`` in at least MIN_BLOCKS partitions, each with a narrow range of every one of ``columns``.

    A large table gets one partition for each BLOCK_ROWS rows, unless ``blocks`` says otherwise.  The
    rows are read twice before, once to count them and once for a sample."""
    blocks = blocks or max(MIN_BLOCKS, df.count() // BLOCK_ROWS)
    sample = df.select(*columns).orderBy(F.rand(0)).limit(SAMPLE_ROWS).collect()
    # A column with few values can't make up for ranges that were cut badly, so it has the first bits.
    columns = sorted(columns, key=lambda c: len({r[c] for r in sample}))
    bits = max(1, -(-(blocks - 1).bit_length() // len(columns)))
    numbers = [_range_number(c, [r[c] for r in sample], bits) for c in columns]
    # The highest bit of each column comes first, then the second one of each, and so on.
    place = F.lit(0).cast("bigint")
    for bit in reversed(range(bits)):
        for number in numbers:
            place = place * 2 + F.shiftright(number, bit).bitwiseAND(F.lit(1))
    # The digest parts rows that agree in all of the columns, so that no partition stays empty.
    return (
        df.withColumns({"_place": place, "_digest": F.xxhash64(*df.columns)})
        .repartitionByRange(blocks, "_place", *columns, "_digest")
        .sortWithinPartitions("_place", *columns)
        .drop("_place", "_digest")
    )


def filter_reads(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How much of a stored table a filter for one value of each column reads.

    One row per ``filter_column``: the table's ``blocks`` (files), its ``distinct_values``, and
    ``share_read``, the share of blocks whose range holds a row's own value, averaged over all rows with
    a value.  NULL if there are none."""
    text = lambda c: F.col(c).cast("string")
    files = table.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        *[f(c).alias(f"{name}_{c}") for c in columns for name, f in (("min", F.min), ("max", F.max))]
    )
    # Along each column's values: a block opens at its smallest one and closes behind its greatest one.
    entry = lambda c, value, kind, rows: F.struct(
        F.lit(c).alias("filter_column"), value.alias("value"), F.lit(kind).alias("kind"), rows.alias("rows")
    )
    ends = files.select(
        F.explode(F.array(*[entry(c, text(f"{name}_{c}"), kind, F.lit(0)) for c in columns for name, kind in (("min", 0), ("max", 2))])).alias("e")
    ).select("e.*")
    values = (
        table.select(F.explode(F.array(*[entry(c, text(c), 1, F.lit(1)) for c in columns])).alias("e"))
        .groupBy("e.filter_column", "e.value", "e.kind")
        .agg(F.count(F.lit(1)).cast("int").alias("rows"))
    )
    in_order = Window.partitionBy("filter_column").orderBy("value", "kind").rowsBetween(Window.unboundedPreceding, 0)
    open_blocks = F.sum(F.lit(1) - F.col("kind")).over(in_order)
    totals = (
        values.unionByName(ends)
        .withColumn("open", F.when(F.col("value").isNotNull(), open_blocks))
        .groupBy("filter_column")
        .agg(
            F.count_if(F.expr("kind = 0")).alias("blocks"),
            F.count_if(F.expr("kind = 1 AND value IS NOT NULL")).alias("distinct_values"),
            F.sum(F.expr("IF(kind = 1, open * rows, 0)")).alias("read"),
            F.sum(F.expr("IF(value IS NOT NULL, rows, 0)")).alias("rows"),
        )
    )
    share = F.col("read") / F.nullif(F.col("rows") * F.col("blocks"), F.lit(0))
    return totals.select("filter_column", "blocks", "distinct_values", share.cast("double").alias("share_read"))
