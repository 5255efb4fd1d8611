"""Intermediate tables, written where every executor can read them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def work_folder(spark) -> str:
    """The shared folder named by spark.checkpoint.dir, or else one in the warehouse."""
    shared = spark.conf.get("spark.checkpoint.dir", None)
    return shared or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"


def written(table: DataFrame) -> DataFrame:
    """Write the table once and read it back.

    What follows starts from the files, so a lost executor costs no more than its own tasks.
    """
    spark = table.sparkSession
    path = f"{work_folder(spark).rstrip('/')}/{uuid.uuid4().hex}"
    with small_batches(spark):
        table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside send their rows to Python workers in batches of about BATCH_BYTES.

    Spark's own batches of texts, or of pairs of texts, take tens of MB, and each task holds them several
    times: in the executor and in its Python worker.
    """
    before = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, before)


_BITS = 1 << 23


def likely_rows(table: DataFrame, ids: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """Rows of `table` whose `column` is in the one column of `ids`, and a few others; left_anti: the rest.

    For joining a large table with few of its own keys: most rows are dropped in the scan, before
    they are shuffled. The keys become a bitmap of at most 131,072 rows, which is all that is
    broadcast. With more and more keys it lets more rows pass; the exact join has to follow.
    """
    bit = lambda key: F.pmod(F.xxhash64(key), F.lit(_BITS))
    bitmap = (
        ids.select(bit(ids.columns[0]).alias("bit"))
        .groupBy((F.col("bit") / 64).cast("int").alias("_word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 AS int))")).alias("_set"))
    )
    at = bit(table[column])
    held = F.call_function("shiftright", F.col("_set"), (at % 64).cast("int")).bitwiseAND(F.lit(1)) == 1
    return table.join(F.broadcast(bitmap), ((at / 64).cast("int") == F.col("_word")) & held, how)


def rows_without(table: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of `table` whose `column` is not in the one column of `ids`; only likely hits are shuffled."""
    key = ids.columns[0]
    hits = likely_rows(table, ids, column).join(ids.select(F.col(key).alias(column)), column, "left_anti")
    return likely_rows(table, ids, column, "left_anti").unionByName(hits)
