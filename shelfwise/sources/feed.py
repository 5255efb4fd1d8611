"""Reading the inventory feed.

A feed arrives either as headered CSV (human column names such as
``Store ID``) or as an already-typed table with underscore names
(``Store_ID``).  Both end up as the 15 feed columns of
``config.FEED_FIELDS``, optionally followed by the delivery metadata
``source_file`` and ``received_at``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise import config


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered inventory feed with its delivery metadata (17 columns)."""
    return read_table(spark, data_dir, "inventory_feed")


def feed_state(spark: SparkSession, data_dir: str) -> str:
    """A digest of the feed's files: their paths, sizes and times of change, not their contents."""
    files = spark.read.format("binaryFile").load(f"{data_dir.rstrip('/')}/inventory_feed.parquet")
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return files.agg(F.md5(F.concat_ws(",", F.count(F.lit(1)), F.sum(each)))).first()[0]


def ingest_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headered CSV feed files.

    With ``schema`` (human header names) the costly type-inference pass is
    skipped, which is what a large feed wants; without it types are inferred."""
    reader = spark.read.option("header", "true").option("escape", '"')
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def csv_schema() -> T.StructType:
    """The feed schema under its human CSV header names."""
    return T.StructType(
        [T.StructField(h, t, True) for h, (_, t) in zip(config.CSV_HEADER_NAMES, config.FEED_FIELDS)]
    )


def _underscored(name: str) -> str:
    return re.sub(r"[ /]", "_", name.strip())


def normalize_columns(df: DataFrame) -> DataFrame:
    """Select the 15 feed columns, renaming header spellings (spaces and ``/``
    become ``_``) to the feed column names; delivery metadata is kept if present."""
    by_norm = {_underscored(c): c for c in df.columns}
    cols = [F.col(f"`{by_norm[name]}`").alias(name) for name in config.FEED_COLUMNS]
    cols += [F.col(name) for name in config.DELIVERY_COLUMNS if name in df.columns]
    return df.select(*cols)


def enforce_schema(df: DataFrame, schema: T.StructType = config.FEED_SCHEMA) -> DataFrame:
    """Reject a feed whose columns are missing or of another type.

    Raises ``ValueError`` naming the offending columns before anything is
    written; otherwise returns ``df`` projected to ``schema`` (extra columns
    such as delivery metadata are kept at the end)."""
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    wrong = [
        f"{f.name} ({have[f.name].simpleString()} != {f.dataType.simpleString()})"
        for f in schema.fields
        if f.name in have and have[f.name] != f.dataType
    ]
    if missing or wrong:
        parts = []
        if missing:
            parts.append("missing: " + ", ".join(missing))
        if wrong:
            parts.append("wrong type: " + ", ".join(wrong))
        raise ValueError("feed breaks its schema; " + "; ".join(parts))
    extra = [c for c in df.columns if c not in {f.name for f in schema.fields}]
    return df.select(*[f.name for f in schema.fields], *extra)
