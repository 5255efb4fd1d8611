"""A training corpus from raw documents, in stages that can each be run again from the last one's output.

`run(spark, data_dir)` takes the documents through all stages. Each stage is a function of the
session, the documents so far and the folder with the other tables (labels, benchmark), and writes
its result before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.decontamination import without_benchmark_items
from shelfwise.llm.line_dedup import without_shared_lines
from shelfwise.llm.mixing import mixed_documents
from shelfwise.llm.near_duplicates import without_near_duplicates
from shelfwise.llm.storage import written
from shelfwise.llm.toxicity import without_toxic_documents


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model rejects go."""
    return without_toxic_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that an earlier document has go; `n_chars` follows the text, all other columns stay as they are."""
    own = {c: f"_own_{c}" for c in ("dropped", "n_lines", "n_dropped") if c in docs.columns}
    return without_shared_lines(docs.withColumnsRenamed(own)).selectExpr(
        *("CAST(length(text) AS BIGINT) AS n_chars" if c == "n_chars" else f"`{own.get(c, c)}` AS `{c}`" for c in docs.columns)
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return without_near_duplicates(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return without_benchmark_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the mix takes stay, with the number of times to train on each."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_items),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents of `data_dir` through every stage."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir))
    return docs
