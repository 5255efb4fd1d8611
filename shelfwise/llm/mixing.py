"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the corpus by its weight, but no more than `max_epochs` times its own
words; what is cut off goes to the other sources by weight, until none is above its cap. Documents
are then repeated whole: a source whose target is 1.4 times its words takes each document once and
two in five a second time.

Only DataFrame functions are used. Sources are summed before anything is sorted, and documents are
ranked in small strata, so a source that holds most of the corpus is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import written
from shelfwise.llm.text import WORD_PATTERN

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
_BUCKETS = 64


def source_targets(sources: DataFrame, weights=WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add `target`, the words to take, to one row per source with its `source_size`.

    Sources take the weights in turn, ordered by code point with the null source last. An empty
    source has target 0.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    cap = F.col("source_size") * max_epochs
    # The water level is the one at which the sources that fill up first are full and no other is.
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    later = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(earlier), F.lit(0))
    return (
        sources.withColumn("weight", weight.cast("double"))
        .withColumn("cap", cap)
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("level", left / F.sum("weight").over(later))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))).over(every))
        .withColumn("target", F.least(F.col("cap").cast("double"), F.col("level.level") * F.col("weight")))
        .select("source", "source_size", "target")
    )


def mixing_plan(
    documents: DataFrame, weights=WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 0
) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies.

    Size is the number of words; a null or empty text has size 0. Documents are ranked by size and
    then at random within their source, and copies are dealt evenly along that rank, so the words
    taken come within about one document of the target. The same seed gives the same plan.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast("long")
    shuffled = F.xxhash64("doc_id", F.lit(seed))
    sized = written(documents.select("doc_id", "source", size.alias("size"))).select(
        "*",
        F.floor(F.log2(F.col("size") + 1.0) * 8).alias("size_class"),
        F.pmod(shuffled, F.lit(_BUCKETS)).alias("bucket"),
        shuffled.alias("shuffled"),
    )
    stratum = ["source", "size_class", "bucket"]
    strata = sized.groupBy(*stratum).agg(F.count("*").alias("rows"), F.sum("size").alias("size"))
    targets = source_targets(
        strata.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs
    )
    before = (
        Window.partitionBy("source").orderBy("size_class", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    )
    strata = strata.select(*stratum, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    strata = _null_safe(strata, targets, ["source"])
    rank = F.col("before") + F.row_number().over(Window.partitionBy(*stratum).orderBy("shuffled", "doc_id"))
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    dealt = lambda n: F.floor(epochs * n + offset)
    return (
        _null_safe(sized, strata, stratum)
        .withColumn("rank", rank)
        .withColumn("copies", F.least(dealt(F.col("rank")) - dealt(F.col("rank") - 1), F.lit(max_epochs)).cast("int"))
        .select("doc_id", "source", "size", "source_size", "target", "copies")
    )


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join on keys of which the first can be null."""
    renamed = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    first, *rest = keys
    on = left[first].eqNullSafe(renamed[f"_{first}"])
    for key in rest:
        on &= left[key] == renamed[f"_{key}"]
    return left.join(renamed, on).drop(*(f"_{k}" for k in keys))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents that the mix takes, with `copies`, the times that training should see each."""
    plan = mixing_plan(documents, **options).where("copies > 0").select("doc_id", "copies")
    return documents.drop("copies").join(plan, "doc_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a 1:2:3 mix of all sources takes from each document."""
    plan = mixing_plan(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return plan.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
