"""Near-duplicate documents by bottom-k sketches of their word shingles.

1. Every document becomes the set of its hashed shingles. One hash function serves for all: the
   smallest SKETCH hashes of the set are its sketch. Documents with equal sets form one class, and
   only the class goes on.
2. Inverted lists tell which classes share retained values. Two similar sets share most of their
   sketch, so each class enters only the lists of its rarest values, and a value that a third of the
   corpus has (a licence line, say) makes no candidates.
3. For a candidate pair, the smallest values of both sketches together are a sketch of the union,
   and the share of them that both have estimates the similarity. Pairs far below are dropped.
4. The rest are compared on the full sets of their texts.

A large group of near copies isn't compared pair by pair. All members of a list are first compared
with its most central one, then the ones apart from it with a few others. Of what is still in different
components, short lists are compared pair by pair. Members of longer ones must share one of the rarest
shingles of their full sets: similar sets can differ in few shingles only, so a text with more shingles of
its own than that has no partner left, however many others share a licence or a template with it.

The sketches of two sets at the threshold share fewer values than OVERLAP asks for about once in a
hundred million pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.storage import likely_rows, rows_without, written
from shelfwise.llm.text import mixed, owners, span_hashes, text_blocks, words

SKETCH = 48
BLOCK = 1 << 18  # bytes of text that a task splits at a time
OVERLAP = 5 / 12
ESTIMATE = 0.45
HUBS = (1, 3)
SHORT_LIST = 8
_BAND = math.log(1.01)  # sizes of sets are told apart in steps of 1%
_MULTIPLIERS = np.random.default_rng(5).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each document; fewer words than `width` make one shingle."""
    starts, ends = words(data, offsets)
    hashes = span_hashes(data, starts, ends)
    bounds = np.searchsorted(owners(offsets, starts), np.arange(len(offsets)))
    count = len(hashes) - width + 1
    joined = np.zeros(max(count, 0), np.uint64)
    for i in range(width if count > 0 else 0):
        joined += hashes[i : i + count] * _MULTIPLIERS[i]
    joined = mixed(joined)
    found = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= width:
            shingles = np.sort(joined[a : b - width + 1])
            found.append(shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])])
        else:
            short = (hashes[a:b] * _MULTIPLIERS[: b - a]).sum(keepdims=True) + np.uint64(b - a)
            found.append(mixed(short) if b > a else short[:0])
    return found


def shingle_sketches(documents: DataFrame, width: int) -> DataFrame:
    """One row for each document: n_shingles, two digests of the whole set, and its sketch."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, limit=BLOCK):
            sets = _sets(data, offsets, width)
            sums = np.array([[s.sum(), (s * (s >> np.uint64(7) | np.uint64(1))).sum()] for s in sets], np.uint64)
            columns = [
                rows.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                *(pa.array(c.view(np.int64)) for c in sums.T.copy()),
                pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest_a", "digest_b", "sketch"])

    schema = "doc_id long, n_shingles long, digest_a long, digest_b long, sketch array<long>"
    return documents.select("doc_id", "text").mapInArrow(sketch, schema)


def _rare_values(classes: DataFrame) -> DataFrame:
    """Inverted lists (value, id, own): each class with the rarest of its retained values.

    `own` is the number of its retained values that no other class has.

    Sets whose sketches share OVERLAP of their values share at least one of these.
    """
    postings = classes.select("id", F.explode("sketch").alias("value"))
    frequency = postings.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    size = F.size("sketch")
    unique = size - F.count("*").over(Window.partitionBy("id"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("n", "value"))
    return (
        postings.join(frequency, "value")
        .join(classes, "id")
        .withColumn("own", unique)
        .withColumn("place", F.col("own") + place)
        .where(F.col("place") <= size - F.greatest(F.lit(1), F.floor(size * OVERLAP)) + 1)
        .select("value", "id", "own")
    )


def _open(lists: DataFrame, keys: list[str]) -> DataFrame:
    """The lists that hold several components, with `main`, the smallest of these, and the number of entries."""
    counts = lists.groupBy(*keys).agg(
        F.min("component_id").alias("main"), F.max("component_id").alias("last"), F.count("*").alias("entries")
    )
    return lists.join(counts.where("main != last").drop("last"), keys)


def _across(lists: DataFrame) -> DataFrame:
    """Pairs (a, b) of one list and different components.

    `lists` has value, band, partner, id and component_id. An entry meets those of the band that it names as
    its partner and that name its own.
    """
    keys = ["value", "low", "high"]
    both = lists.withColumn("low", F.least("band", "partner")).withColumn("high", F.greatest("band", "partner"))
    apart = written(_open(both, keys).select("value", "band", "partner", "id", "component_id", "main"))
    others = apart.where("component_id != main").select(
        "value", F.col("partner").alias("band"), F.col("band").alias("partner"), F.col("id").alias("x"), F.col("component_id").alias("cx")
    )
    return (
        apart.join(others, ["value", "band", "partner"])
        .where("component_id != cx AND (component_id = main OR id < x)")
        .select(F.least("id", "x").alias("a"), F.greatest("id", "x").alias("b"))
    )


def _rare_shingles(classes: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Inverted lists of full sets: (value, band, partner, id, component_id), from classes of id and component_id.

    Two sets of s and t shingles are similar only if they share percent * (s + t) / (100 + percent). With
    all shingles in one order, rarest first, such sets share one of the first s - that + 1. How many these are
    depends on the partner's size, so there is an entry for each band of sizes that a partner can have.
    """

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, limit=BLOCK):
            sets = [pa.array(s.view(np.int64)) for s in _sets(data, offsets, width)]
            lengths = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
            values = pa.ListArray.from_arrays(lengths, pa.concat_arrays(sets))
            yield pa.RecordBatch.from_arrays([rows.column(0), values], ["id", "shingles"])

    texts = likely_rows(documents.select("doc_id", "text"), classes.select("id"), "doc_id")
    sets = texts.mapInArrow(shingles, "id long, shingles array<long>").join(classes, "id")
    postings = written(sets.select("id", "component_id", F.size("shingles").alias("size"), F.explode("shingles").alias("value")))
    frequency = postings.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    shared = F.count("*").over(Window.partitionBy("id"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("n", "value"))
    ranked = postings.join(frequency, "value").withColumn("place", F.col("size") - shared + place)
    band = lambda size: F.floor(F.log(size) / _BAND).cast("int")
    partner = F.sequence(band(F.col("size") * percent / 100) - 1, band(F.col("size") * 100 / percent) + 1)
    least = F.greatest(F.floor(F.exp(F.col("partner") * _BAND) * (1 - 1e-9)), F.ceil(F.col("size") * percent / 100))
    needed = F.ceil(percent * (F.col("size") + least) / (100 + percent) - 1e-6)
    first = written(ranked.where(f"place <= size - ceil(size * {percent} / 100) + 1"))
    return (
        _open(first, ["value"])
        .withColumn("band", band(F.col("size")))
        .withColumn("partner", F.explode(partner))
        .where(F.col("place") <= F.col("size") - needed + 1)
        .select("value", "band", "partner", "id", "component_id")
    )


def _links(pairs: DataFrame, classes: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose full sets are similar enough."""
    side = lambda name: classes.select(F.col("id").alias(name), F.col("sketch").alias(f"s{name}"), F.col("n_shingles").alias(f"n{name}"))
    union = F.slice(F.array_sort(F.array_union("sa", "sb")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect("sa", "sb"), union))
    likely = written(
        pairs.distinct()
        .join(side("a"), "a")
        .join(side("b"), "b")
        .where(f"100 * least(na, nb) >= {percent} * greatest(na, nb)")
        .where(shared >= F.size(union) * ESTIMATE)
        .select("a", "b")
    )
    ids = likely.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = likely_rows(documents.select("doc_id", "text"), ids, "doc_id")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                left, right = (
                    [s for _, *block in text_blocks([rows], side, BLOCK) for s in _sets(*block, width)] for side in ("ta", "tb")
                )
                both = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right, strict=True)]
                same = [100 * n >= percent * (len(x) + len(y) - n) for n, x, y in zip(both, left, right, strict=True)]
                yield rows.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    return (
        likely.join(texts.toDF("a", "ta"), "a")
        .join(texts.toDF("b", "tb"), "b")
        .select("a", "b", "ta", "tb")
        .mapInArrow(verify, "a long, b long")
    )


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Components after further links; each earlier one counts as links to its smallest id."""
    return connected_components(links.unionByName(groups.toDF("a", "b")))


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by shingle sets with a Jaccard similarity of at least `percent` hundredths.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and kept,
    true for that document. Words are runs of anything but ASCII white space, with A-Z in lower
    case. A null or empty text, or one without words, has no shingle and is linked with nothing.
    """
    sets = written(shingle_sketches(documents, width))
    same = ["n_shingles", "digest_a", "digest_b"]
    firsts = sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"))
    members = written(sets.drop("sketch").join(firsts, same, "left").select("doc_id", "n_shingles", F.coalesce("id", "doc_id").alias("id")))
    distinct = members.where("doc_id = id AND n_shingles > 0").select("id")
    classes = sets.withColumnRenamed("doc_id", "id").join(distinct, "id").select("id", "n_shingles", "sketch")
    lists = written(_rare_values(classes))

    # Each turn compares a list's members with a few of them, and only across components.
    groups = documents.sparkSession.createDataFrame([], "id long, component_id long")
    grouped = lists.withColumn("component_id", F.col("id"))
    for turn, count in enumerate(HUBS):
        order = [F.xxhash64("id", F.lit(i)) if turn else F.struct("own", "id") for i in range(count)]
        chosen = F.array_distinct(F.array(*(F.min_by(F.struct("id", "component_id"), by) for by in order)))
        hubs = grouped.groupBy("value").agg(chosen.alias("hubs"))
        near_hub = (
            grouped.join(hubs, "value").withColumn("hub", F.explode("hubs")).where("component_id != hub.component_id")
        )
        pairs = near_hub.select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b"))
        found = written(_links(pairs, classes, documents, width, percent))
        if found.count():
            groups = _merged(groups, found)
            grouped = written(
                lists.join(groups, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
            )

    open_lists = written(_open(grouped, ["value"]).select("value", "id", "component_id", "entries"))
    in_long = written(open_lists.where(F.col("entries") > SHORT_LIST).select("id", "component_id").distinct())
    long_pairs = _across(_rare_shingles(in_long, documents, width, percent))
    short = open_lists.where(F.col("entries") <= SHORT_LIST).withColumns({"band": F.lit(0), "partner": F.lit(0)})
    open_pairs = _across(short).unionByName(long_pairs)
    more = written(_links(open_pairs, classes, documents, width, percent))
    if more.count():
        groups = _merged(groups, more)
    return (
        members.join(groups, "id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def without_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id; all columns kept."""
    copies = near_duplicate_groups(documents, **options).where("NOT kept").select("doc_id")
    return rows_without(documents, written(copies), "doc_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by shingles of four words."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), width=4)
