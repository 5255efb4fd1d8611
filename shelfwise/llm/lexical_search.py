"""Ranked lexical search: the best documents for each query text, by weighted terms.

A first pass over the documents keeps the counts of the terms that any query has. The second one
builds posting lists over segments of documents, with a range-maximum table: for any stretch of a
list it gives the posting with the greatest impact. A query starts with the whole segment as one
interval of documents. The sum of its terms' maxima bounds the score of every document inside. The
most promising interval is split at the document with the greatest single impact, which is scored in
full, and what lies on both sides of it gets new bounds. Intervals that can't reach the best documents
found so far are never looked into.

Each task keeps the best documents of its own segments, so only a few rows for each query and task are
shuffled. Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import written
from shelfwise.llm.text import owners, runs, span_hashes, text_blocks

BLOCK_TERMS = 1 << 20  # terms of the queries that are searched together; they are broadcast
SEGMENT_POSTINGS = 1 << 20  # postings for which a task builds its tables at a time
_NO_ID = np.iinfo(np.int64).max  # stands for a null doc_id, which comes last
_RESULT = "item_id long, rank int, doc_id long, score long"

#: 1 for the bytes of terms: ASCII letters and digits, and every character beyond ASCII.
_TERM_BYTES = np.zeros(256, np.uint8)
_TERM_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each term; A-Z count as a-z."""
    starts, ends = runs(data, offsets, _TERM_BYTES)
    return owners(offsets, starts), span_hashes(data, starts, ends)


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def query_terms(items: DataFrame) -> DataFrame:
    """The distinct terms of each item_id, as sorted hashes; items without a term have no row.

    Texts that share an item_id are one query with the terms of all of them.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            texts, keys = _terms(data, offsets)
            columns = [rows.column(0).take(pa.array(texts)), pa.array(keys.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "term"])

    terms = items.select("item_id", "text").mapInArrow(hashed, "item_id long, term long")
    return terms.groupBy("item_id").agg(F.sort_array(F.collect_set("term")).alias("terms"))


def _query_blocks(items: DataFrame, limit: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Queries in blocks of about `limit` terms, of which the driver holds one at a time."""
    block, size = [], 0
    for row in query_terms(items).toLocalIterator():
        block.append((row["item_id"], np.array(row["terms"], np.int64).view(np.uint64)))
        size += len(row["terms"])
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def term_counts(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Number of terms of each document (`size`), and how often it has those of the sorted `vocabulary`.

    `terms` are places in the vocabulary, `counts` their occurrences.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for rows, data, offsets in text_blocks(batches):
            docs, keys = _terms(data, offsets)
            places = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            held = known[places] == keys
            pairs, counts = np.unique(docs[held] * len(known) + places[held], return_counts=True)
            each = np.bincount(pairs // len(known), minlength=len(rows))
            columns = [
                rows.column(0),
                pa.array(np.bincount(docs, minlength=len(rows)), pa.int64()),
                _lists(pairs % len(known), each, pa.int32()),
                _lists(counts, each, pa.int32()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "terms", "counts"])

    schema = "doc_id long, size long, terms array<int>, counts array<int>"
    return documents.select("doc_id", "text").mapInArrow(count, schema)


class Segment:
    """Posting lists of some documents, with the place of the greatest impact for any stretch of a list.

    A posting is a document's number in the segment and the impact of the term there. `peaks[level, i]`
    is the first posting with the greatest impact among the 2**level ones from i on.
    """

    def __init__(self, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, vocabulary: int):
        self.span = int(docs.max(initial=0)) + 1
        keys = terms.astype(np.int64) * self.span + docs
        order = np.argsort(keys, kind="stable")
        self.keys, self.docs, self.impacts = keys[order], docs[order], impacts[order]
        self.lists = np.searchsorted(self.keys, np.arange(vocabulary + 1) * self.span)
        longest = int(np.diff(self.lists).max(initial=1))
        self.peaks = np.tile(np.arange(len(keys), dtype=np.int32), (max(longest, 1).bit_length(), 1))
        for level in range(1, len(self.peaks)):
            half = 1 << (level - 1)
            left, right = self.peaks[level - 1, :-half], self.peaks[level - 1, half:]
            self.peaks[level, :-half] = np.where(self.impacts[right] > self.impacts[left], right, left)

    def peak(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The posting with the greatest impact of each stretch, none of which is empty."""
        level = np.frexp((ends - starts).astype(np.float64))[1] - 1
        left, right = self.peaks[level, starts], self.peaks[level, ends - (1 << level)]
        return np.where(self.impacts[right] > self.impacts[left], right, left)

    def search(self, terms: np.ndarray, best: Best) -> None:
        """Offer `best` every document that can still be among the best for the `terms`."""
        todo = self._intervals(np.zeros(len(terms), np.int64), self.lists[terms], self.lists[terms + 1])
        while len(todo[0]):
            bounds, firsts, splits, owner, starts, ends = todo
            open_ = best.could_hold(bounds, firsts)
            # The most promising quarter is split next; its scores may close the others.
            rank = np.empty(len(bounds), np.int64)
            rank[np.argsort(-bounds, kind="stable")] = np.arange(len(bounds))
            now = open_ & (rank <= max(16, len(bounds) // 4))
            mine, later = now[owner], (open_ & ~now)[owner]
            renumbered = np.cumsum(now) - 1
            part, start, end = renumbered[owner[mine]], starts[mine], ends[mine]
            split = splits[now]
            wanted = self.keys[start] // self.span * self.span + split[part]
            at = np.searchsorted(self.keys, wanted)
            held = self.keys[np.minimum(at, len(self.keys) - 1)] == wanted
            scores = np.zeros(len(split), np.int64)
            np.add.at(scores, part[held], self.impacts[at[held]])
            best.offer(scores, split)
            # Left and right of each split, and the intervals that wait.
            count = len(split)
            todo = self._intervals(
                np.concatenate([part, part + count, (np.cumsum(open_ & ~now) - 1)[owner[later]] + 2 * count]),
                np.concatenate([start, at + held, starts[later]]),
                np.concatenate([at, end, ends[later]]),
            )

    def _intervals(self, owner: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Bound, first document and split of each interval, and its stretches of posting lists.

        `owner` says which stretches belong together; empty ones fall away.
        """
        real = ends > starts
        order = np.flatnonzero(real)[np.argsort(owner[real], kind="stable")]
        owner, starts, ends = owner[order], starts[order], ends[order]
        begins = np.flatnonzero(np.diff(owner, prepend=-1))
        owner = np.cumsum(np.diff(owner, prepend=-1) > 0) - 1
        if not len(begins):
            return (begins,) * 6
        peaks = self.peak(starts, ends)
        impacts = self.impacts[peaks]
        bounds = np.add.reduceat(impacts, begins)
        highest = np.maximum.reduceat(impacts, begins)
        places = np.where(impacts == highest[owner], self.docs[peaks], self.span)
        return bounds, np.minimum.reduceat(self.docs[starts], begins), np.minimum.reduceat(places, begins), owner, starts, ends


class Best:
    """The `k` documents with the highest scores above 0, equal ones by doc_id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.segment = self.ids

    def could_hold(self, bounds: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Whether a document from number `firsts` of the segment on, with a score up to `bounds`, can enter."""
        if len(self.ids) < self.k:
            return bounds > 0
        last = self.scores[-1]
        return (bounds > last) | ((bounds == last) & (self.segment[firsts] < self.ids[-1]))

    def offer(self, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, self.segment[docs]])
        order = np.lexsort((ids, -scores))[: self.k]
        order = order[scores[order] > 0]
        self.scores, self.ids = scores[order], ids[order]


def _impacts(weights: np.ndarray, counts: np.ndarray, sizes: np.ndarray, documents: int, length: int) -> np.ndarray:
    """What a term adds to a document's score: more for rare terms, frequent ones and short documents."""
    damping = 100 - 90 + 90 * sizes * documents // length
    return weights * (1_000_000_000 * counts // (1000 * counts + 8 * damping))


def _best_of_task(
    counted: DataFrame, queries: list[tuple[int, np.ndarray]], weights: np.ndarray, documents: int, length: int, k: int
) -> DataFrame:
    """The best `k` documents of each query within each task: item_id, doc_id, score."""
    shared = counted.sparkSession.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best = [Best(k) for _ in queries]
        for segment in _segments(batches):
            ids, sizes, each, terms, counts = segment
            order = np.argsort(ids, kind="stable")  # numbers follow the doc_ids, so the first one wins a tie
            number = np.empty(len(ids), np.int64)
            number[order] = np.arange(len(ids))
            impacts = _impacts(weights[terms], counts, np.repeat(sizes, each), documents, length)
            lists = Segment(np.repeat(number, each), terms, impacts, len(weights))
            for (_, wanted), found in zip(queries, best, strict=True):
                found.segment = ids[order]
                lists.search(wanted, found)
        items = [item for (item, _), found in zip(queries, best, strict=True) for _ in found.ids]
        ids, scores = (np.concatenate([getattr(found, part) for found in best]) for part in ("ids", "scores"))
        columns = [pa.array(items, pa.int64()), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)]
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return counted.where("size(terms) > 0").mapInArrow(search, "item_id long, doc_id long, score long")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Rows of `term_counts` as arrays, gathered up to SEGMENT_POSTINGS postings."""
    held, postings = [], 0
    for batch in batches:
        ids, sizes, terms, counts = batch.columns
        flat = lambda lists: lists.flatten().to_numpy().astype(np.int64)
        rows = (ids.fill_null(_NO_ID).to_numpy(), sizes.to_numpy(), terms.value_lengths().to_numpy())
        held.append((*rows, flat(terms), flat(counts)))
        postings += len(held[-1][-1])
        if postings >= SEGMENT_POSTINGS:
            yield tuple(np.concatenate(c) for c in zip(*held, strict=True))
            held, postings = [], 0
    if postings:
        yield tuple(np.concatenate(c) for c in zip(*held, strict=True))


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The `k` documents with the highest scores above 0 for each item: item_id, rank, doc_id, score.

    Equal scores are ranked by doc_id. Null and empty texts have no terms; such items find nothing,
    and such documents are never found. A doc_id given twice counts as two documents.
    """
    spark = documents.sparkSession
    results = []
    for block in _query_blocks(items, block_terms):
        vocabulary = np.unique(np.concatenate([terms for _, terms in block]))
        queries = [(item, np.searchsorted(vocabulary, terms)) for item, terms in block]
        counted = written(term_counts(documents, vocabulary))
        total = counted.where("size > 0").agg(F.count("*").alias("documents"), F.sum("size").alias("length")).first()
        if not total["documents"]:
            continue
        holders = np.zeros(len(vocabulary), np.int64)
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            holders[row["term"]] = row["count"]
        n = total["documents"]
        weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
        results.append(written(_best_of_task(counted, queries, weights, n, total["length"], k)))
    if not results:
        return spark.createDataFrame([], _RESULT)
    in_order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, results).withColumn("rank", F.row_number().over(in_order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for the text of each benchmark item."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return ranked_documents(read("documents"), read("benchmark"))
