"""Hashed terms of texts, for classifiers that learn from labelled documents.

A term is a run of letters and digits, with A-Z in lower case, or a run of punctuation; with
`pairs`, neighbouring terms count as further terms, and so does a term that repeats at once. Each
document has a set of term numbers below 2**bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import IS_SPACE, mixed, owners, runs, span_hashes, text_blocks

BITS = 20
MAX_LABELLED = 16_000
MIN_TEXTS = 5

_KINDS = np.full(256, 2, np.uint8)
_KINDS[128:] = 1
_KINDS[[c for c in range(128) if chr(c).isalnum()]] = 1
_KINDS[IS_SPACE] = 0
_REPEAT = np.uint64(0x5851F42D4C957F2D)


def hashed_terms(data: np.ndarray, offsets: np.ndarray, pairs: bool) -> tuple[np.ndarray, np.ndarray]:
    """Document and number of each term of the texts, repeats included."""
    starts, ends = runs(data, offsets, _KINDS)
    hashes, docs = span_hashes(data, starts, ends), owners(offsets, starts)
    if pairs and len(docs) > 1:
        first, second = hashes[:-1], hashes[1:]
        pair = np.where(first == second, _REPEAT, mixed(first * np.uint64(3) + second))
        same = docs[1:] == docs[:-1]
        hashes, docs = np.concatenate([hashes, pair[same]]), np.concatenate([docs, docs[1:][same]])
    return docs, (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def distinct(docs: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each term of each document once, ordered by document."""
    keys = np.sort((docs << BITS) | numbers)
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return keys >> BITS, keys & ((1 << BITS) - 1)


def labelled_terms(
    documents: DataFrame, labels: DataFrame, pairs: bool, limit: int = MAX_LABELLED
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Term sets and labels of at most `limit` labelled documents, chosen by a hash of their doc_id.

    Returns the numbers of all terms found in at least MIN_TEXTS of these documents, each document's
    terms as places in that list, and the labels. `labels` has doc_id and label; rows with a null in either are left out. The limit bounds what
    is sent to each task and what comes to the driver, whatever the size of the corpus.
    """
    chosen = labels.dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            docs, numbers = distinct(*hashed_terms(data, offsets, pairs))
            bounds = np.searchsorted(docs, np.arange(rows.num_rows + 1))
            sets = [numbers[a:b].astype(np.int32).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(sets, pa.binary())], ["doc_id", "label", "terms"])

    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = texts.select("doc_id", "label", "text").mapInArrow(terms, "doc_id long, label int, terms binary")
    rows = sorted(found.collect(), key=lambda r: (r["doc_id"], r["terms"]))
    texts = [np.frombuffer(r["terms"], np.int32) for r in rows]
    counts = np.bincount(np.concatenate([*texts, np.zeros(0, np.int32)]), minlength=1 << BITS)
    frequent = counts >= MIN_TEXTS
    place = np.cumsum(frequent) - 1
    texts = [place[t[frequent[t]]] for t in texts]
    return np.flatnonzero(frequent), texts, np.array([r["label"] for r in rows], float)


def scored(
    documents: DataFrame, score: Callable[[np.ndarray, np.ndarray, int], np.ndarray], terms: np.ndarray, pairs: bool
) -> DataFrame:
    """Add `score` to the documents' columns.

    The model uses the numbers in `terms`. `score` gets, for each of these in each document, the
    document and the term's place in `terms`, and the number of documents. It is sent to each task.
    """
    columns = [f for f in documents.schema.fields if f.name != "score"]
    schema = documents.select(*(f.name for f in columns)).withColumn("score", F.lit(0.0)).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(1 << BITS, -1)
        place[terms] = np.arange(len(terms))
        for rows, data, offsets in text_blocks(batches):
            docs, numbers = hashed_terms(data, offsets, pairs)
            known = place[numbers] >= 0
            docs, numbers = distinct(docs[known], numbers[known])
            values = score(docs, place[numbers], rows.num_rows)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(values, pa.float64())], [*rows.schema.names, "score"])

    return documents.select(*(f.name for f in columns)).mapInArrow(add, schema)


def held_out(parts: int, part: int):
    """Whether a document is kept from training: one fold of `parts`, by the CRC-32 of its doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class FollowTheLeader:
    """Follow-the-regularised-leader weights of a logistic model over term numbers (proximal form).

    `l1` keeps the weight of a term at zero until the labels speak clearly for it, so long texts
    gather no noise from thousands of neutral words.
    """

    def __init__(self, terms: int, rate: float, l1: float, l2: float):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.pull = np.zeros(terms)
        self.squares = np.zeros(terms)

    def weights(self, terms=slice(None)) -> np.ndarray:
        pull, squares = self.pull[terms], self.squares[terms]
        size = np.maximum(np.abs(pull) - self.l1, 0)
        return -np.sign(pull) * size / ((1 + np.sqrt(squares)) / self.rate + self.l2)

    def learn(self, terms: np.ndarray, weights: np.ndarray, error: float) -> None:
        """Take in one document whose `terms` had these `weights`; error: its score less its label."""
        before = self.squares[terms]
        step = (np.sqrt(before + error * error) - np.sqrt(before)) / self.rate
        self.pull[terms] += error - step * weights
        self.squares[terms] = before + error * error
