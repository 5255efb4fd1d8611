"""Removing lines that several documents share, with an index that can take deletions.

The index has two parts. The reference table is exact: it counts, for every line key, the documents
that hold it, and knows the first of them. In front of it stand cuckoo filters, one for each shard of
the key space, with a 16-bit fingerprint of every shared key. A document's lines are first looked up
in the filters, inside the scan, so that only lines which are probably shared are shuffled to the
table that decides. Inserting and deleting documents adds up references and updates only the filter
entries of keys that became shared or stopped being so.

Filters have a fixed size. A shard that runs full says "maybe" to every key, which costs time but
never a line: the reference table decides about it alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfwise.llm.storage import written
from shelfwise.llm.text import IS_SPACE, LOWER_VALUES, byte_values, owners, span_hashes, text_blocks

MIN_CHARS = 10
SHARDS = 64
BUCKETS = 1 << 14
SLOTS = 4
_KICKS = 200
_SECOND_VALUES = byte_values(2)
_KEY = ["key", "check"]


class CuckooFilter:
    """A set of 64-bit keys with deletion: two buckets of four 16-bit fingerprints for each key.

    A key that was inserted is always found; others are found by chance, about once in 8,000 times.
    When no place is left the filter is `full` and finds every key.
    """

    def __init__(self, stored: bytes | None = None, buckets: int = BUCKETS):
        cells = np.frombuffer(stored, np.uint16).copy() if stored else np.zeros(buckets * SLOTS + 1, np.uint16)
        self.cells, self.table = cells, cells[:-1].reshape(-1, SLOTS)

    @property
    def full(self) -> bool:
        return bool(self.cells[-1])

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marks = (keys >> np.uint64(48)).astype(np.int64) | 1
        first = (keys & np.uint64(len(self.table) - 1)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, bucket, mark):
        return bucket ^ (mark * 0x5BD1E995 & (len(self.table) - 1))

    def find(self, keys: np.ndarray) -> np.ndarray:
        if self.full:
            return np.ones(len(keys), bool)
        marks, first, second = self._places(keys)
        return ((self.table[first] == marks[:, None]) | (self.table[second] == marks[:, None])).any(1)

    def insert(self, keys: np.ndarray) -> None:
        """Add each key once more; a key inserted twice has to be deleted twice."""
        for mark, *buckets in zip(*(x.tolist() for x in self._places(keys)), strict=True):
            for kick in range(_KICKS):
                bucket = buckets[kick % 2] if kick < 2 else self._other(bucket, mark)
                free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = mark
                    break
                if kick:  # both places are taken: put this one in and find a new place for the old one
                    slot = kick % SLOTS
                    mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
            else:
                self.cells[-1] = 1
                return

    def delete(self, keys: np.ndarray) -> None:
        """Take out keys that were inserted before."""
        for mark, *buckets in zip(*(x.tolist() for x in self._places(keys)), strict=True):
            for bucket in buckets:
                held = np.flatnonzero(self.table[bucket] == mark)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break

    def to_bytes(self) -> bytes:
        return self.cells.tobytes()


def _line_keys(data: np.ndarray, offsets: np.ndarray, min_chars: int):
    """Document, number and 128-bit key of each line with at least `min_chars` characters."""
    size = len(data)
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    ends = np.append(starts[1:], size)
    docs = owners(offsets, starts)  # right for lines that aren't empty; the others have no key
    lines_before = np.arange(len(offsets)) + np.searchsorted(breaks, offsets, "left")
    solid = np.flatnonzero(~IS_SPACE[data])
    solid_from = np.searchsorted(solid, starts)
    solid_to = np.searchsorted(solid, ends)
    real = solid_to > solid_from
    starts, docs, number = starts[real], docs[real], (np.arange(len(real)) - lines_before[docs])[real]
    begin, end = solid[solid_from[real]], solid[solid_to[real] - 1] + 1
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long = characters[end] - characters[begin] >= min_chars
    docs, number, begin, end = docs[long], number[long], begin[long], end[long]
    return (
        docs,
        number,
        span_hashes(data, begin, end, LOWER_VALUES),
        span_hashes(data, begin, end, _SECOND_VALUES),
    )


def _shard(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(20)).astype(np.int64) % SHARDS


def document_lines(documents: DataFrame, filters: dict[int, bytes] | None = None, min_chars: int = MIN_CHARS) -> DataFrame:
    """Keyed lines (doc_id, line_no, key, check), or with `filters` only those that are probably shared.

    A key stands for the line without ASCII white space at its ends, A-Z in lower case.
    """
    shared = documents.sparkSession.sparkContext.broadcast(filters) if filters is not None else None

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes = {k: CuckooFilter(v) for k, v in shared.value.items()} if shared else None
        for rows, data, offsets in text_blocks(batches):
            docs, number, key, check = _line_keys(data, offsets, min_chars)
            if probes is not None and len(key):
                shards, maybe = _shard(key), np.zeros(len(key), bool)
                for shard in np.unique(shards):
                    if shard in probes:
                        here = shards == shard
                        maybe[here] = probes[shard].find(key[here])
                docs, number, key, check = docs[maybe], number[maybe], key[maybe], check[maybe]
            ids = rows.column(0).take(pa.array(docs))
            columns = [ids, pa.array(number, pa.int32()), pa.array(key.view(np.int64)), pa.array(check.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line_no", *_KEY])

    return documents.select("doc_id", "text").mapInArrow(lines, "doc_id long, line_no int, key long, check long")


def reference_counts(lines: DataFrame) -> DataFrame:
    """One row for each line key: `first_doc` that holds it and `references`, its number of documents."""
    held = lines.groupBy(*_KEY, "doc_id").agg(F.lit(1).alias("held"))
    return held.groupBy(*_KEY).agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("references"))


def updated_filters(
    changes: DataFrame, filters: dict[int, bytes] | None = None
) -> dict[int, bytes]:
    """Filters after `changes`: keys with `added` true where they became shared, false where they no longer are.

    At most SHARDS filters of fixed size, 8 MB in all, come to the driver.
    """
    before = filters or {}

    def update(shard: tuple[int], changed: pd.DataFrame) -> pd.DataFrame:
        probe = CuckooFilter(before.get(shard[0]))
        keys = changed["key"].to_numpy(np.int64).view(np.uint64)
        added = changed["added"].to_numpy(bool)
        probe.delete(keys[~added])
        probe.insert(keys[added])
        return pd.DataFrame({"shard": [shard[0]], "filter": [probe.to_bytes()]})

    # The same bits as in _shard: 44 remain after the shift, so the remainder is never negative.
    shard = (F.shiftrightunsigned("key", 20) % SHARDS).alias("shard")
    updated = changes.select(shard, "key", "added").groupBy("shard").applyInPandas(update, "shard long, filter binary")
    return before | {r["shard"]: bytes(r["filter"]) for r in updated.collect()}


class LineIndex:
    """The lines of a corpus, kept up to date as documents come and go.

    `lines` has each keyed line of each document, `references` the exact counts. Both are tables of
    the shared work folder; a call that fails leaves the index as it was.
    """

    def __init__(self, spark: SparkSession, min_chars: int = MIN_CHARS):
        self.min_chars = min_chars
        self.lines = spark.createDataFrame([], "doc_id long, key long, check long")
        self.references = reference_counts(self.lines)
        self.filters: dict[int, bytes] = {}

    def insert(self, documents: DataFrame) -> None:
        """Add documents whose doc_id the index doesn't hold yet."""
        new = document_lines(documents, min_chars=self.min_chars).select("doc_id", *_KEY).distinct()
        self._replace(self.lines.unionByName(new))

    def delete(self, doc_ids: DataFrame) -> None:
        """Take documents out; lines that they alone shared with another one are no longer shared."""
        self._replace(self.lines.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti"))

    def _replace(self, lines: DataFrame) -> None:
        lines = written(lines)
        references = written(reference_counts(lines))
        shared = lambda table: table.where("references > 1").select(*_KEY)
        old, new = shared(self.references), shared(references)
        changes = new.join(old, _KEY, "left_anti").withColumn("added", F.lit(True)).unionByName(
            old.join(new, _KEY, "left_anti").withColumn("added", F.lit(False))
        )
        self.filters = updated_filters(changes, self.filters)
        self.lines, self.references = lines, references

    def dropped_lines(self, documents: DataFrame) -> DataFrame:
        """Lines of `documents` that an earlier document of the index has too: doc_id, dropped line numbers."""
        return _dropped(documents, self.references.where("references > 1"), self.filters, self.min_chars)


def _dropped(documents: DataFrame, shared: DataFrame, filters: dict[int, bytes], min_chars: int) -> DataFrame:
    probable = document_lines(documents, filters, min_chars)
    return (
        probable.join(shared, _KEY)
        .where("doc_id != first_doc")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("line_no")).alias("dropped"))
    )


@F.udf(StringType(), useArrow=True)
def _without_lines(text: str, dropped: list[int]) -> str:
    if dropped is None:
        return text or ""
    gone = set(dropped)
    return "\n".join(line for number, line in enumerate((text or "").split("\n")) if number not in gone)


def without_shared_lines(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Documents whose lines of at least `min_chars` characters stay only in the smallest doc_id that has them.

    All columns stay; `text` loses the lines, and `n_lines` (before) and `n_dropped` are new. Lines
    are compared without white space at their ends and with A-Z in lower case. A line that repeats
    within one document only stays. A null text becomes an empty one with one empty line.
    """
    shared = written(reference_counts(document_lines(documents, min_chars=min_chars)).where("references > 1"))
    filters = updated_filters(shared.select(*_KEY, F.lit(True).alias("added")))
    dropped = _dropped(documents, shared, filters, min_chars)
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    kept = documents.drop("dropped", "n_lines", "n_dropped").join(dropped, "doc_id", "left")
    return kept.withColumns(
        {
            "n_lines": F.coalesce(breaks, F.lit(0)).cast("long") + 1,
            "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long"),
            "text": _without_lines("text", "dropped"),
        }
    ).drop("dropped")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses to earlier ones, with a digest of the text that stays."""
    kept = without_shared_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
