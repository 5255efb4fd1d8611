"""Removing passages that occurred before, anywhere in the corpus, byte by byte.

A passage is any string of LENGTH bytes. Suffixes are sorted to that depth, and of equal ones only the
first in the corpus stays. Sorting every suffix of a large corpus together isn't needed:

1. Each LENGTH-byte window is assigned to an anchor, the GRAM-byte string in it with the smallest
   hash. Equal windows have equal anchors, and neighbouring windows mostly share one.
2. Only anchors that occur at least twice can belong to a repeat. The text around them, and no other,
   is shuffled by anchor. Where a block of texts has the same piece of text again and again, only the
   first is compared with other blocks; a line that is everywhere doesn't flood its anchor's task.
   An anchor with over FREQUENT pieces is dealt out further, by the bytes of each single window; only
   windows that are repeated themselves, and the first of each in a block, are shuffled.
3. There suffixes are sorted deep-shallow: the first bytes by multikey quicksort, eight bytes at a
   time; groups that still agree, which are mostly true repeats, by blind tries. A trie compares each
   suffix with one member of its group and branches where they first differ.

Copies of whole documents are found before that and don't take part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from shelfwise.llm.storage import likely_rows, rows_without, written
from shelfwise.llm.text import byte_values, gram_hashes, span_hashes, text_blocks

LENGTH = 100
GRAM = 20
SHALLOW = 16
BIN_ROWS = 3_000  # their text, and what is computed for each byte of it, stays in the processor's cache
CACHED = 1 << 16  # bytes of text
FREQUENT = 10_000
_VALUES = byte_values(3, lower=False)
_PLACE_BITS = 30
_MAP_BITS = 27


def _segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: document, first and last window start, the anchor's place and hash.

    A few texts are searched at a time, so that what is computed for every byte stays in the processor's cache.
    """
    parts, start = [_segments_of_few(data[:0], offsets)], 0
    while start < len(offsets) - 1:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + CACHED, "right")) - 1)
        begin = offsets[start]
        found = _segments_of_few(data[begin : offsets[end]], offsets[start : end + 1] - begin)
        parts.append((found[0] + start, *(x + begin for x in found[1:4]), found[4]))
        start = end
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def _segments_of_few(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    if len(data) < LENGTH:
        return tuple(np.zeros(0, kind) for kind in (int, int, int, int, np.uint64))
    grams = gram_hashes(data, GRAM, _VALUES)
    places = np.arange(len(grams))
    low = np.uint64((1 << _PLACE_BITS) - 1)
    least, width = (grams & ~low) | places.astype(np.uint64), 1
    while width < LENGTH - GRAM + 1:  # the smallest of ever more neighbours; of equal ones the first
        step = min(width, LENGTH - GRAM + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least & low).astype(np.int64)
    sizes = np.diff(offsets)
    docs = np.repeat(np.arange(len(sizes)), sizes)[: len(anchor)]
    starts = np.flatnonzero(np.repeat(offsets[1:], sizes)[: len(anchor)] - places[: len(anchor)] >= LENGTH)
    if not len(starts):
        return _segments_of_few(data[:0], offsets)
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) > 1) | (np.diff(anchor[starts]) != 0)
    first, last = starts[new], starts[np.append(np.flatnonzero(new)[1:], len(starts)) - 1]
    return docs[first], first, last, anchor[first], grams[anchor[first]]


def _group(*keys: np.ndarray) -> np.ndarray:
    """Number of each row's group of equal keys, in the order of the keys."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(new)
    return groups


def equal_suffixes(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Number of the class of each suffix: those of one group whose first `depth` bytes are equal.

    `depth` is at least SHALLOW + 8, and every suffix has as many bytes.
    """
    word = data.astype(np.uint64)  # eight bytes from each place on, as one sortable number
    for size in (1, 2, 4):
        word = (word[:-size] << np.uint64(8 * size)) | word[size:]
    for shallow in range(0, SHALLOW, 8):
        groups = _group(groups, word[starts + shallow])
    deep = [*range(SHALLOW, depth - 8, 8), depth - 8]
    classes, settled = np.empty(len(starts), np.int64), 0
    rows = np.arange(len(starts))
    while len(rows):
        member = np.empty(int(groups.max()) + 1, np.int64)
        member[groups[::-1]] = rows[::-1]
        branch, at = np.full(len(rows), len(deep)), np.zeros(len(rows), np.uint64)
        same = np.arange(len(rows))
        for place, offset in enumerate(deep):
            own = word[starts[rows[same]] + offset]
            differs = own != word[starts[member[groups[same]]] + offset]
            branch[same[differs]], at[same[differs]] = place, own[differs]
            same = same[~differs]
        classes[rows[same]] = settled + groups[same]
        settled += len(member)
        left = branch < len(deep)
        rows, groups = rows[left], _group(groups[left], branch[left], at[left])
    return classes


def _repeats(rows: pa.Table) -> pa.Table:
    """Byte ranges of documents that are covered by windows with an earlier equal one among `rows`."""
    again = rows.filter(pc.is_null(rows["piece"]))
    again = pa.table(
        {"doc_id": again["doc_id"], "begin": again["start"], "end": pc.add(again["start"], again["size"])}
    )
    rows = rows.filter(pc.is_valid(rows["piece"]))
    if not rows.num_rows:
        return again
    rows = rows.sort_by([("doc_id", "ascending"), ("start", "ascending")]).combine_chunks()
    ids, begin, skip = (rows[name].to_numpy() for name in ("doc_id", "start", "skip"))
    pieces = rows["piece"].chunk(0)
    offsets = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset : pieces.offset + len(pieces) + 1].astype(np.int64)
    data = np.frombuffer(pieces.buffers()[2], np.uint8)
    counts = np.diff(offsets) - LENGTH + 1
    piece = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    # Equal windows have their anchor at the same distance.
    classes = equal_suffixes(data, offsets[piece] + place, _group(rows["anchor"].to_numpy()[piece], skip[piece] - place))
    first = np.empty(int(classes.max()) + 1, np.int64)
    first[classes[::-1]] = np.arange(len(classes))[::-1]
    later = np.flatnonzero(first[classes] != np.arange(len(classes)))
    new = np.ones(len(later), bool)
    new[1:] = (np.diff(later) > 1) | (np.diff(piece[later]) > 0)
    ends = np.append(np.flatnonzero(new)[1:], len(later)) - 1 if len(later) else np.zeros(0, int)
    start, stop = later[new], later[ends]
    found = pa.table(
        {
            "doc_id": ids[piece[start]],
            "begin": begin[piece[start]] + place[start],
            "end": begin[piece[stop]] + place[stop] + LENGTH,
        }
    )
    return pa.concat_tables([found, again])


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = (hashes >> np.uint64(64 - _MAP_BITS)).astype(np.int64)
    return bitmap[bit >> 3] >> (bit & 7) & 1 == 1


def _windows(data: np.ndarray, docs: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Document, start and hash of each window of some runs."""
    size = last - first + 1
    places = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
    return np.repeat(docs, size), places, span_hashes(data, places, places + LENGTH, _VALUES)


def _counts(documents: DataFrame, frequent: np.ndarray | None = None) -> DataFrame:
    """How often each anchor occurs, or each window of the `frequent` anchors; and in how many blocks of texts."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_blocks(batches):
            docs, first, last, _, hashes = _segments(data, offsets)
            if shared.value is not None:
                often = _marked(shared.value, hashes)
                hashes = _windows(data, docs[often], first[often], last[often])[-1]
            anchors, times = np.unique(hashes.view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(times)], ["anchor", "n"])

    counts = documents.select("text").mapInArrow(count, "anchor long, n long").groupBy("anchor")
    return counts.agg(F.sum("n").alias("n"), F.count("*").alias("blocks"))


def _bitmap(anchors: DataFrame) -> np.ndarray:
    """Which of 2**27 hash values occur: 16 MB, whatever the number of anchors."""
    bit = F.shiftrightunsigned("anchor", 64 - _MAP_BITS)
    words = anchors.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).cast("int").alias("word"))
    found = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 AS int))")).alias("set")).toArrow()
    bitmap = np.zeros(1 << (_MAP_BITS - 6), np.int64)
    bitmap[found["word"].to_numpy()] = found["set"].to_numpy()
    return bitmap.view(np.uint8)


def _single_windows(
    data: np.ndarray, ids: np.ndarray, windows: tuple[np.ndarray, ...]
) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """The first of each class of equal windows: document, start and hash; and runs of the others: document, first and last start."""
    order = np.lexsort((windows[1], ids[windows[0]]))
    docs, places, hashes = (x[order] for x in windows)
    later = np.zeros(len(docs), bool)
    if len(docs):
        later[:] = True
        later[np.unique(equal_suffixes(data, places, _group(hashes)), return_index=True)[1]] = False
    again = np.flatnonzero(later)
    new = np.ones(len(again), bool)
    new[1:] = (np.diff(again) > 1) | (np.diff(places[again]) != 1)
    ends = np.append(np.flatnonzero(new)[1:], len(again))[: np.count_nonzero(new)] - 1
    return (docs[~later], places[~later], hashes[~later]), (docs[again[new]], places[again[new]], places[again[ends]])


def _pieces(documents: DataFrame, repeated: np.ndarray, frequent: np.ndarray, windows: np.ndarray) -> DataFrame:
    """Text around anchors that are probably repeated; skip: bytes from its start to the anchor.

    The piece is null where the same one starts earlier in the same block of texts. For `frequent` anchors
    each piece is one of the `windows` that are probably repeated, and its own anchor.
    """
    shared = documents.sparkSession.sparkContext.broadcast((repeated, frequent, windows))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, frequent, windows = shared.value
        for rows, data, offsets in text_blocks(batches):
            segments, all_ids = _segments(data, offsets), rows.column(0)
            often = _marked(frequent, segments[-1])
            single = _windows(data, *(x[often] for x in segments[:3]))
            maybe = _marked(windows, single[-1])
            ones, again = _single_windows(data, all_ids.to_numpy(), tuple(x[maybe] for x in single))
            maybe = _marked(repeated, segments[-1]) & ~often
            docs, first, last, places, anchors = (x[maybe] for x in segments)
            text = data.tobytes()
            pieces = [text[a : b + LENGTH] for a, b in zip(first.tolist(), last.tolist(), strict=True)]
            skip, seen = (places - first).tolist(), set()
            for i in np.lexsort((first, all_ids.take(pa.array(docs)).to_numpy())).tolist():
                same = skip[i], pieces[i]
                if same in seen:
                    pieces[i] = None
                seen.add(same)
            pieces += [text[a : a + LENGTH] for a in ones[1].tolist()] + [None] * len(again[0])
            docs = np.concatenate([docs, ones[0], again[0]])
            first, last = np.concatenate([first, ones[1], again[1]]), np.concatenate([last, ones[1], again[2]])
            anchors = np.concatenate([anchors, ones[2], np.zeros(len(again[0]), np.uint64)])
            columns = [
                pa.array(anchors.view(np.int64)),
                all_ids.take(pa.array(docs)),
                pa.array(first - offsets[docs]),
                pa.array(skip + [0] * (len(docs) - len(skip)), pa.int64()),
                pa.array(last - first + LENGTH),
                pa.array(pieces, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id", "start", "skip", "size", "piece"])

    schema = "anchor long, doc_id long, start long, skip long, size long, piece binary"
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """Byte ranges (doc_id, begin, end) covered by LENGTH-byte strings that also start earlier.

    Earlier means in a document with a smaller doc_id, or before in the same one. Ranges can overlap.
    """
    texts = documents.select("doc_id", "text").where(F.octet_length("text") >= LENGTH)
    same = [F.xxhash64("text").alias("a"), F.xxhash64("text", F.lit(1)).alias("b"), F.octet_length("text").alias("size")]
    digests = texts.select("doc_id", *same)
    firsts = digests.groupBy("a", "b", "size").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = written(digests.join(firsts, ["a", "b", "size"]).where("doc_id != first").select("doc_id", F.lit(0).cast("long").alias("begin"), F.col("size").cast("long").alias("end")))
    texts = rows_without(texts, copies.select("doc_id"), "doc_id")
    repeated = written(_counts(texts).where("n > 1"))
    often = F.col("n") > FREQUENT
    total, any_often = repeated.agg(F.sum(F.when(~often, F.col("n"))), F.count_if(often)).first()
    total, frequent = total or 0, _bitmap(repeated.where(often))
    windows = frequent
    if any_often:
        again = written(_counts(texts, frequent).where("n > 1"))
        total, windows = total + (again.agg(F.sum("blocks")).first()[0] or 0), _bitmap(again)
    pieces = _pieces(texts, _bitmap(repeated), frequent, windows)
    spread = F.when(F.col("piece").isNull(), F.xxhash64("doc_id", "start")).otherwise(F.xxhash64("anchor"))
    bins = pieces.withColumn("bin", F.pmod(spread, F.lit(math.ceil((total + 1) / BIN_ROWS))))
    return bins.groupBy("bin").applyInArrow(_repeats, "doc_id long, begin long, end long").unionByName(copies)


def _cut(text: str, begins: list[int], ends: list[int]) -> tuple[bytes, int, int]:
    """What is left of a text without the ranges, the number of bytes removed and that of maximal runs."""
    data, kept, reached, spans = (text or "").encode(), [], 0, 0
    for begin, end in sorted(zip(begins, ends, strict=True)):
        if begin > reached or not spans:
            kept.append(data[reached:begin])
            spans += 1
        reached = max(reached, end)
    kept = b"".join(kept) + data[reached:]
    return kept, len(data) - len(kept), spans


_CUT = StructType().add("kept", BinaryType()).add("n_removed", LongType()).add("n_spans", LongType())


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """What stays of each text when every repeated passage is cut out.

    Returns doc_id, kept (bytes: a cut can go through a character), n_removed and n_spans. Repeats are
    judged on the texts as they come in. Texts of under LENGTH bytes, null ones among them, stay whole.
    """
    ranges = written(repeated_ranges(documents))
    ids = ranges.select("doc_id").distinct()
    by_document = ranges.groupBy("doc_id").agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))
    texts = documents.select("doc_id", "text")
    cut = likely_rows(texts, ids, "doc_id").join(by_document, "doc_id")
    cut = cut.select("doc_id", F.udf(_cut, _CUT, useArrow=True)("text", "begins", "ends").alias("cut")).select("doc_id", "cut.*")
    none = F.lit(0).cast("long")
    whole = rows_without(texts, ids, "doc_id").select(
        "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("kept"), none.alias("n_removed"), none.alias("n_spans")
    )
    return cut.unionByName(whole)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document loses to earlier passages, with a digest of what stays."""
    kept = without_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select(
        "doc_id",
        (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
