"""Documents that hold benchmark items, word for word or reworded, by latent semantic retrieval.

Passages of about thirty words are weighted by inverse document frequency, counted over the whole
corpus. A randomised singular value decomposition of the benchmark's passages, computed on Spark,
gives a latent space of RANK dimensions. Every passage of every document is projected into it and
compared with every benchmark passage, by the share of the lighter of the two that they have in common:
rare words around an item that many documents quote don't hide it. Places with RUN terms in a row from
an item are candidates too, whatever these weigh. All candidates are checked on their words.
An item counts as found when the longest common subsequence covers most of it, or half of it and its
last words, the answer, are there too.

Benchmarks are taken in parts of MAX_ITEMS, so what is sent to each task has a fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.storage import rows_without, small_batches, written
from shelfwise.llm.terms import distinct, hashed_terms
from shelfwise.llm.text import mixed, text_blocks

RANK = 256
MAX_ITEMS = 4000
COSINE = 0.4
VERBATIM = 0.8
REWORDED = 0.5
ANSWER_WORDS = 3
TELLING_WORDS = 8
RUN = 6
BLOCK = 1 << 18  # bytes of text that a task compares at a time
_CELL = 16
_SHIFT = 2  # terms are counted in 2**18 groups
_GROUPS = 1 << 18


def inverse_frequencies(documents: DataFrame) -> np.ndarray:
    """Weight of each of the 2**18 groups of terms: the logarithm of how few documents have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_GROUPS + 1, np.int64)
        for rows, data, offsets in text_blocks(batches, limit=BLOCK):
            docs, terms = hashed_terms(data, offsets, False)
            totals[:-1] += np.bincount(distinct(docs, terms >> _SHIFT)[1], minlength=_GROUPS)
            totals[-1] += rows.num_rows
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(totals[seen])], ["term", "n"])

    counts = documents.select("text").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    with small_batches(documents.sparkSession):
        found = counts.toArrow()
    totals = np.zeros(_GROUPS + 1)
    totals[found["term"].to_numpy()] = found["n"].to_numpy()
    return np.log((totals[-1] + 1) / (totals[:-1] + 1)) + 0.01


def _cells(docs: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """First term of each cell, sixteen terms of one document or what is left of it; and its document."""
    firsts = np.searchsorted(docs, np.arange(count))
    starts = np.flatnonzero((np.arange(len(docs)) - firsts[docs]) % _CELL == 0)
    return starts, docs[starts]


def _passages(sums: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Each cell's sum with that of the next cell of its document."""
    joined = sums.copy()
    same = owner[1:] == owner[:-1]
    joined[:-1][same] += sums[1:][same]
    return joined


def _term_runs(docs: np.ndarray, terms: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Place and hash of every `size` terms in a row that are in one document."""
    count = max(len(terms) - size + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for i in range(size):
        hashes = mixed(hashes + terms[i : i + count].astype(np.uint64) + np.uint64(1))
    places = np.flatnonzero(docs[:count] == docs[len(docs) - count :])
    return places, hashes[places]


def _item_runs(texts: list[np.ndarray]) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Every run of RUN terms of the items, and shorter items whole: size, hashes in order, and their items."""
    sizes, result = np.array([min(len(t), RUN) for t in texts], int), []
    for size in np.unique(sizes[sizes > 0]).tolist():
        items = np.flatnonzero(sizes == size)
        owner = np.repeat(items, [len(texts[i]) for i in items])
        places, hashes = _term_runs(owner, np.concatenate([texts[i] for i in items]), size)
        order = np.argsort(hashes)
        result.append((size, hashes[order], owner[places][order]))
    return result


def _quoted(docs: np.ndarray, terms: np.ndarray, runs: list[tuple[int, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Places in the documents where a run of an item stands, and the item."""
    places, items = [np.zeros(0, int)], [np.zeros(0, int)]
    for size, known, owner in runs:
        at, hashes = _term_runs(docs, terms, size)
        likely = np.zeros(1 << 16, bool)
        likely[known >> np.uint64(48)] = True
        maybe = likely[hashes >> np.uint64(48)]
        at, hashes = at[maybe], hashes[maybe]
        first = np.searchsorted(known, hashes)
        count = np.searchsorted(known, hashes, "right") - first
        places.append(np.repeat(at, count))
        items.append(owner[np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)])
    return np.concatenate(places), np.concatenate(items)


def _passage_rows(
    texts: list[np.ndarray], weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sparse unit vectors of the passages of some items: row, term, value; and each row's item and length before.

    Words that most documents have are left out where enough others remain: they weigh next to nothing.
    """
    rows, terms, values, items, lengths = [], [], [], [], []
    for item, words in enumerate(texts):
        for start in range(0, max(len(words) - _CELL, 1), _CELL):
            part = words[start : start + 2 * _CELL]
            telling = part[weights[part] > math.log(2)]
            part = telling if len(telling) >= TELLING_WORDS else part
            if len(part):
                value = weights[part]
                rows.append(np.full(len(part), len(items)))
                terms.append(part)
                values.append(value / np.linalg.norm(value))
                items.append(item)
                lengths.append(np.linalg.norm(value))
    join = lambda parts, kind: np.concatenate([*parts, np.zeros(0, kind)])
    return join(rows, int).astype(int), join(terms, int).astype(int), join(values, float), np.array(items, int), np.array(lengths, float)


def _vectors(rows: np.ndarray) -> pa.Array:
    bounds = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(rows.ravel()))


def latent_space(items: DataFrame, weights: np.ndarray, vocabulary: np.ndarray, rank: int = RANK) -> np.ndarray:
    """Leading right singular vectors of the items' passages over `vocabulary`, one row for each of its terms.

    Randomised subspace iteration: each round multiplies the passages' Gram matrix with the current
    directions, in one task for each part of the items, and adds up the parts.
    """
    basis = np.random.default_rng(0).normal(size=(len(vocabulary), rank))
    for _ in range(3):
        basis = np.linalg.qr(basis)[0]

        def multiply(batches: Iterator[pa.RecordBatch], basis=basis) -> Iterator[pa.RecordBatch]:
            place = np.zeros(_GROUPS, int)
            place[vocabulary] = np.arange(len(vocabulary))
            total = np.zeros(basis.shape)
            for rows, data, offsets in text_blocks(batches):
                docs, terms = hashed_terms(data, offsets, False)
                texts = np.split(terms >> _SHIFT, np.searchsorted(docs, np.arange(1, rows.num_rows)))
                row, term, value, *_ = _passage_rows(texts, weights)
                projected = np.zeros((row.max(initial=-1) + 1, basis.shape[1]))
                np.add.at(projected, row, basis[place[term]] * value[:, None])
                np.add.at(total, place[term], projected[row] * value[:, None])
            used = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(used), _vectors(total[used])], ["place", "row"])

        parts = items.select("text").mapInArrow(multiply, "place long, row array<double>").toArrow()
        values = parts["row"].combine_chunks().flatten().to_numpy().reshape(len(parts), -1)
        basis = np.zeros(basis.shape)
        if len(parts):
            np.add.at(basis, parts["place"].to_numpy(), values)
    left, strength, _ = np.linalg.svd(basis, full_matrices=False)
    return left[:, strength > 1e-9 * strength.max(initial=1e-9)]


def common_subsequence(item: np.ndarray, words: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit for each word of the item."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    free = full
    for word in words.tolist():
        if hit := free & places.get(word, 0):
            free = (free + hit | free - hit) & full
    return len(item) - free.bit_count()


def _match(item: np.ndarray, words: np.ndarray, telling: np.ndarray) -> float:
    """Share of the item found in order among the words; 0 if that isn't enough.

    For a reworded item only its `telling` words count, those that fewer than half of the documents
    have, and there have to be some: a long text holds most orders of common words.
    """
    share = common_subsequence(item, words) / len(item)
    if share >= VERBATIM:
        return share
    counted = item[telling]
    if len(counted) < TELLING_WORDS or not np.isin(counted[-ANSWER_WORDS:], words).all():
        return 0.0
    share = common_subsequence(counted, words) / len(counted)
    return share if share >= REWORDED else 0.0


def _find(documents: DataFrame, items: DataFrame, weights: np.ndarray) -> DataFrame:
    known = items.select("item_id", "text").toArrow()
    blocks = [
        np.split(terms, np.searchsorted(docs, np.arange(1, rows.num_rows)))
        for rows, data, offsets in text_blocks(known.to_batches())
        for docs, terms in [hashed_terms(data, offsets, False)]
    ]
    texts, ids = [t for block in blocks for t in block], known["item_id"].to_numpy()
    row, term, value, owner, lengths = _passage_rows([t >> _SHIFT for t in texts], weights)
    vocabulary = np.unique(term)
    basis = latent_space(items, weights, vocabulary)
    latent = np.zeros((len(owner), basis.shape[1]))
    np.add.at(latent, row, basis[np.searchsorted(vocabulary, term)] * value[:, None])
    latent /= np.maximum((latent**2).sum(1), 1e-9)[:, None]  # an equal passage has product 1
    shared = documents.sparkSession.sparkContext.broadcast(
        (texts, ids, vocabulary, basis.astype(np.float32), latent.T.astype(np.float32), owner, lengths.astype(np.float32), weights)
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, ids, vocabulary, basis, latent, owner, lengths, weights = shared.value
        runs = _item_runs(texts)
        place = np.full(_GROUPS, len(vocabulary))
        place[vocabulary] = np.arange(len(vocabulary))
        # A share of COSINE takes at least this length for each unit of the lighter passage, whatever the direction.
        reach = COSINE / np.sqrt((latent**2).sum(0).max(initial=1e-9))
        for rows, data, offsets in text_blocks(batches, limit=BLOCK):
            docs, terms = hashed_terms(data, offsets, False)
            starts, cell_docs = _cells(docs, rows.num_rows)
            found: dict[tuple[int, int], float] = {}
            if len(starts) and len(owner):
                places, items = _quoted(docs, terms, runs)
                near_items = [(np.searchsorted(starts, places, "right") - 1) * len(texts) + items]
                weight = weights[terms >> _SHIFT].astype(np.float32)
                length = np.sqrt(_passages(np.add.reduceat(weight**2, starts), cell_docs))
                # Only terms of the benchmark have a place in the latent space.
                places = place[terms >> _SHIFT]
                known = np.flatnonzero(places < len(vocabulary))
                cells = np.searchsorted(starts, known, "right") - 1
                begins = np.flatnonzero(np.diff(cells, prepend=-1))
                turn = np.arange(len(known)) - np.repeat(begins, np.diff(np.append(begins, len(known))))
                sums = np.zeros((len(starts), basis.shape[1]), np.float32)
                for i in range(_CELL):  # the i-th of these terms in every cell
                    now = known[turn == i]
                    sums[cells[turn == i]] += basis[places[now]] * weight[now, None]
                passages = _passages(sums, cell_docs)
                near = np.flatnonzero(np.sqrt((passages**2).sum(1)) >= reach * np.minimum(length, lengths.min()))
                for first in range(0, len(near), 4096):
                    part = near[first : first + 4096]
                    lighter = np.minimum(length[part, None], lengths)
                    cell, query = np.nonzero(passages[part] @ latent >= COSINE * lighter)
                    near_items.append(part[cell] * len(texts) + owner[query])
                for both in np.unique(np.concatenate(near_items)).tolist():
                    cell, item = divmod(both, len(texts))
                    doc, start = int(cell_docs[cell]), starts[cell]
                    if found.get((doc, item), 0.0) < 1.0:
                        low = max(start - len(texts[item]), np.searchsorted(docs, doc))
                        high = min(start + 2 * _CELL + len(texts[item]), np.searchsorted(docs, doc, "right"))
                        share = _match(texts[item], terms[low:high], weights[texts[item] >> _SHIFT] > math.log(2))
                        found[doc, item] = max(found.get((doc, item), 0.0), share)
            hits = [(doc, ids[item], share) for (doc, item), share in found.items() if share]
            doc, item, share = zip(*hits, strict=True) if hits else ((), (), ())
            columns = [rows.column(0).take(pa.array(doc, pa.int64())), pa.array(item, pa.int64()), pa.array(share, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "overlap"])

    return documents.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, overlap double")


def benchmark_matches(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Items found in documents: doc_id, item_id, and overlap, the share of the item's words found in order.

    Words are compared with A-Z in lower case, and punctuation counts as words of its own. Null and
    empty texts match nothing, nor do items without an item_id.
    """
    items = items.where("item_id IS NOT NULL AND trim(text) != ''")
    parts = math.ceil(items.count() / MAX_ITEMS)
    found = documents.sparkSession.createDataFrame([], "doc_id long, item_id long, overlap double")
    weights = inverse_frequencies(documents) if parts else None
    for part in range(parts):
        found = found.unionByName(_find(documents, items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part), weights))
    return found


def without_benchmark_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found, all columns kept."""
    return rows_without(documents, written(benchmark_matches(documents, items).select("doc_id").distinct()), "doc_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return benchmark_matches(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
