"""How likely a text is, by context-tree weighting over its bytes, beside a smoothed word model.

Every byte is eight yes-or-no decisions. For each decision the Krichevsky-Trofimov estimates after the
last 0, 1, ... DEPTH bytes are mixed with the weights that context-tree weighting gives them: a longer
context counts as far as it has predicted the training texts better than the shorter ones.

The model is a table with one row for each string of DEPTH + 1 bytes and each word in the corpus, so it
grows with the texts. Contexts that end in the same two bytes form a branch of the tree, which one task
weighs; the trunk above the branches has at most 65,536 nodes. Texts are scored in one scan with the
FREQUENT strings and words, whose values are sent to each task; the others are joined from the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.storage import written
from shelfwise.llm.terms import held_out
from shelfwise.llm.text import owners, span_hashes, text_blocks, words

DEPTH = 4
FREQUENT = 1 << 18
_BRANCH_ROWS = 1 << 17
_WORD, _GRAM = 0, 1
_END = np.zeros(1, np.uint64)  # key of the token that ends each text


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document and key of each word, and of the end of each document."""
    starts, ends = words(data, offsets)
    docs, count = owners(offsets, starts), len(offsets) - 1
    keys = np.concatenate([span_hashes(data, starts, ends), np.repeat(_END, count)])
    return np.concatenate([docs, np.arange(count)]), keys.view(np.int64)


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document of each byte, and the byte with the DEPTH before it; before a text stand zeros."""
    docs = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    place = np.arange(len(data)) - offsets[docs]
    grams = data.astype(np.int64)
    for back in range(1, DEPTH + 1):
        grams[back:] |= np.where(place[back:] >= back, data[:-back].astype(np.int64) << (8 * back), 0)
    return docs, grams


def _sorted_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    docs, keys = _tokens(data, offsets)
    order = np.argsort(keys)
    return docs[order], keys[order]


def _sorted_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As `_grams`, by string. A string takes 40 bits, so it is sorted as one number with its document."""
    docs, grams = _grams(data, offsets)
    both = np.sort(grams << 23 | docs)
    return both & ((1 << 23) - 1), both >> 23


def _counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their number or the sum of their counts."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    if counts is None:
        return keys[new], np.diff(np.append(new, len(keys)))
    return keys[new], np.add.reduceat(counts, new) if len(new) else counts


def corpus_counts(documents: DataFrame, training: Column) -> DataFrame:
    """Each word, text end and byte string of the texts: kind, key, and n, how often training texts have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list] = {_WORD: [], _GRAM: []}

        def added(kind: int) -> pa.RecordBatch:
            keys, counts = _counted(*(np.concatenate(x) for x in zip(*parts[kind], strict=True)))
            parts[kind] = []
            columns = [pa.array(np.full(len(keys), kind, np.int8)), pa.array(keys), pa.array(counts)]
            return pa.RecordBatch.from_arrays(columns, ["kind", "key", "n"])

        for batch in batches:
            learned = batch.column(1)
            for counted, rows in ((1, batch.filter(learned)), (0, batch.filter(pc.invert(learned)))):
                for _, data, offsets in text_blocks([rows]):
                    for kind, keys in ((_WORD, _tokens(data, offsets)[1]), (_GRAM, _grams(data, offsets)[1])):
                        keys, times = _counted(keys)
                        parts[kind].append((keys, times * counted))
                        if sum(len(keys) for keys, _ in parts[kind]) > 1 << 22:
                            yield added(kind)
        for kind, held in parts.items():
            if held:
                yield added(kind)

    texts = documents.select("text", F.coalesce(training, F.lit(False)).alias("learned"))
    return texts.mapInArrow(count, "kind byte, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0: Stirling's series, eight steps further up."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    return series - np.log(np.prod([x + i for i in range(8)], axis=0))


def _nodes(grams: np.ndarray, depth: int) -> np.ndarray:
    """Tree node of each of the eight decisions about each string's last byte, after `depth` bytes.

    A node is the bytes before, and a one followed by the bits already known.
    """
    byte = grams & 0xFF
    nodes = [(grams & ~0xFF) | 1 << place | byte >> (8 - place) for place in range(8)]
    return np.concatenate(nodes) & ((1 << 8 * (depth + 1)) - 1)


def _weighed(ones: np.ndarray, total: np.ndarray, deeper: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of nodes: weighted log probability, that of a one by their own counts, and the weight of these.

    `deeper` has the sum of the weighted log probabilities of each node's children, None at full depth.
    """
    estimate = _log_gamma(ones + 0.5) + _log_gamma(total - ones + 0.5) - _log_gamma(total + 1.0) - np.log(np.pi)
    weighted = estimate if deeper is None else np.logaddexp(estimate, deeper) - np.log(2)
    stop = np.ones(len(ones)) if deeper is None else 0.5 * np.exp(estimate - weighted)
    return weighted, (ones + 0.5) / (total + 1), stop


def _branches(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Weigh the contexts of two bytes and more of whole branches.

    Returns the probability of a one in each string's eight decisions, and the nodes with two bytes:
    key, ones, total and weighted log probability.
    """
    bits = np.concatenate([grams >> (7 - place) & 1 for place in range(8)])
    counts = np.tile(counts, 8)
    likely, keys, weighted = np.full(len(bits), 0.5), None, None
    for depth in range(DEPTH, 1, -1):
        below = keys
        keys, at = np.unique(_nodes(grams, depth), return_inverse=True)
        total, ones = np.bincount(at, counts, len(keys)), np.bincount(at, counts * bits, len(keys))
        deeper = None
        if below is not None:
            parents = np.searchsorted(keys, below & ((1 << 8 * (depth + 1)) - 1))
            deeper = np.bincount(parents, weighted, len(keys))
        weighted, own, stop = _weighed(ones, total, deeper)
        likely = stop[at] * own[at] + (1 - stop[at]) * likely
    return likely, (keys, ones, total, weighted)


def _whole_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Strings and counts from rows sorted by branch, in parts that end where a branch does."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for batch in batches:
        held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
        size += batch.num_rows
        if size >= _BRANCH_ROWS:
            keys, counts = (np.concatenate(x) for x in zip(*held, strict=True))
            branch = keys & 0xFFFF00
            end = int(np.flatnonzero(branch != branch[-1])[-1]) + 1 if (branch != branch[-1]).any() else 0
            if end:
                yield keys[:end], counts[:end]
            held, size = [(keys[end:], counts[end:])], len(keys) - end
    if size:
        yield tuple(np.concatenate(x) for x in zip(*held, strict=True))


def context_tree(grams: DataFrame) -> DataFrame:
    """Decimal logarithm of the probability of each string's last byte after the others: key, n, value.

    `grams` has key and n, the number of times it was seen in training, which may be 0.
    """
    branch = F.col("key").bitwiseAND(F.lit(0xFFFF00))
    sorted_grams = grams.select("key", "n").repartition(branch).sortWithinPartitions(branch)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _whole_branches(batches):
            nodes, *values = _branches(keys, counts)[1]
            trunk, at = np.unique(nodes & 0xFFFF, return_inverse=True)
            columns = [pa.array(trunk), *(pa.array(np.bincount(at, v, len(trunk))) for v in values)]
            yield pa.RecordBatch.from_arrays(columns, ["node", "ones", "total", "deeper"])

    schema = "node long, ones double, total double, deeper double"
    sums = [F.sum(c).alias(c) for c in ("ones", "total", "deeper")]
    trunk = sorted_grams.mapInArrow(summed, schema).groupBy("node").agg(*sums).toArrow()
    nodes, ones, total, deeper = (trunk[c].to_numpy() for c in ("node", "ones", "total", "deeper"))
    weighted, own, stop = _weighed(ones, total, deeper)
    root = [np.bincount(nodes & 0xFF, v, 256) for v in (ones, total, weighted)]
    _, root_own, root_stop = (v[nodes & 0xFF] for v in _weighed(*root))
    # A decision's probability is `base` and `share` of what its branch says.
    base, share = np.zeros(1 << 16), np.zeros(1 << 16)
    base[nodes] = root_stop * root_own + (1 - root_stop) * stop * own
    share[nodes] = (1 - root_stop) * (1 - stop)

    def valued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _whole_branches(batches):
            at = _nodes(keys, 1)
            ones = (base[at] + share[at] * _branches(keys, counts)[0]).reshape(8, -1)
            bits = np.stack([keys >> (7 - place) & 1 for place in range(8)])
            value = np.log10(np.where(bits == 1, ones, 1 - ones)).sum(0)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts), pa.array(value)], ["key", "n", "value"])

    return sorted_grams.mapInArrow(valued, "key long, n long, value double")


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Value of each wanted key, 0 where it has none, and whether it has one."""
    if not len(keys):
        return np.zeros(len(wanted)), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[at] == wanted
    return np.where(found, values[at], 0.0), found


def _most_frequent(model: DataFrame, kind: int) -> tuple[np.ndarray, np.ndarray]:
    top = model.where((F.col("kind") == kind) & (F.col("n") > 0)).orderBy(F.desc("n"), "key").limit(FREQUENT)
    top = top.select("key", "value").toArrow()
    keys, values = (top[name].to_numpy() for name in ("key", "value"))
    order = np.argsort(keys)
    return keys[order], values[order]


def text_likelihoods(documents: DataFrame, training: Column) -> DataFrame:
    """Score every text with models learned from the documents for which `training` is true.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in training), train_tokens,
    base_score (additive smoothing by 0.1 over the training words and one unknown) and score, decimal
    logarithms of probabilities. A null or empty text is one end and has score 0. Rows with the same
    doc_id are scored together.
    """
    counts = written(corpus_counts(documents, training))
    tokens = counts.where(F.col("kind") == _WORD)
    in_training, distinct = tokens.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    smoothed = F.log10((F.col("n") + 0.1) / F.lit(float(in_training + 0.1 * (distinct + 1))))
    tree = context_tree(counts.where(F.col("kind") == _GRAM)).select(F.lit(_GRAM).cast("byte").alias("kind"), "*")
    model = written(tokens.withColumn("value", smoothed).unionByName(tree))
    shared = documents.sparkSession.sparkContext.broadcast([_most_frequent(model, kind) for kind in (_WORD, _GRAM)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            count, ids = rows.num_rows, rows.column(0)
            sums, rare = [], []
            for kind, (docs, keys) in enumerate((_sorted_tokens(data, offsets), _sorted_grams(data, offsets))):
                values, found = _looked_up(*shared.value[kind], keys)
                sums += [np.bincount(docs[found], minlength=count), np.bincount(docs, values, count)]
                rare.append((np.full(np.count_nonzero(~found), kind), docs[~found], keys[~found]))
            kinds, docs, keys = (np.concatenate(x) for x in zip(*rare, strict=True))
            # One row for each document, with what is known here, and one for each rare word or string.
            filled = lambda own, rest, kind: pa.array(np.concatenate([own, np.full(len(keys), rest)]).astype(kind))
            columns = [
                ids.take(pa.array(np.concatenate([np.arange(count), docs]))),
                pa.array(np.concatenate([np.full(count, -1), kinds]).astype(np.int8)),
                pa.array(np.concatenate([np.arange(count), keys])),
                filled(sums[0], 1, np.int64),
                filled(sums[1], 0, np.float64),
                filled(sums[3], 0, np.float64),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kind", "key", "tokens", "base", "score"])

    schema = "doc_id long, kind byte, key long, tokens long, base double, score double"
    parts = documents.select("doc_id", "text").mapInArrow(score, schema)
    word, gram = F.col("kind") == _WORD, F.col("kind") == _GRAM
    return (
        parts.join(model, ["kind", "key"], "left")
        .groupBy("doc_id")
        .agg(
            F.sum(F.when(~gram, F.col("tokens"))).alias("n_tokens"),
            F.sum(F.when(~gram & (F.coalesce("n", F.lit(1)) > 0), F.col("tokens")).otherwise(0)).alias("n_known"),
            F.sum(F.when(word, F.col("value")).otherwise(F.col("base"))).alias("base_score"),
            F.sum(F.when(gram, F.col("value")).otherwise(F.col("score"))).alias("score"),
        )
        .select("doc_id", "n_tokens", "n_known", F.lit(in_training).cast("long").alias("train_tokens"), "base_score", "score")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document; a tenth of them is held out from training."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    scores = text_likelihoods(documents, ~held_out(10, 0))
    return scores.select("doc_id", held_out(10, 0).alias("held_out"), *scores.columns[1:])
