"""Word model against a plain version; context trees against the definition; held-out code length."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from corpus import ODD_TEXTS, WORD, documents, lower, read_texts
from pyspark.sql import functions as F

from shelfwise.llm import language_model
from shelfwise.llm.language_model import context_tree, document_likelihoods, text_likelihoods


def plain(texts, training):
    tokens = {d: [*WORD.findall(lower(t)), None] for d, t in texts.items()}
    counts = Counter(w for d in training for w in tokens[d])
    total, distinct = sum(counts.values()), len(counts)
    score = lambda w: math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1)))
    return {d: (len(ws), sum(w in counts for w in ws), total, pytest.approx(sum(map(score, ws)))) for d, ws in tokens.items()}


def base(rows):
    return {r["doc_id"]: (r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for r in rows}


def test_tree_equals_its_definition(spark):
    """A decision's probability is how much its outcome changes that of all decisions, by recursion over every context."""
    rng = np.random.default_rng(0)
    data = rng.choice(list(b"abc"), 60).astype(np.uint8)
    _, grams = language_model._grams(data, np.array([0, 60]))
    counts = Counter(grams.tolist())
    unseen = next(int(g) + 1 for g in grams[10:] if int(g) + 1 not in counts)
    table = spark.createDataFrame([*counts.items(), (unseen, 0)], "key long, n long")
    values = {r["key"]: r["value"] for r in context_tree(table).collect()}
    assert values.keys() == {*counts, unseen}

    def estimate(zeros, ones):
        return math.prod((i + 0.5) for n in (zeros, ones) for i in range(n)) / math.factorial(zeros + ones)

    def weighted(rows, depth=0):
        own = estimate(sum(b == 0 for _, b in rows), sum(b == 1 for _, b in rows))
        if depth == language_model.DEPTH:
            return own
        children = {}
        for context, bit in rows:
            children.setdefault(context[depth], []).append((context, bit))
        return 0.5 * own + 0.5 * math.prod(weighted(c, depth + 1) for c in children.values())

    def decisions(gram):
        context = [gram >> 8 * i & 0xFF for i in range(1, 5)]
        return [(place, (gram & 0xFF) >> (8 - place), (context, gram >> (7 - place) & 1)) for place in range(8)]

    seen = {}
    for gram in grams.tolist():
        for place, prefix, row in decisions(gram):
            seen.setdefault((place, prefix), []).append(row)
    for gram in [unseen, *list(counts)[:10]]:
        before = [(seen.get((place, prefix), []), row) for place, prefix, row in decisions(gram)]
        expected = math.prod(weighted([*rows, row]) / weighted(rows) for rows, row in before)
        assert values[gram] == pytest.approx(math.log10(expected))


def test_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 4)
    texts = [*ODD_TEXTS, "the cat the dog", "The CAT sat", "a new word the"]
    table = documents(spark, texts).selectExpr("*", "1 as key", "2 as score")
    training = F.col("doc_id") % 3 != 2
    rows = text_likelihoods(table, training).collect()
    assert base(rows) == plain(dict(enumerate(texts)), [i for i in range(len(texts)) if i % 3 != 2])
    assert all(r["score"] == 0 if not texts[r["doc_id"]] else r["score"] < 0 for r in rows)
    assert text_likelihoods(documents(spark, []), training).count() == 0
    assert text_likelihoods(table, F.lit(False)).count() == len(texts)


def test_whole_table(spark, data_root):
    _, texts = read_texts(spark, f"{data_root}/sf0.01")
    rows = document_likelihoods(spark, f"{data_root}/sf0.01").collect()
    fold = {d: zlib.crc32(str(d).encode()) % 10 for d in texts}
    assert base(rows) == plain(texts, [d for d in texts if fold[d]])
    held = [r for r in rows if r["held_out"]]
    assert {r["doc_id"] for r in held} == {d for d in texts if not fold[d]}
    size = sum(len((texts[r["doc_id"]] or "").encode()) for r in held)
    assert -sum(r["score"] for r in held) / math.log10(2) / size < 3
