"""Ranked search against a version that scores every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np
from corpus import ODD_TEXTS, documents, lower, read_texts

from shelfwise.llm import lexical_search
from shelfwise.llm.lexical_search import benchmark_search, ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, items, k=10):
    terms = [(doc, Counter(TERM.findall(lower(text)))) for doc, text in rows]
    terms = [(doc, held) for doc, held in terms if held]
    n, length = len(terms), sum(held.total() for _, held in terms)
    df = Counter(t for _, held in terms for t in held)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(TERM.findall(lower(text)))
    out = {}
    for item, wanted in queries.items():
        found = []
        for doc, held in terms:
            m = 100 - 90 + 90 * held.total() * n // length
            score = 0
            for t in wanted & held.keys():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                score += weight * (1_000_000_000 * held[t] // (1000 * held[t] + 8 * m))
            if score > 0:
                found.append((-score, doc))
        for rank, (score, doc) in enumerate(sorted(found)[:k], 1):
            out[item, rank] = (doc, -score)
    return out


def found(table):
    return {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in table.collect()}


def test_peaks():
    rng = np.random.default_rng(0)
    docs = np.sort(rng.choice(500, 300, replace=False))
    segment = lexical_search.Segment(docs, np.zeros(300, np.int64), rng.integers(1, 20, 300), 1)
    starts = rng.integers(0, 299, 500)
    ends = np.array([rng.integers(s + 1, 301) for s in starts])
    want = [s + int(np.argmax(segment.impacts[s:e])) for s, e in zip(starts, ends, strict=True)]
    assert segment.peak(starts, ends).tolist() == want


def test_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SEGMENT_POSTINGS", 2000)
    rng = random.Random(1)
    prose = lambda size: " ".join(f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(size))
    texts = [*ODD_TEXTS, *(prose(rng.randrange(1, 120)) for _ in range(1500))]
    texts += [texts[20]] * 300 + [texts[21] + "; MORE, Words"] * 20  # copies tie
    items = [(i, prose(rng.randrange(1, 40))) for i in range(40)]
    items += [(50, texts[20]), (51, texts[21].upper()), (52, "word word"), (53, None), (54, " .;"), (55, "nowhere"), (1, "w3 w5"), (None, "w7")]
    table = documents(spark, texts).selectExpr("*", "1 AS rank", "2 AS item_id")
    queries = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "0 AS doc_id")
    want = plain(list(enumerate(texts)), items)
    assert found(ranked_documents(table, queries)) == want
    assert found(ranked_documents(table, queries, block_terms=100)) == want
    assert found(ranked_documents(table, queries, k=3)) == {key: v for key, v in want.items() if key[1] <= 3}


def test_repeated_rows_and_empty_tables(spark):
    query = spark.createDataFrame([(1, "b c")], "item_id long, text string")
    table = documents(spark, ["a b", "c d", "e f g", "h"])
    twice = table.unionByName(table.where("doc_id = 1"))
    rows = [(r["doc_id"], r["text"]) for r in twice.collect()]
    assert found(ranked_documents(twice, query)) == plain(rows, [(1, "b c")])
    assert ranked_documents(documents(spark, [None, " "]), query).count() == 0
    assert ranked_documents(documents(spark, []), query).count() == 0
    assert ranked_documents(table, query.limit(0)).count() == 0


def test_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert found(benchmark_search(spark, folder)) == plain(list(read_texts(spark, folder)[1].items()), items)
