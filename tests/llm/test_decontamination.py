"""Benchmark items in documents: verbatim, reworded and absent; the subsequence against a plain version."""

import random

import numpy as np
from corpus import ODD_TEXTS, documents, lower, read_texts

from shelfwise.llm.decontamination import benchmark_leaks, benchmark_matches, common_subsequence, without_benchmark_items


def plain_subsequence(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        above = row[:]
        for j, y in enumerate(b):
            row[j + 1] = above[j] + 1 if x == y else max(above[j + 1], row[j])
    return row[-1]


def test_subsequence():
    rng = np.random.default_rng(0)
    for _ in range(200):
        a, b = (rng.integers(0, 6, rng.integers(1, 40)) for _ in range(2))
        assert common_subsequence(a, b) == plain_subsequence(a.tolist(), b.tolist())


def prose(rng, size):
    return [f"word{int(rng.paretovariate(0.3)) % 5000}" for _ in range(size)]


def test_finds_verbatim_and_reworded_items(spark):
    rng = random.Random(3)
    items = [prose(rng, rng.randrange(15, 60)) for _ in range(50)]
    texts, want, verbatim = [*ODD_TEXTS], set(), set()
    for i, item in enumerate(items):
        reworded = [w if k % 4 or k >= len(item) - 8 else f"other{rng.randrange(999)}" for k, w in enumerate(item)]
        for version in (item, [w.upper() for w in item], reworded):
            want.add((len(texts), i))
            if version is not reworded:
                verbatim.add((len(texts), i))
            texts.append(" ".join(prose(rng, rng.randrange(200)) + version + prose(rng, rng.randrange(200))))
        texts.append(" ".join(prose(rng, 300) + item[: len(item) // 3] + prose(rng, 100)))
    table = documents(spark, texts).selectExpr("*", "1 as item_id", "2 as overlap")
    bench = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (None, "x"), (90, None), (91, " ")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_matches(table, bench).collect()}
    assert verbatim <= found <= want and len(found - verbatim) >= 0.8 * len(items)
    kept = without_benchmark_items(table, bench)
    assert kept.columns == table.columns and kept.count() == len(texts) - len({d for d, _ in found})


def test_finds_items_that_many_documents_quote(spark):
    rng = random.Random(4)
    items = [prose(rng, size) for size in (3, 19, 22, 25, 30, 35)]
    texts, want = [], set()
    for doc in range(600):
        around = [[f"rare{rng.randrange(10**6)}" for _ in range(40)] for _ in range(2)]
        if doc % 2:
            want.add((doc, doc // 2 % len(items)))
        texts.append(" ".join(around[0][doc % 17 :] + (items[doc // 2 % len(items)] if doc % 2 else []) + around[1]))
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    assert want <= {(r["doc_id"], r["item_id"]) for r in benchmark_matches(documents(spark, texts), bench).collect()}


def test_empty_tables(spark):
    bench = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert benchmark_matches(documents(spark, []), bench).count() == 0
    assert benchmark_matches(documents(spark, ["a b c"]), bench.limit(0)).count() == 0


def test_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.1"
    texts = {d: lower(t) for d, t in read_texts(spark, folder)[1].items()}
    items = {r["item_id"]: lower(r["text"]) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    verbatim = {(d, i) for d, t in texts.items() for i, item in items.items() if item in t}
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(spark, folder).collect()}
    assert verbatim <= found and len({d for d, _ in found} - {d for d, _ in verbatim}) <= 3
