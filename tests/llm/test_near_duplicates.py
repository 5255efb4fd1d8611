"""Near-duplicate groups against all pairs of plain sets, and components against union-find."""

import random

from corpus import ODD_TEXTS, WORD, documents, lower, read_texts

from shelfwise.llm.components import connected_components
from shelfwise.llm.near_duplicates import near_duplicate_documents, near_duplicate_groups, without_near_duplicates


def grouped(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def plain(texts, width):
    sets = {}
    for doc, text in texts.items():
        words = WORD.findall(lower(text))
        sets[doc] = {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()
    by_shingle = {}
    for doc, shingles in sets.items():
        for s in shingles:
            by_shingle.setdefault(s, []).append(doc)
    pairs = {(a, b) for docs in by_shingle.values() for a in docs for b in docs if a < b}
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    roots = grouped(texts, links)
    return {d: (len(sets[d]), roots[d], roots[d] == d) for d in texts}


def found(table):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in table.collect()}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(["", f"edit{rng.randrange(10**6)}"])
    return " ".join(words)


def corpus():
    rng = random.Random(7)
    texts = [*ODD_TEXTS, "Two words", "two  WORDS", "words two", "a b c d e", "a b c d e"]
    for size in (30, 120, 400):
        base = [f"w{rng.randrange(900)}" for _ in range(size)]
        texts += [edited(rng, base, rng.randrange(1 + size // 25)) for _ in range(40)]
    licence = " ".join(f"licence{i}" for i in range(60))
    texts += [licence + " " + " ".join(f"own{rng.randrange(10**6)}" for _ in range(60)) for _ in range(40)]
    rng.shuffle(texts)
    return texts


def test_equals_all_pairs(spark):
    texts = corpus()
    table = documents(spark, texts).selectExpr("*", "1 as id", "2 as sketch", "3 as a")
    assert found(near_duplicate_groups(table, width=4)) == plain(dict(enumerate(texts)), 4)
    kept = without_near_duplicates(table)
    assert kept.columns == table.columns
    assert {r["doc_id"] for r in kept.collect()} == {d for d, r in plain(dict(enumerate(texts)), 5).items() if r[2]}


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
    assert found(near_duplicate_groups(documents(spark, [None]))) == {0: (0, 0, True)}


def test_whole_table(spark, data_root):
    _, texts = read_texts(spark, f"{data_root}/sf0.01")
    assert found(near_duplicate_documents(spark, f"{data_root}/sf0.01")) == plain(texts, 4)


def test_components(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100)] + [(200 + rng.randrange(80), 200 + rng.randrange(80)) for _ in range(60)] + [(500, 500)]
    ids = {i for link in links if link[0] != link[1] for i in link}
    table = spark.createDataFrame(links, "a long, b long")
    assert {r["id"]: r["component_id"] for r in connected_components(table).collect()} == grouped(ids, [x for x in links if x[0] != x[1]])
