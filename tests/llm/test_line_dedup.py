"""Shared lines: against a plain version, and the index after insertions and deletions."""

import hashlib

import numpy as np
from corpus import ODD_TEXTS, documents, lower, read_texts

from shelfwise.llm.line_dedup import CuckooFilter, LineIndex, shared_line_removal, without_shared_lines

SPACE = " \t\n\x0b\x0c\r"


def plain(texts):
    holders = {}
    keys = lambda text: [lower(line.strip(SPACE)) for line in (text or "").split("\n")]
    for doc, text in texts.items():
        for key in keys(text):
            holders.setdefault(key, set()).add(doc)
    kept = {}
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        gone = [len(k) >= 10 and len(holders[k]) > 1 and doc != min(holders[k]) for k in keys(text)]
        kept[doc] = (len(lines), sum(gone), "\n".join(x for x, g in zip(lines, gone, strict=True) if not g))
    return kept


def found(table):
    return {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in table.collect()}


TEXTS = [
    *ODD_TEXTS,
    "A common line here\nown text 1\n",
    "\na COMMON line here  \r\nown text 2\nshort",
    "short\n\n\tA common line here\nA common line here",
    "repeats within itself\nrepeats within itself",
    "ééééé ééé\nééééé éééé",
    "ééééé ééé\nééééé éééé",
    *ODD_TEXTS,
]


def test_equals_plain_version(spark):
    assert found(without_shared_lines(documents(spark, TEXTS))) == plain(dict(enumerate(TEXTS)))


def test_empty_table_and_clashing_columns(spark):
    assert without_shared_lines(documents(spark, [])).count() == 0
    table = documents(spark, TEXTS).selectExpr("*", "1 as dropped", "2 as key", "3 as first_doc")
    assert found(without_shared_lines(table)) == plain(dict(enumerate(TEXTS)))


def test_whole_tables(spark, data_root):
    for name in ("sf0.001", "odd"):
        _, texts = read_texts(spark, f"{data_root}/{name}")
        want = {k: (n, d, hashlib.sha256(t.encode()).hexdigest()) for k, (n, d, t) in plain(texts).items()}
        got = shared_line_removal(spark, f"{data_root}/{name}").collect()
        assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_sha256"]) for r in got} == want


def test_deletion_undoes_insertion(spark):
    texts = ["a line of the first\nshared by all of them", "shared by all of them", "shared by all of them\nother"]
    index = LineIndex(spark)
    table = documents(spark, texts)
    index.insert(table.where("doc_id < 2"))
    before = dict(index.filters)
    index.insert(table.where("doc_id = 2"))
    assert {r["doc_id"]: r["dropped"] for r in index.dropped_lines(table).collect()} == {1: [0], 2: [0]}
    index.delete(table.where("doc_id = 2"))
    assert index.filters == before
    index.delete(table.where("doc_id = 0"))
    assert index.dropped_lines(table).count() == 0
    assert index.references.collect()[0]["first_doc"] == 1


def test_filter_finds_every_key_and_forgets_deleted_ones():
    keys = np.random.default_rng(3).integers(0, 2**64, 3000, dtype=np.uint64)
    probe = CuckooFilter(buckets=1024)
    probe.insert(keys)
    assert not probe.full and probe.find(keys).all()
    probe.delete(keys[:1500])
    assert probe.find(keys[1500:]).all() and probe.find(keys[:1500]).mean() < 0.02
    probe.insert(np.random.default_rng(4).integers(0, 2**64, 5000, dtype=np.uint64))
    assert probe.full and probe.find(keys).all()
