"""Repeated passages against a table of all windows, and suffix classes against plain strings."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from corpus import ODD_TEXTS, documents, read_texts
from pyspark.sql import functions as F

from shelfwise.llm import repeated_passages
from shelfwise.llm.repeated_passages import equal_suffixes, repeated_passage_removal, without_repeated_passages
from shelfwise.llm.text import gram_hashes, span_hashes


def plain(texts, length=100):
    seen, result = set(), {}
    for doc in sorted(texts):
        data = (texts[doc] or "").encode()
        covered = bytearray(len(data))
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                covered[start : start + length] = b"\1" * length
            seen.add(window)
        kept = bytes(b for b, c in zip(data, covered, strict=True) if not c)
        result[doc] = (kept, sum(covered), len([r for r in bytes(covered).split(b"\0") if r]))
    return result


def test_suffix_classes():
    rng = np.random.default_rng(0)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    data[1000:1400] = data[200:600]
    data[2000:2500] = 97
    starts, groups = np.arange(2900), np.arange(2900) % 2
    classes = equal_suffixes(data, starts, groups)
    strings = [(g, data[s : s + 100].tobytes()) for s, g in zip(starts, groups, strict=True)]
    assert len(set(zip(classes.tolist(), strings, strict=True))) == len(set(classes.tolist())) == len(set(strings))


def test_hashes_from_each_place_on():
    data = np.random.default_rng(1).integers(0, 256, 500).astype(np.uint8)
    places = np.arange(481)
    assert (gram_hashes(data, 20) == span_hashes(data, places, places + 20)).all()
    assert len(gram_hashes(data[:20], 20)) == 1


@pytest.mark.parametrize("frequent", [10_000, 3])
def test_equals_plain_version(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
    rng = random.Random(5)
    prose = lambda n: "".join(rng.choice("abcde éü\n") for _ in range(n))
    shared, texts = [prose(n) for n in (99, 100, 101, 180, 700)], [*ODD_TEXTS, "ab" * 400, "漢字" * 60]
    for _ in range(60):
        texts.append("".join(prose(rng.randrange(150)) + rng.choice(shared)[rng.randrange(3) :] for _ in range(rng.randrange(5))))
    texts += [texts[20], texts[20], shared[1], shared[4][50:400], shared[4]]
    table = documents(spark, texts).selectExpr("*", "1 as anchor", "2 as kept", "3 as begin")
    found = {r["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in without_repeated_passages(table).collect()}
    assert found == plain(dict(enumerate(texts)))
    assert without_repeated_passages(documents(spark, [])).count() == 0


def test_common_passage_between_differing_texts_is_dealt_out(spark, monkeypatch):
    rng = random.Random(6)
    prose = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    shared = prose(150)
    table = documents(spark, [prose(120) + shared + prose(120) for _ in range(1500)])

    def count(rows):
        compared = rows.num_rows - rows["piece"].null_count
        return pa.table({"doc_id": [compared], "begin": [0], "end": [0]})

    monkeypatch.setattr(repeated_passages, "FREQUENT", 100, raising=False)
    monkeypatch.setattr(repeated_passages, "BIN_ROWS", 100)
    monkeypatch.setattr(repeated_passages, "_repeats", count)
    assert repeated_passages.repeated_ranges(table).agg(F.max("doc_id")).first()[0] < 500


def test_whole_tables(spark, data_root):
    for name in ("sf0.01", "odd"):
        _, texts = read_texts(spark, f"{data_root}/{name}")
        rows = repeated_passage_removal(spark, f"{data_root}/{name}").collect()
        want = {d: (len((texts[d] or "").encode()), n, s, hashlib.sha256(k).hexdigest()) for d, (k, n, s) in plain(texts).items()}
        assert {r["doc_id"]: tuple(r)[1:] for r in rows} == want
