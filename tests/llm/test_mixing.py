"""Water-filling against a plain version; documents taken whole, near the target, reproducibly."""

import pytest
from corpus import ODD_TEXTS, WORD, documents, read_texts

from shelfwise.llm.mixing import mixed_documents, mixing_plan, source_mix, source_targets


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_sources, left = {}, set(sizes), sum(sizes.values())
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        over = {s for s in open_sources if left * weight[s] / total > most * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in open_sources}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        open_sources -= over
    return target


@pytest.mark.parametrize(
    "sizes",
    [{"a": 10, "b": 10, "c": 10}, {"a": 1000, "b": 1, "c": 2, None: 50}, {"a": 0}, {"a": 0, "b": 7}, {None: 5}, {"b": 5, "c": 5, "a": 90}],
)
def test_targets(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_targets(table).collect()}
    assert got == pytest.approx(plain_targets(sizes))


def check(rows, texts, sources):
    size = {d: len(WORD.findall(t or "")) for d, t in texts.items()}
    totals, taken, largest = {}, {}, {}
    for d, s in sources.items():
        totals[s] = totals.get(s, 0) + size[d]
        largest[s] = max(largest.get(s, 0), size[d])
    targets = plain_targets(totals)
    assert {r["doc_id"] for r in rows} == set(texts)
    for r in rows:
        s = sources[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (size[r["doc_id"]], totals[s])
        assert r["target"] == pytest.approx(targets[s]) and 0 <= r["copies"] <= 3
        taken[s] = taken.get(s, 0) + r["copies"] * r["size"]
    for s, words in taken.items():
        assert abs(words - targets[s]) <= 1.5 * largest[s] + 0.02 * targets[s]


def test_odd_rows_and_null_source(spark):
    texts = [*ODD_TEXTS, *(f"{'w ' * (i % 40)}" for i in range(300))]
    table = documents(spark, texts, lambda i: [None, "big", "big", "b", "é"][i % 5]).selectExpr("*", "1 as size", "2 as target")
    rows = mixing_plan(table).collect()
    check(rows, dict(enumerate(texts)), {i: [None, "big", "big", "b", "é"][i % 5] for i in range(len(texts))})
    assert sorted(rows) == sorted(mixing_plan(table.repartition(7)).collect())
    assert mixing_plan(documents(spark, [])).count() == 0


def test_mixed_documents_keep_columns(spark):
    table = documents(spark, ["a b c"] * 9)
    mixed = mixed_documents(table)
    assert mixed.columns == [*table.columns, "copies"]
    assert {r["text"] for r in mixed.collect()} == {"a b c"}


def test_whole_tables(spark, data_root):
    for name in ("sf0.001", "odd"):
        table, texts = read_texts(spark, f"{data_root}/{name}")
        check(source_mix(spark, f"{data_root}/{name}").collect(), texts, {r["doc_id"]: r["source"] for r in table.collect()})
