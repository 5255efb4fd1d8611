"""Quality and toxicity models: held-out accuracy, odd rows, and the pair products."""

import zlib

import numpy as np
import pytest
from corpus import ODD_TEXTS, documents

from shelfwise.llm import quality, toxicity

MODELS = [quality.QualityModel, toxicity.ToxicityModel]


def labels(spark, values):
    return spark.createDataFrame(list(values), "doc_id long, label int")


def test_pair_products_equal_the_double_sum():
    rows = np.random.default_rng(0).normal(size=(7, 3))
    double = sum(rows[i] @ rows[j] for i in range(7) for j in range(i))
    assert toxicity._interactions(rows)[0] == pytest.approx(double)


@pytest.mark.parametrize("model", MODELS)
def test_learns_a_word(spark, model):
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(list("abcdefgh"), 30)) + " ugly" * (i % 3 == 0) for i in range(400)]
    table = documents(spark, [*texts, *ODD_TEXTS]).selectExpr("*", "7 as label", "'x' as score", "1 as terms")
    known = [(i, int(i % 3 == 0)) for i in range(300)] + [(5, None), (10_000, 1)]
    scored = model.fit(table, labels(spark, known)).score(table)
    assert sorted(scored.columns) == sorted(table.columns)
    scores = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert len(scores) == len(texts) + len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] > 0.5) == (i % 3 == 0) for i in range(300, 400))


def test_learns_a_pair_of_neutral_words(spark):
    """Each of the four words is as common in clean as in toxic texts; only two of their pairs are toxic."""
    rng = np.random.default_rng(2)
    pairs = ["alpha gamma", "alpha delta", "beta gamma", "beta delta"]
    texts = [" ".join(rng.permutation([*(f"w{x}" for x in rng.integers(0, 300, 20)), *pairs[i % 4].split()])) for i in range(1500)]
    table, toxic = documents(spark, texts), [int(i % 4 in (0, 3)) for i in range(1500)]
    model = toxicity.ToxicityModel.fit(table, labels(spark, enumerate(toxic[:1200])))
    scores = {r["doc_id"]: r["score"] for r in model.score(table).collect()}
    assert np.mean([(scores[i] > 0.5) == toxic[i] for i in range(1200, 1500)]) > 0.95


@pytest.mark.parametrize("model", MODELS)
def test_empty_tables(spark, model):
    fitted = model.fit(documents(spark, ["a b"]), labels(spark, []))
    assert [r["score"] for r in fitted.score(documents(spark, ["a", None])).collect()] == [0.5, 0.5]
    assert fitted.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("query", "label", "parts", "part", "recall", "false_alarms"),
    [(quality.quality_scores, "quality", 4, 2, 0.95, 0.1), (toxicity.toxicity_scores, "toxic", 5, 0, 0.7, 0.01)],
)
def test_held_out_labels(spark, data_root, query, label, parts, part, recall, false_alarms):
    folder = f"{data_root}/sf0.1"
    truth = {r["doc_id"]: r[label] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = query(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % parts == part) for r in rows)
    tested = [(truth[r["doc_id"]], r["predicted"]) for r in rows if r["held_out"] and r["doc_id"] in truth]
    rate = lambda actual: np.mean([p for t, p in tested if t == actual])
    assert rate(1) >= recall and rate(0) <= false_alarms
