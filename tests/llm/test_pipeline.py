"""The stages one after another: columns, decisions taken, and an empty corpus."""

import corpus_pipeline
from corpus import SCHEMA, documents


def test_stages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, folder))
        left = docs.count()
        assert 0.5 * rows < left < rows if name != "line dedup" else left == rows
        if name != "mixing":
            assert docs.columns == columns
        rows = left
    assert docs.columns == [*columns, "copies"]


def test_line_dedup_keeps_columns_with_names_of_its_own(spark):
    texts = ["a line of text\nfirst", "A line of text \nsecond"]
    docs = documents(spark, texts).selectExpr("*", "77 AS n_lines", "'x' AS dropped", "doc_id AS n_dropped")
    kept = corpus_pipeline.drop_shared_lines(spark, docs, "").orderBy("doc_id").collect()
    assert [(r["text"], r["n_chars"], r["n_lines"], r["dropped"], r["n_dropped"]) for r in kept] == [
        (texts[0], len(texts[0]), 77, "x", 0), ("second", 6, 77, "x", 1)
    ]


def test_empty_corpus(spark, data_root):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_root}/sf0.001")
    assert docs.count() == 0
