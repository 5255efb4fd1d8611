"""Small made-up corpora, and plain-Python versions of what the operators compute."""

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def documents(spark, texts, source=lambda i: f"s{i % 3}"):
    """One row for each text, numbered from 0, over several partitions."""
    rows = [(i, text, "en", source(i), None if text is None else len(text)) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def read_texts(spark, folder):
    table = spark.read.parquet(f"{folder}/documents.parquet")
    return table, {r["doc_id"]: r["text"] for r in table.select("doc_id", "text").collect()}


#: Made up for the tests: no text, no word, one word, other scripts, several kinds of white space.
ODD_TEXTS = [None, "", " \n\t ", "one", "\n\n", "Ünï çødé — 漢字 テキスト\r\nline two\x0b\x0cend", "a" * 5000, "x " * 4000, "\n" * 50]
