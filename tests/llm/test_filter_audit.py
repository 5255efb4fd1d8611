"""Filter interactions against a version that runs every order on every document."""

import re
from itertools import permutations

from corpus import ODD_TEXTS, WORD, documents, read_texts

from shelfwise.llm.filter_audit import COPY_FILTER, TEXT_FILTERS, filter_cells, filter_interaction_report, filter_interactions

LETTERS = "".join(TEXT_FILTERS) + COPY_FILTER
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failures(rows):
    """Letters of the filters that each (doc_id, text) fails."""
    first = {}
    for doc, text in rows:
        first[text or ""] = min(doc, first.get(text or "", doc))
    for doc, text in rows:
        text = text or ""
        words = WORD.findall(text)
        tests = [
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            re.search("[#$%&*|]", text),
            doc > first[text],
        ]
        yield {letter for letter, failed in zip(LETTERS, tests, strict=True) if failed}


def plain(rows, labels):
    """`rows` are (doc_id, text, source), `labels` has (quality, toxic) by doc_id."""
    out = {}
    failed = list(failures([r[:2] for r in rows]))
    for order in permutations(LETTERS):
        for (doc, _, source), letters in zip(rows, failed, strict=True):
            good, toxic = labels.get(doc, (0, 0))
            gone = False
            for step, letter in enumerate(order, 1):
                row = out.setdefault((source or "", "".join(order), step), dict.fromkeys(COUNTS, 0))
                here = letter in letters and not gone
                row["redundant"] += letter in letters and gone
                gone |= here
                row["kept"] += not gone
                row["removed"] += here
                row["unique_fails"] += letters == {letter}
                row["good_lost"] += here and good == 1
                row["toxic_lost"] += here and toxic == 1
    totals = {}
    for (part, order, step), row in out.items():
        totals[part, order[step - 1]] = totals.get((part, order[step - 1]), 0) + row["removed"]
    for (part, order, step), row in out.items():
        row["shapley"] = totals[part, order[step - 1]]
    return out


def found(table):
    return {(r["part"], r["filter_order"], r["step"]): {c: r[c] for c in COUNTS} for r in table.collect()}


def test_odd_rows(spark):
    prose = " ".join(f"word{i}" for i in range(250))
    texts = [*ODD_TEXTS, "", prose, prose, prose + " $", "Same " * 300, "A B C " + prose, "SHOUT " * 3, prose]
    table = documents(spark, texts, lambda i: [None, "", "a", "b"][i % 4]).selectExpr("*", "1 AS words", "2 AS part", "3 AS quality")
    labels = {i: (i % 2, i % 3 // 2) for i in range(0, len(texts), 2)}
    table = table.unionByName(table.where("doc_id = 11"))  # a repeated row is not a copy
    rows = [tuple(r) for r in table.select("doc_id", "text", "source").collect()]
    labelled = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(999, 1, 1)], "doc_id long, quality int, toxic int")
    result = found(filter_interactions(filter_cells(table, labelled), LETTERS))
    assert result == plain(rows, labels) and len(result) == 3 * 120 * 5


def test_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(filter_cells(documents(spark, []), labels), LETTERS).count() == 0


def test_whole_table(spark, small_dir):
    table, _ = read_texts(spark, small_dir)
    labels = {r["doc_id"]: (r["quality"], r["toxic"]) for r in spark.read.parquet(f"{small_dir}/labels.parquet").collect()}
    rows = [tuple(r) for r in table.select("doc_id", "text", "source").collect()]
    assert found(filter_interaction_report(spark, small_dir)) == plain(rows, labels)
