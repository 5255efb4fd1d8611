"""How document filters overlap: what each removes in every order in which they could run.

Every document is reduced to the set of filters it fails, a bit mask, and counted per part of the
corpus. All orders are then walked on the masks alone: a recursive query extends each order by one
unused filter at a time and carries the filters applied so far, so the work after counting depends
on the number of parts and not on the number of documents.

Only DataFrame and SQL functions are used. Texts are read once; what is shuffled afterwards is a
digest and a few numbers for each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.storage import written
from shelfwise.llm.text import WORD_PATTERN

#: Letter of each filter and the condition under which a text fails it; `words` are the text's words.
TEXT_FILTERS = {
    "A": "size(words) < 200",
    "B": "100 * size(array_distinct(words)) < 50 * size(words)",
    "C": "100 * (length(text) - length(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', ''))) > 2 * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}
COPY_FILTER = "E"

ORDERS_SQL = """
WITH RECURSIVE
filters AS (
  SELECT substr({letters}, n + 1, 1) AS letter, shiftleft(1, n) AS bit
  FROM (SELECT explode(sequence(0, length({letters}) - 1)) AS n)
),
steps (prefix, step, letter, bit, earlier, failed) AS (
  SELECT '', 0, '', 0, 0, CAST(id AS INT) FROM range({masks})
  UNION ALL
  SELECT concat(s.prefix, f.letter), s.step + 1, f.letter, f.bit, s.earlier | s.bit, s.failed
  FROM steps s JOIN filters f ON ((s.earlier | s.bit) & f.bit) = 0
),
counted AS (
  SELECT c.part, s.prefix, s.step, s.letter,
         sum(IF(s.failed & (s.earlier | s.bit) = 0, c.documents, 0)) AS kept,
         sum(IF(s.failed & s.bit != 0 AND s.failed & s.earlier = 0, c.documents, 0)) AS removed,
         sum(IF(s.failed & s.bit != 0 AND s.failed & s.earlier != 0, c.documents, 0)) AS redundant,
         sum(IF(s.failed = s.bit, c.documents, 0)) AS unique_fails,
         sum(IF(s.failed & s.bit != 0 AND s.failed & s.earlier = 0, c.good, 0)) AS good_lost,
         sum(IF(s.failed & s.bit != 0 AND s.failed & s.earlier = 0, c.toxic, 0)) AS toxic_lost
  FROM steps s JOIN {cells} c ON s.failed = c.failed
  WHERE s.step > 0
  GROUP BY c.part, s.prefix, s.step, s.letter
),
orders AS (
  SELECT prefix AS filter_order, explode(sequence(1, length({letters}))) AS step
  FROM steps WHERE step = length({letters}) AND failed = 0
)
SELECT c.part, o.filter_order, c.step, c.letter, c.kept, c.removed, c.redundant, c.unique_fails, c.good_lost,
       c.toxic_lost, sum(c.removed) OVER (PARTITION BY c.part, c.letter) AS shapley
FROM orders o JOIN counted c ON c.prefix = substr(o.filter_order, 1, o.step)
"""


def failed_filters(documents: DataFrame, filters: dict[str, str] = TEXT_FILTERS) -> DataFrame:
    """Each document's id, part, digest of the text, and `failed`: bit 0 for the first filter, and so on.

    The part is the source; a null source counts as an empty one, and a null text as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)).alias("words"),
    )
    bits = [f"IF({condition}, {1 << n}, 0)" for n, condition in enumerate(filters.values())]
    return texts.selectExpr("doc_id", "part", "unhex(sha2(text, 256)) AS digest", f"{' | '.join(bits)} AS failed")


def filter_cells(documents: DataFrame, labels: DataFrame, filters: dict[str, str] = TEXT_FILTERS) -> DataFrame:
    """Documents per part and set of failed filters, with how many of them are labelled good and toxic.

    Beside `filters`, the last bit says that a document with a smaller doc_id has the same text. A
    repeated row is no copy of itself: all rows of the smallest doc_id count as the first. A document
    without an id comes after those with one. With several labels for a doc_id, one of 1 is enough.
    """
    flagged = written(failed_filters(documents, filters))
    first = flagged.groupBy("digest").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("digest", "first_digest")
    judged = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max(F.expr("IF(quality = 1, 1, 0)")).alias("good"), F.max(F.expr("IF(toxic = 1, 1, 0)")).alias("toxic")
    )
    # Joined on the id as well, so that the copies of one text are spread over all tasks.
    is_first = F.expr("digest = first_digest AND doc_id <=> first_id")
    failed = F.expr(f"failed | IF(first_digest IS NULL, {1 << len(filters)}, 0)")
    return (
        flagged.join(first, is_first, "left")
        .join(judged, F.expr("doc_id = labelled_id"), "left")
        .groupBy("part", failed.alias("failed"))
        .agg(F.count("*").alias("documents"), F.sum(F.expr("coalesce(good, 0)")).alias("good"), F.sum(F.expr("coalesce(toxic, 0)")).alias("toxic"))
    )


def filter_interactions(cells: DataFrame, letters: str) -> DataFrame:
    """One row for each part, order of the filters and step in it; counts of documents in that part.

    `kept` are those that stay after the step, `removed` those that it removes, `redundant` those that
    fail its filter but were gone before, `unique_fails` those that fail no other filter. `good_lost`
    and `toxic_lost` are removed documents with that label. `shapley` is what the filter removes over
    all orders together. `cells` is what `filter_cells` returns, with one bit for each of `letters`.
    """
    return cells.sparkSession.sql(
        ORDERS_SQL.format(letters=f"'{letters}'", masks=1 << len(letters), cells="{cells}"), cells=written(cells)
    )


def filter_interaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source in each of their 120 orders."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    cells = filter_cells(read("documents"), read("labels"))
    return filter_interactions(cells, "".join(TEXT_FILTERS) + COPY_FILTER)
