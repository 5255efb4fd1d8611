"""Intermediate tables: how much text a Python worker gets at once."""

import pyarrow as pa

from shelfwise.llm.storage import written


def test_texts_reach_python_in_small_batches(spark):
    texts = spark.range(0, 3000, 1, 1).selectExpr("id", "repeat('made up for the test ', 300) AS text")
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "size"])

    found = written(texts.mapInArrow(sizes, "n long, size long")).collect()
    assert sum(r["n"] for r in found) == 3000
    assert max(r["size"] for r in found) < 5 << 20
    assert spark.conf.get(setting) == before
