"""Near-duplicate embeddings: exact cosine links found by int8 tile products.

Vectors are scaled to length one and rounded to int8, each with its own step, and the length of what
rounding took off is kept. Blocks of vectors are multiplied as small integers. By the triangle
inequality the true cosine differs from that product by no more than the two vectors' slack, so only
pairs whose product plus slack reaches the threshold are computed again in double precision: none is
lost, and none below the threshold is linked.

Every pair of blocks is one task's tile, so the time grows with the square of the number of distinct
vectors. Equal vectors count as one. A tile returns link counts and a spanning star of each group
rather than its pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.storage import written

BLOCK = 4096
_ROWS = 512
_EXACT = 1024  # so many products of int8 values add up exactly in single precision


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers from -127 to 127, the step of each vector, and its slack.

    For unit vectors x and y, |x.y - their quantised product| <= slack(x) + slack(y).
    """
    step = np.abs(units).max(1) / 127
    whole = np.rint(units / step[:, None])
    error = np.linalg.norm(units - whole * step[:, None], axis=1)
    return whole.astype(np.float32), step, error + 1.5 * error**2 + 1e-6


def _units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; each is first brought near 1 by a power of two, so that no square overflows."""
    near = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1))[1][:, None])
    return near / np.linalg.norm(near, axis=1)[:, None]


def _tile_links(left: np.ndarray, right: np.ndarray, same: bool, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of the rows of `left` and `right` whose cosine reaches the threshold; `same`: each pair once."""
    left, right = _units(left), _units(right)
    (a, step_a, slack_a), (b, step_b, slack_b) = quantised(left), quantised(right)
    found = [np.zeros((2, 0), np.int64)]
    for start in range(0, len(a), _ROWS):
        rows = slice(start, start + _ROWS)
        product = sum(
            a[rows, d : d + _EXACT] @ b[:, d : d + _EXACT].T for d in range(0, a.shape[1], _EXACT)
        )
        likely = product * step_b.astype(np.float32) * step_a[rows, None].astype(np.float32)
        i, j = np.nonzero(likely >= threshold - slack_a[rows, None].astype(np.float32) - slack_b.astype(np.float32))
        i += start
        if same:
            i, j = i[i < j], j[i < j]
        for part in range(0, len(i), 1 << 16):
            x, y = i[part : part + (1 << 16)], j[part : part + (1 << 16)]
            real = np.einsum("ij,ij->i", left[x], right[y]) >= threshold
            found.append(np.stack([x[real], y[real]]))
    return tuple(np.concatenate(found, axis=1))


def _stars(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest id in each row's group, for rows linked by pairs of places."""
    labels = ids.copy()
    while len(a):
        before = labels.copy()
        least = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, a, least)
        np.minimum.at(labels, b, least)
        if (labels == before).all():
            break
    return labels


def embedding_groups(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least `threshold`.

    Takes vec_id and embedding, returns vec_id, n_links (other vectors linked directly), component_id
    (the smallest vec_id reachable over links) and kept, true for that vector. A vector that is null,
    empty, zero, or has a null or non-finite component is linked with nothing, and so are vectors of
    different length.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    valid = vectors.select("vec_id", "embedding").where(usable)
    classes = written(valid.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    blocks = max(1, math.ceil(classes.count() / BLOCK))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    tiles = (
        classes.withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .select("id", "copies", "embedding", "block", F.size("embedding").alias("length"), F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    )

    def link(key: tuple, rows: pa.Table) -> pa.Table:
        _, i, j = (k.as_py() for k in key)
        ids, copies, block = (rows[name].to_numpy() for name in ("id", "copies", "block"))
        values = rows["embedding"].combine_chunks().flatten().to_numpy().astype(float).reshape(len(ids), -1)
        first, second = np.flatnonzero(block == i), np.flatnonzero(block == j)
        a, b = _tile_links(values[first], values[second], i == j, threshold)
        a, b = first[a], second[b]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        linked = links > 0
        columns = [ids[linked], _stars(ids, a, b)[linked], links[linked].astype(np.int64)]
        return pa.table(dict(zip(("id", "star", "links"), columns, strict=True)))

    found = written(tiles.groupBy("length", "i", "j").applyInArrow(link, "id long, star long, links long"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("star").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (
        classes.join(counts, "id", "left")
        .join(groups, "id", "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    )
    grouped = valid.join(known, "embedding").select("vec_id", "n_links", "component_id")
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return grouped.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding, whatever its label."""
    return embedding_groups(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
