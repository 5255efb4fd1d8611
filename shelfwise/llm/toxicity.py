"""Toxic texts by a factorization machine over hashed terms.

Beside a weight, every term has a few factors; the products of two terms' factors say how much more,
or less, toxic they make a text together than each does alone, as with an insult and the name of a
group. Every frequent term can have factors, also one that is as common in clean texts and so has no
weight. They are learned after the weights, from what these leave unexplained. The products are divided
by the root of the number of terms, so long texts gather no noise from their many pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.storage import rows_without, written
from shelfwise.llm.terms import MAX_LABELLED, FollowTheLeader, held_out, labelled_terms, scored, sigmoid

TOXIC = 0.5
FACTORS = 4
FACTOR_PASSES = 6
LEARNED = 0.2  # shorter factors have hardly moved from their random start


def _interactions(factors: np.ndarray) -> tuple[float, np.ndarray]:
    """Sum of the products of all pairs of rows, in time linear in the rows; and the sum of the rows."""
    total = factors.sum(0)
    return 0.5 * float((total * total - (factors * factors).sum(0)).sum()), total


class ToxicityModel:
    """A bias, and the numbers, weights and factors of the frequent hashed terms."""

    def __init__(self, bias: float, terms: np.ndarray, weights: np.ndarray, factors: np.ndarray):
        self.bias, self.terms, self.weights, self.factors = bias, terms, weights, factors

    @classmethod
    def fit(cls, documents: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED, passes: int = 4, seed: int = 0):
        """Learn from `labels` (doc_id, label 0 or 1), of which at most `limit` are used.

        Without any label every text scores 0.5.
        """
        numbers, texts, targets = labelled_terms(documents, labels, False, limit)
        rng = np.random.default_rng(seed)
        leader, bias = FollowTheLeader(len(numbers), rate=1.0, l1=10.0, l2=0.1), 0.0
        factors = rng.normal(0, 0.02, (len(numbers), FACTORS))
        squares = np.ones(len(numbers))
        for turn in range(passes + FACTOR_PASSES):
            for i in rng.permutation(len(texts)):
                terms = texts[i]
                weights = leader.weights(terms)
                paired = turn >= passes and len(terms) > 1
                pairs = 0.0
                if paired:
                    held, share = factors[terms], len(terms) ** -0.5
                    pairs, total = _interactions(held)
                    pairs *= share
                error = float(sigmoid(bias + weights.sum() + pairs)) - targets[i]
                leader.learn(terms, weights, error)
                bias -= 0.01 * error
                if paired:
                    slope = error * share * (total - held) + 0.001 * held
                    squares[terms] += (slope * slope).sum(1)
                    factors[terms] = held - 0.1 * slope / np.sqrt(squares[terms])[:, None]
        factors[np.linalg.norm(factors, axis=1) < LEARNED] = 0
        return cls(bias, numbers, leader.weights(), factors)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `score`, 0 to 1, higher for more toxic texts; a null or empty text has the score of the bias."""
        bias, weights, factors = self.bias, self.weights, self.factors

        def score(docs: np.ndarray, terms: np.ndarray, count: int) -> np.ndarray:
            sums = bias + np.bincount(docs, weights[terms], count)
            share = 0.5 / np.sqrt(np.maximum(np.bincount(docs, minlength=count), 1))
            for factor in factors.T:
                held = factor[terms]
                sums += share * (np.bincount(docs, held, count) ** 2 - np.bincount(docs, held * held, count))
            return sigmoid(sums)

        return scored(documents, score, self.terms, False)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the labels is held out to measure the model."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(5, 0))
    model = ToxicityModel.fit(documents, labels.select("doc_id", F.col("toxic").alias("label")))
    return model.score(documents.select("doc_id", "text")).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )


def without_toxic_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that a model learned from `labels` (doc_id, toxic) doesn't call toxic, all columns kept."""
    model = ToxicityModel.fit(documents, labels.select("doc_id", F.col("toxic").alias("label")))
    toxic = model.score(documents.select("doc_id", "text")).where(F.col("score") >= TOXIC).select("doc_id")
    return rows_without(documents, written(toxic), "doc_id")
