"""Text quality by logistic regression over hashed words and word pairs.

The model learns from labelled documents with follow-the-regularised-leader updates, one document at
a time, and scores every text as the sum of the weights of its terms.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.terms import MAX_LABELLED, FollowTheLeader, held_out, labelled_terms, scored, sigmoid

GOOD = 0.7


class QualityModel:
    """A bias, and the numbers and weights of the hashed terms that matter."""

    def __init__(self, bias: float, terms: np.ndarray, weights: np.ndarray):
        self.bias, self.terms, self.weights = bias, terms[weights != 0], weights[weights != 0]

    @classmethod
    def fit(cls, documents: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED, passes: int = 3, seed: int = 0):
        """Learn from `labels` (doc_id, label 0 or 1), of which at most `limit` are used.

        Without any label every text scores 0.5.
        """
        terms, texts, targets = labelled_terms(documents, labels, True, limit)
        leader, bias, order = FollowTheLeader(len(terms), rate=0.5, l1=2.0, l2=1.0), 0.0, np.random.default_rng(seed)
        for _ in range(passes):
            for i in order.permutation(len(texts)):
                weights = leader.weights(texts[i])
                error = float(sigmoid(bias + weights.sum())) - targets[i]
                leader.learn(texts[i], weights, error)
                bias -= 0.01 * error
        return cls(bias, terms, leader.weights())

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `score`, 0 to 1, higher for better texts; a null or empty text has the score of the bias."""
        bias, weights = self.bias, self.weights

        def score(docs: np.ndarray, terms: np.ndarray, count: int) -> np.ndarray:
            return sigmoid(bias + np.bincount(docs, weights[terms], count))

        return scored(documents, score, self.terms, True)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality; a quarter of the labels is held out to measure the model."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(4, 2))
    model = QualityModel.fit(documents, labels.select("doc_id", F.col("quality").alias("label")))
    return model.score(documents.select("doc_id", "text")).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )
