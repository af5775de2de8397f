"""A quality classifier: logistic regression on hashed word n-grams.

Words and runs of signs are the tokens; single tokens and neighbouring pairs
are hashed, and a token that repeats the one before it counts as one common
feature.  The weights are learned by follow-the-regularised-leader updates,
and a text's score is a sparse dot product.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ganache.llm.sparse_model import Leader, example_features, labelled_sample, passes, score, value
from ganache.llm.word_hash import Tokens, mix

GOOD_FROM = 0.3
HELD_OUT_PART = 5
REPEAT = np.uint64(0x5851F42D4C957F2D)


def word_pairs(block: Tokens, owner: np.ndarray) -> list[np.ndarray]:
    """Hashes of single tokens and of pairs within one document."""
    one = block.hashes()
    two = np.zeros_like(one)
    if len(one) > 1:
        pair = np.where(one[1:] == one[:-1], REPEAT, mix(one[:-1] + np.uint64(3) * one[1:]))
        two[:-1] = np.where(owner[1:] == owner[:-1], pair, 0)
    return [one, two]


def fit(features: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and intercept from feature sets with labels 0 and 1.

    Without examples every text scores one half.
    """
    leader, base = Leader(rate=1.0, l1=0.5), 0.0
    for _ in range(passes(len(labels))):
        for ids, label in zip(features, labels):
            size, weights = value(ids), leader.weights(ids)
            slope = 1.0 / (1.0 + np.exp(-np.clip(size * weights.sum() + base, -30, 30))) - label
            leader.update(ids, weights, slope * size)
            base -= 0.02 * slope
    return leader.weights(slice(None)), float(base)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of learning: a fifth of all ids, by their CRC-32."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_PART == 0, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``held_out``, ``score`` from 0 (bad) to 1 (good), and ``predicted``.

    Only texts and quality labels of documents that are not held out are
    learned from.  A null text scores like an empty one.
    """
    sample = labelled_sample(docs, labels.where(~held_out(F.col("doc_id"))), "quality")
    weights, base = fit(*example_features(sample, False, word_pairs))
    chance = 1.0 / (1.0 + F.exp(-(score(F.col("text"), weights, False, word_pairs) + F.lit(base))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), chance.alias("score")) \
        .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
