"""Toxicity as severity grades, by cumulative-link ordinal regression on sparse text features.

Features are the words of a text and their first four to six bytes, so that
inflected forms of an insult share what they have in common.  One set of
weights gives a text's position on a line; ordered thresholds cut the line
into grades.  The result is the expected grade.  Weights are not negative:
kind words do not make up for an insult.

Labels only say toxic or not.  The grade of a toxic example is therefore
taken from how much of it consists of features that toxic examples have and
others lack: lowest, middle and highest third.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ganache.llm.sparse_model import BITS, Leader, example_features, labelled_sample, passes, score, value
from ganache.llm.word_hash import Tokens

GRADES = 4
# A text is rejected when grade 1 or worse is at least this likely.
TOXIC_FROM = 0.2


def word_starts(block: Tokens, owner: np.ndarray) -> list[np.ndarray]:
    """Hashes of words and of their first bytes; digits and signs have none."""
    word = block.kinds == 1
    return [np.where(word, block.hashes(), 0),
            *[np.where(word & (block.lengths > n), block.hashes(n), 0) for n in (4, 5, 6)]]


def graded(features: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Grades 0 (not toxic) to 3 for examples with 0/1 labels."""
    seen = np.zeros((2, 1 << BITS))
    for ids, label in zip(features, toxic):
        seen[int(label > 0), ids] += 1
    share = seen / np.maximum([[(toxic <= 0).sum()], [(toxic > 0).sum()]], 1)
    telling = (seen[1] >= 3) & (share[1] > 20 * share[0])
    part = np.array([telling[ids].mean() if len(ids) else 0.0 for ids in features])
    if not (toxic > 0).any():
        return np.zeros(len(toxic), int)
    cuts = np.quantile(part[toxic > 0], [1 / 3, 2 / 3])
    return np.where(toxic > 0, 1 + np.searchsorted(cuts, part, "left"), 0)


def fit(features: list[np.ndarray], grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that make the graded examples likely.

    Without examples, every text gets grade 0.
    """
    leader = Leader(rate=1.0, l1=0.5, lowest=0.0)
    cuts = np.array([2.0, 3.0, 4.0]) if len(grades) else np.full(GRADES - 1, 30.0)
    for _ in range(passes(len(grades))):
        for ids, grade in zip(features, grades):
            size, weights = value(ids), leader.weights(ids)
            above = 1.0 / (1.0 + np.exp(np.clip(cuts - size * weights.sum(), -30, 30)))
            upper = above[grade - 1] if grade else 1.0
            lower = above[grade] if grade < GRADES - 1 else 0.0
            leader.update(ids, weights, (upper + lower - 1.0) * size)
            chance = max(upper - lower, 1e-6)
            if grade:
                cuts[grade - 1] -= 0.02 * min(upper * (1 - upper) / chance, 1.0)
            if grade < GRADES - 1:
                cuts[grade] += 0.02 * min(lower * (1 - lower) / chance, 1.0)
            cuts = np.maximum.accumulate(cuts + np.arange(GRADES - 1) * 1e-6)
    return leader.weights(slice(None)), cuts


def learn(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds from the labelled documents among ``docs``."""
    features, toxic = example_features(labelled_sample(docs, labels, "toxic"), True, word_starts)
    return fit(features, graded(features, toxic))


def above(position: Column, cut: float) -> Column:
    """The chance that a text at ``position`` is past a threshold."""
    return 1.0 / (1.0 + F.exp(F.lit(float(cut)) - position))


def severity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: expected ``severity`` (0 to 3), the likeliest ``grade`` and whether it is ``toxic``.

    A null text is scored like an empty one.
    """
    weights, cuts = learn(docs, labels)
    placed = docs.select("doc_id", score(F.col("text"), weights, True, word_starts).alias("position"))
    past = [above(F.col("position"), cut) for cut in cuts]
    grades = F.array(1.0 - past[0], *[a - b for a, b in zip(past, past[1:])], past[-1])
    return placed.select(
        "doc_id", sum(past[1:], past[0]).alias("severity"),
        (F.array_position(grades, F.array_max(grades)) - 1).cast("int").alias("grade"),
        (past[0] >= TOXIC_FROM).alias("toxic"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is not rejected, with all their columns."""
    weights, cuts = learn(docs, labels)
    return docs.where(above(score(F.col("text"), weights, True, word_starts), cuts[0]) < TOXIC_FROM)
