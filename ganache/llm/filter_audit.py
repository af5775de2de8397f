"""How five text filters interact: what each removes depends on the filters before it.

A filter that looks costly alone may remove nothing that an earlier one has not
removed already.  One pass over the documents notes which filters each fails.
From the counts of documents by failed filters, a table of all 32 coalitions of
filters says how many documents each coalition removes together.  Differences
between coalitions then answer every question about an order of filters.

The fair share of each filter, its Shapley value, is found by constrained least
squares: the additive model that fits the coalitions' removals best under the
Shapley kernel's weights, and exactly for all filters together.  Its normal
equations are solved in fractions, so the values are exact.

Only ids, text digests and bits are shuffled, and only the counts, at most 128
rows for each part of the corpus, are brought together.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache
from itertools import permutations
from math import comb, factorial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ganache.llm.storage import stored

#: A: few words; B: few different words; C: many capitals; D: symbols; E: copy of an earlier text.
FILTERS = "ABCDE"
COALITIONS = 1 << len(FILTERS)
COPY = COALITIONS >> 1

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = re.compile(r"[#$%&*|]")

MEASURES = ("removed", "good_lost", "toxic_lost")
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failed_text_filters(text: str) -> int:
    """Bits of the filters A to D that a text fails."""
    coded = text.encode()
    words = coded.split()  # splitting bytes cuts at blanks and the control characters 9 to 13 only
    capitals = len(coded) - len(coded.translate(None, CAPITALS))
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITALS_PERCENT * len(text)) << 2
            | bool(SYMBOLS.search(text)) << 3)


def failures(docs: DataFrame, part_col: str) -> DataFrame:
    """Per document: id, part, digest of the text and bits of the failed text filters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, failed = [], []
            for value in batch.column(2):
                text = value.as_py() or ""
                digests.append(hashlib.blake2b(text.encode(), digest_size=16).digest())
                failed.append(failed_text_filters(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(digests, pa.binary()), pa.array(failed, pa.int32())],
                ["doc_id", "part", "digest", "failed"])

    # Rows without an id count as later than all others.
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"),
                       F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), "text") \
        .mapInArrow(run, "doc_id long, part string, digest binary, failed int")


def failure_counts(docs: DataFrame, labels: DataFrame, part_col: str) -> DataFrame:
    """Documents by part and failed filters: how many, how many good and how many toxic ones."""
    rows = stored(failures(docs, part_col))
    # Partial aggregates keep a text with very many copies from landing in one task.
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"),
                                         F.max(F.col("toxic") == 1).alias("toxic"))
    failed = F.when(F.col("first"), F.col("failed")).otherwise(F.col("failed") + COPY)
    return rows.join(firsts, ["doc_id", "digest"], "left").join(marks, "doc_id", "left") \
        .groupBy("part", failed.alias("failed")).agg(
            F.count(F.lit(1)).alias("removed"),
            F.count_if("good").alias("good_lost"),
            F.count_if("toxic").alias("toxic_lost"))


@lru_cache(maxsize=1)
def kernel_equations() -> tuple[list[list[Fraction]], list[Fraction]]:
    """Normal matrix of the coalitions under the Shapley kernel, and each coalition's weight."""
    players = range(len(FILTERS))
    weights = [Fraction(0)] * COALITIONS
    for coalition in range(1, COALITIONS - 1):
        size = coalition.bit_count()
        weights[coalition] = Fraction(len(FILTERS) - 1, comb(len(FILTERS), size) * size * (len(FILTERS) - size))
    return [[sum(weights[c] for c in range(COALITIONS) if c >> i & c >> j & 1) for j in players]
            for i in players], weights


def solve(matrix: list[list[Fraction]], values: list[Fraction]) -> list[Fraction]:
    """The exact solution of a regular system of linear equations."""
    rows = [[*row, value] for row, value in zip(matrix, values)]
    for i in range(len(rows)):
        pivot = next(j for j in range(i, len(rows)) if rows[j][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [cell / rows[i][i] for cell in rows[i]]
        for j in range(len(rows)):
            if j != i:
                rows[j] = [cell - rows[j][i] * own for cell, own in zip(rows[j], rows[i])]
    return [row[-1] for row in rows]


def shapley_values(removals: list[int]) -> list[Fraction]:
    """Each filter's share of all removals, from what every coalition removes."""
    matrix, weights = kernel_equations()
    players = range(len(FILTERS))
    values = [sum(weights[c] * removals[c] for c in range(COALITIONS) if c >> i & 1) for i in players]
    # One more unknown, the multiplier of the condition that the shares add up to all removals.
    bordered = [[*matrix[i], Fraction(1)] for i in players] + [[Fraction(1)] * len(FILTERS) + [Fraction(0)]]
    return solve(bordered, [*values, Fraction(removals[-1])])[:-1]


def audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps of one part, from its documents by failed filters."""
    total = int(counts["removed"].sum())
    removed, good, toxic = (
        [int(counts.loc[counts["failed"] & coalition != 0, measure].sum()) for coalition in range(COALITIONS)]
        for measure in MEASURES)
    shares = [int(factorial(len(FILTERS)) * value) for value in shapley_values(removed)]
    rows = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, own in enumerate(order, 1):
            after = before | 1 << own
            here = removed[after] - removed[before]
            rows.append((counts["part"].iloc[0], "".join(FILTERS[i] for i in order), step,
                         total - removed[after], here, removed[1 << own] - here,
                         removed[-1] - removed[COALITIONS - 1 - (1 << own)],
                         good[after] - good[before], toxic[after] - toxic[before], shares[own]))
            before = after
    return pd.DataFrame(rows, columns=["part", "filter_order", "step", *COUNTS])


def audit(docs: DataFrame, labels: DataFrame, part_col: str = "lang") -> DataFrame:
    """One row per part of the corpus, order of the filters and step.

    ``kept``: documents left after the step; ``removed``: by this step;
    ``redundant``: failing its filter but removed earlier; ``unique_fails``:
    failing its filter only; ``good_lost`` and ``toxic_lost``: removed by this
    step and labelled so; ``shapley``: what its filter removes, summed over all
    orders.  A null text is an empty one, a null part the part ``""``.  Rows
    with the same id are counted each.  An empty table gives no rows.
    """
    return failure_counts(docs, labels, part_col).groupBy("part").applyInPandas(
        audit_part, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS))
