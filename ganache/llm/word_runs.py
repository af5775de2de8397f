"""Periodic runs of words: passages that repeat the same stretch of words over and over.

Scraped pages hold menus, tables and generated text in which a stretch of
words follows itself many times.  A run is a passage whose words all equal the
word one period before them, as long as it can be.

Runs are found exactly, from the longest common prefixes (LCP) of a text's
suffixes.  Neighbours in the sorted order of suffixes are united by decreasing
LCP, as Kruskal's algorithm takes edges, in a union-find whose classes keep
their positions in order.  When a union makes two positions neighbours in their
class and their distance is within the LCP, the text between them repeats: they
seed a run.  Unions stop at the shortest LCP that a wanted run can have, and
positions whose next words occur only once never enter the order.

Texts are handled in blocks inside the tasks that read them; nothing is shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_REPEATS = 3

#: Texts are joined to blocks of about so many words.
BLOCK_WORDS = 200_000

RUN = "struct<start: bigint, length: bigint, period: bigint>"


def shortest_prefix(min_words: int, min_repeats: int) -> int:
    """The shortest LCP, length minus period, that two positions one period apart can have in a run."""
    return min(max(min_words, min_repeats * period) - period for period in range(1, min_words + 1))


def prefix_ranks(words: np.ndarray, shortest: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Ranks of all positions by their next 1, 2, 4, ... words, and the suffixes worth comparing, sorted.

    The last of ``words`` occurs nowhere else, so equal stretches never reach the end.  Ranks are
    refined until no two positions are equal.  Only positions whose ``shortest``
    next words, rounded down to a power of two, occur again are returned.
    """
    _, group, counts = np.unique(words, return_inverse=True, return_counts=True)
    # A group's rank is the number of positions before it, which leaves room for its parts.
    ranks = [(np.cumsum(counts) - counts)[group]]
    places, width, kept = np.arange(len(words)), 1, None
    while True:
        rank = ranks[-1]
        counts = np.bincount(rank, minlength=len(words))
        places = places[counts[rank[places]] > 1]
        if kept is None and (2 * width > shortest or not len(places)):
            kept = places
        if not len(places):
            return ranks, kept[np.argsort(rank[kept])]
        after = rank[places + width]
        order = np.lexsort((after, rank[places]))
        places = places[order]
        group, after = rank[places], after[order]
        new_group = np.append(True, group[1:] != group[:-1])
        new_part = new_group | np.append(True, after[1:] != after[:-1])
        spot = np.arange(len(places))
        first = np.maximum.accumulate(np.where(new_group, spot, 0))
        part = np.maximum.accumulate(np.where(new_part, spot, 0))
        rank = rank.copy()
        rank[places] = group + part - first
        ranks.append(rank)
        width *= 2


def common_prefixes(ranks: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many words from ``left`` on equal those from ``right`` on, for each pair of positions."""
    length = np.zeros(len(left), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        rank = ranks[level]
        length += (rank[left + length] == rank[right + length]).astype(np.int64) << level
    return length


def runs_in(words: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """All runs in a sequence of numbered words as (start, length, period), in that order.

    The last number, and any between two texts, must occur nowhere else.
    """
    shortest = shortest_prefix(min_words, min_repeats)
    ranks, suffixes = prefix_ranks(words, shortest)
    lengths = common_prefixes(ranks, suffixes[:-1], suffixes[1:])
    edges = np.flatnonzero(lengths >= shortest)
    edges = edges[np.argsort(-lengths[edges], kind="stable")]
    runs, members, owner = [], {}, {}
    for a, b, common in zip(suffixes[edges].tolist(), suffixes[edges + 1].tolist(), lengths[edges].tolist()):
        a, b = owner.setdefault(a, a), owner.setdefault(b, b)
        large, small = members.setdefault(a, [a]), members.setdefault(b, [b])
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        for place in small:
            insort(large, place)
        for place in small:
            spot = bisect_left(large, place)
            for i, j in zip(large[max(spot - 1, 0):spot + 1], large[max(spot, 1):spot + 2]):
                period = j - i
                # The run starts here only if the words before both positions differ.
                if owner[i] != owner[j] and common + period >= max(min_words, min_repeats * period) \
                        and (i == 0 or words[i - 1] != words[j - 1]):
                    runs.append((i, common + period, period))
        for place in small:
            owner[place] = a
        del members[b]
    return sorted(set(runs))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that lie in a run after its first period."""
    kept, done = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[done:start]
        done = max(done, end)
    return kept + words[done:]


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[list[bytes]]]]:
    """Ids and split texts in blocks of about ``BLOCK_WORDS`` words; a null text has none."""
    for batch in batches:
        texts, first, size = [], 0, 0
        for row, text in enumerate(batch.column(1)):
            # Splitting bytes cuts at blanks and the control characters 9 to 13 only.
            texts.append((text.as_py() or "").encode().split())
            size += len(texts[-1])
            if size >= BLOCK_WORDS or row + 1 == batch.num_rows:
                yield batch.column(0).slice(first, len(texts)), texts
                texts, first, size = [], row + 1, 0


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Per row of ``docs``: its id, its ``runs`` by start and period, and the ``collapsed`` text.

    A run has at least ``min_words`` words and ``min_repeats`` periods; starts
    and lengths count words from 0.  In the collapsed text only the first period
    of each run is left, and words are joined by one blank.  A null text is an
    empty one; repeated rows each give a row, an empty table an empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in blocks(batches):
            ends = np.cumsum([len(words) + 1 for words in texts])
            flat = [word for words in texts for word in (*words, None)]
            numbers = pd.factorize(np.array(flat, object))[0]
            numbers[ends - 1] = -1 - np.arange(len(texts))
            found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for start, length, period in runs_in(numbers, min_words, min_repeats):
                row = int(np.searchsorted(ends, start, side="right"))
                found[row].append((start - int(ends[row]) + len(texts[row]) + 1, length, period))
            yield pa.RecordBatch.from_arrays([
                ids,
                pa.array([[dict(zip(("start", "length", "period"), one)) for one in runs] for runs in found],
                         pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))),
                pa.array([b" ".join(collapse(words, runs)).decode() for words, runs in zip(texts, found)], pa.string()),
            ], ["id", "runs", "collapsed"])

    return docs.select(id_col, text_col).mapInArrow(run, f"id {id_type}, runs array<{RUN}>, collapsed string") \
        .withColumnRenamed("id", id_col)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one with most repeats, and digests of runs and collapsed text.

    Most repeats is the greatest length divided by period; ties go to the
    smallest start, then period.  Without a run its columns are null.
    """
    def order(a: Column, b: Column) -> Column:
        differences = (b.length * a.period - a.length * b.period, a.start - b.start, a.period - b.period)
        return F.coalesce(*[F.nullif(F.signum(d), F.lit(0.0)) for d in differences], F.lit(0.0)).cast("int")

    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return find_runs(docs).withColumn("top", F.get(F.array_sort("runs", order), 0)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
