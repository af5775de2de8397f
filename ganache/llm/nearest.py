"""Nearest neighbours by inner product, with multi-index hashing over learned binary codes.

Codes: vectors are centred, turned to their main directions and rotated so
that the signs of their coordinates lose as little as possible (learned on a
bounded sample); the signs are the bits.  The search radius is learned there
too: within it lay ``SAMPLE_RECALL`` of the sample's true neighbours, which in
the full, denser table lie closer still.

Search: a code is cut into bytes and each byte is an index.  Two codes within
the radius agree in at least one byte up to an eighth of it, so looking up
those values in every index finds every code within the radius.  Codes that
pass the full distance are ranked by the inner product of the original
vectors in double precision.

Queries and rows meet in blocks of bounded size, each pair of blocks in its
own task, so a common vector or code gathers nowhere.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ganache.session import materialize

SAMPLE_ROWS = 8_000
SAMPLE_QUERIES = 400
SAMPLE_RECALL = 0.98
ROW_BLOCK = 20_000
QUERY_BLOCK = 2_000

FOUND = "query_id long, vec_id long, score double"
BYTE_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


def norms(vectors: np.ndarray) -> np.ndarray:
    """Length of each vector."""
    return np.sqrt((vectors * vectors).sum(axis=1))


@dataclass
class Coder:
    """Turns vectors into binary codes, packed into bytes.

    Rows get one more coordinate that makes all of them equally long, queries
    a zero, so the largest inner product becomes the smallest angle.
    """

    longest: float
    centre: np.ndarray
    turn: np.ndarray
    radius: int = 0

    def codes(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """One row of bytes per vector."""
        length = norms(vectors)
        if queries:
            level = np.column_stack([vectors / length[:, None], np.zeros(len(vectors))])
        else:
            rest = np.sqrt(np.maximum(self.longest ** 2 - length ** 2, 0.0))
            level = np.column_stack([vectors, rest]) / self.longest
        return np.packbits((level - self.centre) @ self.turn > 0, axis=1)


def learn(sample: np.ndarray, longest: float, k: int) -> Coder:
    """Centre, rotation and radius from a sample of vectors."""
    rest = np.sqrt(np.maximum(longest ** 2 - norms(sample) ** 2, 0.0))
    level = np.column_stack([sample, rest]) / longest
    centre = level.mean(axis=0)
    _, main = np.linalg.eigh((level - centre).T @ (level - centre))
    main = main[:, ::-1][:, :max(8, (level.shape[1] - 1) // 8 * 8)]
    flat = (level - centre) @ main
    rotation, _ = np.linalg.qr(np.random.default_rng(5).normal(size=(main.shape[1],) * 2))
    for _ in range(30):
        left, _, right = np.linalg.svd(np.where(flat @ rotation > 0, 1.0, -1.0).T @ flat)
        rotation = (left @ right).T
    coder = Coder(longest, centre, main @ rotation)
    some = sample[:SAMPLE_QUERIES]
    scores = some @ sample.T
    np.fill_diagonal(scores, -np.inf)
    best = np.argsort(-scores, axis=1)[:, :max(1, min(k, len(sample) - 1))]
    rows, asked = coder.codes(sample, False), coder.codes(some, True)
    far = np.bitwise_count(rows[best] ^ asked[:, None, :]).sum(axis=2)
    coder.radius = int(np.quantile(far, SAMPLE_RECALL, method="higher"))
    return coder


def search_block(queries: pd.DataFrame, rows: pd.DataFrame, coder: Coder, k: int) -> pd.DataFrame:
    """The ``k`` best rows of one block for each query of another; the query's own row is left out."""
    if queries.empty or rows.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype(
            {"query_id": "int64", "vec_id": "int64", "score": "float64"})
    rows = rows.sort_values("vec_id")
    ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(np.float64)
    asked = np.stack(queries["embedding"]).astype(np.float64)
    codes, wanted = coder.codes(vectors, False), coder.codes(asked, True)
    parts = codes.shape[1]
    near = BYTE_DISTANCE <= coder.radius // parts
    order = np.argsort(codes, axis=0, kind="stable")
    first = np.stack([np.searchsorted(codes[order[:, p], p], np.arange(257)) for p in range(parts)])
    found = []
    for query_id, vector, code in zip(queries["vec_id"], asked, wanted):
        hit = np.zeros(len(ids), bool)
        for p in range(parts):
            for value in np.flatnonzero(near[code[p]]):
                hit[order[first[p, value]:first[p, value + 1], p]] = True
        hit &= ids != query_id
        at = np.flatnonzero(hit)
        at = at[np.bitwise_count(codes[at] ^ code).sum(axis=1) <= coder.radius]
        if len(at) < k:  # too few within the radius: every other row of the block is a candidate
            at = np.flatnonzero(ids != query_id)
        score = (vectors[at] * vector).sum(axis=1)
        best = np.argsort(-score, kind="stable")[:k]  # rows are in id order, so ties keep the smaller id
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at[best]], "score": score[best]}))
    return pd.concat(found)


def usable(table: DataFrame) -> DataFrame:
    """One row per id with a vector that takes part, as doubles.

    Left out: null ids, null or zero vectors, vectors with null or non-finite
    numbers and vectors of another length than most.  Of repeated ids the
    smallest vector counts.
    """
    vectors = table.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()) \
        .where(finite & F.exists("embedding", lambda x: x != 0)) \
        .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    vectors = materialize(vectors)
    common = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return vectors.where(F.size("embedding") == (common["n"] if common else 0))


def nearest(table: DataFrame, queries_where: str, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that meets ``queries_where``.

    Columns ``query_id``, ``rank`` from 1, ``vec_id``, ``score``; ties go to
    the smaller id.  With fewer than ``k`` other rows, all of them.
    """
    vectors = usable(table)
    size = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    n, longest = vectors.agg(F.count(F.lit(1)), F.max(size)).first()
    if not n:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    coder = learn(np.stack(sample["embedding"]), longest, k)

    asked = vectors.where(queries_where)
    row_blocks, query_blocks = -(-n // ROW_BLOCK), -(-asked.count() // QUERY_BLOCK)
    place = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40))

    def spread(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return df.withColumn(own, (place % max(own_blocks, 1)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(max(other_blocks, 1) - 1))))

    rows = spread(vectors, "row_block", row_blocks, "query_block", query_blocks).groupBy("query_block", "row_block")
    found = spread(asked, "query_block", query_blocks, "row_block", row_blocks).groupBy("query_block", "row_block") \
        .cogroup(rows).applyInPandas(lambda q, r: search_block(q, r, coder, k), FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
