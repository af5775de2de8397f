"""Neighbourhood recommenders: candidate scoring, top-k, popular fill-up, confidence.

Scoring sums, per user and candidate, the weights (similarity or rule lift) of
all edges from the user's history.  For catalogues whose pairs of products fit
in a task this is a matrix product per batch of users.  For larger ones the
history is joined with the edges on the history item.  The user's own history is
removed inside the same aggregation: history rows enter the union with a marker,
and a candidate whose group holds a marker is dropped, so no separate anti-join
shuffle is needed.  Scores are compared by their value rounded to 9 decimals, so the order
of floating-point addition (which changes with partitioning) cannot reorder
items.

The popular fill-up never pairs users with the whole popular list.  For a
user needing ``m`` more items, the ``j``-th free popular rank is found by
walking the user's sorted excluded popular ranks (at most the list length,
50): start at ``j`` and step past every excluded rank not above the current
one.  Each user emits only the ``m`` rows it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ganache.operators import matrix
from ganache.operators.common import top_k

SCORE_DECIMALS = 9


def score_candidates(history: DataFrame, edges: DataFrame, weight: str) -> DataFrame:
    """(customer_id, product_id, score): summed edge weights from the history, history excluded.

    ``history``: distinct (customer_id, product_id); ``edges``: (item_i, item_j, weight).
    """
    e = edges.select(F.col("item_i").alias("product_id"), "item_j", F.col(weight).cast("double").alias("w"))
    contrib = (history.join(e, "product_id")
               .select("customer_id", F.col("item_j").alias("product_id"), "w", F.lit(0).alias("own")))
    own = history.select("customer_id", "product_id", F.lit(None).cast("double").alias("w"),
                         F.lit(1).alias("own"))
    agg = (contrib.unionByName(own).groupBy("customer_id", "product_id")
           .agg(F.sum("w").alias("raw"), F.max("own").alias("own")))
    return agg.where((F.col("own") == 0) & F.col("raw").isNotNull()).select(
        "customer_id", "product_id", F.col("raw").alias("score"))


def best_candidates(history: DataFrame, edges: DataFrame, weight: str, k: int) -> DataFrame:
    """(customer_id, rank, product_id, score): top ``k`` candidates per user, ties by product id."""
    items = matrix.known_items(history.select("product_id"), edges.select("item_i"), edges.select("item_j"))
    if items is not None:
        return matrix.best_scores(history, edges, weight, items, k, SCORE_DECIMALS)
    candidates = score_candidates(history, edges, weight)
    return top_k(candidates, "customer_id", F.round("score", SCORE_DECIMALS), "product_id", k) \
        .select("customer_id", F.col("rank").cast("int").alias("rank"), "product_id", "score")


def popular_fill(users: DataFrame, chosen: DataFrame | None, excluded: DataFrame | None,
                 popular: DataFrame, k: int) -> DataFrame:
    """Rows (customer_id, rank, product_id) completing each user's list to ``k`` from ``popular``.

    ``chosen`` (customer_id, product_id, rank) are the user's list so far;
    ``excluded`` (customer_id, product_id) may not be filled in (besides the
    chosen ones); ``popular`` is (rank, product_id) with ranks 1..P.
    """
    pop = F.broadcast(popular.select(F.col("rank").alias("r"), "product_id"))
    if chosen is not None:
        counts = chosen.groupBy("customer_id").agg(F.count(F.lit(1)).alias("c"))
        need = (users.join(counts, "customer_id", "left")
                .select("customer_id", F.coalesce("c", F.lit(0)).alias("c")))
    else:
        need = users.select("customer_id", F.lit(0).alias("c"))
    need = need.where(F.col("c") < F.lit(k))

    blocked = []
    if excluded is not None:
        blocked.append(excluded.select("customer_id", "product_id"))
    if chosen is not None:
        blocked.append(chosen.select("customer_id", "product_id"))
    if blocked:
        b = blocked[0]
        for extra in blocked[1:]:
            b = b.unionByName(extra)
        b = b.join(need.select("customer_id"), "customer_id", "left_semi")
        ranks = (b.join(pop, "product_id").groupBy("customer_id")
                 .agg(F.array_sort(F.collect_set("r")).alias("ex")))
        need = need.join(ranks, "customer_id", "left")
        ex = F.coalesce(F.col("ex"), F.array().cast("array<int>"))
    else:
        ex = F.array().cast("array<int>")

    slots = need.select("customer_id", "c", ex.alias("ex"),
                        F.explode(F.sequence(F.lit(1), F.lit(k) - F.col("c"))).alias("j"))
    slots = slots.withColumn(
        "r", F.aggregate("ex", F.col("j"), lambda acc, e: F.when(e <= acc, acc + 1).otherwise(acc)))
    return (slots.join(pop, "r")
            .select("customer_id", (F.col("c") + F.col("j")).cast("int").alias("rank"), "product_id"))


def recommend_with_fill(users: DataFrame, history: DataFrame, best: DataFrame,
                        popular: DataFrame, k: int, source: str) -> DataFrame:
    """The ``best`` candidates, then popular items not in the history nor chosen, up to ``k`` per user."""
    chosen = best.select("customer_id", "rank", "product_id", "score", F.lit(source).alias("source"))
    filled = (popular_fill(users, chosen, history, popular, k)
              .select("customer_id", "rank", "product_id", F.lit(None).cast("double").alias("score"),
                      F.lit("popular").alias("source")))
    return chosen.unionByName(filled)


def recommend_plain_fallback(users: DataFrame, best: DataFrame, popular: DataFrame,
                             k: int, source: str) -> DataFrame:
    """The ``best`` candidates only; users without any get the first ``k`` popular items."""
    chosen = best.select("customer_id", "rank", "product_id", "score", F.lit(source).alias("source"))
    without = users.join(chosen.select("customer_id"), "customer_id", "left_anti")
    filled = (popular_fill(without, None, None, popular, k)
              .select("customer_id", "rank", "product_id", F.lit(None).cast("double").alias("score"),
                      F.lit("popular").alias("source")))
    return chosen.unionByName(filled)


def calibrate(recs: DataFrame, source: str, slope: float, fill_value: float) -> DataFrame:
    """Display confidence: 0.5 + slope * score / (user's best score); ``fill_value`` for fill rows."""
    best = F.max(F.when(F.col("source") == source, F.col("score"))).over(Window.partitionBy("customer_id"))
    conf = F.when(F.col("source") == source, F.lit(0.5) + F.lit(slope) * F.col("score") / best) \
        .otherwise(F.lit(fill_value))
    return recs.withColumn("confidence", conf)
