"""Mixing sources to target weights by filling each source's word budget exactly.

1. Count documents by source and exact length.
2. Share the budget by weight.  No source gets more than ``max_epochs`` times
   its own words; what is cut off is shared among the others by weight.
3. Per source, a share of the documents of every length goes in first, and
   bounded-knapsack dynamic programming over the lengths left fills the rest
   of the budget as closely as their sizes allow.
4. Of every length, as many documents as the plan says are drawn by a seeded
   hash, so a rerun draws the same ones.  The last one's hash is kept with the
   plan, so each document can tell by itself whether it was drawn.

A task that plans a source sees one row per distinct length.  n distinct
lengths need at least n*(n-1)/2 words, so that table grows with the root of
the source.  Drawing ranks documents in small hash buckets, so neither a
large source nor a very common length ends up in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ganache.operators.common import dense_index
from ganache.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
BUCKET_DOCS = 20_000


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but blanks, tabs and line breaks; 0 for a null text."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^ \t-\r]+", "x")
    return F.length(F.regexp_replace(spaced, r"[ \t-\r]+", "")).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Adds ``weight``: ``weights`` in turn over the sources in code-point order, a null source last."""
    index = dense_index(sources, "source", "place")
    n = index.count()
    place = F.coalesce(F.col("place"), F.lit(n))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sources.join(index, "source", "left").withColumn(
        "weight", F.get(cycle, (place % len(weights)).cast("int"))).drop("place")


def targets(sources: DataFrame, budget_share: float, max_epochs: float) -> DataFrame:
    """Adds ``target`` to sources with ``source_size`` and ``weight``.

    Every open source gets the same words per unit of weight.  Each round
    closes the sources that this would lift over their limit and shares the
    rest again; the few numbers of a round are sums over the source table.
    """
    sources = materialize(sources)
    limit = F.col("source_size") * max_epochs
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    rate, budget = 0.0, float(total) * budget_share
    while True:
        open_ = limit > F.lit(rate) * F.col("weight")
        closed, weight = sources.agg(F.sum(F.when(~open_, limit)), F.sum(F.when(open_, F.col("weight")))).first()
        new = (budget - float(closed or 0)) / weight if weight else rate
        if new <= rate:
            break
        rate = new
    return sources.withColumn("target", F.least(limit, F.lit(rate) * F.col("weight")).cast("double"))


def fill(sizes: np.ndarray, free: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size bring their sum closest to ``budget`` without passing it.

    Bounded-knapsack dynamic programming: ``last[w]`` remembers the size that
    first reached sum ``w``.  For each size, the copies still free limit how
    often it may be used in a row.
    """
    used = np.zeros(len(sizes), np.int64)
    last = np.full(budget + 1, -1, np.int64)
    reached = np.zeros(budget + 1, bool)
    reached[0] = True
    for k, (size, count) in enumerate(zip(sizes, free)):
        if size <= 0 or count <= 0 or size > budget:
            continue
        for _ in range(min(int(count), budget // int(size))):
            new = np.zeros_like(reached)
            new[size:] = reached[:-size]
            # A sum first reached with this size may be extended by one more copy.
            new &= ~reached
            if not new.any():
                break
            last[new] = k
            reached |= new
        if reached[budget]:
            break
    at = int(np.flatnonzero(reached)[-1])
    while at:
        k = last[at]
        used[k] += 1
        at -= int(sizes[k])
    return used


def plan_source(rows: pd.DataFrame) -> pd.DataFrame:
    """``copies`` every document of a length gets, and ``extra`` documents that get one more."""
    rows = rows.sort_values("size", ascending=False, ignore_index=True)
    sizes, counts = rows["size"].to_numpy(np.int64), rows["n_docs"].to_numpy(np.int64)
    total, target = int((sizes * counts).sum()), int(round(rows["target"].iloc[0]))
    copies = target // total if total else 0
    rest = target - copies * total
    extra = np.zeros(len(rows), np.int64)
    if rest > 0:
        # The same share of every length, rounded so that the running count of
        # documents keeps to it: what stays open is less than one longest document.
        share = rest / total * (1 - 1e-12)
        extra = np.diff(np.floor(np.cumsum(counts) * share).astype(np.int64), prepend=0)
        extra += fill(sizes, counts - extra, rest - int((sizes * extra).sum()))
    return rows.assign(copies=copies, extra=extra)


def draw(doc_id: Column, seed: int) -> Column:
    """The number by which documents of one length are drawn, lowest first."""
    return F.xxhash64(F.lit(seed), doc_id)


def mixture(sized: DataFrame, seed: int = 7, budget_share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """The mix as one row per source and length of ``sized`` (doc_id, source, size).

    Every document of the length is taken ``copies`` times, and once more if
    its ``draw`` is at most ``until``.
    """
    hist = materialize(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n_docs")))
    sources = hist.groupBy("source").agg(F.sum(F.col("size") * F.col("n_docs")).alias("source_size"))
    aims = materialize(targets(cyclic_weights(sources), budget_share, max_epochs))
    with_aims = hist.alias("h").join(aims.alias("a"), F.expr("h.source <=> a.source")).select("h.*", "source_size", "target")
    plan = materialize(with_aims.groupBy("source").applyInPandas(
        plan_source, f"source {hist.schema['source'].dataType.simpleString()}, size long, n_docs long, "
        "source_size long, target double, copies long, extra long"))

    # Rank the draws of each length in buckets of a few thousand documents.
    rows = with_plan(sized, plan.where("extra > 0"), "inner").withColumn("draw", draw(F.col("doc_id"), seed))
    width = F.ceil(F.col("n_docs") / BUCKET_DOCS).cast("double")
    rows = rows.withColumn("bucket", F.floor((F.col("draw") / 2.0 ** 64 + 0.5) * width))
    group = ["source", "size", "bucket"]
    before = Window.partitionBy("source", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    cut = rows.groupBy(*group, "extra").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("open", F.col("extra") - F.coalesce(F.sum("n").over(before), F.lit(0))) \
        .where("open > 0 and open <= n")
    last = rows.alias("r").join(cut.alias("c"), F.expr(
        "r.source <=> c.source and r.size = c.size and r.bucket = c.bucket")).select("r.*", "open") \
        .withColumn("place", F.row_number().over(Window.partitionBy(*group).orderBy("draw"))) \
        .where("place = open").select("source", "size", F.col("draw").alias("until"))
    return materialize(plan.alias("p").join(last.alias("l"), F.expr("p.source <=> l.source and p.size = l.size"), "left")
                       .select("p.*", "until"))


def with_plan(docs: DataFrame, plan: DataFrame, how: str = "left") -> DataFrame:
    """``docs`` with the plan's columns for their source and length."""
    return docs.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source and d.size = p.size"), how) \
        .select("d.*", *[F.col(f"p.{c}") for c in plan.columns if c not in ("source", "size")])


def copies(doc_id: Column, seed: int = 7) -> Column:
    """How often the mix takes a row that carries its plan; rows without words never."""
    return F.when(F.col("size") == 0, 0).otherwise(
        F.col("copies") + F.when(draw(doc_id, seed) <= F.col("until"), 1).otherwise(0)).cast("long")


def mixture_report(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it."""
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return with_plan(sized, mixture(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies(F.col("doc_id"))).alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them."""
    rows = docs.select(F.struct("*").alias("doc"), "source", word_count(F.col("text")).alias("size"))
    plan = mixture(materialize(rows.select(F.col("doc.doc_id").alias("doc_id"), "source", "size")))
    times = copies(F.col("doc.doc_id"))
    return with_plan(rows, plan).withColumn("times", times).where("times > 0") \
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("doc.*")
