"""Generic DataFrame operators used across the jobs.

* ``dense_index``: a distributed zip-with-index over sorted distinct ids.
* ``seeded_sample``: exact seeded sampling without replacement.
* ``top_k``: per-group top-k by a score with an id tie-break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ganache.functions.hashing import seeded_uniform
from ganache.session import materialize


def dense_index(df: DataFrame, col: str, idx_col: str = "idx") -> DataFrame:
    """Distinct values of ``col`` numbered 0..n-1 in ascending order.

    The ids are range-partitioned and sorted; each partition numbers its rows
    locally and adds the row count of all earlier partitions.  Only the
    per-partition counts (one row per partition) are combined in one place.
    The sorted ids are checkpointed first so both passes see the same rows.
    """
    ids = (df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col)
           .withColumn("_pid", F.spark_partition_id())
           .withColumn("_mid", F.monotonically_increasing_id()))
    ids = materialize(ids)
    counts = ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ids.join(F.broadcast(offsets), "_pid")
            .select(col, (F.col("_off") + local).cast("int").alias(idx_col)))


def seeded_sample(df: DataFrame, n: int, seed: int, key_cols: list[str]) -> DataFrame:
    """``min(n, distinct keys)`` rows of ``df``, one per key, drawn without replacement.

    Every key gets a fixed uniform number from ``seed``; the sample is the
    ``n`` keys with the smallest numbers, so each key is equally likely and
    the same seed gives the same rows.  Rows sharing a key must be copies.

    All rows of a key share its number.  So only the rows below a small number
    are collapsed, and more of them if these have too few keys.
    """
    numbered, rows = df.withColumn("_u", seeded_uniform(seed, *key_cols)), df.count()
    share = 2.0 * n / max(rows, 1)
    while share < 0.5:
        few = materialize(numbered.where(F.col("_u") < share).dropDuplicates(key_cols))
        if few.count() >= n:
            return few.orderBy("_u", *key_cols).limit(n).drop("_u")
        share *= 8
    return numbered.dropDuplicates(key_cols).orderBy("_u", *key_cols).limit(n).drop("_u")


def top_k(df: DataFrame, group: str, score: Column, tie: str, k: int,
          rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each ``group`` by ``score`` descending, ``tie`` ascending."""
    w = Window.partitionBy(group).orderBy(score.desc(), F.col(tie).asc())
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def exclusive_prefix_sum(df: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Adds ``out_col`` = sum of ``value_col`` over all rows with a smaller ``order_col``.

    ``order_col`` must be unique.  Rows are range-partitioned and sorted;
    each partition sums locally and adds the totals of all earlier
    partitions (one small row per partition), so no single task sees the
    whole table.
    """
    ordered = materialize(df.orderBy(order_col).withColumn("_pid", F.spark_partition_id()))
    totals = ordered.groupBy("_pid").agg(F.sum(value_col).alias("_t"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy("_pid").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (ordered.withColumn("_loc", F.coalesce(F.sum(value_col).over(local), F.lit(0)))
            .join(F.broadcast(offsets), "_pid")
            .withColumn(out_col, F.col("_off") + F.col("_loc"))
            .drop("_pid", "_off", "_loc"))
