"""Offline top-k metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def per_user_metrics(recs: DataFrame, test: DataFrame, k: int,
                     users: DataFrame | None = None) -> DataFrame:
    """hits, n_actual, precision (over k), recall, hit per evaluated user.

    ``users`` restricts the evaluation (default: every customer with a test row).
    """
    actual = test.select("customer_id", "product_id").distinct()
    if users is not None:
        actual = actual.join(users.select("customer_id"), "customer_id", "left_semi")
    n_actual = actual.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_actual"))
    hits = (recs.select("customer_id", "product_id").distinct()
            .join(actual, ["customer_id", "product_id"])
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("hits")))
    return (n_actual.join(hits, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("hits", F.lit(0)).cast("int").alias("hits"),
                    F.col("n_actual").cast("int").alias("n_actual"))
            .withColumn("precision", F.col("hits") / F.lit(float(k)))
            .withColumn("recall", F.col("hits") / F.col("n_actual").cast("double"))
            .withColumn("hit", (F.col("hits") > 0).cast("int")))


def summary_metrics(per_user: DataFrame) -> DataFrame:
    """Means over users; F1 from the means (0 when both are 0)."""
    agg = per_user.agg(F.count(F.lit(1)).alias("users"),
                       F.avg("precision").alias("precision"),
                       F.avg("recall").alias("recall"),
                       F.avg("hit").alias("hit_rate"))
    p, r = F.col("precision"), F.col("recall")
    return agg.withColumn("f1", F.when((p + r) > 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0)))
