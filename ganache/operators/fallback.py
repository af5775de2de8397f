"""Products to offer where nothing is known about the customer: best sellers near the store first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEPS = ("store", "country", "all")


def store_lists(train: DataFrame, stores: DataFrame, k: int) -> DataFrame:
    """(store_id, rank, product_id, source, sales_rows): ``k`` best sellers per store.

    Products sold in the store come first, then those of its country, then all
    others; a product counts in the first step that has it.  The list without a
    store id has only the last step.

    Sales are added up per store and product once; countries and the total are
    sums of that small table.  As each step adds at most ``k`` products to at
    most ``k`` listed ones, the first ``2 * k`` of a group are enough.
    """
    def group(step: str, name: Column) -> Column:
        return F.struct(F.lit(STEPS.index(step)).alias("step"), F.lit(step).alias("source"), name.alias("name"))

    everything = group("all", F.lit(""))
    groups = F.explode(F.array(group("store", F.col("store_id")), group("country", F.col("country")), everything)).alias("of")

    sold = train.groupBy("store_id", "product_id").count().join(stores.select("store_id", "country"), "store_id", "left")
    # Stores that are not in the list have no country and count in the last step only.
    counts = sold.select("product_id", "count", groups) \
        .where("of.name IS NOT NULL").groupBy("of", "product_id").agg(F.sum("count").alias("sales_rows"))
    best = [F.desc("sales_rows"), F.col("product_id")]
    counts = counts.withColumn("place", F.row_number().over(Window.partitionBy("of").orderBy(*best))) \
        .where(F.col("place") <= 2 * k)

    lists = stores.select("store_id", groups).unionAll(
        stores.sparkSession.range(1).select(F.lit(None).cast("string"), everything))
    first = lists.join(counts, "of").groupBy("store_id", "product_id").agg(
        F.min(F.struct("of.step", "of.source", "sales_rows")).alias("first"))
    order = Window.partitionBy("store_id").orderBy("first.step", F.desc("first.sales_rows"), "product_id")
    return first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "store_id", "rank", "product_id", "first.source", "first.sales_rows")
