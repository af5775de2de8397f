"""Jobs that follow the business and its data over time.

Sales per day and store type, how many new customers come back, and which ids
in the sales are missing from the product, store and customer tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ganache.functions.codes import money_sum
from ganache.sources.tables import Tables


def daily_sales_by_store_type(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and sales lines per day and store type; ``Unknown`` for lines without a known store.

    Sales are added up per day and store before the store list is looked up.
    """
    t = Tables(spark, folder)
    daily = t.sales().groupBy("order_date", "store_id").agg(
        F.sum(F.col("revenue").cast("decimal(20,2)")).alias("revenue"), F.count(F.lit(1)).alias("sales_rows"))
    types = t.stores().select("store_id", "store_type", F.lit(True).alias("known"))
    store_type = F.when(F.col("known"), F.col("store_type")).otherwise("Unknown")
    return daily.join(types, "store_id", "left").groupBy("order_date", store_type.alias("store_type")).agg(
        F.sum("revenue").cast("double").alias("revenue"), F.sum("sales_rows").alias("sales_rows"))


DAILY_SALES_BY_STORE_TYPE_SQL = """
WITH s AS (SELECT DISTINCT * FROM purchases)
SELECT order_date, CASE WHEN t.store_id IS NULL THEN 'Unknown' ELSE store_type END AS store_type,
       CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE) AS revenue, count(*) AS sales_rows
FROM s LEFT JOIN stores t ON s.store_id = t.store_id GROUP BY 1, 2
"""


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of first purchase and months since: how many of these customers bought again.

    Copies of a line change no month, so the raw feed is read.  A customer's
    months are bounded by the sales period.  Months without anyone get a row too.
    """
    months = Tables(spark, folder).raw("purchases").groupBy("customer_id").agg(
        F.collect_set(F.trunc("order_date", "month")).alias("months"))
    since = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")) \
        .groupBy("cohort_month", "month").count().select("cohort_month", "month", since.alias("months_since"), "count")
    last = active.agg(F.max("month")).first()[0]
    grid = active.where("months_since = 0").select(
        "cohort_month", F.col("count").alias("cohort_size"),
        F.explode(F.sequence(F.lit(0), F.months_between(F.lit(last).cast("date"), "cohort_month").cast("int"))).alias("months_since"))
    return grid.join(active.drop("month"), ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", F.coalesce("count", F.lit(0)).alias("active_customers"),
        (F.coalesce("count", F.lit(0)) / F.col("cohort_size")).alias("retention"))


COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM purchases),
f AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1),
grid AS (SELECT cohort_month, cohort_size, unnest(range(
           datediff('month', cohort_month, (SELECT max(month) FROM a)) + 1))::INTEGER AS months_since FROM sizes),
n AS (SELECT cohort_month, datediff('month', cohort_month, month) AS months_since, count(*) AS n
      FROM a JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT cohort_month, months_since, cohort_size, coalesce(n, 0) AS active_customers,
       coalesce(n, 0) / cohort_size AS retention
FROM grid LEFT JOIN n USING (cohort_month, months_since)
"""


def unmatched_sales_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids that sales name but the products, stores or customers lack, with the sales they affect.

    All three kinds of ids are added up in one pass over the sales; only the
    distinct ids are then compared with the dimensions.
    """
    t = Tables(spark, folder)
    keys = {"product": "product_id", "store": "store_id", "customer": "customer_id"}
    named = t.sales().select("order_date", "revenue", F.explode(F.array(
        *[F.struct(F.lit(name).alias("dimension"), F.col(key).alias("id")) for name, key in keys.items()])).alias("of"))
    found = named.where("of.id IS NOT NULL").groupBy("of.dimension", "of.id").agg(
        F.count(F.lit(1)).alias("sales_rows"), money_sum("revenue").alias("revenue"),
        F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"))
    known = None
    for name, table in {"product": "products", "store": "stores", "customer": "shoppers"}.items():
        own = t.raw(table).select(F.lit(name).alias("dimension"), F.col(keys[name]).alias("id"))
        known = own if known is None else known.unionAll(own)
    return found.join(known, ["dimension", "id"], "left_anti")


UNMATCHED_SALES_IDS_SQL = """
WITH s AS (SELECT DISTINCT * FROM purchases),
i AS (SELECT 'product' AS dimension, product_id AS id, revenue, order_date FROM s
        WHERE product_id NOT IN (SELECT product_id FROM products)
      UNION ALL
      SELECT 'store', store_id, revenue, order_date FROM s
        WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores)
      UNION ALL
      SELECT 'customer', customer_id, revenue, order_date FROM s
        WHERE customer_id NOT IN (SELECT customer_id FROM shoppers))
SELECT dimension, id, count(*) AS sales_rows, CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM i GROUP BY 1, 2
"""
