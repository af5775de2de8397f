"""Descriptive sales breakdowns.

All operators take the clean sales table and the dimensions as DataFrames.
Money is summed as decimals (exact, order independent) and returned as
double; ratios are formed from those exact sums.  The small per-group
results (a dozen categories, six bands) are combined with windows over the
already aggregated rows, never over sales rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ganache.functions.codes import COCOA_BANDS, cocoa_band, money_sum, segment_key

UNKNOWN = "Unknown"


def enrich_sales(sales: DataFrame, products: DataFrame, stores: DataFrame,
                 customers: DataFrame) -> DataFrame:
    """Sales lines with product, store and customer attributes, unmatched lookups defaulted.

    Spark broadcasts each dimension that it measures as small enough.
    """
    p = products.select("product_id", "product_name", "brand", "category", "cocoa_percent",
                        F.lit(True).alias("_p"))
    t = stores.select("store_id", "store_type", F.lit(True).alias("_t"))
    c = customers.select("customer_id", "gender", "loyalty_member", F.lit(True).alias("_c"))
    j = (sales.join(p, "product_id", "left")
         .join(t, "store_id", "left")
         .join(c, "customer_id", "left"))
    known_p = F.col("_p").isNotNull()
    return j.select(
        "order_id", "line_no", "order_date", "customer_id", "product_id", "store_id", "quantity",
        F.when(known_p, F.col("product_name")).otherwise(F.lit(UNKNOWN)).alias("product_name"),
        F.when(known_p, F.col("brand")).otherwise(F.lit(UNKNOWN)).alias("brand"),
        F.when(known_p, F.col("category")).otherwise(F.lit(UNKNOWN)).alias("category"),
        F.coalesce("cocoa_percent", F.lit(0.0)).alias("cocoa_percent"),
        F.when(F.col("_t").isNotNull(), F.col("store_type")).otherwise(F.lit(UNKNOWN)).alias("store_type"),
        F.when(F.col("_c").isNotNull(), F.coalesce("gender", F.lit(""))).otherwise(F.lit(UNKNOWN)).alias("gender"),
        F.coalesce("loyalty_member", F.lit(0)).cast("int").alias("loyalty_member"),
        "revenue", "cost", "profit",
    )


def by_attributes(enriched: DataFrame) -> DataFrame:
    """The enriched sales added up over every combination of attributes that a breakdown groups by.

    The table is bounded by the catalogue and the kinds of stores and
    customers.  All breakdowns below give the same from it as from the sales
    lines, so a report with all of them reads the lines once.
    """
    keys = ["product_name", "brand", "category", "cocoa_percent", "store_type", "gender", "loyalty_member"]
    return enriched.groupBy(*keys).agg(
        *[F.sum(F.col(c).cast("decimal(20,2)")).alias(c) for c in ("revenue", "profit")],
        F.sum(F.col("quantity").cast("long")).alias("quantity"), F.count(F.lit(1)).alias("sales_rows"))


def sales_rows(table: DataFrame) -> Column:
    """The number of sales lines behind the rows of a sales table or of ``by_attributes``."""
    lines = F.sum("sales_rows") if "sales_rows" in table.columns else F.count(F.lit(1))
    return lines.alias("sales_rows")


def sales_totals(sales: DataFrame) -> DataFrame:
    agg = sales.agg(
        F.count(F.lit(1)).alias("sales_rows"),
        money_sum("revenue").alias("total_revenue"),
        money_sum("cost").alias("total_cost"),
        money_sum("profit").alias("total_profit"),
        F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
    )
    return agg.select(
        "sales_rows", "total_revenue", "total_cost", "total_profit",
        F.coalesce("total_quantity", F.lit(0)).cast("long").alias("total_quantity"),
        (F.lit(100.0) * F.col("total_profit") / F.col("total_revenue")).alias("margin_pct"),
        (F.col("total_revenue") / F.col("sales_rows")).alias("avg_order_value"),
    )


def dimension_cardinalities(purchases: DataFrame, products: DataFrame, customers: DataFrame,
                            stores: DataFrame) -> DataFrame:
    """Distinct counts; copies of rows cannot change them, so the raw tables are read.

    All ids are tagged with their count's name and counted in one
    aggregation, whose five result rows are folded into one.
    """
    ids = (purchases.select(F.lit("customers_in_sales").alias("k"), F.col("customer_id").alias("id"))
           .unionByName(purchases.select(F.lit("products_in_sales").alias("k"), F.col("product_id").alias("id")))
           .unionByName(products.select(F.lit("products_in_catalogue").alias("k"), F.col("product_id").alias("id")))
           .unionByName(customers.select(F.lit("customers_in_master").alias("k"), F.col("customer_id").alias("id")))
           .unionByName(stores.select(F.lit("stores_in_master").alias("k"), F.col("store_id").alias("id"))))
    counts = ids.groupBy("k").agg(F.countDistinct("id").alias("n"))
    names = ["customers_in_sales", "products_in_sales", "products_in_catalogue",
             "customers_in_master", "stores_in_master"]
    return counts.agg(*[F.coalesce(F.max(F.when(F.col("k") == name, F.col("n"))), F.lit(0)).cast("long").alias(name)
                        for name in names])


def top_products_by_revenue(enriched: DataFrame, n: int = 10) -> DataFrame:
    per_name = enriched.groupBy("product_name").agg(
        money_sum("revenue").alias("revenue"),
        F.sum(F.col("quantity").cast("long")).alias("quantity"),
        money_sum("profit").alias("profit"))
    top = per_name.orderBy(F.col("revenue").desc(), F.col("product_name").asc()).limit(n)
    w = Window.orderBy(F.col("revenue").desc(), F.col("product_name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "product_name", "revenue", "quantity", "profit")


def category_revenue_share(enriched: DataFrame) -> DataFrame:
    g = enriched.groupBy("category").agg(F.sum(F.col("revenue").cast("decimal(20,2)")).alias("_r"))
    total = F.sum("_r").over(Window.partitionBy()).cast("double")
    return g.select("category", F.col("_r").cast("double").alias("revenue"),
                    (F.lit(100.0) * F.col("_r").cast("double") / total).alias("share_pct"))


def brand_performance(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("brand").agg(
        money_sum("revenue").alias("revenue"),
        money_sum("profit").alias("profit"),
        F.sum(F.col("quantity").cast("long")).alias("quantity"),
        sales_rows(enriched))


def repeat_purchase_behaviour(sales: DataFrame) -> DataFrame:
    per_customer = sales.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per_customer.agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("n").alias("_rows"),
        F.sum(F.when(F.col("n") > 1, 1).otherwise(0)).cast("long").alias("repeat_customers"))
    return agg.select(
        "customers",
        (F.col("_rows").cast("double") / F.col("customers")).alias("avg_rows_per_customer"),
        "repeat_customers",
        (F.lit(100.0) * F.col("repeat_customers") / F.col("customers")).alias("repeat_pct"))


def store_type_performance(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("store_type").agg(
        money_sum("revenue").alias("revenue"),
        money_sum("profit").alias("profit"),
        sales_rows(enriched))


def segment_performance(enriched: DataFrame) -> DataFrame:
    seg = enriched.withColumn("segment", segment_key(F.col("gender"), F.col("loyalty_member")))
    g = seg.groupBy("segment").agg(money_sum("revenue").alias("revenue"),
                                   sales_rows(enriched))
    return g.withColumn("avg_ticket", F.col("revenue") / F.col("sales_rows"))


def cocoa_band_revenue(enriched: DataFrame) -> DataFrame:
    """Six bands always; the share's denominator is all revenue, banded or not."""
    spark = enriched.sparkSession
    g = (enriched.withColumn("band", cocoa_band(F.col("cocoa_percent")))
         .groupBy("band").agg(F.sum(F.col("revenue").cast("decimal(20,2)")).alias("_r"))
         .withColumn("_all", F.sum("_r").over(Window.partitionBy())))
    j = band_dimension(spark).join(F.broadcast(g.filter(F.col("band").isNotNull())), "band", "left")
    return j.select("band",
                    F.coalesce(F.col("_r").cast("double"), F.lit(0.0)).alias("revenue"),
                    F.coalesce(F.lit(100.0) * F.col("_r").cast("double") / F.col("_all").cast("double"),
                               F.lit(0.0)).alias("share_pct"))


def band_dimension(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(label,) for label, _, _ in COCOA_BANDS], "band string")


def interaction_sparsity(sales: DataFrame) -> DataFrame:
    agg = sales.agg(F.count(F.lit(1)).alias("sales_rows"),
                    F.countDistinct("customer_id").alias("users"),
                    F.countDistinct("product_id").alias("items"))
    return agg.withColumn(
        "sparsity",
        F.lit(1.0) - F.col("sales_rows") / (F.col("users") * F.col("items")).cast("double"))


def approx_monthly_active(purchases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers and products per month (HyperLogLog++).

    Copies of a row cannot change a distinct count, so the raw feed is read
    without de-duplication.  ``rsd`` 0.01 keeps every estimate far inside a
    5 % error while each group holds only a fixed-size sketch.
    """
    return (purchases.groupBy(F.trunc("order_date", "month").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("customers"),
                 F.approx_count_distinct("product_id", rsd).alias("products")))
