"""Per-customer and per-product statistics of the training period.

These feed the rankers (as features), the recommenders (history, popular
list) and the evaluation (modal context).  Every grouping here is a
partial + final hash aggregation, so hot keys (a product with a tenth of all
rows, a customer with a third) are combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ganache.functions.codes import exact_mean, money_sum


def pair_totals(train: DataFrame) -> DataFrame:
    """Per customer and product, the train rows and what their means are made of.

    The profiles and counts of customers and products add these up, so the sales are grouped once.
    """
    return train.groupBy("customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.sum(F.col("revenue").cast("decimal(20,2)")).alias("revenue"),
        F.sum(F.col("discount").cast("decimal(24,4)")).alias("discount"),
        F.count("discount").alias("discounts"))


def user_profile(train: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows, mean revenue and mean discount per customer; zeros for customers without train rows."""
    return _with_all_customers(train.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_purchases"),
        (money_sum("revenue") / F.count(F.lit(1))).alias("avg_revenue"),
        exact_mean("discount").alias("avg_discount")), customers)


def user_profile_of_totals(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """``user_profile`` from ``pair_totals``."""
    return _with_all_customers(totals.groupBy("customer_id").agg(
        F.sum("purchase_count").alias("total_purchases"),
        (F.sum("revenue").cast("double") / F.sum("purchase_count")).alias("avg_revenue"),
        _mean_discount_of_totals().alias("avg_discount")), customers)


def _with_all_customers(stats: DataFrame, customers: DataFrame) -> DataFrame:
    ids = customers.select("customer_id").distinct()
    return (ids.join(stats, "customer_id", "full")
            .select("customer_id",
                    F.coalesce("total_purchases", F.lit(0)).cast("long").alias("total_purchases"),
                    F.coalesce("avg_revenue", F.lit(0.0)).alias("avg_revenue"),
                    F.coalesce("avg_discount", F.lit(0.0)).alias("avg_discount")))


def item_profile(train: DataFrame, products: DataFrame) -> DataFrame:
    """Rows and mean discount per product; zeros for products without train rows."""
    return _with_all_products(train.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_sales"),
        exact_mean("discount").alias("avg_discount")), products)


def item_profile_of_totals(totals: DataFrame, products: DataFrame) -> DataFrame:
    """``item_profile`` from ``pair_totals``."""
    return _with_all_products(totals.groupBy("product_id").agg(
        F.sum("purchase_count").alias("total_sales"),
        _mean_discount_of_totals().alias("avg_discount")), products)


def _with_all_products(stats: DataFrame, products: DataFrame) -> DataFrame:
    ids = products.select("product_id").distinct()
    return (ids.join(stats, "product_id", "full")
            .select("product_id",
                    F.coalesce("total_sales", F.lit(0)).cast("long").alias("total_sales"),
                    F.coalesce("avg_discount", F.lit(0.0)).alias("avg_discount")))


def _mean_discount_of_totals() -> Column:
    # Without any discount the mean is null, not a division by zero.
    return F.sum("discount").cast("double") / F.nullif(F.sum("discounts"), F.lit(0))


def user_item_frequency(train: DataFrame) -> DataFrame:
    return train.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("purchase_count"))


def interactions(train: DataFrame) -> DataFrame:
    """(customer_id, product_id, n): train rows per customer and product.

    The compact table the neighbourhood recommenders start from: the
    distinct pairs are the users' histories and the per-product sums of
    ``n`` are the item counts, so the sales rows are read once.
    """
    return train.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("n"))


def attribute_frequency_of_totals(totals: DataFrame, products: DataFrame, attribute: str) -> DataFrame:
    """``user_brand_frequency`` or ``user_category_frequency`` from ``pair_totals``."""
    p = products.select("product_id", attribute).where(F.col(attribute).isNotNull())
    return (totals.select("customer_id", "product_id", "purchase_count").join(p, "product_id")
            .groupBy("customer_id", attribute).agg(F.sum("purchase_count").alias("purchase_count")))


def _user_attribute_frequency(train: DataFrame, products: DataFrame, attribute: str) -> DataFrame:
    p = products.select("product_id", attribute).where(F.col(attribute).isNotNull())
    return (train.select("customer_id", "product_id").join(p, "product_id")
            .groupBy("customer_id", attribute).agg(F.count(F.lit(1)).alias("purchase_count")))


def user_brand_frequency(train: DataFrame, products: DataFrame) -> DataFrame:
    return _user_attribute_frequency(train, products, "brand")


def user_category_frequency(train: DataFrame, products: DataFrame) -> DataFrame:
    return _user_attribute_frequency(train, products, "category")


def item_counts(inter: DataFrame) -> DataFrame:
    """Train rows per product (rows, not customers) from the ``interactions`` table."""
    return inter.groupBy("product_id").agg(F.sum("n").alias("n"))


def popular_items(inter: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` products with most train rows, ranked; ties by id ascending.

    ``inter`` is the ``interactions`` table.  A top-n over a per-product
    aggregate: each partition keeps its n best, one task merges them.
    """
    counts = inter.groupBy("product_id").agg(F.sum("n").alias("sales_rows"))
    top = counts.orderBy(F.col("sales_rows").desc(), F.col("product_id").asc()).limit(n)
    w = Window.orderBy(F.col("sales_rows").desc(), F.col("product_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "sales_rows")


def user_items(train: DataFrame) -> DataFrame:
    """Distinct (customer, product) pairs of the train rows (or of ``interactions``)."""
    return train.select("customer_id", "product_id").distinct()


def user_item_history(train: DataFrame) -> DataFrame:
    """Each customer's sorted distinct train products (bounded by the catalogue)."""
    return (user_items(train).groupBy("customer_id")
            .agg(F.array_sort(F.collect_list("product_id")).alias("items"))
            .withColumn("n_items", F.size("items").cast("int")))


def user_modal_context(test: DataFrame) -> DataFrame:
    """Most frequent store and date of each test customer; ties to the smallest value.

    ``mode`` keeps one counter map per group, whose size is bounded by the
    distinct stores and days, not by the customer's row count.
    """
    return test.groupBy("customer_id").agg(
        F.mode("store_id", True).alias("modal_store"),
        F.mode("order_date", True).alias("modal_date"),
        F.count(F.lit(1)).alias("n_test_rows"))


def test_users(test: DataFrame) -> DataFrame:
    return test.select("customer_id").distinct()
