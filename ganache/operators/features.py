"""The eighteen ranker features of a (customer, product, date, store) row.

Every feature is a lookup: customer, product and store attributes from the
dimensions, and per-customer, per-product, per-(customer, product),
per-(customer, brand) and per-(customer, category) counts and means of the
train rows.  The statistics are pre-aggregated once (map-side combined, so a
hot customer or product costs one partial row per task) and joined to the
rows by key; Spark broadcasts those that it measures as small.
"""

from __future__ import annotations

from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ganache.functions.codes import BRANDS, CATEGORIES, DEFAULT_AGE, GENDERS, STORE_TYPES, code_of
from ganache.operators import profiles
from ganache.session import run_dir, stored

# Columns the boosted trees treat as categories; the rest are numbers.
CATEGORICAL = ["user_gender", "user_loyalty", "item_category", "item_brand", "store_type",
               "day_of_week", "month"]
NUMERIC = ["user_age", "item_cocoa", "item_weight", "user_total_purchases", "user_avg_revenue",
           "user_avg_discount", "item_total_sales", "item_avg_discount", "user_item_purchase_count",
           "user_brand_purchase_count", "user_category_purchase_count"]
FEATURES = ["user_age", "user_gender", "user_loyalty", "item_cocoa", "item_weight", "item_category",
            "item_brand", "store_type", "day_of_week", "month", "user_total_purchases",
            "user_avg_revenue", "user_avg_discount", "item_total_sales", "item_avg_discount",
            "user_item_purchase_count", "user_brand_purchase_count", "user_category_purchase_count"]

# Those that depend on the customer's row alone and on the product alone; the others count purchases of the pair.
USER_FEATURES = ["user_age", "user_gender", "user_loyalty", "store_type", "day_of_week", "month",
                 "user_total_purchases", "user_avg_revenue", "user_avg_discount"]
ITEM_FEATURES = ["item_cocoa", "item_weight", "item_category", "item_brand", "item_total_sales", "item_avg_discount"]


class FeatureTables:
    """The train statistics and dimensions the features are looked up in."""

    def __init__(self, train: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame):
        self.customers = customers.dropDuplicates(["customer_id"]).select(
            "customer_id", "age", "gender", "loyalty_member")
        self.products = products.select("product_id", "brand", "category", "cocoa_percent", "weight_g")
        self.stores = stores.select("store_id", "store_type")
        self._all_customers = customers
        self.count(profiles.pair_totals(train))
        self.item_stats = profiles.item_profile_of_totals(self.totals, products)

    def count(self, totals: DataFrame) -> None:
        """Take the customers' statistics from ``totals`` (of ``profiles.pair_totals``)."""
        self.totals = totals
        self.user_stats = profiles.user_profile_of_totals(totals, self._all_customers)
        self.user_item = totals.select("customer_id", "product_id", "purchase_count")
        self.user_brand = profiles.attribute_frequency_of_totals(totals, self.products, "brand")
        self.user_category = profiles.attribute_frequency_of_totals(totals, self.products, "category")

    def of_customers(self, ids: DataFrame) -> FeatureTables:
        """The same tables with the statistics of some customers only, for features of few rows."""
        some, totals = copy(self), self.totals.join(ids.select("customer_id").distinct(), "customer_id", "left_semi")
        some.count(stored(totals, run_dir(totals.sparkSession, "pair_totals")))
        return some


def day_of_week(date: str) -> F.Column:
    """Monday 0 .. Sunday 6."""
    return F.pmod(F.dayofweek(date) + F.lit(5), F.lit(7))


def ranker_features(rows: DataFrame, t: FeatureTables, keep: list[str] | None = None) -> DataFrame:
    """``rows`` (customer_id, product_id, order_date, store_id, ...) with the eighteen features.

    ``keep`` lists the columns of ``rows`` carried to the output (default
    customer_id and product_id).
    """
    ub = t.user_brand.select("customer_id", "brand", F.col("purchase_count").alias("_ub"))
    uc = t.user_category.select("customer_id", "category", F.col("purchase_count").alias("_uc"))
    joined = (_with_products(_with_customers(rows, t), t)
              .join(t.user_item, ["customer_id", "product_id"], "left")
              .join(ub, ["customer_id", "brand"], "left")
              .join(uc, ["customer_id", "category"], "left"))
    return _encoded(joined, keep or ["customer_id", "product_id"])


def catalogue_features(users: DataFrame, catalogue: DataFrame, t: FeatureTables) -> DataFrame:
    """The features of every user row (customer_id, order_date, store_id) with every catalogue product.

    The output is users x catalogue by definition.  Each user's counts are
    packed into maps (no longer than the catalogue) and each product's values
    are looked up before the two are paired, so nothing is shuffled after it.
    """
    packed = _with_customers(users, t)
    for counts, key in ((t.user_item, "product_id"), (t.user_brand, "brand"), (t.user_category, "category")):
        entries = F.collect_list(F.struct(key, "purchase_count"))
        packed = packed.join(counts.where(F.col(key).isNotNull()).groupBy("customer_id")
                             .agg(F.map_from_entries(entries).alias(f"by_{key}")), "customer_id", "left")
    items = _with_products(catalogue.select("product_id").distinct(), t)
    paired = (paired_with_all(packed, items)
              .withColumn("purchase_count", F.try_element_at("by_product_id", F.col("product_id")))
              .withColumn("_ub", F.try_element_at("by_brand", F.col("brand")))
              .withColumn("_uc", F.try_element_at("by_category", F.col("category"))))
    return _encoded(paired, ["customer_id", "product_id"])


def catalogue_parts(users: DataFrame, catalogue: DataFrame, t: FeatureTables) -> tuple[DataFrame, DataFrame]:
    """The features of ``catalogue_features`` before users and products are paired.

    Users have ``USER_FEATURES``, the products that they ``bought`` and how many
    ``times``; products have ``ITEM_FEATURES``, brand and category.
    """
    def without(rows: DataFrame, **columns: str) -> DataFrame:
        return rows.withColumns({name: F.lit(None).cast(kind) for name, kind in columns.items()})

    pair = {"purchase_count": "long", "_ub": "long", "_uc": "long"}
    entries = F.collect_list(F.struct("product_id", "purchase_count"))
    bought = t.user_item.where("product_id IS NOT NULL").groupBy("customer_id").agg(entries.alias("_bought"))
    people = without(_with_customers(users, t), brand="string", category="string", cocoa_percent="double",
                     weight_g="double", total_sales="long", item_avg="double", **pair)
    people = people.join(bought, "customer_id", "left").withColumns(
        {"bought": F.coalesce("_bought.product_id", F.array().cast("array<string>")),
         "times": F.coalesce("_bought.purchase_count", F.array().cast("array<long>"))})
    items = without(_with_products(catalogue.select("product_id").distinct(), t), age="int", gender="string",
                    loyalty_member="int", store_type="string", order_date="date", total_purchases="long",
                    avg_revenue="double", avg_discount="double", **pair)
    parts = int(users.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (_encoded(people, ["customer_id", "bought", "times"]).select("customer_id", "bought", "times", *USER_FEATURES)
            .repartition(parts),
            _encoded(items, ["product_id", "brand", "category"]).select("product_id", "brand", "category", *ITEM_FEATURES))


def paired_with_all(users: DataFrame, items: DataFrame) -> DataFrame:
    """Every row of ``users`` with every row of ``items``.

    ``items`` is written first, so that Spark knows its size and broadcasts it
    if it is small.  The users are spread over all shuffle partitions, since
    each of them becomes as many rows as there are items.
    """
    spark = users.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return users.repartition(parts, "customer_id").join(stored(items, run_dir(spark, "catalogue")), how="cross")


def _with_customers(rows: DataFrame, t: FeatureTables) -> DataFrame:
    return (rows.join(t.stores, "store_id", "left")
            .join(t.customers, "customer_id", "left")
            .join(t.user_stats, "customer_id", "left"))


def _with_products(rows: DataFrame, t: FeatureTables) -> DataFrame:
    return (rows.join(t.products, "product_id", "left")
            .join(t.item_stats.withColumnRenamed("avg_discount", "item_avg"), "product_id", "left"))


def _encoded(joined: DataFrame, keep: list[str]) -> DataFrame:
    return joined.select(
        *keep,
        F.coalesce("age", F.lit(DEFAULT_AGE)).cast("int").alias("user_age"),
        code_of("gender", GENDERS).cast("int").alias("user_gender"),
        F.coalesce("loyalty_member", F.lit(0)).cast("int").alias("user_loyalty"),
        F.coalesce("cocoa_percent", F.lit(0.0)).alias("item_cocoa"),
        F.coalesce("weight_g", F.lit(0.0)).alias("item_weight"),
        code_of("category", CATEGORIES).cast("int").alias("item_category"),
        code_of("brand", BRANDS).cast("int").alias("item_brand"),
        code_of("store_type", STORE_TYPES).cast("int").alias("store_type"),
        day_of_week("order_date").cast("int").alias("day_of_week"),
        F.month("order_date").cast("int").alias("month"),
        F.coalesce("total_purchases", F.lit(0)).cast("long").alias("user_total_purchases"),
        F.coalesce("avg_revenue", F.lit(0.0)).alias("user_avg_revenue"),
        F.coalesce("avg_discount", F.lit(0.0)).alias("user_avg_discount"),
        F.coalesce("total_sales", F.lit(0)).cast("long").alias("item_total_sales"),
        F.coalesce("item_avg", F.lit(0.0)).alias("item_avg_discount"),
        F.coalesce("purchase_count", F.lit(0)).cast("long").alias("user_item_purchase_count"),
        F.coalesce("_ub", F.lit(0)).cast("long").alias("user_brand_purchase_count"),
        F.coalesce("_uc", F.lit(0)).cast("long").alias("user_category_purchase_count"))
