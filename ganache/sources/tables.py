"""Readers for the raw tables and the clean tables every job starts from.

``Tables(spark, folder)`` reads ``<folder>/<name>.parquet`` with the declared
schema checked first.  The clean tables collapse re-delivered copies:

* sales: copies of a purchases line share ``(order_id, line_no)`` and are
  equal in every column, so one row per key is kept.  This is one shuffle on
  a high-cardinality key (never skewed: a key has at most a few copies).
* customers: copies share ``customer_id``.

Jobs whose result cannot change under copies (distinct customer/product
sets, approximate distinct counts) read the raw feed and skip that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ganache.sources.schemas import SCHEMAS, check_schema

# Cut date of the chronological hold-out: train before it, test on or after.
SPLIT_DATE = "2024-11-01"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet table and check it against its declared schema."""
    df = spark.read.parquet(path)
    expected = SCHEMAS[name]
    check_schema(df.schema, expected, name)
    return df.select(*[f.name for f in expected.fields])


class Tables:
    """The raw tables of one data set folder, read lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    # clean tables -------------------------------------------------------
    def sales(self, *columns: str, together: tuple[str, ...] = ()) -> DataFrame:
        return clean_sales(self.raw("purchases"), *columns, together=together)

    def products(self) -> DataFrame:
        return clean_products(self.raw("products"))

    def customers(self) -> DataFrame:
        return clean_customers(self.raw("shoppers"))

    def stores(self) -> DataFrame:
        return clean_stores(self.raw("stores"))

    def requests(self) -> DataFrame:
        return self.raw("rec_requests").dropDuplicates(["request_id"])

    # periods ------------------------------------------------------------
    def train(self, *columns: str, together: tuple[str, ...] = ()) -> DataFrame:
        """Clean train rows; the date filter reaches the scan (copies share dates)."""
        return clean_sales(train_rows(self.raw("purchases")), *columns, together=together)

    def test(self, *columns: str) -> DataFrame:
        return clean_sales(test_rows(self.raw("purchases")), *columns)


def clean_sales(purchases: DataFrame, *columns: str, together: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct purchases line; values untouched.

    Jobs that name the ``columns`` they need get only these, and faster: copies
    are equal in them too, so the lines are collapsed by hashing, without a sort.
    Lines with equal values in ``together`` end up in the same task, as their
    copies do; grouping by these columns then needs no other shuffle.
    """
    if not columns:
        return purchases.dropDuplicates(["order_id", "line_no"])
    lines = purchases.select(*dict.fromkeys(("order_id", "line_no", *columns)))
    return (lines.repartition(*together) if together else lines).distinct().select(*columns)


def clean_products(products: DataFrame) -> DataFrame:
    """Product dimension: missing cocoa and weight read as 0.0; texts as stored."""
    return products.select(
        "product_id", "product_name", "brand", "category",
        F.coalesce("cocoa_percent", F.lit(0.0)).alias("cocoa_percent"),
        F.coalesce("weight_g", F.lit(0.0)).alias("weight_g"),
    )


def clean_customers(shoppers: DataFrame) -> DataFrame:
    """Customer dimension: one row per id, missing loyalty read as 0."""
    return (shoppers.dropDuplicates(["customer_id"])
            .select("customer_id", "age", "gender",
                    F.coalesce("loyalty_member", F.lit(0)).alias("loyalty_member"),
                    "join_date"))


def clean_stores(stores: DataFrame) -> DataFrame:
    return stores.select("store_id", "store_name", "city", "country", "store_type")


def train_rows(sales: DataFrame, cut: str = SPLIT_DATE) -> DataFrame:
    return sales.filter(F.col("order_date") < F.lit(cut).cast("date"))


def test_rows(sales: DataFrame, cut: str = SPLIT_DATE) -> DataFrame:
    return sales.filter(F.col("order_date") >= F.lit(cut).cast("date"))


def with_split(sales: DataFrame, cut: str = SPLIT_DATE) -> DataFrame:
    return sales.withColumn(
        "split",
        F.when(F.col("order_date") < F.lit(cut).cast("date"), F.lit("train")).otherwise(F.lit("test")))
