"""Declared schemas of the raw tables.

Every reader checks the file's columns and types against these before any
work is planned, so a changed feed fails at once instead of producing wrong
numbers later.
"""

from __future__ import annotations

from pyspark.sql import types as T

PURCHASES = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("profit", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("cocoa_percent", T.DoubleType()),
    T.StructField("weight_g", T.DoubleType()),
    T.StructField("list_price", T.DoubleType()),
])

STORES = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("store_type", T.StringType()),
])

SHOPPERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("loyalty_member", T.IntegerType()),
    T.StructField("join_date", T.StringType()),
])

REC_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("k", T.IntegerType()),
])

SCHEMAS = {
    "purchases": PURCHASES,
    "products": PRODUCTS,
    "stores": STORES,
    "shoppers": SHOPPERS,
    "rec_requests": REC_REQUESTS,
}


class SchemaMismatch(ValueError):
    """A table lacks a required column or carries it with another type."""


def check_schema(actual: T.StructType, expected: T.StructType, table: str) -> None:
    have = {f.name: f.dataType for f in actual.fields}
    missing = [f.name for f in expected.fields if f.name not in have]
    wrong = [f"{f.name}: {have[f.name].simpleString()} (expected {f.dataType.simpleString()})"
             for f in expected.fields
             if f.name in have and have[f.name] != f.dataType]
    if missing or wrong:
        raise SchemaMismatch(f"table {table}: missing {missing}, wrong types {wrong}")
