"""Ranker inputs: lookup dimensions, dense indexes, seeded samples, negatives and AUC.

Every sample is drawn with a hash of the row key and a seed (see
``ganache.functions.hashing``), so a re-planned job or a retried task picks
the same rows.  Only bounded samples (tens of thousands of rows) pass
through one ordering step; everything sized by the sales table stays
partitioned.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ganache.functions.codes import BRANDS, CATEGORIES, STORE_TYPES, code_of
from ganache.operators import sampling
from ganache.operators.common import dense_index, exclusive_prefix_sum, seeded_sample
from ganache.plans import models
from ganache.session import materialize, run_dir, stored
from ganache.sources.tables import SPLIT_DATE, Tables, clean_sales, test_rows, train_rows

SEED = 42
POSITIVE_SAMPLE = 50_000
PAIR_POSITIVE_SAMPLE = 100_000
EVALUATION_USERS = 2_000
DEMO_CUSTOMERS = 100
NEGATIVES_PER_POSITIVE = 4

_DATE = f"DATE '{SPLIT_DATE}'"


# ---------------------------------------------------------------- lookups
def store_lookup(stores: DataFrame) -> DataFrame:
    """One row per store with its type code, plus the row served for requests without a store."""
    spark = stores.sparkSession
    listed = stores.select("store_id", "store_name", "store_type",
                           code_of("store_type", STORE_TYPES).cast("int").alias("store_type_code"))
    unknown = spark.createDataFrame(
        [(None, None, "Unknown", len(STORE_TYPES))],
        "store_id string, store_name string, store_type string, store_type_code int")
    return listed.unionByName(unknown)


def store_lookup_table(spark: SparkSession, folder: str) -> DataFrame:
    """The store lookup, written beside the models fitted on the same data."""
    t = Tables(spark, folder)
    return stored(store_lookup(t.stores()), f"{models.artefact_dir(t)}/store_lookup_{uuid.uuid4().hex}")


STORE_LOOKUP_TABLE_SQL = """
SELECT store_id, store_name, store_type,
       CAST(CASE store_type WHEN 'Airport' THEN 0 WHEN 'Mall' THEN 1 WHEN 'Online' THEN 2
                            WHEN 'Retail' THEN 3 ELSE 4 END AS INTEGER) AS store_type_code
FROM stores
UNION ALL SELECT NULL, NULL, 'Unknown', 4
"""


def product_lookup(products: DataFrame) -> DataFrame:
    """Catalogue rows for response decoration with the ranker brand and category codes."""
    return products.select(
        "product_id", "product_name", "brand", "category", "cocoa_percent", "weight_g",
        code_of("brand", BRANDS).cast("int").alias("brand_code"),
        code_of("category", CATEGORIES).cast("int").alias("category_code"))


def product_lookup_table(spark: SparkSession, folder: str) -> DataFrame:
    return product_lookup(Tables(spark, folder).products())


PRODUCT_LOOKUP_TABLE_SQL = """
SELECT product_id, product_name, brand, category,
       COALESCE(cocoa_percent, 0.0) AS cocoa_percent, COALESCE(weight_g, 0.0) AS weight_g,
       CAST(CASE brand WHEN 'Ferrero' THEN 0 WHEN 'Cadbury' THEN 1 WHEN 'Lindt' THEN 2
                       WHEN 'Mars' THEN 3 WHEN 'Godiva' THEN 4 WHEN 'Hershey' THEN 5
                       ELSE 6 END AS INTEGER) AS brand_code,
       CAST(CASE category WHEN 'Praline' THEN 0 WHEN 'White' THEN 1 WHEN 'Dark' THEN 2
                          WHEN 'Truffle' THEN 3 WHEN 'Milk' THEN 4 ELSE 5 END AS INTEGER) AS category_code
FROM products
"""


def demo_customers(shoppers: DataFrame, n: int = DEMO_CUSTOMERS, seed: int = SEED) -> DataFrame:
    """``n`` seeded known customers with their profile as stored (nulls kept)."""
    rows = shoppers.select("customer_id", "age", "gender", "loyalty_member")
    return seeded_sample(rows, n, seed, ["customer_id"])


def demo_customer_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The sample, written together with the store and product lookups."""
    return spark.read.parquet(publish_lookups(spark, folder, run_dir(spark, "lookups"))["demo_customers"])


def publish_lookups(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Write the store and product lookups and the demo customers below ``out_dir``."""
    t = Tables(spark, folder)
    written = {}
    for name, df in (("store_lookup", store_lookup(t.stores())),
                     ("product_lookup", product_lookup(t.products())),
                     ("demo_customers", demo_customers(t.raw("shoppers")))):
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        written[name] = path
    return written


# ---------------------------------------------------------------- indexes
def id_index(train: DataFrame) -> DataFrame:
    """(kind, id, idx): users and items of the train rows numbered 0..n-1, unseen ids at n.

    Ids are numbered in ascending order, so the same input always gives the
    same numbers; the null id is the catch-all for ids unseen in training.
    """
    spark = train.sparkSession
    parts = []
    for kind, col in (("user", "customer_id"), ("item", "product_id")):
        idx = materialize(dense_index(train, col, "idx"))
        n = idx.count()
        parts.append(idx.select(F.lit(kind).alias("kind"), F.col(col).alias("id"), "idx"))
        parts.append(spark.createDataFrame([(kind, None, n)], "kind string, id string, idx int"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dense_id_index(spark: SparkSession, folder: str) -> DataFrame:
    return id_index(train_rows(Tables(spark, folder).raw("purchases")))


# ---------------------------------------------------------------- samples
def evaluation_users(test: DataFrame, n: int = EVALUATION_USERS, seed: int = SEED) -> DataFrame:
    """``min(n, test customers)`` seeded distinct customers having a test row."""
    return seeded_sample(test.select("customer_id"), n, seed, ["customer_id"])


def evaluation_user_sample(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation_users(test_rows(Tables(spark, folder).raw("purchases")))


def positive_sample(rows: DataFrame, n: int = POSITIVE_SAMPLE, seed: int = SEED) -> DataFrame:
    """``min(n, rows)`` seeded distinct sales lines (copies count once) as positives."""
    return seeded_sample(rows.select(*sampling.POSITIVE_COLUMNS), n, seed, ["order_id", "line_no"])


def training_positive_sample(spark: SparkSession, folder: str) -> DataFrame:
    return positive_sample(train_rows(Tables(spark, folder).raw("purchases")))


def item_negative_samples(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    positives = materialize(positive_sample(train_rows(t.raw("purchases"))))
    return sampling.item_negatives(positives, t.raw("products"), NEGATIVES_PER_POSITIVE, SEED)


def pair_negative_samples(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    positives = materialize(positive_sample(train_rows(t.raw("purchases")), PAIR_POSITIVE_SAMPLE))
    return sampling.pair_negatives(positives, t.raw("shoppers"), t.raw("products"), SEED)


def training_label_mix(spark: SparkSession, folder: str) -> DataFrame:
    mix = sampling.label_mix(item_negative_samples(spark, folder))
    return mix.select(F.col("label").cast("int"), F.col("rows").cast("long"), "share")


TRAINING_LABEL_MIX_SQL = f"""
WITH p AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT order_id, line_no FROM purchases
                                      WHERE order_date < {_DATE})),
s AS (SELECT LEAST(n, {POSITIVE_SAMPLE}) AS pos FROM p)
SELECT 1 AS label, CAST(pos AS BIGINT) AS rows, CAST(0.2 AS DOUBLE) AS share FROM s WHERE pos > 0
UNION ALL
SELECT 0, CAST(4 * pos AS BIGINT), CAST(0.8 AS DOUBLE) FROM s WHERE pos > 0
"""


# ---------------------------------------------------------------- AUC
def auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """(positives, negatives, auc) of a (score, label 0/1) table, equal scores counted half.

    The rows are reduced to one (score, positives, negatives) row per
    distinct score with a map-side partial aggregate; a distributed prefix
    sum gives each score the negatives ranked below it.  The sums are done
    in whole numbers of 38 digits (doubled to keep the half) so the result does not depend
    on the order of addition.
    """
    per_score = (scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
                 .groupBy(F.col(score).alias("_s"))
                 .agg(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("_p"),
                      F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("_n")))
    ranked = exclusive_prefix_sum(per_score, "_s", "_n", "_below")
    tot = ranked.agg(
        F.coalesce(F.sum("_p"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("negatives"),
        F.sum(F.col("_p").cast("decimal(19,0)") * (2 * F.col("_below") + F.col("_n")).cast("decimal(19,0)"))
        .cast("double").alias("_twice"))
    ok = (F.col("positives") > 0) & (F.col("negatives") > 0)
    value = F.col("_twice") / (F.lit(2.0) * F.col("positives") * F.col("negatives"))
    return tot.select("positives", "negatives", F.when(ok, value).alias("auc"))


def score_auc(spark: SparkSession, folder: str) -> DataFrame:
    """AUC of quantity as a score for "the line was discounted" over the train lines."""
    train = clean_sales(train_rows(Tables(spark, folder).raw("purchases")))
    scored = (train.where(F.col("discount").isNotNull())
              .select(F.col("quantity").cast("double").alias("score"),
                      F.when(F.col("discount") > 0, 1).otherwise(0).alias("label")))
    return auc(scored)


# Brute force: every pair of score groups compared directly.
SCORE_AUC_SQL = f"""
WITH s AS (SELECT DISTINCT order_id, line_no, quantity, discount FROM purchases
           WHERE order_date < {_DATE} AND discount IS NOT NULL),
g AS (SELECT CAST(quantity AS DOUBLE) AS score,
             SUM(CASE WHEN discount > 0 THEN 1 ELSE 0 END) AS p,
             SUM(CASE WHEN discount > 0 THEN 0 ELSE 1 END) AS n FROM s GROUP BY 1),
pairs AS (SELECT SUM(a.p * b.n * CASE WHEN a.score > b.score THEN 1.0
                                      WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS wins
          FROM g a, g b),
tot AS (SELECT CAST(COALESCE(SUM(p), 0) AS BIGINT) AS positives,
               CAST(COALESCE(SUM(n), 0) AS BIGINT) AS negatives FROM g)
SELECT positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0
            THEN CAST(wins AS DOUBLE) / (positives * negatives) END AS auc
FROM tot, pairs
"""
