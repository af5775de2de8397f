"""Load jobs and descriptive sales reports.

Each public function takes ``(spark, folder)``, where ``folder`` holds the
raw Parquet tables, and returns the result DataFrame.  The ``*_SQL``
constants state the same results in plain SQL over the raw tables (views
named like the tables); the tests run them on an independent engine and
compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ganache.operators import eda
from ganache.session import materialize, run_dir
from ganache.sources.csv_files import sales_export
from ganache.sources.tables import Tables, clean_sales, with_split


def _publish(df: DataFrame, path: str, sort_col: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and continue from the written table."""
    out = df.sortWithinPartitions(sort_col) if sort_col else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def load_sales(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the clean sales table: one row per distinct purchases line.

    Rows are sorted by order date within each file so that date filters
    (train/test split) skip row groups by their min/max statistics.
    """
    sales = Tables(spark, folder).sales()
    return _publish(sales, out or run_dir(spark, "sales"), "order_date")


LOAD_SALES_SQL = "SELECT DISTINCT * FROM purchases"


def import_sales(spark: SparkSession, export: str, out: str | None = None) -> DataFrame:
    """Publish the same clean sales table from the CSV export in the folder ``export``."""
    return _publish(clean_sales(sales_export(spark, export)), out or run_dir(spark, "sales"), "order_date")


def load_products(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    products = Tables(spark, folder).products()
    return _publish(products, out or run_dir(spark, "products"))


LOAD_PRODUCTS_SQL = """
SELECT product_id, product_name, brand, category,
       coalesce(cocoa_percent, 0.0) AS cocoa_percent, coalesce(weight_g, 0.0) AS weight_g
FROM products
"""


def load_customers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    customers = Tables(spark, folder).customers()
    return _publish(customers, out or run_dir(spark, "customers"))


LOAD_CUSTOMERS_SQL = """
SELECT DISTINCT customer_id, age, gender, coalesce(loyalty_member, 0) AS loyalty_member, join_date
FROM shoppers
"""


def load_stores(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    stores = Tables(spark, folder).stores()
    return _publish(stores, out or run_dir(spark, "stores"))


LOAD_STORES_SQL = "SELECT store_id, store_name, city, country, store_type FROM stores"


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct sales line labelled train (before the cut) or test.

    Both sales tables are written, as the folders ``split=train`` and
    ``split=test`` of one table.
    """
    path = run_dir(spark, "sales_split")
    with_split(Tables(spark, folder).sales()).write.partitionBy("split").parquet(path)
    return spark.read.parquet(path).select("order_id", "line_no", "order_date", "split")


CHRONOLOGICAL_SPLIT_SQL = """
SELECT DISTINCT order_id, line_no, order_date,
       CASE WHEN order_date < DATE '2024-11-01' THEN 'train' ELSE 'test' END AS split
FROM purchases
"""


def calendar_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One row per day of the sales period with its calendar parts, ISO week and weekday (Monday 0)."""
    period = Tables(spark, folder).raw("purchases").agg(F.min("order_date").alias("a"), F.max("order_date").alias("b"))
    days = period.where("a IS NOT NULL").select(F.explode(F.sequence("a", "b")).alias("date"))
    return days.select("date", F.year("date").alias("year"), F.month("date").alias("month"), F.day("date").alias("day"),
                       F.weekofyear("date").alias("week"), F.weekday("date").alias("day_of_week"))


CALENDAR_DIMENSION_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS date
           FROM purchases)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(weekofyear(date) AS INTEGER) AS week,
       CAST(isodow(date) - 1 AS INTEGER) AS day_of_week FROM d
"""


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return eda.enrich_sales(t.sales(), t.products(), t.stores(), t.customers())


def enriched_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _enriched(spark, folder).select(
        "order_id", "line_no", "product_name", "brand", "category", "cocoa_percent", "store_type",
        "gender", "loyalty_member", "revenue", "profit")


# Shared SQL pieces: the distinct sales lines with their dimension attributes.
_ENRICHED_CTE = """
WITH s AS (SELECT DISTINCT * FROM purchases),
c AS (SELECT DISTINCT customer_id, gender, loyalty_member FROM shoppers),
e AS (
  SELECT s.*,
         CASE WHEN p.product_id IS NULL THEN 'Unknown' ELSE p.product_name END AS product_name,
         CASE WHEN p.product_id IS NULL THEN 'Unknown' ELSE p.brand END AS brand,
         CASE WHEN p.product_id IS NULL THEN 'Unknown' ELSE p.category END AS category,
         coalesce(p.cocoa_percent, 0.0) AS cocoa_percent,
         CASE WHEN t.store_id IS NULL THEN 'Unknown' ELSE t.store_type END AS store_type,
         CASE WHEN c.customer_id IS NULL THEN 'Unknown' ELSE coalesce(c.gender, '') END AS gender,
         coalesce(c.loyalty_member, 0) AS loyalty_member
  FROM s
  LEFT JOIN products p ON s.product_id = p.product_id
  LEFT JOIN stores t ON s.store_id = t.store_id
  LEFT JOIN c ON s.customer_id = c.customer_id
)
"""

ENRICHED_SALES_SQL = _ENRICHED_CTE + """
SELECT order_id, line_no, product_name, brand, category, cocoa_percent, store_type,
       gender, CAST(loyalty_member AS INTEGER) AS loyalty_member, revenue, profit
FROM e
"""


def sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    return eda.sales_totals(Tables(spark, folder).sales())


SALES_TOTALS_SQL = """
WITH s AS (SELECT DISTINCT * FROM purchases),
a AS (
  SELECT count(*) AS sales_rows,
         CAST(sum(CAST(revenue AS DECIMAL(20,2))) AS DOUBLE) AS total_revenue,
         CAST(sum(CAST(cost AS DECIMAL(20,2))) AS DOUBLE) AS total_cost,
         CAST(sum(CAST(profit AS DECIMAL(20,2))) AS DOUBLE) AS total_profit,
         CAST(sum(quantity) AS BIGINT) AS total_quantity
  FROM s)
SELECT sales_rows, total_revenue, total_cost, total_profit, total_quantity,
       100.0 * total_profit / total_revenue AS margin_pct,
       total_revenue / sales_rows AS avg_order_value
FROM a
"""


def dimension_cardinalities(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return eda.dimension_cardinalities(t.raw("purchases"), t.raw("products"), t.raw("shoppers"),
                                       t.raw("stores"))


DIMENSION_CARDINALITIES_SQL = """
SELECT (SELECT count(DISTINCT customer_id) FROM purchases) AS customers_in_sales,
       (SELECT count(DISTINCT product_id) FROM purchases) AS products_in_sales,
       (SELECT count(DISTINCT product_id) FROM products) AS products_in_catalogue,
       (SELECT count(DISTINCT customer_id) FROM shoppers) AS customers_in_master,
       (SELECT count(DISTINCT store_id) FROM stores) AS stores_in_master
"""


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return eda.top_products_by_revenue(_enriched(spark, folder))


TOP_PRODUCTS_BY_REVENUE_SQL = _ENRICHED_CTE + """,
g AS (
  SELECT product_name,
         CAST(sum(CAST(revenue AS DECIMAL(20,2))) AS DOUBLE) AS revenue,
         CAST(sum(quantity) AS BIGINT) AS quantity,
         CAST(sum(CAST(profit AS DECIMAL(20,2))) AS DOUBLE) AS profit
  FROM e GROUP BY product_name)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_name ASC) AS INTEGER) AS rank,
       product_name, revenue, quantity, profit
FROM g ORDER BY revenue DESC, product_name ASC LIMIT 10
"""


def category_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return eda.category_revenue_share(_enriched(spark, folder))


CATEGORY_REVENUE_SHARE_SQL = _ENRICHED_CTE + """,
g AS (SELECT category, sum(CAST(revenue AS DECIMAL(20,2))) AS r FROM e GROUP BY category)
SELECT category, CAST(r AS DOUBLE) AS revenue,
       100.0 * CAST(r AS DOUBLE) / CAST(sum(r) OVER () AS DOUBLE) AS share_pct
FROM g
"""


def brand_performance(spark: SparkSession, folder: str) -> DataFrame:
    return eda.brand_performance(_enriched(spark, folder))


BRAND_PERFORMANCE_SQL = _ENRICHED_CTE + """
SELECT brand,
       CAST(sum(CAST(revenue AS DECIMAL(20,2))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(profit AS DECIMAL(20,2))) AS DOUBLE) AS profit,
       CAST(sum(quantity) AS BIGINT) AS quantity,
       count(*) AS sales_rows
FROM e GROUP BY brand
"""


def repeat_purchase_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    return eda.repeat_purchase_behaviour(Tables(spark, folder).sales())


REPEAT_PURCHASE_BEHAVIOUR_SQL = """
WITH s AS (SELECT DISTINCT * FROM purchases),
n AS (SELECT customer_id, count(*) AS n FROM s GROUP BY customer_id)
SELECT count(*) AS customers,
       CAST(sum(n) AS DOUBLE) / count(*) AS avg_rows_per_customer,
       CAST(sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS BIGINT) AS repeat_customers,
       100.0 * sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) / count(*) AS repeat_pct
FROM n
"""


def store_type_performance(spark: SparkSession, folder: str) -> DataFrame:
    return eda.store_type_performance(_enriched(spark, folder))


STORE_TYPE_PERFORMANCE_SQL = _ENRICHED_CTE + """
SELECT store_type,
       CAST(sum(CAST(revenue AS DECIMAL(20,2))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(profit AS DECIMAL(20,2))) AS DOUBLE) AS profit,
       count(*) AS sales_rows
FROM e GROUP BY store_type
"""


def segment_performance(spark: SparkSession, folder: str) -> DataFrame:
    return eda.segment_performance(_enriched(spark, folder))


SEGMENT_PERFORMANCE_SQL = _ENRICHED_CTE + """,
g AS (
  SELECT gender || '_' || CASE WHEN loyalty_member = 1 THEN 'Loyalty' ELSE 'Regular' END AS segment,
         CAST(sum(CAST(revenue AS DECIMAL(20,2))) AS DOUBLE) AS revenue,
         count(*) AS sales_rows
  FROM e GROUP BY 1)
SELECT segment, revenue, sales_rows, revenue / sales_rows AS avg_ticket FROM g
"""


def cocoa_band_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return eda.cocoa_band_revenue(_enriched(spark, folder))


COCOA_BAND_REVENUE_SQL = _ENRICHED_CTE + """,
b AS (
  SELECT CASE WHEN cocoa_percent >= 40 AND cocoa_percent < 50 THEN '40-50%'
              WHEN cocoa_percent >= 50 AND cocoa_percent < 60 THEN '50-60%'
              WHEN cocoa_percent >= 60 AND cocoa_percent < 70 THEN '60-70%'
              WHEN cocoa_percent >= 70 AND cocoa_percent < 80 THEN '70-80%'
              WHEN cocoa_percent >= 80 AND cocoa_percent < 90 THEN '80-90%'
              WHEN cocoa_percent >= 90 AND cocoa_percent <= 100 THEN '90-100%' END AS band,
         revenue
  FROM e),
g AS (SELECT band, sum(CAST(revenue AS DECIMAL(20,2))) AS r FROM b GROUP BY band),
tot AS (SELECT sum(r) AS t FROM g),
bands AS (SELECT * FROM (VALUES ('40-50%'), ('50-60%'), ('60-70%'), ('70-80%'), ('80-90%'), ('90-100%')) v(band))
SELECT bands.band, coalesce(CAST(g.r AS DOUBLE), 0.0) AS revenue,
       coalesce(100.0 * CAST(g.r AS DOUBLE) / CAST(tot.t AS DOUBLE), 0.0) AS share_pct
FROM bands LEFT JOIN g ON bands.band = g.band, tot
"""


def interaction_sparsity(spark: SparkSession, folder: str) -> DataFrame:
    return eda.interaction_sparsity(Tables(spark, folder).sales())


INTERACTION_SPARSITY_SQL = """
WITH s AS (SELECT DISTINCT * FROM purchases),
a AS (SELECT count(*) AS sales_rows, count(DISTINCT customer_id) AS users,
             count(DISTINCT product_id) AS items FROM s)
SELECT sales_rows, users, items, 1.0 - sales_rows / CAST(users * items AS DOUBLE) AS sparsity FROM a
"""


def approx_monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return eda.approx_monthly_active(Tables(spark, folder).raw("purchases"))


def sales_eda_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole descriptive report as one long table (section, key, metric, value).

    The clean sales lines are checkpointed once.  They are joined with the
    dimensions and added up by their attributes in one pass, and every
    breakdown reads that small table.
    """
    t = Tables(spark, folder)
    sales = materialize(t.sales())
    enriched = materialize(eda.by_attributes(eda.enrich_sales(sales, t.products(), t.stores(), t.customers())))
    sections = {
        "totals": (eda.sales_totals(sales), None),
        "cardinalities": (eda.dimension_cardinalities(t.raw("purchases"), t.raw("products"),
                                                      t.raw("shoppers"), t.raw("stores")), None),
        "sparsity": (eda.interaction_sparsity(sales), None),
        "repeat_behaviour": (eda.repeat_purchase_behaviour(sales), None),
        "top_products": (eda.top_products_by_revenue(enriched), "product_name"),
        "category_share": (eda.category_revenue_share(enriched), "category"),
        "brand_performance": (eda.brand_performance(enriched), "brand"),
        "store_type_performance": (eda.store_type_performance(enriched), "store_type"),
        "segment_performance": (eda.segment_performance(enriched), "segment"),
        "cocoa_bands": (eda.cocoa_band_revenue(enriched), "band"),
    }
    parts = []
    for section, (df, key) in sections.items():
        metrics = [c for c in df.columns if c != key]
        key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
        stacked = F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]))
        parts.append(df.select(F.lit(section).alias("section"), key_col.alias("key"),
                               stacked.alias("m"))
                     .select("section", "key", "m.metric", "m.value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
