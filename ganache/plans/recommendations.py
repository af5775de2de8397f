"""Training-period profiles, item pairs and the neighbourhood recommenders.

Each public function takes ``(spark, folder)`` and returns a DataFrame; the
``*_SQL`` constants state the same result in SQL for an independent check.
Train is every distinct sales line dated before 2024-11-01, test the rest;
the evaluated users are all customers with a test row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ganache.functions.codes import DEFAULT_AGE
from ganache.operators import fallback, metrics, pairs, profiles
from ganache.operators import recommend as rec
from ganache.session import materialize, run_dir, stored
from ganache.sources.tables import Tables, test_rows, train_rows

K = 5
POPULAR_N = 50
# The most products that a request may ask for.
FALLBACK_ITEMS = 10
# Display confidence: item-based 0.5 + 0.45 * score / best, 0.15 for popular fill;
# rule-based 0.5 + 0.48 * lift / best, 0.12 for popular fill.
ITEMCF_SLOPE, ITEMCF_FILL = 0.45, 0.15
RULES_SLOPE, RULES_FILL = 0.48, 0.12


# ---------------------------------------------------------------- profiles
def user_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return profiles.user_profile(t.train(), t.raw("shoppers"))


_TRAIN_CTE = """
WITH s AS (SELECT DISTINCT * FROM purchases),
tr AS (SELECT * FROM s WHERE order_date < DATE '2024-11-01'),
te AS (SELECT * FROM s WHERE order_date >= DATE '2024-11-01')
"""

USER_PROFILE_SQL = _TRAIN_CTE + """,
st AS (SELECT customer_id, count(*) AS n,
              CAST(sum(CAST(revenue AS DECIMAL(20,2))) AS DOUBLE) / count(*) AS r,
              CAST(sum(CAST(discount AS DECIMAL(24,4))) AS DOUBLE) / count(discount) AS d
       FROM tr GROUP BY customer_id),
ids AS (SELECT DISTINCT customer_id FROM shoppers)
SELECT coalesce(ids.customer_id, st.customer_id) AS customer_id,
       CAST(coalesce(n, 0) AS BIGINT) AS total_purchases,
       coalesce(r, 0.0) AS avg_revenue, coalesce(d, 0.0) AS avg_discount
FROM ids FULL OUTER JOIN st ON ids.customer_id = st.customer_id
"""


def item_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return profiles.item_profile(t.train(), t.raw("products"))


ITEM_PROFILE_SQL = _TRAIN_CTE + """,
st AS (SELECT product_id, count(*) AS n,
              CAST(sum(CAST(discount AS DECIMAL(24,4))) AS DOUBLE) / count(discount) AS d
       FROM tr GROUP BY product_id),
ids AS (SELECT DISTINCT product_id FROM products)
SELECT coalesce(ids.product_id, st.product_id) AS product_id,
       CAST(coalesce(n, 0) AS BIGINT) AS total_sales, coalesce(d, 0.0) AS avg_discount
FROM ids FULL OUTER JOIN st ON ids.product_id = st.product_id
"""


def user_item_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.user_item_frequency(Tables(spark, folder).train())


USER_ITEM_FREQUENCY_SQL = _TRAIN_CTE + """
SELECT customer_id, product_id, count(*) AS purchase_count FROM tr GROUP BY 1, 2
"""


def user_brand_frequency(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return profiles.user_brand_frequency(t.train(), t.products())


USER_BRAND_FREQUENCY_SQL = _TRAIN_CTE + """
SELECT customer_id, p.brand, count(*) AS purchase_count
FROM tr JOIN products p USING (product_id) WHERE p.brand IS NOT NULL GROUP BY 1, 2
"""


def user_category_frequency(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return profiles.user_category_frequency(t.train(), t.products())


USER_CATEGORY_FREQUENCY_SQL = _TRAIN_CTE + """
SELECT customer_id, p.category, count(*) AS purchase_count
FROM tr JOIN products p USING (product_id) WHERE p.category IS NOT NULL GROUP BY 1, 2
"""


def popular_items(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.popular_items(profiles.interactions(Tables(spark, folder).train()), POPULAR_N)


_POPULAR_CTE = """,
pop AS (SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, product_id) AS INTEGER) AS rank,
               product_id, count(*) AS sales_rows
        FROM tr GROUP BY product_id ORDER BY sales_rows DESC, product_id LIMIT 50)
"""

POPULAR_ITEMS_SQL = _TRAIN_CTE + _POPULAR_CTE + "SELECT rank, product_id, sales_rows FROM pop"


def user_item_history(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products per customer; copies of rows cannot change a set, so no de-duplication."""
    return profiles.user_item_history(train_rows(Tables(spark, folder).raw("purchases")))


USER_ITEM_HISTORY_SQL = _TRAIN_CTE + """
SELECT customer_id, list_sort(list(DISTINCT product_id)) AS items,
       CAST(count(DISTINCT product_id) AS INTEGER) AS n_items
FROM tr GROUP BY customer_id
"""


def user_modal_context(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.user_modal_context(Tables(spark, folder).test())


USER_MODAL_CONTEXT_SQL = _TRAIN_CTE + """,
st AS (SELECT customer_id, store_id, count(*) AS n FROM te WHERE store_id IS NOT NULL GROUP BY 1, 2),
ms AS (SELECT customer_id, store_id FROM st
       QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, store_id) = 1),
dt AS (SELECT customer_id, order_date, count(*) AS n FROM te GROUP BY 1, 2),
md AS (SELECT customer_id, order_date FROM dt
       QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, order_date) = 1),
nt AS (SELECT customer_id, count(*) AS n FROM te GROUP BY 1)
SELECT nt.customer_id, ms.store_id AS modal_store, md.order_date AS modal_date, nt.n AS n_test_rows
FROM nt LEFT JOIN ms USING (customer_id) LEFT JOIN md USING (customer_id)
"""


# ---------------------------------------------------------------- pairs
def item_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct co-buyers per ordered product pair; copies cannot change it, so no de-duplication."""
    return pairs.cooccurrence(train_rows(Tables(spark, folder).raw("purchases")))


_PAIRS_CTE = """,
ui AS (SELECT DISTINCT customer_id, product_id FROM tr),
n AS (SELECT product_id, count(*) AS n FROM tr GROUP BY product_id),
pc AS (SELECT a.product_id AS item_i, b.product_id AS item_j, count(*) AS cooc
       FROM ui a JOIN ui b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
       GROUP BY 1, 2),
sim AS (SELECT item_i, item_j, cooc,
               cooc / sqrt(CAST(ni.n AS DOUBLE) * CAST(nj.n AS DOUBLE)) AS sim
        FROM pc JOIN n ni ON ni.product_id = item_i JOIN n nj ON nj.product_id = item_j),
u AS (SELECT count(DISTINCT customer_id) AS u FROM tr),
rules AS (SELECT item_i, item_j, cooc, cooc / CAST(ni.n AS DOUBLE) AS confidence,
                 nj.n / CAST(u.u AS DOUBLE) AS support,
                 (cooc / CAST(ni.n AS DOUBLE)) / (nj.n / CAST(u.u AS DOUBLE)) AS lift
          FROM pc JOIN n ni ON ni.product_id = item_i JOIN n nj ON nj.product_id = item_j, u
          WHERE (cooc / CAST(ni.n AS DOUBLE)) / (nj.n / CAST(u.u AS DOUBLE)) > 1.0)
"""

ITEM_COOCCURRENCE_SQL = _TRAIN_CTE + _PAIRS_CTE + "SELECT item_i, item_j, cooc FROM pc"


def item_similarity(spark: SparkSession, folder: str) -> DataFrame:
    return pairs.similarity(profiles.interactions(Tables(spark, folder).train()))


ITEM_SIMILARITY_SQL = _TRAIN_CTE + _PAIRS_CTE + "SELECT item_i, item_j, cooc, sim FROM sim"


def pair_rules(spark: SparkSession, folder: str) -> DataFrame:
    return pairs.pair_rules(profiles.interactions(Tables(spark, folder).train()))


PAIR_RULES_SQL = _TRAIN_CTE + _PAIRS_CTE + """
SELECT item_i, item_j, cooc, confidence, support, lift,
       CAST(row_number() OVER (PARTITION BY item_i ORDER BY lift DESC, item_j) AS INTEGER) AS rank
FROM rules
"""


# ---------------------------------------------------------------- recommenders
class NeighbourhoodInputs:
    """Train interactions, popular list, evaluated users and their histories of one data set.

    The clean train rows are reduced once to the (customer, product, rows)
    interactions table and checkpointed; histories, item counts, the popular
    list and the edge tables all derive from it, so the sales rows are read
    and de-duplicated a single time per job.  Test rows are read without
    de-duplication: the evaluated users and their distinct test products do
    not change under re-delivered copies.
    """

    def __init__(self, spark: SparkSession, folder: str, users: DataFrame | None = None, inter: DataFrame | None = None):
        """``users`` (customer_id) get recommendations; by default every customer with a test row.

        ``inter`` is the stored interactions table, if the job has made it already.
        """
        t = Tables(spark, folder)
        self.tables = t
        pair = ("customer_id", "product_id")
        self.inter = materialize(profiles.interactions(t.train(*pair, together=pair))) if inter is None else inter
        self.test = test_rows(t.raw("purchases"))
        self.users = materialize(profiles.test_users(self.test) if users is None else users)
        self.history = materialize(profiles.user_items(self.inter).join(self.users, "customer_id", "left_semi"))
        self.popular = materialize(profiles.popular_items(self.inter, POPULAR_N))
        self._sim = None
        self._rules = None

    def similarity(self) -> DataFrame:
        if self._sim is None:
            self._sim = materialize(pairs.similarity(self.inter))
        return self._sim

    def rules(self) -> DataFrame:
        if self._rules is None:
            self._rules = materialize(pairs.pair_rules(self.inter))
        return self._rules

    def itemcf_best(self, k: int) -> DataFrame:
        """Each user's ``k`` best candidates by summed similarity; written, as lists and their fill both read them."""
        return materialize(rec.best_candidates(self.history, self.similarity(), "sim", k))

    def rules_best(self, k: int) -> DataFrame:
        """Each user's ``k`` best candidates by summed lift."""
        return materialize(rec.best_candidates(self.history, self.rules(), "lift", k))


def itemcf_recommendations(inputs: NeighbourhoodInputs, k: int = K) -> DataFrame:
    return rec.recommend_with_fill(inputs.users, inputs.history, inputs.itemcf_best(k),
                                   inputs.popular, k, "itemcf")


def rules_recommendations(inputs: NeighbourhoodInputs, k: int = K) -> DataFrame:
    return rec.recommend_with_fill(inputs.users, inputs.history, inputs.rules_best(k),
                                   inputs.popular, k, "mba")


def itemcf_recommend(spark: SparkSession, folder: str) -> DataFrame:
    return itemcf_recommendations(NeighbourhoodInputs(spark, folder))


def _recommend_sql(weight_cte: str, source: str) -> str:
    return _TRAIN_CTE + _PAIRS_CTE + _POPULAR_CTE + f""",
users AS (SELECT DISTINCT customer_id FROM te),
h AS (SELECT ui.* FROM ui JOIN users USING (customer_id)),
cand AS (SELECT h.customer_id, e.item_j AS product_id, sum(e.w) AS score
         FROM h JOIN ({weight_cte}) e ON e.item_i = h.product_id
         WHERE NOT EXISTS (SELECT 1 FROM h x WHERE x.customer_id = h.customer_id AND x.product_id = e.item_j)
         GROUP BY 1, 2),
top AS (SELECT customer_id, product_id, score,
               row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, product_id) AS rk
        FROM cand QUALIFY rk <= 5),
cnt AS (SELECT users.customer_id, count(top.product_id) AS c
        FROM users LEFT JOIN top USING (customer_id) GROUP BY 1),
fillc AS (SELECT cnt.customer_id, cnt.c, pop.product_id, pop.rank AS r FROM cnt, pop
          WHERE cnt.c < 5
            AND NOT EXISTS (SELECT 1 FROM h x WHERE x.customer_id = cnt.customer_id AND x.product_id = pop.product_id)
            AND NOT EXISTS (SELECT 1 FROM top x WHERE x.customer_id = cnt.customer_id AND x.product_id = pop.product_id)),
fill AS (SELECT customer_id, product_id, c + row_number() OVER (PARTITION BY customer_id ORDER BY r) AS rk
         FROM fillc QUALIFY rk <= 5)
SELECT customer_id, CAST(rk AS INTEGER) AS rank, product_id, score, '{source}' AS source FROM top
UNION ALL
SELECT customer_id, CAST(rk AS INTEGER) AS rank, product_id, CAST(NULL AS DOUBLE) AS score, 'popular' AS source FROM fill
"""


ITEMCF_RECOMMEND_SQL = _recommend_sql("SELECT item_i, item_j, sim AS w FROM sim", "itemcf")


def rules_recommend(spark: SparkSession, folder: str) -> DataFrame:
    return rules_recommendations(NeighbourhoodInputs(spark, folder))


RULES_RECOMMEND_SQL = _recommend_sql("SELECT item_i, item_j, lift AS w FROM rules", "mba")


def rules_recommend_plain_fallback(spark: SparkSession, folder: str) -> DataFrame:
    inputs = NeighbourhoodInputs(spark, folder)
    return rec.recommend_plain_fallback(inputs.users, inputs.rules_best(K), inputs.popular, K, "mba")


RULES_RECOMMEND_PLAIN_FALLBACK_SQL = _TRAIN_CTE + _PAIRS_CTE + _POPULAR_CTE + """,
users AS (SELECT DISTINCT customer_id FROM te),
h AS (SELECT ui.* FROM ui JOIN users USING (customer_id)),
cand AS (SELECT h.customer_id, e.item_j AS product_id, sum(e.lift) AS score
         FROM h JOIN rules e ON e.item_i = h.product_id
         WHERE NOT EXISTS (SELECT 1 FROM h x WHERE x.customer_id = h.customer_id AND x.product_id = e.item_j)
         GROUP BY 1, 2),
top AS (SELECT customer_id, product_id, score,
               row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, product_id) AS rk
        FROM cand QUALIFY rk <= 5)
SELECT customer_id, CAST(rk AS INTEGER) AS rank, product_id, score, 'mba' AS source FROM top
UNION ALL
SELECT users.customer_id, pop.rank AS rank, pop.product_id, CAST(NULL AS DOUBLE) AS score, 'popular' AS source
FROM users, pop
WHERE pop.rank <= 5 AND users.customer_id NOT IN (SELECT customer_id FROM cand)
"""


def popular_recommend(spark: SparkSession, folder: str) -> DataFrame:
    inputs = NeighbourhoodInputs(spark, folder)
    filled = rec.popular_fill(inputs.users, None, inputs.history, inputs.popular, K)
    return (filled.join(F.broadcast(inputs.popular.select("product_id", "sales_rows")), "product_id")
            .select("customer_id", "rank", "product_id", "sales_rows"))


POPULAR_RECOMMEND_SQL = _TRAIN_CTE + _POPULAR_CTE + """,
users AS (SELECT DISTINCT customer_id FROM te),
h AS (SELECT DISTINCT customer_id, product_id FROM tr),
c AS (SELECT users.customer_id, pop.product_id, pop.sales_rows, pop.rank AS r FROM users, pop
      WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.customer_id = users.customer_id AND h.product_id = pop.product_id))
SELECT customer_id, CAST(rk AS INTEGER) AS rank, product_id, sales_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY r) AS rk FROM c) WHERE rk <= 5
"""


def itemcf_confidence(spark: SparkSession, folder: str) -> DataFrame:
    recs = itemcf_recommend(spark, folder)
    return rec.calibrate(recs, "itemcf", ITEMCF_SLOPE, ITEMCF_FILL).select(
        "customer_id", "rank", "product_id", "confidence")


def _confidence_sql(base_sql: str, source: str, slope: float, fill: float) -> str:
    return f"""
WITH r AS ({base_sql})
SELECT customer_id, rank, product_id,
       CASE WHEN source = '{source}'
            THEN 0.5 + {slope} * score / max(CASE WHEN source = '{source}' THEN score END) OVER (PARTITION BY customer_id)
            ELSE {fill} END AS confidence
FROM r
"""


ITEMCF_CONFIDENCE_SQL = _confidence_sql(ITEMCF_RECOMMEND_SQL, "itemcf", ITEMCF_SLOPE, ITEMCF_FILL)


def rules_confidence(spark: SparkSession, folder: str) -> DataFrame:
    recs = rules_recommend(spark, folder)
    return rec.calibrate(recs, "mba", RULES_SLOPE, RULES_FILL).select(
        "customer_id", "rank", "product_id", "confidence")


RULES_CONFIDENCE_SQL = _confidence_sql(RULES_RECOMMEND_SQL, "mba", RULES_SLOPE, RULES_FILL)


# ---------------------------------------------------------------- evaluation
def per_user_topk_metrics(spark: SparkSession, folder: str) -> DataFrame:
    inputs = NeighbourhoodInputs(spark, folder)
    return metrics.per_user_metrics(itemcf_recommendations(inputs), inputs.test, K)


PER_USER_TOPK_METRICS_SQL = f"""
WITH r AS ({ITEMCF_RECOMMEND_SQL}),
s AS (SELECT DISTINCT * FROM purchases),
a AS (SELECT DISTINCT customer_id, product_id FROM s WHERE order_date >= DATE '2024-11-01'),
na AS (SELECT customer_id, count(*) AS n FROM a GROUP BY 1),
hi AS (SELECT r.customer_id, count(*) AS h FROM r JOIN a USING (customer_id, product_id) GROUP BY 1)
SELECT na.customer_id, CAST(coalesce(h, 0) AS INTEGER) AS hits, CAST(n AS INTEGER) AS n_actual,
       coalesce(h, 0) / 5.0 AS precision, coalesce(h, 0) / CAST(n AS DOUBLE) AS recall,
       CAST(coalesce(h, 0) > 0 AS INTEGER) AS hit
FROM na LEFT JOIN hi USING (customer_id)
"""


def summary_topk_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.summary_metrics(per_user_topk_metrics(spark, folder))


SUMMARY_TOPK_METRICS_SQL = f"""
WITH m AS ({PER_USER_TOPK_METRICS_SQL}),
a AS (SELECT count(*) AS users, avg(precision) AS precision, avg(recall) AS recall,
             avg(hit) AS hit_rate FROM m)
SELECT users, precision, recall, hit_rate,
       CASE WHEN precision + recall > 0 THEN 2.0 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
FROM a
"""


# ---------------------------------------------------------------- response
def response_table(recs_with_confidence: DataFrame, customers: DataFrame, products: DataFrame,
                   model: str) -> DataFrame:
    """One nested row per user: profile, model and the ranked, decorated items."""
    p = products.select("product_id", F.col("product_name").alias("_name"), F.col("brand").alias("_brand"),
                        F.col("category").alias("_category"), F.col("cocoa_percent").alias("_cocoa"),
                        F.col("weight_g").alias("_weight"))
    item = F.struct(
        F.col("rank"),
        F.col("product_id"),
        F.coalesce("_name", F.lit("Unknown chocolate")).alias("name"),
        F.coalesce("_brand", F.lit("Unknown")).alias("brand"),
        F.coalesce("_category", F.lit("Unknown")).alias("category"),
        F.coalesce("_cocoa", F.lit(0.0)).alias("cocoa_percent"),
        F.coalesce("_weight", F.lit(0.0)).alias("weight_g"),
        F.round("confidence", 4).alias("probability"))
    items = (recs_with_confidence.join(p, "product_id", "left")
             .groupBy("customer_id").agg(F.array_sort(F.collect_list(item)).alias("_items")))
    c = customers.select("customer_id", F.col("age").alias("_age"), F.col("gender").alias("_gender"),
                         F.col("loyalty_member").alias("_loyalty"))
    profile = F.struct(F.coalesce("_age", F.lit(DEFAULT_AGE)).cast("int").alias("age"),
                       F.coalesce("_gender", F.lit("Unknown")).alias("gender"),
                       F.coalesce("_loyalty", F.lit(0)).cast("int").alias("loyalty"))
    drop_rank = F.transform("_items", lambda x: x.dropFields("rank"))
    return (items.join(c, "customer_id", "left")
            .select("customer_id", F.lit(model).alias("model"), profile.alias("profile"),
                    drop_rank.alias("items")))


def recommendation_response(spark: SparkSession, folder: str) -> DataFrame:
    inputs = NeighbourhoodInputs(spark, folder)
    conf = rec.calibrate(itemcf_recommendations(inputs), "itemcf", ITEMCF_SLOPE, ITEMCF_FILL)
    return response_table(conf, inputs.tables.customers(), inputs.tables.products(), "itemcf")


RECOMMENDATION_RESPONSE_SQL = f"""
WITH r AS ({ITEMCF_CONFIDENCE_SQL}),
c AS (SELECT DISTINCT customer_id, age, gender, loyalty_member FROM shoppers),
d AS (SELECT r.customer_id, r.rank, r.product_id,
             coalesce(p.product_name, 'Unknown chocolate') AS name,
             coalesce(p.brand, 'Unknown') AS brand, coalesce(p.category, 'Unknown') AS category,
             coalesce(p.cocoa_percent, 0.0) AS cocoa_percent, coalesce(p.weight_g, 0.0) AS weight_g,
             round(r.confidence, 4) AS probability
      FROM r LEFT JOIN products p USING (product_id))
SELECT d.customer_id, 'itemcf' AS model,
       {{'age': CAST(coalesce(c.age, 35) AS INTEGER), 'gender': coalesce(c.gender, 'Unknown'),
         'loyalty': CAST(coalesce(c.loyalty_member, 0) AS INTEGER)}} AS profile,
       list({{'product_id': d.product_id, 'name': name, 'brand': brand, 'category': category,
              'cocoa_percent': cocoa_percent, 'weight_g': weight_g, 'probability': probability}}
            ORDER BY d.rank) AS items
FROM d LEFT JOIN c USING (customer_id)
GROUP BY d.customer_id, c.age, c.gender, c.loyalty_member
"""


def store_popular_fallback(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Best sellers per store for guests without history, written for the request service and returned."""
    t = Tables(spark, folder)
    return stored(fallback.store_lists(t.train(), t.stores(), FALLBACK_ITEMS), out or run_dir(spark, "store_popular_fallback"))


STORE_POPULAR_FALLBACK_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM purchases WHERE order_date < DATE '2024-11-01'),
lists AS (SELECT store_id, country FROM stores UNION ALL SELECT NULL, NULL),
n AS (SELECT 0 AS step, 'store' AS source, l.store_id, s.product_id, count(*) AS n
      FROM lists l JOIN s USING (store_id) GROUP BY 3, 4
      UNION ALL
      SELECT 1, 'country', l.store_id, s.product_id, count(*)
      FROM lists l JOIN stores t USING (country) JOIN s ON s.store_id = t.store_id GROUP BY 3, 4
      UNION ALL
      SELECT 2, 'all', l.store_id, a.product_id, a.n
      FROM lists l, (SELECT product_id, count(*) AS n FROM s GROUP BY 1) a),
f AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY step) = 1)
SELECT store_id, CAST(row_number() OVER (PARTITION BY store_id ORDER BY step, n DESC, product_id) AS INTEGER) AS rank,
       product_id, source, CAST(n AS BIGINT) AS sales_rows
FROM f QUALIFY rank <= {FALLBACK_ITEMS}
"""
