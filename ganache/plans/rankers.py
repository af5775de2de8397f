"""Boosted-tree rankers: training features, fitted models, catalogue scoring and hybrid.

The train statistics behind the features are computed once per job and
checkpointed; the labelled training table (a bounded seeded sample with
four negatives each) is checkpointed before the many passes of tree
fitting.  Fitted models are saved below the shared work folder and reused by
later jobs as long as the data files stay the same (``refit=True`` fits again).
"""

from __future__ import annotations

from copy import copy

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ganache.operators import catalogue, matrix, profiles, rankers, sampling
from ganache.operators import features as feat
from ganache.operators.common import top_k
from ganache.plans import models, training
from ganache.plans import recommendations as recs
from ganache.session import materialize, run_dir, stored
from ganache.sources.tables import SPLIT_DATE, Tables, test_rows, train_rows

K = 5
# The training table is a bounded sample: at most 250,000 rows, dealt over this many tasks.
FIT_PARTITIONS = 8
HYBRID_RECALL = 10
HOLDOUT_POSITIVES = 10_000
# Confidence shown when a ranker row carries no probability.
MISSING_PROBABILITY_CONFIDENCE = 0.85

# Published model names: depth-wise trees with categories, leaf-sized trees
# with categories, and depth-wise trees on plain numeric codes.
DEPTH6 = "gbdt_depth6"
LEAF31 = "gbdt_leaf31"
DEPTH6_NUMERIC = "gbdt_depth6_numeric"
_MODEL_SETTINGS = {
    DEPTH6: (rankers.DEPTH_WISE_DEPTH, True),
    LEAF31: (rankers.LEAF_WISE_DEPTH, True),
    DEPTH6_NUMERIC: (rankers.DEPTH_WISE_DEPTH, False),
}


class RankerInputs:
    """Feature lookups of one data set, its labelled training table and its scoring context."""

    def __init__(self, spark: SparkSession, folder: str, users: DataFrame | None = None):
        """Only ``users`` (customer_id) can be scored, if given, so only their statistics are written."""
        t = Tables(spark, folder)
        self._users = users
        self.spark, self.folder, self.tables = spark, folder, t
        sales = t.train("customer_id", "product_id", "revenue", "discount", together=("customer_id", "product_id"))
        self._tables = feat.FeatureTables(sales, t.raw("shoppers"), t.products(), t.stores())
        # Written once, as each of the statistics adds them up.
        totals = stored(self._tables.totals, run_dir(spark, "pair_totals"))
        self._tables.count(totals)
        # What ``profiles.interactions`` gives; other recommenders of the same job start from it too.
        self.interactions = totals.select("customer_id", "product_id", F.col("purchase_count").alias("n"))
        self._tables.item_stats = materialize(profiles.item_profile_of_totals(totals, t.products()))
        self._lookups, self._written = None, set()
        self._training = self._folder = None

    def _with(self, *names: str) -> feat.FeatureTables:
        """The statistics of all customers that can be scored, those in ``names`` written when they are first needed."""
        if self._lookups is None:
            self._lookups = copy(self._tables) if self._users is None else self._tables.of_customers(self._users)
        for name in names:
            if name not in self._written:
                setattr(self._lookups, name, stored(getattr(self._lookups, name), run_dir(self.spark, name)))
                self._written.add(name)
        return self._lookups

    @property
    def lookups(self) -> feat.FeatureTables:
        """What the features of any customer and product are looked up in."""
        return self._with("user_stats", "user_brand", "user_category")

    def catalogue_parts(self, context: DataFrame) -> tuple[DataFrame, pa.Table | None]:
        """The users of ``context`` and the catalogue before they are paired; None for a catalogue too large for a task.

        Purchases of brands and categories are summed up in the tasks, so their counts aren't written for this.
        """
        users, items = feat.catalogue_parts(context, self.tables.raw("products"), self._with("user_stats"))
        known = items.limit(matrix.MAX_ITEMS + 1).toArrow()
        return users, known if known.num_rows <= matrix.MAX_ITEMS else None

    def training_features(self) -> DataFrame:
        """The labelled sample (positives and four item negatives each) with its features."""
        if self._training is None:
            purchases = self.tables.raw("purchases")
            positives = materialize(training.positive_sample(train_rows(purchases)))
            samples = sampling.item_negatives(positives, self.tables.raw("products"),
                                              training.NEGATIVES_PER_POSITIVE, training.SEED)
            features = feat.ranker_features(samples, self._tables.of_customers(positives),
                                            ["customer_id", "product_id", "label"])
            self._training = materialize(features.repartition(FIT_PARTITIONS, "customer_id", "product_id"))
        return self._training

    def context(self, users: DataFrame | None = None) -> DataFrame:
        """(customer_id, store_id, order_date): modal test store and date of ``users`` (default: test customers).

        Users without a test row get no store and the first test day.
        """
        test = self.tables.test("customer_id", "store_id", "order_date")
        modal = profiles.user_modal_context(test).select(
            "customer_id", F.col("modal_store").alias("store_id"), F.col("modal_date").alias("order_date"))
        if users is None:
            return modal
        return users.select("customer_id").join(modal, "customer_id", "left").withColumn(
            "order_date", F.coalesce("order_date", F.lit(SPLIT_DATE).cast("date")))

    def candidate_features(self, users: DataFrame | None = None) -> DataFrame:
        """Features of every catalogue product for each of ``users`` (default: every test customer)."""
        context = self.context(users)
        people, items = self.catalogue_parts(context)
        if items is not None:
            return catalogue.pair_features(people, items)
        return feat.catalogue_features(context, self.tables.raw("products"), self.lookups)

    def model(self, name: str, refit: bool = False) -> PipelineModel:
        """The model ``name`` of the present data, fitted and saved first if missing."""
        depth, categorical = _MODEL_SETTINGS[name]
        if self._folder is None:
            self._folder = models.artefact_dir(self.tables)
        return models.saved_or_fitted(self.tables, f"{self._folder}/{name}", PipelineModel.load,
                                      lambda: rankers.fit(self.training_features(), depth, categorical), refit)


# ---------------------------------------------------------------- features
def ranker_training_features(spark: SparkSession, folder: str) -> DataFrame:
    return RankerInputs(spark, folder).training_features()


def candidate_scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    return RankerInputs(spark, folder).candidate_features()


_FEATURES_SQL = """
WITH s AS (SELECT DISTINCT * FROM purchases),
tr AS (SELECT * FROM s WHERE order_date < DATE '2024-11-01'),
te AS (SELECT * FROM s WHERE order_date >= DATE '2024-11-01'),
p AS (SELECT * FROM products),
cu AS (SELECT DISTINCT customer_id, age, gender, loyalty_member FROM shoppers),
up AS (SELECT customer_id, count(*) AS n,
              CAST(sum(CAST(revenue AS DECIMAL(20,2))) AS DOUBLE) / count(*) AS r,
              CAST(sum(CAST(discount AS DECIMAL(24,4))) AS DOUBLE) / count(discount) AS d
       FROM tr GROUP BY customer_id),
ip AS (SELECT product_id, count(*) AS n,
              CAST(sum(CAST(discount AS DECIMAL(24,4))) AS DOUBLE) / count(discount) AS d
       FROM tr GROUP BY product_id),
ui AS (SELECT customer_id, product_id, count(*) AS n FROM tr GROUP BY 1, 2),
ub AS (SELECT tr.customer_id, p.brand, count(*) AS n FROM tr JOIN p USING (product_id)
       WHERE p.brand IS NOT NULL GROUP BY 1, 2),
uc AS (SELECT tr.customer_id, p.category, count(*) AS n FROM tr JOIN p USING (product_id)
       WHERE p.category IS NOT NULL GROUP BY 1, 2),
sc AS (SELECT customer_id, store_id, count(*) AS n FROM te WHERE store_id IS NOT NULL GROUP BY 1, 2),
dc AS (SELECT customer_id, order_date, count(*) AS n FROM te GROUP BY 1, 2),
ms AS (SELECT customer_id, arg_min(store_id, (-n, store_id)) AS store_id FROM sc GROUP BY 1),
md AS (SELECT customer_id, arg_min(order_date, (-n, order_date)) AS order_date FROM dc GROUP BY 1),
users AS (SELECT md.customer_id, ms.store_id, md.order_date
          FROM md LEFT JOIN ms USING (customer_id)),
rows AS (SELECT u.customer_id, c.product_id, u.store_id, u.order_date
         FROM users u, (SELECT DISTINCT product_id FROM products) c)
SELECT rows.customer_id, rows.product_id,
  CAST(COALESCE(cu.age, 35) AS INTEGER) AS user_age,
  CAST(CASE cu.gender WHEN 'Male' THEN 0 WHEN 'Female' THEN 1 ELSE 2 END AS INTEGER) AS user_gender,
  CAST(COALESCE(cu.loyalty_member, 0) AS INTEGER) AS user_loyalty,
  COALESCE(p.cocoa_percent, 0.0) AS item_cocoa, COALESCE(p.weight_g, 0.0) AS item_weight,
  CAST(CASE p.category WHEN 'Praline' THEN 0 WHEN 'White' THEN 1 WHEN 'Dark' THEN 2
       WHEN 'Truffle' THEN 3 WHEN 'Milk' THEN 4 ELSE 5 END AS INTEGER) AS item_category,
  CAST(CASE p.brand WHEN 'Ferrero' THEN 0 WHEN 'Cadbury' THEN 1 WHEN 'Lindt' THEN 2
       WHEN 'Mars' THEN 3 WHEN 'Godiva' THEN 4 WHEN 'Hershey' THEN 5 ELSE 6 END AS INTEGER) AS item_brand,
  CAST(CASE st.store_type WHEN 'Airport' THEN 0 WHEN 'Mall' THEN 1 WHEN 'Online' THEN 2
       WHEN 'Retail' THEN 3 ELSE 4 END AS INTEGER) AS store_type,
  CAST(isodow(rows.order_date) - 1 AS INTEGER) AS day_of_week,
  CAST(month(rows.order_date) AS INTEGER) AS month,
  CAST(COALESCE(up.n, 0) AS BIGINT) AS user_total_purchases,
  COALESCE(up.r, 0.0) AS user_avg_revenue, COALESCE(up.d, 0.0) AS user_avg_discount,
  CAST(COALESCE(ip.n, 0) AS BIGINT) AS item_total_sales, COALESCE(ip.d, 0.0) AS item_avg_discount,
  CAST(COALESCE(ui.n, 0) AS BIGINT) AS user_item_purchase_count,
  CAST(COALESCE(ub.n, 0) AS BIGINT) AS user_brand_purchase_count,
  CAST(COALESCE(uc.n, 0) AS BIGINT) AS user_category_purchase_count
FROM rows
LEFT JOIN p ON rows.product_id = p.product_id
LEFT JOIN stores st ON rows.store_id = st.store_id
LEFT JOIN cu ON rows.customer_id = cu.customer_id
LEFT JOIN up ON rows.customer_id = up.customer_id
LEFT JOIN ip ON rows.product_id = ip.product_id
LEFT JOIN ui ON rows.customer_id = ui.customer_id AND rows.product_id = ui.product_id
LEFT JOIN ub ON rows.customer_id = ub.customer_id AND p.brand = ub.brand
LEFT JOIN uc ON rows.customer_id = uc.customer_id AND p.category = uc.category
"""
CANDIDATE_SCORING_FEATURES_SQL = _FEATURES_SQL


# ---------------------------------------------------------------- models
def _scored_training(spark: SparkSession, folder: str, name: str) -> DataFrame:
    inputs = RankerInputs(spark, folder)
    model = inputs.model(name)
    return rankers.score(model, inputs.training_features(), ["customer_id", "product_id", "label"])


def gbdt_categorical_ranker(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows scored by the depth-6 categorical model (fitted and published if missing)."""
    return _scored_training(spark, folder, DEPTH6)


def gbdt_leafwise_ranker(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows scored by the leaf-sized categorical model (fitted and published if missing)."""
    return _scored_training(spark, folder, LEAF31)


def ranker_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """How much each of the eighteen features contributes to the depth-6 categorical model."""
    return rankers.feature_importance(RankerInputs(spark, folder).model(DEPTH6))


def ranked(scored: DataFrame, k: int = K) -> DataFrame:
    """Top ``k`` products per customer by probability, ties by product id."""
    return (top_k(scored, "customer_id", F.col("probability"), "product_id", k)
            .select("customer_id", F.col("rank").cast("int").alias("rank"), "product_id", "probability"))


def catalogue_recommendations(inputs: RankerInputs, name: str, users: DataFrame | None = None,
                              k: int = K) -> DataFrame:
    """Whole-catalogue top ``k`` per user (default: test customers) by model ``name`` in the modal context."""
    return best_of_catalogue(inputs, name, inputs.context(users), k)


def best_of_catalogue(inputs: RankerInputs, name: str, context: DataFrame, k: int) -> DataFrame:
    """Whole-catalogue top ``k`` per row of ``context`` (customer_id, store_id, order_date) by model ``name``.

    Only a catalogue too large for a task is paired with the users row by row.
    """
    model = inputs.model(name)
    users, items = inputs.catalogue_parts(context)
    if items is not None:
        return catalogue.best_products(model, users, items, k)
    features = feat.catalogue_features(context, inputs.tables.raw("products"), inputs.lookups)
    return ranked(rankers.score(model, features, ["customer_id", "product_id"]), k)


def gbdt_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-catalogue top-5 per test customer by the depth-6 model in the modal context."""
    return catalogue_recommendations(RankerInputs(spark, folder), DEPTH6)


def ranker_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Display confidence of ranker recommendations: the rounded probability, 0.85 if none."""
    r = gbdt_recommend(spark, folder)
    missing = F.col("probability").isNull()
    return r.select("customer_id", "rank", "product_id",
                    F.when(missing, F.lit(MISSING_PROBABILITY_CONFIDENCE))
                    .otherwise(F.round("probability", 4)).alias("confidence"),
                    missing.alias("prob_missing"))


def hybrid_recommendations(inputs: RankerInputs, neighbourhood: recs.NeighbourhoodInputs, k: int = K) -> DataFrame:
    """Ten item-based recalls per user of ``neighbourhood``, the ``k`` best by the leaf-sized model."""
    model = inputs.model(LEAF31)
    recall = recs.itemcf_recommendations(neighbourhood, HYBRID_RECALL)
    rows = recall.select("customer_id", "product_id").join(inputs.context(neighbourhood.users), "customer_id")
    scored = rankers.score(model, feat.ranker_features(rows, inputs.lookups), ["customer_id", "product_id"])
    return ranked(scored, k)


def hybrid_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Recall ten items with the item-based recommender, keep the five the leaf-sized model ranks best."""
    inputs = RankerInputs(spark, folder)
    return hybrid_recommendations(inputs, recs.NeighbourhoodInputs(spark, folder, inter=inputs.interactions))


def holdout_auc(spark: SparkSession, folder: str) -> DataFrame:
    """AUC on held-out test lines (four negatives each) of the numeric-code depth-6 model."""
    inputs = RankerInputs(spark, folder)
    model = inputs.model(DEPTH6_NUMERIC)
    purchases = inputs.tables.raw("purchases")
    positives = materialize(training.positive_sample(test_rows(purchases), HOLDOUT_POSITIVES))
    samples = sampling.item_negatives(positives, inputs.tables.raw("products"),
                                      training.NEGATIVES_PER_POSITIVE, training.SEED + 1)
    test = feat.ranker_features(samples, inputs.lookups, ["customer_id", "product_id", "label"])
    scored = materialize(rankers.score(model, test, ["label"]))
    auc = training.auc(scored, "probability", "label")
    return auc.select((F.col("positives") + F.col("negatives")).alias("test_rows"),
                      "positives", "negatives", "auc")
