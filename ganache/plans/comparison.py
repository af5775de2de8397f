"""Fit every recommender and compare them offline.

All six recommenders are fitted on the training period.  The comparison
asks each for five items per sampled evaluation user (the same seeded users
for every model) and reports precision, recall, F1 and hit rate at 5 with
the wall-clock fit time.  Fit times are measured on the driver around the
Spark actions that do the fitting.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ganache.operators import metrics
from ganache.plans import neural as nn
from ganache.plans import rankers as rk
from ganache.plans import recommendations as recs
from ganache.plans import training
from ganache.session import materialize, run_dir
from ganache.sources.tables import Tables, clean_sales, test_rows

# Names under which the request service asks for each recommender.
MODELS = ("itemcf", "mba", "xgboost", "lightgbm", "neural", "hybrid")


def _timed(fn):
    start = time.perf_counter()
    out = fn()
    return out, time.perf_counter() - start


class FittedRecommenders:
    """The recommendation tables of every model and the seconds each took to fit.

    ``users`` (default: every test customer) get up to ``k`` items from each
    model.  Inputs that several models share are built before the clock
    starts, and every model is fitted anew.
    """

    def __init__(self, spark: SparkSession, folder: str, users: DataFrame | None = None, k: int = rk.K):
        ranker = rk.RankerInputs(spark, folder, users)
        self.neighbourhood = nb = recs.NeighbourhoodInputs(spark, folder, users, ranker.interactions)
        neural = nn.NeuralInputs(spark, folder, refit=True, inter=ranker.interactions)
        ranker.training_features()
        neural.index()
        self.fit_seconds = fit = {}
        _, fit["itemcf"] = _timed(nb.similarity)
        _, fit["mba"] = _timed(nb.rules)
        _, fit["xgboost"] = _timed(lambda: ranker.model(rk.DEPTH6, refit=True))
        _, fit["lightgbm"] = _timed(lambda: ranker.model(rk.LEAF31, refit=True))
        _, fit["neural"] = _timed(neural.perceptron)
        fit["hybrid"] = fit["itemcf"] + fit["lightgbm"]
        # Each model was saved when it was fitted; scoring loads it from there.
        neural.refit = False
        self.tables = {
            "itemcf": recs.itemcf_recommendations(nb, k),
            "mba": recs.rules_recommendations(nb, k),
            "xgboost": rk.catalogue_recommendations(ranker, rk.DEPTH6, users, k),
            "lightgbm": rk.catalogue_recommendations(ranker, rk.LEAF31, users, k),
            "neural": nn.neural_recommendations(neural, users, k),
            "hybrid": rk.hybrid_recommendations(ranker, nb, k),
        }


def compare(spark: SparkSession, folder: str) -> DataFrame:
    """One row per model: evaluated users, mean precision / recall / hit, F1 and fit seconds."""
    purchases = Tables(spark, folder).raw("purchases")
    test = clean_sales(test_rows(purchases))
    users = materialize(training.evaluation_users(test_rows(purchases)))
    fitted = FittedRecommenders(spark, folder, users)
    rows = []
    for name in MODELS:
        summary = metrics.summary_metrics(metrics.per_user_metrics(fitted.tables[name], test, rk.K, users))
        rows.append(summary.select(
            F.lit(name).alias("model"), F.col("users").cast("long").alias("eval_users"),
            F.col("precision").alias("precision_at_5"), F.col("recall").alias("recall_at_5"),
            F.col("f1").alias("f1_at_5"), F.col("hit_rate").alias("hit_rate_at_5"),
            F.lit(fitted.fit_seconds[name]).alias("fit_seconds")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def offline_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The comparison report, written below the work folder and read back."""
    path = f"{run_dir(spark, 'offline_model_comparison')}/report"
    compare(spark, folder).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fit_and_scoring_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Per model on the comparison users: fit seconds, scoring seconds and users scored per second.

    Scoring is timed as one full computation of the model's recommendation
    table through Spark's no-op sink (every row computed, nothing collected).
    """
    purchases = Tables(spark, folder).raw("purchases")
    users = materialize(training.evaluation_users(test_rows(purchases)))
    n_users = users.count()
    fitted = FittedRecommenders(spark, folder, users)
    rows = []
    for name in MODELS:
        _, seconds = _timed(lambda: fitted.tables[name].write.format("noop").mode("overwrite").save())
        rows.append((name, fitted.fit_seconds[name], n_users, float(seconds),
                     n_users / seconds if seconds > 0 else None,
                     1000.0 * seconds / n_users if n_users else None))
    return spark.createDataFrame(
        rows, "model string, fit_seconds double, scored_users long, scoring_seconds double, "
              "users_per_second double, ms_per_user double")
