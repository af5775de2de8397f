"""Ranker features against SQL; fitted rankers against their laws and held-out accuracy."""

from __future__ import annotations

import random
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ganache.operators import catalogue, profiles
from ganache.operators import features as feat
from ganache.operators.common import seeded_sample
from ganache.operators.features import FEATURES, ITEM_FEATURES, USER_FEATURES
from ganache.plans import rankers as rk
from ganache.plans import recommendations as recs
from ganache.plans import training
from ganache.session import materialize
from ganache.sources.tables import clean_sales
from tests.oracle import assert_same, duck_rows


def test_candidate_features_match_sql(spark, sf001):
    assert assert_same(rk.candidate_scoring_features(spark, sf001), sf001,
                       rk.CANDIDATE_SCORING_FEATURES_SQL) > 0


def test_candidate_features_match_sql_on_odd_rows(spark, odd):
    assert assert_same(rk.candidate_scoring_features(spark, odd), odd,
                       rk.CANDIDATE_SCORING_FEATURES_SQL) > 0


def test_training_features_cover_every_sampled_row(spark, odd):
    feats = rk.ranker_training_features(spark, odd)
    labels = {r.label: r["count"] for r in feats.groupBy("label").count().collect()}
    assert labels[0] == 4 * labels[1] > 0
    assert feats.where(F.col("user_age").isNull() | F.col("item_total_sales").isNull()).count() == 0


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    return {
        "gbdt": rk.gbdt_recommend(spark, sf001).collect(),
        "confidence": rk.ranker_confidence(spark, sf001).collect(),
        "hybrid": rk.hybrid_recommend(spark, sf001).collect(),
        "scored": rk.gbdt_categorical_ranker(spark, sf001),
        "holdout": rk.holdout_auc(spark, sf001).collect()[0],
    }


def _by_user(rows):
    out: dict = {}
    for r in rows:
        out.setdefault(r.customer_id, []).append(r)
    return out


def test_gbdt_recommend_gives_five_distinct_catalogue_products(fitted, sf001):
    _, users = duck_rows(sf001, "SELECT DISTINCT customer_id FROM purchases WHERE order_date >= DATE '2024-11-01'")
    _, cat = duck_rows(sf001, "SELECT DISTINCT product_id FROM products")
    catalogue = {c[0] for c in cat}
    by_user = _by_user(fitted["gbdt"])
    assert set(by_user) == {u[0] for u in users}
    for rows in by_user.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, min(5, len(catalogue)) + 1))
        assert len({r.product_id for r in rows}) == len(rows) and {r.product_id for r in rows} <= catalogue
        probs = [r.probability for r in rows]
        assert all(0.0 <= p <= 1.0 for p in probs) and probs == sorted(probs, reverse=True)


def test_ranker_confidence_is_rounded_probability(fitted):
    probs = {(r.customer_id, r.rank): r.probability for r in fitted["gbdt"]}
    for r in fitted["confidence"]:
        assert r.prob_missing is False
        assert r.confidence == pytest.approx(round(probs[(r.customer_id, r.rank)], 4))


def test_hybrid_keeps_recalled_products_outside_history(spark, sf001, fitted):
    recall = recs.itemcf_recommendations(recs.NeighbourhoodInputs(spark, sf001), rk.HYBRID_RECALL).collect()
    recalled = {(r.customer_id, r.product_id) for r in recall}
    _, hist = duck_rows(sf001, "SELECT DISTINCT customer_id, product_id FROM purchases "
                               "WHERE order_date < DATE '2024-11-01'")
    history = {tuple(h) for h in hist}
    for rows in _by_user(fitted["hybrid"]).values():
        assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
        for r in rows:
            assert (r.customer_id, r.product_id) in recalled
            assert (r.customer_id, r.product_id) not in history


def test_rankers_learn(fitted):
    auc = training.auc(fitted["scored"], "probability", "label").collect()[0].auc
    assert auc > 0.5
    h = fitted["holdout"]
    assert h.negatives == 4 * h.positives and h.test_rows == 5 * h.positives
    assert 0.5 < h.auc <= 1.0


def test_feature_importance_ranks_all_features(spark, sf001):
    rows = rk.ranker_feature_importance(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 19)) and {r["feature"] for r in rows} == set(FEATURES)
    shares = {r["feature"]: r["importance"] for r in rows}
    assert sum(shares.values()) == pytest.approx(1.0) and min(shares.values()) >= 0.0
    assert shares["user_item_purchase_count"] > 0.0
    assert [r["importance"] for r in rows] == sorted(shares.values(), reverse=True)


def test_leaf_sized_trees_tell_purchases_from_others(spark, sf001):
    scored = rk.gbdt_leafwise_ranker(spark, sf001)
    mean = {r["label"]: r["p"] for r in scored.groupBy("label").agg(F.avg("probability").alias("p")).collect()}
    assert 0.0 <= mean[0] < mean[1] <= 1.0


def test_statistics_from_grouped_sales_equal_those_of_the_sales(spark):
    rnd = random.Random(5)
    train = spark.createDataFrame(
        [(f"c{rnd.randrange(9)}", f"p{rnd.randrange(6)}", rnd.randrange(900) / 100, rnd.choice([None, 0.05, 0.3])) for _ in range(200)]
        + [("c9", "p7", 1.0, None)], "customer_id string, product_id string, revenue double, discount double")
    customers = spark.createDataFrame([(f"c{i}", None, None, None) for i in range(12)],
                                      "customer_id string, age int, gender string, loyalty_member int")
    products = spark.createDataFrame(
        [(f"p{i}", ["Lindt", "Mars", None][i % 3], ["Milk", "Dark"][i % 2], 40.0, 100.0) for i in range(7)],
        "product_id string, brand string, category string, cocoa_percent double, weight_g double")
    t = feat.FeatureTables(train, customers, products, spark.createDataFrame([], "store_id string, store_type string"))
    few = t.of_customers(customers.where("customer_id IN ('c1', 'c2')"))
    for name, expected in (("user_stats", profiles.user_profile(train, customers)),
                           ("item_stats", profiles.item_profile(train, products)),
                           ("user_item", profiles.user_item_frequency(train)),
                           ("user_brand", profiles.user_brand_frequency(train, products)),
                           ("user_category", profiles.user_category_frequency(train, products))):
        found = getattr(t, name)
        assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.select(*found.columns).collect()))
        if name != "item_stats":
            own = "customer_id IN ('c1', 'c2')"
            assert sorted(map(repr, getattr(few, name).where(own).collect())) == sorted(map(repr, found.where(own).collect()))


def test_samples_hold_the_keys_of_the_smallest_numbers(spark):
    rows = spark.range(3000).selectExpr("CAST(id % 1000 AS STRING) AS key", "id % 1000 AS value")
    everything = [r.key for r in seeded_sample(rows, 1000, 7, ["key"]).collect()]
    for n in (0, 3, 40, 900):
        assert [r.key for r in seeded_sample(rows, n, 7, ["key"]).collect()] == everything[:n]


def test_sales_are_collapsed_and_grouped_in_one_shuffle(spark):
    """Copies of a line, a null discount and a customer's repeated product, on rows made up for this test."""
    day = date(2024, 1, 5)
    lines = [(f"O{i // 3}", i % 3, f"C{i % 7}", f"P{i % 5}", float(i), None if i % 4 == 0 else 0.1, day) for i in range(90)]
    sales = spark.createDataFrame(lines + lines[::9], "order_id string, line_no int, customer_id string, product_id string, "
                                                      "revenue double, discount double, order_date date")
    columns, pair = ("customer_id", "product_id", "revenue", "discount"), ("customer_id", "product_id")
    totals = profiles.pair_totals(clean_sales(sales, *columns, together=pair))
    expected = profiles.pair_totals(clean_sales(sales, *columns))
    assert sorted(totals.collect()) == sorted(expected.collect())
    assert sum(row.purchase_count for row in totals.collect()) == len(lines)
    plan = totals._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange hashpartitioning") == 1


def test_inputs_for_some_users_hold_only_their_statistics(spark, odd):
    every = rk.RankerInputs(spark, odd)
    users = materialize(every.context().select("customer_id").orderBy("customer_id").limit(3))
    some = rk.RankerInputs(spark, odd, users)
    wanted = {row.customer_id for row in users.collect()}
    assert {row.customer_id for row in some.lookups.user_item.collect()} <= wanted
    expected = every.candidate_features(users)
    assert sorted(map(str, some.candidate_features(users).collect())) == sorted(map(str, expected.collect()))


def test_stored_interactions_are_those_of_the_sales(spark, odd):
    inputs = rk.RankerInputs(spark, odd)
    expected = profiles.interactions(inputs.tables.train())
    assert sorted(map(str, inputs.interactions.collect())) == sorted(map(str, expected.collect()))


def test_counts_of_a_pair_are_sums_over_the_customers_products(spark):
    own = {"customer_id": "C1", "bought": ["P2", "P1", "gone"], "times": [3, 2, 9]} | dict.fromkeys(USER_FEATURES, 1)
    schema = "customer_id string, bought array<string>, times array<long>, " + ", ".join(f"{name} int" for name in USER_FEATURES)
    items = pa.table({"product_id": ["P1", "P2", "P3", "P4"], "brand": ["a", "a", "b", None], "category": ["x", "y", "x", None]}
                     | {name: [1, 2, 3, 4] for name in ITEM_FEATURES})
    rows = catalogue.pair_features(spark.createDataFrame([own], schema), items).orderBy("product_id").collect()
    assert [(row["product_id"], row["item_cocoa"], row["user_item_purchase_count"], row["user_brand_purchase_count"],
             row["user_category_purchase_count"]) for row in rows] == \
        [("P1", 1, 2, 5, 2), ("P2", 2, 3, 5, 3), ("P3", 3, 0, 0, 2), ("P4", 4, 0, 0, 0)]
