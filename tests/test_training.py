"""Lookups, indexes, seeded samples, negatives and AUC."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ganache.plans import training as t
from ganache.sources.tables import Tables, train_rows
from tests.oracle import assert_same, duck_rows

CASES = [
    (t.store_lookup_table, t.STORE_LOOKUP_TABLE_SQL),
    (t.product_lookup_table, t.PRODUCT_LOOKUP_TABLE_SQL),
    (t.score_auc, t.SCORE_AUC_SQL),
    (t.training_label_mix, t.TRAINING_LABEL_MIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert assert_same(job(spark, odd), odd, sql) > 0


def test_auc_counts_ties_half(spark):
    rows = [(1.0, 1), (1.0, 0), (2.0, 1), (0.5, 0), (2.0, 0), (3.0, 1), (None, 1)]
    df = spark.createDataFrame(rows, "score double, label int")
    got = t.auc(df).collect()[0]
    # Brute force over all positive/negative pairs.
    pos = [s for s, lab in rows if lab == 1 and s is not None]
    neg = [s for s, lab in rows if lab == 0 and s is not None]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert (got.positives, got.negatives) == (len(pos), len(neg))
    assert got.auc == pytest.approx(wins / (len(pos) * len(neg)))


def test_auc_is_null_without_both_labels(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 1)], "score double, label int")
    row = t.auc(df).collect()[0]
    assert (row.positives, row.negatives, row.auc) == (2, 0, None)


def test_dense_id_index_numbers_every_id_once(spark, odd):
    got = t.dense_id_index(spark, odd).collect()
    _, users = duck_rows(odd, "SELECT DISTINCT customer_id FROM purchases WHERE order_date < DATE '2024-11-01'")
    _, items = duck_rows(odd, "SELECT DISTINCT product_id FROM purchases WHERE order_date < DATE '2024-11-01'")
    for kind, ids in (("user", users), ("item", items)):
        rows = [r for r in got if r.kind == kind]
        assert sorted(r.idx for r in rows) == list(range(len(ids) + 1))
        assert {r.id for r in rows if r.id is not None} == {i[0] for i in ids}
        assert [r.idx for r in rows if r.id is None] == [len(ids)]
    again = t.dense_id_index(spark, odd).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, got), key=repr)


def test_samples_are_seeded_distinct_and_sized(spark, odd):
    users = [r.customer_id for r in t.evaluation_user_sample(spark, odd).collect()]
    _, test_users = duck_rows(odd, "SELECT DISTINCT customer_id FROM purchases WHERE order_date >= DATE '2024-11-01'")
    assert len(users) == len(set(users)) == min(2000, len(test_users))
    assert set(users) <= {u[0] for u in test_users}
    demo = t.demo_customer_sample(spark, odd).collect()
    _, known = duck_rows(odd, "SELECT DISTINCT customer_id FROM shoppers")
    assert len({r.customer_id for r in demo}) == len(demo) == min(100, len(known))
    first = sorted(tuple(r) for r in t.training_positive_sample(spark, odd).collect())
    second = sorted(tuple(r) for r in t.training_positive_sample(spark, odd).collect())
    assert first == second
    assert len({(r[0], r[1]) for r in first}) == len(first)


def test_small_positive_sample_is_uniform_subset(spark, sf001):
    rows = train_rows(Tables(spark, sf001).raw("purchases"))
    picked = t.positive_sample(rows, 300, seed=7).collect()
    keys = {(r.order_id, r.line_no) for r in picked}
    assert len(keys) == len(picked) == 300
    other = {(r.order_id, r.line_no) for r in t.positive_sample(rows, 300, seed=8).collect()}
    assert keys != other


def test_item_negatives_are_distinct_catalogue_products(spark, odd):
    rows = t.item_negative_samples(spark, odd).collect()
    _, cat = duck_rows(odd, "SELECT DISTINCT product_id FROM products")
    catalogue = {c[0] for c in cat}
    groups: dict = {}
    for r in rows:
        groups.setdefault((r.order_id, r.line_no), []).append(r)
    for group in groups.values():
        pos = [r for r in group if r.label == 1]
        neg = [r for r in group if r.label == 0]
        assert len(pos) == 1 and len(neg) == 4
        products = [r.product_id for r in neg]
        assert len(set(products)) == 4 and pos[0].product_id not in products
        assert set(products) <= catalogue
        for r in neg:
            assert (r.customer_id, r.order_date, r.store_id, r.quantity, r.discount) == (
                pos[0].customer_id, pos[0].order_date, pos[0].store_id, pos[0].quantity, 0.0)


def test_pair_negatives_half_and_from_dimensions(spark, odd):
    df = t.pair_negative_samples(spark, odd)
    counts = {r.label: r["count"] for r in df.groupBy("label").count().collect()}
    assert counts[0] == counts[1] > 0
    _, shoppers = duck_rows(odd, "SELECT DISTINCT customer_id FROM shoppers")
    neg_users = {r.customer_id for r in df.where(F.col("label") == 0).select("customer_id").collect()}
    assert neg_users <= {s[0] for s in shoppers}
