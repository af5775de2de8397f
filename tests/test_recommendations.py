"""Profiles, item pairs and neighbourhood recommenders against their SQL statements."""

from __future__ import annotations

import pytest

from ganache.operators import matrix
from ganache.plans import recommendations as r
from tests.oracle import assert_same

CASES = [
    (r.user_profile, r.USER_PROFILE_SQL),
    (r.item_profile, r.ITEM_PROFILE_SQL),
    (r.user_item_frequency, r.USER_ITEM_FREQUENCY_SQL),
    (r.user_brand_frequency, r.USER_BRAND_FREQUENCY_SQL),
    (r.user_category_frequency, r.USER_CATEGORY_FREQUENCY_SQL),
    (r.popular_items, r.POPULAR_ITEMS_SQL),
    (r.user_item_history, r.USER_ITEM_HISTORY_SQL),
    (r.user_modal_context, r.USER_MODAL_CONTEXT_SQL),
    (r.item_cooccurrence, r.ITEM_COOCCURRENCE_SQL),
    (r.item_similarity, r.ITEM_SIMILARITY_SQL),
    (r.pair_rules, r.PAIR_RULES_SQL),
    (r.itemcf_recommend, r.ITEMCF_RECOMMEND_SQL),
    (r.rules_recommend, r.RULES_RECOMMEND_SQL),
    (r.rules_recommend_plain_fallback, r.RULES_RECOMMEND_PLAIN_FALLBACK_SQL),
    (r.popular_recommend, r.POPULAR_RECOMMEND_SQL),
    (r.itemcf_confidence, r.ITEMCF_CONFIDENCE_SQL),
    (r.rules_confidence, r.RULES_CONFIDENCE_SQL),
    (r.per_user_topk_metrics, r.PER_USER_TOPK_METRICS_SQL),
    (r.summary_topk_metrics, r.SUMMARY_TOPK_METRICS_SQL),
    (r.recommendation_response, r.RECOMMENDATION_RESPONSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert assert_same(job(spark, odd), odd, sql) > 0


@pytest.mark.parametrize("job,sql", [(r.item_similarity, r.ITEM_SIMILARITY_SQL), (r.itemcf_recommend, r.ITEMCF_RECOMMEND_SQL)],
                         ids=["item_similarity", "itemcf_recommend"])
def test_large_catalogues_give_the_same(spark, sf001, monkeypatch, job, sql):
    monkeypatch.setattr(matrix, "MAX_ITEMS", 10)
    assert assert_same(job(spark, sf001), sf001, sql) > 0
