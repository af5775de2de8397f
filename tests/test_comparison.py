"""Offline comparison of all recommenders."""

from __future__ import annotations

from ganache.plans import comparison as c
from tests.oracle import duck_rows


def test_comparison_has_one_row_per_model_with_bounded_metrics(spark, sf001):
    rows = c.offline_model_comparison(spark, sf001).collect()
    _, users = duck_rows(sf001, "SELECT COUNT(DISTINCT customer_id) FROM purchases "
                                "WHERE order_date >= DATE '2024-11-01'")
    assert sorted(r.model for r in rows) == sorted(c.MODELS)
    for r in rows:
        assert r.eval_users == min(2000, users[0][0])
        for v in (r.precision_at_5, r.recall_at_5, r.f1_at_5, r.hit_rate_at_5):
            assert 0.0 <= v <= 1.0
        assert r.fit_seconds >= 0.0


def test_throughput_reports_every_model(spark, sf001):
    rows = c.fit_and_scoring_throughput(spark, sf001).collect()
    assert sorted(r.model for r in rows) == sorted(c.MODELS)
    for r in rows:
        assert r.fit_seconds >= 0.0 and r.scoring_seconds > 0.0 and r.scored_users > 0
        assert r.users_per_second > 0.0 and r.ms_per_user > 0.0
