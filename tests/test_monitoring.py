"""Trends, retention, missing ids, the calendar and fallback lists against their SQL statements."""

from __future__ import annotations

import pytest

from ganache.plans import monitoring, recommendations, reports
from tests.oracle import assert_same

CASES = [
    (monitoring.daily_sales_by_store_type, monitoring.DAILY_SALES_BY_STORE_TYPE_SQL),
    (monitoring.cohort_retention, monitoring.COHORT_RETENTION_SQL),
    (monitoring.unmatched_sales_ids, monitoring.UNMATCHED_SALES_IDS_SQL),
    (reports.calendar_dimension, reports.CALENDAR_DIMENSION_SQL),
    (recommendations.store_popular_fallback, recommendations.STORE_POPULAR_FALLBACK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf01", "odd"])
def test_matches_sql(spark, request, data, job, sql):
    folder = request.getfixturevalue(data)
    assert assert_same(job(spark, folder), folder, sql) > 0


def test_calendar_columns_and_weeks(spark, sf001):
    days = reports.calendar_dimension(spark, sf001)
    assert days.columns == ["date", "year", "month", "day", "week", "day_of_week"]
    found = {str(row["date"]): tuple(row)[1:] for row in days.collect()}
    assert found["2023-01-01"] == (2023, 1, 1, 52, 6)
    assert found["2024-12-30"] == (2024, 12, 30, 1, 0)
