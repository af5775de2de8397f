"""Load jobs and sales reports against their SQL statements on DuckDB."""

from __future__ import annotations

import pytest

from ganache.plans import reports as r
from tests.oracle import assert_same

CASES = [
    (r.load_sales, r.LOAD_SALES_SQL),
    (r.load_products, r.LOAD_PRODUCTS_SQL),
    (r.load_customers, r.LOAD_CUSTOMERS_SQL),
    (r.load_stores, r.LOAD_STORES_SQL),
    (r.chronological_split, r.CHRONOLOGICAL_SPLIT_SQL),
    (r.enriched_sales, r.ENRICHED_SALES_SQL),
    (r.sales_totals, r.SALES_TOTALS_SQL),
    (r.dimension_cardinalities, r.DIMENSION_CARDINALITIES_SQL),
    (r.top_products_by_revenue, r.TOP_PRODUCTS_BY_REVENUE_SQL),
    (r.category_revenue_share, r.CATEGORY_REVENUE_SHARE_SQL),
    (r.brand_performance, r.BRAND_PERFORMANCE_SQL),
    (r.repeat_purchase_behaviour, r.REPEAT_PURCHASE_BEHAVIOUR_SQL),
    (r.store_type_performance, r.STORE_TYPE_PERFORMANCE_SQL),
    (r.segment_performance, r.SEGMENT_PERFORMANCE_SQL),
    (r.cocoa_band_revenue, r.COCOA_BAND_REVENUE_SQL),
    (r.interaction_sparsity, r.INTERACTION_SPARSITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert assert_same(job(spark, odd), odd, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


def test_approx_monthly_active_within_five_percent(spark, sf01):
    import duckdb
    got = {r["month"]: r for r in r_approx(spark, sf01)}
    con = duckdb.connect()
    exact = con.execute(
        f"SELECT date_trunc('month', order_date)::DATE, count(DISTINCT customer_id), count(DISTINCT product_id) "
        f"FROM '{sf01}/purchases.parquet' GROUP BY 1").fetchall()
    assert set(got) == {m for m, _, _ in exact}
    for m, c, p in exact:
        assert abs(got[m]["customers"] - c) <= 0.05 * c
        assert abs(got[m]["products"] - p) <= 0.05 * p


def r_approx(spark, folder):
    return r.approx_monthly_active_customers(spark, folder).collect()


SECTIONS = {
    "totals": (r.sales_totals, None), "cardinalities": (r.dimension_cardinalities, None),
    "sparsity": (r.interaction_sparsity, None), "repeat_behaviour": (r.repeat_purchase_behaviour, None),
    "top_products": (r.top_products_by_revenue, "product_name"), "category_share": (r.category_revenue_share, "category"),
    "brand_performance": (r.brand_performance, "brand"), "store_type_performance": (r.store_type_performance, "store_type"),
    "segment_performance": (r.segment_performance, "segment"), "cocoa_bands": (r.cocoa_band_revenue, "band"),
}


def test_eda_report_holds_the_values_of_every_section(spark, sf001):
    found = {(x["section"], x["key"], x["metric"]): x["value"] for x in r.sales_eda_report(spark, sf001).collect()}
    expected = {}
    for section, (job, key) in SECTIONS.items():
        for row in job(spark, sf001).collect():
            for metric, value in row.asDict().items():
                if metric != key:
                    expected[(section, row[key] if key else None, metric)] = float(value)
    assert found == pytest.approx(expected, rel=1e-12)
