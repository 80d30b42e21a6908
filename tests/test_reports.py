"""Star schema and reports against their reference SQL."""

from dataclasses import replace

import pytest

from starmart.plans import reports
from starmart.plans.common import warehouse
from tests.oracle import assert_same

CASES = [
    (reports.batch_dedup, reports.BATCH_DEDUP_SQL, False),
    (reports.surrogate_keys, reports.SURROGATE_KEYS_SQL, False),
    (reports.dim_product, reports.DIM_PRODUCT_SQL, False),
    (reports.dim_customer, reports.DIM_CUSTOMER_SQL, False),
    (reports.dim_date, reports.DIM_DATE_SQL, False),
    (reports.fact_sales, reports.FACT_SALES_SQL, False),
    (reports.fact_with_date_parts, reports.FACT_WITH_DATE_PARTS_SQL, False),
    (reports.revenue_by_category, reports.REVENUE_BY_CATEGORY_SQL, True),
    (reports.revenue_by_month, reports.REVENUE_BY_MONTH_SQL, False),
    (reports.revenue_by_category_month, reports.REVENUE_BY_CATEGORY_MONTH_SQL, False),
    (reports.top_products_by_revenue, reports.TOP_PRODUCTS_BY_REVENUE_SQL, True),
    (reports.daily_sales_summary, reports.DAILY_SALES_SUMMARY_SQL, False),
    (reports.customer_order_summary, reports.CUSTOMER_ORDER_SUMMARY_SQL, False),
    (reports.revenue_reconciliation, reports.REVENUE_RECONCILIATION_SQL, False),
    (reports.star_integrity_check, reports.STAR_INTEGRITY_CHECK_SQL, False),
    (reports.category_affinity, reports.CATEGORY_AFFINITY_SQL, False),
    (reports.customer_cohort_retention, reports.CUSTOMER_COHORT_RETENTION_SQL, False),
    (reports.revenue_restatement, reports.REVENUE_RESTATEMENT_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql, ordered):
    base = request.getfixturevalue(folder)
    assert assert_same(query(spark, base), base, sql, ordered) > 0


def test_fact_has_one_row_per_clean_order(spark, odd):
    fact = reports.fact_sales(spark, odd)
    orders = reports.batch_dedup(spark, odd)
    assert fact.count() == orders.count() == fact.select("order_id").distinct().count()


def test_reconciliation_matches_every_month(spark, odd):
    rows = reports.revenue_reconciliation(spark, odd).collect()
    assert rows and all(r.matched for r in rows)


def test_lost_orders_and_dimension_rows_are_reported(spark, tiny):
    w = warehouse(spark, tiny)
    lost = w.fact.agg({"order_id": "min"}).first()[0]
    broken = replace(w, fact=w.fact.where(f"order_id <> {lost}"), dim_product=w.dim_product.where("product_key > 1"))
    found = {r.check_name: r.violations for r in reports.star_violations(broken).collect()}
    assert found["fact_missing_orders"] == 1 and found["fact_unknown_orders"] == 0
    assert found["fact_product_key_orphans"] == broken.fact.where("product_key = 1").count()
