"""Physical plans: pruning reaches the scan, the core jobs stay in the JVM, and
filters and projections are pushed into the Parquet reader."""

from starmart.plans import quality_jobs, reports


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_reports_evaluate_no_python(spark, tiny):
    for query in (reports.revenue_by_category, reports.fact_sales, quality_jobs.tag_reject_reason,
                  reports.daily_sales_summary):
        plan = _plan(query(spark, tiny))
        assert "EvalPython" not in plan and "MapInPandas" not in plan, query.__name__


def test_delta_filter_and_projection_reach_the_scan(spark, tiny):
    df = quality_jobs.incremental_filter(spark, tiny).select("order_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(order_id), GreaterThan(order_id," in plan
    assert "ReadSchema: struct<order_id:bigint>" in plan


def test_product_check_is_a_join_not_a_literal_list(spark, tiny):
    plan = _plan(quality_jobs.tag_reject_reason(spark, tiny))
    assert "Join" in plan and " IN (" not in plan


def test_range_and_overlap_joins_never_pair_all_rows(spark, tiny):
    from starmart.plans import history_jobs

    for query in (history_jobs.point_in_time_join, history_jobs.city_mismatch_orders,
                  history_jobs.scd2_integrity_check, quality_jobs.late_arrivals,
                  history_jobs.fact_sales_versioned):
        plan = _plan(query(spark, tiny))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, query.__name__


def test_revenue_reports_build_no_dimensions(spark, tiny):
    for query in (reports.revenue_by_category, reports.revenue_by_month, reports.top_products_by_revenue):
        plan = _plan(query(spark, tiny))
        assert "customer_key" not in plan and "date_key" not in plan and "customer_city" not in plan, query.__name__
