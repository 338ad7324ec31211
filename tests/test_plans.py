"""Plan shape of the jobs: no cross products, and fact scans read only the columns they use."""

from __future__ import annotations

import contextlib
import io

import pytest

from result_checks import tables_dir
from martlens.plans import customers, demand, reports

JOBS = {
    "summary_stats": reports.summary_stats_job,
    "sales_by_location": reports.sales_by_location_job,
    "sales_by_location_dense": reports.sales_by_location_dense_job,
    "sales_by_location_year": reports.sales_by_location_year_job,
    "customer_segments": reports.customer_segments_job,
    "segment_share": reports.segment_share_job,
    "trending_products": reports.trending_products_job,
    "promotion_impact": reports.promotion_impact_job,
    "monthly_sales_kpis": reports.monthly_sales_kpis_job,
    "store_leaderboard": reports.store_leaderboard_job,
    "daily_sales": demand.daily_sales_job,
    "fill_missing_dates": demand.fill_missing_dates_job,
    "forecast_features": demand.forecast_features_job,
    "recent_history": demand.recent_history_job,
    "rolling_mean_rollforward": demand.rolling_mean_rollforward_job,
    "approx_demand_percentiles": demand.approx_demand_percentiles_job,
    "dimension_key_audit": customers.dimension_key_audit_job,
    "customer_rfm": customers.customer_rfm_job,
    "approx_distinct_customers": customers.approx_distinct_customers_job,
}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cross_products(spark, name):
    plan = _plan(JOBS[name](spark, tables_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_fact_scan_is_pruned(spark):
    text = _plan(reports.trending_products_job(spark, tables_dir("sf0.001")))
    sections = [part for part in text.split("Scan parquet") if "fact_store_sales.parquet" in part.split("ReadSchema")[0]]
    schemas = [part.split("ReadSchema:")[1].splitlines()[0] for part in sections]
    assert schemas and all("UnitCost" not in s and "TotalCost" not in s and "ProductKey" in s for s in schemas)


@pytest.mark.parametrize("name", ["dimension_key_audit", "monthly_sales_kpis", "summary_stats", "sales_by_location"])
def test_each_fact_is_read_once_at_most(spark, name):
    text = _plan(JOBS[name](spark, tables_dir("sf0.001"))).split("Subqueries")[0]
    for fact in ("fact_store_sales", "fact_online_sales"):
        assert text.count(f"/{fact}.parquet]") <= 1
