"""More jobs against DuckDB reference statements."""

from __future__ import annotations

import pytest

from storefold.plans import customers, finance, reports
from tests.compare import assert_same


THIRD = [
    (customers.customer_tiers, customers.CUSTOMER_TIERS_SQL),
    (customers.customer_growth, customers.CUSTOMER_GROWTH_SQL),
    (customers.status_snapshots, customers.STATUS_SNAPSHOTS_SQL),
    (reports.carrier_performance, reports.CARRIER_PERFORMANCE_SQL),
    (reports.return_cohorts, reports.RETURN_COHORTS_SQL),
]


@pytest.mark.parametrize("job,sql", THIRD, ids=[c[0].__name__ for c in THIRD])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_third_batch_matches_reference(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


FOURTH = [
    (finance.overhead_allocation, finance.OVERHEAD_ALLOCATION_SQL),
    (finance.order_pnl, finance.ORDER_PNL_SQL),
]


@pytest.mark.parametrize("job,sql", FOURTH, ids=[c[0].__name__ for c in FOURTH])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profit_chain_matches_reference(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql, rel=1e-6)


FIFTH = [
    (finance.customer_economics, finance.CUSTOMER_ECONOMICS_SQL),
    (reports.margin_histogram, reports.MARGIN_HISTOGRAM_SQL),
    (reports.reconciliation_funnel, reports.RECONCILIATION_FUNNEL_SQL),
    (reports.loss_makers, reports.LOSS_MAKERS_SQL),
]


@pytest.mark.parametrize("job,sql", FIFTH, ids=[c[0].__name__ for c in FIFTH])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profit_marts_match_reference(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql, rel=1e-6)


SIXTH = [
    (reports.receivables_aging, reports.RECEIVABLES_AGING_SQL),
    (reports.promotion_roi, reports.PROMOTION_ROI_SQL),
    (reports.top_movers, reports.TOP_MOVERS_SQL),
    (reports.return_hotspots, reports.RETURN_HOTSPOTS_SQL),
    (finance.service_revenue, finance.SERVICE_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", SIXTH, ids=[c[0].__name__ for c in SIXTH])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sixth_batch_matches_reference(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql, rel=1e-6)


def test_geography_matches_reference(spark, sf001):
    from storefold.plans import activation

    assert_same(activation.geography_dimension(spark, sf001), sf001, activation.GEOGRAPHY_DIMENSION_SQL)


BUDGET = [
    (finance.budget_vs_actual, finance.BUDGET_VS_ACTUAL_SQL),
    (finance.unbudgeted_actuals, finance.UNBUDGETED_ACTUALS_SQL),
    (finance.cash_forecast, finance.CASH_FORECAST_SQL),
]


@pytest.mark.parametrize("job,sql", BUDGET, ids=[c[0].__name__ for c in BUDGET])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_budget_jobs_match_reference(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
