"""Report jobs against their DuckDB reference statements, and report invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storefold.plans import incremental, reports
from tests.compare import assert_same

CASES = [
    (reports.metric_breakdown, reports.METRIC_BREAKDOWN_SQL),
    (reports.weekday_hour_heatmap, reports.WEEKDAY_HOUR_HEATMAP_SQL),
    (reports.revenue_bridge, reports.REVENUE_BRIDGE_SQL),
    (reports.order_exceptions, reports.ORDER_EXCEPTIONS_SQL),
    (reports.period_compare, reports.PERIOD_COMPARE_SQL),
    (reports.time_to_state, reports.TIME_TO_STATE_SQL),
    (incremental.crm_task_current, incremental.CRM_TASK_CURRENT_SQL),
    (incremental.ledger_month_reload, incremental.LEDGER_MONTH_RELOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_bridge_closes(spark, sf001):
    rows = {r["step"]: r["amount"] for r in reports.revenue_bridge(spark, sf001).collect()}
    assert rows["gross"] + rows["discount"] + rows["vat"] == rows["net"]


def test_heatmap_has_every_cell(spark, sf001):
    df = reports.weekday_hour_heatmap(spark, sf001)
    assert df.count() == 168
    assert df.select("weekday", "hour").distinct().count() == 168


def test_intraday_is_cumulative(spark, sf001):
    df = reports.intraday_cumulative(spark, sf001)
    assert df.filter("day = 'today'").count() == 12 and df.filter("day = 'yesterday'").count() == 24
    for day in ("today", "yesterday"):
        vals = [r["orders_cum"] for r in df.filter(F.col("day") == day).orderBy("hour").collect()]
        assert vals == sorted(vals)


def test_top_movers_is_ranked(spark, sf001):
    rows = reports.top_movers(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
    growth = [r["growth"] for r in rows]
    assert growth == sorted(growth, reverse=True)
