"""Customer jobs against their DuckDB reference statements, plus invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storefold.plans import customers
from tests.compare import assert_same

CASES = [
    (customers.customer_rfm, customers.CUSTOMER_RFM_SQL),
    (customers.purchase_cycle, customers.PURCHASE_CYCLE_SQL),
    (customers.monthly_active_customers, customers.MONTHLY_ACTIVE_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_segments_cover_every_buyer(spark, sf001):
    rfm = customers.customer_rfm(spark, sf001)
    seg = customers.customer_segments(spark, sf001)
    buyers = rfm.filter(F.col("frequency") >= 1).count()
    assert seg.count() == buyers
    assert seg.filter(F.col("value_segment").isNull() | F.col("status").isNull()).count() == 0


def test_benchmark_ranks_are_percentiles(spark, sf001):
    b = customers.customer_benchmarks(spark, sf001).filter("status = 'RANKED'")
    row = b.agg(F.min("pct_value"), F.max("pct_value")).first()
    assert row[0] == 0.0 and row[1] == 1.0
