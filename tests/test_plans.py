"""Physical-plan checks: core operators stay in the JVM, prune columns and form no pair products."""

from __future__ import annotations

import pytest
from pyspark.sql.types import ArrayType, StructType

from storefold.operators import cdc, products
from storefold.plans import reports
from storefold.plans.model import Model


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _model(spark, root) -> Model:
    return Model(spark, root)


def test_scan_prunes_columns(spark, tiny):
    plan = physical(_model(spark, tiny).cash_movements)
    scan = [line for line in plan.splitlines() if "FileScan" in line and "ledger_postings" in line]
    assert scan and all("opening_balance" not in line for line in scan)


def test_order_winner_is_an_aggregate_on_one_exchange(spark, tiny):
    plan = physical(cdc.entity_winners(_model(spark, tiny).lake.order_log))
    assert "Aggregate" in plan and "Window" not in plan
    assert plan.count("Exchange") == 1


def test_a_report_reads_the_log_directly_and_writes_no_copy_of_it(spark, tiny):
    plan = physical(reports.weekday_hour_heatmap(spark, tiny))
    assert "order_log" in plan and "ExistingRDD" not in plan


def test_reused_layers_are_written_once_and_flat(spark, tiny):
    m = Model(spark, tiny, reuse=True)
    assert m.order_lines is m.order_lines
    assert "order-lines" in physical(m.order_lines) and "order_log" not in physical(m.order_lines)
    assert not any(isinstance(f.dataType, (ArrayType, StructType)) for f in m.order_lines.schema.fields)
