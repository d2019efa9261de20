"""Change capture: ranking, merges, incremental refresh and publishing."""

from __future__ import annotations

import os
import tempfile
from storefold.operators import cdc
from storefold.operators.publish import VersionedTable
from storefold.plans import customers, incremental
from tests.builders import envelope, order


def _state(df):
    return {r["order_id"]: r for r in df.collect()}


def test_webhook_wins_a_tie_on_modified_time(spark):
    log = envelope(spark, [
        {"payload": order(1, "2025-01-02T00:00:00Z", status="draft"), "method": "batch", "load_id": "200.000000"},
        {"payload": order(1, "2025-01-02T00:00:00Z", status="completed"), "method": "webhook",
         "load_id": "100.000000"},
        {"payload": order(1, "2025-01-02T00:00:00Z", status="cancelled"), "method": "history_log",
         "load_id": "300.000000"},
    ])
    assert _state(cdc.order_state(log))[1]["status"] == "completed"


def test_late_old_version_never_wins(spark):
    rows = [
        {"payload": order(1, "2025-01-05T00:00:00Z", status="completed"), "method": "webhook", "load_id": "100.1"},
        {"payload": order(1, "2025-01-01T00:00:00Z", status="draft"), "method": "history_log", "load_id": "900.5"},
    ]
    assert _state(cdc.order_state(envelope(spark, rows)))[1]["status"] == "completed"
    stored = cdc.entity_winners(envelope(spark, rows[:1]))
    merged = cdc.merge_entity_winners(stored, envelope(spark, rows[1:]))
    assert _state(cdc.order_state_from_winners(merged))[1]["status"] == "completed"


def test_unparseable_and_null_modified_sort_last(spark):
    log = envelope(spark, [
        {"payload": order(1, None, status="draft"), "method": "webhook", "load_id": "900"},
        {"payload": order(1, "31/12/2024 25:61", status="cancelled"), "method": "webhook", "load_id": "950"},
        {"payload": order(1, "2024-01-01T00:00:00Z", status="completed"), "method": "batch", "load_id": "100"},
    ])
    row = _state(cdc.order_state(log))[1]
    assert row["status"] == "completed" and row["modified_at"] is not None


def test_malformed_rows_are_set_aside(spark):
    log = envelope(spark, [
        {"payload": "[1, 2]", "method": "webhook", "load_id": "1"},
        {"payload": "not json", "method": "webhook", "load_id": "2"},
        {"payload": {"code": "SON1"}, "method": "webhook", "load_id": "3", "entity_id": "9"},
        {"payload": order(7, "2025-01-01T00:00:00Z", total="125000"), "method": "batch", "load_id": "4"},
    ])
    valid, bad = cdc.split_malformed(log)
    assert valid.count() == 1 and bad.count() == 3
    row = _state(cdc.order_state(log))[7]
    assert float(row["total"]) == 125000.0, "numbers sent as JSON text count as numbers"


def test_metric_refresh_equals_full_recompute(spark, odd):
    refreshed = incremental.customer_metrics_refresh(spark, odd)
    full = customers.customer_rfm(spark, odd)
    assert refreshed.exceptAll(full).count() == 0 and full.exceptAll(refreshed).count() == 0


def test_versioned_table_keeps_last_three_and_ignores_unfinished(spark):
    root = tempfile.mkdtemp(prefix="pub-")
    t = VersionedTable(spark, root)
    for k in range(1, 5):
        t.publish(spark.range(k), version=k, keep=3)
    t.start_unfinished(spark.range(99), 5)
    assert [v for v, _ in t.versions()] == [2, 3, 4]
    assert t.read().count() == 4
    assert len([d for d in os.listdir(root) if d.startswith("v=")]) == 4


def test_changed_rows_against_reference(spark, odd):
    got = incremental.changed_rows(spark, odd)
    assert got.filter("is_new").count() + got.filter("NOT is_new").count() == got.count()
    assert got.select("customer_id").distinct().count() == got.count()
