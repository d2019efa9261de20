"""Sales plan, spend, cash and QR campaign jobs: against reference SQL and on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storefold.operators import offers
from storefold.operators import planning as pl
from storefold.plans import finance, planning
from storefold.sources.schemas import TABLES
from tests.compare import assert_same


@pytest.mark.parametrize("job, sql", [
    (planning.target_attainment, planning.TARGET_ATTAINMENT_SQL),
    (planning.branch_target_bridge, planning.BRANCH_TARGET_BRIDGE_SQL),
    (finance.cash_bridge, finance.CASH_BRIDGE_SQL),
    (finance.channel_pl_monthly, finance.CHANNEL_PL_MONTHLY_SQL),
], ids=["attainment", "branches", "cash", "channels"])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_jobs_agree_with_their_reference(spark, request, tables, job, sql):
    root = request.getfixturevalue(tables)
    assert_same(job(spark, root), root, sql)


def _rows(spark, table, rows):
    """Rows of a lake table from the fields that matter; the others are null."""
    schema = spark.createDataFrame([], TABLES[table]).schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def _target(entry, kind, start, end):
    return {"entry_id": entry, "entry_type": "target", "metric_code": " Net_Revenue", "cycle_type": kind,
            "valid_from": dt.date.fromisoformat(start), "valid_to": end and dt.date.fromisoformat(end), "target_value": 5}


def test_targets_repeat_from_their_first_day(spark):
    plan = _rows(spark, "sales_plan", [
        _target("a", None, "2024-01-31", "2024-03-31"), _target("b", " Weekly ", "2024-01-01", "2024-01-14"),
        _target("c", "yearly", "2024-02-29", None), _target("d", "daily", "2024-01-02", "2024-01-01")])
    got = sorted((r.entry_id, str(r.cycle_start), str(r.cycle_end)) for r in pl.target_cycles(plan).collect())
    assert got == [("a", "2024-01-31", "2024-02-28"), ("a", "2024-02-29", "2024-03-28"), ("a", "2024-03-31", "2024-04-29"),
                   ("b", "2024-01-01", "2024-01-07"), ("b", "2024-01-08", "2024-01-14"), ("c", "2024-02-29", "2025-02-27")]


def test_spend_counts_for_its_own_channel(spark):
    day = dt.date(2025, 12, 1)
    facts = spark.createDataFrame([(1, 11, day, 100, True), (2, 12, day, 100, True), (3, 12, day, 900, False)],
                                  "order_id long, source_id long, order_date date, net_revenue int, is_active boolean")
    pnl = spark.createDataFrame([(1, 40.0), (2, None)], "order_id long, gross_profit double")
    at = dt.datetime(2025, 12, 2)
    spend = _rows(spark, "channel_spend", [
        {"entry_id": "a", "spend_date": day, "source_id": "11", "spend_amount": 99, "ingested_at": at},
        {"entry_id": "a", "spend_date": day, "source_id": "11", "spend_amount": 50, "ingested_at": at + dt.timedelta(1)},
        {"entry_id": "b", "spend_date": day, "source_id": None, "spend_amount": 7, "ingested_at": at}])
    got = {r.source_id: (r.revenue, r.spend, r.roas, r.profit_roas) for r in pl.channel_roas(facts, pnl, spend).collect()}
    assert got == {11: (100, 50, 2, 0.8), 12: (100, 0, None, None), None: (0, 7, 0, 0)}


def test_a_campaign_from_scan_to_sale(spark):
    def scan(card, hour, **more):
        return {"event_type": "optin", "campaign_id": "C", "ref_code": card, "offer_code": "ten ",
                "event_at": dt.datetime(2025, 1, 1, hour)} | more

    log = _rows(spark, "offer_log", [
        scan("q1", 1, phone="0901"), scan("q1", 5, phone="0901"),  # known phone, scanned twice
        scan("q2", 2, phone="0999", buyer_customer_id="2"), scan("q3", 1, phone="0999", buyer_customer_id="1", is_gift=True),
        scan("q4", 3, chat_uid="z", buyer_customer_id="1"), scan("q5", 3, phone="09**", buyer_customer_id="1"),
        {"event_type": "coupon", "ref_code": "S7", "offer_code": "TEN"}, {"event_type": "coupon", "ref_code": "S8", "offer_code": "Ten"}])
    members = spark.createDataFrame([(1, 1, "0901"), (2, 2, None), (3, 1, None)], "customer_id long, party_id long, phone_norm string")
    found = offers.resolve_optins(offers.optins(log), members)
    assert {r.ref_code: (r.party_id, r.decision) for r in found.collect()} == {
        "q1": (1, "linked"), "q2": (2, "linked"), "q3": (2, "differs"), "q4": (1, "linked"), "q5": (None, "unknown")}
    facts = spark.createDataFrame(
        [("S7", 7, 3, dt.datetime(2025, 1, 1, 0), 10, True), ("S8", 8, 3, dt.datetime(2025, 1, 2), 20, True)],
        "order_code string, order_id long, customer_id long, created_at timestamp, net_revenue int, is_active boolean")
    pnl = spark.createDataFrame([(8, 4.0)], "order_id long, channel_profit double")
    redeemed = offers.redeem(offers.vouchers(found), log, facts, members, pnl)
    assert tuple(offers.campaign_results(found, redeemed).withColumn("revenue", F.col("revenue").cast("int")).first()) == (
        "C", 5, 4, 2, 1, 20, 4.0)
