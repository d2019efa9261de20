"""Small made-up tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storefold.functions.ranking import global_rank, ntile_col, running_total
from storefold.operators import finance, metrics, portfolio, rules, sales

UTC = dt.timezone.utc


def day(n: int) -> dt.date:
    return dt.date(2025, 1, n)


def test_running_totals_go_from_the_largest_down(spark):
    df = spark.createDataFrame([("a", 50), ("b", 30), ("c", 30), ("d", 1)], "k string, v long")
    got = {r.k: (r._running, r._total) for r in running_total(df, "v", [F.asc("k")]).collect()}
    assert got == {"a": (50, 111), "b": (80, 111), "c": (110, 111), "d": (111, 111)}


@pytest.mark.parametrize("n", [1, 4, 5, 12, 23])
def test_tiles_match_ntile(spark, n):
    df = spark.range(n).withColumn("v", F.col("id") * 7 % 5)
    got = {r.id: r.t for r in global_rank(df, "v", tiebreak=[F.col("id")]).select("id", ntile_col(5).alias("t")).collect()}
    df.createOrReplaceTempView("tiles")
    want = spark.sql("select id, ntile(5) over (order by v, id) t from tiles").collect()
    assert got == {r.id: r.t for r in want}


def rule(label: str, priority: int, **condition) -> rules.Rule:
    asks = [{"feature": "color", "value_to": None, **condition}] if condition else []
    return rules.Rule("thing", "default", label.lower(), priority, label, asks)


def test_labels_carry_their_rule_set_and_parity_lists_differences(spark):
    things = spark.createDataFrame([(1, "red"), (2, " Blue "), (3, None), (4, "green")], "id long, color string")
    a = [rule("WARM", 1, op="eq", value="red"), rule("COLD", 2, op="in", value="blue|green")]
    b = [rule("WARM", 1, op="eq", value="red"), rule("COLD", 2, op="eq", value="blue")]
    args = (things, "thing", F.col("id"), {"color": "text"}, "color")
    rows = rules.label_entities(*args, a).collect()
    assert {r.subject_key: (r.label, r.rule_id, r.n_hits) for r in rows} == {
        "1": ("WARM", "warm", 1), "2": ("COLD", "cold", 1), "3": ("UNKNOWN", None, 0), "4": ("COLD", "cold", 1)}
    assert {r.ruleset_version for r in rows} == {rules.ruleset_version(a)} != {rules.ruleset_version(b)}
    differ = rules.label_parity(*args, a, b)
    assert [tuple(r) for r in differ.collect()] == [("thing", "4", "COLD", "UNMAPPED")]
    assert not rules.parity_day(differ, 2, day(1)).first().passed
    same = rules.label_parity(*args, a, a)
    assert rules.parity_day(same, 1, day(1)).first().passed
    assert not rules.parity_day(same, 2, day(1)).first().passed


def test_surplus_fills_only_what_a_target_still_lacks(spark):
    cash = spark.createDataFrame([(day(5), False, 70), (dt.date(2025, 2, 5), False, 70), (dt.date(2025, 3, 1), False, -9)],
                                 "posting_date date, internal_transfer boolean, signed_amount long")
    budget = spark.createDataFrame([], "item_type string, period_month date, planned_amount long")
    policy = [(1, "tax", "fill_to_target", 100, dt.date(2024, 1, 1), None), (2, "owner", "remainder", 0, dt.date(2024, 1, 1), None)]
    got = {(r.month.month, r.bucket): (r.allocated, r.remaining)
           for r in portfolio.surplus_allocation(cash, budget, policy).collect()}
    assert got == {(1, "tax"): (70, 0), (1, "owner"): (0, 0), (2, "tax"): (30, 40), (2, "owner"): (40, 0),
                   (3, "tax"): (0, 0), (3, "owner"): (0, 0)}


def test_metric_totals_tell_new_from_returning_customers(spark):
    def order(customer, when, net=100, active=True):
        return customer, dt.datetime.fromisoformat(when).replace(tzinfo=UTC), net, net + 10, 10, active

    facts = spark.createDataFrame([
        order(1, "2025-11-03T05:00:00"), order(1, "2025-12-17T05:00:00"), order(2, "2025-12-17T06:00:00"),
        order(2, "2025-12-17T07:00:00"), order(None, "2025-12-17T08:00:00"), order(3, "2025-12-17T08:00:00", active=False),
    ], "customer_id long, created_at timestamp, net_revenue long, gross_revenue long, "
       "discount_amount long, is_active boolean")
    rows = {r.window: r for r in metrics.metric_totals(facts, "2025-12-18T12:00:00").collect()}
    assert set(rows) == set(metrics.report_windows("2025-12-18T12:00:00"))
    r = rows["wtd"]
    assert (r.net_sales, r.gross_sales, r.orders, r.aov, r.new_customers, r.returning_customers) == (400, 440, 4, 100, 1, 1)
    assert r.discount_rate == pytest.approx(40 / 440)
    empty = metrics.metric_totals(facts.limit(0), "2025-12-18T12:00:00").collect()
    assert len(empty) == len(rows) and all(e.orders == 0 and e.net_sales == 0 and e.aov is None for e in empty)


def test_product_actions_keep_one_row_per_sku(spark):
    health = spark.createDataFrame(
        [("S", True, "STAR", "A", False, 1.0, 2.0, 0.0, 50.0, "MATURE")],
        "sku string, oos_risk boolean, health_class string, abc_class string, is_dead boolean, on_hand double, "
        "daily_velocity double, value_at_risk double, realized_margin_pct double, lifecycle_stage string")
    prices = spark.createDataFrame([("S", 10), ("S", 12)], "sku string, retail_price long")
    assert [(r.action, r.value_at_stake) for r in portfolio.product_actions(health, prices).collect()] == [("RESTOCK_NOW", 168.0)]


def test_broken_budget_amounts_are_found(spark):
    sheet = spark.createDataFrame([("12",), ("-5",), (" 7 ",), ("1.5",), ("x",), (None,)], "planned_amount string")
    assert {r.planned_amount for r in finance.broken_amounts(sheet).collect()} == {"1.5", "x"}


def test_lines_carry_their_order(spark, tiny):
    from storefold.plans.model import Model

    m = Model(spark, tiny)
    facts = m.order_facts.select("order_id", *[F.col(c).alias(f"f_{c}") for c in ("is_active", "order_date", "status_std")])
    lines = sales.order_lines(m.order_state).join(facts, "order_id")
    assert lines.count() > 0
    assert lines.filter("not (is_active <=> f_is_active and order_date <=> f_order_date and status_std <=> f_status_std)").isEmpty()
