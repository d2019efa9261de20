"""Brute-force references and worked cases for identity, supply, rules, prices, finance and windows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from storefold.operators import activation as ac
from storefold.operators import finance as fi
from storefold.operators import metrics as mt
from storefold.operators import products as pr
from storefold.operators import rules as rl
from storefold.plans import activation, finance, products
from storefold.plans.model import Model
from tests.builders import snapshots, variant


def test_identity_resolution_matches_union_find(spark, odd):
    cust = Model(spark, odd).customer_state.filter(F.col("customer_code") != "WALKIN").collect()
    parent = {c["customer_id"]: c["customer_id"] for c in cust}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for c in cust:
        for key in (("p", c["phone_norm"]), ("e", c["email_norm"])):
            if key[1] is None:
                continue
            if key in owner:
                parent[find(c["customer_id"])] = find(owner[key])
            else:
                owner[key] = c["customer_id"]
    groups = defaultdict(list)
    for c in cust:
        groups[find(c["customer_id"])].append(c)
    far = dt.datetime(9999, 12, 31)
    expected = {}
    for members in groups.values():
        surv = min(members, key=lambda c: (c["created_at"] or far, c["customer_id"]))["customer_id"]
        for c in members:
            expected[c["customer_id"]] = (surv, len(members))
    got = {r["customer_id"]: (r["party_id"], r["party_size"]) for r in activation.identity_resolution(spark, odd)
           .collect()}
    for k, v in expected.items():
        assert got[k] == v, k


def test_supply_stacking_example(spark):
    # Made-up purchases: days 0, 10 and 100, one unit each, 30 days of supply per unit.
    base = dt.date(2025, 1, 1)
    rows = [(1, "A", base + dt.timedelta(days=d), 1.0, 100.0) for d in (0, 10, 100)]
    lines = spark.createDataFrame(rows, "customer_id bigint, sku string, order_date date, quantity double, "
                                        "line_net double").withColumn("is_active", F.lit(True)) \
        .withColumn("line_amount", F.lit(1.0)).withColumn("quantity", F.col("quantity").cast("decimal(18,2)"))
    aliases = spark.createDataFrame([], "pack_sku string, base_sku string, units_per_pack int")
    out = pr.supply_depletion(lines, aliases).collect()[0]
    assert out["depletion_date"] == base + dt.timedelta(days=130)


def test_supply_stacking_matches_the_recurrence(spark, odd):
    m = Model(spark, odd)
    got = {(r["customer_id"], r["sku"], r["stream"]): r["depletion_date"] for r in m.supply_depletion.collect()}
    al = {r["pack_sku"]: (r["base_sku"], r["units_per_pack"]) for r in m.sku_aliases.collect()}
    days = defaultdict(lambda: defaultdict(float))
    for r in m.order_lines.filter(F.col("is_active") & F.col("customer_id").isNotNull()).collect():
        base, mult = al.get(r["sku"], (r["sku"], 1))
        stream = "purchased" if r["line_amount"] > 0 else "gift"
        days[(r["customer_id"], base, stream)][r["order_date"]] += float(r["quantity"]) * mult
    for key, per_day in days.items():
        dep = None
        for d in sorted(per_day):
            s = int(round(per_day[d] * 30 * 1.0 + 1e-9))
            dep = (max(d, dep) if dep else d) + dt.timedelta(days=s)
        assert got[key] == dep, key


def test_rule_conditions_are_three_valued(spark):
    df = spark.createDataFrame([("a", 5.0, ["x"]), ("b", 50.0, []), (None, None, None)],
                               "t string, n double, l array<string>")
    cases = {
        ("eq", "t", "text", " A ", None): [True, False, None],
        ("in", "t", "text", "a|c", None): [True, False, None],
        ("not_in", "t", "text", "a|c", None): [False, True, None],
        ("between", "n", "number", "1", "10"): [True, False, None],
        ("between", "n", "number", None, "10"): [True, False, None],
        ("like", "t", "text", "a%", None): [True, False, None],
        ("contains", "t", "text", "A", None): [True, False, None],
        ("starts_with", "t", "text", "a", None): [True, False, None],
        ("regex", "t", "text", "^[ab]$", None): [True, True, None],
        ("has", "l", "list", "X", None): [True, False, None],
        ("is_null", "t", "text", None, None): [False, False, True],
        ("is_null", "l", "list", None, None): [False, True, True],
    }
    for (op, col, kind, v, vt), expected in cases.items():
        got = [r[0] for r in df.select(rl.condition(F.col(col), kind, op, v, vt)).collect()]
        assert got == expected, (op, col, got)


def test_rule_table_is_validated(spark):
    bad = [rl.Rule("order", "default", "X1", 1, "L", [{"feature": "nope", "op": "eq", "value": "1",
                                                       "value_to": None}])]
    try:
        rl.validate_rules(bad, {"order": {"source_id": "text"}})
    except ValueError as exc:
        assert "unknown feature" in str(exc)
    else:
        raise AssertionError("an unknown feature must be rejected")


def test_daily_price_uses_the_six_oclock_cutoff(spark):
    # Made-up captures at 10:00 local on 2025-03-10 and 03:01 local on 2025-03-11.
    snaps = snapshots(spark, [("2025-03-10T03:00:00Z", "r1", 1, [variant(11, "S", retail=100)]),
                              ("2025-03-10T20:01:00Z", "r2", 1, [variant(11, "S", retail=120)])])
    rows = pr.price_daily(pr.capture_variants(snaps)).filter("price_list = 'RETAIL'").collect()
    assert len(rows) == 1 and rows[0]["snapshot_date"] == dt.date(2025, 3, 10) and float(rows[0]["price"]) == 120


def test_price_intervals_restart_on_return_and_close_missing_variants(spark):
    # Made-up captures: prices A, A, B, A for variant 11; variant 12 missing from the last run.
    caps = []
    for i, price in enumerate([100, 100, 150, 100]):
        vs = [variant(11, "S", retail=price, imp=50)] + ([variant(12, "T", retail=10, imp=5)] if i < 3 else [])
        caps.append((f"2025-0{i + 1}-01T05:00:00Z", f"r{i}", 1, vs))
    iv = pr.price_intervals(pr.capture_variants(snapshots(spark, caps)))
    a = iv.filter("variant_id = 11").orderBy("valid_from").collect()
    assert [float(r["retail_price"]) for r in a] == [100, 150, 100]
    assert [r["is_current"] for r in a] == [False, False, True]
    b = iv.filter("variant_id = 12").collect()
    assert len(b) == 1 and not b[0]["is_current"] and b[0]["valid_to"] is not None


def test_pro_rata_overhead_example(spark):
    facts = spark.createDataFrame([(1, "COMPLETED", 100.0, dt.date(2025, 1, 5)), (2, "COMPLETED", 200.0,
                                                                                     dt.date(2025, 1, 9))],
                                  "order_id bigint, fulfillment_std string, net_revenue double, order_date date")
    pools = spark.createDataFrame([(dt.date(2025, 1, 1), "STAFF", 900)], "month date, pool string, amount bigint")
    got = {r["order_id"]: r["allocated"] for r in fi.overhead_allocation(facts, pools, "2025-06-15").collect()}
    assert got == {1: 300.0, 2: 600.0}


def test_missing_cost_keeps_profit_null(spark):
    facts = spark.createDataFrame(
        [(1, "A", 100.0, True), (2, "B", 100.0, True), (3, "C", 100.0, True)],
        "order_id bigint, order_code string, net_revenue double, is_active boolean").withColumn(
        "customer_id", F.lit(1)).withColumn("status_std", F.lit("COMPLETED")).withColumn(
        "order_date", F.lit(dt.date(2025, 1, 1)))
    recon = spark.createDataFrame([("B", "S", 0.0, None), ("C", "S", 40.0, 45.0)],
                                  "order_code string, sku string, stock_cost double, ledger_cost double") \
        .withColumn("flagged", F.lit(False))
    fees = spark.createDataFrame([(3, -5, -1)], "order_id bigint, fees bigint, taxes bigint")
    alloc = spark.createDataFrame([(3, 10.0)], "order_id bigint, allocated double")
    got = {r["order_id"]: r for r in fi.order_pnl(facts, recon, fees, alloc).collect()}
    assert got[1]["coverage"] == "missing" and got[1]["gross_profit"] is None and got[1]["loaded_profit"] is None
    assert got[2]["coverage"] == "zero_cost" and got[2]["gross_profit"] == 100.0
    assert (got[3]["gross_profit"], got[3]["channel_profit"], got[3]["loaded_profit"]) == (60.0, 54.0, 44.0)


def test_parent_budget_counts_once_against_child_actuals(spark):
    budget = spark.createDataFrame(
        [("Admin", "642", dt.date(2025, 1, 1), "out", 1000, "recurring", "Admin", None, None, None)],
        "cashflow_line string, account_code string, period_month date, direction string, planned_amount bigint, "
        "item_type string, item_label string, item_target bigint, target_month date, updated_at timestamp")
    cash = spark.createDataFrame(
        [("f", 1, dt.date(2025, 1, 3), "1111", "6421", "OUT", -300, False, "OPERATING_EXPENSES"),
         ("f", 2, dt.date(2025, 1, 9), "1111", "6422", "OUT", -500, False, "OPERATING_EXPENSES")],
        "source_file string, row_no int, posting_date date, account string, offset_account string, "
        "direction string, signed_amount bigint, internal_transfer boolean, cash_flow_line string")
    rows = fi.budget_vs_actual(cash, budget).collect()
    assert len(rows) == 1 and rows[0]["planned"] == 1000 and rows[0]["actual"] == 800


def test_report_windows_are_half_open_local_weeks_from_monday():
    w = mt.report_windows("2025-12-18T12:00:00")
    assert w["wtd"] == (dt.datetime(2025, 12, 15), dt.datetime(2025, 12, 18, 12))
    assert w["prev_week_full"] == (dt.datetime(2025, 12, 8), dt.datetime(2025, 12, 15))
    assert w["mtd"][0] == dt.datetime(2025, 12, 1) and w["prev_month_full"] == (dt.datetime(2025, 11, 1),
                                                                               dt.datetime(2025, 12, 1))
    assert w["last_30_days"] == (dt.datetime(2025, 11, 18), dt.datetime(2025, 12, 18))


def test_line_net_when_total_is_zero_and_vat_missing(spark):
    from storefold.operators import cdc, sales
    from tests.builders import envelope, order

    lines = [{"id": 1, "variant_id": 9, "sku": "S", "quantity": 2, "price": 50, "discount_amount": 0,
              "line_amount": 100}]
    log = envelope(spark, [
        {"payload": order(1, "2025-01-01T00:00:00Z", total=0, tax=8, lines=lines), "method": "batch", "load_id": "1"},
        {"payload": order(2, "2025-01-01T00:00:00Z", total=100, tax=None, lines=lines), "method": "batch",
         "load_id": "1"},
    ])
    st = cdc.order_state(log)
    got = {r["order_id"]: float(r["line_net"]) for r in sales.order_lines(st).collect()}
    assert got == {1: 100.0, 2: 100.0}


def test_abc_classes_are_cumulative(spark, sf001):
    rows = products.abc_classes(spark, sf001).orderBy(F.desc("revenue"), "sku").collect()
    shares = [r["cum_share"] for r in rows]
    assert shares == sorted(shares) and abs(shares[-1] - 1.0) < 1e-9


def test_route_campaigns_null_fails_except_not_in(spark):
    ctx = spark.createDataFrame([(1, None, None), (2, "TP HCM", 3)], "customer_id bigint, province string, n int")
    camps = [{"name": "A", "priority": 1, "rules": [("province", "not_in", ["tp hcm"])]},
             {"name": "B", "priority": 2, "rules": [("n", "gte", 2)]}]
    got = {r["customer_id"]: (r["campaign"], r["matches"]) for r in ac.route_campaigns(ctx, camps).collect()}
    assert got == {1: ("A", 1), 2: ("B", 1)}
