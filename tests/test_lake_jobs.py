"""Capturing records, compacting the log, publishing many tables, printed ledgers, all matching labels, tags and scorecards."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from storefold.operators import activation, capture, rules, scorecard, sheets
from storefold.operators.publish import Release, Storage, scratch_dir
from storefold.plans import activation as activation_jobs
from storefold.plans import finance, labels, reports
from storefold.plans.model import Model
from storefold.sources.schemas import TABLES
from tests.builders import envelope, order
from tests.compare import assert_same, duck_rows


@pytest.mark.parametrize("job, sql", [
    
    (activation_jobs.tag_mirror, activation_jobs.TAG_MIRROR_SQL)])
def test_jobs_agree_with_their_statements(spark, sf001, odd, job, sql):
    for root in (sf001, odd):
        assert_same(job(spark, root), root, sql)


# -- capture ---------------------------------------------------------------------------------------

def test_capture_can_stop_anywhere_and_run_again(spark):
    # Made-up records; two have no usable event time and one is no object.
    texts = [json.dumps(r) for r in (
        {"id": 1, "modified_on": "2025-03-01T00:00:00Z"}, {"id": 2, "modified_on": "", "created_on": "2025-04-01T00:00:00Z"},
        {"id": 3, "modified_on": "31/12/2024 25:61", "created_on": "2025-04-01T00:00:00Z"}, {"id": 4}, {"modified_on": "2025-03-01T00:00:00Z"},
        {"id": 5, "modified_on": "2024-01-01T00:00:00Z"})] + ["[1]"]
    pulled = spark.createDataFrame([(t,) for t in texts * 2], "record string")
    folder = scratch_dir(spark, "capture-test")
    path, cursor, start = f"{folder}/rows", f"{folder}/cursor", dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    first = capture.capture(spark, pulled, path, cursor, start)
    assert first == {"added": 2, "no event time": 2, "no id": 1, "not an object": 1}
    assert Storage(spark).read_text(cursor) == "2025-04-01T00:00:00+00:00"
    # A run that stopped before its cursor moved starts from the old one again.
    Storage(spark).write_text(cursor, start.isoformat())
    assert capture.capture(spark, pulled, path, cursor, start)["added"] == 0
    later = spark.createDataFrame([(json.dumps({"id": 1, "modified_on": f"2025-0{m}-01T00:00:00Z"}),) for m in (2, 5)], "record string")
    assert capture.capture(spark, later, path, cursor, start)["added"] == 1
    rows = spark.read.parquet(path)
    assert rows.count() == 3 and spark.read.parquet(f"{path}_unusable").count() == 4


def test_compaction_keeps_the_winner_of_each_period_and_changes_nothing_twice(spark):
    def load(day: str) -> str:
        return f"{int(dt.datetime.fromisoformat(day + 'T05:00:00+00:00').timestamp())}.000001"

    made = [("2025-12-20", 1, "2025-12-01"), ("2025-12-21", 1, "2025-11-01"), ("2025-11-25", 1, "2025-10-02"), ("2025-11-26", 1, "2025-10-01"),
            ("2025-11-18", 1, "2025-10-03"), ("2025-06-02", 1, None), ("2025-06-03", 1, "2025-05-01"), ("2025-07-03", 1, "2025-05-01")]
    rows = [{"payload": order(i, at and f"{at}T00:00:00Z"), "method": "batch", "load_id": load(day)} for day, i, at in made]
    rows += [{"payload": "broken", "method": "batch", "load_id": load("2025-06-02"), "entity_id": "1"}] * 2
    log = envelope(spark, rows)
    once = capture.compact_log(log, dt.date(2026, 1, 1))
    kept = sorted((r.tier, str(r.period), r.payload != "broken", r.load_id) for r in once.collect())
    assert kept == sorted([
        ("hot", "2025-12-20", True, load("2025-12-20")), ("hot", "2025-12-21", True, load("2025-12-21")),
        ("warm", "2025-11-24", True, load("2025-11-25")), ("warm", "2025-11-17", True, load("2025-11-18")),
        ("cold", "2025-06-01", True, load("2025-06-03")), ("cold", "2025-07-01", True, load("2025-07-03")),
        ("cold", "2025-06-01", False, load("2025-06-02")), ("cold", "2025-06-01", False, load("2025-06-02"))])
    again = capture.compact_log(once.select(*log.columns), dt.date(2026, 1, 1))
    assert again.exceptAll(once).count() == 0 and again.count() == once.count()
    assert capture.same_winners(log, once.select(*log.columns))
    assert not capture.same_winners(log, log.filter(F.col("load_id") != load("2025-12-20")))


# -- publishing ---------------------------------------------------------------------------------------

def test_release_switches_whole_tables_and_keeps_three_versions_of_any_writer(spark):
    root = scratch_dir(spark, "release-test")
    for i in range(1, 6):
        writer = Release(spark, root)  # as a process of its own
        writer.switch({"a": writer.stage("a", spark.range(i))} | ({"b": writer.stage("b", spark.range(9))} if i == 1 else {}))
        writer.stage("a", spark.range(100))  # a run that stops before its switch
        assert Release(spark, root).read("a").count() == i
    reader = Release(spark, root)
    assert [spark.read.parquet(p).count() for p in reader.versions()["a"]] == [5, 4, 3]
    assert sorted(spark.read.parquet(p).count() for p in reader.expired()) == [1, 2]
    assert reader.read("b").count() == 9 and reader.read("c") is None


# -- printed ledgers ---------------------------------------------------------------------------------------

def postings_one_by_one(root: str) -> list[tuple]:
    _, rows = duck_rows(root, """SELECT source_file, row_no, cell_date, voucher_no, description, offset_account, debit, credit, debit_balance,
        credit_balance FROM ledger_sheets QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY source_file) ORDER BY source_file, row_no""")
    files: dict[str, dict[str, list]] = defaultdict(lambda: defaultdict(list))
    file = account = None
    for f, no, cell, voucher, text, offset, debit, credit, up, down in rows:
        if f != file:
            file, account = f, None
        cell, text = (cell or "").strip(), (text or "").strip()
        if cell.startswith("Tài khoản:"):
            account, opening = cell.removeprefix("Tài khoản:").strip(), 0
        elif account is not None and text == "Số dư đầu kỳ":
            opening = (up or 0) - (down or 0)
        elif account is not None and len(cell) == 10 and cell[4] == "-":
            files[f][account].append((f, no, account, dt.date.fromisoformat(cell), voucher, offset, debit or 0, credit or 0, opening))
    out = []
    for accounts in files.values():
        kept: dict[str, int] = {}
        for a in sorted(accounts, key=len, reverse=True):
            own, below = sum(r[6] for r in accounts[a]), [v for k, v in kept.items() if k.startswith(a) and len(k) > len(a)]
            if not below or sum(below) != own:
                kept[a] = own
                out += accounts[a]
    return sorted(out)


def test_printed_ledgers_lose_no_line_and_count_none_twice(spark, sf001):
    got = sorted(tuple(r) for r in finance.sectioned_ledger_normalize(spark, sf001).collect())
    assert got == postings_one_by_one(sf001)


def test_parents_go_only_if_their_children_explain_them(spark):
    def section(account: str, debits: list[int], heading: int, total: int, opening: int | None = None) -> list[tuple]:
        head = [(f"Tài khoản: {account} ", None, heading, None)]
        start = [] if opening is None else [(None, " Số dư đầu kỳ", None, opening)]
        return head + start + [("2025-01-05", "x", d, None) for d in debits] + [(None, "Cộng", total, None)]

    printed = [(None, "title", 999, None), *section("64", [5, 7], 12, 12, 3), *section("641", [5], 5, 6), *section("642", [7], 8, 7),
               *section("11", [4, 1], 5, 5, 2), *section("111", [4], 4, 4)]
    rows = [("f", i, cell, None, text, None, debit, None, up, None, dt.datetime(2025, 2, 1)) for i, (cell, text, debit, up) in enumerate(printed, 1)]
    rows.append(("f", 3, "2025-01-01", None, "older load", None, 77, None, None, None, dt.datetime(2025, 1, 1)))
    found = sheets.sheet_rows(spark.createDataFrame(rows, TABLES["ledger_sheets"]))
    lines = sheets.sectioned_postings(found).collect()
    assert sorted((r.account, r.debit, r.opening_balance) for r in lines) == [("11", 1, 2), ("11", 4, 2), ("111", 4, 0), ("641", 5, 0), ("642", 7, 0)]
    assert {(r.account, r.debit, r.heading_debit, r.total_debit) for r in sheets.total_issues(found).collect()} == {("641", 5, 5, 6), ("642", 7, 8, 7)}


def test_values_are_carried_over_stretches(spark):
    from storefold.functions.fill import carry_down

    rows = spark.createDataFrame([("g", i, "a" if i == 2 else "b" if i == 25 else None) for i in range(40)] + [(None, 1, "z")], "g string, n int, v string")
    got = {(r.g, r.n): r.down for r in carry_down(rows, "g", "n", {"down": F.col("v")}, rows=10).collect()}
    assert got == {("g", i): None if i < 2 else "a" if i < 25 else "b" for i in range(40)} | {(None, 1): "z"}


# -- labels ---------------------------------------------------------------------------------------

def test_all_labels_contain_the_winning_one(spark, odd):
    won = {(r.domain, r.subject_key): r for r in labels.rule_labels(spark, odd).filter("rule_id is not null").collect()}
    found = {(r.domain, r.subject_key, r.label): r for r in labels.rule_matches(spark, odd).collect()}
    assert won
    for (domain, key), r in won.items():
        own = found[domain, key, r.label]
        assert own.matched and own.rule_id == r.rule_id
    counts = defaultdict(int)
    for (domain, key, _), r in found.items():
        counts[domain, key] += bool(r.matched)
        assert (r.matched is None) == (r.rule_id is None)
    assert all(r.true_labels == counts[domain, key] for (domain, key, _), r in found.items())


def test_missing_data_leaves_labels_open(spark):
    def rule(rule_id: str, label: str, priority: int, *conditions: tuple) -> rules.Rule:
        return rules.Rule("thing", "default", rule_id, priority, label, [
            {"feature": f, "op": op, "value": v, "value_to": None} for f, op, v in conditions])

    made = [rule("1", "A", 1, ("x", "eq", "1"), ("y", "eq", "1")), rule("2", "A", 2, ("y", "eq", "2")), rule("3", "B", 3, ("x", "eq", "1"))]
    things = spark.createDataFrame([("k1", "1", None), ("k2", "0", None), ("k3", "1", "2"), ("k4", "0", "0"), (None, "1", "1")], "k string, x string, y string")
    found = rules.label_matches(things, "thing", F.col("k"), {"x": "text", "y": "text"}, "k", made)
    assert {(r.subject_key, r.label): (r.matched, r.rule_id, r.true_labels) for r in found.collect()} == {
        ("k1", "A"): (None, None, 1), ("k1", "B"): (True, "3", 1), ("k2", "A"): (None, None, 0),
        ("k3", "A"): (True, "2", 2), ("k3", "B"): (True, "3", 2)}
    assert {r.subject_key: r.label for r in rules.settle_unique(found).collect()} == {"k1": "B", "k2": "UNKNOWN", "k3": "CONFLICT"}
    assert {r.subject_key: (r.labels, r.open_labels) for r in rules.collect_labels(found).collect()} == {
        "k1": (["B"], ["A"]), "k2": ([], ["A"]), "k3": (["A", "B"], [])}
    assert rules.label_matches(things, "thing", F.col("k"), {"x": "text", "y": "text"}, "k", []).count() == 0


# -- tags ---------------------------------------------------------------------------------------

def test_tags_follow_groups_and_spare_those_of_users(spark):
    def tags(*rows: tuple):
        return spark.createDataFrame(rows, "party_id string, tag string")

    users, owned = tags(("p1", "vip"), ("p4", "old")), tags(("p2", "vip"), ("p3", "vip"), ("p4", "old"))
    wanted = tags(("p1", "vip"), ("p2", "vip"), ("p3", "b2b"))
    actions = activation.mirror_tags(wanted, owned, users)
    assert {tuple(r) for r in actions.collect()} == {("p3", "b2b", "add"), ("p3", "vip", "remove")}
    after = activation.owned_tags(owned, actions)
    assert activation.mirror_tags(wanted, after, users).count() == 0
    nothing = wanted.limit(0)
    assert activation.mirror_tags(nothing, owned, users).count() == 2
    many = tags(*((f"p{i}", "vip") for i in range(10, 16)))
    assert activation.mirror_tags(nothing, many, users).count() == 0


# -- scorecard ---------------------------------------------------------------------------------------

def test_scorecard_equals_each_window_counted_alone(spark, sf001):
    m = Model(spark, sf001)
    facts = m.order_facts.select("order_id", "customer_id", "order_date", "is_active", "net_revenue").collect()
    pnl = {r.order_id: r for r in finance.order_pnl(spark, sf001).collect()}
    first: dict = {}
    for r in facts:
        if r.is_active and r.customer_id is not None:
            first[r.customer_id] = min(first.get(r.customer_id, r.order_date), r.order_date)

    def alone(start: dt.date, end: dt.date) -> dict:
        inside = [r for r in facts if r.order_date is not None and start <= r.order_date < end]
        back = {r.customer_id for r in inside if r.customer_id in first and first[r.customer_id] < start}
        active = [r for r in inside if r.is_active]
        sales, returning = (sum(float(r.net_revenue) for r in x) for x in (active, [r for r in active if r.customer_id in back]))
        new = sum(first.get(r.customer_id) == r.order_date for r in inside)
        costed = [pnl[r.order_id] for r in active if pnl[r.order_id].coverage != "missing"]
        gross, channel, net = (sum(float(getattr(r, c)) for r in costed) for c in ("gross_profit", "channel_profit", "net_revenue"))
        return {"new_customers": sum(start <= d < end for d in first.values()), "returning_customers": len(back), "returning_sales": returning,
                "returning_share": 100 * returning / sales if sales else None, "new_orders": new, "returning_orders": len(inside) - new,
                "gross_profit": gross, "channel_profit": channel, "costed_sales": net, "costed_orders": len(costed),
                "gross_margin": 100 * gross / net if net else None, "cost_coverage": 100 * len(costed) / len(active) if active else None}

    got = {(r.window, r.metric): (r.value, r.previous) for r in reports.metric_scorecard(spark, sf001).collect()}
    windows = scorecard.standard_windows(dt.date(2025, 12, 17))
    assert windows["month_full"] == (dt.date(2025, 12, 1), dt.date(2026, 1, 1)) and windows["prev_wtd_same_span"] == (dt.date(2025, 12, 8), dt.date(2025, 12, 11))
    assert len(got) == 12 * len(windows) == 108
    for name, (start, end) in windows.items():
        now, then = alone(start, end), alone(start - (end - start), start)
        for metric in now:
            for value, expected in zip(got[name, metric], (now[metric], then[metric])):
                assert value == (expected if expected is None else pytest.approx(expected)), (name, metric)
