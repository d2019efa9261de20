"""Tables kept as appended changes: small writes, merges, stops and replays. All rows are made up for the tests."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from storefold.operators import cdc
from storefold.operators.changes import ChangeTable
from storefold.operators.incremental import OrderStateStore
from tests.builders import envelope, order

SCHEMA = "k bigint, n bigint, v string"


def _table(spark, root=None):
    def newest(older, newer):
        return cdc.merge_incremental(older, newer, "k", "n")

    return ChangeTable(spark, root or tempfile.mkdtemp(prefix="changes-"), SCHEMA, newest)


def _rows(table):
    return {r["k"]: r["v"] for r in table.read().collect()}


def test_a_small_update_writes_only_its_rows(spark):
    table = _table(spark)
    table.append(spark.range(100).select(F.col("id").alias("k"), F.lit(1).alias("n"), F.lit("a").alias("v")))
    table.append(spark.createDataFrame([(7, 2, "b")], SCHEMA))
    assert [p.rows for p in table.parts()] == [100, 1]
    rows = _rows(table)
    assert len(rows) == 100 and rows[7] == "b" and rows[8] == "a"


def test_many_small_updates_are_merged_and_none_is_lost(spark):
    table = _table(spark)
    for n in range(1, 12):
        table.append(spark.createDataFrame([(n % 3, n, str(n)), (100 + n, n, "x")], SCHEMA))
    parts = table.parts()
    assert len(parts) <= 4 and (parts[0].first, parts[-1].last) == (1, 11)
    assert all(a.last + 1 == b.first for a, b in zip(parts, parts[1:]))
    assert _rows(table) == {0: "9", 1: "10", 2: "11"} | {100 + n: "x" for n in range(1, 12)}


def test_unfinished_parts_are_invisible_and_a_replay_does_nothing(spark):
    table = _table(spark)
    table.append(spark.createDataFrame([(1, 1, "a")], SCHEMA), version=1)
    left = os.path.join(table.root, "v=000000002-000000002.deadbeef0000")
    spark.createDataFrame([(1, 9, "unfinished")], SCHEMA).write.parquet(left)
    table.append(spark.createDataFrame([(1, 5, "b")], SCHEMA), version=1)
    assert _rows(table) == {1: "a"}
    again = _table(spark, table.root)
    again.append(spark.createDataFrame([(1, 2, "c")], SCHEMA), version=2)
    assert _rows(again) == {1: "c"} and os.path.isdir(left)


def test_order_state_store_merges_late_rows(spark):
    store = OrderStateStore(spark, tempfile.mkdtemp(prefix="orders-"))
    store.apply_rows(envelope(spark, [{"payload": order(1, "2025-01-05T00:00:00Z", status="completed"),
                                       "method": "webhook", "load_id": "100"}]))
    store.apply_rows(envelope(spark, [{"payload": order(1, "2025-01-01T00:00:00Z", status="draft"),
                                       "method": "history_log", "load_id": "200"},
                                      {"payload": order(2, "2025-01-01T00:00:00Z"), "method": "batch",
                                       "load_id": "200"}]))
    got = {r["order_id"]: r["status"] for r in store.order_state().select(*cdc.ORDER_STATE_COLUMNS).collect()}
    assert got == {1: "completed", 2: "finalized"}
