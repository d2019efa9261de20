"""Incremental maintenance: persisted order state, changed-customer refresh, reloads and exports."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.operators import cdc
from storefold.operators.changes import ChangeTable
from storefold.operators.publish import Storage, export_table

WINNER_SCHEMA = ("entity_id string, payload string, load_id string, ingest_method string, _id bigint, "
                 "_modified timestamp, _rank struct<modified: timestamp, channel: int, load: decimal(38,6)>, "
                 "_code string")


def merge_winners(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Entity winners after ``new`` ones; an old version that comes late does not win."""
    return cdc.merge_incremental(stored, new, "entity_id", "_rank")


class OrderStateStore:
    """Entity winners of the order log, persisted as appended changes.

    Each refresh reads only log rows after the highest stored load id and appends
    their winners; a stored row is rewritten only when enough changes have gathered. A
    refresh stopped before its marker is written leaves readers on the earlier
    state, so a rerun produces the same state.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = ChangeTable(spark, root, WINNER_SCHEMA, merge_winners)

    def winners(self) -> DataFrame | None:
        return self.store.read()

    def high_water(self):
        """The highest load id among the stored winners; None before the first load."""
        stored = self.winners()
        return None if stored is None else stored.agg(F.max("_rank.load")).first()[0]

    def apply_rows(self, rows: DataFrame, version: int | None = None) -> None:
        """Add raw log rows (any order, any repeats) to the stored winners."""
        if version is None or version > self.store.last_version():
            self.store.append(cdc.entity_winners(rows), version)

    def refresh(self, log: DataFrame) -> DataFrame:
        """Add new loads; returns the winners after them."""
        mark = self.high_water()
        new_rows = log if mark is None else log.filter(cdc.load_number(F.col("load_id")) > F.lit(mark))
        self.apply_rows(new_rows)
        return self.winners()

    def order_state(self) -> DataFrame:
        return cdc.order_state_from_winners(self.winners())


def refresh_changed_customers(stored: DataFrame, old_state: DataFrame, new_state: DataFrame, recompute,
                              lookback_days: int = 3) -> DataFrame:
    """Recompute stored per-customer metrics only for customers whose orders changed.

    Changed orders are winners that are new or differ in load since the
    stored state, plus orders modified within ``lookback_days`` of the
    stored state's latest change, plus orders that another one has replaced.
    Both the old and the new customer of a
    changed order are refreshed. ``recompute`` maps an order state to metrics.
    """
    changed = new_state.select("order_id", "load_id").join(
        old_state.select("order_id", "load_id"), ["order_id", "load_id"], "left_anti").select("order_id")
    cut = old_state.agg(F.max("modified_at").alias("_m"))
    recent = new_state.crossJoin(F.broadcast(cut)).filter(
        F.col("modified_at") >= F.col("_m") - F.expr(f"INTERVAL {lookback_days} DAYS")).select("order_id")
    gone = old_state.select("order_id").join(new_state.select("order_id"), "order_id", "left_anti")
    touched_orders = changed.unionByName(recent).unionByName(gone).distinct()
    affected = (new_state.join(touched_orders, "order_id", "left_semi").select("customer_id")
                .unionByName(old_state.join(touched_orders, "order_id", "left_semi").select("customer_id"))
                .filter(F.col("customer_id").isNotNull()).distinct())
    fresh = recompute(new_state).join(affected, "customer_id", "left_semi")
    kept = stored.join(affected, "customer_id", "left_anti")
    return kept.unionByName(fresh.select(*stored.columns))


def latest_ledger_rows(df: DataFrame) -> DataFrame:
    return cdc.latest_load_per_file(df)


def reload_ledger_months(spark: SparkSession, batch: DataFrame, path: str, date_col: str) -> None:
    """Idempotent reload: the files in ``batch`` replace only the months they touch.

    Rows of other files in those months are carried over, so the months are
    rewritten whole; untouched months are not rewritten at all. The carried
    rows are materialised before the overwrite, since a path is never
    overwritten while it is read.
    """
    from storefold.operators.publish import replace_partitions
    from storefold.session import checkpoint_dir

    spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    b = cdc.latest_load_per_file(batch).withColumn("year", F.date_format(date_col, "yyyy")).withColumn(
        "month", F.date_format(date_col, "MM"))
    if Storage(spark).exists(path):
        # Partition values are read back as the text they were written with ("01", not 1).
        existing = spark.read.schema(b.schema).parquet(path)
        files = b.select("source_file").distinct()
        earlier = existing.join(files, "source_file", "left_semi").select("year", "month")
        touched = b.select("year", "month").union(earlier).distinct().toDF("_y", "_m")
        # Rows without a date lie in a month of their own, so null months must match.
        same_month = F.col("year").eqNullSafe(F.col("_y")) & F.col("month").eqNullSafe(F.col("_m"))
        carried = existing.join(touched, same_month, "left_semi").join(files, "source_file", "left_anti")
        combined = carried.unionByName(b.select(*existing.columns)).checkpoint()
    else:
        combined = b
    replace_partitions(combined, path, ["year", "month"])


def export_audience(spark: SparkSession, audience: DataFrame, out_dir: str, cursor_path: str,
                    new_cursor: dt.datetime) -> str:
    """Write the audience as a folder of CSV parts, each with a header; then store the new cursor (only after the write succeeded)."""
    target = out_dir.rstrip("/") + f"/audience-{new_cursor.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    export_table(audience, target, "csv")
    Storage(spark).write_text(cursor_path, new_cursor.isoformat())
    return target
