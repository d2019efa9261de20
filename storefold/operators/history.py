"""Order version history: status transitions between captured versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefold.functions.timez import local_date
from storefold.operators.cdc import load_number

_STATE = ("struct<status: string, payment_status: string, fulfillment_status: string, packed_status: string, "
          "received_status: string, total: string>")


def order_transitions(valid_log: DataFrame) -> DataFrame:
    """What changed at each captured version, with the local-day gap to the previous one.

    Versions with no change are still used for the day gap and dropped afterwards.
    """
    snaps = valid_log.filter(F.col("_modified").isNotNull()).select(
        "entity_id", F.col("_modified").alias("changed_at"), "load_id", "payload")
    one = snaps.groupBy("entity_id", "changed_at").agg(
        F.max_by("payload", load_number(F.col("load_id"))).alias("payload"))
    s = one.select("entity_id", "changed_at", F.from_json("payload", _STATE).alias("x")).select(
        "entity_id", "changed_at", "x.status", "x.payment_status", "x.fulfillment_status", "x.packed_status",
        "x.received_status", F.col("x.total").try_cast("decimal(38,6)").alias("total"))
    w = Window.partitionBy("entity_id").orderBy("changed_at")
    cols = ["status", "payment_status", "fulfillment_status", "packed_status", "received_status", "total"]
    for c in cols:
        s = s.withColumn(f"_p_{c}", F.lag(c).over(w))
    s = s.withColumn("_first", F.row_number().over(w) == 1).withColumn("_prev_at", F.lag("changed_at").over(w))

    def becomes(c: str, v: str):
        return (F.col(c) == v) & ~F.col(f"_p_{c}").eqNullSafe(F.lit(v))

    any_diff = F.lit(False)
    for c in cols:
        any_diff = any_diff | ~F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    transition = (
        F.when(F.col("_first"), "created")
        .when(becomes("status", "cancelled"), "cancelled")
        .when(becomes("status", "completed"), "completed")
        .when(becomes("fulfillment_status", "shipped"), "shipped")
        .when(becomes("payment_status", "paid"), "payment_received")
        .when(any_diff, "updated")
    )
    out = s.select(
        F.col("entity_id").try_cast("bigint").alias("order_id"), "changed_at", transition.alias("transition"),
        "status", F.datediff(local_date(F.col("changed_at")), local_date(F.col("_prev_at"))).alias("days_gap"),
    )
    return out.filter(F.col("transition").isNotNull())


def time_to_state(transitions: DataFrame) -> DataFrame:
    """Whole hours from an order's first kept snapshot to its first completion or cancellation."""
    t = transitions
    agg = t.groupBy("order_id").agg(
        F.min_by("changed_at", F.struct(F.col("transition") != "created", F.col("changed_at"))).alias("_start"),
        F.min_by(F.struct("changed_at", "transition"),
                 F.when(F.col("transition").isin("completed", "cancelled"), F.col("changed_at"))).alias("_end"),
        F.min(F.when(F.col("transition").isin("completed", "cancelled"), F.col("changed_at"))).alias("_end_at"),
    ).filter(F.col("_end_at").isNotNull())
    secs = F.unix_micros(F.col("_end_at")) - F.unix_micros(F.col("_start"))
    return agg.select("order_id", F.col("_end.transition").alias("final_state"),
                      F.floor(secs / F.lit(3_600_000_000)).cast("bigint").alias("hours"))
