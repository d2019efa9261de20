"""Exact ranks over a whole table without a single-task global window.

An unpartitioned window sorts every row in one task. Instead, rows are
split into value-range buckets, ranked inside each bucket in parallel, and
shifted by the exact count of rows in lower buckets. Buckets are
logarithmic in the magnitude (about 2% wide), so they need no pass over
the data to choose, keep their order for negative values, and put equal
values in one bucket: ties rank exactly as a global ``rank()`` would.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


_RATIO = 1.02
_SHIFT = 100_000


def _bucket_of(value: Column, descending: bool = False) -> Column:
    """Order-preserving bucket of a number: sign, then log-magnitude in 2% steps."""
    v = value.cast("double")
    mag = F.floor(F.log(F.abs(v)) / F.lit(math.log(_RATIO))) + F.lit(_SHIFT)
    b = F.when(v > 0, mag).when(v < 0, -mag).otherwise(F.lit(0)).cast("bigint")
    return -b if descending else b


def global_rank(
    df: DataFrame,
    value: str,
    *,
    partition: list[str] | None = None,
    descending: bool = False,
    tiebreak: list[Column] | None = None,
) -> DataFrame:
    """Add ``_rank`` (ties share the lowest rank), ``_pos`` (1-based row number
    with ``tiebreak``) and ``_n`` (group size) for non-null ``value`` rows.

    ``partition`` columns must have a small, bounded number of groups.
    """
    partition = partition or []
    b = df.filter(F.col(value).isNotNull()).withColumn("_bucket", _bucket_of(F.col(value), descending))
    counts = b.groupBy(*partition, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    wp = Window.partitionBy(*partition).orderBy("_bucket")
    offsets = counts.select(
        *partition,
        "_bucket",
        (F.sum("_cnt").over(wp.rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy(*partition)).alias("_n"),
    ).fillna(0, subset=["_off"])
    order = F.col(value).desc() if descending else F.col(value).asc()
    wb = Window.partitionBy(*partition, "_bucket").orderBy(order)
    wr = Window.partitionBy(*partition, "_bucket").orderBy(order, *(tiebreak or []))
    ranked = b.withColumn("_r", F.rank().over(wb)).withColumn("_p", F.row_number().over(wr))
    return (
        ranked.join(F.broadcast(offsets), [*partition, "_bucket"])
        .withColumn("_rank", F.col("_r") + F.col("_off"))
        .withColumn("_pos", F.col("_p") + F.col("_off"))
        .drop("_r", "_p", "_off", "_bucket")
    )


def running_total(df: DataFrame, value: str, tiebreak: list[Column]) -> DataFrame:
    """Add ``_running``, the sum of ``value`` from the largest row down to this one, and ``_total``."""
    b = df.filter(F.col(value).isNotNull()).withColumn("_bucket", _bucket_of(F.col(value), descending=True))
    # One row for each range of values, at most a few thousand.
    upto = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    sums = b.groupBy("_bucket").agg(F.sum(value).alias("_s")).select(
        "_bucket", (F.sum("_s").over(upto) - F.col("_s")).alias("_before"), F.sum("_s").over(Window.partitionBy()).alias("_total"))
    w = Window.partitionBy("_bucket").orderBy(F.col(value).desc(), *tiebreak).rowsBetween(Window.unboundedPreceding, 0)
    return (
        b.withColumn("_inside", F.sum(value).over(w)).join(F.broadcast(sums), "_bucket")
        .withColumn("_running", F.col("_before") + F.col("_inside")).drop("_bucket", "_before", "_inside")
    )


def ntile_col(tiles: int) -> Column:
    """The tile of each row, 1 to ``tiles``, larger tiles first as in SQL; use after :func:`global_rank`."""
    size, larger = F.floor(F.col("_n") / tiles), F.col("_n") % tiles
    past = F.col("_pos") - larger * (size + 1)
    return F.when(past <= 0, F.ceil(F.col("_pos") / (size + 1))).otherwise(larger + F.ceil(past / size)).cast("int")


def percent_rank_col() -> Column:
    """(rank - 1) / (n - 1), 0 for a group of one; use after :func:`global_rank`."""
    return F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(
        (F.col("_rank") - 1).cast("double") / (F.col("_n") - 1).cast("double")
    )


def exact_median(df: DataFrame, value: str, partition: list[str] | None = None) -> DataFrame:
    """Median per group (mean of the two middle values when even), computed from ranks."""
    partition = partition or []
    r = global_rank(df, value, partition=partition, tiebreak=[F.monotonically_increasing_id()])
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    mids = r.filter((F.col("_pos") == lo) | (F.col("_pos") == hi))
    return mids.groupBy(*partition).agg(F.avg(F.col(value).cast("double")).alias("median"))


def value_at_rank(df: DataFrame, value: str, k: int):
    """The k-th smallest value (1-based, repeated values counted) as a Python scalar.

    Values are counted per distinct value, the distinct values are bucketed
    by range, and only the bucket holding position k is scanned in order.
    Returns None when the column has fewer than k non-null values.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    b = counts.withColumn("_bucket", _bucket_of(F.col(value)))
    totals = sorted(b.groupBy("_bucket").agg(F.sum("_c").alias("_t")).collect(), key=lambda r: r["_bucket"])
    seen = 0
    for row in totals:
        if seen + row["_t"] >= k:
            w = Window.partitionBy("_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
            inside = b.filter(F.col("_bucket") == row["_bucket"]).withColumn("_cum", F.sum("_c").over(w) + F.lit(seen))
            hit = inside.filter(F.col("_cum") >= k).agg(F.min(value).alias("v")).first()
            return hit["v"]
        seen += row["_t"]
    return None


def lower_median(df: DataFrame, value: str):
    """The lower median (the middle value, or the smaller of the two middle values)."""
    n = df.filter(F.col(value).isNotNull()).count()
    return value_at_rank(df, value, (n + 1) // 2) if n else None
