"""Join helpers for interval (as-of) lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_date: str,
    right_from: str,
    right_to: str,
    how: str = "left",
    horizon: dt.date | None = None,
) -> DataFrame:
    """Join rows to the interval ``[right_from, right_to)`` of the same key that holds ``left_date``.

    Intervals are exploded into the calendar months they touch and joined on
    (key, month) plus the range test. The extra equi key spreads a hot key
    over many tasks and avoids a nested-loop join. ``right_to`` NULL is an
    open end, cut at ``horizon`` (by default the latest ``left_date``).
    Dates must be ``date`` columns.
    """
    if horizon is None:
        horizon = left.agg(F.max(left_date)).first()[0] or dt.date(1970, 1, 1)
    last = F.coalesce(F.date_sub(F.col(right_to), 1), F.greatest(F.col(right_from), F.lit(horizon)))
    r = right.withColumn(
        "_m",
        F.explode(F.sequence(F.trunc(F.col(right_from), "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))),
    ).withColumnRenamed(right_from, "_rf").withColumnRenamed(right_to, "_rt")
    for k in keys:
        r = r.withColumnRenamed(k, f"_rk_{k}")
    l2 = left.withColumn("_lm", F.trunc(F.col(left_date), "month"))
    cond = [F.col(k) == F.col(f"_rk_{k}") for k in keys] + [
        F.col("_lm") == F.col("_m"),
        F.col(left_date) >= F.col("_rf"),
        F.col("_rt").isNull() | (F.col(left_date) < F.col("_rt")),
    ]
    joined = l2.join(r, cond, how)
    return joined.drop("_m", "_lm", *[f"_rk_{k}" for k in keys]).withColumnRenamed("_rf", right_from) \
        .withColumnRenamed("_rt", right_to)
