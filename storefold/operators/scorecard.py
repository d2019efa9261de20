"""Many overlapping report windows from one pass over the orders.

Time is cut at every edge of every window. Orders are summed once for each of the
slices in between, and a window is the sum of its slices, however many windows overlap.
"""

from __future__ import annotations

import bisect
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY = dt.timedelta(days=1)


def standard_windows(as_of: dt.date) -> dict[str, tuple[dt.date, dt.date]]:
    """The report windows as local days [start, end); weeks begin on Monday."""
    monday, month = as_of - as_of.weekday() * DAY, as_of.replace(day=1)
    following, before = (month + 31 * DAY).replace(day=1), (month - DAY).replace(day=1)
    return {
        "wtd": (monday, as_of + DAY),
        "prev_week_full": (monday - 7 * DAY, monday),
        "prev_wtd_same_span": (monday - 7 * DAY, as_of - 6 * DAY),
        "mtd": (month, as_of + DAY),
        "mtd_before_as_of": (month, as_of),
        "prev_week_start_to_date": (monday - 7 * DAY, as_of + DAY),
        "month_full": (month, following),
        "prev_month_full": (before, month),
        "last_30_days": (as_of - 29 * DAY, as_of + DAY),
    }


def _spans(windows: dict[str, tuple[dt.date, dt.date]]) -> dict[tuple[str, str], tuple[dt.date, dt.date]]:
    """Every window and, as ``previous``, equally many days just before it."""
    spans = {}
    for name, (start, end) in windows.items():
        spans[name, "value"], spans[name, "previous"] = (start, end), (start - (end - start), start)
    return spans


def metric_scorecard(facts: DataFrame, pnl: DataFrame, windows: dict[str, tuple[dt.date, dt.date]]) -> DataFrame:
    """``(window, metric, value, previous)``: customer and finance metrics of each window and of the time before it.

    A customer is new in the window of the first active order, and returning in later ones. ``facts`` are all orders, ``pnl`` the active
    ones with their costs. Sums over nothing are 0; shares of nothing are null.
    """
    spans = _spans(windows)
    edges = sorted({d for span in spans.values() for d in span})
    slices = list(zip(edges, edges[1:]))

    def within(day: Column, span: tuple[dt.date, dt.date]) -> Column:
        return (day >= F.lit(span[0])) & (day < F.lit(span[1]))

    def over(names: str, span: tuple[dt.date, dt.date]) -> Column:
        """Sum of a measure over the slices of a span."""
        first, last = (bisect.bisect_left(edges, d) for d in span)
        return sum((F.col(f"{names}_{i}") for i in range(first, last)), F.lit(0))

    active = F.col("is_active")
    by_day = facts.groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(active).alias("active"),
        F.coalesce(F.sum(F.when(active, F.col("net_revenue"))), F.lit(0)).alias("net"))
    first_day = F.when((F.col("active") > 0) & F.col("customer_id").isNotNull(), F.col("order_date"))
    customers = by_day.groupBy("customer_id").agg(
        F.min(first_day).alias("first"), F.min_by("orders", first_day).alias("first_orders"),
        *(F.coalesce(F.sum(F.when(within(F.col("order_date"), s), F.col(c))), F.lit(0)).alias(f"{c}_{i}")
          for i, s in enumerate(slices) for c in ("orders", "active", "net")))
    totals = []
    for (window, side), span in spans.items():
        new, back = within(F.col("first"), span), F.col("first") < F.lit(span[0])
        measures = {
            "new_customers": F.count_if(new), "returning_customers": F.count_if(back & (over("orders", span) > 0)),
            "returning_sales": F.sum(F.when(back, over("net", span))), "sales": F.sum(over("net", span)),
            "new_orders": F.sum(F.when(new, F.col("first_orders"))), "orders": F.sum(over("orders", span)),
            "active_orders": F.sum(over("active", span)),
        }
        totals.append(F.struct(F.lit(window).alias("window"), F.lit(side).alias("side"),
                               *(F.coalesce(v, F.lit(0)).cast("double").alias(k) for k, v in measures.items())))
    sold = customers.agg(F.array(*totals).alias("t")).select(F.inline("t"))

    costs = {"gross_profit": "gross_profit", "channel_profit": "channel_profit", "costed_sales": "net_revenue"}
    costed = pnl.filter("coverage != 'missing'").groupBy("order_date").agg(
        F.count(F.lit(1)).alias("costed_orders"), *(F.sum(c).alias(n) for n, c in costs.items()))
    earned = costed.agg(F.array(*(
        F.struct(F.lit(w).alias("window"), F.lit(side).alias("side"), *(
            F.coalesce(F.sum(F.when(within(F.col("order_date"), span), F.col(n))), F.lit(0)).cast("double").alias(n)
            for n in ("costed_orders", *costs)))
        for (w, side), span in spans.items())).alias("t")).select(F.inline("t"))

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) != 0, 100 * F.col(part) / F.col(whole))

    all_metrics = sold.join(earned, ["window", "side"]).withColumns({
        "returning_share": share("returning_sales", "sales"), "returning_orders": F.col("orders") - F.col("new_orders"),
        "gross_margin": share("gross_profit", "costed_sales"), "cost_coverage": share("costed_orders", "active_orders")})
    names = ["new_customers", "returning_customers", "returning_sales", "returning_share", "new_orders", "returning_orders",
             "gross_profit", "channel_profit", "costed_sales", "costed_orders", "gross_margin", "cost_coverage"]
    long = all_metrics.unpivot(["window", "side"], names, "metric", "amount")
    return long.groupBy("window", "metric").agg(
        *(F.max(F.when(F.col("side") == side, F.col("amount"))).alias(side) for side in ("value", "previous")))
