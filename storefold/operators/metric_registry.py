"""Governed metric definitions evaluated as one conditional aggregate.

A simple metric is an aggregate of a column under an optional named filter;
a ratio divides two metrics (ratio of totals, never an average of ratios)
with a scale and a zero-denominator policy. Any set of definitions over one
model becomes a single ``agg``, optionally per group and per named window.
"""

from __future__ import annotations

from dataclasses import dataclass

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Named filters over the order fact.
FILTERS: dict[str, Callable[[], Column]] = {
    "active": lambda: F.col("is_active"),
    "cancelled": lambda: F.col("status_std") == "CANCELLED",
    "discounted": lambda: F.col("is_active") & (F.col("discount_amount") > 0),
    "completed": lambda: F.col("status_std") == "COMPLETED",
}


@dataclass(frozen=True)
class Simple:
    name: str
    agg: str  # sum, count, count_distinct, min, max
    column: str | None = None
    where: str | None = None

    def expr(self, scope: Column | None = None) -> Column:
        cond = F.lit(True)
        if self.where:
            cond = cond & FILTERS[self.where]()
        if scope is not None:
            cond = cond & scope
        val = F.when(cond, F.col(self.column) if self.column else F.lit(1))
        fn = {"sum": F.sum, "count": F.count, "count_distinct": F.count_distinct, "min": F.min, "max": F.max}[self.agg]
        out = fn(val)
        return F.coalesce(out, F.lit(0)) if self.agg in ("sum", "count", "count_distinct") else out


@dataclass(frozen=True)
class Ratio:
    name: str
    numerator: str
    denominator: str
    scale: float = 1.0
    zero: str = "null"  # or "zero"


# Standard sales metrics over the order fact.
SALES_METRICS: list[Simple | Ratio] = [
    Simple("net_sales", "sum", "net_revenue", "active"),
    Simple("gross_sales", "sum", "gross_revenue", "active"),
    Simple("discount", "sum", "discount_amount", "active"),
    Simple("vat", "sum", "vat_amount", "active"),
    Simple("collected", "sum", "collected", "active"),
    Simple("orders", "count", None, "active"),
    Simple("all_orders", "count"),
    Simple("cancelled_orders", "count", None, "cancelled"),
    Simple("discounted_orders", "count", None, "discounted"),
    Simple("completed_orders", "count", None, "completed"),
    Simple("buyers", "count_distinct", "customer_id", "active"),
    Ratio("aov", "net_sales", "orders"),
    Ratio("discount_rate", "discount", "gross_sales", scale=100.0),
    Ratio("cancel_rate", "cancelled_orders", "all_orders", scale=100.0),
    Ratio("orders_per_buyer", "orders", "buyers"),
]


def evaluate(df: DataFrame, metrics: list[Simple | Ratio], group_by: list[Column] | None = None,
             shared: Column | None = None) -> DataFrame:
    """All metrics in one aggregate; the shared filter decides which groups exist."""
    base = df if shared is None else df.filter(shared)
    simple = [m for m in metrics if isinstance(m, Simple)]
    grouped = base.groupBy(*(group_by or []))
    out = grouped.agg(*[m.expr().alias(m.name) for m in simple])
    for r in (m for m in metrics if isinstance(m, Ratio)):
        den = F.col(r.denominator).cast("double")
        val = F.col(r.numerator).cast("double") / den * F.lit(r.scale)
        out = out.withColumn(r.name, F.when(den != 0, val).otherwise(F.lit(0.0) if r.zero == "zero" else F.lit(None)))
    return out
