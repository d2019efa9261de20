"""Carrying values down over the rows that follow, as headings in a printed sheet do."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def carry_down(df: DataFrame, group: str, order: str, values: dict[str, Column], rows: int = 50_000) -> DataFrame:
    """Add each of ``values`` as a column that keeps its last non-null value down to the next one.

    Rows run within ``group`` by the whole number ``order``. They are filled in stretches of
    ``rows`` numbers, and the last values of a stretch are then handed to the later ones, so that one long
    group is no single task.
    """
    part = F.floor(F.col(order) / rows)
    inside = Window.partitionBy(group, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    filled = df.withColumn("_part", part).withColumns({f"_{n}": v for n, v in values.items()})
    ends = filled.groupBy(F.col(group).alias("_g"), F.col("_part").alias("_p")).agg(
        *(F.max_by(f"_{n}", F.when(F.col(f"_{n}").isNotNull(), F.col(order))).alias(f"_end_{n}") for n in values))
    before = Window.partitionBy("_g").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("_g", "_p", *(F.last(f"_end_{n}", ignorenulls=True).over(before).alias(f"_above_{n}") for n in values))
    filled = filled.withColumns({f"_{n}": F.last(f"_{n}", ignorenulls=True).over(inside) for n in values})
    joined = filled.join(ends, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_part") == F.col("_p")))
    return joined.select(*df.columns, *(F.coalesce(f"_{n}", f"_above_{n}").alias(n) for n in values))
