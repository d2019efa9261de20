"""The sales plan against the sales made: team memberships, repeating targets, attainment, and spend by channel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefold.functions.text import norm_text
from storefold.operators.cdc import latest_version

MONEY = "decimal(18,2)"
# How long one cycle of a target lasts: days, or months.
CYCLE_DAYS = {"daily": 1, "weekly": 7}
CYCLE_MONTHS = {"monthly": 1, "quarterly": 3, "yearly": 12}
SCOPE = ("location_id", "source_id", "staff_email")


def team_memberships(plan: DataFrame) -> DataFrame:
    """Who belonged to which team from when to when; a later row for the same start brings the end date."""
    members = plan.filter("entry_type = 'member'").select(
        F.trim("staff_id").try_cast("bigint").alias("assignee_id"), F.upper(F.trim("team_code")).alias("team"),
        "valid_from", "valid_to", "updated_at", "entry_id")
    key = F.struct("assignee_id", "team", "valid_from")
    return latest_version(members, key, F.struct("updated_at", "entry_id"), ["assignee_id", "team", "valid_from", "valid_to"])


def _lookup(values: dict[str, int], key: Column) -> Column:
    out = F.lit(None).cast("int")
    for name, value in values.items():
        out = F.when(key == name, F.lit(value)).otherwise(out)
    return out


def target_cycles(plan: DataFrame) -> DataFrame:
    """Every cycle of every target: from its first day on, repeated up to ``valid_to``.

    Each start is counted from the first one, so a monthly target of 31 January goes on at the end of
    February and on 31 March. An unknown cycle type means monthly; scope fields that are blank are null.
    """
    kind = norm_text(F.col("cycle_type"))
    kind = F.when(kind.isin(*CYCLE_DAYS, *CYCLE_MONTHS), kind).otherwise("monthly")
    days, months = _lookup(CYCLE_DAYS, F.col("cycle_type")), _lookup(CYCLE_MONTHS, F.col("cycle_type"))
    until = F.coalesce("valid_to", "valid_from")
    repeats = F.coalesce(F.floor(F.datediff(until, "valid_from") / days), F.ceil(F.months_between(until, "valid_from") / months))

    def after(start: Column, cycles: Column) -> Column:
        by_months = F.add_months(start, (F.coalesce(months, F.lit(0)) * cycles).cast("int"))
        return F.date_add(by_months, (F.coalesce(days, F.lit(0)) * cycles).cast("int"))

    targets = plan.filter("entry_type = 'target' AND target_value IS NOT NULL").withColumn("cycle_type", kind)
    numbered = targets.withColumn("n", F.explode(F.sequence(F.lit(0), F.greatest(repeats, F.lit(0)).cast("int"))))
    started = numbered.withColumn("cycle_start", after(F.col("valid_from"), F.col("n"))).filter(F.col("cycle_start") <= until)
    return started.select(
        "entry_id", norm_text(F.col("metric_code")).alias("metric_code"), "cycle_type", "cycle_start",
        F.date_sub(after(F.col("cycle_start"), F.lit(1)), 1).alias("cycle_end"),
        *[norm_text(F.col(c)).alias(c) for c in SCOPE], F.col("target_value").cast(MONEY).alias("target"))


def expand_targets(cycles: DataFrame, channels: DataFrame) -> DataFrame:
    """Target cycles with ALL for an open scope and the key of their sales channel."""
    keys = channels.filter("location_id IS NULL").select(F.col("source_id").cast("string").alias("source_id"), "channel_key")
    everything = F.lit("ALL")
    return cycles.join(keys, "source_id", "left").select(
        "entry_id", "metric_code", "cycle_type", "cycle_start", "cycle_end",
        *[F.coalesce(c, everything).alias(c) for c in SCOPE],
        F.when(F.col("source_id").isNull(), everything).otherwise(F.col("channel_key")).alias("channel_key"), "target")


def target_attainment(cycles: DataFrame, plan: DataFrame, facts: DataFrame) -> DataFrame:
    """Net revenue of the orders in each target's cycle and scope, beside the target.

    Sales are first added up by day, branch, channel and staff member. A day's sum then counts for the
    scopes it fits, each field being either its own value or open, and meets the days of
    the plan's cycles. The plan is a planning sheet, so its days stay few.
    """
    emails = plan.filter("entry_type = 'member'").select(
        F.trim("staff_id").try_cast("bigint").alias("assignee_id"), norm_text(F.col("staff_email")).alias("email")) \
        .groupBy("assignee_id").agg(F.collect_set("email").alias("emails"))
    daily = facts.filter("is_active").groupBy("order_date", "location_id", "source_id", "assignee_id").agg(
        F.sum("net_revenue").alias("revenue")).join(emails, "assignee_id", "left")

    def own_or_open(column: str) -> Column:
        return F.array_compact(F.array(F.lit(""), F.col(column).cast("string")))

    scoped = daily.withColumn("location", F.explode(own_or_open("location_id"))).withColumn(
        "source", F.explode(own_or_open("source_id"))).withColumn(
        "email", F.explode(F.concat(F.array(F.lit("")), F.coalesce("emails", F.array().cast("array<string>")))))
    sums = scoped.groupBy(F.col("order_date").alias("day"), "location", "source", "email").agg(F.sum("revenue").alias("revenue"))
    wanted = cycles.filter("metric_code = 'net_revenue'").select(
        "entry_id", "cycle_start", "cycle_end", "target",
        *[F.coalesce(c, F.lit("")).alias(name) for c, name in zip(SCOPE, ("location", "source", "email"))])
    days = wanted.withColumn("day", F.explode(F.sequence("cycle_start", "cycle_end")))
    met = days.join(sums, ["day", "location", "source", "email"], "left").groupBy(
        "entry_id", "cycle_start", "cycle_end", "target").agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("actual"))
    ratio = F.when(F.col("target") != 0, F.col("actual").cast("double") / F.col("target").cast("double"))
    return met.select("entry_id", "cycle_start", "cycle_end", "target", "actual", ratio.alias("attainment"))


def branch_bridge(cycles: DataFrame, facts: DataFrame, month: str) -> DataFrame:
    """Actual less target per branch for the month that ``month`` (yyyy-mm) names."""
    first = dt.date.fromisoformat(f"{month}-01")
    inside = (F.col("cycle_start") >= F.lit(first)) & (F.col("cycle_end") <= F.last_day(F.lit(first)))
    nothing = F.lit(0).cast(MONEY)
    targets = cycles.filter((F.col("metric_code") == "net_revenue") & inside).select(
        "location_id", nothing.alias("actual"), "target")
    sales = facts.filter(F.col("is_active") & (F.trunc("order_date", "month") == F.lit(first))).select(
        F.col("location_id").cast("string").alias("location_id"), F.col("net_revenue").alias("actual"), nothing.alias("target"))
    both = sales.unionByName(targets).filter("location_id IS NOT NULL").groupBy("location_id").agg(
        F.sum("actual").cast(MONEY).alias("actual"), F.sum("target").cast(MONEY).alias("target"))
    return both.withColumn("variance", (F.col("actual") - F.col("target")).cast(MONEY))


def channel_roas(facts: DataFrame, pnl: DataFrame, spend: DataFrame, as_of: str = "2026-01-01", days: int = 90) -> DataFrame:
    """Revenue and gross profit per unit of marketing spend by channel, beside the period of equal length before.

    The latest load of a spend entry counts, credit notes reduce it. Channels with sales or spend alone are
    kept; the row without a channel holds what belongs to none.
    """
    end = dt.date.fromisoformat(as_of[:10])
    start, before = end - dt.timedelta(days=days), end - dt.timedelta(days=2 * days)
    entries = latest_version(spend, "entry_id", "ingested_at", spend.columns)
    sales = facts.filter("is_active").join(pnl.select("order_id", "gross_profit"), "order_id", "left").select(
        F.col("order_date").alias("day"), "source_id", F.col("net_revenue").cast("double").alias("revenue"),
        "gross_profit", F.lit(0.0).alias("spend"))
    cost = entries.select(F.col("spend_date").alias("day"), F.trim("source_id").try_cast("bigint").alias("source_id"),
                          F.lit(0.0).alias("revenue"), F.lit(None).cast("double").alias("gross_profit"),
                          F.col("spend_amount").cast("double").alias("spend"))
    rows = sales.unionByName(cost).filter((F.col("day") >= F.lit(before)) & (F.col("day") < F.lit(end)))
    current = F.col("day") >= F.lit(start)
    sums = rows.groupBy("source_id").agg(*[
        F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0.0)).alias(prefix + c)
        for prefix, when in (("", current), ("prev_", ~current)) for c in ("revenue", "gross_profit", "spend")])

    def per_unit(value: str, prefix: str) -> Column:
        return F.when(F.col(f"{prefix}spend") > 0, F.col(prefix + value) / F.col(f"{prefix}spend"))

    return sums.select("source_id", "revenue", "gross_profit", "spend",
                       per_unit("revenue", "").alias("roas"), per_unit("gross_profit", "").alias("profit_roas"),
                       per_unit("revenue", "prev_").alias("prev_roas"),
                       per_unit("gross_profit", "prev_").alias("prev_profit_roas"))
