"""Product portfolio, cohort, channel and action-queue marts built on the facts."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefold.functions.money import MONEY
from storefold.functions.ranking import global_rank, ntile_col
from storefold.functions.timez import local_date


# -- SKU economics ---------------------------------------------------------------------------------

def sku_economics(monthly: DataFrame, ledger_lines: DataFrame, movements: DataFrame, aliases: DataFrame,
                  prefer: str = "ledger") -> DataFrame:
    """SKU x month cost of goods and margins.

    Unit cost comes from the accounting ledger (cost per unit booked for the
    SKU, or for its base SKU times the pack size) or else from the
    moving-average cost of the month's sales movements. The variance compares
    the month's unit cost with the weighted unit cost of the last three rows.
    """
    led = ledger_lines.filter(F.col("cost_group") == "goods").groupBy(
        F.upper(F.trim("product_code")).alias("code"), F.trunc("posting_date", "month").alias("month")).agg(
        F.sum("cogs_amount").alias("_lc"), F.sum("quantity").alias("_lq"))
    led = led.filter(F.col("_lq") > 0).select("code", "month", (F.col("_lc") / F.col("_lq")).alias("ledger_unit"))
    al = aliases.select(F.upper("pack_sku").alias("code"), F.upper("base_sku").alias("base"), "units_per_pack")
    m = monthly.withColumn("code", F.upper(F.trim("sku"))).join(al, "code", "left")
    direct = led.withColumnRenamed("ledger_unit", "_direct")
    via_base = led.select(F.col("code").alias("base"), "month", F.col("ledger_unit").alias("_base_unit"))
    mac = movements.filter(F.col("trans_type") == 1).groupBy(
        F.upper(F.trim("sku")).alias("code"), F.trunc("local_date", "month").alias("month")).agg(
        (F.sum("cogs") / F.sum(F.abs("delta"))).alias("mac_unit"))
    j = m.join(direct, ["code", "month"], "left").join(via_base, ["base", "month"], "left").join(
        mac, ["code", "month"], "left")
    ledger_unit = F.coalesce(F.col("_direct"), F.col("_base_unit") * F.col("units_per_pack"))
    unit = (F.coalesce(ledger_unit, F.col("mac_unit")) if prefer == "ledger"
            else F.coalesce(F.col("mac_unit"), ledger_unit))
    units = F.col("units").cast("double")
    j = j.withColumn("unit_cost", unit).withColumn("cogs", units * F.col("unit_cost")).withColumn(
        "cost_source", F.when(ledger_unit.isNotNull() & (F.lit(prefer) == "ledger"), "ledger")
        .when(F.col("mac_unit").isNotNull(), "moving_average").when(ledger_unit.isNotNull(), "ledger"))
    w = Window.partitionBy("sku").orderBy("month").rowsBetween(-2, 0)
    wavg = F.sum("cogs").over(w) / F.sum(F.when(F.col("cogs").isNotNull(), units)).over(w)
    rev = F.col("revenue").cast("double")
    ret_rate = F.coalesce(F.col("return_rate"), F.lit(0.0))
    kept_rev = rev * (1 - ret_rate)
    kept_cogs = F.col("cogs") * (1 - ret_rate)
    out = j.withColumn("_wavg", wavg).select(
        "sku", "month", "units", "revenue", "unit_cost", "cost_source", "cogs",
        (rev - F.col("cogs")).alias("gross_profit"),
        F.when(rev > 0, (rev - F.col("cogs")) / rev * 100).alias("realized_margin_pct"),
        F.when(kept_rev > 0, (kept_rev - kept_cogs) / kept_rev * 100).alias("return_adjusted_margin_pct"),
        F.col("_wavg").alias("weighted_unit_cost"),
        F.when(F.col("_wavg") > 0, (F.col("unit_cost") - F.col("_wavg")) / F.col("_wavg") * 100).alias("cost_variance_pct"),
        (F.col("cogs").isNotNull() & (rev > 0)).alias("has_margin_data"),
    )
    return out.withColumn("cost_outlier", F.coalesce(F.abs("cost_variance_pct") > 20, F.lit(False))).withColumn(
        "low_margin", F.coalesce(F.col("realized_margin_pct") < 10, F.lit(False)))


# -- product health and actions -----------------------------------------------------------------

def product_health(monthly: DataFrame, econ: DataFrame, trend: DataFrame, abc: DataFrame, inventory: DataFrame,
                   as_of: str = "2026-01-01") -> DataFrame:
    """Portfolio role from velocity and margin quintiles, lifecycle stage and stock-out risk.

    Quintiles are taken over SKUs with a known margin; one without sales in
    the last 90 days has velocity 0.
    """
    a = dt.date.fromisoformat(as_of[:10])
    latest = econ.groupBy("sku").agg(F.max_by(F.struct("realized_margin_pct", "has_margin_data", "month"), "month")
                                     .alias("e"))
    last3 = monthly.filter(F.col("month") >= F.add_months(F.lit(a.replace(day=1)), -3))
    vel = last3.groupBy("sku").agg((F.sum("units").cast("double") / 90).alias("velocity_90d"))
    life = monthly.groupBy("sku").agg(F.min("month").alias("first_sale_month"),
                                      F.max("last_sale_date").alias("last_sale"),
                                      F.max_by("daily_velocity", "month").alias("daily_velocity"))
    inv = inventory.groupBy("sku").agg(F.sum("on_hand").alias("on_hand"), F.min("days_of_supply").alias("dos"),
                                       F.sum("value_at_risk").alias("value_at_risk"),
                                       F.bool_or("is_dead").alias("is_dead"))
    base = latest.join(vel, "sku", "left").join(life, "sku", "left").join(trend.select("sku", "trend"), "sku", "left") \
        .join(abc.select("sku", "abc_class"), "sku", "left").join(inv, "sku", "full")
    scored = base.filter(F.col("e.has_margin_data"))
    scores = scored.select("sku", F.coalesce("velocity_90d", F.lit(0.0)).alias("v"), F.col("e.realized_margin_pct").alias("m"))
    scores = global_rank(scores, "v", tiebreak=[F.col("sku")]).select("sku", "m", ntile_col(5).alias("vel_score"))
    scores = global_rank(scores, "m", tiebreak=[F.col("sku")]).select("sku", "vel_score", ntile_col(5).alias("margin_score"))
    j = base.join(scores, "sku", "left")
    v, mg = F.col("vel_score"), F.col("margin_score")
    health = (F.when(~F.coalesce(F.col("e.has_margin_data"), F.lit(False)), F.lit(None).cast("string"))
              .when((v >= 4) & (mg >= 4), "STAR").when((v >= 4) & (mg <= 2), "WORKHORSE")
              .when((v <= 2) & (mg >= 4), "QUESTION").when((v <= 2) & (mg <= 2), "DOG").otherwise("BALANCED"))
    idle = F.datediff(F.lit(a), F.col("last_sale"))
    lifecycle = (F.when(F.datediff(F.lit(a), F.col("first_sale_month")) < 90, "NEW")
                 .when(F.coalesce(idle, F.lit(999)) > 90, "DORMANT")
                 .when(F.col("trend") == "DECELERATING", "DECLINING").when(F.col("trend") == "ACCELERATING", "GROWING")
                 .otherwise("MATURE"))
    oos = ((F.coalesce(F.col("on_hand"), F.lit(0.0)) <= 0) | (F.coalesce(F.col("dos"), F.lit(999.0)) < 14)) & (
        (F.coalesce(v, F.lit(0)) >= 3) | (F.col("abc_class") == "A"))
    return j.select("sku", "abc_class", "vel_score", "margin_score", health.alias("health_class"),
                    lifecycle.alias("lifecycle_stage"), oos.alias("oos_risk"), "velocity_90d", "daily_velocity",
                    F.col("e.realized_margin_pct").alias("realized_margin_pct"), "on_hand", "value_at_risk",
                    F.coalesce(F.col("is_dead"), F.lit(False)).alias("is_dead"), idle.alias("days_since_last_sale"))


def product_actions(health: DataFrame, prices: DataFrame) -> DataFrame:
    """First matching action per product with a priority and the value at stake."""
    # Variants can share a SKU; the dearest one stands for it.
    h = health.join(prices.groupBy("sku").agg(F.max("retail_price").alias("retail_price")), "sku", "left")
    price = F.coalesce(F.col("retail_price").cast("double"), F.lit(0.0))
    restock_value = F.coalesce(F.col("daily_velocity"), F.lit(0.0)) * 7 * price
    action = (F.when(F.col("oos_risk") & (F.col("health_class").isin("STAR", "WORKHORSE") | (F.col("abc_class") == "A")),
                     "RESTOCK_NOW")
              .when(F.col("is_dead") & (F.coalesce(F.col("on_hand"), F.lit(0.0)) > 0), "CLEAR_DEADSTOCK")
              .when(F.col("health_class").isin("WORKHORSE") | (F.col("realized_margin_pct") < 20), "REVIEW_MARGIN")
              .when(F.col("health_class") == "QUESTION", "PROMOTE")
              .when((F.col("health_class") == "DOG") & (F.col("lifecycle_stage") == "DORMANT"), "DELIST"))
    priority = (F.when(action == "RESTOCK_NOW", 1).when(action == "CLEAR_DEADSTOCK", 2)
                .when(action == "REVIEW_MARGIN", 3).when(action == "PROMOTE", 4).when(action == "DELIST", 5))
    stake = (F.when(action == "RESTOCK_NOW", restock_value)
             .when(action == "CLEAR_DEADSTOCK", F.coalesce(F.col("value_at_risk"), F.lit(0.0)))
             .otherwise(F.coalesce(F.col("daily_velocity"), F.lit(0.0)) * 30 * price))
    return h.select("sku", action.alias("action"), priority.alias("priority"), stake.alias("value_at_stake"),
                    "health_class", "lifecycle_stage", "abc_class").filter(F.col("action").isNotNull())


# -- cohorts -------------------------------------------------------------------------------------------

def cohort_retention(entry: DataFrame, facts: DataFrame, customers: DataFrame, small_below: int = 10,
                     max_offset: int = 24) -> DataFrame:
    """Retention of entry cohorts on eight axes by relative month 0-24 (with the calendar month).

    Axes: channel, entry product, basket, value band, region, group, and the
    composites channel x basket and value band x basket. ``repeat_rate`` is the
    share of the cohort with two or more active months ever; cohorts under
    ``small_below`` customers are flagged, not dropped. Work is one
    customer-month activity table exploded over the eight axes.
    """
    prov = customers.select("customer_id", F.coalesce(F.get(F.col("p.addresses"), 0)["province"], F.lit("UNKNOWN"))
                            .alias("region"), F.coalesce("group_name", F.lit("unknown")).alias("grp"))
    e = entry.join(prov, "customer_id", "left")
    axes = F.array(*[F.struct(F.lit(n).alias("axis"), F.coalesce(v.cast("string"), F.lit("UNKNOWN")).alias("value"))
                     for n, v in [
                         ("channel", F.col("entry_source")), ("entry_sku", F.col("entry_sku")),
                         ("basket", F.col("basket")), ("value_band", F.col("value_band")),
                         ("region", F.col("region")), ("group", F.col("grp")),
                         ("channel_x_basket", F.concat_ws("|", F.col("entry_source").cast("string"), F.col("basket"))),
                         ("value_x_basket", F.concat_ws("|", F.col("value_band"), F.col("basket")))]])
    ce = e.select("customer_id", F.col("entry_month").alias("cohort_month"), F.explode(axes).alias("a"))
    act = facts.filter(F.col("is_active") & F.col("customer_id").isNotNull()).groupBy(
        "customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("net_revenue").alias("rev"))
    j = ce.join(act, "customer_id").withColumn(
        "month_offset", F.months_between("month", "cohort_month").cast("int")).filter(
        F.col("month_offset").between(0, max_offset))
    g = j.groupBy(F.col("a.axis").alias("axis"), F.col("a.value").alias("axis_value"), "cohort_month",
                  "month_offset").agg(F.count_distinct("customer_id").alias("active_customers"),
                                      F.sum("rev").cast(MONEY).alias("revenue"))
    repeaters = act.groupBy("customer_id").count().select("customer_id", (F.col("count") >= 2).alias("_again"))
    size = ce.join(repeaters, "customer_id", "left").groupBy(F.col("a.axis").alias("axis"), F.col("a.value").alias("axis_value"), "cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size"), F.count_if("_again").alias("_repeaters"))
    m0 = g.filter(F.col("month_offset") == 0).select("axis", "axis_value", "cohort_month",
                                                      F.col("revenue").alias("_rev0"))
    out = g.join(size, ["axis", "axis_value", "cohort_month"]).join(m0, ["axis", "axis_value", "cohort_month"], "left")
    return out.select(
        "axis", "axis_value", "cohort_month", "month_offset",
        F.add_months("cohort_month", F.col("month_offset")).alias("calendar_month"), "cohort_size",
        "active_customers", (F.col("active_customers") / F.col("cohort_size") * 100).alias("retention_pct"),
        "revenue", F.when(F.col("_rev0") > 0, F.col("revenue").cast("double") / F.col("_rev0").cast("double"))
        .alias("revenue_index"),
        (F.col("_repeaters") / F.col("cohort_size")).alias("repeat_rate"),
        (F.col("cohort_size") < small_below).alias("is_small"))


# -- channels ----------------------------------------------------------------------------------------

# POS source ids and the channel each one is.
SOURCES = {11: ("store", "OFFLINE"), 12: ("web", "ONLINE"), 13: ("marketplace", "ONLINE"), 14: ("chat", "ASSISTED"),
           15: ("phone", "ASSISTED"), 16: ("wholesale desk", "B2B"), 17: ("social shop", "ONLINE")}
BRANCHED = (11, 16)
MARKETPLACE = (13,)


def channel_dimension(state: DataFrame) -> DataFrame:
    """Specific sources, generic source x branch, an unknown-branch row per branched source, parent marks."""
    spark = state.sparkSession
    src = spark.createDataFrame([(k, v[0], v[1]) for k, v in SOURCES.items()],
                                "source_id bigint, source_name string, category string")
    seen = state.select("source_id").filter(F.col("source_id").isNotNull()).distinct()
    extra = seen.join(src, "source_id", "left_anti").select("source_id", F.lit("unknown source").alias("source_name"),
                                                             F.lit("OTHER").alias("category"))
    sources = src.unionByName(extra)
    branches = state.filter(F.col("source_id").isin(*BRANCHED) & F.col("location_id").isNotNull()).select(
        "source_id", "location_id").distinct()
    by_branch = branches.join(sources, "source_id").select("source_id", "source_name", "category",
                                                           F.col("location_id"))
    unknown = sources.filter(F.col("source_id").isin(*BRANCHED)).select(
        "source_id", "source_name", "category", F.lit(-1).cast("bigint").alias("location_id"))
    parents = branches.select("source_id").distinct().withColumn("_has_children", F.lit(True))
    top = sources.select("source_id", "source_name", "category", F.lit(None).cast("bigint").alias("location_id"))
    rows = top.unionByName(by_branch).unionByName(unknown).join(parents, "source_id", "left")
    key = F.md5(F.concat_ws("-", F.col("source_id").cast("string"), F.coalesce(F.col("location_id").cast("string"),
                                                                               F.lit("ALL"))))
    return rows.select(
        key.alias("channel_key"), "source_id", "source_name", "location_id",
        (F.col("location_id").isNull() & F.coalesce(F.col("_has_children"), F.lit(False))).alias("is_parent"),
        "category", (F.col("category") != "OTHER").alias("is_sales_channel"),
        F.col("source_id").isin(*MARKETPLACE).alias("is_marketplace"))


# -- customer action queue -------------------------------------------------------------------------------

def customer_actions(customers: DataFrame, rfm: DataFrame, segments: DataFrame, cycle: DataFrame,
                     activities: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    """Daily action queue for retail buyers with priority, value at stake and a recent-contact flag."""
    a = dt.date.fromisoformat(as_of[:10])
    a_ts = dt.datetime(a.year, a.month, a.day, tzinfo=dt.timezone(dt.timedelta(hours=7)))
    tags = F.transform(F.coalesce(F.col("p.tags"), F.array()), lambda t: F.lower(F.trim(t)))
    phone = F.col("p.phone_number")
    c = customers.filter(F.col("group_name") == "retail").select(
        "customer_id", F.array_contains(tags, "vip").alias("vip_tag"), phone.contains("*").alias("masked"))
    recent = activities.filter((F.col("occurred_at") >= F.lit(a_ts) - F.expr("INTERVAL 24 HOURS"))
                               & (F.col("occurred_at") < F.lit(a_ts)) & F.col("customer_id").isNotNull()).select(
        F.col("customer_id").try_cast("bigint").alias("customer_id")).distinct().withColumn("_c24", F.lit(True))
    j = c.join(rfm, "customer_id").join(segments, "customer_id", "left").join(
        cycle.select("customer_id", "cycle_days", "next_purchase_date"), "customer_id", "left").join(
        recent, "customer_id", "left")
    important = F.col("value_segment").isin("VALUE_SILVER", "VALUE_GOLD", "VALUE_VIP") | F.col("vip_tag")
    f, r = F.col("frequency"), F.col("recency_days")
    due_in = F.datediff(F.col("next_purchase_date"), F.lit(a))
    action = (F.when(important & (F.col("status") == "AT_RISK"), "CALL_NOW")
              .when(important & (F.col("next_signal").isin("DUE_SOON", "OVERDUE")) & (F.col("status") == "ACTIVE"),
                    "REORDER_NUDGE")
              .when(important & (F.col("next_signal") == "ON_TRACK") & due_in.between(0, 7), "REORDER_PREEMPT")
              .when(important & (F.col("status") == "CHURNED"), "WIN_BACK")
              .when(F.coalesce(F.col("masked"), F.lit(False)) & (f >= 2), "MANUAL_RISK_REVIEW")
              .when((f == 1) & r.between(15, 45), "SECOND_ORDER")
              .when((F.col("cancel_rate") > 0.5) & (f >= 3), "HIGH_CANCEL_RISK"))
    priority = (F.when(action == "CALL_NOW", 1).when(action == "REORDER_NUDGE", 2).when(action == "REORDER_PREEMPT", 3)
                .when(action == "WIN_BACK", 4).when(action == "MANUAL_RISK_REVIEW", 5)
                .when(action == "SECOND_ORDER", 6).when(action == "HIGH_CANCEL_RISK", 7))
    return j.select("customer_id", action.alias("action"), priority.alias("priority"),
                    F.coalesce(F.col("avg_spend"), F.lit(0.0)).alias("value_at_stake"),
                    F.coalesce(F.col("_c24"), F.lit(False)).alias("contacted_24h"), "value_segment", "status",
                    "recency_days").filter(F.col("action").isNotNull())


def deadstock_targets(health: DataFrame, lines: DataFrame, tiers: DataFrame, holdout_pct: int = 20) -> DataFrame:
    """Past buyers of slow SKUs with stock, routed for clearance with a 20% hash holdout, ranked per SKU.

    Buyers are joined to slow SKUs through their aggregated purchases
    (customer x SKU), so no cross product is formed.
    """
    slow = health.filter(F.col("is_slow") & (F.col("on_hand") > 0)).groupBy("sku").agg(
        F.sum("value_at_risk").alias("value_at_risk"))
    bought = lines.filter(F.col("is_active") & F.col("customer_id").isNotNull() & (F.col("line_amount") > 0)) \
        .groupBy("customer_id", "sku").agg(F.count_distinct("order_id").alias("times"),
                                           F.sum("line_net").alias("spent"), F.max("order_date").alias("last_bought"))
    elig = tiers.filter(~F.col("tier").isin("NONBUYER", "GRAVEYARD")).select("customer_id", "tier", "contactable")
    j = bought.join(slow, "sku").join(elig, "customer_id")
    bucket = F.conv(F.substring(F.md5(F.concat_ws("|", F.col("customer_id").cast("string"), F.col("sku"))), 1, 8), 16,
                    10).cast("bigint") % 100
    route = F.when(F.col("contactable") & F.col("tier").isin("LIVE_CORE", "SECOND_ORDER"), "CALL") \
        .when(F.col("contactable"), "MESSAGE").otherwise("RETARGET")
    w = Window.partitionBy("sku").orderBy(F.desc("times"), F.desc("spent"), F.desc("last_bought"), "customer_id")
    return j.select("sku", "customer_id", "tier", route.alias("route"),
                    (F.col("value_at_risk") > 5_000_000).alias("voucher"),
                    (bucket < holdout_pct).alias("holdout"), "times", "spent", "last_bought") \
        .withColumn("rank", F.row_number().over(w))


def worklist(actions: DataFrame, tasks: DataFrame, activities: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    """Each staff member's open actions and tasks in bands with an urgency score."""
    a = dt.datetime.fromisoformat(as_of[:10]).replace(tzinfo=dt.timezone(dt.timedelta(hours=7)))
    acts = activities.dropDuplicates(["activity_id"]).filter(F.col("customer_id").isNotNull())
    owner = acts.groupBy(F.col("customer_id").try_cast("bigint").alias("customer_id")).agg(
        F.max_by(F.lower(F.trim("staff_email")), "occurred_at").alias("staff"),
        F.max("occurred_at").alias("last_contact"))
    act_items = actions.join(owner, "customer_id").select(
        "staff", F.lit("action").alias("item_type"), F.col("action").alias("item"),
        F.col("customer_id").cast("string").alias("subject"),
        F.least(F.greatest(F.lit(10) - F.col("priority"), F.lit(1)), F.lit(9)).alias("urgency"),
        F.lit(None).cast("timestamp").alias("due_at"), "last_contact")
    open_tasks = tasks.filter(F.col("status").isin("todo", "in_progress"))
    last_touch = acts.filter(F.col("task_id").isNotNull()).groupBy("task_id").agg(
        F.max("occurred_at").alias("last_contact"))
    task_items = open_tasks.join(last_touch, "task_id", "left").select(
        F.col("assignee").alias("staff"), F.lit("task").alias("item_type"), F.col("task_id").alias("item"),
        F.col("customer_id").alias("subject"), (F.lit(7) + F.col("priority")).alias("urgency"), "due_at",
        "last_contact")
    items = act_items.unionByName(task_items)
    ts = F.lit(a)
    days_quiet = F.datediff(ts, F.col("last_contact"))
    band = (F.when(F.col("due_at") < ts, "overdue").when(F.col("urgency") >= 8, "urgent")
            .when(days_quiet <= 2, "recently_contacted")
            .when(F.col("last_contact").isNull() | (days_quiet >= 7), "neglected").otherwise("on_track"))
    band_order = (F.when(band == "overdue", 1).when(band == "urgent", 2).when(band == "neglected", 3)
                  .when(band == "on_track", 4).otherwise(5))
    w = Window.partitionBy("staff").orderBy(band_order, F.desc("urgency"), F.asc_nulls_last("due_at"), "item", "subject")
    return items.withColumn("band", band).withColumn("rank", F.row_number().over(w))


def outreach_effort(tasks: DataFrame, activities: DataFrame) -> DataFrame:
    """Task x claimed action type: outcome of the latest activity, weekly funnel and days to complete."""
    t = tasks.select("task_id", "status", "created_at", "completed_at", F.explode_outer(
        F.from_json(F.when(F.trim("claimed_action_types").startswith("["), F.col("claimed_action_types")),
                    "array<string>")).alias("action_type"))
    t = t.withColumn("action_type", F.coalesce("action_type", F.lit("UNSPECIFIED")))
    acts = activities.dropDuplicates(["activity_id"]).filter(F.col("task_id").isNotNull())
    last = acts.groupBy("task_id").agg(F.max_by("outcome", "occurred_at").alias("last_outcome"),
                                       F.count(F.lit(1)).alias("activities"))
    j = t.join(last, "task_id", "left").withColumn(
        "week", F.date_trunc("week", local_date(F.col("created_at"))).cast("date"))
    reached = F.col("last_outcome").isin("answered", "callback_requested", "rejected", "replied", "seen", "met")
    days = F.datediff(local_date(F.col("completed_at")), local_date(F.col("created_at")))
    return j.groupBy("action_type", "week").agg(
        F.count_distinct("task_id").alias("tasks"),
        F.count_distinct(F.when(F.col("activities") > 0, F.col("task_id"))).alias("contacted"),
        F.count_distinct(F.when(reached, F.col("task_id"))).alias("reached"),
        F.count_distinct(F.when(F.col("status") == "done", F.col("task_id"))).alias("done"),
        F.avg(F.when(F.col("status") == "done", days)).alias("mean_days_to_complete"))


# -- cash surplus -----------------------------------------------------------------------------------------

# Allocation policy: (priority, bucket, rule type, value, effective from, effective to).
SURPLUS_POLICY = [
    (1, "tax_reserve", "fill_to_target", 20_000_000, dt.date(2024, 1, 1), None),
    (2, "operating_buffer", "fixed", 10_000_000, dt.date(2024, 1, 1), None),
    (3, "growth", "pct_remaining", 30, dt.date(2024, 1, 1), None),
    (4, "equipment", "from_plan", 0, dt.date(2024, 1, 1), None),
    (5, "owner", "remainder", 0, dt.date(2024, 1, 1), None),
]


def surplus_allocation(cash: DataFrame, budget: DataFrame, policy=None) -> DataFrame:
    """Split each month's net cash inflow over buckets by an effective-dated priority waterfall.

    Each rule takes from what is left after the rules before it: the gap that
    earlier months left to a target, a fixed amount, a percentage of the
    remainder, the month's planned reserve contribution, and finally the remainder.
    """
    spark = cash.sparkSession
    rules = spark.createDataFrame(policy or SURPLUS_POLICY, "priority int, bucket string, rule_type string, "
                                  "value bigint, effective_from date, effective_to date")
    net = cash.filter(~F.col("internal_transfer")).groupBy(F.trunc("posting_date", "month").alias("month")).agg(
        F.sum("signed_amount").cast("double").alias("surplus"))
    plan = budget.filter(F.col("item_type") == "reserve").distinct().groupBy(
        F.col("period_month").alias("month")).agg(F.sum("planned_amount").cast("double").alias("plan"))
    m = net.join(plan, "month", "left").fillna(0.0, subset=["plan"])
    # A small rule table joined to the monthly totals (both bounded by the calendar).
    r = m.crossJoin(F.broadcast(rules)).filter(
        (F.col("month") >= F.col("effective_from"))
        & (F.col("effective_to").isNull() | (F.col("month") <= F.col("effective_to"))))
    per_month = r.groupBy("month", "surplus", "plan").agg(
        F.array_sort(F.collect_list(F.struct("priority", "bucket", "rule_type", "value"))).alias("rules"))

    def waterfall(months: pd.DataFrame) -> pd.DataFrame:
        filled: dict[str, float] = {}
        out = []
        for m in months.sort_values("month").itertuples():
            left = max(m.surplus, 0.0)
            for rule in m.rules:
                bucket, kind, value = rule["bucket"], rule["rule_type"], float(rule["value"])
                wish = {"fill_to_target": value - filled.get(bucket, 0.0), "fixed": value,
                        "pct_remaining": left * value / 100.0, "from_plan": m.plan}.get(kind, left)
                amount = min(left, max(wish, 0.0))
                left -= amount
                filled[bucket] = filled.get(bucket, 0.0) + amount
                out.append((m.month, m.surplus, bucket, amount, left))
        return pd.DataFrame(out, columns=["month", "surplus", "bucket", "allocated", "remaining"])

    # One row a month: the whole calendar is a small group.
    return per_month.groupBy().applyInPandas(
        waterfall, "month date, surplus double, bucket string, allocated double, remaining double")
