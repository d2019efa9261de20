"""Customer analytics over the order facts: RFM, cycles, segments, tiers, benchmarks, retention.

Per-customer work is expressed as aggregates first (one row per customer
or customer-day), so the walk-in guest, who owns a large share of all
orders, costs one partial-aggregate row per partition instead of a huge
window partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefold.functions.money import MONEY
from storefold.functions.ranking import exact_median, global_rank, percent_rank_col

WALKIN_CODE = "WALKIN"


def _d(value: str | dt.date) -> Column:
    return F.lit(dt.date.fromisoformat(value) if isinstance(value, str) else value)


def customer_rfm(facts: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    """Recency, frequency and monetary profile over active orders, with discount and cancel rates."""
    o = facts.filter(F.col("customer_id").isNotNull() & (F.col("status_std") != "DRAFT"))
    act = F.col("is_active")
    agg = o.groupBy("customer_id").agg(
        F.min(F.when(act, F.col("order_date"))).alias("first_date"),
        F.max(F.when(act, F.col("order_date"))).alias("last_date"),
        F.count(F.when(act, F.lit(1))).alias("frequency"),
        F.sum(F.when(act, F.col("net_revenue") + F.col("vat_amount"))).cast(MONEY).alias("monetary"),
        F.count(F.when(act & (F.col("discount_amount") > 0), F.lit(1))).alias("_disc"),
        F.count(F.when(F.col("status_std") == "CANCELLED", F.lit(1))).alias("_canc"),
        F.count(F.lit(1)).alias("_nondraft"),
    )
    freq = F.col("frequency")
    return agg.select(
        "customer_id",
        "first_date",
        "last_date",
        "frequency",
        "monetary",
        F.when(freq > 0, F.col("monetary").cast("double") / freq).alias("avg_spend"),
        F.datediff(_d(as_of), F.col("last_date")).alias("recency_days"),
        F.datediff(F.col("last_date"), F.col("first_date")).alias("lifespan_days"),
        F.when(freq > 0, F.col("_disc") / freq).alias("discounted_rate"),
        (F.col("_canc") / F.col("_nondraft")).alias("cancel_rate"),
    )


def purchase_cycle(facts: DataFrame) -> DataFrame:
    """Mean gap between distinct purchase days, rounded half up; next purchase = last + cycle.

    The mean of consecutive gaps equals (last - first) / (days - 1), so this
    is one aggregate with no per-customer window.
    """
    o = facts.filter(F.col("is_active") & F.col("customer_id").isNotNull())
    agg = o.groupBy("customer_id").agg(
        F.count_distinct("order_date").alias("purchase_days"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
    )
    n = F.col("purchase_days")
    cycle = F.when(
        n >= 2,
        F.round(
            F.datediff("_last", "_first").cast("decimal(20,6)") / (n - 1).cast("decimal(20,6)"), 0
        ).cast("int"),
    )
    return agg.select(
        "customer_id",
        n.cast("int").alias("purchase_days"),
        cycle.alias("cycle_days"),
        F.when(cycle.isNotNull(), F.date_add("_last", cycle)).alias("next_purchase_date"),
        F.col("_last").alias("last_purchase_day"),
    )


def customer_segments(rfm: DataFrame, cycle: DataFrame) -> DataFrame:
    """Value, status, lifecycle, promotion, next-purchase and cancel-risk segments."""
    c = rfm.filter(F.col("frequency") >= 1).join(cycle.select("customer_id", "cycle_days"), "customer_id", "left")
    m, f, r = F.col("monetary"), F.col("frequency"), F.col("recency_days")
    cyc = F.col("cycle_days")
    return c.select(
        "customer_id",
        F.when((m >= 50_000_000) | (f >= 20), "VALUE_VIP")
        .when(m >= 20_000_000, "VALUE_GOLD")
        .when(m >= 5_000_000, "VALUE_SILVER")
        .otherwise("VALUE_BRONZE").alias("value_segment"),
        F.when(r <= 30, "ACTIVE").when(r <= 90, "AT_RISK").otherwise("CHURNED").alias("status"),
        F.when((F.col("lifespan_days") <= 30) & (f <= 2), "LIFECYCLE_NEW")
        .when(r <= 90, "LIFECYCLE_ACTIVE")
        .when(r <= 180, "LIFECYCLE_AT_RISK")
        .otherwise("LIFECYCLE_CHURNED").alias("lifecycle"),
        F.when(F.col("discounted_rate") > 0.7, "PROMO_DEPENDENT")
        .when(F.col("discounted_rate") > 0.3, "PROMO_MIXED")
        .otherwise("FULL_PRICE").alias("promo"),
        F.when(cyc.isNull() | (f <= 1), F.lit(None).cast("string"))
        .when(r >= 1.5 * cyc, "OVERDUE")
        .when(r >= 0.8 * cyc, "DUE_SOON")
        .otherwise("ON_TRACK").alias("next_signal"),
        (F.col("cancel_rate") > 0.25).alias("high_cancel_risk"),
    )


VALUE_RANK = {"VALUE_BRONZE": 1, "VALUE_SILVER": 2, "VALUE_GOLD": 3, "VALUE_VIP": 4}


def customer_tiers(customers: DataFrame, rfm: DataFrame, segments: DataFrame) -> DataFrame:
    """Outreach tier from purchase history, recency, contactability and value."""
    raw_phone = F.trim(F.col("p.phone_number"))
    c = customers.select(
        "customer_id",
        (raw_phone.isNotNull() & (raw_phone != "") & ~raw_phone.contains("*")).alias("contactable"),
    )
    j = c.join(rfm.select("customer_id", "frequency", "recency_days"), "customer_id", "left").join(
        segments.select("customer_id", "value_segment"), "customer_id", "left"
    )
    f, r, ok = F.col("frequency"), F.col("recency_days"), F.col("contactable")
    rep = f >= 2
    silver_plus = F.col("value_segment").isin("VALUE_SILVER", "VALUE_GOLD", "VALUE_VIP")
    tier = (
        F.when(f.isNull() | (f == 0), "NONBUYER")
        .when(ok & (r <= 90), F.when(rep, "LIVE_CORE").otherwise("SECOND_ORDER"))
        .when(rep & ~ok, "MASKED_REPEAT")
        .when(ok & (rep | F.coalesce(silver_plus, F.lit(False))), F.when(r <= 365, "DORMANT").otherwise("LAPSED"))
        .otherwise("GRAVEYARD")
    )
    return j.select("customer_id", tier.alias("tier"), "contactable", "frequency", "recency_days")


def customer_benchmarks(rfm: DataFrame, segments: DataFrame, customers: DataFrame, facts: DataFrame,
                        min_group: int = 30) -> DataFrame:
    """Percent ranks of retail repeat buyers by value and value per active month."""
    months = (
        facts.filter(F.col("is_active") & F.col("customer_id").isNotNull())
        .groupBy("customer_id").agg(F.count_distinct(F.trunc("order_date", "month")).alias("active_months"))
    )
    base = (
        rfm.join(customers.select("customer_id", "group_name"), "customer_id", "left")
        .join(segments.select("customer_id", "value_segment"), "customer_id", "left")
        .join(months, "customer_id", "left")
    )
    eligible_cond = (F.col("group_name") == "retail") & (F.col("frequency") >= 2) & (F.col("monetary") > 0)
    elig = base.filter(eligible_cond).withColumn(
        "vpm", F.col("monetary").cast("double") / F.col("active_months")
    ).withColumn("mon", F.col("monetary").cast("double"))
    pv = global_rank(elig, "mon").select("customer_id", percent_rank_col().alias("pct_value"))
    pm = global_rank(elig, "vpm").select("customer_id", percent_rank_col().alias("pct_vpm"))
    pg = global_rank(elig, "mon", partition=["value_segment"]).select(
        "customer_id", percent_rank_col().alias("_gpct"), F.col("_n").alias("_gn")
    )
    med = exact_median(elig, "mon").select(F.col("median").alias("_median"))
    ranked = (
        elig.select("customer_id", "mon").join(pv, "customer_id").join(pm, "customer_id").join(pg, "customer_id")
        .crossJoin(F.broadcast(med))
    )
    gpct = F.when(F.col("_gn") >= min_group, F.col("_gpct")).otherwise(F.col("pct_value"))
    ranked = ranked.select(
        "customer_id",
        F.lit("RANKED").alias("status"),
        "pct_value",
        "pct_vpm",
        gpct.alias("group_pct_value"),
        F.when(gpct > 0.95, "TOP_5").when(gpct > 0.90, "TOP_10").when(gpct > 0.75, "TOP_25")
        .when(gpct > 0.50, "TOP_50").otherwise("BOTTOM_50").alias("bucket"),
        (F.col("mon") / F.col("_median")).alias("value_to_median"),
    )
    others = base.filter(~F.coalesce(eligible_cond, F.lit(False))).select(
        "customer_id",
        F.lit("NOT_ELIGIBLE").alias("status"),
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("pct_value", "double"), ("pct_vpm", "double"), ("group_pct_value", "double"),
            ("bucket", "string"), ("value_to_median", "double")]],
    )
    return ranked.unionByName(others)


def first_active_order(facts: DataFrame) -> DataFrame:
    o = facts.filter(F.col("is_active") & F.col("customer_id").isNotNull())
    return o.groupBy("customer_id").agg(
        F.min_by(F.struct("order_id", "source_id", "order_date", "net_revenue", "created_at"),
                 F.struct("created_at", "order_id")).alias("f")
    ).select("customer_id", "f.*")


def entry_attributes(facts: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Month, channel, top product, basket size and value band of each customer's first order."""
    walkin = customers.filter(F.col("customer_code") == WALKIN_CODE).select("customer_id")
    first = first_active_order(facts).join(walkin, "customer_id", "left_anti")
    ol = lines.join(first.select("order_id"), "order_id", "left_semi")
    per_order = ol.groupBy("order_id").agg(
        F.count_distinct("sku").alias("_skus"),
        F.min_by(F.when(F.col("line_amount") > 0, F.col("sku")),
                 F.when(F.col("line_amount") > 0,
                        F.struct((-F.col("line_net")).alias("n"), F.col("sku").alias("s")))).alias("entry_sku"),
    )
    j = first.join(per_order, "order_id", "left")
    nr = F.col("net_revenue")
    return j.select(
        "customer_id",
        F.trunc("order_date", "month").alias("entry_month"),
        F.col("source_id").alias("entry_source"),
        "entry_sku",
        F.when(F.col("_skus") == 1, "1").otherwise("2+").alias("basket"),
        F.when(nr < 300_000, "LT_300K").when(nr < 1_000_000, "300K_1M").when(nr < 3_000_000, "1M_3M")
        .otherwise("GE_3M").alias("value_band"),
    )


def closed_month_ends(as_of: str, months: int = 24) -> list[dt.date]:
    d = dt.date.fromisoformat(as_of[:10])
    first = d.replace(day=1)
    out = []
    for _ in range(months):
        end = first - dt.timedelta(days=1)
        out.append(end)
        first = end.replace(day=1)
    return sorted(out)


def retention_waterfall(facts: DataFrame, as_of: str = "2026-01-01", months: int = 24) -> DataFrame:
    """True point-in-time status at each closed month-end, from each customer's order dates."""
    ends = closed_month_ends(as_of, months)
    o = facts.filter(F.col("is_active") & F.col("customer_id").isNotNull())
    per_month = o.groupBy("customer_id", F.trunc("order_date", "month").alias("m")).agg(
        F.max("order_date").alias("last_in_month"), F.min("order_date").alias("first_in_month")
    )
    per_cust = per_month.groupBy("customer_id").agg(
        F.min("first_in_month").alias("first_date"), F.collect_list("last_in_month").alias("lasts")
    )
    e = per_cust.select(
        "customer_id", "first_date", "lasts", F.explode(F.array(*[F.lit(x) for x in ends])).alias("month_end")
    ).filter(F.col("first_date") <= F.col("month_end"))
    last_by_e = F.array_max(F.filter("lasts", lambda x: x <= F.col("month_end")))
    days = F.datediff("month_end", last_by_e)
    s = e.select(
        "month_end",
        F.when(days <= 30, "ACTIVE").when(days <= 90, "AT_RISK").otherwise("CHURNED").alias("status"),
    )
    counts = s.groupBy("month_end", "status").agg(F.count(F.lit(1)).alias("customers"))
    base = s.groupBy("month_end").agg(F.count(F.lit(1)).alias("base"))
    return counts.join(base, "month_end")


def status_snapshots(rfm: DataFrame, as_of: str = "2026-01-01", months: int = 24) -> DataFrame:
    """Customer x month-end status using today's last-order date for every month (reporting mode)."""
    ends = closed_month_ends(as_of, months)
    c = rfm.filter(F.col("frequency") >= 1)
    e = c.select("customer_id", "first_date", "last_date",
                 F.explode(F.array(*[F.lit(x) for x in ends])).alias("month_end")).filter(
        F.col("month_end") >= F.col("first_date"))
    days = F.datediff("month_end", "last_date")
    return e.select(
        "customer_id", "month_end",
        F.when(days <= 30, "ACTIVE").when(days <= 90, "AT_RISK").otherwise("CHURNED").alias("status"),
        (F.trunc("first_date", "month") == F.trunc("month_end", "month")).alias("is_new"),
    )


def monthly_active_customers(facts: DataFrame, gap_days: int = 30) -> DataFrame:
    """Per month: active, repeat and reactivated customers and reactivated revenue."""
    o = facts.filter(F.col("is_active") & F.col("customer_id").isNotNull())
    days = o.groupBy("customer_id", "order_date").agg(
        F.min_by("net_revenue", F.struct("created_at", "order_id")).alias("first_net")
    )
    w = Window.partitionBy("customer_id").orderBy("order_date")
    d = days.withColumn("prev", F.lag("order_date").over(w)).withColumn(
        "first_month", F.trunc(F.min("order_date").over(Window.partitionBy("customer_id")), "month")
    ).withColumn("month", F.trunc("order_date", "month"))
    react = F.datediff("order_date", "prev") > gap_days
    return d.groupBy("month").agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.count_distinct(F.when(F.col("first_month") < F.col("month"), F.col("customer_id"))).alias("repeat_customers"),
        F.count_distinct(F.when(react, F.col("customer_id"))).alias("reactivated_customers"),
        F.coalesce(F.sum(F.when(react, F.col("first_net"))), F.lit(0)).cast(MONEY).alias("reactivated_revenue"),
    )


def customer_growth(rfm: DataFrame, as_of: str = "2026-01-01", churn_days: int = 90) -> DataFrame:
    c = rfm.filter(F.col("frequency") >= 1)
    acq = c.groupBy(F.trunc("first_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("acquired"))
    churn_date = F.date_add("last_date", churn_days)
    ch = c.filter(churn_date < _d(as_of[:10])).groupBy(F.trunc(churn_date, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("churned"))
    j = acq.join(ch, "month", "full").fillna(0, subset=["acquired", "churned"])
    return j.select("month", "acquired", "churned", (F.col("acquired") - F.col("churned")).alias("net"))


def value_distribution(rfm: DataFrame, cycle: DataFrame, segments: DataFrame) -> DataFrame:
    """Top-quintile revenue share, and purchase-cycle statistics per value segment and overall."""
    c = rfm.filter(F.col("frequency") >= 1).join(segments.select("customer_id", "value_segment"), "customer_id") \
        .join(cycle.select("customer_id", "cycle_days"), "customer_id", "left") \
        .withColumn("mon", F.col("monetary").cast("double"))
    r = global_rank(c, "mon", descending=True, tiebreak=[F.col("customer_id").asc()])
    share = r.agg(
        (F.sum(F.when(F.col("_pos") <= F.ceil(F.col("_n") / 5), F.col("mon"))) / F.sum("mon")).alias("share")
    )
    both = c.select("customer_id", "cycle_days", F.col("value_segment").alias("segment")).unionByName(
        c.select("customer_id", "cycle_days", F.lit("ALL").alias("segment"))
    )
    stats = both.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("cycle_days").alias("mean_cycle"),
        F.min("cycle_days").cast("int").alias("min_cycle"),
        F.max("cycle_days").cast("int").alias("max_cycle"),
    )
    # Cycle lengths are whole days, so a per-value histogram is small and gives an exact median.
    hist = both.filter(F.col("cycle_days").isNotNull()).groupBy("segment", "cycle_days").agg(
        F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy("segment").orderBy("cycle_days")
    h = hist.withColumn("cum", F.sum("k").over(w)).withColumn("tot", F.sum("k").over(Window.partitionBy("segment")))
    lo = F.floor((F.col("tot") + 1) / 2)
    hi = F.floor(F.col("tot") / 2) + 1
    h = h.withColumn("prev", F.col("cum") - F.col("k"))
    med = h.groupBy("segment").agg(
        ((F.min(F.when((F.col("prev") < lo) & (F.col("cum") >= lo), F.col("cycle_days")))
          + F.min(F.when((F.col("prev") < hi) & (F.col("cum") >= hi), F.col("cycle_days")))) / 2.0)
        .alias("median_cycle")
    )
    out = stats.join(med, "segment", "left").crossJoin(F.broadcast(share))
    return out.select(
        "segment", "customers", "mean_cycle", "median_cycle", "min_cycle", "max_cycle",
        F.when(F.col("segment") == "ALL", F.col("share")).alias("top_quintile_share"),
    )


def customer_preferences(facts: DataFrame, lines: DataFrame, products: DataFrame, payments: DataFrame) -> DataFrame:
    """Most-used channel, first-order channel, dominant brand and cash-on-delivery preference."""
    o = facts.filter(F.col("is_active") & F.col("customer_id").isNotNull())
    src = o.groupBy("customer_id", "source_id").agg(F.count(F.lit(1)).alias("n")).groupBy("customer_id").agg(
        F.min_by("source_id", F.struct((-F.col("n")).alias("n"), F.col("source_id").alias("s"))).alias("top_source")
    )
    first = o.groupBy("customer_id").agg(
        F.min_by("source_id", F.struct("created_at", "order_id")).alias("first_source"),
        F.count(F.lit(1)).alias("_orders"),
    )
    cod_orders = payments.filter(F.col("payment_method") == "cod").select("order_id").distinct()
    cod = o.join(cod_orders, "order_id", "left_semi").groupBy("customer_id").agg(F.count(F.lit(1)).alias("_cod"))
    paid = lines.filter(F.col("is_active") & F.col("customer_id").isNotNull() & (F.col("line_amount") > 0)) \
        .join(products.select("variant_id", "brand"), "variant_id", "left")
    per_brand = paid.groupBy("customer_id", "brand").agg(F.sum("line_net").alias("net"))
    tot = per_brand.groupBy("customer_id").agg(
        F.sum("net").alias("tot"),
        F.max_by(F.when(F.col("brand").isNotNull(), F.col("brand")),
                 F.when(F.col("brand").isNotNull(), F.col("net"))).alias("_b"),
        F.max(F.when(F.col("brand").isNotNull(), F.col("net"))).alias("_bn"),
    )
    dom = tot.select(
        "customer_id",
        F.when((F.col("tot") != 0) & (F.col("_bn").cast("double") / F.col("tot").cast("double") > 0.6),
               F.col("_b")).alias("dominant_brand"),
    )
    j = first.join(src, "customer_id").join(dom, "customer_id", "left").join(cod, "customer_id", "left")
    return j.select(
        "customer_id", "top_source", "first_source", "dominant_brand",
        (F.coalesce(F.col("_cod"), F.lit(0)) / F.col("_orders") > 0.7).alias("cod_preferred"),
    )


def sku_affinity(lines: DataFrame, k: int = 2) -> DataFrame:
    """Each customer's top ``k`` SKUs among paid lines, and the last SKU purchased."""
    paid = lines.filter(F.col("is_active") & F.col("customer_id").isNotNull() & (F.col("line_amount") > 0))
    per = paid.groupBy("customer_id", "sku").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast(MONEY).alias("quantity"),
        F.max("order_date").alias("last_date"),
        F.sum("line_net").cast(MONEY).alias("revenue"),
    )
    w = Window.partitionBy("customer_id").orderBy(
        F.desc("orders"), F.desc("quantity"), F.desc("last_date"), F.desc("revenue"), F.asc("sku"))
    top = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    last = paid.groupBy("customer_id").agg(
        F.min_by("sku", F.struct(
            (-F.unix_date("order_date")).alias("d"), (-F.col("quantity")).alias("q"),
            (-F.col("line_net")).alias("n"), F.col("sku").alias("s"))).alias("_last_sku")
    )
    return top.join(last, "customer_id").select(
        "customer_id", F.col("rank").cast("int"), "sku", "orders", "quantity", "last_date", "revenue",
        F.coalesce(F.col("sku") == F.col("_last_sku"), F.lit(False)).alias("is_last"),
    )


FAMILIES = ("line", "voucher", "campaign", "negotiated")


def discount_profile(facts: DataFrame, lines: DataFrame, items: DataFrame) -> DataFrame:
    """Latest and maximum discount rate per family: line, voucher, campaign, negotiated."""
    o = facts.filter(F.col("is_active") & F.col("customer_id").isNotNull()).select(
        "order_id", "customer_id", "created_at")
    line_rates = lines.filter(F.col("discount_rate").isNotNull()).select(
        "order_id", F.lit("line").alias("family"), (F.col("discount_rate") * 100).cast("double").alias("rate"))
    fam = (
        F.when(F.col("discount_type") == "voucher_promotional", "voucher")
        .when(F.col("discount_type") == "campaign", "campaign")
        .when(F.col("discount_type").startswith("negotiated_"), "negotiated")
    )
    item_rates = items.select("order_id", fam.alias("family"), F.col("rate")).filter(F.col("family").isNotNull())
    rates = line_rates.unionByName(item_rates).filter(F.col("rate").isNotNull()).join(o, "order_id")
    per_order = rates.groupBy("customer_id", "family", "order_id", "created_at").agg(F.max("rate").alias("r"))
    per_fam = per_order.groupBy("customer_id", "family").agg(
        F.max("r").alias("mx"), F.max_by("r", F.struct("created_at", "order_id")).alias("lt"))
    aggs = []
    for f in FAMILIES:
        aggs.append(F.max(F.when(F.col("family") == f, F.col("mx"))).alias(f"{f}_max"))
        aggs.append(F.max(F.when(F.col("family") == f, F.col("lt"))).alias(f"{f}_latest"))
    return per_fam.groupBy("customer_id").agg(*aggs)
