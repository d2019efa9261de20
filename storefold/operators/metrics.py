"""Governed metrics and report queries over the sales facts.

Report windows are half-open in local time with weeks starting on Monday.
Window bounds are computed once on the driver and compared with the
instant column, so the filters stay prunable literals. Several windows
are evaluated in one pass as conditional aggregates, then unpivoted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefold.functions.money import MONEY
from storefold.functions.timez import hours_crossed, local_date, local_hour, utc_instant


def _local(as_of: str) -> dt.datetime:
    d = dt.datetime.fromisoformat(as_of)
    return d.replace(tzinfo=None) if d.tzinfo is None else d.astimezone(dt.timezone(dt.timedelta(hours=7))).replace(
        tzinfo=None)


def _month_start(d: dt.date, back: int = 0) -> dt.date:
    m = d.month - 1 - back
    return dt.date(d.year + m // 12, m % 12 + 1, 1)


def report_windows(as_of: str) -> dict[str, tuple[dt.datetime, dt.datetime]]:
    """Named half-open windows [start, end) in local wall-clock time."""
    a = _local(as_of)
    day = dt.datetime(a.year, a.month, a.day)
    monday = day - dt.timedelta(days=a.weekday())
    first = dt.datetime.combine(_month_start(a.date()), dt.time())
    prev_first = dt.datetime.combine(_month_start(a.date(), 1), dt.time())
    return {
        "wtd": (monday, a),
        "prev_week_full": (monday - dt.timedelta(days=7), monday),
        "mtd": (first, a),
        "prev_month_full": (prev_first, first),
        "last_30_days": (day - dt.timedelta(days=30), day),
    }


def in_window(ts: Column, start: dt.datetime, end: dt.datetime) -> Column:
    """Half-open local window test on a UTC instant column."""
    return (ts >= F.lit(utc_instant(start))) & (ts < F.lit(utc_instant(end)))


def metric_totals(facts: DataFrame, as_of: str = "2025-12-18T12:00:00") -> DataFrame:
    """Standard sales and customer metrics over the named report windows.

    Orders are summed per customer and window first; a customer is then new or
    returning by the first order of all, so one scan and no join suffice.
    """
    wins = report_windows(as_of)
    sums = {"net": "net_revenue", "gross": "gross_revenue", "disc": "discount_amount"}
    per_customer = [F.min("created_at").alias("first_at")]
    totals = []
    for name, (s, e) in wins.items():
        w = in_window(F.col("created_at"), s, e)
        bought = F.col("customer_id").isNotNull() & (F.col(f"{name}__orders") > 0)
        per_customer += [F.sum(F.when(w, F.col(c))).alias(f"{name}__{m}") for m, c in sums.items()]
        per_customer.append(F.count(F.when(w, 1)).alias(f"{name}__orders"))
        totals.append(F.struct(
            F.lit(name).alias("window"),
            *[F.coalesce(F.sum(f"{name}__{m}"), F.lit(0)).cast(MONEY).alias(m) for m in sums],
            F.coalesce(F.sum(f"{name}__orders"), F.lit(0)).alias("orders"),
            F.count_if(bought & in_window(F.col("first_at"), s, e)).alias("new"),
            F.count_if(bought & (F.col("first_at") < F.lit(utc_instant(s)))).alias("ret"),
        ))
    wide = facts.filter("is_active").groupBy("customer_id").agg(*per_customer).agg(F.array(*totals).alias("t"))
    return wide.select(F.explode("t").alias("t")).select("t.*").select(
        "window", F.col("net").alias("net_sales"), F.col("gross").alias("gross_sales"), F.col("disc").alias("discount"),
        "orders", F.when(F.col("orders") > 0, F.col("net").cast("double") / F.col("orders")).alias("aov"),
        F.when(F.col("gross") != 0, F.col("disc").cast("double") / F.col("gross").cast("double")).alias("discount_rate"),
        F.col("new").alias("new_customers"), F.col("ret").alias("returning_customers"))


def metric_breakdown(facts: DataFrame, start: str = "2025-01-01", end: str = "2026-01-01") -> DataFrame:
    """Metrics by source and month; the shared filter (not draft) decides which groups exist."""
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    o = facts.filter((F.col("order_date") >= F.lit(s)) & (F.col("order_date") < F.lit(e))
                     & (F.col("status_std") != "DRAFT"))
    act = F.col("is_active")
    g = o.groupBy("source_id", F.trunc("order_date", "month").alias("month")).agg(
        F.coalesce(F.sum(F.when(act, F.col("net_revenue"))), F.lit(0)).cast(MONEY).alias("net_sales"),
        F.count(F.when(act, 1)).alias("orders"),
        F.count(F.when(F.col("status_std") == "CANCELLED", 1)).alias("cancelled_orders"),
    )
    return g.withColumn("aov", F.when(F.col("orders") > 0, F.col("net_sales").cast("double") / F.col("orders")))


def period_compare(facts: DataFrame, as_of: str = "2026-01-01", days: int = 30) -> DataFrame:
    a = dt.date.fromisoformat(as_of[:10])
    c0, p0 = a - dt.timedelta(days=days), a - dt.timedelta(days=2 * days)
    d = F.col("order_date")
    cur = (d >= F.lit(c0)) & (d < F.lit(a))
    prev = (d >= F.lit(p0)) & (d < F.lit(c0))
    o = facts.filter(F.col("is_active") & (cur | prev))
    g = o.groupBy("source_id").agg(
        F.coalesce(F.sum(F.when(cur, F.col("net_revenue"))), F.lit(0)).cast(MONEY).alias("net_current"),
        F.coalesce(F.sum(F.when(prev, F.col("net_revenue"))), F.lit(0)).cast(MONEY).alias("net_previous"),
        F.count(F.when(cur, 1)).alias("orders_current"), F.count(F.when(prev, 1)).alias("orders_previous"),
    )
    return g.withColumn("pct_change", F.when(F.col("net_previous") != 0, (F.col("net_current") - F.col("net_previous"))
                                             .cast("double") / F.col("net_previous").cast("double") * 100))


def target_pacing(facts: DataFrame, as_of: str = "2025-12-18T12:00:00", target: float = 1_000_000_000) -> DataFrame:
    a = _local(as_of)
    first = dt.datetime(a.year, a.month, 1)
    day0 = dt.datetime(a.year, a.month, a.day)
    elapsed = (day0 - first).days
    nxt = _month_start(a.date(), -1)
    dim = (nxt - first.date()).days
    days_left = max(dim - elapsed, 1)
    o = facts.filter(F.col("is_active") & in_window(F.col("created_at"), first, day0))
    t = F.lit(target).cast(MONEY)
    tgt = F.when(t != 0, t)
    actual = F.coalesce(F.sum("net_revenue"), F.lit(0)).cast(MONEY)
    g = o.agg(actual.alias("actual"))
    act = F.col("actual").cast("double")
    return g.select(
        F.lit(first.date()).alias("month"), tgt.alias("target"), "actual", F.lit(elapsed).alias("elapsed"),
        F.when(tgt.isNotNull() & (F.lit(elapsed) > 0), (act / tgt.cast("double")) / (F.lit(elapsed) / F.lit(dim)))
        .alias("pace_index"),
        F.when(tgt.isNotNull() & (F.lit(elapsed) > 0), act / F.lit(elapsed) * F.lit(dim)).alias("forecast"),
        F.when(tgt.isNotNull(), (tgt.cast("double") - act) / F.lit(days_left)).alias("required_daily"),
    )


def revenue_bridge(facts: DataFrame, start: str = "2025-01-01", end: str = "2026-01-01") -> DataFrame:
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    o = facts.filter(F.col("is_active") & (F.col("order_date") >= F.lit(s)) & (F.col("order_date") < F.lit(e)))
    g = o.agg(
        F.coalesce(F.sum("gross_revenue"), F.lit(0)).alias("gross"),
        (-F.coalesce(F.sum("discount_amount"), F.lit(0))).alias("discount"),
        (-F.coalesce(F.sum("vat_amount"), F.lit(0))).alias("vat"),
        F.coalesce(F.sum("net_revenue"), F.lit(0)).alias("net"),
    )
    steps = F.array(*[F.struct(F.lit(i + 1).alias("step_no"), F.lit(n).alias("step"), F.col(n).cast(MONEY).alias("amount"))
                      for i, n in enumerate(["gross", "discount", "vat", "net"])])
    return g.select(F.explode(steps).alias("s")).select("s.*")


def promotion_roi(facts: DataFrame, start: str = "2025-01-01", end: str = "2026-01-01") -> DataFrame:
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    o = facts.filter(F.col("is_active") & (F.col("order_date") >= F.lit(s)) & (F.col("order_date") < F.lit(e)))
    disc = F.col("discount_amount") > 0
    g = o.groupBy("source_id").agg(
        F.avg(F.when(F.col("discount_amount") == 0, F.col("net_revenue").cast("double"))).alias("baseline_aov"),
        F.count(F.when(disc, 1)).alias("discounted_orders"),
        F.sum(F.when(disc, F.col("net_revenue").cast("double"))).alias("_dnet"),
        F.coalesce(F.sum(F.when(disc, F.col("discount_amount"))), F.lit(0)).cast(MONEY).alias("discount"),
    )
    uplift = F.when(F.col("baseline_aov").isNotNull(),
                    F.coalesce(F.col("_dnet"), F.lit(0.0)) - F.col("discounted_orders") * F.col("baseline_aov"))
    return g.select("source_id", "baseline_aov", "discounted_orders", uplift.alias("uplift"), "discount",
                    F.when(F.col("discount") != 0, (uplift - F.col("discount").cast("double"))
                           / F.col("discount").cast("double")).alias("roi"))


def discount_abuse(facts: DataFrame, items: DataFrame, heavy_discount: float = 5_000_000, max_codes: int = 5,
                   code_orders: int = 10, unique_ratio: float = 0.3, pair_orders: int = 3,
                   pair_share: float = 0.2) -> DataFrame:
    act = facts.filter("is_active").select("order_id", "customer_id", "assignee_id", "discount_amount",
                                           "gross_revenue")
    codes = items.select("order_id", F.lower(F.trim("reason")).alias("code")).filter(
        F.col("code").isNotNull() & (F.col("code") != "")).distinct()
    oc = act.join(codes, "order_id", "left")
    # Customers: order measures once per order, codes distinct.
    per_order = act.filter(F.col("customer_id").isNotNull())
    c1 = per_order.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"),
                                              F.sum("discount_amount").alias("discount"))
    c2 = oc.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("code").alias("codes"))
    cust = c1.join(c2, "customer_id", "left").filter((F.col("discount") > heavy_discount)
                                                     | (F.col("codes") > max_codes)).select(
        F.lit("customer").alias("kind"), F.col("customer_id").cast("string").alias("subject"), "orders",
        F.col("discount").cast(MONEY).alias("discount"), "codes", F.lit(None).cast("double").alias("ratio"))
    code = oc.filter(F.col("code").isNotNull()).groupBy("code").agg(
        F.count_distinct("order_id").alias("orders"), F.count_distinct("customer_id").alias("_cust"),
        F.sum("discount_amount").alias("discount"))
    code = code.withColumn("ratio", F.col("_cust") / F.col("orders")).filter(
        (F.col("orders") > code_orders) & (F.col("ratio") < unique_ratio)).select(
        F.lit("code").alias("kind"), F.col("code").alias("subject"), "orders",
        F.col("discount").cast(MONEY).alias("discount"), F.lit(None).cast("bigint").alias("codes"), "ratio")
    pairs = act.filter(F.col("customer_id").isNotNull() & F.col("assignee_id").isNotNull())
    p1 = pairs.groupBy("assignee_id", "customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("discount_amount").alias("discount"),
        F.sum("gross_revenue").alias("_gross"))
    p2 = oc.filter(F.col("customer_id").isNotNull() & F.col("assignee_id").isNotNull()).groupBy(
        "assignee_id", "customer_id").agg(F.count_distinct("code").alias("codes"))
    share = F.when(F.col("_gross") != 0, F.col("discount").cast("double") / F.col("_gross").cast("double"))
    pair = p1.join(p2, ["assignee_id", "customer_id"], "left").withColumn("ratio", share).filter(
        (F.col("orders") >= pair_orders) & (F.col("ratio") > pair_share)).select(
        F.lit("staff_customer").alias("kind"),
        F.concat_ws("|", F.col("assignee_id").cast("string"), F.col("customer_id").cast("string")).alias("subject"),
        "orders", F.col("discount").cast(MONEY).alias("discount"), "codes", "ratio")
    return cust.unionByName(code).unionByName(pair)


B2B_GROUPS = ("wholesale", "partner")
WHOLESALE_SOURCE = 16


def receivables_aging(facts: DataFrame, customers: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    a = dt.date.fromisoformat(as_of[:10])
    grp = customers.select("customer_id", "group_name")
    o = facts.filter("is_active").join(grp, "customer_id", "left").filter(
        (F.col("source_id") == WHOLESALE_SOURCE) | F.col("group_name").isin(*B2B_GROUPS)).filter(
        F.col("payment_std").isin("UNPAID", "PARTIALLY_PAID", "PENDING"))
    age = F.datediff(F.lit(a), F.col("order_date"))
    bucket = F.when(age <= 7, "0-7").when(age <= 14, "8-14").when(age <= 30, "15-30").otherwise("31+")
    return o.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("net_revenue") + F.col("vat_amount") - F.col("collected")).cast(MONEY).alias("outstanding"))


def weekday_hour_heatmap(facts: DataFrame) -> DataFrame:
    o = facts.filter("is_active").select(
        ((F.dayofweek(F.col("order_date")) + 5) % 7 + 1).alias("weekday"), local_hour(F.col("created_at")).alias("hour"),
        "net_revenue")
    g = o.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("orders"), F.sum("net_revenue").alias("net"))
    spine = facts.sparkSession.range(168).select((F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"),
                                                 (F.col("id") % 24).cast("int").alias("hour"))
    return spine.join(g, ["weekday", "hour"], "left").select(
        "weekday", "hour", F.coalesce(F.col("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.col("net"), F.lit(0)).cast(MONEY).alias("net_sales"))


def intraday_cumulative(facts: DataFrame, as_of: str = "2025-12-18T12:00:00") -> DataFrame:
    a = _local(as_of)
    today = dt.datetime(a.year, a.month, a.day)
    yday = today - dt.timedelta(days=1)
    o = facts.filter(F.col("is_active") & in_window(F.col("created_at"), yday, a)).select(
        F.when(F.col("created_at") >= F.lit(utc_instant(today)), "today").otherwise("yesterday").alias("day"),
        local_hour(F.col("created_at")).alias("hour"), "net_revenue")
    g = o.groupBy("day", "hour").agg(F.count(F.lit(1)).alias("n"), F.sum("net_revenue").alias("net"))
    spark = facts.sparkSession
    spine = spark.createDataFrame([("yesterday", h) for h in range(24)] + [("today", h) for h in range(a.hour)],
                                  "day string, hour int")
    w = Window.partitionBy("day").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    j = spine.join(g, ["day", "hour"], "left")
    return j.select("day", "hour", F.sum(F.coalesce(F.col("n"), F.lit(0))).over(w).cast("bigint").alias("orders_cum"),
                    F.sum(F.coalesce(F.col("net"), F.lit(0))).over(w).cast(MONEY).alias("net_cum"))


def top_movers(lines: DataFrame, as_of: str = "2026-01-01", days: int = 30, k: int = 10) -> DataFrame:
    a = dt.date.fromisoformat(as_of[:10])
    c0, p0 = a - dt.timedelta(days=days), a - dt.timedelta(days=2 * days)
    d = F.col("order_date")
    cur, prev = (d >= F.lit(c0)) & (d < F.lit(a)), (d >= F.lit(p0)) & (d < F.lit(c0))
    pl = lines.filter(F.col("is_active") & (F.col("line_amount") > 0) & (cur | prev))
    g = pl.groupBy("sku").agg(
        F.coalesce(F.sum(F.when(cur, F.col("line_net"))), F.lit(0)).cast(MONEY).alias("current"),
        F.coalesce(F.sum(F.when(prev, F.col("line_net"))), F.lit(0)).cast(MONEY).alias("previous"))
    g = g.withColumn("growth", (F.col("current") - F.col("previous")).cast(MONEY))
    top = g.orderBy(F.desc("growth"), F.asc("sku")).limit(k)
    w = Window.orderBy(F.desc("growth"), F.asc("sku"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "sku", "current", "previous", "growth",
                      F.when(F.col("previous") != 0, F.col("growth").cast("double") / F.col("previous").cast("double")
                             * 100).alias("pct"))


def loss_makers(pnl: DataFrame, fees: DataFrame, k: int = 20) -> DataFrame:
    j = pnl.filter(F.col("cost").isNotNull()).join(fees.select("order_id", "settlement"), "order_id")
    j = j.withColumn("shortfall", F.col("cost") - F.col("settlement")).filter(F.col("shortfall") > 0)
    top = j.orderBy(F.desc("shortfall"), F.asc("order_id")).limit(k)
    w = Window.orderBy(F.desc("shortfall"), F.asc("order_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "order_id", "settlement", "cost", "shortfall")


MARGIN_BANDS = ["<0", "0-25", "25-50", "50-75", "75+"]


def margin_histogram(pnl: DataFrame) -> DataFrame:
    p = pnl.filter(F.col("coverage").isin("covered", "zero_cost") & (F.col("net_revenue") > 0))
    m = F.col("gross_profit") / F.col("net_revenue").cast("double") * 100
    band = F.when(m < 0, "<0").when(m < 25, "0-25").when(m < 50, "25-50").when(m < 75, "50-75").otherwise("75+")
    g = p.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("orders"), F.sum("net_revenue").alias("net"))
    spine = pnl.sparkSession.createDataFrame([(b,) for b in MARGIN_BANDS], "band string")
    return spine.join(g, "band", "left").select("band", F.coalesce(F.col("orders"), F.lit(0)).alias("orders"),
                                               F.coalesce(F.col("net"), F.lit(0)).cast(MONEY).alias("net_revenue"))


def reconciliation_funnel(facts: DataFrame, pnl: DataFrame, fees: DataFrame) -> DataFrame:
    c = facts.filter(F.col("status_std") == "COMPLETED").select("order_id")
    costed = pnl.filter(F.col("coverage").isin("covered", "zero_cost")).select("order_id").withColumn("_c", F.lit(True))
    fee = fees.select("order_id").distinct().withColumn("_f", F.lit(True))
    j = c.join(costed, "order_id", "left").join(fee, "order_id", "left")
    g = j.agg(F.count(F.lit(1)).alias("all"), F.count("_c").alias("costed"), F.count("_f").alias("with_fees"),
              F.count(F.when(F.col("_c") & F.col("_f"), 1)).alias("both"))
    steps = F.array(*[F.struct(F.lit(i + 1).alias("stage_no"), F.lit(n).alias("stage"), F.col(n).alias("orders"))
                      for i, n in enumerate(["all", "costed", "with_fees", "both"])])
    return g.select(F.explode(steps).alias("s")).select("s.*")


def sales_health_score(facts: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    a = dt.date.fromisoformat(as_of[:10])
    d = F.col("order_date")
    rec = (d >= F.lit(a - dt.timedelta(days=7))) & (d <= F.lit(a - dt.timedelta(days=1)))
    pri = (d >= F.lit(a - dt.timedelta(days=14))) & (d <= F.lit(a - dt.timedelta(days=8)))
    act = facts.filter("is_active")
    first = act.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.min("order_date").alias("_first"))
    o = act.join(first, "customer_id", "left")
    g = o.agg(
        F.coalesce(F.sum(F.when(rec, F.col("net_revenue"))), F.lit(0)).cast("double").alias("rn"),
        F.coalesce(F.sum(F.when(pri, F.col("net_revenue"))), F.lit(0)).cast("double").alias("pn"),
        F.count(F.when(rec, 1)).cast("double").alias("ro"), F.count(F.when(pri, 1)).cast("double").alias("po"),
        F.count_distinct(F.when(rec, F.col("customer_id"))).alias("rc"),
        F.count_distinct(F.when(rec & (F.col("_first") < F.lit(a - dt.timedelta(days=7))), F.col("customer_id")))
        .alias("rr"),
    )

    def change(cur: Column, prev: Column) -> Column:
        return (cur - prev) * 100 / prev

    def band(cur: Column, prev: Column) -> Column:
        c = change(cur, prev)
        return (F.when(prev == 0, 0).when(c >= 5, 25).when(c >= 0, 20).when(c >= -10, 15).when(c >= -25, 8)
                .otherwise(0))

    raov = F.when(F.col("ro") > 0, F.col("rn") / F.col("ro")).otherwise(0.0)
    paov = F.when(F.col("po") > 0, F.col("pn") / F.col("po")).otherwise(0.0)
    ac = change(raov, paov)
    aov_part = (F.when(paov == 0, 12).when((ac >= -5) & (ac <= 15), 25).when((ac >= -15) & (ac < -5), 15)
                .when(ac > 15, 20).otherwise(5))
    rr = F.when(F.col("rc") > 0, F.col("rr") * 100.0 / F.col("rc"))
    loyal = F.when(rr >= 50, 25).when(rr >= 35, 20).when(rr >= 20, 12).otherwise(5)
    parts = g.select(band(F.col("rn"), F.col("pn")).cast("int").alias("revenue_part"),
                     band(F.col("ro"), F.col("po")).cast("int").alias("orders_part"),
                     aov_part.cast("int").alias("aov_part"), loyal.cast("int").alias("loyalty_part"),
                     rr.alias("repeat_rate"))
    return parts.select("revenue_part", "orders_part", "aov_part", "loyalty_part",
                        (F.col("revenue_part") + F.col("orders_part") + F.col("aov_part") + F.col("loyalty_part"))
                        .cast("int").alias("score"), "repeat_rate")


def order_exceptions(facts: DataFrame) -> DataFrame:
    n, v, d, g = F.col("net_revenue"), F.col("vat_amount"), F.col("discount_amount"), F.col("gross_revenue")
    exc = (F.when(((n + v) == 0) & (d > 0), "FULLY_DISCOUNTED").when(n < 0, "NEGATIVE_REVENUE")
           .when(d > g, "DISCOUNT_ABOVE_GROSS")
           .when((F.col("status_std") == "COMPLETED") & (F.col("payment_std") != "PAID"), "COMPLETED_UNPAID")
           .when(F.col("payment_std") == "REFUNDED", "REFUNDED"))
    return facts.select("order_id", exc.alias("exception"), "status_std", "net_revenue").filter(
        F.col("exception").isNotNull())


def return_moves(movements: DataFrame, facts: DataFrame) -> DataFrame:
    """Return movements joined to the order they return (SRN… documents map to SON… orders)."""
    from storefold.operators.finance import return_order_code

    r = movements.filter(F.col("trans_type") == 3).select(
        return_order_code(F.col("document_code")).alias("order_code"), "sku", "local_date")
    return r.join(facts.select("order_code", "order_id", "order_date"), "order_code")


def return_cohorts(movements: DataFrame, facts: DataFrame) -> DataFrame:
    r = return_moves(movements, facts).select(F.trunc("order_date", "month").alias("order_month"),
                                              F.trunc("local_date", "month").alias("return_month"), "order_id")
    g = r.groupBy("order_month", "return_month").agg(F.count_distinct("order_id").alias("returned_orders"))
    cohort = facts.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("cohort_orders"))
    return g.join(cohort, "order_month").withColumn("rate", F.col("returned_orders") / F.col("cohort_orders"))


def return_hotspots(movements: DataFrame, facts: DataFrame, lines: DataFrame, min_orders: int = 3) -> DataFrame:
    ol = lines.select("order_id", "sku").distinct()
    r = return_moves(movements, facts).select("order_id", "sku").distinct().withColumn("_r", F.lit(True))
    j = ol.join(r, ["order_id", "sku"], "left")
    g = j.groupBy("sku").agg(F.count(F.lit(1)).alias("orders"), F.count("_r").alias("returned")).filter(
        F.col("orders") >= min_orders)
    rate = F.col("returned") / F.col("orders")
    return g.select("sku", "orders", "returned", rate.alias("rate"),
                    F.when(rate > 0.10, "INVESTIGATE").when(rate > 0.05, "MONITOR").otherwise("OK").alias("action"))


def carrier_performance(fulfillments: DataFrame) -> DataFrame:
    c = F.trim(F.col("carrier"))
    f = fulfillments.withColumn("carrier", F.when(c.isNull() | (c == ""), "UNKNOWN").otherwise(c))
    g = f.groupBy("carrier").agg(F.count(F.lit(1)).alias("shipments"),
                                 F.count(F.when(F.col("status_std") == "DELIVERED", 1)).alias("delivered"),
                                 F.avg("days_to_deliver").alias("mean_days"))
    return g.select("carrier", "shipments", "delivered", (F.col("delivered") / F.col("shipments")).alias("delivered_share"),
                    "mean_days")


def fulfillment_sla(facts: DataFrame, as_of: str = "2026-01-01T00:00:00+07:00") -> DataFrame:
    a = dt.datetime.fromisoformat(as_of)
    if a.tzinfo is None:
        a = utc_instant(a)
    ship_h = hours_crossed(F.col("created_at"), F.col("first_shipped_at"))
    comp_h = F.col("hours_to_complete")

    def bucket(h: Column, none: str, extended: bool) -> Column:
        b = F.when(h.isNull(), none).when(h < 4, "<4h").when(h < 12, "4-12h").when(h < 24, "12-24h")
        if extended:
            b = b.when(h < 72, "1-3d").otherwise("3d+")
        else:
            b = b.otherwise("24h+")
        return b

    open_h = hours_crossed(F.col("created_at"), F.lit(a.astimezone(dt.timezone.utc)))
    is_open = F.col("status_std") == "OPEN"
    nr = F.col("net_revenue")
    return facts.select(
        "order_id", bucket(ship_h, "Not shipped", False).alias("ship_bucket"),
        bucket(comp_h, "Not completed", True).alias("complete_bucket"),
        (local_date(F.col("first_shipped_at")) == local_date(F.col("created_at"))).alias("same_day"),
        (is_open & (open_h > 24)).alias("open_24h"), (is_open & (open_h > 48)).alias("open_48h"),
        F.when(nr < 200_000, "Small").when(nr < 1_000_000, "Medium").otherwise("Large").alias("size_band"),
    )


def promotion_lift(lines: DataFrame, products: DataFrame, as_of: str = "2026-01-01", days: int = 30) -> DataFrame:
    """Unit change by product type, promoted (line discount) or not, last period against the one before."""
    a = dt.date.fromisoformat(as_of[:10])
    c0, p0 = a - dt.timedelta(days=days), a - dt.timedelta(days=2 * days)
    d = F.col("order_date")
    cur, prev = (d >= F.lit(c0)) & (d < F.lit(a)), (d >= F.lit(p0)) & (d < F.lit(c0))
    pl = lines.filter(F.col("is_active") & (F.col("line_amount") > 0) & (cur | prev)).join(
        products.select("variant_id", "product_type"), "variant_id", "left")
    g = pl.groupBy(F.coalesce("product_type", F.lit("unknown")).alias("product_type"),
                   (F.coalesce(F.col("discount_amount"), F.lit(0)) > 0).alias("promoted")).agg(
        F.coalesce(F.sum(F.when(cur, F.col("quantity"))), F.lit(0)).cast("double").alias("units_current"),
        F.coalesce(F.sum(F.when(prev, F.col("quantity"))), F.lit(0)).cast("double").alias("units_previous"))
    return g.withColumn("unit_change_pct", F.when(F.col("units_previous") != 0, (F.col("units_current")
                        - F.col("units_previous")) / F.col("units_previous") * 100))


def return_facts(movements: DataFrame, facts: DataFrame) -> DataFrame:
    """Return movements dated by their issue day, with the returned order's channel and customer."""
    from storefold.operators.finance import return_order_code

    r = movements.filter(F.col("trans_type") == 3).select(
        "movement_id", "document_code", return_order_code(F.col("document_code")).alias("order_code"), "sku",
        "variant_id", "location_id", F.col("local_date").alias("return_date"),
        F.col("import_quantity").alias("quantity"), F.col("import_amount").alias("cost_value"))
    o = facts.select("order_code", "order_id", "source_id", "customer_id", "order_date")
    return r.join(o, "order_code", "left")
