"""Catalogue captures, price and stock history, and SKU analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefold.functions.joins import interval_join
from storefold.functions.money import MONEY
from storefold.functions.ranking import running_total
from storefold.functions.timez import local_date
from storefold.sources.schemas import PRODUCT_PAYLOAD

CUTOFF_HOURS = 6
OPEN_END = dt.date(9999, 12, 31)
PACK_SUFFIX = r"-X([0-9]+)$"


def _q4(col: Column) -> Column:
    return col.try_cast("decimal(38,6)").cast("decimal(18,4)")


def capture_variants(snapshots: DataFrame) -> DataFrame:
    """One row per capture row and variant, with the product fields and the raw price/stock arrays."""
    s = snapshots.dropDuplicates(["capture_run_id", "entity_id"]).select(
        "captured_at", "capture_run_id", F.from_json("payload", PRODUCT_PAYLOAD).alias("p")
    )
    return s.select(
        "captured_at", "capture_run_id",
        F.col("p.id").try_cast("bigint").alias("product_id"),
        F.col("p.name").alias("product_name"), F.col("p.brand").alias("brand"),
        F.col("p.product_type").alias("product_type"), F.col("p.tags").alias("product_tags"),
        F.explode("p.variants").alias("v"),
    ).select(
        "*", F.col("v.id").try_cast("bigint").alias("variant_id"), F.col("v.sku").alias("sku"),
    )


def _price_of(code: str) -> Column:
    return F.get(F.filter(F.col("v.variant_prices"), lambda x: x["code"] == code), 0)["value"] \
        .try_cast("decimal(38,6)").cast(MONEY)


def with_prices(cv: DataFrame) -> DataFrame:
    return cv.withColumn("retail_price", _price_of("RETAIL")).withColumn("import_price", _price_of("IMPORT"))


def _capture_rank() -> Column:
    return F.struct("captured_at", "capture_run_id")


def pack_units(sku: Column) -> Column:
    n = F.regexp_extract(sku, PACK_SUFFIX, 1)
    return F.when(n != "", n.cast("int")).otherwise(F.lit(1))


def product_dimension(cv: DataFrame, lines: DataFrame, state: DataFrame) -> DataFrame:
    """Variants of each product's latest capture, then order-only variants from their latest line."""
    latest = cv.groupBy("product_id").agg(F.max(_capture_rank()).alias("_r"))
    cat = with_prices(cv).join(latest, "product_id").filter(_capture_rank() == F.col("_r")).select(
        "variant_id", "product_id", "sku", "brand", "product_type", "retail_price", "import_price",
        "product_name", "product_tags",
    ).dropDuplicates(["variant_id"])
    seen = cv.select("variant_id").distinct()
    ol = lines.filter(F.col("variant_id").isNotNull()).join(seen, "variant_id", "left_anti") \
        .join(state.select("order_id", "modified_at"), "order_id")
    only = ol.groupBy("variant_id").agg(
        F.max_by(F.struct("sku", "product_id", "unit_price"),
                 F.struct("modified_at", "order_id", "line_id")).alias("w")
    ).select(
        "variant_id", F.col("w.product_id").alias("product_id"), F.col("w.sku").alias("sku"),
        F.lit(None).cast("string").alias("brand"), F.lit(None).cast("string").alias("product_type"),
        F.col("w.unit_price").alias("retail_price"), F.lit(None).cast(MONEY).alias("import_price"),
        F.lit(None).cast("string").alias("product_name"), F.lit(None).cast("array<string>").alias("product_tags"),
    )
    both = cat.withColumn("in_catalog", F.lit(True)).unionByName(only.withColumn("in_catalog", F.lit(False)))
    return both.withColumn("pack_units", pack_units(F.col("sku")))


PRODUCT_DIMENSION_COLUMNS = ["variant_id", "product_id", "sku", "brand", "product_type", "retail_price",
                             "import_price", "pack_units", "in_catalog"]


def price_daily(cv: DataFrame, cutoff_hours: int = CUTOFF_HOURS) -> DataFrame:
    """Daily price per variant and price list; a capture before the cutoff belongs to the previous day."""
    p = cv.select("variant_id", "captured_at", "capture_run_id", F.explode("v.variant_prices").alias("x")).select(
        "variant_id", "captured_at", "capture_run_id", F.col("x.code").alias("price_list"),
        F.col("x.value").try_cast("decimal(38,6)").cast(MONEY).alias("price"),
        local_date(F.col("captured_at"), shift_hours=cutoff_hours).alias("snapshot_date"),
    )
    return p.groupBy("variant_id", "price_list", "snapshot_date").agg(
        F.max_by(F.struct("price", "captured_at"), _capture_rank()).alias("w")
    ).select("variant_id", "price_list", "snapshot_date", "w.price", "w.captured_at")


def stock_positions(cv: DataFrame) -> DataFrame:
    return cv.select("variant_id", "sku", "captured_at", "capture_run_id", F.explode("v.inventories").alias("i")).select(
        "variant_id", "sku", "captured_at", "capture_run_id",
        F.col("i.location_id").try_cast("bigint").alias("location_id"),
        _q4(F.col("i.on_hand")).alias("on_hand"), _q4(F.col("i.available")).alias("available"),
        _q4(F.col("i.committed")).alias("committed"), F.col("i.mac").try_cast("double").alias("mac"),
    )


def stock_position_daily(cv: DataFrame, cutoff_hours: int = CUTOFF_HOURS) -> DataFrame:
    s = stock_positions(cv).withColumn("snapshot_date", local_date(F.col("captured_at"), shift_hours=cutoff_hours))
    return s.groupBy("variant_id", "location_id", "snapshot_date").agg(
        F.max_by(F.struct("on_hand", "available", "committed"), _capture_rank()).alias("w")
    ).select("variant_id", "location_id", "snapshot_date", "w.*")


def inventory_snapshot(cv: DataFrame) -> DataFrame:
    s = stock_positions(cv).withColumn("snapshot_date", local_date(F.col("captured_at")))
    w = s.groupBy("variant_id", "location_id", "snapshot_date").agg(
        F.max_by(F.struct("on_hand", "committed", "mac"), _capture_rank()).alias("w")
    ).select("variant_id", "location_id", "snapshot_date", "w.*")
    oh, cm, mac = F.col("on_hand"), F.col("committed"), F.col("mac")
    return w.select(
        "*",
        F.when(oh > 0, oh.cast("double") * mac).otherwise(F.lit(0.0)).alias("on_hand_value"),
        F.when(cm > 0, cm.cast("double") * mac).otherwise(F.lit(0.0)).alias("committed_value"),
    )


def price_intervals(cv: DataFrame) -> DataFrame:
    """SCD2 history of (retail, import) per variant; a null-safe change starts an interval."""
    obs = with_prices(cv).select("variant_id", "captured_at", "capture_run_id", "retail_price", "import_price") \
        .dropDuplicates(["variant_id", "captured_at", "capture_run_id"])
    w = Window.partitionBy("variant_id").orderBy("captured_at", "capture_run_id")
    changed = (
        ~F.lag("retail_price").over(w).eqNullSafe(F.col("retail_price"))
        | ~F.lag("import_price").over(w).eqNullSafe(F.col("import_price"))
        | F.lag("captured_at").over(w).isNull()
    )
    o = obs.withColumn("_chg", changed.cast("int")).withColumn("_iv", F.sum("_chg").over(w))
    iv = o.groupBy("variant_id", "_iv").agg(
        F.min("captured_at").alias("valid_from"), F.max("captured_at").alias("_last_seen"),
        F.min_by(F.struct("retail_price", "import_price"), "captured_at").alias("v"),
    )
    latest_run = cv.agg(F.max_by("capture_run_id", "captured_at").alias("_run"))
    in_latest = cv.join(F.broadcast(latest_run), cv["capture_run_id"] == F.col("_run")).select("variant_id") \
        .distinct().withColumn("_in_latest", F.lit(True))
    wi = Window.partitionBy("variant_id").orderBy("valid_from")
    nxt = F.lead("valid_from").over(wi)
    prev = F.lag("v.retail_price").over(wi)
    out = iv.join(in_latest, "variant_id", "left").select(
        "variant_id", "valid_from",
        F.when(nxt.isNotNull(), nxt).when(F.col("_in_latest"), F.lit(None).cast("timestamp"))
        .otherwise(F.col("_last_seen")).alias("valid_to"),
        F.col("v.retail_price").alias("retail_price"), F.col("v.import_price").alias("import_price"),
        prev.alias("prev_retail"),
    )
    return out.select(
        "*",
        F.when(F.col("prev_retail").isNotNull() & (F.col("prev_retail") != 0),
               (F.col("retail_price") - F.col("prev_retail")).cast("double") * 100
               / F.col("prev_retail").cast("double")).alias("pct_change"),
        F.col("valid_to").isNull().alias("is_current"),
    )


def price_margins(cv: DataFrame) -> DataFrame:
    p = with_prices(cv).groupBy("variant_id").agg(
        F.max_by(F.struct("retail_price", "import_price"), _capture_rank()).alias("w")).select("variant_id", "w.*")
    r, i = F.col("retail_price"), F.col("import_price")
    return p.filter((r > 0) & (i > 0)).select(
        "variant_id", "retail_price", "import_price",
        ((r - i).cast("double") / r.cast("double")).alias("implied_margin"), (r < i).alias("below_cost"),
    )


def stock_movement_facts(moves: DataFrame) -> DataFrame:
    """Canonical movements: exact copies once, content ids for id-less rows, signed quantity."""
    m = moves.dropDuplicates()
    content_id = F.md5(F.to_json(F.struct(*[F.col(c) for c in sorted(moves.columns)])))
    delta = F.col("import_quantity") - F.col("export_quantity")
    out = m.select(
        F.coalesce(F.col("entity_id"), F.concat(F.lit("h:"), content_id)).alias("movement_id"),
        "variant_id", "sku", "location_id", "trans_type", "document_code", "issued_at",
        local_date(F.col("issued_at")).alias("local_date"),
        delta.alias("delta"),
        F.when(delta > 0, "IN").when(delta < 0, "OUT").otherwise("ZERO").alias("direction"),
        F.col("export_amount").alias("cogs"), "onhand", "mac",
        "import_quantity", "import_amount", "entity_id",
    )
    return out.filter(F.col("delta") != 0)


STOCK_MOVEMENT_COLUMNS = ["movement_id", "variant_id", "sku", "location_id", "trans_type", "document_code",
                          "issued_at", "local_date", "delta", "direction", "cogs", "onhand", "mac"]


def inventory_balance(moves: DataFrame) -> DataFrame:
    """Day-close balance per variant and location as validity intervals.

    The close is the last move of the day, picked by ``max_by`` in a hash
    aggregate, so the hot SKU is reduced to one row per day before the
    per-key window.
    """
    m = moves.dropDuplicates().withColumn("local_date", local_date(F.col("issued_at")))
    rank = F.struct("issued_at", F.coalesce(F.col("entity_id").try_cast("decimal(38,0)"),
                                            F.lit(-1).cast("decimal(38,0)")).alias("e"))
    day = m.groupBy("variant_id", "location_id", "local_date").agg(
        F.max_by(F.struct("onhand", "mac"), rank).alias("w"))
    w = Window.partitionBy("variant_id", "location_id").orderBy("local_date")
    nxt = F.lead("local_date").over(w)
    return day.select(
        "variant_id", "location_id", F.col("local_date").alias("valid_from"),
        F.coalesce(F.date_sub(nxt, 1), F.lit(OPEN_END)).alias("valid_to"),
        F.col("w.onhand").alias("on_hand"), (F.col("w.onhand") * F.col("w.mac")).alias("close_value"),
        (F.col("w.onhand") < 0).alias("is_negative"),
    )


def closed_months(as_of: str, months: int = 24) -> tuple[dt.date, dt.date]:
    """[start, end) of the ``months`` closed months before ``as_of``."""
    d = dt.date.fromisoformat(as_of[:10]).replace(day=1)
    y, m = d.year, d.month - months
    while m <= 0:
        y, m = y - 1, m + 12
    return dt.date(y, m, 1), d


def paid_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("is_active") & (F.col("line_amount") > 0))


def sku_monthly(lines: DataFrame, movements: DataFrame, as_of: str = "2026-01-01", floor_rank: int = 200) -> DataFrame:
    start, end = closed_months(as_of)
    pl = paid_lines(lines).filter((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end))) \
        .withColumn("month", F.trunc("order_date", "month"))
    per = pl.groupBy("sku", "month").agg(
        F.sum("quantity").cast(MONEY).alias("units"), F.sum("line_net").cast(MONEY).alias("revenue"),
        F.count_distinct("order_id").alias("orders"), F.count_distinct("order_date").cast("int").alias("sale_days"),
        F.max("order_date").alias("last_sale_date"),
    )
    src = pl.groupBy("sku", "month", "source_id").agg(F.sum("line_net").alias("r")).groupBy("sku", "month").agg(
        F.min_by("source_id", F.struct((-F.col("r")).alias("r"), F.col("source_id").alias("s"))).alias("top_source"))
    ret = movements.filter(F.col("trans_type") == 3).groupBy(
        "sku", F.trunc("local_date", "month").alias("month")).agg(F.sum("import_quantity").alias("returned_units"))
    wm = Window.partitionBy("month")
    wr = Window.partitionBy("month").orderBy(F.desc("revenue"), F.asc("sku"))
    j = per.join(src, ["sku", "month"], "left").join(ret, ["sku", "month"], "left") \
        .withColumn("_pos", F.row_number().over(wr)) \
        .withColumn("_floor", F.max(F.when(F.col("_pos") == floor_rank, F.col("revenue"))).over(wm)) \
        .withColumn("_total", F.sum("revenue").over(wm))
    returned = F.coalesce(F.col("returned_units"), F.lit(0.0))
    return j.select(
        "sku", "month", "units", "revenue", "orders", "sale_days",
        (F.col("units").cast("double") / F.col("sale_days")).alias("daily_velocity"),
        returned.alias("returned_units"),
        F.when(F.col("units") != 0, returned / F.col("units").cast("double")).alias("return_rate"),
        F.when(F.col("_total") != 0, F.col("revenue").cast("double") / F.col("_total").cast("double"))
        .alias("revenue_share"),
        "top_source", "last_sale_date",
        ((F.datediff(F.last_day("month"), "last_sale_date") > 14)
         & F.coalesce(F.col("revenue") < F.col("_floor"), F.lit(False))).alias("is_slow"),
    )


SKU_MONTHLY_COLUMNS = ["sku", "month", "units", "revenue", "orders", "sale_days", "daily_velocity", "returned_units",
                       "return_rate", "revenue_share", "top_source", "last_sale_date", "is_slow"]


def velocity_trend(monthly: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    start, end = closed_months(as_of, 3)
    last_month = dt.date(end.year - (end.month == 1), (end.month - 2) % 12 + 1, 1)
    w = monthly.filter((F.col("month") >= F.lit(start)) & (F.col("month") < F.lit(end)))
    agg = w.groupBy("sku").agg(
        F.count(F.lit(1)).cast("int").alias("months_with_sales"),
        F.avg("daily_velocity").alias("_mean"),
        F.max(F.when(F.col("month") == F.lit(last_month), F.col("daily_velocity"))).alias("_last"),
    )
    ratio = F.when(F.col("months_with_sales") == 3, F.col("_last") / F.col("_mean"))
    return agg.select(
        "sku", "months_with_sales", ratio.alias("ratio"),
        F.when(ratio > 1.15, "ACCELERATING").when(ratio < 0.85, "DECELERATING")
        .when(ratio.isNotNull(), "STABLE").alias("trend"),
    )


def discount_dependency(lines: DataFrame) -> DataFrame:
    agg = lines.filter("is_active").groupBy("sku").agg(
        F.sum("discount_amount").cast(MONEY).alias("discount"), F.sum("line_net").cast(MONEY).alias("net"))
    den = F.col("net") + F.col("discount")
    dep = F.when(den != 0, F.col("discount").cast("double") / den.cast("double"))
    return agg.select("sku", "discount", "net", dep.alias("dependency"),
                      F.when(dep > 0.4, "HEAVY").when(dep > 0.1, "LIGHT").when(dep.isNotNull(), "NONE").alias("band"))


def gift_profile(lines: DataFrame) -> DataFrame:
    a = lines.filter("is_active")
    per_order = a.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    j = a.join(per_order, "order_id")
    multi = F.col("_n") >= 2
    agg = j.groupBy("sku").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("is_gift"), 1)).alias("gift_lines"),
        F.count(F.when(multi, 1)).alias("multi_lines"),
        F.count(F.when(multi & F.col("is_gift"), 1)).alias("multi_gift_lines"),
    )
    return agg.select("sku", "lines", "gift_lines", (F.col("gift_lines") / F.col("lines")).alias("gift_rate"),
                      "multi_lines", "multi_gift_lines",
                      F.when(F.col("multi_lines") > 0, F.col("multi_gift_lines") / F.col("multi_lines"))
                      .alias("multi_gift_rate"))


def abc_classes(monthly: DataFrame) -> DataFrame:
    rev = monthly.groupBy("sku").agg(F.sum("revenue").cast(MONEY).alias("revenue")).filter(F.col("revenue") > 0)
    r = running_total(rev, "revenue", [F.asc("sku")]).withColumn(
        "cum_share", F.col("_running").cast("double") / F.col("_total").cast("double"))
    return r.select("sku", "revenue", "cum_share",
                    F.when(F.col("cum_share") <= 0.80, "A").when(F.col("cum_share") <= 0.95, "B").otherwise("C")
                    .alias("abc_class"))


def sku_aliases(products: DataFrame, ledger_sales: DataFrame, manual: DataFrame | None = None) -> DataFrame:
    cat = products.filter("in_catalog").select("sku").distinct()
    base = F.regexp_replace(F.col("sku"), PACK_SUFFIX, "")
    packs = cat.filter(F.col("sku").rlike(PACK_SUFFIX)).select(
        F.col("sku").alias("pack_sku"), base.alias("base_sku"),
        F.regexp_extract("sku", PACK_SUFFIX, 1).cast("int").alias("units_per_pack"),
        F.lit("pack_size").alias("source"), F.lit(2).alias("_prio"),
    ).join(cat.withColumnRenamed("sku", "base_sku"), "base_sku", "left_semi")
    if manual is not None:
        packs = manual.select("pack_sku", "base_sku", F.col("units_per_pack").cast("int"),
                              F.lit("manual").alias("source"), F.lit(1).alias("_prio")).unionByName(packs)
    one = packs.groupBy("pack_sku").agg(F.min_by(F.struct("base_sku", "units_per_pack", "source"), "_prio").alias("w"))
    codes = ledger_sales.select(F.upper(F.trim("product_code")).alias("_code")).filter(F.col("_code").isNotNull()) \
        .distinct()
    r = one.select("pack_sku", "w.*")
    return r.join(codes, F.upper(F.col("base_sku")) == F.col("_code"), "left").select(
        "pack_sku", "base_sku", "units_per_pack", "source", F.col("_code").isNotNull().alias("ledger_confirmed"))


def inventory_health(cv: DataFrame, products: DataFrame, lines: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    latest = cv.groupBy("variant_id").agg(F.max(_capture_rank()).alias("_r"))
    lc = cv.join(latest, "variant_id").filter(_capture_rank() == F.col("_r"))
    stock = lc.groupBy("variant_id").agg(
        F.first(F.aggregate(F.coalesce(F.col("v.inventories"), F.array()), F.lit(0.0),
                            lambda acc, x: acc + F.coalesce(x["on_hand"].try_cast("double"), F.lit(0.0)))).alias("on_hand"),
        F.first(F.get(F.col("v.inventories"), 0)["mac"].try_cast("double")).alias("mac"),
    )
    start, end = closed_months(as_of)
    a = dt.date.fromisoformat(as_of[:10])
    pl = paid_lines(lines).filter(F.col("order_date") < F.lit(a))
    last_sale = pl.groupBy("variant_id").agg(F.max("order_date").alias("_last"))
    win = pl.filter((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end))).withColumn("m", F.trunc("order_date", "month"))
    monthly = win.groupBy("variant_id", "m").agg(F.sum("quantity").alias("u"), F.count_distinct("order_date").alias("d"))
    latest_m = monthly.groupBy("variant_id").agg(F.max_by(F.struct("u", "d"), "m").alias("w"))
    vel = latest_m.select("variant_id", (F.col("w.u").cast("double") / F.col("w.d")).alias("daily_velocity"),
                          F.lit(True).alias("_sold24"))
    cat = products.filter("in_catalog").select("variant_id", "sku")
    j = cat.join(stock, "variant_id", "left").join(vel, "variant_id", "left").join(last_sale, "variant_id", "left")
    oh, v = F.col("on_hand"), F.col("daily_velocity")
    dos = F.when((oh > 0) & (v > 0), F.round(oh / v, 1))
    idle = F.datediff(F.lit(a), F.col("_last"))
    never = F.col("_sold24").isNull()
    slow = never | F.coalesce(idle > 30, F.lit(False)) | F.coalesce(dos > 90, F.lit(False))
    dead = never | F.coalesce(idle > 90, F.lit(False))
    return j.select(
        "variant_id", "sku", "on_hand", "daily_velocity", dos.alias("days_of_supply"), idle.alias("idle_days"),
        slow.alias("is_slow"), dead.alias("is_dead"),
        F.when(slow & (oh > 0), oh * F.col("mac")).otherwise(F.lit(0.0)).alias("value_at_risk"),
    )


def supply_depletion(lines: DataFrame, aliases: DataFrame, days_per_unit: int = 30, buffer: float = 1.0) -> DataFrame:
    """Stacked supply per customer, base SKU and stream, without recursion.

    With C the running sum of daily supply s, D[n] = max(p[n], D[n-1]) + s[n]
    equals C[n] + max over k <= n of (p[k] - C[k-1]).
    """
    l = lines.filter(F.col("is_active") & F.col("customer_id").isNotNull())
    al = aliases.select(F.col("pack_sku").alias("sku"), "base_sku", "units_per_pack")
    j = l.join(al, "sku", "left").select(
        "customer_id", F.coalesce("base_sku", "sku").alias("sku"),
        F.when(F.col("line_amount") > 0, "purchased").otherwise("gift").alias("stream"),
        (F.col("quantity") * F.coalesce(F.col("units_per_pack"), F.lit(1))).alias("units"),
        "line_net", "order_date",
    )
    day = j.groupBy("customer_id", "sku", "stream", "order_date").agg(
        F.sum("units").alias("units"), F.sum("line_net").alias("net"))
    s = F.round((F.col("units") * F.lit(days_per_unit) * F.lit(buffer)).cast("decimal(38,6)"), 0).cast("bigint")
    w = Window.partitionBy("customer_id", "sku", "stream").orderBy("order_date")
    d = day.withColumn("_supply", s).withColumn("_cum", F.sum("_supply").over(w)).withColumn(
        "_slack", F.unix_date("order_date").cast("bigint") - (F.col("_cum") - F.col("_supply")))
    g = d.groupBy("customer_id", "sku", "stream").agg(
        F.count(F.lit(1)).cast("int").alias("purchase_days"),
        F.max("order_date").alias("last_purchase_date"),
        (F.max("_slack") + F.sum("_supply")).alias("_dep"),
        F.max_by(F.struct("net", "units"), "order_date").alias("_last"),
    )
    return g.select(
        "customer_id", "sku", "stream", "purchase_days", "last_purchase_date",
        F.date_from_unix_date(F.col("_dep").cast("int")).alias("depletion_date"),
        F.when(F.col("_last.units") != 0, F.col("_last.net").cast("double") / F.col("_last.units").cast("double"))
        .alias("last_unit_net"),
    )


def price_as_of_lines(lines: DataFrame, cv: DataFrame) -> DataFrame:
    """Value each line at the RETAIL price of the latest capture on or before its order date."""
    caps = with_prices(cv).select("variant_id", "captured_at", "retail_price",
                                  local_date(F.col("captured_at")).alias("cap_date"))
    per_day = caps.groupBy("variant_id", "cap_date").agg(F.max_by("retail_price", "captured_at").alias("price"))
    w = Window.partitionBy("variant_id").orderBy("cap_date")
    iv = per_day.withColumn("valid_to", F.lead("cap_date").over(w)).withColumnRenamed("cap_date", "valid_from")
    l = lines.select("order_id", "line_id", "variant_id", "quantity", "order_date")
    j = interval_join(l, iv, ["variant_id"], "order_date", "valid_from", "valid_to")
    return j.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("int").alias("lines"),
        F.count(F.when(F.col("price").isNull(), 1)).cast("int").alias("unpriced_lines"),
        F.coalesce(F.sum(F.col("quantity") * F.col("price")), F.lit(0)).cast(MONEY).alias("list_value"),
    ).withColumn("fully_priced", F.col("unpriced_lines") == 0)
