"""Sales facts built from the current order state: orders, lines, payments, shipments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefold.functions.money import half_up_ratio, MONEY, round_half_up, to_money
from storefold.functions.timez import hours_crossed, local_date, local_hour, local_minute_of_day

ACTIVE_EXCLUDED = ("CANCELLED", "DRAFT")


def _map(col: Column, mapping: dict[str, str], default: str) -> Column:
    out = F.lit(default)
    for src, dst in reversed(list(mapping.items())):
        out = F.when(col == src, F.lit(dst)).otherwise(out)
    return out


# Source status -> canonical status.
ORDER_STATUS = {"cancelled": "CANCELLED", "completed": "COMPLETED", "archived": "ARCHIVED", "draft": "DRAFT"}
PAYMENT_STATUS = {"paid": "PAID", "partial": "PARTIALLY_PAID", "refunded": "REFUNDED", "pending": "PENDING"}


def fulfillment_ladder(status: Column, fulfillment: Column, payment: Column, packed: Column, received: Column) -> Column:
    """Canonical fulfilment state, first match down the ladder."""
    paid = payment == "paid"
    is_packed = packed == "packed"
    return (
        F.when(status == "cancelled", "CANCELLED")
        .when(fulfillment == "restocked", "RETURNED")
        .when(fulfillment == "partial", "PARTIALLY_FULFILLED")
        .when(paid & is_packed & (received == "received"), "COMPLETED")
        .when(paid & is_packed, "SHIPPED_PAID")
        .when(is_packed, "SHIPPED_COD")
        .when(paid, "PAID_PROCESSING")
        .otherwise("IN_PROGRESS")
    )


def date_key(ts: Column) -> Column:
    d = local_date(ts)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def time_key(ts: Column) -> Column:
    m = local_minute_of_day(ts)
    return (F.floor(m / 60) * 100 + m % 60).cast("int")


def order_facts(state: DataFrame) -> DataFrame:
    """One row per current order: canonical statuses, local keys and revenue measures."""
    p = F.col("p")
    status_std = _map(F.col("status"), ORDER_STATUS, "OPEN")
    prepaid = F.aggregate(
        F.coalesce(p["prepayments"], F.array()),
        F.lit(0).cast("decimal(38,2)"),
        lambda acc, x: acc + F.coalesce(to_money(x["amount"]), F.lit(0).cast(MONEY)),
    )
    shipped = F.array_min(
        F.transform(F.coalesce(p["fulfillments"], F.array()), lambda f: f["shipped_on"].try_cast("timestamp"))
    )
    completed = p["completed_on"].try_cast("timestamp")
    return state.select(
        "order_id",
        "order_code",
        "customer_id",
        "source_id",
        "location_id",
        p["assignee_id"].try_cast("bigint").alias("assignee_id"),
        status_std.alias("status_std"),
        _map(F.col("payment_status"), PAYMENT_STATUS, "UNPAID").alias("payment_std"),
        fulfillment_ladder(
            F.col("status"), F.col("fulfillment_status"), F.col("payment_status"),
            p["packed_status"], p["received_status"],
        ).alias("fulfillment_std"),
        (~status_std.isin(*ACTIVE_EXCLUDED)).alias("is_active"),
        date_key(F.col("created_at")).alias("date_key"),
        time_key(F.col("created_at")).alias("time_key"),
        (F.col("total") + F.col("total_discount")).cast(MONEY).alias("gross_revenue"),
        F.col("total_discount").alias("discount_amount"),
        (F.col("total") - F.col("total_tax")).cast(MONEY).alias("net_revenue"),
        F.col("total_tax").alias("vat_amount"),
        F.coalesce(prepaid, F.lit(0)).cast(MONEY).alias("collected"),
        shipped.alias("first_shipped_at"),
        hours_crossed(F.col("created_at"), completed).alias("hours_to_complete"),
        "created_at",
        "modified_at",
        completed.alias("completed_at"),
        "total",
        p["reference_number"].alias("reference_number"),
        local_date(F.col("created_at")).alias("order_date"),
    )


ORDER_FACT_COLUMNS = [
    "order_id", "customer_id", "source_id", "status_std", "payment_std", "fulfillment_std", "is_active",
    "date_key", "time_key", "gross_revenue", "discount_amount", "net_revenue", "vat_amount", "collected",
    "first_shipped_at", "hours_to_complete",
]


def order_lines(state: DataFrame) -> DataFrame:
    """Line items of the winning order versions with gift flag, discount rate and net share.

    What lines need of their order is carried through the explode, so no join follows.
    """
    status_std = _map(F.col("status"), ORDER_STATUS, "OPEN")
    of_order = ["is_active", "customer_id", "source_id", "order_date", "created_at", "status_std"]
    lines = state.select(
        "order_id", "total", "total_tax", "customer_id", "source_id", "created_at",
        status_std.alias("status_std"), (~status_std.isin(*ACTIVE_EXCLUDED)).alias("is_active"),
        local_date(F.col("created_at")).alias("order_date"), F.explode(F.col("p.order_line_items")).alias("li"),
    )
    qty = to_money(F.col("li.quantity"))
    price = to_money(F.col("li.price"))
    amount = to_money(F.col("li.line_amount"))
    disc = to_money(F.col("li.discount_amount"))
    tax = F.coalesce(F.col("total_tax"), F.lit(0))
    ratio_num = F.when(F.col("total") == 0, F.lit(1)).otherwise(F.col("total") - tax)
    ratio_den = F.when(F.col("total") == 0, F.lit(1)).otherwise(F.col("total"))
    rate = F.when(
        (disc > 0) & (price > 0) & (qty > 0),
        half_up_ratio(disc, price * qty, 4).cast("decimal(10,4)"),
    )
    return lines.select(
        "order_id",
        F.col("li.id").try_cast("bigint").alias("line_id"),
        F.col("li.variant_id").try_cast("bigint").alias("variant_id"),
        F.col("li.product_id").try_cast("bigint").alias("product_id"),
        F.col("li.sku").alias("sku"),
        qty.alias("quantity"),
        price.alias("unit_price"),
        amount.alias("line_amount"),
        disc.alias("discount_amount"),
        (amount == 0).alias("is_gift"),
        rate.alias("discount_rate"),
        round_half_up(
            amount.cast("decimal(38,10)") * ratio_num.cast("decimal(38,10)") / ratio_den.cast("decimal(38,10)"),
            2, MONEY,
        ).alias("line_net"),
        *of_order,
    )


ORDER_LINE_COLUMNS = [
    "order_id", "line_id", "variant_id", "sku", "quantity", "unit_price", "line_amount", "discount_amount",
    "is_gift", "discount_rate", "line_net", "is_active",
]


def order_payments(state: DataFrame) -> DataFrame:
    pay = state.select("order_id", F.explode(F.col("p.prepayments")).alias("x"))
    paid_at = F.col("x.paid_on").try_cast("timestamp")
    return pay.select(
        F.col("x.id").try_cast("bigint").alias("payment_id"),
        "order_id",
        to_money(F.col("x.amount")).alias("amount"),
        F.lower(F.trim(F.col("x.payment_method"))).alias("payment_method"),
        paid_at.alias("paid_at"),
        local_date(paid_at).alias("paid_date"),
    )


# Shipment status -> canonical status.
SHIPMENT_STATUS = {"received": "DELIVERED", "fulfilled": "SHIPPING", "packed": "PACKED", "cancelled": "CANCELLED",
                   "error": "FAILED"}


def order_fulfillments(valid_log: DataFrame) -> DataFrame:
    """Each shipment as the order version with the latest ``modified_on`` shows it."""
    from storefold.operators.cdc import load_number
    from storefold.sources.schemas import FULFILLMENT

    parsed = valid_log.select(
        F.col("_id").alias("order_id"),
        "load_id",
        F.get_json_object("payload", "$.modified_on").try_cast("timestamp").alias("version"),
        F.from_json("payload", f"struct<fulfillments: array<{FULFILLMENT}>>").alias("j"),
    ).select("order_id", "load_id", "version", F.explode("j.fulfillments").alias("f"))
    ranked = parsed.select(
        F.col("f.id").try_cast("bigint").alias("fulfillment_id"),
        "order_id",
        "f",
        F.struct("version", load_number(F.col("load_id")).alias("l")).alias("_r"),
    ).filter(F.col("fulfillment_id").isNotNull())
    won = ranked.groupBy("fulfillment_id").agg(F.max_by(F.struct("order_id", "f"), "_r").alias("w"))
    status = F.col("w.f.status")
    shipped = F.col("w.f.shipped_on").try_cast("timestamp")
    delivered = F.when(status == "received", F.col("w.f.modified_on").try_cast("timestamp"))
    return won.select(
        "fulfillment_id",
        F.col("w.order_id").alias("order_id"),
        F.col("w.f.carrier").alias("carrier"),
        _map(status, SHIPMENT_STATUS, "PENDING").alias("status_std"),
        shipped.alias("shipped_at"),
        delivered.alias("delivered_at"),
        F.datediff(local_date(delivered), local_date(shipped)).alias("days_to_deliver"),
        to_money(F.col("w.f.cod_amount")).alias("cod_amount"),
    )


def discount_type(reason: Column, rate: Column) -> Column:
    """Discount family from the reason text (case-insensitive), else from the 0-100 rate."""
    r = F.lower(reason)
    t = F.trim(r)
    return (
        F.when(r.startswith("voucher seller:"), "voucher_promotional")
        .when(reason == "Bundle Deal", "bundle")
        .when(r.contains("sampling") | r.contains("mẫu") | r.contains("tặng"), "sampling_gift")
        .when(r.contains("đại lý") | r.contains("hợp đồng") | r.contains("nhà thuốc"), "wholesale_explicit")
        .when(r.contains("mỹ") | (t == "us") | r.contains(" us"), "overseas")
        .when(r.contains("ctkm") | r.contains("father") | r.contains("mascot"), "campaign")
        .when(r.contains("nhân viên") | r.contains("ctv") | r.contains("hoa hồng"), "employee_internal")
        .when(rate < 20, "negotiated_micro")
        .when(rate < 40, "negotiated_standard")
        .otherwise("negotiated_deep")
    )


def discount_items(state: DataFrame) -> DataFrame:
    """Order-level discount items with amount > 0, typed by reason and rate."""
    items = state.select("order_id", "order_code", F.explode(F.col("p.discount_items")).alias("d"))
    amount = to_money(F.col("d.amount"))
    rate = F.col("d.rate").try_cast("double")
    reason = F.col("d.reason")
    blank = F.coalesce(F.trim(reason), F.lit("")) == ""
    return items.select(
        "order_id", "order_code", F.col("d.source").alias("source"), rate.alias("rate"),
        F.col("d.value").try_cast("double").alias("value"), amount.alias("amount"), reason.alias("reason"),
        discount_type(F.coalesce(reason, F.lit("")), rate).alias("discount_type"),
    ).filter((F.col("amount") > 0) & ~(blank & F.col("rate").eqNullSafe(100.0)))


def order_discount_summary(items: DataFrame) -> DataFrame:
    """Per order: item count, max rate, total, and the type of the largest item.

    ``min_by`` over (-amount, type) picks the largest amount and, on a tie,
    the alphabetically first type, in one hash aggregate.
    """
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("int").alias("items"),
        F.max("rate").alias("max_rate"),
        F.sum("amount").cast(MONEY).alias("discount_total"),
        F.min_by("discount_type", F.struct((-F.col("amount")).alias("a"), F.col("discount_type").alias("t")))
        .alias("primary_type"),
    )


def tag_overrides(state: DataFrame, mapping: dict[str, int]) -> DataFrame:
    """Channel source id per order: the smallest mapped source id among its tags, else its own."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k.strip().lower()), F.lit(v))])
    mapped = F.array_min(
        F.filter(
            F.transform(F.coalesce(F.col("p.tags"), F.array()), lambda t: m[F.lower(F.trim(t))]),
            lambda x: x.isNotNull(),
        )
    )
    return state.select(
        "order_id", "source_id",
        F.coalesce(mapped.cast("bigint"), F.col("source_id")).alias("channel_source_id"),
        mapped.isNotNull().alias("overridden"),
    )


def categorize_tags(state: DataFrame, patterns: list[tuple[int, str, str, str]]) -> DataFrame:
    """Normalised order tags with the category of the lowest-priority matching pattern."""
    tags = (
        state.select("order_id", F.explode(F.col("p.tags")).alias("t"))
        .select("order_id", F.lower(F.trim("t")).alias("tag"))
        .filter(F.col("tag") != "")
        .dropDuplicates(["order_id", "tag"])
    )
    cat = F.lit(None).cast("string")
    for prio, kind, pat, category in sorted(patterns, reverse=True):
        if kind == "exact":
            cond = F.col("tag") == pat
        elif kind == "prefix":
            cond = F.col("tag").startswith(pat)
        else:
            cond = F.col("tag").contains(pat)
        cat = F.when(cond, F.lit(category)).otherwise(cat)
    per_tag = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("orders"))
    return per_tag.select("tag", F.coalesce(cat, F.lit("UNCATEGORISED")).alias("category"), "orders")
