"""QR campaigns from scan to sale: opt-ins, the parties they belong to, vouchers and redemptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefold.functions.text import phone_norm

# What is known of a contact, from worst to best; a party keeps the best it ever had.
CONTACT_QUALITY = ["masked", "follower", "unverified", "verified"]


def _code(column: str) -> Column:
    """An offer code as it is compared: trimmed, in capitals, null when blank."""
    text = F.upper(F.trim(column))
    return F.when(text != "", text)


def optins(offers: DataFrame) -> DataFrame:
    """The first opt-in per campaign, card and phone; scanning a card again adds nothing."""
    rows = offers.filter("event_type = 'optin' AND campaign_id IS NOT NULL").select(
        "campaign_id", "ref_code", phone_norm(F.col("phone")).alias("phone_norm"), F.col("phone").contains("*").alias("is_masked"),
        F.col("buyer_customer_id").try_cast("bigint").alias("buyer_customer_id"), "chat_uid",
        F.coalesce("is_gift", F.lit(False)).alias("is_gift"), _code("offer_code").alias("offer_code"), "event_at")
    order = F.struct("event_at", *[F.col(c) for c in rows.columns if c != "event_at"])
    first = rows.groupBy("campaign_id", "ref_code", "phone_norm").agg(F.min(order).alias("r"))
    return first.select("r.*")


def resolve_optins(scans: DataFrame, members: DataFrame) -> DataFrame:
    """Opt-ins with the party they belong to.

    ``members``: customer_id, party_id, phone_norm. A phone belongs to the party that has it; an unknown one to the
    party of the first buyer who scanned with it for themselves. Without a phone, a chat contact stands for the
    buyer. ``decision`` tells what to review: the phone and the buyer point to different parties, or to none.
    """
    buyers = members.select(F.col("customer_id").alias("buyer_customer_id"), F.col("party_id").alias("buyer_party"))
    scans = scans.join(buyers, "buyer_customer_id", "left")
    known = members.filter("phone_norm IS NOT NULL").groupBy("phone_norm").agg(F.min("party_id").alias("known_party"))
    claims = scans.filter("phone_norm IS NOT NULL AND buyer_party IS NOT NULL AND NOT is_gift").groupBy("phone_norm").agg(
        F.min(F.struct("event_at", "ref_code", "buyer_party")).alias("claim"))
    j = scans.join(known, "phone_norm", "left").join(claims, "phone_norm", "left")
    by_phone = F.coalesce("known_party", "claim.buyer_party")
    party = F.when(F.col("phone_norm").isNotNull(), by_phone).when(F.col("chat_uid").isNotNull(), F.col("buyer_party"))
    rank = (F.when(F.col("known_party").isNotNull(), 3).when(F.col("phone_norm").isNotNull(), 2)
            .when(F.col("chat_uid").isNotNull(), 1).otherwise(0))
    decision = F.when(party.isNull(), "unknown").when(party != F.col("buyer_party"), "differs").otherwise("linked")
    found = j.select(*[c for c in scans.columns if c != "is_masked"], party.alias("party_id"), decision.alias("decision"),
                     rank.alias("_rank"))
    best = found.filter("party_id IS NOT NULL").groupBy("party_id").agg(F.max("_rank").alias("_best"))
    names = F.array(*[F.lit(q) for q in CONTACT_QUALITY])
    return found.join(best, "party_id", "left").withColumn(
        "contact_quality", F.get(names, F.coalesce("_best", "_rank"))).drop("_rank", "_best")


def vouchers(resolved: DataFrame) -> DataFrame:
    """One voucher per campaign, party and code, issued at their first opt-in."""
    return resolved.filter("party_id IS NOT NULL AND offer_code IS NOT NULL").groupBy(
        "campaign_id", "party_id", "offer_code").agg(F.min("event_at").alias("issued_at"))


def redeem(issued: DataFrame, offers: DataFrame, facts: DataFrame, members: DataFrame, pnl: DataFrame) -> DataFrame:
    """Each voucher with the party's first active order that has its code, from the issue on."""
    coupons = offers.filter("event_type = 'coupon'").select(
        F.col("ref_code").alias("order_code"), _code("offer_code").alias("offer_code")).distinct()
    orders = facts.filter("is_active").select("order_code", "order_id", "customer_id", "created_at", "net_revenue")
    used = coupons.join(orders, "order_code").join(members.select("customer_id", "party_id"), "customer_id").select(
        "party_id", "offer_code", "order_id", "created_at", "net_revenue")
    hits = issued.join(used, ["party_id", "offer_code"]).filter("created_at >= issued_at")
    first = first_orders(hits)
    out = issued.join(first, ["campaign_id", "party_id", "offer_code"], "left").join(
        pnl.select("order_id", "channel_profit"), "order_id", "left")
    return out.select("campaign_id", "party_id", "offer_code", "issued_at", "order_id",
                      F.col("net_revenue").alias("revenue"), F.col("channel_profit").alias("margin"))


def first_orders(hits: DataFrame) -> DataFrame:
    """The earliest order per voucher; ties go to the smaller order id."""
    return hits.groupBy("campaign_id", "party_id", "offer_code").agg(
        F.min(F.struct("created_at", "order_id", "net_revenue")).alias("o")).select(
        "campaign_id", "party_id", "offer_code", "o.order_id", "o.net_revenue")


def campaign_results(resolved: DataFrame, redeemed: DataFrame) -> DataFrame:
    """Opt-ins, vouchers, redemptions, revenue and margin per campaign."""
    scans = resolved.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("optins"), F.count("party_id").alias("resolved"))
    sales = redeemed.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("vouchers"), F.count("order_id").alias("redeemed"),
        F.sum("revenue").alias("revenue"), F.sum("margin").alias("margin"))
    return scans.join(sales, "campaign_id", "left").select(
        "campaign_id", "optins", "resolved", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("vouchers", "redeemed")],
        F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"), F.coalesce("margin", F.lit(0.0)).alias("margin"))
