"""Activation, identity and attribution as set-based Spark jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefold.functions.components import connected_components
from storefold.functions.timez import local_date

FAR_FUTURE = dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)


# -- identity ---------------------------------------------------------------------------------

def resolve_identities(customers: DataFrame) -> DataFrame:
    """Parties: customers linked transitively by a shared phone or e-mail, however long the chain.

    Customers and identifiers are the nodes of one graph, so a phone shared by
    many customers costs one edge for each. The earliest created customer of a
    connected component survives; ties go to the smaller id.
    """
    c = customers.select(
        "customer_id", F.concat(F.lit("c:"), F.col("customer_id").cast("string")).alias("node"),
        F.struct(F.coalesce("created_at", F.lit(FAR_FUTURE)).alias("t"), F.col("customer_id").alias("id")).alias("label"),
        F.array_compact(F.array(F.concat(F.lit("p:"), F.col("phone_norm")),
                                F.concat(F.lit("e:"), F.col("email_norm")))).alias("idents"))
    parts = connected_components(c.select(F.col("node").alias("a"), F.explode("idents").alias("b")))
    placed = c.join(parts, "node", "left").select(
        "customer_id", "label", F.coalesce("component", "node").alias("component"))
    parties = placed.groupBy("component").agg(F.min("label").alias("label"),
                                              F.count(F.lit(1)).cast("int").alias("party_size"))
    return placed.select("customer_id", "component").join(parties, "component").select(
        "customer_id", F.col("label.id").alias("party_id"), "party_size")


def merges(identities: DataFrame) -> DataFrame:
    """Every merge as (survivor, merged customer)."""
    return identities.filter(F.col("customer_id") != F.col("party_id")).select(
        F.col("party_id").alias("survivor_id"), F.col("customer_id").alias("merged_id"))


# -- targeting --------------------------------------------------------------------------------

def rule_pass(col: Column, op: str, value) -> Column:
    """A targeting rule: NULL fails every rule except not_in, which passes."""
    if op == "not_in":
        vals = [str(v).strip().lower() for v in value]
        return F.coalesce(~F.lower(F.trim(col.cast("string"))).isin(*vals), F.lit(True))
    if op == "in":
        vals = [str(v).strip().lower() for v in value]
        res = F.lower(F.trim(col.cast("string"))).isin(*vals)
    elif op == "eq":
        res = F.lower(F.trim(col.cast("string"))) == str(value).strip().lower()
    elif op == "range":
        lo, hi = value
        res = (col >= lo) & (col <= hi)
    elif op == "gte":
        res = col >= value
    elif op == "lte":
        res = col <= value
    else:
        raise ValueError(f"unknown targeting operator {op}")
    return F.coalesce(res, F.lit(False))


def route_campaigns(context: DataFrame, campaigns: list[dict]) -> DataFrame:
    """Each customer's lowest-priority matching campaign and the number of campaigns matched."""
    ordered = sorted(campaigns, key=lambda c: (c["priority"], c["name"]))
    hits = []
    for c in ordered:
        ok = F.lit(True)
        for field, op, value in c["rules"]:
            ok = ok & rule_pass(F.col(field), op, value)
        hits.append(F.when(ok, F.lit(c["name"])))
    arr = F.array_compact(F.array(*hits))
    return context.select("customer_id", arr.alias("matched")).filter(F.size("matched") > 0).select(
        "customer_id", F.get("matched", 0).alias("campaign"), F.size("matched").cast("int").alias("matches"),
        "matched")


def audience_overlap(routed: DataFrame) -> DataFrame:
    """Shared audience for every pair of campaigns (pairs within each customer's short match list)."""
    pairs = F.flatten(F.transform(F.col("matched"), lambda a: F.transform(
        F.filter(F.col("matched"), lambda b: a < b), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    return routed.select(F.explode(pairs).alias("p")).groupBy(
        F.col("p.a").alias("campaign_a"), F.col("p.b").alias("campaign_b")).agg(F.count(F.lit(1)).alias("shared"))


def campaign_conversions(targets: DataFrame, facts: DataFrame, start: dt.date) -> DataFrame:
    o = facts.filter(F.col("is_active") & (F.col("order_date") >= F.lit(start)))
    first = o.groupBy("customer_id").agg(F.min_by("net_revenue", F.struct("order_date", "order_id")).alias("rev"))
    j = targets.join(first, "customer_id", "left")
    g = j.groupBy("campaign").agg(F.count(F.lit(1)).alias("targets"), F.count("rev").alias("converted"),
                                  F.coalesce(F.sum("rev"), F.lit(0)).cast("decimal(18,2)").alias("revenue"))
    return g.select("campaign", "targets", "converted", (F.col("converted") / F.col("targets"))
                    .alias("conversion_rate"), "revenue")


# -- CRM -----------------------------------------------------------------------------------------

def party_customer(activities: DataFrame) -> DataFrame:
    """Each party's customer: the non-null customer id most frequent in its activities (ties: smaller id)."""
    a = activities.dropDuplicates(["activity_id"]).filter(F.col("customer_id").isNotNull()).select(
        "party_id", F.col("customer_id").try_cast("bigint").alias("customer_id"))
    n = a.groupBy("party_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return n.groupBy("party_id").agg(F.min_by("customer_id", F.struct((-F.col("n")).alias("n"),
                                                                      F.col("customer_id").alias("c")))
                                     .alias("customer_id"))


def group_tags(activities: DataFrame, customers: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """``(party_id, tag)``: the tag that each party's customer group maps to, both without regard to case and outer spaces."""
    m = F.create_map(*[F.lit(x.strip().lower()) for pair in mapping.items() for x in pair])
    pc = party_customer(activities).join(customers.select("customer_id", "group_name"), "customer_id")
    return pc.select("party_id", m[F.lower(F.trim("group_name"))].alias("tag")).filter(F.col("tag").isNotNull())


def user_tags(activities: DataFrame) -> DataFrame:
    """``(party_id, tag)``: tags that users have set."""
    return activities.filter(F.col("activity_type") == "tag").select("party_id", F.lower(F.trim("tag_name")).alias("tag")).distinct()


def sync_group_tags(activities: DataFrame, customers: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Sync tags to add: the party's group tag, unless a user already set that tag."""
    want = group_tags(activities, customers, mapping)
    return want.join(user_tags(activities), ["party_id", "tag"], "left_anti").select("party_id", "tag", F.lit("add").alias("action"))


def mirror_tags(wanted: DataFrame, owned: DataFrame, by_users: DataFrame, spare: int = 5) -> DataFrame:
    """``(party_id, tag, action)`` that make the synced tags equal to the wanted ones; all inputs are ``(party_id, tag)``.

    ``owned`` are the tags that earlier runs have added. Wanted tags are added unless the party has them from
    either side, and owned tags are removed once they are not wanted any more. Users' tags are
    neither added, removed nor taken over. If nothing at all is wanted while more than ``spare`` tags are
    owned, the source has probably failed and nothing is removed.
    """
    key = ["party_id", "tag"]
    added = wanted.join(owned.union(by_users), key, "left_anti").distinct()
    gone = owned.join(wanted.union(by_users), key, "left_anti")
    if wanted.isEmpty() and len(owned.take(spare + 1)) > spare:
        gone = gone.limit(0)
    return added.withColumn("action", F.lit("add")).unionByName(gone.withColumn("action", F.lit("remove")))


def owned_tags(owned: DataFrame, actions: DataFrame) -> DataFrame:
    """The tags that the sync owns after ``actions``."""
    left = owned.join(actions.filter("action = 'remove'"), ["party_id", "tag"], "left_anti")
    return left.unionByName(actions.filter("action = 'add'").select("party_id", "tag"))


REACHED = ("answered", "callback_requested", "rejected", "replied", "seen", "met")


def staff_weekly(activities: DataFrame, tasks_current: DataFrame, reached: tuple[str, ...] = REACHED) -> DataFrame:
    a = activities.dropDuplicates().select(
        F.lower(F.trim("staff_email")).alias("staff"), F.date_trunc("week", local_date(F.col("occurred_at")))
        .cast("date").alias("week"), "activity_type", "outcome", "duration_s", "party_id", "tag_name", "occurred_at")
    is_call = F.col("activity_type") == "call"
    conv = (is_call & (F.col("outcome") == "answered") & (F.col("duration_s") >= 60)) | (F.col("activity_type") == "note")
    act = a.groupBy("staff", "week").agg(
        F.count(F.lit(1)).alias("activities"), F.count(F.when(is_call, 1)).alias("calls"),
        F.count(F.when(F.col("activity_type") == "chat", 1)).alias("chats"),
        F.count(F.when(F.col("outcome").isin(*reached), 1)).alias("reached"),
        F.count(F.when(conv, 1)).alias("conversations"))
    tags = a.filter(F.col("activity_type") == "tag").withColumn("tag", F.lower(F.trim("tag_name")))
    first = tags.groupBy("party_id", "tag").agg(
        F.min_by(F.struct("staff", "week"), F.struct("occurred_at", "staff")).alias("f"))
    ft = first.groupBy(F.col("f.staff").alias("staff"), F.col("f.week").alias("week")).agg(
        F.count(F.lit(1)).alias("first_tags"))
    done = tasks_current.filter((F.col("status") == "done") & F.col("completed_at").isNotNull()).groupBy(
        F.col("assignee").alias("staff"),
        F.date_trunc("week", local_date(F.col("completed_at"))).cast("date").alias("week")).agg(
        F.count(F.lit(1)).alias("tasks_done"))
    j = act.join(done, ["staff", "week"], "full").join(ft, ["staff", "week"], "left")
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return j.select("staff", "week", z("activities").alias("activities"), z("calls").alias("calls"),
                    z("chats").alias("chats"), z("reached").alias("reached"),
                    F.when(z("activities") > 0, z("reached") / z("activities")).alias("reach_rate"),
                    z("conversations").alias("conversations"), z("tasks_done").alias("tasks_done"),
                    z("first_tags").alias("first_tags"))


# -- lookups -----------------------------------------------------------------------------------------

def _digits(c: Column) -> Column:
    return F.regexp_replace(c, r"[^0-9]", "")


def resolve_lookups(terms: DataFrame, keys: DataFrame) -> DataFrame:
    """Match each term to an entity through a table of (match_type, normalised key, kind, priority, id).

    Each term is normalised once per match type and equi-joined with the key
    table; the first hit by priority wins, the smallest id among equals.
    """
    t = terms.select("term", F.explode(F.array(
        F.struct(F.lit("code").alias("mt"), F.lower(F.trim("term")).alias("norm")),
        F.struct(F.lit("id").alias("mt"), F.trim("term").alias("norm")),
        F.struct(F.lit("digits").alias("mt"), _digits(F.col("term")).alias("norm")),
    )).alias("x")).select("term", "x.mt", "x.norm").filter(F.col("norm").isNotNull() & (F.col("norm") != ""))
    hits = t.join(keys, ["mt", "norm"]).groupBy("term").agg(
        F.min(F.struct("priority", "entity_id", "kind")).alias("h"))
    return terms.join(hits, "term", "left").select(
        "term", F.coalesce(F.col("h.kind"), F.lit("none")).alias("kind"), F.col("h.entity_id").alias("entity_id"))


def lookup_keys(order_state: DataFrame, valid_log: DataFrame, customers: DataFrame) -> DataFrame:
    from storefold.sources.schemas import FULFILLMENT

    def code(c: Column) -> Column:
        return F.lower(F.trim(c))

    def entries(df: DataFrame, kind: str, entity: str, *keys: tuple[str, int, Column]) -> DataFrame:
        found = F.explode(F.array(*[
            F.struct(F.lit(mt).alias("mt"), norm.alias("norm"), F.lit(priority).alias("priority")) for mt, priority, norm in keys]))
        return df.select(found.alias("k"), F.col(entity).alias("entity_id")).select(
            "k.mt", "k.norm", F.lit(kind).alias("kind"), "k.priority", "entity_id")

    shipments = valid_log.select(F.col("_id").alias("order_id"), F.from_json(
        "payload", f"struct<fulfillments: array<{FULFILLMENT}>>").alias("j")).select(
        "order_id", F.explode("j.fulfillments.code").alias("code"))
    out = (
        entries(order_state, "order", "order_id", ("code", 1, code(F.col("order_code"))),
                ("id", 2, F.col("order_id").cast("string")))
        .unionByName(entries(shipments, "order", "order_id", ("code", 3, code(F.col("code")))))
        .unionByName(entries(customers, "customer", "customer_id", ("id", 4, F.col("customer_id").cast("string")),
                             ("code", 5, code(F.col("customer_code"))), ("digits", 6, _digits(F.col("p.phone_number"))),
                             ("code", 7, code(F.col("p.email")))))
    )
    return out.filter(F.col("norm").isNotNull() & (F.col("norm") != "")).distinct()


# -- replenishment -------------------------------------------------------------------------------

def replenishment_actions(supply: DataFrame, as_of: str = "2026-01-01", lead: int = 7) -> DataFrame:
    a = F.lit(dt.date.fromisoformat(as_of[:10]))
    p = supply.groupBy("customer_id", "sku").agg(
        F.max(F.when(F.col("stream") == "purchased", F.col("last_purchase_date"))).alias("buy_last"),
        F.max(F.when(F.col("stream") == "purchased", F.col("depletion_date"))).alias("dep"),
        F.max(F.when(F.col("stream") == "gift", F.col("last_purchase_date"))).alias("gift_last"))
    gift_days = F.datediff(a, F.col("gift_last"))
    buy_days = F.datediff(a, F.col("buy_last"))
    to_dep = F.datediff(F.col("dep"), a)
    no_buy_after_gift = F.col("buy_last").isNull() | (F.col("buy_last") < F.col("gift_last"))
    action = (F.when(gift_days.between(14, 45) & no_buy_after_gift, "GIFT_CONVERSION")
              .when(buy_days.between(5, 9) | buy_days.between(12, 16), "FOLLOW_UP")
              .when(to_dep < -7, "OVERDUE").when(to_dep.between(-7, 0), "NUDGE")
              .when(to_dep.between(1, lead), "PREEMPT"))
    return p.select("customer_id", "sku", action.alias("action"), buy_days.alias("buy_days"),
                    to_dep.alias("to_depletion")).filter(F.col("action").isNotNull())


def action_episodes(previous: DataFrame, current: DataFrame, prev_date: dt.date, cur_date: dt.date) -> DataFrame:
    """Carry action identities across runs: continuing actions keep their start; vanished ones end."""
    key = ["customer_id", "sku", "action"]
    p = previous.select(*key).distinct().withColumn("_p", F.lit(True))
    c = current.select(*key).distinct().withColumn("_c", F.lit(True))
    j = p.join(c, key, "full")
    since = F.when(F.col("_p").isNotNull(), F.lit(prev_date)).otherwise(F.lit(cur_date))
    ended = F.when(F.col("_c").isNull(), F.lit(cur_date))
    eid = F.md5(F.concat_ws("|", F.col("customer_id").cast("string"), "sku", "action", since.cast("string")))
    return j.select(*key, since.alias("pending_since"), ended.alias("ended_on"), eid.alias("episode_id"))


# -- geography ------------------------------------------------------------------------------------------

def _addr_key(province: Column, ward: Column, address1: Column) -> Column:
    def clean(c: Column) -> Column:
        t = F.trim(c)
        return F.when(t == "", F.lit(None)).otherwise(t)

    return F.struct(clean(province).alias("province"), clean(ward).alias("ward"), clean(address1).alias("address1"))


def geography(order_log_valid: DataFrame, customer_log_valid: DataFrame) -> DataFrame:
    """Distinct shipping and customer addresses with the last time each was seen."""
    seen = F.coalesce(F.col("_modified"), F.get_json_object("payload", "$.created_on").try_cast("timestamp"))
    ship = order_log_valid.select(
        F.monotonically_increasing_id().alias("_row"), seen.alias("seen"),
        F.from_json("payload", "struct<shipping_address: struct<province: string, ward: string, address1: string>>")
        .alias("j")).select("_row", "seen", F.array(_addr_key(F.col("j.shipping_address.province"),
                                                              F.col("j.shipping_address.ward"),
                                                              F.col("j.shipping_address.address1"))).alias("keys"),
                            F.lit("shipping").alias("source"))
    cust = customer_log_valid.select(
        F.monotonically_increasing_id().alias("_row"), seen.alias("seen"),
        F.from_json("payload", "struct<addresses: array<struct<province: string, ward: string, address1: string>>>")
        .alias("j")).select("_row", "seen", F.transform(F.coalesce(F.col("j.addresses"), F.array()),
                                                        lambda a: _addr_key(a["province"], a["ward"], a["address1"]))
                            .alias("keys"), F.lit("customer").alias("source"))
    both = ship.unionByName(cust).select("source", "seen", F.explode(F.array_distinct("keys")).alias("k")).filter(
        F.col("k.province").isNotNull() | F.col("k.ward").isNotNull() | F.col("k.address1").isNotNull())
    return both.groupBy("k.province", "k.ward", "k.address1", "source").agg(
        F.max("seen").alias("last_seen"), F.count(F.lit(1)).alias("seen_rows"))


# -- attribution to effective-dated intervals ---------------------------------------------------------

def attribute_effective(facts: DataFrame, intervals: DataFrame, key: str, date_col: str) -> DataFrame:
    """Attach the interval row effective on each fact's date (both ends inclusive, NULL end open).

    Overlapping intervals would duplicate a fact; the one that started last wins.
    """
    from storefold.functions.joins import interval_join

    iv = intervals.withColumn("_to_excl", F.date_add(F.col("valid_to"), 1))
    j = interval_join(facts, iv.drop("valid_to"), [key], date_col, "valid_from", "_to_excl")
    w = Window.partitionBy(*facts.columns).orderBy(F.desc_nulls_last("valid_from"))
    return j.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "_to_excl")
