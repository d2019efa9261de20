"""Activation jobs: identities, campaigns, segments, CRM sync, lookups, staff reports, action queues."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.operators import activation as ac
from storefold.operators import cdc
from storefold.operators.publish import VersionedTable, scratch_dir
from storefold.plans.incremental import current_tasks
from storefold.plans.model import Model
from storefold.plans.orders import CUSTOMER_STATE_BUILD_SQL
from storefold.plans.publishing import publish

AS_OF = "2026-01-01"

# Targeting rules per campaign: (field, operator, value); lowest priority number wins.
CAMPAIGNS = [
    {"name": "C1", "priority": 1, "rules": [("value_segment", "in", ["VALUE_VIP", "VALUE_GOLD"]),
                                            ("status", "eq", "AT_RISK")]},
    {"name": "C2", "priority": 2, "rules": [("recency_days", "range", (60, 180)),
                                            ("province", "not_in", ["Hà Nội", "TP HCM"])]},
    {"name": "C3", "priority": 3, "rules": [("frequency", "gte", 2)]},
]


def identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Customers grouped into parties by shared phone or e-mail, transitively, with one survivor each."""
    c = Model(spark, root).customer_state
    linkable = c.filter(F.col("customer_code").isNull() | (F.col("customer_code") != "WALKIN"))
    walkin = c.filter(F.col("customer_code") == "WALKIN").select(
        "customer_id", F.col("customer_id").alias("party_id"), F.lit(1).alias("party_size"))
    parties = ac.resolve_identities(linkable).unionByName(walkin)
    publish(spark, "customer_merges", ac.merges(parties))
    return parties


def campaign_context(m: Model, as_of: str = AS_OF) -> DataFrame:
    rfm = m.customer_rfm(as_of)
    seg = m.customer_segments(as_of).select("customer_id", "value_segment", "status")
    prov = m.customer_state.select("customer_id", F.get(F.col("p.addresses"), 0)["province"].alias("province"))
    return rfm.select("customer_id", "recency_days", "frequency").join(seg, "customer_id", "left") \
        .join(prov, "customer_id", "left")


def campaign_routing(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Each customer routed to at most one campaign by AND-combined targeting rules."""
    return ac.route_campaigns(campaign_context(Model(spark, root), as_of), CAMPAIGNS).drop("matched")


def campaign_overlap(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Shared audience of every pair of campaigns."""
    return ac.audience_overlap(ac.route_campaigns(campaign_context(Model(spark, root), as_of), CAMPAIGNS))


def campaign_conversions(spark: SparkSession, root: str, start: str = "2025-10-01") -> DataFrame:
    """Targets converted by their earliest active order on or after the campaign start."""
    m = Model(spark, root, reuse=True)
    targets = ac.route_campaigns(campaign_context(m), CAMPAIGNS).select("customer_id", "campaign")
    return ac.campaign_conversions(targets, m.order_facts, dt.date.fromisoformat(start))


def segment_refresh(spark: SparkSession, root: str, manual: tuple[int, ...] = (1000000000000,),
                    as_of: str = AS_OF) -> DataFrame:
    """At-risk gold and VIP customers 31-90 days since their last order, plus manual members."""
    m = Model(spark, root, reuse=True)
    seg = m.customer_segments(as_of)
    rfm = m.customer_rfm(as_of)
    rule = seg.join(rfm.select("customer_id", "recency_days"), "customer_id").filter(
        F.col("value_segment").isin("VALUE_GOLD", "VALUE_VIP") & (F.col("status") == "AT_RISK")
        & F.col("recency_days").between(31, 90)).select("customer_id", F.lit("rule").alias("source"))
    man = spark.createDataFrame([(i,) for i in manual], "customer_id bigint").join(rule, "customer_id", "left_anti") \
        .select("customer_id", F.lit("manual").alias("source"))
    return rule.unionByName(man)


# CRM group name -> party tag kept in sync.
GROUP_TAGS = {"wholesale": "khách sỉ", "vip": "vip", "partner": "b2b"}


def group_tag_sync(spark: SparkSession, root: str) -> DataFrame:
    """Group tags to add to CRM parties, never touching tags users set."""
    m = Model(spark, root)
    return ac.sync_group_tags(m.lake.crm_activities, m.customer_state, GROUP_TAGS)


# Group mappings of two successive runs: between them, staff lose their tag and partners get one.
TAG_RUNS = ({"wholesale": "khách sỉ", "vip": "vip", "employee": "nội bộ"}, {"wholesale": "khách sỉ", "vip": "vip", "partner": "b2b"})


def tag_mirror(spark: SparkSession, root: str, runs: tuple[dict[str, str], ...] = TAG_RUNS, owner: str | None = None) -> DataFrame:
    """Party tags added and removed by successive runs that keep them equal to customer groups.

    Which tags the sync owns is stored after each run as a version below the folder ``owner`` (a new one unless given),
    where the next run finds it.
    """
    m = Model(spark, root)
    users = ac.user_tags(m.lake.crm_activities)
    store = VersionedTable(spark, owner or scratch_dir(spark, "synced-tags"))
    log = VersionedTable(spark, scratch_dir(spark, "tag-actions"))
    for run, mapping in enumerate(runs, 1):
        owned = store.read("party_id string, tag string")
        if owned is None:
            owned = spark.createDataFrame([], "party_id string, tag string")
        actions = ac.mirror_tags(ac.group_tags(m.lake.crm_activities, m.customer_state, mapping), owned, users)
        log.publish(actions.select(F.lit(run).alias("run"), "party_id", "tag", "action"), keep=None)
        done = spark.read.parquet(log.latest_path())
        store.publish(ac.owned_tags(owned, done), keep=None)
    return spark.read.parquet(*(path for _, path in log.versions()))


def lookup_terms(m: Model) -> DataFrame:
    """Search terms built from the winning payloads: codes, ids, shipment codes, phones, e-mails."""
    o = m.order_state
    c = m.customer_state
    terms = (o.select(F.lower(F.col("order_code")).alias("term"))
             .unionByName(o.select(F.col("order_id").cast("string").alias("term")))
             .unionByName(o.select(F.explode(F.col("p.fulfillments.code")).alias("term")))
             .unionByName(c.select(F.col("customer_code").alias("term")))
             .unionByName(c.select(F.col("p.phone_number").alias("term")))
             .unionByName(c.select(F.col("p.email").alias("term"))))
    return terms.filter(F.col("term").isNotNull()).distinct()


def lookup_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Bulk resolution of search terms to orders or customers."""
    m = Model(spark, root)
    keys = ac.lookup_keys(m.order_state, m.order_log_valid, m.customer_state)
    return ac.resolve_lookups(lookup_terms(m), keys)


def staff_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Per staff member and week: activity mix, reach, conversations, tasks done and first-time tags."""
    m = Model(spark, root)
    return ac.staff_weekly(m.lake.crm_activities, current_tasks(m.lake.crm_tasks))


def replenishment_actions(spark: SparkSession, root: str, as_of: str = AS_OF, lead: int = 7) -> DataFrame:
    """Gift conversion, follow-up or reorder actions per customer and product."""
    return ac.replenishment_actions(Model(spark, root, reuse=True).supply_depletion, as_of, lead)


def action_episodes(spark: SparkSession, root: str, previous: str = "2025-12-01", current: str = AS_OF) -> DataFrame:
    """Action identities carried from the previous run to the current one."""
    supply = Model(spark, root).supply_depletion
    prev = ac.replenishment_actions(supply, previous)
    cur = ac.replenishment_actions(supply, current)
    return ac.action_episodes(prev, cur, dt.date.fromisoformat(previous), dt.date.fromisoformat(current))


def geography_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Distinct shipping and customer addresses with the last time each was seen."""
    m = Model(spark, root)
    cust_valid = cdc.split_malformed(m.lake.customer_log)[0]
    return ac.geography(m.order_log_valid, cust_valid)


# Reference statements in DuckDB SQL over the raw tables, used to test the jobs above.

GEOGRAPHY_DIMENSION_SQL = """
WITH o AS (
    SELECT payload, coalesce(try_cast(json_extract_string(payload, '$.modified_on') AS TIMESTAMPTZ),
                             try_cast(json_extract_string(payload, '$.created_on') AS TIMESTAMPTZ)) AS seen
    FROM order_log WHERE ltrim(payload) LIKE '{%' AND json_valid(payload)
      AND try_cast(json_extract_string(payload, '$.id') AS BIGINT) IS NOT NULL
), c AS (
    SELECT payload, coalesce(try_cast(json_extract_string(payload, '$.modified_on') AS TIMESTAMPTZ),
                             try_cast(json_extract_string(payload, '$.created_on') AS TIMESTAMPTZ)) AS seen,
           row_number() OVER () AS rid
    FROM customer_log WHERE ltrim(payload) LIKE '{%' AND json_valid(payload)
      AND try_cast(json_extract_string(payload, '$.id') AS BIGINT) IS NOT NULL
), k AS (
    SELECT 'shipping' AS source, seen, NULL::BIGINT AS rid,
           nullif(trim(json_extract_string(payload, '$.shipping_address.province')), '') AS province,
           nullif(trim(json_extract_string(payload, '$.shipping_address.ward')), '') AS ward,
           nullif(trim(json_extract_string(payload, '$.shipping_address.address1')), '') AS address1
    FROM o
    UNION ALL
    SELECT DISTINCT 'customer', seen, rid, nullif(trim(json_extract_string(a, '$.province')), ''),
           nullif(trim(json_extract_string(a, '$.ward')), ''), nullif(trim(json_extract_string(a, '$.address1')), '')
    FROM (SELECT seen, rid, unnest(json_extract(payload, '$.addresses[*]')) AS a FROM c)
)
SELECT province, ward, address1, source, max(seen) AS last_seen, count(*) AS seen_rows
FROM k WHERE province IS NOT NULL OR ward IS NOT NULL OR address1 IS NOT NULL GROUP BY ALL
"""


TAG_MIRROR_SQL = f"""
WITH c AS ({CUSTOMER_STATE_BUILD_SQL}), a AS (
    SELECT DISTINCT ON (activity_id) * FROM crm_activities
), n AS (
    SELECT party_id, try_cast(customer_id AS BIGINT) AS customer_id, count(*) AS n FROM a WHERE customer_id IS NOT NULL GROUP BY ALL
), g AS (
    SELECT party_id, group_name FROM (
        SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY party_id ORDER BY n DESC, customer_id) = 1) JOIN c USING (customer_id)
), u AS (
    SELECT DISTINCT party_id, lower(trim(tag_name)) AS tag FROM a WHERE activity_type = 'tag'
), w1 AS (
    SELECT party_id, CASE group_name WHEN 'wholesale' THEN 'khách sỉ' WHEN 'vip' THEN 'vip' WHEN 'employee' THEN 'nội bộ' END AS tag FROM g
), w2 AS (
    SELECT party_id, CASE group_name WHEN 'wholesale' THEN 'khách sỉ' WHEN 'vip' THEN 'vip' WHEN 'partner' THEN 'b2b' END AS tag FROM g
), a1 AS (
    SELECT * FROM w1 WHERE tag IS NOT NULL EXCEPT SELECT * FROM u
)
SELECT 1 AS run, party_id, tag, 'add' AS action FROM a1
UNION ALL SELECT 2, *, 'add' FROM (SELECT * FROM w2 WHERE tag IS NOT NULL EXCEPT SELECT * FROM u EXCEPT SELECT * FROM a1)
UNION ALL SELECT 2, *, 'remove' FROM (SELECT * FROM a1 EXCEPT SELECT * FROM w2)
"""
