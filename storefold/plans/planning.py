"""Jobs on the sales plan, QR campaigns and marketing spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefold.operators import activation, offers
from storefold.operators import planning as pl
from storefold.operators.portfolio import channel_dimension
from storefold.plans.model import Model
from storefold.plans.orders import ORDER_FACTS_SQL, ORDER_STATE_BUILD_SQL, ORDER_WINNERS_SQL
from storefold.plans.publishing import publish

AS_OF = "2026-01-01"


def team_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each order with the seller's team effective on its order date."""
    m = Model(spark, root, reuse=True)
    facts = m.order_facts.select("order_id", "assignee_id", "order_date", "net_revenue")
    return activation.attribute_effective(facts, pl.team_memberships(m.lake.sales_plan), "assignee_id", "order_date")


def target_expansion(spark: SparkSession, root: str) -> DataFrame:
    """Sales targets repeated over their cycles, with ALL for an open scope and resolved channel keys."""
    m = Model(spark, root)
    return pl.expand_targets(pl.target_cycles(m.lake.sales_plan), channel_dimension(m.order_state))


def target_attainment(spark: SparkSession, root: str) -> DataFrame:
    """Every sales target of the plan against the sales made in its cycle and scope."""
    m = Model(spark, root)
    return pl.target_attainment(pl.target_cycles(m.lake.sales_plan), m.lake.sales_plan, m.order_facts)


def branch_target_bridge(spark: SparkSession, root: str, month: str = "2025-12") -> DataFrame:
    """Which branches pulled a month's sales above or below target."""
    m = Model(spark, root)
    return pl.branch_bridge(pl.target_cycles(m.lake.sales_plan), m.order_facts, month)


def channel_roas(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Revenue and gross profit per unit of marketing spend by channel, against the previous period."""
    m = Model(spark, root, reuse=True)
    return pl.channel_roas(m.order_facts, m.order_pnl(), m.lake.channel_spend, as_of)


def _members(m: Model) -> DataFrame:
    """Customers with their party and phone; the walk-in guest is nobody in particular."""
    people = m.customer_state.filter("customer_code IS NULL OR customer_code <> 'WALKIN'").drop("p")
    parties = activation.resolve_identities(people).select("customer_id", "party_id")
    return m.shared(parties.join(people.select("customer_id", "phone_norm"), "customer_id"), "party-members")


def optin_resolution(spark: SparkSession, root: str) -> DataFrame:
    """QR opt-ins with the party they belong to, its contact quality, and what needs a review."""
    m = Model(spark, root, reuse=True)
    return offers.resolve_optins(offers.optins(m.lake.offer_log), _members(m))


def _redeemed(m: Model) -> tuple[DataFrame, DataFrame]:
    members = _members(m)
    resolved = m.shared(offers.resolve_optins(offers.optins(m.lake.offer_log), members), "optins")
    return resolved, offers.redeem(offers.vouchers(resolved), m.lake.offer_log, m.order_facts, members, m.order_pnl())


def voucher_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Vouchers of QR campaigns with the order that redeemed them, its revenue and margin."""
    return _redeemed(Model(spark, root, reuse=True))[1]


def qr_campaign_results(spark: SparkSession, root: str) -> DataFrame:
    """QR campaigns from scan to sale; opt-ins that need a review are published beside them."""
    resolved, redeemed = _redeemed(Model(spark, root, reuse=True))
    publish(spark, "optin_reviews", resolved.filter("decision <> 'linked'"))
    return offers.campaign_results(resolved, redeemed)


# Reference statements in DuckDB SQL over the raw tables, used to test the jobs above.

_PLAN_SQL = f"""
f AS (SELECT f.net_revenue, f.source_id::VARCHAR AS source, s.location_id::VARCHAR AS location,
             (timezone('UTC', s.created_at) + INTERVAL 7 HOUR)::DATE AS day,
             try_cast(json_extract_string(w.payload, '$.assignee_id') AS BIGINT) AS staff
      FROM ({ORDER_FACTS_SQL}) f JOIN ({ORDER_STATE_BUILD_SQL}) s USING (order_id)
      JOIN ({ORDER_WINNERS_SQL}) w ON w.id = order_id WHERE f.is_active),
t AS (SELECT entry_id, valid_from, coalesce(valid_to, valid_from) AS until, target_value::DECIMAL(18, 2) AS target,
             nullif(lower(trim(location_id)), '') AS location, nullif(lower(trim(source_id)), '') AS source,
             nullif(lower(trim(staff_email)), '') AS email,
             CASE lower(trim(cycle_type)) WHEN 'daily' THEN INTERVAL 1 DAY WHEN 'weekly' THEN INTERVAL 7 DAY
                  WHEN 'quarterly' THEN INTERVAL 3 MONTH WHEN 'yearly' THEN INTERVAL 12 MONTH ELSE INTERVAL 1 MONTH END AS step
      FROM sales_plan WHERE entry_type = 'target' AND lower(trim(metric_code)) = 'net_revenue' AND target_value IS NOT NULL),
c AS (SELECT t.*, (valid_from + n * step)::DATE AS cycle_start,
             ((valid_from + n * step)::DATE + step - INTERVAL 1 DAY)::DATE AS cycle_end
      FROM t, range(0, 2000) r(n) WHERE valid_from + n * step <= until)
"""

TARGET_ATTAINMENT_SQL = f"""
WITH {_PLAN_SQL},
m AS (SELECT DISTINCT try_cast(trim(staff_id) AS BIGINT) AS staff, lower(trim(staff_email)) AS email
      FROM sales_plan WHERE entry_type = 'member')
SELECT entry_id, cycle_start, cycle_end, target, coalesce(sum(net_revenue), 0)::DECIMAL(18, 2) AS actual,
       coalesce(sum(net_revenue), 0)::DOUBLE / nullif(target, 0)::DOUBLE AS attainment
FROM c LEFT JOIN f ON day BETWEEN cycle_start AND cycle_end AND (c.location IS NULL OR c.location = f.location)
     AND (c.source IS NULL OR c.source = f.source)
     AND (c.email IS NULL OR EXISTS (SELECT 1 FROM m WHERE m.staff = f.staff AND m.email = c.email))
GROUP BY entry_id, cycle_start, cycle_end, target
"""

BRANCH_TARGET_BRIDGE_SQL = f"""
WITH {_PLAN_SQL},
a AS (SELECT location, sum(net_revenue) AS actual FROM f WHERE date_trunc('month', day) = DATE '2025-12-01' GROUP BY location),
g AS (SELECT location, sum(target) AS target FROM c WHERE cycle_start >= DATE '2025-12-01' AND cycle_end < DATE '2026-01-01'
      GROUP BY location)
SELECT location AS location_id, coalesce(actual, 0)::DECIMAL(18, 2) AS actual, coalesce(target, 0)::DECIMAL(18, 2) AS target,
       (coalesce(actual, 0) - coalesce(target, 0))::DECIMAL(18, 2) AS variance
FROM a FULL JOIN g USING (location) WHERE location IS NOT NULL
"""
