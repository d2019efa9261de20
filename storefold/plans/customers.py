"""Customer jobs: profiles, segments, tiers, benchmarks, entry attributes and retention views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefold.operators import customers as cu
from storefold.plans.model import Model

AS_OF = "2026-01-01"


def customer_rfm(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Recency, frequency and monetary profile over active orders, with discount and cancel rates."""
    return Model(spark, root).customer_rfm(as_of)


def purchase_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Average days between purchase days and the predicted next purchase date."""
    return Model(spark, root).purchase_cycle.drop("last_purchase_day")


def customer_segments(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Value, status, lifecycle, promotion dependence, next-purchase and cancel-risk segments."""
    return Model(spark, root).customer_segments(as_of)


def customer_tiers(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Outreach tier from purchase history, recency, contactability and value."""
    m = Model(spark, root, reuse=True)
    return cu.customer_tiers(m.customer_state, m.customer_rfm(as_of), m.customer_segments(as_of))


def customer_benchmarks(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Percentile standing of retail repeat buyers, overall and within value group."""
    m = Model(spark, root, reuse=True)
    return cu.customer_benchmarks(m.customer_rfm(as_of), m.customer_segments(as_of), m.customer_state, m.order_facts)


def entry_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Month, channel, top product, basket size and value band of each customer's first order."""
    m = Model(spark, root, reuse=True)
    return cu.entry_attributes(m.order_facts, m.order_lines, m.customer_state)


def retention_waterfall(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Point-in-time status counts at each closed month-end."""
    return cu.retention_waterfall(Model(spark, root).order_facts, as_of)


def status_snapshots(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Customer x month-end status using the latest order date for every month (reporting mode)."""
    return cu.status_snapshots(Model(spark, root).customer_rfm(as_of), as_of)


def monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Per month: active, repeat and reactivated customers and reactivated revenue."""
    return cu.monthly_active_customers(Model(spark, root).order_facts)


def customer_growth(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Monthly customers acquired, churned (90 days after the last order) and net growth."""
    return cu.customer_growth(Model(spark, root).customer_rfm(as_of), as_of)


def value_distribution(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Top-quintile revenue concentration and purchase-cycle statistics per value segment."""
    m = Model(spark, root, reuse=True)
    return cu.value_distribution(m.customer_rfm(as_of), m.purchase_cycle, m.customer_segments(as_of))


def customer_preferences(spark: SparkSession, root: str) -> DataFrame:
    """Most-used channel, first-order channel, dominant brand and cash-on-delivery preference."""
    m = Model(spark, root, reuse=True)
    return cu.customer_preferences(m.order_facts, m.order_lines, m.product_dimension, m.order_payments)


def sku_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's top two SKUs among paid lines, and the last SKU purchased."""
    return cu.sku_affinity(Model(spark, root).order_lines)


def discount_profile(spark: SparkSession, root: str) -> DataFrame:
    """Latest and maximum discount rate per family for each customer."""
    m = Model(spark, root)
    return cu.discount_profile(m.order_facts, m.order_lines, m.discount_items)


# Reference statements in DuckDB SQL over the raw tables, used to test the jobs above.

def _facts_sql() -> str:
    from storefold.plans.orders import ORDER_FACTS_SQL, ORDER_STATE_BUILD_SQL

    return f"""
    SELECT f.*, (timezone('UTC', s.created_at) + INTERVAL 7 HOUR)::DATE AS order_date, s.created_at
    FROM ({ORDER_FACTS_SQL}) f JOIN ({ORDER_STATE_BUILD_SQL}) s USING (order_id)
    """


CUSTOMER_RFM_SQL = f"""
WITH f AS ({_facts_sql()}),
o AS (SELECT * FROM f WHERE customer_id IS NOT NULL AND status_std <> 'DRAFT'),
a AS (
    SELECT customer_id,
           min(order_date) FILTER (WHERE is_active) AS first_date,
           max(order_date) FILTER (WHERE is_active) AS last_date,
           count(*) FILTER (WHERE is_active) AS frequency,
           sum(net_revenue + vat_amount) FILTER (WHERE is_active)::DECIMAL(18, 2) AS monetary,
           count(*) FILTER (WHERE is_active AND discount_amount > 0) AS disc,
           count(*) FILTER (WHERE status_std = 'CANCELLED') AS canc,
           count(*) AS nondraft
    FROM o GROUP BY customer_id
)
SELECT customer_id, first_date, last_date, frequency, monetary,
       CASE WHEN frequency > 0 THEN monetary::DOUBLE / frequency END AS avg_spend,
       date_diff('day', last_date, DATE '2026-01-01')::INT AS recency_days,
       date_diff('day', first_date, last_date)::INT AS lifespan_days,
       CASE WHEN frequency > 0 THEN disc / frequency END AS discounted_rate,
       canc / nondraft AS cancel_rate
FROM a
"""

PURCHASE_CYCLE_SQL = f"""
WITH f AS ({_facts_sql()}),
d AS (SELECT DISTINCT customer_id, order_date FROM f WHERE is_active AND customer_id IS NOT NULL),
g AS (
    SELECT customer_id, order_date,
           date_diff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), order_date) AS gap
    FROM d
), c AS (
    SELECT customer_id, count(*)::INT AS purchase_days, max(order_date) AS last_day,
           round(avg(gap)::DECIMAL(20, 6), 0)::INT AS cycle_days
    FROM g GROUP BY customer_id
)
SELECT customer_id, purchase_days, CASE WHEN purchase_days >= 2 THEN cycle_days END AS cycle_days,
       CASE WHEN purchase_days >= 2 THEN last_day + cycle_days END AS next_purchase_date
FROM c
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""
WITH f AS ({_facts_sql()}),
o AS (
    SELECT customer_id, order_id, order_date, net_revenue, created_at,
           date_trunc('month', order_date)::DATE AS month,
           row_number() OVER (PARTITION BY customer_id, order_date ORDER BY created_at, order_id) AS k
    FROM f WHERE is_active AND customer_id IS NOT NULL
), d AS (
    SELECT *, lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS prev,
           min(month) OVER (PARTITION BY customer_id) AS first_month
    FROM o WHERE k = 1
), all_o AS (
    SELECT o.*, d.first_month FROM o JOIN (SELECT DISTINCT customer_id, first_month FROM d) d USING (customer_id)
)
SELECT month,
       (SELECT count(DISTINCT customer_id) FROM all_o a WHERE a.month = m.month) AS active_customers,
       (SELECT count(DISTINCT customer_id) FROM all_o a WHERE a.month = m.month AND a.first_month < a.month)
           AS repeat_customers,
       count(DISTINCT customer_id) FILTER (WHERE date_diff('day', prev, order_date) > 30) AS reactivated_customers,
       coalesce(sum(net_revenue) FILTER (WHERE date_diff('day', prev, order_date) > 30), 0)::DECIMAL(18, 2)
           AS reactivated_revenue
FROM d m GROUP BY month
"""

RETENTION_WATERFALL_SQL = f"""
WITH f AS ({_facts_sql()}),
d AS (SELECT DISTINCT customer_id, order_date FROM f WHERE is_active AND customer_id IS NOT NULL),
e AS (SELECT (range - INTERVAL 1 DAY)::DATE AS month_end
      FROM range(DATE '2024-02-01', DATE '2026-02-01', INTERVAL 1 MONTH)),
x AS (
    SELECT e.month_end, d.customer_id, date_diff('day', max(d.order_date), e.month_end) AS days
    FROM e JOIN d ON d.order_date <= e.month_end GROUP BY e.month_end, d.customer_id
), s AS (
    SELECT month_end, CASE WHEN days <= 30 THEN 'ACTIVE' WHEN days <= 90 THEN 'AT_RISK' ELSE 'CHURNED' END AS status
    FROM x
)
SELECT c.month_end, c.status, c.customers, b.base
FROM (SELECT month_end, status, count(*) AS customers FROM s GROUP BY month_end, status) c
JOIN (SELECT month_end, count(*) AS base FROM s GROUP BY month_end) b USING (month_end)
"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH r AS ({CUSTOMER_RFM_SQL}), c AS ({PURCHASE_CYCLE_SQL}),
j AS (SELECT r.*, c.cycle_days FROM r LEFT JOIN c USING (customer_id) WHERE r.frequency >= 1)
SELECT customer_id,
       CASE WHEN monetary >= 50000000 OR frequency >= 20 THEN 'VALUE_VIP' WHEN monetary >= 20000000 THEN 'VALUE_GOLD'
            WHEN monetary >= 5000000 THEN 'VALUE_SILVER' ELSE 'VALUE_BRONZE' END AS value_segment,
       CASE WHEN recency_days <= 30 THEN 'ACTIVE' WHEN recency_days <= 90 THEN 'AT_RISK' ELSE 'CHURNED' END AS status,
       CASE WHEN lifespan_days <= 30 AND frequency <= 2 THEN 'LIFECYCLE_NEW'
            WHEN recency_days <= 90 THEN 'LIFECYCLE_ACTIVE' WHEN recency_days <= 180 THEN 'LIFECYCLE_AT_RISK'
            ELSE 'LIFECYCLE_CHURNED' END AS lifecycle,
       CASE WHEN discounted_rate > 0.7 THEN 'PROMO_DEPENDENT' WHEN discounted_rate > 0.3 THEN 'PROMO_MIXED'
            ELSE 'FULL_PRICE' END AS promo,
       CASE WHEN cycle_days IS NULL OR frequency <= 1 THEN NULL WHEN recency_days >= 1.5 * cycle_days THEN 'OVERDUE'
            WHEN recency_days >= 0.8 * cycle_days THEN 'DUE_SOON' ELSE 'ON_TRACK' END AS next_signal,
       cancel_rate > 0.25 AS high_cancel_risk
FROM j
"""

ENTRY_ATTRIBUTES_SQL = f"""
WITH f AS ({_facts_sql()}),
cs AS ({__import__('storefold.plans.orders', fromlist=['x']).CUSTOMER_STATE_BUILD_SQL}),
first AS (
    SELECT * FROM f WHERE is_active AND customer_id IS NOT NULL
      AND customer_id NOT IN (SELECT customer_id FROM cs WHERE customer_code = 'WALKIN')
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at, order_id) = 1
), l AS (SELECT * FROM ({__import__('storefold.plans.orders', fromlist=['x']).ORDER_LINES_FACT_SQL})
         WHERE order_id IN (SELECT order_id FROM first)),
top AS (
    SELECT order_id, sku AS entry_sku FROM l WHERE line_amount > 0
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_net DESC, sku) = 1
), nsku AS (SELECT order_id, count(DISTINCT sku) AS k FROM l GROUP BY order_id)
SELECT customer_id, date_trunc('month', order_date)::DATE AS entry_month, source_id AS entry_source, entry_sku,
       CASE WHEN k = 1 THEN '1' ELSE '2+' END AS basket,
       CASE WHEN net_revenue < 300000 THEN 'LT_300K' WHEN net_revenue < 1000000 THEN '300K_1M'
            WHEN net_revenue < 3000000 THEN '1M_3M' ELSE 'GE_3M' END AS value_band
FROM first LEFT JOIN top USING (order_id) LEFT JOIN nsku USING (order_id)
"""

CUSTOMER_TIERS_SQL = f"""
WITH cs AS (
    SELECT id AS customer_id, json_extract_string(payload, '$.phone_number') AS phone FROM (
        SELECT * FROM (
            SELECT entity_id, payload, try_cast(json_extract_string(payload, '$.id') AS BIGINT) AS id,
                   try_cast(json_extract_string(payload, '$.modified_on') AS TIMESTAMPTZ) AS modified,
                   CASE ingest_method WHEN 'webhook' THEN 3 WHEN 'history_log' THEN 2 WHEN 'batch' THEN 1 ELSE 0 END
                       AS ch, try_cast(trim(load_id) AS DECIMAL(38, 6)) AS load_num
            FROM customer_log WHERE ltrim(payload) LIKE '{{%' AND json_valid(payload)
        ) WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY modified DESC NULLS LAST, ch DESC, load_num DESC) = 1
    ) QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified DESC NULLS LAST, ch DESC, load_num DESC) = 1
), r AS ({CUSTOMER_RFM_SQL}), s AS ({CUSTOMER_SEGMENTS_SQL}),
j AS (
    SELECT cs.customer_id, trim(phone) IS NOT NULL AND trim(phone) <> '' AND NOT contains(phone, '*') AS contactable,
           r.frequency, r.recency_days, s.value_segment
    FROM cs LEFT JOIN r USING (customer_id) LEFT JOIN s USING (customer_id)
)
SELECT customer_id,
       CASE WHEN frequency IS NULL OR frequency = 0 THEN 'NONBUYER'
            WHEN contactable AND recency_days <= 90 THEN CASE WHEN frequency >= 2 THEN 'LIVE_CORE' ELSE 'SECOND_ORDER' END
            WHEN frequency >= 2 AND NOT contactable THEN 'MASKED_REPEAT'
            WHEN contactable AND (frequency >= 2 OR coalesce(value_segment IN ('VALUE_SILVER', 'VALUE_GOLD', 'VALUE_VIP'),
                                                             false))
                 THEN CASE WHEN recency_days <= 365 THEN 'DORMANT' ELSE 'LAPSED' END
            ELSE 'GRAVEYARD' END AS tier,
       contactable, frequency, recency_days
FROM j
"""

CUSTOMER_GROWTH_SQL = f"""
WITH r AS (SELECT * FROM ({CUSTOMER_RFM_SQL}) WHERE frequency >= 1),
a AS (SELECT date_trunc('month', first_date)::DATE AS month, count(*) AS acquired FROM r GROUP BY 1),
c AS (SELECT date_trunc('month', last_date + 90)::DATE AS month, count(*) AS churned FROM r
      WHERE last_date + 90 < DATE '2026-01-01' GROUP BY 1)
SELECT month, coalesce(acquired, 0) AS acquired, coalesce(churned, 0) AS churned,
       coalesce(acquired, 0) - coalesce(churned, 0) AS net
FROM a FULL JOIN c USING (month)
"""

STATUS_SNAPSHOTS_SQL = f"""
WITH r AS (SELECT * FROM ({CUSTOMER_RFM_SQL}) WHERE frequency >= 1),
e AS (SELECT (range - INTERVAL 1 DAY)::DATE AS month_end
      FROM range(DATE '2024-02-01', DATE '2026-02-01', INTERVAL 1 MONTH))
SELECT customer_id, month_end,
       CASE WHEN date_diff('day', last_date, month_end) <= 30 THEN 'ACTIVE'
            WHEN date_diff('day', last_date, month_end) <= 90 THEN 'AT_RISK' ELSE 'CHURNED' END AS status,
       date_trunc('month', first_date) = date_trunc('month', month_end) AS is_new
FROM r JOIN e ON month_end >= first_date
"""

SKU_AFFINITY_SQL = f"""
WITH f AS ({_facts_sql()}),
l AS (SELECT x.*, f.customer_id, f.order_date FROM ({__import__('storefold.plans.orders', fromlist=['x']).ORDER_LINES_FACT_SQL}) x
      JOIN f USING (order_id) WHERE f.is_active AND f.customer_id IS NOT NULL AND x.line_amount > 0),
p AS (SELECT customer_id, sku, count(DISTINCT order_id) AS orders, sum(quantity)::DECIMAL(18, 2) AS quantity,
             max(order_date) AS last_date, sum(line_net)::DECIMAL(18, 2) AS revenue FROM l GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id
                                   ORDER BY orders DESC, quantity DESC, last_date DESC, revenue DESC, sku)::INT AS rank
      FROM p),
last AS (SELECT customer_id, sku AS last_sku FROM l
         QUALIFY row_number() OVER (PARTITION BY customer_id
                                    ORDER BY order_date DESC, quantity DESC, line_net DESC, sku) = 1)
SELECT customer_id, rank, sku, orders, quantity, last_date, revenue, coalesce(sku = last_sku, false) AS is_last
FROM r JOIN last USING (customer_id) WHERE rank <= 2
"""
