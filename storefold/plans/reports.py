"""Report jobs: governed metrics, comparisons, bridges, heatmaps, rankings and lifecycle reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from storefold.operators import finance
from storefold.operators import history as hi
from storefold.operators import metrics as mt
from storefold.operators import scorecard as sc
from storefold.plans.model import Model

REPORT_AS_OF = "2025-12-18T12:00:00"
DAY_AS_OF = "2026-01-01"


def metric_totals(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Standard sales and customer metrics over named report windows."""
    return mt.metric_totals(Model(spark, root).order_facts, as_of)


def metric_scorecard(spark: SparkSession, root: str, as_of: str = "2025-12-17") -> DataFrame:
    """Customer and finance metrics for every standard report window, each beside the period before it."""
    m = Model(spark, root, reuse=True)
    no_overhead = spark.createDataFrame([], "order_id bigint, allocated double")
    pnl = finance.order_pnl(m.order_facts, m.cogs_reconciliation, m.marketplace_fees, no_overhead)
    return sc.metric_scorecard(m.order_facts, pnl, sc.standard_windows(dt.date.fromisoformat(as_of)))


def metric_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Net sales, orders, cancellations and AOV by source and month of 2025."""
    return mt.metric_breakdown(Model(spark, root).order_facts)


def period_compare(spark: SparkSession, root: str, as_of: str = DAY_AS_OF) -> DataFrame:
    """Each source's sales in the last 30 days against the 30 days before."""
    return mt.period_compare(Model(spark, root).order_facts, as_of)


def target_pacing(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF,
                  target: float = 1_000_000_000) -> DataFrame:
    """Month-to-date sales against the monthly target."""
    return mt.target_pacing(Model(spark, root).order_facts, as_of, target)


def revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Gross-to-net revenue bridge for 2025."""
    return mt.revenue_bridge(Model(spark, root).order_facts)


def promotion_roi(spark: SparkSession, root: str) -> DataFrame:
    """Uplift of discounted orders over the source's undiscounted order value, against the discount."""
    return mt.promotion_roi(Model(spark, root).order_facts)


def discount_abuse(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-discount customers, over-shared codes and staff-customer pairs with deep discounts."""
    m = Model(spark, root, reuse=True)
    return mt.discount_abuse(m.order_facts, m.discount_items)


def receivables_aging(spark: SparkSession, root: str, as_of: str = DAY_AS_OF) -> DataFrame:
    """Unpaid wholesale orders by age bucket."""
    m = Model(spark, root)
    return mt.receivables_aging(m.order_facts, m.customer_state, as_of)


def weekday_hour_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Orders and net sales by local weekday and hour, all 168 cells."""
    return mt.weekday_hour_heatmap(Model(spark, root).order_facts)


def intraday_cumulative(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Zero-filled hourly running totals for today and yesterday."""
    return mt.intraday_cumulative(Model(spark, root).order_facts, as_of)


def top_movers(spark: SparkSession, root: str, as_of: str = DAY_AS_OF) -> DataFrame:
    """The ten SKUs with the largest 30-day revenue growth."""
    return mt.top_movers(Model(spark, root).order_lines, as_of)


def loss_makers(spark: SparkSession, root: str) -> DataFrame:
    """The twenty marketplace orders settled furthest below their cost of goods."""
    m = Model(spark, root, reuse=True)
    return mt.loss_makers(m.order_pnl(), m.marketplace_fees)


def margin_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Costed orders by gross margin band."""
    return mt.margin_histogram(Model(spark, root).order_pnl())


def reconciliation_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders: all, costed, with marketplace fees, with both."""
    m = Model(spark, root, reuse=True)
    return mt.reconciliation_funnel(m.order_facts, m.order_pnl(), m.marketplace_fees)


def sales_health_score(spark: SparkSession, root: str, as_of: str = DAY_AS_OF) -> DataFrame:
    """0-100 sales health score from four banded parts."""
    return mt.sales_health_score(Model(spark, root).order_facts, as_of)


def order_exceptions(spark: SparkSession, root: str) -> DataFrame:
    """Orders with money or status anomalies."""
    return mt.order_exceptions(Model(spark, root).order_facts)


def return_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Return rate by order month and return month."""
    m = Model(spark, root)
    return mt.return_cohorts(m.stock_movements, m.order_facts)


def return_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """SKUs with at least three orders, their return rate and an action band."""
    m = Model(spark, root)
    return mt.return_hotspots(m.stock_movements, m.order_facts, m.order_lines)


def carrier_performance(spark: SparkSession, root: str) -> DataFrame:
    """Shipments, delivered share and mean days to deliver per carrier."""
    return mt.carrier_performance(Model(spark, root).order_fulfillments)


def order_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Status transitions between captured order versions."""
    return hi.order_transitions(Model(spark, root).order_log_valid)


def time_to_state(spark: SparkSession, root: str) -> DataFrame:
    """Hours from an order's first captured event to its first completion or cancellation."""
    return hi.time_to_state(hi.order_transitions(Model(spark, root).order_log_valid))


def fulfillment_sla(spark: SparkSession, root: str, as_of: str = "2026-01-01T00:00:00+07:00") -> DataFrame:
    """Shipping and completion buckets, same-day shipping, open-too-long flags and size band."""
    return mt.fulfillment_sla(Model(spark, root).order_facts, as_of)


def sales_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The standard sales metric set by source and month, evaluated from the metric definitions."""
    from pyspark.sql import functions as F

    from storefold.operators import metric_registry as reg

    f = Model(spark, root).order_facts
    return reg.evaluate(f, reg.SALES_METRICS, [F.col("source_id"), F.trunc("order_date", "month").alias("month")])


def promotion_lift(spark: SparkSession, root: str, as_of: str = DAY_AS_OF) -> DataFrame:
    """Unit change by product type for promoted and unpromoted lines."""
    m = Model(spark, root, reuse=True)
    return mt.promotion_lift(m.order_lines, m.product_dimension, as_of)


def return_facts(spark: SparkSession, root: str) -> DataFrame:
    """Return movements with the returned order's channel and customer."""
    m = Model(spark, root)
    return mt.return_facts(m.stock_movements, m.order_facts)


# Reference statements in DuckDB SQL over the raw tables, used to test the jobs above.

def _facts_sql() -> str:
    from storefold.plans.customers import _facts_sql as facts

    return facts()


METRIC_BREAKDOWN_SQL = f"""
WITH f AS ({_facts_sql()})
SELECT source_id, date_trunc('month', order_date)::DATE AS month,
       coalesce(sum(net_revenue) FILTER (WHERE is_active), 0)::DECIMAL(18, 2) AS net_sales,
       count(*) FILTER (WHERE is_active) AS orders,
       count(*) FILTER (WHERE status_std = 'CANCELLED') AS cancelled_orders,
       CASE WHEN count(*) FILTER (WHERE is_active) > 0
            THEN coalesce(sum(net_revenue) FILTER (WHERE is_active), 0)::DOUBLE / count(*) FILTER (WHERE is_active)
       END AS aov
FROM f
WHERE order_date >= DATE '2025-01-01' AND order_date < DATE '2026-01-01' AND status_std <> 'DRAFT'
GROUP BY ALL
"""

WEEKDAY_HOUR_HEATMAP_SQL = f"""
WITH f AS ({_facts_sql()}),
a AS (
    SELECT isodow(timezone('UTC', created_at) + INTERVAL 7 HOUR) AS weekday,
           hour(timezone('UTC', created_at) + INTERVAL 7 HOUR) AS hour, count(*) AS n, sum(net_revenue) AS net
    FROM f WHERE is_active GROUP BY ALL
), g AS (SELECT w AS weekday, h AS hour FROM range(1, 8) t(w), range(0, 24) u(h))
SELECT g.weekday::INT AS weekday, g.hour::INT AS hour, coalesce(n, 0) AS orders,
       coalesce(net, 0)::DECIMAL(18, 2) AS net_sales
FROM g LEFT JOIN a USING (weekday, hour)
"""

REVENUE_BRIDGE_SQL = f"""
WITH f AS ({_facts_sql()}),
t AS (
    SELECT sum(gross_revenue) AS g, -sum(discount_amount) AS d, -sum(vat_amount) AS v, sum(net_revenue) AS n
    FROM f WHERE is_active AND order_date >= DATE '2025-01-01' AND order_date < DATE '2026-01-01'
)
SELECT 1 AS step_no, 'gross' AS step, g::DECIMAL(18, 2) AS amount FROM t
UNION ALL SELECT 2, 'discount', d::DECIMAL(18, 2) FROM t
UNION ALL SELECT 3, 'vat', v::DECIMAL(18, 2) FROM t
UNION ALL SELECT 4, 'net', n::DECIMAL(18, 2) FROM t
"""

ORDER_EXCEPTIONS_SQL = f"""
WITH f AS ({_facts_sql()}),
e AS (
    SELECT order_id, status_std, net_revenue,
           CASE WHEN net_revenue + vat_amount = 0 AND discount_amount > 0 THEN 'FULLY_DISCOUNTED'
                WHEN net_revenue < 0 THEN 'NEGATIVE_REVENUE'
                WHEN discount_amount > gross_revenue THEN 'DISCOUNT_ABOVE_GROSS'
                WHEN status_std = 'COMPLETED' AND payment_std <> 'PAID' THEN 'COMPLETED_UNPAID'
                WHEN payment_std = 'REFUNDED' THEN 'REFUNDED' END AS exception
    FROM f
)
SELECT order_id, exception, status_std, net_revenue FROM e WHERE exception IS NOT NULL
"""

PERIOD_COMPARE_SQL = f"""
WITH f AS ({_facts_sql()}),
o AS (
    SELECT *, order_date >= DATE '2025-12-02' AND order_date < DATE '2026-01-01' AS cur,
           order_date >= DATE '2025-11-02' AND order_date < DATE '2025-12-02' AS prev
    FROM f WHERE is_active
), g AS (
    SELECT source_id,
           coalesce(sum(net_revenue) FILTER (WHERE cur), 0)::DECIMAL(18, 2) AS net_current,
           coalesce(sum(net_revenue) FILTER (WHERE prev), 0)::DECIMAL(18, 2) AS net_previous,
           count(*) FILTER (WHERE cur) AS orders_current, count(*) FILTER (WHERE prev) AS orders_previous
    FROM o WHERE cur OR prev GROUP BY source_id
)
SELECT *, CASE WHEN net_previous <> 0 THEN (net_current - net_previous)::DOUBLE / net_previous::DOUBLE * 100 END
          AS pct_change
FROM g
"""

TIME_TO_STATE_SQL = """
WITH v AS (
    SELECT entity_id, payload, try_cast(trim(load_id) AS DECIMAL(38, 6)) AS load_num,
           try_cast(json_extract_string(payload, '$.modified_on') AS TIMESTAMPTZ) AS changed_at
    FROM order_log
    WHERE ltrim(payload) LIKE '{%' AND json_valid(payload)
      AND try_cast(json_extract_string(payload, '$.id') AS BIGINT) IS NOT NULL
), s AS (
    SELECT entity_id, changed_at,
           json_extract_string(payload, '$.status') AS st, json_extract_string(payload, '$.payment_status') AS ps,
           json_extract_string(payload, '$.fulfillment_status') AS fs,
           json_extract_string(payload, '$.packed_status') AS pk,
           json_extract_string(payload, '$.received_status') AS rc,
           try_cast(json_extract_string(payload, '$.total') AS DECIMAL(38, 6)) AS tot
    FROM v WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity_id, changed_at ORDER BY load_num DESC) = 1
), t AS (
    SELECT *, lag(st) OVER w AS pst, lag(ps) OVER w AS pps, lag(fs) OVER w AS pfs, lag(pk) OVER w AS ppk,
           lag(rc) OVER w AS prc, lag(tot) OVER w AS ptot, row_number() OVER w AS k
    FROM s WINDOW w AS (PARTITION BY entity_id ORDER BY changed_at)
), x AS (
    SELECT entity_id::BIGINT AS order_id, changed_at,
           CASE WHEN k = 1 THEN 'created'
                WHEN st = 'cancelled' AND pst IS DISTINCT FROM 'cancelled' THEN 'cancelled'
                WHEN st = 'completed' AND pst IS DISTINCT FROM 'completed' THEN 'completed'
                WHEN fs = 'shipped' AND pfs IS DISTINCT FROM 'shipped' THEN 'shipped'
                WHEN ps = 'paid' AND pps IS DISTINCT FROM 'paid' THEN 'payment_received'
                WHEN st IS DISTINCT FROM pst OR ps IS DISTINCT FROM pps OR fs IS DISTINCT FROM pfs
                  OR pk IS DISTINCT FROM ppk OR rc IS DISTINCT FROM prc OR tot IS DISTINCT FROM ptot THEN 'updated'
           END AS transition
    FROM t
), kept AS (SELECT * FROM x WHERE transition IS NOT NULL),
ends AS (
    SELECT order_id, arg_min(transition, changed_at) AS final_state, min(changed_at) AS end_at
    FROM kept WHERE transition IN ('completed', 'cancelled') GROUP BY order_id
), starts AS (
    SELECT order_id, coalesce(min(changed_at) FILTER (WHERE transition = 'created'), min(changed_at)) AS start_at
    FROM kept GROUP BY order_id
)
SELECT order_id, final_state, floor(epoch_us(end_at - start_at) / 3600000000)::BIGINT AS hours
FROM ends JOIN starts USING (order_id)
"""

ORDER_FULFILLMENTS_SQL = """
WITH v AS (
    SELECT payload, try_cast(json_extract_string(payload, '$.id') AS BIGINT) AS order_id,
           try_cast(trim(load_id) AS DECIMAL(38, 6)) AS load_num,
           try_cast(json_extract_string(payload, '$.modified_on') AS TIMESTAMPTZ) AS version
    FROM order_log
    WHERE ltrim(payload) LIKE '{%' AND json_valid(payload)
      AND try_cast(json_extract_string(payload, '$.id') AS BIGINT) IS NOT NULL
), f AS (
    SELECT order_id, load_num, version, unnest(json_extract(payload, '$.fulfillments[*]')) AS x FROM v
), t AS (
    SELECT try_cast(json_extract_string(x, '$.id') AS BIGINT) AS fulfillment_id, order_id,
           json_extract_string(x, '$.carrier') AS carrier, json_extract_string(x, '$.status') AS st,
           try_cast(json_extract_string(x, '$.shipped_on') AS TIMESTAMPTZ) AS shipped_at,
           try_cast(json_extract_string(x, '$.modified_on') AS TIMESTAMPTZ) AS modified,
           try_cast(json_extract_string(x, '$.cod_amount') AS DECIMAL(18, 2)) AS cod_amount, load_num, version
    FROM f
), w AS (
    SELECT * FROM t WHERE fulfillment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fulfillment_id ORDER BY version DESC NULLS LAST, load_num DESC) = 1
)
SELECT fulfillment_id, order_id, carrier,
       CASE st WHEN 'received' THEN 'DELIVERED' WHEN 'fulfilled' THEN 'SHIPPING' WHEN 'packed' THEN 'PACKED'
               WHEN 'cancelled' THEN 'CANCELLED' WHEN 'error' THEN 'FAILED' ELSE 'PENDING' END AS status_std,
       shipped_at, CASE WHEN st = 'received' THEN modified END AS delivered_at,
       date_diff('day', (timezone('UTC', shipped_at) + INTERVAL 7 HOUR)::DATE,
                 (timezone('UTC', CASE WHEN st = 'received' THEN modified END) + INTERVAL 7 HOUR)::DATE)::INT
           AS days_to_deliver,
       cod_amount
FROM w
"""

CARRIER_PERFORMANCE_SQL = f"""
WITH f AS ({ORDER_FULFILLMENTS_SQL})
SELECT CASE WHEN trim(carrier) IS NULL OR trim(carrier) = '' THEN 'UNKNOWN' ELSE trim(carrier) END AS carrier,
       count(*) AS shipments, count(*) FILTER (WHERE status_std = 'DELIVERED') AS delivered,
       count(*) FILTER (WHERE status_std = 'DELIVERED') / count(*) AS delivered_share,
       avg(days_to_deliver) AS mean_days
FROM f GROUP BY 1
"""

RETURN_COHORTS_SQL = f"""
WITH f AS ({_facts_sql()}),
o AS (SELECT f.*, s.order_code FROM f JOIN ({__import__('storefold.plans.orders', fromlist=['x']).ORDER_STATE_BUILD_SQL})
      s USING (order_id)),
m AS (SELECT * FROM (SELECT DISTINCT * FROM stock_moves)
      WHERE trans_type = 3 AND import_quantity - export_quantity <> 0 AND starts_with(document_code, 'SRN')),
r AS (
    SELECT date_trunc('month', o.order_date)::DATE AS order_month,
           date_trunc('month', (timezone('UTC', m.issued_at) + INTERVAL 7 HOUR)::DATE)::DATE AS return_month,
           count(DISTINCT o.order_id) AS returned_orders
    FROM m JOIN o ON o.order_code = 'SON' || substr(m.document_code, 4) GROUP BY 1, 2
), c AS (SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS cohort_orders FROM o GROUP BY 1)
SELECT order_month, return_month, returned_orders, cohort_orders, returned_orders / cohort_orders AS rate
FROM r JOIN c USING (order_month)
"""


def _pnl_sql() -> str:
    from storefold.plans.finance import ORDER_PNL_SQL

    return ORDER_PNL_SQL


def _fees_sql() -> str:
    from storefold.plans.finance import MARKETPLACE_FEES_SQL

    return MARKETPLACE_FEES_SQL


MARGIN_HISTOGRAM_SQL = f"""
WITH p AS (SELECT *, gross_profit / net_revenue::DOUBLE * 100 AS m FROM ({_pnl_sql()})
           WHERE coverage IN ('covered', 'zero_cost') AND net_revenue > 0),
b AS (SELECT CASE WHEN m < 0 THEN '<0' WHEN m < 25 THEN '0-25' WHEN m < 50 THEN '25-50' WHEN m < 75 THEN '50-75'
                  ELSE '75+' END AS band, net_revenue FROM p),
g AS (SELECT band, count(*) AS orders, sum(net_revenue) AS net FROM b GROUP BY band),
s AS (SELECT unnest(['<0', '0-25', '25-50', '50-75', '75+']) AS band)
SELECT band, coalesce(orders, 0) AS orders, coalesce(net, 0)::DECIMAL(18, 2) AS net_revenue FROM s LEFT JOIN g USING (band)
"""

RECONCILIATION_FUNNEL_SQL = f"""
WITH f AS ({_facts_sql()}), p AS ({_pnl_sql()}), fe AS ({_fees_sql()}),
c AS (SELECT f.order_id, p.coverage IN ('covered', 'zero_cost') AS costed, fe.order_id IS NOT NULL AS has_fees
      FROM f LEFT JOIN p USING (order_id) LEFT JOIN (SELECT DISTINCT order_id FROM fe) fe USING (order_id)
      WHERE f.status_std = 'COMPLETED'),
t AS (SELECT count(*) AS a, count(*) FILTER (WHERE costed) AS b, count(*) FILTER (WHERE has_fees) AS c,
             count(*) FILTER (WHERE costed AND has_fees) AS d FROM c)
SELECT 1 AS stage_no, 'all' AS stage, a AS orders FROM t UNION ALL SELECT 2, 'costed', b FROM t
UNION ALL SELECT 3, 'with_fees', c FROM t UNION ALL SELECT 4, 'both', d FROM t
"""

LOSS_MAKERS_SQL = f"""
WITH p AS ({_pnl_sql()}), fe AS ({_fees_sql()}),
j AS (SELECT p.order_id, fe.settlement, p.cost, p.cost - fe.settlement AS shortfall
      FROM p JOIN fe USING (order_id) WHERE p.cost IS NOT NULL AND p.cost - fe.settlement > 0)
SELECT row_number() OVER (ORDER BY shortfall DESC, order_id)::INT AS rank, order_id, settlement, cost, shortfall
FROM j QUALIFY rank <= 20
"""


def _lines_sql() -> str:
    from storefold.plans.orders import ORDER_LINES_FACT_SQL

    return ORDER_LINES_FACT_SQL


RECEIVABLES_AGING_SQL = f"""
WITH f AS ({_facts_sql()}),
c AS ({__import__('storefold.plans.orders', fromlist=['x']).CUSTOMER_STATE_BUILD_SQL}),
o AS (SELECT f.*, date_diff('day', f.order_date, DATE '2026-01-01') AS age FROM f LEFT JOIN c USING (customer_id)
      WHERE f.is_active AND (f.source_id = 16 OR c.group_name IN ('wholesale', 'partner'))
        AND f.payment_std IN ('UNPAID', 'PARTIALLY_PAID', 'PENDING'))
SELECT CASE WHEN age <= 7 THEN '0-7' WHEN age <= 14 THEN '8-14' WHEN age <= 30 THEN '15-30' ELSE '31+' END AS bucket,
       count(*) AS orders, sum(net_revenue + vat_amount - collected)::DECIMAL(18, 2) AS outstanding
FROM o GROUP BY 1
"""

PROMOTION_ROI_SQL = f"""
WITH o AS (SELECT * FROM ({_facts_sql()}) WHERE is_active AND order_date >= DATE '2025-01-01'
           AND order_date < DATE '2026-01-01'),
g AS (SELECT source_id, avg(net_revenue::DOUBLE) FILTER (WHERE discount_amount = 0) AS baseline_aov,
             count(*) FILTER (WHERE discount_amount > 0) AS discounted_orders,
             coalesce(sum(net_revenue::DOUBLE) FILTER (WHERE discount_amount > 0), 0) AS dnet,
             coalesce(sum(discount_amount) FILTER (WHERE discount_amount > 0), 0)::DECIMAL(18, 2) AS discount
      FROM o GROUP BY source_id)
SELECT source_id, baseline_aov, discounted_orders,
       CASE WHEN baseline_aov IS NOT NULL THEN dnet - discounted_orders * baseline_aov END AS uplift, discount,
       CASE WHEN discount <> 0 AND baseline_aov IS NOT NULL
            THEN (dnet - discounted_orders * baseline_aov - discount::DOUBLE) / discount::DOUBLE END AS roi
FROM g
"""

TOP_MOVERS_SQL = f"""
WITH l AS (SELECT x.*, (timezone('UTC', s.created_at) + INTERVAL 7 HOUR)::DATE AS d
           FROM ({_lines_sql()}) x JOIN ({__import__('storefold.plans.orders', fromlist=['x']).ORDER_STATE_BUILD_SQL}) s
           USING (order_id) WHERE x.is_active AND x.line_amount > 0),
g AS (SELECT sku,
             coalesce(sum(line_net) FILTER (WHERE d >= DATE '2025-12-02' AND d < DATE '2026-01-01'), 0)::DECIMAL(18, 2)
                 AS current,
             coalesce(sum(line_net) FILTER (WHERE d >= DATE '2025-11-02' AND d < DATE '2025-12-02'), 0)::DECIMAL(18, 2)
                 AS previous
      FROM l WHERE d >= DATE '2025-11-02' AND d < DATE '2026-01-01' GROUP BY sku)
SELECT row_number() OVER (ORDER BY current - previous DESC, sku)::INT AS rank, sku, current, previous,
       (current - previous)::DECIMAL(18, 2) AS growth,
       CASE WHEN previous <> 0 THEN (current - previous)::DOUBLE / previous::DOUBLE * 100 END AS pct
FROM g QUALIFY rank <= 10
"""

RETURN_HOTSPOTS_SQL = f"""
WITH o AS (SELECT f.order_id, s.order_code FROM ({_facts_sql()}) f
           JOIN ({__import__('storefold.plans.orders', fromlist=['x']).ORDER_STATE_BUILD_SQL}) s USING (order_id)),
l AS (SELECT DISTINCT order_id, sku FROM ({_lines_sql()})),
m AS (SELECT DISTINCT 'SON' || substr(document_code, 4) AS order_code, sku FROM (SELECT DISTINCT * FROM stock_moves)
      WHERE trans_type = 3 AND import_quantity - export_quantity <> 0 AND starts_with(document_code, 'SRN')),
r AS (SELECT DISTINCT o.order_id, m.sku FROM m JOIN o USING (order_code)),
g AS (SELECT l.sku, count(*) AS orders, count(r.order_id) AS returned FROM l LEFT JOIN r USING (order_id, sku)
      GROUP BY l.sku HAVING count(*) >= 3)
SELECT sku, orders, returned, returned / orders AS rate,
       CASE WHEN returned / orders > 0.10 THEN 'INVESTIGATE' WHEN returned / orders > 0.05 THEN 'MONITOR' ELSE 'OK' END
           AS action
FROM g
"""

TARGET_PACING_SQL = f"""
WITH f AS ({_facts_sql()}),
a AS (SELECT coalesce(sum(net_revenue), 0)::DECIMAL(18, 2) AS actual FROM f
      WHERE is_active AND created_at >= TIMESTAMPTZ '2025-11-30 17:00:00+00'
        AND created_at < TIMESTAMPTZ '2025-12-17 17:00:00+00')
SELECT DATE '2025-12-01' AS month, 1000000000::DECIMAL(18, 2) AS target, actual, 17 AS elapsed,
       (actual::DOUBLE / 1000000000) / (17 / 31) AS pace_index, actual::DOUBLE / 17 * 31 AS forecast,
       (1000000000 - actual::DOUBLE) / 14 AS required_daily
FROM a
"""
