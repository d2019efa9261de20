"""Catalogue, price, stock and SKU jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefold.operators import products as pr
from storefold.plans.model import Model

AS_OF = "2026-01-01"


def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Variants from each product's latest capture, plus order-only variants from their latest line."""
    return Model(spark, root).product_dimension.select(*pr.PRODUCT_DIMENSION_COLUMNS)


def price_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily price per variant and price list with a 06:00 local cutoff."""
    return pr.price_daily(Model(spark, root).capture_variants)


def stock_position_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily stock position per variant and location with a 06:00 local cutoff."""
    return pr.stock_position_daily(Model(spark, root).capture_variants)


def inventory_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Stock value per variant, location and day at moving-average cost."""
    return pr.inventory_snapshot(Model(spark, root).capture_variants)


def price_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Price history as validity intervals per variant.

    Intervals of a variant may not overlap and at most one may be current;
    the job stops otherwise.
    """
    from storefold.operators.quality import interval_overlaps
    from storefold.plans.publishing import require_none

    m = Model(spark, root, reuse=True)
    iv = m.shared(pr.price_intervals(m.capture_variants), "price-intervals")
    require_none(interval_overlaps(iv), "price intervals overlap or have several current rows")
    return iv


def price_margins(spark: SparkSession, root: str) -> DataFrame:
    """Implied margin of the current retail price over the purchase price."""
    return pr.price_margins(Model(spark, root).capture_variants)


def stock_movement_facts(spark: SparkSession, root: str) -> DataFrame:
    """Canonical stock movements with signed quantity, direction, cost of sales and local day."""
    return Model(spark, root).stock_movements.select(*pr.STOCK_MOVEMENT_COLUMNS)


def inventory_balance(spark: SparkSession, root: str) -> DataFrame:
    """Day-close stock balance per variant and location as validity intervals."""
    return pr.inventory_balance(Model(spark, root).lake.stock_moves)


def inventory_health(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Stock on hand, days of supply, slow and dead flags and capital at risk per variant."""
    m = Model(spark, root, reuse=True)
    return pr.inventory_health(m.capture_variants, m.product_dimension, m.order_lines, as_of)


def sku_monthly(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """SKU by month sales over 24 closed months."""
    return Model(spark, root).sku_monthly(as_of)


def velocity_trend(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Latest month's velocity against the three-month mean per SKU."""
    return pr.velocity_trend(Model(spark, root).sku_monthly(as_of), as_of)


def discount_dependency(spark: SparkSession, root: str) -> DataFrame:
    """Share of list value given away as line discount per SKU."""
    return pr.discount_dependency(Model(spark, root).order_lines)


def gift_profile(spark: SparkSession, root: str) -> DataFrame:
    """How often each SKU is given as a gift, overall and in multi-line baskets."""
    return pr.gift_profile(Model(spark, root).order_lines)


def abc_classes(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """ABC classes by cumulative revenue share over 24 closed months."""
    return pr.abc_classes(Model(spark, root).sku_monthly(as_of))


def sku_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Pack SKU to base SKU and unit multiplier, confirmed against the accounting ledger."""
    return Model(spark, root).sku_aliases


def supply_depletion(spark: SparkSession, root: str) -> DataFrame:
    """When each customer's stacked supply of a product runs out."""
    return Model(spark, root, reuse=True).supply_depletion


def price_as_of_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines valued at the list price in effect on the order date."""
    m = Model(spark, root)
    return pr.price_as_of_lines(m.order_lines, m.capture_variants)


# Reference statements in DuckDB SQL over the raw tables, used to test the jobs above.

_CAPTURES = """
    SELECT captured_at, capture_run_id, unnest(json_extract(payload, '$.variants[*]')) AS v
    FROM (SELECT DISTINCT ON (capture_run_id, entity_id) * FROM product_snapshots)
"""

PRICE_DAILY_SQL = f"""
WITH c AS ({_CAPTURES}),
p AS (
    SELECT try_cast(json_extract_string(v, '$.id') AS BIGINT) AS variant_id, captured_at, capture_run_id,
           unnest(json_extract(v, '$.variant_prices[*]')) AS x
    FROM c
)
SELECT variant_id, json_extract_string(x, '$.code') AS price_list,
       (timezone('UTC', captured_at) + INTERVAL 1 HOUR)::DATE AS snapshot_date,
       try_cast(json_extract_string(x, '$.value') AS DECIMAL(18, 2)) AS price, captured_at
FROM p
QUALIFY row_number() OVER (PARTITION BY variant_id, price_list, snapshot_date
                           ORDER BY captured_at DESC, capture_run_id DESC) = 1
"""

STOCK_POSITION_DAILY_SQL = f"""
WITH c AS ({_CAPTURES}),
p AS (
    SELECT try_cast(json_extract_string(v, '$.id') AS BIGINT) AS variant_id, captured_at, capture_run_id,
           unnest(json_extract(v, '$.inventories[*]')) AS x
    FROM c
)
SELECT variant_id, try_cast(json_extract_string(x, '$.location_id') AS BIGINT) AS location_id,
       (timezone('UTC', captured_at) + INTERVAL 1 HOUR)::DATE AS snapshot_date,
       try_cast(json_extract_string(x, '$.on_hand') AS DECIMAL(18, 4)) AS on_hand,
       try_cast(json_extract_string(x, '$.available') AS DECIMAL(18, 4)) AS available,
       try_cast(json_extract_string(x, '$.committed') AS DECIMAL(18, 4)) AS committed
FROM p
QUALIFY row_number() OVER (PARTITION BY variant_id, location_id, snapshot_date
                           ORDER BY captured_at DESC, capture_run_id DESC) = 1
"""

INVENTORY_BALANCE_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_moves),
d AS (
    SELECT variant_id, location_id, (timezone('UTC', issued_at) + INTERVAL 7 HOUR)::DATE AS day, onhand, mac
    FROM m
    QUALIFY row_number() OVER (PARTITION BY variant_id, location_id, day
                               ORDER BY issued_at DESC, try_cast(entity_id AS DECIMAL(38, 0)) DESC NULLS LAST) = 1
)
SELECT variant_id, location_id, day AS valid_from,
       coalesce(lead(day) OVER (PARTITION BY variant_id, location_id ORDER BY day) - 1, DATE '9999-12-31')
           AS valid_to,
       onhand AS on_hand, onhand * mac AS close_value, onhand < 0 AS is_negative
FROM d
"""


def _lines_sql() -> str:
    from storefold.plans.orders import ORDER_LINES_FACT_SQL

    return ORDER_LINES_FACT_SQL


GIFT_PROFILE_SQL = f"""
WITH l AS (SELECT * FROM ({_lines_sql()}) WHERE is_active),
n AS (SELECT order_id, count(*) AS k FROM l GROUP BY order_id)
SELECT sku, count(*) AS lines, count(*) FILTER (WHERE is_gift) AS gift_lines,
       count(*) FILTER (WHERE is_gift) / count(*) AS gift_rate,
       count(*) FILTER (WHERE k >= 2) AS multi_lines, count(*) FILTER (WHERE k >= 2 AND is_gift) AS multi_gift_lines,
       CASE WHEN count(*) FILTER (WHERE k >= 2) > 0
            THEN count(*) FILTER (WHERE k >= 2 AND is_gift) / count(*) FILTER (WHERE k >= 2) END AS multi_gift_rate
FROM l JOIN n USING (order_id) GROUP BY sku
"""

DISCOUNT_DEPENDENCY_SQL = f"""
WITH l AS (SELECT * FROM ({_lines_sql()}) WHERE is_active),
a AS (SELECT sku, sum(discount_amount)::DECIMAL(18, 2) AS discount, sum(line_net)::DECIMAL(18, 2) AS net
      FROM l GROUP BY sku)
SELECT sku, discount, net,
       CASE WHEN net + discount <> 0 THEN discount::DOUBLE / (net + discount)::DOUBLE END AS dependency,
       CASE WHEN discount::DOUBLE / nullif((net + discount)::DOUBLE, 0) > 0.4 THEN 'HEAVY'
            WHEN discount::DOUBLE / nullif((net + discount)::DOUBLE, 0) > 0.1 THEN 'LIGHT'
            WHEN net + discount <> 0 THEN 'NONE' END AS band
FROM a
"""

PRICE_MARGINS_SQL = f"""
WITH c AS ({_CAPTURES}),
v AS (
    SELECT try_cast(json_extract_string(v, '$.id') AS BIGINT) AS variant_id, captured_at, capture_run_id,
           (SELECT try_cast(json_extract_string(x, '$.value') AS DECIMAL(18, 2))
            FROM unnest(json_extract(v, '$.variant_prices[*]')) t(x)
            WHERE json_extract_string(x, '$.code') = 'RETAIL' LIMIT 1) AS retail_price,
           (SELECT try_cast(json_extract_string(x, '$.value') AS DECIMAL(18, 2))
            FROM unnest(json_extract(v, '$.variant_prices[*]')) t(x)
            WHERE json_extract_string(x, '$.code') = 'IMPORT' LIMIT 1) AS import_price
    FROM c
), l AS (
    SELECT * FROM v
    QUALIFY row_number() OVER (PARTITION BY variant_id ORDER BY captured_at DESC, capture_run_id DESC) = 1
)
SELECT variant_id, retail_price, import_price,
       (retail_price - import_price)::DOUBLE / retail_price::DOUBLE AS implied_margin,
       retail_price < import_price AS below_cost
FROM l WHERE retail_price > 0 AND import_price > 0
"""

INVENTORY_SNAPSHOT_SQL = f"""
WITH c AS ({_CAPTURES}),
p AS (
    SELECT try_cast(json_extract_string(v, '$.id') AS BIGINT) AS variant_id, captured_at, capture_run_id,
           unnest(json_extract(v, '$.inventories[*]')) AS x
    FROM c
), t AS (
    SELECT variant_id, try_cast(json_extract_string(x, '$.location_id') AS BIGINT) AS location_id,
           (timezone('UTC', captured_at) + INTERVAL 7 HOUR)::DATE AS snapshot_date,
           try_cast(json_extract_string(x, '$.on_hand') AS DECIMAL(18, 4)) AS on_hand,
           try_cast(json_extract_string(x, '$.committed') AS DECIMAL(18, 4)) AS committed,
           try_cast(json_extract_string(x, '$.mac') AS DOUBLE) AS mac
    FROM p
    QUALIFY row_number() OVER (PARTITION BY variant_id, location_id, snapshot_date
                               ORDER BY captured_at DESC, capture_run_id DESC) = 1
)
SELECT *, CASE WHEN on_hand > 0 THEN on_hand::DOUBLE * mac ELSE 0 END AS on_hand_value,
       CASE WHEN committed > 0 THEN committed::DOUBLE * mac ELSE 0 END AS committed_value
FROM t
"""

SKU_MONTHLY_SQL = f"""
WITH l AS (
    SELECT x.*, f.source_id, (timezone('UTC', s.created_at) + INTERVAL 7 HOUR)::DATE AS d
    FROM ({_lines_sql()}) x
    JOIN (SELECT order_id, source_id FROM ({__import__('storefold.plans.orders', fromlist=['x']).ORDER_FACTS_SQL})) f
      USING (order_id)
    JOIN (SELECT order_id, created_at FROM ({__import__('storefold.plans.orders', fromlist=['x']).ORDER_STATE_BUILD_SQL}))
      s USING (order_id)
    WHERE x.is_active AND x.line_amount > 0 AND d >= DATE '2024-01-01' AND d < DATE '2026-01-01'
), p AS (
    SELECT sku, date_trunc('month', d)::DATE AS month, sum(quantity)::DECIMAL(18, 2) AS units,
           sum(line_net)::DECIMAL(18, 2) AS revenue, count(DISTINCT order_id) AS orders,
           count(DISTINCT d)::INT AS sale_days, max(d) AS last_sale_date
    FROM l GROUP BY ALL
), src AS (
    SELECT sku, month, arg_min(source_id, (-r, source_id)) AS top_source FROM (
        SELECT sku, date_trunc('month', d)::DATE AS month, source_id, sum(line_net) AS r FROM l GROUP BY ALL
    ) GROUP BY ALL
), ret AS (
    SELECT sku, date_trunc('month', (timezone('UTC', issued_at) + INTERVAL 7 HOUR)::DATE)::DATE AS month,
           sum(import_quantity) AS returned_units
    FROM (SELECT DISTINCT * FROM stock_moves) WHERE trans_type = 3 AND import_quantity - export_quantity <> 0
    GROUP BY ALL
), j AS (
    SELECT p.*, src.top_source, coalesce(ret.returned_units, 0) AS returned_units,
           sum(revenue) OVER (PARTITION BY p.month) AS total,
           max(CASE WHEN rn = 200 THEN revenue END) OVER (PARTITION BY p.month) AS floor
    FROM (SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, sku) AS rn FROM p) p
    LEFT JOIN src USING (sku, month) LEFT JOIN ret USING (sku, month)
)
SELECT sku, month, units, revenue, orders, sale_days, units::DOUBLE / sale_days AS daily_velocity, returned_units,
       CASE WHEN units <> 0 THEN returned_units / units::DOUBLE END AS return_rate,
       CASE WHEN total <> 0 THEN revenue::DOUBLE / total::DOUBLE END AS revenue_share, top_source, last_sale_date,
       date_diff('day', last_sale_date, last_day(month)) > 14 AND coalesce(revenue < floor, false) AS is_slow
FROM j
"""

ABC_CLASSES_SQL = f"""
WITH r AS (SELECT sku, sum(revenue)::DECIMAL(18, 2) AS revenue FROM ({SKU_MONTHLY_SQL}) GROUP BY sku),
p AS (SELECT * FROM r WHERE revenue > 0),
c AS (SELECT sku, revenue, sum(revenue) OVER (ORDER BY revenue DESC, sku ROWS UNBOUNDED PRECEDING)::DOUBLE
                           / sum(revenue) OVER ()::DOUBLE AS cum_share FROM p)
SELECT sku, revenue, cum_share,
       CASE WHEN cum_share <= 0.80 THEN 'A' WHEN cum_share <= 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM c
"""

VELOCITY_TREND_SQL = f"""
WITH m AS (SELECT * FROM ({SKU_MONTHLY_SQL}) WHERE month >= DATE '2025-10-01' AND month < DATE '2026-01-01'),
a AS (
    SELECT sku, count(*)::INT AS months_with_sales, avg(daily_velocity) AS mean_v,
           max(daily_velocity) FILTER (WHERE month = DATE '2025-12-01') AS last_v
    FROM m GROUP BY sku
)
SELECT sku, months_with_sales, CASE WHEN months_with_sales = 3 THEN last_v / mean_v END AS ratio,
       CASE WHEN months_with_sales < 3 THEN NULL WHEN last_v / mean_v > 1.15 THEN 'ACCELERATING'
            WHEN last_v / mean_v < 0.85 THEN 'DECELERATING' ELSE 'STABLE' END AS trend
FROM a
"""
