"""Finance jobs: ledgers, settlements, cost reconciliation, overhead, P&L, cash and budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.operators import finance as fi
from storefold.operators import ledger as lg
from storefold.operators import sheets as sh
from storefold.operators.incremental import reload_ledger_months
from storefold.operators.publish import scratch_dir
from storefold.plans.model import Model
from storefold.plans.publishing import publish, require_none

OVERHEAD_AS_OF = "2025-12-15"
BUDGET_AS_OF = "2025-07-01"


def sales_ledger_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Sales-ledger rows as numbered invoice lines with cost group, service flag and gross profit (published)."""
    return publish(spark, "sales_ledger_lines", Model(spark, root).ledger_lines.select(*lg.SALES_LEDGER_COLUMNS))


def ledger_footer_check(spark: SparkSession, root: str) -> DataFrame:
    """Each sales-ledger file's footer claim of cost of goods against the sum of its lines."""
    return lg.ledger_footer_check(Model(spark, root).lake.ledger_sales)


def sectioned_ledger_normalize(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Printed account-ledger sheets as postings, without parent accounts that repeat their children.

    The postings are loaded into ``table``, a folder partitioned by year and month (a new one unless given), where each file
    replaces only the months it touches. Sections whose printed totals are wrong are published as ``ledger_sheet_issues``.
    """
    rows = sh.sheet_rows(Model(spark, root).lake.ledger_sheets)
    publish(spark, "ledger_sheet_issues", sh.total_issues(rows))
    lines = sh.sectioned_postings(rows)
    path = table or scratch_dir(spark, "ledger-sheets")
    reload_ledger_months(spark, lines, path, "posting_date")
    return spark.read.schema(lines.schema).parquet(path).select(*sh.LINE_COLUMNS)


def settlement_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Marketplace settlement reports cleaned to one row per report and settled order.

    Published beside it: the SKU rows with their order's payout date
    (``settlement_sku_rows``) and the money cells that do not parse (``settlement_bad_money``).
    """
    rows = Model(spark, root).lake.settlement_rows
    publish(spark, "settlement_sku_rows", lg.settlement_sku_rows(rows))
    publish(spark, "settlement_bad_money", lg.settlement_orders(rows).select(
        "source_file", "order_code", "row_no", F.explode("bad_money").alias("column")))
    return lg.settlement_normalize(rows)


def cogs_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stock cost of sales less returns against ledger cost of goods, per order and SKU."""
    return Model(spark, root).cogs_reconciliation


def cogs_by_order(spark: SparkSession, root: str) -> DataFrame:
    """Per-order roll-up of the cost reconciliation."""
    return fi.cogs_by_order(Model(spark, root).cogs_reconciliation)


def promo_goods_cost(spark: SparkSession, root: str) -> DataFrame:
    """Cost of goods given away: order SKUs with zero revenue, flagged when never invoiced."""
    m = Model(spark, root)
    return fi.promo_goods_cost(m.order_facts, m.order_lines, m.cogs_reconciliation, m.ledger_lines)


def promo_cost_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly total of ledger promotion cost."""
    return lg.promo_cost_monthly(Model(spark, root).ledger_lines)


def marketplace_fees(spark: SparkSession, root: str) -> DataFrame:
    """Per marketplace order: fee, tax, shipping and voucher totals and the settled amount."""
    return Model(spark, root).marketplace_fees.select(*fi.MARKETPLACE_FEE_COLUMNS)


def overhead_pools(spark: SparkSession, root: str) -> DataFrame:
    """Monthly overhead pools from the account ledger."""
    return Model(spark, root).overhead_pools


def overhead_allocation(spark: SparkSession, root: str, as_of: str = OVERHEAD_AS_OF) -> DataFrame:
    """Overhead pools allocated to shipped or completed orders; the open month estimated.

    Closed-month allocations must add up to their pools within one unit;
    the job stops otherwise.
    """
    m = Model(spark, root, reuse=True)
    alloc = m.overhead_allocation(as_of)
    checks = fi.closure_checks(m.order_facts, m.overhead_pools, alloc, as_of)
    require_none(checks.filter("NOT closed"), "overhead allocations do not close")
    return alloc


def closure_checks(spark: SparkSession, root: str, as_of: str = OVERHEAD_AS_OF) -> DataFrame:
    """Closed-month overhead allocations against their pools, within one unit."""
    m = Model(spark, root, reuse=True)
    return fi.closure_checks(m.order_facts, m.overhead_pools, m.overhead_allocation(as_of), as_of)


def order_pnl(spark: SparkSession, root: str, as_of: str = OVERHEAD_AS_OF) -> DataFrame:
    """Order profit and loss: gross, channel and fully loaded profit."""
    return Model(spark, root, reuse=True).order_pnl(as_of).select(*fi.ORDER_PNL_COLUMNS)


def channel_pl_monthly(spark: SparkSession, root: str, as_of: str = OVERHEAD_AS_OF) -> DataFrame:
    """Monthly profit and loss per sales channel, published once the overhead of closed months adds up."""
    m = Model(spark, root, reuse=True)
    closure = fi.closure_checks(m.order_facts, m.overhead_pools, m.overhead_allocation(as_of), as_of)
    require_none(closure.filter("NOT closed"), "overhead of closed months differs from its pools")
    return publish(spark, "channel_pl_monthly", fi.channel_pl_monthly(m.order_pnl(as_of)))


def cash_bridge(spark: SparkSession, root: str, first: str = "2025-10", last: str = "2025-12") -> DataFrame:
    """From opening to closing cash over a range of months, by cash-flow line."""
    m = Model(spark, root)
    return fi.cash_bridge(m.cash_movements, m.account_balances, first, last)


def cost_ledger(spark: SparkSession, root: str, as_of: str = OVERHEAD_AS_OF) -> DataFrame:
    """Positive costs by order and cost type."""
    m = Model(spark, root, reuse=True)
    return fi.cost_ledger(m.order_pnl(as_of), m.order_facts, m.order_state, m.settlement_orders)


def customer_economics(spark: SparkSession, root: str, as_of: str = OVERHEAD_AS_OF) -> DataFrame:
    """Lifetime gross profit and contribution per customer over costed orders."""
    return fi.customer_economics(Model(spark, root).order_pnl(as_of))


def return_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Marketplace refunds spread over the order's paid SKUs by revenue share."""
    m = Model(spark, root, reuse=True)
    return fi.return_allocation(m.marketplace_fees, m.order_facts, m.order_lines)


def cash_movements(spark: SparkSession, root: str) -> DataFrame:
    """Cash-account postings with direction, signed amount, transfer flag and cash-flow line."""
    return Model(spark, root).cash_movements


def account_balances(spark: SparkSession, root: str) -> DataFrame:
    """Monthly account debits, credits, opening and closing balances."""
    return Model(spark, root).account_balances


def account_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Chart of accounts with parent by longest code prefix, depth and cash flag."""
    return fi.account_hierarchy(Model(spark, root).postings)


def budget_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    """Recurring cash budget against actual cash movements by month."""
    m = Model(spark, root)
    return fi.budget_vs_actual(m.cash_movements, m.lake.cash_budget)


def unbudgeted_actuals(spark: SparkSession, root: str) -> DataFrame:
    """Actual cash movements that match no recurring budget row."""
    m = Model(spark, root)
    return fi.unbudgeted_actuals(m.cash_movements, m.lake.cash_budget)


def cash_forecast(spark: SparkSession, root: str, as_of: str = BUDGET_AS_OF) -> DataFrame:
    """Month-end cash forecast from the last actual balance and planned net flows."""
    m = Model(spark, root)
    return fi.cash_forecast(m.account_balances, m.lake.cash_budget, as_of)


def reserve_status(spark: SparkSession, root: str, as_of: str = BUDGET_AS_OF) -> DataFrame:
    """Progress and required monthly top-up of each cash reserve."""
    return fi.reserve_status(Model(spark, root).lake.cash_budget, as_of)


def budget_suggestions(spark: SparkSession, root: str, as_of: str = BUDGET_AS_OF) -> DataFrame:
    """Suggested next-month budget per line."""
    m = Model(spark, root)
    bva = fi.budget_vs_actual(m.cash_movements, m.lake.cash_budget)
    return fi.budget_suggestions(bva, m.lake.cash_budget, fi.reserve_status(m.lake.cash_budget, as_of), as_of)


def budget_checks(spark: SparkSession, root: str) -> DataFrame:
    """Months where a parent account and one of its children are both budgeted."""
    return fi.budget_checks(Model(spark, root).lake.cash_budget)


def budget_month_merge(spark: SparkSession, root: str, as_of: str = "2025-01-01",
                       uplift: int = 1_000_000) -> DataFrame:
    """Merge a new budget sheet into the stored budget: only current and later months change.

    The job stops when an amount of the new sheet is not a whole number.

    The new sheet here is the stored budget with every planned amount raised by ``uplift``.
    """
    stored = Model(spark, root).lake.cash_budget
    new = stored.withColumn("planned_amount", F.col("planned_amount") + F.lit(uplift))
    require_none(fi.broken_amounts(new), "budget amounts that are not whole numbers")
    return fi.budget_month_merge(stored, new, as_of)


def service_revenue(spark: SparkSession, root: str, as_of: str = "2026-01-01") -> DataFrame:
    """Trailing 12-month revenue and status per service line."""
    return fi.service_revenue(Model(spark, root).ledger_lines, as_of)


# Reference statements in DuckDB SQL over the raw tables, used to test the jobs above.

SALES_LEDGER_NORMALIZE_SQL = """
WITH r AS (
    SELECT * FROM ledger_sales
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY source_file)
), v AS (SELECT * FROM r WHERE voucher_no IS NOT NULL)
SELECT source_file, voucher_no,
       row_number() OVER (PARTITION BY source_file, voucher_no ORDER BY row_no)::INT AS line_no,
       posting_date,
       CASE WHEN length(invoice_no) < 8 THEN lpad(invoice_no, 8, '0') ELSE invoice_no END AS invoice_no,
       product_code, order_ref,
       coalesce(lower(trim(promo_mark)) = 'x', false) AS is_promo,
       CASE WHEN starts_with(trim(cogs_account), '632') THEN 'goods'
            WHEN starts_with(trim(cogs_account), '642') THEN 'promo' END AS cost_group,
       coalesce(starts_with(product_code, 'DV-'), false) AS is_service,
       revenue_gross - coalesce(discount_amount, 0) AS net_revenue, cogs_amount,
       revenue_gross - coalesce(discount_amount, 0) - cogs_amount AS gross_profit,
       CASE WHEN revenue_gross - coalesce(discount_amount, 0) <> 0
            THEN (revenue_gross - coalesce(discount_amount, 0) - cogs_amount)::DOUBLE
                 / (revenue_gross - coalesce(discount_amount, 0)) END AS margin
FROM v
"""

LEDGER_FOOTER_CHECK_SQL = """
WITH r AS (
    SELECT * FROM ledger_sales
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY source_file)
), foot AS (
    SELECT source_file, cogs_amount AS claimed_cogs FROM r WHERE voucher_no IS NULL
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY row_no DESC) = 1
), lines AS (
    SELECT source_file, coalesce(sum(cogs_amount) FILTER (WHERE voucher_no IS NOT NULL), 0)::BIGINT AS line_cogs
    FROM r GROUP BY source_file
)
SELECT source_file, claimed_cogs, line_cogs, line_cogs - claimed_cogs AS difference,
       line_cogs - claimed_cogs = 0 AS matches
FROM lines LEFT JOIN foot USING (source_file)
"""


def _money(col: str) -> str:
    t = f"trim({col})"
    c = f"replace(replace({t}, ',', ''), '.', '')"
    return (f"CASE WHEN {col} IS NULL OR {t} = '' OR {t} = '-' THEN 0 "
            f"WHEN regexp_full_match({c}, '-?[0-9]+') THEN {c}::BIGINT END")


SETTLEMENT_NORMALIZE_SQL = f"""
WITH r AS (
    SELECT * FROM settlement_rows
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY source_file)
), o AS (SELECT * FROM r WHERE lower(trim(row_grain)) = 'order'),
s AS (SELECT source_file, order_code, count(*)::INT AS n FROM r WHERE lower(trim(row_grain)) = 'sku' GROUP BY ALL)
SELECT o.source_file, o.order_code, try_cast(trim(payout_released_at) AS DATE) AS payout_date,
       {_money('total_paid_amount')} AS total_paid, {_money('refund_amount')} AS refund,
       {_money('fixed_fee')} + {_money('service_fee')} + {_money('payment_fee')} + {_money('affiliate_fee')} AS fees,
       {_money('vat_tax')} + {_money('personal_income_tax')} AS taxes,
       {_money('shipping_fee_paid_by_buyer')} + {_money('shipping_fee_actual')} + {_money('shipping_subsidy')}
           AS shipping_net,
       {_money('seller_voucher_discount')} AS seller_voucher,
       coalesce(s.n, 0) AS sku_rows
FROM o LEFT JOIN s USING (source_file, order_code)
"""

_POSTINGS = """
    SELECT * REPLACE (trim(account) AS account, trim(offset_account) AS offset_account) FROM ledger_postings
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY source_file)
"""

CASH_MOVEMENTS_SQL = f"""
WITH p AS ({_POSTINGS})
SELECT source_file, row_no, posting_date, account, offset_account,
       CASE WHEN debit - credit > 0 THEN 'IN' ELSE 'OUT' END AS direction, debit - credit AS signed_amount,
       coalesce(starts_with(offset_account, '111') OR starts_with(offset_account, '112'), false) AS internal_transfer,
       CASE WHEN starts_with(offset_account, '511') OR starts_with(offset_account, '131') THEN 'SALES_RECEIPTS'
            WHEN starts_with(offset_account, '331') OR starts_with(offset_account, '156') THEN 'SUPPLIERS'
            WHEN starts_with(offset_account, '641') OR starts_with(offset_account, '642') THEN 'OPERATING_EXPENSES'
            WHEN starts_with(offset_account, '811') THEN 'OTHER'
            WHEN starts_with(offset_account, '111') OR starts_with(offset_account, '112') THEN 'TRANSFER'
            ELSE 'UNMAPPED' END AS cash_flow_line
FROM p
WHERE (starts_with(account, '111') OR starts_with(account, '112')) AND debit - credit <> 0
"""

ACCOUNT_BALANCES_SQL = f"""
WITH p AS ({_POSTINGS})
SELECT account, date_trunc('month', posting_date)::DATE AS month, sum(debit)::BIGINT AS debit,
       sum(credit)::BIGINT AS credit, arg_min(opening_balance, (row_no, source_file)) AS opening,
       arg_max(debit_balance - credit_balance, (row_no, source_file)) AS closing
FROM p GROUP BY ALL
"""

OVERHEAD_POOLS_SQL = f"""
WITH p AS ({_POSTINGS}),
m AS (
    SELECT *, CASE WHEN starts_with(account, '6421') THEN 'STAFF'
                   WHEN starts_with(account, '6422') OR starts_with(account, '6423') THEN 'OCCUPANCY'
                   WHEN starts_with(account, '6427') OR starts_with(account, '6428') THEN 'SERVICES'
                   WHEN starts_with(account, '6411') THEN 'MARKETING'
                   WHEN starts_with(account, '6417') THEN 'LOGISTICS'
                   WHEN starts_with(account, '811') THEN 'OTHER' END AS pool
    FROM p
    WHERE NOT coalesce(starts_with(offset_account, '911'), false) AND posting_date >= DATE '2024-01-01'
)
SELECT date_trunc('month', posting_date)::DATE AS month, pool, sum(debit - credit)::BIGINT AS amount
FROM m WHERE pool IS NOT NULL GROUP BY ALL
"""

RESERVE_STATUS_SQL = """
WITH r AS (SELECT DISTINCT * FROM cash_budget WHERE item_type = 'reserve'),
a AS (
    SELECT item_label, max(item_target) AS target, max(target_month) AS deadline,
           coalesce(sum(planned_amount) FILTER (WHERE period_month <= DATE '2025-07-01'), 0)::BIGINT AS accumulated
    FROM r GROUP BY item_label
), b AS (
    SELECT *, (date_part('year', deadline) - 2025) * 12 + date_part('month', deadline) - 7 AS ml FROM a
)
SELECT item_label, target, deadline, accumulated,
       CASE WHEN target IS NOT NULL AND target <> 0 THEN accumulated / target END AS pct_done,
       (target - accumulated)::BIGINT AS gap, ml::INT AS months_left,
       CASE WHEN deadline IS NOT NULL AND ml > 0 THEN (target - accumulated) / ml END AS top_up
FROM b
"""

BUDGET_CHECKS_SQL = """
WITH b AS (SELECT DISTINCT period_month, direction, account_code FROM cash_budget WHERE account_code IS NOT NULL)
SELECT DISTINCT p.period_month AS month, p.direction, p.account_code AS parent_code, c.account_code AS child_code
FROM b p JOIN b c ON p.period_month = c.period_month AND p.direction = c.direction
 AND starts_with(c.account_code, p.account_code) AND length(c.account_code) > length(p.account_code)
"""


def _movements_sql() -> str:
    return """
    SELECT *, import_quantity - export_quantity AS delta, export_amount AS cogs,
           (timezone('UTC', issued_at) + INTERVAL 7 HOUR)::DATE AS local_date
    FROM (SELECT DISTINCT * FROM stock_moves) WHERE import_quantity - export_quantity <> 0
    """


COGS_RECONCILIATION_SQL = f"""
WITH m AS ({_movements_sql()}), l AS ({SALES_LEDGER_NORMALIZE_SQL}),
s AS (
    SELECT order_code, sku, sum(amt) AS stock_cost FROM (
        SELECT document_code AS order_code, upper(trim(sku)) AS sku, cogs AS amt FROM m WHERE trans_type = 1
        UNION ALL
        SELECT 'SON' || substr(document_code, 4), upper(trim(sku)), -import_amount FROM m
        WHERE trans_type = 3 AND starts_with(document_code, 'SRN')
    ) GROUP BY ALL
), g AS (
    SELECT order_ref AS order_code, upper(trim(product_code)) AS sku, sum(cogs_amount)::DOUBLE AS ledger_cost
    FROM l WHERE cost_group = 'goods' AND order_ref IS NOT NULL GROUP BY ALL
), j AS (
    SELECT coalesce(s.order_code, g.order_code) AS order_code, coalesce(s.sku, g.sku) AS sku,
           s.stock_cost, g.ledger_cost, s.order_code IS NOT NULL AS hs, g.order_code IS NOT NULL AS hl
    FROM s FULL JOIN g ON s.order_code = g.order_code AND s.sku = g.sku
)
SELECT order_code, sku, stock_cost, ledger_cost,
       coalesce(ledger_cost, 0) - coalesce(stock_cost, 0) AS variance,
       CASE WHEN stock_cost IS NOT NULL AND stock_cost <> 0
            THEN (coalesce(ledger_cost, 0) - stock_cost) / stock_cost END AS variance_pct,
       abs(CASE WHEN stock_cost IS NOT NULL AND stock_cost <> 0
                THEN (coalesce(ledger_cost, 0) - stock_cost) / stock_cost END) > 0.10 AS flagged,
       CASE WHEN hs AND hl THEN 'both' WHEN hs THEN 'stock_only' ELSE 'ledger_only' END AS source
FROM j
"""


def _order_state_sql() -> str:
    from storefold.plans.orders import ORDER_STATE_BUILD_SQL, ORDER_WINNERS_SQL

    return f"""SELECT s.*, json_extract_string(w.payload, '$.reference_number') AS ref
               FROM ({ORDER_STATE_BUILD_SQL}) s JOIN ({ORDER_WINNERS_SQL}) w ON s.order_id = w.id"""


MARKETPLACE_FEES_SQL = f"""
WITH s AS (
    SELECT * FROM ({SETTLEMENT_NORMALIZE_SQL})
    QUALIFY row_number() OVER (PARTITION BY order_code ORDER BY payout_date DESC NULLS LAST, source_file DESC) = 1
), o AS ({_order_state_sql()})
SELECT o.order_id, o.order_code, s.payout_date, s.shipping_net, s.seller_voucher, s.fees, s.taxes,
       s.total_paid AS settlement
FROM o JOIN s ON s.order_code = o.ref
"""

ACCOUNT_HIERARCHY_SQL = f"""
WITH p AS ({_POSTINGS}),
a AS (
    SELECT DISTINCT trim(x) AS account FROM (
        SELECT account AS x FROM p UNION ALL SELECT offset_account FROM p
        UNION ALL SELECT unnest(['111', '112', '131', '156', '331', '511', '632', '641', '642', '811', '911'])
    ) WHERE trim(x) IS NOT NULL AND trim(x) <> ''
), pr AS (
    SELECT a.account, b.account AS prefix FROM a JOIN a b
      ON starts_with(a.account, b.account) AND length(b.account) < length(a.account) AND length(b.account) >= 3
)
SELECT a.account, arg_max(pr.prefix, length(pr.prefix)) AS parent, (count(pr.prefix) + 1)::INT AS depth,
       starts_with(a.account, '111') OR starts_with(a.account, '112') AS is_cash
FROM a LEFT JOIN pr USING (account) GROUP BY a.account
"""


def _facts_sql() -> str:
    from storefold.plans.customers import _facts_sql as facts

    return facts()


OVERHEAD_ALLOCATION_SQL = f"""
WITH f AS ({_facts_sql()}),
o AS (SELECT order_id, net_revenue, date_trunc('month', order_date)::DATE AS month FROM f
      WHERE fulfillment_std IN ('SHIPPED_PAID', 'SHIPPED_COD', 'COMPLETED')),
mr AS (SELECT month, sum(net_revenue) AS month_rev FROM o GROUP BY month),
p AS ({OVERHEAD_POOLS_SQL}),
closed AS (
    SELECT o.order_id, p.pool, o.month, p.amount::DOUBLE * o.net_revenue::DOUBLE / mr.month_rev::DOUBLE AS allocated,
           false AS estimated
    FROM o JOIN mr USING (month) JOIN p USING (month)
    WHERE o.month < DATE '2025-12-01' AND mr.month_rev <> 0
), rates AS (
    SELECT p.pool, sum(p.amount)::DOUBLE / (SELECT sum(month_rev) FROM mr WHERE month >= DATE '2025-09-01'
                                            AND month < DATE '2025-12-01')::DOUBLE AS rate
    FROM p WHERE p.month >= DATE '2025-09-01' AND p.month < DATE '2025-12-01' GROUP BY p.pool
)
SELECT * FROM closed
UNION ALL
SELECT o.order_id, r.pool, o.month, r.rate * o.net_revenue::DOUBLE, true
FROM o, rates r WHERE o.month = DATE '2025-12-01' AND r.rate IS NOT NULL
"""

ORDER_PNL_SQL = f"""
WITH f AS ({_facts_sql()}),
s AS ({__import__('storefold.plans.orders', fromlist=['x']).ORDER_STATE_BUILD_SQL}),
a AS (SELECT f.order_id, s.order_code, f.net_revenue FROM f JOIN s USING (order_id) WHERE f.is_active),
rc AS (SELECT order_code, sum(stock_cost) AS sc, sum(ledger_cost) AS lc, count(stock_cost) AS ns, count(*) AS n
       FROM ({COGS_RECONCILIATION_SQL}) GROUP BY order_code),
fe AS (SELECT order_id, fees + taxes AS ft FROM ({MARKETPLACE_FEES_SQL})),
ov AS (SELECT order_id, sum(allocated) AS overhead FROM ({OVERHEAD_ALLOCATION_SQL}) GROUP BY order_id),
j AS (
    SELECT a.order_id, a.net_revenue, CASE WHEN rc.ns > 0 THEN rc.sc ELSE rc.lc END AS cost, rc.n,
           coalesce(fe.ft, 0)::BIGINT AS fees_and_taxes, coalesce(ov.overhead, 0) AS overhead
    FROM a LEFT JOIN rc USING (order_code) LEFT JOIN fe USING (order_id) LEFT JOIN ov USING (order_id)
)
SELECT order_id, net_revenue, cost,
       CASE WHEN n IS NULL THEN 'missing' WHEN cost = 0 THEN 'zero_cost' ELSE 'covered' END AS coverage,
       fees_and_taxes, overhead,
       CASE WHEN n IS NOT NULL THEN net_revenue::DOUBLE - cost END AS gross_profit,
       CASE WHEN n IS NOT NULL THEN net_revenue::DOUBLE - cost + fees_and_taxes END AS channel_profit,
       CASE WHEN n IS NOT NULL THEN net_revenue::DOUBLE - cost + fees_and_taxes - overhead END AS loaded_profit
FROM j
"""

CUSTOMER_ECONOMICS_SQL = f"""
WITH p AS ({ORDER_PNL_SQL}), f AS ({_facts_sql()}),
j AS (SELECT p.*, f.customer_id, p.coverage IN ('covered', 'zero_cost') AS costed
      FROM p JOIN f USING (order_id) WHERE f.customer_id IS NOT NULL)
SELECT customer_id, count(*) AS active_orders, count(*) FILTER (WHERE costed) AS costed_orders,
       count(*) FILTER (WHERE costed) / count(*) AS coverage,
       sum(gross_profit) FILTER (WHERE costed) AS gross_profit,
       sum(channel_profit) FILTER (WHERE costed) AS contribution,
       sum(gross_profit) FILTER (WHERE costed) < 0 AS negative_margin
FROM j GROUP BY customer_id
"""

SERVICE_REVENUE_SQL = f"""
WITH l AS (SELECT * FROM ({SALES_LEDGER_NORMALIZE_SQL}) WHERE is_service)
SELECT product_code,
       coalesce(sum(net_revenue) FILTER (WHERE posting_date >= DATE '2025-01-01' AND posting_date < DATE '2026-01-01'),
                0)::BIGINT AS ttm_revenue,
       max(posting_date) AS last_invoice,
       CASE WHEN max(posting_date) >= DATE '2025-10-01' THEN 'ACTIVE'
            WHEN max(posting_date) >= DATE '2025-01-01' THEN 'LOW' ELSE 'DISCONTINUED' END AS status
FROM l GROUP BY product_code
"""

_ACTUAL_MATCHES = f"""
WITH c AS (SELECT * FROM ({CASH_MOVEMENTS_SQL}) WHERE NOT internal_transfer),
b AS (SELECT DISTINCT period_month, upper(direction) AS dir, cashflow_line, account_code FROM cash_budget
      WHERE item_type = 'recurring'),
a AS (SELECT c.*, date_trunc('month', posting_date)::DATE AS month FROM c),
coded AS (
    SELECT a.source_file, a.row_no, arg_min(b.cashflow_line, (-length(b.account_code), b.cashflow_line)) AS line,
           arg_min(b.account_code, (-length(b.account_code), b.cashflow_line)) AS code
    FROM a JOIN b ON b.period_month = a.month AND b.dir = a.direction AND b.account_code IS NOT NULL
     AND starts_with(a.offset_account, b.account_code)
    GROUP BY a.source_file, a.row_no
), named AS (
    SELECT a.source_file, a.row_no, min(b.cashflow_line) AS line
    FROM a JOIN b ON b.period_month = a.month AND b.dir = a.direction AND b.account_code IS NULL
     AND lower(a.cash_flow_line) = lower(b.cashflow_line)
    GROUP BY a.source_file, a.row_no
)
SELECT a.*, coalesce(coded.line, named.line) AS b_line,
       CASE WHEN coded.line IS NOT NULL THEN coded.code END AS b_code
FROM a LEFT JOIN coded USING (source_file, row_no) LEFT JOIN named USING (source_file, row_no)
"""

BUDGET_VS_ACTUAL_SQL = f"""
WITH m AS ({_ACTUAL_MATCHES}),
act AS (SELECT month, direction AS dir, b_line, b_code, sum(abs(signed_amount))::BIGINT AS actual
        FROM m WHERE b_line IS NOT NULL GROUP BY ALL),
b AS (SELECT period_month AS month, cashflow_line, account_code, direction, sum(planned_amount)::BIGINT AS planned
      FROM (SELECT DISTINCT * FROM cash_budget WHERE item_type = 'recurring') GROUP BY ALL)
SELECT b.month, b.cashflow_line, b.account_code, b.direction, b.planned, coalesce(act.actual, 0)::BIGINT AS actual,
       (coalesce(act.actual, 0) - b.planned)::BIGINT AS variance,
       CASE WHEN b.planned <> 0 THEN coalesce(act.actual, 0) / b.planned END AS attainment
FROM b LEFT JOIN act ON act.month = b.month AND act.dir = upper(b.direction) AND act.b_line = b.cashflow_line
 AND act.b_code IS NOT DISTINCT FROM b.account_code
"""

UNBUDGETED_ACTUALS_SQL = f"""
WITH m AS ({_ACTUAL_MATCHES})
SELECT month, direction, offset_account, count(*) AS postings, sum(abs(signed_amount))::BIGINT AS amount
FROM m WHERE b_line IS NULL GROUP BY ALL
"""

CASH_FORECAST_SQL = f"""
WITH bal AS ({ACCOUNT_BALANCES_SQL}),
o AS (SELECT coalesce(sum(c), 0) AS opening FROM (
        SELECT account, arg_max(closing, month) AS c FROM bal
        WHERE (starts_with(account, '111') OR starts_with(account, '112')) AND month < DATE '2025-07-01'
        GROUP BY account)),
p AS (SELECT period_month AS month,
             coalesce(sum(planned_amount) FILTER (WHERE lower(direction) = 'in'), 0) AS planned_in,
             coalesce(sum(planned_amount) FILTER (WHERE lower(direction) = 'out'), 0) AS planned_out
      FROM (SELECT DISTINCT * FROM cash_budget) WHERE period_month >= DATE '2025-07-01' GROUP BY 1)
SELECT month, planned_in::BIGINT AS planned_in, planned_out::BIGINT AS planned_out,
       (planned_in - planned_out)::BIGINT AS net,
       (opening + sum(planned_in - planned_out) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING))::BIGINT
           AS forecast_balance
FROM p, o
"""

CASH_BRIDGE_SQL = f"""
WITH b AS (SELECT * FROM ({ACCOUNT_BALANCES_SQL}) WHERE starts_with(account, '111') OR starts_with(account, '112')),
s AS (
    SELECT 0 AS place, 'OPENING' AS item, coalesce(sum(opening), 0) AS amount FROM b WHERE month = DATE '2025-10-01'
    UNION ALL
    SELECT 1, cash_flow_line, sum(signed_amount) FROM ({CASH_MOVEMENTS_SQL})
    WHERE NOT internal_transfer AND posting_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
    GROUP BY cash_flow_line HAVING sum(signed_amount) <> 0
    UNION ALL
    SELECT 2, 'CLOSING', coalesce(sum(closing), 0) FROM b WHERE month = DATE '2025-12-01'
)
SELECT row_number() OVER (ORDER BY place, item)::INT AS step, item, amount::BIGINT AS amount FROM s
"""

CHANNEL_PL_MONTHLY_SQL = f"""
WITH f AS ({_facts_sql()}),
j AS (SELECT p.*, f.source_id, date_trunc('month', strptime(f.date_key::VARCHAR, '%Y%m%d'))::DATE AS month,
             p.coverage <> 'missing' AS costed FROM ({ORDER_PNL_SQL}) p JOIN f USING (order_id)),
g AS (SELECT source_id, month, count(*) FILTER (costed) AS orders,
             coalesce(sum(net_revenue) FILTER (costed), 0)::DECIMAL(18, 2) AS net_revenue,
             coalesce(sum(cost) FILTER (costed), 0)::DOUBLE AS cost, coalesce(sum(gross_profit) FILTER (costed), 0) AS gross_profit,
             coalesce(sum(fees_and_taxes) FILTER (costed), 0)::BIGINT AS fees_and_taxes,
             coalesce(sum(channel_profit) FILTER (costed), 0) AS channel_profit,
             coalesce(sum(overhead) FILTER (costed), 0) AS overhead, coalesce(sum(loaded_profit) FILTER (costed), 0) AS loaded_profit,
             coalesce(sum(net_revenue) FILTER (NOT costed), 0)::DECIMAL(18, 2) AS uncosted_revenue
      FROM j GROUP BY ALL),
n AS (SELECT *, channel_profit / nullif(net_revenue, 0)::DOUBLE AS net_margin FROM g)
SELECT n.*, n.net_margin - b.net_margin AS margin_change, n.channel_profit < 0 AS is_loss
FROM n LEFT JOIN n b ON b.source_id IS NOT DISTINCT FROM n.source_id AND b.month = n.month - INTERVAL 1 MONTH
"""
