"""Finance: cost reconciliation, marketplace fees, overhead, order P&L, cash and budget."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefold.functions.money import MONEY, round_half_up
from storefold.operators.ledger import latest_settlement

CASH_PREFIXES = ("111", "112")


def _starts_any(col: Column, prefixes: tuple[str, ...] | list[str]) -> Column:
    out = F.lit(False)
    for p in prefixes:
        out = out | col.startswith(p)
    return out


def _month(value: str) -> dt.date:
    return dt.date.fromisoformat(value[:10]).replace(day=1)


def _add_months(d: dt.date, n: int) -> dt.date:
    m = d.month - 1 + n
    return dt.date(d.year + m // 12, m % 12 + 1, 1)


# -- cost of goods ---------------------------------------------------------------

def return_order_code(document_code: Column) -> Column:
    """Return documents 'SRN…' belong to the order 'SON…' with the same number."""
    return F.when(document_code.startswith("SRN"), F.concat(F.lit("SON"), F.substring(document_code, 4, 1_000_000)))


def cogs_reconciliation(movements: DataFrame, ledger_lines: DataFrame) -> DataFrame:
    """Stock cost of sales less returns against ledger goods cost, per order code and SKU."""
    sku = F.upper(F.trim(F.col("sku")))
    sales = movements.filter(F.col("trans_type") == 1).select(
        F.col("document_code").alias("order_code"), sku.alias("sku"), F.col("cogs").alias("amt"))
    rets = movements.filter(F.col("trans_type") == 3).select(
        return_order_code(F.col("document_code")).alias("order_code"), sku.alias("sku"),
        (-F.col("import_amount")).alias("amt")).filter(F.col("order_code").isNotNull())
    stock = sales.unionByName(rets).groupBy("order_code", "sku").agg(F.sum("amt").alias("stock_cost"))
    ledger = ledger_lines.filter((F.col("cost_group") == "goods") & F.col("order_ref").isNotNull()).select(
        F.col("order_ref").alias("order_code"), F.upper(F.trim("product_code")).alias("sku"), "cogs_amount"
    ).groupBy("order_code", "sku").agg(F.sum("cogs_amount").cast("double").alias("ledger_cost"))
    j = stock.withColumn("_s", F.lit(True)).join(ledger.withColumn("_l", F.lit(True)), ["order_code", "sku"], "full")
    variance = F.coalesce(F.col("ledger_cost"), F.lit(0.0)) - F.coalesce(F.col("stock_cost"), F.lit(0.0))
    pct = F.when(F.col("stock_cost").isNotNull() & (F.col("stock_cost") != 0), variance / F.col("stock_cost"))
    return j.select(
        "order_code", "sku", "stock_cost", "ledger_cost", variance.alias("variance"), pct.alias("variance_pct"),
        (F.abs(pct) > 0.10).alias("flagged"),
        F.when(F.col("_s") & F.col("_l"), "both").when(F.col("_s"), "stock_only").otherwise("ledger_only")
        .alias("source"),
    )


def cogs_by_order(recon: DataFrame) -> DataFrame:
    """Roll-up per order: cost sums and whether any SKU is flagged."""
    return recon.groupBy("order_code").agg(
        F.sum("stock_cost").alias("stock_cost"), F.sum("ledger_cost").alias("ledger_cost"),
        F.count(F.col("stock_cost")).alias("stock_rows"), F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.bool_or("flagged"), F.lit(False)).alias("any_flagged"),
    )


def promo_goods_cost(facts: DataFrame, lines: DataFrame, recon: DataFrame, ledger_lines: DataFrame) -> DataFrame:
    """Order SKUs given away (zero revenue) with their stock cost, flagged when never invoiced."""
    act = facts.filter("is_active").select("order_id", "order_code", "order_date")
    per = lines.select("order_id", "sku", "line_amount").join(act, "order_id").groupBy(
        "order_code", "sku", "order_date").agg(
        F.sum("line_amount").alias("amt")).filter(F.col("amt") == 0)
    rc = recon.select("order_code", F.col("sku").alias("_rsku"), F.col("stock_cost").alias("_sc"))
    inv = ledger_lines.select(F.col("order_ref").alias("_ref"), F.upper(F.trim("product_code")).alias("_code")) \
        .filter(F.col("_ref").isNotNull()).distinct()
    usku = F.upper(F.trim(F.col("sku")))
    j = per.join(rc, (per["order_code"] == rc["order_code"]) & (usku == rc["_rsku"]), "left").drop(rc["order_code"])
    j = j.join(inv, (j["order_code"] == inv["_ref"]) & (usku == inv["_code"]), "left")
    return j.select(
        "order_code", "sku", F.trunc("order_date", "month").alias("month"),
        F.coalesce(F.col("_sc"), F.lit(0.0)).alias("stock_cost"), F.col("_ref").isNotNull().alias("invoiced"),
    )


# -- marketplace ---------------------------------------------------------------------

def marketplace_fees(state: DataFrame, settlements: DataFrame) -> DataFrame:
    """Per marketplace order: shipping, discount, fee and tax totals and the settled amount."""
    s = latest_settlement(settlements)
    o = state.select("order_id", "order_code", F.col("p.reference_number").alias("ref")).filter(
        F.col("ref").isNotNull())
    j = o.join(s.withColumnRenamed("order_code", "ref"), "ref")
    return j.select("order_id", "order_code", "payout_date", "shipping_net", "seller_voucher", "fees", "taxes",
                    F.col("total_paid").alias("settlement"), "refund")


MARKETPLACE_FEE_COLUMNS = ["order_id", "order_code", "payout_date", "shipping_net", "seller_voucher", "fees", "taxes",
                           "settlement"]


# -- overhead ---------------------------------------------------------------------------

# Expense account prefix -> overhead pool; the longest matching prefix wins.
OVERHEAD_POOLS = {"6421": "STAFF", "6422": "OCCUPANCY", "6423": "OCCUPANCY", "6427": "SERVICES",
                  "6428": "SERVICES", "6411": "MARKETING", "6417": "LOGISTICS", "811": "OTHER"}


def overhead_pools(postings: DataFrame, mapping: dict[str, str] | None = None,
                   effective_from: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Monthly net expense per pool, closing entries (offset 911) ignored."""
    mapping = mapping or OVERHEAD_POOLS
    pool = F.lit(None).cast("string")
    for prefix in sorted(mapping, key=len):
        pool = F.when(F.col("account").startswith(prefix), F.lit(mapping[prefix])).otherwise(pool)
    p = postings.filter(~F.coalesce(F.col("offset_account").startswith("911"), F.lit(False))) \
        .filter(F.col("posting_date") >= F.lit(effective_from)) \
        .withColumn("pool", pool).filter(F.col("pool").isNotNull())
    return p.groupBy(F.trunc("posting_date", "month").alias("month"), "pool").agg(
        F.sum(F.col("debit") - F.col("credit")).cast("bigint").alias("amount"))


ELIGIBLE_FULFILLMENT = ("SHIPPED_PAID", "SHIPPED_COD", "COMPLETED")


def overhead_allocation(facts: DataFrame, pools: DataFrame, as_of: str = "2025-12-15") -> DataFrame:
    """Closed months pro rata by revenue; the open month at the rate of the 3 preceding closed months."""
    open_month = _month(as_of)
    orders = facts.filter(F.col("fulfillment_std").isin(*ELIGIBLE_FULFILLMENT)).select(
        "order_id", "net_revenue", F.trunc("order_date", "month").alias("month"))
    month_rev = orders.groupBy("month").agg(F.sum("net_revenue").alias("month_rev"))
    closed = orders.filter(F.col("month") < F.lit(open_month))
    # pools x months is bounded by the calendar, so broadcasting it is safe.
    shares = pools.join(month_rev, "month").filter(F.col("month_rev") != 0)
    alloc_closed = closed.join(F.broadcast(shares), "month").select(
        "order_id", "pool", "month",
        (F.col("amount").cast("double") * F.col("net_revenue").cast("double") / F.col("month_rev").cast("double"))
        .alias("allocated"),
        F.lit(False).alias("estimated"),
    )
    lo, hi = _add_months(open_month, -3), open_month
    recent = (F.col("month") >= F.lit(lo)) & (F.col("month") < F.lit(hi))
    rev3 = month_rev.filter(recent).agg(F.sum("month_rev").alias("rev3"))
    rates = pools.filter(recent).groupBy("pool").agg(F.sum("amount").alias("pool3")).crossJoin(rev3) \
        .filter(F.col("rev3") != 0).select("pool", (F.col("pool3").cast("double") / F.col("rev3").cast("double"))
                                           .alias("rate"))
    open_orders = orders.filter(F.col("month") == F.lit(open_month))
    alloc_open = open_orders.crossJoin(F.broadcast(rates)).select(
        "order_id", "pool", "month", (F.col("rate") * F.col("net_revenue").cast("double")).alias("allocated"),
        F.lit(True).alias("estimated"),
    )
    return alloc_closed.unionByName(alloc_open)


def closure_checks(facts: DataFrame, pools: DataFrame, alloc: DataFrame, as_of: str = "2025-12-15",
                   tolerance: float = 1.0) -> DataFrame:
    """Closed-month allocations must add up to their pool within ``tolerance``."""
    open_month = _month(as_of)
    elig = facts.filter(F.col("fulfillment_std").isin(*ELIGIBLE_FULFILLMENT)).select(
        F.trunc("order_date", "month").alias("month")).distinct().withColumn("_has", F.lit(True))
    a = alloc.groupBy("month", "pool").agg(F.sum("allocated").alias("allocated"))
    p = pools.filter(F.col("month") < F.lit(open_month))
    j = p.join(a, ["month", "pool"], "left").join(elig, "month", "left")
    alloc_c = F.coalesce(F.col("allocated"), F.lit(0.0))
    gap = alloc_c - F.col("amount").cast("double")
    return j.select("month", "pool", F.col("amount").alias("pool_amount"), alloc_c.alias("allocated"),
                    gap.alias("gap"), ((F.abs(gap) <= tolerance) | F.col("_has").isNull()).alias("closed"))


# -- order P&L ---------------------------------------------------------------------------

def order_pnl(facts: DataFrame, recon: DataFrame, fees: DataFrame, alloc: DataFrame) -> DataFrame:
    """Gross, channel and fully loaded profit per active order; missing cost stays NULL."""
    rc = cogs_by_order(recon)
    cost = F.when(F.col("stock_rows") > 0, F.col("stock_cost")).otherwise(F.col("ledger_cost"))
    ov = alloc.groupBy("order_id").agg(F.sum("allocated").alias("overhead"))
    f = fees.select("order_id", (F.col("fees") + F.col("taxes")).alias("fees_and_taxes"))
    source = [c for c in facts.columns if c == "source_id"]  # kept where the facts have it
    o = facts.filter("is_active").select("order_id", "order_code", "net_revenue", "customer_id", "status_std",
                                         "order_date", *source)
    j = o.join(rc, "order_code", "left").join(f, "order_id", "left").join(ov, "order_id", "left")
    j = j.withColumn("cost", cost).withColumn(
        "coverage", F.when(F.col("rows").isNull(), "missing").when(F.col("cost") == 0, "zero_cost").otherwise("covered"))
    ft = F.coalesce(F.col("fees_and_taxes"), F.lit(0)).cast("bigint")
    ovh = F.coalesce(F.col("overhead"), F.lit(0.0))
    gross = F.when(F.col("coverage") != "missing", F.col("net_revenue").cast("double") - F.col("cost"))
    channel = gross + ft
    return j.select(
        "order_id", "net_revenue", "cost", "coverage", ft.alias("fees_and_taxes"), ovh.alias("overhead"),
        gross.alias("gross_profit"), channel.alias("channel_profit"), (channel - ovh).alias("loaded_profit"),
        "order_code", "customer_id", "status_std", "order_date", *source,
    )


ORDER_PNL_COLUMNS = ["order_id", "net_revenue", "cost", "coverage", "fees_and_taxes", "overhead", "gross_profit",
                     "channel_profit", "loaded_profit"]

# Settlement columns that become cost types in the cost ledger.
SETTLEMENT_COST_TYPES = ["fixed_fee", "service_fee", "payment_fee", "affiliate_fee", "vat_tax", "personal_income_tax",
                         "shipping_fee_actual", "seller_voucher_discount", "refund_amount"]


def cost_ledger(pnl: DataFrame, facts: DataFrame, state: DataFrame, settlement_orders: DataFrame) -> DataFrame:
    """Long table of positive costs by order and cost type; zero and missing amounts dropped."""
    base = pnl.join(facts.select("order_id", "discount_amount"), "order_id").select(
        "order_id", F.col("cost").alias("cogs"), F.col("discount_amount").cast("double").alias("discount"),
        F.col("overhead").alias("overhead"))
    own = base.unpivot("order_id", ["cogs", "discount", "overhead"], "cost_type", "amount")
    s = latest_settlement(settlement_orders)
    o = state.select("order_id", F.col("p.reference_number").alias("ref")).filter(F.col("ref").isNotNull()) \
        .join(pnl.select("order_id"), "order_id", "left_semi")
    fees = o.join(s, o["ref"] == s["order_code"]).select(
        "order_id", *[(-F.col(c)).cast("double").alias(c) for c in SETTLEMENT_COST_TYPES])
    fee_rows = fees.unpivot("order_id", SETTLEMENT_COST_TYPES, "cost_type", "amount")
    out = own.unionByName(fee_rows)
    return out.filter(F.col("amount").isNotNull() & (F.col("amount") != 0))


def customer_economics(pnl: DataFrame) -> DataFrame:
    p = pnl.filter(F.col("customer_id").isNotNull())
    costed = F.col("coverage").isin("covered", "zero_cost")
    agg = p.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("active_orders"), F.count(F.when(costed, 1)).alias("costed_orders"),
        F.sum(F.when(costed, F.col("gross_profit"))).alias("gross_profit"),
        F.sum(F.when(costed, F.col("channel_profit"))).alias("contribution"),
    )
    return agg.select("customer_id", "active_orders", "costed_orders",
                      (F.col("costed_orders") / F.col("active_orders")).alias("coverage"),
                      "gross_profit", "contribution", (F.col("gross_profit") < 0).alias("negative_margin"))


def return_allocation(fees: DataFrame, facts: DataFrame, lines: DataFrame) -> DataFrame:
    """Spread each marketplace refund over the order's paid SKUs by net revenue share."""
    ref = fees.filter(F.col("refund") != 0).select("order_id", (-F.col("refund")).alias("refund_amount")) \
        .join(facts.filter(F.col("status_std") != "CANCELLED").select("order_id"), "order_id", "left_semi")
    per = lines.filter(F.col("line_amount") > 0).groupBy("order_id", "sku").agg(F.sum("line_net").alias("net"))
    tot = per.groupBy("order_id").agg(F.sum("net").alias("tot"))
    j = ref.join(per, "order_id").join(tot, "order_id").filter(F.col("tot") != 0)
    share = F.col("net").cast("double") / F.col("tot").cast("double")
    alloc = round_half_up(F.col("refund_amount").cast("decimal(38,10)") * F.col("net").cast("decimal(38,10)")
                          / F.col("tot").cast("decimal(38,10)"), 2, MONEY)
    return j.select("order_id", "sku", share.alias("share"), alloc.alias("allocated"))


# -- cash ------------------------------------------------------------------------------------

# Offset account prefix -> cash-flow line; the longest prefix wins.
CASH_FLOW_LINES = {"511": "SALES_RECEIPTS", "131": "SALES_RECEIPTS", "331": "SUPPLIERS", "156": "SUPPLIERS",
                   "641": "OPERATING_EXPENSES", "642": "OPERATING_EXPENSES", "811": "OTHER", "111": "TRANSFER",
                   "112": "TRANSFER"}


def cash_flow_line(offset: Column, mapping: dict[str, str] | None = None) -> Column:
    mapping = mapping or CASH_FLOW_LINES
    out = F.lit("UNMAPPED")
    for prefix in sorted(mapping, key=len):
        out = F.when(offset.startswith(prefix), F.lit(mapping[prefix])).otherwise(out)
    return out


def cash_movements(postings: DataFrame) -> DataFrame:
    p = postings.filter(_starts_any(F.col("account"), CASH_PREFIXES))
    signed = F.col("debit") - F.col("credit")
    return p.filter(signed != 0).select(
        "source_file", "row_no", "posting_date", "account", "offset_account",
        F.when(signed > 0, "IN").otherwise("OUT").alias("direction"), signed.alias("signed_amount"),
        F.coalesce(_starts_any(F.col("offset_account"), CASH_PREFIXES), F.lit(False)).alias("internal_transfer"),
        cash_flow_line(F.col("offset_account")).alias("cash_flow_line"),
    )


def account_balances(postings: DataFrame) -> DataFrame:
    order = F.struct("row_no", "source_file")
    return postings.groupBy("account", F.trunc("posting_date", "month").alias("month")).agg(
        F.sum("debit").cast("bigint").alias("debit"), F.sum("credit").cast("bigint").alias("credit"),
        F.min_by("opening_balance", order).alias("opening"),
        F.max_by(F.col("debit_balance") - F.col("credit_balance"), order).alias("closing"),
    )


def cash_bridge(movements: DataFrame, balances: DataFrame, first: str, last: str) -> DataFrame:
    """Steps from the opening cash of month ``first`` to the closing cash of month ``last`` (both yyyy-mm).

    One step per cash-flow line that changed the balance; transfers between cash accounts change nothing.
    """
    start, end = _month(f"{first}-01"), _month(f"{last}-01")
    cash = balances.filter(_starts_any(F.col("account"), CASH_PREFIXES))

    def balance(column: str, month: dt.date, place: int, item: str) -> DataFrame:
        return cash.filter(F.col("month") == F.lit(month)).agg(F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias("amount")) \
            .select(F.lit(place).alias("place"), F.lit(item).alias("item"), "amount")

    within = (F.col("posting_date") >= F.lit(start)) & (F.col("posting_date") < F.lit(_add_months(end, 1)))
    flows = movements.filter(within & ~F.col("internal_transfer")).groupBy(F.col("cash_flow_line").alias("item")).agg(
        F.sum("signed_amount").cast("bigint").alias("amount")).filter("amount <> 0").select(F.lit(1).alias("place"), "item", "amount")
    steps = balance("opening", start, 0, "OPENING").unionByName(flows).unionByName(balance("closing", end, 2, "CLOSING"))
    return steps.agg(F.sort_array(F.collect_list(F.struct("place", "item", "amount"))).alias("s")).select(
        F.posexplode("s").alias("n", "r")).select((F.col("n") + 1).cast("int").alias("step"), "r.item", "r.amount")


def channel_pl_monthly(pnl: DataFrame) -> DataFrame:
    """Profit and loss per sales channel and month over the orders whose cost is known.

    The revenue of the other orders is shown beside it. The margin is compared with that of the calendar
    month before; a month without sales leaves no margin to compare with.
    """
    costed = F.col("coverage") != "missing"
    kinds = {"net_revenue": MONEY, "cost": "double", "gross_profit": "double", "fees_and_taxes": "bigint",
             "channel_profit": "double", "overhead": "double", "loaded_profit": "double"}
    rows = pnl.groupBy("source_id", F.trunc("order_date", "month").alias("month")).agg(
        F.count_if(costed).alias("orders"),
        *[F.coalesce(F.sum(F.when(costed, F.col(c))), F.lit(0)).cast(kind).alias(c) for c, kind in kinds.items()],
        F.coalesce(F.sum(F.when(~costed, F.col("net_revenue"))), F.lit(0)).cast(MONEY).alias("uncosted_revenue"))
    rows = rows.withColumn("net_margin", F.when(F.col("net_revenue") != 0, F.col("channel_profit") / F.col("net_revenue").cast("double")))
    by_channel = Window.partitionBy("source_id").orderBy("month")
    follows = F.lag("month").over(by_channel) == F.add_months("month", -1)
    change = F.when(follows, F.col("net_margin") - F.lag("net_margin").over(by_channel))
    return rows.withColumn("margin_change", change).withColumn("is_loss", F.col("channel_profit") < 0)


# Chart-of-accounts roots always present, even before any posting uses them.
BASE_CHART = ["111", "112", "131", "156", "331", "511", "632", "641", "642", "811", "911"]


def account_hierarchy(postings: DataFrame, chart: list[str] | None = None) -> DataFrame:
    """Parent = longest proper prefix (3+ characters) that is an account; depth counts the chain.

    Every prefix account of a code is on its parent chain, so depth is one
    plus the number of such prefixes, with no recursion.
    """
    spark = postings.sparkSession
    codes = postings.select(F.col("account").alias("account")).unionByName(
        postings.select(F.col("offset_account").alias("account")))
    base = spark.createDataFrame([(c,) for c in (chart or BASE_CHART)], "account string")
    accts = codes.unionByName(base).select(F.trim("account").alias("account")) \
        .filter(F.col("account").isNotNull() & (F.col("account") != "")).distinct()
    pref = accts.select("account", F.explode(F.sequence(F.lit(3), F.length("account") - 1)).alias("n")) \
        .filter((F.col("n") >= 3) & (F.col("n") < F.length("account"))) \
        .select("account", F.expr("substring(account, 1, n)").alias("prefix"), "n")
    hits = pref.join(accts.withColumnRenamed("account", "prefix"), "prefix")
    agg = hits.groupBy("account").agg(F.max_by("prefix", "n").alias("parent"), F.count(F.lit(1)).alias("_k"))
    j = accts.join(agg, "account", "left")
    return j.select("account", "parent", (F.coalesce(F.col("_k"), F.lit(0)) + 1).cast("int").alias("depth"),
                    _starts_any(F.col("account"), CASH_PREFIXES).alias("is_cash"))


# -- budget ------------------------------------------------------------------------------------

def recurring_budget(budget: DataFrame) -> DataFrame:
    return budget.filter(F.col("item_type") == "recurring").distinct()


def match_actuals_to_budget(cash: DataFrame, budget: DataFrame) -> DataFrame:
    """Each non-transfer actual with the recurring budget row it matches (NULL when none).

    Coded rows match by the longest account-code prefix of the offset account;
    rows without a code match by cash-flow line name, ignoring case.
    """
    b = recurring_budget(budget).select(
        F.col("period_month").alias("month"), F.upper(F.col("direction")).alias("dir"),
        "cashflow_line", "account_code")
    a = cash.filter(~F.col("internal_transfer")).withColumn("month", F.trunc("posting_date", "month")) \
        .withColumn("dir", F.col("direction"))
    a = a.withColumn("_aid", F.struct("source_file", "row_no"))
    pref = a.select("_aid", "month", "dir", F.explode(F.sequence(F.lit(1), F.length("offset_account"))).alias("n"),
                    "offset_account").filter(F.col("n") >= 1).select("_aid", "month", "dir", "n",
                                             F.expr("substring(offset_account, 1, n)").alias("account_code"))
    coded = b.filter(F.col("account_code").isNotNull())
    # Longest matching code wins; two budget rows with that same code go to the first line name.
    by_code = pref.join(F.broadcast(coded), ["month", "dir", "account_code"]).groupBy("_aid").agg(
        F.min_by(F.struct("cashflow_line", "account_code"),
                 F.struct((-F.col("n")).alias("n"), F.col("cashflow_line").alias("l"))).alias("m1"))
    named = b.filter(F.col("account_code").isNull()).select(
        "month", "dir", F.lower("cashflow_line").alias("_line"), "cashflow_line", "account_code")
    by_name = a.join(F.broadcast(named), ["month", "dir"]).filter(F.lower("cash_flow_line") == F.col("_line")) \
        .groupBy("_aid").agg(F.min(F.struct("cashflow_line", "account_code")).alias("m2"))
    j = a.join(by_code, "_aid", "left").join(by_name, "_aid", "left")
    m = F.coalesce(F.col("m1"), F.col("m2"))
    return j.select("*", m["cashflow_line"].alias("b_line"), m["account_code"].alias("b_code"))


def budget_vs_actual(cash: DataFrame, budget: DataFrame) -> DataFrame:
    matched = match_actuals_to_budget(cash, budget).filter(F.col("b_line").isNotNull())
    act = matched.groupBy("month", "dir", F.col("b_line").alias("cashflow_line"),
                          F.col("b_code").alias("account_code")).agg(
        F.sum(F.abs("signed_amount")).cast("bigint").alias("actual"))
    b = recurring_budget(budget).groupBy(F.col("period_month").alias("month"), "cashflow_line", "account_code",
                                         "direction").agg(F.sum("planned_amount").cast("bigint").alias("planned"))
    b = b.withColumn("dir", F.upper("direction"))
    j = b.join(act, [b["month"] == act["month"], b["dir"] == act["dir"], b["cashflow_line"] == act["cashflow_line"],
                     b["account_code"].eqNullSafe(act["account_code"])], "left")
    actual = F.coalesce(act["actual"], F.lit(0)).cast("bigint")
    return j.select(
        b["month"], b["cashflow_line"], b["account_code"], b["direction"], "planned", actual.alias("actual"),
        (actual - F.col("planned")).alias("variance"),
        F.when(F.col("planned") != 0, actual / F.col("planned")).alias("attainment"),
    )


def unbudgeted_actuals(cash: DataFrame, budget: DataFrame) -> DataFrame:
    m = match_actuals_to_budget(cash, budget).filter(F.col("b_line").isNull())
    return m.groupBy("month", "direction", "offset_account").agg(
        F.count(F.lit(1)).alias("postings"), F.sum(F.abs("signed_amount")).cast("bigint").alias("amount"))


def cash_forecast(balances: DataFrame, budget: DataFrame, as_of: str = "2025-07-01") -> DataFrame:
    m = _month(as_of)
    last = balances.filter(_starts_any(F.col("account"), CASH_PREFIXES) & (F.col("month") < F.lit(m))) \
        .groupBy("account").agg(F.max_by("closing", "month").alias("c"))
    opening = last.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("opening"))
    b = budget.distinct().filter(F.col("period_month") >= F.lit(m))
    per = b.groupBy(F.col("period_month").alias("month")).agg(
        F.coalesce(F.sum(F.when(F.lower("direction") == "in", F.col("planned_amount"))), F.lit(0)).alias("planned_in"),
        F.coalesce(F.sum(F.when(F.lower("direction") == "out", F.col("planned_amount"))), F.lit(0))
        .alias("planned_out"),
    ).withColumn("net", F.col("planned_in") - F.col("planned_out"))
    # A small table: one row per budget month.
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per.crossJoin(F.broadcast(opening)).select(
        "month", F.col("planned_in").cast("bigint").alias("planned_in"),
        F.col("planned_out").cast("bigint").alias("planned_out"), F.col("net").cast("bigint").alias("net"),
        (F.col("opening") + F.sum("net").over(w)).cast("bigint").alias("forecast_balance"),
    )


def reserve_status(budget: DataFrame, as_of: str = "2025-07-01") -> DataFrame:
    m = _month(as_of)
    r = budget.filter(F.col("item_type") == "reserve").distinct()
    agg = r.groupBy("item_label").agg(
        F.max("item_target").alias("target"), F.max("target_month").alias("deadline"),
        F.coalesce(F.sum(F.when(F.col("period_month") <= F.lit(m), F.col("planned_amount"))), F.lit(0))
        .cast("bigint").alias("accumulated"),
    )
    months_left = ((F.year("deadline") - F.lit(m.year)) * 12 + F.month("deadline") - F.lit(m.month)).cast("int")
    gap = (F.col("target") - F.col("accumulated")).cast("bigint")
    return agg.select(
        "item_label", "target", "deadline", "accumulated",
        F.when(F.col("target").isNotNull() & (F.col("target") != 0), F.col("accumulated") / F.col("target"))
        .alias("pct_done"),
        gap.alias("gap"), months_left.alias("months_left"),
        F.when(F.col("deadline").isNotNull() & (months_left > 0), gap / months_left).alias("top_up"),
    )


def budget_suggestions(bva: DataFrame, budget: DataFrame, reserves: DataFrame, as_of: str = "2025-07-01") -> DataFrame:
    m = _month(as_of)
    lo = _add_months(m, -3)
    rec_lines = budget.filter(F.col("item_type") == "recurring").select("cashflow_line", "account_code",
                                                                         "direction").distinct()
    act = bva.filter((F.col("month") >= F.lit(lo)) & (F.col("month") < F.lit(m))).groupBy(
        "cashflow_line", "account_code", "direction").agg(F.sum("actual").alias("a3"))
    rec = rec_lines.join(act, [rec_lines["cashflow_line"] == act["cashflow_line"],
                               rec_lines["account_code"].eqNullSafe(act["account_code"]),
                               rec_lines["direction"] == act["direction"]], "left").select(
        F.lit("recurring").alias("item_type"), rec_lines["cashflow_line"].alias("line"),
        rec_lines["account_code"], (F.coalesce(F.col("a3"), F.lit(0)) / 3.0).alias("suggested"))
    res_codes = budget.filter(F.col("item_type") == "reserve").groupBy("item_label").agg(
        F.max("account_code").alias("account_code"))
    res = reserves.join(res_codes, "item_label", "left").select(
        F.lit("reserve").alias("item_type"), F.col("item_label").alias("line"), "account_code",
        F.coalesce(F.col("top_up"), F.lit(0.0)).alias("suggested"))
    one = budget.filter(F.col("item_type") == "one_off").distinct().groupBy("item_label").agg(
        F.max("account_code").alias("account_code"),
        F.coalesce(F.sum(F.when(F.col("period_month") == F.lit(m), F.col("planned_amount"))), F.lit(0))
        .cast("double").alias("suggested"))
    one = one.select(F.lit("one_off").alias("item_type"), F.col("item_label").alias("line"), "account_code",
                     "suggested")
    return rec.unionByName(res).unionByName(one)


def budget_checks(budget: DataFrame) -> DataFrame:
    """Months where a parent account code and one of its children are both budgeted."""
    b = budget.filter(F.col("account_code").isNotNull()).distinct().select(
        F.col("period_month").alias("month"), "direction", "account_code")
    p = b.select("month", "direction", F.col("account_code").alias("parent_code"))
    c = b.select("month", "direction", F.col("account_code").alias("child_code"))
    # The budget is a small rule table; the self-join stays within one month and direction.
    j = p.join(c, ["month", "direction"]).filter(
        F.col("child_code").startswith(F.col("parent_code")) & (F.length("child_code") > F.length("parent_code")))
    return j.select("month", "direction", "parent_code", "child_code").distinct()


def budget_month_merge(stored: DataFrame, new: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Past months keep the stored values; the current and later months take the new sheet."""
    m = _month(as_of)
    cols = ["cashflow_line", "account_code", "period_month", "direction", "planned_amount", "item_label"]
    old = stored.filter(F.col("period_month") < F.lit(m)).select(*cols, F.lit(False).alias("from_new"))
    nw = new.filter(F.col("period_month") >= F.lit(m)).select(*cols, F.lit(True).alias("from_new"))
    return old.unionByName(nw)


def broken_amounts(sheet: DataFrame) -> DataFrame:
    """Rows of a budget sheet whose planned amount is given but not a whole number."""
    return sheet.filter(~F.trim(F.col("planned_amount").cast("string")).rlike(r"^-?[0-9]+$"))


def service_revenue(ledger_lines: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    a = F.lit(dt.date.fromisoformat(as_of[:10]))
    y12, m3 = F.add_months(a, -12), F.add_months(a, -3)
    s = ledger_lines.filter("is_service")
    in_ttm = (F.col("posting_date") >= y12) & (F.col("posting_date") < a)
    agg = s.groupBy("product_code").agg(
        F.coalesce(F.sum(F.when(in_ttm, F.col("net_revenue"))), F.lit(0)).cast("bigint").alias("ttm_revenue"),
        F.max("posting_date").alias("last_invoice"))
    return agg.select("product_code", "ttm_revenue", "last_invoice",
                      F.when(F.col("last_invoice") >= m3, "ACTIVE")
                      .when(F.col("last_invoice") >= y12, "LOW").otherwise("DISCONTINUED").alias("status"))
