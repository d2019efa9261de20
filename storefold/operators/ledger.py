"""Spreadsheet-shaped sources re-aimed as Spark jobs: sales ledger, account ledger, settlements.

Each input is a table of rows ``(source_file, row_no, cells...)`` landed
from monthly or weekly files. A file can be loaded several times; only the
rows of its latest load count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefold.functions.money import money_text, money_text_ok
from storefold.operators.cdc import latest_load_per_file


def sales_ledger_lines(ledger_sales: DataFrame) -> DataFrame:
    """Numbered invoice lines with cost group, service flag, net revenue and gross profit."""
    rows = latest_load_per_file(ledger_sales).filter(F.col("voucher_no").isNotNull())
    w = Window.partitionBy("source_file", "voucher_no").orderBy("row_no")
    inv = F.col("invoice_no")
    net = F.col("revenue_gross") - F.coalesce(F.col("discount_amount"), F.lit(0))
    gp = net - F.col("cogs_amount")
    acct = F.trim(F.col("cogs_account"))
    return rows.select(
        "source_file", "voucher_no",
        F.row_number().over(w).cast("int").alias("line_no"),
        "posting_date",
        F.when(F.length(inv) < 8, F.lpad(inv, 8, "0")).otherwise(inv).alias("invoice_no"),
        "product_code", "order_ref",
        F.coalesce(F.lower(F.trim(F.col("promo_mark"))) == "x", F.lit(False)).alias("is_promo"),
        F.when(acct.startswith("632"), "goods").when(acct.startswith("642"), "promo").alias("cost_group"),
        F.coalesce(F.col("product_code").startswith("DV-"), F.lit(False)).alias("is_service"),
        net.alias("net_revenue"), "cogs_amount", gp.alias("gross_profit"),
        F.when(net != 0, gp.cast("double") / net.cast("double")).alias("margin"),
        "quantity", "customer_code", "description",
    )


SALES_LEDGER_COLUMNS = ["source_file", "voucher_no", "line_no", "posting_date", "invoice_no", "product_code",
                        "order_ref", "is_promo", "cost_group", "is_service", "net_revenue", "cogs_amount",
                        "gross_profit", "margin"]


def ledger_footer_check(ledger_sales: DataFrame) -> DataFrame:
    """Each file's footer claim of total cost of goods against the sum of its voucher lines."""
    rows = latest_load_per_file(ledger_sales)
    agg = rows.groupBy("source_file").agg(
        F.max_by(F.when(F.col("voucher_no").isNull(), F.col("cogs_amount")),
                 F.when(F.col("voucher_no").isNull(), F.col("row_no"))).alias("claimed_cogs"),
        F.coalesce(F.sum(F.when(F.col("voucher_no").isNotNull(), F.col("cogs_amount"))), F.lit(0))
        .cast("bigint").alias("line_cogs"),
    )
    diff = F.col("line_cogs") - F.col("claimed_cogs")
    return agg.select("source_file", "claimed_cogs", "line_cogs", diff.alias("difference"),
                      (diff == 0).alias("matches"))


def promo_cost_monthly(lines: DataFrame) -> DataFrame:
    """Monthly total of ledger promotion cost (cost group promo)."""
    return lines.filter(F.col("cost_group") == "promo").groupBy(
        F.trunc("posting_date", "month").alias("month")).agg(F.sum("cogs_amount").alias("promo_cost"))


def postings(ledger_postings: DataFrame) -> DataFrame:
    """Account ledger lines of each file's latest load, codes trimmed."""
    return latest_load_per_file(ledger_postings).withColumn("account", F.trim("account")) \
        .withColumn("offset_account", F.trim("offset_account"))


# Settlement money columns, as landed.
SETTLEMENT_MONEY = [
    "total_paid_amount", "product_list_price", "refund_amount", "shipping_fee_paid_by_buyer",
    "shipping_fee_actual", "shipping_subsidy", "seller_voucher_discount", "fixed_fee", "service_fee",
    "payment_fee", "affiliate_fee", "vat_tax", "personal_income_tax",
]


def settlement_orders(settlement_rows: DataFrame) -> DataFrame:
    """One cleaned row per report and order row, every money column a whole number."""
    rows = latest_load_per_file(settlement_rows)
    grain = F.lower(F.trim(F.col("row_grain")))
    orders = rows.filter(grain == "order")
    skus = rows.filter(grain == "sku").groupBy("source_file", "order_code").agg(
        F.count(F.lit(1)).cast("int").alias("sku_rows"))
    cleaned = orders.select(
        "source_file", "order_code", "row_no",
        F.trim("payout_released_at").try_cast("date").alias("payout_date"),
        *[money_text(F.col(c)).alias(c) for c in SETTLEMENT_MONEY],
        F.array_compact(F.array(*[F.when(~money_text_ok(F.col(c)), F.lit(c)) for c in SETTLEMENT_MONEY]))
        .alias("bad_money"),
    )
    return cleaned.join(skus, ["source_file", "order_code"], "left").fillna(0, subset=["sku_rows"])


def settlement_normalize(settlement_rows: DataFrame) -> DataFrame:
    s = settlement_orders(settlement_rows)
    c = F.col
    return s.select(
        "source_file", "order_code", "payout_date",
        c("total_paid_amount").alias("total_paid"), c("refund_amount").alias("refund"),
        (c("fixed_fee") + c("service_fee") + c("payment_fee") + c("affiliate_fee")).alias("fees"),
        (c("vat_tax") + c("personal_income_tax")).alias("taxes"),
        (c("shipping_fee_paid_by_buyer") + c("shipping_fee_actual") + c("shipping_subsidy")).alias("shipping_net"),
        c("seller_voucher_discount").alias("seller_voucher"),
        "sku_rows",
    )


def settlement_sku_rows(settlement_rows: DataFrame) -> DataFrame:
    """SKU rows with their order row's payout date when their own is missing."""
    rows = latest_load_per_file(settlement_rows)
    grain = F.lower(F.trim(F.col("row_grain")))
    order_payout = rows.filter(grain == "order").groupBy("source_file", "order_code").agg(
        F.max(F.trim("payout_released_at").try_cast("date")).alias("_order_payout"))
    sku = rows.filter(grain == "sku").join(order_payout, ["source_file", "order_code"], "left")
    return sku.select(
        "source_file", "row_no", "order_code", F.upper(F.trim("product_code")).alias("sku"),
        F.coalesce(F.trim("payout_released_at").try_cast("date"), F.col("_order_payout")).alias("payout_date"),
        money_text(F.col("total_paid_amount")).alias("total_paid"),
    )


def latest_settlement(settlements: DataFrame) -> DataFrame:
    """When a code appears in several reports, the latest payout date wins (null last; ties larger file)."""
    rank = F.struct(F.col("payout_date"), F.col("source_file"))
    keep = settlements.columns
    return settlements.groupBy("order_code").agg(F.max_by(F.struct(*keep), rank).alias("w")).select("w.*")
