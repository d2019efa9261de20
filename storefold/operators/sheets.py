"""Account ledgers as printed: headings, balances and totals stand between the postings.

A heading names the account of all rows below it. Parent accounts print the lines
of their children again, so summing a sheet as it stands counts them twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefold.functions.fill import carry_down
from storefold.operators.cdc import latest_load_per_file

HEADING, OPENING, TOTAL = "Tài khoản:", "Số dư đầu kỳ", "Cộng"


def _amount(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def sheet_rows(sheets: DataFrame) -> DataFrame:
    """Rows of each file's latest load with their ``account`` and ``opening_balance``; rows above the first heading go.

    The opening balance is that of the nearest balance row above under the same heading, 0 without one.
    """
    cell, text = F.trim("cell_date"), F.trim("description")
    heads = F.coalesce(cell.startswith(HEADING), F.lit(False))
    heading = F.when(heads, F.struct(
        F.col("row_no").alias("at"), F.trim(F.substring(cell, len(HEADING) + 1, 1_000)).alias("account"), _amount("debit").alias("debit")))
    opening = F.when(~heads & (text == OPENING), F.struct(
        F.col("row_no").alias("at"), (_amount("debit_balance") - _amount("credit_balance")).alias("balance")))
    rows = carry_down(latest_load_per_file(sheets), "source_file", "row_no", {"heading": heading, "opening": opening})
    return rows.filter("heading is not null").withColumns({
        "account": F.col("heading.account"),
        "opening_balance": F.when(F.col("opening.at") > F.col("heading.at"), F.col("opening.balance")).otherwise(0).cast("bigint"),
        "posting_date": F.when(F.col("cell_date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.col("cell_date").try_cast("date")),
    })


def repeated_parents(lines: DataFrame) -> DataFrame:
    """``(source_file, account)`` of accounts that only repeat the lines of the accounts below them.

    The accounts of a file are decided from the longest code up: one is dropped when accounts below it are kept and
    their debits add up to its own. A file has as many accounts as the chart of accounts, so they fit in a row.
    """
    sums = lines.groupBy("source_file", "account").agg(F.sum(_amount("debit")).alias("debit"))
    charts = sums.groupBy("source_file").agg(F.sort_array(F.collect_list(F.struct(
        F.length("account").alias("size"), "account", "debit")), asc=False).alias("accounts"))
    kind = "array<struct<size:int,account:string,debit:bigint>>"

    def decide(kept: Column, a: Column) -> Column:
        below = F.filter(kept, lambda k: (k["size"] > a["size"]) & k["account"].startswith(a["account"]))
        total = F.aggregate(below, F.lit(0).cast("bigint"), lambda s, k: s + k["debit"])
        return F.when((F.size(below) > 0) & (total == a["debit"]), kept).otherwise(F.concat(kept, F.array(a)))

    kept = F.aggregate("accounts", F.array().cast(kind), decide)
    return charts.select("source_file", F.explode(F.array_except("accounts", kept)).alias("a")).select("source_file", "a.account")


LINE_COLUMNS = ["source_file", "row_no", "account", "posting_date", "voucher_no", "offset_account", "debit", "credit", "opening_balance"]


def sectioned_postings(rows: DataFrame) -> DataFrame:
    """One row per posting of :func:`sheet_rows`, without parents that repeat their children."""
    lines = rows.filter("posting_date is not null")
    return lines.join(repeated_parents(lines), ["source_file", "account"], "left_anti").withColumns(
        {c: _amount(c) for c in ("debit", "credit")}).select(*LINE_COLUMNS, "ingested_at")


def total_issues(rows: DataFrame) -> DataFrame:
    """Accounts whose lines do not add up to the debit printed in their heading or in their total row.

    ``(source_file, account, row_no, debit, heading_debit, total_debit)``, one row a section; a section without a total row is
    compared with its heading only.
    """
    sections = rows.groupBy("source_file", "account", F.col("heading.at").alias("row_no")).agg(
        F.coalesce(F.sum(F.when(F.col("posting_date").isNotNull(), _amount("debit"))), F.lit(0)).alias("debit"),
        F.first("heading.debit").alias("heading_debit"),
        F.sum(F.when(F.trim("description") == TOTAL, _amount("debit"))).alias("total_debit"))
    return sections.filter("debit != heading_debit or debit != total_debit")
