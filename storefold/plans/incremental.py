"""Incremental, publishing and export jobs over the change logs and ledgers."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.functions.ranking import lower_median, value_at_rank
from storefold.operators import cdc, customers, sales
from storefold.operators import incremental as inc
from storefold.operators.publish import VersionedTable, scratch_dir
from storefold.plans.model import Model


def _median_load(log: DataFrame):
    return lower_median(log.withColumn("_load", cdc.load_number(F.col("load_id"))), "_load")


def order_state_incremental(spark: SparkSession, root: str, cut: str | None = None) -> DataFrame:
    """Merge the loads after a cut into the state stored at that cut; equals a full rebuild.

    The state at the cut is published to a versioned store, then a refresh
    reads only later loads, ranks them with the stored winners and publishes
    the next version, which is read back.
    """
    log = Model(spark, root).lake.order_log
    c = cut if cut is not None else _median_load(log)
    store = inc.OrderStateStore(spark, scratch_dir(spark, "order-state"))
    before = log.filter(cdc.load_number(F.col("load_id")) <= F.lit(c).cast("decimal(38,6)"))
    store.apply_rows(before)
    store.refresh(log)
    return store.order_state().select(*cdc.ORDER_STATE_COLUMNS)


def customer_metrics_refresh(spark: SparkSession, root: str, as_of: str = "2026-01-01") -> DataFrame:
    """Refresh stored customer metrics only for customers with changed orders; equals a full recompute."""
    m = Model(spark, root)
    log = m.lake.order_log
    c = _median_load(log)
    old_state = cdc.order_state(log.filter(cdc.load_number(F.col("load_id")) <= F.lit(c).cast("decimal(38,6)")))

    def rfm(state: DataFrame) -> DataFrame:
        return customers.customer_rfm(sales.order_facts(state), as_of)

    table = VersionedTable(spark, scratch_dir(spark, "customer-metrics"))
    table.publish(rfm(old_state))
    stored = table.read()
    refreshed = inc.refresh_changed_customers(stored, old_state, m.order_state, rfm)
    table.publish(refreshed)
    return table.read()


def mart_publish(spark: SparkSession, root: str, versions: int = 4, keep: int = 3) -> DataFrame:
    """Publish the order state as numbered versions over growing prefixes of the log, keep the last
    three, leave an interrupted next version unfinished, and read what a reader sees."""
    log = Model(spark, root).lake.order_log.withColumn("_load", cdc.load_number(F.col("load_id")))
    n = log.count()
    table = VersionedTable(spark, scratch_dir(spark, "mart-orders"))
    cols = cdc.ORDER_STATE_COLUMNS
    for k in range(1, versions + 1):
        upto = value_at_rank(log, "_load", math.ceil(k * n / versions))
        part = log.filter(F.col("_load") <= F.lit(upto)).drop("_load")
        table.publish(cdc.order_state(part).select(*cols), version=k, keep=keep)
    table.start_unfinished(cdc.order_state(log.drop("_load")).select(*cols), versions + 1)
    return table.read().select("order_id", "status", "total", "modified_at", "load_id")


def ledger_month_reload(spark: SparkSession, root: str) -> DataFrame:
    """Per ledger and posting month: files, rows and debit or revenue after idempotent reloads.

    Each ledger is loaded into a table partitioned by year and month; a load
    replaces only the month partitions it touches, and loading the same
    files again leaves the table unchanged. The summary is read from the
    reloaded tables.
    """
    lake = Model(spark, root).lake
    base = scratch_dir(spark, "ledger-reload")
    tables = {}
    for name in ("ledger_sales", "ledger_postings"):
        path = f"{base}/{name}"
        inc.reload_ledger_months(spark, lake.table(name), path, "posting_date")
        tables[name] = spark.read.schema(lake.table(name).schema.add("year", "string").add("month", "string")) \
            .parquet(path)
    sales_rows = tables["ledger_sales"].select(
        F.lit("ledger_sales").alias("ledger"), F.trunc("posting_date", "month").alias("month"), "source_file",
        F.col("revenue_gross").alias("amount"))
    post_rows = tables["ledger_postings"].select(
        F.lit("ledger_postings").alias("ledger"), F.trunc("posting_date", "month").alias("month"), "source_file",
        F.col("debit").alias("amount"))
    rows = sales_rows.unionByName(post_rows)
    return rows.groupBy("ledger", "month").agg(
        F.count_distinct("source_file").alias("files"), F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("debit_or_revenue"))


AUDIENCE_CURSOR = "2025-07-01T00:00:00+00:00"


def audience(m: Model, cursor: str = AUDIENCE_CURSOR) -> DataFrame:
    c = dt.datetime.fromisoformat(cursor)
    return m.customer_state.filter(
        (F.col("modified_at") > F.lit(c)) & (F.col("phone_norm").isNotNull() | F.col("email_norm").isNotNull())
    ).select("customer_id", "customer_code", "phone_norm", "email_norm", "group_name", "modified_at")


def audience_export(spark: SparkSession, root: str, cursor: str = AUDIENCE_CURSOR) -> DataFrame:
    """Customers changed since a cursor, exported as a CSV audience list for the CRM.

    The file is written with a header under the publish folder; the new
    cursor (the latest change exported) is stored only after the write.
    """
    from storefold.plans.publishing import publish_dir

    aud = audience(Model(spark, root), cursor)
    latest = aud.agg(F.max("modified_at")).first()[0]
    new_cursor = latest or dt.datetime.fromisoformat(cursor)
    out = publish_dir(spark) + "/audience"
    inc.export_audience(spark, aud, out, out + "/_cursor", new_cursor)
    return aud


def changed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows whose content differs from the version last sent downstream."""
    m = Model(spark, root)
    log = m.lake.customer_log
    c = _median_load(log)
    sent = cdc.customer_state(log.filter(cdc.load_number(F.col("load_id")) <= F.lit(c).cast("decimal(38,6)")))
    cols = ["customer_code", "group_name", "phone_norm", "email_norm", "tag_count"]
    cur = m.customer_state.select(*cdc.CUSTOMER_STATE_COLUMNS)
    return cdc.changed_rows(cur, sent, "customer_id", cols)


def current_tasks(tasks: DataFrame) -> DataFrame:
    """Latest snapshot of each CRM task (latest ingest, then latest update), with derived fields."""
    won = cdc.latest_version(tasks, "task_id", F.struct("ingested_at", "updated_at"), tasks.columns)
    arr = F.from_json(F.col("claimed_action_types"), "array<string>")
    n = F.when(F.trim(F.col("claimed_action_types")).startswith("["), F.size(arr))
    return won.withColumn("assignee", F.lower(F.trim("assignee_email"))).withColumn(
        "action_count", F.greatest(F.coalesce(n, F.lit(0)), F.lit(0)).cast("int"))


CRM_TASK_COLUMNS = ["task_id", "status", "priority", "assignee", "customer_id", "action_count", "created_at",
                    "completed_at", "updated_at"]


def crm_task_current(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each CRM task: the latest ingested snapshot wins."""
    return current_tasks(Model(spark, root).lake.crm_tasks).select(*CRM_TASK_COLUMNS)


# Reference statements in DuckDB SQL over the raw tables, used to test the jobs above.

CRM_TASK_CURRENT_SQL = """
SELECT task_id, status, priority, lower(trim(assignee_email)) AS assignee, customer_id,
       CASE WHEN starts_with(trim(claimed_action_types), '[') AND json_valid(claimed_action_types)
            THEN json_array_length(claimed_action_types) ELSE 0 END::INT AS action_count,
       created_at, completed_at, updated_at
FROM crm_tasks
QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY ingested_at DESC, updated_at DESC) = 1
"""

LEDGER_MONTH_RELOAD_SQL = """
WITH s AS (
    SELECT 'ledger_sales' AS ledger, date_trunc('month', posting_date)::DATE AS month, source_file,
           revenue_gross AS amount
    FROM ledger_sales QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY source_file)
), p AS (
    SELECT 'ledger_postings' AS ledger, date_trunc('month', posting_date)::DATE AS month, source_file,
           debit AS amount
    FROM ledger_postings QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY source_file)
)
SELECT ledger, month, count(DISTINCT source_file) AS files, count(*) AS rows,
       coalesce(sum(amount), 0)::BIGINT AS debit_or_revenue
FROM (SELECT * FROM s UNION ALL SELECT * FROM p) GROUP BY ALL
"""
