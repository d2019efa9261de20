"""Portfolio, cohort, channel and action-queue jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefold.operators import customers as cu
from storefold.operators import portfolio as pf
from storefold.operators import products as pr
from storefold.plans.incremental import current_tasks
from storefold.plans.model import Model

AS_OF = "2026-01-01"


def _econ(m: Model, as_of: str) -> DataFrame:
    return pf.sku_economics(m.sku_monthly(as_of), m.ledger_lines, m.stock_movements, m.sku_aliases)


def sku_economics(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """SKU by month cost of goods, realised and return-adjusted margin, cost variance and outliers."""
    return _econ(Model(spark, root, reuse=True), as_of)


def _health(m: Model, as_of: str) -> DataFrame:
    monthly = m.sku_monthly(as_of)
    inv = pr.inventory_health(m.capture_variants, m.product_dimension, m.order_lines, as_of)
    return pf.product_health(monthly, _econ(m, as_of), pr.velocity_trend(monthly, as_of), pr.abc_classes(monthly),
                             inv, as_of)


def product_health(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Portfolio roles from velocity and margin quintiles, lifecycle stage and stock-out risk."""
    return _health(Model(spark, root, reuse=True), as_of)


def product_actions(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Restock, clear, review-margin, promote or delist actions per product."""
    m = Model(spark, root, reuse=True)
    return pf.product_actions(_health(m, as_of), m.product_dimension.filter("in_catalog"))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Retention of entry cohorts on eight axes by relative and calendar month."""
    m = Model(spark, root, reuse=True)
    entry = cu.entry_attributes(m.order_facts, m.order_lines, m.customer_state)
    return pf.cohort_retention(entry, m.order_facts, m.customer_state)


def channel_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Channel dimension: sources, source x branch, unknown branch, parent marks, category and flags."""
    return pf.channel_dimension(Model(spark, root).order_state)


def customer_actions(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Daily action queue for retail buyers."""
    m = Model(spark, root, reuse=True)
    return pf.customer_actions(m.customer_state, m.customer_rfm(as_of), m.customer_segments(as_of),
                               m.purchase_cycle, m.lake.crm_activities, as_of)


def deadstock_targets(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Past buyers of slow-moving SKUs targeted for clearance, with a hash holdout."""
    m = Model(spark, root, reuse=True)
    inv = pr.inventory_health(m.capture_variants, m.product_dimension, m.order_lines, as_of)
    tiers = cu.customer_tiers(m.customer_state, m.customer_rfm(as_of), m.customer_segments(as_of))
    return pf.deadstock_targets(inv, m.order_lines, tiers)


def worklist_ranking(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Each staff member's open actions and tasks ranked into urgency bands."""
    m = Model(spark, root, reuse=True)
    actions = pf.customer_actions(m.customer_state, m.customer_rfm(as_of), m.customer_segments(as_of),
                                  m.purchase_cycle, m.lake.crm_activities, as_of)
    return pf.worklist(actions, current_tasks(m.lake.crm_tasks), m.lake.crm_activities, as_of)


def outreach_effort(spark: SparkSession, root: str) -> DataFrame:
    """Weekly task funnel and days to complete per claimed action type."""
    m = Model(spark, root)
    return pf.outreach_effort(current_tasks(m.lake.crm_tasks), m.lake.crm_activities)


def surplus_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cash surplus split over buckets by the allocation policy."""
    m = Model(spark, root)
    return pf.surplus_allocation(m.cash_movements, m.lake.cash_budget)
