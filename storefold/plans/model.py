"""The canonical model of one lake, derived lazily and memoised per job.

Each job builds one :class:`Model` and asks it for the layers it needs. By
default a layer is only a plan: Catalyst prunes it down to the columns the job
reads, back to the scan of the raw log. A job that reads the same layer in
several branches asks for ``reuse=True``; the flat order facts, order lines and
the like are then written once as Parquet to the shared checkpoint folder, and
every branch reads its own columns from there. Parsed payloads are never written.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from storefold.operators import cdc, customers, finance, ledger, products, sales
from storefold.operators.publish import scratch_dir
from storefold.sources.lake import Lake


class Model:
    def __init__(self, spark: SparkSession, root: str, reuse: bool = False):
        self.spark = spark
        self.root = root
        self.lake = Lake(spark, root)
        self.reuse = reuse

    def shared(self, df: DataFrame, name: str) -> DataFrame:
        """A flat layer: written once when the job reads it in several branches, else just its plan."""
        if not self.reuse:
            return df
        path = scratch_dir(self.spark, name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    # -- change capture --------------------------------------------------
    @cached_property
    def order_log_valid(self) -> DataFrame:
        return cdc.split_malformed(self.lake.order_log)[0]

    @cached_property
    def order_state(self) -> DataFrame:
        return cdc.order_state(self.lake.order_log)

    @cached_property
    def customer_state(self) -> DataFrame:
        return cdc.customer_state(self.lake.customer_log)

    # -- sales -------------------------------------------------------------
    @cached_property
    def order_facts(self) -> DataFrame:
        return self.shared(sales.order_facts(self.order_state), "order-facts")

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.shared(sales.order_lines(self.order_state), "order-lines")

    @cached_property
    def active_orders(self) -> DataFrame:
        return self.order_facts.filter("is_active")

    @cached_property
    def order_payments(self) -> DataFrame:
        return sales.order_payments(self.order_state)

    @cached_property
    def order_fulfillments(self) -> DataFrame:
        return sales.order_fulfillments(self.order_log_valid)

    @cached_property
    def discount_items(self) -> DataFrame:
        return sales.discount_items(self.order_state)

    # -- customers -----------------------------------------------------------
    def customer_rfm(self, as_of: str = "2026-01-01") -> DataFrame:
        made = self.__dict__.setdefault("_rfm", {})
        if as_of not in made:
            made[as_of] = self.shared(customers.customer_rfm(self.order_facts, as_of), "customer-rfm")
        return made[as_of]

    @cached_property
    def purchase_cycle(self) -> DataFrame:
        return customers.purchase_cycle(self.order_facts)

    def customer_segments(self, as_of: str = "2026-01-01") -> DataFrame:
        return customers.customer_segments(self.customer_rfm(as_of), self.purchase_cycle)

    # -- catalogue and stock ---------------------------------------------------
    @cached_property
    def capture_variants(self) -> DataFrame:
        return self.shared(products.capture_variants(self.lake.product_snapshots), "variants")

    @cached_property
    def product_dimension(self) -> DataFrame:
        return products.product_dimension(self.capture_variants, self.order_lines, self.order_state)

    @cached_property
    def stock_movements(self) -> DataFrame:
        return products.stock_movement_facts(self.lake.stock_moves)

    def sku_monthly(self, as_of: str = "2026-01-01") -> DataFrame:
        cache = self.__dict__.setdefault("_sku_monthly", {})
        if as_of not in cache:
            cache[as_of] = self.shared(
                products.sku_monthly(self.order_lines, self.stock_movements, as_of), "sku-monthly")
        return cache[as_of]

    @cached_property
    def sku_aliases(self) -> DataFrame:
        return products.sku_aliases(self.product_dimension, self.lake.ledger_sales)

    @cached_property
    def supply_depletion(self) -> DataFrame:
        return products.supply_depletion(self.order_lines, self.sku_aliases)

    # -- ledgers and finance ---------------------------------------------------------
    @cached_property
    def ledger_lines(self) -> DataFrame:
        return ledger.sales_ledger_lines(self.lake.ledger_sales)

    @cached_property
    def postings(self) -> DataFrame:
        return ledger.postings(self.lake.ledger_postings)

    @cached_property
    def settlement_orders(self) -> DataFrame:
        return ledger.settlement_orders(self.lake.settlement_rows)

    @cached_property
    def settlements(self) -> DataFrame:
        return ledger.settlement_normalize(self.lake.settlement_rows)

    @cached_property
    def cogs_reconciliation(self) -> DataFrame:
        return finance.cogs_reconciliation(self.stock_movements, self.ledger_lines)

    @cached_property
    def marketplace_fees(self) -> DataFrame:
        return finance.marketplace_fees(self.order_state, self.settlements)

    @cached_property
    def overhead_pools(self) -> DataFrame:
        return finance.overhead_pools(self.postings)

    def overhead_allocation(self, as_of: str = "2025-12-15") -> DataFrame:
        made = self.__dict__.setdefault("_overhead", {})
        if as_of not in made:
            made[as_of] = self.shared(
                finance.overhead_allocation(self.order_facts, self.overhead_pools, as_of), "overhead")
        return made[as_of]

    def order_pnl(self, as_of: str = "2025-12-15") -> DataFrame:
        return finance.order_pnl(self.order_facts, self.cogs_reconciliation, self.marketplace_fees,
                                 self.overhead_allocation(as_of))

    @cached_property
    def cash_movements(self) -> DataFrame:
        return finance.cash_movements(self.postings)

    @cached_property
    def account_balances(self) -> DataFrame:
        return finance.account_balances(self.postings)
