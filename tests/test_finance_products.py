"""Finance and catalogue jobs against their DuckDB reference statements."""

from __future__ import annotations

import pytest

from storefold.plans import finance, products
from tests.compare import assert_same

CASES = [
    (finance.sales_ledger_normalize, finance.SALES_LEDGER_NORMALIZE_SQL),
    (finance.ledger_footer_check, finance.LEDGER_FOOTER_CHECK_SQL),
    (finance.settlement_normalize, finance.SETTLEMENT_NORMALIZE_SQL),
    (finance.cash_movements, finance.CASH_MOVEMENTS_SQL),
    (finance.account_balances, finance.ACCOUNT_BALANCES_SQL),
    (finance.overhead_pools, finance.OVERHEAD_POOLS_SQL),
    (finance.reserve_status, finance.RESERVE_STATUS_SQL),
    (finance.budget_checks, finance.BUDGET_CHECKS_SQL),
    (products.price_daily, products.PRICE_DAILY_SQL),
    (products.stock_position_daily, products.STOCK_POSITION_DAILY_SQL),
    (products.inventory_balance, products.INVENTORY_BALANCE_SQL),
    (products.gift_profile, products.GIFT_PROFILE_SQL),
    (products.discount_dependency, products.DISCOUNT_DEPENDENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
