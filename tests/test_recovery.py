"""Nothing is lost on late files, restarts, reloads and long chains. All rows are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from storefold.functions.money import half_up_ratio
from storefold.operators import activation
from storefold.operators import incremental as inc
from storefold.plans.model import Model
from tests.builders import order


def test_a_chain_of_200_customers_is_one_party(spark):
    rows = [(i, None, f"p{i // 2}", f"e{(i + 1) // 2}") for i in range(200)] + [(900, None, None, None)]
    people = spark.createDataFrame(rows, "customer_id long, created_at timestamp, phone_norm string, email_norm string")
    got = activation.resolve_identities(people).groupBy("party_id", "party_size").count().collect()
    assert sorted(map(tuple, got)) == [(0, 200, 200), (900, 1, 1)]


def test_reloading_one_sales_file_keeps_undated_rows_of_others(spark, odd):
    rows = Model(spark, odd).lake.ledger_sales
    path = os.path.join(tempfile.mkdtemp(prefix="reload-"), "sales")
    inc.reload_ledger_months(spark, rows, path, "posting_date")
    schema = rows.schema.add("year", "string").add("month", "string")
    first = spark.read.schema(schema).parquet(path).count()
    one = rows.filter(F.col("source_file") == rows.select(F.min("source_file")).first()[0])
    inc.reload_ledger_months(spark, one, path, "posting_date")
    assert spark.read.schema(schema).parquet(path).count() == first


def test_the_customer_of_a_replaced_order_is_refreshed(spark):
    columns = ["order_id", "load_id", "modified_at", "customer_id"]
    at = "timestamp'2025-01-01'"
    old = spark.sql(f"select * from values (1L, '1', {at}, 7L), (3L, '1', {at} - interval 90 days, 9L)").toDF(*columns)
    new = spark.sql(f"select * from values (2L, '2', {at}, 8L), (3L, '1', {at} - interval 90 days, 9L)").toDF(*columns)

    def count(state):
        return state.groupBy("customer_id").count()

    got = inc.refresh_changed_customers(count(old), old, new, count)
    assert sorted(r.customer_id for r in got.collect()) == [8, 9]


def test_ratios_are_rounded_once(spark):
    row = spark.sql("select 11000.00BD part, 222000.0000BD whole, 1BD one, 8BD eight").select(
        half_up_ratio(F.col("part"), F.col("whole"), 4), half_up_ratio(F.col("one"), F.col("eight"), 2)).first()
    assert [float(x) for x in row] == [0.0495, 0.13]
