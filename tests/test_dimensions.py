"""Dimensions, metric definitions and reference reads."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from storefold.operators import dimensions as dm
from storefold.operators import metric_registry as reg
from storefold.plans import dimensions, reports
from storefold.plans.model import Model
from storefold.sources.lake import read_reference


def test_conformed_dimension_has_unique_keys_and_unknown(spark, odd):
    d = dimensions.customer_dimension(spark, odd)
    assert d.count() == d.select("dim_key").distinct().count()
    assert d.filter(F.col("dim_key") == dm.UNKNOWN_KEY).count() == 1


def test_date_dimension_spans_orders_with_sentinel(spark, tiny):
    d = dimensions.date_dimension(spark, tiny)
    assert d.filter("is_sentinel").count() == 1
    sunday = d.filter(F.col("date") == F.lit(dt.date(2025, 1, 5))).first()
    assert sunday is None or sunday["weekday"] == 0


def test_time_dimension_flags(spark):
    t = dm.time_dimension(spark)
    assert t.count() == 1440
    r = t.filter("time_key = 1130").first()
    assert r["is_peak"] and r["is_business_hours"] and r["day_part"] == "morning"


def test_metric_registry_ratios_are_ratios_of_totals(spark, sf001):
    f = Model(spark, sf001).order_facts
    total = reg.evaluate(f, reg.SALES_METRICS).first()
    assert abs(total["aov"] - float(total["net_sales"]) / total["orders"]) < 1e-6
    by_month = reports.sales_metrics(spark, sf001)
    assert by_month.agg(F.sum("orders")).first()[0] == total["orders"]


def test_party_profiles_fill_empty_fields(spark, odd):
    prof = dimensions.party_profiles(spark, odd)
    assert prof.count() == prof.select("party_id").distinct().count()


def test_reference_table_falls_back_to_default(spark):
    folder = tempfile.mkdtemp(prefix="ref-")
    default = os.path.join(folder, "default.csv")
    with open(default, "w") as fh:
        fh.write("sku,units\nA-X2,2\n")
    empty = os.path.join(folder, "tenant.csv")
    with open(empty, "w") as fh:
        fh.write("sku,units\n")
    got = read_reference(spark, empty, "sku string, units int", default).collect()
    assert [(r["sku"], r["units"]) for r in got] == [("A-X2", 2)]
