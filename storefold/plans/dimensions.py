"""Dimension jobs: conformed customer and payment-method dimensions, calendar, customer children, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.operators import dimensions as dm
from storefold.plans.activation import identity_resolution
from storefold.plans.model import Model


def customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Base customer dimension with MD5 keys and an Unknown member for orders without a known customer."""
    c = Model(spark, root).customer_state.select("customer_id", "customer_code", "group_name", "created_at")
    return dm.conform_dimension(c, ["customer_id"], ["customer_code", "group_name", "created_at"],
                                unknown={"customer_code": "UNKNOWN", "group_name": "unknown"})


def payment_method_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Payment methods seen on orders, keyed, with an Unknown member."""
    p = Model(spark, root).order_payments.select(F.coalesce("payment_method", F.lit("unknown"))
                                                 .alias("payment_method"))
    return dm.conform_dimension(p, ["payment_method"], [],
                                unknown={"payment_method": "unknown"})


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Day spine covering every order date, with a sentinel row."""
    f = Model(spark, root).order_facts
    lo, hi = f.agg(F.min("order_date"), F.max("order_date")).first()
    return dm.date_dimension(spark, lo, hi)


def customer_children(spark: SparkSession, root: str) -> DataFrame:
    """Tags, notes, addresses and contacts of known customers."""
    return dm.customer_children(Model(spark, root).customer_state)


def party_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One profile per resolved party: survivor fields, empty ones filled from merged members."""
    m = Model(spark, root)
    c = m.customer_state.select("customer_id", "customer_code", "group_name", "phone_norm", "email_norm",
                                "created_at", F.col("p.name").alias("name"), F.col("p.birthday").alias("birthday"))
    return dm.merge_profiles(c, identity_resolution(spark, root),
                             ["name", "customer_code", "group_name", "phone_norm", "email_norm", "birthday"])


def staff_dimension(spark: SparkSession, root: str, as_of: str = "2026-01-01") -> DataFrame:
    """Staff members from CRM activities and tasks, linked by normalised e-mail."""
    import datetime as dt

    lake = Model(spark, root).lake
    return dm.staff_dimension(lake.crm_activities, lake.crm_tasks, dt.date.fromisoformat(as_of))


def marketing_spend(spark: SparkSession, root: str, prefix: str = "641") -> DataFrame:
    """Daily marketing spend from selling-expense postings, keyed by date and account."""
    p = Model(spark, root).postings.filter(F.col("account").startswith(prefix))
    g = p.groupBy("posting_date", "account").agg(F.sum(F.col("debit") - F.col("credit")).cast("bigint").alias("spend"),
                                                 F.count(F.lit(1)).alias("postings"))
    return g.select((F.year("posting_date") * 10000 + F.month("posting_date") * 100
                     + F.dayofmonth("posting_date")).cast("int").alias("date_key"), "posting_date", "account",
                    "spend", "postings")
