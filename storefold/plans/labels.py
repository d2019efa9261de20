"""Rule-labelling jobs: labels per domain, audit, parity and the unmapped survey."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.operators import rules as rl
from storefold.plans.model import Model
from storefold.plans.publishing import append_log, publish

# Feature name -> kind, per domain; the first-listed required feature decides UNKNOWN.
FEATURES = {
    "product": {"name": "text", "product_type": "text", "brand": "text", "sku": "text", "retail_price": "number",
                "tags": "list"},
    "customer": {"group_name": "text", "tags": "list", "phone_number": "text", "province": "text", "email": "text"},
    "order": {"source_id": "text", "tags": "list", "total": "number"},
}
REQUIRED = {"product": "sku", "customer": "group_name", "order": "source_id"}

# Canonical label codes: (domain, label) -> standard label.
LABEL_MAP = {
    ("product", "GUT_HEALTH"): "HEALTH", ("product", "SUPPLEMENT"): "HEALTH", ("product", "SKINCARE"): "BEAUTY",
    ("customer", "WHOLESALE"): "TRADE", ("customer", "STAFF"): "TRADE", ("customer", "VIP"): "CONSUMER",
    ("customer", "RETAIL"): "CONSUMER",
    ("order", "MARKETPLACE"): "ONLINE", ("order", "SOCIAL"): "ONLINE", ("order", "ONLINE"): "ONLINE",
    ("order", "STORE"): "OFFLINE",
}


def subjects(m: Model) -> dict[str, tuple[DataFrame, str]]:
    """Feature tables per domain, columns named as the rule table names features."""
    prod = m.product_dimension.filter("in_catalog").select(
        "variant_id", F.col("product_name").alias("name"), "product_type", "brand", "sku", "retail_price",
        F.col("product_tags").alias("tags"))
    cust = m.customer_state.select(
        "customer_id", "group_name", F.col("p.tags").alias("tags"), F.col("p.phone_number").alias("phone_number"),
        F.get(F.col("p.addresses"), 0)["province"].alias("province"), F.col("email_norm").alias("email"))
    orders = m.order_state.select("order_id", F.col("source_id").cast("string").alias("source_id"),
                                  F.col("p.tags").alias("tags"), "total")
    return {"product": (prod, "variant_id"), "customer": (cust, "customer_id"), "order": (orders, "order_id")}


def labels(m: Model, layers: tuple[str, ...] = ("tenant", "default"), domains=("product", "customer", "order")) -> DataFrame:
    subj = subjects(m)
    out = None
    for d in domains:
        df, key = subj[d]
        rs = rl.load_rules(m.lake.label_rules, d, layers)
        lab = rl.label_entities(df, d, F.col(key), FEATURES[d], REQUIRED[d], rs)
        out = lab if out is None else out.unionByName(lab)
    return out


def rule_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels of products, customers and orders from the layered rule table.

    Published as ``rule_labels`` together with the version hash of each domain's rule set.
    """
    return publish(spark, "rule_labels", labels(Model(spark, root)).drop("default_rule")).drop("ruleset_version")


def rule_matches(spark: SparkSession, root: str) -> DataFrame:
    """All labels whose rules fit a product, customer or order, not only the winning one, and those missing data leave open.

    Published as ``rule_matches`` together with the version hash of each domain's rule set.
    """
    m = Model(spark, root)
    parts = []
    for domain, (df, key) in subjects(m).items():
        rules = rl.load_rules(m.lake.label_rules, domain)
        parts.append(rl.label_matches(df, domain, F.col(key), FEATURES[domain], REQUIRED[domain], rules))
    found = publish(spark, "rule_matches", parts[0].unionByName(parts[1]).unionByName(parts[2]))
    return found.select("domain", "subject_key", "label", "matched", "rule_id", "true_labels")


def label_audit(spark: SparkSession, root: str) -> DataFrame:
    """Labels of all domains mapped to canonical codes, with subject counts."""
    return rl.label_audit(labels(Model(spark, root)), LABEL_MAP)


def label_parity(spark: SparkSession, root: str, day: str = "2026-01-01") -> DataFrame:
    """Labels from the full rule table against the default layer alone.

    A pass or fail row for the day is appended to the parity log: pass when
    no label differs and each domain's two rule sets are the same version.
    """
    m = Model(spark, root)
    diffs, versions = None, 1
    for domain, (df, key) in subjects(m).items():
        full, default = (rl.load_rules(m.lake.label_rules, domain, layers) for layers in (("tenant", "default"), ("default",)))
        versions = max(versions, len({rl.ruleset_version(full), rl.ruleset_version(default)}))
        part = rl.label_parity(df, domain, F.col(key), FEATURES[domain], REQUIRED[domain], full, default)
        diffs = part if diffs is None else diffs.unionByName(part)
    diffs = publish(spark, "label_parity", diffs)
    append_log(spark, "label_parity_daily", rl.parity_day(diffs, versions, dt.date.fromisoformat(day)))
    return diffs


def unmapped_survey(spark: SparkSession, root: str) -> DataFrame:
    """Order feature values left unmapped, unknown or caught by a default rule, ranked by revenue."""
    m = Model(spark, root, reuse=True)
    order_labels = labels(m, domains=("order",))
    feats = m.order_state.select("order_id", F.col("source_id").cast("string").alias("source_id"),
                                 F.col("p.tags").alias("tags"))
    return rl.unmapped_survey(order_labels, feats, m.order_facts)
