"""Rule-based labelling driven by a rule table.

One row per condition; rows sharing a rule id form one rule (three-valued
AND). The rule table is configuration, so it is collected once and compiled
into a single projection: an array with one (order, rule, label, result)
struct per rule, filtered per subject. There is no shuffle and no subject x
rule product, and the work grows only with the subject tables.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefold.functions.ranking import global_rank

OPERATORS = ("eq", "in", "not_in", "between", "like", "contains", "starts_with", "regex", "is_null", "has")
UNKNOWN = "UNKNOWN"
UNMAPPED = "UNMAPPED"


@dataclass
class Rule:
    domain: str
    layer: str
    rule_id: str
    priority: int
    label: str
    conditions: list[dict] = field(default_factory=list)

    @property
    def order(self) -> tuple:
        return (0 if self.layer == "tenant" else 1, self.priority, self.rule_id)


def load_rules(rules: DataFrame, domain: str | None = None, layers: tuple[str, ...] = ("tenant", "default")) -> list[Rule]:
    """Collect the (small) rule table and resolve layers and disable rows."""
    rows = [r.asDict() for r in rules.collect()]
    rows = [r for r in rows if r["layer"] in layers and (domain is None or r["domain"] == domain)]
    removed = {(r["domain"], r["label"]) for r in rows if r["layer"] == "tenant" and not r["enabled"]}
    out: dict[tuple, Rule] = {}
    for r in rows:
        if not r["enabled"] or (r["domain"], r["label"]) in removed:
            continue
        key = (r["domain"], r["layer"], r["rule_id"], r["priority"], r["label"])
        rule = out.setdefault(key, Rule(r["domain"], r["layer"], r["rule_id"], r["priority"], r["label"]))
        if r["feature"] is not None or r["op"] is not None:
            rule.conditions.append({k: r[k] for k in ("feature", "op", "value", "value_to")})
    return sorted(out.values(), key=lambda x: x.order)


def ruleset_version(rules: list[Rule]) -> str:
    """Stable hash of the resolved rule set, recorded with the labels it produced."""
    doc = [[r.domain, r.layer, r.rule_id, r.priority, r.label,
            sorted(json.dumps(c, sort_keys=True) for c in r.conditions)] for r in rules]
    return hashlib.md5(json.dumps(doc, sort_keys=True).encode()).hexdigest()


def validate_rules(rules: list[Rule], features: dict[str, dict[str, str]]) -> None:
    """Every condition must use a known operator and a feature of its domain."""
    problems = []
    for r in rules:
        for c in r.conditions:
            if c["op"] not in OPERATORS:
                problems.append(f"{r.rule_id}: unknown operator {c['op']!r}")
            if c["feature"] not in features.get(r.domain, {}):
                problems.append(f"{r.rule_id}: unknown feature {c['feature']!r} for domain {r.domain!r}")
            if c["op"] == "between" and c["value"] is None and c["value_to"] is None:
                problems.append(f"{r.rule_id}: between needs at least one bound")
    if problems:
        raise ValueError("invalid rule table: " + "; ".join(problems))


def _norm(c: Column) -> Column:
    return F.lower(F.trim(c))


def _values(value: str | None) -> list[str]:
    return [v.strip().lower() for v in (value or "").split("|")]


def condition(feature: Column, kind: str, op: str, value: str | None, value_to: str | None) -> Column:
    """Three-valued result of one condition on a scalar ('text', 'number') or 'list' feature."""
    if op == "is_null":
        if kind == "list":
            return feature.isNull() | (F.size(feature) == 0)
        return feature.isNull() | (F.trim(feature.cast("string")) == "")
    if kind == "list":
        elems = F.transform(feature, lambda x: _norm(x))
        null = F.lit(None).cast("boolean")

        def any_of(pred) -> Column:
            return F.when(feature.isNull(), null).otherwise(F.exists(elems, pred))

        raw = F.transform(feature, lambda x: x)
        if op in ("has", "eq"):
            v = _values(value)[0]
            return F.when(feature.isNull(), null).otherwise(F.array_contains(elems, v))
        if op == "in":
            vals = _values(value)
            return any_of(lambda x: x.isin(*vals))
        if op == "not_in":
            vals = _values(value)
            return F.when(feature.isNull(), null).otherwise(~F.exists(elems, lambda x: x.isin(*vals)))
        if op == "contains":
            v = _values(value)[0]
            return any_of(lambda x: x.contains(v))
        if op == "starts_with":
            v = _values(value)[0]
            return any_of(lambda x: x.startswith(v))
        if op == "like":
            return F.when(feature.isNull(), null).otherwise(F.exists(raw, lambda x: x.like(value)))
        if op == "regex":
            return F.when(feature.isNull(), null).otherwise(F.exists(raw, lambda x: x.rlike(value)))
        raise ValueError(f"operator {op} does not apply to a list feature")
    text = feature.cast("string")
    n = _norm(text)
    if op == "eq":
        return n == _values(value)[0]
    if op == "in":
        return n.isin(*_values(value))
    if op == "not_in":
        return ~n.isin(*_values(value))
    if op == "has":
        return n == _values(value)[0]
    if op == "contains":
        return n.contains(_values(value)[0])
    if op == "starts_with":
        return n.startswith(_values(value)[0])
    if op == "like":
        return text.like(value)
    if op == "regex":
        return text.rlike(value)
    if op == "between":
        x = text.try_cast("double")
        lo = F.lit(True) if value is None else x >= F.lit(float(value))
        hi = F.lit(True) if value_to is None else x < F.lit(float(value_to))
        return F.when(x.isNull(), F.lit(None).cast("boolean")).otherwise(lo & hi)
    raise ValueError(f"unknown operator {op}")


def fulfilled(rule: Rule, features: dict[str, str]) -> Column:
    """Three-valued AND of a rule's conditions; true without any."""
    ok = F.lit(True)
    for c in rule.conditions:
        ok = ok & condition(F.col(c["feature"]), features[c["feature"]], c["op"], c["value"], c["value_to"])
    return ok


def matches(rules: list[Rule], features: dict[str, str]) -> Column:
    """The rules a subject fulfils, best first: an array of ``(rule_id, label, n_cond)``."""
    entries = []
    for r in rules:
        ok = fulfilled(r, features)
        hit = F.struct(F.lit(r.rule_id).alias("rule_id"), F.lit(r.label).alias("label"), F.lit(len(r.conditions)).alias("n_cond"))
        entries.append(F.when(ok, hit))
    return F.array_compact(F.array(*entries)) if entries else F.array().cast(
        "array<struct<rule_id:string,label:string,n_cond:int>>")


def _label(unknown: Column, hits: Column) -> Column:
    return F.when(unknown, F.lit(UNKNOWN)).otherwise(F.coalesce(F.get(hits, F.lit(0))["label"], F.lit(UNMAPPED)))


def label_entities(subjects: DataFrame, domain: str, key: Column, features: dict[str, str], required: str,
                   rules: list[Rule]) -> DataFrame:
    """First matching rule per subject, with the version hash of the rule set.

    A null required feature is UNKNOWN, no match UNMAPPED.
    """
    validate_rules(rules, {domain: features})
    s = subjects.select(key.cast("string").alias("subject_key"), F.col(required).isNull().alias("_unknown"),
                        matches(rules, features).alias("_hits"))
    first = F.get(F.col("_hits"), 0)
    return s.select(
        F.lit(domain).alias("domain"), "subject_key", _label(F.col("_unknown"), F.col("_hits")).alias("label"),
        F.when(~F.col("_unknown"), first["rule_id"]).alias("rule_id"),
        F.when(F.col("_unknown"), F.lit(0)).otherwise(F.size("_hits")).cast("int").alias("n_hits"),
        F.when(~F.col("_unknown"), first["n_cond"] == 0).alias("default_rule"),
        F.lit(ruleset_version(rules)).alias("ruleset_version"),
    )


def _verdict(label: str, places: list[int], rules: list[Rule]) -> Column:
    """A label's verdict from the results of its rules: true if one is, else unknown if one is, else null (no entry)."""
    results = [F.col("_results")[i] for i in places]
    first = F.coalesce(*(F.when(r, F.lit(rules[i].rule_id)) for i, r in zip(places, results)))
    unknown = functools.reduce(lambda a, b: a | b, (r.isNull() for r in results))
    return F.when(first.isNotNull() | unknown, F.struct(
        F.lit(label).alias("label"), F.when(first.isNotNull(), F.lit(True)).alias("matched"), first.alias("rule_id")))


def label_matches(subjects: DataFrame, domain: str, key: Column, features: dict[str, str], required: str,
                  rules: list[Rule]) -> DataFrame:
    """Every label that fits a subject or that missing data leave open, one row each.

    The rules of a label are joined by a three-valued OR: ``matched`` is true when any of them is true, else null
    when any is unknown; false labels have no row. ``rule_id`` is the first true rule by layer, priority
    and id, ``true_labels`` how many labels the subject has in all. Subjects whose required feature is null are left out.
    """
    validate_rules(rules, {domain: features})
    places: dict[str, list[int]] = {}
    for i, r in enumerate(rules):
        places.setdefault(r.label, []).append(i)
    found = subjects.filter(F.col(required).isNotNull())
    if not rules:
        found = found.limit(0)
    results = F.array(*(fulfilled(r, features) for r in rules)) if rules else F.array().cast("array<boolean>")
    verdicts = F.array_compact(F.array(*(_verdict(n, at, rules) for n, at in places.items()))) if rules else F.array().cast(
        "array<struct<label:string,matched:boolean,rule_id:string>>")
    judged = found.select(key.cast("string").alias("subject_key"), results.alias("_results")).select(
        "subject_key", verdicts.alias("_labels"))
    return judged.select(
        "subject_key", F.explode("_labels").alias("l"),
        F.size(F.filter("_labels", lambda x: x["matched"])).alias("true_labels"),
    ).select(F.lit(domain).alias("domain"), "subject_key", "l.*", "true_labels", F.lit(ruleset_version(rules)).alias("ruleset_version"))


CONFLICT = "CONFLICT"


def settle_unique(matches: DataFrame) -> DataFrame:
    """``(domain, subject_key, label)`` where a subject may have one label only: CONFLICT when several are true,
    UNKNOWN when none is true but one is open."""
    true = F.col("matched").isNotNull()
    g = matches.groupBy("domain", "subject_key").agg(F.count_if(true).alias("n"), F.min(F.when(true, F.col("label"))).alias("only"))
    return g.select("domain", "subject_key", F.when(F.col("n") == 0, UNKNOWN).when(F.col("n") == 1, F.col("only")).otherwise(CONFLICT).alias("label"))


def collect_labels(matches: DataFrame) -> DataFrame:
    """``(domain, subject_key, labels, open_labels)``: all true labels of a subject, and those left open, by name."""
    def named(which: Column) -> Column:
        return F.array_sort(F.collect_list(F.when(which, F.col("label"))))

    return matches.groupBy("domain", "subject_key").agg(
        named(F.col("matched").isNotNull()).alias("labels"), named(F.col("matched").isNull()).alias("open_labels"))


def anchor_labels(labels: DataFrame, label_map: dict[tuple[str, str], str]) -> DataFrame:
    """Map labels to canonical codes; UNKNOWN stays UNKNOWN, anything else unmapped is UNMAPPED."""
    m = F.create_map(*[x for (d, l), std in label_map.items() for x in (F.lit(f"{d}\u0001{l}"), F.lit(std))])
    std = m[F.concat_ws("\u0001", F.col("domain"), F.col("label"))]
    return labels.withColumn("label_std", F.when(F.col("label") == UNKNOWN, F.lit(UNKNOWN))
                             .otherwise(F.coalesce(std, F.lit(UNMAPPED))))


def label_audit(labels: DataFrame, label_map: dict[tuple[str, str], str]) -> DataFrame:
    a = anchor_labels(labels, label_map)
    return a.groupBy("domain", "label", "label_std").agg(F.count(F.lit(1)).alias("subjects"))


def label_parity(subjects: DataFrame, domain: str, key: Column, features: dict[str, str], required: str,
                 rules_a: list[Rule], rules_b: list[Rule]) -> DataFrame:
    """Subjects that two rule sets label differently; both are evaluated in one pass."""
    validate_rules([*rules_a, *rules_b], {domain: features})
    unknown = F.col(required).isNull()
    return subjects.select(
        F.lit(domain).alias("domain"), key.cast("string").alias("subject_key"),
        _label(unknown, matches(rules_a, features)).alias("label_a"),
        _label(unknown, matches(rules_b, features)).alias("label_b")).filter("label_a != label_b")


def parity_day(diffs: DataFrame, versions: int, day: dt.date) -> DataFrame:
    """One row for a day: passed when no subject differs and each domain has one rule-set version.

    ``versions`` is the largest number of rule-set versions that a domain has.
    """
    return diffs.agg(F.count(F.lit(1)).alias("diffs")).select(
        F.lit(day).alias("day"), "diffs", F.lit(versions).alias("versions"),
        ((F.col("diffs") == 0) & F.lit(versions == 1)).alias("passed"))


def unmapped_survey(order_labels: DataFrame, order_features: DataFrame, facts: DataFrame) -> DataFrame:
    """Raw order feature values left unmapped, unknown or caught only by a default rule, by revenue."""
    l = order_labels.filter(F.col("label").isin(UNMAPPED, UNKNOWN) | F.coalesce(F.col("default_rule"), F.lit(False)))
    f = order_features.select(
        F.col("order_id").cast("string").alias("subject_key"),
        F.to_json(F.struct(F.col("source_id").alias("source_id"),
                           F.array_sort(F.transform(F.coalesce(F.col("tags"), F.array()), lambda t: F.lower(F.trim(t))))
                           .alias("tags")),
                  {"ignoreNullFields": "false"}).alias("raw"))
    rev = facts.select(F.col("order_id").cast("string").alias("subject_key"), "net_revenue")
    j = l.join(f, "subject_key").join(rev, "subject_key", "left")
    g = j.groupBy("raw").agg(F.count(F.lit(1)).alias("subjects"),
                             F.coalesce(F.sum("net_revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"))
    return global_rank(g, "revenue", descending=True, tiebreak=[F.asc("raw")]).select(
        *g.columns, F.col("_pos").cast("int").alias("rank"))
