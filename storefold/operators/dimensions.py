"""Conformed dimensions: surrogate keys with an Unknown member, calendar and clock spines, customer children."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN_KEY = "unknown"
SENTINEL_DATE = dt.date(1900, 1, 1)


def surrogate_key(*cols: Column) -> Column:
    """MD5 of the natural key parts joined with '-' (NULL parts as empty text)."""
    return F.md5(F.concat_ws("-", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols]))


def conform_dimension(df: DataFrame, natural_key: list[str], attrs: list[str], unknown: dict | None = None) -> DataFrame:
    """Distinct members keyed by an MD5 surrogate, plus an ``Unknown`` member for unmatched facts.

    When one natural key carries several attribute values, the largest set
    wins, so the dimension keeps one row per member.
    """
    present = F.lit(False)
    for k in natural_key:
        present = present | F.col(k).isNotNull()
    keyed = df.filter(present)
    members = (keyed.groupBy(*natural_key).agg(*[F.max(a).alias(a) for a in attrs]) if attrs
               else keyed.select(*natural_key).distinct())
    out = members.select(surrogate_key(*[F.col(k) for k in natural_key]).alias("dim_key"), *natural_key, *attrs)
    if unknown is not None:
        schema = out.schema
        row = {"dim_key": UNKNOWN_KEY, **{f.name: None for f in schema.fields if f.name != "dim_key"}, **unknown}
        out = out.unionByName(df.sparkSession.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema))
    return out


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day in [start, end] plus a 19000101 sentinel row; weekdays count Sunday as 0."""
    days = spark.range((end - start).days + 1).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    days = days.unionByName(spark.createDataFrame([(SENTINEL_DATE,)], "date date"))
    d = F.col("date")
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"), "date",
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"), (F.dayofweek(d) - 1).alias("weekday"),
        F.date_trunc("week", d).cast("date").alias("week_start"), F.trunc(d, "month").alias("month_start"),
        (F.dayofweek(d).isin(1, 7)).alias("is_weekend"), (d == F.lit(SENTINEL_DATE)).alias("is_sentinel"))


def time_dimension(spark: SparkSession) -> DataFrame:
    """The 1,440 minutes of a day with business-hour, peak and day-part flags."""
    m = spark.range(1440).select(F.col("id").cast("int").alias("minute_of_day"))
    h = (F.col("minute_of_day") / 60).cast("int")
    return m.select(
        (h * 100 + F.col("minute_of_day") % 60).cast("int").alias("time_key"), h.alias("hour"),
        (F.col("minute_of_day") % 60).alias("minute"),
        h.between(9, 16).alias("is_business_hours"),
        (h.between(11, 13) | h.between(16, 18)).alias("is_peak"),
        F.when(h < 6, "night").when(h < 12, "morning").when(h < 18, "afternoon").otherwise("evening").alias("day_part"))


def customer_children(customers: DataFrame) -> DataFrame:
    """Tags, notes, addresses and contacts of known customers as one long table."""
    p = F.col("p")
    tags = customers.select("customer_id", F.explode_outer(p["tags"]).alias("v")).filter(F.col("v").isNotNull()) \
        .select("customer_id", F.lit("tag").alias("kind"), F.lit(None).cast("string").alias("child_id"),
                F.lower(F.trim("v")).alias("value"))
    notes = customers.select("customer_id", F.explode(p["notes"]).alias("n")).select(
        "customer_id", F.lit("note").alias("kind"), F.col("n.id").alias("child_id"), F.col("n.content").alias("value"))
    addr = customers.select("customer_id", F.explode(p["addresses"]).alias("a")).select(
        "customer_id", F.lit("address").alias("kind"), F.col("a.id").alias("child_id"),
        F.concat_ws(", ", F.trim("a.address1"), F.trim("a.ward"), F.trim("a.province")).alias("value"))
    contacts = customers.select("customer_id", F.explode(p["contacts"]).alias("c")).select(
        "customer_id", F.concat(F.lit("contact:"), F.lower(F.trim("c.type"))).alias("kind"),
        F.col("c.id").alias("child_id"), F.trim("c.value").alias("value"))
    return tags.unionByName(notes).unionByName(addr).unionByName(contacts)


def merge_profiles(customers: DataFrame, identities: DataFrame, fields: list[str]) -> DataFrame:
    """One profile per party: the survivor's fields, with empty ones filled from the other members
    in order of their creation."""
    j = customers.join(identities.select("customer_id", "party_id"), "customer_id")
    order = F.struct((F.col("customer_id") != F.col("party_id")).alias("not_survivor"),
                     F.coalesce("created_at", F.lit(dt.datetime(9999, 12, 31))).alias("t"), F.col("customer_id"))
    aggs = [F.min_by(F.col(f), F.when(F.col(f).isNotNull(), order)).alias(f) for f in fields]
    return j.groupBy("party_id").agg(F.count(F.lit(1)).alias("members"), *aggs)


def staff_dimension(activities: DataFrame, tasks: DataFrame, as_of: dt.date, active_days: int = 90) -> DataFrame:
    """Staff members linked across CRM activities and tasks by normalised e-mail, with activity span."""
    a = activities.dropDuplicates(["activity_id"]).select(F.lower(F.trim("staff_email")).alias("email"),
                                                          F.col("occurred_at").alias("at"))
    t = tasks.select(F.lower(F.trim("assignee_email")).alias("email"), F.col("updated_at").alias("at"))
    both = a.withColumn("src", F.lit("activity")).unionByName(t.withColumn("src", F.lit("task")))
    g = both.filter(F.col("email").isNotNull() & (F.col("email") != "")).groupBy("email").agg(
        F.min("at").alias("first_seen"), F.max("at").alias("last_seen"),
        F.count(F.when(F.col("src") == "activity", 1)).alias("activities"),
        F.count(F.when(F.col("src") == "task", 1)).alias("task_snapshots"))
    return g.select(surrogate_key(F.col("email")).alias("staff_key"), "email",
                    F.split("email", "@")[0].alias("handle"), "first_seen", "last_seen", "activities",
                    "task_snapshots",
                    (F.datediff(F.lit(as_of), F.to_date("last_seen")) <= active_days).alias("is_active"))
