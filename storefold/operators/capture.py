"""Growing and shrinking the change log: new records in, old versions out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.functions.timez import local_date
from storefold.operators import cdc
from storefold.operators.publish import Storage, append_lake, scratch_dir
from storefold.sources.schemas import VERSION_KEY

_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$"
CAPTURE_COLUMNS = ["payload_hash", "entity_id", "event_timestamp", "year", "month"]


def to_envelope(records: DataFrame, record: str = "record") -> DataFrame:
    """One change-log row per distinct record text; ``problem`` says why a record cannot be used, else null.

    A record's event time is when it was modified, or created if it never was.
    """
    key = F.from_json("payload", VERSION_KEY)
    when = F.coalesce(F.when(F.col("k.modified_on") != "", F.col("k.modified_on")), F.col("k.created_on"))
    # Spark's parser takes dates without a time as well; an event needs an instant.
    instant = F.when(when.rlike(_INSTANT), when.try_cast("timestamp"))
    rows = records.select(F.col(record).alias("payload"), F.md5(F.col(record)).alias("payload_hash")).dropDuplicates(["payload_hash"])
    rows = rows.withColumn("k", key).select(
        "payload_hash", F.col("k.id").alias("entity_id"), instant.alias("event_timestamp"), "payload",
        F.when(~F.coalesce(F.ltrim("payload").startswith("{"), F.lit(False)), "not an object")
        .when(F.coalesce(F.col("k.id"), F.lit("")) == "", "no id").when(instant.isNull(), "no event time").alias("problem"))
    return rows.withColumn("year", F.year("event_timestamp").cast("string")).withColumn("month", F.month("event_timestamp").cast("string"))


def capture(spark: SparkSession, records: DataFrame, lake: str, cursor_file: str, start: dt.datetime, record: str = "record") -> dict[str, int]:
    """Append the records changed since the last run to the lake, then move the cursor.

    ``start`` is the cursor of the first run. Records that the lake holds already are not added again, so a run that stopped after
    the append and before the cursor moved can be repeated. Returns how many rows were added, and how many
    records had which problem. Unusable records are kept beside the lake, in ``<lake>_unusable``.
    """
    stored = Storage(spark).read_text(cursor_file)
    since = dt.datetime.fromisoformat(stored) if stored else start
    envelopes = scratch_dir(spark, "pulled")
    to_envelope(records, record).write.mode("overwrite").parquet(envelopes)
    rows = spark.read.parquet(envelopes)
    usable = F.col("problem").isNull() & (F.col("event_timestamp") > F.lit(since))
    latest = rows.filter(usable).agg(F.max("event_timestamp").cast("string")).first()[0]
    added = _append_missing(spark, rows.filter(usable).drop("problem"), lake, ["year", "month"])
    _append_missing(spark, rows.filter("problem is not null").select("payload_hash", "payload", "problem"), f"{lake}_unusable", ["problem"])
    if latest is not None:
        Storage(spark).write_text(cursor_file, dt.datetime.fromisoformat(latest).replace(tzinfo=dt.timezone.utc).isoformat())
    return {"added": added} | {r.problem: r["count"] for r in rows.filter("problem is not null").groupBy("problem").count().collect()}


def _append_missing(spark: SparkSession, rows: DataFrame, path: str, parts: list[str]) -> int:
    """Append the rows whose payload is not there yet; returns how many."""
    if Storage(spark).exists(path):
        held = spark.read.schema(rows.schema).parquet(path).select("payload_hash")
        # Fixed before writing, as a path cannot be read while it grows.
        rows = rows.join(held, "payload_hash", "left_anti").checkpoint()
    append_lake(rows, path, parts)
    return rows.count()


# Age in days up to which every version is kept, and up to which one a week is; older ones are kept once a month.
HOT_DAYS, WARM_DAYS = 30, 45
COMPACTED_COLUMNS = ["tier", "period", "entity_id", "ingest_method", "load_id", "payload_hash"]


def with_tier(log: DataFrame, as_of: dt.date) -> DataFrame:
    """The log with the ``tier`` and ``period`` of each row, by the local day of its load."""
    day = local_date(F.timestamp_micros((cdc.load_number(F.col("load_id")) * 1_000_000).cast("long")))
    age = F.datediff(F.lit(as_of), day)
    return log.withColumn("tier", F.when(age > WARM_DAYS, "cold").when(age > HOT_DAYS, "warm").otherwise("hot")).withColumn(
        "period", F.when(F.col("tier") == "cold", F.trunc(day, "month")).when(F.col("tier") == "warm", F.trunc(day, "week")).otherwise(day))


def compact_log(log: DataFrame, as_of: dt.date) -> DataFrame:
    """The log with fewer old versions, plus ``tier`` and ``period``.

    Of the warm and cold rows only the version that would win is kept for each entity and period, so any later build
    finds the same current state. Rows that no build can use are kept, for whoever repairs them.
    """
    ranked = cdc.with_version_key(with_tier(log, as_of))
    columns = [*log.columns, "tier", "period"]
    whole = ranked.filter("tier = 'hot' or not _valid").select(*columns)
    old = ranked.filter("tier != 'hot' and _valid")
    best = old.groupBy("entity_id", "tier", "period").agg(F.max_by(F.struct(*columns), "_rank").alias("row"))
    return whole.unionByName(best.select("row.*"))


def compaction_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of each tier and period before and after; ``warning`` where an old period shrank by under 10% or over 95%."""
    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("tier", "period").agg(F.count(F.lit(1)).alias(name))

    both = counted(before, "rows_before").join(counted(after, "rows_after"), ["tier", "period"], "left")
    kept = F.coalesce(F.col("rows_after"), F.lit(0)) / F.col("rows_before")
    return both.withColumn("warning", (F.col("tier") != "hot") & ((kept > 0.9) | (kept < 0.05)))


def same_winners(a: DataFrame, b: DataFrame) -> bool:
    """Whether two logs lead to the same current versions."""
    def mark(log: DataFrame) -> tuple:
        h = F.xxhash64("entity_id", "payload", "load_id", "ingest_method")
        return tuple(cdc.entity_winners(log).agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF)))).first())

    return mark(a) == mark(b)
