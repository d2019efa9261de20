"""Change capture: from append-only envelopes to one current version per entity.

The ranking used everywhere: latest payload ``modified_on`` (NULL or
unparseable last), then ingest channel (webhook, history log, batch),
then the larger load id read as a number. It is expressed as an orderable
struct so ``max_by`` picks the winner in one aggregate, without ranking all
versions of an entity in a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefold.functions.money import to_money
from storefold.functions.text import email_norm, phone_norm
from storefold.sources.schemas import CUSTOMER_PAYLOAD, ORDER_PAYLOAD, VERSION_KEY

# Channel precedence when two versions carry the same modified time.
CHANNEL_RANK = {"webhook": 3, "history_log": 2, "batch": 1}


def load_number(load_id: Column) -> Column:
    """Load ids are '<epoch seconds>.<6 digits>'; compare them as numbers."""
    return F.trim(load_id).try_cast("decimal(38,6)")


def channel_rank(method: Column) -> Column:
    expr = F.lit(0)
    for name, rank in CHANNEL_RANK.items():
        expr = F.when(method == name, F.lit(rank)).otherwise(expr)
    return expr


def version_rank(modified: Column, method: Column, load_id: Column) -> Column:
    """Orderable struct: the largest value is the winning version."""
    return F.struct(
        modified.alias("modified"),
        channel_rank(method).alias("channel"),
        load_number(load_id).alias("load"),
    )


def with_version_key(log: DataFrame) -> DataFrame:
    """Parse only the fields that decide validity and ranking (one JSON pass per row)."""
    key = F.from_json(F.col("payload"), VERSION_KEY)
    return (
        log.withColumn("_k", key)
        .withColumn("_id", F.col("_k.id").try_cast("bigint"))
        .withColumn("_valid", F.coalesce(F.ltrim(F.col("payload")).startswith("{") & F.col("_id").isNotNull(),
                                         F.lit(False)))
        .withColumn("_modified", F.col("_k.modified_on").try_cast("timestamp"))
        .withColumn("_rank", version_rank(F.col("_modified"), F.col("ingest_method"), F.col("load_id")))
    )


def split_malformed(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows, and rows whose payload is not a JSON object or has no id."""
    keyed = with_version_key(log)
    return keyed.filter("_valid"), keyed.filter("NOT _valid").select(*log.columns)


def latest_version(df: DataFrame, key: str | Column, rank: str | Column, keep: list[str]) -> DataFrame:
    """One row per key: the kept columns of the row with the largest rank."""
    key_col = F.col(key) if isinstance(key, str) else key
    rank_col = F.col(rank) if isinstance(rank, str) else rank
    won = df.groupBy(key_col.alias("_key")).agg(
        F.max_by(F.struct(*[F.col(c) for c in keep]), rank_col).alias("_w")
    )
    return won.select("_w.*")


WINNER_COLUMNS = ["entity_id", "payload", "load_id", "ingest_method", "_id", "_modified", "_rank", "_code"]


def entity_winners(log: DataFrame) -> DataFrame:
    """Stage one: the winning raw version per entity id (malformed rows skipped).

    The log is hash-partitioned on the entity id before any JSON is parsed,
    so parsing runs on every shuffle partition whatever the file layout, and
    the winner aggregation reuses that partitioning (one exchange in all).
    Malformed rows take part with a NULL rank, which never wins, and are
    removed after the aggregate, so the key fields are parsed only once.
    """
    keyed = with_version_key(log.repartition("entity_id")).withColumn("_code", F.col("_k.code"))
    ranked = keyed.withColumn("_rank", F.when(F.col("_valid"), F.col("_rank")))
    won = ranked.groupBy("entity_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in WINNER_COLUMNS]), F.col("_rank")).alias("_w"))
    return won.select("_w.*").filter(F.col("_rank").isNotNull())


def business_winners(winners: DataFrame) -> DataFrame:
    """Stage two: among entity winners, one per business code (the id when the code is missing)."""
    return latest_version(winners, business_key(), "_rank", WINNER_COLUMNS)


def winning_payloads(log: DataFrame, second_key: str | None = None) -> DataFrame:
    """Winner per entity id (and then per business code) with its raw payload."""
    winners = entity_winners(log)
    return business_winners(winners) if second_key else winners


def merge_entity_winners(stored: DataFrame, new_log: DataFrame) -> DataFrame:
    """Merge newly loaded log rows into stored entity winners.

    New rows are ranked together with the stored winners of the same
    entities, so an old version that arrives late cannot replace a newer one;
    winners of untouched entities pass through. Applying the same rows twice
    gives the same result.
    """
    new = entity_winners(new_log)
    return merge_incremental(stored.select(*WINNER_COLUMNS), new, "entity_id", "_rank")


def _dec(col: Column) -> Column:
    return to_money(col)


def order_state(log: DataFrame) -> DataFrame:
    """Current order table with the parsed winning payload kept as ``p``."""
    return order_state_from_winners(entity_winners(log))


def order_state_from_winners(winners: DataFrame) -> DataFrame:
    """Order table from stored entity winners: the business-code stage, then one parse of each winner."""
    return parse_orders(business_winners(winners))


def business_key() -> Column:
    """What tells one order from another: its code, or its id where the code is missing."""
    return F.coalesce(F.col("_code"), F.concat(F.lit("#"), F.col("_id").cast("string")))


def parse_orders(won: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The order columns of raw winning versions, with the ``keep`` columns of the input."""
    p = F.from_json(F.col("payload"), ORDER_PAYLOAD)
    return won.select(
        F.col("_id").alias("order_id"),
        p.alias("p"),
        F.col("load_id"),
        F.col("ingest_method"),
        F.col("_modified").alias("modified_at"),
        *keep,
    ).select(
        "order_id",
        F.col("p.code").alias("order_code"),
        F.col("p.status").alias("status"),
        F.col("p.payment_status").alias("payment_status"),
        F.col("p.fulfillment_status").alias("fulfillment_status"),
        F.col("p.customer_id").try_cast("bigint").alias("customer_id"),
        F.col("p.source_id").try_cast("bigint").alias("source_id"),
        F.col("p.location_id").try_cast("bigint").alias("location_id"),
        _dec(F.col("p.total")).alias("total"),
        _dec(F.col("p.total_discount")).alias("total_discount"),
        _dec(F.col("p.total_tax")).alias("total_tax"),
        F.col("p.created_on").try_cast("timestamp").alias("created_at"),
        "modified_at",
        F.coalesce(F.size(F.col("p.order_line_items")), F.lit(0)).cast("int").alias("line_count"),
        "load_id",
        "ingest_method",
        "p",
        *keep,
    ).withColumn("line_count", F.greatest(F.col("line_count"), F.lit(0)))


ORDER_STATE_COLUMNS = [
    "order_id", "order_code", "status", "payment_status", "fulfillment_status", "customer_id",
    "source_id", "location_id", "total", "total_discount", "total_tax", "created_at", "modified_at",
    "line_count", "load_id", "ingest_method",
]


def customer_state(log: DataFrame) -> DataFrame:
    """Current customer table with normalised contact fields; payload kept as ``p``.

    The winner per entity id is ranked once more per customer id, so two
    entity ids carrying the same customer still give one row.
    """
    won = latest_version(entity_winners(log), "_id", "_rank", WINNER_COLUMNS)
    p = F.from_json(F.col("payload"), CUSTOMER_PAYLOAD)
    return won.select(F.col("_id").alias("customer_id"), p.alias("p"), "load_id", "ingest_method",
                      F.col("_modified").alias("modified_at")).select(
        "customer_id",
        F.col("p.code").alias("customer_code"),
        F.lower(F.trim(F.col("p.group_name"))).alias("group_name"),
        phone_norm(F.col("p.phone_number")).alias("phone_norm"),
        email_norm(F.col("p.email")).alias("email_norm"),
        F.coalesce(F.size(F.col("p.tags")), F.lit(0)).cast("int").alias("tag_count"),
        F.col("p.created_on").try_cast("timestamp").alias("created_at"),
        "modified_at",
        "load_id",
        "p",
    ).withColumn("tag_count", F.greatest(F.col("tag_count"), F.lit(0)))


CUSTOMER_STATE_COLUMNS = [
    "customer_id", "customer_code", "group_name", "phone_norm", "email_norm", "tag_count", "created_at",
]


def dedup_reloads(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Latest ingest wins per natural key (ties broken by the later ``order`` columns)."""
    rank = F.struct(*order)
    return latest_version(df, F.struct(*[F.col(k) for k in keys]), rank, df.columns)


def latest_load_per_file(df: DataFrame, file_col: str = "source_file", load_col: str = "ingested_at") -> DataFrame:
    """Keep only the rows of each file's latest load; earlier loads of that file vanish."""
    latest = df.groupBy(file_col).agg(F.max(load_col).alias("_latest"))
    return (
        df.join(latest, file_col)
        .filter(F.col(load_col) == F.col("_latest"))
        .drop("_latest")
    )


def merge_incremental(state: DataFrame, new_rows: DataFrame, key: str, rank: str) -> DataFrame:
    """Upsert ranked rows into a keyed state without letting old versions win.

    New rows are ranked together with the stored rows of the same keys;
    stored rows of untouched keys pass through unchanged.
    """
    touched = new_rows.select(key).distinct()
    stored_touched = state.join(touched, key, "left_semi")
    untouched = state.join(touched, key, "left_anti")
    contenders = stored_touched.unionByName(new_rows.select(*state.columns))
    merged = latest_version(contenders, key, rank, state.columns)
    return untouched.unionByName(merged)


def changed_rows(current: DataFrame, sent: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Rows of ``current`` that are new or differ null-safely from what was sent."""
    s = sent.select(key, *[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias("_seen"))
    joined = current.join(s, key, "left")
    differs = F.lit(False)
    for c in cols:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    return joined.filter(F.col("_seen").isNull() | differs).select(
        *current.columns, F.col("_seen").isNull().alias("is_new")
    )
