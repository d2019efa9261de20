"""Where jobs write their published tables, and the checks they run before publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefold.operators.publish import Storage, VersionedTable


def publish_dir(spark: SparkSession) -> str:
    """``storefold.publish.dir`` when set, else a ``published`` folder in the shared checkpoint folder."""
    conf = spark.conf.get("storefold.publish.dir", None)
    if conf:
        return conf.rstrip("/")
    from storefold.session import checkpoint_dir

    return checkpoint_dir(spark).rstrip("/") + "/published"


def publish(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Publish ``df`` as the next version of table ``name`` and return what readers now see."""
    table = VersionedTable(spark, f"{publish_dir(spark)}/{name}")
    table.publish(df, keep=None)
    return table.read()


def append_log(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Append rows to a log table (for daily check results)."""
    path = f"{publish_dir(spark)}/{name}"
    Storage(spark).mkdirs(path)
    df.write.mode("append").parquet(path)


class CheckFailed(RuntimeError):
    """A check that must hold before a table is published did not hold."""


def require_none(df: DataFrame, what: str) -> None:
    """Raise when ``df`` has any row (each row is a violation)."""
    bad = df.limit(5).collect()
    if bad:
        raise CheckFailed(f"{what}: {bad}")
