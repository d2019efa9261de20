"""Jobs that write: reloads are idempotent, exports store their cursor after the file, checks block."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from storefold.operators import incremental as inc
from storefold.plans.model import Model
from storefold.plans.publishing import CheckFailed, require_none


def test_reloading_a_ledger_file_changes_nothing(spark, odd):
    rows = Model(spark, odd).lake.ledger_postings
    path = os.path.join(tempfile.mkdtemp(prefix="reload-"), "postings")
    inc.reload_ledger_months(spark, rows, path, "posting_date")
    schema = rows.schema.add("year", "string").add("month", "string")
    first = sorted(map(tuple, spark.read.schema(schema).parquet(path).drop("year", "month").collect()), key=repr)
    one_file = rows.filter(F.col("source_file") == rows.select(F.min("source_file")).first()[0])
    inc.reload_ledger_months(spark, one_file, path, "posting_date")
    again = sorted(map(tuple, spark.read.schema(schema).parquet(path).drop("year", "month").collect()), key=repr)
    assert first == again
    assert glob.glob(os.path.join(path, "year=*", "month=*"))


def test_audience_file_has_a_header_and_cursor_follows(spark, sf001):
    out = tempfile.mkdtemp(prefix="aud-")
    aud = spark.createDataFrame([(1, "C1", "0900000000", None, "retail", dt.datetime(2025, 8, 1))],
                                "customer_id bigint, customer_code string, phone_norm string, email_norm string, "
                                "group_name string, modified_at timestamp")
    target = inc.export_audience(spark, aud, out, os.path.join(out, "_cursor"), dt.datetime(2025, 8, 1))
    files = glob.glob(os.path.join(target, "*.csv"))
    assert files and open(files[0]).readline().startswith("customer_id,")
    assert open(os.path.join(out, "_cursor")).read().startswith("2025-08-01")


def test_a_failed_check_blocks(spark):
    with pytest.raises(CheckFailed):
        require_none(spark.range(3), "rows present")
    require_none(spark.range(0), "no rows")


def test_audience_is_written_by_all_partitions(spark, tmp_path):
    people = spark.range(0, 40, 1, 4).selectExpr("id AS customer_id")
    target = inc.export_audience(spark, people, str(tmp_path), str(tmp_path / "_cursor"), dt.datetime(2025, 8, 1))
    parts = [p.read_text().splitlines() for p in Path(target).glob("part-*.csv")]
    assert len(parts) == 4 and all(p[0] == "customer_id" for p in parts)
    assert sorted(int(x) for p in parts for x in p[1:]) == list(range(40))
