"""Builders for small made-up input rows shaped like the raw lake tables.

All rows built here are invented for tests; none come from real systems.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyspark.sql import DataFrame, SparkSession

from storefold.sources.schemas import TABLES

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC)


def envelope(spark: SparkSession, rows: list[dict], entity_type: str = "order") -> DataFrame:
    """rows: dicts with payload (dict or raw text), method, load_id and optional entity_id."""
    out = []
    for r in rows:
        payload = r["payload"] if isinstance(r["payload"], str) else json.dumps(r["payload"], sort_keys=True)
        pid = r.get("entity_id") or (str(r["payload"].get("id")) if isinstance(r["payload"], dict) else "x")
        when = ts(r.get("event_ts", "2025-01-01T00:00:00Z"))
        out.append((pid, entity_type, payload, "{}", r["method"], r.get("event_type", "snapshot"), when,
                    hashlib.md5(payload.encode()).hexdigest(), str(when.year), str(when.month), r["load_id"]))
    return spark.createDataFrame(out, TABLES["order_log"])


def order(oid: int, modified: str | None, status: str = "finalized", total: float = 100000, tax: float = 8000,
          lines: list[dict] | None = None, **extra) -> dict:
    p = {"id": oid, "code": f"SON{oid:09d}", "status": status, "payment_status": "paid",
         "fulfillment_status": "unshipped", "packed_status": "unpacked", "received_status": "unreceived",
         "total": total, "total_discount": 0, "total_tax": tax, "customer_id": 1, "source_id": 11,
         "location_id": 101, "created_on": "2025-01-01T03:00:00Z", "modified_on": modified,
         "order_line_items": lines if lines is not None else [], "prepayments": [], "fulfillments": [],
         "discount_items": [], "tags": []}
    p.update(extra)
    return p


def snapshots(spark: SparkSession, rows: list[tuple[str, str, int, list[dict]]]) -> DataFrame:
    """rows: (captured_at, run_id, product_id, variants)."""
    out = []
    for captured, run, pid, variants in rows:
        payload = json.dumps({"id": pid, "name": f"P{pid}", "brand": "B", "product_type": "cream", "tags": [],
                              "variants": variants}, sort_keys=True)
        when = ts(captured)
        out.append((str(pid), "product", "daily_snapshot", when, run, None, hashlib.md5(payload.encode()).hexdigest(),
                    payload, str(when.year), str(when.month)))
    return spark.createDataFrame(out, TABLES["product_snapshots"])


def variant(vid: int, sku: str, retail=None, imp=None, inventories=None) -> dict:
    prices = []
    if retail is not None:
        prices.append({"code": "RETAIL", "price_list_id": 1, "value": retail})
    if imp is not None:
        prices.append({"code": "IMPORT", "price_list_id": 3, "value": imp})
    return {"id": vid, "sku": sku, "variant_prices": prices, "inventories": inventories or []}
