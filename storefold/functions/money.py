"""Money and number parsing shared by the ledgers, settlements and payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def try_num(text: Column, to: str = "decimal(38,6)") -> Column:
    """Lenient numeric cast: JSON numbers sent as text count as numbers, junk is NULL."""
    return F.trim(text).try_cast(to)


def to_money(text: Column) -> Column:
    """Payload money field (number or numeric text) as decimal(18,2)."""
    return F.trim(text).try_cast("decimal(38,6)").cast(MONEY)


def round_half_up(col: Column, scale: int, to: str | None = None) -> Column:
    """Round half away from zero on a decimal value, then cast."""
    out = F.round(col.cast("decimal(38,10)"), scale)
    return out.cast(to) if to else out


def half_up_ratio(part: Column, whole: Column, scale: int) -> Column:
    """``part / whole`` rounded half up once, for positive amounts with at most four decimals.

    A decimal division rounds to six places first, which can turn 0.04954999 into 0.0496.
    """
    a, b = ((x * F.lit(10_000)).cast("decimal(32,0)") for x in (part, whole))
    twice = F.call_function("div", a * F.lit(2 * 10**scale) + b, b * F.lit(2))
    return twice.cast("decimal(28,0)") / F.lit(10**scale)


def money_text(text: Column) -> Column:
    """Spreadsheet money text to a whole number.

    Trim; NULL, empty or '-' is 0; ',' and '.' are thousands separators.
    A cell that still is not an optional minus followed by digits gives NULL.
    """
    t = F.trim(text)
    cleaned = F.regexp_replace(t, r"[,.]", "")
    return (
        F.when(t.isNull() | (t == "") | (t == "-"), F.lit(0).cast("bigint"))
        .when(cleaned.rlike(r"^-?[0-9]+$"), cleaned.try_cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def money_text_ok(text: Column) -> Column:
    """True when a money cell parses under :func:`money_text` rules."""
    t = F.trim(text)
    cleaned = F.regexp_replace(t, r"[,.]", "")
    return t.isNull() | (cleaned == "") | (cleaned == "-") | cleaned.rlike(r"^-?[0-9]+$")
