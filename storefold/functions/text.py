"""Normalisation of contact details and free-text codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_text(col: Column) -> Column:
    """Trimmed, lower-case text; empty becomes NULL."""
    t = F.lower(F.trim(col))
    return F.when(t == "", F.lit(None)).otherwise(t)


def phone_norm(col: Column) -> Column:
    """Digits only, country code 84 rewritten to a leading 0.

    Masked phones (containing '*') and phones without digits are NULL.
    """
    digits = F.regexp_replace(col, r"[^0-9]", "")
    local = F.when(digits.startswith("84"), F.concat(F.lit("0"), F.substring(digits, 3, 1_000_000))).otherwise(digits)
    return F.when(col.isNull() | col.contains("*") | (digits == ""), F.lit(None).cast("string")).otherwise(local)


def email_norm(col: Column) -> Column:
    """Trimmed, lower-case e-mail; empty is NULL."""
    return norm_text(col)
