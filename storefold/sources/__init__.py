"""Readers for the raw lake tables, with declared schemas."""

from storefold.sources.lake import Lake, read_optional, read_reference, read_table
from storefold.sources import schemas

__all__ = ["Lake", "read_optional", "read_reference", "read_table", "schemas"]
