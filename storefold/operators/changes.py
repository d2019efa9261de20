"""Keyed tables kept as appended changes, merged later.

A small update writes only its own rows. Reading merges what was appended, and
neighbouring appends are written together once the newer ones hold about as many
rows as the older one, so a row is rewritten a logarithmic number of times.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from storefold.operators.publish import MARKER, Storage


class Part(NamedTuple):
    """The changes of versions ``first`` to ``last`` in one folder."""

    first: int
    last: int
    rows: int
    path: str


class ChangeTable:
    """A table under ``root`` to which numbered changes are appended.

    Each append holds a key at most once. ``merge(older, newer)`` brings ``older`` rows up to date; it
    gets a key several times in ``newer`` when several appends changed it. A part counts once its marker is
    written, so a stopped write is invisible, and appending a number that is already
    there does nothing. One writer appends at a time. Parts that were merged into a
    wider one stay until the next merge, for readers that started earlier, and are then
    removed if this object wrote them.
    """

    _NAME = re.compile(r"^v=(\d{9})-(\d{9})\.[0-9a-f]+$")

    def __init__(self, spark: SparkSession, root: str, schema: str,
                 merge: Callable[[DataFrame, DataFrame], DataFrame]):
        self.spark, self.root, self.schema, self.merge = spark, root.rstrip("/"), schema, merge
        self.storage = Storage(spark)
        self._written: set[str] = set()
        self._replaced: list[str] = []

    def parts(self) -> list[Part]:
        """The widest complete parts, oldest first; each version lies in one of them."""
        found = []
        for name in self.storage.children(self.root):
            match = self._NAME.match(name)
            rows = self.storage.read_text(f"{self.root}/{name}/{MARKER}") if match else None
            if rows is not None:
                found.append(Part(int(match[1]), int(match[2]), int(rows), f"{self.root}/{name}"))
        used: list[Part] = []
        for part in sorted(found, key=lambda p: (p.first, -p.last)):
            if not used or part.first > used[-1].last:
                used.append(part)
        return used

    def last_version(self) -> int:
        parts = self.parts()
        return parts[-1].last if parts else 0

    def read(self) -> DataFrame | None:
        """One row per key; None before the first append."""
        parts = self.parts()
        return self._merged(parts) if parts else None

    def append(self, changes: DataFrame, version: int | None = None) -> None:
        """Add ``changes`` as the next version, or as ``version`` unless that is there already."""
        last = self.last_version()
        version = last + 1 if version is None else version
        if version <= last:
            return
        self._write(changes, version, version)
        self._merge_newest()

    def _load(self, parts: list[Part]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*[p.path for p in parts])

    def _merged(self, parts: list[Part]) -> DataFrame:
        oldest = self._load(parts[:1])
        return self.merge(oldest, self._load(parts[1:])) if len(parts) > 1 else oldest

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        path = f"{self.root}/v={first:09d}-{last:09d}.{uuid.uuid4().hex[:12]}"
        columns = self.spark.createDataFrame([], self.schema).columns
        rows.select(*columns).write.mode("errorifexists").parquet(path)
        self._written.add(path)
        self.storage.write_text(f"{path}/{MARKER}", str(self.spark.read.schema(self.schema).parquet(path).count()))

    def _merge_newest(self) -> None:
        parts = self.parts()
        start, rows = len(parts) - 1, parts[-1].rows
        while start > 0 and parts[start - 1].rows <= 2 * rows:
            start -= 1
            rows += parts[start].rows
        if start == len(parts) - 1:
            return
        group = parts[start:]
        self._write(self._merged(group), group[0].first, group[-1].last)
        for path in self._replaced:
            self.storage.remove(path)
        self._replaced = [p.path for p in group if p.path in self._written]
