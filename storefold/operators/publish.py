"""Writing tables: append, partition replacement, numbered versions and exports.

Versions are whole directories with a completion marker written last, so a
reader never sees a half-written table and a writer never overwrites the
version it reads. Only versions written by the same publisher object are
ever removed.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

MARKER = "_PUBLISHED"
_VERSION = re.compile(r"^v=(\d{6})(?:\.[0-9a-f]+)?$")


class Storage:
    """Listing, markers and removal through Hadoop's FileSystem, so shared stores work too."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def children(self, path: str) -> list[str]:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]

    def write_text(self, path: str, text: str) -> None:
        p, fs = self._fs(path)
        out = fs.create(p, True)
        out.write(bytearray(text.encode()))
        out.close()

    def write_new_text(self, path: str, text: str) -> bool:
        """Write a file that appears whole or not at all; False if another writer was first."""
        draft = f"{path}.{uuid.uuid4().hex[:12]}"
        self.write_text(draft, text)
        (source, fs), (target, _) = self._fs(draft), self._fs(path)
        if not fs.exists(target) and fs.rename(source, target):
            return True
        fs.delete(source, False)
        return False

    def files(self, path: str) -> list[str]:
        p, fs = self._fs(path)
        return [st.getPath().getName() for st in fs.listStatus(p) if st.isFile()] if fs.exists(p) else []

    def read_text(self, path: str) -> str | None:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    def remove(self, path: str) -> None:
        p, fs = self._fs(path)
        fs.delete(p, True)

    def mkdirs(self, path: str) -> None:
        p, fs = self._fs(path)
        fs.mkdirs(p)


def _join(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name


def append_lake(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Append-only partitioned write."""
    df.write.mode("append").partitionBy(*partition_by).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df``; other partitions are untouched."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


@dataclass
class VersionedTable:
    """A table published as numbered version directories under ``root``."""

    spark: SparkSession
    root: str
    written: list[str] = field(default_factory=list)

    @property
    def storage(self) -> Storage:
        return Storage(self.spark)

    def versions(self, complete_only: bool = True) -> list[tuple[int, str]]:
        st = self.storage
        out = []
        for name in st.children(self.root):
            m = _VERSION.match(name)
            if not m:
                continue
            full = _join(self.root, name)
            if complete_only and not st.exists(_join(full, MARKER)):
                continue
            out.append((int(m.group(1)), full))
        return sorted(out)

    def latest_path(self) -> str | None:
        v = self.versions()
        return v[-1][1] if v else None

    def read(self, schema: str | None = None) -> DataFrame | None:
        """The newest complete version, or None when nothing has been published."""
        path = self.latest_path()
        if path is None:
            return None
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(path)

    def publish(self, df: DataFrame, version: int | None = None, keep: int | None = 3) -> str:
        """Write a new version; it becomes visible only when its marker is written."""
        done = self.versions(complete_only=True)
        if version is None:
            version = (done[-1][0] + 1) if done else 1
        if any(v == version for v, _ in done):
            return dict(done)[version]  # a replayed publish of a finished version is a no-op
        path = _join(self.root, f"v={version:06d}.{uuid.uuid4().hex[:12]}")
        df.write.mode("errorifexists").parquet(path)
        self.storage.write_text(_join(path, MARKER), str(version))
        self.written.append(path)
        if keep:
            self._retain(keep)
        return path

    def _retain(self, keep: int) -> None:
        """Drop complete versions beyond the newest ``keep``, if this publisher wrote them."""
        done = self.versions()
        for _, path in done[:-keep]:
            if path in self.written:
                self.storage.remove(path)
                self.written.remove(path)

    def finish(self, path: str) -> None:
        """Let readers see a version begun by :meth:`start_unfinished`."""
        self.storage.write_text(_join(path, MARKER), path.rpartition("v=")[2].partition(".")[0])

    def start_unfinished(self, df: DataFrame, version: int) -> str:
        """Write a version's data without its marker (what an interrupted publish leaves)."""
        path = _join(self.root, f"v={version:06d}.{uuid.uuid4().hex[:12]}")
        df.write.mode("errorifexists").parquet(path)
        self.written.append(path)
        return path


class Release:
    """Tables that are published one by one through a manifest all processes read.

    Data is staged in folders nobody looks at. A switch then writes the next manifest, which names for
    every table its newest ``keep`` versions; readers take the manifest with the highest number, so they see
    a table either before or after a switch. A table that is not switched keeps its earlier version. Versions that
    drop out of the manifest are out of use, whoever wrote them, and are listed by
    :meth:`expired` for the store's clean-up; their files are left alone here.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 3):
        self.spark, self.root, self.keep = spark, root.rstrip("/"), keep
        self.storage = Storage(spark)

    def _manifests(self) -> list[int]:
        return sorted(int(n[:-5]) for n in self.storage.files(f"{self.root}/_manifest") if re.fullmatch(r"\d{9}\.json", n))

    def versions(self) -> dict[str, list[str]]:
        """The paths of each table's versions in use, newest first."""
        numbers = self._manifests()
        return json.loads(self.storage.read_text(f"{self.root}/_manifest/{numbers[-1]:09d}.json")) if numbers else {}

    def stage(self, name: str, df: DataFrame) -> str:
        """Write ``df`` where no reader looks yet."""
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def switch(self, staged: dict[str, str]) -> None:
        """Let readers see the staged versions, all at once. Writers that meet here take turns."""
        for _ in range(100):
            numbers, now = self._manifests(), self.versions()
            for name, path in staged.items():
                now[name] = [path, *(p for p in now.get(name, []) if p != path)][: self.keep]
            number = (numbers[-1] if numbers else 0) + 1
            if self.storage.write_new_text(f"{self.root}/_manifest/{number:09d}.json", json.dumps(now, sort_keys=True)):
                return
        raise RuntimeError(f"no turn to publish below {self.root}")

    def read(self, name: str) -> DataFrame | None:
        """What readers now see of a table; None before its first version."""
        paths = self.versions().get(name)
        return self.spark.read.parquet(paths[0]) if paths else None

    def expired(self) -> list[str]:
        """Versions that some earlier manifest named and the newest does not."""
        used = {p for paths in self.versions().values() for p in paths}
        named = {p for n in self._manifests() for paths in json.loads(
            self.storage.read_text(f"{self.root}/_manifest/{n:09d}.json")).values() for p in paths}
        return sorted(named - used)


def export_table(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write an export file set (CSV with a header, or Parquet)."""
    if fmt == "csv":
        df.write.mode("errorifexists").option("header", "true").csv(path)
    else:
        df.write.mode("errorifexists").parquet(path)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder for this job."""
    from storefold.session import checkpoint_dir

    path = _join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    Storage(spark).mkdirs(path)
    return path
