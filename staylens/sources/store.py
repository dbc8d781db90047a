"""A directory of stored tables with atomic replace and idempotent append.

Layout of one table::

    {root}/{name}/snap-{millis}-{id}-{signature}/seg-{millis}-{key}/part-*.parquet
                                                       /_SUCCESS

``publish`` writes a new snapshot whose first segment holds the whole table;
``append`` adds a segment to the newest snapshot. Spark's file committer
writes ``_SUCCESS`` only when a write job has committed, so a segment without
it is an unfinished write and readers skip it. A snapshot counts once its
first segment has committed. Readers therefore always see either the old or
the new table, never a partial one, and a job stopped midway and started
again converges to the same tables. Nothing is ever deleted: an interrupted
write simply stays invisible.

Paths go through the Hadoop ``FileSystem`` of the session, so the same code
works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_PREFIX = "snap-"
SEGMENT_PREFIX = "seg-"
COMMIT_MARKER = "_SUCCESS"
UNSIGNED = "unsigned"
# Review comments and their hexadecimal keys take far less room than with Parquet's default codec.
CODEC = "zstd"


class TableNotBuiltError(LookupError):
    """Raised when a stored table is opened before it has been built."""


def _stamp() -> str:
    return f"{int(time.time() * 1000):013d}"


@dataclass(frozen=True)
class TableStore:
    """Stored tables under one root location."""

    spark: SparkSession
    root: str

    # -- file system helpers -------------------------------------------------
    def _path(self, *parts: str):
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs.Path("/".join([self.root.rstrip("/"), *parts]))

    def _fs(self, path):
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _list_dirs(self, *parts: str) -> list[str]:
        path = self._path(*parts)
        fs = self._fs(path)
        if not fs.exists(path):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory())

    def _committed(self, *parts: str) -> bool:
        path = self._path(*parts, COMMIT_MARKER)
        return bool(self._fs(path).exists(path))

    def location(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    # -- versions --------------------------------------------------------------
    def _snapshots(self, name: str) -> list[str]:
        return [d for d in self._list_dirs(name) if d.startswith(SNAPSHOT_PREFIX)]

    def _segments(self, name: str, snapshot: str) -> list[str]:
        segs = [d for d in self._list_dirs(name, snapshot) if d.startswith(SEGMENT_PREFIX)]
        return [s for s in segs if self._committed(name, snapshot, s)]

    def current_snapshot(self, name: str) -> str | None:
        """Newest snapshot whose base segment has committed."""
        for snap in reversed(self._snapshots(name)):
            segs = [d for d in self._list_dirs(name, snap) if d.startswith(SEGMENT_PREFIX)]
            if segs and self._committed(name, snap, segs[0]):
                return snap
        return None

    def signature(self, name: str) -> str | None:
        """What the current snapshot was made from; None without one."""
        snap = self.current_snapshot(name)
        return snap.rsplit("-", 1)[-1] if snap else None

    def files(self, location: str) -> list[str]:
        """Path, size and modification time of every file under a location."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
        found, out = self._fs(path).listFiles(path, True), []
        while found.hasNext():
            status = found.next()
            out.append(f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}")
        return sorted(out)

    def exists(self, name: str) -> bool:
        return self.current_snapshot(name) is not None

    def segment_paths(self, name: str) -> list[str]:
        snap = self.current_snapshot(name)
        if snap is None:
            raise TableNotBuiltError(
                f"stored table '{name}' is not built under {self.root}; "
                "build it first (for example with build_warehouse)"
            )
        return [f"{self.location(name)}/{snap}/{s}" for s in self._segments(name, snap)]

    # -- read and write --------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        """The committed rows of a stored table; a clear error if it is not built."""
        return self.spark.read.parquet(*self.segment_paths(name))

    def publish(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = (), signature: str = UNSIGNED
    ) -> DataFrame:
        """Replace a stored table in full and return the stored rows.

        The new rows are written as a fresh snapshot; the previous one stays
        readable until this write has committed. ``signature`` names what the
        rows were made from and becomes part of the snapshot's name.
        """
        snap = f"{SNAPSHOT_PREFIX}{_stamp()}-{uuid.uuid4().hex[:8]}-{signature}"
        seg = f"{SEGMENT_PREFIX}0000000000000-base"
        path = f"{self.location(name)}/{snap}/{seg}"
        writer = df.write.mode("errorifexists").option("compression", CODEC)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def append(self, df: DataFrame, name: str, key: str | None = None) -> bool:
        """Add rows to the newest snapshot of a table, creating it if needed.

        With a ``key`` the append is idempotent: when a committed segment with
        that key already exists nothing is written. Returns whether rows were
        written.
        """
        snap = self.current_snapshot(name)
        if snap is None:
            self.publish(df.limit(0), name)
            snap = self.current_snapshot(name)
        if key is not None:
            same = [d for d in self._list_dirs(name, snap) if d.endswith(f"-{key}")]
            if any(self._committed(name, snap, d) for d in same):
                return False
        tag = key if key is not None else uuid.uuid4().hex[:8]
        seg = f"{SEGMENT_PREFIX}{_stamp()}-{uuid.uuid4().hex[:6]}-{tag}"
        df.write.mode("errorifexists").option("compression", CODEC).parquet(f"{self.location(name)}/{snap}/{seg}")
        return True


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model by name without storing it."""
    df.createOrReplaceTempView(name)
    return df
