"""Where jobs keep their tables, and all-or-nothing publishing of a run.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(never a machine-local temporary folder).  Parquet tables cannot be updated in
place, and overwriting a path that is being read destroys it, so every run
writes its tables into a fresh folder and writes a commit marker last.
Readers take the newest committed run; a failed run leaves no marker and is
never read.  One writer per store is assumed.
"""

from __future__ import annotations

import atexit
import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


class NoCheckpointDir(RuntimeError):
    """Raised when the session names no shared folder for job output."""


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (spark.checkpoint.dir)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise NoCheckpointDir("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def store_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared root, e.g. store_path(spark, 'warehouse', 'silver')."""
    return "/".join([shared_root(spark), "ledgerloom", *parts])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of its file system, as Spark names the files that it reads there."""
    fs, p = _fs(spark, path)
    return p.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    jvm = spark.sparkContext._jvm
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def new_run_id(label: str = "") -> str:
    """Sortable, unique run folder name."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{label}-{uuid.uuid4().hex[:8]}" if label else f"{stamp}-{uuid.uuid4().hex[:8]}"


_scratch: list[tuple] = []
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the shared root and return the written table.

    Cuts the lineage of a result that several later steps read: after an
    executor is lost they read the files again instead of repeating the work.
    Shuffle files of the write are dropped with its end, as nothing reads them again.
    The folder is removed when the process ends, or by ``remove_scratch``.
    """
    spark = df.sparkSession
    path = store_path(spark, "scratch", new_run_id(label))
    _scratch.append(_fs(spark, path))
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def scratch_tables() -> list[tuple]:
    """The scratch tables that this process has written and not removed, oldest first."""
    return list(_scratch)


@atexit.register
def remove_scratch(tables: list[tuple] | None = None) -> None:
    """Remove the folders of ``tables``, as listed by ``scratch_tables``, or of all; what reads them must be done.

    Tables that are removed already are passed over.
    """
    for table in [t for t in scratch_tables() if tables is None or t in tables]:
        _scratch.remove(table)
        fs, path = table
        try:
            fs.delete(path, True)
        except Exception:  # the JVM may already be gone when the process ends
            return


class RunStore:
    """A folder of runs: <root>/<run_id>/<table>/ plus <root>/<run_id>/_COMMITTED."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def run_path(self, run_id: str) -> str:
        return f"{self.root}/{run_id}"

    def is_committed(self, run_id: str) -> bool:
        return exists(self.spark, f"{self.run_path(run_id)}/{MARKER}")

    def committed_runs(self) -> list[str]:
        return [r for r in list_dirs(self.spark, self.root) if self.is_committed(r)]

    def latest(self) -> str | None:
        runs = self.committed_runs()
        return runs[-1] if runs else None

    def write_table(self, run_id: str, name: str, df: DataFrame, partition_by: list[str] | None = None, options: dict[str, str] | None = None) -> str:
        path = f"{self.run_path(run_id)}/{name}"
        writer = df.write.mode("overwrite").options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def read_table(self, run_id: str, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.run_path(run_id)}/{name}")

    def commit(self, run_id: str, info: dict | None = None) -> None:
        write_text(self.spark, f"{self.run_path(run_id)}/{MARKER}", json.dumps(info or {}, default=str))

    def info(self, run_id: str) -> dict:
        return json.loads(read_text(self.spark, f"{self.run_path(run_id)}/{MARKER}") or "{}")
