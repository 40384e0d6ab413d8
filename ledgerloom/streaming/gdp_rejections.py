"""Which landed GDP snapshot files a refresh rejects, because a later snapshot was applied before them.

Each micro-batch adds its files to a log and writes the rejections anew from the
whole log, both in one commit.  The log has one short row per file, never the
snapshots' rows.  So the result depends on when files landed, not on how the
stream cut them into batches, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.sources.storage import RunStore


def rejected_files(files: DataFrame) -> DataFrame:
    """The rows of ``files`` whose snapshot is older than one that landed before.

    ``files`` has file_id, landed_at, snapshot_at and n_rows.  Files are taken in
    order of landed_at, then of file_id.  The latest snapshot is found per day
    first, so no task sorts all files.
    """
    dated = files.withColumn("day", F.to_date("landed_at"))
    until = Window.unboundedPreceding, -1
    days = dated.groupBy("day").agg(F.max("snapshot_at").alias("latest"))
    days = days.select("day", F.max("latest").over(Window.orderBy("day").rowsBetween(*until)).alias("days_before"))  # one row per day
    today = F.max("snapshot_at").over(Window.partitionBy("day").orderBy("landed_at", "file_id").rowsBetween(*until))
    placed = dated.withColumn("today", today).join(days, "day").withColumn("last_applied_at", F.greatest("days_before", "today"))
    late = placed.filter("snapshot_at < last_applied_at")
    return late.select("file_id", "snapshot_at", "last_applied_at", "n_rows", F.col("landed_at").alias("rejected_at"))


class RejectionStore:
    """The log of landed files and the rejections that follow from it, one commit per micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.runs = RunStore(spark, root)

    def log(self) -> DataFrame | None:
        runs = self.runs.committed_runs()
        return self.spark.read.parquet(*[f"{self.runs.run_path(r)}/files" for r in runs]) if runs else None

    def rejections(self) -> DataFrame | None:
        """The rejections as of the last batch, one row per file; None before the first batch."""
        latest = self.runs.latest()
        return self.runs.read_table(latest, "rejections") if latest else None

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Add landed files (file_id, landed_at, snapshot_at, rows) unless this batch was added before."""
        run = f"batch-{batch_id:012d}"
        if self.runs.is_committed(run):
            return
        known = self.log()
        self.runs.write_table(run, "files", batch.select("file_id", "landed_at", "snapshot_at", F.coalesce(F.array_size("rows"), F.lit(0)).cast("bigint").alias("n_rows")))
        files = self.runs.read_table(run, "files")
        self.runs.write_table(run, "rejections", rejected_files(files if known is None else known.unionByName(files)))
        self.runs.commit(run)


def follow_snapshot_files(store: RejectionStore, stream: DataFrame, checkpoint: str) -> None:
    """Add all files that ``stream`` has to offer now; a restart goes on after the last finished batch."""
    query = stream.writeStream.foreachBatch(store.add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
