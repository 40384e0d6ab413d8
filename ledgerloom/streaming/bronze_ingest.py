"""Streaming bronze ingest: landed lines appended to the bronze table exactly once.

Every micro-batch writes its rows and its quarantined lines into a folder named
after the batch id and commits it last.  A replayed batch (after a failure
between the write and the checkpoint commit) finds its folder committed and
writes nothing, so no line is appended twice; the bronze table is the union of
committed batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.csv_lines import data_lines, positional_rows
from ledgerloom.sources.storage import RunStore


class BronzeAppendStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.runs = RunStore(spark, root)

    def append(self, files: DataFrame, batch_id: int) -> None:
        run = f"batch-{batch_id:012d}"
        if self.runs.is_committed(run):
            return
        rows, quarantine = positional_rows(data_lines(files))
        self.runs.write_table(run, "rows", rows)
        self.runs.write_table(run, "quarantine", quarantine)
        self.runs.commit(run, {"batch_id": batch_id})

    def _union(self, name: str) -> DataFrame | None:
        paths = [f"{self.runs.run_path(r)}/{name}" for r in self.runs.committed_runs()]
        return self.spark.read.parquet(*paths) if paths else None

    def rows(self) -> DataFrame | None:
        return self._union("rows")

    def quarantine(self) -> DataFrame | None:
        return self._union("quarantine")


def ingest_stream(spark: SparkSession, store: BronzeAppendStore, files_stream: DataFrame, checkpoint: str) -> None:
    query = (
        files_stream.writeStream.foreachBatch(lambda batch, batch_id: store.append(batch, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
