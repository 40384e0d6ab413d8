"""Customer contact history refreshed from landed sales files, in batch or as a stream.

Each landed file is one load applied at its landing time (ties by file name).
A micro-batch may hold many files; they fold in one pass (see
``plans.contacts.fold_loads``) and produce one committed history version whose
marker records the last applied landing time, the maximum key and the last batch.
A replayed batch is skipped, and versions closed before stay in their files.  The staged contacts of every load are kept:
when a file turns up after a later one was applied, the customers in it are
folded again from all their loads, so the history is the same in any order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans import contacts
from ledgerloom.schemas import CONTACT_HISTORY
from ledgerloom.sources.csv_lines import good_lines
from ledgerloom.sources.history_store import VersionedTable
from ledgerloom.sources.storage import RunStore, new_run_id


def _parse_time(v):
    return dt.datetime.fromisoformat(v) if isinstance(v, str) and v else v


class ContactHistoryStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.history = VersionedTable(spark, f"{root.rstrip('/')}/history", CONTACT_HISTORY, "is_current")
        self.loads = RunStore(spark, f"{root.rstrip('/')}/loads")

    def current(self) -> DataFrame:
        return self.history.read()

    def apply_loads(self, loads: DataFrame, batch_id: int | None = None) -> bool:
        """Fold staged loads (customer_id, contact, as_of, load_seq) in as one commit.

        Customers of a load that isn't newer than the last applied one get new keys for all their versions.
        """
        latest = self.history.latest()
        info = latest[1] if latest else {}
        last_batch = info.get("last_batch", -1)
        if batch_id is not None and batch_id <= last_batch:
            return False
        last = _parse_time(info.get("as_of"))
        run = new_run_id("load")
        self.loads.write_table(run, "contacts", loads)
        self.loads.commit(run)
        loads = self.loads.read_table(run, "contacts")
        newest = loads.agg(F.max("as_of")).first()[0]
        applied = max([t for t in (last, newest) if t is not None], default=None)
        history = self.history.read_current() if latest else None
        write = self.history.extend if latest else self.history.write
        late = loads.filter(F.col("as_of") <= F.lit(last).cast("timestamp_ntz")).select("customer_id").distinct()
        if history is not None and not late.isEmpty():
            # A load that was written twice, by a batch that failed before its commit, changes nothing.
            paths = [f"{self.loads.run_path(r)}/contacts" for r in self.loads.committed_runs()]
            every = self.spark.read.schema(loads.schema).parquet(*paths)
            history, write = self.current().join(late, "customer_id", "left_anti"), self.history.write
            loads = loads.join(late, "customer_id", "left_anti").unionByName(every.join(late, "customer_id", "left_semi"))
        start = int(info.get("max_key") or 0)
        folded = contacts.fold_loads(history, loads, start)

        def bookkeeping(written: DataFrame) -> dict:
            k = written.agg(F.max("customer_history_key")).first()[0]
            return {"max_key": max(int(k or 0), start), "as_of": str(applied) if applied else None}

        write(folded, {"last_batch": last_batch if batch_id is None else batch_id}, "load", finish=bookkeeping)
        return True


def refresh_contacts_from_files(
    spark: SparkSession, store: ContactHistoryStore, files_stream: DataFrame, lookup: DataFrame, checkpoint: str
) -> None:
    """Run a stream of landed lines to completion, one load per file, in landing order."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        lines = contacts.contact_lines(good_lines(batch), lookup)
        store.apply_loads(contacts.file_loads(lines), batch_id)

    query = (
        files_stream.writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
