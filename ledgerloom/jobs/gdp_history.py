"""GDP history jobs: the SCD2 merge, its streaming and monthly forms, and the history views.

Jobs read ``gdp_history`` and ``gdp_staging`` (or ``gdp_pages``) from
``data_dir``.  Jobs that write keep their tables in a fresh store under the
session's shared checkpoint folder and return the committed result.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans import gdp, gdp_history
from ledgerloom.schemas import GDP_HISTORY
from ledgerloom.sources.storage import RunStore, new_run_id, store_path
from ledgerloom.sources.tables import read_table, stream_table
from ledgerloom.streaming.gdp_rejections import RejectionStore, follow_snapshot_files, rejected_files
from ledgerloom.streaming.gdp_refresh import GdpHistoryStore, refresh_from_stream

log = logging.getLogger(__name__)

AS_OF_POINT = dt.datetime(2024, 6, 15)
OVERRIDE_VALUE = 999999.0


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gdp_history")


def _staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gdp_staging")


def _first_country(history: DataFrame) -> str | None:
    """Country of the row with the smallest RecordID (one scalar)."""
    row = history.agg(F.min_by("Country", "RecordID").alias("c")).first()
    return row["c"] if row else None


def gold_gdp_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current GDP of every series with reporting names."""
    return gdp_history.gold_gdp_current(_history(spark, data_dir))


def gdp_changed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current versions the next merge will close."""
    snap = gdp_history.latest_snapshot(_staging(spark, data_dir))
    return gdp_history.changed_current(_history(spark, data_dir), snap)


def gdp_new_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows of the latest snapshot without a current version."""
    snap = gdp_history.latest_snapshot(_staging(spark, data_dir)).select("Country", "Source", "Data_Year", "GDP_Value")
    return gdp_history.new_series(_history(spark, data_dir), snap)


def gdp_history_for_key(spark: SparkSession, data_dir: str, source: str = "IMF") -> DataFrame:
    """Every version of the first-recorded country's series from one source."""
    h = _history(spark, data_dir)
    return gdp_history.history_for_key(h, Country=_first_country(h), Source=source)


def gdp_manual_override(spark: SparkSession, data_dir: str, source: str = "IMF", value: float = OVERRIDE_VALUE) -> DataFrame:
    """Overwrite matching current values in place and write the table to a new location."""
    h = _history(spark, data_dir)
    changed = gdp_history.override_current(h, value, Country=_first_country(h), Source=source)
    runs = RunStore(spark, store_path(spark, "gdp", "override"))
    run = new_run_id("override")
    runs.write_table(run, "history", changed)
    runs.commit(run)
    return runs.read_table(run, "history").select(*h.columns)


def gdp_staging_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series with several staged rows in one snapshot and whether they disagree."""
    return gdp_history.staging_conflicts(_staging(spark, data_dir))


def gdp_history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 invariant violations of the history."""
    return gdp_history.integrity_issues(_history(spark, data_dir))


def gdp_growth_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year growth of current GDP per country and source."""
    return gdp_history.growth_by_country(_history(spark, data_dir))


def gdp_source_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disagreement between GDP sources per country and year."""
    return gdp_history.source_spread(_history(spark, data_dir))


def gdp_history_as_of(spark: SparkSession, data_dir: str, t: dt.datetime = AS_OF_POINT) -> DataFrame:
    """Versions valid at a point in time."""
    return gdp_history.as_of_view(_history(spark, data_dir), t)


def gdp_revision_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions per series with first and last value."""
    return gdp_history.revision_counts(_history(spark, data_dir))


def gdp_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the latest staged snapshot into the history as one commit; returns the new history."""
    store = GdpHistoryStore(spark, store_path(spark, "gdp", "merge", new_run_id()))
    store.seed(_history(spark, data_dir))
    staging = _staging(spark, data_dir)
    as_of = staging.agg(F.max("staged_at")).first()[0]
    snap = staging.filter(F.col("staged_at") == F.lit(as_of))
    store.apply(snap.select("Country", "Source", "Data_Year", "GDP_Value"), as_of, in_order=False)
    return store.current()


def gdp_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every staged snapshot into the history in snapshot order; returns the final history."""
    root = store_path(spark, "gdp", "stream", new_run_id())
    store = GdpHistoryStore(spark, root)
    store.seed(_history(spark, data_dir))
    stream = stream_table(spark, data_dir, "gdp_staging")
    refresh_from_stream(spark, store, stream, "staged_at", f"{root}/_checkpoint")
    return store.current()


def gdp_refresh_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed snapshot files that a refresh rejects, as a later snapshot was applied before they landed."""
    root = store_path(spark, "gdp", "rejections", new_run_id())
    store = RejectionStore(spark, f"{root}/batches")
    follow_snapshot_files(store, stream_table(spark, data_dir, "gdp_snapshot_files"), f"{root}/_checkpoint")
    found = store.rejections()
    return rejected_files(_no_files(spark)) if found is None else found


def _no_files(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "file_id bigint, landed_at timestamp_ntz, snapshot_at timestamp_ntz, n_rows bigint")


def pages_to_snapshots(pages: DataFrame) -> DataFrame:
    """Long GDP rows of each page with the page's fetch time as the snapshot time."""
    long = gdp.long_rows(gdp.gdp_table_cells(pages))
    return long.join(pages.select("page_id", "fetched_at"), "page_id")


def gdp_monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, stage and merge every fetched page in fetch order (then by page_id) into an initially empty history."""
    root = store_path(spark, "gdp", "monthly", new_run_id())
    store = GdpHistoryStore(spark, root)
    store.seed(spark.createDataFrame([], GDP_HISTORY))
    stream = stream_table(spark, data_dir, "gdp_pages")
    refresh_from_stream(spark, store, stream, "fetched_at", f"{root}/_checkpoint", prepare=pages_to_snapshots, part_col="page_id")
    return store.current()


def gdp_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the newest page's long rows, replacing the staging table; logs counts before and after dropping NULLs."""
    pages = read_table(spark, data_dir, "gdp_pages")
    newest = pages.orderBy(F.col("fetched_at").desc(), F.col("page_id").desc()).limit(1)
    cells = gdp.gdp_table_cells(newest)
    with_nulls = gdp.long_rows(cells, keep_nulls=True)
    runs = RunStore(spark, store_path(spark, "gdp", "staging"))
    run = new_run_id("staging")
    runs.write_table(run, "long_all", with_nulls)
    written = runs.read_table(run, "long_all")
    rows = written.filter(F.col("GDP_Value").isNotNull()).drop("page_id")
    runs.write_table(run, "staging", rows)
    counts = written.agg(F.count("*").alias("before"), F.count("GDP_Value").alias("after")).first()
    runs.commit(run, {"rows_before_dropping_nulls": counts["before"], "rows_after": counts["after"]})
    log.info("GDP staging: %s long rows, %s with a value", counts["before"], counts["after"])
    return runs.read_table(run, "staging").select("Country", "Source", "Data_Year", "GDP_Value")


LATEST_SNAPSHOT = "(SELECT * FROM gdp_staging WHERE staged_at = (SELECT max(staged_at) FROM gdp_staging))"

GOLD_GDP_CURRENT_SQL = """SELECT Country, Source AS DataSource, Data_Year AS ReportYear, GDP_Value AS NominalGDP
FROM gdp_history WHERE IsCurrent"""

GDP_CHANGED_SERIES_SQL = f"""SELECT * FROM gdp_history h WHERE IsCurrent AND EXISTS (
  SELECT 1 FROM {LATEST_SNAPSHOT} s WHERE s.Country = h.Country AND s.Source = h.Source
  AND s.Data_Year = h.Data_Year AND s.GDP_Value <> h.GDP_Value)"""

GDP_NEW_SERIES_SQL = f"""SELECT Country, Source, Data_Year, GDP_Value FROM {LATEST_SNAPSHOT} s WHERE NOT EXISTS (
  SELECT 1 FROM gdp_history h WHERE h.IsCurrent AND s.Country = h.Country AND s.Source = h.Source
  AND s.Data_Year = h.Data_Year)"""

FIRST_COUNTRY = "(SELECT Country FROM gdp_history ORDER BY RecordID LIMIT 1)"

GDP_HISTORY_FOR_KEY_SQL = f"SELECT * FROM gdp_history WHERE Country = {FIRST_COUNTRY} AND Source = 'IMF'"

GDP_MANUAL_OVERRIDE_SQL = f"""SELECT RecordID, Country, Source,
  CASE WHEN IsCurrent AND Country = {FIRST_COUNTRY} AND Source = 'IMF' THEN 999999.0 ELSE GDP_Value END AS GDP_Value,
  Data_Year, ValidFrom, ValidTo, IsCurrent FROM gdp_history"""

GDP_STAGING_CONFLICTS_SQL = """SELECT staged_at, Country, Source, Data_Year, count(*) AS n_rows,
  count(DISTINCT GDP_Value) AS n_values, count(DISTINCT GDP_Value) > 1 AS conflicting
FROM gdp_staging GROUP BY ALL HAVING count(*) >= 2"""

GDP_HISTORY_INTEGRITY_SQL = """WITH h AS (SELECT *,
  count(*) FILTER (WHERE IsCurrent) OVER (PARTITION BY Country, Source, Data_Year) AS n_current,
  lead(ValidFrom) OVER (PARTITION BY Country, Source, Data_Year ORDER BY ValidFrom, RecordID) AS next_from
  FROM gdp_history)
SELECT RecordID, 'multiple_current' AS issue FROM h WHERE IsCurrent AND n_current > 1
UNION ALL SELECT RecordID, 'current_has_valid_to' FROM h WHERE IsCurrent AND ValidTo IS NOT NULL
UNION ALL SELECT RecordID, 'closed_without_valid_to' FROM h WHERE NOT IsCurrent AND ValidTo IS NULL
UNION ALL SELECT RecordID, 'gap' FROM h WHERE NOT IsCurrent AND next_from IS NOT NULL AND ValidTo IS DISTINCT FROM next_from
UNION ALL SELECT RecordID, 'null_value' FROM h WHERE IsCurrent AND GDP_Value IS NULL"""

CHOSEN_CURRENT = """(SELECT Country, Source, Data_Year, arg_max(GDP_Value, (ValidFrom, RecordID)) AS GDP_Value
  FROM gdp_history WHERE IsCurrent AND GDP_Value IS NOT NULL GROUP BY ALL)"""

GDP_GROWTH_BY_COUNTRY_SQL = f"""WITH c AS {CHOSEN_CURRENT}
SELECT a.Country, a.Source, a.Data_Year, a.GDP_Value, b.GDP_Value AS prev_value,
  CASE WHEN b.GDP_Value <> 0 THEN 100.0 * (a.GDP_Value - b.GDP_Value) / b.GDP_Value END AS growth_pct
FROM c a JOIN c b ON a.Country = b.Country AND a.Source = b.Source AND a.Data_Year = b.Data_Year + 1"""

GDP_SOURCE_SPREAD_SQL = f"""WITH c AS {CHOSEN_CURRENT}
SELECT Country, Data_Year, CAST(count(DISTINCT Source) AS INTEGER) AS n_sources, min(GDP_Value) AS min_value,
  max(GDP_Value) AS max_value,
  CASE WHEN min(GDP_Value) <> 0 THEN 100.0 * (max(GDP_Value) - min(GDP_Value)) / min(GDP_Value) END AS spread_pct,
  max(GDP_Value) FILTER (WHERE Source = 'IMF') AS imf_value, max(GDP_Value) FILTER (WHERE Source = 'WB') AS wb_value,
  max(GDP_Value) FILTER (WHERE Source = 'UN') AS un_value
FROM c GROUP BY Country, Data_Year HAVING count(DISTINCT Source) >= 2"""

GDP_HISTORY_AS_OF_SQL = """SELECT RecordID, Country, Source, Data_Year, GDP_Value FROM gdp_history
WHERE ValidFrom <= TIMESTAMP '2024-06-15 00:00:00' AND (ValidTo IS NULL OR TIMESTAMP '2024-06-15 00:00:00' < ValidTo)"""

GDP_REVISION_COUNTS_SQL = """SELECT Country, Source, Data_Year, count(*) AS n_versions,
  arg_min_null(GDP_Value, (ValidFrom, RecordID)) AS first_value, arg_max_null(GDP_Value, (ValidFrom, RecordID)) AS last_value,
  min(ValidFrom) AS first_from, max(ValidFrom) AS last_from, count(*) FILTER (WHERE IsCurrent) AS n_current
FROM gdp_history GROUP BY ALL"""


def gdp_stale_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged snapshots a refresh would reject: older than the newest version start in the history.

    One row per such snapshot: staged_at, n_rows, and last_applied (the
    history's latest ValidFrom, the time its last merge was applied).  Empty
    when every snapshot is newer.
    """
    history = _history(spark, data_dir)
    last = history.agg(F.max("ValidFrom").alias("last_applied"))
    snaps = _staging(spark, data_dir).groupBy("staged_at").agg(F.count("*").alias("n_rows"))
    return snaps.join(F.broadcast(last), snaps["staged_at"] < last["last_applied"]).select(
        "staged_at", "n_rows", "last_applied"
    )


GDP_STALE_SNAPSHOTS_SQL = """WITH l AS (SELECT max(ValidFrom) AS last_applied FROM gdp_history)
SELECT s.staged_at, count(*) AS n_rows, l.last_applied FROM gdp_staging s, l
WHERE s.staged_at < l.last_applied GROUP BY s.staged_at, l.last_applied"""

GDP_REFRESH_REJECTIONS_SQL = """SELECT file_id, snapshot_at, last_applied_at, n_rows, landed_at AS rejected_at FROM (
  SELECT *, coalesce(len(rows), 0) AS n_rows,
    max(snapshot_at) OVER (ORDER BY landed_at, file_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_applied_at
  FROM gdp_snapshot_files) WHERE snapshot_at < last_applied_at"""
