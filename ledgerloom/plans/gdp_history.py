"""Type 2 history of GDP series, keyed by (Country, Source, Data_Year).

A merge only touches current rows: closed versions are carried over unchanged
(a narrow union, no shuffle), and only the current slice is joined with the
staged snapshot.  Keys are compared exactly with plain equality, so a NULL key
part never matches; a staged row with NULL Country or Source is rejected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.keys import assign_surrogate_keys
from ledgerloom.schemas import GDP_HISTORY_COLUMNS

SERIES_KEY = ("Country", "Source", "Data_Year")


class InvalidSnapshot(ValueError):
    """Raised when a staged snapshot cannot be merged."""


def latest_snapshot(staging: DataFrame) -> DataFrame:
    """Staged rows carrying the latest staged_at."""
    newest = staging.agg(F.max("staged_at").alias("__t"))
    return staging.join(newest, staging["staged_at"] == newest["__t"]).drop("__t")


def _key_match(left: DataFrame, right: DataFrame):
    return [left[k] == right[k] for k in SERIES_KEY]


def check_snapshot(snapshot: DataFrame) -> None:
    """Fail when a staged row has a NULL Country or Source."""
    bad = snapshot.filter(F.col("Country").isNull() | F.col("Source").isNull()).limit(1).collect()
    if bad:
        raise InvalidSnapshot(f"staged GDP row with NULL Country or Source: {bad[0]}")


def changed_current(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Current versions whose value differs from a staged value of the same series (both non-NULL)."""
    cur = history.filter(F.col("IsCurrent"))
    s = snapshot.select(*SERIES_KEY, F.col("GDP_Value").alias("__staged"))
    cond = _key_match(cur, s) + [cur["GDP_Value"] != s["__staged"]]
    return cur.join(s, cond, "left_semi")


def new_series(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Staged rows (every copy) with no current version of their series."""
    cur = history.filter(F.col("IsCurrent")).select(*SERIES_KEY)
    return snapshot.join(cur, _key_match(snapshot, cur), "left_anti")


def merge_snapshot(history: DataFrame, snapshot: DataFrame, as_of: dt.datetime, max_record_id: int) -> DataFrame:
    """The whole history after folding one snapshot in at ``as_of``.

    Step 1 closes current rows whose staged value differs; step 2 opens a row
    for every staged row whose series has no current row left.  New RecordIDs
    start above ``max_record_id``.
    """
    ts = F.lit(as_of).cast("timestamp_ntz")
    closed_before = history.filter(~F.col("IsCurrent"))
    current = history.filter(F.col("IsCurrent"))
    to_close = changed_current(history, snapshot).select("RecordID", F.lit(True).alias("__close"))
    current = current.join(to_close, "RecordID", "left")
    closing = F.coalesce(F.col("__close"), F.lit(False))
    current = current.select(
        "RecordID", "Country", "Source", "GDP_Value", "Data_Year", "ValidFrom",
        F.when(closing, ts).otherwise(F.col("ValidTo")).alias("ValidTo"),
        F.when(closing, F.lit(False)).otherwise(F.col("IsCurrent")).alias("IsCurrent"),
    )
    still_current = current.filter(F.col("IsCurrent")).select(*SERIES_KEY)
    s = snapshot.select(*SERIES_KEY, "GDP_Value")
    inserts = s.join(still_current, _key_match(s, still_current), "left_anti")
    opened = assign_surrogate_keys(inserts, "RecordID", start=max_record_id).select(
        "RecordID", "Country", "Source", "GDP_Value", "Data_Year",
        ts.alias("ValidFrom"), F.lit(None).cast("timestamp_ntz").alias("ValidTo"), F.lit(True).alias("IsCurrent"),
    )
    return closed_before.select(*GDP_HISTORY_COLUMNS).unionByName(current).unionByName(opened)


def gold_gdp_current(history: DataFrame) -> DataFrame:
    """Current GDP with reporting names: Country, DataSource, ReportYear, NominalGDP."""
    return history.filter(F.col("IsCurrent")).select(
        "Country",
        F.col("Source").alias("DataSource"),
        F.col("Data_Year").alias("ReportYear"),
        F.col("GDP_Value").alias("NominalGDP"),
    )


def history_for_key(history: DataFrame, **equals) -> DataFrame:
    """Every version matching all given column equalities, current or closed."""
    cond = F.lit(True)
    for col, value in equals.items():
        cond = cond & (F.col(col) == F.lit(value))
    return history.filter(cond)


def override_current(history: DataFrame, value: float, **equals) -> DataFrame:
    """Overwrite GDP_Value of matching current rows in place, without a new version."""
    cond = F.col("IsCurrent")
    for col, v in equals.items():
        cond = cond & (F.col(col) == F.lit(v))
    return history.withColumn("GDP_Value", F.when(cond, F.lit(float(value))).otherwise(F.col("GDP_Value")))


def as_of_view(history: DataFrame, t: dt.datetime) -> DataFrame:
    """Versions valid at ``t`` under half-open intervals [ValidFrom, ValidTo)."""
    ts = F.lit(t).cast("timestamp_ntz")
    valid = (F.col("ValidFrom") <= ts) & (F.col("ValidTo").isNull() | (ts < F.col("ValidTo")))
    return history.filter(valid).select("RecordID", "Country", "Source", "Data_Year", "GDP_Value")


def chosen_current(history: DataFrame) -> DataFrame:
    """One current non-NULL value per series: latest ValidFrom, then largest RecordID."""
    pick = F.max_by(F.struct("GDP_Value"), F.struct("ValidFrom", "RecordID"))
    return (
        history.filter(F.col("IsCurrent") & F.col("GDP_Value").isNotNull())
        .groupBy(*SERIES_KEY).agg(pick.alias("__v"))
        .select(*SERIES_KEY, F.col("__v.GDP_Value").alias("GDP_Value"))
    )


def growth_by_country(history: DataFrame) -> DataFrame:
    """Year-over-year growth of the chosen current value per country and source."""
    cur = chosen_current(history)
    prev = cur.select(
        "Country", "Source", (F.col("Data_Year") + 1).alias("Data_Year"), F.col("GDP_Value").alias("prev_value")
    )
    return cur.join(prev, list(SERIES_KEY)).select(
        *SERIES_KEY, "GDP_Value", "prev_value",
        F.when(F.col("prev_value") != 0,
               F.lit(100.0) * (F.col("GDP_Value") - F.col("prev_value")) / F.col("prev_value")).alias("growth_pct"),
    )


def source_spread(history: DataFrame) -> DataFrame:
    """Disagreement between sources per country and year (groups with at least two sources)."""
    cur = chosen_current(history)
    g = cur.groupBy("Country", "Data_Year").agg(
        F.countDistinct("Source").cast("int").alias("n_sources"),
        F.min("GDP_Value").alias("min_value"),
        F.max("GDP_Value").alias("max_value"),
        F.max(F.when(F.col("Source") == "IMF", F.col("GDP_Value"))).alias("imf_value"),
        F.max(F.when(F.col("Source") == "WB", F.col("GDP_Value"))).alias("wb_value"),
        F.max(F.when(F.col("Source") == "UN", F.col("GDP_Value"))).alias("un_value"),
    )
    return g.filter(F.col("n_sources") >= 2).select(
        "Country", "Data_Year", "n_sources", "min_value", "max_value",
        F.when(F.col("min_value") != 0,
               F.lit(100.0) * (F.col("max_value") - F.col("min_value")) / F.col("min_value")).alias("spread_pct"),
        "imf_value", "wb_value", "un_value",
    )


def revision_counts(history: DataFrame) -> DataFrame:
    """Versions per series with first and last value (ordered by ValidFrom, then RecordID)."""
    order = F.struct("ValidFrom", "RecordID")
    return history.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n_versions"),
        F.min_by(F.struct("GDP_Value"), order)["GDP_Value"].alias("first_value"),
        F.max_by(F.struct("GDP_Value"), order)["GDP_Value"].alias("last_value"),
        F.min("ValidFrom").alias("first_from"),
        F.max("ValidFrom").alias("last_from"),
        F.count_if(F.col("IsCurrent")).alias("n_current"),
    )


def integrity_issues(history: DataFrame) -> DataFrame:
    """Type 2 invariant violations: RecordID, issue."""
    w_series = Window.partitionBy(*SERIES_KEY)
    w_order = w_series.orderBy("ValidFrom", "RecordID")
    h = history.select(
        "*",
        F.count_if(F.col("IsCurrent")).over(w_series).alias("__n_current"),
        F.lead("ValidFrom").over(w_order).alias("__next_from"),
    )
    issues = F.array(
        F.when(F.col("IsCurrent") & (F.col("__n_current") > 1), F.lit("multiple_current")),
        F.when(F.col("IsCurrent") & F.col("ValidTo").isNotNull(), F.lit("current_has_valid_to")),
        F.when(~F.col("IsCurrent") & F.col("ValidTo").isNull(), F.lit("closed_without_valid_to")),
        F.when(~F.col("IsCurrent") & F.col("__next_from").isNotNull()
               & ~F.col("ValidTo").eqNullSafe(F.col("__next_from")), F.lit("gap")),
        F.when(F.col("IsCurrent") & F.col("GDP_Value").isNull(), F.lit("null_value")),
    )
    return h.select("RecordID", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))


def staging_conflicts(staging: DataFrame) -> DataFrame:
    """Series with several rows in one snapshot, and whether their values disagree."""
    keys = ["staged_at", *SERIES_KEY]
    return (
        staging.groupBy(*keys)
        .agg(F.count("*").alias("n_rows"), F.countDistinct("GDP_Value").alias("n_values"))
        .filter(F.col("n_rows") >= 2)
        .select(*keys, "n_rows", "n_values", (F.col("n_values") > 1).alias("conflicting"))
    )
