"""Type 2 history: Spark merges equal a plain-Python fold of the same rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter


from ledgerloom.jobs import gdp_history as gdp_jobs
from ledgerloom.plans import contacts, gdp_history
from ledgerloom.schemas import GDP_HISTORY
from ledgerloom.sources.countries import country_lookup
from ledgerloom.sources.tables import read_table

KEY = ("Country", "Source", "Data_Year")


def _eq(a, b):
    return a is not None and b is not None and a == b


def fold_gdp(history: list[dict], snapshot: list[dict], as_of) -> list[dict]:
    """The merge rules, row by row: close changed current rows, then open unmatched staged rows."""
    out = [dict(r) for r in history]
    for r in out:
        if r["IsCurrent"] and any(
            all(_eq(r[k], s[k]) for k in KEY) and r["GDP_Value"] is not None and s["GDP_Value"] is not None
            and r["GDP_Value"] != s["GDP_Value"] for s in snapshot
        ):
            r["ValidTo"], r["IsCurrent"] = as_of, False
    opened = []
    for s in snapshot:
        if not any(r["IsCurrent"] and all(_eq(r[k], s[k]) for k in KEY) for r in out):
            opened.append({"RecordID": None, **{k: s[k] for k in KEY}, "GDP_Value": s["GDP_Value"],
                           "ValidFrom": as_of, "ValidTo": None, "IsCurrent": True})
    return out + opened


def _canon(rows, old_max):
    """Rows as a multiset with new RecordIDs blanked (their order is open)."""
    return Counter(
        tuple(None if (c == "RecordID" and r[c] > old_max) else r[c] for c in GDP_HISTORY.fieldNames())
        for r in rows
    )


def _new_ids_ok(rows, old_max):
    new = [r["RecordID"] for r in rows if r["RecordID"] > old_max]
    return len(new) == len(set(new)) and (not new or min(new) == old_max + 1) and (not new or max(new) == old_max + len(new))


def _dicts(df):
    return [r.asDict() for r in df.collect()]


def test_merge_equals_python_fold(spark, small_dir):
    history = _dicts(read_table(spark, small_dir, "gdp_history"))
    staging = _dicts(read_table(spark, small_dir, "gdp_staging"))
    as_of = max(s["staged_at"] for s in staging)
    snap = [s for s in staging if s["staged_at"] == as_of]
    old_max = max(r["RecordID"] for r in history)
    expected = fold_gdp(history, snap, as_of)
    got = _dicts(gdp_jobs.gdp_scd2_merge(spark, small_dir))
    assert _canon(got, old_max) == Counter(
        tuple(r[c] for c in GDP_HISTORY.fieldNames()) for r in expected
    )
    assert _new_ids_ok(got, old_max)


def test_stream_equals_sequential_fold(spark, small_dir):
    history = _dicts(read_table(spark, small_dir, "gdp_history"))
    staging = _dicts(read_table(spark, small_dir, "gdp_staging"))
    old_max = max(r["RecordID"] for r in history)
    last = max(r["ValidFrom"] for r in history)
    state = history
    for t in sorted({s["staged_at"] for s in staging}):
        if t <= last:
            continue
        state = fold_gdp(state, [s for s in staging if s["staged_at"] == t], t)
    got = _dicts(gdp_jobs.gdp_incremental_refresh(spark, small_dir))
    assert _canon(got, old_max) == Counter(tuple(r[c] for c in GDP_HISTORY.fieldNames()) for r in state)
    assert _new_ids_ok(got, old_max)


def test_monthly_refresh_equals_fold_of_extracted_pages(spark, small_dir):
    from ledgerloom.jobs import gdp_pages

    long = _dicts(gdp_pages.gdp_long_lineage(spark, small_dir))
    state: list[dict] = []
    for t in sorted({r["fetched_at"] for r in long}):
        state = fold_gdp(state, [r for r in long if r["fetched_at"] == t], t)
    got = _dicts(gdp_jobs.gdp_monthly_refresh(spark, small_dir))
    assert _canon(got, 0) == Counter(tuple(r[c] for c in GDP_HISTORY.fieldNames()) for r in state)
    assert _new_ids_ok(got, 0)
    # later merges get larger ids
    by_from = sorted(got, key=lambda r: r["RecordID"])
    assert all(a["ValidFrom"] <= b["ValidFrom"] for a, b in zip(by_from, by_from[1:]))


def test_transitions_on_made_up_rows(spark):
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    # Invented series: unchanged, changed, absent, new year, stored NULL value.
    hist = [
        (1, "A", "IMF", 100.0, 2024, t0, None, True),
        (2, "B", "IMF", 100.0, 2024, t0, None, True),
        (3, "C", "IMF", 100.0, 2024, t0, None, True),
        (4, "D", "IMF", 100.0, 2024, t0, None, True),
        (5, "E", "IMF", None, 2024, t0, None, True),
        (6, "B", "IMF", 90.0, 2024, dt.datetime(2024, 1, 1), t0, False),
    ]
    snap = [("A", "IMF", 2024, 100.0), ("B", "IMF", 2024, 120.0), ("D", "IMF", 2025, 120.0),
            ("E", "IMF", 2024, 100.0), ("F", "UN", 2023, 5.0), ("F", "UN", 2023, 5.0)]
    h = spark.createDataFrame(hist, GDP_HISTORY)
    s = spark.createDataFrame(snap, "Country string, Source string, Data_Year int, GDP_Value double")
    out = {(r.Country, r.Data_Year, r.GDP_Value, r.IsCurrent) for r in gdp_history.merge_snapshot(h, s, t1, 6).collect()}
    rows = gdp_history.merge_snapshot(h, s, t1, 6).collect()
    assert ("A", 2024, 100.0, True) in out                                     # unchanged
    assert ("B", 2024, 100.0, False) in out and ("B", 2024, 120.0, True) in out  # changed
    assert ("C", 2024, 100.0, True) in out                                     # absent stays current
    assert ("D", 2024, 100.0, True) in out and ("D", 2025, 120.0, True) in out  # year is part of the key
    assert ("E", 2024, None, True) in out and ("E", 2024, 100.0, False) not in out  # NULL never closes
    assert sum(1 for r in rows if r.Country == "F") == 2                        # every staged copy opens
    closed_b = [r for r in rows if r.RecordID == 6][0]
    assert closed_b.ValidTo == t0 and not closed_b.IsCurrent                   # closed rows untouched
    assert {r.RecordID for r in rows if r.RecordID > 6} == {7, 8, 9, 10}


def fold_contacts(history: dict, loads: list[tuple]) -> dict:
    """Per customer, versions [(contact, valid_from, valid_to)], applying loads one by one."""
    for as_of, seq, staged in sorted(loads, key=lambda x: (x[0], x[1])):
        for cid, contact in staged.items():
            versions = history.setdefault(cid, [])
            if versions and versions[-1][2] is None:
                if versions[-1][0] == contact:
                    continue
                c, f, _ = versions[-1]
                versions[-1] = (c, f, as_of)
            versions.append((contact, as_of, None))
    return history


def _pick(rows):
    """Staged contact per customer: latest order date, largest line id, smallest contact, NULLs last."""
    def sort_key(r):
        d, n = r["order_date"], r["order_line_id"]
        contact = tuple((v is None, v or "") for v in (r["email"], r["phone"], r["country_name"], r["region"]))
        return ((d is None, -(d.toordinal() if d else 0)), (n is None, -(n or 0)), contact)
    best = {}
    for r in rows:
        cid = r["customer_id"]
        if cid not in best or sort_key(r) < sort_key(best[cid]):
            best[cid] = r
    return {cid: (r["email"], r["phone"], r["country_name"], r["region"]) for cid, r in best.items()}
