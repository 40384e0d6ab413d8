"""Real Type 2 history of customer contact (email, phone, country, region).

Each load stages one contact per customer: the one on its latest order line
(latest order date, then largest order line id, then the smallest contact,
NULLs last throughout), chosen with ``min_by`` so a hot customer is reduced
map-side before any shuffle.

Several loads fold in one pass: per customer, the current version and the
staged contacts of each load are ordered by load time, a staged contact that
equals (null-safely) the one before it is dropped, and every remaining one
opens a version that the next closes.  This equals applying the loads one by
one, because an unchanged load never alters the current version.  The window
is per customer and holds one row per load, so its size does not grow with
the number of lines.  Closed versions are carried over untouched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.casts import try_date, try_int
from ledgerloom.functions.text import clean_text
from ledgerloom.operators.joins import broadcast_if_small
from ledgerloom.operators.keys import assign_surrogate_keys
from ledgerloom.schemas import CONTACT_HISTORY_COLUMNS

TRACKED = ("email", "phone", "country_name", "region")
LOAD_1_AS_OF = dt.datetime(2025, 1, 1)
LOAD_2_AS_OF = dt.datetime(2025, 7, 1)


def unique_lookup(lookup: DataFrame) -> DataFrame:
    """One lookup row per upper-cased code: the one with the smaller country (NULLs last)."""
    order = F.struct(F.col("country_name").isNull(), F.col("country_name"), F.col("region").isNull(), F.col("region"))
    return (
        lookup.select(
            F.upper("cca2").alias("country_code"),
            clean_text("country").alias("country_name"),
            clean_text("region").alias("region"),
        )
        .groupBy("country_code")
        .agg(F.min_by(F.struct("country_name", "region"), order).alias("c"))
        .select("country_code", "c.country_name", "c.region")
    )


def contact_lines(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per raw line with a valid customer id: customer_id, order_date, order_line_id and the contact."""
    lines = raw.select(
        try_int("CustomerID").alias("customer_id"),
        try_date("OrderDate").alias("order_date"),
        try_int("OrderLineID").alias("order_line_id"),
        F.lower(clean_text("Email")).alias("email"),
        clean_text("Phone").alias("phone"),
        F.upper(clean_text("CountryCode")).alias("country_code"),
        *[c for c in raw.columns if c in ("file_name", "landed_at")],
    ).filter(F.col("customer_id").isNotNull())
    codes = broadcast_if_small(unique_lookup(lookup))
    return lines.join(codes, "country_code", "left").drop("country_code")


def staged_contacts(lines: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """One contact per customer (and per ``group_cols``, e.g. one per landed file)."""
    order = F.struct(
        F.col("order_date").isNull(), -F.unix_date(F.col("order_date")),
        F.col("order_line_id").isNull(), -F.col("order_line_id").cast("long"),
        *[x for c in TRACKED for x in (F.col(c).isNull(), F.col(c))],
    )
    return (
        lines.groupBy(*group_cols, "customer_id")
        .agg(F.min_by(F.struct(*TRACKED), order).alias("c"))
        .select(*group_cols, "customer_id", *[F.col(f"c.{c}").alias(c) for c in TRACKED])
    )


def _same_contact(a: str, b: str) -> Column:
    cond = F.lit(True)
    for c in TRACKED:
        cond = cond & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def fold_loads(history: DataFrame | None, loads: DataFrame, max_key: int) -> DataFrame:
    """Apply staged loads (customer_id, contact, as_of, load_seq) to ``history`` in load order.

    ``load_seq`` (text, e.g. the file name) orders loads that share an as_of.
    New versions get keys above ``max_key``.
    """
    contact = F.struct(*TRACKED)
    staged = loads.select(
        "customer_id", contact.alias("contact"), F.col("as_of"), F.col("load_seq").cast("string").alias("seq"),
        F.lit(None).cast("bigint").alias("key"), F.lit(None).cast("timestamp_ntz").alias("from0"),
    )
    if history is not None:
        closed = history.filter(~F.col("is_current"))
        current = history.filter(F.col("is_current")).select(
            "customer_id", contact.alias("contact"), F.col("valid_from").alias("as_of"),
            F.lit("").alias("seq"), F.col("customer_history_key").alias("key"),
            F.col("valid_from").alias("from0"),
        )
        events = current.unionByName(staged)
    else:
        closed = None
        events = staged
    w = Window.partitionBy("customer_id").orderBy("as_of", "seq")
    events = events.withColumn("prev", F.lag("contact").over(w))
    kept = events.filter(
        F.col("key").isNotNull() | F.col("prev").isNull() | ~_same_contact("contact", "prev")
    )
    kept = kept.withColumn("valid_to", F.lead("as_of").over(w))
    versions = kept.select(
        "key", "customer_id", *[F.col(f"contact.{c}").alias(c) for c in TRACKED],
        F.coalesce("from0", "as_of").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
    existing = versions.filter(F.col("key").isNotNull()).withColumnRenamed("key", "customer_history_key")
    new = assign_surrogate_keys(
        versions.filter(F.col("key").isNull()).drop("key"), "customer_history_key", start=max_key
    )
    out = existing.select(*CONTACT_HISTORY_COLUMNS).unionByName(new.select(*CONTACT_HISTORY_COLUMNS))
    if closed is not None:
        out = closed.select(*CONTACT_HISTORY_COLUMNS).unionByName(out)
    return out


def single_load(staged: DataFrame, as_of: dt.datetime, seq: str = "load") -> DataFrame:
    """Mark one staged contact set as a load at ``as_of``."""
    return staged.select("*", F.lit(as_of).cast("timestamp_ntz").alias("as_of"), F.lit(seq).alias("load_seq"))


def file_loads(lines: DataFrame) -> DataFrame:
    """Each landed file as one load: as_of = landed_at, ties ordered by file name."""
    staged = staged_contacts(lines, ("file_name", "landed_at"))
    return staged.select(
        "customer_id", *TRACKED, F.col("landed_at").alias("as_of"), F.col("file_name").alias("load_seq")
    )
