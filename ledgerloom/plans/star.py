"""Silver layer: the sales star schema built from the all-string bronze table.

Every raw field is cleaned and typed once, in a single projection
(``typed_lines``); dimensions are ``distinct`` over a few of those columns
(partial aggregation before the shuffle, so a hot customer or product costs
nothing extra), and the fact joins the typed lines to both dimensions.

Semantics kept on purpose: distinctness covers the whole cleaned tuple, so one
id spelled two ways yields two dimension rows and multiplies its fact lines;
customer contact history keeps every distinct contact as a current row.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.casts import try_date, try_decimal, try_int
from ledgerloom.functions.text import clean_text
from ledgerloom.operators.joins import broadcast_if_small
from ledgerloom.operators.keys import assign_surrogate_keys, key_runs, keys_of_runs, offset_results
from ledgerloom.schemas import SALES_COLUMNS
from ledgerloom.sources.storage import scratch_table

DEFAULT_AS_OF = dt.datetime(2025, 1, 1)

# Keys of neighbouring fact rows mostly follow one another.  Written as differences, they take next to no space.
FACT_ENCODING = {"parquet.writer.version": "PARQUET_2_0"} | {
    f"parquet.enable.dictionary#{key}": "false" for key in ("sales_key", "customer_key", "product_key")
}

PRODUCT_COLUMNS = ("product_id", "product_name", "brand")
CUSTOMER_COLUMNS = ("customer_id", "customer_name", "gender", "birthday")
CONTACT_COLUMNS = ("customer_id", "email", "phone", "country_name", "region")
FACT_COLUMNS = (
    "order_line_id", "order_id", "customer_key", "product_key", "quantity",
    "unit_price", "line_amount", "order_date", "delivery_date",
)


def typed_lines(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean and type every bronze field once; names follow the silver tables.  Columns in ``keep`` stay as they are."""
    c = {name: F.col(name) for name in SALES_COLUMNS}
    # Types are told from cleaned text in several tests each, so it is made first, in a step of its own.
    return raw.select(*keep, *[clean_text(name).alias(name) for name in SALES_COLUMNS]).select(
        *keep,
        try_int(c["OrderLineID"], cleaned=True).alias("order_line_id"),
        try_int(c["OrderID"], cleaned=True).alias("order_id"),
        try_int(c["CustomerID"], cleaned=True).alias("customer_id"),
        try_int(c["ProductID"], cleaned=True).alias("product_id"),
        c["ProductName"].alias("product_name"),
        c["Brand"].alias("brand"),
        try_int(c["Quantity"], cleaned=True).alias("quantity"),
        try_decimal(c["UnitPrice"], cleaned=True).alias("unit_price"),
        try_decimal(c["LineAmount"], cleaned=True).alias("line_amount"),
        try_date(c["OrderDate"], cleaned=True).alias("order_date"),
        try_date(c["DeliveryDate"], cleaned=True).alias("delivery_date"),
        c["CustomerName"].alias("customer_name"),
        c["Gender"].alias("gender"),
        try_date(c["DateOfBirth"], cleaned=True).alias("birthday"),
        F.lower(c["Email"]).alias("email"),
        c["Phone"].alias("phone"),
        F.upper(c["CountryCode"]).alias("country_code"),
    )


def product_tuples(lines: DataFrame) -> DataFrame:
    """Distinct (product_id, product_name, brand) with a valid id; no keys."""
    return lines.filter(F.col("product_id").isNotNull()).select(*PRODUCT_COLUMNS).distinct()


def customer_tuples(lines: DataFrame) -> DataFrame:
    """Distinct (customer_id, customer_name, gender, birthday) with a valid id; raw age unused."""
    return lines.filter(F.col("customer_id").isNotNull()).select(*CUSTOMER_COLUMNS).distinct()


class Spellings(NamedTuple):
    """What lines say about products, customers and contacts: distinct rows of each, as tables."""

    products: DataFrame
    customers: DataFrame
    contacts: DataFrame  # with country_code, before the lookup


def distinct_spellings(lines: DataFrame) -> Spellings:
    """Find the rows of all three lookups in one pass over the lines, and write them once."""
    kinds = {"products": PRODUCT_COLUMNS, "customers": CUSTOMER_COLUMNS, "contacts": ("customer_id", "email", "phone", "country_code")}
    every = list(dict.fromkeys(c for columns in kinds.values() for c in columns))

    def row(kind: str, columns: tuple[str, ...]):
        values = [F.when(F.lit(c in columns), F.col(c)).alias(c) for c in every]
        return F.when(F.col(columns[0]).isNotNull(), F.struct(F.lit(kind).alias("kind"), *values))

    stacked = lines.select(F.explode(F.array_compact(F.array(*[row(k, c) for k, c in kinds.items()]))).alias("r")).select("r.*")
    found = scratch_table(stacked.distinct(), "spellings")
    return Spellings(**{k: found.filter(F.col("kind") == k).select(*columns) for k, columns in kinds.items()})


def lookup_join(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join lines to the country lookup on upper-cased code; unknown codes give NULL.

    The lookup is one service response (a few hundred rows), so it is broadcast
    after a row-count check; two lookup rows with one code give two matches.
    """
    codes = lookup.select(
        F.upper("cca2").alias("__code"),
        clean_text("country").alias("country_name"),
        clean_text("region").alias("region"),
    )
    return lines.join(
        broadcast_if_small(codes), lines["country_code"] == codes["__code"], "left"
    ).drop("__code")


def contact_tuples(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct (customer_id, email, phone, country_name, region) with a valid customer id."""
    valid = lines.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "email", "phone", "country_code"
    )
    return lookup_join(valid, lookup).select(*CONTACT_COLUMNS).distinct()


def dim_products(lines: DataFrame) -> DataFrame:
    """Product dimension: product_key, product_id, product_name, brand."""
    return assign_surrogate_keys(product_tuples(lines), "product_key", together="product_id")


def dim_customers(lines: DataFrame) -> DataFrame:
    """Customer dimension: customer_key, customer_id, customer_name, gender, birthday."""
    return assign_surrogate_keys(customer_tuples(lines), "customer_key", together="customer_id")


def stamp_current(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Open every row as a current version valid from ``as_of``."""
    return df.select(
        "*",
        F.lit(as_of).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def dim_customer_history(lines: DataFrame, lookup: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customer contact history after the initial load: every distinct contact, current from ``as_of``."""
    keyed = assign_surrogate_keys(contact_tuples(lines, lookup), "customer_history_key")
    return stamp_current(keyed, as_of)


def fact_sales(lines: DataFrame, customers: DataFrame, products: DataFrame, start: int = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """Sales fact: each line once per matching customer row and product row, with sales_key from ``start`` + 1.

    No deduplication: repeated lines stay.  A bad measure or date is NULL and
    the line stays; a line without a matching customer or product is dropped.
    Columns of the lines named in ``keep`` follow the key.

    Only lines are joined, shuffled and numbered, each with the keys that it
    meets.  They become fact rows last, in the tasks that use these, so what is
    written on the way grows with the lines, however many rows they make.
    """
    found = lines.filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()).select(
        *keep, "order_line_id", "order_id", "customer_id", "product_id", "quantity",
        "unit_price", "line_amount", "order_date", "delivery_date",
    )
    # A shuffle right after parsing keeps the long parsing code apart from the join's, small enough to be compiled.
    found = found.hint("merge").join(key_runs(customers, "customer_id", "customer_key"), "customer_id")
    # Both key lists grow with the sales, so neither is copied to every task, however small its files are.
    found = found.hint("merge").join(key_runs(products, "product_id", "product_key"), "product_id").drop("customer_id", "product_id")
    numbered = offset_results(found.withColumn("n", F.col("customer_key_n") * F.col("product_key_n")), "n")
    # Both lists are made once per line, before either is laid out in rows.  None is empty; the outer form keeps
    # Spark from testing that first, for which it would make all lists once more before the lines are dealt out.
    keyed = numbered.withColumns({f"{k}s": keys_of_runs(f"{k}_runs") for k in ("customer_key", "product_key")})
    rows = keyed.select("*", F.posexplode_outer("customer_keys").alias("customer_place", "customer_key"))
    rows = rows.select("*", F.posexplode_outer("product_keys").alias("product_place", "product_key"))
    place = F.col("customer_place") * F.col("product_key_n") + F.col("product_place")
    return rows.select((F.lit(start) + F.col("offset") + place + 1).cast("bigint").alias("sales_key"), *keep, *FACT_COLUMNS)


def sales_line_quarantine(raw: DataFrame) -> DataFrame:
    """One row per bronze line and reason the silver load cannot use it fully.

    Reasons: bad_customer_id, bad_product_id, bad_order_line_id, bad_order_id,
    bad_quantity, bad_unit_price, bad_line_amount, bad_order_date,
    bad_delivery_date; raw_value is the raw text of the failing field.
    """
    checks = [
        ("bad_customer_id", "CustomerID", try_int),
        ("bad_product_id", "ProductID", try_int),
        ("bad_order_line_id", "OrderLineID", try_int),
        ("bad_order_id", "OrderID", try_int),
        ("bad_quantity", "Quantity", try_int),
        ("bad_unit_price", "UnitPrice", try_decimal),
        ("bad_line_amount", "LineAmount", try_decimal),
        ("bad_order_date", "OrderDate", try_date),
        ("bad_delivery_date", "DeliveryDate", try_date),
    ]
    failures = F.array(*[
        F.when(parse(F.col(field)).isNull(),
               F.struct(F.lit(reason).alias("reason"), F.col(field).alias("raw_value")))
        for reason, field, parse in checks
    ])
    return (
        raw.select("OrderLineID", "CustomerID", F.explode(F.filter(failures, lambda x: x.isNotNull())).alias("f"))
        .select("OrderLineID", "CustomerID", "f.reason", "f.raw_value")
    )
