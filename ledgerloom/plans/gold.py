"""Gold layer: reporting views over the silver tables and the master sales report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.segments import (
    age_group,
    age_in_years,
    brand_tier,
    days_to_deliver,
    delivery_status,
)
from ledgerloom.operators.joins import fan_out_join
from ledgerloom.operators.partitioning import spread_rows
from ledgerloom.plans.star import Spellings, contact_tuples

DEFAULT_REPORT_DATE = dt.date(2025, 1, 1)

MASTER_COLUMNS = (
    "order_id", "order_date", "delivery_date", "days_to_deliver", "delivery_status",
    "quantity", "unit_price", "line_amount", "customer_name", "gender", "age_group",
    "country_name", "region", "email", "product_name", "brand", "brand_tier",
)

DELIVERY_COLUMNS = ("days_to_deliver", "delivery_status")


def gold_products(products: DataFrame) -> DataFrame:
    """Product dimension plus brand_tier."""
    return products.select("*", brand_tier("brand").alias("brand_tier"))


def gold_customers(customers: DataFrame, as_of: dt.date = DEFAULT_REPORT_DATE) -> DataFrame:
    """Customer dimension plus age (calendar-year boundaries) and age_group."""
    with_age = customers.select("*", age_in_years("birthday", as_of).alias("age"))
    return with_age.select("*", age_group("age").alias("age_group"))


def gold_customer_contact_current(history: DataFrame) -> DataFrame:
    """Current contact and location per customer, without history columns."""
    return history.filter(F.col("is_current")).select(
        "customer_id", "email", "phone", "country_name", "region"
    )


def with_delivery(lines: DataFrame) -> DataFrame:
    """Lines or fact rows plus signed lead time and delivery status."""
    days = days_to_deliver("order_date", "delivery_date")
    return lines.select("*", days.alias("days_to_deliver"), delivery_status(days).alias("delivery_status"))


def gold_sales_performance(fact: DataFrame) -> DataFrame:
    """Fact rows with lead time and delivery status, added unless they are there; without sales_key and order_line_id."""
    if not set(DELIVERY_COLUMNS) <= set(fact.columns):
        fact = with_delivery(fact)
    return fact.select(
        "order_id", "customer_key", "product_key", "quantity", "unit_price", "line_amount",
        "order_date", "delivery_date", *DELIVERY_COLUMNS,
    )


def master_sales(
    performance: DataFrame, customers: DataFrame, contacts: DataFrame, products: DataFrame,
    customer_key: str = "customer_key", product_key: str = "product_key",
) -> DataFrame:
    """The master report as a composition of the four gold views.

    Each line meets its customer and product rows, which are always there, and
    each current contact of the customer; a customer without any gives one row of
    NULLs.  Customers are paired with their contacts first, a table that grows
    with customers, not lines.  While the lookups are small, lines are expanded
    where they are, without a shuffle; beyond that they are dealt out by
    customer, and a busy customer's lines go to as many tasks as their report
    rows need.
    """
    people = customers.join(contacts.select("customer_id", "country_name", "region", "email"), "customer_id", "left").select(
        customer_key, "customer_name", "gender", "age_group", "country_name", "region", "email"
    )
    goods = products.select(product_key, "product_name", "brand", "brand_tier")
    return fan_out_join(fan_out_join(spread_rows(performance), goods, product_key), people, customer_key).select(*MASTER_COLUMNS)


def master_sales_from_lines(lines: DataFrame, spellings: Spellings, lookup: DataFrame, as_of: dt.date = DEFAULT_REPORT_DATE) -> DataFrame:
    """The master report straight from typed lines, without surrogate keys.

    A fact row is a (line, customer row, product row) triple and the report only
    shows the dimensions' attributes, so joining lines on the business ids gives
    the same rows as going through the keyed fact.
    """
    # Per-line columns are computed before the joins, once per line rather than per report row.
    days = days_to_deliver("order_date", "delivery_date")
    facts = lines.filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "order_id", "customer_id", "product_id", "quantity", "unit_price", "line_amount", "order_date", "delivery_date",
        days.alias("days_to_deliver"), delivery_status(days).alias("delivery_status"),
    )
    contacts = contact_tuples(spellings.contacts, lookup)
    return master_sales(facts, gold_customers(spellings.customers, as_of), contacts, gold_products(spellings.products), "customer_id", "product_id")


def gold_views(silver: dict[str, DataFrame], as_of: dt.date = DEFAULT_REPORT_DATE) -> dict[str, DataFrame]:
    """The gold views over one set of silver tables, by name, also defined as views of the session."""
    views = {
        "gold_products": gold_products(silver["dim_products"]),
        "gold_customers": gold_customers(silver["dim_customers"], as_of),
        "gold_customer_contact_current": gold_customer_contact_current(silver["dim_customer_history"]),
        "gold_sales_performance": gold_sales_performance(silver["fact_sales"]),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def master_view(views: dict[str, DataFrame]) -> DataFrame:
    """The master report over the gold views."""
    return master_sales(*[views[n] for n in ("gold_sales_performance", "gold_customers", "gold_customer_contact_current", "gold_products")])
