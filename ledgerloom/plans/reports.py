"""Reports over the master sales report and the sales fact, aggregated before the fan-out.

A master-report row is (line, customer spelling, product spelling, current
contact).  One line therefore appears m_c(customer) * m_p(product) times, and a
hot customer with many spellings and contacts multiplies its lines by
thousands.  Reports never build those rows: lines are first aggregated per
(customer_id, product_id, line-level grouping keys) with partial aggregation,
and only those small aggregates meet per-customer and per-product
multiplicity tables (how many master rows each line yields per value of the
report's grouping keys).  Sums and counts scale by the multiplicity, distinct
counts are taken over the aggregated keys, so every result equals the
aggregate over the full report while the shuffled data stays proportional to
distinct keys, not to report rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.segments import days_to_deliver, delivery_status
from ledgerloom.operators.joins import FACT_LOOKUP_ROWS, broadcast_if_small
from ledgerloom.operators.partitioning import deal_by_key, deal_by_rows
from ledgerloom.plans.gold import DEFAULT_REPORT_DATE, gold_customers, gold_products
from ledgerloom.plans.star import contact_tuples, distinct_spellings
from ledgerloom.sources.storage import scratch_table

MONEY = "decimal(28,2)"


@dataclass(frozen=True)
class Sales:
    """What reports read: one row per line or fact row, and the lookups that it meets.

    ``facts`` links to ``customers`` and ``products`` by the named columns, and
    customers to ``contacts`` by customer_id.
    """

    facts: DataFrame
    customers: DataFrame
    products: DataFrame
    contacts: DataFrame
    customer_key: str
    product_key: str


def sales_from_lines(lines: DataFrame, lookup: DataFrame, as_of: dt.date = DEFAULT_REPORT_DATE) -> Sales:
    """Sales straight from typed lines; they are read once for the lookups and once by each report."""
    days, spellings = days_to_deliver("order_date", "delivery_date"), distinct_spellings(lines)
    facts = lines.filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "customer_id", "product_id", "order_id", "order_date", "quantity", "line_amount",
        days.alias("days_to_deliver"), delivery_status(days).alias("delivery_status"),
    )
    contacts = scratch_table(contact_tuples(spellings.contacts, lookup), "contacts")
    return Sales(facts, gold_customers(spellings.customers, as_of), gold_products(spellings.products), contacts, "customer_id", "product_id")


def sales_from_views(views: dict[str, DataFrame]) -> Sales:
    """Sales through the gold views over committed silver tables (see ``gold.gold_views``)."""
    tables = [views[n] for n in ("gold_sales_performance", "gold_customers", "gold_products", "gold_customer_contact_current")]
    return Sales(*tables, "customer_key", "product_key")


def customer_weights(sales: Sales, attrs: list[str], contacts: bool) -> DataFrame:
    """(customer key, *attrs, w_c): rows each fact of the customer yields per attribute value.

    With ``contacts`` the weight counts (customer row, contact) pairs, a customer
    without contacts counting once with NULL contact columns; without it,
    customer rows only (the fact's own fan-out).
    """
    located = [a for a in attrs if contacts and a in sales.contacts.columns]
    personal = [a for a in attrs if a not in located]
    ids = list(dict.fromkeys((sales.customer_key, "customer_id")))
    people = sales.customers.groupBy(*ids, *personal).agg(F.count("*").alias("w_c"))
    if contacts:
        # Customer rows and contacts are counted apart and multiplied, so their pairs are never built.
        places = sales.contacts.groupBy("customer_id", *located).agg(F.count("*").alias("w_k"))
        people = people.join(places, "customer_id", "left").withColumn("w_c", F.col("w_c") * F.coalesce("w_k", F.lit(1)))
    return people.select(sales.customer_key, *attrs, "w_c")


def weighted(sales: Sales, line_keys: list[str], cust_attrs: list[str], prod_attrs: list[str],
             measures: dict[str, Column], where: Column | None = None, contacts: bool = True) -> DataFrame:
    """Aggregate facts per (customer, product, *line_keys), then attach weights.

    Returns one row per (aggregate, customer attribute value, product attribute
    value) with the ``measures`` and ``w`` = the number of report rows each
    aggregated fact stands for.  ``where`` filters facts, never the dimensions,
    which are always built from all lines.  Lines that are dealt out in parts
    already (``part`` in ``line_keys``) stay single, with measures of each line.
    """
    facts = sales.facts.withColumn("month", F.trunc("order_date", "month"))
    if where is not None:
        facts = facts.filter(where)
    totals = [expr.alias(name) for name, expr in measures.items()]
    if sales.product_key == "product_key":
        return _weighted_fact_rows(sales, facts, line_keys, cust_attrs, prod_attrs, totals, contacts)
    keys = (sales.customer_key, sales.product_key, *line_keys)
    if "part" in line_keys:
        cube = facts.select(*keys, *totals)
    else:
        if "order_id" in line_keys:  # nearly as many groups as lines
            facts = deal_by_rows(facts, *keys)
        cube = facts.groupBy(*keys).agg(*totals)
    cw = broadcast_if_small(customer_weights(sales, cust_attrs, contacts))
    pw = broadcast_if_small(sales.products.groupBy(sales.product_key, *prod_attrs).agg(F.count("*").alias("w_p")))
    return (
        cube.join(cw, sales.customer_key).join(pw, sales.product_key)
        .withColumn("w", F.col("w_c") * F.col("w_p"))
    )


def _weighted_fact_rows(sales: Sales, facts: DataFrame, line_keys: list[str], cust_attrs: list[str], prod_attrs: list[str],
                        totals: list[Column], contacts: bool) -> DataFrame:
    """``weighted`` for rows of the keyed fact, where each row has one customer row and one product row.

    There are nearly as many pairs of keys as fact rows, so fact rows are never
    grouped by both.  What a key says about its row is looked up first, and
    rows are grouped by that; places, of which a customer may have many, are
    attached to totals per customer row.
    """
    if prod_attrs:
        products = sales.products.select("product_key", *prod_attrs)
        facts = facts.join(broadcast_if_small(products, FACT_LOOKUP_ROWS), "product_key")
    weights = broadcast_if_small(customer_weights(sales, cust_attrs, contacts), FACT_LOOKUP_ROWS)
    if contacts and set(cust_attrs) & set(sales.contacts.columns):
        cube = facts.groupBy("customer_key", *line_keys, *prod_attrs).agg(*totals)
        return cube.join(weights, "customer_key").withColumnRenamed("w_c", "w")
    facts = facts.join(weights, "customer_key").withColumnRenamed("w_c", "w")
    return facts.groupBy(*line_keys, *cust_attrs, *prod_attrs, "w").agg(*totals)


def master_rows(sales: Sales) -> int:
    """How many rows the master report has, without making them."""
    return weighted(sales, [], [], [], {"n": F.count("*")}).agg(_scaled_sum("n")).first()[0] or 0


def _scaled_sum(col: str, cast: str | None = None) -> Column:
    s = F.sum(F.col(col) * F.col("w"))
    return s.cast(cast) if cast else s


def revenue_by_country_month(sales: Sales) -> DataFrame:
    """Monthly lines, units and revenue per current customer country and region."""
    rows = weighted(sales, ["month"], ["country_name", "region"], [], {
        "n": F.count("*"), "units": F.sum("quantity"), "revenue": F.sum("line_amount"),
    })
    return rows.groupBy("country_name", "region", "month").agg(
        _scaled_sum("n").alias("n_lines"),
        _scaled_sum("units", "bigint").alias("units"),
        _scaled_sum("revenue", MONEY).alias("revenue"),
    )


def sales_by_segment(sales: Sales) -> DataFrame:
    """Lines, distinct orders, revenue and revenue share per age group, gender and brand tier."""
    segment = ["age_group", "gender", "brand_tier"]
    if sales.product_key == "product_key":  # too many rows to be dealt out before they are grouped
        facts, n, revenue = sales.facts.withColumn("part", F.lit(None).cast("bigint")), F.count("*"), F.sum("line_amount")
    else:  # an order is in many segments; where its lines are in one task, it is counted for each there
        facts, n, revenue = deal_by_key(sales.facts, "order_id", "customer_id", "product_id"), F.lit(1), F.col("line_amount")
    rows = weighted(replace(sales, facts=facts), ["order_id", "part"], segment[:2], segment[2:], {"n": n, "revenue": revenue})
    orders = rows.groupBy("order_id", "part", *segment).agg(_scaled_sum("n").alias("n"), _scaled_sum("revenue").alias("revenue"))
    whole = F.col("part").isNull()
    seg = orders.groupBy(*segment).agg(
        F.sum("n").alias("n_lines"),
        (F.count(F.when(whole, F.col("order_id"))) + F.countDistinct(F.when(~whole, F.col("order_id")))).alias("n_orders"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
    )
    total = F.sum("revenue").over(Window.partitionBy(F.lit(1)))
    return seg.select("*", (F.col("revenue").cast("double") / total.cast("double")).alias("share"))


def delivery_performance_by_region(sales: Sales) -> DataFrame:
    """Per region: lines by delivery band, lines without lead time, average lead time, share fast."""
    rows = weighted(sales, ["delivery_status"], ["region"], [], {
        "n": F.count("*"), "n_unknown": F.count_if(F.col("days_to_deliver").isNull()),
        "days_sum": F.sum("days_to_deliver"), "days_n": F.count("days_to_deliver"),
    })

    def band(name: str) -> Column:
        return F.sum(F.when(F.col("delivery_status") == name, F.col("n") * F.col("w")).otherwise(0))

    g = rows.groupBy("region").agg(
        _scaled_sum("n").alias("n_lines"),
        band("Fast").alias("n_fast"), band("Standard").alias("n_standard"), band("Delayed").alias("n_delayed"),
        _scaled_sum("n_unknown").alias("n_unknown"),
        _scaled_sum("days_sum").alias("__days"), _scaled_sum("days_n").alias("__days_n"),
    )
    return g.select(
        "region", "n_lines", "n_fast", "n_standard", "n_delayed", "n_unknown",
        (F.col("__days").cast("double") / F.col("__days_n")).alias("avg_days"),
        (F.lit(100.0) * F.col("n_fast") / F.col("n_lines")).alias("pct_fast"),
    )


def delivery_days_quantiles(sales: Sales, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Per region: rows with a lead time and the nearest-rank quantiles of lead time.

    Lead times are integers, so the weighted histogram (region, days) is small;
    a running count over it gives the exact nearest-rank value, which is a
    member of the group and meets any rank tolerance.
    """
    rows = weighted(sales, ["days_to_deliver"], ["region"], [], {"n": F.count("*")},
                    where=F.col("days_to_deliver").isNotNull())
    hist = (
        rows.filter(F.col("days_to_deliver").isNotNull())
        .groupBy("region", "days_to_deliver").agg(_scaled_sum("n").alias("k"))
    )
    w = Window.partitionBy("region").orderBy("days_to_deliver")
    cum = hist.select(
        "*", F.sum("k").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("k").over(Window.partitionBy("region")).alias("n"),
    )
    picks = [
        F.min(F.when(F.col("cum") >= F.ceil(F.lit(q) * F.col("n")), F.col("days_to_deliver"))).cast("int").alias(
            f"p{int(round(q * 100))}")
        for q in qs
    ]
    return cum.groupBy("region").agg(F.first("n").alias("n"), *picks)


def master_country_totals(sales: Sales) -> DataFrame:
    """Per current country: master-report rows and revenue."""
    rows = weighted(sales, [], ["country_name"], [], {"n": F.count("*"), "revenue": F.sum("line_amount")})
    return rows.groupBy("country_name").agg(
        _scaled_sum("n").alias("n_lines"), _scaled_sum("revenue", MONEY).alias("revenue")
    )


def buying_customers_by_country(sales: Sales, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per current country (HyperLogLog++ sketches).

    Each customer meets each of its countries once, whatever the number of its
    lines and contacts; then each task builds one sketch per country.
    """
    buyers = sales.facts.select("customer_id").distinct()
    located = buyers.join(sales.contacts.select("customer_id", "country_name").distinct(), "customer_id", "left")
    return located.groupBy("country_name").agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("est_customers")
    )


def heavy_products(sales: Sales, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all fact rows, with their fact-row counts.

    Counts come from lines aggregated per (product, customer) and scaled by the
    spelling fan-out, so they are exact; the threshold is applied to the total.
    """
    rows = weighted(sales, [], [], [], {"n": F.count("*")}, contacts=False)
    per_product = scratch_table(rows.groupBy("product_id").agg(_scaled_sum("n").alias("est_lines")), "product-lines")
    total = per_product.agg(F.sum("est_lines").alias("__N"))  # one row
    return per_product.join(F.broadcast(total), F.col("est_lines") >= F.lit(share) * F.col("__N")).drop("__N")


def customer_revenue_summary(sales: Sales) -> DataFrame:
    """Per customer id over the fact: distinct orders, fact rows, revenue, first and last order date."""
    rows = weighted(sales, ["order_id"], [], [], {
        "n": F.count("*"), "revenue": F.sum("line_amount"),
        "first_order": F.min("order_date"), "last_order": F.max("order_date"),
    }, contacts=False)
    return rows.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("n_orders"),
        _scaled_sum("n").alias("n_lines"),
        _scaled_sum("revenue", MONEY).alias("revenue"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
    )


def top_products_by_revenue(sales: Sales, k: int = 20) -> DataFrame:
    """Top ``k`` product spellings by revenue within each brand tier (fact rows, no contact fan-out)."""
    rows = weighted(sales, [], [], ["product_name", "brand", "brand_tier"], {
        "revenue": F.sum("line_amount"), "units": F.sum("quantity"),
    }, contacts=False)
    g = rows.groupBy("brand_tier", "product_id", "product_name", "brand").agg(
        _scaled_sum("revenue", MONEY).alias("revenue"), _scaled_sum("units", "bigint").alias("units")
    )
    w = Window.partitionBy("brand_tier").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("product_id").asc_nulls_first(),
        F.col("product_name").asc_nulls_first(), F.col("brand").asc_nulls_first(),
    )
    return g.withColumn("rank_no", F.row_number().over(w)).filter(F.col("rank_no") <= k).select(
        "brand_tier", "rank_no", "product_id", "product_name", "brand", "revenue", "units"
    )


def monthly_revenue_running_total(sales: Sales) -> DataFrame:
    """Monthly revenue per brand tier with a running total and the change against the previous month."""
    rows = weighted(sales, ["month"], [], ["brand_tier"], {
        "revenue": F.sum(F.coalesce(F.col("line_amount"), F.lit(0).cast("decimal(18,2)")))
    }, where=F.col("order_date").isNotNull(), contacts=False)
    g = rows.groupBy("brand_tier", "month").agg(_scaled_sum("revenue", MONEY).alias("revenue"))
    w = Window.partitionBy("brand_tier").orderBy("month")
    prev = F.lag("revenue").over(w)
    return g.select(
        "brand_tier", "month", "revenue",
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(38,2)").alias("running_revenue"),
        prev.alias("prev_revenue"),
    ).select(
        "*",
        F.when(F.col("prev_revenue") != 0,
               F.lit(100.0) * (F.col("revenue") - F.col("prev_revenue")).cast("double")
               / F.col("prev_revenue").cast("double")).alias("change_pct"),
    )


def contact_fanout(sales: Sales) -> DataFrame:
    """Customers with several current contacts: contacts, fact rows, master rows and the extra rows."""
    n_contacts = sales.contacts.groupBy("customer_id").agg(F.count("*").alias("n_contacts")).filter(F.col("n_contacts") >= 2)
    rows = weighted(sales, [], [], [], {"n": F.count("*")}, contacts=False)
    facts = rows.groupBy("customer_id").agg(_scaled_sum("n").alias("n_fact_rows"))
    j = n_contacts.join(facts, "customer_id", "left").fillna(0, subset=["n_fact_rows"])
    return j.select(
        "customer_id", "n_contacts", "n_fact_rows",
        (F.col("n_fact_rows") * F.col("n_contacts")).alias("n_master_rows"),
        (F.col("n_fact_rows") * (F.col("n_contacts") - 1)).alias("extra_rows"),
    )
