"""Reports for buyers, marketing and finance: baskets, cohorts, markets, restated months and the revenue bridge.

Lines are aggregated before they are joined to anything, so what is shuffled
grows with customers, products and months rather than with lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import broadcast_if_small, fan_out_join
from ledgerloom.plans.reports import MONEY, Sales, weighted
from ledgerloom.sources.storage import scratch_table


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products held by one order: product_a < product_b, n_orders, n_a, n_b and lift.

    ``lift`` is how many times more orders hold both than chance would give.  An
    order counts a product once.  Very large orders are split over tasks by the
    pairs that they make.
    """
    held = lines.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    held = scratch_table(held, "baskets")
    other = held.withColumnRenamed("product_id", "product_b")
    pairs = fan_out_join(held.withColumnRenamed("product_id", "product_a"), other, "order_id").filter("product_a < product_b")
    both = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("n_orders"))
    alone = broadcast_if_small(scratch_table(held.groupBy("product_id").agg(F.count("*").alias("n")), "products"))
    orders = held.agg(F.count_distinct("order_id").alias("n"))  # one row
    for side in ("a", "b"):
        both = both.join(alone.withColumnsRenamed({"product_id": f"product_{side}", "n": f"n_{side}"}), f"product_{side}")
    lift = F.col("n_orders").cast("double") * F.col("n") / (F.col("n_a").cast("double") * F.col("n_b"))
    return both.crossJoin(F.broadcast(orders)).select("product_a", "product_b", "n_orders", "n_a", "n_b", lift.alias("lift"))


def customer_cohort_retention(purchases: DataFrame) -> DataFrame:
    """How many customers of each first month buy again, by months since then.

    ``purchases`` has customer_id and order_date; rows with a null are left out.
    Each customer is reduced to the set of months with a purchase, which also
    gives the cohort, so the purchases are read once.
    """
    bought = purchases.dropna(subset=["customer_id", "order_date"])
    months = bought.groupBy("customer_id").agg(F.collect_set(F.trunc("order_date", "month")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = active.groupBy("cohort_month", since).agg(F.count("*").alias("n_active"))
    # Every customer is active in the first month.
    size = F.max("n_active").over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since", size.alias("cohort_size"), "n_active", (F.col("n_active") / size).alias("retention"))


def _country_name(name: Column) -> Column:
    """A country's name as both sources write it: upper case, without a closing mention of its being a republic."""
    bare = F.regexp_replace(F.upper(F.trim(name)), r"(, REPUBLIC OF| REPUBLIC)\z", "")
    return F.when(bare != "", bare)


def market_gap_by_country(lines: DataFrame, lookup: DataFrame, history: DataFrame, source: str = "IMF", year: int = 2025) -> DataFrame:
    """Each country's revenue beside what it would be if revenue followed GDP: revenue, nominal_gdp, expected_revenue, gap.

    Countries without sales are there with a revenue of 0, and sales without a
    known country are one row without a name.  Revenue of countries with a GDP
    is shared out anew by GDP, so the gaps sum to 0.
    """
    codes = lookup.groupBy(F.upper("cca2").alias("country_code")).agg(F.min(_country_name(F.col("country"))).alias("country"))
    totals = lines.groupBy("country_code").agg(F.sum("line_amount").alias("revenue"))
    sold = totals.join(broadcast_if_small(codes), "country_code", "left").groupBy("country").agg(F.sum("revenue").alias("revenue"))
    current = history.withColumn("country", _country_name(F.col("Country"))).filter(
        (F.col("IsCurrent")) & (F.col("Source") == source) & (F.col("Data_Year") == year) & (F.col("country") != "WORLD")
        & (F.col("GDP_Value") > 0) & (F.col("GDP_Value") < float("inf"))
    )
    gdp = current.groupBy("country").agg(F.max_by("GDP_Value", F.struct("ValidFrom", "RecordID")).alias("nominal_gdp"))
    both = sold.join(gdp, "country", "full").withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(MONEY))
    everything = Window.partitionBy()  # one row per country
    known = F.sum(F.when(F.col("nominal_gdp").isNotNull(), F.col("revenue"))).over(everything).cast("double")
    expected = known * F.col("nominal_gdp") / F.sum("nominal_gdp").over(everything)
    return both.withColumn("expected_revenue", expected).withColumn("gap", F.col("expected_revenue") - F.col("revenue").cast("double"))


def monthly_revenue_restatements(lines: DataFrame) -> DataFrame:
    """Revenue of each order month as it was known after each month of landings.

    ``lines`` has landed_at, order_date and line_amount.  There are two time
    axes: when an order was placed, and when its line arrived.
    """
    dated = lines.filter(F.col("order_date").isNotNull())
    months = [F.trunc("order_date", "month").alias("order_month"), F.trunc(F.to_date("landed_at"), "month").alias("landed_month")]
    amount = F.coalesce(F.sum("line_amount"), F.lit(0)).cast(MONEY).alias("revenue")
    parts = dated.groupBy(*months).agg(F.count("*").alias("n_lines"), amount)
    month = Window.partitionBy("order_month")
    so_far = month.orderBy("landed_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known, final = (F.sum("revenue").over(w).cast("decimal(38,2)") for w in (so_far, month))
    parts = parts.withColumns({"known_revenue": known, "final_revenue": final})
    share = F.col("known_revenue").cast("double") / F.col("final_revenue").cast("double")
    return parts.withColumn("known_share", F.when(F.col("final_revenue") != 0, share))


def revenue_bridge(lines: DataFrame, sales: Sales) -> DataFrame:
    """From raw lines to the master report, month by month: month, step, n_rows and amount.

    Five steps per month: raw_lines, dropped_lines (without a valid customer or
    product, negative), spelling_copies (an id with several dimension rows),
    contact_copies (a customer with several contacts) and master_report, which
    is the sum of the others.  Lines without an order date are a month of their own.
    """
    month = F.trunc("order_date", "month").alias("month")
    amount = F.coalesce("line_amount", F.lit(0).cast("decimal(18,2)"))
    usable = F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    stages = lines.groupBy(month).agg(
        F.count("*").alias("raw_n"), F.sum(amount).alias("raw_amount"),
        F.count_if(usable).alias("kept_n"), F.sum(F.when(usable, amount).otherwise(0)).alias("kept_amount"),
    )
    for stage, contacts in (("fact", False), ("master", True)):
        rows = weighted(sales, ["month"], [], [], {"n": F.count("*"), "amount": F.sum(amount)}, contacts=contacts)
        scaled = [F.sum(F.col(c) * F.col("w")).alias(f"{stage}_{c}") for c in ("n", "amount")]
        found = rows.groupBy(F.col("month").alias("found")).agg(*scaled)
        stages = stages.join(F.broadcast(found), F.col("month").eqNullSafe(F.col("found")), "left").drop("found")  # one row per month

    def step(name: str, after: str | None, before: str | None) -> Column:
        value = {c: F.coalesce(f"{after}_{c}", F.lit(0)) if after else F.lit(0) for c in ("n", "amount")}
        less = {c: F.coalesce(f"{before}_{c}", F.lit(0)) if before else F.lit(0) for c in ("n", "amount")}
        return F.struct(
            F.lit(name).alias("step"), (value["n"] - less["n"]).cast("bigint").alias("n_rows"),
            (value["amount"] - less["amount"]).cast("decimal(38,2)").alias("amount"),
        )

    steps = [
        step("raw_lines", "raw", None), step("dropped_lines", "kept", "raw"), step("spelling_copies", "fact", "kept"),
        step("contact_copies", "master", "fact"), step("master_report", "master", None),
    ]
    return stages.select("month", F.inline(F.array(*steps)))
