"""What the fact, its checks and its reports shuffle and hold, on a few made-up sales lines."""

from __future__ import annotations

import os
import re
import tempfile
from collections import Counter
from functools import partial
from itertools import pairwise

from pyspark.sql import functions as F
from ledgerloom.operators.keys import assign_surrogate_keys, key_runs, keys_of_runs, offset_results
from ledgerloom.operators.partitioning import deal_by_key, deal_by_rows
from ledgerloom.plans import gold, reports, star
from ledgerloom.schemas import SALES_COLUMNS


def made_up_lines(spark):
    """100 lines of customer 7, who has 50 names, for product 1, which has two."""
    fields = {c: "cast(null as string)" for c in SALES_COLUMNS} | {
        "OrderLineID": "string(id)", "OrderID": "string(id div 2)", "CustomerID": "'7'", "CustomerName": "concat('name ', id % 50)",
        "ProductID": "'1'", "ProductName": "if(id % 3 = 0, 'tv', 'TV')", "LineAmount": "'1.50'", "Email": "concat(id % 4, '@made.up')",
    }
    return spark.range(100).selectExpr(*[f"{value} as {name}" for name, value in fields.items()])


def test_only_lines_are_shuffled_for_the_fact(spark):
    lines = star.typed_lines(made_up_lines(spark))
    fact = star.fact_sales(lines, star.dim_customers(lines), star.dim_products(lines))
    steps = re.findall(r"(Generate|Exchange|Join)", fact._jdf.queryExecution().executedPlan().toString())
    assert steps[:2] == ["Generate", "Generate"]  # the last steps: nothing is joined or shuffled after them
    rows = fact.collect()
    assert sorted(r.sales_key for r in rows) == list(range(1, 10_001))
    assert len({(r.order_line_id, r.customer_key, r.product_key) for r in rows}) == 10_000


def test_key_lists_are_not_copied_to_every_task(spark, monkeypatch):
    raw = made_up_lines(spark).withColumns({"CustomerID": F.col("OrderID"), "ProductID": F.col("OrderLineID")})
    lines, plans, number = star.typed_lines(raw), [], star.offset_results
    monkeypatch.setattr(star, "offset_results", lambda df, n: plans.append(df._jdf.queryExecution().executedPlan().toString()) or number(df, n))
    star.fact_sales(lines, star.dim_customers(lines), star.dim_products(lines))
    joins = re.findall(r"(\w+Join) \[(?:customer|product)_id", plans[0])
    assert joins == ["SortMergeJoin"] * 2


def test_lists_of_keys_are_made_once_per_line(spark):
    lines = star.typed_lines(made_up_lines(spark))
    dated = gold.with_delivery(lines)
    customers, products = star.dim_customers(lines), star.dim_products(lines)
    view = gold.gold_sales_performance(star.fact_sales(dated, customers, products, keep=gold.DELIVERY_COLUMNS))
    plan = view._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sequence(") == 2 and plan.count("Delayed") == 0  # one list for each key; delivery is known by then
    plain = gold.gold_sales_performance(star.fact_sales(lines, customers, products))
    assert view.columns == plain.columns and view.count() == 10_000
    assert view.exceptAll(plain).count() == plain.exceptAll(view).count() == 0


def test_keys_of_an_id_follow_one_another(spark):
    rows = spark.range(300).selectExpr("id % 7 as owner", "id as what").repartition(5)
    keyed = assign_surrogate_keys(rows, "k", start=10, together="owner")
    found = key_runs(keyed, "owner", "k").select("owner", F.size("k_runs").alias("runs"), "k_n", keys_of_runs("k_runs").alias("keys")).collect()
    assert [r.runs for r in found] == [1] * 7 and sorted(k for r in found for k in r["keys"]) == list(range(11, 311))
    apart = spark.createDataFrame([(1, 5), (1, 6), (1, 9), (2, 7)], "owner int, k bigint")  # as after a second load
    assert {r.owner: sorted(r["keys"]) for r in key_runs(apart, "owner", "k").select("owner", keys_of_runs("k_runs").alias("keys")).collect()} == {1: [5, 6, 9], 2: [7]}


def test_neighbours_get_their_offsets_in_one_task(spark):
    rows = spark.range(0, 1000, 1, 4).selectExpr("id", "if(id % 10 = 0, null, id % 3) as n")
    found = offset_results(rows, "n").withColumn("task", F.spark_partition_id()).orderBy("id").collect()
    ahead = 0
    for r in found:
        assert r.offset == ahead
        ahead += r.n or 0
    assert len(found) == 1000 and sum(a.task != b.task for a, b in pairwise(found)) < 20
    assert offset_results(rows.limit(0), "n").count() == 0


def test_tasks_are_sized_by_rows(spark):
    dealt = deal_by_rows(spark.range(50_000), "id", rows_per_task=500)
    assert dealt.rdd.getNumPartitions() >= 100 and dealt.count() == 50_000


def test_rows_of_a_key_meet_in_one_task_unless_they_fill_it(spark):
    rows = spark.range(3000).selectExpr("case when id < 1000 then -1 when id < 2000 then null else id div 4 end as k", "id")
    dealt = deal_by_key(rows, "k", "id", rows_per_task=1000).withColumn("task", F.spark_partition_id())
    found = dealt.groupBy("k").agg(F.count("*").alias("n"), F.count_distinct("task").alias("tasks"), F.count_distinct("part").alias("parts")).collect()
    assert Counter((r.n, r.parts) for r in found) == Counter({(4, 0): 250, (1000, 10): 2})
    assert all(r.tasks == 1 if r.n == 4 else r.tasks > 4 for r in found)
    assert deal_by_key(rows.limit(0), "k", "id").count() == 0


def test_orders_are_counted_where_their_lines_are(spark, monkeypatch):
    # Made-up lines: order 0 has half of them and many customers, others have no order, customers have two genders.
    raw = made_up_lines(spark).withColumns({
        "OrderID": F.expr("case when OrderLineID % 2 = 0 then '0' when OrderLineID % 5 = 0 then null else string(OrderLineID div 6) end"),
        "CustomerID": F.expr("string(OrderLineID % 9)"), "ProductID": F.expr("string(OrderLineID % 4)"),
        "Gender": F.expr("if(OrderLineID % 7 < 3, 'f', null)"), "Brand": F.expr("if(OrderLineID % 4 = 1, 'Apple', 'other')"),
        "LineAmount": F.expr("if(OrderLineID % 11 = 0, 'bad', '1.50')"),
    })
    lines, lookup = star.typed_lines(raw.unionAll(raw.limit(20))), spark.createDataFrame([], "country string, cca2 string, region string")
    segment = ["age_group", "gender", "brand_tier"]
    master = gold.master_sales_from_lines(lines, star.distinct_spellings(lines), lookup)
    wanted = master.groupBy(*segment).agg(F.count("*"), F.count_distinct("order_id"), F.sum("line_amount").cast(reports.MONEY))
    wanted = Counter(map(tuple, wanted.collect()))
    for rows in (30, 100_000):
        monkeypatch.setattr(reports, "deal_by_key", partial(deal_by_key, rows_per_task=rows))
        found = reports.sales_by_segment(reports.sales_from_lines(lines, lookup))
        assert Counter(tuple(r)[:-1] for r in found.collect()) == wanted
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\([^()]*gender#\d+, brand_tier#\d+, order_id#", plan)
