"""Jobs for buyers, marketing and finance over raw, landed and reported sales.  Each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import sql_fragments as q
from ledgerloom.plans import insights, reports, star
from ledgerloom.sources import csv_lines
from ledgerloom.sources.countries import country_lookup
from ledgerloom.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.typed_lines(read_table(spark, data_dir, "bronze_sales"))


def _landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.typed_lines(csv_lines.good_lines(read_table(spark, data_dir, "sales_files")), keep=("landed_at",))


def _lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_lookup(read_table(spark, data_dir, "country_payloads"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that orders hold together, with how much more often than chance."""
    return insights.products_bought_together(_lines(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by month of first purchase, and how many of them buy again later."""
    sources = [df.select("customer_id", "order_date") for df in (_lines(spark, data_dir), _landed_lines(spark, data_dir))]
    return insights.customer_cohort_retention(sources[0].union(sources[1]))


def market_gap_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's sales beside its share of GDP, countries without sales included."""
    history = read_table(spark, data_dir, "gdp_history")
    return insights.market_gap_by_country(_lines(spark, data_dir), _lookup(spark, data_dir), history)


def monthly_revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late files restate the revenue of months already reported."""
    return insights.monthly_revenue_restatements(_landed_lines(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """What leads from the revenue of raw lines to that of the master report, month by month."""
    lines = _lines(spark, data_dir)
    return insights.revenue_bridge(lines, reports.sales_from_lines(lines, _lookup(spark, data_dir)))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH lines AS ({q.TYPED_LINES}),
held AS (SELECT DISTINCT order_id, product_id FROM lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
alone AS (SELECT product_id, count(*) AS n FROM held GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, n_orders, a.n AS n_a, b.n AS n_b,
  n_orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN alone a ON a.product_id = product_a JOIN alone b ON b.product_id = product_b"""


def _name(x: str) -> str:
    return f"nullif(regexp_replace(upper(trim({x}, ' ')), '(, REPUBLIC OF| REPUBLIC)$', ''), '')"


MARKET_GAP_BY_COUNTRY_SQL = f"""WITH lines AS ({q.TYPED_LINES}),
codes AS (SELECT upper(cca2) AS country_code, min({_name('country')}) AS country FROM ({q.LOOKUP}) GROUP BY 1),
sold AS (SELECT country, sum(line_amount) AS revenue FROM lines LEFT JOIN codes USING (country_code) GROUP BY 1),
gdp AS (SELECT {_name('Country')} AS country, arg_max(GDP_Value, (ValidFrom, RecordID)) AS nominal_gdp FROM gdp_history
  WHERE IsCurrent AND Source = 'IMF' AND Data_Year = 2025 AND isfinite(GDP_Value) AND GDP_Value > 0 AND {_name('Country')} <> 'WORLD' GROUP BY 1),
joined AS (SELECT coalesce(s.country, g.country) AS country, coalesce(revenue, 0)::DECIMAL(28,2) AS revenue, nominal_gdp
  FROM sold s FULL JOIN gdp g ON s.country = g.country),
shared AS (SELECT *, (SELECT sum(revenue)::DOUBLE FROM joined WHERE nominal_gdp IS NOT NULL) * nominal_gdp
  / (SELECT sum(nominal_gdp) FROM joined) AS expected_revenue FROM joined)
SELECT *, expected_revenue - revenue::DOUBLE AS gap FROM shared"""

REVENUE_BRIDGE_SQL = f"""WITH {q.STAR_CTES}, master AS ({q.MASTER}),
stages AS (
  SELECT 'raw' AS stage, order_date, line_amount FROM lines
  UNION ALL SELECT 'kept', order_date, line_amount FROM lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
  UNION ALL SELECT 'fact', order_date, line_amount FROM facts
  UNION ALL SELECT 'master', order_date, line_amount FROM master),
counted AS (SELECT stage, date_trunc('month', order_date)::DATE AS month, count(*) AS n, sum(coalesce(line_amount, 0)) AS amount FROM stages GROUP BY ALL),
signs AS (SELECT * FROM (VALUES ('raw_lines', 'raw', 1), ('dropped_lines', 'kept', 1), ('dropped_lines', 'raw', -1), ('spelling_copies', 'fact', 1),
  ('spelling_copies', 'kept', -1), ('contact_copies', 'master', 1), ('contact_copies', 'fact', -1), ('master_report', 'master', 1)) t(step, stage, sign)),
months AS (SELECT DISTINCT month FROM counted WHERE stage = 'raw')
SELECT m.month, s.step, coalesce(sum(s.sign * c.n), 0)::BIGINT AS n_rows, coalesce(sum(s.sign * c.amount), 0)::DECIMAL(38,2) AS amount
FROM months m CROSS JOIN signs s LEFT JOIN counted c ON c.stage = s.stage AND c.month IS NOT DISTINCT FROM m.month GROUP BY ALL"""

#: These two read landed lines as a table named ``landed``: the well-formed ones, with the columns of bronze_sales and landed_at.
LANDED_LINES = q.TYPED_LINES.replace("SELECT", "SELECT landed_at,", 1).replace("bronze_sales", "landed")

CUSTOMER_COHORT_RETENTION_SQL = f"""WITH bought AS (SELECT customer_id, order_date FROM ({q.TYPED_LINES})
  UNION ALL SELECT customer_id, order_date FROM ({LANDED_LINES})),
months AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM bought WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1),
active AS (SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, count(*) AS n_active
  FROM months JOIN firsts USING (customer_id) GROUP BY ALL)
SELECT cohort_month, months_since, cohort_size, n_active, n_active / cohort_size AS retention FROM active JOIN sizes USING (cohort_month)"""

MONTHLY_REVENUE_RESTATEMENTS_SQL = f"""WITH parts AS (
  SELECT date_trunc('month', order_date)::DATE AS order_month, date_trunc('month', landed_at)::DATE AS landed_month, count(*) AS n_lines,
    coalesce(sum(line_amount), 0) AS revenue FROM ({LANDED_LINES}) WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT *, sum(revenue) OVER (PARTITION BY order_month ORDER BY landed_month) AS known_revenue, sum(revenue) OVER (PARTITION BY order_month) AS final_revenue,
  CASE WHEN final_revenue <> 0 THEN known_revenue::DOUBLE / final_revenue::DOUBLE END AS known_share FROM parts"""
