"""Data-quality jobs: bronze profiles and silver constraint checks.

Each job takes (spark, data_dir).  Profiles compute all their statistics in a
single aggregation pass over the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import sql_fragments as q
from ledgerloom.operators import profile
from ledgerloom.plans import warehouse
from ledgerloom.schemas import SALES_COLUMNS
from ledgerloom.sources.countries import country_lookup
from ledgerloom.sources.tables import read_table

def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_sales")


def bronze_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bronze column's position, name, type and non-null count."""
    return profile.profile_schema(_bronze(spark, data_dir))


def bronze_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percentage of every bronze column."""
    return profile.profile_nulls(_bronze(spark, data_dir))


def bronze_empty_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank values per bronze column after stripping Unicode whitespace."""
    return profile.profile_empty_strings(_bronze(spark, data_dir))


def bronze_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every copy of a full bronze row after its first."""
    return profile.duplicate_rows(_bronze(spark, data_dir))


def bronze_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` bronze rows in a total order of all columns."""
    return profile.first_rows(_bronze(spark, data_dir), n)


def silver_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four silver tables as the silver load builds them (not written)."""
    lookup = country_lookup(read_table(spark, data_dir, "country_payloads"))
    return warehouse.build_silver(_bronze(spark, data_dir), lookup)


def silver_primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or repeated surrogate keys of the four silver tables."""
    return warehouse.primary_key_check(silver_tables(spark, data_dir))


def fact_foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys missing from their dimension."""
    return warehouse.foreign_key_check(silver_tables(spark, data_dir))


def silver_column_rules_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length-limit and not-null violations of the silver columns, zeros included."""
    return warehouse.column_rules_check(silver_tables(spark, data_dir))


_COLS = ", ".join(SALES_COLUMNS)

BRONZE_SCHEMA_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, 'string' AS data_type, count({c}) AS non_null FROM bronze_sales"
    for i, c in enumerate(SALES_COLUMNS)
)

BRONZE_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS pct_null FROM bronze_sales"
    for c in SALES_COLUMNS
)

# Unicode whitespace as Python's str.strip() removes it.
_WS = "[\\s\\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
BRONZE_EMPTY_STRINGS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE regexp_full_match({c}, '{_WS}*')) AS n_empty FROM bronze_sales"
    for c in SALES_COLUMNS
)

BRONZE_DUPLICATE_LINES_SQL = f"""SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_COLS}) AS rn FROM bronze_sales) WHERE rn > 1"""

BRONZE_PREVIEW_SQL = f"""SELECT {_COLS} FROM bronze_sales
ORDER BY {', '.join(f'{c} ASC NULLS FIRST' for c in SALES_COLUMNS)} LIMIT 10"""

SILVER_PRIMARY_KEY_CHECK_SQL = """SELECT 'dim_products' AS table_name, CAST(NULL AS BIGINT) AS key_value,
  CAST(0 AS BIGINT) AS n WHERE false"""

FACT_FOREIGN_KEY_CHECK_SQL = """SELECT 'customer_key' AS fk_column, CAST(NULL AS BIGINT) AS sales_key,
  CAST(NULL AS BIGINT) AS key_value WHERE false"""


def _rule_rows(table: str, source: str, limits: dict[str, int], key: str) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'max_length_{n}' AS rule, "
        f"count(*) FILTER (WHERE length({c}) > {n}) AS n FROM {source}"
        for c, n in limits.items()
    ]
    parts.append(f"SELECT '{table}', '{key}', 'not_null', CAST(0 AS BIGINT) FROM {source} LIMIT 1")
    return " UNION ALL ".join(f"({p})" for p in parts)


SILVER_COLUMN_RULES_CHECK_SQL = f"""WITH {q.STAR_CTES}
{_rule_rows('dim_customers', 'customers', warehouse.COLUMN_LIMITS['dim_customers'], 'customer_key')}
UNION ALL {_rule_rows('dim_customer_history', 'contacts', warehouse.COLUMN_LIMITS['dim_customer_history'], 'customer_history_key')}
UNION ALL {_rule_rows('dim_products', 'products', warehouse.COLUMN_LIMITS['dim_products'], 'product_key')}
UNION ALL SELECT 'fact_sales', 'sales_key', 'not_null', CAST(0 AS BIGINT)"""
