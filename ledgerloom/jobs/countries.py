"""Country-reference jobs: the code lookup, nested records, JSON export and region counts.

Each job takes (spark, data_dir) and reads ``country_payloads`` (fetch_id,
fetched_at, status, body) from ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.jobs import sql_fragments as q
from ledgerloom.operators.profile import value_counts
from ledgerloom.sources import countries, sinks
from ledgerloom.sources.storage import RunStore, new_run_id, store_path
from ledgerloom.sources.tables import read_table

EXPORT_SCHEMA = T.StructType([
    T.StructField(c, T.StringType()) for c in ("country", "cca2", "cca3", "region", "postal_code_format")
])


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_payloads")


def country_codes_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the code lookup table with the latest successful response; returns the new table."""
    lookup = countries.country_lookup(_payloads(spark, data_dir))
    runs = RunStore(spark, store_path(spark, "dbo", "CountryCodes"))
    run = new_run_id("codes")
    runs.write_table(run, "CountryCodes", lookup)
    written = runs.read_table(run, "CountryCodes")
    runs.commit(run, {"rows": written.count()})
    return written.select("cca2", "country", "region")


def country_records_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every successful response as nested country records with a declared schema."""
    return countries.country_records(_payloads(spark, data_dir))


def countries_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened country records written as JSON keeping null fields, then read back."""
    latest = countries.require_successful_fetch(_payloads(spark, data_dir))
    flat = countries.flatten_countries(countries.country_records(latest))
    path = store_path(spark, "exports", "countries", new_run_id())
    sinks.write_json_records(flat, path)
    return sinks.read_json_records(spark, path, EXPORT_SCHEMA)


def country_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each region in the lookup, most frequent first."""
    lookup = countries.country_lookup(_payloads(spark, data_dir))
    return value_counts(lookup, "region").select("region", "n", F.col("rank_no").cast("int"))


COUNTRY_CODES_LOAD_SQL = q.LOOKUP

COUNTRY_RECORDS_SCAN_SQL = f"""SELECT fetch_id, r.name AS name, r.cca2 AS cca2, r.cca3 AS cca3, r.region AS region
FROM (SELECT fetch_id, unnest(from_json(body, '{q.COUNTRY_JSON_TYPE}')) AS r FROM country_payloads
      WHERE status = 200 AND regexp_matches(body, '^\\s*\\['))"""

COUNTRIES_JSON_EXPORT_SQL = f"""SELECT r.name.common AS country, r.cca2 AS cca2, r.cca3 AS cca3, r.region AS region,
  CAST(NULL AS VARCHAR) AS postal_code_format FROM ({q.COUNTRY_ELEMENTS}) e"""

COUNTRY_REGION_COUNTS_SQL = f"""SELECT region, count(*) AS n,
  CAST(row_number() OVER (ORDER BY count(*) DESC, region) AS INTEGER) AS rank_no
FROM ({q.LOOKUP}) WHERE region IS NOT NULL GROUP BY region"""
