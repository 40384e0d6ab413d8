"""The country-reference service: JSON payloads to a two-letter code lookup.

Each fetch is one row holding the whole response body.  The body is parsed with
``from_json`` against a declared schema and exploded, one row per country
object, so parsing runs on executors and the driver never sees the payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.schemas import COUNTRY_RECORD


class NoSuccessfulFetch(RuntimeError):
    """Raised when no fetch of the country service returned status 200."""


def _array_elements(body: Column) -> Column:
    # Only a JSON array yields rows; an error page or a lone object yields none.
    is_array = body.rlike(r"^\s*\[")
    return F.when(is_array, F.from_json(body, T.ArrayType(COUNTRY_RECORD), {"mode": "PERMISSIVE"}))


def country_records(payloads: DataFrame) -> DataFrame:
    """Every status-200 payload as a nested table: fetch_id, name{common, official}, cca2, cca3, region."""
    return (
        payloads.filter(F.col("status") == 200)
        .select("fetch_id", F.explode(_array_elements(F.col("body"))).alias("r"))
        .select("fetch_id", "r.name", "r.cca2", "r.cca3", "r.region")
    )


def latest_successful_payload(payloads: DataFrame) -> DataFrame:
    """The status-200 fetch with the latest fetched_at (ties: largest fetch_id), as one row."""
    return (
        payloads.filter(F.col("status") == 200)
        .orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc())
        .limit(1)
    )


def require_successful_fetch(payloads: DataFrame) -> DataFrame:
    """The latest successful payload; fails when the service never answered 200."""
    latest = latest_successful_payload(payloads)
    if latest.select("fetch_id").take(1) == []:
        raise NoSuccessfulFetch("no country-service response with status 200")
    return latest


def flatten_countries(records: DataFrame) -> DataFrame:
    """Flat export records: country = name.common, cca2, cca3, region, postal_code_format (always NULL)."""
    return records.select(
        F.col("name.common").alias("country"),
        "cca2",
        "cca3",
        "region",
        F.lit(None).cast("string").alias("postal_code_format"),
    )


def country_lookup(payloads: DataFrame, check: bool = True) -> DataFrame:
    """(cca2, country, region) from the latest successful response, one row per element, duplicates kept."""
    latest = require_successful_fetch(payloads) if check else latest_successful_payload(payloads)
    return country_records(latest).select(
        "cca2", F.col("name.common").alias("country"), "region"
    )


def read_country_file(spark, path: str) -> DataFrame:
    """Country records from landed files holding a JSON array (one file, or a folder of them).

    Each file is parsed as one multi-line JSON document with the declared
    schema; fields outside it are ignored and key order does not matter.
    """
    return spark.read.schema(COUNTRY_RECORD).option("multiLine", True).json(path)
