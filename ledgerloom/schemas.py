"""Declared schemas of the landed inputs and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Column order of the sales extract, as the CSV header lists them.
SALES_COLUMNS = (
    "OrderLineID", "OrderID", "CustomerID", "ProductID", "ProductName", "Brand",
    "Quantity", "UnitPrice", "LineAmount", "OrderDate", "DeliveryDate",
    "CustomerName", "Gender", "DateOfBirth", "Age", "CountryCode", "Email", "Phone",
)

BRONZE_SALES = T.StructType([T.StructField(c, T.StringType()) for c in SALES_COLUMNS])

SALES_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("text", T.StringType()),
])

COUNTRY_PAYLOADS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# One element of the country service's JSON array; other fields are ignored.
COUNTRY_RECORD = T.StructType([
    T.StructField("name", T.StructType([
        T.StructField("common", T.StringType()),
        T.StructField("official", T.StringType()),
    ])),
    T.StructField("cca2", T.StringType()),
    T.StructField("cca3", T.StringType()),
    T.StructField("region", T.StringType()),
])

GDP_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

GDP_STAGING = T.StructType([
    T.StructField("staged_at", T.TimestampNTZType()),
    T.StructField("Country", T.StringType()),
    T.StructField("Source", T.StringType()),
    T.StructField("Data_Year", T.IntegerType()),
    T.StructField("GDP_Value", T.DoubleType()),
])

GDP_SNAPSHOT_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("snapshot_at", T.TimestampNTZType()),
    T.StructField("rows", T.ArrayType(T.StructType(GDP_STAGING.fields[1:]))),
])

GDP_HISTORY = T.StructType([
    T.StructField("RecordID", T.LongType()),
    T.StructField("Country", T.StringType()),
    T.StructField("Source", T.StringType()),
    T.StructField("GDP_Value", T.DoubleType()),
    T.StructField("Data_Year", T.IntegerType()),
    T.StructField("ValidFrom", T.TimestampNTZType()),
    T.StructField("ValidTo", T.TimestampNTZType()),
    T.StructField("IsCurrent", T.BooleanType()),
])

GDP_HISTORY_COLUMNS = tuple(f.name for f in GDP_HISTORY.fields)

CONTACT_HISTORY_COLUMNS = (
    "customer_history_key", "customer_id", "email", "phone", "country_name", "region",
    "valid_from", "valid_to", "is_current",
)

INPUT_SCHEMAS = {
    "bronze_sales": BRONZE_SALES,
    "sales_files": SALES_FILES,
    "country_payloads": COUNTRY_PAYLOADS,
    "gdp_pages": GDP_PAGES,
    "gdp_staging": GDP_STAGING,
    "gdp_history": GDP_HISTORY,
    "gdp_snapshot_files": GDP_SNAPSHOT_FILES,
}

CONTACT_HISTORY = T.StructType([
    T.StructField("customer_history_key", T.LongType()),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
    T.StructField("is_current", T.BooleanType()),
])
