"""GDP page jobs: web tables, the clean long GDP table and its profiles.

Each job takes (spark, data_dir) and reads ``gdp_pages`` (page_id, url,
fetched_at, html) from ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.plans import gdp
from ledgerloom.sources import html_tables
from ledgerloom.sources.tables import read_table


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gdp_pages")


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return gdp.gdp_table_cells(_pages(spark, data_dir))


def html_table_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of table elements per page."""
    return html_tables.table_counts(_pages(spark, data_dir))


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table of every page as grid-expanded long cells with their column header."""
    return html_tables.table_cells(_pages(spark, data_dir))


def html_first_wikitable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the first 'wikitable' of each page as lists of stripped cell texts."""
    return html_tables.first_table_rows(_pages(spark, data_dir), "wikitable")


def page_last_modified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of each page's last-modified footer item (NULL when absent)."""
    return html_tables.element_text(_pages(spark, data_dir), "li", "footer-info-lastmod")


def gdp_table_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data cells of the output table (index 2) under their raw headers."""
    return gdp.table_select(_cells(spark, data_dir))


def gdp_header_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each header of the output table with its stable name."""
    return gdp.header_names(_cells(spark, data_dir))


def gdp_long_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean long GDP rows of every page: page_id, Country, Source, Data_Year, GDP_Value."""
    return gdp.long_rows(_cells(spark, data_dir))


def gdp_long_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long GDP rows tagged with the URL and fetch time of their page."""
    pages = _pages(spark, data_dir)
    long = gdp.long_rows(gdp.gdp_table_cells(pages))
    meta = pages.select("page_id", F.col("url").alias("source_url"), "fetched_at")
    return long.join(meta, "page_id")


def gdp_stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: wide rows, long rows, and long rows with a value."""
    pages = _pages(spark, data_dir)
    return gdp.stage_row_counts(pages, gdp.gdp_table_cells(pages))


def gdp_distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct countries per page."""
    pages = _pages(spark, data_dir)
    return gdp.distinct_countries(pages, gdp.gdp_table_cells(pages))


def gdp_wide_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percentage per page and column of the cleaned wide table."""
    return gdp.wide_null_profile(_cells(spark, data_dir))


def gdp_rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows with a missing country or GDP value."""
    return gdp.rows_with_nulls(_cells(spark, data_dir))


def gdp_count_rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows with a missing country or GDP value per page."""
    pages = _pages(spark, data_dir)
    counts = gdp.rows_with_nulls(gdp.gdp_table_cells(pages)).groupBy("page_id").agg(F.count("*").alias("n_rows"))
    return pages.select("page_id").join(counts, "page_id", "left").select(
        "page_id", F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows")
    )


def gdp_duplicate_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every occurrence after the first of a repeated country name within a page."""
    countries = gdp.row_countries(gdp.clean_wide_cells(_cells(spark, data_dir)))
    w = Window.partitionBy("page_id", "Country").orderBy("row_idx")
    return (
        countries.withColumn("__n", F.row_number().over(w))
        .filter(F.col("__n") > 1)
        .select("page_id", "row_idx", "Country")
    )


def gdp_value_outliers(spark: SparkSession, data_dir: str, low: float = 0.0, high: float = 1e13) -> DataFrame:
    """Long GDP rows with a value below ``low`` or above ``high`` (both strict)."""
    long = gdp.long_rows(_cells(spark, data_dir))
    return long.filter((F.col("GDP_Value") < low) | (F.col("GDP_Value") > high))


def gdp_header_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the output table's headers drift: per page, its fetch time and the year each source reports.

    One row per page: page_id, fetched_at, imf_year, wb_year, un_year (NULL
    when the page has no such column) and n_other_columns (headers that map to
    neither Country nor a source, such as a notes column).
    """
    pages = _pages(spark, data_dir)
    names = gdp.header_names(gdp.gdp_table_cells(pages))
    source = F.get(F.split("new_name", "_"), 1)
    year = F.get(F.split("new_name", "_"), 2).try_cast("int")
    is_gdp = F.col("new_name").startswith("GDP_")
    per_page = names.groupBy("page_id").agg(
        F.min(F.when(is_gdp & (source == "IMF"), year)).alias("imf_year"),
        F.min(F.when(is_gdp & (source == "WB"), year)).alias("wb_year"),
        F.min(F.when(is_gdp & (source == "UN"), year)).alias("un_year"),
        F.count_if(~is_gdp & (F.col("new_name") != "Country")).alias("n_other_columns"),
    )
    return pages.select("page_id", "fetched_at").join(per_page, "page_id", "left").select(
        "page_id", "fetched_at", "imf_year", "wb_year", "un_year",
        F.coalesce("n_other_columns", F.lit(0).cast("bigint")).alias("n_other_columns"),
    )
