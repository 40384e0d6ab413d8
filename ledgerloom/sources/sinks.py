"""Writers at the edge of the warehouse: JSON records and relational tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_json_records(df: DataFrame, path: str) -> None:
    """Write UTF-8 JSON Lines that keep NULL fields (``"field": null``)."""
    df.write.mode("overwrite").option("ignoreNullFields", False).option("encoding", "UTF-8").json(path)


def read_json_records(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(path)


def replace_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                       batch_size: int = 10_000) -> int:
    """Drop, recreate and fill ``table`` over JDBC; returns the row count read back.

    The caller supplies the connection URL and properties (driver, user,
    password).  Column types follow Spark's defaults for the target database.
    """
    props = dict(properties or {})
    (
        df.write.mode("overwrite")
        .option("truncate", "false")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=props)
    )
    return df.sparkSession.read.jdbc(url, table, properties=props).count()


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
