"""Reading the landed input tables.

Each input is one Parquet table named after its content inside a data folder.
Columns are selected by name and cast to the declared types, so a scan reads
only the columns a plan uses (Catalyst prunes the rest) and later steps never
depend on the physical column order of the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.schemas import INPUT_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed input table with its declared column types."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = INPUT_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table as a file stream with its declared schema.

    A table stored as a folder of part files streams from that folder, so
    newly landed files become new micro-batches; a table stored as a single
    file streams from the data folder, filtered to that file name.
    """
    schema = INPUT_SCHEMAS[name]
    path = table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
