"""Raw sources stored as Parquet tables.

Each reader applies the source's explicit schema (no inference) and adds
lineage columns: ``source_file`` and ``source_row`` name where each row came
from.  Sources that already carry them (traffic rows decoded from workbooks)
keep theirs; for the others they come from the Parquet file path and the
row's index in that file, which is the list order that "first row wins"
rules depend on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmart.schemas import RAW_SCHEMAS, SHEET_COLUMNS


def read_parquet_source(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Read a raw source table from Parquet with its all-string schema."""
    schema = RAW_SCHEMAS[source]
    df = spark.read.schema(schema).parquet(path)
    if "source_row" in schema.fieldNames():
        return df
    return df.select(
        *SHEET_COLUMNS[source],
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.row_index").alias("source_row"),
    )


def read_parquet_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a typed table (for example a prior dimension) as stored."""
    return spark.read.parquet(path)
