"""A folder of raw source tables, as the batch jobs receive them.

The folder holds one Parquet table per source, named ``<source>_raw``, and
optionally the dimension state of an earlier run as ``prior_dim_<name>``:

    movements_raw  financials_raw  country_traffic_raw  aircraft_raw
    airports_raw   routes_raw      prior_dim_airport    prior_dim_country
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from airmart.sources.tables import read_parquet_source, read_parquet_table

SOURCES = ("movements", "financials", "country_traffic", "aircraft", "airports", "routes")
PRIOR_DIMENSIONS = ("dim_date", "dim_airport", "dim_country", "dim_metric", "dim_aircraft")


def source_path(folder: str, source: str) -> str:
    return os.path.join(folder, f"{source}_raw.parquet")


def prior_path(folder: str, dim: str) -> str:
    return os.path.join(folder, f"prior_{dim}.parquet")


def read_sources(spark: SparkSession, folder: str, sources=SOURCES) -> dict[str, DataFrame]:
    return {s: read_parquet_source(spark, source_path(folder, s), s) for s in sources}


def read_prior_dimensions(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Prior dimension tables present in the folder (absent ones are skipped)."""
    out = {}
    for dim in PRIOR_DIMENSIONS:
        path = prior_path(folder, dim)
        if _exists(spark, path):
            out[dim] = read_parquet_table(spark, path)
    return out


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
