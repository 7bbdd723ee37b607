"""Intermediate tables in the folder that all machines of the cluster share.

A job that reads a result several times, or repeats a step until nothing
changes, writes that result as Parquet and goes on from the files.  A lost
executor then costs a re-read instead of the whole lineage.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_made: list[str] = []


def folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; a new temporary folder where none is set."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = tempfile.mkdtemp(prefix="airmart-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A path in that folder which no other run uses."""
    path = f"{folder(spark)}/{name}-{uuid.uuid4().hex}"
    _made.append(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return a DataFrame over the files."""
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_stored(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """As ``stored``, with the files removed at the end of the block.

    For large tables that only the tables written inside the block are made of.
    """
    spark, path = df.sparkSession, new_path(df.sparkSession, name)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        _made.remove(path)
        _remove(spark, path)


def join_known(docs: DataFrame, known: DataFrame, how: str, key: str = "doc_id", small: int = 64 << 20) -> DataFrame:
    """Join what is known about some documents to the documents themselves.

    ``known`` goes to all tasks if it measures at most ``small`` bytes, which
    leaves the texts where they are; beyond that both sides are shuffled.
    """
    sized = sum(F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in known.dtypes if kind in ("binary", "string"))
    size = known.agg(F.sum(F.lit(16) + sized)).first()[0] or 0
    return docs.join(F.broadcast(known) if size <= small else known, key, how)


def clear(spark: SparkSession) -> None:
    """Remove the tables that this process has written here.

    Call it once the results built on them have been saved.
    """
    while _made:
        _remove(spark, _made.pop())


def _remove(spark: SparkSession, path: str) -> None:
    own = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    own.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(own, True)
