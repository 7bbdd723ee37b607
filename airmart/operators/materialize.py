"""Materialising intermediate results that several plans read.

Staging rows feed the dimensions and the facts; dimensions feed the facts
and every report.  Each Spark action plans its input afresh, so without a
materialised copy the raw scan and the de-duplication shuffle would run
once per action (range sampling, broadcasts and scalar subqueries each start
one).  ``materialize`` computes a DataFrame once and returns a DataFrame
that reads the stored result.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# What removes the copies made inside the innermost ``temporary_copies``.
_removals: ContextVar[list[Callable[[], object]] | None] = ContextVar("removals", default=None)


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[None]:
    """Remove, at the end of the block, every copy that ``materialize`` makes in it.

    For jobs that write their result before the block ends.  A thread started
    in the block belongs to it only if it runs in a copy of its context.
    """
    own: list[Callable[[], object]] = []
    token = _removals.set(own)
    try:
        yield
    finally:
        _removals.reset(token)
        for remove in own:
            remove()


def _remove_folder(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame over the stored rows.

    With a checkpoint folder configured (``spark.checkpoint.dir``, a shared
    folder on a cluster) the rows are written there as a Parquet table in one
    job and read back, which cuts the lineage: a lost executor costs a
    re-read, not a recomputation.  Without one they are persisted in memory
    and on local disk, and Spark recomputes lost blocks from the lineage.
    """
    spark = df.sparkSession
    folder = spark.sparkContext.getCheckpointDir()
    removals = _removals.get()
    if folder:
        path = f"{folder.rstrip('/')}/airmart-{uuid.uuid4().hex}"
        if removals is not None:
            removals.append(lambda: _remove_folder(spark, path))
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    stored = df.persist(StorageLevel.MEMORY_AND_DISK)
    if removals is not None:
        removals.append(stored.unpersist)
    stored.count()
    return stored
