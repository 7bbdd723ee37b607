"""Stable, distributed row numbering.

Surrogate keys must not depend on how Spark happens to partition the data:
a rerun on the same input has to give every member the same key.  Two
building blocks are provided.

``number_in_order`` gives rows the consecutive numbers ``start + 1, ...`` in
a total order, without moving all rows to one task.  Rows are range
partitioned on the order, each partition numbers its rows after a local sort,
and each partition's offset is the running total of the partition sizes.
Only one small row per partition is broadcast back, so the work stays
spread out however many rows there are.  The numbered partitions are stored
before they are counted: Spark finds the ranges by sampling, and a second
sample may cut them elsewhere.

``number_bounded`` does the same with one ordered window in one task.  It
is for small sets, such as the source files of a load, where it saves the
range sampling and offset jobs.

``source_row_ids`` builds 64-bit ids from a row's origin: the ordinal of its
source file among all source files, shifted left 32 bits, plus its row number
in that file.  It needs no sort of the rows themselves, only of the distinct
file names.  That list is stored first, so Spark knows its size and sends it to
the rows instead of shuffling them by file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airmart.operators.materialize import materialize

# Rows of one source file must number below 2**ROW_BITS.
ROW_BITS = 32


def _default_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def number_in_order(
    df: DataFrame,
    order: Sequence[Column | str],
    id_col: str,
    start: Column | int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = ``start`` + 1-based position of the row in ``order``.

    ``order`` must be a total order over ``df`` (ties get arbitrary but
    distinct numbers).  ``start`` may be a literal or a one-value column
    expression such as the current maximum key of a dimension.
    """
    n = num_partitions or _default_partitions(df)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # monotonically_increasing_id() is (partition index << 33) + row index,
    # so the row index inside the sorted partition is the low 33 bits.
    ranged = materialize(ranged.withColumn("_rn", (F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)) + 1))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded, single-task running total.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    start_col = F.lit(start) if isinstance(start, int) else start
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(id_col, (start_col + F.col("_off") + F.col("_rn")).cast("bigint"))
        .drop("_pid", "_mid", "_rn", "_off")
    )


def number_bounded(
    df: DataFrame,
    order: Sequence[Column | str],
    id_col: str,
    start: Column | int = 0,
) -> DataFrame:
    """As ``number_in_order``, for a small set (one task)."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    start_col = F.lit(start) if isinstance(start, int) else start
    rank = F.row_number().over(Window.orderBy(*order_cols))
    return df.withColumn(id_col, (start_col + rank).cast("bigint"))


def source_row_ids(df: DataFrame, file_col: str, row_col: str, id_col: str, files_before: int = 0) -> DataFrame:
    """Add ``id_col`` = (ordinal of ``file_col`` << 32) | ``row_col``.

    Distinct over ``(file_col, row_col)`` pairs, stable across runs on the
    same files, and independent of partitioning.  Ordinals start above
    ``files_before``, so rows that arrive later get ids of their own.  Row
    numbers must lie in ``[0, 2**32)``; a row outside it fails the job rather
    than risk a clash.
    """
    files = df.select(F.col(file_col).alias("_file")).distinct()
    numbered = materialize(number_bounded(files, ["_file"], "_file_no", start=files_before))
    row = F.col(row_col).cast("bigint")
    checked = F.when(
        row.between(0, 2**ROW_BITS - 1), row
    ).otherwise(F.raise_error(F.lit(f"{row_col} outside [0, 2^{ROW_BITS}) cannot form a row id")))
    return (
        df.join(numbered, F.col(file_col) == F.col("_file"), "left")
        .withColumn(id_col, F.shiftleft(F.col("_file_no"), ROW_BITS) + checked.cast("bigint"))
        .drop("_file", "_file_no")
    )
