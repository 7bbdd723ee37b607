"""De-duplication written as aggregations.

Both operators are ``groupBy`` aggregations rather than windows: Spark
combines rows map-side before the shuffle, so a group that holds a large
share of the data (a hot airport, a workbook loaded twice) is reduced to one
partial row per task instead of being sent whole to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last_struct(cols: Sequence[str]) -> Column:
    """A struct whose ascending order is ``cols`` ascending with NULLs last.

    Each column is preceded by an ``is null`` flag, so ``min`` over the struct
    picks the row a SQL ``ORDER BY c1, c2, ... NULLS LAST`` would put first.
    """
    fields: list[Column] = []
    for i, c in enumerate(cols):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(c))
    return F.struct(*fields)


def distinct_rows(df: DataFrame, cols: Sequence[str], lineage: str | None = None) -> DataFrame:
    """One row per distinct value of ``cols``; NULLs compare equal.

    When a numeric ``lineage`` column is given (a row id that grows with the
    row's position in its source), each output row keeps the smallest one,
    that of its earliest copy.  The aggregate buffers are fixed-width, so
    Spark runs it as a hash aggregate with map-side combining.
    """
    cols = list(cols)
    if lineage is None:
        return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return df.groupBy(*cols).agg(F.min(lineage).alias(lineage), F.count(F.lit(1)).alias("_copies"))


def first_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[str],
    payload: Sequence[str] = (),
    key_names: Sequence[str] | None = None,
) -> DataFrame:
    """The first row of each group by ``order`` ascending, NULLs last.

    Returns the grouping keys (named ``key_names`` if given), the ``order``
    columns and the ``payload`` columns of the winning row.  Ties on
    ``order`` are broken by the payload values, so the result is
    deterministic.
    """
    order = list(order)
    payload = [p for p in payload if p not in order]
    ordered = nulls_last_struct(order + payload)
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    if key_names:
        key_cols = [c.alias(n) for c, n in zip(key_cols, key_names)]
        names = list(key_names)
    else:
        names = [k for k in keys if isinstance(k, str)]
    agg = df.groupBy(*key_cols).agg(F.min(ordered).alias("_win"))
    return agg.select(*names, *[F.col(f"_win.{c}").alias(c) for c in order + payload])
