"""Insert-only (type 0) dimension maintenance.

A dimension row, once written, never changes: new natural keys are appended
with surrogate keys above the current maximum, and incoming rows that collide
with an existing member on any unique key are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airmart.operators.keys import number_in_order
from airmart.operators.materialize import materialize


def append_new_members(
    existing: DataFrame,
    new: DataFrame,
    key_col: str,
    order: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """``existing`` plus ``new`` rows keyed above the largest existing key.

    New keys are consecutive in ``order``, so the same input always yields
    the same keys.  ``columns`` is the dimension's column list, key first.
    """
    start = existing.agg(F.coalesce(F.max(key_col), F.lit(0)).cast("bigint")).scalar()
    keyed = number_in_order(materialize(new), order, key_col, start=start)
    cols = [F.col(c) for c in columns]
    return existing.select(*cols).unionByName(keyed.select(*cols))


def greedy_unique_members(
    existing: DataFrame,
    candidates: DataFrame,
    match_keys: Sequence[str],
    order: str,
) -> DataFrame:
    """Candidates accepted by inserting them one at a time in ``order``.

    A candidate is skipped when any of its ``match_keys`` equals that key of
    an existing or already accepted member (NULL keys never match).  This
    is what a table with several unique keys does under ``INSERT IGNORE``;
    two independent de-duplications, one per key, give a different answer.

    The sequential rule is computed in rounds.  A candidate that comes first
    among all candidates sharing any of its keys is accepted by the
    sequential rule for certain, so every such candidate is accepted at once;
    the candidates that share a key with one of them are then rejected, and
    the rest go to the next round.  Each round accepts at least the smallest
    remaining candidate.

    ``existing`` must carry the ``match_keys`` columns; ``candidates`` must
    carry them and the sortable ``order`` column.
    """
    remaining = candidates
    for k in match_keys:
        taken = existing.select(k).where(F.col(k).isNotNull()).distinct()
        remaining = remaining.join(taken, k, "left_anti")
    remaining = materialize(remaining)

    # Rows without a key have no rivals for it, so each stays by itself instead
    # of in one group of all.
    def sharing(k: str) -> WindowSpec:
        return Window.partitionBy(k, F.when(F.col(k).isNull(), F.col(order)))

    accepted_parts: list[DataFrame] = []
    while not remaining.isEmpty():
        # First among the candidates sharing each of its keys?
        first = F.lit(True)
        for k in match_keys:
            first = first & (F.col(k).isNull() | (F.min(order).over(sharing(k)) == F.col(order)))
        flagged = remaining.withColumn("_accept", first)
        # Rivals of an accepted candidate share a key with it and come later.
        rival = F.lit(False)
        for k in match_keys:
            rival = rival | (F.col(k).isNotNull() & F.max("_accept").over(sharing(k)))
        status = flagged.withColumn(
            "_status", F.when(F.col("_accept"), F.lit("accepted")).when(rival, F.lit("rejected")).otherwise(F.lit("pending"))
        ).drop("_accept")
        status = materialize(status)
        accepted_parts.append(status.where(F.col("_status") == "accepted").drop("_status"))
        remaining = status.where(F.col("_status") == "pending").drop("_status")

    if not accepted_parts:
        return candidates.limit(0)
    result = accepted_parts[0]
    for part in accepted_parts[1:]:
        result = result.unionByName(part)
    return result
