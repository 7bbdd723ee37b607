"""Natural-key to surrogate-key lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def require_present(c: Column, message: str) -> Column:
    """``c``, failing the running job when any row has it NULL.

    Used for foreign keys that must resolve: the check travels with the plan
    and needs no separate pass over the data, and a job that fails writes
    nothing the warehouse reads.
    """
    return F.when(c.isNotNull(), c).otherwise(F.raise_error(F.lit(message)))
