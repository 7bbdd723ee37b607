"""Table operators shared by the staging, dimension and fact jobs."""

from airmart.operators.dedup import distinct_rows, first_per_group, nulls_last_struct
from airmart.operators.keys import number_in_order, source_row_ids
from airmart.operators.dimension import append_new_members, greedy_unique_members
from airmart.operators.lookup import require_present

__all__ = [
    "distinct_rows",
    "first_per_group",
    "nulls_last_struct",
    "number_in_order",
    "source_row_ids",
    "append_new_members",
    "greedy_unique_members",
    "require_present",
]
