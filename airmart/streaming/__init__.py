"""Structured Streaming jobs over arriving traffic rows."""

from airmart.streaming.ingest import clean_movement_rows, start_movement_ingest, read_ingested
from airmart.streaming.monthly_totals import start_monthly_totals, read_monthly_totals

__all__ = [
    "clean_movement_rows",
    "start_movement_ingest",
    "read_ingested",
    "start_monthly_totals",
    "read_monthly_totals",
]
