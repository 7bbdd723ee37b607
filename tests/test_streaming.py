"""Streaming ingest and running totals against the batch jobs."""

from __future__ import annotations

from datetime import datetime

from airmart.plans.staging import clean_movements
from airmart.schemas import RAW_SCHEMAS
from airmart.streaming.ingest import read_ingested, start_movement_ingest
from airmart.streaming.monthly_totals import read_monthly_totals, start_monthly_totals

COLS = ["date_key", "airport_iata", "passengers", "aircraft_movements", "country"]

# Made-up traffic rows; the second file repeats a row of the first (a late
# re-send) and brings a late row for an earlier month.
FIRST = [
    ("w1.xlsx", 2, datetime(2021, 2, 1), "2021-01-05", "QZH", "1,000", "3", "Tavaria"),
    ("w1.xlsx", 3, datetime(2021, 2, 1), "Jan 2021", " qzh", "10", "1", None),
    ("w1.xlsx", 4, datetime(2021, 2, 1), "TBC", "ABC", "5", "1", "X"),
]
SECOND = [
    ("w2.xlsx", 2, datetime(2021, 9, 1), "2021-01-05", "QZH", "1,000", "3", "Tavaria"),
    ("w2.xlsx", 3, datetime(2021, 9, 1), "2021/1/20", "QZH", "N/A", "2", "Tavaria"),
    ("w2.xlsx", 4, datetime(2021, 9, 1), "2021-03-01", None, "7", "1", None),
]


def _write(spark, rows, path):
    spark.createDataFrame(rows, RAW_SCHEMAS["movements"]).coalesce(1).write.parquet(path)


def test_ingest_is_exactly_once_across_restarts(spark, scratch):
    _write(spark, FIRST, f"{scratch}/in/a")
    start_movement_ingest(spark, f"{scratch}/in/*/*.parquet", f"{scratch}/stg", f"{scratch}/ckpt").awaitTermination()
    _write(spark, SECOND, f"{scratch}/in/b")
    # A restart on the same checkpoint picks up only the new file.
    start_movement_ingest(spark, f"{scratch}/in/*/*.parquet", f"{scratch}/stg", f"{scratch}/ckpt").awaitTermination()
    got = read_ingested(spark, f"{scratch}/stg")
    batch = clean_movements(spark.createDataFrame(FIRST + SECOND, RAW_SCHEMAS["movements"]))
    assert sorted(map(tuple, got.select(COLS).collect()), key=str) == sorted(map(tuple, batch.select(COLS).collect()), key=str)
    assert got.select("movement_id").distinct().count() == got.count() == 4


def test_monthly_totals_revise_late_months(spark, scratch):
    _write(spark, FIRST, f"{scratch}/in/a")
    _write(spark, SECOND, f"{scratch}/in/b")
    start_monthly_totals(spark, f"{scratch}/in/*/*.parquet", f"{scratch}/tot", f"{scratch}/ckpt").awaitTermination()
    got = {(r.airport, r.year, r.month): (r.total_passengers, r.total_movements, r.fact_rows) for r in read_monthly_totals(spark, f"{scratch}/tot").collect()}
    assert got == {("QZH", 2021, 1): (1010, 6, 3)}
