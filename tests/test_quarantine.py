"""The load that sets aside rows which break a rule, on rows made up for these tests."""

from __future__ import annotations

import pytest

from airmart import jobs
from airmart.plans.loader import TableStore
from airmart.schemas import ALL_TABLES, RAW_SCHEMAS


@pytest.fixture()
def folder(spark, scratch):
    """One row or more for each rule, as a folder of raw tables."""
    from datetime import datetime

    long = "x" * 101
    traffic = [("2020-01", "ABC", "5", "1", "Land"), ("2020-02", "A" * 11, "5", "1", "Land"), ("2020-03", "DEF", "5", "1", long), ("2020-04", None, "1", "1", None)]
    tables = {
        "movements": [("f", i, datetime(2020, 5, 1), *r) for i, r in enumerate(traffic)],
        "financials": [("2020", "Revenue", "USD 5", None), ("2021", None, "USD 5", None), ("2022", "m" * 256, "USD 5", None)],
        "country_traffic": [("2020", "Land", "LND", "5"), ("2020", "LAND", "LN2", "6"), ("2020", "Other", None, "7"), ("2020", "n" * 256, "NNN", "7"), ("2020", "x", "c" * 11, "7")],
        "aircraft": [("Model", "Maker", "5", None), (long, "Maker", "5", None), (None, None, None, "e" * 51)],
        "airports": [("ABC", long, "City"), ("abc", "Second", "City"), ("Abc", "Third", "City"), ("ÁBC", "Fourth", None), (None, "No code", None), ("nan", "No code", None)],
        "routes": [("r", "ABC", "DEF", 5), ("r" * 21, "ABC", "DEF", 5), (None, None, None, None)],
    }
    for source, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[source]).coalesce(1).write.parquet(f"{scratch}/{source}_raw.parquet")
    prior = {"dim_airport": "airport_key long, iata_code string, airport_name string, city string, country string",
             "dim_country": "country_key long, country_code string, country_name string"}
    for table, schema in prior.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/prior_{table}.parquet")
    return scratch


def test_each_rule_and_what_is_loaded(spark, folder):
    root = f"{folder}/warehouse"
    counts = {(r.table_name, r.rule): r.row_count for r in jobs.load_with_quarantine(spark, folder, root).collect()}
    assert counts == {
        ("stg_movements", "too_long"): 2, ("stg_movements", "loaded"): 2,
        ("stg_financials", "too_long"): 1, ("stg_financials", "unresolved"): 1, ("stg_financials", "loaded"): 1,
        ("stg_country_traffic", "too_long"): 2, ("stg_country_traffic", "unresolved"): 2, ("stg_country_traffic", "loaded"): 1,
        ("stg_aircraft", "too_long"): 2, ("stg_aircraft", "loaded"): 1,
        ("stg_airports", "too_long"): 1, ("stg_airports", "duplicate"): 2, ("stg_airports", "loaded"): 3,
        ("stg_routes", "too_long"): 1, ("stg_routes", "loaded"): 2,
    }
    store = TableStore(spark, root)
    assert all(store.exists(t) for t in ALL_TABLES)
    for (table, rule), n in counts.items():
        rows = store.read(table) if rule == "loaded" else store.read(f"rejected_{table}").where(f"rule = '{rule}'")
        assert rows.count() == n
    assert [r.airport_name for r in store.read("dim_airport").collect()] == ["Second"]
    # The year of a line without a metric still belongs to the calendar.
    assert {r.year for r in store.read("dim_date").collect()} == {2020, 2021}
    assert store.read("fact_passenger_movements").count() == 2 and store.read("fact_airline_financials").count() == 1

    before = {t: sorted(map(str, store.read(t).drop("load_timestamp").collect())) for t in ALL_TABLES}
    again = jobs.load_with_quarantine(spark, folder, root)
    assert {(r.table_name, r.rule): r.row_count for r in again.collect()} == counts
    store = TableStore(spark, root)
    assert before == {t: sorted(map(str, store.read(t).drop("load_timestamp").collect())) for t in ALL_TABLES}
