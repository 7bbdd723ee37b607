"""Reports over a small warehouse written by hand, with answers worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from airmart import jobs
from airmart.functions.calendar import annual_date_key, date_of_key
from airmart.operators.dimension import greedy_unique_members
from airmart.plans.loader import TableStore
from airmart.plans.model import Warehouse
from airmart.plans.reports import countries, financials
from airmart.plans.reports.catalog import available_reports
from airmart.plans.reports.common import rounded_percentage
from airmart.sources.folder import read_prior_dimensions, read_sources
from airmart.streaming.ingest import _append_batch

MONEY = "financial_id long, date_key int, metric_key long, value decimal(18,2), currency string"


def _financials(spark, rows):
    metrics = [(1, "Revenue", "Financial"), (2, "Passengers", "Operational")]
    facts = [(i, year * 10000 + 101, metric, None if v is None else Decimal(v), "LKR") for i, (year, metric, v) in enumerate(rows)]
    return Warehouse.from_tables(
        spark,
        {
            "dim_metric": spark.createDataFrame(metrics, "metric_key long, metric_name string, metric_category string"),
            "fact_airline_financials": spark.createDataFrame(facts, MONEY),
        },
    )


def _countries(spark, rows):
    names = [(1, "Tavaria"), (2, "Velmoria"), (3, "Elsewhere")]
    facts = [(i, year * 10000 + 101, country, n) for i, (year, country, n) in enumerate(rows)]
    return Warehouse.from_tables(
        spark,
        {
            "dim_country": spark.createDataFrame(names, "country_key long, country_name string"),
            "fact_world_transport_stats": spark.createDataFrame(facts, "stat_id long, date_key int, country_key long, passengers long"),
            "dim_date": spark.createDataFrame([(20230101, 2023), (20220101, 2022)], "date_key int, year int"),
        },
    )


def test_percentages_are_rounded_once(spark):
    rows = [("123449999", "1000000000", 12.34), ("12345", "100000", 12.35), ("-12345", "100000", -12.35), ("1", "0", None), ("0", "7", 0.0)]
    df = spark.createDataFrame([(Decimal(n), Decimal(d)) for n, d, _ in rows], "n decimal(20,2), d decimal(20,2)")
    assert [r[0] for r in df.select(rounded_percentage(F.col("n"), F.col("d"))).collect()] == [x for *_, x in rows]


def test_revenue_per_passenger_strict(spark):
    report = financials.revenue_per_passenger_strict
    assert report(_financials(spark, [(2023, 1, "50"), (2023, 2, "4"), (2022, 1, "9")])).first()[0] == 12.5
    assert report(_financials(spark, [(2023, 1, "50")])).first()[0] is None
    for rows in ([(2023, 1, "50"), (2023, 1, "60")], [(2023, 2, "5"), (2023, 2, "5")], [(2023, 1, None), (2023, 1, None)]):
        with pytest.raises(Exception, match="more than one"):
            report(_financials(spark, rows)).collect()


def test_regional_share_fails_on_two_home_figures(spark):
    assert countries.regional_share(_countries(spark, [(2022, 1, 30), (2022, 2, 90), (2022, 3, 5)])).first()[0] == 25.0
    with pytest.raises(Exception, match="more than one"):
        countries.regional_share(_countries(spark, [(2022, 1, None), (2022, 1, None)])).collect()


def test_latest_calendar_year_reports(spark):
    w = _countries(spark, [(2023, 1, 7), (2023, 3, 9), (2022, 2, 100)])
    assert [tuple(r) for r in countries.peers_latest_calendar_year(w).collect()] == [("Tavaria", 7)]
    assert [tuple(r) for r in countries.top_countries_latest_calendar_year(w).collect()] == [("Elsewhere", 9), ("Tavaria", 7)]


def test_years_beyond_the_calendar_have_no_date(spark):
    years = spark.createDataFrame([(202,), (2021,), (20211,)], "y int").select(date_of_key(annual_date_key("y")).cast("string"))
    assert [r[0] for r in years.collect()] == ["0202-01-01", "2021-01-01", None]


def test_stream_batch_with_many_partitions(spark, scratch):
    rows = [(f"2021-03-{1 + i % 28:02d}", "QZH", str(i), "1", "Tavaria") for i in range(700)]
    df = spark.createDataFrame(rows, "period string, airport_iata string, passengers string, aircraft_movements string, country string")
    _append_batch(scratch)(df.repartition(600), 3)
    ids = [r[0] for r in spark.read.parquet(f"{scratch}/batch=3").select("movement_id").collect()]
    assert sorted(ids) == [3 * 2**36 + i for i in range(1, 701)]


def test_reports_on_other_facts_never_open_traffic(spark, sf_small):
    """A folder without the traffic table is enough for them."""
    raw = read_sources(spark, sf_small, ["financials", "country_traffic"])
    w = Warehouse.from_sources(spark, raw, read_prior_dimensions(spark, sf_small), unresolved="drop")
    for report in (financials.revenue_vs_loss, financials.worst_loss_year, countries.peer_series, countries.countries_missing_year):
        report(w).collect()


def test_members_unique_in_both_keys(spark):
    members = greedy_unique_members(
        spark.createDataFrame([], "code string, name string"),
        spark.createDataFrame([("a", "x", 1), ("b", "x", 2), ("b", "y", 3)], "code string, name string, o int"),
        ["code", "name"],
        "o",
    )
    assert sorted((r["code"], r["name"]) for r in members.collect()) == [("a", "x"), ("b", "y")]


def test_jobs_write_their_tables(spark, sf_small, scratch):
    for job, table in ((jobs.build_dim_metric, "dim_metric"), (jobs.load_staging_aircraft, "stg_aircraft")):
        first = sorted(map(str, job(spark, sf_small, scratch).drop("load_timestamp").collect()))
        again = sorted(map(str, job(spark, sf_small, scratch).drop("load_timestamp").collect()))
        stored = TableStore(spark, scratch).read(table).drop("load_timestamp")
        assert first == again == sorted(map(str, stored.collect())) and first


def test_every_report_is_a_job():
    assert all(callable(getattr(jobs, name)) for name in available_reports())
