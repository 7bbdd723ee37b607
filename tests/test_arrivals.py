"""Traffic figures by arrival, passenger estimates and one-stop connections."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from airmart.plans import arrivals, estimates, warehouse_sql
from airmart.plans.model import Warehouse
from airmart.plans.reports.network import one_stop_connections
from airmart.schemas import RAW_SCHEMAS, TABLE_SCHEMAS
from airmart.sources.folder import read_sources

from tests.conftest import duck_over
from tests.test_reports import same_rows

_START = datetime(2020, 1, 31, 23, 30)


def _raw(spark, rows):
    """Made-up traffic rows: (days after the start, period, airport, passengers, movements)."""
    rows = [("f.xlsx", i + 2, _START + timedelta(days=d), *rest, None) for i, (d, *rest) in enumerate(rows)]
    return spark.createDataFrame(rows, RAW_SCHEMAS["movements"])


@pytest.mark.parametrize("name", ["traffic_figure_history", "reporting_completeness"])
def test_arrivals_match_sql(spark, sf_small, name):
    raw = read_sources(spark, sf_small, ["movements"])["movements"]
    con = duck_over(sf_small)
    con.execute("SET timezone = 'UTC'")
    expected = con.execute(getattr(warehouse_sql, name.upper() + "_SQL")).fetchall()
    assert expected and same_rows([tuple(r) for r in getattr(arrivals, name)(raw).collect()], expected)


def test_versions_of_a_figure(spark):
    rows = [
        (0, "2020-01", "abc", None, None),  # a first row of two NULLs is a version
        (1, "2020-01", "ABC", "5", "1"),
        (2, "Jan 2020", "ABC", "5.0", "1"),  # the same values in another format
        (3, "2020-01", "ABC", None, "1"),
        (4, "2020-01", "ABC", "5", "1"),  # a repetition, though the figure has changed since
        (4, "2020-01-01", "ABC", "7", "1"),  # a day, not the month
        (4, "2020-01", None, "9", "1"),
    ]
    found = arrivals.traffic_figure_history(_raw(spark, rows)).orderBy("grain", "version").collect()
    at = [_START + timedelta(days=d) for d in range(5)]
    assert [(r.grain, r.version, r.passengers, r.valid_from, r.valid_to) for r in found] == [
        ("day", 1, 7, at[4], None), ("month", 1, None, at[0], at[1]), ("month", 2, 5, at[1], at[3]), ("month", 3, None, at[3], None),
    ]


def test_completeness_has_no_gaps(spark):
    rows = [(1, "2020-01-05", "A", "30", None), (70, "2020-01", None, "10", None), (0, "2020-03", "A", "0", None), (0, "2019-12", "A", None, None)]
    found = arrivals.reporting_completeness(_raw(spark, rows)).orderBy("year", "month", "delay_months").collect()
    assert [tuple(r) for r in found] == [
        (2020, 1, 0, 0, 0.0), (2020, 1, 1, 30, 0.75), (2020, 1, 2, 30, 0.75), (2020, 1, 3, 40, 1.0), (2020, 3, 0, 0, None),
    ]


def test_estimates_beat_the_general_ratio_and_ignore_their_own_year(spark, sf_small):
    raw = read_sources(spark, sf_small, ["movements"])["movements"]
    key = ["airport", "date_key", "aircraft_movements"]
    found = estimates.passenger_estimates(raw).toPandas()
    assert found.estimated_passengers.notna().all() and (found.estimated_passengers >= 0).all()
    assert (found.filled_passengers.notna()).all() and (found.is_estimate == found.passengers.isna()).all()
    known = found.dropna(subset=["passengers", "aircraft_movements"])
    naive = known.aircraft_movements * known.passengers.sum() / known.aircraft_movements.sum()
    assert (known.passengers - known.estimated_passengers).abs().sum() <= 0.9 * (known.passengers - naive).abs().sum()
    # Other passengers in 2019: a number per row keeps the records apart.
    in_2019 = F.col("period").contains("2019")
    other = raw.withColumn("passengers", F.when(in_2019, F.concat(F.lit("9"), F.xxhash64("passengers", "source_file", "source_row") % 1000 + 5000)).otherwise(F.col("passengers")))
    changed = estimates.passenger_estimates(other).toPandas()

    def of_2019(rows):
        return set(rows[rows.date_key // 10000 == 2019][[*key, "estimated_passengers"]].fillna(-1).itertuples(index=False, name=None))

    assert of_2019(found) and of_2019(found) <= of_2019(changed)
    assert set(found.estimated_passengers) != set(changed.estimated_passengers)


def test_estimates_without_other_years(spark):
    rows = [(0, "2020-01", "A", "30", "1"), (0, "2020-02", None, None, None)]
    assert [r.estimated_passengers for r in estimates.passenger_estimates(_raw(spark, rows)).collect()] == [0.0, 0.0]
    assert estimates.passenger_estimates(_raw(spark, [])).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_one_stop_connections_on_random_networks(spark, seed):
    rng = random.Random(seed)
    airports = [*"ABCDEFGHIJ", None]
    routes = [(rng.choice(airports), rng.choice(airports), rng.choice([None, -5, 0, 10, 10, 2_000_000_000])) for _ in range(40)]
    w = Warehouse.from_tables(spark, {"stg_routes": spark.createDataFrame([("r", *r) for r in routes], TABLE_SCHEMAS["stg_routes"])})
    flown = {(a, b) for a, b, _ in routes if a and b and a != b}
    ways = {}
    for a, via in flown:
        for b in (b for start, b in flown if start == via and b != a and (a, b) not in flown):
            lengths = [[km for x, y, km in routes if (x, y) == leg and km is not None and km >= 0] for leg in ((a, via), (via, b))]
            ways.setdefault((a, b), []).append((min(lengths[0]) + min(lengths[1]), via) if all(lengths) else None)
    expected = {pair: (len(found), *min(filter(None, found), default=(None, None))) for pair, found in ways.items()}
    assert expected and {(r.origin, r.destination): tuple(r[2:]) for r in one_stop_connections(w).collect()} == expected
