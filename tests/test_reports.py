"""Every report against its DuckDB restatement, over a loaded warehouse.

The warehouse is loaded once from the smallest test tables with the batch
loader, and each report runs over the written tables; the DuckDB SQL
rebuilds the same tables from the raw sources on its own.
"""

from __future__ import annotations

import datetime
import decimal
import math
import tempfile

import pytest

from airmart.plans import loader
from airmart.plans.model import Warehouse
from airmart.plans.reports import countries, cross, financials, listings, network, traffic
from airmart.schemas import TABLE_SCHEMAS

from tests.conftest import duck_over

REPORTS = {
    **{n: getattr(traffic, n) for n in (
        "airport_totals", "quarterly_traffic", "monthly_traffic", "busiest_months", "airport_market_share",
        "passengers_per_movement", "airport_yoy_growth", "low_traffic_airports", "quarter_movements",
        "yearly_traffic", "airport_totals_by_name", "latest_year_monthly_traffic", "national_yoy_growth",
        "passengers_per_flight_by_name", "weekend_split", "weekend_split_by_airport", "busiest_days",
        "peak_quarter", "traffic_date_range", "hub_share", "hub_share_all_years", "approx_top_airports",
        "dashboard_traffic_extract", "forecast_airport_traffic")},
    **{n: getattr(financials, n) for n in (
        "metrics_for_years", "revenue_vs_loss", "revenue_vs_loss_in_currencies", "revenue_vs_loss_financial",
        "operational_metrics", "latest_operational_metrics", "financial_totals_in_currency", "rows_in_currency",
        "revenue_per_passenger", "employee_trend", "average_load_factor", "cargo_revenue_share", "worst_loss_year")},
    **{n: getattr(countries, n) for n in (
        "peer_series", "fastest_growing_countries", "countries_missing_year", "peers_latest_fact_year",
        "peers_latest_calendar_year", "top_countries_latest_fact_year", "top_countries_latest_calendar_year",
        "country_vs_world", "country_totals")},
    **{n: getattr(cross, n) for n in (
        "reconcile_sources", "carrier_share", "carrier_share_first_value", "revenue_vs_traffic",
        "revenue_traffic_correlation")},
    **{n: getattr(listings, n) for n in ("metric_catalog", "country_count", "fleet_listing", "fleet_by_manufacturer")},
    "one_stop_connections": network.one_stop_connections,
}


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, round(v, 6))
    if isinstance(v, decimal.Decimal):
        return (1, round(float(v), 6))
    if isinstance(v, (bool, int)):
        return (1, int(v))
    if isinstance(v, datetime.datetime):
        return (2, v.date().isoformat())
    if isinstance(v, datetime.date):
        return (2, v.isoformat())
    return (3, str(v))


def same_rows(got, expected) -> bool:
    a = sorted(tuple(_norm(v) for v in r) for r in got)
    b = sorted(tuple(_norm(v) for v in r) for r in expected)
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, w in zip(x, y):
            if u == w:
                continue
            if u[0] == w[0] == 1 and abs(float(u[1]) - float(w[1])) <= 1e-6 * max(1.0, abs(float(u[1]))):
                continue
            return False
    return True


@pytest.fixture(scope="module")
def duck(sf_small):
    return duck_over(sf_small)


def test_metric_names_match_with_their_accents(spark):
    # Made-up figures: a metric spelt with an accent is another metric.
    tables = {
        "dim_metric": [(1, "REVENUE", "Financial"), (2, "Révenue", "Other")],
        "fact_airline_financials": [(1, 20200101, 1, decimal.Decimal(5), "USD"), (2, 20200101, 2, decimal.Decimal(7), "USD")],
    }
    w = Warehouse.from_tables(spark, {t: spark.createDataFrame(rows, TABLE_SCHEMAS[t]) for t, rows in tables.items()})
    assert [(r.year, r.revenue) for r in financials.revenue_vs_loss(w).collect()] == [(2020, 5)]
