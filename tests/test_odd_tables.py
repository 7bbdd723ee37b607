"""Cleaning over the odd tables (nulls, repeated rows, repeated keys),
against the DuckDB restatement."""

from __future__ import annotations

import os

import pytest

from airmart import jobs
from airmart.plans import warehouse_sql
from airmart.plans.reports import report_sql

from tests.conftest import duck_over
from tests.test_reports import same_rows

CHECKS = {
    "parse_money_values": (jobs.parse_money_values, warehouse_sql.PARSE_MONEY_VALUES_SQL),
    "parse_period_values": (jobs.parse_period_values, warehouse_sql.PARSE_PERIOD_VALUES_SQL),
    "parse_count_values": (jobs.parse_count_values, warehouse_sql.PARSE_COUNT_VALUES_SQL),
    "reconcile_daily_monthly": (jobs.reconcile_daily_monthly, warehouse_sql.RECONCILE_DAILY_MONTHLY_SQL),
    "dashboard_traffic_extract": (jobs.dashboard_traffic_extract, report_sql.DASHBOARD_TRAFFIC_EXTRACT_SQL),
    "forecast_airport_traffic": (jobs.forecast_airport_traffic, report_sql.FORECAST_AIRPORT_TRAFFIC_SQL),
    "load_staging_airports": (jobs.load_staging_airports, report_sql.LOAD_STAGING_AIRPORTS_SQL),
    "load_staging_routes": (jobs.load_staging_routes, report_sql.LOAD_STAGING_ROUTES_SQL),
    "build_dim_country": (jobs.build_dim_country, report_sql.BUILD_DIM_COUNTRY_SQL),
}


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale folders")
    return path


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_odd_tables_match_sql(spark, odd_dir, name):
    job, sql = CHECKS[name]
    expected = duck_over(odd_dir).execute(sql).fetchall()
    got = [tuple(r) for r in job(spark, odd_dir).collect()]
    assert same_rows(got, expected)


def test_unresolvable_financial_rows_fail_the_fact_job(spark, odd_dir):
    con = duck_over(odd_dir)
    missing = con.execute(
        "SELECT count(*) FROM financials_raw WHERE metric IS NULL OR trim(metric) IN ('', 'nan')"
    ).fetchone()[0]
    if missing:
        with pytest.raises(Exception):
            jobs.build_fact_financials(spark, odd_dir).collect()
    # Reports read only the rows that resolve, so they still answer.
    assert jobs.revenue_vs_loss(spark, odd_dir).count() > 0
