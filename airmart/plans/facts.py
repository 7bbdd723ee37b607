"""Fact jobs: staged rows with natural keys swapped for surrogate keys.

Facts are rebuilt in full from staging on every run.  Joins to the
dimensions are plain equi-joins on the normalised natural key; the
dimensions are small, so adaptive execution broadcasts them when their
measured size is under the broadcast threshold and keeps a shuffle join
otherwise (with skew splitting for a hot airport).

A movement without an airport keeps a NULL ``airport_key``.  Financial and
country rows must resolve their metric and country: with ``strict`` (the
fact jobs and the load) a row that does not fails the job, so nothing is
written and the previous fact stays; without it (reports planned straight
from raw sources) such rows are left out, as the reports' inner joins to
the dimension would leave them out anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmart.functions.calendar import annual_date_key
from airmart.functions.text import ci_ai
from airmart.operators.lookup import require_present


def build_fact_movements(movements: DataFrame, dim_airport: DataFrame) -> DataFrame:
    keys = dim_airport.select(F.lower("iata_code").alias("_code"), "airport_key")
    return (
        movements.withColumn("_code", F.lower("airport_iata"))
        .join(keys, "_code", "left")
        .select("movement_id", "date_key", "airport_key", "passengers", "aircraft_movements")
    )


def _resolved(joined: DataFrame, unresolved: str, checks: dict[str, tuple]) -> list:
    if unresolved == "fail":
        return [require_present(expr, message).alias(name) for name, (expr, message) in checks.items()]
    return [expr.alias(name) for name, (expr, _message) in checks.items()]


def build_fact_financials(financials: DataFrame, dim_metric: DataFrame, unresolved: str = "fail") -> DataFrame:
    keys = dim_metric.select(ci_ai("metric_name").alias("_k"), "metric_key")
    joined = financials.withColumn("_k", ci_ai("metric")).join(keys, "_k", "inner" if unresolved == "drop" else "left")
    date_key, metric_key = _resolved(
        joined,
        unresolved,
        {
            "date_key": (annual_date_key("year"), "financial year has no date key"),
            "metric_key": (F.col("metric_key"), "financial row has no metric in dim_metric"),
        },
    )
    return joined.select("financial_id", date_key, metric_key, "value", "currency")


def build_fact_country_traffic(country_traffic: DataFrame, dim_country: DataFrame, unresolved: str = "fail") -> DataFrame:
    keys = dim_country.select(ci_ai("country_code").alias("_k"), "country_key")
    joined = country_traffic.withColumn("_k", ci_ai("country_code")).join(keys, "_k", "inner" if unresolved == "drop" else "left")
    date_key, country_key = _resolved(
        joined,
        unresolved,
        {
            "date_key": (annual_date_key("year"), "country year has no date key"),
            "country_key": (F.col("country_key"), "country row has no country in dim_country"),
        },
    )
    return joined.select(F.col("transport_id").alias("stat_id"), date_key, country_key, "passengers")
