"""Listings of the metric, country and aircraft dimensions, and the size of the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmart.functions.text import ci_ai
from airmart.plans.reports.common import with_year


def metric_catalog(w) -> DataFrame:
    """Metrics with their categories, by category then name."""
    return (
        w["dim_metric"].select("metric_name", "metric_category").distinct().orderBy("metric_category", "metric_name")
    )


def country_count(w) -> DataFrame:
    """Number of distinct country names (ignoring case and accents)."""
    return w["dim_country"].agg(F.count_distinct(ci_ai("country_name")).cast("bigint").alias("number_of_countries"))


def fleet_listing(w) -> DataFrame:
    """Aircraft models by manufacturer, largest seating first."""
    return (
        w["dim_aircraft"]
        .select("manufacturer", "aircraft_model", "seat_capacity")
        .orderBy(
            F.col("manufacturer").asc_nulls_first(),
            F.col("seat_capacity").desc_nulls_last(),
            F.col("aircraft_model").asc(),
        )
    )


def fleet_by_manufacturer(w) -> DataFrame:
    """Number of models and mean seating per manufacturer."""
    return (
        w["dim_aircraft"]
        .groupBy(ci_ai("manufacturer").alias("_k"))
        .agg(
            F.min("manufacturer").alias("manufacturer"),
            F.count(F.lit(1)).cast("bigint").alias("total_aircraft"),
            F.avg("seat_capacity").cast("double").alias("avg_seat_capacity"),
        )
        .select("manufacturer", "total_aircraft", "avg_seat_capacity")
        .orderBy(F.col("total_aircraft").desc(), F.col("manufacturer").asc_nulls_first())
    )


def fact_totals(w) -> DataFrame:
    """Rows and total figure of each fact table by year: passengers, or the amount for financials."""
    figures = {"fact_passenger_movements": "passengers", "fact_airline_financials": "value", "fact_world_transport_stats": "passengers"}
    parts = [
        with_year(w[fact]).groupBy("year").agg(F.count(F.lit(1)).alias("row_count"), F.sum(figure).cast("decimal(38,2)").alias("total"))
        .select(F.lit(fact).alias("table_name"), "year", "row_count", "total")
        for fact, figure in figures.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
