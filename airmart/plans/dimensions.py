"""Dimension jobs: insert-only members with stable surrogate keys.

Every builder takes the staged rows and the dimension as it stands
(``existing``, possibly empty).  Existing rows are returned unchanged, keys
included; new natural keys are appended with keys above the current maximum,
numbered in the order of their natural key, so a rerun on the same input
adds nothing and changes nothing.

Text natural keys compare the way the warehouse's collation does: airport
codes ignoring case, country codes and names, metric names and aircraft
models ignoring case and accents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmart.functions.calendar import annual_date_key, calendar_columns
from airmart.functions.text import ci_ai
from airmart.operators.dedup import first_per_group
from airmart.operators.dimension import append_new_members, greedy_unique_members
from airmart.operators.materialize import materialize
from airmart.schemas import TABLE_SCHEMAS

# Metric categories, by metric name compared ignoring case.
FINANCIAL_METRICS = ("Revenue", "Operating Loss", "Cargo Revenue")
OPERATIONAL_METRICS = ("Passengers", "Aircraft Fleet", "Employee Count", "Passenger Load Factor")


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], TABLE_SCHEMAS[table])


def _columns(table: str) -> list[str]:
    return TABLE_SCHEMAS[table].fieldNames()


def _existing(spark: SparkSession, existing: DataFrame | None, table: str) -> DataFrame:
    if existing is None:
        return empty_table(spark, table)
    return existing.select(*[F.col(f.name).cast(f.dataType) for f in TABLE_SCHEMAS[table].fields])


def build_dim_date(
    movements: DataFrame, financials: DataFrame, country_traffic: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Sparse calendar: every observed traffic date and 1 January of every
    reported year, with calendar attributes; no gap filling."""
    spark = movements.sparkSession
    existing = _existing(spark, existing, "dim_date")
    keys = (
        movements.select(F.col("date_key"))
        .unionByName(financials.select(annual_date_key("year").alias("date_key")))
        .unionByName(country_traffic.select(annual_date_key("year").alias("date_key")))
        .where(F.col("date_key").isNotNull())
        .distinct()
    )
    new = keys.join(existing.select("date_key"), "date_key", "left_anti")
    rows = new.select(*calendar_columns("date_key")).where(F.col("full_date").isNotNull())
    return existing.unionByName(rows.select(*_columns("dim_date")))


def first_seen(movements: DataFrame, existing: DataFrame) -> DataFrame:
    """The earliest traffic row of every airport code that isn't in the dimension yet.

    A hash aggregate finds one row id per code (ids follow source file and row
    order).  These few ids are stored, so Spark knows their size and sends them
    to the traffic rows instead of shuffling those.
    """
    seen = movements.where(F.col("airport_iata").isNotNull()).select(
        F.lower("airport_iata").alias("_code"), "movement_id", "airport_iata", "country"
    )
    known = existing.select(F.lower("iata_code").alias("_code"))
    earliest = seen.groupBy("_code").agg(F.min("movement_id").alias("movement_id")).join(known, "_code", "left_anti")
    return seen.join(materialize(earliest), ["_code", "movement_id"], "left_semi")


def build_dim_airport(movements: DataFrame, airports: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Airports: every code seen in traffic rows, once, ignoring case.

    A new code takes its spelling and country from its earliest traffic row
    (by source file and row), and its name and city from the first airport
    list row with the same code ignoring case.  Codes already in the
    dimension, in any case, are skipped.
    """
    spark = movements.sparkSession
    existing = _existing(spark, existing, "dim_airport")
    new = first_seen(movements, existing)
    listed = first_per_group(
        airports.where(F.col("iata_code").isNotNull()),
        [F.lower("iata_code")],
        ["list_position"],
        ["airport_name", "city"],
        key_names=["_code"],
    ).select("_code", "airport_name", "city")
    new = new.join(listed, "_code", "left").select(
        F.col("airport_iata").alias("iata_code"), "airport_name", "city", "country", "_code"
    )
    return append_new_members(existing, new, "airport_key", ["_code", "iata_code"], _columns("dim_airport"))


def build_dim_country(country_traffic: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Countries under two unique keys, code and name.

    Candidates are the distinct (code, name) pairs with a code, taken in
    order of code, then name (NULL names last); a candidate whose code, or
    non-NULL name, equals that of a member already present (ignoring case and
    accents) is skipped.
    """
    spark = country_traffic.sparkSession
    existing = _existing(spark, existing, "dim_country")

    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumn("_k_code", ci_ai("country_code")).withColumn("_k_name", ci_ai("country_name"))

    candidates = keyed(
        country_traffic.where(F.col("country_code").isNotNull()).select("country_code", "country_name").distinct()
    ).withColumn(
        "_order",
        F.struct(
            F.col("country_code").alias("c"),
            F.col("country_name").isNull().alias("n0"),
            F.col("country_name").alias("n"),
        ),
    )
    accepted = greedy_unique_members(keyed(existing), candidates, ["_k_code", "_k_name"], "_order")
    return append_new_members(existing, accepted, "country_key", ["_order"], _columns("dim_country"))


def metric_category(name) -> F.Column:
    lowered = F.lower(name)
    return (
        F.when(lowered.isin(*[m.lower() for m in FINANCIAL_METRICS]), F.lit("Financial"))
        .when(lowered.isin(*[m.lower() for m in OPERATIONAL_METRICS]), F.lit("Operational"))
        .otherwise(F.lit("Other"))
    )


def build_dim_metric(financials: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Metrics: one member per name ignoring case and accents, spelled as the
    smallest spelling, with a fixed category."""
    spark = financials.sparkSession
    existing = _existing(spark, existing, "dim_metric")
    names = (
        financials.where(F.col("metric").isNotNull())
        .groupBy(ci_ai("metric").alias("_k"))
        .agg(F.min("metric").alias("metric_name"))
    )
    known = existing.select(ci_ai("metric_name").alias("_k"))
    new = names.join(known, "_k", "left_anti").withColumn("metric_category", metric_category(F.col("metric_name")))
    return append_new_members(existing, new, "metric_key", ["metric_name"], _columns("dim_metric"))


def build_dim_aircraft(aircraft: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Aircraft: one member per model ignoring case and accents; the member's
    row is the first by (model, manufacturer, seats, engine), NULLs last."""
    spark = aircraft.sparkSession
    existing = _existing(spark, existing, "dim_aircraft")
    first = first_per_group(
        aircraft.where(F.col("aircraft_model").isNotNull()),
        [ci_ai("aircraft_model")],
        ["aircraft_model", "manufacturer", "seat_capacity", "engine_type"],
        key_names=["_k"],
    )
    known = existing.select(ci_ai("aircraft_model").alias("_k"))
    new = first.join(known, "_k", "left_anti")
    return append_new_members(existing, new, "aircraft_key", ["aircraft_model"], _columns("dim_aircraft"))
