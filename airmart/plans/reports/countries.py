"""Country comparison reports over the world transport fact.

Country names match ignoring case and accents.  "Latest year" has two
meanings: the latest year with country figures (``*_fact_year``) and the
latest year of the warehouse calendar, which also holds traffic and
financial dates (``*_calendar_year``); the latter is empty when another
source runs later than the country figures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airmart.plans.reports.common import latest_calendar_year, name_in, ratio, rounded, same_name, scalar, with_year

PEERS = ("Tavaria", "Velmoria", "Quessa", "Brannock Islands")
PEERS_WITH_LATEST = ("Tavaria", "Velmoria", "Quessa", "Brannock Islands", "Sorvel")
HOME = "Tavaria"
NEIGHBOURS = ("Tavaria", "Velmoria", "Quessa")


def _rows(w, with_date: bool = True) -> DataFrame:
    rows = w["fact_world_transport_stats"].join(
        w["dim_country"].select("country_key", "country_name"), "country_key"
    )
    if with_date:
        rows = with_year(rows)
    return rows


def peer_series(w, countries: Sequence[str] = PEERS) -> DataFrame:
    """Yearly passengers of the home country and peers, as detail rows."""
    return (
        _rows(w)
        .where(name_in("country_name", countries))
        .select("year", F.col("country_name").alias("country"), F.col("passengers").alias("total_passengers"))
        .orderBy("country", "year", "total_passengers")
    )


def fastest_growing_countries(w, year: int = 2022, n: int = 10) -> DataFrame:
    """Top growth in one year against each country's previous figure.

    The previous figure is the preceding row of the same country by year,
    then passengers; it need not be the year before.
    """
    by_country = Window.partitionBy("country_name").orderBy(F.col("year"), F.col("passengers").asc_nulls_first())
    rows = _rows(w).withColumn("prev_year", F.lag("passengers").over(by_country))
    return (
        rows.where((F.col("year") == year) & (F.col("prev_year") > 0))
        .select(
            "country_name",
            "passengers",
            "prev_year",
            ratio((F.col("passengers") - F.col("prev_year")) * F.lit(100.0), F.col("prev_year")).alias(
                "growth_percentage"
            ),
        )
        .orderBy(F.col("growth_percentage").desc_nulls_last(), F.col("country_name").asc(), "passengers")
        .limit(n)
    )


def regional_share(
    w, home: str = HOME, countries: Sequence[str] = NEIGHBOURS, year: int = 2022
) -> DataFrame:
    """The home country's single figure as a percentage of the listed
    countries' total in one year; fails when home has two figures.

    One aggregate over the year's rows: home's row count and value, and the
    listed countries' sum.
    """
    rows = _rows(w).where(F.col("year") == year)
    is_home = same_name("country_name", home)
    home_rows = F.count(F.when(is_home, F.lit(1)))
    home_value = F.max(F.when(is_home, F.col("passengers")))
    total = F.sum(F.when(name_in("country_name", countries), F.col("passengers")))
    error = F.raise_error(F.lit(f"{home} has more than one passenger figure in {year}"))
    share = F.when(F.col("n") > 1, error).otherwise(ratio(F.col("own") * F.lit(100.0), F.col("total")))
    return rows.agg(home_rows.alias("n"), home_value.alias("own"), total.alias("total")).select(share.alias("home_percentage"))


def countries_missing_year(w, present: int = 2018, missing: int = 2019) -> DataFrame:
    """Countries with a row in ``present`` and no row at all in ``missing``."""
    rows = _rows(w)
    absent = rows.where(F.col("year") == missing).select("country_key")
    return rows.where(F.col("year") == present).join(absent, "country_key", "left_anti").select("country_name")


def _latest_fact_year(w) -> Column:
    return scalar(with_year(w["fact_world_transport_stats"]).agg(F.max("year")))


def _peers_in(w, year: Column, countries: Sequence[str]) -> DataFrame:
    return (
        _rows(w)
        .where((F.col("year") == year) & name_in("country_name", countries))
        .select("country_name", "passengers")
        .orderBy(F.col("passengers").desc_nulls_last(), "country_name")
    )


def peers_latest_fact_year(w, countries: Sequence[str] = PEERS_WITH_LATEST) -> DataFrame:
    """Listed countries' passengers in the latest year with country figures."""
    return _peers_in(w, _latest_fact_year(w), countries)


def peers_latest_calendar_year(w, countries: Sequence[str] = PEERS_WITH_LATEST) -> DataFrame:
    """Listed countries' passengers in the calendar's latest year."""
    return _peers_in(w, latest_calendar_year(w), countries)


def _top_in(w, year: Column, n: int) -> DataFrame:
    return (
        _rows(w)
        .where(F.col("year") == year)
        .select("country_name", "passengers")
        .orderBy(F.col("passengers").desc_nulls_last(), F.col("country_name").asc_nulls_last())
        .limit(n)
    )


def top_countries_latest_fact_year(w, n: int = 10) -> DataFrame:
    """Top ``n`` country rows in the latest year with country figures."""
    return _top_in(w, _latest_fact_year(w), n)


def top_countries_latest_calendar_year(w, n: int = 10) -> DataFrame:
    """Top ``n`` country rows in the calendar's latest year."""
    return _top_in(w, latest_calendar_year(w), n)


def country_vs_world(w, home: str = HOME, years: int = 10) -> DataFrame:
    """Home's mean yearly passengers beside the rounded mean of all rows."""
    rows = _rows(w).where(F.col("year") > latest_calendar_year(w) - years)
    is_home = same_name("country_name", home)
    world_sum = F.sum("passengers").cast("decimal(30,0)")
    world_n = F.count("passengers").cast("decimal(20,0)")
    return (
        rows.groupBy("year")
        .agg(
            F.avg(F.when(is_home, F.col("passengers"))).cast("double").alias("home_passengers"),
            rounded(F.try_divide(world_sum, world_n), 0).alias("world_avg_passengers"),
        )
        .orderBy("year")
    )


def country_totals(w) -> DataFrame:
    """All-time passengers per country name, largest first."""
    return (
        _rows(w, with_date=False)
        .groupBy("country_name")
        .agg(F.sum("passengers").cast("bigint").alias("total_passengers_all_time"))
        .orderBy(F.col("total_passengers_all_time").desc_nulls_last(), F.col("country_name").asc_nulls_first())
    )
