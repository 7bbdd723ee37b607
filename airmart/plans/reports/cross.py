"""Reports that combine facts.

Each fact is aggregated to one row per year before the facts meet, so no
join ever pairs fact rows with fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmart.plans.reports.common import is_metric, ratio, same_name, scalar
from airmart.plans.reports.countries import HOME
from airmart.plans.reports.financials import _rows as financial_rows



def _yearly_traffic(w) -> DataFrame:
    per_date = w["fact_passenger_movements"].groupBy("date_key").agg(F.sum(F.col("passengers")).alias("p"))
    return per_date.join(w["dim_date"].select("date_key", "year"), "date_key").groupBy("year").agg(
        F.sum("p").cast("bigint").alias("total_passengers")
    )


def reconcile_sources(w, home: str = HOME) -> DataFrame:
    """Yearly airport totals against home's reported rows, years from either
    side kept (full outer match on year)."""
    caa = _yearly_traffic(w).select("year", F.col("total_passengers").alias("caa_passengers"))
    wb = (
        w["fact_world_transport_stats"]
        .join(w["dim_country"].where(same_name("country_name", home)).select("country_key"), "country_key")
        .join(w["dim_date"].select("date_key", "year"), "date_key")
        .select("year", F.col("passengers").alias("wb_passengers"))
    )
    return (
        caa.join(wb, "year", "full")
        .select(
            "year",
            "caa_passengers",
            "wb_passengers",
            (F.col("caa_passengers") - F.col("wb_passengers")).alias("difference"),
        )
        .orderBy("year", "wb_passengers")
    )


def _traffic_in(w, year: int):
    in_year = w["fact_passenger_movements"].where(F.col("date_key").between(year * 10000 + 101, year * 10000 + 1231))
    per_date = in_year.groupBy("date_key").agg(F.sum(F.col("passengers")).alias("p"))
    yearly = per_date.join(w["dim_date"].where(F.col("year") == year).select("date_key"), "date_key")
    return scalar(yearly.agg(F.sum("p").cast("bigint")))


def carrier_share(w, year: int = 2022) -> DataFrame:
    """Carrier passengers as a percentage of all airport passengers in a year;
    0 carrier passengers when none are reported, 1 airport passenger when
    there is no traffic figure."""
    rows = financial_rows(w).where((F.col("year") == year) & is_metric("Passengers"))
    carried = rows.agg(F.coalesce(F.sum("value"), F.lit(0)).alias("a"))
    airport = F.coalesce(_traffic_in(w, year), F.lit(1))
    return carried.select((ratio(F.col("a"), airport) * F.lit(100.0)).alias("carrier_passenger_share"))


def carrier_share_first_value(w, year: int = 2022) -> DataFrame:
    """As ``carrier_share`` from one reported figure (the smallest) and no
    defaults."""
    rows = financial_rows(w).where((F.col("year") == year) & is_metric("Passengers"))
    first = rows.agg(F.min("value").alias("a"))
    return first.select((ratio(F.col("a"), _traffic_in(w, year)) * F.lit(100.0)).alias("carrier_passenger_share"))


def revenue_vs_traffic(w) -> DataFrame:
    """Yearly revenue beside yearly airport passengers, years in both."""
    revenue = (
        financial_rows(w)
        .where(is_metric("Revenue"))
        .groupBy("year")
        .agg(F.sum("value").cast("decimal(30,2)").alias("total_revenue"))
    )
    return revenue.join(_yearly_traffic(w), "year").select("year", "total_revenue", "total_passengers").orderBy("year")


def revenue_traffic_correlation(w) -> DataFrame:
    """Pearson correlation of yearly revenue with yearly airport passengers.

    NULL with fewer than two years or when either series is constant.
    """
    pairs = revenue_vs_traffic(w).where(F.col("total_revenue").isNotNull() & F.col("total_passengers").isNotNull())
    x = F.col("total_revenue").cast("double")
    y = F.col("total_passengers").cast("double")
    n = F.count(F.lit(1))
    defined = (n >= 2) & (F.var_pop(x) > 0) & (F.var_pop(y) > 0)
    return pairs.agg(n.cast("bigint").alias("years"), F.when(defined, F.corr(x, y)).alias("correlation"))
