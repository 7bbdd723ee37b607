"""Carrier financial and operational reports over the financial fact.

The fact is long-form: one row per reported figure, so money, head counts
and ratios share the ``value`` column, and currencies are added together
unconverted wherever a report sums across them.  Metric names match
ignoring case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airmart.plans.reports.common import (
    is_metric,
    latest_calendar_year,
    ratio,
    rounded_percentage,
    scalar,
    sum_or_zero,
    with_year,
)

MONEY_SUM = "decimal(30,2)"


def _rows(w, with_date: bool = True) -> DataFrame:
    """Fact rows with metric name and category (and year)."""
    rows = w["fact_airline_financials"].join(
        w["dim_metric"].select("metric_key", "metric_name", "metric_category"), "metric_key"
    )
    if with_date:
        rows = with_year(rows)
    return rows


def metrics_for_years(w, years: Sequence[int] = (2022, 2023)) -> DataFrame:
    """Detail rows of chosen years."""
    return (
        _rows(w)
        .where(F.col("year").isin(*years))
        .select("year", F.col("metric_name").alias("metric"), "value", "currency")
        .orderBy("year", "metric", "value", "currency")
    )


def _figures(w, **metrics: str) -> DataFrame:
    """Fact rows with their year and one flag per metric.

    Names are compared in the metric table, once per metric instead of once
    per figure.
    """
    flags = w["dim_metric"].select("metric_key", "metric_category", *[is_metric(m).alias(c) for c, m in metrics.items()])
    return with_year(w["fact_airline_financials"].join(flags, "metric_key"))


def _revenue_and_loss(w, revenue: str, loss: str, only: Column | None = None) -> DataFrame:
    rows = _figures(w, is_revenue="Revenue", is_loss="Operating Loss")
    return (
        (rows if only is None else rows.where(only))
        .groupBy("year")
        .agg(
            sum_or_zero(F.col("is_revenue"), F.col("value")).cast(MONEY_SUM).alias(revenue),
            sum_or_zero(F.col("is_loss"), F.col("value")).cast(MONEY_SUM).alias(loss),
        )
        .orderBy("year")
    )


def revenue_vs_loss(w) -> DataFrame:
    """Yearly revenue beside operating loss, every year with a figure."""
    return _revenue_and_loss(w, "revenue", "operating_loss")


def revenue_vs_loss_in_currencies(w, currencies: Sequence[str] = ("LKR", "USD")) -> DataFrame:
    """As ``revenue_vs_loss`` over rows in the listed currencies only."""
    return _revenue_and_loss(w, "total_revenue", "total_operating_loss", F.col("currency").isin(*currencies))


def revenue_vs_loss_financial(w) -> DataFrame:
    """As ``revenue_vs_loss`` over Financial-category metrics only."""
    return _revenue_and_loss(w, "total_revenue", "operating_loss", F.col("metric_category") == "Financial")


def operational_metrics(w, year: int = 2022) -> DataFrame:
    """Operational figures of one year, one row per figure."""
    return (
        _rows(w)
        .where((F.col("metric_category") == "Operational") & (F.col("year") == year))
        .select("metric_name", "value")
        .orderBy("metric_name", "value")
    )


def latest_operational_metrics(w) -> DataFrame:
    """Operational figures of the latest year that has any carrier figure."""
    rows = _rows(w)
    latest = scalar(rows.agg(F.max("year")))
    return (
        rows.where((F.col("metric_category") == "Operational") & (F.col("year") == latest))
        .select("metric_name", "value")
        .orderBy("metric_name", "value")
    )


def financial_totals_in_currency(w, currency: str = "USD") -> DataFrame:
    """Total of each Financial-category metric recorded in one currency."""
    return (
        _rows(w, with_date=False)
        .where((F.col("metric_category") == "Financial") & (F.col("currency") == currency))
        .groupBy("metric_name")
        .agg(F.sum(F.col("value")).cast(MONEY_SUM).alias("total_usd_value"))
        .orderBy("metric_name")
    )


def rows_in_currency(w, currency: str = "USD") -> DataFrame:
    """All figures recorded in one currency, as detail rows."""
    return (
        _rows(w)
        .where(F.col("currency") == currency)
        .select("year", "metric_name", "value", "currency")
        .orderBy("year", "metric_name", "value")
    )


def revenue_per_passenger(w, year: int = 2023, currency: str = "LKR") -> DataFrame:
    """Summed revenue over summed carried passengers for one year and
    currency (head counts carry a currency tag too)."""
    rows = _figures(w, is_revenue="Revenue", is_passengers="Passengers")
    revenue, passengers = (F.sum(F.when(F.col(c), F.col("value"))) for c in ("is_revenue", "is_passengers"))
    rows = rows.where((F.col("year") == year) & (F.col("currency") == currency))
    return rows.agg(ratio(revenue, passengers).alias("lkr_revenue_per_passenger"))


def revenue_per_passenger_strict(w, year: int = 2023, currency: str = "LKR") -> DataFrame:
    """Revenue per passenger from single figures; fails when either metric
    has two or more figures, NULL when either has none."""
    rows = _figures(w, is_Revenue="Revenue", is_Passengers="Passengers")
    rows = rows.where((F.col("year") == year) & (F.col("currency") == currency))

    def figures(metric: str) -> list[Column]:
        own = F.when(F.col(f"is_{metric}"), F.struct("value"))
        return [F.count(own).alias(f"n_{metric}"), F.max(own)["value"].alias(metric)]

    # Both counts are tested before anything is divided: a missing figure on
    # one side must not hide an ambiguous one on the other.
    value = ratio(F.col("Revenue"), F.col("Passengers"))
    for metric in ("Revenue", "Passengers"):
        error = F.raise_error(F.lit(f"more than one {metric} figure for the year"))
        value = F.when(F.col(f"n_{metric}") > 1, error).otherwise(value)
    return rows.agg(*figures("Revenue"), *figures("Passengers")).select(value.alias("lkr_revenue_per_passenger"))


def employee_trend(w) -> DataFrame:
    """Employee count figures by year."""
    return (
        _rows(w)
        .where(is_metric("Employee Count"))
        .select("year", F.col("value").alias("employee_count"))
        .orderBy("year", "employee_count")
    )


def average_load_factor(w, years: int = 5) -> DataFrame:
    """Mean passenger load factor over the calendar's most recent years."""
    rows = _rows(w).where(is_metric("Passenger Load Factor") & (F.col("year") > latest_calendar_year(w) - years))
    return rows.agg(F.avg(F.col("value")).cast("double").alias("average_load_factor"))


def cargo_revenue_share(w) -> DataFrame:
    """Cargo revenue as a percentage of passenger revenue, per year."""
    return (
        _figures(w, is_revenue="Revenue", is_cargo="Cargo Revenue")
        .groupBy("year")
        .agg(
            sum_or_zero(F.col("is_revenue"), F.col("value")).cast(MONEY_SUM).alias("passenger_revenue"),
            sum_or_zero(F.col("is_cargo"), F.col("value")).cast(MONEY_SUM).alias("cargo_revenue"),
        )
        .where(F.col("passenger_revenue") > 0)
        .select(
            "year",
            "passenger_revenue",
            "cargo_revenue",
            rounded_percentage(F.col("cargo_revenue"), F.col("passenger_revenue")).alias(
                "cargo_as_pct_of_passenger_revenue"
            ),
        )
        .orderBy("year")
    )


def worst_loss_year(w) -> DataFrame:
    """The year of the single lowest operating loss figure."""
    return (
        _rows(w)
        .where(is_metric("Operating Loss"))
        .orderBy(F.col("value").asc(), F.col("year").asc())
        .limit(1)
        .select("year", F.col("value").alias("operating_loss"))
    )
