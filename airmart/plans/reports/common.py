"""Helpers shared by the reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airmart.functions.text import ci_ai


def same_code(col: Column | str, code: str) -> Column:
    """An airport code equal to ``code`` ignoring case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c) == F.lower(F.lit(code))


def same_name(col: Column | str, name: str) -> Column:
    """A name equal to ``name`` ignoring case and accents."""
    return ci_ai(col) == ci_ai(F.lit(name))


def is_metric(name: str) -> Column:
    """A metric name equal to ``name`` ignoring case, as metric categories are given; accents count."""
    return F.lower("metric_name") == name.lower()


def name_in(col: Column | str, names: Iterable[str]) -> Column:
    """A name equal to one of ``names`` ignoring case and accents."""
    return ci_ai(col).isin(*[ci_ai(F.lit(n)) for n in names])


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL when either is NULL or
    the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_percentage(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``numerator * 100 / denominator``, rounded once, half away from zero.

    The quotient is found by whole-number division, so no digit is lost before
    it is rounded: 12.3449999 gives 12.34.  NULL when the denominator is 0 or
    either side is NULL.
    """
    n, d = numerator.cast("decimal(28,2)"), denominator.cast("decimal(28,2)")
    twice = F.abs(d) * F.lit(2)
    scaled = F.abs(n) * F.lit(200 * 10**places) + F.abs(d)
    steps = ((scaled - scaled % twice) / twice).cast("double") / F.lit(float(10**places))
    return F.when(d != 0, F.when((n < 0) != (d < 0), -steps).otherwise(steps))


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` in decimal arithmetic."""
    return F.try_divide(numerator.cast("decimal(28,2)"), denominator.cast("decimal(28,2)"))


def rounded(value: Column, places: int) -> Column:
    """Round half away from zero; returns a double."""
    return F.round(value, places).cast("double")


def with_year(facts: DataFrame) -> DataFrame:
    """Fact rows that have a date, with its ``year``, which the key itself gives."""
    return facts.where(F.col("date_key").isNotNull()).withColumn("year", F.floor(F.col("date_key") / 10000).cast("int"))


def scalar(df: DataFrame) -> Column:
    """The single value of a one-row, one-column DataFrame, as a column.

    Planned as an uncorrelated scalar subquery: NULL when ``df`` is empty
    and an error when it has more than one row.
    """
    return df.scalar()


def latest_calendar_year(w) -> Column:
    """The largest year of the date dimension (dates from every source)."""
    return scalar(w["dim_date"].agg(F.max("year")))


def sum_or_zero(cond: Column, value: Column) -> Column:
    """Sum of ``value`` over rows meeting ``cond``; 0 when there are none."""
    return F.sum(F.when(cond, value).otherwise(F.lit(0)))
