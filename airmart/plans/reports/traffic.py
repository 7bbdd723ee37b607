"""Airport traffic reports over the passenger movement fact.

Movement figures are daily or monthly: a monthly figure sits on the first of
its month, so reports that read dates as days (weekend split, busiest days)
treat it as that day.  ``airport`` parameters match codes ignoring case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airmart.functions.text import ci_ai
from airmart.plans.reports.common import (
    exact_ratio,
    rounded_percentage,
    latest_calendar_year,
    ratio,
    rounded,
    same_code,
    scalar,
)
from airmart.streaming.monthly_totals import monthly_airport_totals


def _facts(w) -> DataFrame:
    return w["fact_passenger_movements"]


def _in_year(facts: DataFrame, year: int) -> DataFrame:
    """Fact rows whose date key falls in ``year``: a literal range on the
    fact's own column, which reaches the Parquet scan and lets row-group
    statistics of date-sorted fact files skip other years."""
    return facts.where(F.col("date_key").between(year * 10000 + 101, year * 10000 + 1231))


def _airport_keys(w, airport: str) -> DataFrame:
    return w["dim_airport"].where(same_code("iata_code", airport)).select("airport_key", "iata_code")


def _per_date(w, facts: DataFrame | None = None, *extra_keys: str) -> DataFrame:
    """Fact sums per date (and extra keys), joined to the calendar."""
    facts = _facts(w) if facts is None else facts
    sums = facts.groupBy("date_key", *extra_keys).agg(
        F.sum(F.col("passengers")).alias("passengers"), F.sum(F.col("aircraft_movements")).alias("aircraft_movements"), F.count(F.lit(1)).alias("rows")
    )
    return sums.join(w["dim_date"], "date_key")


def _per_airport(w, facts: DataFrame | None = None) -> DataFrame:
    """Fact sums per airport member (rows with no airport drop out)."""
    facts = _facts(w) if facts is None else facts
    sums = facts.where(F.col("airport_key").isNotNull()).groupBy("airport_key").agg(
        F.sum(F.col("passengers")).alias("total_passengers"), F.sum(F.col("aircraft_movements")).alias("total_movements")
    )
    return sums.join(w["dim_airport"], "airport_key")


def airport_totals(w) -> DataFrame:
    """Total passengers and movements per airport, busiest first."""
    return _per_airport(w).select(
        F.col("iata_code").alias("airport"),
        "country",
        F.col("total_passengers").cast("bigint").alias("total_passengers"),
        F.col("total_movements").cast("bigint").alias("total_movements"),
    ).orderBy(F.col("total_passengers").desc_nulls_last(), F.col("airport").asc())


def quarterly_traffic(w) -> DataFrame:
    """Passengers per calendar quarter, all traffic rows, in time order."""
    return (
        _per_date(w)
        .groupBy("year", "quarter")
        .agg(F.sum(F.col("passengers")).cast("bigint").alias("total_passengers"))
        .orderBy("year", "quarter")
    )


def monthly_traffic(w, airport: str = "QZH", year: int = 2023) -> DataFrame:
    """Monthly passengers at one airport in one year, in month order."""
    facts = _in_year(_facts(w), year).join(_airport_keys(w, airport).select("airport_key"), "airport_key", "left_semi")
    return (
        _per_date(w, facts)
        .where(F.col("year") == year)
        .groupBy("year", F.col("month").alias("month_number"), "month_name")
        .agg(F.sum(F.col("passengers")).cast("bigint").alias("total_passengers"))
        .orderBy("month_number")
    )


def busiest_months(w, airport: str = "QZH", n: int = 3) -> DataFrame:
    """The ``n`` year-months with most passengers at one airport."""
    facts = _facts(w).join(_airport_keys(w, airport).select("airport_key"), "airport_key", "left_semi")
    return (
        _per_date(w, facts)
        .groupBy("year", "month", "month_name")
        .agg(F.sum(F.col("passengers")).cast("bigint").alias("total_passengers"))
        .orderBy(F.col("total_passengers").desc_nulls_last(), "year", "month_name")
        .limit(n)
        .select("year", "month_name", "total_passengers")
    )


def airport_market_share(w) -> DataFrame:
    """Each airport's percentage of passengers across all known airports."""
    totals = _per_airport(w).select(F.col("iata_code").alias("airport"), "total_passengers")
    grand = scalar(totals.agg(F.sum("total_passengers")))
    return totals.select(
        "airport",
        F.col("total_passengers").cast("bigint").alias("total_passengers"),
        ratio(F.col("total_passengers") * F.lit(100.0), grand).alias("percentage_of_total"),
    ).orderBy(F.col("total_passengers").desc_nulls_last(), "airport")


def passengers_per_movement(w) -> DataFrame:
    """Passengers per aircraft movement at each airport (rows with movements)."""
    facts = _facts(w).where(F.col("aircraft_movements") > 0)
    return (
        _per_airport(w, facts)
        .select(
            F.col("iata_code").alias("airport"),
            ratio(F.col("total_passengers"), F.col("total_movements")).alias("avg_passengers_per_movement"),
        )
        .orderBy(F.col("avg_passengers_per_movement").desc_nulls_last(), "airport")
    )


def _yearly_with_previous(yearly: DataFrame, default: Column | None = None) -> DataFrame:
    """Add the previous present year's total.  One row per year, so the
    ordered window sees a handful of rows."""
    prev = F.lag("total_passengers", 1).over(Window.orderBy("year"))
    if default is not None:
        first = F.lag("year", 1).over(Window.orderBy("year")).isNull()
        prev = F.when(first, default).otherwise(prev)
    return yearly.withColumn("previous_year_passengers", prev.cast("bigint"))


def airport_yoy_growth(w, airport: str = "QZH") -> DataFrame:
    """Growth on the previous year that has data, at one airport."""
    facts = _facts(w).join(_airport_keys(w, airport).select("airport_key"), "airport_key", "left_semi")
    yearly = _per_date(w, facts).groupBy("year").agg(F.sum(F.col("passengers")).cast("bigint").alias("total_passengers"))
    return (
        _yearly_with_previous(yearly)
        .where(F.col("previous_year_passengers") > 0)
        .select(
            "year",
            "total_passengers",
            "previous_year_passengers",
            ratio(
                (F.col("total_passengers") - F.col("previous_year_passengers")) * F.lit(100.0),
                F.col("previous_year_passengers"),
            ).alias("yoy_growth_percentage"),
        )
        .orderBy("year")
    )


def quarter_movements(w, year: int = 2023, quarter: int = 1) -> DataFrame:
    """Aircraft movements per airport in one quarter."""
    dates = w["dim_date"].where((F.col("year") == year) & (F.col("quarter") == quarter)).select("date_key")
    facts = _in_year(_facts(w), year).join(dates, "date_key", "left_semi")
    return _per_airport(w, facts).select(
        F.col("iata_code").alias("airport"), F.col("total_movements").cast("bigint").alias("q1_movements")
    )


def low_traffic_airports(w, year: int = 2023, quarter: int = 1, threshold: int = 1000) -> DataFrame:
    """Airports whose movements in one quarter fall below ``threshold``."""
    return quarter_movements(w, year, quarter).where(F.col("q1_movements") < threshold)


def yearly_traffic(w) -> DataFrame:
    """Passengers per year, all traffic rows."""
    return (
        _per_date(w).groupBy("year").agg(F.sum(F.col("passengers")).cast("bigint").alias("total_passengers")).orderBy("year")
    )


def _by_airport_name(w, facts: DataFrame) -> DataFrame:
    return (
        _per_airport(w, facts)
        .groupBy(ci_ai("airport_name").alias("_k"))
        .agg(
            F.min("airport_name").alias("airport_name"),
            F.sum("total_passengers").alias("total_passengers"),
            F.sum("total_movements").alias("total_movements"),
        )
    )


def airport_totals_by_name(w) -> DataFrame:
    """Passengers per airport name (ignoring case and accents), busiest first."""
    return (
        _by_airport_name(w, _facts(w))
        .select("airport_name", F.col("total_passengers").cast("bigint").alias("total_passengers"))
        .orderBy(F.col("total_passengers").desc_nulls_last(), F.col("airport_name").asc_nulls_first())
    )


def latest_year_monthly_traffic(w, airport: str = "QZH") -> DataFrame:
    """Monthly passengers at one airport in the calendar's latest year."""
    facts = _facts(w).join(_airport_keys(w, airport).select("airport_key"), "airport_key", "left_semi")
    return (
        _per_date(w, facts)
        .where(F.col("year") == latest_calendar_year(w))
        .groupBy("month", "month_name")
        .agg(F.sum(F.col("passengers")).cast("bigint").alias("monthly_passengers"))
        .orderBy("month")
        .select("month_name", "monthly_passengers")
    )


def national_yoy_growth(w) -> DataFrame:
    """Growth of all traffic on the previous year present; every year listed,
    the first with a previous total of 0 and no growth."""
    yearly = _per_date(w).groupBy("year").agg(F.sum(F.col("passengers")).cast("bigint").alias("total_passengers"))
    return (
        _yearly_with_previous(yearly, default=F.lit(0))
        .select(
            "year",
            "total_passengers",
            "previous_year_passengers",
            rounded_percentage(
                F.col("total_passengers") - F.col("previous_year_passengers"), F.col("previous_year_passengers")
            ).alias("growth_percentage"),
        )
        .orderBy("year")
    )


def passengers_per_flight_by_name(w) -> DataFrame:
    """Passengers per movement per airport name, rounded to a whole number."""
    facts = _facts(w).where(F.col("aircraft_movements") > 0)
    return (
        _by_airport_name(w, facts)
        .select(
            "airport_name",
            F.round(exact_ratio(F.col("total_passengers"), F.col("total_movements")), 0)
            .cast("bigint")
            .alias("avg_passengers_per_flight"),
        )
        .orderBy(F.col("avg_passengers_per_flight").desc_nulls_last(), F.col("airport_name").asc_nulls_first())
    )


def _day_type() -> Column:
    return F.when(F.col("is_weekend") == 1, F.lit("Weekend")).otherwise(F.lit("Weekday")).alias("day_type")


def weekend_split(w) -> DataFrame:
    """Passengers on weekend dates against weekday dates."""
    return _per_date(w).groupBy(_day_type()).agg(F.sum(F.col("passengers")).cast("bigint").alias("total_passengers"))


def weekend_split_by_airport(w) -> DataFrame:
    """Weekend and weekday passengers and movements per airport."""
    per_date = _per_date(w, _facts(w).where(F.col("airport_key").isNotNull()), "airport_key")
    return (
        per_date.join(w["dim_airport"].select("airport_key", "iata_code"), "airport_key")
        .groupBy(F.col("iata_code").alias("airport"), _day_type())
        .agg(
            F.sum(F.col("passengers")).cast("bigint").alias("total_passengers"),
            F.sum(F.col("aircraft_movements")).cast("bigint").alias("total_movements"),
        )
        .orderBy(F.col("airport").asc(), F.col("total_passengers").desc_nulls_last(), "day_type")
    )


def busiest_days(w, airport: str = "QZH", n: int = 5) -> DataFrame:
    """The ``n`` single traffic records with most passengers at one airport."""
    facts = _facts(w).join(_airport_keys(w, airport).select("airport_key"), "airport_key", "left_semi")
    return (
        facts.join(w["dim_date"].select("date_key", "full_date"), "date_key")
        .select("full_date", "passengers")
        .orderBy(F.col("passengers").desc_nulls_last(), "full_date")
        .limit(n)
    )


def peak_quarter(w) -> DataFrame:
    """The calendar quarter with the most passengers."""
    return (
        quarterly_traffic(w)
        .orderBy(F.col("total_passengers").desc_nulls_last(), "year", "quarter")
        .limit(1)
        .select("year", "quarter", F.col("total_passengers").alias("quarterly_passengers"))
    )


def traffic_date_range(w) -> DataFrame:
    """First and last date that has a traffic record."""
    dates = _facts(w).select("date_key").distinct().join(w["dim_date"], "date_key")
    return dates.agg(F.min("full_date").alias("first_record"), F.max("full_date").alias("last_record"))


def _hub_yearly(w, airport: str) -> DataFrame:
    facts = _facts(w).where(F.col("airport_key").isNotNull())
    per = _per_date(w, facts, "airport_key").join(w["dim_airport"].select("airport_key", "iata_code"), "airport_key")
    is_hub = same_code("iata_code", airport)
    return per.groupBy("year").agg(
        F.sum(F.col("passengers")).cast("bigint").alias("total_passengers"),
        F.sum(F.when(is_hub, F.col("passengers")).otherwise(F.lit(0))).cast("bigint").alias("hub_passengers"),
    )


def _hub_percentage() -> Column:
    return rounded_percentage(F.col("hub_passengers"), F.col("total_passengers")).alias("hub_percentage")


def hub_share(w, airport: str = "QZH") -> DataFrame:
    """One airport's yearly share of passengers at known airports, for years
    with traffic."""
    return (
        _hub_yearly(w, airport)
        .where(F.col("total_passengers") > 0)
        .select("year", "total_passengers", "hub_passengers", _hub_percentage())
        .orderBy("year")
    )


def hub_share_all_years(w, airport: str = "QZH") -> DataFrame:
    """As ``hub_share`` with every year listed; no share when the total is 0."""
    return (
        _hub_yearly(w, airport).select("year", "total_passengers", "hub_passengers", _hub_percentage()).orderBy("year")
    )


def approx_top_airports(w, n: int = 10) -> DataFrame:
    """The ``n`` busiest airports by passengers, in one pass over the fact.

    Each task keeps one running sum per airport key it sees (a partial
    aggregate, bounded by the number of airports rather than the number of
    rows); the partial sums are merged by key and the top ``n`` are taken
    with a bounded heap.  Only the ``n`` winners are joined to the airport
    dimension for their codes.  The estimates are the exact totals.
    """
    totals = (
        _facts(w)
        .where(F.col("airport_key").isNotNull())
        .groupBy("airport_key")
        .agg(F.sum(F.col("passengers")).alias("estimated_passengers"))
        .where(F.col("estimated_passengers").isNotNull())
    )
    top = totals.orderBy(F.col("estimated_passengers").desc(), "airport_key").limit(n)
    return top.join(w["dim_airport"].select("airport_key", "iata_code"), "airport_key").select(
        F.col("iata_code").alias("airport"), F.col("estimated_passengers").cast("bigint").alias("estimated_passengers")
    )


def dashboard_traffic_extract(w) -> DataFrame:
    """Passengers and movements by place and period, with all subtotals.

    ``place_level`` is airport, country or all and ``time_level`` month, year or
    all; columns that a level doesn't tell apart are NULL.  Rows without an
    airport are one place with a NULL airport and country, and join the
    airports without a country at country level.  Spellings of a country that
    differ in case or accents are one country, shown as the smallest of them.
    """
    month = F.floor(F.col("date_key") / 100).cast("int")
    sums = _facts(w).groupBy("airport_key", month.alias("_month")).agg(
        F.sum("passengers").alias("passengers"), F.sum("aircraft_movements").alias("movements"), F.count(F.lit(1)).alias("rows")
    )
    members = w["dim_airport"].select("airport_key", F.col("iata_code").alias("airport"), "country")
    spellings = members.where(F.col("country").isNotNull()).groupBy(ci_ai("country").alias("_same")).agg(F.min("country").alias("_shown"))
    members = members.join(spellings, ci_ai("country") == F.col("_same"), "left").select("airport_key", "airport", F.col("_shown").alias("country"))
    placed = sums.join(members, "airport_key", "left").withColumns(
        {"year": F.floor(F.col("_month") / 100).cast("int"), "month": F.col("_month") % 100}
    )
    # One row per airport and month goes into the nine pairs of levels, not every fact.
    places, times = (["country", "airport"], ["country"], []), (["year", "month"], ["year"], [])
    levels = [[F.col(c) for c in place + time] for place in places for time in times]
    # A NULL value and a column left out look alike, so the level is read from grouping().
    place_level = F.when(F.grouping("airport") == 0, "airport").when(F.grouping("country") == 0, "country").otherwise("all")
    time_level = F.when(F.grouping("month") == 0, "month").when(F.grouping("year") == 0, "year").otherwise("all")
    totals = placed.groupingSets(levels, "country", "airport", "year", "month").agg(
        place_level.alias("place_level"),
        time_level.alias("time_level"),
        F.sum("passengers").cast("bigint").alias("total_passengers"),
        F.sum("movements").cast("bigint").alias("total_movements"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
    )
    # The grand total of no facts is no row.
    return totals.where("fact_rows > 0").select(
        "place_level", "time_level", "country", "airport", "year", "month", "total_passengers", "total_movements", "fact_rows"
    )


# How many years of figures a month needs to count as much as all months of its airport together.
SEASON_YEARS = 12


def forecast_airport_traffic(w, year: int = 2024) -> DataFrame:
    """Monthly passengers expected at each airport in ``year``, from the years before it.

    An airport's month is expected to bring what that month usually brought,
    drawn towards what any month brings there: the fewer years a month has been
    reported, the more the airport's general level counts.  Both are medians,
    which a single huge or misread figure doesn't move.  Never negative; an
    airport without an earlier figure has no forecast.
    """
    rows = w["stg_movements"].where(F.col("date_key") < year * 10000)
    history = monthly_airport_totals(rows).where(F.col("total_passengers").isNotNull())
    levels = history.groupBy("airport").agg(F.median("total_passengers").alias("level"))
    months = history.groupBy("airport", "month").agg(F.median("total_passengers").alias("usual"), F.count(F.lit(1)).alias("years"))
    wanted = levels.select("airport", "level", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    drawn = (F.col("usual") * F.col("years") + F.col("level") * SEASON_YEARS) / (F.col("years") + SEASON_YEARS)
    return wanted.join(months, ["airport", "month"], "left").select(
        "airport",
        F.lit(year).cast("int").alias("year"),
        "month",
        F.greatest(F.lit(0.0), F.coalesce(drawn, F.col("level"))).alias("forecast_passengers"),
    )
