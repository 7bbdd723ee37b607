"""Traffic figures by the time at which they became known.

The other jobs take every traffic record alike, whenever it arrived.  Here a
record has a place in time: that of its first arrival.  Later repetitions of
it, in the same workbook or another, have no effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airmart.functions.numbers import COUNT_JUNK, PASSENGER_JUNK, parse_whole_number
from airmart.functions.periods import names_whole_month, parse_period
from airmart.functions.text import clean_text
from airmart.schemas import SHEET_COLUMNS


def first_arrivals(movements_raw: DataFrame) -> DataFrame:
    """Each distinct traffic record with a readable period, cleaned, with its first arrival.

    ``monthly`` tells periods that name a whole month from single days;
    ``received_at``, ``source_file`` and ``source_row`` are those of the first
    raw row of the record, in this order.
    """
    first = F.min(F.struct("received_at", "source_file", "source_row"))
    records = movements_raw.groupBy(*SHEET_COLUMNS["movements"]).agg(first.alias("_first"))
    # Naming an aggregate output keeps the filter on periods above the
    # aggregation, where each record's period is read once.
    return records.select(
        F.upper(clean_text("airport_iata")).alias("airport"),
        F.when(F.col("_first").isNotNull(), parse_period("period")).alias("date_key"),
        names_whole_month("period").alias("monthly"),
        parse_whole_number(clean_text("passengers"), PASSENGER_JUNK, "bigint").alias("passengers"),
        parse_whole_number(clean_text("aircraft_movements"), COUNT_JUNK, "int").alias("aircraft_movements"),
        "_first.*",
    ).where("date_key IS NOT NULL")


def traffic_figure_history(movements_raw: DataFrame) -> DataFrame:
    """Every version of every airport traffic figure, with the time in which it held.

    A figure is what one airport reports for one date key and grain (``day`` or
    ``month``).  A record that arrives later replaces both of its values, by
    NULL too; one that changes neither starts no version.  ``valid_to`` is NULL
    for the version in force, so the figures known at a time ``t`` are the rows
    with ``valid_from <= t`` and ``valid_to`` NULL or after ``t``.  Records without an
    airport are left out.
    """
    figure = ["airport", "date_key", "grain"]
    in_order = Window.partitionBy(*figure).orderBy("received_at", "source_file", "source_row")
    values = F.struct("passengers", "aircraft_movements")
    rows = first_arrivals(movements_raw).where("airport IS NOT NULL")
    rows = rows.withColumn("grain", F.when(F.col("monthly"), "month").otherwise("day"))
    # The first row has no predecessor, whose struct is NULL; a row of two NULLs isn't.
    changed = rows.withColumn("_changed", ~values.eqNullSafe(F.lag(values).over(in_order))).where("_changed")
    return changed.select(
        *figure,
        F.row_number().over(in_order).alias("version"),
        "passengers",
        "aircraft_movements",
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(in_order).alias("valid_to"),
    )


def _utc_month(moment: Column) -> Column:
    """Months since year 0 of a timestamp's calendar month in UTC, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def reporting_completeness(movements_raw: DataFrame) -> DataFrame:
    """How much of each month's passenger total had arrived after 0, 1, 2, ... months.

    A record's delay is the number of calendar months from its traffic month to
    its first arrival, 0 if it came early.  A month has one row per delay up to
    its largest; ``completeness`` is NULL where the month's total is 0.
    """
    month = F.floor(F.col("date_key") / 10000) * 12 + F.floor(F.col("date_key") / 100) % 100 - 1
    rows = first_arrivals(movements_raw).where("passengers IS NOT NULL").select(
        month.cast("int").alias("_month"), F.greatest(F.lit(0), _utc_month(F.col("received_at")) - month).cast("int").alias("delay_months"), "passengers"
    )
    arrived = rows.groupBy("_month", "delay_months").agg(F.sum("passengers").alias("_new"))
    # A month's rows are few from here on: one per delay that occurs.
    of_month = Window.partitionBy("_month")
    so_far = of_month.orderBy("delay_months")
    # Each sum holds until the next delay that occurs.
    until = F.coalesce(F.lead("delay_months").over(so_far) - 1, F.col("delay_months"))
    since = F.when(F.row_number().over(so_far) == 1, 0).otherwise(F.col("delay_months"))
    steps = arrived.select(
        "_month", "delay_months", since.alias("_since"), until.alias("_until"),
        F.sum("_new").over(so_far).alias("_sum"), F.sum("_new").over(of_month).alias("_total"),
    )
    each = steps.select("*", F.explode(F.sequence("_since", "_until")).alias("_delay"))
    sum_then = F.when(F.col("_delay") >= F.col("delay_months"), F.col("_sum")).otherwise(F.lit(0))
    return each.select(
        F.floor(F.col("_month") / 12).cast("int").alias("year"),
        (F.col("_month") % 12 + 1).alias("month"),
        F.col("_delay").alias("delay_months"),
        sum_then.cast("bigint").alias("arrived_passengers"),
        F.try_divide(sum_then.cast("double"), F.col("_total").cast("double")).alias("completeness"),
    )
