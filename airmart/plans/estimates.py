"""Expected passengers of single traffic records.

A missing passenger count makes every total over it too small.  The number is
estimated from what the same airport reported in other years, and from the
record's aircraft movements where they are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airmart.operators.materialize import materialize
from airmart.plans.arrivals import first_arrivals

# Logarithms are added up as whole thousandths: such sums are exact, so taking
# a year's share away leaves no trace of it.
UNIT = 1000
# How many records an airport needs to count as much as all airports together.
OWN_ROWS = 2
# Added to the variance of an airport's movements: with few records they hardly
# move the estimate away from the airport's usual number.
STEADINESS = 2.0

_SUMS = ("n", "y", "pairs", "px", "py", "xx", "xy")


def _log(count: str) -> Column:
    # greatest() skips NULLs, which have to stay.
    known = F.when(F.col(count).isNotNull(), F.greatest(F.col(count), F.lit(0)))
    return F.round(F.ln(known.cast("double") + 1) * UNIT).cast("decimal(10,0)")


def _expected(prefix: str) -> Column:
    """The logarithm expected for a row with ``x`` by the sums named ``prefix``; NULL without any."""

    def s(name: str) -> Column:
        return F.col(f"{prefix}{name}").cast("double")

    mean_x, mean_y = F.try_divide(s("px"), s("pairs")), F.try_divide(s("py"), s("pairs"))
    spread, shared = s("xx") - s("px") * mean_x, s("xy") - s("px") * mean_y
    # More flights never mean fewer passengers, nor more than in proportion.
    slope = F.greatest(F.lit(0.0), F.least(F.lit(1.0), shared / (spread + STEADINESS * UNIT * UNIT)))
    return F.coalesce(mean_y + slope * (F.col("x").cast("double") - mean_x), F.try_divide(s("y"), s("n")))


def passenger_estimates(movements_raw: DataFrame) -> DataFrame:
    """All cleaned traffic records with ``estimated_passengers``, whether their count is missing or not.

    An airport's daily and monthly records are told apart.  For each, a line
    through the logarithms of passengers and aircraft movements gives the
    estimate, drawn towards the line of all airports where the airport has few
    records.  The lines for a year's records come from the other years alone;
    without any in other years the estimate is 0.  Also returns
    ``filled_passengers``, the count or else the estimate as a whole number, and
    ``is_estimate``.
    """
    rows = first_arrivals(movements_raw).select(
        "airport", "date_key", "passengers", "aircraft_movements", "monthly", F.floor(F.col("date_key") / 10000).alias("year")
    )
    rows = materialize(rows.withColumns({"x": _log("aircraft_movements"), "_y": _log("passengers")}))
    pair = F.col("x").isNotNull() & F.col("_y").isNotNull()
    x, y = F.when(pair, F.col("x")), F.when(pair, F.col("_y"))
    terms = dict(zip(_SUMS, (F.when(F.col("_y").isNotNull(), 1), F.col("_y"), F.when(pair, 1), x, y, x * x, x * y)))
    # Rows without a count have their place too: which groups exist doesn't depend on passengers.
    own = materialize(
        rows.groupBy("monthly", "airport", "year").agg(*(F.coalesce(F.sum(t), F.lit(0)).cast("decimal(38,0)").alias(s) for s, t in terms.items()))
    )

    def of_other_years(sums: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        all_years = Window.partitionBy(*keys)
        return sums.select(*keys, "year", *((F.sum(s).over(all_years) - F.col(s)).alias(prefix + s) for s in _SUMS))

    per_year = own.groupBy("monthly", "year").agg(*(F.sum(s).cast("decimal(38,0)").alias(s) for s in _SUMS))
    lines = of_other_years(own, ["monthly", "airport"], "own_").join(of_other_years(per_year, ["monthly"], "all_"), ["monthly", "year"])
    lines = lines.withColumnsRenamed({"monthly": "_monthly", "airport": "_airport", "year": "_year"})
    same = (F.col("monthly") == F.col("_monthly")) & (F.col("year") == F.col("_year")) & F.col("airport").eqNullSafe(F.col("_airport"))
    weight = F.col("own_n").cast("double") / (F.col("own_n").cast("double") + OWN_ROWS)
    general = _expected("all_")
    drawn = F.coalesce(_expected("own_") * weight + general * (1 - weight), general)
    estimate = F.coalesce(F.greatest(F.lit(0.0), F.exp(drawn / UNIT) - 1), F.lit(0.0))
    return rows.join(lines, same, "left").withColumn("estimated_passengers", estimate).select(
        "airport",
        "date_key",
        "passengers",
        "aircraft_movements",
        "estimated_passengers",
        F.coalesce("passengers", F.round("estimated_passengers").cast("bigint")).alias("filled_passengers"),
        F.col("passengers").isNull().alias("is_estimate"),
    )
