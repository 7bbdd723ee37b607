"""Reports over the route network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmart.operators.materialize import materialize


def route_reach(w, origin: str = "QZH") -> DataFrame:
    """Fewest flights and shortest distance from one airport to all that its routes reach.

    A route is flown in its listed direction.  ``flights`` is the smallest
    number of routes leading to an airport, ``distance_km`` the smallest total
    distance, which may take more flights.  Routes without a distance or with a
    negative one count for ``flights`` only; ``distance_km`` is NULL where no
    way without them exists.

    Works in rounds: the airports that the last round reached, or reached on a
    shorter way, pass on what they know over their own routes.  So there are as
    many rounds as the longest of the best ways has flights, and a round joins
    only routes that can change something.
    """
    listed = w["stg_routes"].where("origin_iata IS NOT NULL AND destination_iata IS NOT NULL AND origin_iata != destination_iata")
    length = F.min(F.when(F.col("distance_km") >= 0, F.col("distance_km").cast("bigint")))
    routes = materialize(listed.groupBy("origin_iata", F.col("destination_iata").alias("airport")).agg(length.alias("length")))
    known = w.spark.createDataFrame([(origin.upper(), 0, 0, True)], "airport string, flights int, distance_km bigint, news boolean")
    while not known.where("news").isEmpty():
        told = known.where("news").select(F.col("airport").alias("origin_iata"), "flights", "distance_km").join(routes, "origin_iata")
        offers = told.groupBy("airport").agg(
            F.min(F.col("flights") + 1).alias("new_flights"), F.min(F.col("distance_km") + F.col("length")).alias("new_distance")
        )
        distance = F.least("distance_km", "new_distance")
        known = materialize(
            known.join(offers, "airport", "full").select(
                "airport",
                F.least("flights", "new_flights").alias("flights"),
                distance.alias("distance_km"),
                (F.col("flights").isNull() | ~distance.eqNullSafe(F.col("distance_km"))).alias("news"),
            )
        )
    return known.select("airport", "flights", "distance_km")


def one_stop_connections(w) -> DataFrame:
    """Airport pairs without a direct route that one change of plane connects.

    A route is flown in its listed direction.  ``connections`` counts the
    airports at which one can change; ``distance_km`` and ``via`` describe the
    shortest way, by code where several are equal.  A route without a distance
    or with a negative one makes a connection but no shortest way.
    """
    listed = w["stg_routes"].where("origin_iata IS NOT NULL AND destination_iata IS NOT NULL AND origin_iata != destination_iata")
    length = F.min(F.when(F.col("distance_km") >= 0, F.col("distance_km").cast("bigint")))
    # One row per pair of airports, however often its route is listed.
    legs = materialize(listed.groupBy(F.col("origin_iata").alias("origin"), F.col("destination_iata").alias("destination")).agg(length.alias("km")))
    first = legs.select("origin", F.col("destination").alias("via"), F.col("km").alias("km_to"))
    second = legs.select(F.col("origin").alias("via"), "destination", F.col("km").alias("km_from"))
    ways = first.join(second, "via").where("origin != destination")
    total = F.col("km_to") + F.col("km_from")
    shortest = F.min(F.when(total.isNotNull(), F.struct(total.alias("km"), "via")))
    pairs = ways.groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("connections"), shortest.alias("best"))
    return pairs.join(legs, ["origin", "destination"], "left_anti").select(
        "origin", "destination", "connections", F.col("best.km").alias("distance_km"), F.col("best.via").alias("via")
    )
