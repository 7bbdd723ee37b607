"""Reach over the route network, against a plain search on random networks."""

from __future__ import annotations

import heapq
import random

import pytest

from airmart.plans.model import Warehouse
from airmart.plans.reports.network import route_reach
from airmart.schemas import TABLE_SCHEMAS


def _reach(spark, routes, origin="QZH"):
    rows = [(f"r{i}", *r) for i, r in enumerate(routes)]
    w = Warehouse.from_tables(spark, {"stg_routes": spark.createDataFrame(rows, TABLE_SCHEMAS["stg_routes"])})
    found = route_reach(w, origin).collect()
    assert len({r.airport for r in found}) == len(found)
    return {r.airport: (r.flights, r.distance_km) for r in found}


def _cheapest(routes, origin, cost):
    best, heap = {}, [(0, origin)]
    while heap:
        total, at = heapq.heappop(heap)
        if at not in best:
            best[at] = total
            for a, b, km in routes:
                if a == at and b is not None and cost(km) is not None:
                    heapq.heappush(heap, (total + cost(km), b))
    return best


@pytest.mark.parametrize("seed", [1, 2])
def test_random_networks(spark, seed):
    rng = random.Random(seed)
    airports = [*"ABCDEFGHIJKLMNOPRST", "QZH", None]
    routes = [(rng.choice(airports), rng.choice(airports), rng.choice([None, -5, 0, 10, 40, 900])) for _ in range(45)]
    routes += [("QZH", "A", 2_000_000_000), ("A", "QZH", 2_000_000_000), ("QZH", "A", 2_000_000_000)]
    flights = _cheapest(routes, "QZH", lambda km: 1)
    distance = _cheapest(routes, "QZH", lambda km: km if km is not None and km >= 0 else None)
    assert _reach(spark, routes) == {a: (n, distance.get(a)) for a, n in flights.items()}


def test_long_chain_and_longer_way_that_is_shorter(spark):
    chain = [("QZH" if i == 0 else f"A{i}", f"A{i + 1}", 1) for i in range(15)]
    found = _reach(spark, chain + [("QZH", "A15", 2_100_000_000), ("QZH", "B", None), ("B", "C", 3)])
    assert found["A15"] == (1, 15) and found["A14"] == (14, 14) and found["C"] == (2, None) and found["QZH"] == (0, 0)


def test_origin_without_routes(spark):
    assert _reach(spark, [], "abc") == {"ABC": (0, 0)}
