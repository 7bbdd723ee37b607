"""Table operators: numbering, de-duplication, insert-only dimensions.

All rows here are made up for the tests.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from airmart.operators.dedup import distinct_rows, first_per_group
from airmart.operators.dimension import greedy_unique_members
from airmart.operators.keys import number_bounded, number_in_order, source_row_ids
from airmart.plans.dimensions import build_dim_airport, build_dim_country


def test_number_in_order_is_dense_and_ordered(spark):
    values = list(range(1000))
    random.Random(7).shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(7)
    got = sorted((r.v, r.id) for r in number_in_order(df, ["v"], "id", start=100, num_partitions=5).collect())
    assert got == [(v, v + 101) for v in range(1000)]
    bounded = sorted((r.v, r.id) for r in number_bounded(df, ["v"], "id", start=100).collect())
    assert bounded == got


def test_numbers_stay_unique_when_ranges_are_sampled(spark):
    # More rows in one partition than Spark samples from it, and a column that counting doesn't need.
    df = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("v"), F.col("id").alias("n")).coalesce(1)
    numbered = number_in_order(df, ["v"], "id", num_partitions=4)
    found = numbered.agg(F.count_distinct("id"), F.min("id"), F.max("id"), F.max("n")).first()
    assert found == (20_000, 1, 20_000, 19_999)


def test_source_row_ids_are_unique_and_ordered(spark):
    rows = [("b.xlsx", 2), ("a.xlsx", 3), ("a.xlsx", 2), ("b.xlsx", 9)]
    df = spark.createDataFrame(rows, "f string, r long")
    got = sorted((r.id, r.f, r.r) for r in source_row_ids(df, "f", "r", "id").collect())
    assert [(f, r) for _, f, r in got] == sorted(rows)
    assert len({i for i, _, _ in got}) == 4


def test_distinct_rows_keeps_earliest_copy(spark):
    rows = [("x", None, 5), ("x", None, 2), ("1,000", "a", 1), ("1000", "a", 4)]
    df = spark.createDataFrame(rows, "a string, b string, id long")
    got = sorted((r.a, r.b, r.id, r._copies) for r in distinct_rows(df, ["a", "b"], "id").collect())
    assert got == [("1,000", "a", 1, 1), ("1000", "a", 4, 1), ("x", None, 2, 2)]


def test_first_per_group_orders_nulls_last(spark):
    rows = [("m", None, 3), ("M", "b", 9), ("m", "a", None)]
    df = spark.createDataFrame(rows, "k string, b string, c int")
    got = first_per_group(df, [F.lower("k")], ["b", "c"], ["k"], key_names=["_k"]).collect()
    assert [(r.b, r.c, r.k) for r in got] == [("a", None, "m")]


def _sequential(existing, candidates):
    """Brute force: insert candidates one at a time (the rule itself)."""
    codes = {c for c, _ in existing}
    names = {n for _, n in existing if n is not None}
    accepted = []
    for code, name in sorted(candidates, key=lambda p: (p[0], p[1] is None, p[1] or "")):
        if code in codes or (name is not None and name in names):
            continue
        accepted.append((code, name))
        codes.add(code)
        if name is not None:
            names.add(name)
    return sorted(accepted, key=str)


def test_greedy_members_match_sequential_insertion(spark):
    rnd = random.Random(11)
    for _ in range(4):
        existing = list({(f"C{rnd.randint(0, 9)}", rnd.choice([None, f"n{rnd.randint(0, 9)}"])) for _ in range(3)})
        candidates = list(
            {(f"C{rnd.randint(0, 14)}", rnd.choice([None, f"n{rnd.randint(0, 14)}"])) for _ in range(25)}
        )
        ex = spark.createDataFrame(existing, "k_code string, k_name string")
        cand = spark.createDataFrame(candidates, "k_code string, k_name string").withColumn(
            "o", F.struct("k_code", F.col("k_name").isNull().alias("nn"), "k_name")
        )
        got = sorted(((r.k_code, r.k_name) for r in greedy_unique_members(ex, cand, ["k_code", "k_name"], "o").collect()), key=str)
        assert got == _sequential(existing, candidates)


def test_two_key_conflict(spark):
    # (A, x) is accepted; (B, x) loses on name; (B, y) is then free.
    staged = spark.createDataFrame([("A", "x"), ("B", "x"), ("B", "y")], "country_code string, country_name string")
    got = sorted((r.country_code, r.country_name) for r in build_dim_country(staged).collect())
    assert got == [("A", "x"), ("B", "y")]
    nulls = spark.createDataFrame([("A", None), ("B", None)], "country_code string, country_name string")
    assert sorted(r.country_code for r in build_dim_country(nulls).collect()) == ["A", "B"]


def _movements(spark, rows):
    return spark.createDataFrame(rows, "movement_id long, airport_iata string, country string")


def test_airport_dimension_is_insert_only(spark):
    airports = spark.createDataFrame([("AP1", "Old Name", "Town", 0)], "iata_code string, airport_name string, city string, list_position long")
    first = build_dim_airport(_movements(spark, [(1, "AP1", "X"), (2, "ap1", "Y")]), airports)
    rows = first.collect()
    assert [(r.iata_code, r.country, r.airport_name) for r in rows] == [("AP1", "X", "Old Name")]
    key = rows[0].airport_key
    renamed = spark.createDataFrame([("AP1", "New Name", "Town", 0)], "iata_code string, airport_name string, city string, list_position long")
    second = build_dim_airport(_movements(spark, [(5, "AP9", "Z"), (6, "AP1", "X")]), renamed, existing=first)
    got = {r.iata_code: (r.airport_key, r.airport_name) for r in second.collect()}
    assert got["AP1"] == (key, "Old Name")
    assert got["AP9"][0] > key
