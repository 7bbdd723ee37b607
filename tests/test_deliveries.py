"""Traffic appended delivery by delivery, against plain counting and a full load."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from airmart.plans import deliveries, loader
from airmart.schemas import RAW_SCHEMAS, SHEET_COLUMNS

AIRPORTS = "source_file string, source_row long, iata string, name string, city string"
# Made-up deliveries: period, airport, passengers, movements, country.
FIRST = [
    ("2021-03-04", "QZH", "100", "2", "Tavaria"),
    ("2021-03-04", "QZH", "100", "2", "Tavaria"),
    ("2021-03-04", "QZH", "1,00", "2", "Tavaria"),
    (None, None, None, None, None),
    ("TBC", "AAB", "5", None, None),
]
SECOND = [
    ("2021-03-04", "QZH", "100", "2", "Tavaria"),
    (None, None, None, None, None),
    ("TBC", "AAB", "5", None, None),
    ("TBC", "AAB", "6", None, None),
    ("2021-04", "qzh", "7", None, None),
    ("2021-04", "AAC", "7", None, ""),
    ("2021-04", "AAC", "7", None, None),
]


def _traffic(spark, rows):
    # The same file name every time: row ids must differ all the same.
    full = [("traffic.xlsx", i + 2, datetime(2021, 5, 1), *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, RAW_SCHEMAS["movements"])


def _facts(store):
    facts = store.read("fact_passenger_movements").join(store.read("dim_airport"), "airport_key", "left")
    return sorted((r.date_key, r.iata_code or "", r.passengers) for r in facts.collect())


def test_deliveries_add_only_new_records(spark, scratch):
    root = f"{scratch}/wh"
    airports = spark.createDataFrame([("list", 1, "AAC", "Made-up Field", "Nowhere")], AIRPORTS)
    assert tuple(deliveries.append_traffic(spark, root, "one", _traffic(spark, FIRST), airports)) == (5, 1, 2, 2, 1)
    before = loader.TableStore(spark, root).read("fact_passenger_movements").collect()
    assert tuple(deliveries.append_traffic(spark, root, "two", _traffic(spark, SECOND), airports)) == (7, 3, 1, 3, 1)
    store = loader.TableStore(spark, root)
    expected = [(20210304, "QZH", 100), (20210304, "QZH", 100), (20210401, "AAC", 7), (20210401, "AAC", 7), (20210401, "QZH", 7)]
    assert _facts(store) == sorted(expected)
    after = store.read("fact_passenger_movements").collect()
    assert set(before) <= set(after) and len({r.movement_id for r in after}) == 5

    # The same delivery again, by name and by content, and an empty one.
    again = deliveries.append_traffic(spark, root, "two", _traffic(spark, SECOND), airports)
    assert tuple(again) == (7, 3, 1, 3, 1)
    assert tuple(deliveries.append_traffic(spark, root, "copy", _traffic(spark, SECOND), airports)) == (7, 7, 0, 0, 0)
    assert tuple(deliveries.append_traffic(spark, root, "none", _traffic(spark, []), airports)) == (0, 0, 0, 0, 0)
    assert set(loader.TableStore(spark, root).read("fact_passenger_movements").collect()) == set(after)


def test_failed_delivery_leaves_no_trace(spark, scratch, monkeypatch):
    root = f"{scratch}/wh"
    airports = spark.createDataFrame([], AIRPORTS)
    deliveries.append_traffic(spark, root, "one", _traffic(spark, FIRST), airports)
    before = {t: sorted(map(str, loader.TableStore(spark, root).read(t).collect())) for t in loader.TableStore(spark, root)._current()}

    def stop(w):
        raise RuntimeError("stopped before the end")

    with monkeypatch.context() as m:
        m.setattr(deliveries, "require_keys", stop)
        with pytest.raises(RuntimeError):
            deliveries.append_traffic(spark, root, "two", _traffic(spark, SECOND), airports)
    store = loader.TableStore(spark, root)
    assert {t: sorted(map(str, store.read(t).collect())) for t in store._current()} == before
    assert tuple(deliveries.append_traffic(spark, root, "two", _traffic(spark, SECOND), airports)) == (7, 3, 1, 3, 1)


def test_loaded_records_stay_in_place_when_a_delivery_is_large(spark, scratch):
    def stored(name, numbers):
        columns = [F.concat(F.lit(c), F.col("id").cast("string")).alias(c) for c in SHEET_COLUMNS["movements"]]
        numbers.select(*columns).write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    loaded, delivered = stored("loaded", spark.range(20_000)), stored("delivered", spark.range(19_990, 30_000))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        new = deliveries.unseen_records(delivered, loaded)
        plan = new._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortMergeJoin") == 1 and plan.count("BroadcastHashJoin") == 1
        assert new.count() == 10_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
