"""Plan shape: no Python in the hot path, pruned scans, aggregate before join."""

from __future__ import annotations

import os
import re

from airmart.jobs import warehouse
from airmart.plans.dimensions import first_seen
from airmart.plans.model import Warehouse
from airmart.plans.reports import traffic
from airmart.plans.staging import CLEANERS
from airmart.schemas import SHEET_COLUMNS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_stays_in_the_jvm(spark, sf_small):
    w = warehouse(spark, sf_small)
    plan = _plan(traffic.airport_totals(w))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_raw_scan_reads_only_needed_columns(spark, sf_small):
    from airmart.jobs import parse_period_values

    plan = _plan(parse_period_values(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<period:string>" in scan


def test_fact_is_aggregated_before_the_dimension_join(spark, sf_small):
    w = warehouse(spark, sf_small)
    plan = traffic.yearly_traffic(w)._jdf.queryExecution().optimizedPlan().toString()
    # The first aggregate (per date key) sits below the join to the calendar.
    join_at = plan.find("Join Inner")
    assert plan.find("Aggregate [date_key", join_at) > join_at


def test_calendar_needs_no_cleaned_traffic_rows(spark, monkeypatch):
    def rows(source, *values):
        columns = ", ".join(f"{c} string" for c in SHEET_COLUMNS[source])
        data = [tuple(v.get(c) for c in SHEET_COLUMNS[source]) + ("made-up.xlsx", i) for i, v in enumerate(values)]
        return spark.createDataFrame(data, f"{columns}, source_file string, source_row bigint")

    raw = {
        "movements": rows("movements", *({"period": p} for p in ("2021-03", "3/2021", "2020-02-30", None, "5/17/2022"))),
        "financials": rows("financials", {"year": "2019x", "metric": "Revenue", "value": "5"}),
        "country_traffic": rows("country_traffic", {"year": "2018a"}),
    }

    def cleaned(_):
        raise AssertionError("the calendar cleaned all traffic rows")

    monkeypatch.setitem(CLEANERS, "movements", cleaned)
    dates = Warehouse.from_sources(spark, raw)["dim_date"]
    assert sorted(r.date_key for r in dates.collect()) == [20180101, 20190101, 20210301, 20220517]


def test_testdata_folder_is_configured():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])


def test_periods_are_read_once_per_spelling_and_not_per_traffic_row(spark):
    cols = SHEET_COLUMNS["movements"]
    periods = ["2021-03-04", " 4/3/2021", "13/2/2021", "Mar 2021", "soon", None]
    rows = [("f", i, *[{"period": p, "passengers": str(i)}.get(c, "x") for c in cols]) for i, p in enumerate(periods * 2)]
    schema = "source_file string, source_row bigint, " + ", ".join(f"{c} string" for c in cols)
    cleaned = CLEANERS["movements"](spark.createDataFrame(rows, schema))
    assert "RLIKE" not in cleaned._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.date_key for r in cleaned.collect()) == sorted([20210304, 20210403, 20210213, 20210301] * 2)


def test_traffic_texts_are_stripped_once(spark):
    cols = SHEET_COLUMNS["movements"]
    schema = "source_file string, source_row bigint, " + ", ".join(f"{c} string" for c in cols)
    rows = [("f", i, "2021-03", code, "1", "1", " Tavaria ") for i, code in enumerate((" QZH", "nan ", " "))]
    cleaned = CLEANERS["movements"](spark.createDataFrame(rows, schema))
    plan = cleaned._jdf.queryExecution().optimizedPlan().toString()
    assert [len(re.findall(rf"trim\((?:BOTH .*? FROM )?{c}#", plan)) for c in ("airport_iata", "country")] == [1, 1]
    assert sorted((r.airport_iata or "", r.country) for r in cleaned.collect()) == [("", "Tavaria")] * 2 + [("QZH", "Tavaria")]


def test_traffic_rows_stay_in_place_while_new_airports_are_found(spark, scratch):
    # Made-up rows, read from files as a load does.
    rows = [(2, "abc", "X"), (1, "ABC", "Y"), (3, "QZH", "Z"), (4, None, "Z")]
    spark.createDataFrame(rows, "movement_id long, airport_iata string, country string").write.parquet(f"{scratch}/rows")
    known = spark.createDataFrame([("qzh",)], "iata_code string")
    found = first_seen(spark.read.parquet(f"{scratch}/rows"), known)
    assert "hashpartitioning" not in _plan(found)
    assert [(r.airport_iata, r.country) for r in found.collect()] == [("ABC", "Y")]
