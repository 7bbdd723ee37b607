"""The batch load: reruns, failures and missing sources."""

from __future__ import annotations

import json
import os

import pytest

from airmart.__main__ import main
from airmart.plans import loader

# Cell style 1 shows a date.
DATE_STYLE = (
    '<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>'
)


def _content(store, table):
    return store.read(table).drop("load_timestamp")


def test_audit_counts_match_sources(spark, sf_small, scratch):
    from airmart.jobs import load_audit

    rows = {(r.stage, r.table_name): r.row_count for r in load_audit(spark, sf_small, f"{scratch}/stage").collect()}
    assert len(rows) == 12
    raw_count = spark.read.parquet(os.path.join(sf_small, "movements_raw.parquet")).count()
    assert rows[("read", "movements_raw")] == raw_count
    assert rows[("written", "stg_movements")] <= raw_count


def test_tables_replaced_side_by_side_keep_no_old_part(spark, scratch):
    first = loader.TableStore(spark, scratch)
    tables = [f"t{i}" for i in range(6)]
    for t in tables:
        first.write(t, spark.range(1), "old")
    first.publish()
    second = loader.TableStore(spark, scratch)
    loader.in_parallel([(second.write, (t, spark.range(2), "new")) for t in tables])
    assert [second.read(t).count() for t in tables] == [2] * 6
