"""Appending newly arrived traffic to a warehouse.

A full load (``airmart.plans.loader``) reads every source again.  A delivery
reads only what has arrived: the traffic rows of one run, however many times
some of them were delivered before.

* A record is a distinct combination of the five sheet columns.  The table
  ``loaded_records`` holds every record of the warehouse as delivered, those
  without a readable period too.  A delivered record that is there is a
  repetition and adds nothing, however late it comes.
* The rest extends the traffic staging table, the calendar, the airports and
  the traffic fact.  Rows and keys that exist stay as they are: staging, fact
  and records gain a part, and the dimensions are insert-only.
* All of it becomes current in one step, after the declared keys have been
  checked.  A delivery that fails leaves no trace and can be repeated; one that
  has been loaded under the same name is not read again.

The cost follows the delivery: of the history, only hashes are moved to find the
records that were delivered again, and none where the delivery is small.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from airmart.operators.keys import ROW_BITS
from airmart.operators.materialize import materialize, temporary_copies
from airmart.plans.dimensions import build_dim_airport, build_dim_date, empty_table
from airmart.plans.facts import build_fact_movements
from airmart.plans.loader import DELIVERIES_TABLE, RECORDS_TABLE, TableStore, in_parallel
from airmart.plans.model import Warehouse
from airmart.plans.quality import require_keys
from airmart.plans.staging import PERIOD_KEY, clean_airports, clean_movements, distinct_raw, staging_table
from airmart.schemas import SHEET_COLUMNS, TABLE_SCHEMAS

COUNTS = "received_rows bigint, repeated_rows bigint, undated_rows bigint, appended_rows bigint, new_airports bigint"
_RECORD = SHEET_COLUMNS["movements"]


def _same_record(a: str, b: str) -> Column:
    """Equality of all sheet columns, NULLs included."""
    return reduce(Column.__and__, [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in _RECORD])


def unseen_records(delivered: DataFrame, loaded: DataFrame) -> DataFrame:
    """The delivered records that are not among the loaded ones.

    Records are compared by a hash first, so one number per loaded record is all
    that moves.  The hashes found on both sides are few and stored, so Spark can
    send them to the loaded records; those left are compared in full.
    """
    record_hash = F.xxhash64(*_RECORD).alias("_hash")
    delivered_hashes = delivered.select(record_hash)
    hashes = materialize(loaded.select(record_hash).join(delivered_hashes, "_hash", "left_semi").distinct())
    again = loaded.select(*_RECORD, record_hash).join(hashes, "_hash", "left_semi")
    return delivered.alias("new").join(again.alias("old"), _same_record("new", "old"), "left_anti")


def _or_empty(spark: SparkSession, store: TableStore, table: str, prior: DataFrame | None = None) -> DataFrame:
    if store.exists(table):
        rows = store.read(table, TABLE_SCHEMAS[table])
        if prior is None or not rows.isEmpty():
            return rows
    return empty_table(spark, table) if prior is None else prior


def append_traffic(
    spark: SparkSession,
    root: str,
    delivery: str,
    movements: DataFrame,
    airports: DataFrame,
    prior_airports: DataFrame | None = None,
) -> Row:
    """Append one delivery of raw traffic rows to the warehouse under ``root``.

    ``movements`` holds the delivered rows and ``airports`` the reference list
    that names new airports, both as ``airmart.sources`` reads them.
    ``prior_airports`` starts the airport dimension of a warehouse without airports.

    Returns the delivery's counts: ``received_rows``, of which ``repeated_rows``
    were there before or repeat another row, ``undated_rows`` have no readable
    period and ``appended_rows`` became facts; and ``new_airports``.  They are
    kept in the table ``deliveries``.  A delivery of that name which is already
    there is left alone, and its counts are returned.
    """
    store = TableStore(spark, root)
    if store.exists(DELIVERIES_TABLE):
        known = store.read(DELIVERIES_TABLE, f"delivery string, {COUNTS}").where(F.col("delivery") == delivery).drop("delivery").collect()
        if known:
            return known[0]
    run_id = uuid.uuid4().hex
    last_id = _or_empty(spark, store, "stg_movements").agg(F.max("movement_id")).first()[0] or 0
    calendar = _or_empty(spark, store, "dim_date")
    members = _or_empty(spark, store, "dim_airport", prior_airports)
    unreported = empty_table(spark, "stg_financials"), empty_table(spark, "stg_country_traffic")
    with temporary_copies(spark):
        delivered = materialize(distinct_raw(movements, "movements", files_before=last_id >> ROW_BITS))
        new = delivered
        if store.exists(RECORDS_TABLE):
            new = materialize(unseen_records(delivered, store.read(RECORDS_TABLE, delivered.select(*_RECORD).schema)))
        # Steps that don't read each other's tables run side by side.
        rows, _, received, (records, dated), members_before = in_parallel([
            (store.append, ("stg_movements", staging_table(clean_movements(new), "stg_movements"), run_id)),
            (store.append, (RECORDS_TABLE, new.select(*_RECORD), run_id)),
            (lambda: delivered.agg(F.coalesce(F.sum("_copies"), F.lit(0))).first()[0], ()),
            (lambda: new.agg(F.count("*"), F.count(PERIOD_KEY)).first(), ()),
            (members.count, ()),
        ])
        in_parallel([
            (lambda: store.write("dim_date", build_dim_date(rows, *unreported, calendar), run_id), ()),
            (lambda: store.write("dim_airport", build_dim_airport(rows, clean_airports(airports), members), run_id), ()),
        ])
        facts = build_fact_movements(rows, store.read("dim_airport", TABLE_SCHEMAS["dim_airport"])).sortWithinPartitions("date_key")
        facts = store.append("fact_passenger_movements", facts, run_id)

    tables = {d: store.read(d, TABLE_SCHEMAS[d]) for d in ("dim_date", "dim_airport")} | {"fact_passenger_movements": facts}
    new_airports = tables["dim_airport"].count() - members_before
    counts = (received, received - records, records - dated, dated, new_airports)
    log = spark.createDataFrame([(delivery, *counts)], f"delivery string, {COUNTS}").coalesce(1)
    logged, _ = in_parallel([
        (lambda: store.append(DELIVERIES_TABLE, log, run_id).drop("delivery").first(), ()),
        (require_keys, (Warehouse.from_tables(spark, tables),)),
    ])
    store.create_missing()
    store.publish()
    return logged
