"""Versions of dimension members.

The airport dimension is insert-only: a member keeps the name and city it got
when its code was first seen.  The history brings them up to date without
losing them.  Each member starts with version 1; when the reference list gives
another name or city, the member gets a further version under the same key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airmart.operators.dedup import first_per_group
from airmart.plans.loader import TableStore
from airmart.schemas import TABLE_SCHEMAS

HISTORY_TABLE = "dim_airport_history"
_MEMBER = TABLE_SCHEMAS["dim_airport"].fieldNames()
_COLUMNS = ["airport_key", "version", *_MEMBER[1:], "is_current"]


def airport_versions(members: DataFrame, listed: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """All versions of all airport members, those that ``listed`` adds included.

    ``members`` is the airport dimension, ``listed`` the staged reference list
    with its ``list_position`` and ``history`` an earlier result; members that it
    lacks start with version 1.  A member's entry is the first in the list with
    its code, ignoring case.  A value of the entry that differs from the current
    version's in any way makes a new version; a NULL never does, and never
    erases one.  Codes without a member are left out.
    """
    versions = members.select(*_MEMBER, F.lit(1).alias("version"))
    if history is not None:
        earlier = history.select(*_MEMBER, "version")
        versions = earlier.unionByName(versions.join(earlier.select("airport_key").distinct(), "airport_key", "left_anti"))
    of_member = Window.partitionBy("airport_key")
    entries = first_per_group(
        listed.where(F.col("iata_code").isNotNull()),
        [F.lower("iata_code")],
        ["list_position"],
        ["airport_name", "city"],
        key_names=["_code"],
    ).select("_code", F.col("airport_name").alias("_name"), F.col("city").alias("_city"))
    latest = versions.withColumn("_last", F.max("version").over(of_member)).where("version = _last").drop("_last")
    outdated = latest.join(entries, F.lower("iata_code") == F.col("_code")).where(
        "(_name IS NOT NULL AND NOT _name <=> airport_name) OR (_city IS NOT NULL AND NOT _city <=> city)"
    )
    renewed = outdated.withColumns(
        {
            "airport_name": F.coalesce("_name", "airport_name"),
            "city": F.coalesce("_city", "city"),
            "version": F.col("version") + 1,
        }
    )
    both = versions.unionByName(renewed.select(versions.columns))
    return both.withColumn("is_current", F.col("version") == F.max("version").over(of_member)).select(*_COLUMNS)


def update_airport_history(store: TableStore) -> DataFrame:
    """Extend a warehouse's airport history from its staged reference list, and
    show each member's current version in the airport dimension."""
    history = store.read(HISTORY_TABLE) if store.exists(HISTORY_TABLE) else None
    versions = airport_versions(store.read("dim_airport"), store.read("stg_airports"), history)
    run_id = uuid.uuid4().hex
    store.write(HISTORY_TABLE, versions, run_id)
    store.write("dim_airport", store.read(HISTORY_TABLE).where("is_current").select(*_MEMBER), run_id)
    store.publish()
    return store.read(HISTORY_TABLE)
