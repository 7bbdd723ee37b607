"""The batch load: sources to staging, dimensions and facts, on disk.

Tables live under a warehouse root, one folder per table.  Every write goes
to a new version folder (``<root>/<table>/v=<run>``).  Only when all tables of
a load are written do readers see any of them (``TableStore.publish``), so an
interrupted or failed load changes nothing, and a restart simply runs again.

Steps 2 to 4 run for all other sources first and for traffic after them.
Traffic holds most rows, so a load that a metric or country fails ends before
any traffic row is cleaned.  The order is the one a warehouse needs:

1. every source is located and opened (``extract_sources``) before any
   write, so a missing source stops the run with nothing written;
2. the six staging tables are replaced, and the raw rows cleaning drops are
   written to a quarantine table with their source columns; the rows read
   and written are counted by ``observe`` during those writes, with no
   second pass;
3. the five dimensions are extended (insert-only, over the current version
   or the prior dimension state) and written;
4. the three facts are rebuilt from the written staging and dimension
   tables; a row whose metric or country does not resolve fails the load;
5. the declared keys of the written dimensions and facts are checked, and a
   broken one fails the load;
6. tables that no source fills are created empty, with their declared types,
   where they are missing, and all new versions become current together.

A second run on the same input writes the same content (dimension keys and
row ids included; only ``load_timestamp`` records the new run).
"""

from __future__ import annotations

import uuid
from contextvars import copy_context
from concurrent.futures import ThreadPoolExecutor
from threading import Lock
from datetime import datetime, timezone
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airmart.operators.materialize import materialize, temporary_copies
from airmart.plans.model import Warehouse
from airmart.plans.quality import rejected_rows, require_keys
from airmart.plans.staging import CLEANERS, STAGING_NAMES, distinct_raw, staging_table
from airmart.schemas import ALL_TABLES, DIMENSION_TABLES, FACT_TABLES, SHEET_COLUMNS, TABLE_SCHEMAS
from airmart.sources.manifest import SourceSpec, extract_sources


# Raw rows that cleaning drops, with their source columns and the reason.
QUARANTINE_TABLE = "quarantine_rows"
# Every raw traffic record in the warehouse, as delivered, and the deliveries
# appended since the last full load (``airmart.plans.deliveries``).
RECORDS_TABLE = "loaded_records"
DELIVERIES_TABLE = "deliveries"

# Dimensions and facts that traffic rows have a part in.
TRAFFIC_TABLES = ("dim_date", "dim_airport", "fact_passenger_movements")

CATALOG_SCHEMA = "table_name string, version string"


class TableStore:
    """Versioned Parquet tables under one root folder.

    ``write`` replaces a table and ``append`` extends it by a part, both seen by
    this store only.  ``publish`` makes everything written so far current in one
    step: it adds a catalog, a small table that names the parts of every table,
    and readers use the newest complete catalog.  A crash at any moment leaves
    the last one in force.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._number = 0
        self._versions: dict[str, list[str]] | None = None
        self._reading = Lock()

    def _current(self) -> dict[str, list[str]]:
        # Jobs write side by side: the first to come reads the catalog, and no
        # other may add a version before that is done.
        with self._reading:
            if self._versions is None:
                self._versions = self._published()
        return self._versions

    def _published(self) -> dict[str, list[str]]:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_catalog")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        entries = [s.getPath() for s in fs.listStatus(path)] if fs.exists(path) else []
        complete = [p for p in entries if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
        versions: dict[str, list[str]] = {}
        if complete:
            newest = max(complete, key=lambda p: p.getName())
            self._number = int(newest.getName().partition("-")[0])
            rows = self.spark.read.schema(CATALOG_SCHEMA).json(newest.toString()).collect()
            for r in sorted(rows):
                versions.setdefault(r["table_name"], []).append(r["version"])
        return versions

    def exists(self, table: str) -> bool:
        return table in self._current()

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """A table as last published or written here; with its ``schema`` given, no file is opened yet."""
        if not self.exists(table):
            raise KeyError(f"table {table} has no version under {self.root}")
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*[f"{self.root}/{table}/{part}" for part in self._current()[table]])

    def write(self, table: str, df: DataFrame, run_id: str) -> None:
        """Write a new version of one table."""
        df.write.mode("errorifexists").parquet(f"{self.root}/{table}/v={run_id}")
        self._current()[table] = [f"v={run_id}"]

    def append(self, table: str, df: DataFrame, run_id: str) -> DataFrame:
        """Add rows to a table, or create it, without touching the rows it has; returns the added rows."""
        df.write.mode("errorifexists").parquet(f"{self.root}/{table}/v={run_id}")
        self._current().setdefault(table, []).append(f"v={run_id}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{table}/v={run_id}")

    def forget(self, table: str) -> None:
        """Leave a table out of the next catalog; its files stay for readers of earlier ones."""
        self._current().pop(table, None)

    def create_missing(self) -> None:
        """Create every declared table that isn't there, empty and with its declared types."""
        missing = [t for t in ALL_TABLES if not self.exists(t)]
        empty = {t: self.spark.createDataFrame([], TABLE_SCHEMAS[t]).coalesce(1) for t in missing}
        in_parallel([(self.write, (t, empty[t], uuid.uuid4().hex)) for t in missing])

    def publish(self) -> None:
        """Make all that this store has written current."""
        parts = [(table, part) for table, parts in sorted(self._current().items()) for part in parts]
        rows = self.spark.createDataFrame(parts, CATALOG_SCHEMA)
        self._number += 1
        rows.coalesce(1).write.json(f"{self.root}/_catalog/{self._number:012d}-{uuid.uuid4().hex}")


@dataclass
class LoadResult:
    """Row counts of one load run."""

    read: dict[str, int]
    written: dict[str, int]

    def audit(self, spark: SparkSession) -> DataFrame:
        rows = [("read", f"{s}_raw", n) for s, n in self.read.items()]
        rows += [("written", t, n) for t, n in self.written.items() if t in STAGING_NAMES.values()]
        return spark.createDataFrame(rows, "stage string, table_name string, row_count bigint")

    def table_counts(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(self.written.items()), "table_name string, row_count bigint")


def _read_counting(df: DataFrame, source: str) -> tuple[DataFrame, Observation]:
    obs = Observation(f"read_{source}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def load_staging(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    store: TableStore,
    run_id: str,
    load_time: datetime | None = None,
    more: bool = False,
) -> LoadResult:
    """Clean each source and replace its staging table, counting as it goes.

    Rows read are counted on the raw scan and rows written on the staged
    rows, by observations attached to the write job itself.  A source whose
    rows cleaning can reject is de-duplicated once, for its staging table and
    the quarantine.  With ``more`` the quarantine keeps the rows that an earlier
    part of the same load has set aside.
    """
    result = LoadResult({}, {})
    load_ts = F.lit(load_time or datetime.now(timezone.utc)).cast("timestamp")
    distinct: dict[str, DataFrame] = {}

    def deduplicate(source: str) -> None:
        counted, read_obs = _read_counting(raw[source], source)
        distinct[source] = materialize(distinct_raw(counted, source))
        result.read[source] = int(read_obs.get["rows"])

    def stage(source: str, table: str) -> None:
        counted, read_obs = (distinct[source], None) if source in distinct else _read_counting(raw[source], source)
        cleaned = CLEANERS[source](counted)
        staged = staging_table(cleaned, table, load_ts)
        if source == "airports":
            # Keep each airport row's list position: later dimension loads
            # name airports after the first listed row.
            staged = cleaned.select(*TABLE_SCHEMAS[table].fieldNames(), "list_position")
        written_obs = Observation(f"written_{table}")
        store.write(table, staged.observe(written_obs, F.count(F.lit(1)).alias("rows")), run_id)
        if read_obs:
            result.read[source] = int(read_obs.get["rows"])
        result.written[table] = int(written_obs.get["rows"])

    def quarantine() -> None:
        if distinct:
            (store.append if more else store.write)(QUARANTINE_TABLE, rejected_rows(distinct), run_id)

    def remember_records() -> None:
        if "movements" in distinct:
            store.write(RECORDS_TABLE, distinct["movements"].select(*SHEET_COLUMNS["movements"]), run_id)
            store.forget(DELIVERIES_TABLE)

    # The sources and the quarantine are independent: their jobs run side by side.
    with temporary_copies(spark):
        in_parallel([(deduplicate, (s,)) for s in ("movements", "financials", "country_traffic") if s in raw])
        in_parallel([(stage, (s, t)) for s, t in STAGING_NAMES.items() if s in raw] + [(quarantine, ()), (remember_records, ())])
    result.read = {s: result.read[s] for s in STAGING_NAMES if s in result.read}
    result.written = {t: result.written[t] for t in STAGING_NAMES.values() if t in result.written}
    return result


def refresh_warehouse(
    spark: SparkSession,
    store: TableStore,
    run_id: str,
    prior: Mapping[str, DataFrame] | None = None,
    result: LoadResult | None = None,
    staged: Callable[[str], DataFrame] | None = None,
    unresolved: str = "fail",
    tables: Sequence[str] = DIMENSION_TABLES + FACT_TABLES,
) -> LoadResult:
    """Extend the dimensions and rebuild the facts from written staging.

    ``tables`` names those to write; a fact needs its dimension written before
    or with it.

    ``staged(source)`` gives a source's rows where not all of its staging table
    count; ``unresolved`` is that of ``Warehouse.from_cleaned``.

    A dimension's existing rows come from its current version, or from
    ``prior`` while it has no member.  Each dimension is written and read back
    before the facts are built from it.
    """
    result = result or LoadResult({}, {})
    prior = dict(prior or {})
    dimensions, fact_tables = ([t for t in kind if t in tables] for kind in (DIMENSION_TABLES, FACT_TABLES))
    started = {d for d in dimensions if store.exists(d) and (d not in prior or not store.read(d).isEmpty())}
    existing = {d: store.read(d) if d in started else prior.get(d) for d in dimensions}

    staged = staged or (lambda source: store.read(STAGING_NAMES[source]))
    planned = Warehouse.from_cleaned(spark, staged, [], existing, materialize_dimensions=False)
    counts: dict[str, int] = {}

    def write(table: str, df: DataFrame) -> None:
        obs = Observation(f"written_{table}")
        store.write(table, df.observe(obs, F.count(F.lit(1)).alias("rows")), run_id)
        counts[table] = int(obs.get["rows"])

    # Dimensions are independent of each other; facts read the written ones.
    in_parallel([(lambda d=d: write(d, planned[d]), ()) for d in dimensions])
    facts_from = Warehouse.from_cleaned(spark, staged, [], {}, unresolved=unresolved)
    facts_from._built.update({d: store.read(d) for d in DIMENSION_TABLES if store.exists(d)})
    # Facts are written sorted by date within each file, so the Parquet
    # row-group statistics let date-range reports skip other periods.
    in_parallel([(lambda f=f: write(f, facts_from[f].sortWithinPartitions("date_key")), ()) for f in fact_tables])
    for table in dimensions + fact_tables:
        result.written[table] = counts[table]
    return result


def in_parallel(calls: Sequence[tuple[Callable, tuple]]) -> list:
    """Run independent Spark jobs from a few driver threads and return their
    results; re-raises the first failure after all have finished."""
    with ThreadPoolExecutor(max_workers=max(1, min(6, len(calls)))) as pool:
        futures = [pool.submit(copy_context().run, fn, *args) for fn, args in calls]
    return [fut.result() for fut in futures]


def run_load(
    spark: SparkSession,
    manifest: Mapping[str, SourceSpec],
    root: str,
    prior: Mapping[str, DataFrame] | None = None,
    run_id: str | None = None,
) -> LoadResult:
    """The whole batch run: extract, stage, extend dimensions, rebuild facts, check keys.

    Raises before readers see anything when a source is missing, a fact row
    does not resolve or a declared key is broken (``quality.BrokenKeys``).
    """
    run_id = run_id or uuid.uuid4().hex
    store = TableStore(spark, root)
    now = datetime.now(timezone.utc)
    result = LoadResult({}, {})

    def load(raw: Mapping[str, DataFrame], tables: Sequence[str], more: bool) -> None:
        staged = load_staging(spark, raw, store, run_id + "-traffic" * more, now, more)
        result.read.update(staged.read)
        result.written.update(staged.written)
        with temporary_copies(spark):
            refresh_warehouse(spark, store, run_id, prior, result, tables=tables)

    with temporary_copies(spark):
        raw = extract_sources(spark, manifest)
        others = [t for t in DIMENSION_TABLES + FACT_TABLES if t not in TRAFFIC_TABLES]
        load({s: df for s, df in raw.items() if s != "movements"}, others, more=False)
        load({s: df for s, df in raw.items() if s == "movements"}, TRAFFIC_TABLES, more=True)
    result.read = {s: result.read[s] for s in STAGING_NAMES if s in result.read}
    result.written = {t: result.written[t] for t in ALL_TABLES if t in result.written}
    require_keys(Warehouse.from_tables(spark, {t: store.read(t) for t in DIMENSION_TABLES + FACT_TABLES}))
    store.create_missing()
    store.publish()
    return result


def warehouse_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for a warehouse under the session's checkpoint folder."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("no warehouse root given and spark.checkpoint.dir is not set")
    return f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"
