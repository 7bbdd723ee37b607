"""Batch jobs over a folder of raw source tables.

Every function here takes a Spark session and the folder described in
``airmart.sources.folder`` and returns the job's result as a DataFrame.  The
warehouse is planned from the raw sources in the same Spark plan (see
``Warehouse.from_sources``), so each job reads the sources it needs, cleans
them and builds only the tables it reads.  Report parameters take their
defaults; call the functions in ``airmart.plans.reports`` for others.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmart.operators.materialize import temporary_copies
from airmart.plans import arrivals, deliveries, estimates, history, loader, quality, quarantine
from airmart.plans.dimensions import empty_table
from airmart.plans.model import Warehouse
from airmart.plans.reports.catalog import available_reports
from airmart.plans.staging import CLEANERS, STAGING_NAMES, staging_table
from airmart.sources.folder import read_prior_dimensions, read_sources
from airmart.sources.manifest import describe_sources, extract_sources as _extract, folder_manifest


def warehouse(spark: SparkSession, folder: str, unresolved: str = "drop") -> Warehouse:
    """The warehouse planned from the folder's sources and prior dimensions.

    Reports read fact rows that resolve their dimensions; the fact jobs
    below plan with "fail" and stop at a row that does not.
    """
    return Warehouse.from_sources(
        spark, read_sources(spark, folder), read_prior_dimensions(spark, folder), unresolved=unresolved
    )


def _staging(spark: SparkSession, folder: str, source: str) -> DataFrame:
    raw = read_sources(spark, folder, [source])[source]
    return staging_table(CLEANERS[source](raw), STAGING_NAMES[source])


def _written(spark: SparkSession, table: str, df: DataFrame, root: str | None) -> DataFrame:
    """Replace one table under ``root`` and return it; a failed write leaves the old version."""
    store = loader.TableStore(spark, root or loader.warehouse_root(spark, "warehouse"))
    store.write(table, df, uuid.uuid4().hex)
    store.publish()
    return store.read(table)


# Each job below builds one table and writes it under ``root``, by default a
# fresh folder under the session's checkpoint folder.


def _staging_job(source: str) -> Callable[..., DataFrame]:
    table = STAGING_NAMES[source]

    def job(spark, folder, root=None):
        raw = read_sources(spark, folder, [source])[source]
        with temporary_copies(spark):
            return _written(spark, table, staging_table(CLEANERS[source](raw), table), root)

    job.__name__, job.__doc__ = f"load_staging_{source}", f"Clean the {source} source and replace {table}."
    return job


def _table_job(name: str, table: str) -> Callable[..., DataFrame]:
    def job(spark, folder, root=None):
        with temporary_copies(spark):
            return _written(spark, table, warehouse(spark, folder, unresolved="fail")[table], root)

    job.__name__, job.__doc__ = name, f"Build {table} from the sources and write it."
    return job


load_staging_movements = _staging_job("movements")
load_staging_financials = _staging_job("financials")
load_staging_country_traffic = _staging_job("country_traffic")
load_staging_aircraft = _staging_job("aircraft")
load_staging_routes = _staging_job("routes")
load_staging_airports = _staging_job("airports")

build_dim_date = _table_job("build_dim_date", "dim_date")
build_dim_airport = _table_job("build_dim_airport", "dim_airport")
build_dim_country = _table_job("build_dim_country", "dim_country")
build_dim_metric = _table_job("build_dim_metric", "dim_metric")
build_dim_aircraft = _table_job("build_dim_aircraft", "dim_aircraft")
build_fact_movements = _table_job("build_fact_movements", "fact_passenger_movements")
build_fact_financials = _table_job("build_fact_financials", "fact_airline_financials")
build_fact_country_traffic = _table_job("build_fact_country_traffic", "fact_world_transport_stats")


# Loads -----------------------------------------------------------------------


def extract_sources(spark, folder):
    """Locate and open all six sources; one row per source with its reader,
    location and rows read.  A missing or unreadable source raises."""
    return describe_sources(spark, folder_manifest(folder))


def warehouse_load(spark, folder, root=None):
    """Run the whole batch load into ``root`` (a fresh folder under the
    session's checkpoint folder by default); rows per written table."""
    root = root or loader.warehouse_root(spark, "warehouse")
    result = loader.run_load(spark, folder_manifest(folder), root, read_prior_dimensions(spark, folder))
    return result.table_counts(spark)


def load_with_quarantine(spark, folder, root=None):
    """Run the whole batch load, setting aside the rows that break a declared
    rule; rows per staging table and rule."""
    root = root or loader.warehouse_root(spark, "warehouse")
    return quarantine.load_with_quarantine(spark, folder_manifest(folder), root, read_prior_dimensions(spark, folder))


def incremental_warehouse_load(spark, folder, root=None):
    """Load the traffic rows year by year of arrival (UTC), each year as one
    delivery on top of the warehouse that the earlier ones left; one row of
    counts per delivery."""
    root = root or loader.warehouse_root(spark, "warehouse")
    raw = read_sources(spark, folder, ["movements", "airports"])
    prior = read_prior_dimensions(spark, folder).get("dim_airport")
    arrived = F.floor(F.unix_seconds("received_at") / 86400)
    years = raw["movements"].select(F.year(F.date_from_unix_date(arrived.cast("int"))).alias("y")).distinct()
    rows = []
    for year in sorted(r.y for r in years.collect()):
        # Bounds on the column itself, which reach the Parquet scan.
        start, end = (int(datetime(y, 1, 1, tzinfo=timezone.utc).timestamp()) for y in (year, year + 1))
        received = F.col("received_at")
        delivery = raw["movements"].where(
            (received >= F.timestamp_seconds(F.lit(start))) & (received < F.timestamp_seconds(F.lit(end)))
        )
        counts = deliveries.append_traffic(spark, root, f"traffic of {year}", delivery, raw["airports"], prior)
        rows.append((year, *counts))
    return spark.createDataFrame(rows, f"arrival_year int, {deliveries.COUNTS}")


def load_audit(spark, folder, root=None):
    """Load the six staging tables and report rows read per source and rows
    written per staging table, counted during the writes."""
    root = root or loader.warehouse_root(spark, "staging")
    store = loader.TableStore(spark, root)
    raw = _extract(spark, folder_manifest(folder))
    audit = loader.load_staging(spark, raw, store, "audit").audit(spark)
    store.publish()
    return audit


def update_airport_history(spark, folder, root=None):
    """Bring airport names and cities up to date from the reference list; every
    version of every member.

    Starts a warehouse from the folder's airport dimension where ``root`` has none.
    """
    store = loader.TableStore(spark, root or loader.warehouse_root(spark, "warehouse"))
    run_id = uuid.uuid4().hex
    if not store.exists("dim_airport"):
        prior = read_prior_dimensions(spark, folder).get("dim_airport")
        store.write("dim_airport", empty_table(spark, "dim_airport") if prior is None else prior, run_id)
    with temporary_copies(spark):
        store.write("stg_airports", CLEANERS["airports"](read_sources(spark, folder, ["airports"])["airports"]), run_id)
    return history.update_airport_history(store)


def traffic_figure_history(spark, folder, root=None):
    """Write all versions of all airport traffic figures and return them."""
    raw = read_sources(spark, folder, ["movements"])["movements"]
    return _written(spark, "traffic_figure_history", arrivals.traffic_figure_history(raw), root)


def fill_missing_passengers(spark, folder, root=None):
    """Write the traffic records with missing passengers filled in and marked;
    every record with the passengers expected for it."""
    raw = read_sources(spark, folder, ["movements"])["movements"]
    with temporary_copies(spark):
        filled = _written(spark, "filled_traffic", estimates.passenger_estimates(raw), root)
    return filled.drop("filled_passengers", "is_estimate")


# Cleaning checks ---------------------------------------------------------------


def parse_money_values(spark, folder):
    return quality.parse_money_values(read_sources(spark, folder, ["financials"])["financials"])


def parse_period_values(spark, folder):
    return quality.parse_period_values(read_sources(spark, folder, ["movements"])["movements"])


def parse_count_values(spark, folder):
    return quality.parse_count_values(read_sources(spark, folder, ["movements"])["movements"])


def reconcile_daily_monthly(spark, folder):
    return quality.reconcile_daily_monthly(read_sources(spark, folder, ["movements"])["movements"])


def reporting_completeness(spark, folder):
    return arrivals.reporting_completeness(read_sources(spark, folder, ["movements"])["movements"])


def cleaning_rejects(spark, folder, root=None):
    """Write the rejected raw rows, with their source columns, to a
    quarantine table under ``root`` (a fresh folder under the session's
    checkpoint folder by default) and count them from that table."""
    root = root or loader.warehouse_root(spark, "quarantine")
    store = loader.TableStore(spark, root)
    raw = read_sources(spark, folder, ["movements", "financials", "country_traffic"])
    store.write(loader.QUARANTINE_TABLE, quality.rejected_rows(raw), "rejects")
    store.publish()
    return quality.count_rejects(store.read(loader.QUARANTINE_TABLE))


def check_constraints(spark, folder):
    return quality.check_constraints(warehouse(spark, folder, unresolved="keep"))


# Reports -----------------------------------------------------------------------


def _over_folder(report: Callable[..., DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark, folder):
        return report(warehouse(spark, folder))

    job.__name__, job.__doc__ = report.__name__, report.__doc__
    return job


# Each report of the library is a job of the same name.
globals().update({name: _over_folder(report) for name, report in available_reports().items()})


def _written_report(name: str, table: str) -> Callable[..., DataFrame]:
    """A report whose result others read: it is kept as a table under ``root``."""
    report = available_reports()[name]

    def job(spark, folder, root=None):
        with temporary_copies(spark):
            return _written(spark, table, report(warehouse(spark, folder)), root)

    job.__name__, job.__doc__ = name, report.__doc__
    return job


dashboard_traffic_extract = _written_report("dashboard_traffic_extract", "dashboard_traffic")
route_reach = _written_report("route_reach", "route_reach")
