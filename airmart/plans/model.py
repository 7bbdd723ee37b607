"""The warehouse as a set of lazily built DataFrames.

``Warehouse`` maps the fourteen table names to DataFrames.  A table is
planned the first time it is asked for and shared afterwards, so a report
plans only the staging, dimension and fact tables it reads.  Cleaned sources
and dimensions are materialised (``airmart.operators.materialize``) because
several plans read each of them; a dimension is stored before any fact
reads it.  The tables can
come from raw sources (``Warehouse.from_sources``), which derives them in one
Spark plan, or from tables already written (``Warehouse.from_tables``).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from airmart.operators.materialize import materialize
from airmart.plans import dimensions as dims
from airmart.plans import facts
from airmart.plans.staging import CLEANERS, STAGING_NAMES, staging_table, traffic_dates
from airmart.schemas import ALL_TABLES


class Warehouse:
    """Named warehouse tables, each built on first use."""

    def __init__(self, spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]]):
        self.spark = spark
        self._builders = dict(builders)
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            if name not in self._builders:
                raise KeyError(f"unknown warehouse table {name!r}")
            self._built[name] = self._builders[name]()
        return self._built[name]

    def names(self) -> list[str]:
        return list(self._builders)

    @classmethod
    def from_tables(cls, spark: SparkSession, tables: Mapping[str, DataFrame]) -> "Warehouse":
        return cls(spark, {name: (lambda df=df: df) for name, df in tables.items()})

    @classmethod
    def from_sources(
        cls,
        spark: SparkSession,
        raw: Mapping[str, DataFrame],
        prior: Mapping[str, DataFrame] | None = None,
        unresolved: str = "fail",
    ) -> "Warehouse":
        """Plan every table from raw sources and the prior dimension state.

        ``raw`` maps source names (movements, financials, country_traffic,
        aircraft, routes, airports) to raw DataFrames; ``prior`` maps
        dimension names to their existing rows.  Cleaned sources are
        materialised on first use because staging, dimensions and facts all
        read them.
        """
        cleaned: dict[str, DataFrame] = {}

        def clean(source: str) -> DataFrame:
            if source not in cleaned:
                cleaned[source] = materialize(CLEANERS[source](raw[source]))
            return cleaned[source]

        def dates() -> DataFrame:
            # A report that reads the calendar only needs no cleaned traffic rows.
            return cleaned["movements"] if "movements" in cleaned else traffic_dates(raw["movements"])

        return cls.from_cleaned(
            spark, clean, [s for s in STAGING_NAMES if s in raw], prior, unresolved=unresolved, dates=dates
        )

    @classmethod
    def from_cleaned(
        cls,
        spark: SparkSession,
        clean: Callable[[str], DataFrame],
        sources: list[str],
        prior: Mapping[str, DataFrame] | None = None,
        materialize_dimensions: bool = True,
        unresolved: str = "fail",
        dates: Callable[[], DataFrame] | None = None,
    ) -> "Warehouse":
        """Plan staging, dimensions and facts from cleaned sources.

        ``clean(source)`` returns a source's cleaned rows (for example a
        staging table already written).  Dimensions are materialised, so a
        dimension is stored before any fact or report reads it.  A financial
        or country row that does not resolve its dimension fails the fact, is
        left out or is kept with a NULL key, as ``unresolved`` says: "fail",
        "drop" or "keep".  ``dates`` gives the traffic rows' ``date_key`` where
        that takes less than their cleaned rows.
        """
        dates = dates or (lambda: clean("movements"))
        prior = dict(prior or {})
        w = cls(spark, {})
        b: dict[str, Callable[[], DataFrame]] = {}
        keep = materialize if materialize_dimensions else (lambda df: df)
        for source in sources:
            table = STAGING_NAMES[source]
            b[table] = lambda s=source, t=table: staging_table(clean(s), t)
        b["dim_date"] = lambda: keep(
            dims.build_dim_date(dates(), clean("financials"), clean("country_traffic"), prior.get("dim_date"))
        )
        b["dim_airport"] = lambda: keep(
            dims.build_dim_airport(clean("movements"), clean("airports"), prior.get("dim_airport"))
        )
        b["dim_country"] = lambda: keep(dims.build_dim_country(clean("country_traffic"), prior.get("dim_country")))
        b["dim_metric"] = lambda: keep(dims.build_dim_metric(clean("financials"), prior.get("dim_metric")))
        b["dim_aircraft"] = lambda: keep(dims.build_dim_aircraft(clean("aircraft"), prior.get("dim_aircraft")))
        b["fact_passenger_movements"] = lambda: facts.build_fact_movements(clean("movements"), w["dim_airport"])
        b["fact_airline_financials"] = lambda: facts.build_fact_financials(clean("financials"), w["dim_metric"], unresolved)
        b["fact_world_transport_stats"] = lambda: facts.build_fact_country_traffic(
            clean("country_traffic"), w["dim_country"], unresolved
        )
        w._builders = b
        return w


__all__ = ["Warehouse", "ALL_TABLES"]
