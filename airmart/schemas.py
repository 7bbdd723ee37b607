"""Schemas of the raw sources and of the fourteen warehouse tables.

Raw sheet columns are always read as strings: type inference would turn
``'0012'`` into 12 or ``'N/A'`` into an error before cleaning sees it.
Lengths of the warehouse's VARCHAR columns are declared in ``MAX_LENGTHS``
and checked by the constraint report.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "decimal(20,2)": T.DecimalType(20, 2),
}


def _struct(spec: str) -> T.StructType:
    """A StructType from ``"name type, name type, ..."`` (the types above)."""
    fields = []
    for part in spec.replace("decimal(20,2)", "decimal(20;2)").split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ.replace(";", ",")], True))
    return T.StructType(fields)


# Sheet columns of each raw source, in file order; all strings.
SHEET_COLUMNS = {
    "movements": ["period", "airport_iata", "passengers", "aircraft_movements", "country"],
    "financials": ["year", "metric", "value", "notes"],
    "country_traffic": ["year", "country_name", "country_code", "passengers"],
    "aircraft": ["model", "manufacturer", "seats", "engine"],
    "airports": ["iata", "name", "city"],
    "routes": ["route_id", "origin_iata", "destination_iata", "distance_km"],
}

# Lineage columns that record where a raw row came from.
LINEAGE = "source_file string, source_row bigint"

RAW_SCHEMAS = {
    "movements": _struct(
        "source_file string, source_row bigint, received_at timestamp, period string, "
        "airport_iata string, passengers string, aircraft_movements string, country string"
    ),
    "financials": _struct("year string, metric string, value string, notes string"),
    "country_traffic": _struct("year string, country_name string, country_code string, passengers string"),
    "aircraft": _struct("model string, manufacturer string, seats string, engine string"),
    "airports": _struct("iata string, name string, city string"),
    "routes": _struct("route_id string, origin_iata string, destination_iata string, distance_km int"),
}

TABLE_SCHEMAS = {
    "stg_movements": _struct(
        "movement_id bigint, date_key int, airport_iata string, passengers bigint, "
        "aircraft_movements int, country string, load_timestamp timestamp"
    ),
    "stg_financials": _struct(
        "financial_id bigint, year int, metric string, value decimal(20,2), currency string, "
        "notes string, load_timestamp timestamp"
    ),
    "stg_country_traffic": _struct(
        "transport_id bigint, year int, country_name string, country_code string, passengers bigint, "
        "load_timestamp timestamp"
    ),
    "stg_aircraft": _struct("aircraft_model string, manufacturer string, seat_capacity int, engine_type string"),
    "stg_routes": _struct("route_id string, origin_iata string, destination_iata string, distance_km int"),
    "stg_airports": _struct("iata_code string, airport_name string, city string"),
    "dim_date": _struct(
        "date_key int, full_date date, year int, quarter int, month int, month_name string, day int, "
        "day_of_week int, is_weekend int"
    ),
    "dim_airport": _struct("airport_key bigint, iata_code string, airport_name string, city string, country string"),
    "dim_country": _struct("country_key bigint, country_code string, country_name string"),
    "dim_metric": _struct("metric_key bigint, metric_name string, metric_category string"),
    "dim_aircraft": _struct(
        "aircraft_key bigint, aircraft_model string, manufacturer string, seat_capacity int, engine_type string"
    ),
    "fact_passenger_movements": _struct(
        "movement_id bigint, date_key int, airport_key bigint, passengers bigint, aircraft_movements int"
    ),
    "fact_airline_financials": _struct(
        "financial_id bigint, date_key int, metric_key bigint, value decimal(20,2), currency string"
    ),
    "fact_world_transport_stats": _struct("stat_id bigint, date_key int, country_key bigint, passengers bigint"),
}

STAGING_TABLES = ("stg_movements", "stg_financials", "stg_country_traffic", "stg_aircraft", "stg_routes", "stg_airports")
DIMENSION_TABLES = ("dim_date", "dim_airport", "dim_country", "dim_metric", "dim_aircraft")
FACT_TABLES = ("fact_passenger_movements", "fact_airline_financials", "fact_world_transport_stats")
ALL_TABLES = STAGING_TABLES + DIMENSION_TABLES + FACT_TABLES

# Declared VARCHAR lengths of the warehouse's text columns.
MAX_LENGTHS = {
    "stg_movements": {"airport_iata": 10, "country": 100},
    "stg_financials": {"metric": 255, "currency": 10},
    "stg_country_traffic": {"country_name": 255, "country_code": 10},
    "stg_aircraft": {"aircraft_model": 100, "manufacturer": 100, "engine_type": 50},
    "stg_routes": {"route_id": 20, "origin_iata": 10, "destination_iata": 10},
    "stg_airports": {"iata_code": 10, "airport_name": 100, "city": 100},
    "dim_date": {"month_name": 20},
    "dim_airport": {"iata_code": 10, "airport_name": 255, "city": 100, "country": 100},
    "dim_country": {"country_code": 10, "country_name": 255},
    "dim_metric": {"metric_name": 255, "metric_category": 100},
    "dim_aircraft": {"aircraft_model": 100, "manufacturer": 100, "engine_type": 50},
    "fact_airline_financials": {"currency": 10},
}

# Columns declared NOT NULL.
NOT_NULL = {
    "stg_movements": ["movement_id"],
    "stg_financials": ["financial_id"],
    "stg_country_traffic": ["transport_id"],
    "dim_date": ["date_key", "full_date", "year", "quarter", "month", "month_name", "day", "day_of_week", "is_weekend"],
    "dim_airport": ["airport_key", "iata_code"],
    "dim_country": ["country_key"],
    "dim_metric": ["metric_key", "metric_name"],
    "dim_aircraft": ["aircraft_key", "aircraft_model"],
    "fact_passenger_movements": ["movement_id", "date_key"],
    "fact_airline_financials": ["financial_id", "date_key", "metric_key"],
    "fact_world_transport_stats": ["stat_id", "date_key", "country_key"],
}

# Primary keys, and further unique keys compared the way the warehouse
# compares text (case- and accent-insensitive).
PRIMARY_KEYS = {
    "stg_movements": ["movement_id"],
    "stg_financials": ["financial_id"],
    "stg_country_traffic": ["transport_id"],
    "dim_date": ["date_key"],
    "dim_airport": ["airport_key"],
    "dim_country": ["country_key"],
    "dim_metric": ["metric_key"],
    "dim_aircraft": ["aircraft_key"],
    "fact_passenger_movements": ["movement_id"],
    "fact_airline_financials": ["financial_id"],
    "fact_world_transport_stats": ["stat_id"],
}
UNIQUE_KEYS = {
    "stg_airports": ["iata_code"],
    "dim_date": ["full_date"],
    "dim_airport": ["iata_code"],
    "dim_country": ["country_code", "country_name"],
    "dim_metric": ["metric_name"],
    "dim_aircraft": ["aircraft_model"],
}

# Foreign keys: (fact table, column) -> (dimension table, column).
FOREIGN_KEYS = {
    ("fact_passenger_movements", "date_key"): ("dim_date", "date_key"),
    ("fact_passenger_movements", "airport_key"): ("dim_airport", "airport_key"),
    ("fact_airline_financials", "date_key"): ("dim_date", "date_key"),
    ("fact_airline_financials", "metric_key"): ("dim_metric", "metric_key"),
    ("fact_world_transport_stats", "date_key"): ("dim_date", "date_key"),
    ("fact_world_transport_stats", "country_key"): ("dim_country", "country_key"),
}
