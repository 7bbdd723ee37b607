"""Cleaning jobs: raw source rows to typed staging rows.

Each ``clean_*`` function takes the raw source (sheet columns as strings,
plus ``source_file`` / ``source_row`` lineage) and returns the staging rows
with the staging table's columns (the airport list also keeps each row's
``list_position``).  ``staging_table`` adds the load timestamp.

Rules shared by the sources:

* identical raw rows count once; de-duplication runs *before* cleaning, so
  rows that differ only in formatting (``1,000`` against ``1000``) both stay;
* text is stripped of outer white space, and ``''`` / ``'nan'`` mean NULL;
* counts, years, amounts and periods are parsed by ``airmart.functions``;
* a row is dropped only when its period (traffic), year (financials,
  countries) or amount (financials) cannot be read.

Row ids (``movement_id``, ``financial_id``, ``transport_id``) are built from
the earliest copy's file and row, so they are stable from run to run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmart.functions.money import parse_money
from airmart.functions.numbers import COUNT_JUNK, PASSENGER_JUNK, parse_marked_year, parse_whole_number
from airmart.functions.periods import with_period_key
from airmart.functions.text import clean_text, null_if_blank, strip_ws
from airmart.operators.dedup import distinct_rows, first_per_group
from airmart.operators.keys import source_row_ids
from airmart.operators.materialize import materialize
from airmart.schemas import SHEET_COLUMNS, TABLE_SCHEMAS

# Row id of a raw row: its source file's ordinal << 32 | its row in the file.
# Ordered like (source_file, source_row), so "earliest copy" is its minimum.
LINEAGE = "_lineage"
# Date key of a traffic row's period, read once for all that use it.
PERIOD_KEY = "_period_key"


def with_lineage(raw: DataFrame, files_before: int = 0) -> DataFrame:
    """Raw rows with the ``_lineage`` row id built from file and row."""
    return source_row_ids(raw, "source_file", "source_row", LINEAGE, files_before)


def distinct_raw(raw: DataFrame, source: str, files_before: int = 0) -> DataFrame:
    """One row per distinct raw record, with the row id of its earliest copy
    and, for traffic, the date key of its period.

    Rows that this function has returned before pass unchanged, so a job can
    store them once and hand them to several readers.
    """
    if {LINEAGE, "_copies"} <= set(raw.columns):
        return raw
    rows = distinct_rows(with_lineage(raw, files_before), SHEET_COLUMNS[source], LINEAGE)
    if source != "movements":
        return rows
    # Traffic rows share few ways to write a period: each is read once, not once per row.
    periods = materialize(with_period_key(distinct_rows(raw, ["period"]), "period", PERIOD_KEY))
    periods = periods.select(F.col("period").alias("_period"), PERIOD_KEY)
    return rows.join(periods, F.col("period") == F.col("_period"), "left").drop("_period")


def clean_movements(raw: DataFrame) -> DataFrame:
    """Traffic rows: one per distinct raw record whose period can be read."""
    dated = distinct_raw(raw, "movements").where(F.col(PERIOD_KEY).isNotNull())
    # Texts are stripped in a step of their own, as the test for blanks reads them twice.
    stripped = dated.withColumns({c: strip_ws(c) for c in ("airport_iata", "country")})
    return stripped.select(
        F.col(PERIOD_KEY).alias("date_key"),
        null_if_blank("airport_iata").alias("airport_iata"),
        parse_whole_number("passengers", PASSENGER_JUNK, "bigint").alias("passengers"),
        parse_whole_number("aircraft_movements", COUNT_JUNK, "int").alias("aircraft_movements"),
        null_if_blank("country").alias("country"),
        F.col(LINEAGE).alias("movement_id"),
    )


def traffic_dates(raw: DataFrame) -> DataFrame:
    """``date_key`` of each distinct readable period, all that the calendar needs of traffic rows.

    The key names an aggregate output, so periods are read after they were
    made distinct.
    """
    periods = with_period_key(distinct_rows(raw, ["period"]), "period", PERIOD_KEY)
    dates = periods.select(F.when(F.col("_copies") > 0, F.col(PERIOD_KEY)).alias("date_key"))
    return dates.where(F.col("date_key").isNotNull())


def financial_fields(df: DataFrame, keep_decimal_point: bool = True) -> DataFrame:
    """Parsed year, metric, amount, currency and notes of raw report lines.

    Rows are not filtered here; ``clean_financials`` drops unreadable years
    and amounts, and the rejects report reads the same fields.
    """
    value, currency = parse_money("value", keep_decimal_point)
    return df.select(
        parse_marked_year("year", "x").alias("year"),
        clean_text("metric").alias("metric"),
        value.alias("value"),
        currency.alias("currency"),
        clean_text("notes").alias("notes"),
        *[c for c in df.columns if c not in ("year", "metric", "value", "notes")],
    )


def clean_financials(raw: DataFrame) -> DataFrame:
    """Annual-report lines with a readable year and amount."""
    rows = financial_fields(distinct_raw(raw, "financials"))
    rows = rows.where(F.col("year").isNotNull() & F.col("value").isNotNull())
    return rows.select(F.col(LINEAGE).alias("financial_id"), "year", "metric", "value", "currency", "notes")


def clean_country_traffic(raw: DataFrame) -> DataFrame:
    """Per-country yearly passengers; only an unreadable year drops a row."""
    rows = distinct_raw(raw, "country_traffic").select(
        parse_marked_year("year", "a").alias("year"),
        clean_text("country_name").alias("country_name"),
        clean_text("country_code").alias("country_code"),
        parse_whole_number(clean_text("passengers"), COUNT_JUNK, "bigint").alias("passengers"),
        F.col(LINEAGE).alias("transport_id"),
    )
    return rows.where(F.col("year").isNotNull())


def clean_aircraft(raw: DataFrame) -> DataFrame:
    """Aircraft models; seats parse as a whole number with nothing deleted."""
    return distinct_raw(raw, "aircraft").select(
        clean_text("model").alias("aircraft_model"),
        clean_text("manufacturer").alias("manufacturer"),
        parse_whole_number(clean_text("seats"), "", "int").alias("seat_capacity"),
        clean_text("engine").alias("engine_type"),
    )


def clean_routes(raw: DataFrame) -> DataFrame:
    """Routes, one per raw row: endpoint codes stripped and upper-cased.

    The route id is kept exactly as given apart from blank markers; a
    stripped code that ends up empty becomes NULL.  No shuffle is needed.
    """

    def code(c: str):
        s = F.upper(strip_ws(c))
        return F.when(s != "", s)

    return raw.select(
        null_if_blank("route_id").alias("route_id"),
        code("origin_iata").alias("origin_iata"),
        code("destination_iata").alias("destination_iata"),
        F.col("distance_km").cast("int").alias("distance_km"),
    )


def clean_airports(raw: DataFrame) -> DataFrame:
    """Airport list reduced to the first row of each raw code, in list order.

    Grouping is on the code exactly as given, so codes that differ only in
    padding or case remain separate rows (the constraint report flags them).
    """
    first = first_per_group(with_lineage(raw), ["iata"], [LINEAGE], ["name", "city"])
    return first.select(
        clean_text("iata").alias("iata_code"),
        clean_text("name").alias("airport_name"),
        clean_text("city").alias("city"),
        F.col(LINEAGE).alias("list_position"),
    )


CLEANERS = {
    "movements": clean_movements,
    "financials": clean_financials,
    "country_traffic": clean_country_traffic,
    "aircraft": clean_aircraft,
    "routes": clean_routes,
    "airports": clean_airports,
}

STAGING_NAMES = {
    "movements": "stg_movements",
    "financials": "stg_financials",
    "country_traffic": "stg_country_traffic",
    "aircraft": "stg_aircraft",
    "routes": "stg_routes",
    "airports": "stg_airports",
}


def staging_table(cleaned: DataFrame, table: str, load_timestamp=None) -> DataFrame:
    """Project cleaned rows onto a staging table's columns.

    ``load_timestamp`` defaults to the time the query runs.
    """
    schema = TABLE_SCHEMAS[table]
    cols = []
    for field in schema.fields:
        if field.name == "load_timestamp":
            ts = F.current_timestamp() if load_timestamp is None else load_timestamp
            cols.append(ts.cast("timestamp").alias("load_timestamp"))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return cleaned.select(*cols)
