"""The warehouse rebuilt in DuckDB SQL, as an independent check.

``WAREHOUSE_TABLES_SQL`` is a ``WITH`` list that derives the staging,
dimension and fact tables from the raw source tables (registered as views
named ``movements_raw``, ``financials_raw``, ``country_traffic_raw``,
``aircraft_raw``, ``airports_raw``, ``routes_raw``, ``prior_dim_airport`` and
``prior_dim_country``).  It is written from the cleaning and modelling rules
directly: periods are read with DuckDB's ``strptime``, and the country
dimension is built by inserting candidates one at a time in a recursive
query, so it checks the Spark jobs rather than restating them.

A report's check appends its ``SELECT`` to this list (``with_tables``).
"""

from __future__ import annotations

# Python's str.isspace() characters, as an RE2 class.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _clean(x: str) -> str:
    return f"nullif(nullif({_strip(x)}, ''), 'nan')"


def _whole(x: str, junk: str, typ: str, fraction: str = "(\\.0*)?") -> str:
    deleted = x
    for ch in junk:
        deleted = f"replace({deleted}, '{ch}', '')"
    t = _strip(deleted)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+{fraction}') "
        f"THEN try_cast(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS {typ}) END)"
    )


def _year(marker: str) -> str:
    return _whole(f"replace(year, '{marker}', '')", "", "INTEGER", fraction="")


def _period_key(x: str) -> str:
    t = _strip(x)
    formats = [
        "%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y/%m/%d", "%Y-%m", "%Y/%m", "%m/%d/%Y", "%d/%m/%Y",
        "%m/%Y", "%b %Y", "%B %Y", "%b-%Y", "%d-%b-%Y", "%Y%m%d",
    ]
    d = "coalesce(" + ", ".join(f"try_strptime({t}, '{f}')" for f in formats) + ")"
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"


def _money(x: str, keep_point: bool) -> tuple[str, str]:
    t = _strip(x)
    enclosed = f"(starts_with({t}, '(') AND ends_with({t}, ')'))"
    inner = f"(CASE WHEN {enclosed} THEN substr({t}, 2, length({t}) - 2) ELSE {t} END)"
    letters = "[dklrsu,.]" if not keep_point else "[dklrsu,]"
    digits = f"replace(replace(regexp_replace({inner}, '(?i)rs\\.|{letters}|{_WS}', '', 'g'), '—', ''), 'N/A', '')"
    parsed = (
        f"(CASE WHEN regexp_full_match({digits}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN try_cast({digits} AS DECIMAL(20,2)) END)"
    )
    value = f"(CASE WHEN {enclosed} THEN -{parsed} ELSE {parsed} END)"
    currency = (
        f"(CASE WHEN {value} IS NULL THEN NULL WHEN contains({t}, 'USD') AND NOT contains({t}, 'Rs.') "
        "THEN 'USD' ELSE 'LKR' END)"
    )
    return value, currency


def _fold(x: str) -> str:
    """Case- and accent-insensitive comparison key."""
    return f"lower(strip_accents({x}))"


_FIN_VALUE, _FIN_CURRENCY = _money("value", True)
# A country candidate is accepted when neither its code nor its name is taken.
_OK = "(NOT list_contains(g.codes, c.kc) AND (c.kn IS NULL OR NOT list_contains(g.names, c.kn)))"
_REF_VALUE, _ = _money("value", False)

PERIOD_KEY_SQL = _period_key("period")
# Whether a readable period names a day: one of the patterns with a day reads it.
PERIOD_HAS_DAY_SQL = "(coalesce(" + ", ".join(
    f"try_strptime({_strip('period')}, '{f}')"
    for f in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y/%m/%d", "%m/%d/%Y", "%d/%m/%Y", "%d-%b-%Y", "%Y%m%d")
) + ") IS NOT NULL)"
MONEY_VALUE_SQL = _FIN_VALUE
MONEY_REFERENCE_SQL = _REF_VALUE
MONEY_CURRENCY_SQL = _FIN_CURRENCY
PASSENGER_COUNT_SQL = _whole("passengers", ",—N/A", "BIGINT")
PLAIN_COUNT_SQL = _whole("passengers", ",—", "BIGINT")

WAREHOUSE_TABLES_SQL = f"""
WITH RECURSIVE
mv_files AS (SELECT source_file, dense_rank() OVER (ORDER BY source_file) AS file_no
             FROM (SELECT DISTINCT source_file FROM movements_raw)),
mv_dist AS (
  SELECT period, airport_iata, passengers, aircraft_movements, country,
         min(f.file_no * 4294967296 + m.source_row) AS lineage
  FROM movements_raw m JOIN mv_files f USING (source_file)
  GROUP BY period, airport_iata, passengers, aircraft_movements, country),
stg_movements AS (
  SELECT lineage AS movement_id, {_period_key("period")} AS date_key,
         {_clean("airport_iata")} AS airport_iata,
         {_whole(_clean("passengers"), ",—N/A", "BIGINT")} AS passengers,
         {_whole(_clean("aircraft_movements"), ",—", "INTEGER")} AS aircraft_movements,
         {_clean("country")} AS country
  FROM mv_dist WHERE {_period_key("period")} IS NOT NULL),
fin_dist AS (SELECT DISTINCT year, metric, value, notes FROM financials_raw),
stg_financials AS (
  SELECT * FROM (
    SELECT {_year('x')} AS year, {_clean("metric")} AS metric,
           {_FIN_VALUE} AS value, {_FIN_CURRENCY} AS currency, {_clean("notes")} AS notes
    FROM fin_dist) WHERE year IS NOT NULL AND value IS NOT NULL),
ct_dist AS (SELECT DISTINCT year, country_name, country_code, passengers FROM country_traffic_raw),
stg_country_traffic AS (
  SELECT * FROM (
    SELECT {_year('a')} AS year, {_clean("country_name")} AS country_name,
           {_clean("country_code")} AS country_code, {_whole(_clean("passengers"), ",—", "BIGINT")} AS passengers
    FROM ct_dist) WHERE year IS NOT NULL),
stg_aircraft AS (
  SELECT {_clean("model")} AS aircraft_model, {_clean("manufacturer")} AS manufacturer,
         {_whole(_clean("seats"), "", "INTEGER")} AS seat_capacity, {_clean("engine")} AS engine_type
  FROM (SELECT DISTINCT model, manufacturer, seats, engine FROM aircraft_raw)),
ap_pos AS (SELECT *, row_number() OVER () AS pos FROM airports_raw),
stg_airports AS (
  SELECT {_clean("iata")} AS iata_code, {_clean("name")} AS airport_name, {_clean("city")} AS city, pos
  FROM (SELECT *, row_number() OVER (PARTITION BY iata ORDER BY pos) AS rn FROM ap_pos) WHERE rn = 1),
stg_routes AS (
  SELECT CASE WHEN route_id IN ('', 'nan') THEN NULL ELSE route_id END AS route_id,
         nullif(upper({_strip("origin_iata")}), '') AS origin_iata,
         nullif(upper({_strip("destination_iata")}), '') AS destination_iata,
         CAST(distance_km AS INTEGER) AS distance_km
  FROM routes_raw),
date_keys AS (
  SELECT date_key FROM stg_movements
  UNION SELECT year * 10000 + 101 FROM stg_financials
  UNION SELECT year * 10000 + 101 FROM stg_country_traffic),
dim_date AS (
  SELECT CAST(date_key AS INTEGER) AS date_key, d AS full_date, CAST(year(d) AS INTEGER) AS year,
         CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
         monthname(d) AS month_name, CAST(day(d) AS INTEGER) AS day,
         CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
         CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
  FROM (SELECT date_key, make_date(date_key // 10000, (date_key // 100) % 100, date_key % 100) AS d
        FROM date_keys WHERE date_key > 0)),
ap_first AS (
  SELECT lower(airport_iata) AS code, arg_min_null(airport_iata, movement_id) AS iata_code,
         arg_min_null(country, movement_id) AS country
  FROM stg_movements WHERE airport_iata IS NOT NULL GROUP BY lower(airport_iata)),
ap_names AS (
  SELECT lower(iata_code) AS code, arg_min_null(airport_name, pos) AS airport_name, arg_min_null(city, pos) AS city
  FROM stg_airports WHERE iata_code IS NOT NULL GROUP BY lower(iata_code)),
ap_new AS (
  SELECT f.code, f.iata_code, n.airport_name, n.city, f.country FROM ap_first f LEFT JOIN ap_names n USING (code)
  WHERE f.code NOT IN (SELECT lower(iata_code) FROM prior_dim_airport)),
dim_airport AS (
  SELECT CAST(airport_key AS BIGINT) AS airport_key, iata_code, airport_name, city, country FROM prior_dim_airport
  UNION ALL
  SELECT (SELECT coalesce(max(airport_key), 0) FROM prior_dim_airport)
           + row_number() OVER (ORDER BY code, iata_code), iata_code, airport_name, city, country
  FROM ap_new),
ct_cand AS (
  SELECT row_number() OVER (ORDER BY country_code, country_name NULLS LAST) AS rn, country_code, country_name,
         {_fold("country_code")} AS kc, {_fold("country_name")} AS kn
  FROM (SELECT DISTINCT country_code, country_name FROM stg_country_traffic WHERE country_code IS NOT NULL)),
ct_greedy AS (
  SELECT 0 AS i,
         (SELECT coalesce(list({_fold("country_code")}), []) FROM prior_dim_country WHERE country_code IS NOT NULL) AS codes,
         (SELECT coalesce(list({_fold("country_name")}), []) FROM prior_dim_country WHERE country_name IS NOT NULL) AS names,
         CAST([] AS BIGINT[]) AS acc
  UNION ALL
  SELECT g.i + 1,
         CASE WHEN {_OK} THEN list_append(g.codes, c.kc) ELSE g.codes END,
         CASE WHEN {_OK} AND c.kn IS NOT NULL THEN list_append(g.names, c.kn) ELSE g.names END,
         CASE WHEN {_OK} THEN list_append(g.acc, c.rn) ELSE g.acc END
  FROM ct_greedy g JOIN ct_cand c ON c.rn = g.i + 1),
ct_accepted AS (
  SELECT c.* FROM ct_cand c
  WHERE list_contains((SELECT acc FROM ct_greedy ORDER BY i DESC LIMIT 1), c.rn)),
dim_country AS (
  SELECT CAST(country_key AS BIGINT) AS country_key, country_code, country_name FROM prior_dim_country
  UNION ALL
  SELECT (SELECT coalesce(max(country_key), 0) FROM prior_dim_country) + row_number() OVER (ORDER BY rn),
         country_code, country_name
  FROM ct_accepted),
dim_metric AS (
  SELECT CAST(row_number() OVER (ORDER BY metric_name) AS BIGINT) AS metric_key, metric_name,
         CASE WHEN lower(metric_name) IN ('revenue', 'operating loss', 'cargo revenue') THEN 'Financial'
              WHEN lower(metric_name) IN ('passengers', 'aircraft fleet', 'employee count', 'passenger load factor')
                THEN 'Operational'
              ELSE 'Other' END AS metric_category
  FROM (SELECT min(metric) AS metric_name FROM stg_financials WHERE metric IS NOT NULL
        GROUP BY {_fold("metric")})),
ac_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {_fold("aircraft_model")}
      ORDER BY aircraft_model, manufacturer NULLS LAST, seat_capacity NULLS LAST,
               engine_type NULLS LAST) AS rn
  FROM stg_aircraft WHERE aircraft_model IS NOT NULL),
dim_aircraft AS (
  SELECT CAST(row_number() OVER (ORDER BY aircraft_model) AS BIGINT) AS aircraft_key,
         aircraft_model, manufacturer, seat_capacity, engine_type
  FROM ac_ranked WHERE rn = 1),
fact_passenger_movements AS (
  SELECT m.movement_id, m.date_key, a.airport_key, m.passengers, m.aircraft_movements
  FROM stg_movements m LEFT JOIN dim_airport a ON lower(m.airport_iata) = lower(a.iata_code)),
fact_airline_financials AS (
  SELECT f.year * 10000 + 101 AS date_key, d.metric_key, f.value, f.currency
  FROM stg_financials f JOIN dim_metric d ON {_fold("f.metric")} = {_fold("d.metric_name")}),
fact_world_transport_stats AS (
  SELECT s.year * 10000 + 101 AS date_key, d.country_key, s.passengers
  FROM stg_country_traffic s JOIN dim_country d ON {_fold("s.country_code")} = {_fold("d.country_code")})
"""


def with_tables(select_sql: str) -> str:
    """A report's SELECT over the warehouse tables defined above."""
    return WAREHOUSE_TABLES_SQL + "\n" + select_sql

PARSE_MONEY_VALUES_SQL = f"""
SELECT value AS raw_value, {MONEY_VALUE_SQL} AS value, {MONEY_REFERENCE_SQL} AS value_reference,
       {MONEY_CURRENCY_SQL} AS currency
FROM (SELECT DISTINCT value FROM financials_raw WHERE value IS NOT NULL)"""

PARSE_PERIOD_VALUES_SQL = f"""
SELECT period, {PERIOD_KEY_SQL} AS date_key, count(*) AS rows
FROM movements_raw WHERE period IS NOT NULL GROUP BY period"""

PARSE_COUNT_VALUES_SQL = f"""
SELECT passengers AS raw_passengers, {PASSENGER_COUNT_SQL} AS passengers_value, {PLAIN_COUNT_SQL} AS count_value
FROM (SELECT DISTINCT passengers FROM movements_raw WHERE passengers IS NOT NULL)"""

_FIN_YEAR = _year('x')
_CT_YEAR = _year('a')

CLEANING_REJECTS_SQL = f"""
SELECT source, reason, raw_text, count(*) AS rejected_rows FROM (
  SELECT 'movements' AS source, 'period' AS reason, period AS raw_text
  FROM (SELECT DISTINCT period, airport_iata, passengers, aircraft_movements, country FROM movements_raw)
  WHERE {PERIOD_KEY_SQL} IS NULL
  UNION ALL
  SELECT 'financials', CASE WHEN {_FIN_YEAR} IS NULL THEN 'year' ELSE 'value' END,
         CASE WHEN {_FIN_YEAR} IS NULL THEN year ELSE value END
  FROM (SELECT DISTINCT year, metric, value, notes FROM financials_raw)
  WHERE {_FIN_YEAR} IS NULL OR {MONEY_VALUE_SQL} IS NULL
  UNION ALL
  SELECT 'country_traffic', 'year', year
  FROM (SELECT DISTINCT year, country_name, country_code, passengers FROM country_traffic_raw)
  WHERE {_CT_YEAR} IS NULL)
GROUP BY source, reason, raw_text"""

RECONCILE_DAILY_MONTHLY_SQL = f"""
WITH rows AS (
  SELECT upper({_clean("airport_iata")}) AS airport, {PERIOD_KEY_SQL} AS date_key, NOT {PERIOD_HAS_DAY_SQL} AS monthly,
         {_whole(_clean("passengers"), ",—N/A", "BIGINT")} AS passengers
  FROM (SELECT DISTINCT period, airport_iata, passengers, aircraft_movements, country FROM movements_raw))
SELECT airport, date_key // 10000 AS year, date_key // 100 % 100 AS month,
       count(*) FILTER (monthly) AS monthly_rows, count(*) FILTER (NOT monthly) AS daily_rows,
       count(DISTINCT date_key) FILTER (NOT monthly) AS days_reported,
       CAST(sum(passengers) FILTER (monthly) AS BIGINT) AS monthly_passengers,
       CAST(sum(passengers) FILTER (NOT monthly) AS BIGINT) AS daily_passengers,
       monthly_passengers - daily_passengers AS difference
FROM rows WHERE airport IS NOT NULL AND date_key IS NOT NULL
GROUP BY ALL HAVING monthly_rows > 0 AND daily_rows > 0"""

_ARRIVALS = f"""
WITH arrivals AS (
  SELECT upper({_clean("airport_iata")}) AS airport, {PERIOD_KEY_SQL} AS date_key,
         CASE WHEN {PERIOD_HAS_DAY_SQL} THEN 'day' ELSE 'month' END AS grain,
         {_whole(_clean("passengers"), ",—N/A", "BIGINT")} AS passengers,
         {_whole(_clean("aircraft_movements"), ",—", "INTEGER")} AS aircraft_movements, received_at, source_file, source_row
  FROM movements_raw
  QUALIFY row_number() OVER (PARTITION BY period, airport_iata, movements_raw.passengers, movements_raw.aircraft_movements, country
                             ORDER BY received_at, source_file, source_row) = 1)"""

TRAFFIC_FIGURE_HISTORY_SQL = f"""{_ARRIVALS},
numbered AS (
  SELECT *, row_number() OVER figure AS n, lag(passengers) OVER figure AS p, lag(aircraft_movements) OVER figure AS m
  FROM arrivals WHERE airport IS NOT NULL AND date_key IS NOT NULL
  WINDOW figure AS (PARTITION BY airport, date_key, grain ORDER BY received_at, source_file, source_row))
SELECT airport, date_key, grain, CAST(row_number() OVER figure AS INTEGER) AS version, passengers, aircraft_movements,
       received_at AS valid_from, lead(received_at) OVER figure AS valid_to
FROM numbered WHERE n = 1 OR p IS DISTINCT FROM passengers OR m IS DISTINCT FROM aircraft_movements
WINDOW figure AS (PARTITION BY airport, date_key, grain ORDER BY n)"""

REPORTING_COMPLETENESS_SQL = f"""{_ARRIVALS},
delayed AS (
  SELECT date_key // 10000 AS year, date_key // 100 % 100 AS month, passengers,
         greatest(0, (year(received_at) - year) * 12 + month(received_at) - month) AS delay
  FROM arrivals WHERE passengers IS NOT NULL AND date_key IS NOT NULL),
months AS (SELECT year, month, sum(passengers) AS total, unnest(range(max(delay) + 1)) AS delay_months FROM delayed GROUP BY year, month)
SELECT year, month, delay_months, CAST(coalesce(sum(passengers) FILTER (delay <= delay_months), 0) AS BIGINT) AS arrived_passengers,
       arrived_passengers / nullif(total, 0) AS completeness
FROM months JOIN delayed USING (year, month) GROUP BY year, month, delay_months, total"""
