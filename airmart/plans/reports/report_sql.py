"""Each report restated as DuckDB SQL over ``warehouse_sql``'s tables.

The constants use the reports' default parameters.  Tests run them beside
the Spark reports and compare the rows; ordering is checked separately.
"""

from __future__ import annotations

from airmart.plans.warehouse_sql import with_tables

_FOLD = "lower(strip_accents({}))"


def _fold(x: str) -> str:
    return _FOLD.format(x)


_PM_AIRPORT = """fact_passenger_movements f JOIN dim_airport a USING (airport_key)"""
_PM_DATE = """fact_passenger_movements f JOIN dim_date d USING (date_key)"""
_PM_BOTH = """fact_passenger_movements f JOIN dim_date d USING (date_key) JOIN dim_airport a USING (airport_key)"""
_AF = """fact_airline_financials f JOIN dim_metric m USING (metric_key) JOIN dim_date d USING (date_key)"""
_WT = """fact_world_transport_stats f JOIN dim_country c USING (country_key) JOIN dim_date d USING (date_key)"""

AIRPORT_TOTALS_SQL = with_tables(f"""
SELECT a.iata_code AS airport, any_value(a.country) AS country,
       CAST(sum(f.passengers) AS BIGINT) AS total_passengers, CAST(sum(f.aircraft_movements) AS BIGINT) AS total_movements
FROM {_PM_AIRPORT} GROUP BY a.airport_key, a.iata_code""")

QUARTERLY_TRAFFIC_SQL = with_tables(f"""
SELECT d.year, d.quarter, CAST(sum(f.passengers) AS BIGINT) AS total_passengers
FROM {_PM_DATE} GROUP BY d.year, d.quarter""")

MONTHLY_TRAFFIC_SQL = with_tables(f"""
SELECT d.year, d.month AS month_number, d.month_name, CAST(sum(f.passengers) AS BIGINT) AS total_passengers
FROM {_PM_BOTH} WHERE lower(a.iata_code) = 'qzh' AND d.year = 2023 GROUP BY d.year, d.month, d.month_name""")

BUSIEST_MONTHS_SQL = with_tables(f"""
SELECT year, month_name, total_passengers FROM (
  SELECT d.year, d.month_name, CAST(sum(f.passengers) AS BIGINT) AS total_passengers
  FROM {_PM_BOTH} WHERE lower(a.iata_code) = 'qzh' GROUP BY d.year, d.month, d.month_name)
ORDER BY total_passengers DESC NULLS LAST, year, month_name LIMIT 3""")

AIRPORT_MARKET_SHARE_SQL = with_tables(f"""
SELECT airport, total_passengers,
       CAST(total_passengers AS DOUBLE) * 100 / nullif(CAST(sum(total_passengers) OVER () AS DOUBLE), 0) AS percentage_of_total
FROM (SELECT a.iata_code AS airport, CAST(sum(f.passengers) AS BIGINT) AS total_passengers
      FROM {_PM_AIRPORT} GROUP BY a.airport_key, a.iata_code)""")

PASSENGERS_PER_MOVEMENT_SQL = with_tables(f"""
SELECT a.iata_code AS airport,
       CAST(sum(f.passengers) AS DOUBLE) / nullif(CAST(sum(f.aircraft_movements) AS DOUBLE), 0) AS avg_passengers_per_movement
FROM {_PM_AIRPORT} WHERE f.aircraft_movements > 0 GROUP BY a.airport_key, a.iata_code""")

AIRPORT_YOY_GROWTH_SQL = with_tables(f"""
SELECT year, total_passengers, previous_year_passengers,
       CAST(total_passengers - previous_year_passengers AS DOUBLE) * 100 / previous_year_passengers AS yoy_growth_percentage
FROM (SELECT year, total_passengers, lag(total_passengers) OVER (ORDER BY year) AS previous_year_passengers
      FROM (SELECT d.year, CAST(sum(f.passengers) AS BIGINT) AS total_passengers FROM {_PM_BOTH}
            WHERE lower(a.iata_code) = 'qzh' GROUP BY d.year))
WHERE previous_year_passengers > 0""")

QUARTER_MOVEMENTS_SQL = with_tables(f"""
SELECT a.iata_code AS airport, CAST(sum(f.aircraft_movements) AS BIGINT) AS q1_movements
FROM {_PM_BOTH} WHERE d.year = 2023 AND d.quarter = 1 GROUP BY a.airport_key, a.iata_code""")

LOW_TRAFFIC_AIRPORTS_SQL = with_tables(f"""
SELECT a.iata_code AS airport, CAST(sum(f.aircraft_movements) AS BIGINT) AS q1_movements
FROM {_PM_BOTH} WHERE d.year = 2023 AND d.quarter = 1 GROUP BY a.airport_key, a.iata_code
HAVING sum(f.aircraft_movements) < 1000""")

YEARLY_TRAFFIC_SQL = with_tables(f"""
SELECT d.year, CAST(sum(f.passengers) AS BIGINT) AS total_passengers FROM {_PM_DATE} GROUP BY d.year""")

AIRPORT_TOTALS_BY_NAME_SQL = with_tables(f"""
SELECT min(a.airport_name) AS airport_name, CAST(sum(f.passengers) AS BIGINT) AS total_passengers
FROM {_PM_AIRPORT} GROUP BY {_fold("a.airport_name")}""")

LATEST_YEAR_MONTHLY_TRAFFIC_SQL = with_tables(f"""
SELECT d.month_name, CAST(sum(f.passengers) AS BIGINT) AS monthly_passengers
FROM {_PM_BOTH} WHERE lower(a.iata_code) = 'qzh' AND d.year = (SELECT max(year) FROM dim_date)
GROUP BY d.month, d.month_name""")

NATIONAL_YOY_GROWTH_SQL = with_tables(f"""
SELECT year, total_passengers, previous_year_passengers,
       CAST(round(CAST(total_passengers - previous_year_passengers AS DECIMAL(38,10)) * 100
                  / nullif(previous_year_passengers, 0), 2) AS DOUBLE) AS growth_percentage
FROM (SELECT year, total_passengers, lag(total_passengers, 1, 0) OVER (ORDER BY year) AS previous_year_passengers
      FROM (SELECT d.year, CAST(sum(f.passengers) AS BIGINT) AS total_passengers FROM {_PM_DATE} GROUP BY d.year))""")

PASSENGERS_PER_FLIGHT_BY_NAME_SQL = with_tables(f"""
SELECT min(a.airport_name) AS airport_name,
       CAST(round(CAST(sum(f.passengers) AS DECIMAL(38,10)) / nullif(sum(f.aircraft_movements), 0), 0) AS BIGINT)
         AS avg_passengers_per_flight
FROM {_PM_AIRPORT} WHERE f.aircraft_movements > 0 GROUP BY {_fold("a.airport_name")}""")

WEEKEND_SPLIT_SQL = with_tables(f"""
SELECT CASE WHEN d.is_weekend = 1 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       CAST(sum(f.passengers) AS BIGINT) AS total_passengers
FROM {_PM_DATE} GROUP BY 1""")

WEEKEND_SPLIT_BY_AIRPORT_SQL = with_tables(f"""
SELECT a.iata_code AS airport, CASE WHEN d.is_weekend = 1 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       CAST(sum(f.passengers) AS BIGINT) AS total_passengers, CAST(sum(f.aircraft_movements) AS BIGINT) AS total_movements
FROM {_PM_BOTH} GROUP BY a.airport_key, a.iata_code, 2""")

BUSIEST_DAYS_SQL = with_tables(f"""
SELECT d.full_date, f.passengers FROM {_PM_BOTH} WHERE lower(a.iata_code) = 'qzh'
ORDER BY f.passengers DESC NULLS LAST, d.full_date LIMIT 5""")

PEAK_QUARTER_SQL = with_tables(f"""
SELECT d.year, d.quarter, CAST(sum(f.passengers) AS BIGINT) AS quarterly_passengers
FROM {_PM_DATE} GROUP BY d.year, d.quarter ORDER BY quarterly_passengers DESC NULLS LAST, d.year, d.quarter LIMIT 1""")

TRAFFIC_DATE_RANGE_SQL = with_tables(f"""
SELECT min(d.full_date) AS first_record, max(d.full_date) AS last_record FROM {_PM_DATE}""")

_HUB = f"""
SELECT d.year, CAST(sum(f.passengers) AS BIGINT) AS total_passengers,
       CAST(sum(CASE WHEN lower(a.iata_code) = 'qzh' THEN f.passengers ELSE 0 END) AS BIGINT) AS hub_passengers
FROM {_PM_BOTH} GROUP BY d.year"""

HUB_SHARE_SQL = with_tables(f"""
SELECT year, total_passengers, hub_passengers,
       CAST(round(CAST(hub_passengers AS DECIMAL(38,10)) * 100 / total_passengers, 2) AS DOUBLE) AS hub_percentage
FROM ({_HUB}) WHERE total_passengers > 0""")

HUB_SHARE_ALL_YEARS_SQL = with_tables(f"""
SELECT year, total_passengers, hub_passengers,
       CAST(round(CAST(hub_passengers AS DECIMAL(38,10)) * 100 / nullif(total_passengers, 0), 2) AS DOUBLE) AS hub_percentage
FROM ({_HUB})""")

APPROX_TOP_AIRPORTS_SQL = with_tables(f"""
SELECT a.iata_code AS airport, CAST(sum(f.passengers) AS BIGINT) AS estimated_passengers
FROM {_PM_AIRPORT} GROUP BY a.airport_key, a.iata_code HAVING sum(f.passengers) IS NOT NULL
ORDER BY estimated_passengers DESC LIMIT 10""")

_IS = "{} = " + _fold("'{}'")


def _metric(name: str) -> str:
    return f"lower(m.metric_name) = lower({name!r})"


METRICS_FOR_YEARS_SQL = with_tables(f"""
SELECT d.year, m.metric_name AS metric, f.value, f.currency FROM {_AF} WHERE d.year IN (2022, 2023)""")

_REV_LOSS = f"""
SELECT d.year, CAST(sum(CASE WHEN {_metric('Revenue')} THEN f.value ELSE 0 END) AS DECIMAL(30,2)) AS r,
       CAST(sum(CASE WHEN {_metric('Operating Loss')} THEN f.value ELSE 0 END) AS DECIMAL(30,2)) AS l
FROM {_AF} {{where}} GROUP BY d.year"""

REVENUE_VS_LOSS_SQL = with_tables(
    f"SELECT year, r AS revenue, l AS operating_loss FROM ({_REV_LOSS.format(where='')})"
)
REVENUE_VS_LOSS_IN_CURRENCIES_SQL = with_tables(
    "SELECT year, r AS total_revenue, l AS total_operating_loss FROM ("
    + _REV_LOSS.format(where="WHERE f.currency IN ('LKR', 'USD')") + ")"
)
REVENUE_VS_LOSS_FINANCIAL_SQL = with_tables(
    "SELECT year, r AS total_revenue, l AS operating_loss FROM ("
    + _REV_LOSS.format(where="WHERE m.metric_category = 'Financial'") + ")"
)

OPERATIONAL_METRICS_SQL = with_tables(f"""
SELECT m.metric_name, f.value FROM {_AF} WHERE m.metric_category = 'Operational' AND d.year = 2022""")

LATEST_OPERATIONAL_METRICS_SQL = with_tables(f"""
SELECT m.metric_name, f.value FROM {_AF}
WHERE m.metric_category = 'Operational' AND d.year = (SELECT max(d2.year) FROM fact_airline_financials f2
                                                   JOIN dim_date d2 USING (date_key))""")

FINANCIAL_TOTALS_IN_CURRENCY_SQL = with_tables("""
SELECT m.metric_name, CAST(sum(f.value) AS DECIMAL(30,2)) AS total_usd_value
FROM fact_airline_financials f JOIN dim_metric m USING (metric_key)
WHERE m.metric_category = 'Financial' AND f.currency = 'USD' GROUP BY m.metric_name""")

ROWS_IN_CURRENCY_SQL = with_tables(f"""
SELECT d.year, m.metric_name, f.value, f.currency FROM {_AF} WHERE f.currency = 'USD'""")

REVENUE_PER_PASSENGER_SQL = with_tables(f"""
SELECT CAST(sum(CASE WHEN {_metric('Revenue')} THEN f.value END) AS DOUBLE)
       / nullif(CAST(sum(CASE WHEN {_metric('Passengers')} THEN f.value END) AS DOUBLE), 0) AS lkr_revenue_per_passenger
FROM {_AF} WHERE d.year = 2023 AND f.currency = 'LKR'""")

EMPLOYEE_TREND_SQL = with_tables(f"""
SELECT d.year, f.value AS employee_count FROM {_AF} WHERE {_metric('Employee Count')}""")

AVERAGE_LOAD_FACTOR_SQL = with_tables(f"""
SELECT CAST(avg(f.value) AS DOUBLE) AS average_load_factor FROM {_AF}
WHERE {_metric('Passenger Load Factor')} AND d.year > (SELECT max(year) FROM dim_date) - 5""")

CARGO_REVENUE_SHARE_SQL = with_tables(f"""
SELECT year, pr AS passenger_revenue, cr AS cargo_revenue,
       CAST(round(CAST(cr AS DECIMAL(38,10)) * 100 / pr, 2) AS DOUBLE) AS cargo_as_pct_of_passenger_revenue
FROM (SELECT d.year, CAST(sum(CASE WHEN {_metric('Revenue')} THEN f.value ELSE 0 END) AS DECIMAL(30,2)) AS pr,
             CAST(sum(CASE WHEN {_metric('Cargo Revenue')} THEN f.value ELSE 0 END) AS DECIMAL(30,2)) AS cr
      FROM {_AF} GROUP BY d.year) WHERE pr > 0""")

WORST_LOSS_YEAR_SQL = with_tables(f"""
SELECT d.year, f.value AS operating_loss FROM {_AF} WHERE {_metric('Operating Loss')}
ORDER BY f.value, d.year LIMIT 1""")


def _names(names) -> str:
    return "(" + ", ".join(_fold(repr(n)) for n in names) + ")"


_PEERS = ("Tavaria", "Velmoria", "Quessa", "Brannock Islands")
_PEERS5 = _PEERS + ("Sorvel",)

PEER_SERIES_SQL = with_tables(f"""
SELECT d.year, c.country_name AS country, f.passengers AS total_passengers FROM {_WT}
WHERE {_fold('c.country_name')} IN {_names(_PEERS)}""")

FASTEST_GROWING_COUNTRIES_SQL = with_tables(f"""
SELECT country_name, passengers, prev_year,
       CAST(passengers - prev_year AS DOUBLE) * 100 / prev_year AS growth_percentage
FROM (SELECT c.country_name, d.year, f.passengers,
             lag(f.passengers) OVER (PARTITION BY c.country_name ORDER BY d.year, f.passengers NULLS FIRST) AS prev_year
      FROM {_WT})
WHERE year = 2022 AND prev_year > 0
ORDER BY growth_percentage DESC NULLS LAST, country_name, passengers LIMIT 10""")

COUNTRIES_MISSING_YEAR_SQL = with_tables(f"""
SELECT c.country_name FROM {_WT} WHERE d.year = 2018
AND f.country_key NOT IN (SELECT f2.country_key FROM fact_world_transport_stats f2 JOIN dim_date d2 USING (date_key)
                          WHERE d2.year = 2019)""")

_LATEST_WT = "(SELECT max(d2.year) FROM fact_world_transport_stats f2 JOIN dim_date d2 USING (date_key))"

PEERS_LATEST_FACT_YEAR_SQL = with_tables(f"""
SELECT c.country_name, f.passengers FROM {_WT}
WHERE d.year = {_LATEST_WT} AND {_fold('c.country_name')} IN {_names(_PEERS5)}""")

PEERS_LATEST_CALENDAR_YEAR_SQL = with_tables(f"""
SELECT c.country_name, f.passengers FROM {_WT}
WHERE d.year = (SELECT max(year) FROM dim_date) AND {_fold('c.country_name')} IN {_names(_PEERS5)}""")

TOP_COUNTRIES_LATEST_FACT_YEAR_SQL = with_tables(f"""
SELECT c.country_name, f.passengers FROM {_WT} WHERE d.year = {_LATEST_WT}
ORDER BY f.passengers DESC NULLS LAST, c.country_name NULLS LAST LIMIT 10""")

TOP_COUNTRIES_LATEST_CALENDAR_YEAR_SQL = with_tables(f"""
SELECT c.country_name, f.passengers FROM {_WT} WHERE d.year = (SELECT max(year) FROM dim_date)
ORDER BY f.passengers DESC NULLS LAST, c.country_name NULLS LAST LIMIT 10""")

COUNTRY_VS_WORLD_SQL = with_tables(f"""
SELECT d.year, avg(CASE WHEN {_fold('c.country_name')} = {_fold(repr('Tavaria'))} THEN f.passengers END) AS home_passengers,
       CAST(round(CAST(sum(f.passengers) AS DECIMAL(38,10)) / nullif(count(f.passengers), 0), 0) AS DOUBLE)
         AS world_avg_passengers
FROM {_WT} WHERE d.year > (SELECT max(year) FROM dim_date) - 10 GROUP BY d.year""")

COUNTRY_TOTALS_SQL = with_tables("""
SELECT c.country_name, CAST(sum(f.passengers) AS BIGINT) AS total_passengers_all_time
FROM fact_world_transport_stats f JOIN dim_country c USING (country_key) GROUP BY c.country_name""")

_CAA = f"SELECT d.year, CAST(sum(f.passengers) AS BIGINT) AS p FROM {_PM_DATE} GROUP BY d.year"

RECONCILE_SOURCES_SQL = with_tables(f"""
SELECT coalesce(caa.year, wb.year) AS year, caa.p AS caa_passengers, wb.passengers AS wb_passengers,
       caa.p - wb.passengers AS difference
FROM ({_CAA}) caa FULL OUTER JOIN (
  SELECT d.year, f.passengers FROM {_WT} WHERE {_fold('c.country_name')} = {_fold(repr('Tavaria'))}) wb
ON caa.year = wb.year""")

CARRIER_SHARE_SQL = with_tables(f"""
SELECT CAST(coalesce((SELECT sum(f.value) FROM {_AF} WHERE d.year = 2022 AND {_metric('Passengers')}), 0) AS DOUBLE)
       / nullif(CAST(coalesce((SELECT p FROM ({_CAA}) WHERE year = 2022), 1) AS DOUBLE), 0) * 100
       AS carrier_passenger_share""")

CARRIER_SHARE_FIRST_VALUE_SQL = with_tables(f"""
SELECT CAST((SELECT min(f.value) FROM {_AF} WHERE d.year = 2022 AND {_metric('Passengers')}) AS DOUBLE)
       / nullif(CAST((SELECT p FROM ({_CAA}) WHERE year = 2022) AS DOUBLE), 0) * 100 AS carrier_passenger_share""")

_REV_TRAFFIC = f"""
SELECT r.year, r.total_revenue, t.p AS total_passengers
FROM (SELECT d.year, CAST(sum(f.value) AS DECIMAL(30,2)) AS total_revenue FROM {_AF}
      WHERE {_metric('Revenue')} GROUP BY d.year) r JOIN ({_CAA}) t ON r.year = t.year"""

REVENUE_VS_TRAFFIC_SQL = with_tables(_REV_TRAFFIC)

REVENUE_TRAFFIC_CORRELATION_SQL = with_tables(f"""
SELECT CAST(count(*) AS BIGINT) AS years,
       CASE WHEN count(*) >= 2 AND var_pop(CAST(total_revenue AS DOUBLE)) > 0 AND var_pop(CAST(total_passengers AS DOUBLE)) > 0
            THEN corr(CAST(total_revenue AS DOUBLE), CAST(total_passengers AS DOUBLE)) END AS correlation
FROM ({_REV_TRAFFIC}) WHERE total_revenue IS NOT NULL AND total_passengers IS NOT NULL""")

METRIC_CATALOG_SQL = with_tables("SELECT DISTINCT metric_name, metric_category FROM dim_metric")

COUNTRY_COUNT_SQL = with_tables(
    f"SELECT CAST(count(DISTINCT {_fold('country_name')}) AS BIGINT) AS number_of_countries FROM dim_country"
)

FLEET_LISTING_SQL = with_tables("SELECT manufacturer, aircraft_model, seat_capacity FROM dim_aircraft")

FLEET_BY_MANUFACTURER_SQL = with_tables(f"""
SELECT min(manufacturer) AS manufacturer, CAST(count(*) AS BIGINT) AS total_aircraft,
       CAST(avg(seat_capacity) AS DOUBLE) AS avg_seat_capacity
FROM dim_aircraft GROUP BY {_fold('manufacturer')}""")

BUILD_DIM_DATE_SQL = with_tables("SELECT * FROM dim_date")
BUILD_DIM_AIRPORT_SQL = with_tables("SELECT * FROM dim_airport")
BUILD_DIM_COUNTRY_SQL = with_tables("SELECT * FROM dim_country")
BUILD_DIM_METRIC_SQL = with_tables("SELECT * FROM dim_metric")
BUILD_DIM_AIRCRAFT_SQL = with_tables("SELECT * FROM dim_aircraft")
LOAD_STAGING_AIRCRAFT_SQL = with_tables("SELECT * FROM stg_aircraft")
LOAD_STAGING_ROUTES_SQL = with_tables("SELECT * FROM stg_routes")
LOAD_STAGING_AIRPORTS_SQL = with_tables("SELECT iata_code, airport_name, city FROM stg_airports")
BUILD_FACT_MOVEMENTS_SQL = with_tables("SELECT * FROM fact_passenger_movements")

DASHBOARD_TRAFFIC_EXTRACT_SQL = with_tables(f"""
, shown AS (SELECT {_fold("country")} AS same, min(country) AS country FROM dim_airport WHERE country IS NOT NULL GROUP BY 1),
placed AS (
  SELECT s.country, a.iata_code AS airport, f.date_key // 10000 AS year, f.date_key // 100 % 100 AS month, f.*
  FROM fact_passenger_movements f LEFT JOIN dim_airport a USING (airport_key) LEFT JOIN shown s ON s.same = {_fold("a.country")})
SELECT p.place_level, t.time_level, CASE WHEN p.place_level != 'all' THEN country END AS country,
       CASE WHEN p.place_level = 'airport' THEN airport END AS airport,
       CASE WHEN t.time_level != 'all' THEN year END AS year, CASE WHEN t.time_level = 'month' THEN month END AS month,
       CAST(sum(passengers) AS BIGINT) AS total_passengers, CAST(sum(aircraft_movements) AS BIGINT) AS total_movements,
       count(*) AS fact_rows
FROM placed, (VALUES ('airport'), ('country'), ('all')) p(place_level), (VALUES ('month'), ('year'), ('all')) t(time_level)
GROUP BY ALL""")

FORECAST_AIRPORT_TRAFFIC_SQL = with_tables("""
, history AS (
  SELECT upper(airport_iata) AS airport, date_key // 100 AS year_month, sum(passengers) AS n FROM stg_movements
  WHERE airport_iata IS NOT NULL AND date_key < 20240000 GROUP BY 1, 2 HAVING n IS NOT NULL),
levels AS (SELECT airport, median(n) AS level FROM history GROUP BY 1),
months AS (SELECT airport, year_month % 100 AS month, median(n) AS usual, count(*) AS years FROM history GROUP BY 1, 2)
SELECT l.airport, 2024 AS year, m.month,
       greatest(0.0, coalesce((h.usual * h.years + l.level * 12) / (h.years + 12), l.level)) AS forecast_passengers
FROM levels l CROSS JOIN range(1, 13) m(month) LEFT JOIN months h ON h.airport = l.airport AND h.month = m.month""")

ONE_STOP_CONNECTIONS_SQL = with_tables("""
, legs AS (
  SELECT origin_iata AS o, destination_iata AS d, min(CAST(distance_km AS BIGINT)) FILTER (distance_km >= 0) AS km
  FROM stg_routes WHERE origin_iata <> destination_iata GROUP BY o, d)
SELECT a.o AS origin, b.d AS destination, count(*) AS connections, min(a.km + b.km) AS distance_km,
       arg_min(a.d, (a.km + b.km, a.d)) FILTER (a.km + b.km IS NOT NULL) AS via
FROM legs a JOIN legs b ON a.d = b.o
WHERE a.o <> b.d AND NOT EXISTS (SELECT 1 FROM legs c WHERE c.o = a.o AND c.d = b.d) GROUP BY a.o, b.d""")
