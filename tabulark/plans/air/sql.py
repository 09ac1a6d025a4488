"""DuckDB reference queries that the tests use to verify the air-quality jobs."""

_HAS_STREET_ADDRESS = (
    "upper(location) LIKE '%,%UL%' AND upper(location) NOT LIKE '%PRAGUE%'"
)
_IS_POLLUTANT = "parameter IN ('o3', 'pm10', 'pm25', 'so2')"
_IS_COMPLETE = "coalesce(location IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND NOT isnan(value), false)"


def _format_per_pollutant(template: str, separator: str = ", ") -> str:
    return separator.join(
        template.format(pollutant) for pollutant in ("o3", "pm10", "pm25", "so2")
    )


def _history_query(fill: str) -> str:
    return f"""
    SELECT location_id, sensors_id, location, datetime,
           lat::VARCHAR::DECIMAL(9,6) AS lat, lon::VARCHAR::DECIMAL(9,6) AS lon,
           {_format_per_pollutant("coalesce(avg(value) FILTER (parameter = '{0}'), " + fill + ") AS {0}")},
           strftime(fetched_on, '%Y%m%d')::INT AS load_date
    FROM air_readings WHERE {_IS_POLLUTANT} AND {_IS_COMPLETE} GROUP BY ALL"""


def _latest_load_query(history_sql: str) -> str:
    return f"SELECT * FROM ({history_sql}) QUALIFY load_date = max(load_date) OVER ()"


def _latest_per_sensor_query(readings_sql: str) -> str:
    return f"""
    SELECT * FROM ({readings_sql}) WHERE {_HAS_STREET_ADDRESS}
    QUALIFY datetime = max(datetime) OVER (PARTITION BY location_id, sensors_id)"""


def _enrichment_query(readings_sql: str) -> str:
    return f"""
    SELECT location_id, sensors_id, split_part(location, ',', 1) AS city,
           split_part(left(regexp_extract(location, '(?is)ul[.].*'), 99), '-', 1) AS street,
           (datetime AT TIME ZONE 'UTC')::DATE AS reading_date, lat, lon, o3, pm10, pm25, so2,
           lower(lookup.region) AS region
    FROM ({readings_sql}) LEFT JOIN ({CITY_REGIONS}) lookup
      ON lower(trim(split_part(location, ',', 1), ' ')) = lower(trim(lookup.city, ' '))
    WHERE {_HAS_STREET_ADDRESS} AND least(o3, pm10, pm25, so2) >= 0"""


def _scores_query(readings_sql: str, keys: str, agg_template: str) -> str:
    return f"""
    SELECT *, list_avg([o3, pm10, pm25, so2]) AS score
    FROM (SELECT {keys}, count(*) AS row_count, {_format_per_pollutant(agg_template + " AS {0}")} FROM ({readings_sql}) GROUP BY ALL)"""


_MEAN_TEMPLATE = "avg({0})"
_MEDIAN_TEMPLATE = "coalesce(quantile_cont(nullif({0}, 0), 0.5), 0)"

STATION_CATALOG = """
SELECT location_id, name FROM air_stations WHERE lon BETWEEN 14.07 AND 24.15 AND lat BETWEEN 49.00 AND 54.84"""

CITY_REGIONS = """
SELECT city_id, city_name AS city, region_name AS region FROM air_cities LEFT JOIN air_regions USING (region_id)"""

LOAD_HISTORY = _history_query(fill="0")

NEWEST_LOAD = _latest_load_query(LOAD_HISTORY)

CURRENT_READINGS = f"""
SELECT * FROM ({LOAD_HISTORY})
QUALIFY load_date = max(load_date) OVER (PARTITION BY location_id, sensors_id, datetime)"""

LOAD_AUDIT = f"""
SELECT strftime(fetched_on, '%Y%m%d')::INT AS load_date,
       CASE WHEN NOT {_IS_POLLUTANT} THEN 'other_parameter' WHEN NOT {_IS_COMPLETE} THEN 'missing_field'
            WHEN NOT ({_HAS_STREET_ADDRESS}) THEN 'address_rejected' WHEN value < 0 THEN 'negative_value'
            ELSE 'accepted' END AS outcome,
       count(*) AS row_count, count(DISTINCT (location_id, sensors_id)) AS sensor_count
FROM air_readings GROUP BY ALL"""

ENRICHED_HISTORY = _enrichment_query(LOAD_HISTORY)

ENRICHED_NEWEST_LOAD = _enrichment_query(NEWEST_LOAD)

LATEST_PER_SENSOR = f"""
SELECT 'all_latest_datetime' AS mode, * FROM ({_enrichment_query(_latest_per_sensor_query(LOAD_HISTORY))})
UNION ALL SELECT 'view_latest_datetime', * FROM ({_enrichment_query(_latest_per_sensor_query(NEWEST_LOAD))})"""

REGION_MEAN_SCORES = f"{_scores_query(ENRICHED_NEWEST_LOAD, 'region', _MEAN_TEMPLATE)} WHERE region IS NOT NULL"

REGION_MEDIAN_SCORES = f"{_scores_query(ENRICHED_NEWEST_LOAD, 'region', _MEDIAN_TEMPLATE)} WHERE region IS NOT NULL"

REGION_MEASURED_SCORES = f"{_scores_query(_enrichment_query(_latest_load_query(_history_query('NULL'))), 'region', _MEAN_TEMPLATE)} WHERE region IS NOT NULL"

SITE_SCORES = f"""
SELECT 'Mean' AS mode, * FROM ({_scores_query(ENRICHED_NEWEST_LOAD, "city, lat, lon", _MEAN_TEMPLATE)})
UNION ALL SELECT 'Median', * FROM ({_scores_query(ENRICHED_NEWEST_LOAD, "city, lat, lon", _MEDIAN_TEMPLATE)})"""

_Z_SCORE_TEMPLATE = "if(max({0}) OVER w > min({0}) OVER w, ({0} - avg({0}) OVER w) / stddev_pop({0}) OVER w, 0)"

CITY_STANDARD_SCORES = f"""
SELECT region, city, count(*) AS row_count, if(abs(avg(score)) > 1e-9, avg(score), 0) AS score
FROM (SELECT region, city, ({_format_per_pollutant(_Z_SCORE_TEMPLATE, " + ")}) / 4 AS score
      FROM ({ENRICHED_NEWEST_LOAD}) WHERE region IS NOT NULL WINDOW w AS (PARTITION BY region))
GROUP BY region, city"""

_SCOPED_VALUES_CTE = f"""
WITH snapshot AS ({ENRICHED_NEWEST_LOAD}),
scoped AS (
    SELECT 'country' AS scope, 'all' AS scope_name, * FROM snapshot
    UNION ALL SELECT 'region', region, * FROM snapshot WHERE region IS NOT NULL
    UNION ALL SELECT 'city', city, * FROM snapshot),
measured AS (
    {_format_per_pollutant("SELECT scope, scope_name, reading_date, '{0}' AS pollutant, {0} AS value FROM scoped",
                    " UNION ALL ")})"""

FILTER_DOMAINS = f"""{_SCOPED_VALUES_CTE}
SELECT scope, scope_name, min(reading_date) AS first_date, max(reading_date) AS last_date, count(*) AS row_count
FROM scoped GROUP BY ALL"""

SCOPE_STATISTICS = f"""{_SCOPED_VALUES_CTE}
SELECT scope, scope_name, pollutant, count(*) AS row_count, avg(value) AS mean_value,
       stddev_samp(value) AS std_value, max(value) AS max_value
FROM measured GROUP BY ALL"""

HISTOGRAMS = f"""{_SCOPED_VALUES_CTE},
ranged AS (
    SELECT *, min(value) OVER w AS lo, max(value) OVER w AS hi FROM measured WHERE value > 0
    WINDOW w AS (PARTITION BY scope, scope_name, pollutant)),
binned AS (SELECT *, if(hi = lo, 0, least(floor(250 * (value - lo) / (hi - lo)), 249))::INT AS bin FROM ranged)
SELECT scope, scope_name, pollutant, bin, lo + bin * (hi - lo) / 250 AS bin_start,
       lo + (bin + 1) * (hi - lo) / 250 AS bin_end, count(*) AS row_count
FROM binned GROUP BY ALL"""

DAILY_CORRELATIONS = f"""{_SCOPED_VALUES_CTE},
daily AS (SELECT scope, scope_name, pollutant, reading_date, avg(value) AS level FROM measured GROUP BY ALL)
SELECT scope, scope_name, a.pollutant AS pollutant_a, b.pollutant AS pollutant_b, count(*) AS day_count,
       CASE WHEN stddev_pop(a.level) > 1e-12 AND stddev_pop(b.level) > 1e-12
            THEN round_even(corr(a.level, b.level), 3) END AS correlation
FROM daily a JOIN daily b USING (scope, scope_name, reading_date) GROUP BY ALL"""

NORMALIZED_TREND = f"""{_SCOPED_VALUES_CTE},
scored AS (
    SELECT *, {_Z_SCORE_TEMPLATE.format("value")} AS score FROM measured WHERE value > 0
    WINDOW w AS (PARTITION BY scope, scope_name, pollutant))
SELECT scope, scope_name, pollutant, reading_date, count(*) AS row_count, avg(score) AS value
FROM scored WHERE score > 1e-9 GROUP BY ALL"""
