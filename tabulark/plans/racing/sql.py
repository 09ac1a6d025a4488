"""DuckDB reference queries that the tests use to validate the output of the racing jobs."""

from tabulark.plans.racing.features import (
    CATEGORIES,
    DRIVER_FEATURES,
    FORM_FEATURES,
    NUMERIC_FEATURES,
    WEEKEND_FEATURES,
)
from tabulark.plans.racing.summaries import WEATHER_MEASURES


def _format_each(template: str, values) -> str:
    return ", ".join(template.format(value) for value in values)


SESSION_DIMENSION = """
SELECT *, (date_start >= DATE '2025-03-14')::INT AS is_current_season, location || year(date_start) AS event_key,
       CASE WHEN session_name = 'Qualifying' THEN row_number() OVER (
           PARTITION BY series_id, year, session_name ORDER BY date_start, session_key) END::INT AS race_number
FROM (SELECT * REPLACE ((date_start AT TIME ZONE 'UTC')::DATE AS date_start,
                        (date_end AT TIME ZONE 'UTC')::DATE AS date_end) FROM race_sessions)"""

_BASE_CTES = f"""
WITH calendar AS ({SESSION_DIMENSION}),
anchors AS (SELECT * FROM calendar WHERE session_name = 'Qualifying'),
races AS (SELECT * FROM calendar WHERE session_name = 'Race'),
results AS (SELECT DISTINCT * FROM race_results),
entries AS (SELECT DISTINCT * FROM race_drivers)"""

SESSION_WEATHER = f"""
SELECT session_key, session_name, count(*) AS sample_count, max(rainfall) AS has_rainfall,
       {_format_each("avg({0}) AS {0}_avg", WEATHER_MEASURES)}
FROM race_weather JOIN race_sessions USING (session_key) WHERE session_name IN ('Race', 'Qualifying') GROUP BY ALL"""

PIT_STOP_SUMMARY = f"""{_BASE_CTES}
SELECT series_id, event_key, driver_number, avg(pit_duration) AS pit_duration_avg, count(*) AS pit_stop_count
FROM race_pit_stops JOIN races USING (session_key) WHERE pit_duration IS NOT NULL GROUP BY ALL"""

TOTAL_WINS = f"""{_BASE_CTES}
SELECT series_id, session_name, driver_number, count(*) FILTER (position = 1) AS wins
FROM results JOIN calendar USING (session_key) WHERE session_name IN ('Race', 'Qualifying') GROUP BY ALL"""

WEIGHTED_WINS = f"""{_BASE_CTES}
SELECT series_id, driver_number, count(*) FILTER (position = 1) AS weighted_wins
FROM anchors a JOIN races r USING (series_id, year) JOIN results ON results.session_key = r.session_key
WHERE a.date_end < r.date_end GROUP BY ALL"""

QUALIFYING_TO_RACE = f"""{_BASE_CTES}
SELECT a.session_key AS session_key_quali, r.session_key AS session_key_race, a.date_end AS date_end_quali,
       r.date_end AS date_end_race, driver_number, coalesce(position, 21) AS position
FROM anchors a JOIN races r USING (series_id, event_key) JOIN results ON results.session_key = r.session_key"""

RUNNING_POINTS = f"""{_BASE_CTES}
SELECT session_key, driver_number, series_id, year, date_end, team_name, coalesce(position, 21) AS position, points,
       sum(points) OVER (PARTITION BY series_id, year, driver_number ORDER BY date_end, session_key)
           AS cumulative_points,
       sum(points) OVER (PARTITION BY series_id, year, team_name ORDER BY date_end) AS team_points
FROM results JOIN entries USING (session_key, driver_number) JOIN races USING (session_key)"""


def _recent_sessions_cte(source_cte: str) -> str:
    return f"""{_BASE_CTES},
    recent AS (
        SELECT a.session_key, p.session_key AS past_key, p.date_end
        FROM anchors a JOIN {source_cte} p ON p.series_id = a.series_id AND p.date_end < a.date_end
        QUALIFY row_number() OVER (PARTITION BY a.session_key ORDER BY p.date_end DESC, p.session_key DESC) <= 5),
    form AS (
        SELECT recent.session_key, driver_number, list(position ORDER BY date_end, past_key) AS positions,
               avg(position) AS mean, stddev_samp(position) AS deviation
        FROM recent JOIN results ON results.session_key = past_key GROUP BY ALL)"""


RACE_FORM = f"""{_recent_sessions_cte("races")}
SELECT session_key, driver_number, {_format_each("positions[{0}] AS last_{0}_race_position", range(1, 6))},
       mean AS avg_position_last_5_race, deviation AS std_position_last_5_race
FROM form"""

QUALIFYING_FORM = f"""{_recent_sessions_cte("anchors")}
SELECT session_key, driver_number,
       {_format_each("if(results.session_key IS NULL, NULL, positions[{0}]) AS last_{0}_quali_position", range(1, 6))},
       position AS current_quali_position, mean AS avg_position_last_5_qualifying,
       deviation AS std_position_last_5_qualifying
FROM form LEFT JOIN results USING (session_key, driver_number)"""

_SEASON_TO_DATE_JOIN = """
anchors a JOIN races r ON r.series_id = a.series_id AND r.year = a.year AND r.date_end <= a.date_end
JOIN results ON results.session_key = r.session_key"""

DRIVER_STANDINGS = f"""{_BASE_CTES}
SELECT *, max(points_gained_driver) OVER (PARTITION BY session_key) - points_gained_driver AS gap_to_leader
FROM (SELECT a.session_key, driver_number, sum(coalesce(points, 0)) AS points_gained_driver
      FROM {_SEASON_TO_DATE_JOIN} GROUP BY ALL)"""

TEAM_STANDINGS = f"""{_BASE_CTES}
SELECT *, max(points_gained_team) OVER (PARTITION BY session_key) - points_gained_team AS gap_to_best_team
FROM (SELECT a.session_key, team_name, sum(coalesce(points, 0)) AS points_gained_team
      FROM {_SEASON_TO_DATE_JOIN}
      JOIN entries ON entries.session_key = r.session_key AND entries.driver_number = results.driver_number
      WHERE team_name IS NOT NULL GROUP BY ALL)"""

TEAMMATE_GAPS = f"""{_BASE_CTES},
members AS (SELECT * FROM ({DRIVER_STANDINGS}) JOIN entries USING (session_key, driver_number))
SELECT a.session_key, a.driver_number, b.driver_number AS teammate_number, a.team_name,
       a.points_gained_driver - b.points_gained_driver AS points_gap_to_teammate
FROM members a JOIN members b ON a.session_key = b.session_key AND a.team_name IS NOT DISTINCT FROM b.team_name
WHERE a.driver_number <> b.driver_number"""

PIT_MEDIAN_TO_DATE = f"""{_BASE_CTES}
SELECT a.session_key, driver_number, count(*) AS stop_count, quantile_cont(pit_duration, 0.5) AS median_pit_stop_time
FROM anchors a JOIN races r ON r.series_id = a.series_id AND r.date_end <= a.date_end
JOIN race_pit_stops stops ON stops.session_key = r.session_key WHERE pit_duration IS NOT NULL GROUP BY ALL"""

FEATURE_TABLE = f"""{_BASE_CTES},
wins AS (
    SELECT a.session_key, driver_number, count(*) FILTER (p.session_name = 'Race') AS races_won,
           count(*) FILTER (p.session_name = 'Qualifying') AS poles
    FROM anchors a JOIN calendar p ON p.series_id = a.series_id AND p.date_end < a.date_end
    JOIN results ON results.session_key = p.session_key WHERE position = 1 GROUP BY ALL),
next_race AS (
    SELECT a.session_key, first(r.session_key ORDER BY r.date_end, r.session_key) AS race_key
    FROM anchors a JOIN races r USING (series_id, event_key) WHERE r.date_end >= a.date_end GROUP BY ALL),
winners AS (
    SELECT next_race.session_key, driver_number, 1 AS won
    FROM next_race JOIN results ON results.session_key = race_key WHERE position = 1),
gaps AS (
    SELECT session_key, driver_number, min(points_gap_to_teammate) AS points_gap_to_teammate
    FROM ({TEAMMATE_GAPS}) GROUP BY ALL),
teams AS (
    SELECT session_key, driver_number, team_name, points_gained_team
    FROM entries JOIN ({TEAM_STANDINGS}) USING (session_key, team_name)),
joined AS (
    SELECT *, coalesce(races_won, 0) AS race_wins, coalesce(poles, 0) AS qualifying_wins
    FROM ({RACE_FORM}) JOIN anchors USING (session_key)
    LEFT JOIN ({QUALIFYING_FORM}) USING (session_key, driver_number)
    LEFT JOIN ({DRIVER_STANDINGS}) USING (session_key, driver_number)
    LEFT JOIN ({PIT_MEDIAN_TO_DATE}) USING (session_key, driver_number)
    LEFT JOIN gaps USING (session_key, driver_number) LEFT JOIN teams USING (session_key, driver_number)
    LEFT JOIN wins USING (session_key, driver_number) LEFT JOIN winners USING (session_key, driver_number)
    LEFT JOIN ({SESSION_WEATHER}) USING (session_key, session_name))
SELECT session_key, driver_number, series_id, event_key, date_start, year, is_current_season, race_number,
       {_format_each("{0}", FORM_FEATURES)}, team_name, points_gained_team,
       CASE driver_number WHEN 44 THEN 7 WHEN 1 THEN 4 WHEN 14 THEN 2 ELSE 0 END AS titles_count,
       {_format_each("{0}", WEEKEND_FEATURES)}, coalesce(won, 0) AS target
FROM joined"""

_EARLY_FEATURE_TABLE = FEATURE_TABLE.replace(
    "race_sessions",
    "(SELECT * FROM race_sessions WHERE (date_end AT TIME ZONE 'UTC')::DATE <= DATE '2025-06-28')",
)
_IS_UNCHANGED = " AND ".join(
    f"coalesce(abs(a.{name} - b.{name}) <= 1e-9 * abs(b.{name}), a.{name} IS NOT DISTINCT FROM b.{name})"
    for name in (*NUMERIC_FEATURES, "target")
)

FEATURE_CHANGES = f"""
SELECT session_key, driver_number, b.date_start,
       CASE WHEN a.target IS NULL THEN 'inserted'
            WHEN {_IS_UNCHANGED} AND a.team_name IS NOT DISTINCT FROM b.team_name THEN 'unchanged'
            ELSE 'updated' END AS change,
       a.target AS previous_target, b.target
FROM ({FEATURE_TABLE}) b LEFT JOIN ({_EARLY_FEATURE_TABLE}) a USING (session_key, driver_number)"""

TEMPORAL_SPLIT = f"""{_BASE_CTES},
dated AS (SELECT session_key, driver_number, date_start FROM ({RACE_FORM}) JOIN anchors USING (session_key))
SELECT *, (SELECT list(date_start ORDER BY date_start)[7 * count(*) // 10 + 1] FROM dated) AS cutoff_date,
       if(date_start < (SELECT list(date_start ORDER BY date_start)[7 * count(*) // 10 + 1] FROM dated),
          'train', 'test') AS split
FROM dated"""

_SPLIT_FEATURES_CTE = f"""
WITH features AS MATERIALIZED (
    SELECT * FROM ({FEATURE_TABLE}) JOIN ({TEMPORAL_SPLIT}) USING (session_key, driver_number, date_start)),
train AS (SELECT * FROM features WHERE split = 'train')"""

DRIVER_PROFILES = f"""{_SPLIT_FEATURES_CTE},
names AS (
    SELECT series_id, driver_number, arg_max(full_name, session_key) AS full_name
    FROM race_drivers JOIN race_sessions USING (session_key) WHERE full_name IS NOT NULL GROUP BY ALL),
usual AS (
    SELECT series_id, driver_number, first(team_name ORDER BY n DESC, team_name) AS usual_team
    FROM (SELECT series_id, driver_number, team_name, count(*) AS n FROM train WHERE team_name IS NOT NULL GROUP BY ALL)
    GROUP BY ALL)
SELECT series_id, driver_number, full_name, usual_team AS team_name, {_format_each("avg({0}) AS {0}", DRIVER_FEATURES[:-1])},
       max(titles_count) AS titles_count
FROM train LEFT JOIN names USING (series_id, driver_number) LEFT JOIN usual USING (series_id, driver_number)
GROUP BY series_id, driver_number, full_name, usual_team"""

_OVER_TRAIN_ROWS = "FILTER (split = 'train') OVER ()"
_IMPUTE_NUMERIC_TEMPLATE = (
    f"coalesce({{0}}, quantile_cont({{0}}::DOUBLE, 0.5) {_OVER_TRAIN_ROWS}) AS {{0}}"
)
_IMPUTE_CATEGORICAL_TEMPLATE = """coalesce({0}::VARCHAR, (
    SELECT {0}::VARCHAR FROM train WHERE {0} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS {0}"""
_TRAIN_MEAN_TEMPLATE = f"least(greatest(avg({{0}}) {_OVER_TRAIN_ROWS}, min({{0}}) {_OVER_TRAIN_ROWS}), max({{0}}) {_OVER_TRAIN_ROWS})"
_STANDARDIZE_TEMPLATE = f"""coalesce(({{0}} - {_TRAIN_MEAN_TEMPLATE})
    / if(stddev_pop({{0}}) {_OVER_TRAIN_ROWS} > 1e-12, stddev_pop({{0}}) {_OVER_TRAIN_ROWS}, 1), 0) AS num__{{0}}"""
_CATEGORY_INDEX_TEMPLATE = "(list_position((SELECT list_sort(list_distinct(list({0}::VARCHAR))) FROM train), {0}) - 1)::INT AS {0}_slot"

FEATURE_MATRIX = f"""{_SPLIT_FEATURES_CTE},
filled AS (
    SELECT session_key, driver_number, split, {_format_each(_IMPUTE_NUMERIC_TEMPLATE, NUMERIC_FEATURES)},
           {_format_each(_IMPUTE_CATEGORICAL_TEMPLATE, CATEGORIES)}
    FROM features)
SELECT session_key, driver_number, split, {_format_each(_STANDARDIZE_TEMPLATE, NUMERIC_FEATURES)}, {_format_each(_CATEGORY_INDEX_TEMPLATE, CATEGORIES)} FROM filled"""

PAYLOAD_OUTCOMES = """
WITH parsed AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body::JSON END AS document
    FROM web_payloads WHERE endpoint IN ('starting_grid', 'overtakes', 'laps')),
counted AS (
    SELECT *, CASE WHEN json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
                   THEN json_array_length(document)::BIGINT END AS record_count
    FROM parsed)
SELECT payload_id, endpoint, request_key,
       CASE WHEN http_status <> 200 THEN 'http_error' WHEN record_count IS NULL THEN 'malformed'
            WHEN row_number() OVER (PARTITION BY endpoint, request_key, record_count IS NULL
                                    ORDER BY fetched_at DESC, payload_id DESC) > 1 THEN 'superseded'
            ELSE 'current' END AS outcome,
       record_count
FROM counted"""


def _records_subquery(endpoint: str) -> str:
    return f"""(
    SELECT request_key, unnest(json_extract(if(outcome = 'current', body, '[]'), '$[*]')) AS record
    FROM web_payloads JOIN ({PAYLOAD_OUTCOMES}) USING (payload_id, endpoint, request_key)
    WHERE endpoint = '{endpoint}')"""


STARTING_GRID = f"""
SELECT request_key, {_format_each("(record ->> '{0}')::BIGINT AS {0}", ["session_key", "driver_number"])},
       (record ->> 'position')::INT AS position, (record ->> 'lap_duration')::DOUBLE AS lap_duration
FROM {_records_subquery("starting_grid")}"""

OVERTAKES = f"""
SELECT request_key, (record ->> 'session_key')::BIGINT AS session_key,
       {_format_each("(record ->> '{0}')::BIGINT AS {0}", ["overtaking_driver_number", "overtaken_driver_number"])},
       (try_cast(record ->> 'date' AS TIMESTAMPTZ) AT TIME ZONE 'UTC')::DATE AS overtake_date,
       (record ->> 'position')::INT AS position
FROM {_records_subquery("overtakes")}"""

LAPS = f"""
SELECT request_key, {_format_each("(record ->> '{0}')::BIGINT AS {0}", ["session_key", "driver_number"])},
       (record ->> 'lap_number')::INT AS lap_number, (record ->> 'lap_duration')::DOUBLE AS lap_duration
FROM {_records_subquery("laps")}"""
