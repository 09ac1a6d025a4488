"""DuckDB reference queries for the panel statistics, used by the tests to validate job output."""

from tabulark.plans.health.exploration import TREND_PAIRS
from tabulark.plans.health.panel import MEASURES, TARGET, BIMODAL_MEASURES

_UNPIVOTED_CTE = "WITH cells AS ({})".format(
    " UNION ALL ".join(
        f"SELECT row_id, {TARGET} AS target, {position} AS place, '{name}' AS column_name, {name}::DOUBLE AS value "
        "FROM country_health"
        for position, name in enumerate(MEASURES)
    )
)

COLUMN_PROFILE = f"""{_UNPIVOTED_CTE}
SELECT *, CASE WHEN skew > 1 THEN 'right' WHEN skew < -1 THEN 'left' ELSE 'none' END AS skew_side
FROM (SELECT column_name, count(value) AS value_count, count(*) - count(value) AS null_count,
             avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median_value,
             quantile_cont(value, 0.75) AS q3, max(value) AS max_value,
             CASE WHEN count(value) > 2 THEN if(min(value) = max(value), 0, skewness(value)) END AS skew
      FROM cells GROUP BY ALL)"""

HISTOGRAMS = f"""{_UNPIVOTED_CTE},
ranged AS (
    SELECT *, min(value) OVER w AS lo, max(value) OVER w AS hi FROM cells WHERE value IS NOT NULL
    WINDOW w AS (PARTITION BY column_name)),
binned AS (SELECT *, if(hi = lo, 0, least(floor(30 * (value - lo) / (hi - lo)), 29))::INT AS bin FROM ranged)
SELECT column_name, bin, lo + bin * (hi - lo) / 30 AS bin_start, lo + (bin + 1) * (hi - lo) / 30 AS bin_end,
       count(*) AS row_count
FROM binned GROUP BY ALL"""

DENSITY_CURVES = f"""{_UNPIVOTED_CTE},
spreads AS (
    SELECT column_name, min(value) AS lo, max(value) AS hi, stddev_samp(value) * pow(count(value), -0.2) AS bandwidth
    FROM cells WHERE column_name IN {BIMODAL_MEASURES} GROUP BY ALL HAVING hi > lo),
grid AS (
    SELECT column_name, range::INT AS grid_index, bandwidth,
           lo - 3 * bandwidth + range * (hi - lo + 6 * bandwidth) / 199 AS x
    FROM spreads, range(200))
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density)
FROM (SELECT grid.*, avg(exp(-pow((x - value) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS density
      FROM grid JOIN cells USING (column_name) GROUP BY ALL)"""

SKEW_TRANSFORMS = f"""{_UNPIVOTED_CTE},
changed AS (
    SELECT *, if(skew > 1, CASE WHEN value = 0 THEN 0 WHEN value > 0 THEN ln(value) END, pow(value, 3)) AS after
    FROM cells JOIN ({COLUMN_PROFILE}) USING (column_name)
    WHERE abs(skew) > 1 AND column_name NOT IN {(TARGET, *BIMODAL_MEASURES)})
SELECT column_name, if(skew > 1, 'log', 'cube') AS transform, skew AS skew_before, skewness(after) AS skew_after,
       corr(value, target) AS corr_before, corr(after, target) AS corr_after
FROM changed GROUP BY ALL"""

CORRELATED_PAIRS = f"""{_UNPIVOTED_CTE}
SELECT a.column_name AS feature_1, b.column_name AS feature_2, count(a.value + b.value) AS pair_count,
       round_even(corr(a.value, b.value), 3) AS correlation
FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.place < b.place
GROUP BY ALL HAVING abs(corr(a.value, b.value)) BETWEEN 0.6 AND 2"""

CORRELATION_MATRIX = f"""{_UNPIVOTED_CTE},
pairs AS (
    SELECT a.column_name AS feature_1, b.column_name AS feature_2, round_even(corr(a.value, b.value), 3) AS r
    FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.place < b.place GROUP BY ALL HAVING NOT isnan(r))
SELECT feature_1, {", ".join(f"max(r) FILTER (feature_2 = '{name}') AS {name}" for name in MEASURES[1:])}
FROM pairs GROUP BY feature_1"""

TREND_LINES = " UNION ALL ".join(f"""
    SELECT '{x}' AS x_column, '{y}' AS y_column, count({x} + {y}) AS pair_count,
           nullif(regr_slope({y}, {x}), 'NaN') AS slope, regr_intercept({y}, {x}) AS intercept,
           nullif(pow(corr({y}, {x}), 2), 'NaN') AS r2
    FROM country_health""" for x, y in TREND_PAIRS)

STATUS_SUMMARY = """
SELECT status, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS share_percent,
       avg(alcohol) AS alcohol_mean, quantile_cont(alcohol, 0.5) AS alcohol_median,
       round_even(nullif(corr(alcohol, life_expectancy), 'NaN'), 3) AS alcohol_life_corr
FROM country_health GROUP BY status"""

STATUS_YEAR_MEANS = """
SELECT status, year, count(*) AS row_count, count(life_expectancy) AS value_count,
       avg(life_expectancy) AS mean_life_expectancy
FROM country_health GROUP BY ALL"""
