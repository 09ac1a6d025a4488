"""DuckDB reference queries used by the tests to validate the sky-object jobs."""

from tabulark.plans.sky.objects import FEATURES

_VALID_OBJECTS_CTE = f"""
WITH usable AS (
    SELECT spec_obj_id, {", ".join(FEATURES)}, CASE class WHEN 'GALAXY' THEN 0 WHEN 'QSO' THEN 1 ELSE 2 END AS label
    FROM sky_objects WHERE -9999 NOT IN ({", ".join(FEATURES)}))"""

CLASS_PROFILE = f"""{_VALID_OBJECTS_CTE}
SELECT label, feature, count(*) AS row_count, 100 * count(*) / (SELECT count(*) FROM usable) AS share_percent,
       avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median_value,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM usable UNPIVOT (value FOR feature IN ({", ".join(FEATURES)})) GROUP BY label, feature"""

# Uses an all-pairs self-join, so it is only suitable for small tables.
OUTLIER_FACTORS = f"""{_VALID_OBJECTS_CTE},
nearest AS MATERIALIZED (
    SELECT a.spec_obj_id AS id, b.spec_obj_id AS other,
           sqrt({" + ".join(f"pow(a.{name} - b.{name}, 2)" for name in FEATURES)}) AS distance
    FROM usable a JOIN usable b ON a.spec_obj_id <> b.spec_obj_id
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance, other) <= 20),
radii AS (SELECT id, max(distance) AS k_distance FROM nearest GROUP BY id),
densities AS (
    SELECT nearest.id, 1 / (1e-10 + avg(greatest(distance, k_distance))) AS density
    FROM nearest JOIN radii ON radii.id = other GROUP BY nearest.id),
factors AS (
    SELECT nearest.id, avg(theirs.density / own.density) AS lof
    FROM nearest JOIN densities theirs ON theirs.id = other JOIN densities own ON own.id = nearest.id
    GROUP BY nearest.id)
SELECT spec_obj_id, k_distance, lof, coalesce(lof < 1.75, true) AS is_kept
FROM usable LEFT JOIN radii ON radii.id = spec_obj_id LEFT JOIN factors ON factors.id = spec_obj_id"""
