"""Tests for the most complex jobs on empty tables and on sample tables with deliberately injected edge cases."""

from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabulark.plans.air import jobs as air
from tabulark.plans.air import sql as air_sql
from tabulark.plans.health import jobs as health
from tabulark.plans.health import sql as health_sql
from tabulark.plans.health.recipes import UNSKEWED_MEASURES
from tabulark.plans.racing import jobs as racing
from tabulark.plans.racing import sql as racing_sql
from tabulark.plans.sky import jobs as sky
from tabulark.plans.sky import sql as sky_sql
from tests.compare import assert_matches_sql

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    '"',
    "a\r\nb",
    "NULL",
    ", ul.",
    "ß, uL.ǅ",
    "😀, ul. 😀-x",
    "A.b",
    "a.B",
    "`",
]
DATE_OFFSETS = [timedelta(days=days, hours=11) for days in (0, 1, -1, 14, -14, 300, 0)]


def inject_edge_cases(
    table_name: str, row: dict, row_index: int, first_row: dict
) -> dict:
    """Inject edge-case strings, out-of-order dates, null and constant columns, and duplicate points (1/3 of sky objects)."""
    if table_name == "air_readings" and row_index % 5 == 0:
        return row | {"location": EDGE_CASE_STRINGS[row_index % len(EDGE_CASE_STRINGS)]}
    if table_name == "race_sessions":
        return row | {
            column: row[column] + DATE_OFFSETS[row_index % len(DATE_OFFSETS)]
            for column in ("date_start", "date_end")
        }
    if table_name == "race_drivers":
        return row | {
            "team_name": EDGE_CASE_STRINGS[
                row["driver_number"] % len(EDGE_CASE_STRINGS)
            ]
        }
    if table_name == "race_weather":
        return row | {
            "humidity": None,
            "pressure": 1013.1,
            "wind_speed": 1 / 3,
            "air_temperature": 0.1,
        }
    if table_name == "country_health":
        constants = {
            "gdp": None,
            "alcohol": 4.7,
            "schooling": 1 / 3,
            "total_expenditure": 0.1,
        }
        return (
            row | constants | dict.fromkeys(UNSKEWED_MEASURES if row_index == 0 else ())
        )
    if table_name == "sky_objects" and row_index % 3 == 0:
        return first_row | {"spec_obj_id": -row["spec_obj_id"]}
    return row


@pytest.fixture(scope="module", params=["spoiled", "empty"])
def odd_data(request, tiny_data, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp(request.param)
    racing_tables = [
        f"race_{name}"
        for name in ("sessions", "drivers", "results", "pit_stops", "weather")
    ]
    for name in (
        "air_readings",
        "air_cities",
        "air_regions",
        *racing_tables,
        "country_health",
        "sky_objects",
    ):
        table = pq.read_table(f"{tiny_data}/{name}.parquet")
        rows = table.to_pylist() if request.param == "spoiled" else []
        rows = [
            inject_edge_cases(name, row, row_index, rows[0])
            for row_index, row in enumerate(rows)
        ]
        if name in ("air_readings", *racing_tables[1:]):
            rows += rows[1:2] * (len(rows) // 2)
        np.random.default_rng(0).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (air.latest_per_sensor, air_sql.LATEST_PER_SENSOR),
        (air.site_scores, air_sql.SITE_SCORES),
        (air.normalized_trend, air_sql.NORMALIZED_TREND),
        (racing.running_points, racing_sql.RUNNING_POINTS),
        (racing.feature_table, racing_sql.FEATURE_TABLE),
        (racing.feature_matrix, racing_sql.FEATURE_MATRIX),
        (health.column_profile, health_sql.COLUMN_PROFILE),
        (health.correlated_pairs, health_sql.CORRELATED_PAIRS),
        (health.trend_lines, health_sql.TREND_LINES),
        (health.status_summary, health_sql.STATUS_SUMMARY),
        (sky.class_profile, sky_sql.CLASS_PROFILE),
        (sky.lof_filter, sky_sql.OUTLIER_FACTORS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, odd_data, job, statement):
    assert_matches_sql(job(spark, odd_data), statement, odd_data)


@pytest.mark.parametrize("odd_data", ["spoiled"], indirect=True)
@pytest.mark.parametrize(
    ("job", "constants"),
    [
        (
            racing.feature_matrix,
            ["num__pressure_avg", "num__wind_speed_avg", "num__air_temperature_avg"],
        ),
        (
            health.linear_features,
            ["res__alcohol", "res__schooling", "res__total_expenditure"],
        ),
    ],
)
def test_constant_columns_scale_to_zero(spark, odd_data, job, constants):
    assert job(spark, odd_data).select(constants).distinct().collect() == [(0, 0, 0)]


@pytest.mark.parametrize("odd_data", ["empty"], indirect=True)
@pytest.mark.parametrize(
    "job",
    [
        racing.next_day_forecast,
        racing.forecast_backtest,
        health.trend_bands,
        health.density_histograms,
    ],
)
def test_empty_input_returns_no_rows(spark, odd_data, job):
    assert job(spark, odd_data).collect() == []
