import gzip
import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, unix_seconds

from tabulark.plans.air import jobs, sql
from tabulark.plans.air.enrichment import enrich_readings
from tabulark.plans.air.readings import (
    FETCHED_SCHEMA,
    POLLUTANTS,
    get_latest_fetch,
    with_load_date,
    pivot_pollutants,
)
from tabulark.plans.air.warehouse import CurrentReadings, Warehouse
from tabulark.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.helpers import report, rows, get_run_dir


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.station_catalog, sql.STATION_CATALOG),
        (jobs.city_region_table, sql.CITY_REGIONS),
        (jobs.load_history, sql.LOAD_HISTORY),
        (jobs.load_audit, sql.LOAD_AUDIT),
        (jobs.database_round_trip, sql.NEWEST_LOAD),
        (jobs.readings_upsert, sql.CURRENT_READINGS),
        (jobs.enriched_readings, sql.ENRICHED_HISTORY),
        (jobs.enriched_newest_load, sql.ENRICHED_NEWEST_LOAD),
        (jobs.latest_per_sensor, sql.LATEST_PER_SENSOR),
        (jobs.region_scores, sql.REGION_MEAN_SCORES),
        (jobs.region_median_scores, sql.REGION_MEDIAN_SCORES),
        (jobs.region_measured_scores, sql.REGION_MEASURED_SCORES),
        (jobs.site_scores, sql.SITE_SCORES),
        (jobs.city_standard_scores, sql.CITY_STANDARD_SCORES),
        (jobs.filter_domains, sql.FILTER_DOMAINS),
        (jobs.scope_statistics, sql.SCOPE_STATISTICS),
        (jobs.histograms, sql.HISTOGRAMS),
        (jobs.daily_correlation, sql.DAILY_CORRELATIONS),
        (jobs.normalized_trend, sql.NORMALIZED_TREND),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(outcome, statement, small_data):
    assert_matches_sql(outcome.rows, statement, small_data)


@pytest.fixture(scope="module")
def fetched(table):
    """Return a factory that builds raw readings from (sensor, hour, parameter, value, fetch day) tuples."""
    midnight = datetime(2025, 1, 1, tzinfo=timezone.utc)

    def build_readings(*readings, location=' Łąka, ul. "Polna" '):
        records = [
            (
                1,
                sensor,
                location,
                midnight + timedelta(hours=hour),
                50.0000005,
                20.0,
                *measurement,
                date(2025, 1, day),
            )
            for sensor, hour, *measurement, day in readings
        ]
        return table(FETCHED_SCHEMA, *records)

    return build_readings


@pytest.fixture(scope="module")
def lookup(table):
    return table(
        "city_id long, city string, region string",
        [1, "ŁĄKA ", "North"],
        [2, "łąka", "South"],
    )


def loads(raw_df):
    return pivot_pollutants(with_load_date(raw_df))


def test_pivot_averages_duplicates_and_skips_invalid_values(fetched):
    raw_df = fetched(
        (1, 0, "o3", 1.0, 2),
        (1, 0, "o3", 1.0, 2),
        (1, 0, "o3", -5.0, 2),
        (1, 0, "so2", float("nan"), 2),
    )
    raw_df = raw_df.union(fetched((2, 0, "PM10", 9.0, 3), (3, 0, "o3", None, 3)))
    raw_df = raw_df.union(fetched((4, 0, "o3", 1.0, 3), location=None))
    assert rows(loads(raw_df), "lat", *POLLUTANTS, "load_date") == [
        (Decimal("50.000001"), -1.0, 0.0, 0.0, 0.0, 20250102)
    ]
    assert rows(get_latest_fetch(raw_df).select("fetched_on").distinct()) == [
        (date(2025, 1, 2),)
    ]


def test_enrichment_drops_sensor_with_invalid_latest_reading_and_fans_out_on_duplicate_city(
    fetched, lookup
):
    history_df = loads(
        fetched(
            (1, 0, "o3", 5.0, 2),
            (1, 1, "o3", -1.0, 2),
            (2, 0, "o3", 7.0, 2),
            (3, 0, "o3", 9.0, 3),
        )
    )
    assert rows(enrich_readings(history_df, lookup, "all_latest_datetime"), "o3") == [
        (7.0,),
        (7.0,),
        (9.0,),
        (9.0,),
    ]
    assert rows(enrich_readings(history_df, lookup, "view"), "city", "region") == [
        (" Łąka", "north"),
        (" Łąka", "south"),
    ]


@pytest.mark.parametrize(
    ("job", "arguments"),
    [
        (jobs.enriched_readings, {"mode": "latest"}),
        (jobs.region_scores, {"mode": "mean"}),
        (jobs.scope_statistics, {"scope": "street"}),
        (jobs.scope_statistics, {"name": "all"}),
        (jobs.normalized_trend, {"pollutants": ["no2"]}),
    ],
)
def test_invalid_arguments_raise_value_error(spark, tiny_data, job, arguments):
    with pytest.raises(ValueError):
        job(spark, tiny_data, **arguments)


def test_scope_statistics_filters_by_date_range_and_scope(spark, small_data):
    region = (
        run_sql(sql.REGION_MEAN_SCORES, small_data)
        .sort_by("row_count")["region"][-1]
        .as_py()
    )
    result_df = jobs.scope_statistics(
        spark, small_data, "2025-01-10", date(2025, 1, 20), "region", region
    )
    filtered_from = f"FROM measured WHERE scope_name = '{region}' AND reading_date BETWEEN '2025-01-10' AND '2025-01-20'"
    assert_matches_sql(
        result_df,
        sql.SCOPE_STATISTICS.replace("FROM measured", filtered_from),
        small_data,
    )


def test_archive_month_load_reads_only_matching_partitions(spark, tiny_data, tmp_path):
    station_id = jobs.station_catalog(spark, tiny_data).first().location_id
    csv_text = (
        "location_id,sensors_id,location,datetime,lat,lon,parameter,units,value\n"
    )
    csv_text += (
        f'{station_id},7," A, ""B"" ",2025-01-05T01:00:00+01:00,50,20,pm10,ppm,4.5\n'
    )
    # The other two files are deliberately not gzip, so reading either would fail.
    for location_id, month, content in [
        (station_id, 1, gzip.compress(csv_text.encode())),
        (station_id, 2, b"junk"),
        (-1, 1, b"junk"),
    ]:
        partition_dir = (
            tmp_path / f"archive/locationid={location_id}/year=2025/month={month:02d}"
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / "readings.csv.gz").write_bytes(content)
    job_args = (spark, tiny_data, str(tmp_path / "archive"), 2025)
    loaded_df = jobs.archive_month_load(
        *job_args, 1, "2025-02-03", output=str(tmp_path / "out")
    )
    assert rows(
        loaded_df.select(
            "location", unix_seconds("datetime").alias("at"), "pm10", "load_date"
        )
    ) == [
        (
            ' A, "B" ',
            datetime(2025, 1, 5, tzinfo=timezone.utc).timestamp(),
            4.5,
            20250203,
        )
    ]
    assert report(tmp_path / "out", "rows_loaded") == 1
    assert jobs.archive_month_load(*job_args, 3, "2025-04-03").isEmpty()


def test_newest_load_view_reflects_appends_and_history_is_readable_from_new_database(
    spark, fetched, tmp_path
):
    first_df = loads(fetched((1, 0, "o3", 1.0, 2)))
    second_df = loads(fetched((1, 0, "o3", 2.0, 3), (2, 0, "o3", 3.0, 3)))
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.newest_load().isEmpty()
    for load_df in (first_df, second_df):
        assert warehouse.append(load_df) == load_df.count()
        assert_same_rows(Warehouse(spark, str(tmp_path)).newest_load(), load_df)
    assert_same_rows(
        Warehouse(spark, str(tmp_path), database="reopened").history(),
        first_df.union(second_df),
    )


def test_chart_jobs_read_from_stored_history(spark, tiny_data, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.histograms(spark, tiny_data, history_path=str(tmp_path))
    jobs.load_history(spark, tiny_data, str(tmp_path))
    for job, statement in (
        (jobs.histograms, sql.HISTOGRAMS),
        (jobs.latest_per_sensor, sql.LATEST_PER_SENSOR),
    ):
        assert_matches_sql(
            job(spark, tiny_data, history_path=str(tmp_path)), statement, tiny_data
        )


@pytest.mark.parametrize("order", [(2, 3, 2), (3, 3, 2)])
def test_upsert_keeps_latest_correction_regardless_of_load_order(
    spark, fetched, tmp_path, order
):
    history_df = loads(
        fetched((1, 0, "o3", 5.0, 2), (1, 1, "o3", 6.0, 2), (1, 0, "so2", -1.0, 3))
    )
    for day in order:
        current_readings = CurrentReadings(spark, str(tmp_path))
        current_readings.apply(
            history_df.where(col("load_date") == 20250100 + day), 20250100 + day
        )
    assert rows(current_readings.read(), "o3", "so2", "load_date") == [
        (0.0, -1.0, 20250103),
        (6.0, 0.0, 20250102),
    ]
    assert current_readings.completed_loads() == [20250102, 20250103]


def test_lookup_table_write_is_idempotent(spark, tiny_data, tmp_path):
    jobs.city_region_table(spark, tiny_data, str(tmp_path))
    assert_matches_sql(
        jobs.city_region_table(spark, tiny_data, str(tmp_path)),
        sql.CITY_REGIONS,
        tiny_data,
    )


def test_rejected_readings_are_quarantined(spark, tiny_data, tmp_path):
    audit_df = jobs.load_audit(spark, tiny_data, str(tmp_path)).where(
        "outcome != 'accepted'"
    )
    quarantine_df = spark.read.parquet(str(get_run_dir(tmp_path) / "quarantine"))
    assert rows(quarantine_df.groupBy("load_date", "outcome").count()) == rows(
        audit_df, "load_date", "outcome", "row_count"
    )


def test_approx_median_rank_error_is_within_one_percent(spark, small_data):
    readings = run_sql(sql.ENRICHED_HISTORY, small_data).to_pandas()
    actual = jobs.region_median_approx(spark, small_data).collect()
    assert len(actual) == 4 * readings.region.nunique()
    for region, pollutant, count, median in actual:
        values = readings.loc[
            (readings.region == region) & (readings[pollutant] != 0), pollutant
        ]
        assert count == len(values)
        low, high = (
            np.quantile(values if count else [0], p, method=method)
            for p, method in [(0.49, "lower"), (0.51, "higher")]
        )
        assert low <= median <= high


def test_incremental_approx_median_matches_full_recompute(spark, tiny_data, tmp_path):
    readings_df = read_table(spark, tiny_data, "air_readings")
    for batch_name, predicate in (
        ("early", "fetched_on < '2025-01-10'"),
        ("late", "fetched_on >= '2025-01-01'"),
    ):
        readings_df.where(predicate).write.parquet(
            f"{tmp_path}/{batch_name}/air_readings.parquet"
        )
        for lookup_name in ("air_cities", "air_regions"):
            read_table(spark, tiny_data, lookup_name).write.parquet(
                f"{tmp_path}/{batch_name}/{lookup_name}.parquet"
            )
        incremental_df = jobs.region_median_approx(
            spark, f"{tmp_path}/{batch_name}", f"{tmp_path}/summaries"
        )
    assert_same_rows(incremental_df, jobs.region_median_approx(spark, tiny_data))


def test_map_layer_joins_shapes_to_scores(spark, small_data):
    payload_query = "SELECT body FROM web_payloads WHERE endpoint = 'region_shapes' AND http_status = 200 ORDER BY fetched_at"
    shapes = json.loads(run_sql(payload_query, small_data)["body"][-1].as_py())[
        "features"
    ]
    score_by_region = {
        row["region"]: row["score"]
        for row in run_sql(sql.REGION_MEAN_SCORES, small_data).to_pylist()
    }
    actual = rows(
        jobs.region_map_layer(spark, small_data),
        "feature_index",
        "geometry_type",
        "geometry",
        "score",
    )
    assert [
        (index, geometry_type, json.loads(geometry), score)
        for index, geometry_type, geometry, score in actual
    ] == [
        (
            index,
            shape["geometry"]["type"],
            shape["geometry"],
            pytest.approx(score_by_region[shape["properties"]["nazwa"]]),
        )
        for index, shape in enumerate(shapes)
        if shape["properties"]["nazwa"] in score_by_region
    ]


def test_upsert_uses_one_shuffle_per_load(spark, table, tmp_path, written_plans):
    reading = (
        1,
        7,
        "A",
        datetime(2025, 1, 1, tzinfo=timezone.utc),
        50.0,
        20.0,
        "o3",
        4.0,
        date(2025, 1, 2),
    )
    load_df = pivot_pollutants(
        with_load_date(table(FETCHED_SCHEMA, reading))
    ).localCheckpoint()
    current_readings = CurrentReadings(spark, str(tmp_path))
    for load_date in (1, 2):
        current_readings.apply(load_df, load_date)
    assert sum(plan.count("Exchange") for plan in written_plans) == 2
