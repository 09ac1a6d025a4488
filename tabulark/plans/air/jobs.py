"""Air-quality jobs over the tables in ``data_dir``.

``path`` is where a job persists its table across runs; if omitted, a new table is created in the shared directory.
``history_path`` makes a job read the loads written there by ``load_history`` instead of the raw readings.
``start`` and ``end`` are inclusive bounds on the reading date. ``scope`` ('country', 'region' or 'city') and
``name`` filter a chart's data, which covers every scope by default.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabulark.operators.ranking import range_partition
from tabulark.operators.reshape import stack
from tabulark.plans.air import archive, dashboard, refresh, scores
from tabulark.plans.air.enrichment import build_city_region_lookup, enrich_readings
from tabulark.plans.air.readings import (
    POLLUTANTS,
    SENSOR_KEYS,
    count_outcomes,
    get_fetch_dates,
    fetched_on,
    get_latest_fetch,
    with_load_date,
    pivot_pollutants,
    with_validation_outcome,
)
from tabulark.plans.air.warehouse import CurrentReadings, SqlWarehouse, Warehouse
from tabulark.sources.jdbc import Database, embedded_database
from tabulark.sources.merge_table import MergeTable, publish
from tabulark.sources.tables import read_table
from tabulark.workspace import JobRun, checkpoint, new_unique_path

DateLike = date | str | None


def station_catalog(
    spark: SparkSession,
    data_dir: str,
    box: Sequence[float] = archive.COUNTRY_BOX,
    path: str | None = None,
) -> DataFrame:
    """Write the id and name of the stations within a bounding box to a JSON catalog, and read it back."""
    stations_df = read_table(spark, data_dir, "air_stations")
    return archive.station_catalog(
        stations_df,
        path or new_unique_path(spark, "station_catalog"),
        archive.Box(*box),
    )


def archive_month_load(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str,
    year: int,
    month: int,
    run_date: date | str,
    catalog_path: str | None = None,
    path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Append one month of archived CSV readings for the catalog's stations, using ``run_date`` as the load date."""
    warehouse = Warehouse(spark, path or new_unique_path(spark, "air_warehouse"))
    catalog_df = station_catalog(spark, data_dir, path=catalog_path)
    rows_loaded = warehouse.append(
        archive.Archive(spark, archive_dir).month_as_load(
            catalog_df, year, month, run_date
        )
    )
    JobRun(spark, "archive_month_load", output).report("rows_loaded", rows_loaded)
    return warehouse.history()


def dashboard_refresh(
    spark: SparkSession, data_dir: str, archive_dir: str, path: str | None = None
) -> DataFrame:
    """Publish the dashboard tables for every unprocessed archive month, and return the region scores."""
    path = path or new_unique_path(spark, "air_dashboard")
    catalog_df = station_catalog(spark, data_dir, path=f"{path}/catalog")
    refresh.refresh_dashboard(
        archive.Archive(spark, archive_dir),
        catalog_df,
        _read_region_lookup(spark, data_dir),
        path,
    )

    def read_published_scores(mode: str) -> DataFrame:
        scores_df = MergeTable(
            spark, f"{path}/region_{mode.lower()}_scores", refresh.REGION_SCORE_SCHEMA
        ).read()
        return scores_df.select(
            "load_date", lit(mode).alias("mode"), *scores_df.columns[1:]
        )

    return stack(map(read_published_scores, scores.SCORE_MODES))


def city_region_table(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Publish the city-to-region lookup table."""
    return publish(
        _read_region_lookup(spark, data_dir),
        path or new_unique_path(spark, "city_regions"),
    )


def load_history(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Pivot each fetch to wide format and append it to the readings table as one load."""
    return _populate_warehouse(spark, data_dir, path).history()


def load_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count readings per load and validation outcome, and quarantine the rejected rows."""
    validated_df = with_validation_outcome(
        with_load_date(read_table(spark, data_dir, "air_readings"))
    )
    JobRun(spark, "load_audit", output).write(
        "quarantine", validated_df.filter(col("outcome") != "accepted")
    )
    return count_outcomes(validated_df)


def database_round_trip(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Append the loads to a SQL database (embedded by default) and read back its latest-load view."""
    warehouse = SqlWarehouse(spark, database or embedded_database(spark))
    warehouse.append(_read_history(spark, data_dir))
    return warehouse.newest_load()


def readings_upsert(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Upsert pending loads into the current readings table, so that corrections overwrite earlier records."""
    target_table = CurrentReadings(
        spark, path or new_unique_path(spark, "current_readings")
    )
    raw_df = read_table(spark, data_dir, "air_readings")
    completed_loads = target_table.completed_loads()
    for load_date, fetch_date in get_fetch_dates(raw_df).items():
        if load_date not in completed_loads:
            target_table.apply(
                pivot_pollutants(
                    with_load_date(
                        range_partition(
                            fetched_on(raw_df, fetch_date), [*SENSOR_KEYS, "datetime"]
                        )
                    )
                ),
                load_date,
            )
    return target_table.read()


def enriched_readings(
    spark: SparkSession,
    data_dir: str,
    mode: str = "all",
    history_path: str | None = None,
) -> DataFrame:
    """Return valid readings with city, street and region. See ``enrich_readings`` for the ``mode`` options."""
    return enrich_readings(
        _read_history(spark, data_dir, history_path),
        _read_region_lookup(spark, data_dir),
        mode,
    )


def enriched_newest_load(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the loads to the warehouse and return its latest-load view, enriched with city, street and region."""
    return enrich_readings(
        _populate_warehouse(spark, data_dir, path).newest_load(),
        _read_region_lookup(spark, data_dir),
    )


def latest_per_sensor(
    spark: SparkSession, data_dir: str, history_path: str | None = None
) -> DataFrame:
    """Return each sensor's latest enriched reading, both across all loads and within the latest load."""
    latest_load_df = (
        Warehouse.existing(spark, history_path).newest_load()
        if history_path
        else _read_latest_load(spark, data_dir)
    )
    readings_by_mode = {
        "all_latest_datetime": _read_history(spark, data_dir, history_path),
        "view_latest_datetime": latest_load_df,
    }
    lookup_df = _read_region_lookup(spark, data_dir)
    return stack(
        enrich_readings(readings_df, lookup_df, "all_latest_datetime").select(
            lit(mode).alias("mode"), "*"
        )
        for mode, readings_df in readings_by_mode.items()
    )


def region_scores(
    spark: SparkSession,
    data_dir: str,
    mode: str = "Mean",
    start: DateLike = None,
    end: DateLike = None,
    history_path: str | None = None,
) -> DataFrame:
    """Score regions by mean pollution in the latest load, or by median if ``mode`` is 'Median'."""
    readings_df = _get_enriched_snapshot(
        spark, data_dir, history_path, start, end, read_twice=mode == "Median"
    )
    return scores.pollution_scores(readings_df, ["region"], mode)


def region_median_scores(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = None,
    end: DateLike = None,
    history_path: str | None = None,
) -> DataFrame:
    """Score regions by the exact medians of their non-zero readings in the latest load."""
    return region_scores(spark, data_dir, "Median", start, end, history_path)


def region_measured_scores(
    spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Score regions by the mean of measured values only, without zero-filling missing pollutants."""
    readings_df = enrich_readings(
        _read_latest_load(spark, data_dir, fill=None),
        _read_region_lookup(spark, data_dir),
    )
    return scores.pollution_scores(
        dashboard.between_dates(readings_df, start, end), ["region"], "Mean"
    )


def region_median_approx(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Approximate regional medians over the full history, using one small persisted summary per load."""
    summaries = scores.MedianSummaries(
        spark, path or new_unique_path(spark, "median_summaries")
    )
    raw_df = read_table(spark, data_dir, "air_readings")
    processed_loads = summaries.loads()
    pending_df = fetched_on(
        raw_df,
        *[
            fetch_date
            for load_date, fetch_date in get_fetch_dates(raw_df).items()
            if load_date not in processed_loads
        ],
    )
    summaries.add(
        enrich_readings(
            pivot_pollutants(with_load_date(pending_df)),
            _read_region_lookup(spark, data_dir),
            keep=["load_date"],
        )
    )
    return summaries.medians()


def region_map_layer(
    spark: SparkSession,
    data_dir: str,
    mode: str = "Mean",
    start: DateLike = None,
    end: DateLike = None,
    history_path: str | None = None,
) -> DataFrame:
    """Join the regions' GeoJSON geometries to their pollution scores for a choropleth map."""
    shapes_df = scores.region_shapes(read_table(spark, data_dir, "web_payloads"))
    return shapes_df.join(
        region_scores(spark, data_dir, mode, start, end, history_path), "region"
    ).select(
        "feature_index", "region", "geometry_type", "geometry", *POLLUTANTS, "score"
    )


def site_scores(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = None,
    end: DateLike = None,
    history_path: str | None = None,
) -> DataFrame:
    """Compute mean and median pollution per monitoring site for a point map."""
    return scores.site_scores(
        _get_enriched_snapshot(
            spark, data_dir, history_path, start, end, read_twice=True
        )
    )


def city_standard_scores(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = None,
    end: DateLike = None,
    history_path: str | None = None,
) -> DataFrame:
    """Score each city by its mean pollutant z-score, standardised within its region."""
    return scores.city_standard_scores(
        _get_enriched_snapshot(
            spark, data_dir, history_path, start, end, read_twice=True
        )
    )


def filter_domains(
    spark: SparkSession, data_dir: str, history_path: str | None = None
) -> DataFrame:
    """Return the regions, cities and date ranges available in the dashboard filters."""
    return dashboard.filter_domains(
        dashboard.in_scopes(_get_enriched_snapshot(spark, data_dir, history_path))
    )


def scope_statistics(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = None,
    end: DateLike = None,
    scope: str | None = None,
    name: str | None = None,
    history_path: str | None = None,
) -> DataFrame:
    """Compute the mean, standard deviation and maximum of each pollutant per scope."""
    readings_df = _get_enriched_snapshot(spark, data_dir, history_path, start, end)
    return dashboard.statistics(dashboard.in_scopes(readings_df, scope, name))


def histograms(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = None,
    end: DateLike = None,
    scope: str | None = None,
    name: str | None = None,
    history_path: str | None = None,
) -> DataFrame:
    """Compute a histogram of each pollutant's positive readings per scope."""
    readings_df = _get_enriched_snapshot(
        spark, data_dir, history_path, start, end, read_twice=True
    )
    return dashboard.histograms(dashboard.in_scopes(readings_df, scope, name))


def daily_correlation(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = None,
    end: DateLike = None,
    scope: str | None = None,
    name: str | None = None,
    history_path: str | None = None,
) -> DataFrame:
    """Compute pairwise correlations between the pollutants' daily means per scope."""
    readings_df = _get_enriched_snapshot(spark, data_dir, history_path, start, end)
    return dashboard.daily_correlations(dashboard.in_scopes(readings_df, scope, name))


def normalized_trend(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = None,
    end: DateLike = None,
    scope: str | None = None,
    name: str | None = None,
    pollutants: Sequence[str] = POLLUTANTS,
    history_path: str | None = None,
) -> DataFrame:
    """Compute the daily mean z-score of each pollutant's above-average readings per scope."""
    readings_df = _get_enriched_snapshot(
        spark, data_dir, history_path, start, end, read_twice=True
    )
    return dashboard.normalized_trend(
        dashboard.in_scopes(readings_df, scope, name), pollutants
    )


def _read_region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_city_region_lookup(
        read_table(spark, data_dir, "air_cities"),
        read_table(spark, data_dir, "air_regions"),
    )


def _read_history(
    spark: SparkSession, data_dir: str, history_path: str | None = None
) -> DataFrame:
    if history_path:
        return Warehouse.existing(spark, history_path).history()
    return pivot_pollutants(with_load_date(read_table(spark, data_dir, "air_readings")))


def _read_latest_load(
    spark: SparkSession, data_dir: str, fill: float | None = 0.0
) -> DataFrame:
    return pivot_pollutants(
        with_load_date(get_latest_fetch(read_table(spark, data_dir, "air_readings"))),
        fill,
    )


def _populate_warehouse(
    spark: SparkSession, data_dir: str, path: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, path or new_unique_path(spark, "air_warehouse"))
    warehouse.append(_read_history(spark, data_dir))
    return warehouse


def _get_enriched_snapshot(
    spark: SparkSession,
    data_dir: str,
    history_path: str | None,
    start: DateLike = None,
    end: DateLike = None,
    read_twice: bool = False,
) -> DataFrame:
    """Return the enriched latest load, filtered to the date range.

    With ``read_twice``, a load built from raw readings is checkpointed. A stored load is cheap enough to rescan.
    """
    latest_load_df = (
        Warehouse.existing(spark, history_path).newest_load()
        if history_path
        else _read_latest_load(spark, data_dir)
    )
    readings_df = enrich_readings(
        latest_load_df, _read_region_lookup(spark, data_dir)
    ).select("region", *scores.SITE, "reading_date", *POLLUTANTS)
    readings_df = dashboard.between_dates(readings_df, start, end)
    return checkpoint(readings_df) if read_twice and not history_path else readings_df
