"""Parsers for JSON record arrays and GeoJSON feature collections stored in files or string columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    forall,
    format_string,
    from_json,
    get,
    get_json_object,
    lit,
    posexplode,
    size,
    transform,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "timeZone": "UTC",
}


def read_record_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files that each hold a JSON array of records. Raises ``ValueError`` if a schema field appears in no record."""
    options = {**_STRICT_JSON_OPTIONS, "multiLine": True, "mode": "FAILFAST"}
    records_df = spark.read.options(**options).schema(schema).json(path)
    # A single record without nulls proves that all fields exist, so the schema inference scan is rarely needed.
    if records_df.na.drop().isEmpty() and not records_df.isEmpty():
        inferred_cols = (
            spark.read.options(**options, primitivesAsString=True).json(path).columns
        )
        if missing_cols := [
            name for name in records_df.columns if name not in inferred_cols
        ]:
            raise ValueError(f"{path} lacks the fields {missing_cols}")
    return records_df


def record_count(body: Column) -> Column:
    """Return the number of records in ``body``, or null unless it is exactly one complete JSON array of objects."""

    def count_records(records: Column) -> Column:
        return when(
            forall(records, lambda record: record.isNotNull()),
            size(records).cast("long"),
        )

    return _parse_single_json_value(
        body,
        "array<struct<_end: long>>",
        '[{"_end":%d}]',
        lambda sentinel: get(sentinel, 0)["_end"],
        count_records,
    )


def parse_records(body: Column, schema: str) -> Column:
    """Parse a JSON array of objects into an array of structs with the given schema."""
    return from_json(body, f"array<struct<{schema}>>", _STRICT_JSON_OPTIONS)


def parse_geojson_features(
    documents_df: DataFrame, body_col: str, name_property: str
) -> DataFrame:
    """Explode the GeoJSON collections in ``body_col`` into one row per feature, skipping malformed documents.

    Returns ``feature_index``, ``name``, ``geometry_type`` and ``geometry`` (a JSON string).
    """
    feature_schema = (
        f"struct<properties: struct<`{name_property}`: string>, geometry: string>"
    )
    collection_schema = f"struct<features: array<{feature_schema}>, _end: long>"
    features = _parse_single_json_value(
        col(body_col),
        collection_schema,
        '{"_end":%d}',
        lambda sentinel: sentinel["_end"],
        lambda doc: doc.features,
    )
    return documents_df.select(
        posexplode(features).alias("feature_index", "feature")
    ).select(
        "feature_index",
        col("feature.properties")[name_property].alias("name"),
        get_json_object("feature.geometry", "$.type").alias("geometry_type"),
        col("feature.geometry").alias("geometry"),
    )


def _parse_single_json_value(
    body: Column,
    schema: str,
    sentinel_template: str,
    get_sentinel_hash: Callable[[Column], Column],
    extract: Callable[[Column], Column],
) -> Column:
    """Parse ``body`` and apply ``extract``, returning null unless the body is exactly one JSON value.

    Spark's parser ignores anything after the first value. To detect this, the body is wrapped in a two-element array
    whose second element is a sentinel containing the body's hash. The sentinel is only parsed back if the body is not
    truncated and has no trailing content.
    """
    body_hash = xxhash64(body)
    wrapped_json = concat(
        lit("["), body, format_string(f",{sentinel_template}]", body_hash)
    )

    def extract_if_valid(items: Column) -> Column:
        return when(
            (size(items) == 2) & (get_sentinel_hash(get(items, 1)) == body_hash),
            extract(get(items, 0)),
        )

    # Bind the parsed document to a lambda variable so it is parsed once, however often it is referenced.
    return transform(
        array(from_json(wrapped_json, f"array<{schema}>", _STRICT_JSON_OPTIONS)),
        extract_if_valid,
    )[0]
