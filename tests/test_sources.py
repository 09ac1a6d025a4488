"""Tests for readers and writers. The malformed documents used here are synthetic."""

import json
import time
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tabulark.plans.files import csv_profile
from tabulark.plans.health import jobs as health
from tabulark.plans.sky import jobs as sky
from tabulark.sources import files
from tabulark.sources.http import NO_RESPONSE, Fetcher
from tabulark.sources.json_documents import (
    parse_geojson_features,
    read_record_files,
    record_count,
)
from tabulark.sources.merge_table import MergeTable, publish
from tabulark.sources.tables import read_table
from tabulark.workspace import get_shared_dir
from tests.helpers import rows


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    ("job", "name"),
    [(health.csv_load, "country_health"), (sky.csv_load, "sky_objects")],
)
def test_large_csv_file_is_split_across_tasks(
    spark, tiny_data, tmp_path, small_splits, job, name
):
    read_table(spark, tiny_data, name).coalesce(1).write.csv(
        str(tmp_path / "csv"), header=True, escape='"'
    )
    assert len(list(tmp_path.glob("csv/*.csv"))) == 1
    assert (
        job(spark, str(tmp_path / "csv"))
        .select(spark_partition_id())
        .distinct()
        .count()
        >= 5
    )


def test_csv_type_inference_uses_all_values_in_all_files(spark, tmp_path, small_splits):
    (tmp_path / "a.csv").write_text(
        "id,size,day,none\n" + "+1,2,3,\n" * 2000 + '\n,,,\n-5,"4e0",2025-01-01,""'
    )
    (tmp_path / "b.csv").write_bytes(
        "\ufeffsize,ID\r\n6,99999999999999999999\r\n".encode()
    )
    (tmp_path / "c.csv").write_text("unused\n")
    assert rows(csv_profile(spark, str(tmp_path)).drop("std_value")) == [
        ("ID", "double", 1, 2001, 1e20, 1e20, 1e20),
        ("day", "string", 2001, 1, None, None, None),
        ("id", "integer", 2001, 1, pytest.approx(1995 / 2001), -5, 1),
        ("none", "empty", 0, 2002, None, None, None),
        ("size", "double", 2002, 0, pytest.approx(4010 / 2002), 2, 6),
        ("unused", "empty", 0, 2002, None, None, None),
    ]
    (tmp_path / "blank.csv").write_text("")
    assert (
        csv_profile(spark, str(tmp_path / "c.csv")).isEmpty()
        and csv_profile(spark, f"{tmp_path}/blank.csv").isEmpty()
    )


def test_commit_stores_consecutive_batch_ids_as_range(spark, table, tmp_path):
    for batch_id in [*range(6), 3]:
        target = MergeTable(spark, str(tmp_path), "n int")
        target.merge(
            table("n int", [batch_id]),
            lambda held, batch: held.union(batch),
            str(batch_id),
        )
    assert rows(target.read()) == [
        (n,) for n in range(6)
    ] and target.applied_batches() == list("012345")
    assert json.loads((tmp_path / "commits/00000006.json").read_text())["batches"] == [
        [0, 5]
    ]


def test_record_count_requires_single_valid_json_array_of_objects(table):
    valid = {
        "[]": 0,
        "\n[ \n]\n": 0,
        "[{},{}]": 2,
        '[{"a":[1,{"b":null}],"a":"]"}]': 1,
        '[{"_end":"x"}]': 1,
    }
    invalid = [
        "",
        " ",
        "[",
        '[{"a":1}',
        '[{"a":1},',
        '{"a":1}',
        "[1]",
        "[{},null]",
        '["{}"]',
        '[""]',
        "[[]]",
        "[{},]",
    ]
    invalid += [
        "[] x",
        "[]]",
        "[],[]",
        "[][]",
        "[{'a':1}]",
        '[{"a":NaN}]',
        "null",
        '""',
        "<html>",
        None,
    ]
    bodies_df = table("body string", *zip([*valid, *invalid]))
    assert dict(
        bodies_df.select("body", record_count(col("body"))).collect()
    ) == valid | dict.fromkeys(invalid)


def test_record_files_must_contain_every_schema_field(spark, tmp_path):
    (tmp_path / "a.json").write_text('[\n{"a": 1, "b": null, "other": {}},\n{"a": 2}]')
    (tmp_path / "b.json").write_text("[]")
    assert rows(read_record_files(spark, str(tmp_path), "a long, b string")) == [
        (1, None),
        (2, None),
    ]
    with pytest.raises(ValueError, match=r"lacks the fields \['c'\]"):
        read_record_files(spark, str(tmp_path), "a long, c string")


def test_geojson_parser_preserves_geometry_and_rejects_malformed_documents(table):
    geometry_json = (
        '{"type":"MultiPolygon","coordinates":[[[[1.10000000001,2],[3,4e-7]]]]}'
    )
    body = f'{{"features":[{{"properties":{{"n":"ż"}},"geometry":{geometry_json}}},{{"properties":{{"n":"b"}}}}],"type":"x"}}'
    features_df = parse_geojson_features(
        table("body string", [body], [body[:-5]], [body + "}"], [None]), "body", "n"
    )
    (*attributes, geometry), row_without_geometry = rows(features_df)
    assert attributes == [0, "ż", "MultiPolygon"] and json.loads(
        geometry
    ) == json.loads(geometry_json)
    assert row_without_geometry == (1, "b", None, None)


def add_up(held, batch):
    return (
        held.unionByName(batch)
        .groupBy("key")
        .agg(F.sum("total").alias("total"))
        .filter("total != 0")
    )


def test_merge_rewrites_only_affected_partitions_and_skips_applied_batches(
    spark, table, tmp_path
):
    schema = "key int, total long"
    totals = MergeTable(spark, str(tmp_path), schema, col("key"))
    totals.merge(table(schema, [1, 5], [2, 5], [-3, 5]), add_up, "first")
    snapshot = totals.read()
    for _ in range(2):
        totals.merge(table(schema, [1, 1], [2, -5]), add_up, "second")
    assert rows(totals.read()) == [(-3, 5), (1, 6)]
    assert totals.applied_batches() == ["first", "second"]
    assert rows(snapshot) == [(-3, 5), (1, 5), (2, 5)]
    assert len(set(snapshot.inputFiles()) & set(totals.read().inputFiles())) == 1
    assert [folder[-6:] for folder in totals.unused_folders()] == ["part=1", "part=2"]


def test_merge_failure_before_commit_leaves_table_unchanged(
    spark, table, tmp_path, monkeypatch
):
    schema = "key int, total long"
    totals = MergeTable(spark, str(tmp_path), schema, col("key"))
    totals.merge(table(schema, [1, 5]), add_up, "first")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "write_bytes", lambda *_: 1 / 0)
        totals.merge(table(schema, [1, 1]), add_up, "second")
    assert rows(totals.read()) == [(1, 5)]
    totals.merge(table(schema, [1, 1]), add_up, "second")
    assert rows(totals.read()) == [(1, 6)]


def test_merge_table_can_be_repartitioned_and_opened_by_path(spark, table, tmp_path):
    schema = "key int, total long"
    with pytest.raises(FileNotFoundError):
        MergeTable(spark, str(tmp_path))
    MergeTable(spark, str(tmp_path), schema, col("key") % 2).replace(
        table(schema, [3, 5], [4, 5])
    )
    MergeTable(spark, str(tmp_path), schema, col("key") % 4).merge(
        table(schema, [3, 1]), add_up
    )
    assert rows(MergeTable(spark, str(tmp_path)).read()) == [(3, 6), (4, 5)]


def test_publish_replaces_rows_without_deleting_files(spark, tmp_path):
    (tmp_path / "bystander.txt").write_text("kept")
    for size in (3, 0, 2):
        assert publish(spark.range(size), str(tmp_path)).count() == size
    assert (tmp_path / "bystander.txt").read_text() == "kept"


def test_write_bytes_does_not_overwrite_existing_file(spark, tmp_path):
    files.write_bytes(spark, f"{tmp_path}/new/file", b"first")
    with pytest.raises(FileExistsError):
        files.write_bytes(spark, f"{tmp_path}/new/file", b"second")
    assert files.read_bytes(spark, f"{tmp_path}/new/file") == b"first"


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_fetcher_records_every_attempt(table, tmp_path):
    (tmp_path / "present").write_text("żółw", "utf-8")
    requests = table(
        "name string, url string",
        *[(name, (tmp_path / name).as_uri()) for name in ("present", "absent")],
    )
    responses = Fetcher(requests_per_second=1000, attempts=2, backoff_seconds=0).fetch(
        requests
    )
    assert rows(responses, "name", "attempt", "http_status", "body") == [
        ("absent", 1, NO_RESPONSE, None),
        ("absent", 2, NO_RESPONSE, None),
        ("present", 1, 200, "żółw"),
    ]


def test_fetcher_retries_only_transient_failures_and_respects_rate_limit(table):
    fetcher = Fetcher(
        requests_per_second=5,
        connections=2,
        backoff_seconds=0,
        get=lambda request, _: (int(request["url"]), ""),
    )
    responses = fetcher.fetch(table("url string", ["404"], ["429"]))
    start_time = time.monotonic()
    assert rows(responses, "http_status", "attempt") == [
        (404, 1),
        (429, 1),
        (429, 2),
        (429, 3),
    ]
    assert time.monotonic() - start_time >= 3 * 2 / 5
