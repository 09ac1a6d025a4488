import inspect
import multiprocessing
import os
import traceback
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tabulark.session import build_session
from tabulark.sources.tables import create_literal_table


def start_session(warehouse: Path):
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(warehouse),
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs span multiple partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that the test writes as Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def table(spark):
    return lambda schema, *rows: create_literal_table(spark, rows, schema)


class JobResult(NamedTuple):
    rows: pa.Table
    output: Path


@pytest.fixture
def outcome(request, job) -> JobResult:
    """Return the result rows and output directory from running ``job`` on the small dataset."""
    if is_slow(request.node):
        result = request.getfixturevalue("slow_outcomes").get()[job]
    else:
        result = request.getfixturevalue("module_outcomes")[job]
    assert isinstance(result, JobResult), result
    return result


@pytest.fixture(scope="module")
def module_outcomes(request, spark, small_data, tmp_path_factory) -> dict:
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and not is_slow(test)
    ]
    return run_jobs_concurrently(
        spark, small_data, create_job_output_dirs(tests, tmp_path_factory)
    )


@pytest.fixture(scope="session", autouse=True)
def slow_outcomes(request, tmp_path_factory):
    """Train full-size models in a background process while the other tests run."""
    outputs = create_job_output_dirs(
        [test for test in request.session.items if is_slow(test)], tmp_path_factory
    )
    if not outputs:
        yield None
        return
    args = (
        tmp_path_factory.mktemp("warehouse"),
        request.getfixturevalue("small_data"),
        outputs,
    )
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        yield pool.apply_async(run_in_new_session, args)


def pytest_collection_modifyitems(items):
    items.sort(key=is_slow)


def is_slow(test) -> bool:
    return test.get_closest_marker("slow") is not None


def create_job_output_dirs(tests, tmp_path_factory) -> dict:
    """Create an output directory for each job tested through the ``outcome`` fixture.

    Modules list their slowest jobs last, so the order is reversed to start those first.
    """
    jobs = dict.fromkeys(
        test.callspec.params["job"]
        for test in reversed(tests)
        if "outcome" in test.fixturenames
    )
    return {job: tmp_path_factory.mktemp("output") for job in jobs}


def run_in_new_session(warehouse: Path, data_dir: str, outputs: dict) -> dict:
    return run_jobs_concurrently(start_session(warehouse), data_dir, outputs)


def run_jobs_concurrently(spark, data_dir: str, outputs: dict) -> dict:
    """Return each job's result, or its traceback on failure. Small jobs mostly wait, so they run in a thread pool."""

    def run_job(job, output_dir: Path) -> JobResult | str:
        kwargs = (
            {"output": str(output_dir)}
            if "output" in inspect.signature(job).parameters
            else {}
        )
        try:
            return JobResult(job(spark, data_dir, **kwargs).toArrow(), output_dir)
        except Exception:
            return traceback.format_exc()

    with ThreadPoolExecutor(5) as pool:
        return dict(zip(outputs, pool.map(run_job, outputs, outputs.values())))
