import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest

from spinney.session import build_session
from tests import odd_tables

COALESCE_PARTITIONS = "spark.sql.adaptive.coalescePartitions.enabled"


class JobRun(NamedTuple):
    result: pa.Table
    data_dir: str
    output: Path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so test with one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small test tables span several partitions, as large ones would."""
    spark.conf.set(COALESCE_PARTITIONS, "false")
    yield
    spark.conf.unset(COALESCE_PARTITIONS)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory):
    return odd_tables.build_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def run(request, started_runs):
    """Return the ``JobRun`` for the job specified by the test's ``job`` marker."""
    return started_runs[request.node.nodeid].result()


@pytest.fixture(scope="module")
def started_runs(request, spark, tmp_path_factory):
    """Run a test module's jobs concurrently, since a single job on small tables leaves most cores idle."""

    def run_job(job, session, data_dir, output_dir, options):
        if "output_dir" in inspect.signature(job).parameters:
            options = options | {"output_dir": str(output_dir)}
        return JobRun(job(session, data_dir, **options).toArrow(), data_dir, output_dir)

    sessions = {"odd_dir": spark.newSession()}
    futures = {}
    sessions["odd_dir"].conf.set(COALESCE_PARTITIONS, "false")
    with ThreadPoolExecutor(4) as pool:
        for test in request.session.items:
            if test.module is request.module and (
                marker := test.get_closest_marker("job")
            ):
                job, dataset = marker.args
                args = (
                    sessions.get(dataset, spark),
                    request.getfixturevalue(dataset),
                    tmp_path_factory.mktemp("run"),
                )
                futures[test.nodeid] = pool.submit(run_job, job, *args, marker.kwargs)
        yield futures
        pool.shutdown(cancel_futures=True)


def pytest_configure(config):
    config.addinivalue_line(
        "markers",
        "job(function, tables, **options): the job behind the test's run fixture",
    )
