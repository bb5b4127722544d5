from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from facetloom import build_session
from facetloom.plans import get_jobs
from facetloom.sources.workspace import Workspace
from tests.support import awkward_data
from tests.support.data import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # Fail on implicit cross joins.
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at all three sizes."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_data.build(seed=1)
    )


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> dict[str, Future]:
    """Run each ``job`` used by the module's selected tests on ``data_dir`` and return futures keyed by job name.

    Small jobs spend most of their time in single-threaded query planning, so several run concurrently.
    """
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "job" in item.fixturenames
    ]
    job_names = dict.fromkeys(item.callspec.params["job"] for item in tests)
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(
                lambda job: job(spark, data_dir).toArrow(), get_jobs()[name]
            )
            for name in job_names
        }


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "output"))
