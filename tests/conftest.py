from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import generate_edge_case_tables
from tests.support.model import ReferenceModel
from tests.support.tables import read_tables, get_sample_path, write_tables
from tillhouse.session import build_session

#: Datasets for end-to-end report tests: sample directory names, or "awkward-<seed>" for generated edge-case tables.
TEST_DATASETS = os.environ.get("TILLHOUSE_TEST_SETS", "awkward-1 sf0.01").split()


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use a time zone with a UTC offset and DST to verify that results don't depend on the session time zone.
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", {**conf, "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", params=TEST_DATASETS)
def data(request, tmp_path_factory) -> str:
    """Return the dataset directory, parametrized over ``TEST_DATASETS``."""
    kind, _, seed = request.param.partition("-")
    if kind == "awkward":
        return write_tables(
            tmp_path_factory.mktemp(kind), **generate_edge_case_tables(int(seed))
        )
    return get_sample_path(request.param)


@pytest.fixture(scope="session")
def world(data) -> ReferenceModel:
    return ReferenceModel(read_tables(data))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return the directory of one generated edge-case dataset, for tests too slow to run on every dataset."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(0)
    )


@pytest.fixture(scope="session")
def awkward_world(awkward) -> ReferenceModel:
    return ReferenceModel(read_tables(awkward))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config for one test. The original values are restored on teardown."""
    original_conf = {}

    def set_conf(options: dict[str, str]) -> None:
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
