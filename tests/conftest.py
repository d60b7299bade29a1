import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from docferry.workspace import scratch_scope
from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.helpers import CLUSTER_SETTINGS

# The tests run thousands of tiny jobs. These reduce per-job overhead without changing query plans.
FAST_TEST_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a non-UTC SparkSession, since results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(map=FAST_TEST_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    with scratch_scope(session):
        yield session


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(settings):
    settings(CLUSTER_SETTINGS)


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Map each dataset name to the directory containing its tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    root = Path(os.environ["TEST_DATA_DIR"])
    data_dirs = {name: root / name for name in ("sf0.001", "sf0.01", "sf0.1")}
    for name, rows_by_table in {
        "awkward": generate_edge_case_rows(seed=1),
        "empty": {},
    }.items():
        data_dirs[name] = tmp_path_factory.mktemp(name)
        write_tables(data_dirs[name], data_dirs["sf0.001"], rows_by_table)
    return {name: str(path) for name, path in data_dirs.items()}
