"""Shared pytest fixtures for the Spark session and test data directories."""

import itertools
import os

import pytest

from ludolens.session import build_session
from ludolens.sources import files
from ludolens.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import CLUSTER_LIKE_CONF, Stopped, collect_sorted_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(settings):
    settings(CLUSTER_LIKE_CONF)


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Inject a one-time failure into the n-th commit from now, after its files are written but before it is published."""
    original_publish = files.publish_text

    def inject_failure(commit_number):
        commit_counter = itertools.count(1)

        def publish_or_fail(*args):
            if next(commit_counter) == commit_number:
                raise Stopped
            original_publish(*args)

        monkeypatch.setattr(files, "publish_text", publish_or_fail)

    return inject_failure


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(spark, tmp_path):
    """Write rows to this test's input tables; subsequent calls append new files."""
    return lambda **rows: write_tables(tmp_path / "input", **rows)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def stored(spark, output_dir):
    """Collect a table's sorted rows, optionally for selected columns, using a new reader of ``output_dir``."""
    return lambda table, *columns: collect_sorted_rows(
        Warehouse(spark, output_dir).read(table), *columns
    )
