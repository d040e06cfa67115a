"""Shared test fixtures."""

from __future__ import annotations

import os
import shutil
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from closebook.jobs.base_load import run_base_load
from closebook.jobs.ingest import land
from closebook.run import Run
from closebook.session import build_session
from closebook.sources.buckets import BUCKET_BYTES_SETTING
from closebook.sources.warehouse import Warehouse
from tests import extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def shuffling(spark: SparkSession) -> SparkSession:
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["spark", "shuffling"])
def any_session(request: pytest.FixtureRequest) -> SparkSession:
    """Run a test once with broadcast joins and once with shuffle joins."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def small_buckets(spark: SparkSession) -> Iterator[None]:
    """Lower the bucket size so that compaction partitions even a table of a few kilobytes."""
    spark.conf.set(BUCKET_BYTES_SETTING, "2000")
    yield
    spark.conf.unset(BUCKET_BYTES_SETTING)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample extracts sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_extracts(tmp_path_factory: pytest.TempPathFactory) -> str:
    return extracts.write_book(
        tmp_path_factory.mktemp("odd"), extracts.make_edge_case_book()
    )


@pytest.fixture(scope="session")
def small_extracts(tmp_path_factory: pytest.TempPathFactory) -> str:
    return extracts.write_book(
        tmp_path_factory.mktemp("small"), extracts.make_small_book()
    )


@pytest.fixture(scope="session")
def loaded_root(
    spark: SparkSession, small_extracts: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Run the base load on the small book with run id ``first`` and return the warehouse root."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    land(warehouse, extracts.BASE_EXTRACTS, small_extracts)
    run_base_load(warehouse, Run.start("first"))
    return warehouse.root


@pytest.fixture
def loaded(warehouse: Warehouse, loaded_root: str) -> Warehouse:
    """Return a per-test copy of the loaded warehouse that is safe to modify."""
    shutil.copytree(loaded_root, warehouse.root)
    return warehouse
