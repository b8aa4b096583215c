import os

import pytest
from pyspark.sql import SparkSession

from demarc.operators import piles
from tests.support.builders import write_tables
from tests.support.jts import Jts
from tests.support.odd_tables import edge_case_tables
from tests.support.world import ReferenceDataset


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="seed1",
        help="comma-separated inputs to check the jobs on: subfolders of TEST_DATA_DIR, or seedN for made-up tables",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        names = metafunc.config.getoption("--tables").split(",")
        if metafunc.definition.get_closest_marker("needs_downloads"):
            names = [name for name in names if not name.startswith("seed")] or [
                "sf0.01"
            ]
        metafunc.parametrize("data_dir", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Reduce compilation overhead, which dominates the runtime of the suite's thousands of tiny stages.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request, spark, tmp_path_factory):
    if request.param.startswith("seed"):
        return write_tables(
            tmp_path_factory.mktemp(request.param), **edge_case_tables(request.param)
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="session")
def jts(spark):
    return Jts(spark)


@pytest.fixture
def lots(monkeypatch):
    """Record ``n_tasks`` and the minimum ``tile_size`` for each batched merge pass over overlapping polygons."""
    pass_metrics = []
    original_checkpoint = piles.checkpoint

    def checkpoint_spy(rows):
        checkpointed = original_checkpoint(rows)
        by_task = checkpointed.selectExpr("spark_partition_id() AS task", "tile_size")
        pass_metrics.append(
            by_task.selectExpr(
                "count(DISTINCT task) AS n_tasks", "min(tile_size) AS tile_size"
            ).first()
        )
        return checkpointed

    monkeypatch.setattr(piles, "checkpoint", checkpoint_spy)
    return pass_metrics


@pytest.fixture(scope="session")
def world(data_dir, jts):
    return ReferenceDataset(data_dir, jts)
