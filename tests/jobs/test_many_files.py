"""Tests for loading a directory of many small files. All files, including the corrupt ones, are synthetic."""

import re

from demarc.plans.downloads import loading
from demarc.plans.downloads.loose import load_download_folder
from tests.jobs.test_plans import capture_plans
from tests.support.builders import settings
from tests.support.compare import assert_same_rows

REGISTER = "1\n2\nPol. District Code;Political District;Federal Province\n101;A;P\nend"
OPEN_COST_KEY = "spark.sql.files.openCostInBytes"


def test_packs_small_files_into_few_partitions_without_broadcasting_file_names(
    spark, tmp_path, monkeypatch
):
    n_cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    original_load = loading.load_features
    expected = [(f"{n}.zip", 2, None, 0) for n in range(128 * n_cores)]
    for name, *_ in expected:
        (tmp_path / name).write_text("PK")
    (tmp_path / "one.csv").write_text(REGISTER)
    expected.append(("one.csv", len(REGISTER), "districts", 1))

    def load_spy(*args):
        loaded = original_load(*args)
        partition_counts.append(loaded.rows.rdd.getNumPartitions())
        return loaded

    monkeypatch.setattr(loading, "load_features", load_spy)
    original_open_cost = spark.conf.get(OPEN_COST_KEY)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans = capture_plans(
            spark,
            lambda: assert_same_rows(load_download_folder(spark, tmp_path), expected),
        )
    assert partition_counts[0] <= 2 * (n_cores + 1)
    assert not re.search(r"BroadcastExchange\nInput .*file_id", plans)
    assert spark.conf.get(OPEN_COST_KEY) == original_open_cost
