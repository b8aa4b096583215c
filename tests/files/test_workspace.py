import subprocess
import sys
from types import SimpleNamespace

import pytest

from demarc.folders import Folder
from demarc.operators.tiling import TileLoad
from demarc.workspace import (
    ScratchTables,
    checkpoint,
    shared_folder,
    broadcast_with_classes,
)


def fake_session(master, checkpoint_dir):
    """Return a stub SparkSession whose context has no checkpoint directory set yet."""
    directories = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: directories[-1],
        setCheckpointDir=lambda path: directories.append(
            f"{path.rstrip('/')}/application-{len(directories)}"
        ),
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_checkpoints_use_configured_directory(spark):
    checkpoint(spark.range(3))
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in shared_folder(spark)
        == shared_folder(spark)
    )


def test_cluster_checkpoint_directory_follows_config_changes():
    session = fake_session("yarn", "hdfs://nodes/scratch/")
    assert (
        shared_folder(session)
        == shared_folder(session)
        == "hdfs://nodes/scratch/application-1"
    )
    session.conf["spark.checkpoint.dir"] = "hdfs://nodes/other"
    assert shared_folder(session) == "hdfs://nodes/other/application-2"


def test_cluster_never_falls_back_to_local_directory():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(fake_session("yarn", None))


def test_scratch_tables_are_deleted_on_replacement_or_exit_unless_kept(spark):
    folder = Folder(spark, shared_folder(spark))
    initial_count = len(folder.glob("scratch-*"))
    with ScratchTables() as scratch:
        original_df = scratch.table(spark.range(3))
        _ = scratch.table(spark.range(1))
        replacement_df = scratch.replacing(original_df)(original_df.where("id > 0"))
        assert len(folder.glob("scratch-*")) == initial_count + 2
        scratch.keep(replacement_df)
    assert (
        len(folder.glob("scratch-*")) == initial_count + 1
        and replacement_df.count() == 2
    )


def test_broadcast_value_unpickles_without_package_installed(spark):
    script = f"import pickle; print(pickle.load(open({broadcast_with_classes(spark, TileLoad(1, 2))._path!r}, 'rb')).limit)"
    assert (
        subprocess.run(
            [sys.executable, "-I", "-c", script], capture_output=True, text=True
        ).stdout
        == "2\n"
    )
