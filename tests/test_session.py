import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

import txrisk
from tests.support import physical_plan
from txrisk import session


def make_stub_session(master, configured_dir=None):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": configured_dir}
        ),
        checkpoint_dirs,
    )


def test_scratch_dir_uses_configured_checkpoint_dir():
    spark, checkpoint_dirs = make_stub_session("yarn", "hdfs:///shared/")
    assert session.new_scratch_dir(spark, "job").startswith(
        "hdfs:///shared/txrisk/job-"
    )
    assert checkpoint_dirs == ["hdfs:///shared/"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(make_stub_session(master)[0])


def test_local_mode_falls_back_to_temp_dir():
    spark, checkpoint_dirs = make_stub_session("local[2]")
    assert [session.get_shared_dir(spark)] == checkpoint_dirs


@pytest.mark.parametrize(
    "limit, join", [(10**6, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_size_threshold(spark, settings, limit, join):
    with settings({session.BROADCAST_BYTES_SETTING: limit}):
        right_df = session.broadcast_if_small(spark.range(100))
    assert join in physical_plan(spark.range(1000).join(right_df, "id"))


def test_package_imports_without_spark_session():
    root = Path(txrisk.__file__).parents[1]
    subprocess.run([sys.executable, "-c", "import txrisk.cli"], check=True, cwd=root)
