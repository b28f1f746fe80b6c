"""Tests for workspace and checkpoint directory resolution."""

from unittest.mock import Mock

import pytest
from skyledger.workspace import new_workspace_path, shared_folder


def session_without_shared_folder(master: str) -> Mock:
    spark_context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=spark_context, **{"conf.get.return_value": None})


def test_workspace_paths_are_unique_and_under_checkpoint_dir(spark):
    paths = {new_workspace_path(spark, "job") for _ in range(2)}
    assert len(paths) == 2
    assert all(
        path.startswith(spark.conf.get("spark.checkpoint.dir")) for path in paths
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master.invalid:7077", "local-cluster[2,1,1024]"]
)
@pytest.mark.parametrize("local_only", [shared_folder])
def test_cluster_session_without_checkpoint_dir_raises(master, local_only):
    with pytest.raises(RuntimeError, match="executors"):
        local_only(session_without_shared_folder(master))


def test_local_session_falls_back_to_temp_checkpoint_dir():
    session = session_without_shared_folder("local[2]")
    checkpoint_dir = shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
