"""Test scratch path generation and concurrent actions."""

import threading
from types import SimpleNamespace

import pytest

from tidegate.session import run_concurrently
from tidegate.storage import generate_scratch_path


def session(master, **conf):
    """Return a SparkSession stub with only the attributes needed to resolve a scratch directory."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    cluster_session = session("yarn", **{"spark.checkpoint.dir": "hdfs://name/shared/"})
    first = generate_scratch_path(cluster_session, "job")
    second = generate_scratch_path(cluster_session, "job")
    assert first.startswith("hdfs://name/shared/job-") and first != second


def test_only_local_mode_falls_back_to_temp_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        generate_scratch_path(session("yarn"), "job")
    local_session = session("local[2]")
    assert generate_scratch_path(local_session, "job").startswith(
        local_session.sparkContext.getCheckpointDir()
    )


def test_actions_run_concurrently_and_all_finish_before_error_is_raised(spark):
    start_barrier = threading.Barrier(2, timeout=60)
    completed = []

    def fail():
        start_barrier.wait()
        raise KeyError("bug")

    with pytest.raises(KeyError):
        run_concurrently(spark, fail, lambda: completed.append(start_barrier.wait()))
    assert completed
