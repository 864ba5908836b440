import threading
from types import SimpleNamespace

import pytest

from signalsift import cluster


def stub_session(master, configured_dir=None):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    conf = {
        cluster.CHECKPOINT_DIR_CONF: configured_dir,
        "spark.sql.warehouse.dir": "file:/warehouse",
    }
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_uses_configured_checkpoint_dir():
    spark = stub_session("yarn", "hdfs:///shared/")
    assert cluster.new_scratch_path(spark, "job").startswith("hdfs:///shared/job-")
    assert spark.sparkContext.getCheckpointDir() == "hdfs:///shared/"


def test_checkpoint_dir_config_is_optional_only_in_local_mode(monkeypatch):
    monkeypatch.delenv(cluster.CHECKPOINT_DIR_ENV_VAR, raising=False)
    assert (
        cluster.ensure_checkpoint_dir(stub_session("local[2]"))
        == "file:/warehouse/checkpoints"
    )
    monkeypatch.setenv(cluster.CHECKPOINT_DIR_ENV_VAR, "/scratch")
    assert cluster.ensure_checkpoint_dir(stub_session("local[2]")) == "/scratch"
    with pytest.raises(RuntimeError, match=cluster.CHECKPOINT_DIR_CONF):
        cluster.ensure_checkpoint_dir(stub_session("yarn"))


def test_checkpoint_dir_is_overridden_then_restored(spark, tmp_path):
    original_dir = cluster.ensure_checkpoint_dir(spark)
    with cluster.checkpoints_in(spark, str(tmp_path)):
        assert cluster.ensure_checkpoint_dir(spark) == str(tmp_path)
        with cluster.checkpointed_for_now(
            spark.range(5)
        ) as checkpointed_df, cluster.staged(checkpointed_df) as staged_df:
            assert staged_df.count() == 5 and any(tmp_path.glob("*/rdd-*/part-*"))
    assert not any(tmp_path.rglob("part-*"))
    assert (
        original_dir in spark.sparkContext.getCheckpointDir()
        and cluster.ensure_checkpoint_dir(spark) == original_dir
    )


def test_shuffle_partitions_are_restored_after_failure(spark):
    original_partitions = cluster.get_shuffle_partitions(spark)
    with pytest.raises(InterruptedError), cluster.override_shuffle_partitions(
        spark, original_partitions + 1
    ):
        assert cluster.get_shuffle_partitions(spark) == original_partitions + 1
        raise InterruptedError
    assert cluster.get_shuffle_partitions(spark) == original_partitions


def test_map_concurrently_runs_in_parallel_preserves_order_and_inherits_local_properties(
    spark,
):
    barrier = threading.Barrier(3, timeout=30)

    def worker(item):
        barrier.wait()
        return item, spark.sparkContext.getLocalProperty("team")

    spark.sparkContext.setLocalProperty("team", "physics")
    try:
        assert cluster.map_concurrently(spark, worker, "abc", 3) == [
            (item, "physics") for item in "abc"
        ]
    finally:
        spark.sparkContext.setLocalProperty("team", None)
    with pytest.raises(ZeroDivisionError):
        cluster.map_concurrently(spark, lambda item: 1 / item, [1, 0], 2)
