from unittest.mock import Mock

import pytest

from shoptide.session import (
    ensure_checkpoint_dir,
    get_shuffle_partitions,
    run_concurrently,
    streaming_defaults,
)


def make_mock_session(master: str, conf: dict[str, str]) -> Mock:
    spark_context = Mock(
        master=master, defaultParallelism=3, getCheckpointDir=lambda: None
    )
    return Mock(conf=conf, sparkContext=spark_context)


def test_cluster_requires_explicit_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(make_mock_session("yarn", {}))
    configured_session = make_mock_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert ensure_checkpoint_dir(configured_session) == "hdfs:///shared"
    configured_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )


def test_configured_shuffle_partitions_override_default_parallelism():
    assert get_shuffle_partitions(make_mock_session("local[3]", {})) == 3
    assert (
        get_shuffle_partitions(
            make_mock_session("local[3]", {"spark.sql.shuffle.partitions": "40"})
        )
        == 40
    )


def test_streaming_defaults_restores_session_conf(spark):
    original_conf = spark.conf.getAll
    with streaming_defaults(spark):
        assert "RocksDB" in spark.conf.get(
            "spark.sql.streaming.stateStore.providerClass"
        )
        assert (
            spark.conf.get("spark.sql.shuffle.partitions")
            == original_conf["spark.sql.shuffle.partitions"]
        )
    assert spark.conf.getAll == original_conf


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: None, lambda: 1 / 0)
