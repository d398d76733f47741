"""Tests for scratch and checkpoint directories, session settings and write retries."""

from types import SimpleNamespace

import pytest

from skytally.retry import RetryPolicy
from skytally.session import (
    truncate_lineage,
    new_scratch_path,
    session_settings,
    get_checkpoint_dir,
)


def test_scratch_paths_and_checkpoints_use_configured_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "a").startswith(checkpoint_dir)
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")
    assert truncate_lineage(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_session_settings_are_restored_on_exit(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.made.up": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.made.up", None) is None


@pytest.mark.parametrize(
    ("error", "attempts", "waits"), [(ConnectionError, 3, [2, 4]), (ValueError, 1, [])]
)
def test_only_transient_errors_are_retried(error, attempts, waits):
    calls, sleep_durations = [], []

    def fail():
        calls.append(1)
        raise error

    with pytest.raises(error):
        RetryPolicy(sleep=sleep_durations.append).run(
            fail, lambda exc: isinstance(exc, ConnectionError)
        )
    assert (len(calls), sleep_durations) == (attempts, waits)
