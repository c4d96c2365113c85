"""Tests that intermediate results are checkpointed to shared storage to survive executor loss."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import sorted_column_values
from tripclock.errors import TripclockError
from tripclock.session import reliable_checkpoint, get_shared_dir, run_concurrently


def test_reliable_checkpoint_writes_to_shared_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("part-*"))
    checkpointed_df = reliable_checkpoint(spark.range(3))
    assert set(checkpoint_dir.rglob("part-*")) - files_before
    assert sorted_column_values("id", checkpointed_df) == [0, 1, 2]


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(TripclockError, match="Set spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])
