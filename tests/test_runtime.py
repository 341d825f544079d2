from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from tillhouse.runtime import (
    CHECKPOINT_DIR,
    materialize,
    overridden,
    run_concurrently,
    create_scratch_dir,
    get_checkpoint_dir,
)


def test_scratch_dirs_are_created_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR)
    first_dir = Path(create_scratch_dir(spark))
    second_dir = Path(create_scratch_dir(spark))
    assert first_dir != second_dir and first_dir.parent == second_dir.parent == Path(
        checkpoint_dir
    )
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_has_no_local_fallback_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_checkpoint_dir(session)


def test_overridden_config_is_restored_after_error(spark):
    with pytest.raises(KeyError), overridden(
        spark, {"spark.sql.shuffle.partitions": "3", "tillhouse.test": "on"}
    ):
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("tillhouse.test", None),
    ) == ("8", None)


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [30, 1, 2]
    ) == [30, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0, 2])
