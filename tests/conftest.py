from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.messy_shop import generate_messy_tables, write_extracts
from tests.support import (
    CLUSTER_LIKE_CONF,
    refusing_unscalable_plans,
    get_sample_extracts_dir,
)
from tillhouse.datasets import DATABASE_DATASETS
from tillhouse.runtime import CHECKPOINT_DIR, overridden, start_session
from tillhouse.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so use one with a large, fractional UTC offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("checkpoints")),
    }
    return start_session("tillhouse-tests", conf)


@pytest.fixture(scope="session")
def sample() -> str:
    return get_sample_extracts_dir("sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "messy", "empty"])
def extracts(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake.at(str(tmp_path / "lake"))


@pytest.fixture
def as_on_a_cluster(spark) -> Iterator[None]:
    with overridden(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def only_scalable_plans() -> Iterator[None]:
    with refusing_unscalable_plans():
        yield
