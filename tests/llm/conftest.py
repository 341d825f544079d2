from __future__ import annotations

import re
from collections.abc import Iterator

import pytest
from hypothesis import settings
from pyspark.sql.classic.dataframe import DataFrame

# Disable the per-example deadline: the first call loads libraries, and a busy machine can stall.
settings.register_profile("unhurried", deadline=None)
settings.load_profile("unhurried")


@pytest.fixture(autouse=True)
def scalable(only_scalable_plans) -> None:
    """Reject plans that contain Cartesian products or row-at-a-time Python UDFs."""


@pytest.fixture
def without_python() -> Iterator[None]:
    """Fail if the plan for a result or intermediate table runs Python on the executors."""

    def with_plan_check(action):
        def wrapper(df):
            plan = df._jdf.queryExecution().sparkPlan().toString()
            assert not re.search("EvalPython|InArrow|InPandas", plan), plan
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "toArrow", with_plan_check(DataFrame.toArrow))
        patch.setattr(
            DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
        )
        yield
