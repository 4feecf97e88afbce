import time

import pytest

from runrate.parallel import locked_cached_property, run_concurrently


def test_locked_cached_property_is_computed_once_across_threads(spark):
    class Model:
        @locked_cached_property
        def step(self):
            time.sleep(0.2)
            return object()

    model = Model()
    assert len(set(run_concurrently(spark, *[lambda: model.step] * 4))) == 1


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed


def test_actions_inherit_local_properties_from_caller(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "finance")
    assert run_concurrently(spark, lambda: sc.getLocalProperty("team")) == ["finance"]
