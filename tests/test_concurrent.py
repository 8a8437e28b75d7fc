"""Independent steps run together and keep their order; a failing step fails the run."""

import pytest

from martforge.plans.concurrent import run_all


def test_results_keep_step_order(spark):
    steps = [lambda k=k: spark.range(k * 10).count() for k in range(5)]
    assert run_all(steps) == [0, 10, 20, 30, 40]


def test_first_failure_is_raised():
    def boom():
        raise ValueError("step failed")

    with pytest.raises(ValueError):
        run_all([lambda: 1, boom, lambda: 3])
