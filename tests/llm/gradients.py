"""Finite-difference checks for analytic gradients."""

from collections.abc import Callable

import numpy as np
import pytest

from caremart.llm.adam import Weights


def assert_gradients(
    weights: Weights, gradients: Weights, loss_fn: Callable[[], float]
) -> None:
    """Assert that each weight array's gradient matches a central difference of the loss in a random direction."""
    assert gradients.keys() == weights.keys()
    for name, values in weights.items():
        step = np.random.default_rng(1).normal(0, 1e-7, values.shape)
        values += step
        loss_plus = loss_fn()
        values -= 2 * step
        loss_minus = loss_fn()
        values += step
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.vdot(gradients[name], step), rel=1e-4, abs=1e-14
        ), name
