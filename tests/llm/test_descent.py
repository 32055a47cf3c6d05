"""Test that the optimiser converges to the known minimum, or to the bound if it is infeasible."""

import numpy as np
import pytest

from tickloom.llm.descent import LossEvaluation, minimise

QUADRATIC_MATRIX = np.array([[4.0, 1.9, 0.0], [1.9, 1.0, 0.0], [0.0, 0.0, 900.0]])


def make_quadratic_objective(centre: list[float], calls: list):
    def evaluate(points: np.ndarray) -> list[LossEvaluation]:
        calls.append(points)
        gradients = (points - centre) @ QUADRATIC_MATRIX
        losses = ((points - centre) * gradients).sum(axis=1) / 2
        return [
            LossEvaluation(*fields, QUADRATIC_MATRIX.diagonal())
            for fields in zip(points, losses, gradients)
        ]

    return evaluate


@pytest.mark.parametrize(
    ("centre", "expected"),
    [([3, 5, 0.5], [3, 5, 0.5]), ([-1, 4, 2], [0, 2.1, 2]), ([1, 1, 1], [1, 1, 1])],
)
def test_converges_on_ill_conditioned_quadratic(centre, expected):
    actual = minimise(make_quadratic_objective(centre, []), np.ones(3), max_steps=40)
    assert actual == pytest.approx(expected, abs=1e-2)


def test_evaluates_objective_once_per_step():
    calls = []
    minimise(make_quadratic_objective([30, 50, 5], calls), np.ones(3), max_steps=4)
    assert len(calls) == 5
