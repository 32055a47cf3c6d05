"""Loss minimisation over non-negative parameters, where each loss evaluation is a Spark job.

Search directions come from L-BFGS (Liu and Nocedal, 1989) on the parameters whose bound is
inactive. The line search evaluates all step lengths at once, so a step takes one pass over the data.
"""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

HISTORY_SIZE = 10
STEP_LENGTHS = (2, 1, 1 / 2, 1 / 8, 1 / 64)

# Maximum change to any parameter at step length 1.
MAX_UPDATE = 1.0

# Minimum relative decrease in loss for a step to count as progress.
MIN_IMPROVEMENT = 1e-5


class LossEvaluation(NamedTuple):
    """The loss, gradient and a positive estimate of the Hessian diagonal at a point."""

    point: np.ndarray
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


def minimise(
    evaluate: Callable[[np.ndarray], Sequence[LossEvaluation]],
    initial_point: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Return the best point found within ``max_steps``.

    ``evaluate`` takes a matrix of candidate points and returns one evaluation per row.
    """
    (current,), history = evaluate(initial_point[None]), deque(maxlen=HISTORY_SIZE)
    for _ in range(max_steps):
        steps = np.outer(STEP_LENGTHS, _lbfgs_direction(current, history))
        best = min(
            evaluate(np.maximum(current.point + steps, 0)),
            key=lambda candidate: candidate.loss,
        )
        if current.loss - best.loss > MIN_IMPROVEMENT * abs(current.loss):
            history.append(
                (best.point - current.point, best.gradient - current.gradient)
            )
            current = best
        elif history:
            history.clear()
        else:
            return min(current, best, key=lambda candidate: candidate.loss).point
    return current.point


def _lbfgs_direction(
    current: LossEvaluation, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction by two-loop recursion over past steps and gradient changes."""
    is_free = (current.point > 0) | (current.gradient < 0)
    pairs = [(step * is_free, grad_delta * is_free) for step, grad_delta in history]
    pairs = [(step, grad_delta) for step, grad_delta in pairs if step @ grad_delta > 0]
    direction = -current.gradient * is_free
    alphas = []
    for step, grad_delta in reversed(pairs):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    direction /= current.curvature
    for step, grad_delta in pairs[-1:]:
        direction *= step @ grad_delta / (grad_delta @ (grad_delta / current.curvature))
    for (step, grad_delta), alpha in zip(pairs, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction.clip(-MAX_UPDATE, MAX_UPDATE)
