"""An L-BFGS optimizer with an ask-and-tell interface, so Spark jobs can evaluate the objective.

Implements algorithms 3.5, 3.6 and 7.4 from Nocedal and Wright (2006). The constants match
Spark ML's, so a fit that stops early produces the same weights as Spark ML.
"""

import math
import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HISTORY_SIZE = 10
_CONVERGENCE_WINDOW = 20
_MAX_LINE_SEARCH_STEPS = 10
_SUFFICIENT_DECREASE_COEFF = 1e-4
_CURVATURE_COEFF = 0.9
_GRADIENT_TOLERANCE = 1e-8


class _LineSearchPoint(NamedTuple):
    step: float
    value: float
    slope: float


def _interpolate_cubic_step(left: _LineSearchPoint, right: _LineSearchPoint) -> float:
    """Return the step size minimizing the cubic interpolant, clamped away from both endpoints."""
    width = right.step - left.step
    with np.errstate(all="ignore"):
        d1 = left.slope + right.slope - 3 * np.divide(right.value - left.value, width)
        d2 = np.sqrt(d1**2 - left.slope * right.slope)
        fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.step - width * (
        0.5 if math.isnan(fraction) else min(max(fraction, 0.1), 0.9)
    )


class LbfgsOptimizer:
    """L-BFGS optimizer that leaves objective evaluation to the caller.

    Until ``done`` is true, pass the objective value and gradient at ``trial`` to ``observe``.
    ``point`` is the best iterate so far, and ``values`` holds the objective at each accepted one.
    """

    def __init__(self, start: np.ndarray, max_iterations: int, tolerance: float):
        self.point = start
        self.values = []
        self.done = False
        self._max_iterations = max_iterations
        self._tolerance = tolerance
        self._history = []

    @property
    def trial(self) -> np.ndarray:
        """The point to evaluate next."""
        return self.point + self._step * self._direction if self.values else self.point

    def observe(self, value: float, gradient: np.ndarray) -> None:
        """Accept ``trial`` if it meets the strong Wolfe conditions, or try another step size."""
        if not self.values:
            return self._move(value, gradient)
        candidate = _LineSearchPoint(self._step, value, gradient @ self._direction)
        origin = self._origin
        low = self._low
        high = self._high
        meets_armijo = (
            value
            <= origin.value + _SUFFICIENT_DECREASE_COEFF * candidate.step * origin.slope
        )
        if not meets_armijo or (value >= low.value and (high or self._n_probes)):
            self._high = candidate
        elif abs(candidate.slope) <= _CURVATURE_COEFF * abs(origin.slope):
            return self._move(value, gradient)
        else:
            has_overshot = candidate.slope * (high.step - low.step if high else 1) >= 0
            self._low, self._high = candidate, low if has_overshot else high

        self._n_probes = 0 if self._high and not high else self._n_probes + 1
        if self._n_probes < _MAX_LINE_SEARCH_STEPS and self._high:
            self._step = _interpolate_cubic_step(*sorted([self._low, self._high]))
        elif self._n_probes < _MAX_LINE_SEARCH_STEPS:
            self._step *= 1.5
        elif self._history:
            self._history = []
            self._aim()
        else:
            self._stop()

    def _move(self, value: float, gradient: np.ndarray) -> None:
        point = self.trial
        if self.values:
            correction_pair = point - self.point, gradient - self._gradient
            self._history = [correction_pair, *self._history][:_HISTORY_SIZE]
        self.point, self._gradient = point, gradient
        self.values.append(float(value))
        grad_converged = np.linalg.norm(gradient) <= max(
            self._tolerance * value, _GRADIENT_TOLERANCE
        )
        value_converged = len(self.values) > _CONVERGENCE_WINDOW and (
            self.values[-_CONVERGENCE_WINDOW] - value
            <= self._tolerance * self.values[0]
        )
        if grad_converged or value_converged or len(self.values) > self._max_iterations:
            self._stop()
        else:
            self._aim()

    def _aim(self) -> None:
        direction, alphas = -self._gradient, []
        for delta_x, delta_grad in self._history:
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction -= alphas[-1] * delta_grad
        if self._history:
            delta_x, delta_grad = self._history[0]
            direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
        for delta_x, delta_grad in reversed(self._history):
            direction += (
                alphas.pop() - delta_grad @ direction / (delta_x @ delta_grad)
            ) * delta_x
        self._direction, self._high, self._n_probes = direction, None, 0
        self._origin = self._low = _LineSearchPoint(
            0.0, self.values[-1], self._gradient @ direction
        )
        self._step = 1.0 if len(self.values) > 1 else 1 / np.linalg.norm(direction)

    def _stop(self) -> None:
        self.done, self._history, self._gradient, self._direction = True, [], None, None
