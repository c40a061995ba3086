"""Elastic-net linear regression of one small table, fitted from its means and products in numpy.

The loss and the scaling of columns are those of MLlib's LinearRegression,
which can fit only one model at a time; the least loss is sought by orthant-wise
quasi-Newton steps, as there.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_MEMORY = 10  # earlier steps that shape the next one


def fit_elastic_net(x: np.ndarray, y: np.ndarray, reg: float, mixing: float, max_iter: int,
                    tolerance: float = 1e-6) -> tuple[np.ndarray, float]:
    """Coefficients and intercept; ``mixing`` is the share of the absolute penalty in ``reg``."""
    spread, scale = x.std(axis=0), y.std()
    if scale <= 1e-12 * max(1.0, abs(y).max()):
        return np.zeros(x.shape[1]), float(y.mean())
    used = spread > 0
    z = (x - x.mean(axis=0)) / np.where(used, spread, 1.0) * used
    target = (y - y.mean()) / scale
    products = z.T @ z / len(y) + np.eye(x.shape[1]) * (1 - mixing) * reg / scale
    found = _minimize(products, z.T @ target / len(y), mixing * reg / scale, max_iter, tolerance)
    slopes = found * scale / np.where(used, spread, 1.0) * used
    return slopes, float(y.mean() - slopes @ x.mean(axis=0))


def _minimize(a: np.ndarray, b: np.ndarray, penalty: float, max_iter: int, tolerance: float) -> np.ndarray:
    """The w of least ``0.5 + w a w / 2 - b w + penalty |w|``, from zero on."""
    def at(w: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
        """Slope without the penalty; value and slope with it."""
        slope = a @ w - b
        value = 0.5 + w @ (slope - b) / 2
        towards_zero = np.where(slope + penalty < 0, slope + penalty, np.where(slope - penalty > 0, slope - penalty, 0.0))
        return slope, value + penalty * abs(w).sum(), np.where(w != 0, slope + np.sign(w) * penalty, towards_zero)

    w = np.zeros(len(b))
    slope, value, full = at(w)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    values, first = [np.inf], value
    turn, failed = 0, False
    while turn < max_iter:
        if np.linalg.norm(full) <= max(tolerance * abs(value), 1e-8):
            break
        way = _direction(full, past)
        way = np.where(way * full < 0, way, 0.0)
        side = np.where(w != 0, np.sign(w), np.sign(-full))

        def step(size: float) -> np.ndarray:
            moved = w + size * way
            return np.where(np.sign(moved) == side, moved, 0.0)

        def along(size: float) -> tuple[float, float]:
            _, reached, rise = at(step(size))
            return reached, rise @ way

        size = _step_size(along, value, 0.05 / np.linalg.norm(slope) if turn == 0 else 1.0, 0.1 if turn == 0 else 0.5)
        if size is None:
            if failed:
                break
            past, failed = [], True
            continue
        turn += 1
        old_w, old_slope, w = w, slope, step(size)
        slope, value, full = at(w)
        past = [*past, (w - old_w, slope - old_slope)][-_MEMORY:]
        values = [*values, value][-_MEMORY:]
        if max(values) - value <= tolerance * first:
            break
    return w


def _direction(slope: np.ndarray, past: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Downhill direction by the limited-memory quasi-Newton rule."""
    way, weights = slope.copy(), []
    for moved, turned in reversed(past):
        weights.append(moved @ way / (moved @ turned))
        way -= weights[-1] * turned
    if past:
        moved, turned = past[-1]
        way *= moved @ turned / (turned @ turned)
    for (moved, turned), weight in zip(past, reversed(weights)):
        way += (weight - turned @ way / (moved @ turned)) * moved
    return -way


def _step_size(along: Callable[[float], tuple[float, float]], start: float, size: float, shrink: float) -> float | None:
    """A step that goes down far enough and flattens the slope; None if there is none."""
    slope = along(0.0)[1]
    for _ in range(20):
        value, rise = along(size)
        if value > start + size * slope * 1e-4:
            size *= shrink
        elif rise < 0.9 * slope:
            size *= 2.1
        elif rise > -0.9 * slope:
            size *= shrink
        else:
            return size
        if not 1e-10 < size < 1e10:
            return None
    return None
