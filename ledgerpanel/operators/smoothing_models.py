"""Executor-side NumPy routines for additive exponential smoothing, vectorised over series and candidate models.

The models, their forecast variances and selection by corrected AIC follow Hyndman, Koehler, Ord and Snyder,
*Forecasting with Exponential Smoothing* (2008).
"""

from __future__ import annotations

from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

SEASONS = 4

_LEVEL_WEIGHTS = (1.0, 0.85, 0.7, 0.55, 0.4, 0.25, 0.15, 0.05)
# Trends are (beta / alpha, damping factor) pairs; seasonal weights are fractions of 1 - alpha.
_TRENDS = ((0.0, 0.0), (0.1, 0.85), (0.4, 0.85), (0.01, 1.0), (0.1, 1.0))
_SEASONAL_WEIGHTS = (0.0, 0.02, 0.2)


class Forecasts(NamedTuple):
    """Each series' selected model, residual degrees of freedom, and forecast mean and standard error per step."""

    model: np.ndarray
    freedom: np.ndarray
    mean: np.ndarray
    std_error: np.ndarray


class _States(NamedTuple):
    """Smoothing states indexed by (series, candidate). ``season`` has an extra leading axis for the seasonal phase."""

    level: np.ndarray
    trend: np.ndarray
    season: np.ndarray


def select_and_forecast(
    series: np.ndarray, lengths: np.ndarray, horizon: int
) -> Forecasts:
    """Fit every candidate model to each series and forecast with the one that has the lowest AICc.

    ``series`` has one row per series, starting at its first observation, with NaN for gaps and padding. ``lengths``
    holds the series lengths in descending order. A candidate needs two observations per parameter to be eligible.
    """
    grid = _build_candidate_grid()
    states = _initial_states(series, lengths, grid)
    squared_error = _smooth(series, lengths, grid, states)

    n = np.isfinite(series).sum(axis=1, keepdims=True)
    k = grid.parameters
    rounding_noise = (
        1e-12 * np.nanmax(np.abs(series), axis=1, keepdims=True)
    ) ** 2 + np.finfo(float).tiny
    aicc = n * np.log(squared_error / n + rounding_noise) + 2 * k * n / np.maximum(
        n - k - 1, 1
    )
    best = np.argmin(np.where(n >= 2 * k, aicc, np.inf), axis=1, keepdims=True)

    row = np.arange(len(series))[:, None]
    steps = np.arange(1, horizon + 1)
    model = grid[best]
    damping_sum = np.cumsum(model.phi**steps, axis=1)
    phases = (lengths[:, None] + steps - 1) % SEASONS
    mean = (
        states.level[row, best]
        + damping_sum * states.trend[row, best]
        + states.season[phases, row, best]
    )

    dof = np.maximum(n - model.parameters + 1, 1)
    variance = np.where(n > 1, squared_error[row, best] / dof, np.nan)
    error_weights = (
        model.alpha + model.beta * damping_sum + model.gamma * (steps % SEASONS == 0)
    )
    variance_factor = 1 + np.cumsum(error_weights**2, axis=1) - error_weights**2
    return Forecasts(
        model.name.ravel(), dof.ravel(), mean, np.sqrt(variance * variance_factor)
    )


@cache
def _build_candidate_grid() -> np.recarray:
    """Build the model grid. The first candidate is the naive forecast, the fallback for series too short for others."""
    rows = []
    for (trend, phi), season, alpha in product(
        _TRENDS, _SEASONAL_WEIGHTS, _LEVEL_WEIGHTS
    ):
        param_counts = {
            "level": 3,
            "trend": 2 * (phi == 1),
            "damped": 3 * (0 < phi < 1),
            "season": 4 * (season > 0),
        }
        name = "+".join(component for component, count in param_counts.items() if count)
        rows.append(
            (
                name,
                alpha,
                alpha * trend,
                phi,
                (1 - alpha) * season,
                season > 0,
                sum(param_counts.values()),
            )
        )
    return np.rec.fromrecords(
        rows, names="name,alpha,beta,phi,gamma,seasonal,parameters"
    )


def _initial_states(
    series: np.ndarray, lengths: np.ndarray, grid: np.recarray
) -> _States:
    """Estimate seasonality from centred moving average residuals, trend from drift, and level from the first year."""
    padded = np.pad(series, ((0, 0), (2, 2 + SEASONS)), constant_values=np.nan)
    detrended = (
        padded[:, 2:-2]
        - sliding_window_view(padded, 5, axis=1) @ np.array([1, 2, 2, 2, 1]) / 8
    )
    seasonal_means = np.stack(
        [_mean_or_zero(detrended[:, phase::SEASONS]) for phase in range(SEASONS)]
    )
    season = (seasonal_means - seasonal_means.mean(axis=0)) * grid.seasonal

    trend = (
        _mean_or_zero(padded[:, SEASONS:] - padded[:, :-SEASONS])
        / SEASONS
        * (grid.phi > 0)
    )
    first_year_midpoint = (np.minimum(lengths, SEASONS)[:, None] + 1) / 2
    return _States(
        _mean_or_zero(series[:, :SEASONS]) - trend * first_year_midpoint, trend, season
    )


def _smooth(
    series: np.ndarray, lengths: np.ndarray, grid: np.recarray, states: _States
) -> np.ndarray:
    """Update the states in place through each series' last observation; return the sums of squared one-step errors."""
    alpha, beta, phi, gamma = (
        np.ascontiguousarray(grid[name]) for name in ("alpha", "beta", "phi", "gamma")
    )
    squared_error = np.zeros_like(states.level)
    for time in range(lengths[0]):
        active = slice(np.count_nonzero(lengths > time))
        level = states.level[active]
        trend = states.trend[active]
        season = states.season[time % SEASONS, active]
        trend *= phi
        level += trend
        error = series[active, time, None] - level - season
        error[np.isnan(series[active, time])] = 0
        squared_error[active] += error * error
        level += alpha * error
        trend += beta * error
        season += gamma * error
    return squared_error


def _mean_or_zero(values: np.ndarray) -> np.ndarray:
    return np.nansum(values, axis=1, keepdims=True) / np.maximum(
        np.isfinite(values).sum(axis=1, keepdims=True), 1
    )
