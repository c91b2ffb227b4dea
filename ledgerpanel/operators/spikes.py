"""Executor-side routines for :func:`~ledgerpanel.operators.forecasting.flatten_spikes`, vectorised over series."""

from __future__ import annotations

import numpy as np

from ledgerpanel.functions.quarters import QUARTERS_PER_YEAR

# Two peaks a year apart are treated as seasonal if their heights are within this factor of each other.
_SEASON_FACTOR = 3


def flatten_spike_values(
    quarters: np.ndarray, values: np.ndarray, n_points: np.ndarray, threshold: float
) -> np.ndarray:
    """Replace spikes with the local median. Inputs are concatenated, time-ordered series of lengths ``n_points``."""
    series_ids = np.repeat(np.arange(len(n_points)), n_points)
    starts = np.cumsum(n_points) - n_points
    position = np.arange(len(values)) - starts[series_ids]
    length = n_points[series_ids]

    def lead(offset: int) -> np.ndarray:
        return np.where(
            (position + offset >= 0) & (position + offset < length),
            np.roll(values, -offset),
            np.nan,
        )

    previous, after = lead(-1), lead(1)
    before = np.where(np.isnan(previous), lead(2), previous)
    local_median = np.clip(values, np.minimum(before, after), np.maximum(before, after))
    deviation = values - local_median
    median_step = _medians(np.abs(after - values), series_ids, starts)
    with np.errstate(invalid="ignore"):
        candidates = np.flatnonzero(
            np.abs(deviation) > threshold * median_step[series_ids]
        )

    # Pack series ID and quarter into one sorted key, spaced so that a one-year shift never reaches another series.
    time_keys = (series_ids << 33) + quarters

    def has_seasonal_match(shift: int) -> np.ndarray:
        target_keys = time_keys[candidates] + shift
        matches = np.minimum(time_keys.searchsorted(target_keys), len(values) - 1)
        ratio = deviation[matches] / deviation[candidates]
        return (
            (time_keys[matches] == target_keys)
            & (ratio >= 1 / _SEASON_FACTOR)
            & (ratio <= _SEASON_FACTOR)
        )

    spikes = candidates[
        ~has_seasonal_match(QUARTERS_PER_YEAR) & ~has_seasonal_match(-QUARTERS_PER_YEAR)
    ]
    flattened = values.copy()
    flattened[spikes] = local_median[spikes]
    return flattened


def _medians(
    values: np.ndarray, series_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the median of each series, ignoring NaNs, which sort last."""
    order = np.argsort(values)
    # NumPy uses radix sort for narrow integer types, so these two sorts are cheaper than one sort on both keys.
    ordered = values[
        order[
            np.argsort(
                series_ids.astype(np.min_scalar_type(len(starts)))[order], kind="stable"
            )
        ]
    ]
    counts = np.bincount(series_ids[~np.isnan(values)], minlength=len(starts))
    return (
        ordered[starts + np.maximum(counts - 1, 0) // 2] / 2
        + ordered[starts + counts // 2] / 2
    )
