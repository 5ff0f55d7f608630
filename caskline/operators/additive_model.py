"""NumPy implementation of the forecast model for a batch of equal-length weekly series. Runs on executors.

The model follows Taylor and Letham, "Forecasting at Scale" (2018): a piecewise-linear trend with a Laplace
prior on slope changes, so that only well-supported ones are retained, plus yearly Fourier terms, which must
also be significant relative to the noise. Time is measured from each series' first week, so all series of the
same length share a design matrix.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np

NUM_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR_SCALE = 0.05
FOURIER_ORDER = 10
DAYS_PER_YEAR = 365.25
MIN_SEASONAL_HISTORY_DAYS = 730
INTERVAL_COVERAGE = 0.8
# Under noise or a single bulk order, a harmonic's test statistic averages 2 and reaches this value 5% of the time.
SIGNIFICANCE_THRESHOLD = 6.0
# Predictions within this tolerance of a half unit are snapped to it so that rounding is deterministic.
ROUNDING_TOLERANCE = 1e-9

_IRLS_ITERATIONS = 40
_MIN_PENALTY = 1e-9
# Candidate weights for the fitted model when blending a unit forecast with the series mean, from 1 down to 0.
_FORECAST_WEIGHTS = np.linspace(1, 0, 5)


def fit_and_predict(
    history: np.ndarray, horizon: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the trend, yearly seasonality and interval half-width for the history plus ``horizon`` future weeks.

    ``history`` has one row per series and at least two columns. Each row is fitted independently.
    """
    weeks = history.shape[1]
    time = np.arange(weeks + horizon) / (weeks - 1)
    linear = np.column_stack([np.ones_like(time), time])
    hinges = _changepoint_features(time, weeks)
    fourier = _fourier_features(weeks, horizon)

    scale = np.abs(history).max(axis=1, keepdims=True)
    scale[scale == 0] = 1
    scaled = history / scale

    # Fit with unpenalized Fourier terms first to estimate each harmonic's signal-to-noise ratio.
    yearly = np.zeros((len(history), weeks + horizon))
    if fourier.size:
        unpenalized = np.hstack([linear, fourier])[:weeks]
        weights, changes = _fit(scaled, unpenalized, hinges[:weeks])
        residuals = scaled - weights @ unpenalized.T - changes @ hinges[:weeks].T
        yearly = _shrink_harmonics(weights, unpenalized, residuals) @ fourier.T

    weights, changes = _fit(scaled - yearly[:, :weeks], linear[:weeks], hinges[:weeks])
    trend = weights @ linear.T + changes @ hinges.T
    half_width = _interval_half_width(
        scaled - (trend + yearly)[:, :weeks], changes, time
    )
    return trend * scale, yearly * scale, half_width * scale


def shrink_to_mean(
    history: np.ndarray, trend: np.ndarray, yearly: np.ndarray, eval_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Shrink each unit forecast towards its series mean until it fits the ``eval_mask`` weeks at least as well.

    The forecast and the mean are both scored as buyers see them: rounded to whole units and clipped at zero.
    """
    mean = history.mean(axis=1, keepdims=True)
    weeks = history.shape[1]

    def blend(weight: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
        return weight * trend + (1 - weight) * mean, weight * yearly

    def compute_sse(weight: float) -> np.ndarray:
        predicted = np.add(*blend(weight))[:, :weeks]
        halves = np.rint(2 * predicted) / 2
        units = np.maximum(
            np.rint(
                np.where(
                    np.abs(predicted - halves) < ROUNDING_TOLERANCE, halves, predicted
                )
            ),
            0,
        )
        return ((history - units) ** 2).sum(axis=1, where=eval_mask)

    errors = np.array([compute_sse(weight) for weight in _FORECAST_WEIGHTS])
    return blend(_FORECAST_WEIGHTS[(errors <= errors[-1]).argmax(axis=0), None])


def _fit(
    values: np.ndarray, unpenalized: np.ndarray, hinges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``unpenalized`` feature weights and the slope changes, fitted with those features projected out."""
    pinv = np.linalg.pinv(unpenalized)
    changes = _fit_slope_changes(
        values - values @ pinv.T @ unpenalized.T, hinges - unpenalized @ (pinv @ hinges)
    )
    return (values - changes @ hinges.T) @ pinv.T, changes


def _shrink_harmonics(
    weights: np.ndarray, features: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    """Apply Breiman's garrote to each sine/cosine pair, zeroing weak harmonics and barely shrinking strong ones."""
    noise_variance = (residuals**2).sum(axis=1, keepdims=True) / (
        len(features) - features.shape[1]
    )
    sin_power, cos_power = np.hsplit(
        (weights**2 / np.diag(np.linalg.inv(features.T @ features)))[:, 2:], 2
    )
    power = sin_power + cos_power
    excess_power = np.maximum(power - SIGNIFICANCE_THRESHOLD * noise_variance, 0)
    return weights[:, 2:] * np.tile(
        np.divide(excess_power, power, out=excess_power, where=power > 0), 2
    )


def _changepoint_features(time: np.ndarray, weeks: int) -> np.ndarray:
    """Build one hinge feature per changepoint, evenly spaced over the first ``CHANGEPOINT_RANGE`` of the history."""
    last_index = max(int(weeks * CHANGEPOINT_RANGE) - 1, 0)
    indices = (
        np.linspace(0, last_index, min(NUM_CHANGEPOINTS, last_index) + 1)
        .round()
        .astype(int)[1:]
    )
    return np.maximum(time[:, None] - time[indices], 0)


def _fourier_features(weeks: int, horizon: int) -> np.ndarray:
    harmonics = FOURIER_ORDER if 7 * (weeks - 1) >= MIN_SEASONAL_HISTORY_DAYS else 0
    angles = (
        np.outer(7 * np.arange(weeks + horizon), np.arange(1, harmonics + 1))
        * 2
        * np.pi
        / DAYS_PER_YEAR
    )
    return np.hstack([np.sin(angles), np.cos(angles)])


def _fit_slope_changes(residuals: np.ndarray, hinges: np.ndarray) -> np.ndarray:
    """Return the MAP estimate of the slope changes: a lasso with penalty equal to noise variance / prior scale.

    It is solved by iteratively reweighted ridge regression, re-estimating the noise at every step.
    """
    weeks, num_changepoints = hinges.shape
    changes = np.zeros((len(residuals), num_changepoints))
    gram = hinges.T @ hinges
    xty = residuals @ hinges
    initial_sse = (residuals**2).sum(axis=1)

    def penalty(squared_error: np.ndarray) -> np.ndarray:
        return np.maximum(squared_error / weeks / CHANGEPOINT_PRIOR_SCALE, _MIN_PENALTY)

    # If no hinge's inner product with the residuals exceeds the penalty, the linear trend is already optimal.
    has_changes = np.abs(xty).max(axis=1, initial=0) > penalty(initial_sse)
    if not has_changes.any():
        return changes
    xty = xty[has_changes]
    initial_sse = initial_sse[has_changes]
    coefs = np.full_like(xty, CHANGEPOINT_PRIOR_SCALE)
    sse = initial_sse
    for _ in range(_IRLS_ITERATIONS):
        scale = np.sqrt(np.abs(coefs))
        system = scale[:, :, None] * gram * scale[:, None, :] + penalty(sse)[
            :, None, None
        ] * np.eye(num_changepoints)
        coefs = scale * np.linalg.solve(system, (scale * xty)[:, :, None])[:, :, 0]
        sse = initial_sse + ((coefs @ gram - 2 * xty) * coefs).sum(axis=1)
    changes[has_changes] = coefs
    return changes


def _interval_half_width(
    residuals: np.ndarray, changes: np.ndarray, time: np.ndarray
) -> np.ndarray:
    """Return the prediction interval half-width: a residual quantile, widened over the horizon by trend uncertainty.

    Trend uncertainty combines the standard error of the fitted slope with future slope changes of the same
    frequency and magnitude as the historical ones.
    """
    noise = np.quantile(np.abs(residuals), INTERVAL_COVERAGE, axis=1, keepdims=True)
    lead_time = np.maximum(time - 1, 0)
    num_changepoints = max(changes.shape[1], 1)
    mean_abs_change = np.abs(changes).sum(axis=1, keepdims=True) / num_changepoints
    drift_variance = num_changepoints * 2 * mean_abs_change**2 * lead_time**3 / 3
    z_score = NormalDist().inv_cdf((1 + INTERVAL_COVERAGE) / 2)
    return np.sqrt(
        noise**2 * (1 + 12 * lead_time**2 / residuals.shape[1])
        + z_score**2 * drift_variance
    )
